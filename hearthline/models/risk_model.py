"""The production model: boosted trees packaged with the features and vocabulary they were fitted on."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.models.base import sample_at_most, prediction, prepare_training_set
from hearthline.models.boosted_scoring import BoostedScorer
from hearthline.models.features import FEATURES, Encoder, prepare_features
from hearthline.models.trees import Boosting
from hearthline.operators.splits import assign_split
from hearthline.sources.files import glob, read_json, write_json


def split_labelled_rows(df: DataFrame) -> DataFrame:
    """Filter to labelled rows and add ``split``, assigning all rows of a tenancy to the same split."""
    return df.filter(F.isnotnull("label")).withColumn(
        "split", assign_split("tenancy_ref")
    )


def encode_and_split(
    modelling_df: DataFrame, features: Sequence[str] = FEATURES
) -> tuple[Encoder, DataFrame]:
    """Fit the encoder on the full modelling dataset and return it with the encoded ``split_labelled_rows`` output."""
    prepared_df = prepare_features(modelling_df, features)
    encoder = Encoder.fit(prepared_df, features)
    return encoder, encoder.with_vector(split_labelled_rows(prepared_df))


def get_training_split(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Apply ``prepare_training_set`` to the train split of encoded rows, optionally sampled down to ``max_rows``."""
    train_df = df.filter(F.col("split") == "train")
    return prepare_training_set(
        train_df if max_rows is None else sample_at_most(train_df, max_rows)
    )


@dataclass(frozen=True)
class RiskModel:
    """Scores a modelling dataset. Each row's score depends only on the model and that row's features."""

    features: Sequence[str]
    encoder: Encoder
    trees: BoostedScorer

    @classmethod
    def fit(
        cls,
        modelling_df: DataFrame,
        learner: Boosting,
        features: Sequence[str] = FEATURES,
    ) -> RiskModel:
        """Fit on the labelled rows of the training tenancies."""
        return cls.fit_prepared(
            prepare_features(modelling_df, features), learner, features
        )

    @classmethod
    def fit_prepared(
        cls,
        prepared_df: DataFrame,
        learner: Boosting,
        features: Sequence[str],
        max_rows: int | None = None,
    ) -> RiskModel:
        """Fit on the output of ``prepare_features``. The vocabulary covers all rows, regardless of ``max_rows``."""
        encoder = Encoder.fit(prepared_df, features)
        train_df = get_training_split(
            encoder.with_vector(split_labelled_rows(prepared_df)), max_rows
        )
        return cls(
            features,
            encoder,
            BoostedScorer.of(prepared_df.sparkSession, learner.fit(train_df).model),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RiskModel:
        """Load a model written by ``save``."""
        if not glob(spark, f"{path}/inputs.json"):
            raise FileNotFoundError(f"no model is saved in {path}")
        inputs = read_json(spark, f"{path}/inputs.json")
        return cls(
            inputs["features"],
            Encoder(**inputs["encoder"]),
            BoostedScorer.load(spark, f"{path}/trees"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the trees in Spark ML format, and the features and vocabulary as JSON, to a new directory."""
        self.trees.model.save(f"{path}/trees")
        write_json(
            spark,
            f"{path}/inputs.json",
            {"features": self.features, "encoder": asdict(self.encoder)},
        )

    def score(self, modelling_df: DataFrame) -> DataFrame:
        """Apply ``prepare_features`` to a batch or streaming DataFrame and add probability and prediction columns."""
        return self.score_prepared(prepare_features(modelling_df, self.features))

    def score_prepared(self, prepared_df: DataFrame) -> DataFrame:
        """Add probability and prediction columns to the output of ``prepare_features``."""
        probability = self.trees.probability(self.encoder.value_at)
        return prepared_df.withColumn("probability", probability).select(
            "*", prediction()
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's fraction of total split gain, summing over the indicators of categorical features."""
        importance_by_feature = dict.fromkeys(self.features, 0.0)
        for feature, importance in zip(
            self.encoder.origins, self.trees.model.featureImportances.toArray()
        ):
            importance_by_feature[feature] += float(importance)
        return importance_by_feature
