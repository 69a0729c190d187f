"""Boosted trees and random forests, fitted with Spark ML on small datasets and over binned rows on large ones."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.functions.names import quoted
from hearthline.models.base import (
    MAX_CONCURRENT_FITS,
    Learner,
    Scorer,
    feature_vector,
    fit_all,
)
from hearthline.models.boosted_files import to_spark_model
from hearthline.models.boosting_passes import boost
from hearthline.models.forest_passes import ForestScorer, grow_forest
from hearthline.operators.skew import rows_per_slice
from hearthline.session import map_concurrently

SEED = 1234
NO_FOLD = -1
# The two forest implementations draw different samples, so the choice must not depend on session configuration.
MOST_ROWS_FOR_PLAIN_FOREST = 200_000
# Internal column names, chosen to avoid collisions with the DataFrame being scored.
WORKING_COLUMNS = {
    "featuresCol": "_vector",
    "probabilityCol": "_probabilities",
    "rawPredictionCol": "_raw",
    "predictionCol": "_class",
}


def _with_vector(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_vector", feature_vector(rows))


@dataclass(frozen=True)
class TreeScorer:
    """A fitted tree ensemble."""

    model: GBTClassificationModel | RandomForestClassificationModel

    def score(self, rows: DataFrame, output: str = "probability") -> DataFrame:
        """Add the probability of label 1, which is 0 for a forest trained without positive examples."""
        probability = F.coalesce(
            F.get(vector_to_array(F.col("_probabilities")), 1), F.lit(0.0)
        )
        return self.model.transform(_with_vector(rows)).select(
            *map(quoted, rows.columns), probability.alias(output)
        )


def _fit(
    classifier: GBTClassifier | RandomForestClassifier, train_df: DataFrame
) -> TreeScorer:
    for name, column in WORKING_COLUMNS.items():
        classifier.set(classifier.getParam(name), column)
    return TreeScorer(classifier.fit(_with_vector(train_df)))


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted trees with log loss."""

    max_depth: int
    learning_rate: float = 0.1
    n_trees: int = 100
    min_leaf_rows: int = 1

    @property
    def params(self) -> dict[str, float]:
        """The hyperparameters, keyed by Spark ML param name."""
        return {
            "maxDepth": self.max_depth,
            "stepSize": float(self.learning_rate),
            "maxIter": self.n_trees,
            "minInstancesPerNode": self.min_leaf_rows,
            "seed": SEED,
        }

    def fit(self, train_df: DataFrame) -> TreeScorer:
        """Fit the trees sequentially."""
        return fit_boosted(train_df.withColumn("fold", F.lit(0)), [(self, NO_FOLD)])[
            self, NO_FOLD
        ]


def fit_boosted(
    train_df: DataFrame,
    specs: Sequence[tuple[Boosting, int]],
    parallelism: int = MAX_CONCURRENT_FITS,
) -> dict[tuple[Boosting, int], TreeScorer]:
    """Fit a model for each (config, holdout fold) pair on the rows outside that fold.

    Spark ML is faster when the total rows read by all fits is within a single task's capacity. Above that, the fits
    share passes over binned rows, which produces the same trees.
    """
    spark = train_df.sparkSession

    def fit_with_spark_ml(spec: tuple[Boosting, int]) -> TreeScorer:
        config, fold = spec
        return _fit(
            GBTClassifier(**config.params), train_df.filter(F.col("fold") != fold)
        )

    fold_sizes = dict(train_df.groupBy("fold").count().collect()) if specs else {}
    if sum(fold_sizes.values()) * len(specs) <= rows_per_slice(train_df):
        return dict(
            zip(specs, map_concurrently(spark, fit_with_spark_ml, specs, parallelism))
        )
    num_features, ensembles = boost(train_df, fold_sizes, specs, SEED)
    model_args = [
        (trees, num_features, config.params | WORKING_COLUMNS)
        for (config, _), trees in zip(specs, ensembles)
    ]
    models = map_concurrently(
        spark, lambda args: to_spark_model(spark, *args), model_args, parallelism
    )
    return dict(zip(specs, map(TreeScorer, models)))


def fit_together(
    learners: Mapping[str, Learner], train_df: DataFrame
) -> dict[str, Scorer]:
    """Like ``fit_all``, but boosted learners share passes while the others run concurrently on idle cores."""
    specs = {
        name: (learner, NO_FOLD)
        for name, learner in learners.items()
        if isinstance(learner, Boosting)
    }
    fit_fns = [
        lambda: fit_boosted(
            train_df.withColumn("fold", F.lit(0)), list(specs.values())
        ),
        lambda: fit_all(
            {name: learner for name, learner in learners.items() if name not in specs},
            train_df,
        ),
    ]
    boosted_scorers, other_scorers = map_concurrently(
        train_df.sparkSession, lambda fit_fn: fit_fn(), fit_fns
    )
    return {
        name: boosted_scorers[specs[name]] if name in specs else other_scorers[name]
        for name in learners
    }


@dataclass(frozen=True)
class Forest:
    """A random forest using Gini impurity, bootstrap sampling and sqrt feature subsampling at each split."""

    max_depth: int = 10
    n_trees: int = 100

    def fit(self, train_df: DataFrame) -> TreeScorer | ForestScorer:
        """Fit all trees together, level by level, using Spark ML for small datasets and binned rows otherwise."""
        if (
            self.max_depth > 0
            and (num_rows := train_df.count()) > MOST_ROWS_FOR_PLAIN_FOREST
        ):
            return grow_forest(train_df, num_rows, self.n_trees, self.max_depth, SEED)
        classifier = RandomForestClassifier(
            maxDepth=self.max_depth,
            numTrees=self.n_trees,
            featureSubsetStrategy="sqrt",
            cacheNodeIds=True,
            seed=SEED,
        )
        return _fit(classifier, train_df)


def truncate_ensemble(scorer: TreeScorer, n_trees: int) -> TreeScorer:
    """Return the boosted model truncated to its first ``n_trees`` trees, as if training had stopped early."""
    java_model = scorer.model._java_obj
    # Only the JVM class has a constructor that takes trees.
    truncated_model = GBTClassificationModel._new_java_obj(
        java_model.getClass().getName(),
        java_model.uid(),
        java_model.trees()[:n_trees],
        java_model.treeWeights()[:n_trees],
    )
    return TreeScorer(scorer.model._copyValues(GBTClassificationModel(truncated_model)))


GRADIENT_BOOSTING = Boosting(max_depth=3)
WIDE_BOOSTING = Boosting(max_depth=5, min_leaf_rows=20)
