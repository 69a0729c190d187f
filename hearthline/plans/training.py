"""Training, persistence and scoring for the two boosted arrears models."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline import __version__
from hearthline.models.base import MAX_CONCURRENT_FITS, repartition_small_input
from hearthline.models.features import FEATURES, ROW_KEYS, label, prepare_features
from hearthline.models.risk_model import (
    RiskModel,
    encode_and_split,
    split_labelled_rows,
)
from hearthline.models.trees import GRADIENT_BOOSTING, WIDE_BOOSTING, Boosting
from hearthline.models.validation import fold_measures, folded_set, out_of_fold_scores
from hearthline.operators.columns import union_by_name
from hearthline.operators.curves import roc_auc, roc_points, count_by_threshold
from hearthline.operators.metrics import error_rates
from hearthline.operators.ordering import rank_top_n
from hearthline.operators.splits import NUM_FOLDS
from hearthline.plans.modelling_file import read_modelling_file
from hearthline.session import map_concurrently, materialise, get_shared_folder
from hearthline.sources.files import compute_fingerprint
from hearthline.sources.outputs import Outputs
from hearthline.sources.tables import read_table, table_path
from hearthline.sources.versions import VersionedOutput, resolve_current_path

BOOSTED_MODELS = {
    "gradient_boosting": GRADIENT_BOOSTING,
    "wide_boosting": WIDE_BOOSTING,
}


def _get_key_columns(df: DataFrame) -> list[str]:
    return [name for name in ROW_KEYS if name in df.columns]


def train(
    spark: SparkSession,
    input_path: str,
    result_path: str | None,
    model_path: str,
    learner: Boosting,
    features: Sequence[str] = FEATURES,
    most_rows: int | None = None,
) -> DataFrame:
    """Fit a model on the training tenancies of a modelling file, publish it, and score all labelled rows.

    Writes ``test_scores`` and ``roc_points`` as CSV, quarantines ``unlabelled_rows``, and reports their
    count and the test AUC. ``prepared_features`` is written once and reused for fitting and scoring.

    Boosting scans the training data once per tree level. If that is too expensive, set ``most_rows`` to cap the
    training set by sampling; by default all training rows are used. Sampling does not affect which rows are scored.
    """
    writer = Outputs(spark, result_path, "train")
    df = read_modelling_file(spark, input_path, writer)
    prepared = writer.table(
        "prepared_features", prepare_features(repartition_small_input(df), features)
    )
    model = RiskModel.fit_prepared(prepared, learner, features, most_rows)
    with VersionedOutput(spark, model_path).publish() as folder:
        model.save(spark, folder)

    scored = materialise(split_labelled_rows(model.score_prepared(prepared)))
    test_scores = scored.filter(F.col("split") == "test").drop("split")
    threshold_counts = materialise(count_by_threshold(test_scores, "probability"))
    writer.csvs(test_scores=test_scores, roc_points=roc_points(threshold_counts))
    unlabelled = writer.table("unlabelled_rows", df.filter(label().isNull()))
    writer.report(
        model=folder,
        unlabelled_rows=unlabelled.count(),
        test_auc=roc_auc(threshold_counts).first().auc,
    )
    return scored.select(
        *_get_key_columns(df), "split", "label", "probability", "prediction"
    )


def predict(
    spark: SparkSession, input_path: str, result_path: str | None, model_path: str
) -> DataFrame:
    """Score every row of a modelling file, labelled or not, with a saved model. Writes ``scores`` as CSV."""
    writer = Outputs(spark, result_path, "prediction")
    loaders = [
        lambda: read_modelling_file(spark, input_path, writer, needs_status=False),
        lambda: RiskModel.load(spark, resolve_current_path(spark, model_path)),
    ]
    df, model = map_concurrently(spark, lambda loader: loader(), loaders)
    scored = writer.export(
        "scores", model.score(repartition_small_input(df)).drop("label")
    )
    return scored.select(*_get_key_columns(df), "probability", "prediction")


def run_model(
    spark: SparkSession,
    input_path: str,
    result_path: str | None,
    model_path: str,
    mode: Literal["train", "prediction"],
    *,
    model: str = "wide_boosting",
    features: Sequence[str] = FEATURES,
    most_rows: int | None = None,
) -> DataFrame:
    """Train a boosted model on a modelling file, or score the file with a saved model."""
    if mode == "train":
        return train(
            spark,
            input_path,
            result_path,
            model_path,
            BOOSTED_MODELS[model],
            features,
            most_rows,
        )
    if mode == "prediction":
        return predict(spark, input_path, result_path, model_path)
    raise ValueError(f"the mode must be 'train' or 'prediction', not {mode!r}")


def default_model_path(spark: SparkSession, source_dir: str, model: str) -> str:
    """Return the named model's default path for a source folder, keyed by a fingerprint of its input and settings."""
    input_paths = [table_path(source_dir, "modelling_table")]
    digest = compute_fingerprint(
        spark, input_paths, BOOSTED_MODELS[model], FEATURES, __version__
    )
    return f"{get_shared_folder(spark)}/hearthline/models/{model}-{digest}"


def _train_on_source(
    spark: SparkSession, source_dir: str, output_dir: str | None, model: str
) -> DataFrame:
    model_path = default_model_path(spark, source_dir, model)
    return run_model(
        spark,
        table_path(source_dir, "modelling_table"),
        output_dir,
        model_path,
        "train",
        model=model,
    )


def get_or_train_model_folder(spark: SparkSession, source_dir: str, model: str) -> str:
    """Return the folder of the named model for a source folder, training it first if none is saved."""
    versions = VersionedOutput(spark, default_model_path(spark, source_dir, model))
    if versions.latest() is None:
        _train_on_source(spark, source_dir, None, model)
    return versions.latest()


def _predict_on_source(
    spark: SparkSession, source_dir: str, output_dir: str | None, model: str
) -> DataFrame:
    model_folder = get_or_train_model_folder(spark, source_dir, model)
    return run_model(
        spark,
        table_path(source_dir, "modelling_table"),
        output_dir,
        model_folder,
        "prediction",
    )


def gradient_boosting_train(
    spark: SparkSession, source_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Train the shallow boosted-tree arrears model on the modelling table, save it and score the labelled rows."""
    return _train_on_source(spark, source_dir, output_dir, "gradient_boosting")


def gradient_boosting_predict(
    spark: SparkSession, source_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Score the whole modelling table with the saved shallow model."""
    return _predict_on_source(spark, source_dir, output_dir, "gradient_boosting")


def wide_boosting_train(
    spark: SparkSession, source_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Train the final arrears model (boosted trees with many leaves), save it and score the labelled rows."""
    return _train_on_source(spark, source_dir, output_dir, "wide_boosting")


def wide_boosting_predict(
    spark: SparkSession, source_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Score the whole modelling table with the saved final model."""
    return _predict_on_source(spark, source_dir, output_dir, "wide_boosting")


def boosting_train_validation(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    folds: int = NUM_FOLDS,
    parallelism: int = MAX_CONCURRENT_FITS,
) -> DataFrame:
    """Compare each saved boosted model's test accuracy with cross-validation accuracy within the test set.

    Any model not yet saved is trained first. Writes per-fold row counts and accuracy to the ``fold_accuracy`` CSV.
    """
    df = read_table(spark, source_dir, "modelling_table")

    def score_test_set(model_name: str) -> DataFrame:
        scored = RiskModel.load(
            spark, get_or_train_model_folder(spark, source_dir, model_name)
        ).score(repartition_small_input(df))
        return (
            split_labelled_rows(scored)
            .filter("split = 'test'")
            .withColumn("model", F.lit(model_name))
        )

    test_metrics = error_rates(
        union_by_name(
            map_concurrently(spark, score_test_set, BOOSTED_MODELS, parallelism)
        ),
        ["model"],
    )
    test_folds = folded_set(encode_and_split(df)[1].filter("split = 'test'"), folds)
    fold_metrics = fold_measures(
        out_of_fold_scores(test_folds, BOOSTED_MODELS, parallelism)
    )
    writer = Outputs(spark, output_dir, "boosting_train_validation")
    fold_accuracy = writer.export(
        "fold_accuracy", fold_metrics.select("model", "fold", "n_rows", "accuracy")
    )
    cv_accuracy = fold_accuracy.groupBy("model").agg(
        F.avg("accuracy").alias("cv_accuracy")
    )
    return test_metrics.selectExpr(
        "model", "n_rows AS n_test", "accuracy AS test_accuracy"
    ).join(cv_accuracy, "model")


def boosting_feature_importance(
    spark: SparkSession, source_dir: str, *, model_path: str = ""
) -> DataFrame:
    """Rank the final model's features by importance.

    The model is fitted on the modelling table, unless ``model_path`` points to a saved model.
    """
    if model_path:
        model = RiskModel.load(spark, resolve_current_path(spark, model_path))
    else:
        model = RiskModel.fit(
            read_table(spark, source_dir, "modelling_table"),
            BOOSTED_MODELS["wide_boosting"],
        )
    importances = model.importances()
    df = spark.createDataFrame(
        list(importances.items()), "feature string, importance double"
    )
    return rank_top_n(
        df, [F.desc("importance"), "feature"], len(importances), "importance_rank"
    )
