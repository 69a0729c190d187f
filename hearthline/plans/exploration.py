"""Exploratory analysis of the modelling table: features, distributions, drift and correlations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.models.features import (
    FEATURES,
    ROW_KEYS,
    Encoder,
    nonzero_entries,
    prepare_features,
)
from hearthline.models.linear import feature_summaries
from hearthline.operators.columns import numeric_columns, text_columns, union_by_name
from hearthline.operators.encoding import build_category_table, collect_vocabulary
from hearthline.operators.moments import correlation_pairs, top_correlated_pairs
from hearthline.operators.profiles import describe_categorical, describe_numeric
from hearthline.session import materialise
from hearthline.sources.outputs import Outputs
from hearthline.sources.tables import read_table

TOP_N_BY_VARIANT = {"pairwise": 100, "zero_filled": 10}


def _count_by_category(prepared: DataFrame, conditions: Mapping[str, str]) -> DataFrame:
    """Count rows matching each named condition per feature and category, with feature totals as ``all_<name>``."""
    flagged = prepared.selectExpr(
        *text_columns(prepared),
        *[f"{expr} AS {name}" for name, expr in conditions.items()],
    )
    category_counts = (
        flagged.unpivot(list(conditions), None, "column_name", "category")
        .groupBy("column_name", "category")
        .agg(*[F.count_if(name).alias(name) for name in conditions])
    )
    totals = category_counts.groupBy("column_name").agg(
        *[F.sum(name).alias(f"all_{name}") for name in conditions]
    )
    # The totals have only one row per feature, so they are safe to broadcast.
    return category_counts.join(F.broadcast(totals), "column_name")


def compute_vocabulary_drift(
    prepared: DataFrame, scoring_filter: str = "current_tenancy = 1"
) -> DataFrame:
    """Compare category frequencies between rows matching ``scoring_filter`` and the remaining training rows."""
    return _count_by_category(
        prepared, {"n_fitting": f"NOT ({scoring_filter})", "n_scoring": scoring_filter}
    ).selectExpr(
        "column_name",
        "category",
        "n_fitting",
        "n_scoring",
        "try_divide(n_fitting, all_n_fitting) AS fitting_share",
        "try_divide(n_scoring, all_n_scoring) AS scoring_share",
        "CASE WHEN n_fitting = 0 THEN 'unseen' WHEN n_scoring = 0 THEN 'absent' ELSE 'both' END AS status",
    )


def compute_category_rates(prepared: DataFrame) -> DataFrame:
    """Compute the arrears rate of labelled rows per category, and its lift over the overall rate."""
    labelled = prepared.filter(F.isnotnull("label"))
    return _count_by_category(
        labelled, {"n_rows": "true", "n_in_arrears": "label = 1"}
    ).selectExpr(
        "column_name",
        "category",
        "n_rows",
        "n_in_arrears",
        "n_in_arrears / n_rows AS arrears_rate",
        "try_divide(n_in_arrears / n_rows, all_n_in_arrears / all_n_rows) AS lift",
    )


def compute_feature_correlations(
    modelling_df: DataFrame, features: Sequence[str], variants: Sequence[str]
) -> DataFrame:
    """Return the ``correlation_pairs`` of the encoded features and the label."""
    prepared = prepare_features(modelling_df, features, numeric_gaps="null")
    encoder = Encoder.fit(prepared, features)
    encoded = F.transform(
        vector_to_array(F.col("features")), lambda value: F.nanvl(value, F.lit(None))
    )
    variables = F.concat(encoded, F.array(F.col("label").cast("double")))
    return correlation_pairs(
        encoder.with_vector(prepared), variables, [*encoder.names, "label"], variants
    )


def model_feature_table(
    spark: SparkSession, source_dir: str, *, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Prepare model features: merge the disability flags, drop ethnic origin, fill nulls and bin category codes."""
    return prepare_features(read_table(spark, source_dir, "modelling_table"), features)


def model_design_matrix(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Encode the prepared features and return the nonzero entries as (row_no, feature, value).

    Writes ``design_matrix`` with one column per encoded feature, and the ``vocabulary`` table for later scoring.
    """
    prepared = model_feature_table(spark, source_dir, features=features)
    writer = Outputs(spark, output_dir, "model_design_matrix")
    feature_df = prepared.select(*features)
    categories = writer.table(
        "vocabulary", build_category_table(feature_df, text_columns(feature_df))
    )
    encoder = Encoder(
        numeric_columns(feature_df),
        collect_vocabulary(categories, text_columns(feature_df)),
    )
    writer.table("design_matrix", encoder.wide(prepared, [*ROW_KEYS, "label"]))
    return nonzero_entries(prepared, features, categories, "row_no")


def scoring_vocabulary_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag categories that occur only in former tenancies (training set) or only in current ones (scoring set)."""
    return compute_vocabulary_drift(model_feature_table(spark, source_dir))


def arrears_rate_by_category(
    spark: SparkSession, source_dir: str, *, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute the arrears rate by category for each categorical feature."""
    return compute_category_rates(
        model_feature_table(spark, source_dir, features=features)
    )


def feature_moments_by_label(
    spark: SparkSession, source_dir: str, *, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute each encoded feature's mean and variance per label, the parameters that naive Bayes fits."""
    prepared = model_feature_table(spark, source_dir, features=features)
    encoder = Encoder.fit(prepared, features)
    labelled = encoder.with_vector(prepared.filter(F.isnotnull("label")))
    stats = F.arrays_zip(
        *[vector_to_array(F.col(name)).alias(name) for name in ("mean", "variance")]
    )
    moments = feature_summaries(labelled, F.col("label")).select(
        "group", "count", F.posexplode(stats)
    )
    return moments.withColumn("feature", F.get(F.lit(encoder.names), "pos")).selectExpr(
        "feature",
        "group AS label",
        "count AS n_rows",
        "col.mean",
        "col.variance * (count - 1) / count AS variance",
    )


def numeric_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the modelling table's numeric columns: null count, mean, stddev, min, max and exact quartiles."""
    modelling_df = read_table(spark, source_dir, "modelling_table").drop(*ROW_KEYS)
    return describe_numeric(modelling_df, numeric_columns(modelling_df))


def categorical_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the modelling table's categorical columns: null count, cardinality and mode."""
    modelling_df = read_table(spark, source_dir, "modelling_table")
    return describe_categorical(modelling_df, text_columns(modelling_df))


def feature_correlation_matrix(
    spark: SparkSession, source_dir: str, *, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute correlations among the encoded features and the label, using pairwise-complete rows."""
    modelling_df = read_table(spark, source_dir, "modelling_table")
    return compute_feature_correlations(modelling_df, features, ["pairwise"]).drop(
        "variant"
    )


def top_feature_correlations(
    spark: SparkSession,
    source_dir: str,
    *,
    features: Sequence[str] = FEATURES,
    top_n_by_variant: Mapping[str, int] = TOP_N_BY_VARIANT,
) -> DataFrame:
    """Return the most strongly correlated pairs per null-handling variant: pairwise deletion and zero filling."""
    pairs = materialise(
        compute_feature_correlations(
            read_table(spark, source_dir, "modelling_table"),
            features,
            list(top_n_by_variant),
        )
    )
    return union_by_name(
        top_correlated_pairs(pairs.filter(F.col("variant") == variant), top_n)
        for variant, top_n in top_n_by_variant.items()
    )
