"""ROC and precision-recall curves for DataFrames with a binary ``label`` and a numeric score."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthline.operators.ordering import with_running_sums

# Each class is summarised by 1,000 quantiles, which keeps TPR and FPR within 0.0006 of their exact values.
SKETCH_POINTS = 1_000
SKETCH_ACCURACY = 10_000


def count_by_threshold(
    df: DataFrame, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count positives and negatives at each distinct score, at or above it, and in total.

    The exact curves and AUC are computed from this result. Rows with a null score are excluded.
    """
    score_counts = (
        df.filter(F.isnotnull(score_col))
        .groupBy(*by, F.col(score_col).alias("threshold"))
        .agg(
            F.expr("count_if(label = 1) AS positives"),
            F.expr("count_if(label = 0) AS negatives"),
        )
    )
    return with_running_sums(
        score_counts, "threshold", ["positives", "negatives"], by=by, descending=True
    )


def roc_points(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the ROC point at each threshold from ``count_by_threshold``."""
    return counts.selectExpr(
        *by,
        "threshold",
        "running_positives AS true_positives",
        "running_negatives AS false_positives",
        "try_divide(running_positives, total_positives) AS tpr",
        "try_divide(running_negatives, total_negatives) AS fpr",
    )


def precision_recall(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return precision and recall at each threshold from ``count_by_threshold``."""
    return counts.selectExpr(
        *by,
        "threshold",
        "running_positives + running_negatives AS n_flagged",
        "running_positives AS true_positives",
        "try_divide(running_positives, running_positives + running_negatives) AS precision",
        "try_divide(running_positives, total_positives) AS recall",
    )


def roc_auc(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the exact ROC AUC from the output of ``count_by_threshold``; null if a class is absent.

    AUC is the fraction of positive-negative pairs in which the positive scores higher, with ties counting as half.
    """
    # Twice the Mann-Whitney U statistic. Use decimals because the pair count overflows 64 bits at a few billion rows.
    twice_u = F.expr(
        "sum(CAST(negatives AS decimal(18, 0)) * (2 * running_positives - positives))"
    )
    totals = counts.groupBy(*by).agg(
        F.expr("coalesce(sum(positives), 0) AS n_positive"),
        F.expr("coalesce(sum(negatives), 0) AS n_negative"),
        twice_u.cast("double").alias("twice_won"),
    )
    return totals.selectExpr(
        *by,
        "n_positive",
        "n_negative",
        "try_divide(twice_won, 2D * n_positive * n_negative) AS auc",
    )


def approx_roc(df: DataFrame, score_col: str) -> DataFrame:
    """Approximate the ROC curve at 1% FPR intervals, and its AUC, without sorting the input.

    A single pass builds a quantile sketch of each class's scores. The resulting curve has at most 2,000 points,
    so the unpartitioned windows are small. Returns no rows if a class is absent.
    """
    probabilities = ", ".join(
        str((i + 0.5) / SKETCH_POINTS) + "D" for i in range(SKETCH_POINTS)
    )
    sketches = df.groupBy("label").agg(
        F.percentile_approx(
            score_col, F.expr(f"array({probabilities})"), SKETCH_ACCURACY
        ).alias("scores")
    )
    steps = (
        sketches.select("label", F.explode("scores").alias("threshold"))
        .groupBy("threshold")
        .agg(
            F.expr("count_if(label = 0) AS width"),
            F.expr("count_if(label = 1) AS rise"),
        )
    )
    # Each threshold is one linear segment of the curve, ending at (x, y). Both axes are in units of sketch points.
    running_window = Window.orderBy(F.desc("threshold"))
    global_window = Window.partitionBy()
    segments = steps.withColumns(
        {
            "x": F.sum("width").over(running_window),
            "y": F.sum("rise").over(running_window),
        }
    ).withColumns(
        {
            "auc": F.sum(F.expr("width * (y - rise / 2)")).over(global_window)
            / SKETCH_POINTS**2,
            "has_positives": F.max("y").over(global_window) > 0,
        }
    )
    points_per_pct = SKETCH_POINTS // 100
    fpr_percents_expr = f"filter(sequence(1, 100), p -> x - width < p * {points_per_pct} AND p * {points_per_pct} <= x)"
    tpr_expr = (
        f"(y - rise * (x - fpr_percent * {points_per_pct}) / width) / {SKETCH_POINTS}"
    )
    return (
        segments.filter("has_positives")
        .selectExpr("*", f"explode({fpr_percents_expr}) AS fpr_percent")
        .selectExpr(
            "fpr_percent", f"if(fpr_percent = 100, 1D, {tpr_expr}) AS tpr", "auc"
        )
    )
