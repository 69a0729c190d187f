"""Arrears forecasting from the ledger: monthly point-in-time features and an out-of-time backtest."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthline.functions.categories import flag
from hearthline.models.base import Learner, prediction, prepare_training_set
from hearthline.models.features import Encoder
from hearthline.models.trees import WIDE_BOOSTING
from hearthline.operators.curves import roc_auc, count_by_threshold
from hearthline.plans.ledger import LONG_TERM_MONTHS, build_ledger_history, tenancy_type
from hearthline.session import materialise_columns
from hearthline.sources.outputs import Outputs
from hearthline.sources.tables import read_table

HORIZON_MONTHS = 3
HISTORY_FEATURES = (
    "tenancy_type",
    "total_months",
    "percentage_in_arrears",
    "max_consec_months",
    "longterm_arrears_num",
    "current_arrears_length",
)


def build_history_snapshots(
    history: DataFrame, horizon_months: int = HORIZON_MONTHS
) -> DataFrame:
    """Build point-in-time features for each month in the ``build_monthly_history`` output.

    ``label`` is the arrears status ``horizon_months`` later, or null if the tenancy has no balance that month.
    Each tenancy has one row per month, so window partitions stay small.
    """
    tenancy_window = Window.partitionBy("tenancy_ref").orderBy("month_number")
    running_window = tenancy_window.rowsBetween(Window.unboundedPreceding, 0)
    streak_length = F.col("streak_length")
    total_months = F.count("*").over(running_window)
    return history.withColumn(
        "month_number", 12 * F.year("month") + F.month("month")
    ).select(
        "tenancy_ref",
        "month",
        tenancy_type(F.bool_or("is_weekly").over(running_window)),
        total_months.cast("int").alias("total_months"),
        (100 * F.count_if(streak_length > 0).over(running_window) / total_months).alias(
            "percentage_in_arrears"
        ),
        F.max(streak_length).over(running_window).alias("max_consec_months"),
        F.count_if(streak_length == LONG_TERM_MONTHS)
        .over(running_window)
        .cast("int")
        .alias("longterm_arrears_num"),
        streak_length.alias("current_arrears_length"),
        F.max(flag(streak_length > 0))
        .over(tenancy_window.rangeBetween(horizon_months, horizon_months))
        .alias("label"),
    )


def backtest(
    snapshots: DataFrame, forecast_month: date, horizon_months: int, learner: Learner
) -> DataFrame:
    """Train a model and score the snapshots of the forecast month and the test month, ``horizon_months`` earlier.

    To avoid leakage, training uses only snapshots whose labels are observed in or before the test month.
    """
    month = F.col("month")
    forecast_start = F.lit(forecast_month.replace(day=1))
    test_month, train_cutoff = (
        F.add_months(forecast_start, -steps * horizon_months) for steps in (1, 2)
    )
    train_df = snapshots.filter(F.isnotnull("label") & (month <= train_cutoff))
    if train_df.select("label").distinct().count() < 2:
        raise ValueError("both labels must occur in the months to learn from")
    encoder = Encoder.fit(train_df, HISTORY_FEATURES)
    model = learner.fit(prepare_training_set(encoder.with_vector(train_df)))
    split = F.when(month == test_month, "test").otherwise("forecast").alias("split")
    scored = model.score(
        encoder.with_vector(snapshots.filter(month.isin(test_month, forecast_start)))
    )
    return scored.select(
        "tenancy_ref", "month", split, "label", "probability", prediction()
    )


def arrears_history_snapshots(
    spark: SparkSession, source_dir: str, *, horizon_months: int = HORIZON_MONTHS
) -> DataFrame:
    """Return monthly arrears feature snapshots per tenancy, labelled with its status ``horizon_months`` later."""
    return build_history_snapshots(
        build_ledger_history(read_table(spark, source_dir, "rent_ledger")),
        horizon_months,
    )


def arrears_forecast_backtest(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    forecast_month: date = date(2018, 3, 1),
    horizon_months: int = HORIZON_MONTHS,
    learner: Learner = WIDE_BOOSTING,
) -> DataFrame:
    """Forecast which tenancies will be in arrears in ``horizon_months``, and evaluate on a holdout month.

    Writes the ``forecast`` as CSV, and reports the accuracy and AUC on the labelled rows of the test month.
    """
    history = arrears_history_snapshots(
        spark, source_dir, horizon_months=horizon_months
    )
    snapshots = materialise_columns(history, "history_snapshots")
    writer = Outputs(spark, output_dir, "arrears_forecast_backtest")
    scores = writer.table(
        "scores", backtest(snapshots, forecast_month, horizon_months, learner)
    )
    writer.csv("forecast", scores.filter("split = 'forecast'"))
    test_scores = scores.filter("split = 'test' AND label IS NOT NULL")
    row_count, accuracy = test_scores.selectExpr(
        "count(*)", "avg(int(label = prediction))"
    ).first()
    auc = roc_auc(count_by_threshold(test_scores, "probability")).first().auc
    writer.report(test_rows=row_count, test_accuracy=accuracy, test_auc=auc)
    return scores
