"""Monthly balances, arrears streaks and per-tenancy payment history derived from the rent ledger.

The ledger is aggregated to one row per account and month, and then per tenancy and month, before any
per-tenancy window is applied. Tenancies with many accounts therefore do not skew the window partitions.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthline.functions.categories import flag
from hearthline.functions.dates import month_start, week_start
from hearthline.operators.streaks import with_streaks
from hearthline.session import materialise
from hearthline.sources.outputs import Outputs
from hearthline.sources.tables import read_table

LONG_TERM_MONTHS = 6
RENT_ACCOUNT = "REN"
# A tenancy is in arrears when it owes more than this many pounds.
ARREARS_THRESHOLD = Decimal(0)
# Entry ids below this leave five bits of a signed 64-bit integer free, enough for the day of the month.
PACKABLE_ID_LIMIT = 2**58
IS_UNPACKABLE = f"entry_id < 0 OR entry_id >= {PACKABLE_ID_LIMIT}"


def recency(entries: DataFrame, start_col: str) -> str:
    """Return a SQL sort key on period, then entry id, within the month or week beginning at ``start_col``.

    A single numeric key lets Spark use hash aggregation instead of sort aggregation, so both values are packed
    into one integer when the ids fit. The id range check is served by Parquet statistics.
    """
    if entries.filter(IS_UNPACKABLE).count():
        return "struct(period, entry_id)"
    return f"datediff(period, {start_col}) * {PACKABLE_ID_LIMIT} + entry_id"


def _latest_entry_aggs(
    entries: DataFrame, start_col: str, recency_key: str | None = None
) -> list[Column]:
    recency_key = recency_key or recency(entries, start_col)
    return [
        F.expr(f"max_by({name}, {recency_key}) AS {name}")
        for name in ("period", "entry_id", "balance")
    ]


def usable_entries(ledger: DataFrame) -> DataFrame:
    """Return entries with a non-null tenancy and balance, adding ``month`` and ``is_weekly``."""
    return ledger.filter("tenancy_ref IS NOT NULL AND balance IS NOT NULL").select(
        "tenancy_ref",
        "account_number",
        month_start("period").alias("month"),
        "period",
        "entry_id",
        "balance",
        F.col("account_kind").eqNullSafe("weekly").alias("is_weekly"),
    )


def get_affected_tenancies(entries: DataFrame) -> DataFrame:
    """Return one row per tenancy in ``usable_entries``, with an unpackable ``entry_id`` if it has one.

    ``recency`` can check this result instead of a micro-batch, which has no statistics and would need
    a full scan.
    """
    return entries.groupBy("tenancy_ref").agg(
        F.expr(f"max(entry_id) FILTER (WHERE {IS_UNPACKABLE}) AS entry_id")
    )


def closing_balances(entries: DataFrame, recency_key: str | None = None) -> DataFrame:
    """Deduplicate ``usable_entries`` to the latest entry per account and month.

    ``recency_key`` is an optional precomputed result of ``recency``. The output keeps the input
    columns, so existing closing balances can be unioned with new entries and deduplicated again.
    """
    account_months = entries.groupBy("account_number", "tenancy_ref", "month")
    balances = account_months.agg(
        *_latest_entry_aggs(entries, "month", recency_key),
        F.bool_or("is_weekly").alias("is_weekly"),
    )
    return balances.select(*entries.columns)


def build_monthly_history(
    closing_balances: DataFrame, arrears_limit: Decimal = ARREARS_THRESHOLD
) -> DataFrame:
    """Sum closing balances per tenancy and month, and add the arrears streak columns."""
    monthly_balances = closing_balances.groupBy("tenancy_ref", "month").agg(
        F.sum("balance").alias("balance"), F.bool_or("is_weekly").alias("is_weekly")
    )
    return with_streaks(
        monthly_balances,
        "tenancy_ref",
        "month",
        "month",
        F.col("balance") > arrears_limit,
    )


def build_ledger_history(
    ledger: DataFrame, arrears_limit: Decimal = ARREARS_THRESHOLD
) -> DataFrame:
    """Build the monthly history from a full ledger."""
    return build_monthly_history(
        closing_balances(usable_entries(ledger)), arrears_limit
    )


def tenancy_type(is_weekly: Column) -> Column:
    """Classify a tenancy as weekly if any of its entries is weekly, otherwise as monthly."""
    return F.when(is_weekly, "weekly").otherwise("monthly").alias("tenancy_type")


def build_streak_events(history: DataFrame) -> DataFrame:
    """Return one row per streak in the monthly history, flagged as ongoing if it reaches the tenancy's last month."""
    tenancy_window = Window.partitionBy("tenancy_ref")
    tenancy_months = history.withColumns(
        {
            "last_month": F.max("month").over(tenancy_window),
            "ever_weekly": F.bool_or("is_weekly").over(tenancy_window),
        }
    )
    return (
        tenancy_months.filter("streak_length > 0")
        .groupBy("tenancy_ref", F.col("streak_start").alias("dates_arrears"))
        .agg(
            F.max("streak_length").alias("consec_months"),
            F.min_by("balance", "month").alias("opening_balance"),
            F.max("balance").alias("peak_balance"),
            F.max(flag(F.col("month") == F.col("last_month"))).alias("ongoing"),
            tenancy_type(F.bool_or("ever_weekly")),
        )
    )


def arrears_features(
    history: DataFrame, long_term_months: int = LONG_TERM_MONTHS
) -> DataFrame:
    """Aggregate the monthly history into one row of payment-history features per tenancy."""
    if long_term_months < 1:
        raise ValueError(
            f"a long-term streak lasts at least one month, not {long_term_months}"
        )
    streak_length = F.col("streak_length")
    current_length = F.max_by(streak_length, "month")
    return history.groupBy("tenancy_ref").agg(
        tenancy_type(F.bool_or("is_weekly")),
        F.count("*").cast("int").alias("total_months"),
        (100 * F.count_if(streak_length > 0) / F.count("*")).alias(
            "percentage_in_arrears"
        ),
        F.max(streak_length).alias("max_consec_months"),
        F.count_if(streak_length == long_term_months)
        .cast("int")
        .alias("longterm_arrears_num"),
        current_length.alias("current_arrears_length"),
        flag(current_length > 0).alias("last_arrears_status"),
    )


def weekly_entries(ledger: DataFrame) -> DataFrame:
    """Return weekly-account entries with a non-null balance, adding ``week_start`` (Monday)."""
    entries = ledger.filter("account_kind = 'weekly' AND balance IS NOT NULL")
    return entries.select(
        "account_number",
        week_start("period").alias("week_start"),
        "period",
        "entry_id",
        "balance",
    )


def get_weekly_balances(entries: DataFrame) -> DataFrame:
    """Deduplicate ``weekly_entries`` output to the latest entry per account and week, keeping its columns."""
    return entries.groupBy("account_number", "week_start").agg(
        *_latest_entry_aggs(entries, "week_start")
    )


def find_weekly_streaks(ledger: DataFrame) -> DataFrame:
    """Return one row per run of consecutive weeks in which a weekly account was in arrears."""
    arrears_weeks = get_weekly_balances(weekly_entries(ledger)).filter("balance > 0")
    streak_weeks = with_streaks(
        arrears_weeks, "account_number", "week_start", "week", F.lit(True)
    )
    return streak_weeks.groupBy(
        "account_number", F.col("streak_start").alias("first_week")
    ).agg(
        F.max("week_start").alias("last_week"),
        F.max("streak_length").alias("consec_weeks"),
        F.max("balance").alias("peak_balance"),
    )


def arrears_streak_events(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    arrears_limit: Decimal = ARREARS_THRESHOLD,
) -> DataFrame:
    """Find every arrears streak in the ledger.

    Writes ``monthly_events`` and ``weekly_events`` as CSV, overwriting any previous output.
    """
    events = materialise(
        build_streak_events(
            build_ledger_history(
                read_table(spark, source_dir, "rent_ledger"), arrears_limit
            )
        )
    )
    Outputs(spark, output_dir, "arrears_streak_events").csvs(
        monthly_events=events.filter("tenancy_type = 'monthly'"),
        weekly_events=events.filter("tenancy_type = 'weekly'"),
    )
    return events


def tenancy_arrears_features(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    arrears_limit: Decimal = ARREARS_THRESHOLD,
    long_term_months: int = LONG_TERM_MONTHS,
) -> DataFrame:
    """Summarise each tenancy's payment history into the features and latest arrears status used by the models.

    Writes ``arrears_features`` as CSV.
    """
    history = build_ledger_history(
        read_table(spark, source_dir, "rent_ledger"), arrears_limit
    )
    writer = Outputs(spark, output_dir, "tenancy_arrears_features")
    return writer.export(
        "arrears_features", arrears_features(history, long_term_months)
    )


def weekly_account_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find arrears streaks at weekly granularity, including short ones that month-end balances miss."""
    return find_weekly_streaks(read_table(spark, source_dir, "rent_ledger"))
