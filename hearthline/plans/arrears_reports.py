"""Arrears reports from the ledger: trends, durations, districts, the longest cases and approximate statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthline.functions.categories import fill_not_declared, postcode_district
from hearthline.functions.dates import month_start
from hearthline.operators.ordering import rank_top_n
from hearthline.operators.skew import find_hot_keys, spread_join
from hearthline.plans.ledger import (
    LONG_TERM_MONTHS,
    arrears_features,
    build_ledger_history,
    build_streak_events,
)
from hearthline.sources.tables import Tables, read_table, read_tables

# The relative rank error of the quantile sketch is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
# A HyperLogLog sketch with 2 ** 14 registers has a standard error of 0.8%.
SKETCH_BITS = 14


def monthly_trend(history: DataFrame) -> DataFrame:
    """Count the tenancies in, entering and leaving arrears per month, from ``build_monthly_history`` output."""
    in_arrears = F.col("streak_length") > 0
    was_in_arrears = F.col("was_active")
    return history.groupBy("month").agg(
        F.count("*").alias("n_tenancies"),
        F.count_if(in_arrears).alias("n_in_arrears"),
        (F.count_if(in_arrears) / F.count("*")).alias("arrears_rate"),
        F.sum(F.when(in_arrears, F.col("balance")).otherwise(0))
        .cast("decimal(22,2)")
        .alias("total_arrears"),
        F.count_if(in_arrears & ~was_in_arrears).alias("n_entered"),
        F.count_if(was_in_arrears & ~in_arrears).alias("n_cleared"),
        F.count_if(F.col("streak_length") >= LONG_TERM_MONTHS).alias("n_long_term"),
    )


def estimate_streak_survival(streaks: DataFrame) -> DataFrame:
    """Return the Kaplan-Meier survival curve for ``build_streak_events`` output, with ongoing streaks censored."""
    length_counts = streaks.groupBy("tenancy_type", "consec_months").agg(
        F.expr("count_if(ongoing = 0) AS n_ended"),
        F.expr("count_if(ongoing = 1) AS n_ongoing"),
    )
    window = Window.partitionBy("tenancy_type")
    n_at_risk = F.sum(F.expr("n_ended + n_ongoing")).over(
        window.orderBy(F.desc("consec_months"))
    )
    at_risk = length_counts.select(
        "tenancy_type",
        "consec_months",
        n_at_risk.alias("n_at_risk"),
        "n_ended",
        "n_ongoing",
    )
    survival = F.product(F.expr("1 - n_ended / n_at_risk")).over(
        window.orderBy("consec_months")
    )
    return at_risk.withColumn("survival", survival)


def count_arrears_by_district(tables: Tables) -> DataFrame:
    """Count tenancies and those in arrears per postcode district, using each tenancy's alphabetically first one."""
    addresses = tables["property_addresses"]
    holdings = tables["tenancy_holdings"].select("tenancy_ref", "property_ref")
    property_districts = addresses.groupBy("property_ref").agg(
        F.min(postcode_district("postcode")).alias("district")
    )
    joined = spread_join(
        holdings,
        property_districts,
        "property_ref",
        hot_left=find_hot_keys(holdings, "property_ref"),
    )
    tenancy_districts = joined.groupBy("tenancy_ref").agg(
        F.min("district").alias("district")
    )
    tenancies = arrears_features(build_ledger_history(tables["rent_ledger"])).join(
        tenancy_districts, "tenancy_ref", "left"
    )
    return tenancies.groupBy(
        F.coalesce("district", F.lit("unknown")).alias("district")
    ).agg(
        F.count("*").alias("n_tenancies"),
        F.sum("last_arrears_status").alias("n_in_arrears"),
        F.count_if(F.col("longterm_arrears_num") > 0).alias("n_long_term"),
        F.avg("last_arrears_status").alias("arrears_rate"),
    )


def rank_longest_arrears(history: DataFrame, count: int) -> DataFrame:
    """Rank the tenancies in arrears in the latest month of ``build_monthly_history`` output by streak length."""
    # Sorting by month first puts the latest month at the top, which avoids a separate scan to find it.
    sort_order = [
        F.desc("month"),
        F.desc("streak_length"),
        F.desc("balance"),
        "tenancy_ref",
    ]
    top_rows = rank_top_n(history, sort_order, count, "list_rank")
    in_latest_month = F.col("month") == F.max("month").over(Window.partitionBy())
    return (
        top_rows.withColumn("in_latest_month", in_latest_month)
        .filter("in_latest_month AND streak_length > 0")
        .selectExpr(
            "list_rank",
            "tenancy_ref",
            "streak_length AS consec_months",
            "streak_start AS arrears_since",
            "balance",
        )
    )


def estimate_debt_quantiles(ledger: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of positive balances per month and account kind."""
    groups = ledger.filter("balance > 0").groupBy(
        month_start("period").alias("month"),
        fill_not_declared("account_kind").alias("account_kind"),
    )
    quantiles = groups.agg(
        F.count("*").alias("n_rows"),
        F.percentile_approx("balance", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"),
    )
    return quantiles.selectExpr(
        "month", "account_kind", "n_rows", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
    )


def estimate_debtor_counts(ledger: DataFrame) -> DataFrame:
    """Estimate distinct tenancies with a positive balance per month, per year and overall from monthly HLL sketches."""
    monthly_sketches = (
        ledger.filter("tenancy_ref IS NOT NULL AND balance > 0")
        .groupBy(month_start("period").alias("month"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("tenancy_ref", SKETCH_BITS).alias("sketch"),
        )
    )
    spans = F.array(
        F.date_format("month", "yyyy-MM"), F.date_format("month", "yyyy"), F.lit("all")
    )
    return (
        monthly_sketches.withColumn("span", F.explode(spans))
        .groupBy("span")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_tenancies"),
        )
    )


def arrears_monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report monthly counts of tenancies in, entering and leaving arrears, and the total owed."""
    return monthly_trend(
        build_ledger_history(read_table(spark, source_dir, "rent_ledger"))
    )


def arrears_streak_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate how long arrears last for weekly and monthly tenancies, treating ongoing streaks as censored."""
    return estimate_streak_survival(
        build_streak_events(
            build_ledger_history(read_table(spark, source_dir, "rent_ledger"))
        )
    )


def arrears_by_postcode_district(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report arrears counts and rates by postcode district."""
    return count_arrears_by_district(
        read_tables(
            spark, source_dir, "rent_ledger", "tenancy_holdings", "property_addresses"
        )
    )


def longest_current_arrears(
    spark: SparkSession, source_dir: str, *, count: int = 100
) -> DataFrame:
    """List the tenancies that have been in arrears longest as of the ledger's latest month."""
    return rank_longest_arrears(
        build_ledger_history(read_table(spark, source_dir, "rent_ledger")), count
    )


def approx_arrears_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of the amounts owed, per month and account kind."""
    return estimate_debt_quantiles(read_table(spark, source_dir, "rent_ledger"))


def approx_tenancies_in_arrears(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate how many distinct tenancies owed rent at some point in each month, each year and overall."""
    return estimate_debtor_counts(read_table(spark, source_dir, "rent_ledger"))
