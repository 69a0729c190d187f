"""Occupancy over time: household sizes, the monthly census, and tenancies linked by shared residents."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.functions.dates import DAYS_PER_YEAR
from hearthline.operators.columns import union_by_name
from hearthline.operators.components import connected_components
from hearthline.operators.intervals import (
    find_hot_span_keys,
    deltas_to_spans,
    join_days_to_spans,
    spans_to_deltas,
    totals_as_of,
    remove_overlaps,
)
from hearthline.operators.skew import find_hot_keys, spread_join
from hearthline.plans.households import read_stays
from hearthline.session import materialise
from hearthline.sources.tables import read_table

# The date the source tables were extracted. Open-ended stays are known to last until this date.
EXTRACT_DATE = date(2018, 4, 20)
FIRST_CENSUS_DATE = date(2011, 1, 1)
RESIDENT_KEYS = ("tcy_refno", "person_ref")
AGE_MEASURES = ("num_children", "num_adults", "num_oaps", "adult_birth_days")


@dataclass(frozen=True)
class AgeThresholds:
    """Age thresholds in years. Residents under ``adult`` are children; adults over ``pensioner`` are also pensioners."""

    adult: float = 18
    pensioner: float = 65


def build_stay_intervals(stays: DataFrame, as_of: date) -> DataFrame:
    """Add each stay's date interval, excluding the move-in and move-out dates. Open-ended stays end at ``as_of``."""
    closed = stays.withColumn(
        "move_out_date", F.coalesce("move_out_date", F.lit(as_of))
    )
    intervals = closed.withColumns(
        {
            "first_day": F.date_add("move_in_date", 1),
            "last_day": F.date_sub("move_out_date", 1),
        }
    )
    return intervals.filter("tcy_refno IS NOT NULL AND first_day <= last_day")


def merge_resident_intervals(intervals: DataFrame, *person_columns: str) -> DataFrame:
    """Remove overlaps from ``build_stay_intervals`` output so each person counts once per tenancy and day."""
    return remove_overlaps(
        intervals.select(*RESIDENT_KEYS, "first_day", "last_day", *person_columns),
        RESIDENT_KEYS,
    )


def split_by_age(intervals: DataFrame, thresholds: AgeThresholds) -> DataFrame:
    """Split each interval at the adult and pensioner age thresholds, and add the ``AGE_MEASURES``.

    All measures are constant within a segment, so they can be summed over time like any other count.
    """
    days_to_adult = math.ceil(thresholds.adult * DAYS_PER_YEAR)
    days_to_pensioner = max(
        days_to_adult, math.floor(thresholds.pensioner * DAYS_PER_YEAR) + 1
    )
    adult_from, pensioner_from = (
        f"date_add(date_of_birth, {days})"
        for days in (days_to_adult, days_to_pensioner)
    )
    segments = intervals.selectExpr(
        "* EXCEPT (first_day, last_day)",
        f"""stack(3,
            first_day, least(last_day, {adult_from} - 1), 1, 0, 0,
            greatest(first_day, {adult_from}), least(last_day, {pensioner_from} - 1), 0, 1, 0,
            greatest(first_day, {pensioner_from}), last_day, 0, 1, 1
        ) AS (first_day, last_day, num_children, num_adults, num_oaps)""",
    )
    return segments.withColumn(
        "adult_birth_days", F.col("num_adults") * F.unix_date("date_of_birth")
    )


def mean_adult_age(date_col: str) -> Column:
    """Return the mean adult age on ``date_col`` from the summed ``AGE_MEASURES``, or null if there are no adults."""
    total_age_days = F.col("num_adults") * F.unix_date(date_col) - F.col(
        "adult_birth_days"
    )
    return F.try_divide(total_age_days, "num_adults") / DAYS_PER_YEAR


def build_household_size_timeline(
    stays: DataFrame, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Return each tenancy's maximal date intervals with a constant number of distinct residents."""
    residents = merge_resident_intervals(build_stay_intervals(stays, as_of)).withColumn(
        "n_residents", F.lit(1)
    )
    return deltas_to_spans(
        spans_to_deltas(residents, ["tcy_refno"], ["n_residents"]),
        ["tcy_refno"],
        "n_residents",
    )


def compute_resident_census(
    stays: DataFrame,
    first_census: date = FIRST_CENSUS_DATE,
    as_of: date = EXTRACT_DATE,
    thresholds: AgeThresholds = AgeThresholds(),
) -> DataFrame:
    """Count occupied tenancies and their residents by age, monthly from ``first_census`` to ``as_of``."""
    residents = materialise(
        merge_resident_intervals(build_stay_intervals(stays, as_of), "date_of_birth")
    )
    occupied_intervals = remove_overlaps(
        residents.select("tcy_refno", "first_day", "last_day"), ["tcy_refno"]
    )
    deltas = union_by_name(
        [
            spans_to_deltas(
                occupied_intervals.withColumn("n_households", F.lit(1)),
                [],
                ["n_households"],
            ),
            spans_to_deltas(split_by_age(residents, thresholds), [], AGE_MEASURES),
        ]
    )
    census_dates = stays.sparkSession.sql(
        "SELECT explode(sequence(:first, :last, INTERVAL 1 MONTH)) AS census_date",
        {"first": first_census, "last": as_of},
    )
    totals = totals_as_of(census_dates, deltas, [], "census_date")
    return totals.withColumn("avg_adult_age", mean_adult_age("census_date")).drop(
        "adult_birth_days"
    )


def find_overlapping_residences(
    stays: DataFrame, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Return one row per person and pair of tenancies in which that person's stays overlap.

    Two intervals overlap exactly when one starts within the other. Intervals are therefore joined on their
    start dates, which avoids generating pairs of non-overlapping stays.
    """
    intervals = materialise(
        merge_resident_intervals(build_stay_intervals(stays, as_of))
    )
    later_intervals = intervals.selectExpr(
        "person_ref",
        "first_day AS shared_from",
        "tcy_refno AS later_tenancy",
        "last_day AS later_last_day",
    )
    hot_keys = find_hot_span_keys(intervals, "person_ref")
    covering_intervals = join_days_to_spans(
        intervals, later_intervals, "person_ref", "shared_from", hot_keys
    )
    pairs = spread_join(
        covering_intervals,
        later_intervals,
        ["person_ref", "shared_from"],
        hot_left=hot_keys,
    ).filter("first_day < shared_from OR tcy_refno < later_tenancy")
    overlap_end = F.least("last_day", "later_last_day")
    return pairs.groupBy(
        "person_ref",
        F.least("tcy_refno", "later_tenancy").alias("tenancy_a"),
        F.greatest("tcy_refno", "later_tenancy").alias("tenancy_b"),
    ).agg(
        F.min("shared_from").alias("first_day"),
        F.max(overlap_end).alias("last_day"),
        F.sum(F.datediff(overlap_end, "shared_from") + 1).alias("shared_days"),
    )


def _with_group_aggregates(
    df: DataFrame, key: str, aggregates: Sequence[Column]
) -> DataFrame:
    return spread_join(
        df, df.groupBy(key).agg(*aggregates), key, hot_left=find_hot_keys(df, key)
    )


def find_tenancy_components(household_persons: DataFrame) -> DataFrame:
    """Return each tenancy with the minimum tenancy reference and size of its connected component.

    Two tenancies are connected when they share a person.
    """
    entries = household_persons.select("tcy_refno", "person_ref").filter(
        F.isnotnull("tcy_refno")
    )
    # Linking a person's tenancies to the one with the lowest reference gives the same components as linking all pairs.
    with_anchor = _with_group_aggregates(
        entries.dropna(), "person_ref", [F.min("tcy_refno").alias("anchor")]
    )
    edges = with_anchor.filter("tcy_refno != anchor").selectExpr(
        "tcy_refno AS a", "anchor AS b"
    )
    components = connected_components(edges).withColumnRenamed("node", "tcy_refno")
    tenancies = (
        entries.select("tcy_refno").distinct().join(components, "tcy_refno", "left")
    )
    members = materialise(
        tenancies.withColumn("component", F.coalesce("component", "tcy_refno"))
    )
    aggregates = [
        F.min("tcy_refno").alias("group_ref"),
        F.count("*").alias("group_size"),
    ]
    return _with_group_aggregates(members, "component", aggregates).drop("component")


def household_size_timeline(
    spark: SparkSession, source_dir: str, *, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Build a history of each household's size from overlapping stays, for point-in-time lookups."""
    return build_household_size_timeline(read_stays(spark, source_dir), as_of)


def monthly_resident_census(
    spark: SparkSession,
    source_dir: str,
    *,
    first_census: date = FIRST_CENSUS_DATE,
    as_of: date = EXTRACT_DATE,
) -> DataFrame:
    """Count households, children, adults and pensioners per month, as the base population for arrears metrics."""
    return compute_resident_census(read_stays(spark, source_dir), first_census, as_of)


def overlapping_stays(
    spark: SparkSession, source_dir: str, *, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Find people recorded in two tenancies at once, who are double-counted in household metrics."""
    return find_overlapping_residences(read_stays(spark, source_dir), as_of)


def linked_tenancy_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group tenancies that share people, directly or transitively, to track a family across moves."""
    return find_tenancy_components(read_table(spark, source_dir, "household_persons"))
