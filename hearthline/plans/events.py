"""Arrears events (start dates of arrears streaks) and their point-in-time household and benefit features."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.functions.categories import flag
from hearthline.functions.dates import age_years, parse_iso_day
from hearthline.operators.columns import union_by_name
from hearthline.operators.encoding import OneHot
from hearthline.operators.intervals import (
    MIN_DATE,
    find_hot_span_keys,
    join_days_to_spans,
    min_max_by_day,
    split_at_boundaries,
    spans_to_deltas,
    totals_as_of,
)
from hearthline.operators.skew import find_hot_keys, spread_join
from hearthline.plans.households import HOUSEHOLD_TABLES, PERSON_CODES, clean_stays
from hearthline.plans.ledger import LONG_TERM_MONTHS, RENT_ACCOUNT
from hearthline.plans.occupancy import (
    AGE_MEASURES,
    EXTRACT_DATE,
    AgeThresholds,
    mean_adult_age,
    merge_resident_intervals,
    split_by_age,
    build_stay_intervals,
)
from hearthline.plans.persons import PERSON_INDICATORS, encode_persons
from hearthline.session import map_concurrently, materialise
from hearthline.sources.outputs import Outputs
from hearthline.sources.tables import Tables, read_tables

EVENT_DAY_KEYS = ["tenancy_ref", "event_date"]
EVENT_COLUMNS = (
    *EVENT_DAY_KEYS,
    "consec_months",
    "consec_weeks",
    "opening_balance",
    "tenancy_type",
    "long_term_indicator",
)


def is_long_term(months: int = LONG_TERM_MONTHS) -> Column:
    """Return 1 if the event's streak lasted at least ``months``, or 0 if it was shorter or its length is null."""
    return flag(F.col("consec_months") >= months)


def prepare_events(events: DataFrame) -> DataFrame:
    """Add the parsed event date, tenancy type and long-term flag to the raw events."""
    return events.withColumns(
        {
            "event_date": parse_iso_day("dates_arrears"),
            "tenancy_type": F.col("source_file"),
            "long_term_indicator": is_long_term(),
        }
    )


def join_on_event_day(events: DataFrame, daily_metrics: DataFrame) -> DataFrame:
    """Left join ``daily_metrics`` to events on tenancy and event date; events with a null key get null metrics."""
    return spread_join(
        events,
        daily_metrics,
        EVENT_DAY_KEYS,
        "left",
        hot_left=find_hot_keys(events, "tenancy_ref"),
    )


def compute_household_deltas(
    spans: DataFrame, thresholds: AgeThresholds, encodings: Sequence[OneHot] = ()
) -> DataFrame:
    """Convert ``build_stay_intervals`` output to per-tenancy deltas of the age measures and indicator sums."""
    base_cols = ["tcy_refno", "first_day", "last_day", "date_of_birth"]
    if encodings:
        residents = encode_persons(
            merge_resident_intervals(spans, "date_of_birth", *PERSON_CODES),
            base_cols,
            encodings,
        )
    else:
        residents = merge_resident_intervals(spans, "date_of_birth").select(*base_cols)
    indicator_cols = [name for name in residents.columns if name not in base_cols]
    age_segments = split_by_age(residents, thresholds).withColumnRenamed(
        "tcy_refno", "tenancy_ref"
    )
    return spans_to_deltas(
        age_segments, ["tenancy_ref"], [*AGE_MEASURES, *indicator_cols]
    )


def compute_household_counts(events: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return running totals of ``compute_household_deltas`` per tenancy and event date with at least one resident."""
    totals = totals_as_of(events, deltas, ["tenancy_ref"], "event_date").filter(
        "num_children + num_adults > 0"
    )
    return totals.withColumn("avg_adult_age", mean_adult_age("event_date")).drop(
        "adult_birth_days"
    )


def _compute_main_tenant_ages(events: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the main tenant's age per tenancy and event date, breaking ties by the highest ``person_ref``."""
    main_tenants = spans.filter("tin_main_tenant_ind = 'Y'").selectExpr(
        "tcy_refno AS tenancy_ref",
        "first_day",
        "last_day",
        "struct(person_ref, date_of_birth) AS tenant",
    )
    event_days = events.select(*EVENT_DAY_KEYS).distinct()
    hot_keys = find_hot_span_keys(main_tenants, "tenancy_ref")
    tenant_by_day = min_max_by_day(
        event_days,
        main_tenants,
        ["tenancy_ref"],
        "event_date",
        {"tenant": F.max},
        hot_keys,
    )
    return tenant_by_day.select(
        *EVENT_DAY_KEYS,
        age_years("tenant.date_of_birth", "event_date").alias("main_ten_age"),
    )


def with_household(
    events: DataFrame,
    stays: DataFrame,
    as_of: date = EXTRACT_DATE,
    thresholds: AgeThresholds = AgeThresholds(),
    encodings: Sequence[OneHot] = PERSON_INDICATORS,
) -> DataFrame:
    """Enrich prepared events with household age-group counts, ages and category counts as of the event date."""
    events, spans = map_concurrently(
        events.sparkSession, materialise, [events, build_stay_intervals(stays, as_of)]
    )
    counts = compute_household_counts(
        events, compute_household_deltas(spans, thresholds, encodings)
    )
    leading_cols = [
        *EVENT_DAY_KEYS,
        "num_children",
        "num_adults",
        "num_oaps",
        "avg_adult_age",
        "main_ten_age",
    ]
    households = counts.join(
        _compute_main_tenant_ages(events, spans), EVENT_DAY_KEYS, "left"
    )
    return join_on_event_day(
        events,
        households.selectExpr(*leading_cols, f"* EXCEPT ({', '.join(leading_cols)})"),
    )


def get_event_residents(
    events: DataFrame, stays: DataFrame, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Return one row per resident, tenancy and event date, with the earliest stay covering that date.

    Overlapping stays are resolved before the join to events, which avoids shuffling the large join output.
    """
    spans = materialise(
        build_stay_intervals(stays, as_of).select(
            F.col("tcy_refno").alias("tenancy_ref"),
            "person_ref",
            "first_day",
            "last_day",
            F.struct("move_in_date", "move_out_date").alias("stay"),
            "date_of_birth",
            flag(F.col("tin_main_tenant_ind") == "Y").alias("is_main_tenant"),
        )
    )
    aggs = {"stay": F.min, "date_of_birth": F.min, "is_main_tenant": F.max}
    disjoint_spans = split_at_boundaries(
        spans,
        ["person_ref", "tenancy_ref"],
        aggs,
        find_hot_span_keys(spans, "person_ref"),
    )
    residents = join_days_to_spans(
        disjoint_spans,
        events,
        *EVENT_DAY_KEYS,
        find_hot_span_keys(spans, "tenancy_ref"),
    )
    age = age_years("date_of_birth", "event_date").alias("age")
    return residents.select(
        *EVENT_DAY_KEYS, "person_ref", "stay.*", age, "is_main_tenant"
    )


def find_unoccupied_events(tables: Tables, as_of: date = EXTRACT_DATE) -> DataFrame:
    """Return events whose tenancy had no residents on the event date, each with the first matching reason."""
    events = prepare_events(tables["arrears_events"]).select(
        "source_file", "row_no", *EVENT_DAY_KEYS
    )
    stays = materialise(
        clean_stays(tables).select("tcy_refno", "move_in_date", "move_out_date")
    )
    # Encode record existence as a delta at MIN_DATE so that it precedes every event.
    existence_deltas = [
        df.selectExpr("tcy_refno", f"{MIN_DATE} AS day", f"1 AS {name}")
        for name, df in {"entries": tables["household_persons"], "stays": stays}.items()
    ]
    occupancy_deltas = spans_to_deltas(
        build_stay_intervals(stays, as_of).withColumn("present", F.lit(1)),
        ["tcy_refno"],
        ["present"],
    )
    deltas = union_by_name([occupancy_deltas, *existence_deltas]).withColumnRenamed(
        "tcy_refno", "tenancy_ref"
    )
    reason = (
        F.when(F.isnull("tenancy_ref"), "no_tenancy_ref")
        .when(F.isnull("event_date"), "bad_date")
        .when(F.col("entries") == 0, "tenancy_unknown")
        .when(F.col("stays") == 0, "tenancy_cleaned_away")
        .when(F.col("present") == 0, "date_outside_stays")
    )
    events_with_totals = join_on_event_day(
        events, totals_as_of(events, deltas, ["tenancy_ref"], "event_date")
    )
    return events_with_totals.select(*events.columns, reason.alias("reason")).filter(
        F.isnotnull("reason")
    )


def compute_long_term_rates(
    events: DataFrame, stays: DataFrame, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Aggregate streak lengths of prepared events by tenancy type and adult and child counts, each capped at 3."""
    events_with_length = events.filter(F.isnotnull("consec_months")).select(
        *EVENT_COLUMNS
    )
    counts = compute_household_counts(
        events_with_length,
        compute_household_deltas(build_stay_intervals(stays, as_of), AgeThresholds()),
    )
    occupied = join_on_event_day(events_with_length, counts).filter(
        F.isnotnull("num_adults")
    )
    grouped = occupied.groupBy(
        "tenancy_type",
        F.expr("int(least(num_adults, 3)) AS adults"),
        F.expr("int(least(num_children, 3)) AS children"),
    )
    return grouped.agg(
        F.count("*").alias("n_events"),
        F.count_distinct("tenancy_ref").alias("n_tenancies"),
        F.sum("long_term_indicator").alias("n_long_term"),
        F.avg("long_term_indicator").alias("long_term_rate"),
        F.avg("consec_months").alias("mean_months"),
    )


def compute_benefit_coverage(tables: Tables) -> DataFrame:
    """Return, per tenancy and event date, whether it ever had housing benefit and its active award totals."""
    accounts = tables["revenue_accounts"].filter(F.col("account_type") == RENT_ACCOUNT)
    history = tables["hb_history"]
    awards = spread_join(
        history.distinct(),
        accounts,
        "account_number",
        hot_left=find_hot_keys(history, "account_number"),
    )
    # Emit two intervals per award: an unbounded one marking its existence, and one for its active period.
    spans = awards.selectExpr(
        "tenancy_ref",
        f"""stack(2, {MIN_DATE}, NULL, 1, 0, NULL, award_start_date, award_end_date, 0, 1, weekly_amount)
            AS (first_day, last_day, on_record, n_awards, weekly_benefit)""",
    )
    deltas = spans_to_deltas(
        spans, ["tenancy_ref"], ["on_record", "n_awards", "weekly_benefit"]
    )
    return totals_as_of(
        prepare_events(tables["arrears_events"]), deltas, ["tenancy_ref"], "event_date"
    ).select(
        *EVENT_DAY_KEYS,
        flag(F.col("on_record") > 0).alias("had_hb"),
        "n_awards",
        F.col("weekly_benefit").cast("decimal(22,2)"),
    )


def export_event_households(
    events: DataFrame,
    stays: DataFrame,
    writer: Outputs,
    as_of: date = EXTRACT_DATE,
    thresholds: AgeThresholds = AgeThresholds(),
) -> DataFrame:
    """Write prepared events with their household features to the ``event_households`` CSV and return the result.

    Events without residents are retained with null features. They are also written to
    ``events_without_residents`` and counted in the report.
    """
    event_households = writer.export(
        "event_households",
        with_household(events.select(*EVENT_COLUMNS), stays, as_of, thresholds),
    )
    unoccupied = event_households.filter(F.isnull("num_adults")).select(*EVENT_COLUMNS)
    writer.csv("events_without_residents", unoccupied)
    writer.report(events_without_residents=unoccupied.count())
    return event_households


def arrears_event_household_table(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = EXTRACT_DATE,
    adult_age: float = AgeThresholds.adult,
    pension_age: float = AgeThresholds.pensioner,
) -> DataFrame:
    """Export household composition, ages and category counts as of the start date of each arrears streak."""
    tables = read_tables(spark, source_dir, "arrears_events", *HOUSEHOLD_TABLES)
    writer = Outputs(spark, output_dir, "arrears_event_household_table")
    thresholds = AgeThresholds(adult_age, pension_age)
    return export_event_households(
        prepare_events(tables["arrears_events"]),
        clean_stays(tables),
        writer,
        as_of,
        thresholds,
    )


def residents_at_event(
    spark: SparkSession, source_dir: str, *, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Return each tenancy's residents and their ages as of the start date of each arrears streak."""
    tables = read_tables(spark, source_dir, "arrears_events", *HOUSEHOLD_TABLES)
    return get_event_residents(
        prepare_events(tables["arrears_events"]), clean_stays(tables), as_of
    )


def events_without_residents(
    spark: SparkSession, source_dir: str, *, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Return arrears events with no residents on the event date, distinguishing bad dates from missing tenancies."""
    return find_unoccupied_events(
        read_tables(spark, source_dir, "arrears_events", *HOUSEHOLD_TABLES), as_of
    )


def long_term_rate_by_household(
    spark: SparkSession, source_dir: str, *, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Compute the long-term arrears rate by household type."""
    tables = read_tables(spark, source_dir, "arrears_events", *HOUSEHOLD_TABLES)
    return compute_long_term_rates(
        prepare_events(tables["arrears_events"]), clean_stays(tables), as_of
    )


def benefit_cover_at_event(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return whether each event's tenancy ever had housing benefit, and the weekly amount on the event date."""
    return compute_benefit_coverage(
        read_tables(
            spark, source_dir, "arrears_events", "revenue_accounts", "hb_history"
        )
    )
