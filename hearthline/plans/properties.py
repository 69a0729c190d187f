"""Property attribute definitions, with their latest values and point-in-time values as of each event date."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.operators.attributes import (
    NUMERIC_COLUMN,
    Attribute,
    to_version_candidates,
    unpack_candidates,
    matches_attributes,
)
from hearthline.operators.columns import union_by_name
from hearthline.operators.intervals import (
    to_spans,
    find_hot_span_keys,
    join_days_to_spans,
    split_at_boundaries,
    remove_overlaps,
)
from hearthline.operators.skew import spread_join
from hearthline.plans.events import EVENT_DAY_KEYS, prepare_events
from hearthline.session import map_concurrently
from hearthline.sources.tables import Tables, read_table, read_tables

# Attribute versions that ended on or before this date are treated as expired.
LIVE_AFTER = date(2011, 1, 1)
# Housing system element codes that are pivoted into columns.
PROPERTY_ATTRIBUTES = (
    Attribute("GDN", "has_garden", value=None, live_only=False),
    Attribute("BED", "n_beds", NUMERIC_COLUMN, live_only=False),
    Attribute("HCAT", "housing_category", dates="hcat", live_only=False),
    Attribute("MAN", "managed_by", dates="managed_by"),
    Attribute("PBC", "purpose_built"),
    Attribute("SHA", "exclusivity", dates="exclusivity"),
    Attribute("ATB", "atb_pilot", dates="atb_pilot", only_value="CUR"),
    Attribute("RTYP", "rent_regime", dates="rent_regime"),
    Attribute("FLRB", "bottom_floor", dates="bottom_floor"),
    Attribute("FLRT", "top_floor", dates="top_floor"),
    Attribute("LPT", "letting_type"),
    Attribute("CH", "central_heating", dates="central_heating"),
    Attribute("ADAP", "adapted_prop", dates="adapted_prop"),
    Attribute("EQUI", "equity", NUMERIC_COLUMN, dates="equity"),
    Attribute("AREA", "area_sqm", NUMERIC_COLUMN, dates="area_sqm"),
    Attribute("DG", "window_glazing"),
    Attribute("PAR", "parking", dates="parking"),
)


def get_attributes_by_name(*columns: str) -> list[Attribute]:
    """Return the property attributes with the given output columns, in that order."""
    by_column = {attribute.column: attribute for attribute in PROPERTY_ATTRIBUTES}
    return [by_column[column] for column in columns]


def count_attribute_versions(
    elements: DataFrame, live_after: date = LIVE_AFTER
) -> DataFrame:
    """Count the versions per property and attribute, which is the attribute's join fan-out."""
    matching_elements = elements.filter(
        matches_attributes(PROPERTY_ATTRIBUTES, live_after)
    )
    return matching_elements.groupBy("property_ref", "element_code").agg(
        F.count("*").alias("versions")
    )


def get_latest_attributes(
    elements: DataFrame,
    attributes: Sequence[Attribute] = PROPERTY_ATTRIBUTES,
    live_after: date = LIVE_AFTER,
) -> DataFrame:
    """Return one row per property with the latest value of each attribute, by start date and then end date."""
    # Null out non-matching element codes instead of filtering the rows, so every property stays in the output.
    masked_elements = elements.withColumn(
        "element_code",
        F.when(matches_attributes(attributes, live_after), F.col("element_code")),
    )
    recency_order = ["start_date", "element_end_date IS NULL", "element_end_date"]
    candidates = to_version_candidates(
        masked_elements, attributes, recency_order, ["property_ref"]
    )
    latest_aggs = [
        F.max(attribute.column).alias(attribute.column) for attribute in attributes
    ]
    return unpack_candidates(
        candidates.groupBy("property_ref").agg(*latest_aggs), attributes
    )


def get_properties_at_events(
    tables: Tables, attributes: Sequence[Attribute]
) -> DataFrame:
    """Return each property that a tenancy held on an event date, with its attribute values as of that date.

    Holdings are first split into intervals with constant attributes. Events are joined last, so the fan-out
    from tenancies that hold many properties is never shuffled.
    """
    holdings = (
        tables["tenancy_holdings"]
        .filter(F.isnotnull("property_ref"))
        .drop("account_number")
    )
    codes = [attribute.code for attribute in attributes]
    elements = tables["property_elements"].filter(F.col("element_code").isin(codes))
    hot_element_properties, hot_holding_properties, hot_holding_tenancies = (
        map_concurrently(
            holdings.sparkSession,
            lambda df_and_key: find_hot_span_keys(*df_and_key),
            [
                (elements, "property_ref"),
                (holdings, "property_ref"),
                (holdings, "tenancy_ref"),
            ],
        )
    )
    # Add a placeholder element with a null code and dates, so each property's history covers all dates.
    padded_elements = union_by_name(
        [elements, holdings.select("property_ref").distinct()]
    )
    date_columns = ["start_date", "element_end_date"]
    candidates = to_spans(
        to_version_candidates(
            padded_elements, attributes, ["start_date"], ["property_ref", *date_columns]
        ),
        *date_columns,
    )
    latest_aggs = {attribute.column: F.max for attribute in attributes}
    attribute_spans = unpack_candidates(
        split_at_boundaries(
            candidates, ["property_ref"], latest_aggs, hot_element_properties
        ),
        attributes,
    )
    history = attribute_spans.withColumnsRenamed(
        {"first_day": "valid_from", "last_day": "valid_to"}
    )

    holding_spans = remove_overlaps(
        to_spans(holdings, "start_date", "end_date"), ["tenancy_ref", "property_ref"]
    )
    intersections = spread_join(
        holding_spans, history, "property_ref", hot_left=hot_holding_properties
    ).withColumns(
        {
            "first_day": F.greatest("first_day", "valid_from"),
            "last_day": F.least("last_day", "valid_to"),
        }
    )
    events = prepare_events(tables["arrears_events"])
    event_properties = join_days_to_spans(
        intersections.filter("first_day <= last_day"),
        events,
        *EVENT_DAY_KEYS,
        hot_holding_tenancies,
    )
    return event_properties.select(*EVENT_DAY_KEYS, "property_ref", *latest_aggs)


def property_latest_attributes(
    spark: SparkSession, source_dir: str, *, live_after: date = LIVE_AFTER
) -> DataFrame:
    """Return one row per property with its latest attribute values, without the wide view's fan-out."""
    return get_latest_attributes(
        read_table(spark, source_dir, "property_elements"), live_after=live_after
    )


def property_attributes_at_event(
    spark: SparkSession,
    source_dir: str,
    *,
    columns: Sequence[str] = (
        "n_beds",
        "housing_category",
        "letting_type",
        "rent_regime",
    ),
) -> DataFrame:
    """Return point-in-time property attributes as of the start date of each arrears streak."""
    tables = read_tables(
        spark, source_dir, "arrears_events", "tenancy_holdings", "property_elements"
    )
    return get_properties_at_events(tables, get_attributes_by_name(*columns))
