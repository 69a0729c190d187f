"""Streaming enrichment of arrears events with household composition."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.plans.events import (
    EVENT_DAY_KEYS,
    join_on_event_day,
    compute_household_deltas,
    compute_household_counts,
    prepare_events,
)
from hearthline.plans.occupancy import (
    AGE_MEASURES,
    EXTRACT_DATE,
    AgeThresholds,
    build_stay_intervals,
)
from hearthline.sources.outputs import Outputs
from hearthline.sources.stored_tables import AppendTable, PartitionedTable
from hearthline.sources.versions import FULL
from hearthline.streaming.runner import for_each_batch

ENRICHED_EVENTS_SCHEMA = """
    source_file string, row_no bigint, tenancy_ref bigint, event_date date, long_term_indicator int,
    num_people bigint, num_children bigint, num_adults bigint, num_oaps bigint"""


def describe_event_households(
    stream: DataFrame,
    stays: DataFrame,
    *,
    output_dir: str | None = None,
    interval: str | None = None,
    as_of: date = EXTRACT_DATE,
) -> DataFrame:
    """Enrich events with resident counts by age group, append them to ``event_households``, and return that table.

    ``stays`` is read once at stream startup and aggregated to one delta per tenancy and day. The deltas are stored
    in ``household_changes``, bucketed by tenancy, so each micro-batch reads only the buckets for its tenancies.
    """
    outputs = Outputs(stream.sparkSession, output_dir, "stream_event_households")
    deltas = compute_household_deltas(
        build_stay_intervals(stays, as_of), AgeThresholds()
    ).groupBy("tenancy_ref", "day")
    deltas = deltas.agg(*[F.sum(name).alias(name) for name in AGE_MEASURES])
    deltas_table = PartitionedTable(
        outputs.spark,
        outputs.path("household_changes"),
        deltas.schema,
        by_key="tenancy_ref",
    )
    deltas_table.write(
        deltas, FULL, replacing=set(map(str, range(deltas_table.buckets)))
    )
    events = prepare_events(stream).select(
        "source_file", "row_no", *EVENT_DAY_KEYS, "long_term_indicator"
    )
    enriched_table = AppendTable(
        outputs.spark, outputs.path("event_households"), ENRICHED_EVENTS_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        if not enriched_table.has_batch(batch):
            bucket_deltas = deltas_table.read(deltas_table.parts_of(batch_df))
            tenancy_deltas = bucket_deltas.join(
                batch_df.select("tenancy_ref").distinct(), "tenancy_ref", "left_semi"
            )
            num_people = F.expr("coalesce(num_children + num_adults, 0) AS num_people")
            enriched_df = join_on_event_day(
                batch_df, compute_household_counts(batch_df, tenancy_deltas)
            )
            enriched_table.write(
                enriched_df.select(
                    *events.columns,
                    num_people,
                    "num_children",
                    "num_adults",
                    "num_oaps",
                ),
                batch,
            )

    for_each_batch(events, outputs, process_batch, interval)
    return enriched_table.read()
