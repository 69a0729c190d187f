"""Operators on date spans.

A span is a row with inclusive ``first_day`` and ``last_day`` dates. Rows are reduced to one per day before
any window is applied, so window size is bounded by the number of calendar days rather than by the number of
spans per key.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthline.functions.names import quoted
from hearthline.operators.columns import union_by_name
from hearthline.operators.skew import HotKeys, find_hot_keys, spread_join

Extremes = Mapping[str, Callable[[str], Column]]

# Estimated number of query days covered by each span of a hot key. Only used to size that key's slices.
DAYS_PER_SPAN = 200
MIN_DATE = f"DATE '{date.min}'"
MAX_DATE = f"DATE '{date.max}'"
# A block of 2 ** 22 days is longer than the full supported date range.
BLOCK_LEVELS = 22


def find_hot_span_keys(df: DataFrame, key: str) -> HotKeys | None:
    """Find keys with too many spans to join to their days in a single task."""
    return find_hot_keys(df, key, fanout=DAYS_PER_SPAN)


def to_spans(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Convert start and end date columns to spans, treating null as unbounded and dropping empty spans."""
    bounds = [
        f"coalesce({start_col}, {MIN_DATE}) AS first_day",
        f"coalesce({end_col}, {MAX_DATE}) AS last_day",
    ]
    return df.selectExpr(f"* EXCEPT ({start_col}, {end_col})", *bounds).filter(
        "first_day <= last_day"
    )


def remove_overlaps(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Trim or drop overlapping spans so that each covered day belongs to exactly one span per key.

    Both bounds must be non-null. Other columns are passed through and should depend only on the keys.
    """
    longest_spans = spans.groupBy(
        *[name for name in spans.columns if name != "last_day"]
    ).agg(F.max("last_day").alias("last_day"))
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("first_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_uncovered_day = F.greatest(
        "first_day", F.date_add(F.max("last_day").over(preceding_window), 1)
    )
    return longest_spans.withColumn("first_day", first_uncovered_day).filter(
        "first_day <= last_day"
    )


def join_days_to_spans(
    spans: DataFrame, days: DataFrame, key: str, day_col: str, hot_keys: HotKeys | None
) -> DataFrame:
    """Range-join each span to the distinct days it covers for the same key, splitting ``hot_keys`` across tasks."""
    query_days = days.select(key, day_col).dropna().distinct()
    return spread_join(spans, query_days, key, hot_left=hot_keys).filter(
        f"{day_col} BETWEEN first_day AND last_day"
    )


def _day_number(day_col: str) -> str:
    return f"(datediff({day_col}, {MIN_DATE}) + 1)"


def _split_into_blocks(spans: DataFrame) -> DataFrame:
    """Split each span into the fewest aligned blocks of 2 ** ``_level`` days, with at most two per level."""
    levels = spans.selectExpr(
        "*", f"explode(sequence(0, {BLOCK_LEVELS})) AS _level"
    ).selectExpr(
        "*",
        f"shiftright({_day_number('first_day')} - 1, _level) + 1 AS _first_inside",
        f"shiftright({_day_number('last_day')} + 1, _level) - 1 AS _last_inside",
    )
    # Keep a boundary block unless it combines with its inner neighbour into a block at the next level.
    boundary_blocks = "stack(2, _first_inside, _first_inside % 2 = 1, _last_inside, _last_inside % 2 = 0)"
    blocks = levels.filter("_first_inside <= _last_inside").selectExpr(
        "*", f"{boundary_blocks} AS (_block, _needed)"
    )
    return blocks.filter("_needed")


def min_max_by_day(
    days: DataFrame,
    spans: DataFrame,
    keys: Sequence[str],
    day_col: str,
    agg_funcs: Extremes,
    hot_keys: HotKeys | None,
) -> DataFrame:
    """For each row of ``days``, add ``F.min`` or ``F.max`` aggregates over that key's spans covering the day.

    ``days`` must have no duplicates, and uncovered days are dropped. ``hot_keys`` holds skewed values of the first
    key, which skip the range join: their spans are pre-aggregated by block, and each day looks up its blocks.
    """
    aggregates = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    non_hot_spans = (
        hot_keys.attach(spans, keys[0], "_busy").filter("_busy IS NULL")
        if hot_keys
        else spans
    )
    matches = days.join(non_hot_spans, list(keys)).filter(
        f"{day_col} BETWEEN first_day AND last_day"
    )
    if hot_keys:
        block_keys = ["_block", "_level", *keys]
        hot_spans, hot_days = (
            hot_keys.attach(df, keys[0], "_busy").filter("_busy > 0")
            for df in (spans, days)
        )
        block_aggregates = (
            _split_into_blocks(hot_spans).groupBy(*block_keys).agg(*aggregates)
        )
        levels = hot_days.selectExpr(
            "*", f"explode(sequence(0, {BLOCK_LEVELS})) AS _level"
        )
        lookups = levels.selectExpr(
            "*", f"shiftright({_day_number(day_col)}, _level) AS _block"
        )
        matches = union_by_name([matches, lookups.join(block_aggregates, block_keys)])
    return matches.groupBy(*days.columns).agg(*aggregates)


def split_at_boundaries(
    spans: DataFrame, keys: Sequence[str], agg_funcs: Extremes, hot_keys: HotKeys | None
) -> DataFrame:
    """Split each key's timeline at every span boundary and aggregate each segment with ``min_max_by_day``.

    The output spans do not overlap, and gaps in the input are preserved.
    """
    boundaries = spans.selectExpr(
        *keys, "explode(array(first_day, date_add(last_day, 1))) AS _from"
    ).distinct()
    segments = boundaries.withColumn(
        "_to",
        F.date_sub(F.lead("_from").over(Window.partitionBy(*keys).orderBy("_from")), 1),
    )
    aggregated = min_max_by_day(segments, spans, keys, "_from", agg_funcs, hot_keys)
    return aggregated.withColumnsRenamed({"_from": "first_day", "_to": "last_day"})


def spans_to_deltas(
    spans: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Convert each span's measures to a positive delta on its first ``day`` and a negative one the day after it ends.

    Spans with a null ``last_day`` get no negative delta. Empty spans and those with a null start are dropped.
    """
    events = spans.filter("first_day <= coalesce(last_day, first_day)").selectExpr(
        "*", "stack(2, first_day, 1, date_add(last_day, 1), -1) AS (day, _sign)"
    )
    signed_measures = [
        f"if(_sign > 0, {name}, -{name}) AS {name}" for name in map(quoted, measures)
    ]
    return events.filter("day IS NOT NULL").selectExpr(*keys, "day", *signed_measures)


def totals_as_of(
    days: DataFrame, deltas: DataFrame, keys: Sequence[str], day_col: str
) -> DataFrame:
    """For each distinct key and day in ``days``, sum every measure over the spans that cover that day.

    ``deltas`` comes from ``spans_to_deltas``. A running total over the union of days and deltas avoids a range
    join, so the cost grows with the sum of the input sizes rather than their product.
    """
    measures = [quoted(name) for name in deltas.columns if name not in (*keys, "day")]
    query_days = days.selectExpr(*keys, f"{day_col} AS day", "true AS _wanted").dropna()
    daily_deltas = (
        deltas.unionByName(query_days, allowMissingColumns=True)
        .groupBy(*keys, "day")
        .agg(
            F.bool_or("_wanted").alias("_wanted"),
            *[F.expr(f"sum({name}) AS {name}") for name in measures],
        )
    )
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    running_window = f"{partition_clause} ORDER BY day ROWS UNBOUNDED PRECEDING"
    totals = [
        f"coalesce(sum({name}) OVER ({running_window}), 0) AS {name}"
        for name in measures
    ]
    return (
        daily_deltas.selectExpr(*keys, f"day AS {day_col}", "_wanted", *totals)
        .filter("_wanted")
        .drop("_wanted")
    )


def deltas_to_spans(deltas: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Convert the output of ``spans_to_deltas`` to maximal spans where a measure's total is constant and non-zero."""
    daily_deltas = (
        deltas.groupBy(*keys, "day")
        .agg(F.sum(measure).alias(measure))
        .filter(F.col(measure) != 0)
    )
    day_window = Window.partitionBy(*keys).orderBy("day")
    spans = daily_deltas.select(
        *keys,
        F.col("day").alias("first_day"),
        F.date_sub(F.lead("day").over(day_window), 1).alias("last_day"),
        F.sum(measure).over(day_window).alias(measure),
    )
    return spans.filter(F.col(measure) != 0)
