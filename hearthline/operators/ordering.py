"""Operators that need a global ordering but avoid sorting the whole table in a single partition."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthline.session import materialise, get_shuffle_partitions


def rank_top_n(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, ranked from 1. Only those rows move to a single partition."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def _with_range_partitions(df: DataFrame, order_col: str) -> DataFrame:
    """Add ``_range``, a bucket index that increases with ``order_col`` and splits the rows roughly evenly."""
    num_ranges = max(2, get_shuffle_partitions(df.sparkSession))
    with_sort_key = df.withColumn("_place", F.col(order_col).cast("double") + 0.0)
    quantiles = with_sort_key.approxQuantile(
        "_place", [i / num_ranges for i in range(1, num_ranges)], 0.25 / num_ranges
    )
    splits = [-math.inf, *sorted({0.0, *filter(math.isfinite, quantiles)}), math.inf]
    bucketed = Bucketizer(
        splits=splits, inputCol="_place", outputCol="_range"
    ).transform(with_sort_key)
    return bucketed.withColumn("_range", F.col("_range").cast("int")).drop("_place")


def with_running_sums(
    df: DataFrame,
    order_col: str,
    measures: Sequence[str],
    *,
    by: Sequence[str] = (),
    descending: bool = False,
) -> DataFrame:
    """Add ``running_<measure>``, the cumulative sum including the current row, and ``total_<measure>``.

    Sums are computed per ``by`` group, ordered by the numeric column ``order_col``, which must be non-null and
    unique within its group. Rows are split into ranges that are summed in parallel; each range is then offset
    by the total of the preceding ranges.
    """
    # A struct key of group and range matches even when fields are null, so the window and the join share a shuffle.
    bucketed = _with_range_partitions(materialise(df), order_col).withColumn(
        "_part", F.struct(*by, "_range")
    )
    direction = F.desc if descending else F.asc
    # These windows run over one row per range.
    group_window = Window.partitionBy(*[f"_part.{name}" for name in by])
    preceding_window = group_window.orderBy(direction("_part._range")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        bucketed.groupBy("_part")
        .agg(*[F.sum(name).alias(name) for name in measures])
        .select(
            "_part",
            *[
                F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                    f"_before_{name}"
                )
                for name in measures
            ],
            *[
                F.sum(name).over(group_window).alias(f"total_{name}")
                for name in measures
            ],
        )
    )
    running_window = (
        Window.partitionBy("_part")
        .orderBy(direction(order_col))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partial_sums = bucketed.withColumns(
        {f"_within_{name}": F.sum(name).over(running_window) for name in measures}
    )
    return partial_sums.join(offsets, "_part").select(
        *df.columns,
        *[
            F.expr(f"_before_{name} + _within_{name} AS running_{name}")
            for name in measures
        ],
        *[f"total_{name}" for name in measures],
    )
