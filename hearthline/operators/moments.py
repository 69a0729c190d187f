"""Single-pass means, scatter and correlation for all pairs of variables."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.operators.columns import union_by_name
from hearthline.operators.ordering import rank_top_n

# Number of pairs per group whose moments a task holds in memory. Wider inputs need additional passes.
PAIRS_PER_PASS = 1_000_000
NEGLIGIBLE_CORRELATION = 1e-9
NULL_STRATEGIES = {
    "pairwise": "values",
    "zero_filled": "transform(values, value -> coalesce(value, 0D))",
}


def _moments_per_task(vectors: DataFrame, width: int, block: slice) -> DataFrame:
    """Return each task's partial moments for the pairs i <= j with i in ``block``.

    Rows with the same null pattern are centred on their own means, then merged using the Chan-Golub-LeVeque
    update. Each mean is stored as an offset from an origin, which is an observed value of the pair. This avoids
    precision loss for large values and gives constants a scatter of exactly 0, regardless of row order.
    """
    stat_names = [
        "n",
        "mean_i",
        "mean_j",
        "scatter_ii",
        "scatter_jj",
        "scatter_ij",
        "origin_i",
        "origin_j",
    ]

    # Nested helpers are serialised with the task, so executors do not need this package installed.
    def update_moments(acc: np.ndarray, rows: np.ndarray) -> None:
        n, mean_i, mean_j, scatter_ii, scatter_jj, scatter_ij, origin_i, origin_j = acc
        not_null = ~np.isnan(rows[0])
        first_row = np.nan_to_num(rows[0])
        offsets = np.nan_to_num(rows) - first_row
        mean = offsets.mean(axis=0)
        count = len(rows) * np.outer(not_null[block], not_null)
        centred = offsets - mean
        np.copyto(origin_i, first_row[block, None], where=n == 0)
        np.copyto(origin_j, first_row, where=n == 0)
        shift_i = first_row[block, None] - origin_i + mean[block, None] - mean_i
        shift_j = first_row - origin_j + mean - mean_j
        sum_squares = (centred * centred).sum(axis=0)
        weight = count / np.maximum(n + count, 1)
        scatter_ii += (count > 0) * sum_squares[
            block, None
        ] + n * weight * shift_i * shift_i
        scatter_jj += (count > 0) * sum_squares + n * weight * shift_j * shift_j
        scatter_ij += centred[:, block].T @ centred + n * weight * shift_i * shift_j
        acc[:3] += [count, weight * shift_i, weight * shift_j]

    def flush_accumulators(
        accumulators: dict[int, np.ndarray],
    ) -> Iterator[pa.RecordBatch]:
        i, j = np.triu_indices(block.stop - block.start, block.start, width)
        while accumulators:
            group_id, acc = accumulators.popitem()
            pair_keys = {
                "group": np.full(len(i), group_id, np.int32),
                "i": i + block.start,
                "j": j,
            }
            yield pa.record_batch({**pair_keys, **dict(zip(stat_names, acc[:, i, j]))})

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        accumulators: dict[int, np.ndarray] = {}
        shape = (len(stat_names), block.stop - block.start, width)
        for batch in batches:
            matrix = (
                batch["values"]
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(len(batch), width)
            )
            sort_keys = np.column_stack(
                [np.packbits(np.isnan(matrix), axis=1), batch["group"].to_numpy()]
            )
            order = np.lexsort(sort_keys.T)
            for row_indices in np.split(
                order, np.flatnonzero(np.diff(sort_keys[order], axis=0).any(axis=1)) + 1
            ):
                if (group_id := sort_keys[row_indices[0], -1]) not in accumulators:
                    if len(accumulators) * shape[1] * width > 2 * PAIRS_PER_PASS:
                        yield from flush_accumulators(accumulators)
                    accumulators[group_id] = np.zeros(shape)
                update_moments(accumulators[group_id], matrix[row_indices])
        yield from flush_accumulators(accumulators)

    stats_schema = ", ".join(f"{name} double" for name in stat_names)
    return vectors.mapInArrow(
        aggregate_partition, f"group int, i bigint, j bigint, {stats_schema}"
    )


def pair_moments(
    rows: DataFrame, values: Column, width: int, group: Column
) -> DataFrame:
    """Compute moments for each index pair i <= j in ``values``, over the rows where both are non-null.

    ``values`` is an array of ``width`` doubles.
    Returns (group, i, j, n, mean_i, mean_j, scatter_ii, scatter_jj, scatter_ij), where ``group`` is an integer
    and scatter is the sum of products of deviations from the means. Each task pre-aggregates its rows into a few
    matrices, so shuffle size depends on the number of variables rather than the number of rows.
    """
    vectors = rows.select(group.cast("int").alias("group"), values.alias("values"))
    block_size = max(1, PAIRS_PER_PASS // width)
    blocks = [
        slice(start, min(start + block_size, width))
        for start in range(0, width, block_size)
    ]
    partial_moments = union_by_name(
        _moments_per_task(vectors, width, block) for block in blocks
    )

    def merge_scatter(a: str, b: str) -> Column:
        between_scatter = f"sum(n * shift_{a} * shift_{b}) - try_divide(sum(n * shift_{a}) * sum(n * shift_{b}), sum(n))"
        return F.expr(f"sum(scatter_{a}{b}) + {between_scatter} AS scatter_{a}{b}")

    # Express all partial means relative to the origin of the task with the most rows.
    base_origins = {
        f"base_{side}": F.expr(
            f"max_by(origin_{side}, n) OVER (PARTITION BY group, i, j)"
        )
        for side in "ij"
    }
    return (
        partial_moments.withColumns(base_origins)
        .withColumns(
            {
                f"shift_{side}": F.expr(f"origin_{side} - base_{side} + mean_{side}")
                for side in "ij"
            }
        )
        .groupBy("group", "i", "j")
        .agg(
            F.expr("bigint(sum(n)) AS n"),
            *[
                F.expr(
                    f"max(base_{side}) + try_divide(sum(n * shift_{side}), sum(n)) AS mean_{side}"
                )
                for side in "ij"
            ],
            *[merge_scatter(*sides) for sides in ("ii", "jj", "ij")],
        )
        .withColumns({side: F.col(side).cast("int") for side in "ij"})
    )


def correlation_pairs(
    rows: DataFrame,
    values: Column,
    feature_names: Sequence[str],
    variants: Sequence[str] = ("pairwise",),
) -> DataFrame:
    """Return the Pearson correlation of each unordered feature pair as (variant, feature_x, feature_y, n_rows, r).

    ``values`` is an array of doubles aligned with ``feature_names``. The ``pairwise`` variant uses rows where both
    are non-null; ``zero_filled`` treats nulls as 0. ``r`` is null if a feature is constant over the rows used.
    """
    variant_arrays = ", ".join(NULL_STRATEGIES[variant] for variant in variants)
    vectors = rows.select(values.alias("values")).selectExpr(
        f"posexplode(array({variant_arrays})) AS (variant, values)"
    )
    # An all-null row does not affect the statistics, but ensures every pair is returned even for empty input.
    null_rows = rows.sparkSession.range(len(variants), numPartitions=1).selectExpr(
        "id AS variant", f"array_repeat(double(NULL), {len(feature_names)}) AS values"
    )
    moments = pair_moments(
        vectors.unionByName(null_rows),
        F.col("values"),
        len(feature_names),
        F.col("variant"),
    ).filter("i < j")
    name_array = F.lit(list(feature_names))
    name_i = F.get(name_array, "i")
    name_j = F.get(name_array, "j")
    r = F.try_divide("scatter_ij", F.sqrt("scatter_ii") * F.sqrt("scatter_jj"))
    return moments.select(
        F.get(F.lit(list(variants)), "group").alias("variant"),
        F.least(name_i, name_j).alias("feature_x"),
        F.greatest(name_i, name_j).alias("feature_y"),
        F.col("n").alias("n_rows"),
        F.when(F.abs(r) < NEGLIGIBLE_CORRELATION, 0.0)
        .when(F.abs(r) > 1, F.signum(r))
        .otherwise(r)
        .alias("r"),
    )


def top_correlated_pairs(pairs: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` of ``correlation_pairs`` by absolute correlation, compared to nine decimal places."""
    abs_correlations = pairs.filter(F.isnotnull("r")).withColumn("abs_r", F.abs("r"))
    order_by = [F.round("abs_r", 9).desc(), "feature_x", "feature_y"]
    return rank_top_n(abs_correlations, order_by, n, "pair_rank").select(
        "variant", "pair_rank", "feature_x", "feature_y", "abs_r"
    )
