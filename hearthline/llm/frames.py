"""Column expressions and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthline.session import new_run_folder

HASH_BUCKETS = 1 << 53
SAMPLED_KEYS_PER_RANGE = 50


def sanitise_text(text: Column | str) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def document_key(key: str, text_col: str) -> Column:
    """Return a composite key that identifies and sorts documents by id (nulls last), then by text hash."""
    return F.struct(
        F.isnull(key).alias("unnamed"),
        F.col(key).alias("id"),
        F.xxhash64(text_col).alias("digest"),
    )


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)`` with ``value`` evaluated once per row.

    The optimizer would otherwise inline it into the lambdas of ``body``, re-evaluating it for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def index_array(count: Column) -> Column:
    """Return the indices 0 to ``count`` - 1, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and read it back.

    Like a checkpoint, this survives executor loss. It also gives later steps column pruning and size statistics.
    """
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hash_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number in [0, 1)."""
    return F.pmod(F.xxhash64(*columns), F.lit(HASH_BUCKETS)) / HASH_BUCKETS


def bounded_sample(
    df: DataFrame, max_rows: int, key: str, row_count: int | None = None
) -> DataFrame:
    """Sample about ``max_rows`` rows, never more, independent of partitioning. Pass ``row_count`` to skip a count."""
    row_count = df.count() if row_count is None else row_count
    return (
        df.filter(hash_uniform(key) * row_count < 2 * max_rows)
        .orderBy(hash_uniform(key))
        .limit(max_rows)
    )


def limit_to_budget(
    df: DataFrame,
    size: Column,
    budget: int,
    order_by: Column,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Keep the first rows of a bounded sample whose cumulative size per ``group_by`` group is within ``budget``."""
    running_window = (
        Window.partitionBy(*group_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total_col = unused_column_name(df, "spent")
    candidates = df.filter(size <= budget).withColumn(
        running_total_col, F.sum(size).over(running_window)
    )
    return candidates.filter(F.col(running_total_col) <= budget).drop(running_total_col)


def compute_range_bounds(df: DataFrame, key: str, num_ranges: int) -> list[int]:
    """Return lower bounds for up to ``num_ranges`` balanced ranges of the integer ``key``, starting at its minimum."""
    key_count, min_key = df.agg(F.count(key), F.min(key)).first()
    if not key_count:
        return []
    sampled = df.select(key).filter(
        F.isnotnull(key)
        & (hash_uniform(key) * key_count < SAMPLED_KEYS_PER_RANGE * num_ranges)
    )
    keys = sorted({min_key, *sampled.distinct().toArrow()[0].to_pylist()})
    return sorted({keys[i * len(keys) // num_ranges] for i in range(num_ranges)})


def range_partition_id(key: Column, lower_bounds: Sequence[int]) -> Column:
    """Find the index of the range partition containing ``key`` by binary search. Nulls go to the last partition."""
    if len(lower_bounds) < 2:
        return F.lit(0)
    bounds = F.split(F.lit(",".join(map(str, lower_bounds))), ",").cast("array<bigint>")
    steps = F.lit([1 << bit for bit in reversed(range(len(lower_bounds).bit_length()))])
    index = F.aggregate(
        steps,
        F.lit(0),
        lambda acc, step: F.when(
            F.get(bounds, acc + step) <= key, acc + step
        ).otherwise(acc),
    )
    return F.when(key.isNull(), len(lower_bounds) - 1).otherwise(index)
