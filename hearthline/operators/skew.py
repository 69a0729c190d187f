"""Skewed joins, in which one key holds a large share of the rows, such as a block let under a single tenancy.

Adaptive query execution (AQE) splits a skewed partition when both sides of a join come straight from a shuffle,
so plain lookups rely on it. It cannot help when one side has just been aggregated on the join key,
or when few input rows fan out into many. Those joins use ``spread_join``, which salts only the hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.session import estimate_size_bytes, materialise, get_shuffle_partitions

ROWS_PER_SALT_SETTING = "spark.hearthline.rowsPerSlice"
DEFAULT_ROWS_PER_SALT = 200_000
SAMPLED_ROWS_PER_SALT = 50
# Salts are hash-partitioned, so several per task are needed to balance the load. More would only add replication.
SALTS_PER_TASK = 16
# Above this many hot keys, the lookup uses a shuffle join instead, and AQE handles its skew.
MOST_BROADCAST_KEYS = 1_000_000


@dataclass(frozen=True)
class HotKeys:
    """A table (key, slices) of salt counts for keys too large for one task, and an upper bound on its row count."""

    table: DataFrame
    count: int

    def attach(self, rows: DataFrame, key: str, name: str) -> DataFrame:
        """Add the column ``name`` with the salt count of the row's key, or null if the key is not hot."""
        lookup = self.table.toDF("_hot_key", name)
        lookup = F.broadcast(lookup) if self.count <= MOST_BROADCAST_KEYS else lookup
        return rows.join(lookup, F.col(key).eqNullSafe(F.col("_hot_key")), "left").drop(
            "_hot_key"
        )


def rows_per_slice(rows: DataFrame) -> int:
    """Return the configured limit on the rows of one key that a single task should process."""
    return int(
        rows.sparkSession.conf.get(ROWS_PER_SALT_SETTING, str(DEFAULT_ROWS_PER_SALT))
    )


def find_hot_keys(
    rows: DataFrame, key: str, *, fanout: int = 1, weight: str | None = None
) -> HotKeys | None:
    """Return all keys, including null, that are too large for one task, or None if there are none.

    ``fanout`` is the expected number of output rows per input row, and the column ``weight`` holds the number of rows
    each row represents. Without weights, sizes are estimated from a sample of the key column, unless that whole column
    is too small to matter. Sizes affect only partitioning, never the result of a join.
    """
    max_rows = max(1.0, rows_per_slice(rows) / fanout)
    if weight:
        sizes = rows.groupBy(key).agg(F.sum(weight).alias("size"))
    elif estimate_size_bytes(rows.select(key)) <= max_rows:
        return None
    else:
        fraction = min(1.0, SAMPLED_ROWS_PER_SALT / max_rows)
        sizes = (
            rows.select(key)
            .sample(fraction, seed=0)
            .groupBy(key)
            .agg((F.count("*") / fraction).alias("size"))
        )
    num_salts = F.least(
        F.ceil(F.col("size") / max_rows),
        F.lit(SALTS_PER_TASK * get_shuffle_partitions(rows.sparkSession)),
    )
    hot_key_sizes = sizes.filter(F.col("size") > max_rows)
    table = materialise(
        hot_key_sizes.select(
            F.col(key).alias("key"), num_salts.cast("int").alias("slices")
        )
    )
    count = table.count()
    return HotKeys(table, count) if count else None


def merge_hot_keys(*found: HotKeys | None) -> HotKeys | None:
    """Return the union of several sets of hot keys, keeping the highest salt count for each key."""
    found = [hot for hot in found if hot]
    if len(found) < 2:
        return next(iter(found), None)
    combined = reduce(DataFrame.union, [hot.table for hot in found])
    return HotKeys(
        combined.groupBy("key").agg(F.max("slices").alias("slices")),
        sum(hot.count for hot in found),
    )


def _add_salt(
    skewed_df: DataFrame, other_df: DataFrame, key: str, hot: HotKeys, name: str
) -> tuple[DataFrame, DataFrame]:
    """Add the salt column ``name``, assigning one salt per ``skewed_df`` row and replicating ``other_df`` per salt.

    Salts for a hot key start at 1. All other keys get the single salt 0.
    """
    num_salts = F.col(name)
    # Unlike a random salt, this is stable across task retries. The partition id spreads out duplicate rows.
    salt = F.coalesce(
        F.pmod(F.hash("*", F.spark_partition_id()), num_salts) + 1, F.lit(0)
    )
    all_salts = F.explode(
        F.coalesce(F.sequence(F.lit(1), num_salts), F.array(F.lit(0)))
    )
    return hot.attach(skewed_df, key, name).withColumn(name, salt), hot.attach(
        other_df, key, name
    ).withColumn(name, all_salts)


def spread_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    hot_left: HotKeys | None = None,
    hot_right: HotKeys | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Return the same rows as ``left.join(right, on, how)``, salting the hot values of the first join key.

    The rows of a hot key are distributed across salts, and its rows on the other side are replicated for each salt.
    ``how`` is inner, left, left_semi or left_anti. ``hot_right`` is supported for inner joins, and for single-key
    left joins if it was computed from ``right`` itself. ``nulls_match`` makes the key comparison null-safe.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key = keys[0]
    if hot_right and not nulls_match:
        hot_right = HotKeys(hot_right.table.filter(F.isnotnull("key")), hot_right.count)
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"cannot spread a {how} join")
    if hot_right and not (how == "inner" or (how == "left" and len(keys) == 1)):
        raise ValueError(f"cannot slice the right side of this {how} join")

    salt_cols = []
    if hot_left:
        left, right = _add_salt(left, right, key, hot_left, "_left_slice")
        salt_cols.append("_left_slice")
    if hot_right:
        right, left = _add_salt(right, left, key, hot_right, "_right_slice")
        salt_cols.append("_right_slice")
    # A fixed partition count stops AQE from coalescing small partitions that fan out in the join.
    # A null-safe join hashes its keys differently, so repartitioning would only add a shuffle.
    if salt_cols and not nulls_match:
        repartition_args = [
            get_shuffle_partitions(left.sparkSession),
            *keys,
            *salt_cols,
        ]
        left = left.repartition(*repartition_args)
        # An inner join may broadcast its left side, in which case the right side determines parallelism.
        right = right.repartition(*repartition_args) if how == "inner" else right

    right_aliases = {name: f"_partner_{name}" for name in (*keys, *salt_cols)}
    join_conditions = [
        (
            F.col(name).eqNullSafe(F.col(alias))
            if nulls_match
            else F.col(name) == F.col(alias)
        )
        for name, alias in right_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_aliases), join_conditions, how)
    if hot_right and how == "left":
        # A key that is hot on the right always has a match, so drop replicas whose salt has no right-side rows.
        joined = joined.filter(
            F.isnotnull(right_aliases["_right_slice"]) | (F.col("_right_slice") == 0)
        )
    return joined.drop(*salt_cols, *right_aliases.values())
