"""Key-based operators: exclusion lists, existence flags and the latest record per key."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.operators.skew import HotKeys, spread_join


def is_allowed_key(key: str, excluded: Collection[object]) -> Column:
    """Return a predicate for keys not in ``excluded``. As with SQL's NOT IN, null keys do not pass."""
    return F.isnotnull(key) & ~F.col(key).isin(*excluded)


def with_exists_flag(
    df: DataFrame,
    other: DataFrame,
    key: str,
    flag_col: str,
    *,
    hot: HotKeys | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Add ``flag_col``: 1 if ``other`` has a row with the same key, else 0. No rows are dropped or duplicated.

    When ``other`` is a subset of ``df``, this flags whole groups without shuffling each group to a single task.
    """
    existing_keys = other.select(key).distinct().withColumn(flag_col, F.lit(1))
    flagged = spread_join(
        df, existing_keys, key, "left", hot_left=hot, nulls_match=nulls_match
    )
    return flagged.withColumn(flag_col, F.coalesce(flag_col, F.lit(0)))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` values; the remaining columns break ties.

    Uses an aggregate rather than a window, so each task shuffles only one row per key regardless of skew.
    """
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_columns)).alias("_latest")
    )
    return latest.select(
        *[name if name in keys else f"_latest.{name}" for name in df.columns]
    )
