"""Streak detection (gaps and islands): runs of consecutive periods in which a condition holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthline.functions.dates import month_number


def _period_number(period: Column, unit: str) -> Column:
    if unit == "month":
        return month_number(period)
    if unit == "week":
        return F.floor(F.unix_date(period) / 7)
    raise ValueError(f"unit must be 'month' or 'week', not {unit!r}")


def with_streaks(
    df: DataFrame, key: str, period_col: str, unit: str, is_active: Column
) -> DataFrame:
    """Add streak columns. ``df`` must have one row per key and period, given as the start date of a month or week.

    A streak ends at a period that is missing or where ``is_active`` does not hold. Three columns are added:

    - ``was_active``: the state in the previous period, null if that period has no row;
    - ``streak_start``: the first period of the streak, null outside a streak;
    - ``streak_length``: the number of periods in the streak up to this one, 0 outside a streak.
    """
    window = Window.partitionBy(key).orderBy(period_col)
    period_number = _period_number(F.col(period_col), unit)
    is_consecutive = F.lag(period_number).over(window) == period_number - 1
    is_start = is_active & ~F.col("was_active").eqNullSafe(True)
    length = period_number - _period_number(F.col("streak_start"), unit) + 1
    return (
        df.withColumn(
            "was_active", F.when(is_consecutive, F.lag(is_active).over(window))
        )
        .withColumn(
            "streak_start",
            F.when(is_active, F.max(F.when(is_start, F.col(period_col))).over(window)),
        )
        .withColumn("streak_length", F.coalesce(length, F.lit(0)).cast("int"))
    )
