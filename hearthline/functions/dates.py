"""Date arithmetic for stays, ages and ledger periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365.25


def later_or_second(first: Column, second: Column) -> Column:
    """Return the later of two dates. Unlike ``greatest``, the result is null whenever ``second`` is null."""
    return F.when(first > second, first).otherwise(second)


def earlier_known(first: Column, second: Column) -> Column:
    """Return the earlier of two end dates, treating null as open-ended."""
    return F.least(first, second)


def clip_start(start: Column, end: Column, birth_date: Column) -> Column:
    """Clamp a stay's start to no earlier than the birth date. Return null if birth follows both start and end."""
    born_after_start = birth_date > start
    return (
        F.when(born_after_start & (birth_date > end), None)
        .when(born_after_start, birth_date)
        .otherwise(start)
    )


def parse_iso_day(text: Column | str) -> Column:
    """Parse the yyyy-MM-dd prefix of a date or timestamp string. Return null if it is missing or invalid."""
    return F.regexp_extract(text, r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", 0).try_cast(
        "date"
    )


def age_years(birth_date: Column | str, day: Column | str) -> Column:
    """Return the age on ``day`` in fractional years, using the average year length."""
    return F.datediff(day, birth_date) / DAYS_PER_YEAR


def month_start(day: Column | str) -> Column:
    """Return the first day of the calendar month."""
    return F.trunc(day, "month")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return F.trunc(day, "week")


def month_number(day: Column | str) -> Column:
    """Return a month index that increases by one per calendar month, across year boundaries."""
    return F.year(day) * 12 + F.month(day)
