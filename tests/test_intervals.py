"""Test the interval and streak operators against day-by-day reference calculations."""

import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from hearthline.operators import intervals
from hearthline.operators.streaks import with_streaks
from tests.support import as_hot_keys, assert_same_rows

RNG = random.Random(5)
CALENDAR = [date(2015, 12, 10) + timedelta(offset) for offset in range(60)]
INTERVALS = [
    (
        RNG.choice([1, 1, 2, 3]),
        start,
        start + timedelta(RNG.choice([0, 0, 1, 3, 9])),
        RNG.randrange(1, 4),
    )
    for start in RNG.choices(CALENDAR[:50], k=50)
] * 2
LOOKUP_POINTS = [
    (RNG.choice([1, 2, 4, None]), RNG.choice([*CALENDAR, None])) for _ in range(150)
]
DISTINCT_LOOKUP_POINTS = {(key, day) for key, day in LOOKUP_POINTS if key and day}


def find_covering_intervals(key, day):
    return [span for span in INTERVALS if span[0] == key and span[1] <= day <= span[2]]


def expand_to_days(df, *columns):
    return [
        (row.key, day, *(row[name] for name in columns))
        for row in df.collect()
        for day in CALENDAR
        if row.first_day <= day <= row.last_day
    ]


COVERED_POINTS = [
    (key, day)
    for key in (1, 2, 3)
    for day in CALENDAR
    if find_covering_intervals(key, day)
]


@pytest.fixture(scope="module")
def spans(spark):
    return spark.createDataFrame(
        INTERVALS, "key int, first_day date, last_day date, weight int"
    )


@pytest.fixture(scope="module")
def wanted(spark):
    return spark.createDataFrame(LOOKUP_POINTS, "key int, asked date")


def test_remove_overlaps_covers_each_day_once(spans):
    assert_same_rows(
        expand_to_days(intervals.remove_overlaps(spans.drop("weight"), ["key"])),
        COVERED_POINTS,
    )


@pytest.mark.parametrize("busy", [{}, {1: 4}])
def test_range_join_matches_days_to_covering_spans(spark, spans, wanted, busy):
    joined_df = intervals.join_days_to_spans(
        spans, wanted, "key", "asked", as_hot_keys(spark, busy)
    )
    assert_same_rows(
        joined_df.collect(),
        [
            (*span, day)
            for key, day in DISTINCT_LOOKUP_POINTS
            for span in find_covering_intervals(key, day)
        ],
    )


@pytest.mark.parametrize("busy", [{}, {1: 4}])
def test_split_at_boundaries_aggregates_each_segment(spark, spans, busy):
    segments_df = intervals.split_at_boundaries(
        spans, ["key"], {"weight": F.max}, as_hot_keys(spark, busy)
    )
    expected = [
        (key, day, max(span[3] for span in find_covering_intervals(key, day)))
        for key, day in COVERED_POINTS
    ]
    assert_same_rows(expand_to_days(segments_df, "weight"), expected)


@pytest.mark.parametrize("busy", [{}, {1: 4, None: 2}])
def test_min_max_by_day_aggregates_covering_spans(spark, spans, wanted, busy):
    hot_keys = as_hot_keys(spark, busy)
    result_df = intervals.min_max_by_day(
        wanted.distinct(), spans, ["key"], "asked", {"weight": F.min}, hot_keys
    )
    expected = [
        (*point, min(span[3] for span in find_covering_intervals(*point)))
        for point in DISTINCT_LOOKUP_POINTS
        if find_covering_intervals(*point)
    ]
    assert_same_rows(result_df.collect(), expected)


def test_min_max_by_day_matches_unbounded_span_at_date_limits(spark):
    unbounded_df = intervals.to_spans(
        spark.sql("SELECT 1 key, 7 weight, date(NULL) AS a, date(NULL) AS b"), "a", "b"
    )
    limits_df = spark.sql(
        f"SELECT 1 key, explode(array({intervals.MIN_DATE}, {intervals.MAX_DATE})) AS asked"
    )
    result_df = intervals.min_max_by_day(
        limits_df,
        unbounded_df,
        ["key"],
        "asked",
        {"weight": F.max},
        as_hot_keys(spark, {1: 2}),
    )
    assert [row.weight for row in result_df.collect()] == [7, 7]


def test_totals_as_of_sums_covering_spans(spans, wanted):
    totals_df = intervals.totals_as_of(
        wanted, intervals.spans_to_deltas(spans, ["key"], ["weight"]), ["key"], "asked"
    )
    expected = [
        (key, day, sum(span[3] for span in find_covering_intervals(key, day)))
        for key, day in DISTINCT_LOOKUP_POINTS
    ]
    assert_same_rows(totals_df.collect(), expected)


def test_deltas_to_spans_preserves_totals_and_merges_adjacent_equal_runs(spans):
    runs_df = intervals.deltas_to_spans(
        intervals.spans_to_deltas(spans, ["key"], ["weight"]), ["key"], "weight"
    )
    expected = [
        (key, day, sum(span[3] for span in find_covering_intervals(key, day)))
        for key, day in COVERED_POINTS
    ]
    assert_same_rows(expand_to_days(runs_df, "weight"), expected)
    boundary_counts = Counter(
        (run.key, day, run.weight)
        for run in runs_df.collect()
        for day in (run.first_day, run.last_day + timedelta(1))
    )
    assert max(boundary_counts.values()) == 1


def test_streaks_reset_on_inactive_or_missing_month(spark):
    months = [
        (2015, 11, 5),
        (2015, 12, 5),
        (2016, 1, 5),
        (2016, 2, 0),
        (2016, 3, 5),
        (2016, 5, 5),
        (2016, 6, 5),
    ]
    df = spark.createDataFrame(
        [(1, date(y, m, 1), owed) for y, m, owed in months],
        "key int, month date, owed int",
    )
    streak_rows = (
        with_streaks(df, "key", "month", "month", F.col("owed") > 0)
        .orderBy("month")
        .collect()
    )
    assert [row.streak_length for row in streak_rows] == [1, 2, 3, 0, 1, 1, 2]
    assert [row.was_active for row in streak_rows] == [
        None,
        True,
        True,
        True,
        False,
        None,
        True,
    ]
    assert [row.streak_start and row.streak_start.month for row in streak_rows] == [
        11,
        11,
        11,
        None,
        3,
        5,
        5,
    ]
