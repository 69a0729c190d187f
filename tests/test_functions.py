"""Edge-case tests for column expressions."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from hearthline.functions import categories, dates, names

EARLY = date(2010, 1, 1)
MIDDLE = date(2012, 5, 1)
LATE = date(2014, 1, 1)


@pytest.fixture
def check(spark):
    """Return a helper that checks a column function against (*inputs, expected) test cases."""

    def assert_cases(func, dtype, cases):
        input_cols = [f"argument_{i}" for i in range(len(cases[0]) - 1)]
        df = spark.createDataFrame(
            [case[:-1] for case in cases],
            ", ".join(f"{name} {dtype}" for name in input_cols),
        )
        assert [
            tuple(row)
            for row in df.select("*", func(*map(F.col, input_cols))).collect()
        ] == cases

    return assert_cases


def test_later_or_second_is_null_when_second_is_null(check):
    cases = [
        (LATE, EARLY, LATE),
        (EARLY, LATE, LATE),
        (LATE, None, None),
        (None, LATE, LATE),
    ]
    check(dates.later_or_second, "date", cases)


def test_earlier_known_ignores_nulls(check):
    cases = [
        (LATE, EARLY, EARLY),
        (LATE, None, LATE),
        (None, LATE, LATE),
        (None, None, None),
    ]
    check(dates.earlier_known, "date", cases)


def test_clips_stay_start_to_birth_date(check):
    cases = [
        (EARLY, LATE, MIDDLE, MIDDLE),
        (EARLY, MIDDLE, LATE, None),
        (EARLY, LATE, LATE, LATE),
        (EARLY, None, LATE, LATE),
        (LATE, EARLY, MIDDLE, LATE),
    ]
    check(dates.clip_start, "date", cases)


def test_parses_only_valid_iso_dates(check):
    valid = [
        (text, date(2012, 2, 29))
        for text in ("2012-02-29", "2012-02-29 00:00:00", "2012-02-29x")
    ]
    invalid = [
        (text, None)
        for text in (
            "2013-02-29",
            "2013-2-1",
            "2013",
            " 2013-02-01",
            "0000-01-01",
            "",
            None,
        )
    ]
    check(dates.parse_iso_day, "string", valid + invalid)


def test_week_starts_on_monday_across_year_boundary(check):
    check(
        dates.week_start,
        "date",
        [(date(2017, 1, 1), date(2016, 12, 26)), (date(2017, 1, 2), date(2017, 1, 2))],
    )


def test_null_overrides_yes_in_tri_state_flag(check):
    check(
        categories.tri_state_flag,
        "string",
        [("Y", None, "ND"), ("Y", "N", "Y"), ("N", "N", "N"), ("X", "N", None)],
    )


def test_null_does_not_override_yes_in_any_yes_flag(check):
    check(
        categories.any_yes_flag,
        "string",
        [("Y", None, 1), (None, "Y", 1), (None, None, 0), ("y", "N", 0)],
    )


def test_binning_matches_exactly_and_preserves_missing_values(check):
    cases = [
        ("ENGLISH", "ENGLISH"),
        ("ENGLISH ", "other"),
        ("", "other"),
        ("ND", "ND"),
        (None, None),
    ]
    check(
        lambda code: categories.bin_other_codes(code, ["ENGLISH"], "other"),
        "string",
        cases,
    )


def test_postcode_district(check):
    cases = [("qa12 3xy", "QA12"), (" Q 11AA ", "Q1")]
    cases += [(text, None) for text in ("QA12", "QA1 2XY\n", "ßA1 2XY", None)]
    check(categories.postcode_district, "string", cases)


def test_rejects_names_that_collide_after_sanitizing():
    assert names.to_safe_names(["Tenancy Ref", "Area (sqm)", "n_beds"]) == [
        "TenancyRef",
        "Areasqm",
        "n_beds",
    ]
    with pytest.raises(ValueError, match="collide"):
        names.to_safe_names(["a b", "AB"])


def test_case_insensitive_duplicate_names_get_numeric_suffix():
    assert names.disambiguate_names(["g_M", "g_m_2", "g_m"]) == [
        "g_M",
        "g_m_2",
        "g_m_3",
    ]
