"""Binning and one-hot encoding of personal attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.functions.categories import tri_state_flag
from hearthline.functions.names import disambiguate_names
from hearthline.operators.encoding import OneHot
from hearthline.plans.households import PERSON_CODES, read_stays
from hearthline.sources.tables import read_table

# Category codes that get their own indicator column. "disability" combines the disabled and at-risk fields.
PERSON_INDICATORS = (
    OneHot("language", "lang", ["ENGLISH"], other="not_english"),
    OneHot("gender", "gender", ["M", "X"]),
    OneHot("nationality", "nationality", ["BRITISH"], other="not_british"),
    OneHot("disability", "disability", ["N", "ND", "Y"], missing=False),
    OneHot("marital_status", "marital", ["MAR", "SING"], other="other"),
    OneHot("ethnic_origin", "ethnicity", ["1", "12", "13"], other="other"),
    OneHot("at_risk_ind", "at_risk", ["Y"]),
    OneHot(
        "sexual_orientation",
        "orientation",
        ["HET"],
        other="not_het",
        answered_with="marital_status",
    ),
)


def encode_persons(
    persons: DataFrame,
    passthrough_columns: Sequence[str],
    encodings: Sequence[OneHot] = PERSON_INDICATORS,
) -> DataFrame:
    """One-hot encode personal attributes, returning ``passthrough_columns`` then indicators with lowercase names."""
    indicators = {
        name: column
        for encoding in encodings
        for name, column in encoding.indicators().items()
    }
    df = persons.withColumn(
        "disability", tri_state_flag(F.col("disabled"), F.col("at_risk_ind"))
    )
    return df.select(*passthrough_columns, *indicators.values()).toDF(
        *disambiguate_names([*passthrough_columns, *map(str.lower, indicators)])
    )


def person_category_indicators(
    spark: SparkSession,
    source_dir: str,
    *,
    encodings: Sequence[OneHot] = PERSON_INDICATORS,
) -> DataFrame:
    """Bin each person's attributes into a few categories and one-hot encode them."""
    return encode_persons(
        read_table(spark, source_dir, "parties"), ["person_ref"], encodings
    )


def household_member_indicators(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the cleaned stays with each person's category codes replaced by one-hot indicator columns."""
    stays = read_stays(spark, source_dir)
    return encode_persons(stays, stays.drop(*PERSON_CODES).columns)
