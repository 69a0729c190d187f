"""Flags and binning for categorical codes. Comparisons are case- and whitespace-sensitive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_DECLARED = "ND"
DECLARED = "D"


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def any_yes_flag(*answers: Column) -> Column:
    """Return 1 if any of the Y/N answers is Y, else 0. Nulls are ignored."""
    return flag(F.lit("Y").isin(*answers))


def tri_state_flag(first: Column, second: Column) -> Column:
    """Merge two Y/N answers: ND if either is null, else Y if either is Y, N if both are N, else null."""
    return (
        F.when(first.isNull() | second.isNull(), NOT_DECLARED)
        .when(any_yes_flag(first, second) == 1, "Y")
        .when((first == "N") & (second == "N"), "N")
    )


def fill_not_declared(code: Column | str) -> Column:
    """Replace null codes with ND."""
    return F.coalesce(code, F.lit(NOT_DECLARED))


def bin_other_codes(
    code: Column, retained_codes: Sequence[str], other_label: str
) -> Column:
    """Map codes outside ``retained_codes`` to ``other_label``, leaving ND and null unchanged."""
    return F.when(~code.isin(*retained_codes, NOT_DECLARED), other_label).otherwise(
        code
    )


def postcode_district(postcode: Column | str) -> Column:
    """Extract the uppercase outward code of a UK postcode, ignoring spaces. Return null if it is malformed."""
    compact = F.translate(postcode, " ", "")
    district = F.regexp_extract(
        compact, r"\A([A-Za-z][A-Za-z0-9]{1,3})[0-9][A-Za-z]{2}\z", 1
    )
    return F.nullif(F.upper(district), F.lit(""))
