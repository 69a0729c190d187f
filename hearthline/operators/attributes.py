"""Derive columns from property elements, which hold one row per version of a property attribute."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.operators.skew import (
    HotKeys,
    merge_hot_keys,
    find_hot_keys,
    spread_join,
)

JOIN_KEY = "property_ref"
CODE_COLUMN = "attribute_code"
NUMERIC_COLUMN = "element_numeric_value"
# The version list is copied to every row of its property, so each version is weighted as this many rows.
# With the default rows per slice, this caps a list at about 1,000 versions.
LIST_WEIGHT = 200


@dataclass(frozen=True)
class Attribute:
    """Mapping from an element code to output columns.

    ``value`` is the source element column; None produces a 0/1 existence flag instead.
    ``dates``, if set, is the prefix for additional start and end date columns. ``live_only`` excludes versions
    that ended on or before the cutoff date, and ``only_value`` keeps only versions with that attribute code.
    """

    code: str
    column: str
    value: str | None = CODE_COLUMN
    dates: str | None = None
    live_only: bool = True
    only_value: str | None = None

    @property
    def sources(self) -> dict[str, str]:
        """Mapping from each output column to its source element column."""
        column_map = {self.column: self.value or "element_code"}
        if self.dates:
            column_map |= {
                f"{self.dates}_start_date": "start_date",
                f"{self.dates}_end_date": "element_end_date",
            }
        return column_map


def matches_attributes(attributes: Sequence[Attribute], cutoff_date: date) -> Column:
    """Return a predicate that selects elements matching any of the attributes."""
    code = F.col("element_code")
    is_live = F.isnull("element_end_date") | (F.col("element_end_date") > cutoff_date)
    predicate = code.isin([attribute.code for attribute in attributes]) & (
        is_live
        | code.isin(
            [attribute.code for attribute in attributes if not attribute.live_only]
        )
    )
    for attribute in attributes:
        if attribute.only_value is not None:
            predicate &= (code != attribute.code) | (
                F.col(CODE_COLUMN) == attribute.only_value
            )
    return predicate


def _with_flags(df: DataFrame, attributes: Sequence[Attribute]) -> DataFrame:
    """Convert attributes with no ``value`` column to flags: 1 if the element exists, else 0."""
    flag_columns = [
        attribute.column for attribute in attributes if attribute.value is None
    ]
    return df.withColumns(
        {name: F.isnotnull(name).cast("int") for name in flag_columns}
    )


def _select_expressions(attribute: Attribute) -> list[str]:
    return [f"{source} AS {name}" for name, source in attribute.sources.items()]


def _attach_from_lists(
    df: DataFrame,
    elements: DataFrame,
    attributes: Sequence[Attribute],
    hot_keys: HotKeys | None,
) -> DataFrame:
    """Collect each property's versions into lists, join once, and explode only after the shuffle."""
    version_lists = [
        F.expr(
            f"""collect_list(struct({', '.join(_select_expressions(attribute))})) FILTER (WHERE element_code = '{attribute.code}')
                AS _all_{attribute.column}"""
        )
        for attribute in attributes
    ]
    joined = spread_join(
        df,
        elements.groupBy(JOIN_KEY).agg(*version_lists),
        JOIN_KEY,
        "left",
        hot_left=hot_keys,
    )
    for attribute in attributes:
        joined = joined.selectExpr("*", f"inline_outer(_all_{attribute.column})")
    return joined


def _find_skewed_attributes(
    elements: DataFrame, attributes: Sequence[Attribute]
) -> dict[Attribute, HotKeys]:
    """Map each skewed attribute to the properties that may have too many versions to collect into a list."""
    composite_keys = elements.select(F.struct("element_code", JOIN_KEY).alias("owner"))
    hot_keys = find_hot_keys(composite_keys, "owner", fanout=LIST_WEIGHT)
    if hot_keys is None:
        return {}
    counts = dict(hot_keys.table.groupBy("key.element_code").count().collect())

    def get_hot_keys(code: str) -> HotKeys:
        code_keys = hot_keys.table.filter(F.col("key.element_code") == code)
        return HotKeys(
            code_keys.selectExpr(f"key.{JOIN_KEY} AS key", "slices"), counts[code]
        )

    return {
        attribute: get_hot_keys(attribute.code)
        for attribute in attributes
        if attribute.code in counts
    }


def attach_attributes(
    df: DataFrame,
    elements: DataFrame,
    attributes: Sequence[Attribute],
    hot_keys: HotKeys | None,
) -> DataFrame:
    """Add attribute columns by property, equivalent to one left join per attribute.

    Rows fan out when a property has several versions of an attribute. ``hot_keys`` identifies the skewed
    properties in ``df``. Only attributes too skewed to collect into lists are joined separately.
    """
    columns = [
        *df.columns,
        *(name for attribute in attributes for name in attribute.sources),
    ]
    skewed = _find_skewed_attributes(elements, attributes)
    if non_skewed := [attribute for attribute in attributes if attribute not in skewed]:
        df = _attach_from_lists(df, elements, non_skewed, hot_keys)
    for attribute, hot_properties in skewed.items():
        versions = elements.filter(F.col("element_code") == attribute.code).selectExpr(
            JOIN_KEY, *_select_expressions(attribute)
        )
        df = spread_join(
            df, versions, JOIN_KEY, "left", hot_left=hot_keys, hot_right=hot_properties
        )
        hot_keys = merge_hot_keys(hot_keys, hot_properties)
    return _with_flags(df.selectExpr(*columns), attributes)


def to_version_candidates(
    elements: DataFrame,
    attributes: Sequence[Attribute],
    order_by: Sequence[str],
    keep: Sequence[str],
) -> DataFrame:
    """Return the ``keep`` columns and one struct column per attribute whose maximum is the latest version.

    ``order_by`` lists the SQL expressions that order the versions, nulls first. Ties go to the greater value.
    """
    candidates = [
        f"""if(element_code = '{attribute.code}', struct({', '.join(order_by)}, {attribute.value or 1} AS value), NULL)
            AS {attribute.column}"""
        for attribute in attributes
    ]
    return elements.selectExpr(*keep, *candidates)


def unpack_candidates(df: DataFrame, attributes: Sequence[Attribute]) -> DataFrame:
    """Replace the struct columns from ``to_version_candidates`` with their attribute values."""
    unpacked = df.withColumns(
        {attribute.column: F.col(attribute.column)["value"] for attribute in attributes}
    )
    return _with_flags(unpacked, attributes)
