"""Column operators: selecting, renaming, filling nulls and exploding into rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from hearthline.functions.categories import NOT_DECLARED
from hearthline.functions.names import to_safe_names


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def sanitise_names(df: DataFrame) -> DataFrame:
    """Restrict column names to safe characters; raises ``ValueError`` if the sanitised names collide."""
    return df.toDF(*to_safe_names(df.columns))


def normalise_codes(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Uppercase and right-trim codes so that they compare as they would in a case-insensitive database."""
    return df.withColumns(
        {name: F.upper(F.rtrim(name)) for name in columns if name in df.columns}
    )


def fill_missing(
    df: DataFrame, columns: Iterable[str], *, numbers: bool = True
) -> DataFrame:
    """Fill nulls in ``columns``: ND for strings and, if ``numbers`` is true, 0 for numeric columns."""
    names = list(columns)
    filled = df.fillna(NOT_DECLARED, names)
    return filled.fillna(0, names) if numbers else filled


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so that summaries that ignore nulls still produce all their rows on empty input."""
    return union_by_name([df, df.sparkSession.range(1, numPartitions=1).select()])


def explode_rows(row_specs: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator for ``select`` that explodes each input row into one output row per mapping."""
    return F.inline(
        F.array(
            *[
                F.struct(*[value.alias(name) for name, value in spec.items()])
                for spec in row_specs
            ]
        )
    )
