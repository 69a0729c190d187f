"""One-hot encoding with explicit categories, so that the output schema never depends on the input data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.functions.names import quoted

Vocabulary = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class OneHot:
    """One-hot encoding spec for a categorical column, with 0/1 indicators named ``<prefix>_<category>``.

    ``other`` names an extra indicator for unlisted codes, and ``missing`` adds ``<prefix>_nan`` for nulls.
    ``answered_with`` names a second column that shows whether the question was answered. Where it is non-null,
    any value outside the categories, including null, counts as other; where it is null, other is never set.
    """

    column: str
    prefix: str
    categories: Sequence[str]
    other: str | None = None
    missing: bool = True
    answered_with: str | None = None

    def conditions(self) -> dict[str, Column]:
        """Return the boolean condition for each indicator, keyed by name. Conditions never evaluate to null."""
        code = F.col(quoted(self.column))
        conditions = {
            category: code.eqNullSafe(category) for category in self.categories
        }
        is_answered = F.isnotnull(quoted(self.answered_with or self.column))
        if self.other:
            conditions[self.other] = is_answered & ~code.isin(
                *self.categories
            ).eqNullSafe(True)
        if self.missing:
            conditions["nan"] = code.isNull() & ~is_answered
        return {
            f"{self.prefix}_{name}": condition for name, condition in conditions.items()
        }

    def indicators(self) -> dict[str, Column]:
        """Return the indicator columns by name."""
        return {
            name: condition.cast("int") for name, condition in self.conditions().items()
        }


def build_category_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return (name, category) for each distinct non-null value in ``columns``, with no cardinality limit."""
    string_columns = [
        F.col(quoted(name)).cast("string").alias(name) for name in columns
    ]
    unpivoted = df.select(
        string_columns or [F.lit(None).cast("string").alias("none")]
    ).unpivot([], None, "name", "category")
    return unpivoted.dropna().distinct()


def collect_vocabulary(categories: DataFrame, columns: Sequence[str]) -> Vocabulary:
    """Collect the output of ``build_category_table`` into lists sorted by code point.

    Intended for models with one parameter per category.
    """
    vocabulary: dict[str, list[str]] = {column: [] for column in columns}
    for name, category in sorted(categories.collect()):
        vocabulary[name].append(category)
    return vocabulary


def build_one_hot_specs(
    vocabulary: Vocabulary, *, drop_first: bool, missing: bool
) -> list[OneHot]:
    """Build a ``OneHot`` spec for each column in the vocabulary. Out-of-vocabulary values set no indicator."""
    return [
        OneHot(
            column,
            column,
            categories[1:] if drop_first else categories,
            missing=missing,
        )
        for column, categories in vocabulary.items()
    ]
