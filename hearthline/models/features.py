"""Clean the features in the modelling dataset and encode them with a fitted vocabulary."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.functions.categories import DECLARED, any_yes_flag, bin_other_codes
from hearthline.functions.names import disambiguate_names, quoted
from hearthline.operators.columns import (
    explode_rows,
    fill_missing,
    numeric_columns,
    text_columns,
)
from hearthline.operators.encoding import (
    Vocabulary,
    build_category_table,
    collect_vocabulary,
)

ROW_KEYS = ("row_no", "tenancy_ref")
STATUS = "last_arrears_status"
# Several of these describe protected characteristics. Every job accepts a reduced feature list instead.
FEATURES = (
    "tenancy_type",
    "current_tenancy",
    "gender",
    "language",
    "marital_status",
    "nationality",
    "relationship",
    "has_garden",
    "n_beds",
    "had_hb",
    "oap",
    "successor_ind",
    "sexual_orientation",
    "tenure",
    "housing_category",
    "letting_type",
    "total_months",
    "percentage_in_arrears",
    "max_consec_months",
    "longterm_arrears_num",
    "current_arrears_length",
    "disability",
)
# Maps each column to (codes to preserve, replacement label for all other declared codes).
BINS = {
    "language": (["ENGLISH"], "NON-ENGLISH"),
    "nationality": (["BRITISH"], "NON-BRITISH"),
    "sexual_orientation": ([], DECLARED),
    "housing_category": (["GN"], "NON-GN"),
    "letting_type": (["F"], "NON-F"),
}
# Above this many encoded features, materializing a row's zeros costs more than sparse vector lookups.
MAX_DENSE_VALUES = 256
# Up to this many indicators, comparing against every category is cheaper than a vocabulary lookup.
MOST_COMPARED_CATEGORIES = 64


def label() -> Column:
    """Return the last arrears status if it is 0 or 1, otherwise null."""
    return F.when(F.col(STATUS).isin(0, 1), F.col(STATUS)).alias("label")


def _stringify_numerics_with_nulls(df: DataFrame, features: Sequence[str]) -> DataFrame:
    null_counts = df.select(
        [
            F.count_if(F.isnull(name)).alias(name)
            for name in numeric_columns(df.select(*features))
        ]
    )
    cols_with_nulls = [
        name for name, count in null_counts.first().asDict().items() if count
    ]
    return df.withColumns(
        {name: F.col(name).cast("string") for name in cols_with_nulls}
    )


def prepare_features(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    numeric_gaps: Literal["zero", "null", "category"] = "zero",
) -> DataFrame:
    """Return the row keys, the cleaned ``features`` and, if the status column is present, the ``label``.

    Missing strings become ND and rare codes are binned. ``numeric_gaps`` controls whether numeric nulls become 0 or
    stay null; with ``category``, numeric columns containing nulls are cast to string and treated as categorical.
    """
    derived_cols = {
        name: bin_other_codes(F.col(name), *BINS[name])
        for name in features
        if name in BINS
    }
    if "disability" in features:
        derived_cols["disability"] = any_yes_flag(
            F.col("disabled"), F.col("at_risk_ind")
        )
    keys = [name for name in ROW_KEYS if name in df.columns]
    features_df = df.withColumns(derived_cols).select(
        *keys, *features, *([label()] if STATUS in df.columns else [])
    )
    if numeric_gaps == "category":
        features_df = _stringify_numerics_with_nulls(features_df, features)
    return fill_missing(features_df, features, numbers=numeric_gaps != "null")


@dataclass(frozen=True)
class Encoder:
    """One-hot encodes prepared string features, dropping the first category, and passes numeric features through.

    Fitted once and saved with the model, so scoring never depends on which categories appear in the input.
    """

    numeric: Sequence[str]
    vocabulary: Vocabulary

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Encoder:
        """Learn the categories of the string columns in ``features``."""
        features_df = df.select(*features)
        cols = text_columns(features_df)
        return cls(
            numeric_columns(features_df),
            collect_vocabulary(build_category_table(features_df, cols), cols),
        )

    @property
    def names(self) -> list[str]:
        """The names of the encoded columns, such as ``n_beds`` and ``tenure_SECURE``."""
        return [
            *self.numeric,
            *(
                f"{name}_{value}"
                for name, values in self.vocabulary.items()
                for value in values[1:]
            ),
        ]

    @property
    def origins(self) -> list[str]:
        """The source feature of each encoded column."""
        return [
            *self.numeric,
            *(name for name, values in self.vocabulary.items() for _ in values[1:]),
        ]

    def value_at(self, index: int) -> Column:
        """Return one element of the ``with_vector`` vector without assembling it. Indicators are boolean."""
        name = quoted(self.origins[index])
        if index < len(self.numeric):
            return F.expr(f"coalesce(double({name}), double('NaN'))")
        categories = [
            value for values in self.vocabulary.values() for value in values[1:]
        ]
        return F.col(name).eqNullSafe(categories[index - len(self.numeric)])

    def with_vector(self, df: DataFrame) -> DataFrame:
        """Add ``features``, the sparse vector of encoded values used for training. Numeric nulls become NaN."""
        terms = [
            f"{i}={value}"
            for i, values in enumerate(self.vocabulary.values())
            for value in values[1:]
        ]
        if len(terms) <= MOST_COMPARED_CATEGORIES:
            indicator_cols = [f"_indicators_{i}" for i in range(len(terms))]
            exprs = {
                name: self.value_at(i).cast("double")
                for i, name in enumerate(indicator_cols, len(self.numeric))
            }
            encoded_df = df.withColumns(exprs)
        else:
            indicator_cols = ["_indicators"]
            terms_sql = ", ".join(
                f"'{i}=' || {quoted(name)}" for i, name in enumerate(self.vocabulary)
            )
            vectorizer = CountVectorizerModel.from_vocabulary(
                terms, "_terms", "_indicators"
            )
            encoded_df = vectorizer.transform(
                df.selectExpr("*", f"array({terms_sql}) AS _terms")
            )
        assembler = VectorAssembler(
            inputCols=[*self.numeric, *indicator_cols],
            outputCol="features",
            handleInvalid="keep",
        )
        return assembler.transform(encoded_df).drop("_terms", *indicator_cols)

    def for_scoring(self, df: DataFrame) -> DataFrame:
        """Add the same ``features`` as ``with_vector``, as a dense array unless there are too many values.

        A tree ensemble reads hundreds of values per row, and each read from a sparse vector requires a search.
        """
        if not 0 < len(self.names) <= MAX_DENSE_VALUES:
            return self.with_vector(df)

        def one_hot_encode(name: str, categories: Sequence[str]) -> Column:
            return F.transform(
                F.lit(list(categories)),
                lambda x: x.eqNullSafe(F.col(quoted(name))).cast("double"),
            )

        numeric_array = F.array(*map(self.value_at, range(len(self.numeric))))
        indicator_arrays = [
            one_hot_encode(name, values[1:])
            for name, values in self.vocabulary.items()
            if values[1:]
        ]
        return df.withColumn("features", F.concat(numeric_array, *indicator_arrays))

    def wide(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols`` and one column per encoded value. Names that differ only in case are numbered."""
        encoded_df = self.with_vector(df).withColumn(
            "features", vector_to_array(F.col("features"))
        )
        indicator_exprs = [
            f"int(features[{i}])" for i in range(len(self.numeric), len(self.names))
        ]
        wide_df = encoded_df.selectExpr(
            *keep_cols, *map(quoted, self.numeric), *indicator_exprs
        )
        return wide_df.toDF(*disambiguate_names([*keep_cols, *self.names]))


def nonzero_entries(
    df: DataFrame, features: Sequence[str], categories_df: DataFrame, key: str
) -> DataFrame:
    """Return (``key``, feature, value) for nonzero encoded values by joining to a ``build_category_table`` result."""
    string_cols = text_columns(df.select(*features))
    entry_exprs = [
        (
            {"name": F.lit(name), "category": F.col(name), "value": F.lit(1.0)}
            if name in string_cols
            else {
                "name": F.lit(name),
                "category": F.lit(""),
                "value": F.col(name).cast("double"),
            }
        )
        for name in features
    ]
    first_categories_df = categories_df.groupBy("name").agg(
        F.min("category").alias("category")
    )
    indicators_df = categories_df.join(
        first_categories_df, ["name", "category"], "left_anti"
    )
    names_df = indicators_df.select(
        "name", "category", F.concat_ws("_", "name", "category").alias("feature")
    )
    entries_df = df.select(key, explode_rows(entry_exprs)).filter("value != 0")
    numeric_df = entries_df.filter(~F.col("name").isin(string_cols)).select(
        key, F.col("name").alias("feature"), "value"
    )
    categorical_df = entries_df.filter(F.col("name").isin(string_cols)).join(
        names_df, ["name", "category"]
    )
    return numeric_df.union(categorical_df.select(key, "feature", "value"))
