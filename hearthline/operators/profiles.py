"""Column profiling. All statistics are computed from value counts, so frequent values do not cause skew."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from hearthline.functions.categories import fill_not_declared
from hearthline.functions.names import quoted
from hearthline.operators.columns import union_by_name, append_null_row
from hearthline.operators.ordering import with_running_sums

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], value_type: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to (``keep``, weight, column_name, value), with one row of weight 1 per input value.

    Each column also gets a null row of weight 0, so that it appears in summaries even for empty input.
    """

    def build_cast_expr(name: str) -> str:
        # Adding zero normalises -0.0 to 0.0; otherwise they would differ when cast to string.
        normalised = (
            f"{quoted(name)} + 0"
            if df.schema[name].dataType == DoubleType()
            else quoted(name)
        )
        return f"CAST({normalised} AS {value_type}) AS {quoted(name)}"

    weighted = append_null_row(
        df.selectExpr(*keep, *map(build_cast_expr, columns), "1L AS weight")
    ).fillna(0, ["weight"])
    return weighted.unpivot([*keep, "weight"], None, "column_name", "value")


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null and distinct counts for every column of every table, scanning each table once."""
    unpivoted = union_by_name(
        unpivot_columns(df, df.columns, "string").withColumn("table_name", F.lit(name))
        for name, df in tables.items()
    )
    value_counts = unpivoted.groupBy("table_name", "column_name", "value").agg(
        F.sum("weight").alias("weight")
    )
    return value_counts.groupBy("table_name", "column_name").agg(
        F.sum("weight").alias("n_rows"),
        F.sum(F.when(F.isnull("value"), F.col("weight"))).alias("n_null"),
        F.count("value").alias("n_distinct"),
    )


def _quantile(value: Column, probability: float) -> Column:
    """Return a linearly interpolated quantile aggregate. Requires the ``with_running_sums`` columns for ``weight``."""
    position = F.when(value.isNotNull(), probability * (F.col("total_weight") - 1))

    def get_value_at(index: Column) -> Column:
        return F.max(
            F.when(
                index.between(
                    F.expr("running_weight - weight"), F.expr("running_weight - 1")
                ),
                value,
            )
        )

    lower = get_value_at(F.floor(position))
    upper = get_value_at(F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the null count, mean, sample standard deviation, min, max and exact interpolated quartiles per column.

    Quartiles are computed from cumulative counts of the sorted values, so no task holds an entire column.
    """
    value_counts = (
        unpivot_columns(df, columns, "double")
        .groupBy(
            "column_name",
            F.isnull("value").alias("is_gap"),
            F.coalesce("value", F.lit(0.0)).alias("value"),
        )
        .agg(F.sum("weight").alias("weight"))
        .withColumn("amount", F.col("value") * F.col("weight"))
    )
    cumulative = with_running_sums(
        value_counts, "value", ["weight", "amount"], by=["column_name", "is_gap"]
    )

    value = F.when(~F.col("is_gap"), F.col("value"))
    weight = F.col("weight")
    mean = F.when(value.isNotNull(), F.try_divide("total_amount", "total_weight"))
    n_values = F.sum(F.when(value.isNotNull(), weight).otherwise(0))
    return cumulative.groupBy("column_name").agg(
        n_values.alias("n_values"),
        (F.sum(weight) - n_values).alias("n_null"),
        F.max(mean).alias("mean"),
        F.sqrt(F.try_divide(F.sum(weight * (value - mean) ** 2), n_values - 1)).alias(
            "std"
        ),
        F.min(value).alias("min_value"),
        *[
            _quantile(value, probability).alias(name)
            for name, probability in QUARTILES.items()
        ],
        F.max(value).alias("max_value"),
    )


def describe_categorical(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the null count, cardinality and mode of each string column, treating null as the ND category."""
    category_counts = (
        unpivot_columns(df, columns, "string")
        .groupBy("column_name", fill_not_declared("value").alias("category"))
        .agg(
            F.sum("weight").alias("n_rows"),
            F.sum(F.when(F.isnull("value"), F.col("weight"))).alias("n_null"),
        )
    )
    has_rows = F.col("n_rows") > 0
    return category_counts.groupBy("column_name").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_null").alias("n_null"),
        F.count_if(has_rows).alias("n_unique"),
        F.min_by(
            F.when(has_rows, F.col("category")), F.struct(-F.col("n_rows"), "category")
        ).alias("top_value"),
        F.max("n_rows").alias("top_count"),
    )
