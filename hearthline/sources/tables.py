"""Readers for the housing source tables, each stored as a Parquet file or directory named ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hearthline.session import map_concurrently
from hearthline.sources.schemas import SCHEMAS, check_schema, without

Tables = Mapping[str, DataFrame]


def table_path(source_dir: str, name: str) -> str:
    """Return the path of the named table in a source directory."""
    return f"{source_dir}/{name}.parquet"


def read_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    optional_columns: Collection[str] = (),
) -> DataFrame:
    """Read Parquet with an explicit schema, omitting any ``optional_columns`` missing from the data.

    The stored schema is validated first, because Spark would read a missing column as nulls.
    """
    actual_schema = spark.read.parquet(path).schema
    expected_schema = without(
        schema, *[name for name in optional_columns if name not in actual_schema.names]
    )
    check_schema(actual_schema, expected_schema, path)
    return spark.read.schema(expected_schema).parquet(path)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one table from a source directory, validating its schema."""
    return read_parquet(spark, table_path(source_dir, name), SCHEMAS[name])


def read_tables(spark: SparkSession, source_dir: str, *names: str) -> Tables:
    """Validate and read several tables concurrently, and return them keyed by name."""
    return dict(
        zip(
            names,
            map_concurrently(
                spark, lambda name: read_table(spark, source_dir, name), names
            ),
        )
    )
