"""Helpers for building tables and comparing rows."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from hearthline.operators.skew import HotKeys
from hearthline.sources.schemas import SCHEMAS


def make_arrow_table(table_name, rows):
    """Build an Arrow table from dicts using the named table's schema. Missing columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))


def write_tables(folder, **rows):
    """Write all source tables to a directory as Parquet. Omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def as_hot_keys(spark, slices_by_key):
    """Build HotKeys from a mapping of key to slice count, or return None if it is empty."""
    df = spark.createDataFrame(list(slices_by_key.items()), "key bigint, slices int")
    return HotKeys(df, len(slices_by_key)) if slices_by_key else None


def with_read_counter(rows):
    """Return the DataFrame and an accumulator that is incremented every time a row is evaluated."""
    read_counter = rows.sparkSession.sparkContext.accumulator(0)
    count_read = F.udf(
        lambda: read_counter.add(1) is None, "boolean"
    ).asNondeterministic()
    return rows.where(count_read()), read_counter


def run_sql(source_dir, query):
    """Run a DuckDB query over a source directory and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{source_dir}/{name}.parquet").create_view(name)
        result = connection.sql(query)
        return result.columns, result.fetchall()


def _row_sort_key(row):
    non_floats = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return (
        [type(value).__name__ for value in row],
        non_floats,
        [value for value in row if isinstance(value, float)],
    )


def _values_match(found, expected):
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-11)
    return found == expected


def assert_same_rows(found, expected):
    """Assert that two multisets of rows are equal within floating-point tolerance."""
    found, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (found, expected)
    )
    assert len(found) == len(expected)
    assert [
        (a, b)
        for a, b in zip(found, expected)
        if len(a) != len(b) or not all(map(_values_match, a, b))
    ][:3] == []


def assert_matches_sql(df, source_dir, query):
    """Assert that a DataFrame has the same columns and rows as the result of a SQL query."""
    columns, rows = run_sql(source_dir, query)
    assert df.columns == columns
    assert_same_rows(df.collect(), rows)


def pairwise_auc(labels, scores):
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    differences = scores[labels == 1][:, None] - scores[labels == 0]
    return (differences > 0).mean() + (differences == 0).mean() / 2


def read_export(folder):
    """Read exported CSV files into a pandas DataFrame without using Spark."""
    with duckdb.connect() as connection:
        return connection.read_csv(f"{folder}/*.csv", header=True).df()


@contextmanager
def settings(spark, overrides):
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
