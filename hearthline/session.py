"""Helpers for Spark session setup, shared storage, and running independent Spark actions concurrently."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A megabyte of Parquet holds about 100,000 ledger rows, which is enough work for one task.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
SPLIT_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.files.openCostInBytes",
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. Results do not depend on any of them."""
    builder = SparkSession.builder.appName("hearthline").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def splits_of_at_most(spark: SparkSession, max_bytes: int) -> Iterator[None]:
    """Temporarily cap input splits at ``max_bytes``, scaling the open cost so small-file packing is unchanged."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    split_bytes = parse_bytes(spark.conf.get(SPLIT_SETTINGS[0]))
    original_settings = (
        {name: spark.conf.get(name, None) for name in SPLIT_SETTINGS}
        if split_bytes > max_bytes
        else {}
    )
    try:
        for name in original_settings:
            spark.conf.set(
                name, parse_bytes(spark.conf.get(name)) * max_bytes // split_bytes
            )
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows`` without triggering a Spark job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hearthline-"))
    return sc.getCheckpointDir()


def new_run_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared folder for one run's files."""
    return f"{get_shared_folder(spark)}/hearthline/runs/{name}-{uuid.uuid4().hex[:12]}"


def materialise(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, so the data survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def materialise_columns(rows: DataFrame, name: str) -> DataFrame:
    """Like ``materialise``, but writes Parquet so downstream reads of large DataFrames benefit from column pruning."""
    folder = new_run_folder(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int = 10,
) -> list[Result]:
    """Apply ``action``, which runs Spark jobs, to the items concurrently and return the results in input order.

    Iterative model fits leave most cores idle between their short jobs, so they benefit from running concurrently.
    """
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
