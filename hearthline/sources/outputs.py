"""Versioned publishing of a job's tables, CSV exports and report to its output directory."""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from hearthline.functions.names import quoted
from hearthline.session import map_concurrently, new_run_folder
from hearthline.sources.csv_files import write_csv
from hearthline.sources.files import qualify_path, read_json, write_json
from hearthline.sources.versions import VersionedOutput

log = logging.getLogger(__name__)


class Outputs:
    """Writes a job's named outputs under ``output_dir``, or under a new run directory if that is None.

    Writing to an existing name replaces that output. Returned tables are read back from storage,
    so downstream actions do not recompute them.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str | None, job: str = "job"
    ) -> None:
        self.spark = spark
        self.job = job
        self.folder = (
            output_dir.rstrip("/") if output_dir else new_run_folder(spark, job)
        )

    def path(self, name: str) -> str:
        """Return the base directory for all versions of the named output."""
        return f"{self.folder}/{name}"

    def versions(self, name: str) -> VersionedOutput:
        """Return the ``VersionedOutput`` for the named output."""
        return VersionedOutput(self.spark, self.path(name))

    def current(self, name: str) -> str:
        """Return the directory of the named output's current version."""
        version_dir = self.versions(name).latest()
        if version_dir is None:
            raise FileNotFoundError(f"nothing has been published in {self.path(name)}")
        return version_dir

    def table(self, name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Publish a DataFrame as Parquet, partitioned by the ``partition_by`` columns."""
        with self.versions(name).publish() as version_dir:
            df.write.parquet(version_dir, partitionBy=list(partition_by) or None)
        return self.spark.read.schema(df.schema).parquet(version_dir)

    def once(self, name: str, run_id: str, write_fn: Callable[[str], None]) -> str:
        """Publish an output with ``write_fn`` unless its current version is from ``run_id``, and return its directory.

        If ``run_id`` is the input's ``compute_fingerprint`` hash, a restarted job resumes at its first unfinished output.
        """
        versions = self.versions(name)
        if versions.entry().get("batch") != run_id:
            with versions.publish(run_id) as version_dir:
                write_fn(version_dir)
        return self.current(name)

    def table_once(
        self, name: str, run_id: str, build_fn: Callable[[], DataFrame]
    ) -> DataFrame:
        """Publish the result of ``build_fn`` as Parquet once per run (see ``once``), and read it back."""
        return self.spark.read.parquet(
            self.once(name, run_id, lambda path: build_fn().write.parquet(path))
        )

    def csv(self, name: str, df: DataFrame) -> None:
        """Publish a DataFrame as CSV with a header."""
        with self.versions(name).publish() as version_dir:
            write_csv(df, version_dir)

    def export(self, name: str, df: DataFrame) -> DataFrame:
        """Publish a DataFrame as the table ``<name>_table``, export it as the CSV ``name``, and return the table."""
        table_df = self.table(f"{name}_table", df)
        self.csv(name, table_df)
        return table_df

    def view(self, name: str, view_name: str) -> None:
        """Create or replace a view in the session's catalog over the current version of a table.

        The view persists as long as the catalog does and is visible to every session that shares the catalog.
        """
        quoted_view_name = ".".join(map(quoted, view_name.split(".")))
        version_dir = qualify_path(self.spark, self.current(name))
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {quoted_view_name} AS SELECT * FROM parquet.{quoted(version_dir)}"
        )

    def csvs(self, **exports: DataFrame) -> None:
        """Publish several DataFrames as CSV concurrently, using each keyword as the output name."""
        map_concurrently(self.spark, lambda export: self.csv(*export), exports.items())

    def report(self, **metrics: Any) -> None:
        """Log the run's metrics and publish them as ``report``."""
        log.info("%s: %s", self.job, metrics)
        with self.versions("report").publish() as version_dir:
            write_json(self.spark, f"{version_dir}/report.json", metrics)

    def read_report(self) -> dict[str, Any]:
        """Return the metrics reported by the latest run."""
        return read_json(self.spark, f"{self.current('report')}/report.json")
