"""Versioned publishing, which replaces an output without deleting or overwriting files.

Each write goes to a new numbered directory and is committed by adding a matching entry to the commit log.
Readers therefore see the previous version until the new one is complete, and an interrupted run leaves
only an orphaned directory. Log entries are looked up by name, avoiding listings that grow with the history.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

from hearthline.sources.files import exists, glob, read_json, write_json

# Batch name for full refreshes, which are never looked up by name.
FULL = "full"
BATCH_NAME = re.compile(r"[A-Za-z0-9-]+")


class VersionedOutput:
    """Manages the versions of one output, stored in directories named ``<path>/v<number>_<batch>_<attempt>``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def _entry_path(self, version: int) -> str:
        return f"{self.path}/_log/{version:08d}.json"

    def count(self) -> int:
        """Return the number of committed versions, using an exponential search of the commit log."""
        lower_bound, step = 0, 1
        while exists(self.spark, self._entry_path(lower_bound + step)):
            lower_bound, step = lower_bound + step, step * 2
        while step := step // 2:
            lower_bound += step * exists(
                self.spark, self._entry_path(lower_bound + step)
            )
        return lower_bound

    def entry(self, version: int | None = None) -> dict[str, Any]:
        """Return the log entry for a version (the current one by default), or an empty dict if it does not exist."""
        path = self._entry_path(self.count() if version is None else version)
        return read_json(self.spark, path) if exists(self.spark, path) else {}

    def folders(self) -> list[str]:
        """Return the directories of the committed versions, oldest first."""
        return [
            f"{self.path}/{self.entry(index + 1)['folder']}"
            for index in range(self.count())
        ]

    def latest(self) -> str | None:
        """Return the directory of the current version, or None if nothing has been published."""
        return f"{self.path}/{entry['folder']}" if (entry := self.entry()) else None

    def batches(self) -> list[str]:
        """Return the batch name of each committed version."""
        return [self.entry(index + 1)["batch"] for index in range(self.count())]

    def has_batch(self, batch: str) -> bool:
        """Check whether any write attempt for the named batch was committed."""
        attempt_paths = glob(self.spark, f"{self.path}/_batches/{batch}/*.json")
        return any(
            self.entry(read_json(self.spark, path)["version"]).get("batch") == batch
            for path in attempt_paths
        )

    @contextmanager
    def publish(
        self, batch: str = FULL, metadata: Mapping[str, Any] | None = None
    ) -> Iterator[str]:
        """Yield a new directory to write to, and commit it as the current version if the block succeeds.

        ``metadata`` is written to the log when the block exits, so changes made inside the block are included.
        """
        if not BATCH_NAME.fullmatch(batch):
            raise ValueError(
                f"a batch name may hold only letters, digits and hyphens: {batch!r}"
            )
        version = self.count() + 1
        dir_name = f"v{version:08d}_{batch}_{uuid.uuid4().hex[:8]}"
        yield f"{self.path}/{dir_name}"
        entry = {"version": version, "batch": batch, "folder": dir_name}
        if batch != FULL:
            write_json(
                self.spark, f"{self.path}/_batches/{batch}/{dir_name}.json", entry
            )
        write_json(self.spark, self._entry_path(version), {**entry, **(metadata or {})})


def resolve_current_path(spark: SparkSession, path: str) -> str:
    """Return the current version's directory if ``path`` is a published output, otherwise ``path`` itself."""
    return VersionedOutput(spark, path).latest() or path
