"""Incrementally updated Parquet tables whose write cost scales with the data a batch affects.

Each batch publishes one version, named after the batch. A restarted job uses these names to skip
committed batches, so each is applied exactly once. A table supports only one writer at a time.
Tables are partitioned, and each version's log entry maps every partition to its current data directories.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthline.sources.files import glob
from hearthline.sources.versions import VersionedOutput

PARTITION_COLUMN = "stored_part"
BUCKETS_SETTING = "spark.hearthline.stateBuckets"
DEFAULT_BUCKETS = 32
# This many directories of the same partition and generation are compacted into one of the next generation.
FOLDERS_PER_GENERATION = 8

# Maps each partition to its (version, generation) pairs, oldest first.
Layout = dict[str, list[tuple[str, int]]]


class PartitionedTable:
    """A table with dynamic partition overwrite on write and partition pruning on read.

    It is partitioned by month of the non-null date column ``by_month``, or by hash bucket of the column
    ``by_key``. The bucket count comes from ``spark.hearthline.stateBuckets`` and is fixed at the first write.
    If neither column is given, the table has a single partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        by_month: str | None = None,
        by_key: str | None = None,
    ) -> None:
        self.spark = spark
        self.versions = VersionedOutput(spark, path)
        self.schema = schema
        self.buckets = self.versions.entry().get(
            "buckets", int(spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
        )
        self.is_divided = bool(by_month or by_key)
        bucket = F.pmod(F.xxhash64(by_key), F.lit(self.buckets)) if by_key else F.lit(0)
        self.part = (
            F.date_format(by_month, "yyyy-MM") if by_month else bucket.cast("string")
        ).alias(PARTITION_COLUMN)

    def has_batch(self, batch: str) -> bool:
        """Check whether the named batch has been committed."""
        return self.versions.has_batch(batch)

    def parts_of(self, rows: DataFrame) -> set[str]:
        """Collect the distinct partition values of ``rows``. The result is bounded by the month or bucket count."""
        return {row[0] for row in rows.select(self.part).distinct().collect()}

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read the current version, optionally limited to the given partitions."""
        return self._read(
            {
                part: dirs
                for part, dirs in self._layout().items()
                if parts is None or part in parts
            }
        )

    def write(
        self, rows: DataFrame, batch: str, replacing: Collection[str] = ()
    ) -> None:
        """Publish one batch. Partitions in ``replacing`` are cleared even if the batch has no rows for them."""
        retained_layout = {
            part: dirs
            for part, dirs in self._layout().items()
            if self.is_divided and part not in replacing
        }
        self._publish(
            rows, batch, retained_layout, lambda part, version: [(version, 0)]
        )

    def superseded(self) -> list[str]:
        """Return the data directories that ``read`` no longer references, which a retention policy may expire."""
        previous_layouts = (
            self._layout(version) for version in range(1, self.versions.count())
        )
        previous_dirs = {
            data_dir
            for layout in previous_layouts
            for data_dir in self._folders(layout)
        }
        return sorted(previous_dirs - set(self._folders(self._layout())))

    def _layout(self, version: int | None = None) -> Layout:
        return self.versions.entry(version).get("parts", {})

    def _folders(self, layout: Layout) -> Iterable[str]:
        return (
            f"{self.versions.path}/{name}/{PARTITION_COLUMN}={part}"
            for part, dirs in layout.items()
            for name, _ in dirs
        )

    def _read(self, layout: Layout) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*self._folders(layout))

    def _publish(
        self,
        rows: DataFrame,
        batch: str,
        layout: Layout,
        place: Callable[[str, str], list[tuple[str, int]]],
    ) -> None:
        """Write a new version, setting the layout entry of each written partition to ``place(part, version)``."""
        with self.versions.publish(
            batch, {"buckets": self.buckets, "parts": layout}
        ) as version_dir:
            # Rebalancing avoids a small file per task in every partition, while still splitting large partitions.
            rows.select("*", self.part).hint(
                "rebalance", PARTITION_COLUMN
            ).write.partitionBy(PARTITION_COLUMN).parquet(version_dir)
            for partition_dir in glob(
                self.spark, f"{version_dir}/{PARTITION_COLUMN}=*"
            ):
                part = partition_dir.rpartition("=")[2]
                layout[part] = place(part, version_dir.rpartition("/")[2])


class AppendTable(PartitionedTable):
    """A table in which each batch is appended to the existing rows.

    Compaction is tiered by generation, so both the directory count and the write amplification grow
    only logarithmically with the number of batches.
    """

    def write(
        self,
        rows: DataFrame,
        batch: str,
        merge_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        """Append one batch, applying ``merge_fn`` to the union of its rows and any rows due for compaction.

        ``merge_fn`` is intended for tables whose readers apply the same function (merge-on-read).
        """
        layout = self._layout()
        max_dirs = FOLDERS_PER_GENERATION - 1
        to_compact: Layout = {}
        for part in (
            self.parts_of(rows)
            if any(len(dirs) >= max_dirs for dirs in layout.values())
            else ()
        ):
            dirs, to_compact[part] = layout.get(part, []), []
            while [generation for _, generation in dirs[-max_dirs:]] == [
                len(to_compact[part]) // max_dirs
            ] * max_dirs:
                to_compact[part] += dirs[-max_dirs:]
                del dirs[-max_dirs:]

        def build_layout_entry(part: str, version: str) -> list[tuple[str, int]]:
            return [
                *layout.get(part, []),
                (version, len(to_compact.get(part, [])) // max_dirs),
            ]

        self._publish(
            merge_fn(
                self._read(to_compact).unionByName(rows)
                if any(to_compact.values())
                else rows
            ),
            batch,
            layout,
            build_layout_entry,
        )
