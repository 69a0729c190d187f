"""File listing and small-file I/O using the Hadoop FileSystem API, so any URI scheme Spark supports will work."""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterable
from typing import Any

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists, without a directory listing."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON document to a new file, using a temporary file and a rename to hide partial writes."""
    file_system, target_path = _get_fs_and_path(spark, path)
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(json.dumps(content, indent=2, default=str).encode())
    finally:
        stream.close()
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        raise FileExistsError(path)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def compute_fingerprint(
    spark: SparkSession, paths: Iterable[str], *settings: object
) -> str:
    """Return a hash that changes when the settings change or a file under ``paths`` is added or rewritten."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    (metadata_hash,) = files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    return hashlib.sha256(repr((metadata_hash, settings)).encode()).hexdigest()[:16]
