"""Token sequences stored as length-delimited binary records, with a separate index for random access.

Record layout (all numbers are little-endian)::

    uint64 payload length | uint32 masked checksum of the length | payload | uint32 masked checksum of the payload
    payload: int64 document id | uint8 1 if the id is not null | uint8 bytes per token id, 2 or 4 | token ids

Each checksum is a CRC-32, masked (rotated and offset) so that it stays reliable on data with embedded checksums. A
folder contains the ``shard-NNNNNN.records`` files in ascending id order, and the Parquet tables ``index`` (one row per
record) and ``shards`` (one row per file). ``shards`` is written last, so a folder without it is incomplete.
"""

from __future__ import annotations

import itertools
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthline.llm.batches import lengths_to_offsets, slice_by_size
from hearthline.llm.frames import range_partition_id, compute_range_bounds
from hearthline.llm.tokenizing import TOKEN_TYPE
from hearthline.session import get_shuffle_partitions
from hearthline.sources import files

LENGTH_FORMAT = "<Q"
CHECKSUM_FORMAT = "<I"
PAYLOAD_HEADER_FORMAT = "<q?B"
# The standard offset for CRC masking.
MASK_DELTA = 0xA282EAD8
INDEX_SCHEMA = "doc_id bigint, shard int, byte_offset bigint, byte_size bigint, tokens_before bigint, n_tokens bigint"
SHARDS_SCHEMA = "shard int, n_records bigint, n_tokens bigint, first_token bigint"


def _masked_checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return struct.pack(
        CHECKSUM_FORMAT, ((crc >> 15 | crc << 17) + MASK_DELTA) & 0xFFFFFFFF
    )


def encode_record(doc_id: int | None, tokens: bytes) -> bytes:
    """Serialise a token sequence as a record. Token ids are stored as uint16 if they all fit."""
    ids = np.frombuffer(tokens, TOKEN_TYPE)
    if ids.max(initial=0) < 1 << 16:
        ids = ids.astype("<u2")
    payload = (
        struct.pack(
            PAYLOAD_HEADER_FORMAT, doc_id or 0, doc_id is not None, ids.itemsize
        )
        + ids.tobytes()
    )
    length = struct.pack(LENGTH_FORMAT, len(payload))
    return b"".join(
        [length, _masked_checksum(length), payload, _masked_checksum(payload)]
    )


def decode_record(record: bytes) -> tuple[int | None, bytes]:
    """Return a record's document id and tokens, or raise ValueError if it is corrupt or truncated."""
    checksum_size = struct.calcsize(CHECKSUM_FORMAT)
    header_size = struct.calcsize(LENGTH_FORMAT) + checksum_size
    payload = record[header_size:-checksum_size]
    length = struct.pack(LENGTH_FORMAT, len(payload))
    if record[:header_size] != length + _masked_checksum(length) or record[
        -checksum_size:
    ] != _masked_checksum(payload):
        raise ValueError("the record does not match its length or checksum")
    doc_id, has_id, bytes_per_token = struct.unpack_from(PAYLOAD_HEADER_FORMAT, payload)
    ids = np.frombuffer(
        payload, f"<u{bytes_per_token}", offset=struct.calcsize(PAYLOAD_HEADER_FORMAT)
    )
    return doc_id if has_id else None, ids.astype(TOKEN_TYPE).tobytes()


def _shard_file(folder: str, shard: int) -> tuple[pyarrow.fs.FileSystem, str]:
    scheme, _, rest = folder.partition(":")
    # Arrow uses the s3 scheme where Hadoop uses s3a.
    file_system, path = pyarrow.fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )
    return file_system, f"{path}/shard-{shard:06d}.records"


def _write_shard(
    folder: str, shard: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a shard and yield its index rows. A temporary file, renamed on completion, isolates each task attempt."""
    file_system, path = _shard_file(folder, shard)
    temp_path = f"{path}.attempt-{uuid.uuid4().hex}"
    file_system.create_dir(path.rpartition("/")[0])
    bytes_before = tokens_before = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for batch in batches:
            sizes, counts = np.empty((2, len(batch)), np.int64)
            for row, (doc_id, value) in enumerate(
                zip(batch["doc_id"].to_pylist(), batch["tokens"])
            ):
                tokens = value.as_py() or b""
                sizes[row], counts[row] = (
                    stream.write(encode_record(doc_id, tokens)),
                    len(tokens) // TOKEN_TYPE.itemsize,
                )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": batch["shard"],
                    "byte_offset": bytes_before + lengths_to_offsets(sizes)[:-1],
                    "byte_size": sizes,
                    "tokens_before": tokens_before + lengths_to_offsets(counts)[:-1],
                    "n_tokens": counts,
                }
            )
            bytes_before, tokens_before = (
                bytes_before + sizes.sum(),
                tokens_before + counts.sum(),
            )
    file_system.move(temp_path, path)


def write_records(
    sequences: DataFrame,
    folder: str,
    *,
    key: str = "doc_id",
    tokens: str = "tokens",
    shards: int | None = None,
) -> None:
    """Write one record per row, in ascending order of the integer ``key``, to a new folder on shared storage.

    ``tokens`` is the output of ``token_bytes``; null is treated as an empty sequence. Writes up to ``shards`` files,
    by default one per shuffle partition. Null keys sort last, ties are broken by tokens, duplicate rows are kept,
    and other columns are ignored. Empty input produces an empty index.
    """
    spark = sequences.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.glob(spark, f"{folder}/*"):
        raise FileExistsError(f"{folder} is not empty")
    records = sequences.select(
        F.col(key).cast("bigint").alias("doc_id"), F.col(tokens).alias("tokens")
    )
    bounds = compute_range_bounds(
        records, "doc_id", shards or get_shuffle_partitions(spark)
    )
    sharded = records.withColumn(
        "shard", range_partition_id(F.col("doc_id"), bounds)
    ).repartitionById(len(bounds) or 1, "shard")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, shard_batches in itertools.groupby(
            batches, lambda batch: batch["shard"][0].as_py()
        ):
            yield from _write_shard(folder, shard, shard_batches)

    ordered = sharded.sortWithinPartitions(F.asc_nulls_last("doc_id"), "tokens")
    ordered.mapInArrow(write_partition, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")
    totals = index.groupBy("shard").agg(
        F.count("*").alias("n_records"), F.sum("n_tokens").alias("n_tokens")
    )
    # An unpartitioned window is safe here: there is only one row per shard.
    first_token = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    totals.withColumn("first_token", first_token).write.parquet(f"{folder}/shards")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return (doc_id, shard, byte_offset, byte_size, start, n_tokens); ``start`` is the global token offset."""
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")
    shards = (
        spark.read.schema(SHARDS_SCHEMA)
        .parquet(f"{folder}/shards")
        .select("shard", "first_token")
    )
    start = (F.col("first_token") + F.col("tokens_before")).alias("start")
    return index.join(shards, "shard").select(
        "doc_id", "shard", "byte_offset", "byte_size", start, "n_tokens"
    )


def fetch_records(entries: DataFrame, folder: str) -> DataFrame:
    """Return (doc_id, start, tokens) for the given ``read_index`` entries, preserving their order.

    Both checksums of every record are verified, and a corrupt record fails the job.
    """
    folder = files.qualify_path(entries.sparkSession, folder)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard = source = None
        with ExitStack() as stack:
            for chunk in (
                chunk
                for batch in batches
                for chunk in slice_by_size(batch, batch["byte_size"])
            ):
                shards, offsets, sizes = (
                    chunk[name].to_numpy()
                    for name in ("shard", "byte_offset", "byte_size")
                )
                # Coalesce contiguous records in a file into a single read.
                run_starts = (
                    np.flatnonzero(
                        (shards[1:] != shards[:-1])
                        | (offsets[1:] != (offsets + sizes)[:-1])
                    )
                    + 1
                )
                records = []
                for first, end in itertools.pairwise([0, *run_starts, len(chunk)]):
                    if shards[first] != current_shard:
                        stack.close()
                        current_shard = shards[first]
                        file_system, path = _shard_file(folder, current_shard)
                        source = stack.enter_context(file_system.open_input_file(path))
                    bounds = lengths_to_offsets(sizes[first:end]).tolist()
                    data = source.read_at(bounds[-1], int(offsets[first]))
                    records.extend(
                        decode_record(data[start:stop])
                        for start, stop in itertools.pairwise(bounds)
                    )
                doc_ids, tokens = zip(*records)
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(doc_ids, pa.int64()),
                        "start": chunk["start"],
                        "tokens": pa.array(tokens),
                    }
                )

    locations = entries.select("shard", "byte_offset", "byte_size", "start")
    return locations.mapInArrow(
        fetch_partition, "doc_id bigint, start bigint, tokens binary"
    )


def read_records(
    spark: SparkSession, folder: str, *, shuffle_seed: int | None = None
) -> DataFrame:
    """Return (doc_id, start, tokens) for all records, shard by shard or in a seeded random order.

    Only the index is shuffled; tokens are read directly from the indexed offsets.
    """
    index = read_index(spark, folder)
    if shuffle_seed is None:
        ordered = index.repartitionById(
            get_shuffle_partitions(spark), "shard"
        ).sortWithinPartitions("shard", "byte_offset")
    else:
        sort_key = F.xxhash64(F.lit(shuffle_seed), "shard", "byte_offset")
        ordered = index.repartitionByRange(
            get_shuffle_partitions(spark), sort_key
        ).sortWithinPartitions(sort_key)
    return fetch_records(ordered, folder)
