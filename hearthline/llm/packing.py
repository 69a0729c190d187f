"""Sequence packing for tokenized documents using bounded-space online best-fit bin packing.

Each packer keeps a bounded number of sequences open. A bitset tracks their remaining capacities, so the best fit is
the lowest set bit at or above the chunk length. When no sequence fits and the limit is reached, the fullest sequence
is closed (Csirik and Johnson, "Bounded Space On-Line Bin Packing: Best Is Better than First", 2001).
Chunks are hash-partitioned into streams of bounded size, each with its own packer.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthline.llm.frames import bind, materialise, unused_column_name
from hearthline.llm.tokenizing import TOKEN_TYPE
from hearthline.session import get_shuffle_partitions

# Number of low bits in a sequence id that hold the per-stream counter. The high bits hold the stream id.
SEQUENCE_BITS = 36


class BestFitPacker:
    """Online best-fit packer with at most ``open_bins`` open sequences of ``capacity`` tokens each."""

    def __init__(self, capacity: int, open_bins: int):
        self._capacity = capacity
        self._open_bins = open_bins
        self._by_free_space: dict[int, list[int]] = defaultdict(list)
        self._free_spaces = 0
        self._open = 0
        self._made = 0

    def _take(self, min_free: int) -> tuple[int, int]:
        """Pop the fullest open sequence with room for ``min_free`` tokens and return its id and free space."""
        fit_mask = self._free_spaces >> min_free
        free_space = min_free + (fit_mask & -fit_mask).bit_length() - 1
        sequence_id = self._by_free_space[free_space].pop()
        if not self._by_free_space[free_space]:
            self._free_spaces ^= 1 << free_space
        self._open -= 1
        return sequence_id, free_space

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to a sequence and return the sequence id and the chunk's offset within it."""
        if self._free_spaces >> length:
            sequence_id, free_space = self._take(length)
        else:
            if self._open == self._open_bins and length < self._capacity:
                self._take(0)
            sequence_id = self._made
            free_space = self._capacity
            self._made += 1
        if free_space > length:
            self._by_free_space[free_space - length].append(sequence_id)
            self._free_spaces |= 1 << (free_space - length)
            self._open += 1
        return sequence_id, self._capacity - free_space


def split_into_chunks(
    documents: DataFrame, capacity: int, *, key: str = "doc_id", tokens: str = "tokens"
) -> DataFrame:
    """Split ``tokens`` produced by ``token_bytes`` into rows of (doc_id, piece, start, length, tokens).

    Only documents longer than ``capacity`` tokens are split: the first chunk holds the remainder and the rest are full.
    Null or empty ``tokens`` produce no chunks. Rows with null or duplicate keys are processed like any other.
    """
    itemsize = TOKEN_TYPE.itemsize

    def build_chunks(ids: Column) -> Column:
        num_tokens = (F.octet_length(ids) / itemsize).cast("bigint")
        num_chunks = F.ceil(num_tokens / capacity).cast("int")

        def build_chunk(index: Column) -> Column:
            end = num_tokens - (num_chunks - 1 - index) * capacity
            start = F.greatest(end - capacity, F.lit(0))
            content = F.substring(
                ids,
                (start * itemsize + 1).cast("int"),
                ((end - start) * itemsize).cast("int"),
            )
            return F.struct(
                index.alias("piece"),
                start.alias("start"),
                (end - start).alias("length"),
                content.alias("tokens"),
            )

        return F.when(
            num_chunks > 0,
            F.transform(F.sequence(F.lit(0), num_chunks - 1), build_chunk),
        )

    return documents.select(
        F.col(key).alias("doc_id"), F.inline(bind(F.col(tokens), build_chunks))
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int,
    *,
    open_bins: int = 2_048,
    pieces_per_stream: int = 20_000,
) -> DataFrame:
    """Add or overwrite the ``sequence_id`` and ``offset`` columns on rows of (doc_id, piece, length).

    Other columns pass through unchanged. Every row gets its own placement, including duplicates and rows with a null
    id. Raises ValueError if a length is null or outside 1 to ``capacity``. The result is independent of the input
    partitioning as long as (doc_id, piece) is unique.

    Chunks are processed in groups of about ``open_bins``, longest first, so that sequences opened by a group's long
    chunks are still open for its short ones.
    """
    chunks = materialise(chunks.drop("sequence_id", "offset"), "pieces")
    num_chunks, num_valid = chunks.agg(
        F.count("*"), F.count_if(F.col("length").between(1, capacity))
    ).first()
    if num_valid < num_chunks or open_bins < 1:
        raise ValueError(
            f"packing needs an open sequence, and lengths from 1 to {capacity}"
        )
    num_streams = max(1, math.ceil(num_chunks / pieces_per_stream))
    num_groups = max(1, math.ceil(num_chunks / num_streams / open_bins))
    row_hash = F.xxhash64("doc_id", "piece")
    if not chunks.groupBy("doc_id", "piece").count().filter("count > 1").isEmpty():
        # Hash the row's position in the materialised table, which spreads duplicates and is stable across task retries.
        metadata = chunks.metadataColumn("_metadata")
        row_hash = F.xxhash64(metadata["file_name"], metadata["row_index"])
    sort_col = unused_column_name(chunks, "turn")
    stream = F.pmod(row_hash, F.lit(num_streams)).cast("int")
    group = F.pmod(F.xxhash64(row_hash), F.lit(num_groups))
    keyed_chunks = chunks.withColumn(
        sort_col, F.struct(stream.alias("stream"), group, -F.col("length"), row_hash)
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_stream_id = packer = None
        for batch in batches:
            placements = np.empty((2, len(batch)), np.int64)
            rows = zip(
                batch[sort_col].field("stream").to_pylist(), batch["length"].to_pylist()
            )
            for i, (stream_id, length) in enumerate(rows):
                if stream_id != current_stream_id:
                    current_stream_id = stream_id
                    packer = BestFitPacker(capacity, open_bins)
                sequence_id, offset = packer.place(length)
                placements[:, i] = stream_id << SEQUENCE_BITS | sequence_id, offset
            output_batch = batch.drop_columns([sort_col]).append_column(
                "sequence_id", pa.array(placements[0])
            )
            yield output_batch.append_column("offset", pa.array(placements[1]))

    num_partitions = min(num_streams, get_shuffle_partitions(chunks.sparkSession))
    sorted_chunks = keyed_chunks.repartitionById(
        num_partitions, F.col(sort_col)["stream"]
    ).sortWithinPartitions(sort_col)
    return sorted_chunks.mapInArrow(
        pack_partition,
        StructType(list(chunks.schema))
        .add("sequence_id", "long")
        .add("offset", "long"),
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Aggregate packed chunks into (sequence_id, tokens, doc_ids, offsets). Requires the ``tokens`` column."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "tokens")))
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.tokens", F.lit(b""), lambda acc, tokens: F.concat(acc, tokens)
            ).alias("tokens"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
