"""Test that best-fit sequence packing matches a list-based reference and preserves all tokens."""

import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthline.llm.packing import (
    BestFitPacker,
    split_into_chunks,
    pack_chunks,
    assemble_sequences,
)
from hearthline.llm.queries import BYTE_VOCABULARY, packed_pieces
from tests.llm.corpus import reference_token_ids, read_rows

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def reference_offsets(lengths, capacity, max_open_bins):
    free_spaces = []
    for length in lengths:
        candidates = [free for free in free_spaces if free >= length]
        if candidates or (len(free_spaces) == max_open_bins and length < capacity):
            free_spaces.remove(min(candidates or free_spaces))
        free = min(candidates, default=capacity)
        free_spaces += [free - length] * (free > length)
        yield capacity - free


def count_gapless_sequences(packed_rows, capacity):
    end_offsets = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 12), max_size=60), st.integers(1, 4))
def test_bitset_packer_matches_linear_search(lengths, max_open_bins):
    packer = BestFitPacker(12, max_open_bins)
    assert [packer.place(length)[1] for length in lengths] == list(
        reference_offsets(lengths, 12, max_open_bins)
    )


def test_closes_fullest_sequence_first():
    packer = BestFitPacker(10, 2)
    assert [packer.place(length) for length in (7, 9, 6, 1)] == [
        (0, 0),
        (1, 0),
        (2, 0),
        (0, 7),
    ]


def test_packed_sequences_preserve_document_tokens(spark):
    lengths = {1: 1, 2: 8, 3: 9, 4: 16, 5: 100_003, 6: 0, None: 3}
    rows = [
        (doc_id, np.arange(length, dtype="<u4").tobytes(), 0)
        for doc_id, length in lengths.items()
    ]
    documents_df = spark.createDataFrame(
        [*rows, (7, None, 0)], "doc_id bigint, tokens binary, piece int"
    )
    packed_df = pack_chunks(split_into_chunks(documents_df, 8), 8)
    packed_rows = packed_df.collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.tokens, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    assert (
        count_gapless_sequences(packed_rows, 8)
        == len(sequences)
        == sum(lengths.values()) / 8
    )
    for doc_id, length in lengths.items():
        chunks = sorted(
            (row for row in packed_rows if row.doc_id == doc_id),
            key=lambda row: row.piece,
        )
        assert len(chunks) == math.ceil(length / 8) and all(
            row.length == 8 for row in chunks[1:]
        )
        assert [
            token
            for row in chunks
            for token in sequences[row.sequence_id][
                row.offset : row.offset + row.length
            ]
        ] == list(range(length))


def test_multi_stream_packing_is_dense_and_independent_of_partitioning(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, 0, min(512, math.ceil(rng.lognormvariate(4.8, 0.9))))
        for doc_id in range(12_000)
    ]
    chunks_df = spark.createDataFrame(rows, PIECES_SCHEMA)
    single_partition_rows, multi_partition_rows = (
        sorted(
            pack_chunks(
                chunks_df.repartition(n), 512, open_bins=256, pieces_per_stream=1_000
            ).collect()
        )
        for n in (1, 5)
    )
    assert single_partition_rows == multi_partition_rows
    assert (
        count_gapless_sequences(single_partition_rows, 512)
        < 1.01 * sum(row[2] for row in rows) / 512
    )


def test_distributes_duplicate_rows_and_preserves_extra_columns(spark):
    chunks_df = spark.createDataFrame([(None, 0, 3)] * 600, PIECES_SCHEMA).selectExpr(
        "*", "'x' AS turn", "-1 AS offset"
    )
    packed_rows = pack_chunks(chunks_df, 9, pieces_per_stream=100).collect()
    assert [row.turn for row in packed_rows] == ["x"] * 600
    assert 200 <= count_gapless_sequences(packed_rows, 9) <= 205
    assert len({row.sequence_id // 1_000 for row in packed_rows}) == 6


@pytest.mark.parametrize("length", [None, 0, 10])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="lengths from 1 to 9"):
        pack_chunks(spark.createDataFrame([(1, 0, length)], PIECES_SCHEMA), 9)


def test_report_covers_every_token(spark, medium_source):
    rows, expected = read_rows(medium_source), []
    for row, ids in zip(
        rows, reference_token_ids(BYTE_VOCABULARY, [row["text"] for row in rows])
    ):
        ids = np.array([*ids, 0], "<u4")
        for chunk_index, end in enumerate(range(len(ids), 0, -2_048)[::-1]):
            start = max(0, end - 2_048)
            expected.append(
                (
                    row["doc_id"],
                    chunk_index,
                    start,
                    end - start,
                    zlib.crc32(ids[start:end].tobytes()),
                )
            )
    packed_rows = packed_pieces(spark, medium_source).collect()
    assert sorted(row[:5] for row in packed_rows) == expected
    assert (
        count_gapless_sequences(packed_rows, 2_048)
        < 1.01 * sum(row.length for row in packed_rows) / 2_048
    )
