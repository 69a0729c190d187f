"""Tests for binary records: byte layout, sequential and shuffled round trips, and corruption detection."""

import struct
import zlib
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import PythonException

from hearthline.llm.queries import WORD_VOCABULARY, token_records
from hearthline.llm.records import (
    fetch_records,
    encode_record,
    read_index,
    read_records,
    decode_record,
    write_records,
)
from tests.llm.corpus import reference_token_ids, read_rows

SEQUENCES_SCHEMA = "doc_id bigint, tokens binary"


def as_bytes(token_ids):
    return np.array(token_ids, "<u4").tobytes()


ROWS = [
    (-(2**63), as_bytes([0])),
    *((doc_id, as_bytes(range(doc_id % 7 + 1))) for doc_id in range(300)),
    (300, None),
    *[(301, as_bytes([5]))] * 2,
    (2**63 - 2, as_bytes(range(500_000))),
    (2**63 - 1, as_bytes([2**32 - 1, 65_536])),
    (None, as_bytes([9])),
]
START_OFFSETS = [0, *accumulate(len(tokens or b"") // 4 for _, tokens in ROWS)]
EXPECTED = [
    (doc_id, start, tokens or b"")
    for (doc_id, tokens), start in zip(ROWS, START_OFFSETS)
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("records") / "with space"
    df = spark.createDataFrame(ROWS[::-1], SEQUENCES_SCHEMA).selectExpr(
        "*", "'x' AS shard", "'y' AS start"
    )
    write_records(df, str(path), shards=5)
    return path


def sort_by_offset(rows):
    return sorted(rows, key=lambda row: (row.start, len(row.tokens)))


def test_record_byte_layout():
    def masked_crc(data):
        crc = zlib.crc32(data)
        return struct.pack("<I", ((crc >> 15) + (crc << 17) + 0xA282EAD8) % 2**32)

    length = struct.pack("<Q", 14)
    payload = struct.pack("<qBBHH", 7, 1, 2, 258, 1)
    assert encode_record(7, as_bytes([258, 1])) == length + masked_crc(
        length
    ) + payload + masked_crc(payload)


def test_detects_corruption_or_truncation_at_every_byte():
    record = encode_record(7, as_bytes([1, 2, 3]))
    for offset in range(len(record)):
        # Simulate corruption by truncating the record or flipping a bit.
        for corrupted in (
            record[:offset],
            record[:offset] + bytes([record[offset] ^ 4]) + record[offset + 1 :],
        ):
            with pytest.raises(ValueError, match="checksum"):
                decode_record(corrupted)


def test_shards_can_be_read_sequentially_without_index(folder):
    files = sorted(folder.glob("shard-*"))
    data = b"".join(path.read_bytes() for path in files)
    records = []
    while data:
        size = 16 + struct.unpack_from("<Q", data)[0]
        records.append(decode_record(data[:size]))
        data = data[size:]
    assert len(files) == 5
    assert records == [(doc_id, tokens or b"") for doc_id, tokens in ROWS]


def test_round_trip(spark, folder):
    assert sort_by_offset(read_records(spark, str(folder)).collect()) == EXPECTED


def test_shuffled_reads_are_deterministic_per_seed(spark, folder):
    first, repeat, other_seed = (
        read_records(spark, str(folder), shuffle_seed=seed).collect()
        for seed in (1, 1, 2)
    )
    assert first == repeat != other_seed
    assert sort_by_offset(other_seed) == EXPECTED


def test_fetches_individual_records_by_index(spark, folder):
    index_df = read_index(spark, str(folder)).filter("doc_id IN (3, 250)")
    assert sort_by_offset(fetch_records(index_df, str(folder)).collect()) == [
        EXPECTED[4],
        EXPECTED[251],
    ]


def test_write_rejects_non_empty_directory(spark, folder):
    with pytest.raises(FileExistsError):
        write_records(spark.createDataFrame([], SEQUENCES_SCHEMA), str(folder))


def test_read_fails_on_truncated_shard(spark, tmp_path):
    write_records(
        spark.createDataFrame(ROWS[:3], SEQUENCES_SCHEMA), str(tmp_path), shards=1
    )
    # Simulate corruption by truncating the file.
    path = tmp_path / "shard-000000.records"
    path.write_bytes(path.read_bytes()[:-1])
    with pytest.raises(PythonException, match="checksum"):
        read_records(spark, str(tmp_path)).collect()


def test_token_records_match_reference_tokenizer(spark, medium_source):
    rows = read_rows(medium_source)
    sequences = [
        [*ids, 1]
        for ids in reference_token_ids(WORD_VOCABULARY, [row["text"] for row in rows])
    ]
    expected = [
        (row["doc_id"], start, len(ids), zlib.crc32(as_bytes(ids)))
        for row, ids, start in zip(
            rows, sequences, accumulate(map(len, sequences), initial=0)
        )
    ]
    assert sorted(token_records(spark, medium_source).collect()) == expected
