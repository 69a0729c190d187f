"""Test that the pair-index BPE encoder and per-word tokenization match the tokenizers library on full texts."""

import hashlib
import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hearthline.llm import tokenizing
from hearthline.llm.batches import lengths_to_offsets
from hearthline.llm.bpe import BytePairCodec, apply_merges
from hearthline.llm.queries import (
    BYTE_VOCABULARY,
    WORD_VOCABULARY,
    bpe_round_trip,
    tokenizer_file,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_column_function,
    reference_token_ids,
    prose,
    read_rows,
)

TEXT_FRAGMENTS = [
    *"  \n\t'.,!<|>-1aesTé×ΣяЁİ語́  　᠎\U0001f600",
    " the",
    "'ll",
    "<|endoftext|>",
]
RNG = random.Random(5)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS,
    prose(1, 200_000),
    "x" * 50_000,
    " ".join(map(chr, range(1, 0x3400))),
    *("".join(RNG.choices(TEXT_FRAGMENTS, k=RNG.randrange(30))) for _ in range(3_000)),
]
MERGES = np.array(
    [
        (0, 0, 3),
        (0, 1, 4),
        (3, 3, 5),
        (4, 2, 6),
        (1, 1, 7),
        (3, 4, 8),
        (2, 5, 9),
        (4, 4, 10),
    ]
)


@pytest.fixture(scope="module")
def codec(spark):
    return BytePairCodec(spark, tokenizer_file(BYTE_VOCABULARY))


def merged_one_by_one(word):
    ranks = {
        (left, right): (rank, merged)
        for rank, (left, right, merged) in enumerate(MERGES.tolist())
    }
    while candidates := [
        (*ranks[pair], pos)
        for pos, pair in enumerate(zip(word, word[1:]))
        if pair in ranks
    ]:
        _, merged, pos = min(candidates)
        word = [*word[:pos], merged, *word[pos + 2 :]]
    return word


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 0, 0, 1, 1, 2]), min_size=1, max_size=20),
        max_size=8,
    )
)
def test_apply_merges_matches_sequential_merging(words):
    symbols = np.array([symbol for word in words for symbol in word], np.int32)
    ids, offsets = apply_merges(
        symbols, lengths_to_offsets([len(word) for word in words]), MERGES
    )
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(merged_one_by_one, words))


def test_encode_matches_reference_tokenizer(spark, codec):
    assert apply_column_function(spark, codec.encode, TEXTS) == reference_token_ids(
        BYTE_VOCABULARY, TEXTS
    )


def test_encode_decode_round_trip(spark, codec):
    assert apply_column_function(
        spark, lambda text: codec.decode(codec.encode(text)), TEXTS
    ) == [text or "" for text in TEXTS]


def test_decode_handles_invalid_and_unknown_ids(spark, codec):
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_VOCABULARY))
    id_lists = [
        [RNG.choice([RNG.randrange(256), RNG.randrange(51_000)]) for _ in range(12)]
        for _ in range(300)
    ]
    expected = [tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists]
    edge_cases = [None, [], [64, None, -1, 65]]
    assert apply_column_function(
        spark, codec.decode, [*id_lists, *edge_cases], "array<int>"
    ) == [*expected, "", "", "ab"]


def test_invalid_utf8_decodes_to_replacement_character(spark, codec):
    actual = apply_column_function(
        spark,
        lambda raw: codec.decode(codec.encode(F.col(raw).cast("string"))),
        [b"a\xffb"],
        "binary",
    )
    assert actual == ["a�b"]


def test_rejects_non_byte_level_vocabulary(spark):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(spark, tokenizer_file(WORD_VOCABULARY))


@pytest.mark.parametrize("name", [BYTE_VOCABULARY, WORD_VOCABULARY])
def test_per_word_tokenization_matches_reference_tokenizer(spark, name):
    actual = apply_column_function(
        spark,
        lambda text: tokenizing.token_bytes(spark, text, tokenizer_file(name), 7),
        TEXTS,
    )
    assert [np.frombuffer(ids, "<u4").tolist() for ids in actual] == [
        [*ids, 7] for ids in reference_token_ids(name, TEXTS)
    ]


@pytest.mark.parametrize("remembered_bytes", [0, 2_000, 1 << 30])
def test_word_cache_does_not_affect_token_ids(monkeypatch, remembered_bytes):
    monkeypatch.setattr(tokenizing, "BLOCK_BYTES", 1)
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", remembered_bytes)
    encoder = tokenizing.LibraryEncoder(
        Path(tokenizer_file(WORD_VOCABULARY)).read_text(encoding="utf-8")
    )
    texts = ["", *(f"{prose(seed, 100)}, {seed}." for seed in range(20)), ""]
    batches = tokenizing.encode_by_word(
        [pa.array([text]) for text in texts], encoder.together, encoder.each, {}
    )
    assert [
        ids for batch in batches for ids in batch.to_pylist()
    ] == reference_token_ids(WORD_VOCABULARY, texts)


def test_context_dependent_tokenizer_falls_back_to_full_texts(spark, tmp_path):
    config = json.loads(
        Path(tokenizer_file(BYTE_VOCABULARY)).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "prefixed.json"
    path.write_text(json.dumps(config))
    actual = apply_column_function(
        spark,
        lambda text: tokenizing.token_bytes(spark, text, str(path), 0),
        EDGE_CASE_TEXTS,
    )
    assert [
        np.frombuffer(ids, "<u4")[:-1].tolist() for ids in actual
    ] == reference_token_ids(str(path), EDGE_CASE_TEXTS)


def test_round_trip_report(spark, small_source):
    rows = read_rows(small_source)

    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (
            row["doc_id"],
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(row["text"] or ""),
        )
        for row, ids in zip(
            rows, reference_token_ids(BYTE_VOCABULARY, [row["text"] for row in rows])
        )
    ]
    assert sorted(bpe_round_trip(spark, small_source).collect()) == expected
