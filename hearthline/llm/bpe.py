"""Byte-level BPE encoding using a pair occurrence index, and decoding.

The distinct words of a partition are processed in bounded blocks, each stored as one linked list of symbols. An index
maps each mergeable pair to its positions. Merges are applied in ascending rank order, vectorised over all positions,
and the new pairs each merge creates are added to the index. No shuffle is required.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from hearthline.llm.batches import (
    binary_array,
    flatten_bytes,
    flatten_lists,
    list_array,
    mark_run_starts,
    slice_by_size,
)
from hearthline.llm.frames import sanitise_text
from hearthline.llm.tokenizing import encode_by_word, stays_whole

# Pre-tokenization pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Bytes that map to their own code point in vocabulary files. The rest map, in order, to code points from 256.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
SENTINEL = -1


class PairIndex:
    """Index of mergeable pair positions by merge rank, with a min-heap of pending ranks."""

    def __init__(self, merges: np.ndarray):
        pair_keys = merges[:, 0] << 32 | merges[:, 1]
        self._ranks = np.argsort(pair_keys)
        self._pairs = np.append(pair_keys[self._ranks], np.iinfo(np.int64).max)
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []

    def __bool__(self) -> bool:
        return bool(self._active)

    def add(self, positions: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
        """Index the positions of the (left, right) pairs that have a merge rule."""
        pair_keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pair_keys)
        is_mergeable = self._pairs[indices] == pair_keys
        ranks = self._ranks[indices[is_mergeable]]
        order = np.argsort(ranks)
        ranks = ranks[order]
        positions = positions[is_mergeable][order]
        starts = np.flatnonzero(mark_run_starts(ranks)).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank not in self._positions:
                heapq.heappush(self._active, rank)
            self._positions.setdefault(rank, []).append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and its sorted positions. Some may be stale after earlier merges."""
        rank = heapq.heappop(self._active)
        return rank, np.sort(np.concatenate(self._positions.pop(rank)))


def apply_merges(
    symbols: np.ndarray, offsets: np.ndarray, merges: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge ``symbols`` within segments delimited by ``offsets``. ``merges`` lists (left, right, merged) by rank."""
    # Append a dummy slot for SENTINEL links to point to.
    symbols = np.append(symbols, np.int32(SENTINEL))
    next_pos = np.arange(1, len(symbols) + 1, dtype=np.int32)
    prev_pos = next_pos - 2
    next_pos[offsets[1:] - 1] = SENTINEL
    prev_pos[offsets[:-1]] = SENTINEL
    index = PairIndex(merges)

    def index_pairs(positions: np.ndarray) -> None:
        positions = positions[
            (positions != SENTINEL) & (next_pos[positions] != SENTINEL)
        ]
        index.add(positions, symbols[positions], symbols[next_pos[positions]])

    index_pairs(np.arange(len(symbols) - 1, dtype=np.int32))
    while index:
        rank, positions = index.pop()
        left, right, merged = merges[rank].tolist()
        positions = positions[
            (symbols[positions] == left) & (symbols[next_pos[positions]] == right)
        ]
        if not len(positions):
            continue
        if left == right:
            # Pairs overlap in a run of identical symbols, so merge alternate pairs starting from the left.
            indices = np.arange(len(positions))
            overlaps = np.append(False, next_pos[positions[:-1]] == positions[1:])
            positions = positions[
                (indices - np.maximum.accumulate(np.where(overlaps, 0, indices))) % 2
                == 0
            ]
        right_positions = next_pos[positions]
        symbols[positions], symbols[right_positions] = merged, SENTINEL
        next_pos[positions] = next_pos[right_positions]
        prev_pos[next_pos[positions]] = positions
        index_pairs(np.union1d(prev_pos[positions], positions))
    token_positions = np.flatnonzero(symbols != SENTINEL)
    return symbols[token_positions], np.searchsorted(token_positions, offsets)


def _encode_runs(
    pretokens: pa.Array, byte_ids: np.ndarray, merges: np.ndarray
) -> pa.ListArray:
    """Encode strings that need no further pre-tokenization."""
    data, offsets = flatten_bytes(pretokens)
    return list_array(*apply_merges(byte_ids[data], offsets, merges))


def _encode_words(
    words: pa.Array,
    byte_ids: np.ndarray,
    merges: np.ndarray,
    added_vocab: dict[str, int],
) -> pa.ListArray:
    # Use the tokenizers regex engine because it has the Unicode tables the vocabulary expects.
    pre_tokenize = pre_tokenizers.Split(
        Regex(SPLIT_PATTERN), "isolated"
    ).pre_tokenize_str
    added_pattern = re.compile(
        "({})".format(
            "|".join(map(re.escape, sorted(added_vocab, key=len, reverse=True)))
            or "(?!)"
        )
    )
    pretokens = []
    word_offsets = [0]
    added_ids_by_index = {}
    for word in words.to_pylist():
        for i, part in enumerate(added_pattern.split(word)):
            if i % 2:
                # Use a single-symbol placeholder so that the added token is never merged.
                added_ids_by_index[len(pretokens)] = added_vocab[part]
                pretokens.append(" ")
            else:
                pretokens.extend([pretoken for pretoken, _ in pre_tokenize(part)])
        word_offsets.append(len(pretokens))
    data, offsets = flatten_bytes(pa.array(pretokens, pa.large_string()))
    symbols = byte_ids[data]
    symbols[offsets[list(added_ids_by_index)]] = list(added_ids_by_index.values())
    ids, offsets = apply_merges(symbols, offsets, merges)
    return list_array(ids, offsets[word_offsets])


def _decode(id_lists: pa.Array, token_bytes: pa.Array) -> pa.Array:
    ids, offsets = flatten_lists(id_lists)
    unk_id = len(token_bytes) - 1
    data, byte_offsets = flatten_bytes(
        token_bytes.take(
            np.where((ids >= 0) & (ids < unk_id), ids, unk_id).astype("i4")
        )
    )
    encoded = binary_array(data, byte_offsets[offsets])
    try:
        return encoded.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [value.decode(errors="replace") for value in encoded.to_pylist()],
            pa.string(),
        )


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    model_supported = model["type"] == "BPE" and not any(
        map(model.get, unsupported_options)
    )
    pre_tokenizer_supported = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    added_tokens_supported = all(map(stays_whole, config["added_tokens"]))
    if config["normalizer"] or not (
        model_supported and pre_tokenizer_supported and added_tokens_supported
    ):
        raise ValueError(
            "only plain byte-level BPE is supported: no normalizer, affixes, dropout or prefix space"
        )


class BytePairCodec:
    """BPE column functions. The vocabulary is loaded from a tokenizer JSON file on the driver and broadcast."""

    def __init__(self, spark: SparkSession, tokenizer_file: str):
        config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        _check_supported(config)
        vocab = config["model"]["vocab"]
        added_vocab = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        unprintable = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
        char_to_byte = {chr(byte): byte for byte in PRINTABLE_BYTES} | {
            chr(256 + n): byte for n, byte in enumerate(unprintable)
        }
        byte_ids = np.array(
            [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
            np.int32,
        )

        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        merges = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int64
        ).reshape(-1, 3)
        merge_rank_by_id = np.full(max(vocab.values()) + 1, -1)
        merge_rank_by_id[merges[:, 2]] = np.arange(len(merges))
        if (merge_rank_by_id[merges[:, :2]] >= np.arange(len(merges))[:, None]).any():
            raise ValueError(
                "every merge must rank after the merges that make its two parts"
            )

        # The extra empty entry at the end is the fallback for out-of-vocabulary ids.
        token_bytes = [b""] * (max([*vocab.values(), *added_vocab.values()]) + 2)
        for token, token_id in vocab.items():
            token_bytes[token_id] = (
                b"" if token in added_vocab else bytes(map(char_to_byte.get, token))
            )
        for token, token_id in added_vocab.items():
            token_bytes[token_id] = token.encode()
        self._encoding = spark.sparkContext.broadcast((byte_ids, merges, added_vocab))
        self._spellings = spark.sparkContext.broadcast(
            pa.array(token_bytes, pa.large_binary())
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids without truncation. Null or empty text yields an empty array.

        Added tokens in the text, such as an end-of-text marker, map to their own ids. No special tokens are inserted.
        """
        broadcast_tables = self._encoding

        def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            byte_ids, merges, added_vocab = broadcast_tables.value
            return encode_by_word(
                batches,
                lambda pretokens: _encode_runs(pretokens, byte_ids, merges),
                lambda words: _encode_words(words, byte_ids, merges, added_vocab),
                memory={},
            )

        return F.arrow_udf(bpe_encode, "array<int>")(sanitise_text(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, including added tokens.

        A null array yields an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
        """
        broadcast_token_bytes = self._spellings

        def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for id_lists in slice_by_size(batch, pc.list_value_length(batch)):
                    yield _decode(id_lists, broadcast_token_bytes.value)

        return F.arrow_udf(bpe_decode, "string")(ids)
