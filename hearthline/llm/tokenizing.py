"""Tokenize text with the ``tokenizers`` library, using a per-worker cache to avoid re-encoding words."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hearthline.llm.batches import (
    binary_array,
    flatten_bytes,
    flatten_lists,
    list_array,
    iter_text_blocks,
    iter_text_slices,
)
from hearthline.llm.frames import sanitise_text

# Operators exchange a text's token ids as one binary value of little-endian unsigned 32-bit integers.
TOKEN_TYPE = np.dtype("<u4")
ID_LIST_TYPE = pa.list_(pa.int32())
BLOCK_BYTES = 8 << 20
REMEMBERED_BYTES = 16 << 20
ENCODE_BATCH_BYTES = 64 << 10
# A space followed by Latin, Greek or Cyrillic characters that every Unicode version classifies as letters.
PLAIN_WORD_PATTERN = "^ [A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-џ]+$"
# Punctuation that starts a new word when it follows a letter.
PUNCTUATION = '!"#$%&()*,.:;?'
# Split pattern and normalizers for vocabularies that use an end-of-word suffix and drop whitespace.
WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_END_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
)

Encoder = Callable[[pa.Array], pa.Array]


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts and the index of each text's first word. No token spans a word boundary.

    A word starts at a space or line feed after a visible character, or at punctuation after an ASCII letter.
    """
    data, offsets = flatten_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    # Non-ASCII whitespace starts with the UTF-8 byte C2, E1, E2 or E3. Skipping a boundary is always safe.
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    candidates = (
        np.flatnonzero(
            (data[1:] >= ord(min(PUNCTUATION))) & (data[1:] <= ord(max(PUNCTUATION)))
        )
        + 1
    )
    prev_lower = data[candidates - 1] | 0x20
    is_boundary[candidates] = (
        np.isin(data[candidates], list(PUNCTUATION.encode()))
        & (prev_lower >= ord("a"))
        & (prev_lower <= ord("z"))
    )
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return binary_array(data, bounds), np.searchsorted(bounds, offsets)


def stays_whole(added_token: dict) -> bool:
    """Return whether a tokenizer's added token matches the same way after the text is split into words."""
    is_context_sensitive = (
        added_token["lstrip"] or added_token["rstrip"] or added_token["single_word"]
    )
    return not is_context_sensitive and not any(
        char.isspace() or char in PUNCTUATION for char in added_token["content"]
    )


def encode_by_word(
    batches: Iterable[pa.Array],
    encode_plain: Encoder,
    encode_any: Encoder,
    memory: dict[str, pa.Array],
) -> Iterator[pa.ListArray]:
    """Yield the token ids of every text, batch-encoding the distinct uncached words in each block of texts.

    Most words are a space followed by letters and use ``encode_plain``. ``memory`` is a size-limited cache of the
    first words seen, which tend to be the most frequent.
    """
    for block in iter_text_blocks(batches, BLOCK_BYTES):
        splits = [_split_into_words(texts) for texts in block]
        cached_words = memory.get("words", pa.array([], pa.binary()))
        cached_ids = memory.get("ids", pa.array([], ID_LIST_TYPE))
        dict_array = (
            pa.chunked_array([cached_words, *(words for words, _ in splits)])
            .dictionary_encode()
            .combine_chunks()
        )
        # Otherwise the allocator would retain the hash table's memory while the encoders allocate their own.
        pa.default_memory_pool().release_unused()
        new_words = dict_array.dictionary[len(cached_words) :].cast(pa.string())
        is_plain = np.asarray(
            pc.match_substring_regex(new_words, PLAIN_WORD_PATTERN), bool
        )
        new_ids = pa.concat_arrays(
            [
                encode_any(new_words.filter(~is_plain)),
                encode_plain(new_words.filter(is_plain)),
            ]
        )
        positions = (
            np.where(
                is_plain, np.cumsum(is_plain) + (~is_plain).sum(), np.cumsum(~is_plain)
            )
            - 1
        )
        ids_by_word = pa.concat_arrays([cached_ids, new_ids.take(positions)])
        if cached_words.nbytes + cached_ids.nbytes < REMEMBERED_BYTES:
            memory.update(words=dict_array.dictionary, ids=ids_by_word)
        start = len(cached_words)
        for words, word_offsets in splits:
            ids, offsets = flatten_lists(
                ids_by_word.take(dict_array.indices[start : start + len(words)])
            )
            start += len(words)
            yield list_array(ids, offsets[word_offsets])


def _supports_word_encoding(config: dict) -> bool:
    """Return whether the tokenizer is known to produce the same ids word by word as for the full text."""
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    *splits, last = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    if (
        last.get("type") != "ByteLevel"
        or last["add_prefix_space"]
        or config["model"].get("dropout")
    ):
        return False
    if not all(map(stays_whole, config["added_tokens"])):
        return False
    if not splits:
        return last.get("use_regex", True) and not normalizers
    word_split = {
        "type": "Split",
        "pattern": {"Regex": WORD_END_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    return splits == [word_split] and all(
        step in WORD_END_NORMALIZERS for step in normalizers
    )


class LibraryEncoder:
    """Encode Arrow arrays with a ``tokenizers.Tokenizer``, without adding special tokens, truncating or padding."""

    def __init__(self, tokenizer_json: str):
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        # A vocabulary marks either a word's last token with a suffix, or its first with a leading space (Ġ).
        self._borders = np.zeros(max(vocabulary.values()) + 1, bool)
        for token, token_id in vocabulary.items():
            self._borders[token_id] = (
                token.endswith(self._suffix) if self._suffix else token.startswith("Ġ")
            )

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def each(self, texts: pa.Array) -> pa.Array:
        """Encode arbitrary texts individually."""
        chunks = (
            self._ids(batch.to_pylist())
            for batch in iter_text_slices([texts], ENCODE_BATCH_BYTES)
        )
        return pa.chunked_array(
            [pa.array(ids, ID_LIST_TYPE) for ids in chunks], ID_LIST_TYPE
        ).combine_chunks()

    def together(self, words: pa.Array) -> pa.Array:
        """Encode plain words as concatenated text, which is twice as fast, then split the ids at word boundaries."""
        chunks = []
        for batch in iter_text_slices([words], ENCODE_BATCH_BYTES):
            ids = np.array(self._ids(["".join(batch.to_pylist())])[0], np.int32)
            boundaries = np.flatnonzero(self._borders[ids])
            offsets = (
                np.append(0, boundaries + 1)
                if self._suffix
                else np.append(boundaries, len(ids))
            )
            chunks.append(
                list_array(ids, offsets)
                if len(boundaries) == len(batch)
                else self.each(batch)
            )
        return pa.chunked_array(chunks, ID_LIST_TYPE).combine_chunks()


def token_bytes(
    spark: SparkSession, text: Column | str, tokenizer_file: str, end_id: int
) -> Column:
    """Return the token ids of the full text, followed by ``end_id``, as little-endian unsigned 32-bit integers.

    No other ids are added, and nothing is truncated or padded. A null or empty text produces only ``end_id``.
    ``tokenizer_file`` is read on the driver and broadcast.
    """
    content = Path(tokenizer_file).read_text(encoding="utf-8")
    use_word_encoding = _supports_word_encoding(json.loads(content))
    # Workers reuse broadcast values across tasks, so the word cache persists too.
    broadcast_state = spark.sparkContext.broadcast((content, {}))

    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer_json, cache = broadcast_state.value
        encoder = LibraryEncoder(tokenizer_json)
        if use_word_encoding:
            encoded = encode_by_word(batches, encoder.together, encoder.each, cache)
        else:
            encoded = map(encoder.each, iter_text_slices(batches))
        for id_lists in encoded:
            ids, offsets = flatten_lists(id_lists)
            ids_with_eos = np.insert(ids.astype(TOKEN_TYPE), offsets[1:], end_id)
            yield binary_array(ids_with_eos, offsets + np.arange(len(offsets)))

    return F.arrow_udf(tokenize, "binary")(sanitise_text(text))
