"""Compute word shingle sets for a batch of texts, as 64-bit hashes."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from hearthline.llm.batches import lengths_to_offsets, concat_ranges, mark_run_starts

# The multipliers of the SplitMix64 finaliser.
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(30)) * np.uint64(MIX_MULTIPLIERS[0])
    values = (values ^ values >> np.uint64(27)) * np.uint64(MIX_MULTIPLIERS[1])
    return values ^ values >> np.uint64(31)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct shingle hashes, and the per-text offsets into it.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words produces a
    single shingle of all its words, and a text with no words produces none.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = pc.list_flatten(word_lists).cast(pa.large_binary()).dictionary_encode()
    codes = np.asarray(encoded.indices)
    non_empty = np.flatnonzero(np.asarray(pc.binary_length(encoded.dictionary))[codes])
    word_counts = np.diff(
        np.searchsorted(
            non_empty, lengths_to_offsets(np.asarray(pc.list_value_length(word_lists)))
        )
    )
    hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )

    # Zero-pad each text so that a short one still forms a full shingle.
    padded_offsets = lengths_to_offsets(word_counts + width)
    word_hashes = np.zeros(padded_offsets[-1] + width, np.uint64)
    word_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = hashes[
        codes[non_empty]
    ]
    factors = _mix_hashes(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    window_hashes = sum(
        word_hashes[i : i + padded_offsets[-1]] * factors[i] for i in range(width)
    )
    counts = np.where(word_counts > 0, np.maximum(word_counts - width + 1, 1), 0)
    shingles = _mix_hashes(
        window_hashes[concat_ranges(padded_offsets[:-1], counts)]
    ).view(np.int64)

    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = mark_run_starts(shingles)
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return (
        shingles[is_first_occurrence],
        lengths_to_offsets(is_first_occurrence)[offsets],
    )


def hash_sets(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a 64-bit digest of each set: the sum of its hashes, wrapping on overflow."""
    return np.diff(lengths_to_offsets(shingles)[offsets])
