"""Exact Jaccard similarity join within one tile, using set relations to skip redundant work.

Index-level skipping: each shingle's posting list is split into blocks by set size and each block is sorted by
position, so a probe skips blocks that fail the length filter and stops at the first entry to fail the position filter.
Answer-level skipping: highly similar sets are grouped into a family that probes the index once. One pivot member
counts its overlaps with the candidates, and the others derive theirs from their differences to the pivot (Wang, Qin,
Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join", 2017).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from hearthline.llm.batches import lengths_to_offsets, concat_ranges, mark_run_starts

# Larger families are split to bound the size of the shingle-by-candidate matrix.
FAMILY_SIZE = 64


def required_overlap(size, other_size, percent: int):
    """Return the minimum overlap for sets of these sizes to reach a Jaccard similarity of ``percent`` / 100."""
    return -(-percent * (size + other_size) // (100 + percent))


def min_candidate_size(size, percent: int):
    """Return the minimum size of a similar set, which is also the minimum overlap with any similar set."""
    return -(-percent * size // 100)


class PositionIndex:
    """Inverted index with one block per (shingle, set size), each sorted by the shingle's position in the set."""

    def __init__(
        self,
        tokens: np.ndarray,
        sizes: np.ndarray,
        positions: np.ndarray,
        set_ids: np.ndarray,
    ):
        order = np.lexsort((positions, sizes, tokens))
        keys = (tokens << 32 | sizes)[order]
        is_block_start = mark_run_starts(keys)
        self._starts = np.flatnonzero(is_block_start)
        self._blocks = keys[is_block_start]
        self._sizes = sizes[order][is_block_start]
        self._entries = (np.cumsum(is_block_start) - 1) << 32 | positions[order]
        self._holders = set_ids[order]

    def probe(
        self, tokens: np.ndarray, max_sizes: np.ndarray, size: int, percent: int
    ) -> np.ndarray:
        """Return candidate set ids for a probe set of at least ``size``; ``max_sizes`` caps their size per token."""
        first = np.searchsorted(
            self._blocks, tokens << 32 | min_candidate_size(size, percent)
        )
        last = np.searchsorted(self._blocks, tokens << 32 | max_sizes, "right")
        blocks = concat_ranges(first, np.maximum(last - first, 0))
        max_positions = self._sizes[blocks] - required_overlap(
            size, self._sizes[blocks], percent
        )
        ends = np.searchsorted(self._entries, (blocks << 32) + max_positions, "right")
        entries = concat_ranges(
            self._starts[blocks], np.maximum(ends - self._starts[blocks], 0)
        )
        return np.flatnonzero(np.bincount(self._holders[entries]))


class Tile:
    """Sets in ascending size order, each represented by the shingles it shares with any other set, rarest first.

    ``owned`` is a mask of the prefix shingles assigned to this tile. A tile emits a pair only if it owns the pair's
    first common shingle, which prevents duplicate pairs across tiles.
    """

    def __init__(
        self,
        sizes: np.ndarray,
        shingles: np.ndarray,
        offsets: np.ndarray,
        owned: np.ndarray,
        percent: int,
    ):
        self._sizes = sizes
        self._offsets = offsets
        self._owned = owned
        self._percent = percent
        self._lengths = np.diff(offsets)
        vocabulary, self._tokens = np.unique(shingles, return_inverse=True)
        self._row_of = np.full(len(vocabulary), -1)
        self._holders = np.repeat(np.arange(len(sizes)), self._lengths)
        # The suffix length is an upper bound on any overlap that starts at a given shingle.
        self._remaining = offsets[1:][self._holders] - np.arange(len(shingles))

    def _entries_of(self, set_ids: np.ndarray) -> np.ndarray:
        return concat_ranges(self._offsets[set_ids], self._lengths[set_ids])

    def _index(self, index_mask: np.ndarray) -> PositionIndex:
        sizes = self._sizes[self._holders]
        in_index_prefix = self._remaining >= required_overlap(
            sizes, sizes, self._percent
        )
        mask = self._owned & index_mask[self._holders] & in_index_prefix
        positions = sizes - self._remaining
        return PositionIndex(
            self._tokens[mask], sizes[mask], positions[mask], self._holders[mask]
        )

    def _families(self, probes: np.ndarray) -> Iterator[np.ndarray]:
        """Group sets by minimum hash and size bucket, which highly similar sets usually share."""
        min_hashes = np.minimum.reduceat(self._tokens, self._offsets[:-1])
        members = probes[np.argsort(min_hashes[probes], kind="stable")]
        starts = np.flatnonzero(
            mark_run_starts(min_hashes[members], np.frexp(self._sizes[members])[1])
        )
        for family in np.split(members, starts[1:]):
            for start in range(0, len(family), FAMILY_SIZE):
                yield family[start : start + FAMILY_SIZE]

    def _candidates(self, family: np.ndarray, index: PositionIndex) -> np.ndarray:
        """Probe the index once for the whole family, using the loosest size bound of any member for each shingle."""
        entries = self._entries_of(family)
        entries = entries[self._owned[entries]]
        sizes = self._sizes[self._holders[entries]]
        size_bounds = np.minimum(
            sizes,
            self._remaining[entries] * (100 + self._percent) // self._percent - sizes,
        )
        tokens, token_indices = np.unique(self._tokens[entries], return_inverse=True)
        max_sizes = np.zeros(len(tokens), np.int64)
        np.maximum.at(max_sizes, token_indices, size_bounds)
        candidates = index.probe(
            tokens, max_sizes, self._sizes[family[0]], self._percent
        )
        return candidates[candidates < family[-1]]

    def _answers(
        self, family: np.ndarray, candidates: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        vocabulary, rows = np.unique(
            self._tokens[self._entries_of(family)], return_inverse=True
        )
        rows_by_member = np.split(rows, lengths_to_offsets(self._lengths[family])[1:-1])
        # Incidence matrix of family shingles by candidates. The last row is a catch-all for all other shingles.
        incidence = np.zeros((len(vocabulary) + 1, len(candidates)), bool)
        self._row_of[vocabulary] = np.arange(len(vocabulary))
        columns = np.repeat(np.arange(len(candidates)), self._lengths[candidates])
        incidence[self._row_of[self._tokens[self._entries_of(candidates)]], columns] = (
            True
        )
        self._row_of[vocabulary] = -1

        pivot = max(rows_by_member, key=len)
        pivot_overlaps = incidence[pivot].sum(axis=0)
        in_pivot = np.bincount(pivot, minlength=len(incidence))
        for member, member_rows in zip(family.tolist(), rows_by_member):
            delta = np.bincount(member_rows, minlength=len(incidence)) - in_pivot
            if np.count_nonzero(delta) < len(member_rows):
                overlaps = (
                    pivot_overlaps
                    + incidence[delta > 0].sum(axis=0)
                    - incidence[delta < 0].sum(axis=0)
                )
            else:
                overlaps = incidence[member_rows].sum(axis=0)
            size = self._sizes[member]
            meets_threshold = overlaps >= required_overlap(
                size, self._sizes[candidates], self._percent
            )
            matches = np.flatnonzero(meets_threshold & (candidates < member))
            if len(matches):
                prefix = member_rows[
                    : len(member_rows) - min_candidate_size(size, self._percent) + 1
                ]
                first_common = incidence[prefix].argmax(axis=0)[matches]
                yield member, candidates[
                    matches[self._owned[self._offsets[member] + first_common]]
                ]

    def links(
        self, probe_mask: np.ndarray, index_mask: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (set id, matches) for sets in ``probe_mask``; matches are earlier similar sets in ``index_mask``."""
        index = self._index(index_mask)
        for family in self._families(np.flatnonzero(probe_mask)):
            candidates = self._candidates(family, index)
            if len(candidates):
                yield from self._answers(family, candidates)
