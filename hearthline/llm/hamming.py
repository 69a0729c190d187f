"""Binary quantization of vectors, and multi-index hashing for Hamming radius search."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from hearthline.llm.batches import lengths_to_offsets, concat_ranges

SUBSTRING_BITS = 16
ROTATION_ITERATIONS = 30


def _project_to_sphere(vectors: np.ndarray, radius: np.ndarray | float) -> np.ndarray:
    """Divide the vectors by ``radius`` and append a coordinate that gives each unit norm."""
    scaled = vectors / radius
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled * scaled).sum(axis=1), 0))]
    )


@dataclass(frozen=True)
class BinaryQuantizer:
    """Encodes vectors by applying a learned rotation and packing the sign bits into 64-bit words.

    Indexed vectors are divided by the maximum norm in the index, and queries by their own norm. Both then get an extra
    coordinate that puts them on the unit sphere, where a larger inner product means a smaller angle (Neyshabur and
    Srebro, "On Symmetric and Asymmetric LSHs for Inner Product Search", 2015).
    """

    greatest_length: float
    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, max_norm: float, bits: int) -> BinaryQuantizer:
        """Learn a rotation that minimises quantization error (Gong and Lazebnik, "Iterative Quantization", 2011)."""
        points = _project_to_sphere(sample, max_norm)
        centre = points.sum(axis=0) / max(1, len(points))
        points -= centre
        principal_axes = np.linalg.eigh(points.T @ points)[1][:, -bits:]
        points = points @ principal_axes
        rotation = np.linalg.qr(
            np.random.default_rng(0).standard_normal((bits, principal_axes.shape[1]))
        )[0].T
        for _ in range(ROTATION_ITERATIONS):
            u, _, vt = np.linalg.svd(
                points.T @ np.sign(points @ rotation), full_matrices=False
            )
            rotation = u @ vt
        return cls(max_norm, centre, principal_axes @ rotation)

    def encode(self, vectors: np.ndarray, *, queries: bool = False) -> np.ndarray:
        """Return the binary code of each vector."""
        radius = (
            np.linalg.norm(vectors, axis=1, keepdims=True)
            if queries
            else self.greatest_length
        )
        points = _project_to_sphere(vectors, np.maximum(radius, np.finfo(float).tiny))
        return np.packbits((points - self.centre) @ self.rotation > 0, axis=1).view(
            np.uint64
        )


def hamming_distances(codes: np.ndarray, query_code: np.ndarray) -> np.ndarray:
    """Return the number of bits in which each of ``codes`` differs from ``query_code``."""
    return sum(
        np.bitwise_count(codes[:, word] ^ query_code[word]).astype(np.int32)
        for word in range(len(query_code))
    )


class MultiIndex:
    """One hash table per 16-bit substring of the codes (Norouzi, Punjani and Fleet, "Multi-Index Hashing", 2012)."""

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        substrings = codes.view(np.uint16).T
        self._rows = [np.argsort(column, kind="stable") for column in substrings]
        self._counts = [
            np.bincount(column, minlength=1 << SUBSTRING_BITS) for column in substrings
        ]
        self._starts = [lengths_to_offsets(counts) for counts in self._counts]
        popcounts = np.bitwise_count(np.arange(1 << SUBSTRING_BITS))
        self._masks = [
            np.flatnonzero(popcounts <= max_flips)
            for max_flips in range(SUBSTRING_BITS + 1)
        ]

    def within(self, query_code: np.ndarray, radius: int) -> np.ndarray:
        """Return the sorted row indices of all codes at Hamming distance at most ``radius`` from ``query_code``.

        Write the radius as ``num_tables * base_radius + remainder``. By the pigeonhole principle, a match differs by at
        most ``base_radius`` bits in one of the first ``remainder + 1`` substrings, or by fewer in one of the others.
        """
        base_radius, remainder = divmod(radius, len(self._rows))
        is_candidate = np.zeros(len(self._codes), bool)
        for table, substring in enumerate(query_code.view(np.uint16).tolist()):
            max_flips = min(
                base_radius if table <= remainder else base_radius - 1, SUBSTRING_BITS
            )
            if max_flips >= 0:
                buckets = self._masks[max_flips] ^ substring
                is_candidate[
                    self._rows[table][
                        concat_ranges(
                            self._starts[table][buckets], self._counts[table][buckets]
                        )
                    ]
                ] = True
        candidates = np.flatnonzero(is_candidate)
        return candidates[
            hamming_distances(self._codes.take(candidates, axis=0), query_code)
            <= radius
        ]
