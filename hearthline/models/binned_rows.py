"""Executor-side boosting helpers: bin each partition once and aggregate residuals for each candidate split."""

from __future__ import annotations

import gc
import sys
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache
from types import SimpleNamespace as Block

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 2**24
# Each pass copies every block to Python and scans it repeatedly, which is fastest when it fits in the CPU cache.
BLOCK_ROWS = 40_000
CODES_PER_BUNDLE = 256
MAX_GC_OBJECTS = 20_000
ROOT = 1

# Maps node ID to (feature index, highest bin or value routed left). The children of node n are 2n and 2n + 1.
Splits = Mapping[int, tuple[int, float]]
# A tree's splits and each leaf's contribution to the margin.
Step = tuple[Splits, Mapping[int, float]]


def freeze_worker_gc() -> None:
    """Exclude the modules loaded by this worker from garbage collection.

    PySpark runs GC after every task, and scanning pandas and Arrow objects takes longer than a boosting task itself.
    """
    if len(gc.get_objects()) > MAX_GC_OBJECTS:
        gc.collect()
        gc.freeze()


def _bundle_features(bins: np.ndarray) -> Iterator[tuple[range, np.ndarray]]:
    """Bundle adjacent features, assigning one code per observed bin combination so they can share a histogram."""
    start, codes = 0, np.zeros(bins.shape[1], np.intp)
    for feature, column in enumerate(bins):
        joint_codes = codes * (int(column.max()) + 1) + column
        if (
            np.count_nonzero(np.bincount(joint_codes)) > CODES_PER_BUNDLE
            and feature > start
        ):
            yield range(start, feature), codes
            start, joint_codes = feature, column
        codes = (np.cumsum(np.bincount(joint_codes) > 0) - 1)[joint_codes]
    yield range(start, len(bins)), codes


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(
        np.promote_types(
            np.min_scalar_type(values.min()), np.min_scalar_type(values.max())
        )
    )


def _build_block(bins: np.ndarray, labels: np.ndarray, folds: np.ndarray) -> Block:
    """Pack binned rows into a block, deduplicating on bins, label and fold and storing each unique row's count."""
    tables, columns = [], []
    bins = _downcast(bins)
    for features, codes in _bundle_features(bins):
        row_by_code = np.zeros(codes.max() + 1, np.intp)
        row_by_code[codes] = np.arange(len(codes))
        tables.append(
            (features, bins[features.start : features.stop].take(row_by_code, axis=1))
        )
        columns.append(_downcast(codes))
    folds = _downcast(folds)
    keys = np.array([*columns, labels.astype(np.uint8), folds])
    order = np.lexsort(keys)
    group_starts = np.flatnonzero(np.r_[True, np.diff(keys[:, order]).any(axis=0)])
    idx = order[group_starts]
    counts = _downcast(np.diff(group_starts, append=len(order)))
    signs = 2 * labels[idx].astype(np.int8) - 1
    return Block(
        tables=tables,
        codes=[codes[idx] for codes in columns],
        signs=signs,
        folds=folds[idx],
        copies=counts,
    )


def iter_blocks(
    batches: Iterable[pa.RecordBatch], bin_edges: Sequence[np.ndarray], fits: int
) -> Iterator[Block]:
    """Convert (features, label, fold) batches to size-limited blocks, budgeting for one margin per row and fit."""
    chunks = []
    num_rows = 0
    max_rows = min(BLOCK_ROWS, BLOCK_BYTES // (len(bin_edges) + 8 * fits))
    for batch in batches:
        values = (
            batch["features"]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(batch), len(bin_edges))
        )
        if not np.isfinite(values).all() or not np.isin(batch["label"], (0, 1)).all():
            raise ValueError("features must be finite numbers, and labels 0 or 1")
        bins = np.array(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, values.T)
            ],
            np.uint16,
        )
        chunks.append((bins, np.array(batch["label"]), np.array(batch["fold"])))
        num_rows += len(batch)
        if num_rows >= max_rows:
            yield _build_block(*map(np.hstack, zip(*chunks)))
            chunks, num_rows = [], 0
    if num_rows:
        yield _build_block(*map(np.hstack, zip(*chunks)))


def _bin_reader(block: Block) -> Callable[[int], np.ndarray]:
    bundle_starts = [features.start for features, _ in block.tables]

    def get_bins(feature: int) -> np.ndarray:
        bundle = bisect_right(bundle_starts, feature) - 1
        table = block.tables[bundle][1][feature - bundle_starts[bundle]]
        codes = block.codes[bundle]
        if table.itemsize > 1 or codes.itemsize > 1:
            return table.take(codes)
        # ``translate`` looks up bytes directly, whereas ``take`` first upcasts every code to 64 bits.
        return np.frombuffer(
            bytearray(codes).translate(table.tobytes().ljust(256)), np.uint8
        )

    return cache(get_bins)


def _rows_by_node(
    splits: Splits, get_bins: Callable[[int], np.ndarray], mask: np.ndarray
) -> dict[int, np.ndarray]:
    node_masks = {ROOT: mask}
    for node, (feature, split_bin) in sorted(splits.items()):
        node_masks[2 * node] = node_masks[node] & (get_bins(feature) <= split_bin)
        node_masks[2 * node + 1] = node_masks[node] ^ node_masks[2 * node]
    return node_masks


def add_trees(
    margins: np.ndarray, trees: Iterable[Step], get_values: Callable[[int], np.ndarray]
) -> np.ndarray:
    """Return the margins with each tree's output added. ``get_values`` returns a feature's bins or raw values."""
    for splits, leaves in trees:
        node_masks = _rows_by_node(splits, get_values, np.ones(len(margins), bool))
        leaf_indices = np.arange(len(leaves), dtype=np.min_scalar_type(len(leaves)))
        leaf_by_row = sum(
            node_masks[leaf].view(np.uint8) * index
            for index, leaf in zip(leaf_indices, leaves)
        )
        margins = margins + np.take(list(leaves.values()), leaf_by_row)
    return margins


def update_margins(
    block: Block, margins: Mapping[int, np.ndarray], steps: Mapping[int, Sequence[Step]]
) -> dict:
    """Return the margins for each fit in ``steps`` after applying its new trees. Margins start at 0."""
    get_bins = _bin_reader(block)
    num_rows = len(block.signs)
    return {
        fit: add_trees(margins.get(fit, np.zeros(num_rows)), trees, get_bins)
        for fit, trees in steps.items()
    }


def compute_split_sums(
    block: Block,
    margins: Mapping[int, np.ndarray],
    requests: Mapping[int, tuple],
    widths: Sequence[int],
    unit: float,
) -> np.ndarray:
    """Compute row counts and residual sums per node: the node total, then the total left of each bin edge.

    ``requests`` maps each fit to its holdout fold, current splits and requested nodes. Residuals are rounded to
    multiples of ``unit`` so their sums are exact in any order. The result has shape (nodes, 2, 1 + edges).
    """
    get_bins = _bin_reader(block)
    histograms = [[] for _ in block.tables]
    for fit, (fold, splits, nodes) in requests.items():
        node_masks = _rows_by_node(splits, get_bins, block.folds != fold)
        for node in nodes:
            rows = (
                slice(None)
                if node_masks[node].all()
                else np.flatnonzero(node_masks[node])
            )
            signs = block.signs[rows].astype(float)
            counts = block.copies[rows].astype(float)
            residuals = (
                counts
                * np.rint(
                    4 / unit * signs / (1 + np.exp(2 * signs * margins[fit][rows]))
                )
                * unit
            )
            for histogram, codes, (_, table) in zip(
                histograms, block.codes, block.tables
            ):
                node_codes = codes[rows].astype(np.intp)
                num_codes = table.shape[1]
                histogram += [
                    np.bincount(node_codes, counts, num_codes),
                    np.bincount(node_codes, residuals, num_codes),
                ]
    sums = [np.sum(histograms[0], axis=1, keepdims=True)]
    offsets = np.cumsum([0, *widths])
    feature_by_edge = np.repeat(np.arange(len(widths)), widths)
    split_bins = (np.arange(len(feature_by_edge)) - offsets[feature_by_edge]).astype(
        np.uint16
    )
    for histogram, (features, table) in zip(histograms, block.tables):
        edge_slice = slice(offsets[features.start], offsets[features.stop])
        left_mask = (
            table[feature_by_edge[edge_slice] - features.start]
            <= split_bins[edge_slice, None]
        )
        sums.append(np.array(histogram, float) @ left_mask.astype(float).T)
    return np.hstack(sums).reshape(-1, 2, 1 + len(feature_by_edge))
