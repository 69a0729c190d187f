"""Gradient boosting for large datasets: bin rows once, then grow one tree level per pass for all models and folds.

Produces the same trees as Spark ML's ``GBTClassifier``, except that ties are broken by taking the first split.
Training data stays on the executors. The driver collects a bounded sample for bin edges, and sums per node and edge.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from operator import add
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.models.base import feature_array
from hearthline.models.binned_rows import (
    ROOT,
    Step,
    update_margins,
    iter_blocks,
    freeze_worker_gc,
    compute_split_sums,
)
from hearthline.operators.skew import rows_per_slice
from hearthline.session import map_concurrently

if TYPE_CHECKING:
    from hearthline.models.trees import Boosting

MAX_BINS = 32
BIN_SAMPLE_ROWS = 10_000
MAX_MARGINS_PER_TASK = 50_000_000
# With at least this many input partitions per task, coalescing gives roughly balanced tasks without a shuffle.
MIN_PARTITIONS_MERGED = 4
# Above this many tasks, pre-aggregate their sums on the executors.
MOST_SUMS_TO_DRIVER = 64
# Recompute margins from the binned rows after this many trees to keep the RDD lineage short.
TREES_PER_LINEAGE = 20
REQUESTED_NODES_PROPERTY = "hearthline.wantedNodes"


@dataclass
class Tree:
    """A regression tree with a row count and target sum per node, and a split and gain per internal node."""

    weight: float
    totals: dict[int, tuple[float, float]] = field(default_factory=dict)
    splits: dict[int, tuple[int, int]] = field(default_factory=dict)
    thresholds: dict[int, float] = field(default_factory=dict)
    gains: dict[int, float] = field(default_factory=dict)

    def step(self) -> Step:
        """Return the splits and weighted leaf values a task needs to update its margins."""
        leaves = {
            node: totals
            for node, totals in self.totals.items()
            if node not in self.splits
        }
        return self.splits, {
            node: self.weight * (total / count)
            for node, (count, total) in leaves.items()
        }


class _FitState:
    """Training state for one model. Splits are limited to ``fit_edges``, a subset of the shared bin ``edges``."""

    def __init__(
        self,
        config: Boosting,
        fold: int,
        edges: Sequence[np.ndarray],
        fit_edges: Sequence[np.ndarray],
    ) -> None:
        self.setting = config
        self.fold = fold
        self.trees = []
        self.candidates = [
            (feature, *edge)
            for feature, row in enumerate(edges)
            for edge in enumerate(row.tolist())
        ]
        self.allowed = np.concatenate(
            [np.isin(*pair) for pair in zip(edges, fit_edges)]
        )
        # Nodes to aggregate in the next pass, each mapped to its parent's sums.
        self.waiting: dict[int, np.ndarray | None] = {}

    def begin_tree(self) -> None:
        self.trees.append(Tree(self.setting.learning_rate if self.trees else 1.0))
        self.waiting = {ROOT: None}

    def grow_level(self, node_sums: Iterator[np.ndarray]) -> None:
        """Split the pending nodes and their siblings, deriving each sibling's sums by subtraction from the parent."""
        pending, self.waiting = self.waiting, {}
        for (node, parent_sums), sums in zip(pending.items(), node_sums):
            # The first tree is fitted to labels encoded as -1 and 1, which is half the residual at a margin of 0.
            sums = sums * [[1], [0.5 if len(self.trees) == 1 else 1]]
            self._split(node, sums)
            if parent_sums is not None:
                self._split(node ^ 1, parent_sums - sums)

    def _split(self, node: int, sums: np.ndarray) -> None:
        tree, left, right = self.trees[-1], sums[:, 1:], sums[:, :1] - sums[:, 1:]
        tree.totals[node] = tuple(sums[:, 0].tolist())
        valid = np.flatnonzero(
            self.allowed & (np.minimum(left[0], right[0]) >= self.setting.min_leaf_rows)
        )
        left, right = left[:, valid], right[:, valid]
        gains = (
            left[0]
            * right[0]
            * ((left[1] / left[0] - right[1] / right[0]) / sums[0, 0]) ** 2
        )
        if node.bit_length() > self.setting.max_depth or not gains.any():
            return
        best = gains.argmax()
        feature, split_bin, tree.thresholds[node] = self.candidates[valid[best]]
        tree.splits[node], tree.gains[node] = (feature, split_bin), float(gains[best])
        tree.totals[2 * node], tree.totals[2 * node + 1] = (
            tuple(side[:, best].tolist()) for side in (left, right)
        )
        if node.bit_length() < self.setting.max_depth:
            self.waiting[2 * node + int(right[0, best] < left[0, best])] = sums


def _quantile_edges(values: np.ndarray, expected: float) -> np.ndarray:
    """Compute approximate quantile bin edges. A sample smaller than the ``expected`` size is padded with zeros."""
    distinct, counts = np.unique(values[values != 0], return_counts=True)
    if (zero_count := expected - counts.sum()) > 0.5:
        zero_index = np.searchsorted(distinct, 0)
        distinct = np.insert(distinct, zero_index, 0)
        counts = np.insert(counts.astype(float), zero_index, zero_count)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < MAX_BINS:
        return midpoints
    edges = []
    target = expected / MAX_BINS
    cumulative_counts = np.cumsum(counts)
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        if abs(current_count - target) < abs(next_count - target):
            edges.append(midpoint)
            target += expected / MAX_BINS
    return np.array(edges)


def compute_bin_edges(rows: DataFrame, num_rows: int, seed: int) -> list[np.ndarray]:
    """Compute each feature's bin edges from the same sample Spark ML would draw with this seed."""
    spark = rows.sparkSession
    if num_rows == 0:
        raise ValueError("there are no labelled rows to train on")
    fraction = min(1.0, BIN_SAMPLE_ROWS / num_rows)
    features_jdf = rows.select("features")._jdf
    # Only the JVM sampler reproduces Spark ML's sample exactly.
    rng = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed)
    sample_jrdd = features_jdf.javaRDD().sample(False, fraction, rng.nextInt())
    sample_df = DataFrame(
        spark._jsparkSession.createDataFrame(sample_jrdd, features_jdf.schema()), spark
    )
    values = np.stack(
        sample_df.select(feature_array(sample_df)).toArrow().column(0).to_numpy()
    )
    return [_quantile_edges(column, fraction * num_rows) for column in values.T]


def _build_binned_rdd(
    train_df: DataFrame, num_rows: int, edges: Sequence[np.ndarray], fits: int
) -> RDD:
    """Build a cached RDD of binned blocks. Passes are short, so use one task per core unless tasks get too large."""
    num_margins = num_rows * fits
    num_cores = train_df.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = math.ceil(num_margins / MAX_MARGINS_PER_TASK / num_cores)
    num_tasks = min(
        tasks_per_core * num_cores, math.ceil(num_margins / rows_per_slice(train_df))
    )

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"block": [pickle.dumps(block)]})
            for block in iter_blocks(batches, edges, fits)
        )

    can_coalesce = train_df.rdd.getNumPartitions() >= MIN_PARTITIONS_MERGED * num_tasks
    partitioned_df = (
        train_df.coalesce(num_tasks)
        if can_coalesce
        else train_df.repartition(num_tasks)
    )
    input_df = partitioned_df.select(
        feature_array(train_df).alias("features"), "label", "fold"
    )
    blocks_rdd = input_df.mapInArrow(serialize_blocks, "block binary").rdd
    return blocks_rdd.map(lambda row: (pickle.loads(row.block), {})).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )


def _apply_steps(state: RDD, steps: Mapping[int, Sequence[Step]]) -> RDD:
    return state.map(lambda pair: (pair[0], update_margins(*pair, steps))).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )


def _grow_trees(
    state: RDD, fits: Mapping[int, _FitState], widths: Sequence[int], unit: float
) -> None:
    """Add a tree to every fit, in one pass per level.

    Creating an RDD takes about as long as a pass, so all levels reuse one and request nodes via a local property.
    """

    def aggregate_partition(partition: Iterator[tuple]) -> list[np.ndarray]:
        freeze_worker_gc()
        task_requests = pickle.loads(
            bytes.fromhex(TaskContext.get().getLocalProperty(REQUESTED_NODES_PROPERTY))
        )
        return [
            sum(
                compute_split_sums(*pair, task_requests, widths, unit)
                for pair in partition
            )
        ]

    sums_rdd = state.mapPartitions(aggregate_partition)
    use_tree_reduce = state.getNumPartitions() > MOST_SUMS_TO_DRIVER
    for fit in fits.values():
        fit.begin_tree()
    while fits := {fit_id: fit for fit_id, fit in fits.items() if fit.waiting}:
        requests = {
            fit_id: (fit.fold, fit.trees[-1].splits, list(fit.waiting))
            for fit_id, fit in fits.items()
        }
        state.context.setLocalProperty(
            REQUESTED_NODES_PROPERTY, pickle.dumps(requests).hex()
        )
        node_sums = iter(
            sums_rdd.treeReduce(add) if use_tree_reduce else sum(sums_rdd.collect())
        )
        for fit in fits.values():
            fit.grow_level(node_sums)


def boost(
    train_df: DataFrame,
    fold_sizes: Mapping[int, int],
    specs: Sequence[tuple[Boosting, int]],
    seed: int,
) -> tuple[int, list[list[Tree]]]:
    """Train a model for each (config, holdout fold) pair and return the feature count and each model's trees."""
    num_rows = sum(fold_sizes.values())
    folds = sorted({fold for _, fold in specs})

    def compute_fold_edges(fold: int) -> list[np.ndarray]:
        return compute_bin_edges(
            train_df.filter(F.col("fold") != fold),
            num_rows - fold_sizes.get(fold, 0),
            seed,
        )

    edges_by_fold = dict(
        zip(folds, map_concurrently(train_df.sparkSession, compute_fold_edges, folds))
    )
    edges = [
        np.unique(np.concatenate(feature_edges))
        for feature_edges in zip(*edges_by_fold.values())
    ]
    fits = [
        _FitState(config, fold, edges, edges_by_fold[fold]) for config, fold in specs
    ]
    # Residuals are bounded by 4, so this is the smallest rounding unit for which every sum is exact in a double.
    unit = 2.0 ** ((4 * num_rows).bit_length() - 53)
    state = binned_rdd = _build_binned_rdd(train_df, num_rows, edges, len(fits))
    try:
        for iteration in range(max(fit.setting.n_trees for fit in fits)):
            active_fits = {
                fit_id: fit
                for fit_id, fit in enumerate(fits)
                if iteration < fit.setting.n_trees
            }
            base_state, first_tree = (
                (state, iteration - 1)
                if iteration % TREES_PER_LINEAGE
                else (binned_rdd, 0)
            )
            steps = {
                fit_id: [tree.step() for tree in fit.trees[first_tree:]]
                for fit_id, fit in active_fits.items()
            }
            previous_state, state = state, _apply_steps(base_state, steps)
            _grow_trees(state, active_fits, [len(row) for row in edges], unit)
            if previous_state is not binned_rdd:
                previous_state.unpersist()
    finally:
        state.context.setLocalProperty(REQUESTED_NODES_PROPERTY, None)
        state.unpersist()
        binned_rdd.unpersist()
    return len(edges), [fit.trees for fit in fits]
