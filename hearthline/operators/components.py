"""Connected components by iterative graph contraction.

Each iteration sorts the edges by node, contracts the components found locally in each task, and keeps only
the edges between contracted nodes from different tasks. Component representatives are chosen at random in each
iteration, so the graph shrinks by a constant factor per iteration regardless of its diameter (Łącki, Mirrokni
and Włodarczyk, "Connected Components at Scale via Local Contractions", 2018).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthline.operators.skew import find_hot_keys, rows_per_slice, spread_join
from hearthline.session import materialise


def _merge_within_tasks(edges: DataFrame, seed: int) -> DataFrame:
    """Find local components in each chunk of edges, returning one (node, leader) row per node and chunk."""
    chunk_size = rows_per_slice(edges)
    # Multiplying by a random odd number gives the nodes a priority order that is consistent across tasks.
    multiplier = np.random.default_rng(seed).integers(
        2**64, dtype=np.uint64
    ) | np.uint64(1)

    # Nested helpers are serialised with the task, so executors do not need this package installed.
    def contract_chunk(chunk: pa.Table) -> pa.RecordBatch:
        endpoints = np.concatenate([chunk["a"].to_numpy(), chunk["b"].to_numpy()])
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        by_priority = np.argsort(nodes.view(np.uint64) * multiplier)
        src, dst = np.argsort(by_priority)[node_indices].reshape(2, -1)
        # Union-find on nodes numbered by priority: link each root to its smallest adjacent root, then compress paths.
        root = np.arange(len(nodes))
        while (root[src] != root[dst]).any():
            np.minimum.at(
                root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
            )
            while (root != root[root]).any():
                root = root[root]
        return pa.record_batch(
            {"node": nodes[by_priority], "leader": nodes[by_priority[root]]}
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            pending.append(batch)
            if sum(map(len, pending)) >= chunk_size:
                yield contract_chunk(pa.Table.from_batches(pending))
                pending = []
        if pending:
            yield contract_chunk(pa.Table.from_batches(pending))

    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (a, b)")
    # Range partitioning on both endpoints co-locates a node's edges while still splitting high-degree nodes.
    sorted_edges = symmetric_edges.repartitionByRange("a", "b").sortWithinPartitions(
        "a", "b"
    )
    return sorted_edges.mapInArrow(contract_partition, "node bigint, leader bigint")


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of the undirected edges (a, b). Node ids must be non-null 64-bit integers.

    Returns (node, component), where ``component`` is the id of a representative node.
    """
    parent_maps = []
    edges = materialise(edges.select("a", "b").distinct())
    while not parent_maps or not edges.isEmpty():
        # A node has one row per chunk it appears in, so the window stays small even for high-degree nodes.
        parent = F.min("leader").over(Window.partitionBy("node"))
        contracted = materialise(
            _merge_within_tasks(edges, len(parent_maps)).withColumn("parent", parent)
        )
        parent_maps.append(
            contracted.select("node", F.col("parent").alias("component")).distinct()
        )
        edges = (
            contracted.filter("leader != parent")
            .selectExpr("leader AS a", "parent AS b")
            .distinct()
        )

    labels = parent_maps.pop()
    for parents in reversed(parent_maps):
        final_labels = labels.selectExpr("node AS component", "component AS _final")
        joined = spread_join(
            parents,
            final_labels,
            "component",
            "left",
            hot_left=find_hot_keys(parents, "component"),
        )
        labels = joined.select(
            "node", F.coalesce("_final", "component").alias("component")
        )
    return labels
