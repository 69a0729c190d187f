"""Convert boosted trees to and from Spark ML's model format for scoring, persistence and feature importances."""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from typing import Any

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from hearthline.models.binned_rows import ROOT, Step
from hearthline.models.boosting_passes import Tree
from hearthline.session import new_run_folder

WEIGHTS_SCHEMA = "treeID int, metadata string, weights double"
NODES_SCHEMA = """
    treeID int, nodeData struct<
        id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, gain: double,
        leftChild: int, rightChild: int,
        split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""


def _iter_nodes(tree: Tree) -> Iterator[tuple]:
    """Yield a tree's node records. Variance is left as NaN because neither scores nor gains require it."""
    node_ids = {node: node_id for node_id, node in enumerate(sorted(tree.totals))}
    for node, node_id in node_ids.items():
        count, total = tree.totals[node]
        split = (
            (tree.splits[node][0], [tree.thresholds[node]], -1)
            if node in tree.splits
            else (-1, [], -1)
        )
        children = (node_ids.get(2 * node, -1), node_ids.get(2 * node + 1, -1))
        gain = tree.gains.get(node, -1.0)
        yield node_id, total / count, math.nan, [count, total, math.nan], int(
            count
        ), gain, *children, split


def to_spark_model(
    spark: SparkSession,
    trees: Sequence[Tree],
    num_features: int,
    params: Mapping[str, Any],
) -> GBTClassificationModel:
    """Build a Spark ML model from ``trees``, using the given feature count and ``GBTClassifier`` params."""

    def build_metadata(class_name: str, **extra: Any) -> str:
        header = {
            "class": f"org.apache.spark.ml.{class_name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        common = {
            "uid": uuid.uuid4().hex,
            "defaultParamMap": {"impurity": "variance"},
            "numFeatures": num_features,
        }
        return json.dumps(header | common | extra)

    path = new_run_folder(spark, "boosted_trees")
    model_metadata = build_metadata(
        "classification.GBTClassificationModel", paramMap=params, numTrees=len(trees)
    )
    spark.range(0, 1, 1, 1).select(F.lit(model_metadata)).write.text(f"{path}/metadata")
    tree_metadata = build_metadata(
        "regression.DecisionTreeRegressionModel", paramMap={}
    )
    weights = [
        (tree_id, tree_metadata, float(tree.weight))
        for tree_id, tree in enumerate(trees)
    ]
    nodes = [
        (tree_id, node)
        for tree_id, tree in enumerate(trees)
        for node in _iter_nodes(tree)
    ]
    for name, rows, schema in (
        ("treesMetadata", weights, WEIGHTS_SCHEMA),
        ("data", nodes, NODES_SCHEMA),
    ):
        spark.createDataFrame(
            spark.sparkContext.parallelize(rows, 1), schema
        ).write.parquet(f"{path}/{name}")
    return GBTClassificationModel.load(path)


def read_steps(spark: SparkSession, path: str, weights: Sequence[float]) -> list[Step]:
    """Read each tree's threshold splits and weighted leaf values from a saved Spark ML model."""
    nodes_df = spark.read.schema(NODES_SCHEMA).parquet(f"{path}/data")
    nodes = {(tree_id, node.id): node for tree_id, node in nodes_df.collect()}
    if any(node.split.numCategories > 0 for node in nodes.values()):
        raise ValueError(
            f"the trees in {path} split by sets of categories, not by thresholds"
        )
    steps = []
    for tree_id, weight in enumerate(weights):
        splits, leaves, pending = {}, {}, {ROOT: 0}
        while pending:
            heap_index, node_id = pending.popitem()
            node = nodes[tree_id, node_id]
            if node.leftChild < 0:
                leaves[heap_index] = weight * node.prediction
            else:
                splits[heap_index] = (
                    node.split.featureIndex,
                    node.split.leftCategoriesOrThreshold[0],
                )
                pending |= {
                    2 * heap_index: node.leftChild,
                    2 * heap_index + 1: node.rightChild,
                }
        steps.append((splits, leaves))
    return steps
