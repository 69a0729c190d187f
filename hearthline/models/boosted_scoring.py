"""Vectorized batch scoring for boosted trees, reading only the columns used in splits.

Comparing whole columns is much cheaper than assembling a feature vector and traversing every tree for each row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.models.base import feature_array
from hearthline.models.binned_rows import Step, add_trees
from hearthline.models.boosted_files import read_steps
from hearthline.session import new_run_folder


@dataclass(frozen=True)
class BoostedScorer:
    """Wraps a Spark ML GBT ``model`` and its trees (``steps``). Probabilities match the model's up to rounding."""

    model: GBTClassificationModel
    steps: Sequence[Step]

    @classmethod
    def of(cls, spark: SparkSession, model: GBTClassificationModel) -> BoostedScorer:
        """Create a scorer from a fitted model, saving it first as Spark ML only exposes tree nodes in saved files."""
        path = new_run_folder(spark, "boosted_trees")
        model.save(path)
        return cls(model, read_steps(spark, path, model.treeWeights))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedScorer:
        """Load a scorer from a saved Spark ML model."""
        model = GBTClassificationModel.load(path)
        return cls(model, read_steps(spark, path, model.treeWeights))

    def probability(self, get_feature: Callable[[int], Column]) -> Column:
        """Return the probability of label 1. ``get_feature`` maps a feature index to a numeric or boolean column."""
        steps = self.steps
        # Even if no tree has a split, the UDF needs one input column to determine the batch size.
        used_features = sorted(
            {feature for splits, _ in steps for feature, _ in splits.values()}
        ) or [0]

        def score_batch(*columns: pa.Array) -> pa.Array:
            values = {
                feature: column.to_numpy(zero_copy_only=False)
                for feature, column in zip(used_features, columns)
            }
            margins = add_trees(np.zeros(len(columns[0])), steps, values.get)
            return pa.array(1 - 1 / (1 + np.exp(2 * margins)))

        return F.arrow_udf(score_batch, "double")(*map(get_feature, used_features))

    def score(self, rows: DataFrame, output: str = "probability") -> DataFrame:
        """Add the probability of label 1 to a DataFrame that already has a ``features`` column."""
        values = feature_array(rows)
        return rows.withColumn(output, self.probability(lambda index: values[index]))
