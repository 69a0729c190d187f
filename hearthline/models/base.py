"""Shared interfaces and helpers for classifiers, which predict a 0/1 ``label`` from a ``features`` vector or array."""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import Protocol

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.functions.categories import flag
from hearthline.operators.skew import DEFAULT_ROWS_PER_SALT
from hearthline.session import estimate_size_bytes, map_concurrently, materialise

# Below this size, scheduling overhead exceeds a task's run time, and tree learners run hundreds of stages.
MIN_ROWS_PER_TASK = 8_000
TASKS_FOR_SMALL_SETS = 8
MAX_CONCURRENT_FITS = 10
MAX_CACHED_ROWS = 5_000_000
# Spark's default minimum file split size.
MIN_SPLIT_BYTES = 4 * 2**20


class Scorer(Protocol):
    """A fitted classifier."""

    def score(self, df: DataFrame, output: str = "probability") -> DataFrame:
        """Add the probability of label 1. Rows are scored independently, so ``df`` may be a streaming DataFrame."""


class Learner(Protocol):
    """An unfitted classifier and its hyperparameters."""

    def fit(self, train_df: DataFrame) -> Scorer:
        """Fit on the output of ``prepare_training_set``."""


def feature_vector(df: DataFrame) -> Column:
    """Return the ``features`` column as a vector."""
    features = F.col("features")
    return (
        features
        if df.schema["features"].dataType == VectorUDT()
        else array_to_vector(features)
    )


def feature_array(df: DataFrame) -> Column:
    """Return the ``features`` column as an array of doubles."""
    features = F.col("features")
    return (
        vector_to_array(features)
        if df.schema["features"].dataType == VectorUDT()
        else features
    )


def prepare_training_set(
    df: DataFrame, *extra_cols: str, tasks: int = TASKS_FOR_SMALL_SETS
) -> DataFrame:
    """Materialise ``features``, ``label`` and ``extra_cols`` in balanced partitions for iterative learners.

    Tree learners sample per partition, so rows are partitioned and sorted by a hash of all columns, including keys,
    to make the model reproducible on any cluster. A small dataset uses up to ``tasks`` partitions.
    """
    count = df.count()
    if count == 0:
        raise ValueError("there are no labelled rows to train on")
    num_partitions = max(
        min(tasks, math.ceil(count / MIN_ROWS_PER_TASK)),
        math.ceil(count / DEFAULT_ROWS_PER_SALT),
    )
    hashed = df.withColumn("_lot", F.xxhash64("*")).select(
        "features", "label", *extra_cols, "_lot"
    )
    return materialise(
        hashed.repartition(num_partitions, "_lot")
        .sortWithinPartitions("_lot")
        .drop("_lot")
    )


def sample_at_most(df: DataFrame, size: int) -> DataFrame:
    """Return up to ``size`` rows, sampled by hash so that the result does not depend on partitioning."""
    count = df.count()
    if count <= size:
        return df
    # Pre-filter with a safety margin to avoid sorting the full dataset.
    candidates = df.withColumn("_lot", F.xxhash64("*")).filter(
        F.pmod(F.xxhash64("_lot"), F.lit(count)) < 2 * size + 100
    )
    return materialise(candidates.orderBy("_lot").limit(size).drop("_lot"))


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input too small for Spark to split, because scoring a row costs far more than reading it."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if estimate_size_bytes(df) < cores * MIN_SPLIT_BYTES
        else df
    )


def prediction(probability_col: str = "probability") -> Column:
    """Return the predicted label: 1 if the probability exceeds 0.5."""
    return flag(F.col(probability_col) > 0.5).alias("prediction")


def get_fit_parallelism(
    train_df: DataFrame, max_parallelism: int = MAX_CONCURRENT_FITS
) -> int:
    """Return the number of concurrent fits. Each caches a copy of the data, and a large fit saturates the cluster."""
    return max(1, min(max_parallelism, MAX_CACHED_ROWS // max(1, train_df.count())))


def fit_all(learners: Mapping[str, Learner], train_df: DataFrame) -> dict[str, Scorer]:
    """Fit all learners, concurrently if the training set is small enough."""
    parallelism = get_fit_parallelism(train_df) if len(learners) > 1 else 1
    scorers = map_concurrently(
        train_df.sparkSession,
        lambda learner: learner.fit(train_df),
        learners.values(),
        parallelism,
    )
    return dict(zip(learners, scorers))


def score_all(scorers: Mapping[str, Scorer], df: DataFrame) -> DataFrame:
    """Add one probability column per scorer, named after that scorer."""
    for name, scorer in scorers.items():
        df = scorer.score(df, name)
    return df
