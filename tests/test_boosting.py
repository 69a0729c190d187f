"""Tests for gradient boosting in shared passes over binned rows, using Spark ML as the reference."""

import gc

import numpy as np
import pyarrow as pa
import pytest
from pyspark import RDD, SparkContext
from pyspark.ml.classification import GBTClassificationModel

from hearthline.models import boosting_passes
from hearthline.models.base import score_all, prepare_training_set
from hearthline.models.binned_rows import (
    ROOT,
    iter_blocks,
    freeze_worker_gc,
    compute_split_sums,
)
from hearthline.models.trees import Boosting, TreeScorer, fit_boosted
from hearthline.sources.tables import read_table
from tests.support import settings

SMALL_SLICES = {"spark.hearthline.rowsPerSlice": "8000"}


@pytest.fixture(scope="module")
def folded(spark):
    """Build a training set larger than the bin-edge sample, with constant, low- and high-cardinality features."""
    feature_exprs = [
        f"pmod(xxhash64(id, {size}), {size}) - 1D AS x{size}"
        for size in (2, 5, 70, 1000)
    ]
    df = spark.range(24_000).selectExpr("id", *feature_exprs)
    label_expr = (
        "int(pmod(xxhash64(id), 1500) < x1000 + 8 * x70 * x2 + 100 * x5) AS label"
    )
    encoded_df = df.selectExpr(
        "id",
        "array(x2, x5, x70, x1000, 7D) AS features",
        label_expr,
        "int(id % 2) AS fold",
    )
    return prepare_training_set(encoded_df, "fold")


@pytest.fixture
def fits_per_round(monkeypatch):
    """Record how many models get a new tree in each boosting round."""
    counts, original = [], boosting_passes._grow_trees
    monkeypatch.setattr(
        boosting_passes,
        "_grow_trees",
        lambda *args: counts.append(len(args[1])) or original(*args),
    )
    return counts


def assert_same_model(found, expected, df):
    scores = (
        score_all({"found": found, "expected": expected}, df)
        .select("found", "expected")
        .toPandas()
    )
    np.testing.assert_allclose(scores.found, scores.expected, atol=1e-9, rtol=0)
    np.testing.assert_allclose(
        *(scorer.model.featureImportances.toArray() for scorer in (found, expected)),
        atol=1e-9,
    )


def test_shared_passes_match_separate_fits(
    spark, folded, fits_per_round, monkeypatch, tmp_path
):
    monkeypatch.setattr(boosting_passes, "TREES_PER_LINEAGE", 3)
    specs = [
        (estimator, fold)
        for estimator in (Boosting(2, 0.3, 5), Boosting(5, 0.1, 2, 150))
        for fold in (0, 1)
    ]
    separate = fit_boosted(folded, specs)
    with settings(spark, SMALL_SLICES):
        shared = fit_boosted(folded, specs)
    assert fits_per_round == [4, 4, 2, 2, 2]
    for spec in specs:
        assert_same_model(shared[spec], separate[spec], folded)
    shared[specs[-1]].model.save(f"{tmp_path}/trees")
    loaded = GBTClassificationModel.load(f"{tmp_path}/trees")
    assert (loaded.getStepSize(), loaded.getMinInstancesPerNode()) == (0.1, 150)
    assert_same_model(TreeScorer(loaded), separate[specs[-1]], folded)


def test_bins_many_partitions_without_shuffle_or_recount(spark, folded, monkeypatch):
    estimator = Boosting(3, n_trees=2)
    df_class = type(folded)
    calls = []
    train_df = folded.repartition(8).checkpoint()
    separate = estimator.fit(train_df)
    with monkeypatch.context() as patch, settings(spark, SMALL_SLICES):
        patch.setattr(SparkContext, "defaultParallelism", 2)
        for method in (df_class.count, df_class.repartition):
            patch.setattr(
                df_class,
                method.__name__,
                lambda *args, func=method: calls.append(func) or func(*args),
            )
        shared = estimator.fit(train_df)
    assert calls == []
    assert_same_model(shared, separate, folded)


def test_deduplicates_binned_rows_and_preserves_counts():
    values = np.arange(1_000.0)
    batch = pa.record_batch(
        {
            "features": values[:, None].tolist(),
            "label": 1 * (values >= 900),
            "fold": [0] * 1_000,
        }
    )
    (block,) = iter_blocks([batch[:300], batch[300:]], [np.array([499.5])], fits=1)
    assert sorted(block.copies) == [100, 400, 500]
    sums = compute_split_sums(
        block, {0: np.zeros(3)}, {0: (1, {}, [ROOT])}, widths=[1], unit=2**-20
    )
    assert sums.tolist() == [[[1_000, 500], [-1_600, -1_000]]]


def test_reuses_rdd_across_tree_levels(spark, folded, monkeypatch):
    rdd_ids, original_collect = [], RDD.collect
    monkeypatch.setattr(
        RDD, "collect", lambda rdd: rdd_ids.append(rdd.id()) or original_collect(rdd)
    )
    with settings(spark, SMALL_SLICES):
        baseline = Boosting(3, n_trees=2).fit(folded)
        assert (len(rdd_ids), len(set(rdd_ids))) == (6, 2)
        monkeypatch.setattr(boosting_passes, "MOST_SUMS_TO_DRIVER", 1)
        assert_same_model(Boosting(3, n_trees=2).fit(folded), baseline, folded)
    assert (
        spark.sparkContext.getLocalProperty(boosting_passes.REQUESTED_NODES_PROPERTY)
        is None
    )


@pytest.mark.parametrize("bins", [32, 300])
def test_split_sums_are_additive_across_blocks(bins):
    values = (
        np.random.default_rng(0).integers([2, bins], size=(100_000, 2)).astype(float)
    )
    table = pa.table(
        {
            "features": values.tolist(),
            "label": np.ones(100_000, int),
            "fold": np.zeros(100_000, int),
        }
    )
    blocks = list(
        iter_blocks(
            table.to_batches(10_000),
            [np.array([0.5]), np.arange(bins - 1) + 0.5],
            fits=1,
        )
    )
    requests = {0: (-1, {ROOT: (1, bins - 10)}, [2 * ROOT])}
    widths = [1, bins - 1]
    (sums,) = sum(
        compute_split_sums(b, {0: np.zeros(len(b.signs))}, requests, widths, 2**-20)
        for b in blocks
    )
    flags, bin_ids = values[values[:, 1] <= bins - 10].T
    counts = [
        len(flags),
        (flags == 0).sum(),
        *((bin_ids <= threshold).sum() for threshold in range(bins - 1)),
    ]
    assert len(blocks) == 3 and sums.tolist() == [
        counts,
        [2 * count for count in counts],
    ]


def test_freeze_worker_gc_excludes_existing_objects_from_collection():
    existing_objects = [[] for _ in range(30_000)]
    try:
        freeze_worker_gc()
        assert len(gc.get_objects()) < len(existing_objects) / 10
    finally:
        gc.unfreeze()
