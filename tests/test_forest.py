"""Tests for the random forest trained in passes over binned rows."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark import SparkContext

from hearthline.models import trees
from hearthline.models.base import score_all, prepare_training_set
from hearthline.models.trees import Forest
from tests.support import settings


@pytest.fixture(scope="module")
def rows(spark):
    feature_exprs = [
        f"pmod(xxhash64(id, {size}), {size}) - 1D AS x{size}"
        for size in (2, 5, 70, 1000)
    ]
    label_expr = (
        "int(pmod(xxhash64(id), 1500) < x1000 + 8 * x70 * x2 + 100 * x5) AS label"
    )
    df = spark.range(24_000).selectExpr("id", *feature_exprs)
    return df.selectExpr("id", "array(x2, x5, x70, x1000, 7D) AS features", label_expr)


def test_binned_forest_is_independent_of_parallelism_and_row_order(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(trees, "MOST_ROWS_FOR_PLAIN_FOREST", 5)
    scorers = {}
    for cores, train_df in ((2, rows), (5, rows.repartition(7))):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        with settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(500 * cores)}
        ):
            scorers[f"on_{cores}"] = Forest(4, n_trees=5).fit(
                prepare_training_set(train_df)
            )
    assert score_all(scorers, rows).where("on_2 = on_5").count() == 24_000


@pytest.mark.parametrize("label", [0, 1])
def test_binned_forest_trained_on_single_class_predicts_that_class(
    spark, label, monkeypatch
):
    df = spark.range(6).selectExpr(
        "array(double(id), 1D) AS features", f"{label} AS label"
    )
    monkeypatch.setattr(trees, "MOST_ROWS_FOR_PLAIN_FOREST", 5)
    assert set(
        Forest(n_trees=20)
        .fit(prepare_training_set(df))
        .score(df)
        .toPandas()
        .probability
    ) == {label}
