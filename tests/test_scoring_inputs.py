"""Test that the feature arrays used for scoring match the feature vectors used for training."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearthline.models.features import MAX_DENSE_VALUES, Encoder
from hearthline.sources.tables import read_table

VOCABULARY = {"code": ["", "A", "a", "it's"], "constant": ["X"]}


@pytest.fixture(scope="module")
def prepared(spark):
    rows = [
        (1, "A", "X"),
        (None, "a", "X"),
        (0, None, None),
        (-2, "it's", "Y"),
        (3, "new", "X"),
        (4, "", "X"),
    ]
    return (
        spark.createDataFrame(rows, "beds int, code string, constant string")
        .coalesce(1)
        .localCheckpoint()
    )


@pytest.mark.parametrize(
    "encoder",
    [Encoder(["beds"], VOCABULARY), Encoder([], VOCABULARY), Encoder(["beds"], {})],
)
def test_scoring_arrays_match_training_vectors(prepared, encoder):
    expected = [
        row.features.toArray() for row in encoder.with_vector(prepared).collect()
    ]
    np.testing.assert_array_equal(
        [row.features for row in encoder.for_scoring(prepared).collect()], expected
    )


@pytest.mark.parametrize(
    "encoder", [Encoder(["beds"], VOCABULARY), Encoder([], VOCABULARY)]
)
def test_low_cardinality_encoding_gives_same_vectors_without_count_vectorizer(
    prepared, encoder, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr("hearthline.models.features.CountVectorizerModel", None)
        direct_df = encoder.with_vector(prepared)
    monkeypatch.setattr("hearthline.models.features.MOST_COMPARED_CATEGORIES", 0)
    vectorizer_df = encoder.with_vector(prepared)
    assert direct_df.schema == vectorizer_df.schema
    assert (
        direct_df.select(F.xxhash64("*")).collect()
        == vectorizer_df.select(F.xxhash64("*")).collect()
    )


def test_high_cardinality_features_stay_sparse(prepared):
    encoder = Encoder(
        ["beds"], {"code": [f"C{i}" for i in range(MAX_DENSE_VALUES + 1)]}
    )
    assert dict(encoder.for_scoring(prepared).dtypes)["features"] == "vector"
