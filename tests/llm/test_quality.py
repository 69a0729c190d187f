"""Tests for the compression classifier on held-out documents and with insufficient training data."""

import zlib

import numpy as np
import pytest

from hearthline.llm.quality import (
    fit_compression_classifier,
    fit_isotonic_curve,
    remove_common_lines,
)
from hearthline.llm.queries import quality_scores
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    apply_column_function,
    prose,
    read_rows,
    write_corpus,
)
from tests.support import pairwise_auc

LABELS_SCHEMA = "doc_id bigint, quality int"


def junk(seed, words):
    """Generate synthetic low-quality text."""
    return prose(seed, words, ("$$$", "WIN", "###", "xXx", "!!", "FREE"))


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [(n, (junk if n % 4 == 0 else prose)(n, 150), "x", 1, 2) for n in range(200)]
    edge_cases = [
        (None, "no id", None, None, None),
        (200, None, None, None, None),
        rows[1],
    ]
    docs_df = spark.createDataFrame(
        [*rows, *edge_cases], f"{DOCUMENTS_SCHEMA}, key string, label int, quality int"
    )
    labels = [
        *((n, int(n % 4 > 0)) for n in range(201)),
        (None, 1),
        (3, None),
        (999, 0),
        (5, 7),
        (1, 1),
    ]
    return fit_compression_classifier(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA), rows_per_class=120
    )


def test_classifies_unseen_texts_of_any_length(spark, classifier):
    good = [prose(1_000 + words, words) for words in (40, 400, 100_000)]
    bad = [junk(1_000 + words, words) for words in (40, 400, 100_000)]
    scores = apply_column_function(
        spark, classifier.score, [*good, *bad, f"{good[1]} {bad[2]}"]
    )
    assert min(scores[:3]) > 0.7
    assert max(scores[3:]) < 0.3


def test_edge_case_texts_get_valid_probabilities(spark, classifier):
    scores = apply_column_function(spark, classifier.score, EDGE_CASE_TEXTS * 2)
    assert scores[:2] == [0, 0]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[: len(EDGE_CASE_TEXTS)] == scores[len(EDGE_CASE_TEXTS) :]


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(1, 0)], 1 / 3)]
)
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, labels, expected
):
    docs_df = spark.createDataFrame(
        [(1, "some text"), (2, "other text")], DOCUMENTS_SCHEMA
    )
    model = fit_compression_classifier(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert apply_column_function(spark, model.score, ["any text"]) == [
        pytest.approx(expected)
    ]


def test_removes_lines_common_to_both_classes():
    good = ["fine\n\nall rights reserved", "fine"]
    bad = ["all rights reserved\n\njunk"]
    assert remove_common_lines(good, bad) == [[b"fine\n", b"fine"], [b"\njunk"]]


def test_isotonic_curve_pools_ties_and_adjacent_violators():
    curve = fit_isotonic_curve(
        np.array([0.0, 1, 2, 2, 4]),
        np.array([0.0, 1, 0, 1, 1]),
        np.array([1.0, 2, 1, 1, 1]),
    )
    assert curve == ((0, 0), (1, 0.75), (2, 0.75), (4, 1))


def test_held_out_accuracy_and_calibration(spark, large_source):
    scores = {row.doc_id: row for row in quality_scores(spark, large_source).collect()}
    assert len(scores) == len(read_rows(large_source))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scores.items()
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scores.values())
    labelled = [
        (row["quality"], scores[row["doc_id"]])
        for row in read_rows(large_source, "labels")
    ]
    labels, score, predicted = np.array(
        [(label, r.score, r.predicted) for label, r in labelled if r.held_out]
    ).T
    assert pairwise_auc(labels, score) > 0.99
    assert predicted[labels == 1].mean() > 0.99
    assert predicted[labels == 0].mean() < 0.1
    assert abs(score.mean() - labels.mean()) < 0.02


def test_held_out_labels_do_not_leak_into_scores(spark, small_source, tmp_path):
    labels = read_rows(small_source, "labels")
    for row in labels:
        row["quality"] ^= zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    flipped = write_corpus(
        tmp_path, documents=read_rows(small_source)[::-1], labels=labels
    )
    assert sorted(quality_scores(spark, flipped).collect()) == sorted(
        quality_scores(spark, small_source).collect()
    )
