"""Test language identification: n-gram features, the FTRL optimizer, calibration and held-out accuracy."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from hearthline.llm import language
from hearthline.llm.language import (
    FtrlOptimizer,
    fit_temperature,
    fit_language_identifier,
    ngram_counts,
)
from hearthline.llm.queries import predicted_languages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_column_function,
    prose,
    read_rows,
    write_corpus,
)

SYLLABLES_BY_LANGUAGE = {
    "aa": ("ta", "ren", "mi", "ko"),
    "bb": ("sch", "ung", "ta", "ö"),
    "cc": ("語", "の", "本", "テ"),
}


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (prose(n, 40, syllables), lang)
        for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
        for n in range(60)
    ]
    rows += [*[rows[0]] * 100, (None, "aa"), ("123", "dd"), ("no language", None)]
    documents_df = spark.createDataFrame(rows, "text string, lang string").selectExpr(
        "*", "1 AS language", "2 AS label"
    )
    return fit_language_identifier(
        documents_df, rows_per_language=50, rows_per_shard=50
    )


def test_ngram_counts_match_reference_regardless_of_slice_size(monkeypatch):
    texts = ["", "a", "Abab ABA", "日本語日本", prose(1, 300)]
    expected = []
    for text in texts:
        padded = f" {text.lower()} "
        counts = Counter(
            padded[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(padded) - n + 1)
        )
        expected.append(sorted(counts.values()))
    for slice_bytes in (1 << 17, 3):
        monkeypatch.setattr(language, "SLICE_BYTES", slice_bytes)
        row_ids, _, counts = ngram_counts(pa.array(texts))
        assert [
            sorted(counts[row_ids == row_id]) for row_id in range(len(texts))
        ] == expected


def test_ftrl_without_regularization_matches_adagrad():
    rng = np.random.default_rng(0)
    optimizer = FtrlOptimizer(alpha=0.5, beta=1, l1=0, l2=0)
    state = np.zeros((2, 4, 3))
    weights = np.zeros((4, 3))
    squared_grad_sum = np.zeros((4, 3))
    for features, label in zip(rng.normal(size=(30, 4)), rng.integers(3, size=30)):
        optimizer.learn(
            state, (np.zeros(4, int), np.arange(4), features), np.array([label])
        )
        exp_logits = np.exp(features @ weights)
        gradient = np.outer(features, exp_logits / exp_logits.sum() - np.eye(3)[label])
        squared_grad_sum += gradient**2
        weights -= 0.5 / (1 + np.sqrt(squared_grad_sum)) * gradient
    assert optimizer.weights(state) == pytest.approx(weights)


def test_l1_zeroes_small_weights_and_l2_shrinks_remaining_weights():
    state = np.array([[0.5, -3.0], [1.0, 1.0]])
    assert FtrlOptimizer(alpha=1, beta=1, l1=1, l2=2).weights(state).tolist() == [
        0,
        0.5,
    ]


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(20_000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.06)


def test_classifies_unseen_texts_without_truncation(spark, identifier):
    texts = [prose(99, 8, syllables) for syllables in SYLLABLES_BY_LANGUAGE.values()]
    texts.append(
        f"{prose(1, 2_000, SYLLABLES_BY_LANGUAGE['aa'])} {prose(2, 150_000, SYLLABLES_BY_LANGUAGE['cc'])}"
    )
    predictions = apply_column_function(spark, identifier.identify, texts)
    assert identifier.languages == tuple(SYLLABLES_BY_LANGUAGE)
    assert [row.language for row in predictions] == [*SYLLABLES_BY_LANGUAGE, "cc"]
    assert (identifier.weights == 0).any()


def test_edge_case_texts(spark, identifier):
    predictions = apply_column_function(
        spark, identifier.identify, ["12 + 3 😀", *EDGE_CASE_TEXTS, "ж"]
    )
    assert predictions[:5] == [("und", 0)] * 5
    assert all(
        row.language in SYLLABLES_BY_LANGUAGE and 1 / 3 <= row.probability <= 1
        for row in predictions[5:]
    )


def test_held_out_accuracy_and_calibration(spark, medium_source):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(medium_source)}
    predictions = predicted_languages(spark, medium_source).collect()
    assert sorted(row[:2] for row in predictions) == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 3 == 1) for doc_id in labels
    ]
    is_correct, scores = np.array(
        [
            (row.lang_pred == labels[row.doc_id], row.score)
            for row in predictions
            if row.held_out
        ]
    ).T
    assert is_correct.mean() > 0.98
    assert abs(scores.mean() - is_correct.mean()) < 0.04


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    held_out_ids = [
        doc_id for doc_id in range(30) if zlib.crc32(str(doc_id).encode()) % 3 == 1
    ]
    source = write_corpus(
        tmp_path,
        documents=[
            {"doc_id": doc_id, "text": "word", "lang": "xx"} for doc_id in held_out_ids
        ],
    )
    assert sorted(predicted_languages(spark, source).collect()) == [
        (doc_id, True, "und", 0) for doc_id in held_out_ids
    ]
