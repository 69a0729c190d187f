"""Tests and NumPy reference implementations for the classifiers and their training and scoring utilities."""

from dataclasses import replace

import numpy as np
import pytest

from hearthline.models.base import score_all, prepare_training_set
from hearthline.models.risk_model import encode_and_split
from hearthline.models.trees import Boosting, Forest, truncate_ensemble
from hearthline.plans.events_sql import EVENT_HOUSEHOLDS, EVENT_RESIDENTS
from hearthline.plans.exploration_sql import DESIGN_MATRIX
from hearthline.sources.tables import read_table
from tests.support import run_sql


def design_matrix(source, row_numbers):
    _, entries = run_sql(source, DESIGN_MATRIX)
    feature_names = sorted({feature for _, feature, _ in entries})
    values = {(row, feature): value for row, feature, value in entries}
    return feature_names, np.array(
        [
            [values.get((row, name), 0.0) for name in feature_names]
            for row in row_numbers
        ]
    )


def sigmoid(log_odds):
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic_weights(x, y):
    """Fit L2-regularised logistic regression with Newton's method and return the weights, intercept first."""
    x = np.column_stack([np.ones(len(x)), x])
    weights = np.zeros(x.shape[1])
    penalty = np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    for _ in range(15):
        p = sigmoid(x @ weights)
        weights -= np.linalg.solve(
            (x.T * p * (1 - p)) @ x + penalty, x.T @ (p - y) + penalty @ weights
        )
    return weights


def reference_logistic(x, y, x_test):
    weights = fit_logistic_weights(x, y)
    return sigmoid(weights[0] + x_test @ weights[1:])


def reference_naive_bayes(x, y, x_test):
    def joint_log_likelihood(x_class):
        variance = x_class.var(axis=0) + 1e-9 * x.var(axis=0).max()
        return (
            np.log(len(x_class))
            - (np.log(variance) + (x_test - x_class.mean(axis=0)) ** 2 / variance).sum(
                axis=1
            )
            / 2
        )

    return sigmoid(joint_log_likelihood(x[y == 1]) - joint_log_likelihood(x[y == 0]))


def reference_lda(x, y, x_test):
    means = np.array([x[y == label].mean(axis=0) for label in (0, 1)])
    residuals = x - means[y]
    weights = np.linalg.pinv(residuals.T @ residuals / (len(x) - 2), 1e-13) @ (
        means[1] - means[0]
    )
    return sigmoid(
        (x_test - means.mean(axis=0)) @ weights + np.log(y.sum() / (1 - y).sum())
    )


@pytest.fixture(scope="module")
def modelling_rows(spark, small_source):
    return read_table(spark, small_source, "modelling_table")


@pytest.mark.parametrize("label", [0, 1])
@pytest.mark.parametrize("learner", [Forest(n_trees=2), Boosting(2, n_trees=2)])
def test_model_trained_on_single_class_predicts_that_class(spark, learner, label):
    df = spark.range(6).selectExpr(
        "array(double(id), 1D) AS features", f"{label} AS label"
    )
    probabilities = (
        learner.fit(prepare_training_set(df)).score(df).toPandas().probability
    )
    assert ((probabilities > 0.5) == label).all() and probabilities.between(0, 1).all()


def test_truncated_ensemble_matches_model_fitted_with_fewer_trees(modelling_rows):
    train_df = prepare_training_set(encode_and_split(modelling_rows)[1])
    full_model = Boosting(3, 0.3, n_trees=6).fit(train_df)
    scorers = {
        "cut": truncate_ensemble(full_model, 3),
        "short": Boosting(3, 0.3, n_trees=3).fit(train_df),
        "longer": full_model,
    }
    scores_pdf = score_all(scorers, train_df).toPandas()
    np.testing.assert_allclose(scores_pdf.cut, scores_pdf.short)
    assert not np.allclose(scores_pdf.cut, scores_pdf.longer)
