"""Tests for model training, persistence and scoring, and the end-to-end pipeline from source tables to scores."""

from datetime import date
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hearthline.models.base import sample_at_most
from hearthline.models.features import FEATURES
from hearthline.models.risk_model import RiskModel
from hearthline.models.trees import Boosting
from hearthline.plans import training
from hearthline.plans.end_to_end import arrears_risk_end_to_end
from hearthline.plans.forecast import arrears_forecast_backtest
from hearthline.plans.forecast_sql import HISTORY_SNAPSHOTS
from hearthline.plans.modelling_file_sql import MODELLING_ROWS
from hearthline.sources.csv_files import write_csv
from hearthline.sources.outputs import Outputs
from hearthline.sources.schemas import SchemaError
from hearthline.sources.tables import read_table, table_path
from hearthline.sources.versions import VersionedOutput
from hearthline.streaming.runner import read_stream
from hearthline.streaming.scoring import score_stream
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    pairwise_auc,
    read_export,
    run_sql,
    write_tables,
)

SMALL_BOOSTING = Boosting(max_depth=3, n_trees=4)


@pytest.fixture(scope="module")
def trained(spark, medium_source, tmp_path_factory):
    """Train a model and return the run's outputs (including the saved model) and the scores computed before saving."""
    outputs = Outputs(spark, str(tmp_path_factory.mktemp("trained")))
    path = table_path(medium_source, "modelling_table")
    scores = training.train(
        spark, path, outputs.folder, outputs.path("model"), SMALL_BOOSTING
    )
    return outputs, scores.toPandas().set_index("row_no")


def assert_same_scores(actual, expected):
    np.testing.assert_allclose(
        actual.probability[expected.index], expected.probability, atol=1e-12
    )


def test_training_writes_test_set_scores_and_metrics(spark, medium_source, trained):
    outputs, scores = trained
    test_scores = scores[scores.split == "test"]
    report = outputs.read_report()
    assert report["test_auc"] == pytest.approx(
        pairwise_auc(test_scores.label, test_scores.probability)
    )
    assert (
        report["unlabelled_rows"]
        == read_table(spark, medium_source, "modelling_table").count() - len(scores)
        > 0
    )
    exported = read_export(outputs.current("test_scores"))
    assert list(exported) == [
        "row_no",
        "tenancy_ref",
        *FEATURES,
        "label",
        "probability",
        "prediction",
    ]
    assert sorted(exported.row_no) == sorted(test_scores.index)
    roc_curve = read_export(outputs.current("roc_points")).sort_values(
        "threshold", ascending=False
    )
    assert np.trapezoid([0, *roc_curve.tpr], [0, *roc_curve.fpr]) == pytest.approx(
        report["test_auc"]
    )


def test_saved_model_reproduces_scores_on_unlabelled_csv_with_fewer_categories(
    spark, medium_source, trained, tmp_path
):
    outputs, scores = trained
    unlabelled_df = read_table(spark, medium_source, "modelling_table").drop(
        "last_arrears_status"
    )
    write_csv(
        unlabelled_df.where(
            "gender = 'M' AND tenure = 'SECURE' AND language = 'ENGLISH'"
        ),
        f"{tmp_path}/in",
    )
    rescored = training.run_model(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", outputs.path("model"), "prediction"
    )
    rescored = rescored.toPandas().set_index("row_no")
    assert len(rescored) > 50
    assert_same_scores(rescored, scores[scores.index.isin(rescored.index)])
    assert len(read_export(Outputs(spark, f"{tmp_path}/out").current("scores"))) == len(
        rescored
    )


def test_training_with_row_limit_fits_on_sample_and_scores_all_rows(
    spark, medium_source, trained, tmp_path
):
    path = table_path(medium_source, "modelling_table")
    model_path = f"{tmp_path}/model"
    scores = training.train(
        spark, path, str(tmp_path), model_path, SMALL_BOOSTING, most_rows=300
    )
    assert sorted(row.row_no for row in scores.collect()) == sorted(trained[1].index)
    model = RiskModel.load(spark, VersionedOutput(spark, model_path).latest())
    assert (
        model.trees.model.trees[0]._java_obj.rootNode().impurityStats().rawCount()
        == 300
    )
    assert model.encoder == RiskModel.load(spark, trained[0].current("model")).encoder


def test_sample_at_most_is_independent_of_partitioning(spark):
    first, second = (
        sorted(sample_at_most(spark.range(0, 5_000, 1, n_parts), 200).collect())
        for n_parts in (1, 7)
    )
    assert first == second and len(first) == 200
    assert np.mean(first) == pytest.approx(2_500, abs=300)
    assert sample_at_most(spark.range(50), 200).count() == 50


def test_unseen_category_is_scored_as_reference_category(spark, medium_source, trained):
    model = RiskModel.load(spark, trained[0].current("model"))
    df = read_table(spark, medium_source, "modelling_table")
    unseen_scores, reference_scores = (
        model.score(df.withColumn("tenure", F.lit(tenure))).toPandas()
        for tenure in ("BRAND NEW", model.encoder.vocabulary["tenure"][0])
    )
    assert_same_scores(unseen_scores, reference_scores)


def test_streaming_scores_match_batch_scores_after_restart(
    spark, medium_source, trained, tmp_path
):
    outputs, scores = trained
    table = pq.read_table(table_path(medium_source, "modelling_table"))
    (tmp_path / "in").mkdir()
    for index, chunk in enumerate([table[:1000], table[1000:]]):
        pq.write_table(chunk, f"{tmp_path}/in/{index}.parquet")
        stream = read_stream(spark, f"{tmp_path}/in", "modelling_table")
        stream_scores = score_stream(
            stream, outputs.path("model"), output_dir=f"{tmp_path}/out"
        ).toPandas()
    assert sorted(stream_scores.row_no) == sorted(table["row_no"].to_pylist())
    assert_same_scores(stream_scores.set_index("row_no"), scores)


def test_run_model_rejects_missing_columns_and_unknown_modes(
    spark, small_source, tmp_path
):
    read_table(spark, small_source, "modelling_table").drop(
        "ethnic_origin"
    ).write.parquet(f"{tmp_path}/in")
    with pytest.raises(SchemaError, match="ethnic_origin is missing"):
        training.run_model(
            spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/model", "train"
        )
    with pytest.raises(ValueError, match="mode"):
        training.run_model(
            spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/model", "predict"
        )


def test_model_is_trained_once_per_input_and_reports_feature_importance(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setitem(training.BOOSTED_MODELS, "wide_boosting", SMALL_BOOSTING)
    rows = generate_edge_case_tables(seed=2)["modelling_table"]
    source = write_tables(tmp_path, modelling_table=rows)
    assert training.wide_boosting_predict(spark, source).where(
        "probability BETWEEN 0 AND 1"
    ).count() == len(rows)
    ranking = (
        training.boosting_feature_importance(spark, source)
        .toPandas()
        .set_index("feature")
    )
    model_path = training.default_model_path(spark, source, "wide_boosting")
    assert VersionedOutput(spark, model_path).folders() == [
        training.get_or_train_model_folder(spark, source, "wide_boosting")
    ]
    saved_model_ranking = training.boosting_feature_importance(
        spark, source, model_path=model_path
    )
    assert_same_rows(saved_model_ranking.collect(), ranking.itertuples())
    assert sorted(ranking.index) == sorted(
        FEATURES
    ) and ranking.importance.sum() == pytest.approx(1)
    assert (
        ranking.importance_rank["percentage_in_arrears"] == 1
        and ranking.importance["relationship"] == 0
    )
    write_tables(tmp_path, modelling_table=rows[:100])
    assert training.default_model_path(spark, source, "wide_boosting") != model_path


def test_end_to_end_run_resumes_from_interrupted_stage(
    spark, small_source, tmp_path, monkeypatch
):
    original_save = RiskModel.save

    def save_then_interrupt(*args):
        original_save(*args)
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(RiskModel, "save", save_then_interrupt)
        arrears_risk_end_to_end(
            spark, small_source, output_dir=str(tmp_path), learner=SMALL_BOOSTING
        )
    scores = arrears_risk_end_to_end(
        spark, small_source, output_dir=str(tmp_path), learner=SMALL_BOOSTING
    )

    attempts = {stage.name: len(list(stage.glob("v*"))) for stage in tmp_path.iterdir()}
    single_attempt_stages = [
        "wide_view",
        "arrears_features",
        "modelling_file",
        "scores_table",
        "scores",
    ]
    assert attempts == {**dict.fromkeys(single_attempt_stages, 1), "model": 2}
    _, expected = run_sql(
        small_source,
        f"SELECT tenancy_ref, count(*), last_arrears_status FROM ({MODELLING_ROWS}) GROUP BY ALL",
    )
    assert_same_rows(
        scores.select("tenancy_ref", "n_rows", "label").collect(), expected
    )
    model = RiskModel.load(spark, Outputs(spark, str(tmp_path)).current("model"))
    assert "current_arrears_length" not in model.encoder.names


def test_end_to_end_run_validates_source_schemas_before_any_stage(spark, tmp_path):
    source = write_tables(tmp_path / "source")
    path = table_path(source, "rent_ledger")
    pq.write_table(pq.read_table(path).drop_columns("balance"), path)
    with pytest.raises(SchemaError, match="balance is missing"):
        arrears_risk_end_to_end(spark, source, output_dir=f"{tmp_path}/out")
    assert not Path(tmp_path, "out").exists()


def assert_auc_meets_baseline(spark, source, scores):
    baseline_df = (
        read_table(spark, source, "modelling_table")
        .select("row_no", "percentage_in_arrears")
        .fillna(0)
    )
    test_scores = scores.where("split = 'test'").join(baseline_df, "row_no").toPandas()
    baseline_auc = pairwise_auc(test_scores.label, test_scores.percentage_in_arrears)
    assert (
        len(test_scores) >= 1_000
        and pairwise_auc(test_scores.label, test_scores.probability)
        >= baseline_auc - 0.01
    )


@pytest.mark.parametrize(
    ("model", "train", "predict", "depth", "leaf_rows"),
    [
        (
            "gradient_boosting",
            training.gradient_boosting_train,
            training.gradient_boosting_predict,
            3,
            1,
        ),
        (
            "wide_boosting",
            training.wide_boosting_train,
            training.wide_boosting_predict,
            5,
            20,
        ),
    ],
)
def test_boosted_models_use_configured_hyperparameters(
    spark, medium_source, model, train, predict, depth, leaf_rows
):
    scores = train(spark, medium_source)
    ensemble = RiskModel.load(
        spark, training.get_or_train_model_folder(spark, medium_source, model)
    ).trees.model
    assert (len(ensemble.trees), max(tree.depth for tree in ensemble.trees)) == (
        100,
        depth,
    )
    assert (ensemble.getStepSize(), ensemble.getMinInstancesPerNode()) == (
        0.1,
        leaf_rows,
    )
    assert_auc_meets_baseline(spark, medium_source, scores)
    assert_same_scores(
        *(
            df.toPandas().set_index("row_no")
            for df in (predict(spark, medium_source), scores)
        )
    )


def test_forecast_scores_test_and_forecast_months_and_beats_baseline_auc(
    spark, large_source, tmp_path
):
    outputs = Outputs(spark, str(tmp_path))
    scores = arrears_forecast_backtest(
        spark, large_source, output_dir=outputs.folder, learner=Boosting(5, n_trees=8)
    )
    _, snapshots = run_sql(
        large_source,
        f"""SELECT tenancy_ref, month, if(month = '2017-12-01', 'test', 'forecast'), label, percentage_in_arrears
            FROM ({HISTORY_SNAPSHOTS}) WHERE month IN ('2017-12-01', '2018-03-01') ORDER BY ALL""",
    )
    actual = scores.orderBy("tenancy_ref", "month").collect()
    assert [row[:4] for row in actual] == [row[:4] for row in snapshots]
    test_rows = [
        (*row[3:], snapshot[4])
        for row, snapshot in zip(actual, snapshots)
        if row.label is not None
    ]
    labels, probabilities, predictions, baseline_scores = np.array(test_rows).T
    metrics = {
        "test_accuracy": (labels == predictions).mean(),
        "test_auc": pairwise_auc(labels, probabilities),
    }
    assert outputs.read_report() == pytest.approx(
        {"test_rows": len(test_rows), **metrics}
    )
    assert metrics["test_auc"] > pairwise_auc(labels, baseline_scores)
    assert len(read_export(outputs.current("forecast"))) == sum(
        row.split == "forecast" for row in actual
    )


def test_periods_after_test_month_do_not_leak_into_forecast_model(
    spark, small_source, tmp_path
):
    truncated_ledger = read_table(spark, small_source, "rent_ledger").where(
        "period < '2017-04-01'"
    )
    truncated_ledger.write.parquet(table_path(str(tmp_path), "rent_ledger"))
    options = {"forecast_month": date(2017, 6, 15), "learner": SMALL_BOOSTING}
    full, truncated = (
        arrears_forecast_backtest(spark, source, **options)
        for source in (small_source, str(tmp_path))
    )
    assert_same_rows(
        full.where("split = 'test'").drop("label").collect(),
        truncated.drop("label").collect(),
    )
    with pytest.raises(ValueError, match="both labels"):
        arrears_forecast_backtest(spark, small_source, forecast_month=date(2015, 6, 1))


def test_stream_scoring_does_not_build_sparse_vectors(
    spark, medium_source, trained, tmp_path, monkeypatch
):
    outputs, scores = trained
    read_table(spark, medium_source, "modelling_table").write.parquet(f"{tmp_path}/in")
    monkeypatch.delattr("hearthline.models.features.Encoder.with_vector")
    stream_scores = score_stream(
        read_stream(spark, f"{tmp_path}/in", "modelling_table"), outputs.path("model")
    )
    assert_same_scores(stream_scores.toPandas().set_index("row_no"), scores)


def test_predict_matches_sparse_vector_scores_without_building_vectors(
    spark, awkward_source, trained, monkeypatch
):
    model_dir = trained[0].current("model")
    input_path = table_path(awkward_source, "modelling_table")
    model = RiskModel.load(spark, model_dir)
    features_df = model.score(spark.read.parquet(input_path)).drop(
        "probability", "prediction"
    )
    expected = (
        model.trees.score(model.encoder.with_vector(features_df))
        .select("row_no", "probability")
        .collect()
    )
    monkeypatch.delattr("hearthline.models.features.Encoder.with_vector")
    actual = (
        training.predict(spark, input_path, None, model_dir)
        .select("row_no", "probability")
        .collect()
    )
    assert sorted(actual) == sorted(expected)
