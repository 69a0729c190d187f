"""Test running sums, profiles, correlations, ROC curves and encodings against NumPy and pandas."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hearthline.operators import moments
from hearthline.operators.curves import (
    roc_auc,
    roc_points,
    approx_roc,
    count_by_threshold,
)
from hearthline.operators.encoding import (
    build_category_table,
    build_one_hot_specs,
    collect_vocabulary,
)
from hearthline.operators.moments import correlation_pairs
from hearthline.operators.ordering import with_running_sums
from hearthline.operators.profiles import describe_numeric
from hearthline.operators.splits import with_stratified_folds
from tests.support import pairwise_auc


@pytest.fixture
def dice():
    return np.random.default_rng(2)


@pytest.mark.parametrize("descending", [False, True])
def test_running_sums_within_groups(spark, dice, descending):
    pdf = pd.DataFrame(
        {
            "kind": dice.choice(["a", "b", None], 500),
            "place": dice.permutation(500) - 250,
        }
    )
    pdf["amount"] = dice.integers(-5, 20, 500)
    sums_df = with_running_sums(
        spark.createDataFrame(pdf),
        "place",
        ["amount"],
        by=["kind"],
        descending=descending,
    )
    actual = sums_df.toPandas().sort_values("place", ascending=not descending)
    groups = actual.groupby("kind", dropna=False).amount
    assert len(actual) == 500
    assert actual.running_amount.tolist() == groups.cumsum().tolist()
    assert actual.total_amount.tolist() == groups.transform("sum").tolist()


def test_stratified_fold_sizes_differ_by_at_most_one_row_per_label(spark):
    df = (
        spark.range(1000)
        .select(F.col("id") + 2**60, (F.col("id") % 7 == 0).cast("int"))
        .toDF("row_no", "label")
    )
    fold_sizes = (
        with_stratified_folds(df, "row_no", 3)
        .toPandas()
        .groupby(["label", "fold"])
        .size()
    )
    assert fold_sizes.tolist() == [286, 286, 285, 48, 48, 47]


def test_numeric_profile_handles_large_offset_single_value_and_all_null_columns(
    spark, dice
):
    values = (1e9 + dice.normal(size=202)).tolist()
    df = spark.createDataFrame(
        [
            (value, 4.0 if index == 0 else None, None)
            for index, value in enumerate(values)
        ],
        "far double, single double, absent double",
    )
    profiles = {row[0]: row[1:] for row in describe_numeric(df, df.columns).collect()}
    assert profiles["far"][:3] == pytest.approx((202, 0, np.mean(values)), rel=1e-14)
    assert profiles["far"][3] == pytest.approx(np.std(values, ddof=1), rel=1e-9)
    assert profiles["far"][4:] == pytest.approx(
        np.percentile(values, [0, 25, 50, 75, 100]), rel=1e-15
    )
    assert profiles["single"] == (1, 201, 4.0, None, 4.0, 4.0, 4.0, 4.0, 4.0)
    assert profiles["absent"] == (0, 202, *[None] * 7)


def test_correlations_handle_missing_values_offsets_and_constants(spark, dice):
    base = dice.normal(size=300)
    pdf = pd.DataFrame(
        {
            "far": 1e9 + base,
            "gappy": np.where(
                np.arange(300) < 150, np.nan, base + dice.normal(size=300)
            ),
            "constant where gappy": np.where(np.arange(300) < 150, base, 0.1),
            "constant": 100 / 3,
            "absent": np.nan,
        }
    )
    expected = (pdf - pdf.median()).corr()
    pairs = correlation_pairs(
        spark.createDataFrame(pdf).repartition(5), F.array(*pdf), list(pdf)
    ).collect()
    assert len(pairs) == 10
    for pair in pairs:
        columns = [pair.feature_x, pair.feature_y]
        assert pair.n_rows == len(pdf[columns].dropna())
        if pdf[columns].dropna().nunique().min() < 2:
            assert pair.r is None
        else:
            assert pair.r == pytest.approx(
                expected.loc[pair.feature_x, pair.feature_y], abs=1e-12
            )


def test_roc_auc_matches_pairwise_and_trapezoidal_auc(spark, dice):
    pdf = pd.DataFrame({"label": dice.integers(0, 2, 400)})
    pdf["score"] = (pdf.label + 2 * dice.normal(size=400)).round(1)
    counts_df = count_by_threshold(spark.createDataFrame(pdf), "score")
    curve_pdf = (
        roc_points(counts_df).toPandas().sort_values("threshold", ascending=False)
    )
    auc = roc_auc(counts_df).first().auc
    assert auc == pytest.approx(pairwise_auc(pdf.label, pdf.score))
    assert auc == pytest.approx(np.trapezoid([0, *curve_pdf.tpr], [0, *curve_pdf.fpr]))


@pytest.mark.parametrize(
    "decimals", [6, 0, -3], ids=["all different", "many ties", "constant"]
)
def test_approx_roc_is_within_tolerance_of_exact_curve(spark, dice, decimals):
    pdf = pd.DataFrame({"label": (dice.random(60_000) < 0.1).astype(int)})
    pdf["score"] = (pdf.label + dice.normal(size=len(pdf))).round(decimals)
    cumulative_counts = pd.crosstab(-pdf.score, pdf.label).cumsum()
    fpr, tpr = (
        np.array([0, *cumulative_counts[label] / cumulative_counts[label].max()])
        for label in (0, 1)
    )
    actual = (
        approx_roc(spark.createDataFrame(pdf), "score")
        .toPandas()
        .sort_values("fpr_percent")
    )
    assert actual.fpr_percent.tolist() == list(range(1, 101))
    assert actual.tpr.is_monotonic_increasing and actual.tpr.iloc[-1] == 1
    assert (
        actual.tpr >= np.interp(actual.fpr_percent / 100 - 0.002, fpr, tpr) - 0.002
    ).all()
    assert (
        actual.tpr <= np.interp(actual.fpr_percent / 100 + 0.002, fpr, tpr) + 0.002
    ).all()
    assert actual.auc.unique() == pytest.approx([np.trapezoid(tpr, fpr)], abs=0.002)


@pytest.mark.parametrize("label", [0, 1])
def test_approx_roc_is_empty_for_single_class(spark, label):
    assert (
        approx_roc(spark.range(10).withColumn("label", F.lit(label)), "id").collect()
        == []
    )


@pytest.mark.parametrize(
    ("drop_first", "missing"), [(False, True), (True, True), (True, False)]
)
def test_one_hot_encoding_matches_pandas(spark, drop_first, missing):
    pdf = pd.DataFrame({"g": ["B", "A", None, "A", "C"]})
    df = spark.createDataFrame(pdf)
    vocabulary = collect_vocabulary(build_category_table(df, ["g"]), ["g"])
    (encoding,) = build_one_hot_specs(
        vocabulary, drop_first=drop_first, missing=missing
    )
    actual = df.withColumns(encoding.indicators()).drop("g").toPandas()
    expected = pd.get_dummies(
        pdf, drop_first=drop_first, dummy_na=missing, dtype="int32"
    )
    pd.testing.assert_frame_equal(actual, expected)


@pytest.mark.parametrize(
    ("order", "partitions"), [("id", 1), ("-id", 1), ("hash(id)", 7)]
)
def test_correlation_with_large_offsets_is_independent_of_row_order(
    spark, monkeypatch, order, partitions
):
    monkeypatch.setattr(moments, "PAIRS_PER_PASS", 12)
    feature_exprs = {
        "flag": "id % 2",
        "late": "if(id < 150, NULL, 1e7 + id % 2)",
        "constant": "if(id < 150, NULL, 1e7 + 0.1)",
        "stepped": "if(id < 150, 0, 1e9 - id % 2)",
    }
    df = spark.range(600).repartition(partitions).sortWithinPartitions(F.expr(order))
    values = F.array(*[F.expr(f"double({expr})") for expr in feature_exprs.values()])
    r = {
        (x, y): value
        for _, x, y, _, value in correlation_pairs(
            df, values, list(feature_exprs)
        ).collect()
    }
    assert len(r) == 6
    assert (r["flag", "late"], r["late", "stepped"]) == pytest.approx((1, -1), abs=1e-8)
    assert [value for pair, value in r.items() if "constant" in pair] == [None] * 3


def test_category_table_lists_distinct_values_without_explode(spark, capsys):
    df = spark.sql(
        "SELECT * FROM VALUES ('a', ''), ('a', NULL), ('A', 'a') AS codes(name, `post.code`)"
    )
    categories_df = build_category_table(df, df.columns)
    categories_df.explain()
    assert "Generate" not in capsys.readouterr().out
    assert sorted(categories_df.collect()) == [
        ("name", "A"),
        ("name", "a"),
        ("post.code", ""),
        ("post.code", "a"),
    ]
    assert build_category_table(df, []).collect() == []
