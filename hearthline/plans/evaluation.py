"""Train/test splits, folds and evaluation metrics for the rule and single-feature baselines a model must beat."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.functions.categories import flag, fill_not_declared
from hearthline.models.features import ROW_KEYS, STATUS
from hearthline.operators.columns import explode_rows, numeric_columns, append_null_row
from hearthline.operators.curves import (
    precision_recall,
    roc_auc,
    roc_points,
    approx_roc,
    count_by_threshold,
)
from hearthline.operators.metrics import (
    classification_report,
    comparison_table,
    confusion_matrix,
    error_rates,
)
from hearthline.operators.profiles import unpivot_columns
from hearthline.operators.splits import (
    NUM_FOLDS,
    SPLIT_SEED,
    TEST_FRACTION,
    assign_split,
    with_stratified_folds,
)
from hearthline.plans.events import is_long_term
from hearthline.session import materialise
from hearthline.sources.outputs import Outputs
from hearthline.sources.schemas import DOUBLE, INT, TEXT, build_schema
from hearthline.sources.tables import read_table

# Each rule uses one column of the modelling file as its score, and predicts arrears when its condition holds.
BASELINE_RULES = {
    "percentage_in_arrears": "percentage_in_arrears > 50",
    "current_arrears_length": "current_arrears_length >= 1",
    "max_consec_months": "max_consec_months >= 6",
    "longterm_arrears_num": "longterm_arrears_num >= 2",
}
MAJORITY_ARREARS_RULE = BASELINE_RULES["percentage_in_arrears"]
SENSITIVE_COLUMNS = (
    "gender",
    "ethnic_origin",
    "nationality",
    "disabled",
    "sexual_orientation",
)
SCORES_SCHEMA = build_schema(split=TEXT, label=INT, probability=DOUBLE, prediction=INT)


def _read_labelled_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    df = read_table(spark, source_dir, "modelling_table")
    return df.filter(F.col(STATUS).isin(0, 1)).withColumnRenamed(STATUS, "label")


def _predict_with_rule(spark: SparkSession, source_dir: str, rule: str) -> DataFrame:
    return _read_labelled_rows(spark, source_dir).withColumn(
        "prediction", flag(F.expr(rule))
    )


def _read_opening_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    events = read_table(spark, source_dir, "arrears_events")
    valid_events = events.filter(
        "consec_months IS NOT NULL AND opening_balance IS NOT NULL"
    )
    return valid_events.select("opening_balance", is_long_term().alias("label"))


def compute_column_aucs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the exact univariate AUC of each numeric column, over the labelled rows where it is not null."""
    # For a null value, keep the row but null its label, so that an all-null column still appears in the output.
    unpivoted = unpivot_columns(df, columns, "double", keep=["label"]).selectExpr(
        "column_name AS feature",
        "coalesce(value, 0) AS score",
        "if(value IS NULL, NULL, label) AS label",
    )
    return roc_auc(count_by_threshold(unpivoted, "score", ["feature"]), ["feature"])


def compare_rules(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Rank rules as classifiers. ``rules`` maps each score column to a SQL condition; null scores count as 0."""
    rule_exprs = [
        {
            "rule_name": F.lit(name),
            "score": F.expr(f"coalesce(double({name}), 0)"),
            "prediction": flag(F.expr(rule)),
        }
        for name, rule in rules.items()
    ]
    scored = append_null_row(df).select("label", explode_rows(rule_exprs))
    comparison = comparison_table(
        scored, count_by_threshold(scored, "score", ["rule_name"]), "rule_name"
    )
    return comparison.drop("n_rows").withColumnRenamed("rank", "rule_rank")


def evaluate_scores(scores: DataFrame, writer: Outputs) -> DataFrame:
    """Evaluate any model's scores on the test set and return the classification report.

    Writes that report, the ``confusion_matrix``, ``roc_points`` and ``precision_recall_points``, and reports the AUC.
    """
    test_df = scores.filter(F.col("split") == "test")
    counts = materialise(count_by_threshold(test_df, "probability"))
    writer.csvs(
        confusion_matrix=confusion_matrix(test_df),
        roc_points=roc_points(counts),
        precision_recall_points=precision_recall(counts),
    )
    writer.report(**roc_auc(counts).first().asDict())
    return writer.export("classification_report", classification_report(test_df))


def train_test_assignment(
    spark: SparkSession,
    source_dir: str,
    *,
    test_share: float = TEST_FRACTION,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Assign the labelled tenancies to a reproducible random train/test split."""
    split = assign_split("tenancy_ref", test_share, seed).alias("split")
    return _read_labelled_rows(spark, source_dir).select(*ROW_KEYS, "label", split)


def stratified_fold_assignment(
    spark: SparkSession, source_dir: str, *, folds: int = NUM_FOLDS
) -> DataFrame:
    """Assign the labelled rows, in file order, to folds stratified by label."""
    return with_stratified_folds(
        _read_labelled_rows(spark, source_dir).select("row_no", "label"),
        "row_no",
        folds,
    )


def confusion_counts(
    spark: SparkSession, source_dir: str, *, rule: str = MAJORITY_ARREARS_RULE
) -> DataFrame:
    """Return the confusion matrix of a rule's predictions."""
    return confusion_matrix(_predict_with_rule(spark, source_dir, rule))


def classification_report_table(
    spark: SparkSession, source_dir: str, *, rule: str = MAJORITY_ARREARS_RULE
) -> DataFrame:
    """Report a rule's precision, recall and F1 per class, with their averages and the accuracy."""
    return classification_report(_predict_with_rule(spark, source_dir, rule))


def error_rates_by_group(
    spark: SparkSession,
    source_dir: str,
    *,
    rule: str = MAJORITY_ARREARS_RULE,
    columns: Sequence[str] = SENSITIVE_COLUMNS,
) -> DataFrame:
    """Report a rule's flagged, false positive and false negative rates per tenant group, as a fairness check."""
    unpivoted = _predict_with_rule(spark, source_dir, rule).unpivot(
        ["label", "prediction"], list(columns), "column_name", "code"
    )
    categorised = unpivoted.withColumn("category", fill_not_declared("code"))
    return error_rates(categorised, ["column_name", "category"]).drop("accuracy")


def roc_curve_points(
    spark: SparkSession, source_dir: str, *, score: str = "percentage_in_arrears"
) -> DataFrame:
    """Return the full ROC curve of one column of the modelling file as a predictor of the last arrears status."""
    return roc_points(count_by_threshold(_read_labelled_rows(spark, source_dir), score))


def roc_auc_by_feature(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each numeric column as a univariate predictor of arrears."""
    df = _read_labelled_rows(spark, source_dir)
    return compute_column_aucs(df, numeric_columns(df.drop(*ROW_KEYS, "label")))


def rule_comparison_table(
    spark: SparkSession, source_dir: str, *, rules: Mapping[str, str] = BASELINE_RULES
) -> DataFrame:
    """Rank baseline rules in the same format as the model comparison table."""
    return compare_rules(_read_labelled_rows(spark, source_dir), rules)


def precision_recall_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the full precision-recall curve of the opening balance as a predictor of long-term arrears."""
    return precision_recall(
        count_by_threshold(_read_opening_balances(spark, source_dir), "opening_balance")
    )


def approx_roc_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a 100-point ROC curve and its AUC for the opening balance as a predictor of long-term arrears."""
    return approx_roc(_read_opening_balances(spark, source_dir), "opening_balance")
