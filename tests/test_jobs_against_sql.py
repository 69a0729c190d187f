"""Test that every job with a SQL equivalent matches its reference query on typical, edge-case and empty tables."""

import pytest

from hearthline.jobs import JOBS
from hearthline.plans import (
    arrears_reports_sql,
    audits_sql,
    evaluation_sql,
    events_sql,
    exploration_sql,
    forecast_sql,
    households_sql,
    ledger_sql,
    ledger_updates_sql,
    modelling_file_sql,
    occupancy_sql,
    persons_sql,
    properties_sql,
    publishing_sql,
    wide_view_sql,
)
from tests.support import assert_matches_sql

SQL_BY_JOB = {
    "analysis_views_publish": publishing_sql.VIEW_COVERAGE,
    "arrears_history_snapshots": forecast_sql.HISTORY_SNAPSHOTS,
    "arrears_monthly_trend": arrears_reports_sql.MONTHLY_TREND,
    "arrears_streak_survival": arrears_reports_sql.STREAK_SURVIVAL,
    "arrears_by_postcode_district": arrears_reports_sql.DISTRICT_ARREARS,
    "longest_current_arrears": arrears_reports_sql.LONGEST_ARREARS,
    "source_column_census": audits_sql.COLUMN_PROFILE,
    "source_link_audit": audits_sql.FOREIGN_KEY_AUDIT,
    "element_multiplicity_audit": audits_sql.ATTRIBUTE_VERSION_SUMMARY,
    "holding_account_mismatches": audits_sql.ACCOUNT_MISMATCHES,
    "stratified_fold_assignment": evaluation_sql.STRATIFIED_FOLDS,
    "confusion_counts": evaluation_sql.CONFUSION_MATRIX,
    "classification_report_table": evaluation_sql.CLASSIFICATION_REPORT,
    "roc_curve_points": evaluation_sql.ROC_POINTS,
    "precision_recall_points": evaluation_sql.PRECISION_RECALL_POINTS,
    "roc_auc_by_feature": evaluation_sql.COLUMN_AUCS,
    "rule_comparison_table": evaluation_sql.RULE_COMPARISON,
    "error_rates_by_group": evaluation_sql.GROUP_ERROR_RATES,
    "arrears_event_household_table": events_sql.EVENT_HOUSEHOLDS,
    "events_without_residents": events_sql.UNOCCUPIED_EVENTS,
    "residents_at_event": events_sql.EVENT_RESIDENTS,
    "benefit_cover_at_event": events_sql.BENEFIT_COVERAGE,
    "long_term_rate_by_household": events_sql.LONG_TERM_RATES,
    "model_feature_table": exploration_sql.PREPARED_FEATURES,
    "model_design_matrix": exploration_sql.DESIGN_MATRIX,
    "scoring_vocabulary_drift": exploration_sql.VOCABULARY_DRIFT,
    "feature_moments_by_label": exploration_sql.MOMENTS_BY_LABEL,
    "numeric_profile": exploration_sql.NUMERIC_PROFILE,
    "categorical_profile": exploration_sql.CATEGORICAL_PROFILE,
    "arrears_rate_by_category": exploration_sql.CATEGORY_RATES,
    "feature_correlation_matrix": exploration_sql.CORRELATION_MATRIX,
    "top_feature_correlations": exploration_sql.STRONGEST_CORRELATIONS,
    "household_stays_view": households_sql.HOUSEHOLD_STAYS,
    "household_rejected_rows": households_sql.REJECTED_ENTRIES,
    "household_cleaning_funnel": households_sql.CLEANING_FUNNEL,
    "arrears_streak_events": ledger_sql.ARREARS_STREAKS,
    "tenancy_arrears_features": ledger_sql.ARREARS_FEATURES,
    "closing_balance_upsert": ledger_sql.CLOSING_BALANCES,
    "weekly_account_streaks": ledger_sql.WEEKLY_STREAKS,
    "arrears_features_refresh": ledger_updates_sql.REFRESHED_FEATURES,
    "modelling_table_build": modelling_file_sql.MODELLING_ROWS,
    "household_size_timeline": occupancy_sql.HOUSEHOLD_SIZE_TIMELINE,
    "monthly_resident_census": occupancy_sql.RESIDENT_CENSUS,
    "overlapping_stays": occupancy_sql.OVERLAPPING_RESIDENCES,
    "linked_tenancy_groups": occupancy_sql.TENANCY_COMPONENTS,
    "person_category_indicators": persons_sql.PERSON_INDICATOR_VALUES,
    "household_member_indicators": persons_sql.ENCODED_STAYS,
    "property_latest_attributes": properties_sql.LATEST_ATTRIBUTES,
    "property_attributes_at_event": properties_sql.PROPERTIES_AT_EVENTS,
    "tenancy_wide_view": wide_view_sql.WIDE_VIEW,
    "wide_view_row_forecast": wide_view_sql.WIDE_VIEW_ROW_COUNTS,
}
# These jobs return a fixed number of rows even on empty input, unlike their reference queries.
EMPTY_INPUT_ROW_COUNTS = {
    "numeric_profile": 10,
    "categorical_profile": 15,
    "roc_auc_by_feature": 9,
    "rule_comparison_table": 4,
    "feature_correlation_matrix": 55,
}
SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_sql_and_avoids_slow_operators(spark, medium_source, job, capsys):
    result_df = JOBS[job](spark, medium_source)
    assert_matches_sql(result_df, medium_source, SQL_BY_JOB[job])
    result_df.explain()
    plan = capsys.readouterr().out
    assert [name for name in SLOW_OPERATORS if name in plan] == []


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_sql_on_edge_cases_with_salted_hot_keys(
    spark, awkward_source, as_if_huge, job
):
    assert_matches_sql(
        JOBS[job](spark, awkward_source), awkward_source, SQL_BY_JOB[job]
    )


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_handles_empty_tables(spark, empty_source, job):
    result_df = JOBS[job](spark, empty_source)
    if job in EMPTY_INPUT_ROW_COUNTS:
        assert len(result_df.collect()) == EMPTY_INPUT_ROW_COUNTS[job]
    else:
        assert_matches_sql(result_df, empty_source, SQL_BY_JOB[job])
