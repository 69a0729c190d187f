"""Registry of batch jobs that run on a directory of source tables, keyed by CLI job name."""

from hearthline.plans import (
    arrears_reports,
    audits,
    end_to_end,
    evaluation,
    events,
    exploration,
    forecast,
    households,
    ledger,
    ledger_updates,
    modelling_file,
    occupancy,
    persons,
    properties,
    publishing,
    studies,
    training,
    wide_view,
)

JOBS = {
    job.__name__: job
    for job in (
        wide_view.tenancy_wide_view,
        wide_view.wide_view_row_forecast,
        households.household_stays_view,
        publishing.analysis_views_publish,
        households.household_rejected_rows,
        households.household_cleaning_funnel,
        persons.person_category_indicators,
        persons.household_member_indicators,
        occupancy.household_size_timeline,
        occupancy.monthly_resident_census,
        occupancy.overlapping_stays,
        occupancy.linked_tenancy_groups,
        events.arrears_event_household_table,
        events.residents_at_event,
        events.events_without_residents,
        events.long_term_rate_by_household,
        events.benefit_cover_at_event,
        properties.property_latest_attributes,
        properties.property_attributes_at_event,
        audits.source_column_census,
        audits.source_link_audit,
        audits.element_multiplicity_audit,
        audits.holding_account_mismatches,
        ledger.arrears_streak_events,
        ledger.tenancy_arrears_features,
        ledger.weekly_account_streaks,
        arrears_reports.arrears_monthly_trend,
        arrears_reports.arrears_streak_survival,
        arrears_reports.arrears_by_postcode_district,
        arrears_reports.longest_current_arrears,
        arrears_reports.approx_arrears_quantiles,
        arrears_reports.approx_tenancies_in_arrears,
        ledger_updates.closing_balance_upsert,
        ledger_updates.arrears_features_refresh,
        modelling_file.modelling_table_build,
        exploration.model_feature_table,
        exploration.model_design_matrix,
        exploration.scoring_vocabulary_drift,
        exploration.arrears_rate_by_category,
        exploration.feature_moments_by_label,
        exploration.numeric_profile,
        exploration.categorical_profile,
        exploration.feature_correlation_matrix,
        exploration.top_feature_correlations,
        evaluation.train_test_assignment,
        evaluation.stratified_fold_assignment,
        evaluation.confusion_counts,
        evaluation.classification_report_table,
        evaluation.error_rates_by_group,
        evaluation.roc_curve_points,
        evaluation.roc_auc_by_feature,
        evaluation.rule_comparison_table,
        evaluation.precision_recall_points,
        evaluation.approx_roc_curve,
        training.gradient_boosting_train,
        training.gradient_boosting_predict,
        training.wide_boosting_train,
        training.wide_boosting_predict,
        training.boosting_train_validation,
        training.boosting_feature_importance,
        studies.naive_bayes_scores,
        studies.logistic_regression_scores,
        studies.linear_discriminant_scores,
        studies.random_forest_scores,
        studies.stacked_logistic_scores,
        studies.stacked_model_evaluation,
        studies.stacked_bayes_scores,
        studies.logistic_regression_coefficients,
        studies.linear_discriminant_coefficients,
        studies.model_comparison_study,
        studies.simple_learner_cross_validation,
        studies.tree_learner_cross_validation,
        studies.boosting_grid_search,
        studies.long_term_event_classifier,
        forecast.arrears_history_snapshots,
        forecast.arrears_forecast_backtest,
        end_to_end.arrears_risk_end_to_end,
    )
}
