"""Test batch job outputs, reports and options, and the error bounds of approximate jobs."""

import math
from bisect import bisect_left, bisect_right
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hearthline.models.features import FEATURES, prepare_features
from hearthline.operators.encoding import OneHot
from hearthline.plans import (
    arrears_reports,
    evaluation,
    events,
    exploration,
    households,
    ledger,
    modelling_file,
)
from hearthline.plans.event_files import load_event_files
from hearthline.plans.ledger_sql import ARREARS_FEATURES
from hearthline.plans.persons import person_category_indicators
from hearthline.plans.publishing import analysis_views_publish
from hearthline.plans.wide_view import tenancy_wide_view, wide_view_row_forecast
from hearthline.plans.wide_view_sql import WIDE_VIEW
from hearthline.sources.outputs import Outputs
from hearthline.sources.schemas import SchemaError
from hearthline.sources.tables import read_table, read_tables
from tests.support import (
    assert_same_rows,
    pairwise_auc,
    read_export,
    run_sql,
    with_read_counter,
    write_tables,
)

EVENT_DAY = date(2013, 6, 1)


@pytest.fixture
def outputs(spark, tmp_path):
    return Outputs(spark, f"{tmp_path}/out")


def write_household(source_dir, ages_in_days, event_dates):
    """Write source tables for one tenancy whose residents have open-ended stays and the given ages on EVENT_DAY."""
    stay = {
        "tcy_refno": 1,
        "hop_start_date": date(2012, 1, 1),
        "tcy_act_start_date": date(2012, 1, 1),
    }
    return write_tables(
        source_dir,
        parties=[
            {"person_ref": age, "date_of_birth": EVENT_DAY - timedelta(age)}
            for age in ages_in_days
        ],
        household_persons=[
            {"household_ref": age, "person_ref": age, **stay} for age in ages_in_days
        ],
        arrears_events=[
            {
                "row_no": row_no,
                "source_file": "monthly",
                "tenancy_ref": 1,
                "dates_arrears": str(event_date),
            }
            for row_no, event_date in enumerate(event_dates)
        ],
    )


def block(source_dir, n_accounts, n_properties, element_codes, account_type="REN"):
    """Write source tables for one tenancy with a main tenant and properties that share the same element codes."""
    return write_tables(
        source_dir,
        tenancy_instances=[
            {"tenancy_ref": 1, "household_ref": 1, "main_tenant_ind": "Y"}
        ],
        household_persons=[{"household_ref": 1, "person_ref": 1}],
        parties=[{"person_ref": 1}],
        revenue_accounts=[
            {"account_number": number, "tenancy_ref": 1, "account_type": account_type}
            for number in range(n_accounts)
        ],
        tenancy_holdings=[
            {"tenancy_ref": 1, "property_ref": ref} for ref in range(n_properties)
        ],
        property_elements=[
            {"property_ref": ref, "element_code": code}
            for ref in range(n_properties)
            for code in element_codes
        ],
    )


def test_stays_are_exported_in_order_and_published_as_a_view(
    spark, awkward_source, outputs, as_if_huge
):
    stays_df = households.household_stays_view(
        spark, awkward_source, output_dir=outputs.folder, excluded_persons=[7]
    )
    person_refs = {row.person_ref for row in spark.table("household_stays").collect()}
    assert 277418 in person_refs and 7 not in person_refs
    files = sorted(Path(outputs.current("household_stays")).glob("*.parquet"))
    exported_refs = [
        ref for file in files for ref in pq.read_table(file)["tcy_refno"].to_pylist()
    ]
    assert len(files) > 1 and len(exported_refs) == stays_df.count()
    assert exported_refs == sorted(
        exported_refs, key=lambda ref: -math.inf if ref is None else ref
    )


def test_rejected_rows_are_quarantined_by_reason(spark, awkward_source, outputs):
    households.household_rejected_rows(spark, awkward_source, output_dir=outputs.folder)
    partition_dirs = {
        path.name for path in Path(outputs.current("quarantine")).glob("reason=*")
    }
    assert partition_dirs == {
        f"reason={rule.reason}" for rule in households.CLEANING_RULES
    }


def test_household_counts_respect_age_thresholds_and_as_of_date(
    spark, tmp_path, outputs
):
    source = write_household(
        tmp_path,
        [6574, 6575, 23741, 23742],
        [EVENT_DAY, date(2012, 1, 1), date(2018, 4, 20)],
    )

    def get_resident_counts(**options):
        df = events.arrears_event_household_table(
            spark, source, output_dir=outputs.folder, **options
        )
        return [tuple(row[7:10]) for row in df.orderBy("event_date").collect()]

    null_counts = (None, None, None)
    assert get_resident_counts() == [null_counts, (1, 3, 1), null_counts]
    assert outputs.read_report() == {"events_without_residents": 2}
    assert get_resident_counts(
        as_of=date(2018, 4, 21), adult_age=16, pension_age=60
    ) == [null_counts, (0, 4, 2), (0, 4, 2)]
    assert len(read_export(outputs.current("event_households"))) == 3
    assert len(read_export(outputs.current("events_without_residents"))) == 1


def test_household_join_scans_events_once(spark, small_source):
    events_df = read_table(spark, small_source, "arrears_events")
    instrumented_df, read_counter = with_read_counter(events.prepare_events(events_df))
    stays_df = households.clean_stays(
        read_tables(spark, small_source, *households.HOUSEHOLD_TABLES)
    )
    assert (
        len(events.with_household(instrumented_df, stays_df).collect())
        == events_df.count()
        == read_counter.value
    )


def test_person_encodings_are_configurable(spark, small_source):
    encodings = [OneHot("language", "speaks", ["SPANISH"], other="else")]
    indicators_pdf = (
        person_category_indicators(spark, small_source, encodings=encodings)
        .toPandas()
        .set_index("person_ref")
    )
    assert list(indicators_pdf) == ["speaks_spanish", "speaks_else", "speaks_nan"]
    assert (indicators_pdf.sum(axis=1) == 1).all()


def test_event_files_are_unioned_by_column_name(spark, tmp_path, outputs):
    # The second date and the last line are intentionally malformed.
    Path(tmp_path, "m.csv").write_text(
        ",Tenancy Ref,DatesArrears,ConsecMonths,Opening Balance\n0,5,2013-02-01,6,10.50\n1,5,2013-02-30,,\n"
    )
    Path(tmp_path, "w.csv").write_text(
        ",consec_weeks,tenancy_ref,dates_arrears,consec_months,opening_balance\n"
        "0,9,6,2013-02-04 00:00:00,2,1\n1,x,,,,\n"
    )
    loaded_df = load_event_files(
        spark, f"{tmp_path}/m.csv", f"{tmp_path}/w.csv", output_dir=outputs.folder
    )
    expected = [
        (5, date(2013, 2, 1), 6, None, Decimal("10.50"), "monthly", 1),
        (5, None, None, None, None, "monthly", 0),
        (6, date(2013, 2, 4), 2, 9, Decimal(1), "weekly", 0),
    ]
    assert_same_rows(loaded_df.collect(), expected)
    assert outputs.read_report() == {
        "monthly": {"rows": 2, "columns": 5, "unreadable_dates": 1, "unfit_lines": 0},
        "weekly": {"rows": 1, "columns": 6, "unreadable_dates": 0, "unfit_lines": 1},
    }


def test_wide_view_has_expected_columns_and_attribute_values(spark, tmp_path):
    codes = "GDN BED HCAT MAN PBC SHA ATB RTYP FLRB FLRT LPT CH ADAP EQUI AREA DG PAR".split()
    start, end = date(2005, 1, 1), date(2030, 1, 1)
    base_row = {"property_ref": 4, "start_date": start, "element_end_date": end}
    elements = [
        {
            **base_row,
            "element_code": code,
            "attribute_code": {"ATB": "CUR"}.get(code, code),
            "element_numeric_value": n,
        }
        for n, code in enumerate(codes)
    ]
    source = write_tables(
        tmp_path,
        tenancy_instances=[
            {"tenancy_ref": 1, "household_ref": 2, "main_tenant_ind": "Y"}
        ],
        household_persons=[{"household_ref": 2, "person_ref": 3}],
        parties=[{"person_ref": 3}],
        revenue_accounts=[
            {"account_number": 5, "tenancy_ref": 1, "account_type": "REN"}
        ],
        tenancy_holdings=[{"tenancy_ref": 1, "property_ref": 4}],
        property_elements=elements,
    )
    base_columns = """
        tenancy_ref household_ref tci_start_date successor_ind tci_end_date termination_reason main_tenant_ind
        person_ref hou_refno relationship date_of_birth language gender nationality disabled oap marital_status
        ethnic_origin sexual_orientation at_risk_ind account_number account_start_date had_hb tenure tcy_status
        tcy_start_date tcy_ended_date tcy_actual_end_date property_ref holding_start_date holding_end_date
        tcy_account_number_check address_refno postcode"""
    attribute_columns = """
        has_garden n_beds housing_category hcat_start_date hcat_end_date managed_by managed_by_start_date
        managed_by_end_date purpose_built exclusivity exclusivity_start_date exclusivity_end_date atb_pilot
        atb_pilot_start_date atb_pilot_end_date rent_regime rent_regime_start_date rent_regime_end_date bottom_floor
        bottom_floor_start_date bottom_floor_end_date top_floor top_floor_start_date top_floor_end_date letting_type
        central_heating central_heating_start_date central_heating_end_date adapted_prop adapted_prop_start_date
        adapted_prop_end_date equity equity_start_date equity_end_date area_sqm area_sqm_start_date area_sqm_end_date
        window_glazing parking parking_start_date parking_end_date"""
    (row,) = tenancy_wide_view(spark, source).collect()
    assert list(row.asDict()) == base_columns.split() + attribute_columns.split()
    values = [
        row[name] for name in attribute_columns.split() if not name.endswith("_date")
    ]
    assert values == [1, 1.0, *codes[2:6], "CUR", *codes[7:13], 13.0, 14.0, "DG", "PAR"]
    assert [
        row[name] for name in attribute_columns.split() if name.endswith("_date")
    ] == [start, end] * 12


def test_republished_views_expose_only_latest_rows_to_other_sessions(
    spark, small_source, awkward_source
):
    analysis_views_publish(spark, small_source)
    analysis_views_publish(spark, awkward_source)
    published_df = spark.newSession().sql("SELECT * FROM analysis_wide_view")
    assert_same_rows(published_df.collect(), run_sql(awkward_source, WIDE_VIEW)[1])


def test_attribute_versions_fan_out_wide_view_rows(spark, tmp_path):
    view_df = tenancy_wide_view(spark, block(tmp_path, 1, 1, ["MAN"] * 2 + ["PAR"] * 3))
    assert len(view_df.columns) == 75
    assert (
        spark.table("tenancy_wide_view")
        .select("has_garden", "central_heating")
        .collect()
        == [(0, None)] * 6
    )


def test_latest_only_prevents_wide_view_fan_out(spark, tmp_path):
    view_df = tenancy_wide_view(
        spark, block(tmp_path, 1, 2, ["GDN"] * 2 + ["PAR"] * 3), latest_only=True
    )
    assert sorted(view_df.select("property_ref", "has_garden").collect()) == [
        (0, 1),
        (1, 1),
    ]


def test_code_matching_can_ignore_case_and_trailing_spaces(spark, tmp_path):
    source = block(tmp_path, 1, 1, ["gdn "], account_type="ren ")
    assert [
        row.has_garden
        for row in tenancy_wide_view(spark, source, exact_codes=False).collect()
    ] == [1]


def test_forecast_counts_billions_of_rows_without_materialising_them(spark, tmp_path):
    source = block(tmp_path, 2000, 500, ["MAN", "PAR", "CH", "DG", "BED"] * 10)
    assert wide_view_row_forecast(spark, source, excluded_tenancies=[1]).collect() == [
        (1, 10**11, 1)
    ]


def test_rerun_overwrites_event_files(spark, small_source, awkward_source, outputs):
    ledger.arrears_streak_events(spark, small_source, output_dir=outputs.folder)
    streaks_pdf = ledger.arrears_streak_events(
        spark, awkward_source, output_dir=outputs.folder
    ).toPandas()
    for tenancy_type in ("monthly", "weekly"):
        exported_pdf = read_export(outputs.current(f"{tenancy_type}_events"))
        assert list(exported_pdf) == list(streaks_pdf)
        assert sorted(exported_pdf.tenancy_ref) == sorted(
            streaks_pdf.tenancy_ref[streaks_pdf.tenancy_type == tenancy_type]
        )


def test_arrears_limit_and_long_term_months_are_configurable(spark, tmp_path, outputs):
    base_row = {
        "tenancy_ref": 1,
        "account_number": 1,
        "posted_at": datetime(2017, 1, 1),
    }
    entries = [
        {
            **base_row,
            "entry_id": month,
            "period": date(2016, month, 1),
            "balance": Decimal(balance),
        }
        for month, balance in enumerate([60, 60, 50, 60, 60], 1)
    ]
    source = write_tables(tmp_path, rent_ledger=entries)
    ledger.tenancy_arrears_features(
        spark, source, output_dir=outputs.folder, arrears_limit=50, long_term_months=2
    )
    assert read_export(outputs.current("arrears_features")).values.tolist() == [
        [1, "monthly", 5, 80.0, 2, 2, 2, 1]
    ]


def test_ledger_scan_uses_column_pruning_and_predicate_pushdown(
    spark, small_source, capsys
):
    arrears_reports.arrears_monthly_trend(spark, small_source).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("ReadSchema") == 1
    assert "note" not in plan and "posted_at" not in plan
    assert "PushedFilters: [IsNotNull(tenancy_ref), IsNotNull(balance)]" in plan


def test_built_modelling_file_is_accepted_for_training(spark, awkward_source, outputs):
    built_df = modelling_file.modelling_table_build(
        spark, awkward_source, output_dir=outputs.folder
    )
    reloaded_df = modelling_file.read_modelling_file(
        spark, outputs.path("modelling_file"), outputs
    )
    assert reloaded_df.dtypes == built_df.dtypes
    assert_same_rows(reloaded_df.collect(), built_df.replace("", None).collect())
    _, unmatched_tenancies = run_sql(
        awkward_source,
        f"SELECT tenancy_ref FROM ({WIDE_VIEW}) EXCEPT SELECT tenancy_ref FROM ({ARREARS_FEATURES})",
    )
    assert unmatched_tenancies and outputs.read_report() == {
        "tenancies_without_ledger": len(unmatched_tenancies)
    }


def test_load_modelling_csv_sanitises_column_names_and_validates_schema(
    spark, small_source, tmp_path, outputs
):
    pdf = pq.read_table(f"{small_source}/modelling_table.parquet").to_pandas(
        integer_object_nulls=True
    )
    pdf = pdf.rename(
        columns={"tenancy_ref": "Tenancy Ref", "at_risk_ind": "AT RISK INDICATOR"}
    )
    pdf.set_index("row_no").rename_axis(None).to_csv(f"{tmp_path}/m.csv")
    with open(f"{tmp_path}/m.csv", "a") as file:
        file.write("a line,made up,that does not fit\n")
    loaded_df = modelling_file.load_modelling_csv(
        spark, f"{tmp_path}/m.csv", output_dir=outputs.folder
    )
    expected_columns = [
        "row_no",
        "TenancyRef",
        "tenancy_type",
        "current_tenancy",
        "disabled",
        "ATRISKINDICATOR",
    ]
    assert loaded_df.columns[:6] == expected_columns
    assert_same_rows(
        loaded_df.collect(),
        read_table(spark, small_source, "modelling_table").replace("", None).collect(),
    )
    assert outputs.read_report() == {"unfit_lines": 1}
    pdf.drop(columns="tenure").to_csv(f"{tmp_path}/short.csv", index=False)
    with pytest.raises(SchemaError, match="tenure"):
        modelling_file.load_modelling_csv(spark, f"{tmp_path}/short.csv")


def test_design_matrix_and_vocabulary_are_stored(spark, awkward_source, outputs):
    entries_pdf = exploration.model_design_matrix(
        spark, awkward_source, output_dir=outputs.folder
    ).toPandas()
    matrix_pdf = (
        spark.read.parquet(outputs.current("design_matrix"))
        .toPandas()
        .set_index("row_no")
    )
    vocabulary_pdf = spark.read.parquet(outputs.current("vocabulary")).toPandas()
    features_pdf = matrix_pdf.drop(columns=["tenancy_ref", "label"])
    assert {"gender_M", "gender_m_2"} < set(matrix_pdf)
    assert features_pdf.shape == (
        260,
        10 + len(vocabulary_pdf) - vocabulary_pdf.name.nunique(),
    )
    assert features_pdf.sum(axis=1).sort_index().tolist() == pytest.approx(
        entries_pdf.groupby("row_no").value.sum().tolist()
    )


def test_sensitive_features_can_be_excluded(spark, small_source):
    features = [
        name
        for name in FEATURES
        if name not in ("gender", "sexual_orientation", "disability")
    ]
    features_df = exploration.model_feature_table(
        spark, small_source, features=features
    )
    assert features_df.columns == ["row_no", "tenancy_ref", *features, "label"]


def test_numeric_columns_with_nulls_can_be_treated_as_categorical(spark):
    df = spark.createDataFrame([(2.0, 1), (None, 0)], "n_beds double, had_hb int")
    assert prepare_features(df, df.columns, "category").collect() == [
        ("2.0", 1),
        ("ND", 0),
    ]


def test_split_groups_by_tenancy_and_respects_seed_and_test_share(spark, medium_source):
    split_pdf = evaluation.train_test_assignment(spark, medium_source).toPandas()
    assert (split_pdf.groupby("tenancy_ref").split.nunique() == 1).all()
    below_median = split_pdf.tenancy_ref < split_pdf.tenancy_ref.median()
    for subset_pdf in (
        split_pdf,
        split_pdf[split_pdf.label == 0],
        split_pdf[split_pdf.label == 1],
        split_pdf[below_median],
        split_pdf[~below_median],
    ):
        tenancies_pdf = subset_pdf.drop_duplicates("tenancy_ref")
        assert (tenancies_pdf.split == "test").mean() == pytest.approx(
            0.3, abs=2 / math.sqrt(len(tenancies_pdf))
        )
    reseeded_pdf = evaluation.train_test_assignment(
        spark, medium_source, seed=1, test_share=0.5
    ).toPandas()
    assert (
        reseeded_pdf.split[split_pdf.split == "test"] == "test"
    ).mean() == pytest.approx(0.5, abs=0.06)


def test_approx_quantiles_are_within_rank_error(spark, any_source):
    _, groups = run_sql(
        any_source,
        """SELECT date_trunc('month', period)::DATE, coalesce(account_kind, 'ND'), list(balance ORDER BY balance)
           FROM rent_ledger WHERE balance > 0 GROUP BY ALL""",
    )
    estimates = {
        row[:2]: row
        for row in arrears_reports.approx_arrears_quantiles(spark, any_source).collect()
    }
    assert len(estimates) == len(groups)
    for month, account_kind, balances in groups:
        row, n = estimates[month, account_kind], len(balances)
        assert row.n_rows == n
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            assert estimate in balances
            assert bisect_left(balances, estimate) <= (quantile + 0.001) * n + 1
            assert bisect_right(balances, estimate) >= (quantile - 0.001) * n - 1


def test_approx_distinct_tenancy_counts_are_within_tolerance(spark, any_source):
    _, exact_counts = run_sql(
        any_source,
        """SELECT span, count(*), count(DISTINCT tenancy_ref)
           FROM (SELECT *, unnest([strftime(period, '%Y-%m'), strftime(period, '%Y'), 'all']) AS span FROM rent_ledger)
           WHERE balance > 0 AND tenancy_ref IS NOT NULL GROUP BY span ORDER BY span""",
    )
    estimates = sorted(
        arrears_reports.approx_tenancies_in_arrears(spark, any_source).collect()
    )
    assert [row[:2] for row in estimates] == [row[:2] for row in exact_counts]
    assert [row[2] for row in estimates] == pytest.approx(
        [row[2] for row in exact_counts], rel=0.03
    )


def test_approx_auc_of_opening_balance_is_within_tolerance(spark, any_source):
    _, labelled_balances = run_sql(
        any_source,
        """SELECT (consec_months >= 6)::INT, opening_balance FROM arrears_events
           WHERE consec_months IS NOT NULL AND opening_balance IS NOT NULL""",
    )
    curve = evaluation.approx_roc_curve(spark, any_source).collect()
    assert [point.auc for point in curve] == pytest.approx(
        [pairwise_auc(*zip(*labelled_balances))] * 100, abs=0.002
    )
