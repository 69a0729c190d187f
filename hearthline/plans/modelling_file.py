"""Build the modelling file from the source tables and read it as model input."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.functions.categories import flag
from hearthline.models.features import STATUS
from hearthline.operators.attributes import (
    CODE_COLUMN,
    NUMERIC_COLUMN,
    attach_attributes,
    matches_attributes,
)
from hearthline.operators.columns import sanitise_names
from hearthline.operators.keys import is_allowed_key
from hearthline.operators.skew import find_hot_keys, spread_join
from hearthline.plans.households import PERSON_CODES
from hearthline.plans.ledger import arrears_features, build_ledger_history
from hearthline.plans.properties import LIVE_AFTER, get_attributes_by_name
from hearthline.plans.wide_view import (
    EXCLUDED_TENANCIES,
    WIDE_VIEW_TABLES,
    get_main_tenant_instances,
    find_fanout_hot_keys,
    get_rent_accounts,
    with_benefit_flag,
)
from hearthline.session import materialise
from hearthline.sources.csv_files import INDEX_COLUMN, CsvLoadResult, load_csv
from hearthline.sources.files import glob
from hearthline.sources.outputs import Outputs
from hearthline.sources.schemas import SCHEMAS, without
from hearthline.sources.tables import Tables, read_parquet, read_tables
from hearthline.sources.versions import resolve_current_path

log = logging.getLogger(__name__)

MODELLING_SCHEMA = SCHEMAS["modelling_table"]
MODEL_COLUMNS = without(MODELLING_SCHEMA, INDEX_COLUMN).names
PERSON_COLUMNS = ("relationship", *PERSON_CODES)
HOME_COLUMNS = ("has_garden", "n_beds", "housing_category", "letting_type")
# Headers in housing system exports that do not normalise to the schema's column names.
HEADER_ALIASES = {
    "At Risk Indicator": "at_risk_ind",
    "Successor Indicator": "successor_ind",
}


def _is_current(end_date: str) -> Column:
    return flag(F.isnull(end_date)).alias("current_tenancy")


def _get_distinct_tenant_attributes(
    tables: Tables, excluded_tenancies: Collection[int]
) -> DataFrame:
    """Return the distinct combinations of ``successor_ind`` and ``PERSON_COLUMNS`` for each tenancy's main tenants."""
    instances = get_main_tenant_instances(tables, excluded_tenancies)
    persons = (
        tables["household_persons"]
        .join(tables["parties"], "person_ref")
        .select("household_ref", *PERSON_COLUMNS)
    )
    tenants = instances.select(
        "tenancy_ref", "household_ref", "successor_ind"
    ).distinct()
    tenant_hot_keys, person_hot_keys = find_fanout_hot_keys(
        (instances, "household_ref"), (tables["household_persons"], "household_ref")
    )
    joined = spread_join(
        tenants,
        persons.distinct(),
        "household_ref",
        hot_left=tenant_hot_keys,
        hot_right=person_hot_keys,
    )
    return joined.drop("household_ref").distinct()


def _get_distinct_home_attributes(tables: Tables, tenancy_filter: Column) -> DataFrame:
    """Return the distinct combinations of ``HOME_COLUMNS`` for each tenancy's homes."""
    attributes = [
        replace(attribute, dates=None)
        for attribute in get_attributes_by_name(*HOME_COLUMNS)
    ]
    elements = tables["property_elements"].filter(
        matches_attributes(attributes, LIVE_AFTER)
    )
    attribute_values = elements.select(
        "property_ref", "element_code", CODE_COLUMN, NUMERIC_COLUMN
    ).distinct()
    holdings = (
        tables["tenancy_holdings"]
        .filter(tenancy_filter)
        .select("tenancy_ref", "property_ref")
    )
    homes = attach_attributes(
        holdings, attribute_values, attributes, find_hot_keys(holdings, "property_ref")
    )
    return homes.drop("property_ref").distinct()


def modelling_rows(
    tables: Tables,
    features: DataFrame,
    excluded_tenancies: Collection[int] = EXCLUDED_TENANCIES,
) -> DataFrame:
    """Return the wide view's distinct combinations of the model columns, with each tenancy's arrears features.

    Feature columns are null for tenancies missing from ``features``. Tenants, accounts and homes are each
    deduplicated before joining, which avoids the fan-out of building the full view.
    """
    tenancy_filter = is_allowed_key("tenancy_ref", excluded_tenancies)
    accounts = with_benefit_flag(
        get_rent_accounts(tables).filter(tenancy_filter), tables
    )
    tenancy_terms = tables["tenancies"].select(
        "tenancy_ref", "tenure", "actual_end_date"
    )
    # Regardless of its size, a tenancy has at most two rows (one per benefit flag) per distinct set of home attributes.
    tenancy_attributes = (
        accounts.select("tenancy_ref", "had_hb")
        .distinct()
        .join(tenancy_terms, "tenancy_ref", "left")
        .join(features, "tenancy_ref", "left")
        .join(
            _get_distinct_home_attributes(tables, tenancy_filter), "tenancy_ref", "left"
        )
        .select("*", _is_current("actual_end_date"))
        .fillna(0, ["has_garden"])
    )
    tenants = _get_distinct_tenant_attributes(tables, excluded_tenancies)
    hot_keys = find_hot_keys(
        tables["tenancy_instances"].filter(tenancy_filter), "tenancy_ref"
    )
    return spread_join(
        tenants, tenancy_attributes, "tenancy_ref", hot_left=hot_keys
    ).select(*MODEL_COLUMNS)


def build_modelling_rows_from_view(view: DataFrame, features: DataFrame) -> DataFrame:
    """Build the ``modelling_rows`` of tenancies with arrears features from an already stored wide view."""
    passthrough_columns = [
        "tenancy_ref",
        "tenure",
        "had_hb",
        "successor_ind",
        *PERSON_COLUMNS,
        *HOME_COLUMNS,
    ]
    tenancy_attributes = view.select(
        *passthrough_columns, _is_current("tcy_actual_end_date")
    ).distinct()
    joined = spread_join(
        tenancy_attributes,
        features,
        "tenancy_ref",
        hot_left=find_hot_keys(view, "tenancy_ref"),
    )
    return joined.select(*MODEL_COLUMNS)


def _load_csv(
    spark: SparkSession, path: str, optional: Collection[str]
) -> CsvLoadResult:
    return load_csv(
        spark, path, MODELLING_SCHEMA, optional=optional, aliases=HEADER_ALIASES
    )


def read_modelling_file(
    spark: SparkSession, path: str, writer: Outputs, *, needs_status: bool = True
) -> DataFrame:
    """Read a Parquet or CSV modelling file with the declared schema; raises if a model column is missing.

    The row index is optional. CSV lines that do not match the schema are quarantined in the ``unfit_lines`` output.
    """
    path = resolve_current_path(spark, path)
    optional = [INDEX_COLUMN] if needs_status else [INDEX_COLUMN, STATUS]
    if path.rstrip("/").endswith(".parquet") or glob(spark, f"{path}/*.parquet"):
        return read_parquet(spark, path, MODELLING_SCHEMA, optional)
    result = _load_csv(spark, path, optional)
    if malformed_count := writer.table("unfit_lines", result.unfit).count():
        log.warning(
            "%s: %d lines do not fit the schema, see %s",
            path,
            malformed_count,
            writer.current("unfit_lines"),
        )
    return result.rows


def load_modelling_csv(
    spark: SparkSession, path: str, *, output_dir: str | None = None
) -> DataFrame:
    """Read a modelling CSV with the declared types, using its sanitised headers as column names.

    Lines that do not match the schema are written to ``unfit_lines`` and counted in the report.
    """
    result = _load_csv(spark, resolve_current_path(spark, path), [INDEX_COLUMN])
    writer = Outputs(spark, output_dir, "modelling_csv_load")
    writer.report(unfit_lines=writer.table("unfit_lines", result.unfit).count())
    return sanitise_names(result.rows.toDF(*result.header.values()))


def modelling_table_build(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    excluded_tenancies: Collection[int] = EXCLUDED_TENANCIES,
) -> DataFrame:
    """Build the 26-column modelling file from each tenancy's wide view attributes and payment history.

    Writes ``modelling_file`` as CSV for the training jobs, and reports how many tenancies were dropped for
    having no ledger rows. Exclude ``current_arrears_length`` from training to avoid target leakage: the last
    status is 1 exactly when that length is above 0.
    """
    required_tables = [
        name for name in WIDE_VIEW_TABLES if name != "property_addresses"
    ]
    tables = read_tables(spark, source_dir, "rent_ledger", *required_tables)
    features = arrears_features(build_ledger_history(tables["rent_ledger"]))
    candidates = materialise(modelling_rows(tables, features, excluded_tenancies))
    labelled = candidates.filter(F.isnotnull(STATUS))
    unlabelled = candidates.filter(F.isnull(STATUS))
    writer = Outputs(spark, output_dir, "modelling_table_build")
    writer.csv("modelling_file", labelled)
    writer.report(
        tenancies_without_ledger=unlabelled.select("tenancy_ref").distinct().count()
    )
    return labelled
