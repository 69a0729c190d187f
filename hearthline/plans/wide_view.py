"""The denormalised wide view: main tenants joined to their tenancy's rent accounts, properties and attributes."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.functions.categories import flag
from hearthline.operators.attributes import (
    Attribute,
    attach_attributes,
    matches_attributes,
)
from hearthline.operators.columns import normalise_codes
from hearthline.operators.keys import with_exists_flag, is_allowed_key, latest_per_key
from hearthline.operators.skew import (
    HotKeys,
    merge_hot_keys,
    find_hot_keys,
    spread_join,
)
from hearthline.plans.ledger import RENT_ACCOUNT
from hearthline.plans.properties import (
    LIVE_AFTER,
    PROPERTY_ATTRIBUTES,
    count_attribute_versions,
)
from hearthline.session import map_concurrently, materialise
from hearthline.sources.tables import Tables, read_tables

WIDE_VIEW_TABLES = (
    "tenancy_instances",
    "household_persons",
    "parties",
    "revenue_accounts",
    "hb_history",
    "tenancies",
    "tenancy_holdings",
    "property_addresses",
    "property_elements",
)
# Tenancies excluded from the view, such as housing blocks whose accounts and properties would cause a join explosion.
EXCLUDED_TENANCIES = (13410, 33535, 4918, 3550)
# A large tenancy's tenants, accounts and properties join many-to-many, so keep its salt buckets small.
PRODUCT_FANOUT = 100
COMPARED_CODES = ("main_tenant_ind", "account_type", "element_code", "attribute_code")


def get_main_tenant_instances(
    tables: Tables, excluded_tenancies: Collection[int]
) -> DataFrame:
    """Return the tenancy instances of main tenants, filtering out excluded tenancies."""
    return (
        tables["tenancy_instances"]
        .filter(
            (F.col("main_tenant_ind") == "Y")
            & is_allowed_key("tenancy_ref", excluded_tenancies)
        )
        .withColumnsRenamed(
            {"start_date": "tci_start_date", "end_date": "tci_end_date"}
        )
    )


def find_fanout_hot_keys(*df_key_pairs: tuple[DataFrame, str]) -> list[HotKeys | None]:
    """Find the hot keys of several (DataFrame, join key) pairs concurrently, for many-to-many joins."""
    spark = df_key_pairs[0][0].sparkSession
    return map_concurrently(
        spark,
        lambda df_and_key: find_hot_keys(*df_and_key, fanout=PRODUCT_FANOUT),
        df_key_pairs,
    )


def _find_hot_property_keys(
    instances: DataFrame, accounts: DataFrame, holdings: DataFrame
) -> HotKeys | None:
    """Find property keys skewed by their tenancies' tenant and account fan-out, using only row counts."""
    tenant_counts = instances.groupBy("tenancy_ref").agg(
        F.count("*").cast("double").alias("tenants")
    )
    joined_counts = tenant_counts.join(
        accounts.groupBy("tenancy_ref").count(), "tenancy_ref"
    )
    weights = materialise(
        joined_counts.selectExpr("tenancy_ref", "tenants * count AS weight")
    )
    return find_hot_keys(
        holdings.join(weights, "tenancy_ref"),
        "property_ref",
        fanout=PRODUCT_FANOUT,
        weight="weight",
    )


def get_rent_accounts(tables: Tables) -> DataFrame:
    """Return the revenue accounts on which rent is charged."""
    rent_accounts = tables["revenue_accounts"].filter(
        F.col("account_type") == RENT_ACCOUNT
    )
    return rent_accounts.select("tenancy_ref", "account_number", "account_start_date")


def with_benefit_flag(accounts: DataFrame, tables: Tables) -> DataFrame:
    """Add ``had_hb``: whether housing benefit was ever awarded to the account."""
    return with_exists_flag(accounts, tables["hb_history"], "account_number", "had_hb")


def wide_view(
    tables: Tables,
    excluded_tenancies: Collection[int] = EXCLUDED_TENANCIES,
    attributes: Sequence[Attribute] = PROPERTY_ATTRIBUTES,
    live_after: date = LIVE_AFTER,
) -> DataFrame:
    """Return one row per combination of main tenant, rent account, holding, address and attribute versions.

    A tenancy must have a main tenant and a rent account; other data is null where missing. Duplicates are kept.
    """
    is_allowed = is_allowed_key("tenancy_ref", excluded_tenancies)
    instances = get_main_tenant_instances(tables, excluded_tenancies)
    accounts = get_rent_accounts(tables).filter(is_allowed)
    tenancies = tables["tenancies"].selectExpr(
        "tenancy_ref",
        "tenure",
        "status AS tcy_status",
        "start_date AS tcy_start_date",
        "ended_date AS tcy_ended_date",
        "actual_end_date AS tcy_actual_end_date",
    )
    holdings = (
        tables["tenancy_holdings"]
        .filter(is_allowed)
        .selectExpr(
            "tenancy_ref",
            "property_ref",
            "start_date AS holding_start_date",
            "end_date AS holding_end_date",
            "account_number AS tcy_account_number_check",
        )
    )
    addresses = tables["property_addresses"]
    parties = tables["parties"]
    members = tables["household_persons"].select(
        "household_ref", "person_ref", "hou_refno", "relationship"
    )
    (
        hot_instance_households,
        hot_member_households,
        hot_instance_tenancies,
        hot_account_tenancies,
        hot_holding_tenancies,
        hot_holding_properties,
        hot_address_properties,
    ) = find_fanout_hot_keys(
        (instances, "household_ref"),
        (members, "household_ref"),
        (instances, "tenancy_ref"),
        (accounts, "tenancy_ref"),
        (holdings, "tenancy_ref"),
        (holdings, "property_ref"),
        (addresses, "property_ref"),
    )

    df = spread_join(
        instances,
        members,
        "household_ref",
        hot_left=hot_instance_households,
        hot_right=hot_member_households,
    )
    df = df.join(parties, "person_ref").select(
        *dict.fromkeys([*df.columns, *parties.columns])
    )
    flagged_accounts = with_benefit_flag(accounts, tables)
    df = spread_join(
        df,
        flagged_accounts,
        "tenancy_ref",
        hot_left=hot_instance_tenancies,
        hot_right=hot_account_tenancies,
    )
    hot_tenancies = merge_hot_keys(hot_instance_tenancies, hot_account_tenancies)
    df = spread_join(df, tenancies, "tenancy_ref", "left", hot_left=hot_tenancies)
    df = spread_join(
        df,
        holdings,
        "tenancy_ref",
        "left",
        hot_left=hot_tenancies,
        hot_right=hot_holding_tenancies,
    )
    if hot_tenancies:
        # After the joins, every property of a hot tenancy has many rows, even if it has few holdings.
        hot_holding_properties = _find_hot_property_keys(instances, accounts, holdings)
    df = spread_join(
        df,
        addresses,
        "property_ref",
        "left",
        hot_left=hot_holding_properties,
        hot_right=hot_address_properties,
    )
    elements = tables["property_elements"].filter(
        matches_attributes(attributes, live_after)
    )
    return attach_attributes(
        df,
        elements,
        attributes,
        merge_hot_keys(hot_holding_properties, hot_address_properties),
    )


def _count_tenant_rows(tables: Tables) -> DataFrame:
    """Count (main tenant instance, household member) pairs per tenancy, for members present in ``parties``."""
    matched_members = tables["household_persons"].join(
        tables["parties"], "person_ref", "left_semi"
    )
    member_counts = matched_members.groupBy("household_ref").agg(
        F.count("*").alias("entries")
    )
    instances = get_main_tenant_instances(tables, ()).select(
        "tenancy_ref", "household_ref"
    )
    joined = spread_join(
        instances,
        member_counts,
        "household_ref",
        hot_left=find_hot_keys(instances, "household_ref"),
    )
    return joined.groupBy("tenancy_ref").agg(F.sum("entries").alias("tenants"))


def _count_property_rows(tables: Tables) -> DataFrame:
    """Count the combinations of holding, address and attribute versions per tenancy."""
    version_product_sql = " * ".join(
        f"max(if(element_code = '{attribute.code}', versions, 1))"
        for attribute in PROPERTY_ATTRIBUTES
    )
    combination_counts = (
        count_attribute_versions(tables["property_elements"])
        .groupBy("property_ref")
        .agg(F.expr(f"{version_product_sql} AS combinations"))
    )
    address_counts = (
        tables["property_addresses"]
        .groupBy("property_ref")
        .agg(F.count("*").alias("addresses"))
    )
    holdings = tables["tenancy_holdings"].select("tenancy_ref", "property_ref")
    counts_per_property = combination_counts.join(
        address_counts, "property_ref", "full"
    )
    return (
        spread_join(
            holdings,
            counts_per_property,
            "property_ref",
            "left",
            hot_left=find_hot_keys(holdings, "property_ref"),
        )
        .groupBy("tenancy_ref")
        .agg(F.expr("sum(coalesce(combinations, 1) * coalesce(addresses, 1)) AS homes"))
    )


def count_wide_view_rows(
    tables: Tables, excluded_tenancies: Collection[int] = EXCLUDED_TENANCIES
) -> DataFrame:
    """Compute each tenancy's ``wide_view`` row count by multiplying join cardinalities, without building the view."""
    account_counts = (
        get_rent_accounts(tables)
        .groupBy("tenancy_ref")
        .agg(F.count("*").alias("accounts"))
    )
    return (
        _count_tenant_rows(tables)
        .join(account_counts, "tenancy_ref")
        .join(_count_property_rows(tables), "tenancy_ref", "left")
        .select(
            "tenancy_ref",
            F.expr("tenants * accounts * coalesce(homes, 1) AS n_rows"),
            flag(~is_allowed_key("tenancy_ref", excluded_tenancies)).alias("excluded"),
        )
    )


def tenancy_wide_view(
    spark: SparkSession,
    source_dir: str,
    *,
    excluded_tenancies: Collection[int] = EXCLUDED_TENANCIES,
    live_after: date = LIVE_AFTER,
    exact_codes: bool = True,
    latest_only: bool = False,
    view_name: str = "tenancy_wide_view",
) -> DataFrame:
    """Join tenants, accounts, properties and 17 property attributes into the 75-column base table for the analysis.

    Registers the result as a temp view for SQL users. With ``exact_codes=False``, 'ren' and 'REN ' match 'REN'.
    With ``latest_only``, only the latest version of each attribute by start date is used, so versions cause no fan-out.
    """
    tables = read_tables(spark, source_dir, *WIDE_VIEW_TABLES)
    if not exact_codes:
        tables = {
            name: normalise_codes(df, COMPARED_CODES) for name, df in tables.items()
        }
    if latest_only:
        matching_elements = tables["property_elements"].filter(
            matches_attributes(PROPERTY_ATTRIBUTES, live_after)
        )
        latest_elements = latest_per_key(
            matching_elements, ["property_ref", "element_code"], ["start_date"]
        )
        tables = {**tables, "property_elements": latest_elements}
    view = wide_view(tables, excluded_tenancies, live_after=live_after)
    view.createOrReplaceTempView(view_name)
    return view


def wide_view_row_forecast(
    spark: SparkSession,
    source_dir: str,
    *,
    excluded_tenancies: Collection[int] = EXCLUDED_TENANCIES,
) -> DataFrame:
    """Count the wide-view rows that each tenancy would produce, to find the tenancies that must be excluded."""
    required_tables = [
        name for name in WIDE_VIEW_TABLES if name not in ("hb_history", "tenancies")
    ]
    return count_wide_view_rows(
        read_tables(spark, source_dir, *required_tables), excluded_tenancies
    )
