"""Data quality checks on the source tables. Review these before relying on any downstream output."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.operators.columns import union_by_name
from hearthline.operators.profiles import profile_columns
from hearthline.plans.ledger import RENT_ACCOUNT
from hearthline.plans.properties import (
    LIVE_AFTER,
    PROPERTY_ATTRIBUTES,
    count_attribute_versions,
)
from hearthline.plans.wide_view import WIDE_VIEW_TABLES
from hearthline.sources.tables import Tables, read_table, read_tables


class ForeignKey(NamedTuple):
    """A foreign key from ``child`` to ``parent``, on a column with the same name in both tables."""

    child: str
    parent: str
    column: str


SOURCE_FOREIGN_KEYS = (
    ForeignKey("tenancy_instances", "household_persons", "household_ref"),
    ForeignKey("household_persons", "parties", "person_ref"),
    ForeignKey("hb_history", "revenue_accounts", "account_number"),
    ForeignKey("tenancy_holdings", "property_addresses", "property_ref"),
    ForeignKey("tenancy_instances", "tenancies", "tenancy_ref"),
    ForeignKey("revenue_accounts", "tenancies", "tenancy_ref"),
    ForeignKey("tenancy_holdings", "tenancies", "tenancy_ref"),
    ForeignKey("rent_ledger", "tenancies", "tenancy_ref"),
    ForeignKey("arrears_events", "tenancies", "tenancy_ref"),
)


def audit_foreign_keys(
    tables: Tables, foreign_keys: Sequence[ForeignKey] = SOURCE_FOREIGN_KEYS
) -> DataFrame:
    """Count, per foreign key, the child rows with a null key, no parent or multiple parents.

    Child and parent rows are counted per key in a single aggregation, which avoids a join and its fan-out.
    """

    def union_keys(fk: ForeignKey) -> DataFrame:
        child = tables[fk.child]
        parent = tables[fk.parent]
        key_dfs = [
            child.selectExpr(f"{fk.column} AS key", "1 AS children", "0 AS parents"),
            parent.selectExpr(f"{fk.column} AS key", "0 AS children", "1 AS parents"),
            # This placeholder row keeps the foreign key in the output even if both tables are empty.
            child.sparkSession.sql("SELECT 0 AS children, 0 AS parents"),
        ]
        return union_by_name(key_dfs).withColumns(
            {"child_table": F.lit(fk.child), "parent_table": F.lit(fk.parent)}
        )

    key_counts = (
        union_by_name(map(union_keys, foreign_keys))
        .groupBy("child_table", "parent_table", "key")
        .agg(F.sum("children").alias("children"), F.sum("parents").alias("parents"))
    )
    return key_counts.groupBy("child_table", "parent_table").agg(
        F.expr("sum(children) AS n_rows"),
        F.expr("sum(if(key IS NULL, children, 0)) AS n_null"),
        F.expr("sum(if(key IS NOT NULL AND parents = 0, children, 0)) AS n_unmatched"),
        F.expr("sum(if(key IS NOT NULL AND parents > 1, children, 0)) AS n_multiple"),
    )


def summarise_attribute_versions(
    elements: DataFrame, live_after: date = LIVE_AFTER
) -> DataFrame:
    """Summarise the number of versions per property for every attribute of the wide view."""
    codes = F.explode(F.lit([attribute.code for attribute in PROPERTY_ATTRIBUTES]))
    placeholder_rows = elements.sparkSession.sql("SELECT 0L AS versions").withColumn(
        "element_code", codes
    )
    return (
        union_by_name(
            [count_attribute_versions(elements, live_after), placeholder_rows]
        )
        .groupBy("element_code")
        .agg(
            F.sum("versions").alias("n_rows"),
            F.count("property_ref").alias("n_properties"),
            F.count_if(F.col("versions") > 1).alias("n_multiple"),
            F.max("versions").alias("max_rows"),
        )
    )


def find_account_mismatches(tables: Tables) -> DataFrame:
    """Return the holdings whose account is not a rent account of their own tenancy, with the first failed check."""
    accounts = tables["revenue_accounts"].selectExpr(
        "account_number",
        "tenancy_ref AS account_tenancy_ref",
        "account_type",
        "true AS account_found",
    )
    reason = (
        F.when(F.isnull("account_number"), "no_account")
        .when(F.isnull("account_found"), "unknown_account")
        .when(
            ~F.col("account_tenancy_ref").eqNullSafe(F.col("tenancy_ref")),
            "other_tenancy",
        )
        .when(~F.col("account_type").eqNullSafe(RENT_ACCOUNT), "not_rent")
    )
    checked = (
        tables["tenancy_holdings"]
        .join(accounts, "account_number", "left")
        .withColumn("reason", reason)
    )
    return checked.filter(F.isnotnull("reason")).select(
        "tenancy_ref",
        "property_ref",
        "account_number",
        "account_tenancy_ref",
        "account_type",
        "reason",
    )


def source_column_census(
    spark: SparkSession, source_dir: str, *, tables: Sequence[str] = WIDE_VIEW_TABLES
) -> DataFrame:
    """Profile the housing source tables, reporting row, null and distinct counts for each column."""
    return profile_columns(read_tables(spark, source_dir, *tables))


def source_link_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report, for each foreign key between the source tables, how many rows a join would drop or duplicate."""
    table_names = sorted(
        {name for fk in SOURCE_FOREIGN_KEYS for name in (fk.child, fk.parent)}
    )
    return audit_foreign_keys(read_tables(spark, source_dir, *table_names))


def element_multiplicity_audit(
    spark: SparkSession, source_dir: str, *, live_after: date = LIVE_AFTER
) -> DataFrame:
    """Report which property attributes have multiple rows per property and so cause fan-out in the wide view."""
    return summarise_attribute_versions(
        read_table(spark, source_dir, "property_elements"), live_after
    )


def holding_account_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the holdings whose account is not a rent account of their tenancy."""
    return find_account_mismatches(
        read_tables(spark, source_dir, "tenancy_holdings", "revenue_accounts")
    )
