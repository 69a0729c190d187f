"""DuckDB reference queries for the jobs in ``audits``."""

from hearthline.plans.audits import SOURCE_FOREIGN_KEYS
from hearthline.plans.properties_sql import COUNTED_ELEMENTS, ELEMENT_CODES
from hearthline.plans.wide_view import WIDE_VIEW_TABLES
from hearthline.sources.schemas import SCHEMAS

COLUMN_PROFILE = "UNION ALL".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
           count(*) - count({column}) AS n_null, count(DISTINCT {column}) AS n_distinct
    FROM {table}
    """ for table in WIDE_VIEW_TABLES for column in SCHEMAS[table].names)

FOREIGN_KEY_AUDIT = "UNION ALL".join(f"""
    SELECT '{child}' AS child_table, '{parent}' AS parent_table, count(*) AS n_rows,
           count(*) - count({column}) AS n_null, count({column}) FILTER (parents IS NULL) AS n_unmatched,
           count(*) FILTER (parents > 1) AS n_multiple
    FROM {child} LEFT JOIN (SELECT {column}, count(*) AS parents FROM {parent} GROUP BY ALL) USING ({column})
    """ for child, parent, column in SOURCE_FOREIGN_KEYS)

ATTRIBUTE_VERSION_SUMMARY = f"""
WITH versions AS (SELECT element_code, property_ref, count(*) AS n FROM ({COUNTED_ELEMENTS}) GROUP BY ALL)
SELECT element_code, coalesce(sum(n), 0)::BIGINT AS n_rows, count(n) AS n_properties,
       count(*) FILTER (n > 1) AS n_multiple, coalesce(max(n), 0) AS max_rows
FROM ({ELEMENT_CODES}) LEFT JOIN versions USING (element_code) GROUP BY element_code
"""

ACCOUNT_MISMATCHES = """
SELECT h.tenancy_ref, property_ref, h.account_number, a.tenancy_ref AS account_tenancy_ref, account_type,
       CASE WHEN h.account_number IS NULL THEN 'no_account'
            WHEN a.account_number IS NULL THEN 'unknown_account'
            WHEN a.tenancy_ref IS DISTINCT FROM h.tenancy_ref THEN 'other_tenancy'
            WHEN account_type IS DISTINCT FROM 'REN' THEN 'not_rent' END AS reason
FROM tenancy_holdings h LEFT JOIN revenue_accounts a ON a.account_number = h.account_number
WHERE reason IS NOT NULL
"""
