"""DuckDB SQL equivalent of the ``publishing`` plan."""

from hearthline.plans.households_sql import HOUSEHOLD_STAYS
from hearthline.plans.wide_view_sql import WIDE_VIEW

VIEW_COVERAGE = f"""
SELECT tenancy_ref, count(*) FILTER (is_wide) AS n_wide_rows, count(*) FILTER (NOT is_wide) AS n_stays,
       count(DISTINCT person_ref) AS n_persons
FROM (
    SELECT tenancy_ref, NULL AS person_ref, true AS is_wide FROM ({WIDE_VIEW})
    UNION ALL SELECT tcy_refno, person_ref, false FROM ({HOUSEHOLD_STAYS})
) WHERE tenancy_ref IS NOT NULL GROUP BY tenancy_ref
"""
