"""DuckDB reference queries for the exact (non-approximate) jobs in ``arrears_reports``."""

from hearthline.plans.ledger_sql import (
    ARREARS_FEATURES,
    ARREARS_STREAKS,
    MONTHLY_BALANCES,
)

MONTHLY_TREND = f"""
WITH months AS (
    SELECT *,
           max(balance) OVER (tenancy RANGE BETWEEN INTERVAL 1 MONTH PRECEDING AND INTERVAL 1 MONTH PRECEDING)
               AS earlier,
           count(*) FILTER (balance > 0) OVER (tenancy RANGE INTERVAL 5 MONTH PRECEDING) AS owing_of_six
    FROM ({MONTHLY_BALANCES}) WINDOW tenancy AS (PARTITION BY tenancy_ref ORDER BY month))
SELECT month, count(*) AS n_tenancies, count(*) FILTER (balance > 0) AS n_in_arrears,
       avg((balance > 0)::INT) AS arrears_rate,
       coalesce(sum(balance) FILTER (balance > 0), 0)::DECIMAL(22, 2) AS total_arrears,
       count(*) FILTER (balance > 0 AND earlier <= 0) AS n_entered,
       count(*) FILTER (balance <= 0 AND earlier > 0) AS n_cleared,
       count(*) FILTER (owing_of_six = 6) AS n_long_term
FROM months GROUP BY month
"""

STREAK_SURVIVAL = f"""
WITH streaks AS ({ARREARS_STREAKS}),
lengths AS (
    SELECT tenancy_type, consec_months,
           (SELECT count(*) FROM streaks o WHERE o.tenancy_type = s.tenancy_type AND o.consec_months >= s.consec_months)
               AS n_at_risk,
           count(*) FILTER (ongoing = 0) AS n_ended, count(*) FILTER (ongoing = 1) AS n_ongoing
    FROM streaks s GROUP BY tenancy_type, consec_months)
SELECT *, product(1 - n_ended / n_at_risk) OVER (PARTITION BY tenancy_type ORDER BY consec_months) AS survival
FROM lengths
"""

DISTRICT_ARREARS = f"""
WITH districts AS (
    SELECT tenancy_ref, min(upper(replace(postcode, ' ', ''))[:-4]) AS district
    FROM tenancy_holdings JOIN property_addresses USING (property_ref)
    WHERE regexp_full_match(replace(postcode, ' ', ''), '[A-Za-z][A-Za-z0-9]{{1,3}}[0-9][A-Za-z]{{2}}')
    GROUP BY tenancy_ref)
SELECT coalesce(district, 'unknown') AS district, count(*) AS n_tenancies,
       count(*) FILTER (last_arrears_status = 1) AS n_in_arrears,
       count(*) FILTER (longterm_arrears_num > 0) AS n_long_term, avg(last_arrears_status) AS arrears_rate
FROM ({ARREARS_FEATURES}) LEFT JOIN districts USING (tenancy_ref) GROUP BY 1
"""

LONGEST_ARREARS = f"""
WITH latest AS (SELECT * FROM ({MONTHLY_BALANCES}) QUALIFY month = max(month) OVER ())
SELECT (row_number() OVER (ORDER BY consec_months DESC, balance DESC, tenancy_ref))::INT AS list_rank,
       tenancy_ref, consec_months, dates_arrears AS arrears_since, balance
FROM ({ARREARS_STREAKS}) JOIN latest USING (tenancy_ref) WHERE ongoing = 1 QUALIFY list_rank <= 100
"""
