"""DuckDB SQL equivalents of the ``ledger`` plans."""

CLOSING_BALANCES = """
SELECT tenancy_ref, account_number, date_trunc('month', period)::DATE AS month, period, entry_id, balance
FROM rent_ledger WHERE tenancy_ref IS NOT NULL AND balance IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tenancy_ref, account_number, month ORDER BY period DESC, entry_id DESC) = 1
"""

MONTHLY_BALANCES = f"""
SELECT tenancy_ref, month, sum(balance)::DECIMAL(22, 2) AS balance FROM ({CLOSING_BALANCES}) GROUP BY ALL
"""

TENANCY_SPANS = """
SELECT tenancy_ref, CASE WHEN bool_or(account_kind = 'weekly') THEN 'weekly' ELSE 'monthly' END AS tenancy_type,
       date_trunc('month', max(period))::DATE AS last_month
FROM rent_ledger WHERE tenancy_ref IS NOT NULL AND balance IS NOT NULL GROUP BY tenancy_ref
"""

ARREARS_STREAKS = f"""
WITH owing AS (
    SELECT *, year(month) * 12 + month(month) - row_number() OVER (PARTITION BY tenancy_ref ORDER BY month) AS island
    FROM ({MONTHLY_BALANCES}) WHERE balance > 0)
SELECT tenancy_ref, min(month) AS dates_arrears, count(*)::INT AS consec_months,
       arg_min(balance, month) AS opening_balance, max(balance) AS peak_balance,
       (max(month) = last_month)::INT AS ongoing, tenancy_type
FROM owing JOIN ({TENANCY_SPANS}) USING (tenancy_ref) GROUP BY tenancy_ref, island, tenancy_type, last_month
"""

ARREARS_FEATURES = f"""
WITH months AS (
    SELECT tenancy_ref, count(*)::INT AS total_months, 100 * avg((balance > 0)::INT) AS percentage_in_arrears
    FROM ({MONTHLY_BALANCES}) GROUP BY tenancy_ref)
SELECT tenancy_ref, t.tenancy_type, total_months, percentage_in_arrears,
       coalesce(max(consec_months), 0) AS max_consec_months,
       (count(*) FILTER (consec_months >= 6))::INT AS longterm_arrears_num,
       coalesce(max(consec_months * ongoing), 0) AS current_arrears_length,
       coalesce(max(ongoing), 0) AS last_arrears_status
FROM months JOIN ({TENANCY_SPANS}) t USING (tenancy_ref) LEFT JOIN ({ARREARS_STREAKS}) USING (tenancy_ref)
GROUP BY ALL
"""

WEEKLY_BALANCES = """
SELECT account_number, date_trunc('week', period)::DATE AS week_start, balance
FROM rent_ledger WHERE account_kind = 'weekly' AND balance IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_number, week_start ORDER BY period DESC, entry_id DESC) = 1
"""

WEEKLY_STREAKS = f"""
WITH owing AS (
    SELECT *, week_start - 7 * (row_number() OVER (PARTITION BY account_number ORDER BY week_start))::INT AS island
    FROM ({WEEKLY_BALANCES}) WHERE balance > 0)
SELECT account_number, min(week_start) AS first_week, max(week_start) AS last_week, count(*)::INT AS consec_weeks,
       max(balance) AS peak_balance
FROM owing GROUP BY account_number, island
"""
