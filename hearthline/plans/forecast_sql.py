"""DuckDB SQL equivalent of the ``forecast`` snapshots, recomputing streaks from the history up to each month."""

from hearthline.plans.ledger_sql import MONTHLY_BALANCES

HISTORY_SNAPSHOTS = f"""
WITH months AS MATERIALIZED ({MONTHLY_BALANCES}), first_weekly AS (
    SELECT tenancy_ref, date_trunc('month', min(period)) AS weekly_from
    FROM rent_ledger WHERE account_kind = 'weekly' AND balance IS NOT NULL GROUP BY tenancy_ref
), histories AS (
    SELECT m.tenancy_ref, m.month, e.month AS earlier, e.balance > 0 AS owing,
           year(e.month) * 12 + month(e.month)
           - row_number() OVER (PARTITION BY m.tenancy_ref, m.month, e.balance > 0 ORDER BY e.month) AS island
    FROM months m JOIN months e ON e.tenancy_ref = m.tenancy_ref AND e.month <= m.month
), runs AS (
    SELECT tenancy_ref, month, count(*) AS n, count(*) FILTER (owing) AS n_owing, max(earlier) AS last_month
    FROM histories GROUP BY tenancy_ref, month, owing, island
), features AS (
    SELECT tenancy_ref, month, sum(n)::INT AS total_months, 100 * sum(n_owing) / sum(n) AS percentage_in_arrears,
           max(n_owing)::INT AS max_consec_months, (count(*) FILTER (n_owing >= 6))::INT AS longterm_arrears_num,
           arg_max(n_owing, last_month)::INT AS current_arrears_length
    FROM runs GROUP BY tenancy_ref, month
)
SELECT f.tenancy_ref, f.month, if(weekly_from <= f.month, 'weekly', 'monthly') AS tenancy_type,
       f.* EXCLUDE (tenancy_ref, month), (later.balance > 0)::INT AS label
FROM features f
LEFT JOIN first_weekly ON first_weekly.tenancy_ref = f.tenancy_ref
LEFT JOIN months later ON later.tenancy_ref = f.tenancy_ref AND later.month = f.month + INTERVAL 3 MONTH
"""
