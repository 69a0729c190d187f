"""DuckDB SQL equivalents of the ``ledger_updates`` plans. See ``ledger_sql`` for the closing balances query."""

from hearthline.plans.ledger_sql import ARREARS_FEATURES

REFRESHED_FEATURES = f"""
WITH earlier_entries AS (SELECT * FROM rent_ledger WHERE posted_at < TIMESTAMP '2018-01-01'),
earlier AS (WITH rent_ledger AS (FROM earlier_entries) FROM ({ARREARS_FEATURES})),
latest AS ({ARREARS_FEATURES})
SELECT latest.*,
       CASE WHEN earlier.tenancy_ref IS NULL THEN 'inserted'
            WHEN latest = earlier THEN 'unchanged' ELSE 'updated' END AS change_kind,
       earlier.last_arrears_status AS previous_status
FROM latest LEFT JOIN earlier ON earlier.tenancy_ref = latest.tenancy_ref
"""
