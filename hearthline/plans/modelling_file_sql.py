"""DuckDB SQL equivalent of the ``modelling_file`` plan."""

from hearthline.plans.ledger_sql import ARREARS_FEATURES
from hearthline.plans.wide_view_sql import WIDE_VIEW

MODELLING_ROWS = f"""
SELECT DISTINCT tenancy_ref, tenancy_type, (tcy_actual_end_date IS NULL)::INT AS current_tenancy, disabled, at_risk_ind,
       gender, ethnic_origin, language, marital_status, nationality, relationship, has_garden, n_beds, had_hb, oap,
       successor_ind, sexual_orientation, tenure, housing_category, letting_type, total_months, percentage_in_arrears,
       max_consec_months, longterm_arrears_num, current_arrears_length, last_arrears_status
FROM ({WIDE_VIEW}) JOIN ({ARREARS_FEATURES}) USING (tenancy_ref)
"""
