"""DuckDB SQL equivalents of the ``events`` queries."""

from hearthline.plans.occupancy_sql import CLOSED_STAYS
from hearthline.plans.persons_sql import PERSON_INDICATOR_VALUES

PREPARED_EVENTS = """
SELECT *, source_file AS tenancy_type, coalesce(consec_months >= 6, false)::INT AS long_term_indicator,
       CASE WHEN regexp_full_match(dates_arrears[:10], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND dates_arrears >= '0001'
            THEN try_cast(dates_arrears[:10] AS DATE) END AS event_date
FROM arrears_events
"""

EVENT_DAYS = f"""
SELECT DISTINCT tenancy_ref, event_date FROM ({PREPARED_EVENTS}) WHERE tenancy_ref IS NOT NULL AND event_date IS NOT NULL
"""

EVENT_RESIDENTS = f"""
SELECT tenancy_ref, event_date, person_ref, move_in_date, move_out_date,
       (event_date - date_of_birth) / 365.25::DOUBLE AS age,
       max((tin_main_tenant_ind IS NOT DISTINCT FROM 'Y')::INT) OVER resident AS is_main_tenant
FROM ({EVENT_DAYS})
JOIN ({CLOSED_STAYS}) ON tcy_refno = tenancy_ref AND move_in_date < event_date AND event_date < move_out_date
WINDOW resident AS (PARTITION BY tenancy_ref, event_date, person_ref)
QUALIFY row_number() OVER (resident ORDER BY move_in_date, move_out_date) = 1
"""

EVENT_HOUSEHOLDS = f"""
WITH households AS (
    SELECT tenancy_ref, event_date,
           count(*) FILTER (age < 18) AS num_children,
           count(*) FILTER (age >= 18) AS num_adults,
           count(*) FILTER (age > 65) AS num_oaps,
           avg(age) FILTER (age >= 18) AS avg_adult_age,
           arg_max(age, person_ref) FILTER (is_main_tenant = 1) AS main_ten_age,
           sum(COLUMNS(indicators.* EXCLUDE person_ref))::BIGINT
    FROM ({EVENT_RESIDENTS}) JOIN ({PERSON_INDICATOR_VALUES}) indicators USING (person_ref)
    GROUP BY tenancy_ref, event_date)
SELECT tenancy_ref, event_date, consec_months, consec_weeks, opening_balance, tenancy_type, long_term_indicator,
       households.* EXCLUDE (tenancy_ref, event_date)
FROM ({PREPARED_EVENTS}) LEFT JOIN households USING (tenancy_ref, event_date)
"""

UNOCCUPIED_EVENTS = f"""
WITH stays AS ({CLOSED_STAYS})
SELECT source_file, row_no, tenancy_ref, event_date,
       CASE WHEN tenancy_ref IS NULL THEN 'no_tenancy_ref'
            WHEN event_date IS NULL THEN 'bad_date'
            WHEN NOT EXISTS (FROM household_persons WHERE tcy_refno = tenancy_ref) THEN 'tenancy_unknown'
            WHEN NOT EXISTS (FROM stays WHERE tcy_refno = tenancy_ref) THEN 'tenancy_cleaned_away'
            ELSE 'date_outside_stays' END AS reason
FROM ({PREPARED_EVENTS})
WHERE NOT EXISTS (FROM stays WHERE tcy_refno = tenancy_ref AND move_in_date < event_date AND event_date < move_out_date)
"""

LONG_TERM_RATES = f"""
SELECT tenancy_type, least(num_adults, 3)::INT AS adults, least(num_children, 3)::INT AS children,
       count(*) AS n_events, count(DISTINCT tenancy_ref) AS n_tenancies,
       count(*) FILTER (consec_months >= 6) AS n_long_term, avg(long_term_indicator) AS long_term_rate,
       avg(consec_months) AS mean_months
FROM ({EVENT_HOUSEHOLDS}) WHERE num_adults IS NOT NULL AND consec_months IS NOT NULL GROUP BY ALL
"""

BENEFIT_COVERAGE = f"""
WITH awards AS (
    SELECT tenancy_ref, h.* FROM (SELECT DISTINCT * FROM hb_history) h JOIN revenue_accounts USING (account_number)
    WHERE account_type = 'REN'),
pairs AS (
    SELECT *, event_date BETWEEN award_start_date AND coalesce(award_end_date, event_date) AS running
    FROM ({EVENT_DAYS}) LEFT JOIN awards USING (tenancy_ref))
SELECT tenancy_ref, event_date, (count(account_number) > 0)::INT AS had_hb, count(*) FILTER (running) AS n_awards,
       coalesce(sum(weekly_amount) FILTER (running), 0)::DECIMAL(22, 2) AS weekly_benefit
FROM pairs GROUP BY tenancy_ref, event_date
"""
