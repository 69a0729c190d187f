"""DuckDB SQL equivalents of the ``households`` queries."""

HOUSEHOLD_STAYS = """
WITH members AS (
    SELECT *, least(hop_end_date, tcy_act_end_date) AS move_out_date,
           greatest(hop_start_date, tcy_act_start_date) AS arrival
    FROM household_persons JOIN parties USING (person_ref)
    WHERE hop_start_date < coalesce(tcy_act_end_date, 'infinity'::DATE) AND person_ref <> 277418
    QUALIFY bool_and(date_of_birth IS NOT NULL) OVER (PARTITION BY tcy_refno))
SELECT tcy_refno, hou_refno, tin_main_tenant_ind, greatest(arrival, date_of_birth) AS move_in_date, move_out_date,
       person_ref, date_of_birth, language, gender, nationality, disabled, oap, marital_status, ethnic_origin,
       at_risk_ind, sexual_orientation
FROM members
WHERE tcy_act_start_date IS NOT NULL AND (date_of_birth > arrival AND date_of_birth > move_out_date) IS NOT TRUE
"""

VALIDATED_ENTRIES = """
WITH entries AS (
    SELECT h.*, date_of_birth,
           CASE WHEN hop_start_date IS NULL THEN 'no_start'
                WHEN hop_start_date >= tcy_act_end_date THEN 'starts_after_end'
                WHEN h.person_ref IS NULL OR h.person_ref = 277418 THEN 'excluded_person'
                WHEN p.person_ref IS NULL THEN 'unknown_person' END AS own_fault
    FROM household_persons h LEFT JOIN parties p ON p.person_ref = h.person_ref)
SELECT *, CASE WHEN own_fault IS NOT NULL THEN own_fault
               WHEN bool_or(own_fault IS NULL AND date_of_birth IS NULL) OVER (PARTITION BY tcy_refno)
                   THEN 'tenancy_lacks_birth_date'
               WHEN tcy_act_start_date IS NULL THEN 'no_tenancy_start'
               WHEN date_of_birth > hop_start_date AND date_of_birth > tcy_act_start_date
                   AND (date_of_birth > hop_end_date OR date_of_birth > tcy_act_end_date)
                   THEN 'born_after_move_out' END AS reason
FROM entries
"""

REJECTED_ENTRIES = f"""
SELECT household_ref, tcy_refno, person_ref, hop_start_date, hop_end_date, reason
FROM ({VALIDATED_ENTRIES}) WHERE reason IS NOT NULL
"""

CLEANING_FUNNEL = f"""
WITH entries AS (
    SELECT *, CASE WHEN reason IN ('no_start', 'starts_after_end') THEN 0
                   WHEN reason = 'excluded_person' THEN 1
                   WHEN reason = 'unknown_person' THEN 2
                   WHEN reason = 'tenancy_lacks_birth_date' THEN 3
                   WHEN reason IS NOT NULL THEN 4 ELSE 5 END AS reached
    FROM ({VALIDATED_ENTRIES}))
SELECT stage::INT AS stage, count(reached) AS n_rows, count(DISTINCT tcy_refno) AS n_tenancies,
       count(DISTINCT person_ref) AS n_persons
FROM range(6) stages(stage) LEFT JOIN entries ON reached >= stage GROUP BY ALL
"""
