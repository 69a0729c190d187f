"""DuckDB SQL equivalents of the ``occupancy`` plans."""

from hearthline.plans.households_sql import HOUSEHOLD_STAYS

CLOSED_STAYS = f"""
SELECT * REPLACE (coalesce(move_out_date, DATE '2018-04-20') AS move_out_date)
FROM ({HOUSEHOLD_STAYS}) WHERE tcy_refno IS NOT NULL
"""

HOUSEHOLD_SIZE_TIMELINE = f"""
WITH stays AS ({CLOSED_STAYS}),
turns AS (SELECT DISTINCT tcy_refno, unnest([move_in_date + 1, move_out_date]) AS turn FROM stays),
sizes AS (
    SELECT t.tcy_refno, turn, count(DISTINCT person_ref) AS n_residents
    FROM turns t LEFT JOIN stays s ON s.tcy_refno = t.tcy_refno AND move_in_date < turn AND turn < move_out_date
    GROUP BY ALL),
changes AS (
    SELECT * FROM sizes
    QUALIFY n_residents IS DISTINCT FROM lag(n_residents) OVER (PARTITION BY tcy_refno ORDER BY turn))
SELECT tcy_refno, turn AS first_day, lead(turn) OVER (PARTITION BY tcy_refno ORDER BY turn) - 1 AS last_day, n_residents
FROM changes QUALIFY n_residents > 0
"""

RESIDENT_CENSUS = f"""
WITH dates AS (
    SELECT unnest(generate_series(DATE '2011-01-01', DATE '2018-04-01', INTERVAL 1 MONTH))::DATE AS census_date),
residents AS (
    SELECT DISTINCT census_date, tcy_refno, person_ref, (census_date - date_of_birth) / 365.25::DOUBLE AS age
    FROM dates LEFT JOIN ({CLOSED_STAYS}) ON move_in_date < census_date AND census_date < move_out_date)
SELECT census_date, count(DISTINCT tcy_refno) AS n_households, count(*) FILTER (age < 18) AS num_children,
       count(*) FILTER (age >= 18) AS num_adults, count(*) FILTER (age > 65) AS num_oaps,
       avg(age) FILTER (age >= 18) AS avg_adult_age
FROM residents GROUP BY census_date
"""

OVERLAPPING_RESIDENCES = f"""
WITH stays AS ({CLOSED_STAYS}),
pairs AS (
    SELECT a.person_ref, a.tcy_refno AS tenancy_a, b.tcy_refno AS tenancy_b,
           greatest(a.move_in_date, b.move_in_date) AS both_in, least(a.move_out_date, b.move_out_date) AS one_out
    FROM stays a JOIN stays b ON a.person_ref = b.person_ref AND a.tcy_refno < b.tcy_refno),
days AS (
    SELECT DISTINCT person_ref, tenancy_a, tenancy_b, both_in + unnest(range(1, one_out - both_in))::INT AS shared
    FROM pairs)
SELECT person_ref, tenancy_a, tenancy_b, min(shared) AS first_day, max(shared) AS last_day, count(*) AS shared_days
FROM days GROUP BY ALL
"""

TENANCY_COMPONENTS = """
WITH RECURSIVE links AS (
    SELECT DISTINCT a.tcy_refno AS here, b.tcy_refno AS there
    FROM household_persons a JOIN household_persons b ON a.person_ref = b.person_ref AND a.tcy_refno <> b.tcy_refno),
reach AS (
    SELECT tcy_refno, tcy_refno AS reached FROM household_persons WHERE tcy_refno IS NOT NULL
    UNION
    SELECT tcy_refno, there FROM reach JOIN links ON here = reached)
SELECT tcy_refno, min(reached) AS group_ref, count(*) AS group_size FROM reach GROUP BY tcy_refno
"""
