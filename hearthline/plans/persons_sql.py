"""DuckDB SQL equivalents of the ``persons`` plans."""

from hearthline.plans.households_sql import HOUSEHOLD_STAYS

PERSON_INDICATOR_VALUES = """
WITH conditions AS (
    SELECT person_ref,
           language = 'ENGLISH' AS lang_english,
           language <> 'ENGLISH' AS lang_not_english,
           language IS NULL AS lang_nan,
           gender = 'M' AS gender_m,
           gender = 'X' AS gender_x,
           gender IS NULL AS gender_nan,
           nationality = 'BRITISH' AS nationality_british,
           nationality <> 'BRITISH' AS nationality_not_british,
           nationality IS NULL AS nationality_nan,
           disabled = 'N' AND at_risk_ind = 'N' AS disability_n,
           disabled IS NULL OR at_risk_ind IS NULL AS disability_nd,
           disabled IS NOT NULL AND at_risk_ind IS NOT NULL AND 'Y' IN (disabled, at_risk_ind) AS disability_y,
           marital_status = 'MAR' AS marital_mar,
           marital_status = 'SING' AS marital_sing,
           marital_status NOT IN ('MAR', 'SING') AS marital_other,
           marital_status IS NULL AS marital_nan,
           ethnic_origin = '1' AS ethnicity_1,
           ethnic_origin = '12' AS ethnicity_12,
           ethnic_origin = '13' AS ethnicity_13,
           ethnic_origin NOT IN ('1', '12', '13') AS ethnicity_other,
           ethnic_origin IS NULL AS ethnicity_nan,
           at_risk_ind = 'Y' AS at_risk_y,
           at_risk_ind IS NULL AS at_risk_nan,
           sexual_orientation = 'HET' AS orientation_het,
           sexual_orientation IS DISTINCT FROM 'HET' AND marital_status IS NOT NULL AS orientation_not_het,
           sexual_orientation IS NULL AND marital_status IS NULL AS orientation_nan
    FROM parties)
SELECT person_ref, (COLUMNS(* EXCLUDE person_ref) IS TRUE)::INT FROM conditions
"""

ENCODED_STAYS = f"""
SELECT tcy_refno, hou_refno, tin_main_tenant_ind, move_in_date, move_out_date, person_ref, date_of_birth,
       indicators.* EXCLUDE person_ref
FROM ({HOUSEHOLD_STAYS}) JOIN ({PERSON_INDICATOR_VALUES}) indicators USING (person_ref)
"""
