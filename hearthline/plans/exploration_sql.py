"""DuckDB SQL equivalents of the ``exploration`` queries."""

NUMERIC_INPUTS = """current_tenancy, has_garden, n_beds, had_hb, total_months, percentage_in_arrears,
    max_consec_months, longterm_arrears_num, current_arrears_length"""
_TEXT_FEATURES = """tenancy_type, gender, language, marital_status, nationality, relationship, oap, successor_ind,
    sexual_orientation, tenure, housing_category, letting_type"""

PREPARED_FEATURES = """
SELECT row_no, tenancy_ref,
       coalesce(tenancy_type, 'ND') AS tenancy_type,
       coalesce(current_tenancy, 0) AS current_tenancy,
       coalesce(gender, 'ND') AS gender,
       if(language NOT IN ('ENGLISH', 'ND'), 'NON-ENGLISH', coalesce(language, 'ND')) AS language,
       coalesce(marital_status, 'ND') AS marital_status,
       if(nationality NOT IN ('BRITISH', 'ND'), 'NON-BRITISH', coalesce(nationality, 'ND')) AS nationality,
       coalesce(relationship, 'ND') AS relationship,
       coalesce(has_garden, 0) AS has_garden,
       coalesce(n_beds, 0) AS n_beds,
       coalesce(had_hb, 0) AS had_hb,
       coalesce(oap, 'ND') AS oap,
       coalesce(successor_ind, 'ND') AS successor_ind,
       if(sexual_orientation <> 'ND', 'D', 'ND') AS sexual_orientation,
       coalesce(tenure, 'ND') AS tenure,
       if(housing_category NOT IN ('GN', 'ND'), 'NON-GN', coalesce(housing_category, 'ND')) AS housing_category,
       if(letting_type NOT IN ('F', 'ND'), 'NON-F', coalesce(letting_type, 'ND')) AS letting_type,
       coalesce(total_months, 0) AS total_months,
       coalesce(percentage_in_arrears, 0) AS percentage_in_arrears,
       coalesce(max_consec_months, 0) AS max_consec_months,
       coalesce(longterm_arrears_num, 0) AS longterm_arrears_num,
       coalesce(current_arrears_length, 0) AS current_arrears_length,
       if(disabled = 'Y' OR at_risk_ind = 'Y', 1, 0) AS disability,
       if(last_arrears_status IN (0, 1), last_arrears_status, NULL) AS label
FROM modelling_table
"""

FEATURE_CATEGORIES = f"""
SELECT row_no, current_tenancy, label, column_name, category
FROM ({PREPARED_FEATURES}) UNPIVOT (category FOR column_name IN ({_TEXT_FEATURES}))
"""

ACTIVE_INDICATORS = f"""
SELECT row_no, column_name || '_' || category AS feature, 1::DOUBLE AS value
FROM ({FEATURE_CATEGORIES}) QUALIFY category > min(category) OVER (PARTITION BY column_name)
"""

DESIGN_MATRIX = f"""
SELECT row_no, feature, value::DOUBLE AS value
FROM ({PREPARED_FEATURES}) UNPIVOT (value FOR feature IN ({NUMERIC_INPUTS}, disability)) WHERE value <> 0
UNION ALL {ACTIVE_INDICATORS}
"""

VOCABULARY_DRIFT = f"""
WITH counts AS (
    SELECT column_name, category, count(*) FILTER (current_tenancy <> 1) AS n_fitting,
           count(*) FILTER (current_tenancy = 1) AS n_scoring
    FROM ({FEATURE_CATEGORIES}) GROUP BY ALL)
SELECT *, n_fitting / nullif(sum(n_fitting) OVER (PARTITION BY column_name), 0) AS fitting_share,
       n_scoring / nullif(sum(n_scoring) OVER (PARTITION BY column_name), 0) AS scoring_share,
       if(n_fitting = 0, 'unseen', if(n_scoring = 0, 'absent', 'both')) AS status
FROM counts
"""

CATEGORY_RATES = f"""
SELECT column_name, category, count(*) AS n_rows, sum(label)::BIGINT AS n_in_arrears, avg(label) AS arrears_rate,
       avg(label) / (SELECT nullif(avg(label), 0) FROM ({PREPARED_FEATURES})) AS lift
FROM ({FEATURE_CATEGORIES}) WHERE label IS NOT NULL GROUP BY column_name, category
"""

NUMERIC_PROFILE = f"""
SELECT column_name, count(value) AS n_values, count(*) - count(value) AS n_null, avg(value) AS mean,
       stddev_samp(value) AS std, min(value) AS min_value, quantile_cont(value, 0.25) AS p25,
       quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM modelling_table UNPIVOT INCLUDE NULLS (value FOR column_name IN ({NUMERIC_INPUTS}, last_arrears_status))
GROUP BY column_name
"""

CATEGORICAL_PROFILE = f"""
WITH counts AS (
    SELECT column_name, coalesce(value, 'ND') AS category, count(*) AS n, count(value) AS known
    FROM modelling_table
    UNPIVOT INCLUDE NULLS (value FOR column_name IN ({_TEXT_FEATURES}, disabled, at_risk_ind, ethnic_origin))
    GROUP BY ALL)
SELECT column_name, sum(n)::BIGINT AS n_rows, sum(n - known)::BIGINT AS n_null, count(*) AS n_unique,
       first(category ORDER BY n DESC, category) AS top_value, max(n) AS top_count
FROM counts GROUP BY column_name
"""

ENCODED_CELLS = f"""
WITH categories AS ({FEATURE_CATEGORIES}),
vocabulary AS (
    FROM (SELECT DISTINCT column_name, category AS kept FROM categories)
    QUALIFY kept > min(kept) OVER (PARTITION BY column_name))
SELECT row_no, feature, value::DOUBLE AS value
FROM (SELECT m.*, disability, label FROM modelling_table m JOIN ({PREPARED_FEATURES}) USING (row_no))
UNPIVOT INCLUDE NULLS (value FOR feature IN ({NUMERIC_INPUTS}, disability, label))
UNION ALL
SELECT row_no, column_name || '_' || kept, (category = kept)::DOUBLE FROM categories JOIN vocabulary USING (column_name)
"""

MOMENTS_BY_LABEL = f"""
SELECT feature, label, count(*) AS n_rows, avg(coalesce(value, 0)) AS mean, var_pop(coalesce(value, 0)) AS variance
FROM ({ENCODED_CELLS}) JOIN ({PREPARED_FEATURES}) USING (row_no)
WHERE label IS NOT NULL AND feature <> 'label' GROUP BY ALL
"""

VARIANT_CORRELATIONS = f"""
WITH cells AS ({ENCODED_CELLS}),
variants AS (
    SELECT 'pairwise' AS variant, * FROM cells WHERE value IS NOT NULL
    UNION ALL
    SELECT 'zero_filled', row_no, feature, coalesce(value, 0) FROM cells)
SELECT variant, x.feature AS feature_x, y.feature AS feature_y, count(*) AS n_rows,
       CASE WHEN min(x.value) = max(x.value) OR min(y.value) = max(y.value) THEN NULL
            WHEN abs(corr(x.value, y.value)) < 1e-9 THEN 0 ELSE corr(x.value, y.value) END AS r
FROM variants x JOIN variants y USING (variant, row_no) WHERE x.feature < y.feature GROUP BY 1, 2, 3
"""

CORRELATION_MATRIX = (
    f"SELECT * EXCLUDE variant FROM ({VARIANT_CORRELATIONS}) WHERE variant = 'pairwise'"
)

STRONGEST_CORRELATIONS = f"""
SELECT variant,
       (row_number() OVER (PARTITION BY variant ORDER BY round(abs(r), 9) DESC, feature_x, feature_y))::INT
           AS pair_rank,
       feature_x, feature_y, abs(r) AS abs_r
FROM ({VARIANT_CORRELATIONS}) WHERE r IS NOT NULL QUALIFY pair_rank <= if(variant = 'pairwise', 100, 10)
"""
