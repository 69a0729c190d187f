"""DuckDB reference queries for the exact (non-approximate) jobs in ``evaluation``."""

from hearthline.plans.exploration_sql import NUMERIC_INPUTS

RULE_PREDICTIONS = """
SELECT *, last_arrears_status AS label, if(percentage_in_arrears > 50, 1, 0) AS prediction
FROM modelling_table WHERE last_arrears_status IN (0, 1)
"""

STRATIFIED_FOLDS = f"""
SELECT row_no, label,
       (10 * (row_number() OVER (PARTITION BY label ORDER BY row_no) - 1) // count(*) OVER (PARTITION BY label))::INT
           AS fold
FROM ({RULE_PREDICTIONS})
"""

CONFUSION_MATRIX = f"""
SELECT label, prediction, count(row_no) AS n_rows,
       count(row_no) / nullif(sum(count(row_no)) OVER (PARTITION BY label), 0) AS share_of_label
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(label, prediction)
LEFT JOIN ({RULE_PREDICTIONS}) USING (label, prediction) GROUP BY label, prediction
"""

CLASSIFICATION_REPORT = f"""
WITH counts AS (
    SELECT class, count(*) FILTER (label = class AND prediction = class) AS hits,
           count(*) FILTER (prediction = class) AS flagged, count(*) FILTER (label = class) AS support
    FROM range(2) classes(class) LEFT JOIN ({RULE_PREDICTIONS}) ON class IN (label, prediction) GROUP BY class),
classes AS (
    SELECT *, hits / greatest(flagged, 1) AS p, hits / greatest(support, 1) AS r,
           if(p + r = 0, 0, 2 * p * r / (p + r)) AS f, support / greatest(sum(support) OVER (), 1) AS weight
    FROM counts)
SELECT class::VARCHAR AS line, p AS precision, r AS recall, f AS f1, support FROM classes
UNION ALL SELECT 'accuracy', NULL, NULL, sum(hits) / greatest(sum(support), 1), sum(support)::BIGINT FROM classes
UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes
UNION ALL SELECT 'weighted avg', sum(p * weight), sum(r * weight), sum(f * weight), sum(support)::BIGINT FROM classes
"""

GROUP_ERROR_RATES = f"""
SELECT column_name, coalesce(code, 'ND') AS category, count(*) AS n_rows, avg(prediction) AS flagged_rate,
       avg(prediction) FILTER (label = 0) AS false_positive_rate,
       avg(1 - prediction) FILTER (label = 1) AS false_negative_rate
FROM ({RULE_PREDICTIONS})
UNPIVOT INCLUDE NULLS (code FOR column_name IN (gender, ethnic_origin, nationality, disabled, sexual_orientation))
GROUP BY ALL
"""

ROC_POINTS = f"""
SELECT DISTINCT percentage_in_arrears AS threshold,
       (sum(label) OVER downward)::BIGINT AS true_positives, (sum(1 - label) OVER downward)::BIGINT AS false_positives,
       true_positives / nullif(sum(label) OVER (), 0) AS tpr, false_positives / nullif(sum(1 - label) OVER (), 0) AS fpr
FROM ({RULE_PREDICTIONS}) WHERE percentage_in_arrears IS NOT NULL
WINDOW downward AS (ORDER BY percentage_in_arrears DESC)
"""

PRECISION_RECALL_POINTS = """
SELECT DISTINCT opening_balance AS threshold, count(*) OVER downward AS n_flagged,
       count(*) FILTER (consec_months >= 6) OVER downward AS true_positives, true_positives / n_flagged AS precision,
       true_positives / nullif(count(*) FILTER (consec_months >= 6) OVER (), 0) AS recall
FROM arrears_events WHERE consec_months IS NOT NULL AND opening_balance IS NOT NULL
WINDOW downward AS (ORDER BY opening_balance DESC)
"""

_MID_RANK = "rank() OVER (PARTITION BY feature ORDER BY score) + (count(*) OVER (PARTITION BY feature, score) - 1) / 2"
_RANK_SUM_AUC = "(sum(mid_rank * label) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0)"

COLUMN_AUCS = f"""
WITH ranked AS (
    SELECT feature, if(score IS NULL, NULL, label) AS label, {_MID_RANK} AS mid_rank
    FROM ({RULE_PREDICTIONS}) UNPIVOT INCLUDE NULLS (score FOR feature IN ({NUMERIC_INPUTS})))
SELECT feature, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
       {_RANK_SUM_AUC} AS auc
FROM ranked GROUP BY feature
"""

RULE_COMPARISON = f"""
WITH scores AS (
    SELECT feature, label, coalesce(value, 0) AS score
    FROM ({RULE_PREDICTIONS}) UNPIVOT INCLUDE NULLS (
        value FOR feature IN (percentage_in_arrears, current_arrears_length, max_consec_months, longterm_arrears_num))),
ranked AS (
    SELECT *, {_MID_RANK} AS mid_rank,
           CASE feature WHEN 'percentage_in_arrears' THEN score > 50 WHEN 'current_arrears_length' THEN score >= 1
                        WHEN 'max_consec_months' THEN score >= 6 ELSE score >= 2 END::INT AS flagged
    FROM scores),
shares AS (
    SELECT feature AS rule_name, avg((label = flagged)::INT) AS accuracy,
           avg(label) * 2 * sum(label * flagged) / greatest(sum(label + flagged), 1)
               + avg(1 - label) * 2 * sum((1 - label) * (1 - flagged)) / greatest(sum(2 - label - flagged), 1)
               AS weighted_f1,
           {_RANK_SUM_AUC} AS auc
    FROM ranked GROUP BY feature),
percents AS (SELECT rule_name, round_even(round(1000 * COLUMNS(* EXCLUDE rule_name), 9), 0) / 10 FROM shares)
SELECT *, (row_number() OVER (ORDER BY auc DESC, rule_name))::INT AS rule_rank FROM percents
"""
