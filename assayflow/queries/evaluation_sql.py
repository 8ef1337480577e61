"""DuckDB SQL equivalents of the exact queries in `evaluation`."""

from assayflow.queries.inputs_sql import density, histogram

ERRORS_CTE = """errors AS (
    SELECT *, actual - predicted AS v FROM regression_scores WHERE isfinite(actual) AND isfinite(predicted))"""
CLASSES_CTE = "classes AS (SELECT * FROM classifier_scores WHERE actual_class IN (0, 1) AND predicted_class IN (0, 1))"


def regression_metrics_sql(errors_table: str, group_keys: str) -> str:
    """Build a query for regression metrics per group. Centring first keeps R-squared accurate for large values."""
    return f"""
    SELECT {group_keys}, count(*) AS n, avg(abs(v)) AS mae, avg(v * v) AS mse, sqrt(avg(v * v)) AS rmse,
           CASE WHEN count(*) < 2 THEN NULL WHEN min(actual) = max(actual) THEN (sum(v * v) = 0)::DOUBLE
                ELSE 1 - sum(v * v) / sum(centred * centred) END AS r2
    FROM (SELECT *, actual - avg(actual) OVER (PARTITION BY {group_keys}) AS centred FROM {errors_table}) GROUP BY {group_keys}"""


REGRESSION_METRICS_PER_RUN = (
    f"WITH {ERRORS_CTE} {regression_metrics_sql('errors', 'run_id')}"
)

RESIDUAL_POINTS = f"""
WITH {ERRORS_CTE}
SELECT run_id, sample_id, actual, predicted, v AS residual,
       min(least(actual, predicted)) OVER run AS axis_low, max(greatest(actual, predicted)) OVER run AS axis_high
FROM errors WINDOW run AS (PARTITION BY run_id)
"""

RESIDUAL_HISTOGRAMS = f"WITH {ERRORS_CTE}, {histogram('errors', 'run_id')}"

RESIDUAL_DENSITIES = f"WITH {ERRORS_CTE}, {density('errors', 'run_id')}"

METRICS_PER_CLASS = f"""
WITH {CLASSES_CTE},
    counts AS (
        SELECT run_id, class, count(*) FILTER (actual_class = class) AS support,
               count(*) FILTER (predicted_class = class) AS called,
               count(*) FILTER (actual_class = class AND predicted_class = class) AS correct,
               avg((actual_class = predicted_class)::INT) AS accuracy
        FROM (SELECT *, unnest([0, 1]) AS class FROM classes) GROUP BY ALL HAVING support + called > 0),
    measures AS (
        SELECT run_id, class::VARCHAR AS entry, coalesce(correct / nullif(called, 0), 0) AS "precision",
               coalesce(correct / nullif(support, 0), 0) AS recall,
               coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1, support, accuracy
        FROM counts)
SELECT * FROM measures
UNION ALL
SELECT run_id, 'macro', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT, max(accuracy)
FROM measures GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted', sum("precision" * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), sum(support)::BIGINT, max(accuracy)
FROM measures GROUP BY run_id
"""

CONFUSION_MATRICES = f"""
WITH {CLASSES_CTE},
    grid AS (
        SELECT run_id, unnest([0, 0, 1, 1]) AS actual_class, unnest([0, 1, 0, 1]) AS predicted_class
        FROM (SELECT DISTINCT run_id FROM classes))
SELECT run_id, actual_class, predicted_class, count(sample_id) AS n
FROM grid LEFT JOIN classes USING (run_id, actual_class, predicted_class) GROUP BY ALL
"""

_THRESHOLDS_CTE = """
    ties AS (
        SELECT run_id, probability AS threshold, count(*) FILTER (actual_class = 1) AS pos,
               count(*) FILTER (actual_class = 0) AS neg
        FROM classifier_scores WHERE actual_class IN (0, 1) AND isfinite(probability) GROUP BY ALL),
    thresholds AS (
        SELECT *, (sum(pos) OVER falling)::BIGINT AS tp, (sum(neg) OVER falling)::BIGINT AS fp,
               nullif(sum(pos) OVER run, 0) AS all_pos, nullif(sum(neg) OVER run, 0) AS all_neg,
               row_number() OVER falling > 1
                   AND pos = lead(pos) OVER falling AND neg = lead(neg) OVER falling AS redundant
        FROM ties WINDOW run AS (PARTITION BY run_id), falling AS (PARTITION BY run_id ORDER BY threshold DESC))"""

ROC_CURVES = f"""
WITH {_THRESHOLDS_CTE}
SELECT run_id, tp, fp, threshold, tp / all_pos AS tpr, fp / all_neg AS fpr FROM thresholds WHERE redundant IS NOT true
UNION ALL SELECT DISTINCT run_id, 0, 0, NULL, 0 / all_pos, 0 / all_neg FROM thresholds
"""

PRECISION_RECALL_CURVES = f"""
WITH {_THRESHOLDS_CTE}
SELECT run_id, tp + fp AS n_selected, threshold, tp / (tp + fp) AS "precision", coalesce(tp / all_pos, 1) AS recall
FROM thresholds
UNION ALL SELECT DISTINCT run_id, 0, NULL, 1, 0 FROM thresholds
"""

AREAS_UNDER_CURVES = f"""
WITH {_THRESHOLDS_CTE}
SELECT run_id, sum(pos + neg)::BIGINT AS n, sum(pos)::BIGINT AS n_positive,
       sum(pos * (all_neg - fp + neg / 2) / all_pos / all_neg) AS auc,
       coalesce(sum(pos / all_pos * tp / (tp + fp)), 0) AS avg_precision
FROM thresholds GROUP BY run_id
"""

RUNS_BY_SCORE = f"""
WITH {ERRORS_CTE}, {CLASSES_CTE},
    fits AS ({regression_metrics_sql("errors", "run_id")}),
    hits AS (
        SELECT run_id, count(*) AS n, avg((actual_class = predicted_class)::INT) AS accuracy FROM classes GROUP BY ALL),
    scored AS (
        SELECT run_id, task, model_name, coalesce(if(task IN ('ic50', 'cc50', 'si'), fits.n, hits.n), 0) AS n,
               if(task IN ('ic50', 'cc50', 'si'), r2, accuracy) AS score
        FROM model_runs LEFT JOIN fits USING (run_id) LEFT JOIN hits USING (run_id))
SELECT *, row_number() OVER (PARTITION BY task ORDER BY round(score, 9) DESC NULLS LAST, run_id)::INT AS place
FROM scored
"""
