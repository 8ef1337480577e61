"""Batch DuckDB SQL equivalents of the streaming queries in `streams`."""

from assayflow.queries.evaluation_sql import (
    CLASSES_CTE,
    ERRORS_CTE,
    regression_metrics_sql,
)
from assayflow.queries.inputs_sql import cells, log1p
from assayflow.sources.schema import DESCRIPTORS

VALID_EXPORT_LINES = rf"""
WITH lines AS (
        SELECT line_id, regexp_extract_all(line_text || ',', '(\s*"(?:[^"]|"")*"\s*|[^,]*),', 1) AS fields
        FROM export_lines WHERE line_no != 1 AND len(fields) = 214),
    texts AS (
        SELECT line_id, field_no, trim(regexp_replace(trim(field), '^"(.*)"$', '\1')) AS field
        FROM (SELECT line_id, generate_subscripts(fields, 1) - 1 AS field_no, unnest(fields) AS field FROM lines)),
    numbers AS (
        SELECT line_id, field_no, try_cast(field AS DOUBLE) AS v FROM texts
        WHERE field_no > 0 AND regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(v)),
    measured AS (
        SELECT line_id, max(v) FILTER (field_no = 1) AS ic50, max(v) FILTER (field_no = 2) AS cc50, cc50 / ic50 AS si
        FROM numbers GROUP BY line_id HAVING count(*) = 213)
SELECT *, {log1p("ic50")} AS log_ic50, {log1p("cc50")} AS log_cc50, {log1p("si")} AS log_si, (si > 8)::INT AS si_gt8
FROM measured WHERE ic50 != 0 AND ic50 < 1001 AND si < 1001
"""

SUBMITTED_DESCRIPTOR_STATISTICS = f"""
SELECT column_name AS feature, count(v) AS n, count(*) - count(v) AS n_missing, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min_value, max(v) AS max_value
FROM {cells("screening_compounds", DESCRIPTORS, "candidate_id")} GROUP BY column_name
"""

DAILY_ERRORS = f"""
WITH {ERRORS_CTE}, dated AS (SELECT *, scored_at::DATE AS day FROM errors WHERE scored_at IS NOT NULL)
{regression_metrics_sql("dated", "run_id, day")}
"""

DAILY_CONFUSION_COUNTS = f"""
WITH {CLASSES_CTE}
SELECT run_id, scored_at::DATE AS day,
       count(*) FILTER (actual_class = 1 AND predicted_class = 1) AS tp,
       count(*) FILTER (actual_class = 1 AND predicted_class = 0) AS fn,
       count(*) FILTER (actual_class = 0 AND predicted_class = 1) AS fp,
       count(*) FILTER (actual_class = 0 AND predicted_class = 0) AS tn,
       avg((actual_class = predicted_class)::INT) AS accuracy
FROM classes WHERE scored_at IS NOT NULL GROUP BY ALL
"""
