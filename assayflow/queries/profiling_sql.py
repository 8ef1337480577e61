"""DuckDB SQL equivalents of the queries in `profiling`."""

from assayflow.queries.inputs_sql import (
    ASSAYS_CTE,
    COMPLETE_CTE,
    LABEL_COLUMNS,
    TRIMMED_CTE,
    VALUE_COLUMNS,
    cells,
    correlation,
    density,
    histogram,
    names,
)
from assayflow.sources.schema import DESCRIPTORS, EXPORT_FIELDS, LOG_TARGETS, TARGETS

_ALL_CELLS = f"{ASSAYS_CTE}, all_cells AS {cells('assays', VALUE_COLUMNS)}"
_TARGET_CELLS = f"{COMPLETE_CTE}, target_cells AS {cells('complete', TARGETS)}"

_TARGET_CORRELATION_CTES = f"""{TRIMMED_CTE},
    measured AS (
        SELECT x.column_name AS feature, y.column_name AS target, count(y.v) AS n, {correlation("x.v", "y.v")} AS r
        FROM {cells("trimmed", DESCRIPTORS)} x JOIN {cells("trimmed", TARGETS + LOG_TARGETS)} y USING (row_id)
        GROUP BY ALL),
    by_target AS (
        SELECT feature, target, coalesce(n, 0) AS n, r
        FROM (SELECT feature, unnest({list(TARGETS + LOG_TARGETS)}) AS target FROM {names(DESCRIPTORS, "feature")})
        LEFT JOIN measured USING (feature, target))"""

DESCRIPTOR_TARGET_CORRELATIONS = (
    f"WITH {_TARGET_CORRELATION_CTES} SELECT * FROM by_target"
)

MOST_CORRELATED_DESCRIPTORS = f"""
WITH {_TARGET_CORRELATION_CTES}
SELECT target, row_number() OVER (PARTITION BY target ORDER BY round(abs(r), 9) DESC, feature)::INT AS place,
       feature, abs(r) AS abs_r
FROM by_target WHERE r IS NOT NULL QUALIFY place <= 10
"""

EXPORT_FIELD_TYPES = rf"""
WITH lines AS (
        SELECT regexp_extract_all(line_text || ',', '(\s*"(?:[^"]|"")*"\s*|[^,]*),', 1) AS fields FROM export_lines
        WHERE line_no != 1 AND trim(line_text) != '' AND len(fields) <= 214),
    texts AS (
        SELECT field_no, trim(regexp_replace(trim(field), '^"(.*)"$', '\1')) AS field
        FROM (SELECT generate_subscripts(fields, 1) - 1 AS field_no, unnest(fields) AS field FROM lines)),
    filled AS (
        SELECT *, regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                  AND coalesce(isfinite(try_cast(field AS DOUBLE)), false) AS is_number
        FROM texts WHERE lower(field) NOT IN ('', 'na', 'n/a', '#n/a', 'nan', 'null', 'none'))
SELECT pos::INT AS field_no, column_name,
       CASE WHEN NOT bool_and(is_number) THEN 'string' WHEN bool_and(regexp_full_match(field, '[+-]?\d+')) THEN 'long'
            ELSE 'double' END AS inferred_type,
       (SELECT count(*) FROM lines) AS n_rows, count(field) AS n_filled, count(*) FILTER (NOT is_number) AS n_text
FROM {names(EXPORT_FIELDS)} LEFT JOIN filled ON pos = filled.field_no GROUP BY pos, column_name
"""

INDEXED_RATINGS = """
SELECT row_number() OVER (ORDER BY entry_no) - 1 AS row_index, nullif(COLUMNS(* EXCLUDE entry_no), '')
FROM feature_applicability
"""

COLUMN_TYPES = f"""
WITH {ASSAYS_CTE}
SELECT pos::INT AS position, column_name, lower(column_type) AS data_type, count(*) AS n_rows, count(v) AS n_filled
FROM {cells("assays", ("row_id", *VALUE_COLUMNS, "compound_id"))}
JOIN (DESCRIBE SELECT * RENAME (ic50_mm AS ic50, cc50_mm AS cc50) FROM compounds) USING (column_name)
GROUP BY ALL
"""

COLUMN_STATISTICS = f"""
WITH {_ALL_CELLS}
SELECT column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS q2, quantile_cont(v, 0.75) AS q3, max(v) AS max_value
FROM {names(VALUE_COLUMNS)} LEFT JOIN all_cells USING (column_name) GROUP BY column_name
"""

MISSING_COUNTS_PER_COLUMN = f"""
WITH {_ALL_CELLS}
SELECT column_name, count(*) AS n_missing, row_number() OVER (ORDER BY count(*) DESC, column_name)::INT AS place
FROM all_cells WHERE v IS NULL GROUP BY column_name
"""

COLUMN_HISTOGRAMS = f"WITH {_ALL_CELLS}, {histogram('all_cells', 'column_name')}"

TARGET_DENSITIES = f"WITH {_TARGET_CELLS}, {density('target_cells', 'column_name')}"

_IQR_FENCE_CTES = f"""{_TARGET_CELLS},
    boxes AS (
        SELECT column_name, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS q2, quantile_cont(v, 0.75) AS q3
        FROM target_cells GROUP BY ALL),
    fenced AS (
        SELECT *, CASE WHEN v < q1 - 1.5 * (q3 - q1) THEN 'low' WHEN v > q3 + 1.5 * (q3 - q1) THEN 'high' END AS side
        FROM target_cells JOIN boxes USING (column_name))"""

TARGET_BOX_STATS = f"""
WITH {_IQR_FENCE_CTES}
SELECT column_name, count(*) AS n, q1, q2, q3, least(min(v) FILTER (side IS NULL), q1) AS whisker_low,
       greatest(max(v) FILTER (side IS NULL), q3) AS whisker_high, count(side) AS n_outliers
FROM fenced GROUP BY column_name, q1, q2, q3
"""

TARGET_OUTLIERS = f"WITH {_IQR_FENCE_CTES} SELECT column_name, row_id, v AS measured, side FROM fenced WHERE side IS NOT NULL"

PAIRWISE_CORRELATIONS = f"""
WITH {_ALL_CELLS}, present AS (SELECT * FROM all_cells WHERE v IS NOT NULL),
    measured AS (
        SELECT a.pos AS pos_a, b.pos AS pos_b, count(*) AS n,
               CASE WHEN min(a.v) < max(a.v) AND min(b.v) < max(b.v) THEN corr(a.v, b.v) END AS r
        FROM present a JOIN present b USING (row_id) WHERE a.pos <= b.pos GROUP BY ALL),
    pairs AS (
        SELECT col_a, pos AS own, unnest({list(VALUE_COLUMNS)}) AS col_b, unnest(range({len(VALUE_COLUMNS)})) AS other
        FROM {names(VALUE_COLUMNS, "col_a")})
SELECT col_a, col_b, coalesce(n, 0) AS n, r
FROM pairs LEFT JOIN measured ON pos_a = least(own, other) AND pos_b = greatest(own, other)
"""

ROWS_PER_CLASS = f"""
WITH {TRIMMED_CTE},
    labels AS (UNPIVOT (SELECT {LABEL_COLUMNS} FROM trimmed) ON COLUMNS(*) INTO NAME label_name VALUE label),
    classes AS (
        SELECT label_name, unnest([0, 1]) AS label
        FROM {names(("ic50_median", "cc50_median", "si_median", "si_gt8"), "label_name")})
SELECT label_name, label, count(labels.label) AS n FROM classes LEFT JOIN labels USING (label_name, label) GROUP BY ALL
"""
