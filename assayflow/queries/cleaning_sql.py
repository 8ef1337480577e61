"""DuckDB reference queries for the `cleaning` reports, except those that need PCA, which DuckDB SQL cannot express."""

from assayflow.queries.inputs_sql import (
    ASSAYS_CTE,
    COMPLETE_CTE,
    LABEL_COLUMNS,
    TRIMMED_CTE,
    VALUE_COLUMNS,
    all_finite,
    cells,
)
from assayflow.sources.schema import DESCRIPTORS, TARGETS

TARGETS_BELOW_CUTOFFS = f"""
WITH {ASSAYS_CTE},
    step0 AS (SELECT row_id, ic50, cc50, si FROM assays WHERE {all_finite(TARGETS)}),
    step1 AS (SELECT *, quantile_cont(ic50, 0.99) OVER () AS ic50_cutoff FROM step0 QUALIFY ic50 <= ic50_cutoff),
    step2 AS (SELECT *, quantile_cont(cc50, 0.99) OVER () AS cc50_cutoff FROM step1 QUALIFY cc50 <= cc50_cutoff)
SELECT *, quantile_cont(si, 0.99) OVER () AS si_cutoff FROM step2 QUALIFY si <= si_cutoff
"""

EXPLORATORY_TARGETS = f"WITH {TRIMMED_CTE} SELECT row_id, ic50, cc50, si, log_ic50, log_cc50, log_si FROM trimmed"

ROWS_PER_CLEANING_RULE = f"""
WITH {TRIMMED_CTE},
    derivable AS (
        SELECT ic50, cc50, cc50 / nullif(ic50, 0) AS si FROM complete
        WHERE least(molwt, labuteasa, tpsa, numrotatablebonds) >= 0 AND numhacceptors != -1 AND heavyatomcount != -1),
    steps(preset, step_no, rule_name, rows_out) AS (
        SELECT 'standard', 1, 'complete', count(*) FROM derivable
        UNION ALL SELECT 'standard', 2, 'ic50_limit', count(*) FROM derivable WHERE ic50 < 1001
        UNION ALL SELECT 'standard', 3, 'si_limit', count(*) FROM derivable WHERE ic50 < 1001 AND si < 1001
        UNION ALL SELECT 'strict', 1, 'complete', count(*) FROM derivable
        UNION ALL SELECT 'strict', 2, 'ic50_limit', count(*) FROM derivable WHERE ic50 < 400
        UNION ALL SELECT 'strict', 3, 'cc50_limit', count(*) FROM derivable WHERE ic50 < 400 AND cc50 < 1500
        UNION ALL SELECT 'strict', 4, 'si_limit', count(*) FROM derivable WHERE ic50 < 400 AND cc50 < 1500 AND si < 60
        UNION ALL SELECT 'exploratory', 1, 'complete', count(*) FROM complete
        UNION ALL SELECT 'exploratory', 2, 'ic50_trim', count(*) FROM trim1
        UNION ALL SELECT 'exploratory', 3, 'cc50_trim', count(*) FROM trim2
        UNION ALL SELECT 'exploratory', 4, 'si_trim', count(*) FROM trim3
        UNION ALL SELECT 'exploratory', 5, 'ic50_limit', count(*) FROM trim3 WHERE ic50 < 1000
        UNION ALL SELECT 'exploratory', 6, 'si_limit', count(*) FROM limited)
SELECT preset, step_no, rule_name,
       coalesce(lag(rows_out) OVER (PARTITION BY preset ORDER BY step_no), (SELECT count(*) FROM assays)) AS rows_in,
       rows_out
FROM steps
"""

_FILLED_COLUMNS = ", ".join(
    f"if(isfinite({name}::DOUBLE), {name}, median_of.{name})::DOUBLE AS {name}"
    for name in VALUE_COLUMNS
)
_MEDIANS = ", ".join(
    f"{name} := median({name}::DOUBLE) FILTER (isfinite({name}::DOUBLE))"
    for name in VALUE_COLUMNS
)

MEDIAN_FILLED_TABLE = f"""
WITH {ASSAYS_CTE}
SELECT row_id, {_FILLED_COLUMNS} FROM (SELECT *, (SELECT struct_pack({_MEDIANS}) FROM assays) AS median_of FROM assays)
"""

BINARY_LABELS = f"""
WITH {COMPLETE_CTE}
SELECT row_id, {LABEL_COLUMNS}
FROM (SELECT row_id, ic50, cc50, cc50 / ic50 AS si FROM complete WHERE ic50 != 0 AND ic50 < 1001 AND cc50 / ic50 < 1001)
"""

_FAMILY_STATISTICS = ", ".join(
    f"""coalesce(sum(v) FILTER (starts_with(column_name, '{prefix}')), 0) AS {prefix}_sum,
        stddev_samp(v) FILTER (starts_with(column_name, '{prefix}')) AS {prefix}_std"""
    for prefix in ("peoe_vsa", "slogp_vsa", "estate_vsa")
)

SURFACE_SUMS_AND_SPREADS = f"SELECT row_id, {_FAMILY_STATISTICS} FROM {cells('compounds', DESCRIPTORS)} GROUP BY row_id"
