"""DuckDB SQL equivalents of the queries in `preparation`, except those using PCA, which DuckDB cannot express."""

from assayflow.queries.inputs_sql import (
    ASSAYS_CTE,
    COMPLETE_CTE,
    cells,
    correlation,
    names,
    split,
)
from assayflow.sources.schema import CORE_DESCRIPTORS, DESCRIPTORS

_FEATURES = names(DESCRIPTORS, "feature")
_SPLIT_CELLS = f"sides AS {split('compounds')}, split_cells AS {cells('sides', DESCRIPTORS, 'row_id, is_test')}"

TEST_FLAGS = f"SELECT row_id, is_test FROM {split('compounds')}"

KFOLD_ASSIGNMENTS = f"""
SELECT row_id, ((row_number() OVER (ORDER BY digest) - 1) % 5)::INT AS fold FROM {split("compounds")} WHERE NOT is_test
"""

STRATIFIED_FOLD_ASSIGNMENTS = f"""
WITH {ASSAYS_CTE},
    labelled AS (
        SELECT row_id, (cc50 / ic50 > 8)::INT AS label FROM assays WHERE isfinite(cc50) AND ic50 > 0 AND ic50 < 1001)
SELECT row_id, label, ((row_number() OVER (ORDER BY label, digest) - 1) % 5)::INT AS fold
FROM {split("labelled")} WHERE NOT is_test
"""

IMPUTED_CELLS = f"""
WITH {_SPLIT_CELLS}, fills AS (SELECT column_name, median(v) AS filled FROM split_cells WHERE NOT is_test GROUP BY ALL)
SELECT row_id, column_name AS feature, is_test, filled
FROM split_cells JOIN fills USING (column_name) WHERE v IS NULL AND filled IS NOT NULL
"""

_SCALED_COLUMNS = ", ".join(
    f"max((v - centre) / if(spread = 0, 1, spread)) FILTER (column_name = '{name}') AS {name}"
    for name in CORE_DESCRIPTORS
)

SCALED_CORE_DESCRIPTORS = f"""
WITH {_SPLIT_CELLS},
    scales AS (
        SELECT column_name, median(v) AS centre, quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS spread
        FROM split_cells WHERE NOT is_test GROUP BY ALL)
SELECT row_id, is_test, {_SCALED_COLUMNS} FROM split_cells JOIN scales USING (column_name) GROUP BY ALL
"""

TRAINING_VARIANCES = f"""
WITH {_SPLIT_CELLS}
SELECT feature, count(v) AS n, var_pop(v) AS pop_variance, coalesce(var_pop(v) > 0.01, false) AS kept
FROM {_FEATURES} LEFT JOIN (SELECT * FROM split_cells WHERE NOT is_test) USING (pos) GROUP BY feature
"""

HIGHLY_CORRELATED_DESCRIPTORS = f"""
WITH {_SPLIT_CELLS}, present AS (SELECT * FROM split_cells WHERE NOT is_test AND v IS NOT NULL),
    pairs AS (
        SELECT b.pos, a.pos AS earlier, any_value(a.column_name) AS earlier_name,
               CASE WHEN min(a.v) < max(a.v) AND min(b.v) < max(b.v) THEN abs(corr(a.v, b.v)) END AS abs_r
        FROM present a JOIN present b USING (row_id) WHERE a.pos < b.pos GROUP BY ALL)
SELECT feature, max(abs_r) AS max_abs_r, coalesce(max(abs_r) > 0.95, false) AS dropped,
       arg_min(earlier_name, earlier) FILTER (abs_r > 0.95) AS first_match
FROM {_FEATURES} LEFT JOIN pairs USING (pos) GROUP BY feature
"""

_TRAINING_CELLS = f"""{COMPLETE_CTE},
    usable AS (SELECT * FROM complete WHERE ic50 > 0 AND ic50 < 1001),
    training AS (SELECT * FROM {split("usable")} WHERE NOT is_test),
    training_cells AS {cells("training", DESCRIPTORS, "ic50, cc50")}"""

_SCORE_RANK = "row_number() OVER (ORDER BY printf('%.8e', score)::DOUBLE DESC NULLS LAST, pos DESC)::INT"

REGRESSION_F_RANKING = f"""
WITH {_TRAINING_CELLS},
    fits AS (
        SELECT pos, count(*) AS m, pow({correlation("v", "ln(1 + ic50)")}, 2) AS r2 FROM training_cells GROUP BY pos),
    scores AS (SELECT pos, (m - 2) * r2 / (1 - r2) AS score FROM fits WHERE m >= 3)
SELECT feature, score, {_SCORE_RANK} AS place, place <= 20 AS selected FROM {_FEATURES} LEFT JOIN scores USING (pos)
"""

ANOVA_F_RANKING = f"""
WITH {_TRAINING_CELLS},
    centred AS (
        SELECT pos, v, cc50 / ic50 > 8 AS class, avg(v) OVER (PARTITION BY pos) AS overall,
               avg(v) OVER (PARTITION BY pos, cc50 / ic50 > 8) AS own
        FROM training_cells),
    scores AS (
        SELECT pos, (count(*) - 2) * sum(pow(own - overall, 2)) / sum(pow(v - own, 2)) AS score
        FROM centred GROUP BY pos HAVING count(*) >= 3 AND min(v) < max(v) AND count(DISTINCT class) = 2),
    places AS (SELECT feature, score, {_SCORE_RANK} AS place FROM {_FEATURES} LEFT JOIN scores USING (pos))
SELECT feature, score, CASE WHEN place <= 10 THEN 10 WHEN place <= 20 THEN 20 WHEN place <= 50 THEN 50 END AS kept_at
FROM places
"""

MUTUAL_INFORMATION_RANKING = f"""
WITH {_TRAINING_CELLS},
    binned AS (
        SELECT pos, count(*) OVER (PARTITION BY pos) AS m,
               10 * (rank() OVER (PARTITION BY pos ORDER BY v) - 1) // m AS x,
               10 * (rank() OVER (PARTITION BY pos ORDER BY cc50 / (ic50 + 1e-8)) - 1) // m AS y
        FROM training_cells),
    joint AS (
        SELECT pos, m, count(*) AS n, sum(count(*)) OVER (PARTITION BY pos, x) AS nx,
               sum(count(*)) OVER (PARTITION BY pos, y) AS ny
        FROM binned GROUP BY pos, m, x, y),
    scores AS (
        SELECT pos, feature, coalesce(sum(n / m * ln(n * m / (nx * ny))), 0) AS score
        FROM {_FEATURES} LEFT JOIN joint USING (pos) GROUP BY ALL)
SELECT feature, score, {_SCORE_RANK} AS place, place <= 20 AS selected FROM scores
"""
