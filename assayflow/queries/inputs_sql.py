"""CTEs and SQL builders shared by the DuckDB queries."""

from assayflow.sources.schema import DESCRIPTORS, TARGETS

VALUE_COLUMNS = (*TARGETS, *DESCRIPTORS)


def all_finite(columns) -> str:
    return " AND ".join(f"isfinite({name}::DOUBLE)" for name in columns)


def cells(table: str, columns, id_columns: str = "row_id") -> str:
    """Build a subquery that unpivots `columns` to `id_columns`, `column_name`, `pos` and `v` (null if not finite)."""
    values = ", ".join(f"{name}::DOUBLE" for name in columns)
    return f"""(SELECT * REPLACE (if(isfinite(v), v, NULL) AS v) FROM (
        SELECT {id_columns}, unnest({list(columns)}) AS column_name, unnest(range({len(columns)})) AS pos,
               unnest([{values}]) AS v FROM {table}))"""


def names(columns, alias: str = "column_name") -> str:
    """Build a subquery that lists each column's name and position `pos`."""
    return f"(SELECT unnest({list(columns)}) AS {alias}, unnest(range({len(columns)})) AS pos)"


def split(table: str) -> str:
    """Build a train/test split subquery that adds the hash sort key `digest` and the `is_test` flag."""
    return f"""(SELECT *, md5('42:' || row_id) AS digest,
        row_number() OVER (ORDER BY md5('42:' || row_id)) <= ceil(0.3 * count(*) OVER ()) AS is_test FROM {table})"""


def log1p(value: str) -> str:
    return f"CASE WHEN {value} > -1 THEN ln(1 + {value}) END"


def correlation(x: str, y: str) -> str:
    """Build an expression for Pearson's r over pairwise-complete rows; null if either input is constant."""
    non_null_filter = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    return f"CASE WHEN min({x}) {non_null_filter} < max({x}) {non_null_filter} AND min({y}) {non_null_filter} < max({y}) {non_null_filter} THEN corr({x}, {y}) END"


ASSAYS_CTE = (
    "assays AS (SELECT * RENAME (ic50_mm AS ic50, cc50_mm AS cc50) FROM compounds)"
)

COMPLETE_CTE = f"{ASSAYS_CTE}, complete AS (SELECT * FROM assays WHERE {all_finite(VALUE_COLUMNS)})"

TRIMMED_CTE = f"""{COMPLETE_CTE},
    trim1 AS (SELECT * FROM complete WHERE ic50 <= (SELECT quantile_cont(ic50, 0.99) FROM complete)),
    trim2 AS (SELECT * FROM trim1 WHERE cc50 <= (SELECT quantile_cont(cc50, 0.99) FROM trim1)),
    trim3 AS (SELECT * FROM trim2 WHERE si <= (SELECT quantile_cont(si, 0.99) FROM trim2)),
    limited AS (SELECT * REPLACE (cc50 / ic50 AS si) FROM trim3 WHERE ic50 != 0 AND ic50 < 1000 AND cc50 / ic50 < 1000),
    trimmed AS (
        SELECT *, {log1p("ic50")} AS log_ic50, {log1p("cc50")} AS log_cc50, {log1p("si")} AS log_si FROM limited)"""

LABEL_COLUMNS = """(ic50 > median(ic50) OVER ())::INT AS ic50_median, (cc50 > median(cc50) OVER ())::INT AS cc50_median,
    (si > median(si) OVER ())::INT AS si_median, (si > 8)::INT AS si_gt8"""


def histogram(table: str, group_key: str) -> str:
    """Build the CTEs and SELECT for a 30-bin histogram of `v` per group."""
    return f"""
    ranges AS (
        SELECT {group_key}, min(v) - if(min(v) = max(v), 0.5, 0) AS lo, max(v) + if(min(v) = max(v), 0.5, 0) AS hi
        FROM {table} WHERE v IS NOT NULL GROUP BY ALL),
    counts AS (
        SELECT {group_key}, least(floor(30 * (v - lo) / (hi - lo)), 29)::INT AS bin, count(*) AS n
        FROM {table} JOIN ranges USING ({group_key}) WHERE v IS NOT NULL GROUP BY ALL)
    SELECT {group_key}, bin, lo + (hi - lo) * bin / 30 AS bin_low, lo + (hi - lo) * (bin + 1) / 30 AS bin_high,
           coalesce(n, 0) AS n
    FROM (SELECT *, unnest(range(30))::INT AS bin FROM ranges) LEFT JOIN counts USING ({group_key}, bin)"""


def density(table: str, group_key: str) -> str:
    """Build the CTEs and SELECT for a 200-point kernel density estimate of `v` per group."""
    return f"""
    shapes AS (
        SELECT {group_key}, min(v) AS lo, max(v) AS hi, stddev_samp(v) * pow(count(v), -0.2) AS h
        FROM {table} GROUP BY ALL HAVING min(v) < max(v)),
    grid AS (SELECT *, lo + (hi - lo) * point / 199 AS x FROM (SELECT *, unnest(range(200))::INT AS point FROM shapes))
    SELECT {group_key}, point, x, sum(exp(-0.5 * pow((x - v) / h, 2)) / (h * sqrt(2 * pi())) * (hi - lo) / 30) AS height
    FROM {table} JOIN grid USING ({group_key}) GROUP BY ALL"""
