"""Brute-force DuckDB SQL equivalents of the k-nearest neighbours queries in `models`."""

from assayflow.queries.inputs_sql import ASSAYS_CTE, all_finite, split
from assayflow.sources.schema import BULK_PROPERTIES

_SCALED_FEATURES = ", ".join(
    f"""({name} - (SELECT median({name}) FROM training))
        / (SELECT coalesce(nullif(quantile_cont({name}, 0.75) - quantile_cont({name}, 0.25), 0), 1) FROM training)"""
    for name in BULK_PROPERTIES
)
_COORDINATE_DIFFS = [
    f"(test.x[{i}] - known.x[{i}])" for i in range(1, len(BULK_PROPERTIES) + 1)
]
_DISTANCES = {
    "manhattan": " + ".join(f"abs{diff}" for diff in _COORDINATE_DIFFS),
    "euclidean": "sqrt("
    + " + ".join(f"{diff} * {diff}" for diff in _COORDINATE_DIFFS)
    + ")",
}


def _points(label_expr: str, finite_columns) -> str:
    return f"""{ASSAYS_CTE},
    usable AS (SELECT *, {label_expr} AS actual FROM assays WHERE {all_finite(finite_columns)} AND ic50 > 0 AND ic50 < 1001),
    sides AS {split("usable")}, training AS (SELECT * FROM sides WHERE NOT is_test),
    points AS (SELECT row_id, is_test, actual, [{_SCALED_FEATURES}] AS x FROM sides)"""


def _knn_votes_sql(metric: str) -> str:
    return f"""
    SELECT test.row_id, '{metric}' AS metric, test.actual, avg(vote) AS uniform,
           if(min(d) = 0, avg(vote) FILTER (d = 0), sum(vote / d) / sum(1 / d)) AS distance
    FROM points test, LATERAL (
        SELECT known.actual AS vote, {_DISTANCES[metric]} AS d FROM points known
        WHERE NOT known.is_test ORDER BY d, known.row_id LIMIT 5)
    WHERE test.is_test GROUP BY ALL"""


KNN_REGRESSION_PREDICTIONS = f"""
WITH {_points("ln(1 + ic50)", BULK_PROPERTIES)}
SELECT row_id, actual, uniform AS predicted_uniform, distance AS predicted_weighted FROM ({_knn_votes_sql("euclidean")})
"""

KNN_CLASSIFICATION_PREDICTIONS = f"""
WITH {_points("(cc50 / ic50 > 8)::INT", (*BULK_PROPERTIES, "cc50"))},
    votes AS ({_knn_votes_sql("manhattan")} UNION ALL {_knn_votes_sql("euclidean")})
SELECT row_id, metric, weights, actual, (probability > 0.5)::INT AS predicted, probability
FROM (UNPIVOT votes ON uniform, distance INTO NAME weights VALUE probability)
"""
