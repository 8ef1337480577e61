"""Regression metrics and residual diagnostics. Rows with a missing `predicted` or `actual` are excluded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from assayflow.operators import distributions
from assayflow.operators.cleaning import drop_incomplete
from assayflow.operators.joins import join_group_summary

_MSE = "avg(residual * residual)"

# Single-pass variance loses precision when values have a large offset, so first subtract a multiple of 1,024
# common to the group. Any group with a range below 512 has one on at least one of the two staggered grids.
_VARIANCE = """CASE
    WHEN rint(min(actual) / 1024) = rint(max(actual) / 1024) THEN var_pop(actual - 1024 * rint(actual / 1024))
    WHEN rint(min(actual) / 1024 + 0.5D) = rint(max(actual) / 1024 + 0.5D)
        THEN var_pop(actual - 1024 * rint(actual / 1024 + 0.5D))
    ELSE var_pop(actual) END"""

_METRICS = (
    "count(*) AS n",
    "avg(abs(residual)) AS mae",
    f"{_MSE} AS mse",
    f"sqrt({_MSE}) AS rmse",
    f"""CASE WHEN count(*) < 2 THEN NULL WHEN min(actual) = max(actual) THEN double({_MSE} = 0)
             ELSE 1 - try_divide({_MSE}, {_VARIANCE}) END AS r2""",
)


def with_residuals(scores: DataFrame) -> DataFrame:
    """Drop incomplete rows and add `residual` = actual - predicted."""
    return drop_incomplete(scores, ["actual", "predicted"]).withColumn(
        "residual", expr("actual - predicted")
    )


def regression_metrics(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute (*by, n, mae, mse, rmse, r2) in a single mergeable aggregation, so `scores` may be a stream.

    R-squared is null for fewer than two rows. If `actual` is constant, it is 1 for perfect predictions, else 0.
    """
    return with_residuals(scores).groupBy(*by).agg(*map(expr, _METRICS))


def residual_points(
    scores: DataFrame, by: Sequence[str] = (), actual_only: bool = False
) -> DataFrame:
    """Add each row's residual and the range (`axis_low`, `axis_high`) of its group's identity line.

    The range covers the actual values and, unless `actual_only` is set, the predicted values.
    """
    points = with_residuals(scores)
    axis_cols = ("actual", "actual" if actual_only else "predicted")
    axis_limits = points.groupBy(*by).agg(
        F.min(least(*axis_cols)).alias("axis_low"),
        F.max(greatest(*axis_cols)).alias("axis_high"),
    )
    return join_group_summary(points, axis_limits, by)


def residual_histogram(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute a 30-bin histogram of each group's residuals."""
    return distributions.histogram(with_residuals(scores), "residual", by)


def residual_density(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute a kernel density estimate of each group's residuals, scaled to overlay the histogram."""
    return distributions.kernel_density(with_residuals(scores), "residual", by)
