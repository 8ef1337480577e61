"""Statistics for histograms, density curves and box plots."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    count,
    expr,
    map_from_entries,
    posexplode_outer,
    struct,
)

from assayflow.functions import numeric
from assayflow.functions.columns import ROW_ID, quoted
from assayflow.operators.joins import join_group_summary
from assayflow.operators.profiling import quartile_table
from assayflow.operators.reshaping import (
    POSITION,
    VALUE,
    unpivot_columns,
    with_column_name,
)

BINS = 30
CURVE_POINTS = 200
WHISKER_IQR_FACTOR = 1.5

# Beyond this many bandwidths the Gaussian kernel is below 1e-36, which is negligible at any table size.
KERNEL_CUTOFF = 13


def _select_finite_values(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    return df.selectExpr(*by, f"double({quoted(column)}) AS {VALUE}").where(
        numeric.is_finite(VALUE)
    )


def _fill_missing_steps(
    sums: DataFrame, keys: Sequence[str], step_col: str, value_col: str, n_steps: int
) -> DataFrame:
    """Zero-fill each group so that it has a row for every step from 0 to `n_steps` - 1."""
    by_step = map_from_entries(collect_list(struct(step_col, value_col))).alias(
        "by_step"
    )
    return (
        sums.groupBy(*keys)
        .agg(by_step)
        .selectExpr(
            *keys,
            f"transform(sequence(0, {n_steps - 1}), at -> coalesce(by_step[at], 0)) AS amounts",
        )
        .select(*keys, posexplode_outer("amounts").alias(step_col, value_col))
    )


def histogram(
    df: DataFrame, column: str, by: Sequence[str] = (), bins: int = BINS
) -> DataFrame:
    """Count values in equal-width bins between each group's minimum and maximum: (*by, bin, bin_low, bin_high, n).

    The last bin includes its upper edge, and empty bins are kept. A constant group gets a range of width 1 around it.
    """
    values = _select_finite_values(df, column, by)
    padding = f"if(min({VALUE}) = max({VALUE}), 0.5D, 0D)"
    ranges = values.groupBy(*by).agg(
        expr(f"min({VALUE}) - {padding} AS low"),
        expr(f"max({VALUE}) + {padding} AS high"),
    )
    keys = [*by, "low", "high"]
    counts = (
        join_group_summary(values, ranges, by)
        .groupBy(
            *keys,
            expr(
                f"int(least(try_divide({bins} * ({VALUE} - low), high - low), {bins - 1})) AS bin"
            ),
        )
        .agg(count("*").alias("n"))
    )
    return _fill_missing_steps(counts, keys, "bin", "n", bins).selectExpr(
        *by,
        "bin",
        f"low + (high - low) * bin / {bins} AS bin_low",
        f"low + (high - low) * (bin + 1) / {bins} AS bin_high",
        "n",
    )


def kernel_density(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    bins: int = BINS,
    n_points: int = CURVE_POINTS,
) -> DataFrame:
    """Compute a Gaussian kernel density estimate per group, scaled to overlay its histogram: (*by, point, x, height).

    The bandwidth follows Scott's rule, and groups with one distinct value produce no rows. Each value contributes
    only to the grid points within the kernel cutoff, and there are fewer of those as its group grows.
    """
    values = _select_finite_values(df, column, by)
    kde_params = (
        values.groupBy(*by)
        .agg(
            F.min(VALUE).alias("low"),
            expr(f"max({VALUE}) - min({VALUE}) AS span"),
            expr(f"stddev_samp({VALUE}) * pow(count(*), -0.2D) AS bandwidth"),
        )
        .where("span > 0 AND bandwidth > 0")
    )
    max_idx = n_points - 1
    x = f"low + span * point / {max_idx}"
    first_point = f"int(greatest(({VALUE} - low - {KERNEL_CUTOFF} * bandwidth) / span * {max_idx}, 0))"
    last_point = f"int(least(({VALUE} - low + {KERNEL_CUTOFF} * bandwidth) / span * {max_idx}, {max_idx}))"
    keys = [*by, "low", "span", "bandwidth"]
    sums = (
        join_group_summary(values, kde_params, by)
        .selectExpr(
            *keys, VALUE, f"explode(sequence({first_point}, {last_point})) AS point"
        )
        .groupBy(*keys, "point")
        .agg(expr(f"sum(exp(-0.5D * pow(({x} - {VALUE}) / bandwidth, 2))) AS mass"))
    )
    scale = f"span / {bins} / (bandwidth * {numeric.literal(math.sqrt(2 * math.pi))})"
    return _fill_missing_steps(sums, keys, "point", "mass", n_points).selectExpr(
        *by, "point", f"{x} AS x", f"mass * {scale} AS height"
    )


def column_histograms(
    df: DataFrame, columns: Sequence[str], bins: int = BINS
) -> DataFrame:
    """Compute a histogram for each column: (column_name, bin, bin_low, bin_high, n)."""
    return with_column_name(
        histogram(unpivot_columns(df, columns), VALUE, [POSITION], bins), columns
    )


def column_densities(
    df: DataFrame, columns: Sequence[str], bins: int = BINS
) -> DataFrame:
    """Compute a density curve for each column: (column_name, point, x, height)."""
    return with_column_name(
        kernel_density(unpivot_columns(df, columns), VALUE, [POSITION], bins), columns
    )


def _flag_iqr_outliers(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Join each non-missing value to its column's quartiles, and set `side` to the IQR fence it falls outside, if any."""
    margin = f"{numeric.literal(WHISKER_IQR_FACTOR)} * (q3 - q1)"
    side = f"CASE WHEN {VALUE} < q1 - {margin} THEN 'low' WHEN {VALUE} > q3 + {margin} THEN 'high' END"
    values = unpivot_columns(df, columns, id_columns).where(f"{VALUE} IS NOT NULL")
    return values.join(broadcast(quartile_table(df, columns)), POSITION).withColumn(
        "side", expr(side)
    )


def box_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute box plot statistics, with whiskers at the most extreme values within 1.5 IQR of the box.

    Columns: column_name, n, q1, q2, q3, whisker_low, whisker_high, n_outliers.
    """
    inlier_value = f"if(side IS NULL, {VALUE}, NULL)"
    statistics = (
        "count(*) AS n",
        *(f"min({quartile}) AS {quartile}" for quartile in ("q1", "q2", "q3")),
        f"least(min({inlier_value}), min(q1)) AS whisker_low",
        f"greatest(max({inlier_value}), min(q3)) AS whisker_high",
        "count(side) AS n_outliers",
    )
    return with_column_name(
        _flag_iqr_outliers(df, columns).groupBy(POSITION).agg(*map(expr, statistics)),
        columns,
    )


def box_outliers(df: DataFrame, columns: Sequence[str], key: str = ROW_ID) -> DataFrame:
    """Return the values outside the whiskers of each column's box plot: (column_name, key, measured, side)."""
    outliers = _flag_iqr_outliers(df, columns, [key]).where("side IS NOT NULL")
    return with_column_name(
        outliers.selectExpr(POSITION, key, f"{VALUE} AS measured", "side"), columns
    )
