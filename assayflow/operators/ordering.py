"""Ranks and running totals that never put a whole group in one task."""

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    first,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
)

SLICE = "_slice"
FEWEST_SLICES, MOST_SLICES = 32, 8192


def top_n_with_rank(
    df: DataFrame, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows in the given order, with their 1-based rank as `place`."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn("place", row_number().over(Window.orderBy(*order_by)))
    )


def compute_slice_boundaries(df: DataFrame, column: str) -> list[float]:
    """Return approximate quantiles that split a numeric column into similarly sized slices, a few per core."""
    num_slices = min(
        max(4 * df.sparkSession.sparkContext.defaultParallelism, FEWEST_SLICES),
        MOST_SLICES,
    )
    probabilities = [i / num_slices for i in range(1, num_slices)]
    return sorted(
        {
            boundary + 0.0
            for boundary in df.approxQuantile(column, probabilities, 0.25 / num_slices)
        }
    )


def add_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: str,
    value_columns: Sequence[str],
    boundaries: Sequence[float],
    descending: bool = False,
) -> DataFrame:
    """Add, for each value column, its `running_` total, its group's `total_` and the `next_` row's value.

    `order_by` must be a numeric column, finite and unique within a group. Windows run within the range slices
    defined by `boundaries`. Each slice gets one extra header row that carries the other slices' totals.
    """
    bucketizer = Bucketizer(
        splits=[-float("inf"), *(boundaries or [0.0]), float("inf")],
        inputCol="_at",
        outputCol=SLICE,
    )
    # Adding zero normalises -0.0 to 0.0, which the bucketizer would otherwise treat as distinct.
    sliced_df = bucketizer.transform(
        df.withColumn("_at", col(order_by).cast("double") + 0.0)
    ).drop("_at")
    sort_order, first_by = (desc, max_by) if descending else (asc, min_by)

    slice_totals_df = sliced_df.groupBy(*group_by, SLICE).agg(
        *(F.sum(column).alias(column) for column in value_columns),
        *(
            first_by(column, order_by).alias(f"_first_{column}")
            for column in value_columns
        ),
    )
    group_window = Window.partitionBy(*group_by)
    cross_slice_window = group_window.orderBy(sort_order(SLICE))
    headers_df = slice_totals_df.select(
        *group_by,
        SLICE,
        lit(True).alias("_is_head"),
        *(
            (F.sum(column).over(cross_slice_window) - col(column)).alias(
                f"running_{column}"
            )
            for column in value_columns
        ),
        *(
            F.sum(column).over(group_window).alias(f"total_{column}")
            for column in value_columns
        ),
        *(
            lead(f"_first_{column}").over(cross_slice_window).alias(f"next_{column}")
            for column in value_columns
        ),
    )

    slice_window = Window.partitionBy(*group_by, SLICE).orderBy(
        asc_nulls_last("_is_head"), sort_order(order_by)
    )
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = {}
    for column in value_columns:
        offset, total, next_value = (
            first(f"{prefix}_{column}").over(running_window)
            for prefix in ("running", "total", "next")
        )
        totals[f"running_{column}"] = offset + F.sum(column).over(running_window)
        totals[f"total_{column}"] = total
        totals[f"next_{column}"] = coalesce(lead(column).over(slice_window), next_value)
    combined_df = sliced_df.unionByName(headers_df, allowMissingColumns=True)
    return (
        combined_df.withColumns(totals)
        .where("_is_head IS NULL")
        .drop(SLICE, "_is_head")
    )


def with_row_index(df: DataFrame, order_by: str, name: str = "row_index") -> DataFrame:
    """Prepend a 0-based row index column, in ascending order of a unique numeric column."""
    counted_df = add_running_totals(
        df.withColumn("_one", lit(1)),
        [],
        order_by,
        ["_one"],
        compute_slice_boundaries(df, order_by),
    )
    return counted_df.select(
        (col("running__one") - 1).alias(name),
        *(df[f"`{column}`"] for column in df.columns),
    )
