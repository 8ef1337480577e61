"""Unpivot wide tables to long format so that one small aggregation covers hundreds of columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, posexplode_outer

from assayflow.functions import numeric
from assayflow.runtime import create_df_from_rows

POSITION = "position"
VALUE = "value"


def explode_array(
    df: DataFrame, array_expr: str, passthrough: Sequence[str] = ()
) -> DataFrame:
    """Explode an array expression into (*passthrough, position, value) rows. Missing values become null.

    The array is built in a separate projection. This gives the explode and downstream operators few
    input columns, which keeps them in whole-stage code generation however wide the table is.
    """
    projected_df = df.selectExpr(*passthrough, f"{array_expr} AS _cells")
    passthrough_columns = projected_df.columns[:-1]
    exploded_df = projected_df.select(
        *passthrough_columns, posexplode_outer("_cells").alias(POSITION, VALUE)
    )
    return exploded_df.withColumn(VALUE, expr(numeric.finite_or_default(VALUE)))


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], passthrough: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` into (*passthrough, position, value) rows. Missing values become null."""
    return explode_array(df, numeric.packed(columns), passthrough)


def complete_column_stats(
    stats_df: DataFrame,
    columns: Sequence[str],
    name_column: str = "column_name",
    zero: Sequence[str] = (),
) -> DataFrame:
    """Add column names to statistics with at most one row per `position`, and add rows for absent columns.

    In the added rows, the statistics listed in `zero` are 0 and the rest are null.
    """
    names_df = create_df_from_rows(
        stats_df.sparkSession,
        enumerate(columns),
        f"{POSITION} int, {name_column} string",
    )
    joined_df = names_df.join(broadcast(stats_df), POSITION, "left")
    return joined_df.fillna(0, subset=list(zero)) if zero else joined_df


def with_column_name(
    df: DataFrame, columns: Sequence[str], name_column: str = "column_name"
) -> DataFrame:
    """Replace `position` with the corresponding column name, placed first in the output."""
    names_df = create_df_from_rows(
        df.sparkSession, enumerate(columns), f"{POSITION} int, {name_column} string"
    )
    return df.join(broadcast(names_df), POSITION).select(
        name_column, *(name for name in df.columns if name != POSITION)
    )
