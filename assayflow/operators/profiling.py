"""Per-column summary statistics for wide tables."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr
from pyspark.sql.types import NumericType

from assayflow.functions.columns import quoted, with_expressions
from assayflow.operators.ordering import top_n_with_rank
from assayflow.operators.quantiles import exact_quantiles
from assayflow.operators.reshaping import (
    POSITION,
    VALUE,
    unpivot_columns,
    complete_column_stats,
)
from assayflow.runtime import checkpointed, run_concurrently, create_df_from_rows

QUARTILES = (0.25, 0.5, 0.75)


def column_summaries(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute mergeable statistics for each column, keyed by `position`. Supports streaming DataFrames.

    Output columns: n, n_missing, mean, std (sample), pop_variance, min_value, max_value. A constant column
    has a variance of exactly 0. For non-numeric columns, only the counts are meaningful.
    """
    is_constant = f"min({VALUE}) = max({VALUE})"
    agg_exprs = (
        f"count({VALUE}) AS n",
        f"count(*) - count({VALUE}) AS n_missing",
        f"avg({VALUE}) AS mean",
        f"if({is_constant} AND count({VALUE}) > 1, 0D, stddev_samp({VALUE})) AS std",
        f"if({is_constant}, 0D, var_pop({VALUE})) AS pop_variance",
        f"min({VALUE}) AS min_value",
        f"max({VALUE}) AS max_value",
    )
    non_numeric = {
        field.name for field in df.schema if not isinstance(field.dataType, NumericType)
    }
    placeholders = {
        name: f"if({quoted(name)} IS NULL, NULL, 0D)"
        for name in columns
        if name in non_numeric
    }
    return (
        unpivot_columns(with_expressions(df, placeholders), columns)
        .groupBy(POSITION)
        .agg(*map(expr, agg_exprs))
    )


def quartile_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact quartiles of each column as (position, q1, q2, q3)."""
    quartiles = exact_quantiles(df, columns, QUARTILES)
    rows = [(position, *quartiles[name]) for position, name in enumerate(columns)]
    return create_df_from_rows(
        df.sparkSession, rows, f"{POSITION} int, q1 double, q2 double, q3 double"
    )


class TableProfile:
    """Column profiling reports for any table. All reports share one summary scan, run on first use."""

    def __init__(self, df: DataFrame):
        self.df = df

    @cached_property
    def _summaries(self) -> DataFrame:
        summaries = complete_column_stats(
            column_summaries(self.df, self.df.columns),
            self.df.columns,
            zero=["n", "n_missing"],
        )
        return checkpointed(summaries)

    def column_types(self) -> DataFrame:
        """Return each column's type and counts as (position, column_name, data_type, n_rows, n_filled)."""
        types_df = create_df_from_rows(
            self.df.sparkSession, self.df.dtypes, "column_name string, data_type string"
        )
        return self._summaries.join(broadcast(types_df), "column_name").selectExpr(
            POSITION,
            "column_name",
            "data_type",
            "n + n_missing AS n_rows",
            "n AS n_filled",
        )

    def missing_counts(self, columns: Sequence[str]) -> DataFrame:
        """Rank the `columns` that have missing values by descending count: (column_name, n_missing, place)."""
        excluded_columns = [name for name in self.df.columns if name not in columns]
        missing_df = self._summaries.where("n_missing > 0").where(
            ~col("column_name").isin(excluded_columns)
        )
        return top_n_with_rank(
            missing_df.select("column_name", "n_missing"),
            [desc("n_missing"), "column_name"],
            len(columns),
        )

    def describe(self, columns: Sequence[str]) -> DataFrame:
        """Return count, mean, sample standard deviation, min, max and exact quartiles, in the order of `columns`."""
        summaries, quartiles = run_concurrently(
            self.df.sparkSession,
            lambda: self._summaries,
            lambda: quartile_table(self.df, columns),
        )
        return (
            complete_column_stats(quartiles, columns)
            .join(broadcast(summaries.drop(POSITION)), "column_name")
            .orderBy(POSITION)
            .select(
                "column_name",
                "n",
                "mean",
                "std",
                "min_value",
                "q1",
                "q2",
                "q3",
                "max_value",
            )
        )
