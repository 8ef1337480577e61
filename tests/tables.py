"""Helpers for building and comparing small tables."""

from collections.abc import Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(statement).arrow())


def assert_same_rows(
    actual_df: DataFrame, expected: pa.Table | pd.DataFrame, tolerance: float = 1e-9
) -> None:
    """Assert that columns and rows match, ignoring row order. Nulls must match exactly and never equal NaN."""
    actual = actual_df.toArrow()
    if isinstance(expected, pd.DataFrame):
        expected = pa.Table.from_pandas(expected, preserve_index=False)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows

    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    order = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(order), expected.sort_by(order)
    for name in actual.column_names:
        if name in float_columns:
            assert (
                actual[name].is_null().to_pylist()
                == expected[name].is_null().to_pylist()
            ), name
            left, right = (
                np.array(table[name].drop_null(), float) for table in (actual, expected)
            )
            np.testing.assert_allclose(
                left,
                right,
                rtol=tolerance,
                atol=tolerance,
                equal_nan=False,
                err_msg=name,
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def make_df(spark, partitions: int = 3, **columns: Sequence) -> DataFrame:
    """Build a DataFrame of double columns with a zero-based `row_id`. None becomes null and NaN is preserved."""
    arrays = {name: pa.array(values, pa.float64()) for name, values in columns.items()}
    num_rows = len(next(iter(arrays.values())))
    return spark.createDataFrame(
        pa.table({"row_id": np.arange(num_rows), **arrays})
    ).repartition(partitions)


def collect_column(df: DataFrame, name: str, order: str = "row_id") -> list:
    """Collect a column's values into a list, sorted by the `order` column."""
    return df.toArrow().sort_by(order)[name].to_pylist()


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
