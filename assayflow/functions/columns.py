"""Helpers for selecting, quoting and adding columns in wide tables."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import IntegralType

ROW_ID = "row_id"
LABEL = "label"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling commas, spaces, dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the `names` that exist in the DataFrame, in the order given."""
    available = set(df.columns)
    return [name for name in names if name in available]


def columns_with_prefix(
    df: DataFrame, prefix: str = "", containing: str = "", exclude: Iterable[str] = ()
) -> list[str]:
    """Return the column names that start with `prefix` and include `containing`, in schema order."""
    excluded = set(exclude)
    return [
        name
        for name in df.columns
        if name.startswith(prefix) and containing in name and name not in excluded
    ]


def integer_columns(df: DataFrame) -> set[str]:
    """Return the names of the integer columns, which can be null but never NaN or infinite."""
    return {
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    }


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add SQL expressions as columns in a single projection. Replaced columns keep their position."""
    return (
        df.withColumns({name: expr(sql) for name, sql in expressions.items()})
        if expressions
        else df
    )
