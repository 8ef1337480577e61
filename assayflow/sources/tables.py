"""Load and validate the input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import NumericType

from assayflow.errors import InputError
from assayflow.functions.columns import ROW_ID
from assayflow.runtime import checkpointed
from assayflow.sources import storage
from assayflow.sources.csv_files import plain_name, read_numeric_csv
from assayflow.sources.schema import (
    CANDIDATE_ID,
    STORED_TARGET_NAMES,
    TARGETS,
    value_columns,
)


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table in a data folder. It may be a single Parquet file or a folder of them."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named table from a data folder without transforming it."""
    return spark.read.parquet(table_path(folder, name))


def is_csv(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a CSV file (optionally compressed) or a folder of CSV files."""
    return ".csv" in path.rstrip("/").rpartition("/")[2].lower() or bool(
        storage.glob_paths(spark, f"{path}/*.csv*")
    )


def read_assays(
    spark: SparkSession, path: str, text_as_missing: bool = False
) -> DataFrame:
    """Read measured compounds from CSV or Parquet, with normalized column names and targets ic50, cc50 and si."""
    df = (
        read_numeric_csv(spark, path, text_as_missing)
        if is_csv(spark, path)
        else spark.read.parquet(path)
    )
    return validate_schema(normalize_column_names(df), required=(ROW_ID, *TARGETS))


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename export columns to the library's canonical names."""
    names = [
        STORED_TARGET_NAMES.get(name, name) for name in map(plain_name, df.columns)
    ]
    if len(set(names)) < len(names):
        raise InputError("some column names differ only in case or punctuation")
    return df if names == df.columns else df.toDF(*names)


def read_candidates(spark: SparkSession, path: str) -> DataFrame:
    """Read unmeasured compounds from Parquet with normalized column names. A candidate may appear more than once."""
    return validate_schema(
        normalize_column_names(spark.read.parquet(path)), required=(CANDIDATE_ID,)
    )


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read manual feature group ratings as strings, with each row's position as `entry_no`."""
    if not is_csv(spark, path):
        return spark.read.parquet(path)
    # Spark never splits a multiline CSV file, so the IDs increase in row order.
    ratings_df = spark.read.csv(path, header=True, escape='"', multiLine=True)
    return checkpointed(
        ratings_df.select(monotonically_increasing_id().alias("entry_no"), "*")
    )


def validate_schema(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Check that the required columns exist and all value columns are numeric, then return `df` unchanged."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise InputError(f"columns are missing: {', '.join(missing)}")
    types = {field.name: field.dataType for field in df.schema}
    non_numeric = [
        name for name in value_columns(df) if not isinstance(types[name], NumericType)
    ]
    if non_numeric:
        raise InputError(f"columns are not numeric: {', '.join(non_numeric)}")
    return df
