"""Readers for the compound tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from assayflow.sources.tables import read_assays, read_candidates, table_path


def read_compounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the assayed compounds, with the target columns named ic50, cc50 and si."""
    return read_assays(spark, table_path(data_dir, "compounds"))


def screening_compounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the compounds submitted for screening, which have not been assayed."""
    return read_candidates(spark, table_path(data_dir, "screening_compounds"))
