"""Intermediate tables that keep peak shuffle disk usage low."""

from pyspark.sql import DataFrame

from assayflow import runtime
from assayflow.runtime import SHUFFLE_CLEANUP_SETTING, release

__all__ = ["SHUFFLE_CLEANUP_SETTING", "release", "stored"]


def stored(df: DataFrame, name: str) -> DataFrame:
    """Materialise `df` in the shared folder and clean up its shuffle files, unless the session disables cleanup."""
    with runtime.shuffle_cleanup(df.sparkSession):
        return runtime.stored(df, name)
