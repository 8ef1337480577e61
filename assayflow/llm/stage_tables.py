"""Per-stage checkpoint tables that let an interrupted job resume."""

import itertools
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from assayflow.runtime import short_lived_tables
from assayflow.sources.storage import exists, glob_paths, touch

FINISHED, INPUT = "_FINISHED", "_INPUT-"


def _file_metadata_digest(table: DataFrame) -> str:
    """Hash the paths, sizes and modification times of a table's files without reading any data columns."""
    hash_expr = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time) AS file"
    return (
        table.selectExpr(hash_expr)
        .distinct()
        .selectExpr("hex(coalesce(bit_xor(file), 0))")
        .first()[0]
    )


@dataclass(frozen=True)
class StageTables:
    """A checkpoint `folder` with a Parquet table per completed stage. Nothing in it is deleted or overwritten."""

    spark: SparkSession
    folder: str

    @classmethod
    def of(cls, folder: str, *inputs: DataFrame) -> "StageTables":
        """Open a checkpoint folder for file-backed inputs. Raise ValueError if it was created for different files."""
        spark = inputs[0].sparkSession
        marker_path = f"{folder}/{INPUT}{'-'.join(map(_file_metadata_digest, inputs))}"
        if not exists(spark, marker_path):
            if glob_paths(spark, f"{folder}/{INPUT}*"):
                raise ValueError(f"{folder} holds the stages of other input files")
            touch(spark, marker_path)
        return cls(spark, folder)

    def once(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return a stage's table, computing it only if no earlier run has completed it.

        It is written to `<folder>/<name>`, or to `<name>.2` and so on if an interrupted run left partial output there.
        Scratch tables stored by `compute` are deleted once the stage is written, so they never accumulate.
        """
        for attempt in itertools.count(1):
            path = f"{self.folder}/{name}" + (f".{attempt}" if attempt > 1 else "")
            if not exists(self.spark, path):
                with short_lived_tables():
                    compute().write.parquet(path)
                touch(self.spark, f"{path}/{FINISHED}")
            if exists(self.spark, f"{path}/{FINISHED}"):
                return self.spark.read.parquet(path)
