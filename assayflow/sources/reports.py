"""Read and write named result tables in an output folder."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from assayflow.runtime import new_run_folder

logger = logging.getLogger(__name__)

# Standard CSV quoting, which preserves spaces, commas, quotes and line breaks in strings.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class Reports:
    """An output folder of reports. Each write overwrites the report with the same name and partition keys.

    Write methods return the stored table, so downstream steps read it instead of recomputing it.
    """

    folder: str
    keys: tuple[tuple[str, str], ...] = ()

    @classmethod
    def of_new_run(cls, spark: SparkSession, name: str) -> "Reports":
        """Create an instance for a new run folder in the cluster's shared storage."""
        return cls(new_run_folder(spark, name))

    def keyed(self, **keys: str) -> "Reports":
        """Return a copy scoped to the `report/key=value` partition. Readers of `report` see the keys as columns."""
        return Reports(self.folder, (*self.keys, *keys.items()))

    def path(self, name: str) -> str:
        """Return the storage path of the named report."""
        return "/".join(
            [
                self.folder.rstrip("/"),
                name,
                *(f"{key}={value}" for key, value in self.keys),
            ]
        )

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write `df` as Parquet, with the `partition_by` columns as additional partition keys."""
        df.write.partitionBy(*partition_by).parquet(self.path(name), mode="overwrite")
        logger.info("wrote %s", self.path(name))
        return self.read(df.sparkSession, name, df.schema)

    def read(
        self, spark: SparkSession, name: str, schema: str | StructType
    ) -> DataFrame:
        """Read the columns in `schema` from a Parquet report. They may include partition columns below `keys`."""
        read_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        df = spark.read.schema(read_schema).parquet(self.path(name))
        return df if df.columns == read_schema.names else df.select(*read_schema.names)

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` as CSV with a header, preserving row order. Empty strings are read back as null."""
        df.write.options(**CSV_OPTIONS, emptyValue="").csv(
            self.path(name), mode="overwrite"
        )
        logger.info("wrote %s", self.path(name))
        return (
            df.sparkSession.read.options(**CSV_OPTIONS, multiLine=True)
            .schema(df.schema)
            .csv(self.path(name))
        )
