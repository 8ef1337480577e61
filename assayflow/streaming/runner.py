"""Helpers for reading Parquet streams and writing micro-batches idempotently across restarts."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from assayflow.sources.keyed_table import KeyedTable

# Caps the micro-batch size during a backlog, so that a crash replays minutes of work rather than hours.
BATCH_BYTES_PER_CORE = 256 * 2**20


@dataclass(frozen=True)
class StreamJob:
    """A running streaming query and a callable that reads its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read its output."""
        self.query.awaitTermination()
        return self.read()


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: str | StructType | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet file or directory as a stream. If `schema` is omitted, infer it from the existing files."""
    reader = spark.readStream.schema(schema or spark.read.parquet(path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger",
            BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
    # The file source rejects a path to a single file, but accepts a glob that matches only that file.
    parent_dir, separator, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent_dir}{separator}{{{name}}}")


def start(
    stream: DataFrame,
    output_dir: str,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that checkpoints under `output_dir`. After a crash, it replays its last micro-batch.

    The query stops after processing all available data, unless a trigger `interval` such as "1 minute" is given.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{output_dir}/progress"
    )
    return writer.foreachBatch(write_batch).trigger(**trigger).start()


def start_upserts(
    agg_df: DataFrame, output_dir: str, keys: list[str], interval: str | None = None
) -> StreamJob:
    """Start a query that upserts the updated rows of a streaming aggregation into a keyed table under `output_dir`."""
    table = KeyedTable(agg_df.sparkSession, f"{output_dir}/table", keys, agg_df.schema)
    return StreamJob(
        start(agg_df, output_dir, table.upsert, "update", interval), table.read
    )
