"""Spark session utilities for all jobs: shared storage, caching and concurrent actions."""

import math
import socket
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from assayflow.sources.storage import ScratchFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Small row groups, size-checked after every row, limit reader and writer memory even for multi-megabyte rows.
SCRATCH_TABLE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
}

# Readers decompress a whole row group at once, so highly compressible multi-megabyte rows need much smaller groups.
# Statistics are disabled because the writer would retain the min and max of those large values for every row group.
LARGE_ROW_OPTIONS = SCRATCH_TABLE_OPTIONS | {
    "parquet.block.size": str(2**20),
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}

# Settings for query plans with hundreds of columns.
WIDE_PLAN_SETTINGS = {
    # Inferring hundreds of not-null filters costs more planning time and memory than they can ever save.
    "spark.sql.constraintPropagation.enabled": "false",
    # The JVM does not JIT-compile methods over 8,000 bytes, which a scan of 60 to 100 columns generates.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# Defaults for sessions created by the library. Results do not depend on these settings.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    **WIDE_PLAN_SETTINGS,
    # Searches cycle through many plans, so a larger codegen cache avoids recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Over TCP, a short task waits 40 ms for an ACK from its Python worker. Unix domain sockets are opt-in on clusters,
# where executor temp directories may exceed the socket path length limit.
LOCAL_SETTINGS = (
    {"spark.python.unix.domain.socket.enabled": "true"}
    if hasattr(socket, "AF_UNIX")
    else {}
)

# Bounds on cells (rows x columns) per partition for tables that are scanned repeatedly.
MIN_PARTITION_CELLS = 60_000
MAX_PARTITION_CELLS = 16_000_000

_SCOPED_SCRATCH_FOLDERS: ContextVar[list[ScratchFolder]] = ContextVar("short_lived")
_SCRATCH_FOLDERS_BY_DF: WeakKeyDictionary[DataFrame, ScratchFolder] = (
    WeakKeyDictionary()
)
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_counting = threading.Lock()


def _is_local(master: str | None) -> bool:
    return (master or "").partition("[")[0] == "local"


def get_session_settings(master: str | None = None) -> dict[str, str]:
    """Return the library's default Spark settings for `master`, which may be None if unknown."""
    return SESSION_SETTINGS | (LOCAL_SETTINGS if _is_local(master) else {})


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, it comes from spark-submit or the Spark defaults."""
    builder = SparkSession.builder.appName("assayflow").config(
        map=get_session_settings(master) | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if not folder:
        if not _is_local(context.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="assayflow-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path for a run under the shared folder."""
    return f"{shared_folder(spark)}/assayflow/{name}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared folder so that it survives executor loss.

    Unlike caching, this also truncates the plan, which is slow to optimise and serialise with hundreds of columns.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stored(
    df: DataFrame, name: str, options: Mapping[str, str] = SCRATCH_TABLE_OPTIONS
) -> DataFrame:
    """Write `df` to a scratch table in the shared folder and read it back. The table is deleted on application exit.

    Use this for large results: the Parquet files are compressed and support column pruning.
    """
    spark = df.sparkSession
    folder = ScratchFolder(spark, f"{shared_folder(spark)}/assayflow", name)
    _SCOPED_SCRATCH_FOLDERS.get([]).append(folder)
    path = f"{folder.path}/table"
    df.write.options(**options).parquet(path)
    stored_df = spark.read.schema(df.schema).parquet(path)
    _SCRATCH_FOLDERS_BY_DF[stored_df] = folder
    return stored_df


def release(*dfs: DataFrame) -> None:
    """Delete scratch tables returned by `stored`. They must not be read afterwards."""
    for df in dfs:
        _SCRATCH_FOLDERS_BY_DF.pop(df).remove()


@contextmanager
def short_lived_tables() -> Iterator[None]:
    """On exit, delete the scratch tables that `stored` created in the block, on this thread or via `parallel_map`."""
    token = _SCOPED_SCRATCH_FOLDERS.set(scratch_folders := [])
    try:
        yield
    finally:
        _SCOPED_SCRATCH_FOLDERS.reset(token)
        for folder in scratch_folders:
            folder.remove()


@contextmanager
def _with_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings that the session has not set itself, reference-counting them across threads."""
    with _counting:
        managed_keys = [
            key
            for key in settings
            if (spark, key) in _setting_ref_counts or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            spark.conf.set(key, settings[key])
            _setting_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _counting:
            for key in managed_keys:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    spark.conf.unset(key)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which each action deletes its shuffle files on completion."""
    return _with_default_settings(spark, {SHUFFLE_CLEANUP_SETTING: "true"})


def wide_plan_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that applies the library's planner defaults for tables with hundreds of columns."""
    return _with_default_settings(spark, WIDE_PLAN_SETTINGS)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for the duration of the block. An already cached DataFrame is not unpersisted."""
    if df.is_cached:
        yield df
        return
    try:
        yield df.persist()
    finally:
        df.unpersist()


def choose_partition_count(
    num_rows: int, num_columns: int, spark: SparkSession | None = None
) -> int:
    """Choose a partition count for a table that is scanned repeatedly.

    Small tables get few partitions because task startup overhead would dominate: the count doubles
    as the table quadruples, up to the default parallelism. Without `spark` it depends only on table size,
    so fits that are seeded per partition are reproducible on any cluster.
    """
    cells = num_rows * num_columns
    cores = spark.sparkContext.defaultParallelism if spark else math.inf
    doublings = round(math.log(max(cells / MIN_PARTITION_CELLS, 1), 4))
    return max(min(2**doublings, cores), math.ceil(cells / MAX_PARTITION_CELLS))


def parallel_map(
    spark: SparkSession, func: Callable[[Any], Any], items: Iterable, max_workers: int
) -> list:
    """Apply `func` to each item in a thread pool so that their Spark jobs run concurrently."""
    with ThreadPoolExecutor(max_workers=max(1, max_workers)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


class ResourceBudget:
    """A weighted semaphore for a resource shared between threads, such as bytes of disk space."""

    def __init__(self, total: int):
        self._total = total
        self._free = total
        self._returned = threading.Condition()

    @contextmanager
    def taken(self, amount: int) -> Iterator[None]:
        """Wait until `amount` is available and reserve it for the block. Requests are capped at the total budget."""
        amount = min(amount, self._total)
        with self._returned:
            self._returned.wait_for(lambda: amount <= self._free)
            self._free -= amount
        try:
            yield
        finally:
            with self._returned:
                self._free += amount
                self._returned.notify_all()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently and return their results in order."""
    return parallel_map(spark, lambda step: step(), steps, len(steps))


def create_df_from_columns(
    spark: SparkSession, columns: Sequence, schema: str | StructType
) -> DataFrame:
    """Create a small, single-partition DataFrame from columns of fitted values. NaN becomes null."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)
    columns = columns or [[] for _ in arrow_schema]
    arrays = [
        pa.array(values, field.type, from_pandas=True)
        for values, field in zip(columns, arrow_schema, strict=True)
    ]
    return spark.createDataFrame(
        pa.Table.from_arrays(arrays, schema=arrow_schema), spark_schema
    ).coalesce(1)


def create_df_from_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small, single-partition DataFrame from rows of fitted values. NaN becomes null."""
    return create_df_from_columns(spark, list(zip(*rows)), schema)
