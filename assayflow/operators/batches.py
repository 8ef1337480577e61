"""Map and aggregate operations over Arrow batches, for computations with matrix-valued state."""

import functools
import gc
import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple, TypeVar

import pyarrow as pa
from pyspark import RDD, SparkContext, StorageLevel, TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from assayflow.runtime import release, stored

State = TypeVar("State")

# Maximum number of partial states per merge step and, for large states, their maximum total number of values.
FAN_IN = 32
MAX_FAN_IN_VALUES = 2**24
# Maximum number of large states collected to the driver per scan of a cached table.
LARGE_STATE_FAN_IN = 2
# A Python worker has far more objects than this once it has imported its libraries.
GC_FREEZE_THRESHOLD = 10_000
# Cached rows are combined into batches of about this size.
CACHED_BATCH_BYTES = 2**23
# Functions up to this pickled size, closure included, are shipped with each task instead of being broadcast.
MAX_INLINE_BYTES = 2**17

_PARTIALS_SCHEMA = "part bigint, state binary"


def freeze_worker_gc() -> None:
    """Exclude a Python worker's imported objects from the garbage collection that runs after each task.

    Traversing those objects takes longer than running a short task.
    """
    if gc.get_freeze_count() < GC_FREEZE_THRESHOLD:
        gc.freeze()


def _non_empty(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    freeze_worker_gc()
    return filter(len, batches)


@contextmanager
def _distribute_function(
    sc: SparkContext, function: Callable
) -> Iterator[Callable[[], Callable]]:
    """Yield a loader that tasks call to get `function`. Large functions use a broadcast that is destroyed on exit.

    Spark would otherwise keep it until garbage collection, and models from hundreds of scans would fill the heap.
    """
    if len(pickled := cloudpickle.dumps(function)) <= MAX_INLINE_BYTES:
        yield lambda: cloudpickle.loads(pickled)
        return
    broadcast = sc.broadcast(pickled)
    try:
        yield lambda: cloudpickle.loads(broadcast.value)
    finally:
        broadcast.destroy()


def map_batches(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str | StructType,
) -> DataFrame:
    """Apply `kernel` to each non-empty batch and flatten the resulting batches."""
    return df.mapInArrow(
        lambda batches: (
            output for batch in _non_empty(batches) for output in kernel(batch)
        ),
        schema,
    )


def aggregate_batches(
    df: DataFrame,
    summarise: Callable[[pa.RecordBatch], State],
    merge: Callable[[State, State], State],
    fan_in: int = FAN_IN,
) -> State | None:
    """Tree-aggregate a table into one state whose size is independent of the row count. Return None if it is empty.

    Each task merges its own batches, then shuffles merge `fan_in` partitions at a time until at most `fan_in`
    remain. States are always merged in partition order, so floating-point sums are deterministic.
    """

    def summarise_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        states = map(load_fn(), _non_empty(batches))
        if (first := next(states, None)) is not None:
            state = cloudpickle.dumps(functools.reduce(merge, states, first))
            yield pa.record_batch(
                {"part": [TaskContext.get().partitionId()], "state": [state]}
            )

    def merge_partials(partials: Iterable[tuple[int, bytes]]) -> State:
        return functools.reduce(
            merge, (cloudpickle.loads(state) for _, state in sorted(partials))
        )

    def merge_group(partials: pa.Table) -> pa.Table:
        state = merge_partials(
            zip(partials["part"].to_pylist(), partials["state"].to_pylist())
        )
        return pa.table(
            {"part": partials["parent"][:1], "state": [cloudpickle.dumps(state)]}
        )

    with _distribute_function(df.sparkSession.sparkContext, summarise) as load_fn:
        states_df = df.mapInArrow(summarise_partition, _PARTIALS_SCHEMA)
        n_partitions = states_df.rdd.getNumPartitions()
        while n_partitions > fan_in:
            groups = states_df.selectExpr("*", f"part DIV {fan_in} AS parent").groupBy(
                "parent"
            )
            states_df, n_partitions = groups.applyInArrow(
                merge_group, _PARTIALS_SCHEMA
            ), math.ceil(n_partitions / fan_in)
        return merge_partials(remaining) if (remaining := states_df.collect()) else None


class CachedBatchTable(NamedTuple):
    """A materialised `table` of a few large rows, with its `batches` cached on the executors for hundreds of scans.

    Scans run as plain RDD jobs: there is nothing to optimise, and query planning would take longer than execution.
    """

    table: DataFrame
    batches: RDD

    def aggregate(
        self,
        summarise: Callable[[pa.RecordBatch], State],
        merge: Callable[[State, State], State],
        fan_in: int = FAN_IN,
    ) -> State | None:
        """Aggregate the cached batches in one scan, with the same result as `aggregate_batches`.

        Many scans may finish concurrently, so states too large for the full fan-in are merged on the executors.
        Shuffle files are deleted immediately, or those of hundreds of scans would pile up until garbage collection.
        """
        with _distribute_function(self.batches.context, summarise) as load_fn:
            return self._scan(load_fn, merge, fan_in)

    def _scan(
        self,
        load_fn: Callable[[], Callable],
        merge: Callable[[State, State], State],
        fan_in: int,
    ) -> State | None:
        def merge_states(states: Iterator[State]) -> list[State]:
            return [functools.reduce(merge, states, first) for first in states]

        def merge_group(partials: Iterable[tuple[int, State]]) -> list[State]:
            return merge_states(state for _, state in sorted(partials))

        def summarise_partition(
            partition_id: int, batches: Iterable[pa.RecordBatch]
        ) -> list[tuple[int, State]]:
            return [
                (partition_id, state)
                for state in merge_states(map(load_fn(), _non_empty(batches)))
            ]

        rdd = self.batches.mapPartitionsWithIndex(summarise_partition)
        n_partitions = self.batches.getNumPartitions()
        while n_partitions > (fan_in if fan_in >= FAN_IN else LARGE_STATE_FAN_IN):
            n_partitions = math.ceil(n_partitions / fan_in)
            rdd = rdd.groupBy(
                lambda partial: partial[0] // fan_in, n_partitions
            ).flatMapValues(merge_group)
        partials = rdd.collect()
        if n_partitions < self.batches.getNumPartitions():
            rdd.cleanShuffleDependencies(blocking=True)
        return next(iter(merge_group(partials)), None)

    def mapped(
        self, kernel: Callable[[pa.RecordBatch], Iterable[tuple | dict]], schema: str
    ) -> DataFrame:
        """Return the rows that `kernel` produces for each batch. Rows are streamed, so they can be large and numerous."""
        rows = self.batches.mapPartitions(
            lambda batches: (
                row for batch in _non_empty(batches) for row in kernel(batch)
            )
        )
        return self.table.sparkSession.createDataFrame(rows, schema, verifySchema=False)


def _rows_to_batches(rows: Iterable) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(pa.RecordBatch.from_pylist([row.asDict()]))
        if (n_bytes := n_bytes + buffer[-1].nbytes) >= CACHED_BATCH_BYTES:
            yield pa.concat_batches(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


@contextmanager
def held_for_scans(df: DataFrame) -> Iterator[CachedBatchTable]:
    """Materialise and cache `df` for a `with` block. Partitions on a lost executor are re-read, not recomputed."""
    table = stored(df, "scanned")
    batches = table.rdd.mapPartitions(_rows_to_batches).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        yield CachedBatchTable(table, batches)
    finally:
        batches.unpersist()
        release(table)


def compute_fan_in(numbers: int) -> int:
    """Return how many states can be merged in one step when each holds `numbers` values."""
    return min(max(MAX_FAN_IN_VALUES // numbers, 4), FAN_IN)


def merge_by_key(
    merge: Callable[[State, State], State],
) -> Callable[[dict, dict], dict]:
    """Return a function that combines two dictionaries of states, applying `merge` to the keys present in both."""

    def merge_dictionaries(left: dict, right: dict) -> dict:
        return left | {
            key: merge(left[key], state) if key in left else state
            for key, state in right.items()
        }

    return merge_dictionaries
