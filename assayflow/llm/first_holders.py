"""Find the first document containing each key, across a very large number of narrow rows.

Most keys occur once, and shuffling and sorting rows individually would cost more than generating them. Rows are
therefore generated in *blocks* and shuffled as packed bundles. A block sends one row per distinct key to the shard
that owns the key, and only keys shared by several documents are returned. Even a hot key is sent only once per block.
"""

import itertools
import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from assayflow.functions.segments import run_offsets, splitmix64
from assayflow.llm.arrays import to_arrow_binary, factorize, from_arrow_binary
from assayflow.llm.texts import chunks
from assayflow.operators.batches import freeze_worker_gc

# Bytes of text per block, blocks' worth of rows per shard, and shards per task.
BLOCK_BYTES = 2**22
BLOCKS_PER_SHARD = 2
SHARDS_PER_TASK = 4
# A negative shard marks a block's local state, which passes through without being deserialized.
SHARD_BUNDLE_SCHEMA = "shard int, block long, rows binary"

# Equal-length columns, including an unsigned 64-bit `key` and a `doc_id`.
ColumnArrays = dict[str, np.ndarray]


class SharedKeyResult(NamedTuple):
    """A block's state (`kept`) and its `rows` with shared keys, with each key's first `source` and total `count`."""

    block: int
    kept: Any
    rows: ColumnArrays
    source: ColumnArrays
    count: np.ndarray


def _find_first_occurrences(
    keys: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's key code and, per key, the first row with the lowest id and whether other ids share the key."""
    codes, unique_keys = factorize(np.ascontiguousarray(keys))
    min_ids, first_idx = np.full((2, len(unique_keys)), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, codes, doc_ids)
    is_min_id = doc_ids == min_ids[codes]
    np.minimum.at(first_idx, codes[is_min_id], np.flatnonzero(is_min_id))
    return (
        codes,
        first_idx,
        np.bincount(codes[~is_min_id], minlength=len(unique_keys)) > 0,
    )


def _pack_records(records: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return to_arrow_binary(records.view(np.uint8), offsets * records.itemsize).cast(
        pa.binary()
    )


def _unpacked(bundles: pa.Table, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    freeze_worker_gc()
    data, offsets = from_arrow_binary(bundles["rows"].combine_chunks())
    return data.view(dtype), offsets // dtype.itemsize


@dataclass(frozen=True)
class Exchange:
    """A request/response shuffle of rows that carry `fields` in addition to their key and id.

    In responses, the id and the `told` fields are replaced with those of the key's first occurrence.
    """

    fields: dict[str, str]
    told: tuple[str, ...]
    shards: int

    @classmethod
    def sized_for(
        cls, texts: DataFrame, fields: dict[str, str], told: tuple[str, ...] = ()
    ) -> "Exchange":
        """Create an exchange with enough shards for the rows generated from `texts`."""
        total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
        parallelism = texts.sparkSession.sparkContext.defaultParallelism
        return cls(
            fields,
            told,
            max(math.ceil(total_bytes / BLOCK_BYTES / BLOCKS_PER_SHARD), parallelism),
        )

    @property
    def _layout(self) -> np.dtype:
        return np.dtype(
            [
                ("key", "u8"),
                *self.fields.items(),
                ("count", "u4"),
                ("is_shared", "?"),
                ("doc_id", "i8"),
            ]
        )

    def _dealt(self, bundles: DataFrame, column: str) -> DataFrame:
        parallelism = bundles.sparkSession.sparkContext.defaultParallelism
        return bundles.repartitionById(
            max(math.ceil(self.shards / SHARDS_PER_TASK), parallelism), column
        )

    def questions(self, block: int, kept: Any, rows: ColumnArrays) -> pa.Table:
        """Pack a block into `SHARD_BUNDLE_SCHEMA` requests. Its local state `kept` is returned with the responses."""
        codes, first_idx, is_shared = _find_first_occurrences(
            rows["key"], rows["doc_id"]
        )
        shard = (splitmix64(rows["key"][first_idx]) % self.shards).astype(
            np.min_scalar_type(self.shards)
        )
        order = np.argsort(shard, kind="stable")
        duplicate_idx = np.flatnonzero(first_idx[codes] != np.arange(len(codes)))
        columns = rows | {
            "count": np.bincount(codes)[codes],
            "is_shared": is_shared[codes],
        }
        records = np.rec.fromarrays(
            [columns[name] for name in self._layout.names], self._layout
        ).take(first_idx[order])
        offsets = run_offsets(shard := shard[order].astype(np.int32))
        duplicates = {
            name: rows[name][duplicate_idx]
            for name in ("key", *self.fields)
            if name not in self.told
        }
        shards = np.append(shard[offsets[:-1]], np.int32(-1 - block % self.shards))
        bundles = pa.concat_arrays(
            [
                _pack_records(records, offsets),
                pa.array([pickle.dumps((kept, duplicates))]),
            ]
        )
        return pa.table(
            {"shard": shards, "block": np.full(len(shards), block), "rows": bundles}
        )

    def ask(
        self,
        texts: DataFrame,
        kernel: Callable[[pa.RecordBatch], tuple[Any, ColumnArrays]],
    ) -> DataFrame:
        """Build request bundles from the local state and rows that `kernel` returns for each block.

        A retried task must receive its input in the same order.
        """
        n_partitions = texts.rdd.getNumPartitions()

        def pack_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            block_ids = itertools.count(TaskContext.get().partitionId(), n_partitions)
            for block, chunk in zip(block_ids, chunks(batches, BLOCK_BYTES)):
                yield from self.questions(block, *kernel(chunk)).to_batches()

        return texts.mapInArrow(pack_partition, SHARD_BUNDLE_SCHEMA)

    def answered(self, requests: DataFrame) -> DataFrame:
        """Return the response bundles for the blocks. Materializing them frees the larger request shuffle."""

        def resolve_shard(bundles: pa.Table) -> pa.Table:
            if bundles["shard"][0].as_py() < 0:
                return bundles
            records, offsets = _unpacked(
                bundles := bundles.sort_by("block"), self._layout
            )
            codes, first_idx, is_shared = _find_first_occurrences(
                records["key"], records["doc_id"].copy()
            )
            is_shared[codes[records["is_shared"]]] = True
            counts = np.bincount(codes, records["count"]).clip(0, 2**32 - 1)
            shared_idx = np.flatnonzero(is_shared[codes])
            responses = records.take(shared_idx)
            codes = codes[shared_idx]
            responses["count"], sources = counts[codes], records.take(first_idx[codes])
            for name in ("doc_id", *self.told):
                responses[name] = sources[name]
            return bundles.set_column(
                2, "rows", _pack_records(responses, shared_idx.searchsorted(offsets))
            )

        return (
            self._dealt(requests, "shard")
            .groupBy("shard")
            .applyInArrow(resolve_shard, SHARD_BUNDLE_SCHEMA)
        )

    def at_home(
        self,
        bundles: DataFrame,
        func: Callable[[SharedKeyResult], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Group responses by their originating block and apply `func` to each. Row order is deterministic."""

        def process_block(table: pa.Table) -> pa.Table:
            table = table.sort_by("shard")
            (state, duplicates), (responses, _) = pickle.loads(
                table["rows"][0].as_buffer()
            ), _unpacked(table[1:], self._layout)
            # Build the hash table on the duplicates' keys, as there are far fewer duplicates than responses.
            codes, keys = factorize(duplicates["key"])
            response_idx = np.full(len(keys) + 1, -1)
            response_idx[
                pc.index_in(responses["key"].copy(), keys).fill_null(-1).to_numpy()
            ] = np.arange(len(responses))
            (matched,) = np.nonzero(response_idx[codes] >= 0)
            rows = {
                name: np.append(responses[name], column[matched])
                for name, column in duplicates.items()
            }
            duplicate_responses = responses.take(response_idx[codes[matched]])
            source = {
                name: np.append(responses[name], duplicate_responses[name])
                for name in ("doc_id", "count", *self.told)
            }
            return func(
                SharedKeyResult(
                    table["block"][0].as_py(), state, rows, source, source.pop("count")
                )
            )

        routed = bundles.withColumn("home", (col("block") % self.shards).cast("int"))
        return (
            self._dealt(routed, "home")
            .groupBy("home", "block")
            .applyInArrow(process_block, schema)
        )
