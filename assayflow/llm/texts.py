"""Text processing helpers for Spark tasks: size-bounded chunking and word tokenization."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, xxhash64

from assayflow.functions.segments import offsets_of, run_offsets
from assayflow.llm.arrays import to_arrow_binary, factorize, from_arrow_binary

# Tasks process this much text at a time, so memory usage scales with the longest text rather than the partition.
CHUNK_BYTES = 2**19
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**23
SPACE = 0x20


def sanitized_text() -> Column:
    """Return the `text` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def document_id() -> Column:
    """Return the `doc_id` column cast to long."""
    return col("doc_id").cast("long")


def text_digest() -> Column:
    """Return a hash of the text, used to distinguish rows with the same id but different text."""
    return xxhash64(sanitized_text())


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python for the rest of the session, unless a limit is already set.

    By default a batch may hold 64 MB, and every task keeps several copies of it outside the Java heap.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def select_text_columns(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Select only `doc_id`, `text` and `extra_columns`, so input column names cannot collide with internal ones."""
    limit_arrow_batch_size(docs.sparkSession)
    columns = {"doc_id": document_id(), "text": sanitized_text()} | extra_columns
    return docs.select(*(column.alias(name) for name, column in columns.items()))


def chunk_slices(sizes: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split rows into contiguous slices whose total size, excluding the last row, is less than `limit`."""
    return (
        slice(*bounds)
        for bounds in pairwise(
            run_offsets(offsets_of(sizes + 1)[:-1] // limit).tolist()
        )
    )


def chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty chunks of up to roughly `limit` bytes of `text`. A text is never split."""
    for batch in batches:
        yield from (
            batch[rows]
            for rows in chunk_slices(pc.binary_length(batch["text"]).to_numpy(), limit)
        )


def map_chunks(
    texts: DataFrame,
    kernel: Callable[[pa.RecordBatch], dict],
    schema: str,
    limit: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `kernel` to each chunk and return the columns it produces as a DataFrame."""
    return texts.mapInArrow(
        lambda batches: (
            pa.record_batch(kernel(chunk)) for chunk in chunks(batches, limit)
        ),
        schema,
    )


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == SPACE) | (data - 9 < 5)


@dataclass(frozen=True)
class Words:
    """The words in a column of texts, stored as byte ranges delimited by ASCII whitespace.

    Word `i` is `data[starts[i]:ends[i]]`, and text `t` has the words from `offsets[t]` up to `offsets[t + 1]`.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        extra_boundaries: Callable[[np.ndarray], np.ndarray] | None = None,
    ) -> "Words":
        """Split texts into words. `extra_boundaries` can mark additional word boundaries between adjacent bytes."""
        data, text_offsets = from_arrow_binary(texts)
        in_word = ~is_whitespace(data)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        if extra_boundaries:
            is_boundary[1:-1] |= extra_boundaries(data)
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary[:-1] & in_word)
        ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def strings(self) -> pa.LargeBinaryArray:
        """Return all words in order."""
        return to_arrow_binary(
            self.data[~is_whitespace(self.data)], offsets_of(self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word."""
        codes, vocabulary = factorize(self.strings())
        return hash_strings(vocabulary)[codes]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the unsigned 64-bit XXH3 hash of every string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(strings),
    )


def broadcast_with_worker_cache(
    spark: SparkSession, source: Any, build: Callable[[Any], Any]
) -> Callable[[], Any]:
    """Broadcast plain, fixed-size data and return a getter that caches `build(source)` once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_build() -> Any:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(cache["source"])
        return cache["built"]

    return get_or_build
