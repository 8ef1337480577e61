"""Line-level deduplication: remove boilerplate lines shared by many documents.

The first pass builds two Bloom filters, one for keys (normalised lines) seen at least once and one for keys seen again.
They are partitioned by hash range into fixed-size slices, each handled by one task, so they scale with the corpus at a
constant false positive rate. Each slice counts only the hashes found in its second filter.

The second pass shuffles only the lines whose hash is frequent enough. These are counted by their exact text, so a
false positive adds work but never causes a line to be dropped.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    flatten,
    isnotnull,
    isnull,
    lit,
    sequence,
    size,
    transform,
    when,
)

from assayflow.functions.segments import offsets_of, run_offsets
from assayflow.llm.arrays import (
    to_arrow_lists,
    factorize,
    from_arrow_lists,
    segment_ids,
)
from assayflow.llm.joins import HotKeys, is_small, salted_join, join_doc_results
from assayflow.llm.scratch import release, stored
from assayflow.llm.texts import (
    chunks,
    document_id,
    hash_strings,
    map_chunks,
    text_digest,
    select_text_columns,
    sanitized_text,
)

BITS_PER_LINE = 12
BITS_PER_KEY = 4
# Approximate maximum lines per filter slice, and the number of lines a task pre-aggregates before the shuffle.
SLICE_LINES = 2**21
# Batch size for Bloom filter inserts and lookups.
HASHES_PER_BATCH = 2**16


@dataclass(frozen=True)
class BoilerplateRule:
    """Criteria for dropping a line: at least `min_chars` code points, and present in at least `min_documents` documents.

    Lines are compared after trimming ASCII whitespace and lower-casing A-Z. The first document containing a line
    keeps all its occurrences. That is the document with the smallest id, or the largest if `descending` is set.
    """

    min_chars: int = 40
    min_documents: int = 5
    descending: bool = False

    def __post_init__(self):
        if self.min_documents < 2:
            raise ValueError("a repeated line needs at least two documents")


@dataclass(frozen=True)
class RepeatFilter:
    """Two equally sized blocked Bloom filters, tracking the bits set at least once and at least twice."""

    once: np.ndarray
    twice: np.ndarray

    @classmethod
    def empty(cls, n_words: int) -> "RepeatFilter":
        """Create empty filters of `n_words` 64-bit words each."""
        return cls(np.zeros(n_words, np.uint64), np.zeros(n_words, np.uint64))

    def add(self, hashes: np.ndarray) -> None:
        """Record one occurrence for each element of `hashes`."""
        word_idx, bits = _bloom_positions(hashes, len(self.once))
        bit_positions, counts = np.unique(word_idx * 64 + bits, return_counts=True)
        word_idx = bit_positions >> 6
        mask = np.uint64(1) << (bit_positions & 63)
        is_repeated = (counts > 1) | (self.once[word_idx] & mask > 0)
        np.bitwise_or.at(self.twice, word_idx[is_repeated], mask[is_repeated])
        np.bitwise_or.at(self.once, word_idx, mask)


def _bloom_positions(hashes: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's word index in the filter and its bit offsets in that word, one per 16-bit lane."""
    lanes = np.arange(BITS_PER_KEY, dtype=np.uint64)[:, None]
    return (hashes >> 16) % n_words, 16 * lanes + ((hashes >> 4 * lanes) & 15)


def may_hold(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes whose bits are all set in the Bloom filter."""
    word_idx, bits = _bloom_positions(hashes, len(bloom))
    return ((bloom[word_idx] >> bits) & 1).all(axis=0)


def _extract_line_keys(
    texts: pa.Array, min_chars: int
) -> tuple[np.ndarray, pa.Array, pa.ListArray]:
    """Return the text index, key and line numbers for each text's distinct keys of at least `min_chars` code points."""
    split = pc.split_pattern(pc.ascii_lower(texts), "\n")
    keys = pc.ascii_trim_whitespace(split.flatten())
    offsets = offsets_of(split.value_lengths().to_numpy())
    line_idx = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
    text_idx = segment_ids(offsets)
    key_codes = factorize(keys)[0]
    line_idx = line_idx[np.lexsort((key_codes[line_idx], text_idx[line_idx]))]
    runs = run_offsets(text_idx[line_idx], key_codes[line_idx])
    first_idx = line_idx[runs[:-1]]
    line_numbers = (line_idx - offsets[text_idx[line_idx]]).astype(np.int32)
    return (
        text_idx[first_idx],
        keys.take(first_idx).cast(pa.binary()),
        to_arrow_lists(line_numbers, runs),
    )


def _slice_line_hashes(texts: DataFrame, min_chars: int, n_slices: int) -> DataFrame:
    """Pre-aggregate line hashes into records of a filter `slice`, distinct `hashes` and their row counts (`rows`)."""
    flush_threshold = SLICE_LINES

    def aggregate_buffer(buffer: list[np.ndarray]) -> pa.RecordBatch:
        hashes, counts = np.unique(np.concatenate(buffer), return_counts=True)
        runs = run_offsets(
            slice_ids := ((hashes >> 32) * n_slices >> 32).astype(np.int32)
        )
        columns = {
            "hashes": to_arrow_lists(hashes.view(np.int64), runs),
            "rows": to_arrow_lists(counts.astype(np.int32), runs),
        }
        return pa.record_batch({"slice": slice_ids[runs[:-1]]} | columns)

    def hash_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for chunk in chunks(batches):
            buffer.append(hash_strings(_extract_line_keys(chunk["text"], min_chars)[1]))
            if (n_buffered := n_buffered + len(buffer[-1])) >= flush_threshold:
                yield aggregate_buffer(buffer)
                buffer, n_buffered = [], 0
        if n_buffered:
            yield aggregate_buffer(buffer)

    return texts.mapInArrow(
        hash_partition, "slice int, hashes array<long>, rows array<int>"
    )


def find_candidate_hashes(
    docs: DataFrame, min_chars: int, bits_per_line: float = BITS_PER_LINE
) -> DataFrame:
    """Return the `hash` and row count (`rows`) of every key found in multiple rows, at a ~1% false positive rate."""
    texts = select_text_columns(docs).select("text")
    n_lines_sql = r"octet_length(text) - octet_length(replace(text, '\n')) + 1"
    max_long_lines = texts.agg(
        expr(f"sum(least({n_lines_sql}, (octet_length(text) + 1) DIV {min_chars + 1}))")
    ).first()[0]
    n_slices = max(
        math.ceil((max_long_lines or 0) / SLICE_LINES),
        docs.sparkSession.sparkContext.defaultParallelism,
    )

    def count_repeated_hashes(group: pa.Table) -> pa.Table:
        hashes = from_arrow_lists(group["hashes"])[0].view(np.uint64)
        counts = from_arrow_lists(group["rows"])[0]
        seen = RepeatFilter.empty(max(math.ceil(len(hashes) * bits_per_line / 64), 1))
        batches = [
            slice(start, start + HASHES_PER_BATCH)
            for start in range(0, len(hashes), HASHES_PER_BATCH)
        ]
        for batch in batches:
            seen.add(hashes[batch].repeat(np.minimum(counts[batch], 2)))
        is_candidate = np.concatenate(
            [may_hold(seen.twice, hashes[batch]) for batch in batches]
        )
        codes, candidates = factorize(hashes[is_candidate].view(np.int64))
        return pa.table(
            {
                "hash": candidates,
                "rows": np.bincount(codes, counts[is_candidate]).astype(np.int64),
            }
        )

    by_slice = (
        _slice_line_hashes(texts, min_chars, n_slices)
        .repartitionById(n_slices, "slice")
        .groupBy("slice")
    )
    return by_slice.applyInArrow(count_repeated_hashes, "hash long, rows long")


def _filter_lines_by_hash(
    texts: DataFrame, min_chars: int, wanted: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    """Select the lines of each chunk whose hash is in `wanted(chunk)`, which must return a sorted array."""

    def filter_chunk(chunk: pa.RecordBatch) -> dict:
        (text_idx, keys, line_numbers), candidates = _extract_line_keys(
            chunk["text"], min_chars
        ), wanted(chunk)
        hashes = hash_strings(keys).view(np.int64)
        matched_idx = np.flatnonzero(
            candidates.searchsorted(hashes, "right") > candidates.searchsorted(hashes)
        )
        id_columns = {
            name: chunk[name].take(text_idx[matched_idx])
            for name in ("doc_id", "digest")
        }
        return id_columns | {
            "key": keys.take(matched_idx),
            "lines": line_numbers.take(matched_idx),
        }

    return map_chunks(
        texts, filter_chunk, "doc_id long, digest long, key binary, lines array<int>"
    )


def suspected_lines(
    docs: DataFrame, candidates: DataFrame, min_chars: int
) -> DataFrame:
    """Return `doc_id`, text `digest`, `key` and zero-based `lines` for each row's keys whose hash is in `candidates`.

    `candidates` holds rows from `find_candidate_hashes`. If it is too large to broadcast, it is joined to the line
    hashes instead, and each row receives only its own candidates.
    """
    texts = select_text_columns(docs, digest=text_digest())
    if is_small(candidates, 8):
        broadcast_hashes = docs.sparkSession.sparkContext.broadcast(
            np.sort(candidates.select("hash").toArrow()["hash"])
        )
        return _filter_lines_by_hash(
            texts, min_chars, lambda chunk: broadcast_hashes.value
        )

    def hash_lines(chunk: pa.RecordBatch) -> dict:
        text_idx, keys, _ = _extract_line_keys(chunk["text"], min_chars)
        id_columns = {name: chunk[name].take(text_idx) for name in ("doc_id", "digest")}
        return id_columns | {"hash": hash_strings(keys).view(np.int64)}

    line_hashes = map_chunks(texts, hash_lines, "doc_id long, digest long, hash long")
    hot_keys = HotKeys.of(candidates, "hash", weight=col("rows"))
    by_row = salted_join(
        line_hashes, candidates.select("hash").hint("merge"), "hash", hot=hot_keys
    ).groupBy("doc_id", "digest")
    row_candidates = stored(
        by_row.agg(collect_set("hash").alias("verdict")), "held-suspects"
    )
    joined, hashes_col = join_doc_results(
        texts, row_candidates, 64 + 8 * size("verdict")
    )
    return _filter_lines_by_hash(
        joined.where(isnotnull(hashes_col)),
        min_chars,
        lambda chunk: np.sort(from_arrow_lists(chunk[hashes_col])[0]),
    )


def _with_dropped_lines(
    docs: DataFrame, rule: BoilerplateRule, bits_per_line: float
) -> tuple[DataFrame, str]:
    hash_counts = find_candidate_hashes(docs, rule.min_chars, bits_per_line)
    frequent_hashes = stored(
        hash_counts.where(col("rows") >= rule.min_documents), "line-hashes"
    )
    candidate_lines = stored(
        suspected_lines(docs, frequent_hashes, rule.min_chars), "suspected-lines"
    )
    confirmed_keys = (
        candidate_lines.select("key", "doc_id")
        .distinct()
        .groupBy("key")
        .agg(
            count("*").alias("documents"),
            (F.max if rule.descending else F.min)("doc_id").alias("keeper"),
        )
        .where(col("documents") >= rule.min_documents)
    )
    duplicates = (
        salted_join(candidate_lines, confirmed_keys, "key")
        .where("NOT doc_id <=> keeper")
        .groupBy("doc_id", "digest")
    )
    lines_to_drop = stored(
        duplicates.agg(flatten(collect_set("lines")).alias("verdict")), "dropped-lines"
    )
    release(frequent_hashes, candidate_lines)
    return join_doc_results(docs, lines_to_drop, 64 + 4 * size("verdict"))


def _remove_lines(dropped: str) -> Column:
    """Return the text without the line numbers listed in the `dropped` column, or unchanged if that column is null."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_idx = array_except(sequence(lit(0), size(lines) - 1), dropped)
        return array_join(transform(remaining_idx, lambda i: lines[i]), "\n")

    # Bind the lines to a lambda argument so that the text is split once rather than once per line.
    cleaned_text = transform(
        array(F.split(sanitized_text(), "\n")), join_remaining_lines
    )[0]
    return when(isnull(dropped) | isnull("text"), col("text")).otherwise(cleaned_text)


def line_report(
    docs: DataFrame,
    rule: BoilerplateRule = BoilerplateRule(),
    bits_per_line: float = BITS_PER_LINE,
) -> DataFrame:
    """Return `doc_id`, the original line count `n_lines`, `n_dropped` and the deduplicated `text` for each row.

    A null or empty text counts as one empty line and is left unchanged. A text whose lines are all dropped becomes
    empty. Rows that share an id count as one document, and each of them is rewritten. Rows with a null id likewise
    count as one document, which is ordered last.
    Long texts are not truncated, other columns are ignored regardless of name, and empty input returns no rows.
    """
    annotated, dropped_col = _with_dropped_lines(docs, rule, bits_per_line)
    return annotated.select(
        document_id().alias("doc_id"),
        size(F.split(sanitized_text(), "\n")).cast("long").alias("n_lines"),
        coalesce(array_size(dropped_col), lit(0)).cast("long").alias("n_dropped"),
        _remove_lines(dropped_col).alias("text"),
    )


def drop_repeated_lines(
    docs: DataFrame,
    rule: BoilerplateRule = BoilerplateRule(),
    bits_per_line: float = BITS_PER_LINE,
) -> DataFrame:
    """Remove repeated lines from `text` as described in `line_report`, preserving all rows and columns."""
    annotated, dropped_col = _with_dropped_lines(docs, rule, bits_per_line)
    return annotated.withColumn("text", _remove_lines(dropped_col)).drop(dropped_col)
