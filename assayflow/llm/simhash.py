"""Near-duplicate document detection with SimHash (Charikar, 2002)."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct

from assayflow.functions.segments import offsets_of, ranges
from assayflow.llm.arrays import to_arrow_lists, reduce_segments
from assayflow.llm.components import connected_components
from assayflow.llm.hamming_trie import MAX_SUBTRIE_LEAVES, find_spanning_edges
from assayflow.llm.joins import salted_join, join_doc_results
from assayflow.llm.scratch import stored
from assayflow.llm.texts import Words, map_chunks, text_digest, select_text_columns

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42


def _shingle_hashes(words: Words, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 hash of every shingle and the offsets of each text's shingles."""
    all_words = to_arrow_lists(words.strings(), np.array([0, len(words.starts)]))
    joined = pc.binary_join(all_words, pa.scalar(b" ", pa.large_binary()))[0].as_py()
    word_offsets = offsets_of(words.ends - words.starts + 1)

    widths = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(widths > 0, words.counts - widths + 1, 0)
    starts = ranges(words.offsets[:-1], n_shingles)
    spans = map(
        slice,
        word_offsets[starts].tolist(),
        (word_offsets[starts + np.repeat(widths, n_shingles)] - 1).tolist(),
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(joined.__getitem__, spans), repeat(HASH_SEED)
    )
    return np.fromiter(hashes, "<u8", len(starts)), offsets_of(n_shingles)


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the `doc_id`, text `digest` and 64-bit `fingerprint` of every row.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in more than half of the
    shingle hashes, including duplicates. A text shorter than a shingle counts as one shingle; a text with no words
    has fingerprint 0.
    """

    def hash_chunk(chunk: pa.RecordBatch) -> dict:
        hashes, offsets = _shingle_hashes(
            Words.of(pc.ascii_lower(chunk["text"])), shingle_words
        )
        simhashes = np.zeros(len(chunk), np.uint64)
        # Count two bit positions at once, one in each half of a 64-bit sum.
        for bit in range(32):
            votes = reduce_segments(
                np.add, (hashes >> bit) & (2**32 + 1), offsets, np.uint64
            )
            for shift in (0, 32):
                simhashes |= (
                    2 * ((votes >> shift) & (2**32 - 1)) > np.diff(offsets)
                ).astype(np.uint64) << (bit + shift)
        return {
            "doc_id": chunk["doc_id"],
            "digest": chunk["digest"],
            "fingerprint": simhashes.view(np.int64),
        }

    return map_chunks(
        select_text_columns(docs, digest=text_digest()),
        hash_chunk,
        "doc_id long, digest long, fingerprint long",
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    subtrie_leaves: int = MAX_SUBTRIE_LEAVES,
) -> DataFrame:
    """Return the output of `compute_fingerprints` with `component_id` and `is_first` added.

    Fingerprints are connected if their Hamming distance is at most `max_distance`; the search is exact.
    `component_id` is the smallest `doc_id` in the connected component, and `is_first` flags that document.
    Fingerprints are deduplicated before the search.

    Null, empty and blank texts form one group. Duplicate rows each get the same result row. Different texts with
    the same id are handled separately, with ties broken by digest. A row with a null id is grouped normally, but is
    first only if no row in its group has an id. `subtrie_leaves` limits the work per step and does not affect results.
    Long texts are not truncated, other columns are ignored regardless of name, and empty input returns no rows.
    """
    if shingle_words < 1 or not 0 <= max_distance < 32:
        raise ValueError(
            "shingles need a word, and the distance must lie between 0 and 31 bits"
        )
    simhashes = stored(compute_fingerprints(docs, shingle_words), "fingerprints")
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "digest")
    distinct = stored(
        simhashes.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "distinct-fingerprints",
    )

    labels = connected_components(
        find_spanning_edges(distinct, max_distance, subtrie_leaves)
    ).toDF("fingerprint", "label")
    linked = stored(distinct.join(labels, "fingerprint"), "linked-fingerprints")
    component_mins = salted_join(
        linked.drop("first"),
        linked.groupBy("label").agg(F.min("first").alias("first")),
        "label",
    )
    canonical = (
        distinct.unionByName(component_mins.drop("label"))
        .groupBy("fingerprint")
        .agg(F.min("first").alias("first"))
    )
    return salted_join(simhashes, canonical, "fingerprint").select(
        *simhashes.columns,
        col("first.doc_id").alias("component_id"),
        (col("first") == sort_key).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the first row of each group from `find_near_duplicate_groups`, preserving all its columns."""
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    duplicates = (
        groups.groupBy("doc_id", "digest", "fingerprint", "is_first")
        .count()
        .where("NOT is_first OR count > 1")
    )
    results = stored(
        duplicates.selectExpr(
            "doc_id", "digest", "struct(is_first, fingerprint) AS verdict"
        ),
        "duplicates",
    )
    joined, result_col = join_doc_results(docs, results)
    deduplicated = joined.where(isnull(result_col))
    if not results.where("verdict.is_first").isEmpty():
        deduplicated = deduplicated.union(
            joined.where(f"{result_col}.is_first").dropDuplicates([result_col])
        )
    return deduplicated.drop(result_col)
