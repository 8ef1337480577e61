"""Score documents with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

Each order interpolates its maximum-likelihood estimate with the next lower order, down to a uniform distribution:

    P_n(token | context) = w * count(context, token) / count(context) + (1 - w) * P_(n-1)(token | shorter context)

The weight w depends on the order and on the bit length of the context count. Weights are fitted by
expectation-maximisation (EM) on a tuning subset of the training documents, with that subset's counts subtracted.

N-grams are not pruned and the counts are never collected to the driver. Documents are packed into blocks, each block
looks up its distinct n-grams by 64-bit hash, and the shard that owns a hash returns its total count over all blocks.
Each n-gram is therefore shuffled once per block, regardless of its frequency.
"""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    floor,
    lit,
    log2,
    pmod,
    when,
    xxhash64,
)

from assayflow.functions.segments import offsets_of, run_offsets, splitmix64
from assayflow.llm.arrays import (
    to_arrow_lists,
    factorize,
    from_arrow_lists,
    segment_ids,
    reduce_segments,
)
from assayflow.llm.scratch import release, stored
from assayflow.llm.texts import Words, chunks, document_id, select_text_columns

BLOCK_TOKENS = 2**20
# A block id stores the block's token offset within its source partition in these low bits, and the partition id above.
OFFSET_BITS = 36
# Sentinels used in place of a word hash for the end-of-document token and the start-of-document context.
END, START = 1, 2
# Document roles: contributes counts; contributes counts and tunes the weights; excluded from training.
COUNTED, TUNING, HELD_OUT = range(3)

BUCKETS = 64
# Tuning tokens are binned by the log2 ratio of their estimate to the lower-order probability, in steps of 1/32.
POOLS_PER_DOUBLING = 32
MOST_STEPS, TOLERANCE = 1000, 1e-9

_SCORE_SCHEMA = """doc_id long, held_out boolean, n_tokens long, n_known long,
             base_score double, score double, unseen_score double"""


@dataclass(frozen=True)
class Mixture:
    """Model parameters other than the n-gram counts: training corpus totals and `weights[n - 1][bucket]`."""

    texts: int
    tokens: int | np.ndarray
    vocabulary: int
    weights: tuple[np.ndarray, ...] = ()

    def estimates(
        self, order: int, counts: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's maximum-likelihood estimate and context bucket. `counts[n - 1]` holds n-gram counts."""
        if order == 1:
            context_counts = np.full(counts.shape[1], self.tokens)
        else:
            # Every word is followed by a token, so the context count equals the previous token's (n-1)-gram count.
            context_counts = np.roll(counts[order - 2], 1)
            context_counts[offsets[:-1]] = self.texts
        return (
            counts[order - 1] / np.maximum(context_counts, 1),
            np.frexp(context_counts)[1],
        )

    def probabilities(self, counts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each token's probability under the fitted orders. Unknown words share one extra vocabulary entry."""
        probs = np.full(counts.shape[1], 1 / (self.vocabulary + 1))
        for order, weights in enumerate(self.weights, 1):
            estimate, bucket = self.estimates(order, counts, offsets)
            probs += weights[bucket] * (estimate - probs)
        return probs

    def scores(self, counts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each document."""
        return reduce_segments(
            np.add, np.log10(self.probabilities(counts, offsets)), offsets, float
        )

    def without_each(self, lengths: np.ndarray) -> "Mixture":
        """Return a copy with leave-one-out totals, which exclude each token's own training document."""
        return replace(
            self, texts=self.texts - 1, tokens=self.tokens - lengths.repeat(lengths)
        )


@dataclass(frozen=True)
class ScoredCorpus:
    """Per-document scores and the fitted mixture."""

    scores: DataFrame
    mixture: Mixture


def fit_interpolation_weights(
    bucket: np.ndarray, ratio: np.ndarray, token_counts: np.ndarray
) -> np.ndarray:
    """Fit one weight per bucket by EM, from bins of tokens whose estimate is `ratio` times the lower-order probability.

    Add-one smoothing keeps the weights strictly between 0 and 1. Empty buckets are interpolated from their
    neighbours, and bucket 0 (unseen contexts) gets weight 0.
    """
    weights = np.full(BUCKETS, 0.5)
    totals = np.bincount(bucket, token_counts, BUCKETS)
    for _ in range(MOST_STEPS):
        weighted_ratio = weights[bucket] * ratio
        expected_counts = np.bincount(
            bucket,
            token_counts * weighted_ratio / (weighted_ratio + 1 - weights[bucket]),
            BUCKETS,
        )
        weights, prev_weights = (expected_counts + 1) / (totals + 2), weights
        if np.abs(weights - prev_weights).max() < TOLERANCE:
            break
    if len(nonempty_buckets := np.flatnonzero(totals)):
        weights = np.interp(
            np.arange(BUCKETS), nonempty_buckets, weights[nonempty_buckets]
        )
    weights[0] = 0
    return weights


def _encode_tokens(tokens: np.ndarray) -> dict:
    """Dictionary-encode a block's tokens as a frequency-sorted vocabulary and compressed byte planes of their ranks."""
    codes, vocabulary = factorize(tokens)
    by_frequency = np.argsort(-np.bincount(codes), kind="stable")
    byte_planes = (
        np.argsort(by_frequency).astype("<u4")[codes].view(np.uint8).reshape(-1, 4).T
    )
    ranks = pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)
    return {
        "vocabulary": [vocabulary.to_numpy()[by_frequency].tobytes()],
        "ranks": [ranks],
    }


def _iter_ngram_hashes(block: pa.RecordBatch | pa.Table) -> Iterator[np.ndarray]:
    """Yield, for n = 1, 2, ..., the hashes of the n-grams ending at each token in a block."""
    offsets = offsets_of(from_arrow_lists(block["lengths"])[0])
    byte_planes = np.frombuffer(
        pa.decompress(block["ranks"][0].as_buffer(), 4 * offsets[-1], "zstd"), np.uint8
    )
    ranks = np.ascontiguousarray(byte_planes.reshape(4, -1).T).view("<u4").ravel()
    hashes = tokens = np.frombuffer(block["vocabulary"][0].as_py(), np.uint64)[ranks]
    while True:
        yield hashes
        contexts = np.roll(hashes, 1)
        contexts[offsets[:-1]] = START
        hashes = splitmix64(contexts) + tokens


def _blocks(docs: DataFrame, block_tokens: int) -> DataFrame:
    """Tokenize and pack whole documents of the same role into blocks, one row of about `block_tokens` tokens each."""

    def pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_id, buffers = TaskContext.get().partitionId() << OFFSET_BITS, {}

        def flush_block(role: int) -> pa.RecordBatch:
            nonlocal block_id
            ids, lengths, tokens = zip(*buffers.pop(role))
            ids, lengths, tokens = (
                pa.concat_arrays(ids),
                np.concatenate(lengths),
                np.concatenate(tokens),
            )
            metadata = {
                "block": [block_id],
                "role": [role],
                "n_texts": [len(ids)],
                "n_tokens": [len(tokens)],
            }
            block_id += len(tokens)
            list_columns = {
                "doc_ids": to_arrow_lists(ids, [0, len(ids)]),
                "lengths": to_arrow_lists(lengths, [0, len(ids)]),
            }
            return pa.record_batch(metadata | list_columns | _encode_tokens(tokens))

        for chunk in chunks(batches, block_tokens):
            for role in chunk["role"].unique().to_pylist():
                role_docs = chunk.filter(pc.equal(chunk["role"], role))
                words = Words.of(pc.ascii_lower(role_docs["text"]))
                tokens = np.insert(words.hashes(), words.offsets[1:], END)
                buffers.setdefault(role, []).append(
                    (role_docs["doc_id"], words.counts + 1, tokens)
                )
                if (
                    sum(len(buffered_tokens) for _, _, buffered_tokens in buffers[role])
                    >= block_tokens
                ):
                    yield flush_block(role)
        yield from map(flush_block, list(buffers))

    metadata_schema = "block long, role long, n_texts long, n_tokens long"
    payload_schema = (
        "doc_ids array<long>, lengths array<long>, vocabulary binary, ranks binary"
    )
    return docs.mapInArrow(pack_blocks, f"{metadata_schema}, {payload_schema}")


def _lookup_ngram_counts(blocks: DataFrame, order: int, num_shards: int) -> DataFrame:
    """Return, per block and shard, the training `counts` of the block's distinct n-grams, sorted by hash.

    Tuning blocks also get `deleted`, the counts over all tuning documents. The sum of `n_distinct` is the number of
    distinct n-grams in the training set.
    """

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        ):
            hashes, counts = np.unique(
                next(itertools.islice(_iter_ngram_hashes(block), order - 1, None)),
                return_counts=True,
            )
            shard_ids = ((hashes >> 32) * num_shards >> 32).astype(np.int32)
            shard_offsets = run_offsets(shard_ids)
            block_keys = {
                name: pa.repeat(block[name][0], len(shard_offsets) - 1)
                for name in ("block", "role")
            }
            counts *= block["role"][0].as_py() != HELD_OUT
            list_columns = {
                "hashes": to_arrow_lists(hashes.view(np.int64), shard_offsets),
                "counts": to_arrow_lists(counts.astype(np.int32), shard_offsets),
            }
            yield pa.record_batch(
                block_keys | {"shard": shard_ids[shard_offsets[:-1]]} | list_columns
            )

    def aggregate_shard_counts(requests: pa.Table) -> pa.Table:
        (hashes, offsets), (counts, _) = from_arrow_lists(
            requests["hashes"]
        ), from_arrow_lists(requests["counts"])
        codes = factorize(hashes)[0]
        is_tuning = requests["role"].to_numpy() == TUNING
        tuning_mask = np.repeat(is_tuning, np.diff(offsets))
        totals, tuning_totals = (
            np.bincount(codes, block_counts).astype(np.int64)
            for block_counts in (counts, counts * tuning_mask)
        )
        count_columns = {
            "counts": to_arrow_lists(totals[codes], offsets),
            "deleted": to_arrow_lists(
                tuning_totals[codes[tuning_mask]],
                offsets_of(np.diff(offsets) * is_tuning),
            ),
            "n_distinct": np.count_nonzero(totals) * (np.arange(len(requests)) == 0),
        }
        return pa.table(
            {name: requests[name] for name in ("block", "role", "shard")}
            | count_columns
        )

    key_schema = "block long, role long, shard int"
    requests = blocks.drop("doc_ids").mapInArrow(
        build_requests, f"{key_schema}, hashes array<long>, counts array<int>"
    )
    by_shard = requests.repartitionById(num_shards, "shard").groupBy("shard")
    ngram_counts = by_shard.applyInArrow(
        aggregate_shard_counts,
        f"{key_schema}, counts array<long>, deleted array<long>, n_distinct long",
    )
    return ngram_counts.withColumn("order", lit(order))


def _counts_per_token(
    block: pa.Table, ngram_counts: pa.Table, *columns: str
) -> np.ndarray:
    """Return the count of the n-gram ending at each token in a block, indexed by (column, order, token)."""
    counts = []
    for order, hashes in zip(
        range(1, pc.max(ngram_counts["order"]).as_py() + 1), _iter_ngram_hashes(block)
    ):
        order_counts = ngram_counts.filter(
            pc.equal(ngram_counts["order"], order)
        ).sort_by("shard")
        inverse_indices = np.unique(hashes, return_inverse=True)[1]
        counts.append(
            [
                from_arrow_lists(order_counts[column])[0][inverse_indices]
                for column in columns
            ]
        )
    return np.stack(counts, axis=1)


def _within_document_counts(
    block: pa.Table, offsets: np.ndarray, max_order: int
) -> np.ndarray:
    """Return how often the n-gram ending at each token occurs in its own document, indexed by (order, token)."""
    doc_hashes = splitmix64(segment_ids(offsets).astype(np.uint64))
    codes_by_order = (
        factorize(hashes ^ doc_hashes)[0]
        for hashes in itertools.islice(_iter_ngram_hashes(block), max_order)
    )
    return np.stack([np.bincount(codes)[codes] for codes in codes_by_order])


def _map_blocks_with_counts(
    blocks: DataFrame, ngram_counts: DataFrame, func: Callable, schema: str
) -> DataFrame:
    """Apply `func` to each block and its n-gram counts, distributed round-robin over tasks sized by token count."""
    partition_expr = f"shiftright(block, {OFFSET_BITS})"
    offset_expr = f"(block & {2**OFFSET_BITS - 1})"
    sizes = blocks.selectExpr("sum(n_tokens)", f"max({partition_expr}) + 1").first()
    num_tokens, num_source_partitions = (size or 1 for size in sizes)
    num_tasks = max(math.ceil(num_tokens / BLOCK_TOKENS), num_source_partitions)
    task_id = expr(
        f"int(pmod({partition_expr} + {num_source_partitions} * ({offset_expr} DIV {BLOCK_TOKENS}), {num_tasks}))"
    )
    repartitioned_dfs = (
        df.withColumn("task", task_id).repartitionById(num_tasks, "task")
        for df in (blocks, ngram_counts)
    )
    left, right = (df.groupBy("task", "block") for df in repartitioned_dfs)
    return left.cogroup(right).applyInArrow(func, schema)


def _tune_weights(
    blocks: DataFrame, ngram_counts: DataFrame, mixture: Mixture, max_order: int
) -> tuple[np.ndarray, ...]:
    """Fit the weights from the lowest order up. The totals in `mixture` must exclude the tuning documents."""

    def subtract_tuning_counts(block: pa.Table, block_counts: pa.Table) -> pa.Table:
        counts, tuning_counts = _counts_per_token(
            block, block_counts, "counts", "deleted"
        )
        return pa.table(
            {
                "lengths": block["lengths"],
                "counts": to_arrow_lists(
                    (counts - tuning_counts).ravel(), [0, counts.size]
                ),
            }
        )

    def bin_ratios(lower_order_mixture: Mixture) -> DataFrame:
        def compute_ratios(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in (
                batch[row : row + 1] for batch in batches for row in range(len(batch))
            ):
                counts = from_arrow_lists(block["counts"])[0].reshape(max_order, -1)
                offsets = offsets_of(from_arrow_lists(block["lengths"])[0])
                estimate, bucket = lower_order_mixture.estimates(
                    len(lower_order_mixture.weights) + 1, counts, offsets
                )
                ratio = estimate / lower_order_mixture.probabilities(counts, offsets)
                yield pa.record_batch(
                    {"bucket": bucket[bucket > 0], "ratio": ratio[bucket > 0]}
                )

        ratios_df = tuning_df.mapInArrow(compute_ratios, "bucket int, ratio double")
        by_bin = ratios_df.groupBy("bucket", floor(log2("ratio") * POOLS_PER_DOUBLING))
        return by_bin.agg(avg("ratio").alias("ratio"), count("*").alias("tokens"))

    tuning_inputs = (df.where(col("role") == TUNING) for df in (blocks, ngram_counts))
    tuning_df = stored(
        _map_blocks_with_counts(
            *tuning_inputs,
            subtract_tuning_counts,
            "lengths array<long>, counts array<long>",
        ),
        "tuning",
    )
    for _ in range(max_order):
        bins = bin_ratios(mixture).toArrow()
        order_weights = fit_interpolation_weights(
            *(bins[name].to_numpy() for name in ("bucket", "ratio", "tokens"))
        )
        mixture = replace(mixture, weights=(*mixture.weights, order_weights))
    release(tuning_df)
    return mixture.weights


def is_tuning_text(one_in: int = 16) -> Column:
    """Return the default tuning-set predicate, which samples a fixed fraction of documents by a hash of their ids."""
    return pmod(xxhash64(lit("tuning"), document_id()), lit(one_in)) == 0


def score_documents(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    tuning: Column | None = None,
    block_tokens: int = BLOCK_TOKENS,
) -> ScoredCorpus:
    """Train the model on all rows where `held_out` is not true, then score every row.

    Text is split on ASCII whitespace, with A-Z lower-cased and an end token appended. The score columns are
    `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `base_score` (log10 probability under an
    add-one unigram model), `score` (under the full model, using all training counts) and `unseen_score`.
    `unseen_score` is a leave-one-out score that excludes the row's own counts, so training and held-out rows are
    comparable.

    Null, empty or blank text yields only the end token. Every row is counted and scored regardless of its id. With no
    training documents all scores are 0; with no `tuning` documents the weights default to 0.5.
    Long texts are not truncated, other columns are ignored regardless of name, and empty input returns no rows.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    role = (
        when(held_out, HELD_OUT)
        .when(is_tuning_text() if tuning is None else tuning, TUNING)
        .otherwise(COUNTED)
    )
    blocks = stored(
        _blocks(select_text_columns(docs, role=role), block_tokens), "token-blocks"
    )
    totals = np.zeros((3, 2), np.int64)
    for row in blocks.groupBy("role").sum("n_texts", "n_tokens").collect():
        totals[row.role] = row[1:]

    num_shards = max(
        math.ceil(totals[:, 1].sum() / block_tokens),
        4 * docs.sparkSession.sparkContext.defaultParallelism,
    )
    # Materialize the orders sequentially so that only one order's shuffle files are on disk at a time.
    counts_by_order = [
        stored(_lookup_ngram_counts(blocks, n, num_shards), "ngram-counts")
        for n in range(1, order + 1)
    ]
    vocab_size = counts_by_order[0].agg(F.sum("n_distinct")).first()[0] or 0
    ngram_counts = reduce(DataFrame.unionByName, counts_by_order)
    weights = _tune_weights(
        blocks, ngram_counts, Mixture(*totals[COUNTED].tolist(), vocab_size), order
    )
    mixture = Mixture(*(totals[COUNTED] + totals[TUNING]).tolist(), vocab_size, weights)

    def score_block(block: pa.Table, block_counts: pa.Table) -> pa.Table:
        (counts,), (lengths, _) = _counts_per_token(
            block, block_counts, "counts"
        ), from_arrow_lists(block["lengths"])
        offsets = offsets_of(lengths)
        unigram_probs = (counts[0] + 1) / (mixture.tokens + mixture.vocabulary + 1)
        is_held_out = block["role"][0].as_py() == HELD_OUT
        scores = mixture.scores(counts, offsets)
        if is_held_out:
            unseen_scores = scores
        else:
            unseen_scores = mixture.without_each(lengths).scores(
                counts - _within_document_counts(block, offsets, order), offsets
            )
        columns = {
            "doc_id": pc.list_flatten(block["doc_ids"]),
            "held_out": np.full(len(lengths), is_held_out),
            "n_tokens": lengths,
            "n_known": reduce_segments(np.add, counts[0] > 0, offsets),
            "base_score": reduce_segments(
                np.add, np.log10(unigram_probs), offsets, float
            ),
            "score": scores,
            "unseen_score": unseen_scores,
        }
        return pa.table(columns)

    return ScoredCorpus(
        _map_blocks_with_counts(
            blocks, ngram_counts.drop("deleted"), score_block, _SCORE_SCHEMA
        ),
        mixture,
    )
