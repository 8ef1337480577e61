"""Measure vocabulary divergence between the sources of a corpus, and find each source's distinctive terms.

A *group* is one source within one language. A term's smoothed share in a group depends only on its count there, its
*level*. The distance between two groups therefore follows from their contingency table: the number of terms at each
pair of levels. With one indicator column per (group, level), multiplying the indicator matrix by its transpose gives
all contingency tables at once.

The product is partitioned into blocks of terms and panels of groups. Each task multiplies one block of two panels and
applies the cost function to its part of the tables, so it emits one value per pair and block. All arithmetic is exact.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    desc,
    expr,
    greatest,
    least,
    lit,
    make_valid_utf8,
    row_number,
)

from assayflow.llm.arrays import (
    to_arrow_binary,
    factorize,
    from_arrow_binary,
    segment_ids,
)
from assayflow.llm.scratch import stored
from assayflow.llm.texts import Words, chunks, select_text_columns
from assayflow.operators.joins import join_group_summary

# Bytes of text counted per chunk, and rows of counts a task buffers before aggregating and emitting them.
COUNTED_BYTES, HELD_ROWS = 2**21, 2**19
# Approximate number of terms per block and groups per panel.
BLOCK_TERMS, PANEL_GROUPS = 4096, 128
# Maximum terms and columns per side of one matrix product. Sums stay far below 2**24, so they are exact in float32.
PRODUCT_TERMS, PRODUCT_COLUMNS = 128, 2048

_GROUP_COLUMNS = ("lang", "source")
# Terms are runs of ASCII letters and non-ASCII bytes. This table lower-cases A-Z and maps non-term bytes to spaces.
_TERM_BYTE_MAP = np.array(
    [
        byte if byte > 127 else byte | 32 if chr(byte).isalpha() else 32
        for byte in range(256)
    ],
    "u1",
)

# One term's contribution to the distance between two groups, given its integer share in each. Must be symmetric.
CostFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]


def absolute_difference(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return the L1 cost, which sums to twice the total variation distance."""
    return np.abs(one - other)


@dataclass(frozen=True)
class VocabularyConfig:
    """Vocabulary settings. A language's vocabulary is the terms found in at least `min_documents` of its documents.

    `smoothing` is added to each vocabulary term's count, and shares are fixed-point integers out of `scale`.
    """

    min_documents: int = 30
    smoothing: int = 5
    scale: int = 10**9

    def __post_init__(self):
        if (
            min(self.min_documents, self.smoothing, self.scale) < 1
            or self.scale > 10**15
        ):
            raise ValueError(f"impossible settings: {self}")

    def share(self, count: str, total: str) -> Column:
        """Return the smoothed share for a term count, rounded down plus one. The decimals cannot overflow here."""
        numerator = f"CAST({count} + {self.smoothing} AS decimal(19)) * CAST({self.scale} AS decimal(16))"
        return expr(
            f"1 + {numerator} DIV greatest({total} + {self.smoothing} * n_terms, 1)"
        )


def _count_chunk_terms(chunk: pa.RecordBatch) -> pa.Table:
    data, offsets = from_arrow_binary(chunk["text"])
    words = Words.of(to_arrow_binary(_TERM_BYTE_MAP[data], offsets))
    codes, terms = factorize(words.strings())
    langs, sources = (factorize(chunk[name])[0] for name in _GROUP_COLUMNS)
    _, first_doc, group_idx = np.unique(
        langs * len(chunk) + sources, return_index=True, return_inverse=True
    )
    doc_terms, counts = np.unique(
        segment_ids(words.offsets) << 32 | codes, return_counts=True
    )
    cell_idx, cell_keys = factorize(
        first_doc[group_idx][doc_terms >> 32] << 32 | doc_terms & 2**32 - 1
    )
    doc_idx, term_idx = np.divmod(cell_keys.to_numpy(), 2**32)
    keys = {name: chunk[name].take(doc_idx) for name in _GROUP_COLUMNS} | {
        "term": terms.take(term_idx).cast(pa.string())
    }
    return pa.table(
        keys
        | {
            "count": np.bincount(cell_idx, counts).astype(np.int64),
            "documents": np.bincount(cell_idx),
        }
    )


def _count_partition_terms(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        by_term = pa.concat_tables(tables).group_by(
            [*_GROUP_COLUMNS, "term"], use_threads=False
        )
        sums = by_term.aggregate([("count", "sum"), ("documents", "sum")])
        return sums.rename_columns(
            {"count_sum": "count", "documents_sum": "documents"}
        ).to_batches()

    buffer = []
    for chunk in chunks(batches, COUNTED_BYTES):
        buffer.append(_count_chunk_terms(chunk))
        if sum(map(len, buffer)) >= HELD_ROWS:
            yield from merge_counts(buffer)
            buffer = []
    if buffer:
        yield from merge_counts(buffer)


class _IndicatorColumns(NamedTuple):
    """A batch of indicator columns for one matrix product, with the `group` and `share` each column represents."""

    indicators: np.ndarray
    group: np.ndarray
    share: np.ndarray


def _one_hot_encode(counts: np.ndarray, shares: np.ndarray) -> list[_IndicatorColumns]:
    """One-hot encode a term-by-group count matrix into bounded batches of columns. Zero also counts as a level."""
    n_terms, n_groups = counts.shape
    _, first_idx, col_idx = np.unique(
        counts * n_groups + np.arange(n_groups), return_index=True, return_inverse=True
    )
    indicators = np.zeros((n_terms, len(first_idx)), np.float32)
    np.put_along_axis(indicators, col_idx.reshape(counts.shape), 1, axis=1)
    slices = (
        slice(start, start + PRODUCT_COLUMNS)
        for start in range(0, len(first_idx), PRODUCT_COLUMNS)
    )
    return [
        _IndicatorColumns(
            indicators[:, cols],
            first_idx[cols] % n_groups,
            shares.take(first_idx[cols]),
        )
        for cols in slices
    ]


def _compute_block_distances(
    groups: pa.Table, cells: pa.Table, price: CostFunction
) -> pa.Table:
    """Compute one term block's contribution to the distance between each pair of `groups` across its two panels."""
    term_idx, terms = factorize(cells["term"].combine_chunks())
    coords = term_idx, pc.index_in(cells["source"], groups["source"]).to_numpy()
    counts = np.zeros((len(terms), len(groups)), np.int64)
    shares = counts + groups["share"].to_numpy()
    counts[coords], shares[coords] = (
        cells["count"].to_numpy(),
        cells["share"].to_numpy(),
    )

    low, high = (
        np.flatnonzero(pc.equal(groups["panel"], groups[side]))
        for side in ("low", "high")
    )
    # Terms absent from both panels appear in no block. To include them, block 0 adds the zero-count cost for the
    # whole vocabulary, and every block subtracts it for its own terms.
    n_absent = groups["n_terms"][0].as_py() * (groups["block"][0].as_py() == 0) - len(
        terms
    )
    zero_count_shares = (groups["share"].to_numpy()[side] for side in (low, high))
    distances = n_absent * price(
        *np.meshgrid(*zero_count_shares, indexing="ij")
    ).astype(np.int64)
    # Batch terms by frequency: similar terms have few distinct levels, and so need few indicator columns.
    by_frequency = np.argsort(counts.sum(axis=1))
    for start in range(0, len(terms), PRODUCT_TERMS):
        indexers = (
            np.ix_(by_frequency[start : start + PRODUCT_TERMS], side)
            for side in (low, high)
        )
        for left, right in product(
            *(_one_hot_encode(counts[idx], shares[idx]) for idx in indexers)
        ):
            contingency = left.indicators.T @ right.indicators
            row, column = np.divmod(
                np.flatnonzero(contingency > 0), contingency.shape[1]
            )
            cost = contingency[row, column].astype(np.int64) * price(
                left.share[row], right.share[column]
            )
            np.add.at(distances, (left.group[row], right.group[column]), cost)

    is_diagonal = groups["low"][0] == groups["high"][0]
    row, column = (
        np.triu_indices(len(low), 1)
        if is_diagonal
        else np.indices(distances.shape).reshape(2, -1)
    )
    pairs = (
        groups.select(_GROUP_COLUMNS)
        .take(low[row])
        .append_column("other", groups["source"].take(high[column]))
    )
    return pairs.append_column("distance", [distances[row, column]])


def _with_rank(rows: DataFrame, order_col: str, name: str) -> DataFrame:
    return rows.withColumn(
        "rank",
        row_number().over(
            Window.partitionBy(*_GROUP_COLUMNS).orderBy(desc(order_col), name)
        ),
    )


@dataclass(frozen=True)
class SourceAudit:
    """Term counts for a corpus. `groups` has one row per `lang` and `source`, with its `total` vocabulary term count.

    `cells` has one row per group and vocabulary `term` occurring in it, with its `count`, `share` and `lang_share`.
    """

    groups: DataFrame
    cells: DataFrame

    def distances(self, price: CostFunction = absolute_difference) -> DataFrame:
        """Return the `distance` from each group to every `other` source in its language, with a `rank`.

        Distances are summed over the vocabulary, and are 0 if it is empty. Ranks start at 1 within each group, by
        descending distance and then by name.
        """
        n_panels = f"ceil(n_sources / {PANEL_GROUPS})"
        n_blocks = f"greatest(ceil(n_terms / {BLOCK_TERMS}), 1)"
        tile_keys = ["lang", "block", "low", "high"]
        workload = (
            self.groups.selectExpr(
                f"sum({n_blocks} * {n_panels} * {n_panels} / n_sources)"
            ).first()[0]
            or 0
        )
        n_partitions = max(
            self.groups.sparkSession.sparkContext.defaultParallelism, int(workload / 8)
        )

        def partition_by_tile(
            rows: DataFrame, block_expr: str, *extra_cols: str
        ) -> DataFrame:
            columns = (*_GROUP_COLUMNS, "share", *extra_cols)
            panel_expr = f"pmod(xxhash64(source), {n_panels}) AS panel"
            replicated = rows.selectExpr(
                *columns,
                f"{block_expr} AS block",
                panel_expr,
                f"explode(sequence(0, {n_panels} - 1)) AS facing",
            )
            tiled = replicated.withColumns(
                {"low": least("panel", "facing"), "high": greatest("panel", "facing")}
            )
            return tiled.drop("facing").repartition(n_partitions, *tile_keys)

        groups = partition_by_tile(
            self.groups, f"explode(sequence(0, {n_blocks} - 1))", "n_terms"
        ).groupBy(*tile_keys)
        cells = partition_by_tile(
            self.cells, f"pmod(xxhash64(term), {n_blocks})", "term", "count"
        ).groupBy(*tile_keys)
        schema = "lang string, source string, other string, distance long"
        partials = groups.cogroup(cells).applyInArrow(
            lambda left, right: _compute_block_distances(left, right, price), schema
        )
        summed = partials.groupBy(*_GROUP_COLUMNS, "other").agg(
            F.sum("distance").alias("distance")
        )
        symmetric = summed.selectExpr(
            "lang",
            "stack(2, source, other, other, source) AS (source, other)",
            "distance",
        )
        return _with_rank(symmetric, "distance", "other")

    def telling_terms(self, top: int = 50) -> DataFrame:
        """Return each group's `top` terms by `excess` (group share minus language share), with their `rank`.

        Only terms that occur in the group and have a positive excess are included. Ties are broken by term byte order.
        """
        excesses = self.cells.selectExpr(
            *_GROUP_COLUMNS, "term", "share - lang_share AS excess"
        ).where("excess > 0")
        return _with_rank(excesses, "excess", "term").where(col("rank") <= top)


def audit_sources(
    docs: DataFrame, vocabulary: VocabularyConfig = VocabularyConfig()
) -> SourceAudit:
    """Count the terms in all rows (`text`, `lang`, `source`), with one scan and one shuffle of per-task partial sums.

    Null texts, languages and sources are treated as empty strings, and groups without terms are retained. Long texts
    are not truncated. Every row counts as a document, including duplicates. Other columns are ignored regardless of
    name, and empty input produces empty reports.
    """
    group_cols = {
        name: make_valid_utf8(coalesce(col(name).cast("string"), lit("")))
        for name in _GROUP_COLUMNS
    }
    texts = select_text_columns(docs, **group_cols).drop("doc_id")
    partial = texts.mapInArrow(
        _count_partition_terms,
        "lang string, source string, term string, count long, documents long",
    )
    sums = (F.sum(name).alias(name) for name in ("count", "documents"))
    counts = (
        partial.repartition("lang", "term").groupBy("lang", "term", "source").agg(*sums)
    )
    term_window = Window.partitionBy("lang", "term")
    counts = counts.withColumns(
        {
            f"lang_{name}": F.sum(name).over(term_window)
            for name in ("count", "documents")
        }
    )
    in_vocab = col("lang_documents") >= vocabulary.min_documents
    vocab_counts = stored(
        counts.where(in_vocab).select(*_GROUP_COLUMNS, "term", "count", "lang_count"),
        "term-counts",
    )

    group_counts = texts.selectExpr(*_GROUP_COLUMNS, "0L AS count").union(
        vocab_counts.select(*_GROUP_COLUMNS, "count")
    )
    totals = stored(
        group_counts.groupBy(*_GROUP_COLUMNS).agg(F.sum("count").alias("total")),
        "group-totals",
    )
    vocab_sizes = vocab_counts.groupBy("lang").agg(
        count_distinct("term").alias("n_terms")
    )
    lang_totals = totals.groupBy("lang").agg(
        F.sum("total").alias("lang_total"), F.count("*").alias("n_sources")
    )
    groups = join_group_summary(
        totals, lang_totals.join(vocab_sizes, "lang", "left").fillna(0), ["lang"]
    )
    shares = {
        "share": vocabulary.share("count", "total"),
        "lang_share": vocabulary.share("lang_count", "lang_total"),
    }
    cells = join_group_summary(vocab_counts, groups, _GROUP_COLUMNS).withColumns(shares)
    return SourceAudit(
        groups.withColumn("share", vocabulary.share("0", "total")), cells
    )
