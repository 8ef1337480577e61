"""Fit the top levels of trees with distributed aggregations, and route rows from there to the subtrees.

A *tree group* (`grove`) is a set of trees, from one or more views, trained in the same scans. Its roots, and every
node with more rows than a task can hold, are split using aggregates. These nodes form the group's *top trees*, which
have a bounded size and end in *stubs*: placeholders for the subtrees that remain to be fitted.

Stubs are fitted and stored in *bundles*, and bundles are grouped into training partitions (`site`). A row is shuffled
to a partition once, with a bitmask of the trees that route it there. All stubs of a partition lie on the same side of
root splits on the same feature, so they share most of their rows, and rows beyond those splits are never sent.
Partitions are processed in *waves* of bounded size.

If the rows to predict are known in advance, they are shuffled along with the training rows. Each bundle then votes on
them as soon as it is fitted, and is never stored.

The top trees cover the full depth if the trees are so shallow that their aggregates are smaller than their rows.
"""

import math
import threading
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from assayflow.functions.matrices import split_batch_by_key, to_vector
from assayflow.functions.segments import offsets_of, run_offsets, stable_argsort
from assayflow.learners.base import LabelStats
from assayflow.learners.blocks import BLOCK_SCHEMA, Block
from assayflow.learners.growth import (
    BIN_BITS,
    LABEL_QUANTIZATION_STEPS,
    TreeGrowthConfig,
    NodeRows,
    find_best_bin_splits,
    bootstrap_weights,
    tree_seeds,
)
from assayflow.learners.trees import STUB, TREE_SCHEMA, Trees
from assayflow.learners.votes import (
    VOTE_SCHEMA,
    VoteAggregator,
    split_votes_by_block,
    combine_votes,
)
from assayflow.operators.batches import CachedBatchTable, compute_fan_in
from assayflow.runtime import LARGE_ROW_OPTIONS, shuffle_cleanup, stored

# Number of (row, tree) pairs a task processes at a time, and its memory budget for a single node.
PAIRS_AT_ONCE, TASK_BYTES = 2**17, 2**26
# Maximum pairs per training partition, and maximum nodes across the bundles of one prediction partition.
MAX_PARTITION_PAIRS = HOST_NODES = 2**21
# Maximum values a partition evaluates per level. It runs as one task, so more candidate features need more partitions.
MAX_PARTITION_VALUES = 2**25
# Shuffle budget per core for one wave. A wave keeps all cores busy, so only a few run concurrently.
WAVE_BYTES = 2**28
MAX_CONCURRENT_WAVES = 2
# Histograms are shuffled in chunks of 2 ** SHEAF_BITS cells, and each task sums about SHEAVES_PER_TASK chunks.
SHEAF_BITS, SHEAVES_PER_TASK = BIN_BITS + 6, 128
# Sentinel bundle ID for a tree group's top trees.
TOP_TREES_BUNDLE = -1
# Sentinel block ID for training rows, which receive no votes.
TRAINING_BLOCK_ID = -1

TREE_PART_SCHEMA = f"grove long, bundle long, {TREE_SCHEMA}"
# A block routed to the bundles starting at `bundle`. `marks` is a (row, tree) bitmask with `pairs` bits set.
ROUTED_BLOCK_SCHEMA = f"{BLOCK_SCHEMA}, bundle long, marks binary, pairs long"

_wave_semaphore = threading.BoundedSemaphore(MAX_CONCURRENT_WAVES)


def shuffle_row_bytes(config: TreeGrowthConfig) -> int:
    """Return the size of a shuffled row: its ID, its label, and its raw or binned features."""
    return 16 + config.width * (8 if config.random_cuts else 1)


class TreeGroup(NamedTuple):
    """Trees sharing a growth config, with each tree's view, its index in that view's forest, and `labels` by view."""

    growth: TreeGrowthConfig
    views: np.ndarray
    numbers: np.ndarray
    labels: Mapping[int, LabelStats]

    def block(self, rows: pa.Table | pa.RecordBatch) -> Block:
        """Decode the packed rows of one view, keeping only the features these trees use."""
        block = Block.of(rows, float if self.growth.random_cuts else np.uint8)
        return block._replace(x=np.asfortranarray(block.x[:, : self.growth.width]))

    def pairs(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Return the cross product of the trees of the block's view and the block's rows."""
        trees = np.flatnonzero(self.views == block.view)
        return trees.repeat(len(block.ids)), np.tile(
            np.arange(len(block.ids)), len(trees)
        )

    def weights(self, block: Block, numbers: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return sample weights by tree and row, or per pair if `ids` is a column vector.

        Every bootstrap sample includes the smallest ID, so none is empty.
        """
        if self.growth.random_cuts:
            return np.ones(np.broadcast_shapes((len(numbers), 1), ids.shape), np.int64)
        return np.maximum(
            bootstrap_weights(numbers, ids), ids == self.labels[block.view].first_id
        )

    def steps(self, block: Block) -> np.ndarray:
        """Quantize the block's labels to integer steps of their view's label range."""
        stats = self.labels[block.view]
        return np.rint(
            (block.labels - stats.least)
            / (stats.greatest - stats.least or 1)
            * LABEL_QUANTIZATION_STEPS
        ).astype(int)


@dataclass(frozen=True)
class _CrownRows:
    """Distributed counterpart of `NodeRows` for the open nodes of the top trees. Each query runs one scan.

    Rows are assigned to nodes by replaying `moves` from the nodes' `roots`, so no per-row state has to be kept or
    recovered.
    """

    blocks: CachedBatchTable
    grove: TreeGroup
    roots: np.ndarray
    moves: tuple = ()

    def only(self, keep_mask: np.ndarray) -> "_CrownRows":
        if keep_mask.all():
            return self
        renumbered = np.where(keep_mask, keep_mask.cumsum() - 1, -1)
        return replace(
            self, roots=self.roots[keep_mask], moves=(*self.moves, (renumbered, None))
        )

    def divided(self, feature: np.ndarray, cut: np.ndarray) -> "_CrownRows":
        return replace(
            self, roots=np.tile(self.roots, 2), moves=(*self.moves, (feature, cut))
        )

    def totals(self) -> list[np.ndarray]:
        return self._merged(NodeRows.totals, [np.add] * 4 + [np.minimum, np.maximum])

    def ranges(self, inputs: np.ndarray) -> list[np.ndarray]:
        return self._merged(NodeRows.ranges, [np.minimum, np.maximum], inputs)

    def left_sums(self, inputs: np.ndarray, cuts: np.ndarray) -> list[np.ndarray]:
        return self._merged(NodeRows.left_sums, [np.add, np.add], inputs, cuts)

    def best_cuts(self, inputs: np.ndarray) -> list[np.ndarray]:
        """Sum and search the histograms on the executors, collecting only the best split of each."""
        locate_rows = self._locator()
        num_candidates = inputs.shape[1]
        spark = self.blocks.table.sparkSession
        # Number histograms in tree order, so the few trees processed at a time touch only a few chunks.
        node_rank = stable_argsort(self.roots).argsort()

        def build_histograms(batch: pa.RecordBatch) -> Iterator[tuple[int, bytes]]:
            for nodes, rows in locate_rows(batch):
                histograms = []
                first_histogram = node_rank[nodes] * num_candidates
                for slot, (cells, weights, sums) in enumerate(
                    rows.cells(inputs[nodes])
                ):
                    cells = (
                        first_histogram[cells >> BIN_BITS] + slot
                    ) << BIN_BITS | cells % 2**BIN_BITS
                    histograms.append(
                        np.column_stack([cells, np.diff(weights), np.diff(sums)])
                    )
                cell_stats = np.vstack(histograms)
                cell_stats = cell_stats.take(
                    stable_argsort(cell_stats[:, 0] >> SHEAF_BITS), axis=0
                )
                for start, end in pairwise(
                    run_offsets(chunk_ids := cell_stats[:, 0] >> SHEAF_BITS)
                ):
                    yield int(chunk_ids[start]), _pack_histogram(cell_stats[start:end])

        def find_best_splits(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunk_totals = defaultdict(lambda: np.zeros((2, 2**SHEAF_BITS), np.int64))
            for chunk_id, packed in (
                record
                for batch in batches
                for record in zip(*batch.to_pydict().values())
            ):
                cells, *sums = _unpack_histogram(packed)
                for total, partial in zip(chunk_totals[chunk_id], sums):
                    total[cells & 2**SHEAF_BITS - 1] += partial
            for chunk_id, sums in chunk_totals.items():
                cells = chunk_id << SHEAF_BITS | (occupied := np.flatnonzero(sums[0]))
                score, cut = find_best_bin_splits(
                    cells, *map(offsets_of, sums[:, occupied])
                )
                yield pa.record_batch(
                    {
                        "histogram": np.unique(cells >> BIN_BITS),
                        "merit": score,
                        "cut": cut,
                    }
                )

        num_chunks = math.ceil(inputs.size * 2**BIN_BITS / 2**SHEAF_BITS)
        num_tasks = max(
            min(num_chunks, self.blocks.batches.getNumPartitions()),
            num_chunks // SHEAVES_PER_TASK,
        )
        with shuffle_cleanup(spark):
            chunks_df = self.blocks.mapped(
                build_histograms, "sheaf int, counted binary"
            ).repartitionById(num_tasks, "sheaf")
            best = (
                chunks_df.mapInArrow(
                    find_best_splits, "histogram long, merit double, cut double"
                )
                .toArrow()
                .sort_by("histogram")
            )
        return [
            to_vector(best[name]).reshape(inputs.shape)[node_rank]
            for name in ("merit", "cut")
        ]

    def _locator(
        self,
    ) -> Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, NodeRows]]]:
        """Return a function that yields the open nodes a batch reaches and their rows, a few trees at a time."""
        group = self.grove
        moves = self.moves
        active_roots = np.unique(self.roots)

        def replay_moves(
            block: Block, roots: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            weights = group.weights(block, group.numbers[roots], block.ids)
            values = block.x.ravel("F")
            tree, row = np.nonzero(weights)
            node, weight = roots[tree], weights[tree, row]
            for lookup, cut in moves:
                if cut is not None:
                    node = node + len(cut) * (
                        values.take(lookup.take(node) * len(block.x) + row)
                        > cut.take(node)
                    )
                elif not (is_open := (node := lookup.take(node)) >= 0).all():
                    node = node[is_open]
                    row = row[is_open]
                    weight = weight[is_open]
            return node[order := stable_argsort(node)], row[order], weight[order]

        def locate_rows(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, NodeRows]]:
            for view, packed in split_batch_by_key(batch, "view"):
                if not len(trees := active_roots[group.views[active_roots] == view]):
                    continue
                quantized_labels = group.steps(block := group.block(packed))
                for start in range(
                    0,
                    len(trees),
                    step := max(PAIRS_AT_ONCE // len(quantized_labels), 1),
                ):
                    node, row, weight = replay_moves(block, trees[start : start + step])
                    if len(node):
                        runs = run_offsets(node)
                        yield node[runs[:-1]], NodeRows(
                            block.x,
                            block.labels,
                            quantized_labels,
                            row,
                            weight,
                            np.diff(runs),
                        )

        return locate_rows

    def _merged(
        self, stats_fn: Callable, reducers: Sequence[np.ufunc], *node_args: np.ndarray
    ) -> list[np.ndarray]:
        locate_rows = self._locator()
        shape = node_args[0].shape if node_args else self.roots.shape

        def aggregate_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
            accumulators = [
                np.full(
                    shape, {np.minimum: np.inf, np.maximum: -np.inf}.get(reducer, 0.0)
                )
                for reducer in reducers
            ]
            for nodes, rows in locate_rows(batch):
                for reducer, acc, partial in zip(
                    reducers,
                    accumulators,
                    stats_fn(rows, *(arg[nodes] for arg in node_args)),
                ):
                    acc[nodes] = reducer(acc[nodes], partial)
            return accumulators

        def merge_partials(
            left: list[np.ndarray], right: list[np.ndarray]
        ) -> list[np.ndarray]:
            return [
                reducer(*operands) for reducer, *operands in zip(reducers, left, right)
            ]

        return self.blocks.aggregate(
            aggregate_batch,
            merge_partials,
            compute_fan_in(len(reducers) * math.prod(shape)),
        )


def _pack_histogram(cell_stats: np.ndarray) -> bytes:
    """Serialize (cell, weight, sum) rows column by column, each in the narrowest dtype that fits.

    Cells are delta-encoded within a chunk, and sums are stored as multiples of their greatest common divisor.
    """
    cells, weights, sums = cell_stats.T
    scale = int(np.gcd.reduce(sums)) or 1
    columns = np.diff(cells, prepend=0) % 2**SHEAF_BITS, weights, sums // scale
    downcast = [column.astype(np.min_scalar_type(column.max())) for column in columns]
    return b"".join(
        [
            np.array([scale, *(column.itemsize for column in downcast)], np.int64),
            *downcast,
        ]
    )


def _unpack_histogram(packed: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deserialize the cells, their weights and their sums. Cell indices are only valid modulo the chunk size."""
    scale, *sizes = (header := np.frombuffer(packed, np.int64, 4)).tolist()
    n = (len(packed) - header.nbytes) // sum(sizes)
    columns = (
        np.frombuffer(packed, f"u{size}", n, header.nbytes + n * offset)
        for size, offset in zip(sizes, offsets_of(sizes))
    )
    deltas, weights, scaled_sums = (column.astype(np.int64) for column in columns)
    return deltas.cumsum(), weights, scaled_sums * scale


def _run_start_indices(*keys: np.ndarray) -> np.ndarray:
    """Return, for each entry, the start index of its run of consecutive entries with equal keys."""
    runs = run_offsets(*keys)
    return runs[:-1].repeat(np.diff(runs))


class TopTrees:
    """A tree group's top `trees`, with the `stubs` of each bundle and each node's `bundle` and index in it (`seat`).

    `site` maps each bundle to its training partition, and `host` to its prediction partition. Both kinds of partition
    are identified by their first bundle.
    """

    def __init__(self, trees: Trees, grove: TreeGroup):
        stubs = np.flatnonzero(trees.feature == STUB)
        root = trees.root[stubs]
        is_right = trees.branch[stubs] == trees.children[root, 1]
        stub_keys = np.array(
            [grove.views[root], trees.feature[root], is_right, trees.level[stubs]]
        )
        stubs, stub_keys = (
            stubs[order := np.lexsort(stub_keys[::-1])],
            stub_keys[:, order],
        )
        pair_offsets = offsets_of(trees.rows[stubs])[:-1]
        runs = run_offsets(
            *stub_keys,
            pair_offsets
            // (
                pairs_per_bundle := min(
                    PAIRS_AT_ONCE, TASK_BYTES // shuffle_row_bytes(grove.growth)
                )
            ),
        )
        self.trees = trees
        self.grove = grove
        self.stubs = [stubs[start:end] for start, end in pairwise(runs)]
        self.bundle, self.seat = np.full(
            (2, len(trees.feature)), TOP_TREES_BUNDLE, np.int32
        )
        self.bundle[stubs] = np.arange(len(runs) - 1).repeat(np.diff(runs))
        self.seat[stubs] = np.arange(len(stubs)) - runs[self.bundle[stubs]]

        # Just below the roots, stubs with the same key have nested row sets, so their union is no larger than one stub.
        buckets = pair_offsets // np.where(
            stub_keys[-1] == 1,
            min(MAX_PARTITION_PAIRS, MAX_PARTITION_VALUES // grove.growth.tried),
            pairs_per_bundle,
        )
        self.site = _run_start_indices(*stub_keys[:, runs[:-1]], buckets[runs[:-1]])
        max_nodes = 2 * np.minimum(
            trees.rows[stubs], 2.0 ** np.minimum(grove.growth.depth - stub_keys[-1], 64)
        )
        self.host = _run_start_indices(
            stub_keys[0, runs[:-1]], offsets_of(max_nodes)[runs[:-1]] // HOST_NODES
        )

    def visits(
        self,
        block: Block,
        root: np.ndarray,
        row: np.ndarray,
        partition_by_bundle: np.ndarray | None = None,
    ) -> Iterator[dict]:
        """Route the block's (root, row) pairs, yielding one `ROUTED_BLOCK_SCHEMA` record per target partition.

        `partition_by_bundle` defaults to the training partitions.
        """
        if not self.stubs:
            return
        target = np.append(
            self.site if partition_by_bundle is None else partition_by_bundle,
            TOP_TREES_BUNDLE,
        )[self.bundle[self.trees.ends(block.x, root, row)]]
        view_trees = np.flatnonzero(self.grove.views == block.view)
        order = stable_argsort(target - TOP_TREES_BUNDLE)
        target, tree, row, mask_bytes = (
            target[order],
            root[order] - view_trees[0],
            row[order],
            math.ceil(len(view_trees) / 8),
        )
        for span in (
            slice(*bounds) for bounds in pairwise(run_offsets(target).tolist())
        ):
            if (bundle := int(target[span.start])) != TOP_TREES_BUNDLE:
                is_routed = np.bincount(row[span], minlength=len(block.ids)) > 0
                bitmask = np.zeros(is_routed.sum() * mask_bytes, np.uint8)
                bits = (1 << (tree[span] & 7)).astype(np.uint8)
                np.add.at(
                    bitmask,
                    (np.cumsum(is_routed)[row[span]] - 1) * mask_bytes
                    + (tree[span] >> 3),
                    bits,
                )
                yield block.take(is_routed).as_row() | {
                    "bundle": bundle,
                    "marks": bitmask.tobytes(),
                    "pairs": len(bits),
                }

    def arrivals(
        self, block: Block, routed_blocks: pa.Table
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each bundle with its (stub index, row) pairs, sorted by stub index and row ID.

        `block` must be the decoded form of `routed_blocks`.
        """
        id_order = block.ids.argsort()
        first_tree = np.argmax(self.grove.views == block.view)
        bitmask = (
            np.frombuffer(b"".join(routed_blocks["marks"].to_pylist()), np.uint8)
            .reshape(len(id_order), -1)[id_order]
            .T.copy()
        )
        rows_by_tree = {}
        for tree in np.flatnonzero(
            np.unpackbits(np.bitwise_or.reduce(bitmask, axis=1), bitorder="little")
        ).tolist():
            rows_by_tree[first_tree + tree] = id_order[
                bitmask[tree >> 3] & 1 << (tree & 7) > 0
            ]
        row = np.concatenate(list(rows_by_tree.values()))
        stubs = self.trees.ends(
            block.x,
            np.repeat(list(rows_by_tree), list(map(len, rows_by_tree.values()))),
            row,
        )
        order = stable_argsort(
            (offsets_of(list(map(len, self.stubs)))[self.bundle] + self.seat)[stubs]
        )
        stubs, row = stubs[order], row[order]
        for start, end in pairwise(run_offsets(self.bundle[stubs])):
            yield int(self.bundle[stubs[start]]), self.seat[stubs[start:end]], row[
                start:end
            ]


class PredictionInput(NamedTuple):
    """The `blocks` of rows to predict, with block IDs, and the aggregator (`poll`) for their votes."""

    blocks: CachedBatchTable
    poll: VoteAggregator


def fit_tree_group(
    blocks: CachedBatchTable, number: int, grove: TreeGroup, max_stub_rows: int
) -> tuple[TopTrees, list[DataFrame]]:
    """Fit and store a tree group.

    Return its top trees, split down to nodes of at most `max_stub_rows` rows, and `TREE_PART_SCHEMA` DataFrames
    holding the top trees and every bundle.
    """
    top_trees, node_seeds = _fit_top_trees(blocks, grove, max_stub_rows)

    def fit_partition(routed_blocks: pa.Table) -> pa.Table:
        parts = (
            {"grove": [number], "bundle": [bundle]} | subtrees.as_row()
            for bundle, subtrees in _fit_subtrees(top_trees, node_seeds, routed_blocks)
        )
        return pa.concat_tables(map(pa.table, parts))

    part_dfs = _process_in_waves(
        [blocks],
        top_trees,
        lambda grouped: grouped.applyInArrow(fit_partition, TREE_PART_SCHEMA),
        "forest",
    )
    top_part = pa.table(
        {"grove": [number], "bundle": [TOP_TREES_BUNDLE]} | top_trees.trees.as_row()
    )
    return top_trees, [
        *part_dfs,
        stored(blocks.table.sparkSession.createDataFrame(top_part), "crown"),
    ]


def fit_and_vote(
    blocks: CachedBatchTable,
    prediction_input: PredictionInput,
    grove: TreeGroup,
    max_stub_rows: int,
) -> tuple[TopTrees, list[DataFrame]]:
    """Like `fit_tree_group`, but return `VOTE_SCHEMA` DataFrames of the bundles' votes on `prediction_input`.

    Votes from the top trees are not included.
    """
    (top_trees, node_seeds), aggregator = (
        _fit_top_trees(blocks, grove, max_stub_rows),
        prediction_input.poll,
    )

    def vote_partition(routed_blocks: pa.Table) -> pa.Table:
        if not (
            is_prediction := to_vector(routed_blocks["block"]) != TRAINING_BLOCK_ID
        ).any():
            return pa.table({})
        votes = aggregator.blank(
            block := grove.block(
                prediction_blocks := routed_blocks.filter(is_prediction)
            )
        )
        pairs_by_bundle = {
            bundle: pairs
            for bundle, *pairs in top_trees.arrivals(block, prediction_blocks)
        }
        for bundle, subtrees in _fit_subtrees(
            top_trees, node_seeds, routed_blocks.filter(~is_prediction)
        ):
            if bundle in pairs_by_bundle:
                aggregator.add(
                    votes, block, grove.numbers, subtrees, *pairs_by_bundle[bundle]
                )
        return pa.Table.from_pylist(
            list(split_votes_by_block(votes, block, prediction_blocks))
        )

    def aggregate_votes(grouped: GroupedData) -> DataFrame:
        return combine_votes(grouped.applyInArrow(vote_partition, VOTE_SCHEMA))

    return top_trees, _process_in_waves(
        [blocks, prediction_input.blocks], top_trees, aggregate_votes, "votes"
    )


def _fit_top_trees(
    blocks: CachedBatchTable, grove: TreeGroup, max_stub_rows: int
) -> tuple[TopTrees, np.ndarray]:
    roots = np.arange(len(grove.numbers))
    trees, node_seeds = grove.growth.grow(
        _CrownRows(blocks, grove, roots),
        roots,
        tree_seeds(grove.numbers),
        0,
        max_stub_rows,
    )
    return TopTrees(trees, grove), node_seeds


def _process_in_waves(
    tables: Sequence[CachedBatchTable],
    top_trees: TopTrees,
    transform: Callable[[GroupedData], DataFrame],
    name: str,
) -> list[DataFrame]:
    """For each wave, route the tables' rows to its partitions, apply `transform` and store the result."""
    spark, results = tables[0].table.sparkSession, []
    for wave in _plan_waves(
        top_trees, WAVE_BYTES * spark.sparkContext.defaultParallelism
    ):
        with _wave_semaphore, shuffle_cleanup(spark):
            results.append(
                stored(
                    transform(_route_to_partitions(tables, top_trees, wave)),
                    name,
                    LARGE_ROW_OPTIONS,
                )
            )
    return results


def _plan_waves(top_trees: TopTrees, max_bytes: int) -> list[np.ndarray]:
    """Return the bundles of each wave. A wave may always shuffle a full view, which keeps the number of waves low."""
    partition_offsets = run_offsets(top_trees.site)
    pair_offsets = offsets_of(
        [top_trees.trees.rows[stubs].sum() for stubs in top_trees.stubs]
    )
    max_view_rows = max(stats.n for stats in top_trees.grove.labels.values())
    row_offsets = offsets_of(
        np.diff(pair_offsets[partition_offsets]).clip(max=max_view_rows)
    )[:-1]
    wave_offsets = run_offsets(
        row_offsets
        // max(max_bytes // shuffle_row_bytes(top_trees.grove.growth), max_view_rows)
    )
    return [
        np.arange(start, end)
        for start, end in pairwise(partition_offsets[wave_offsets])
    ]


def _route_to_partitions(
    tables: Sequence[CachedBatchTable], top_trees: TopTrees, wave: np.ndarray
) -> GroupedData:
    """Return a wave's routed blocks, grouped by training partition.

    Training rows are routed through the trees that sampled them, and prediction rows through all trees.
    """
    group = top_trees.grove
    trees = top_trees.trees
    active_roots = np.unique(top_trees.trees.root[np.isin(top_trees.bundle, wave)])
    partition_ids = np.unique(top_trees.site[wave])
    partition_by_bundle = np.full(len(top_trees.site), TOP_TREES_BUNDLE)
    partition_by_bundle[wave] = top_trees.site[wave]

    def route_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        block_ids = (
            batch["block"].to_pylist()
            if "block" in batch.schema.names
            else [TRAINING_BLOCK_ID] * len(batch)
        )
        for i, (view, block_id) in enumerate(zip(batch["view"].to_pylist(), block_ids)):
            if len(roots := active_roots[group.views[active_roots] == view]):
                block = group.block(batch[i : i + 1])
                tree, row = np.nonzero(
                    group.weights(block, group.numbers[roots], block.ids)
                    + (block_id != TRAINING_BLOCK_ID)
                )
                for record in top_trees.visits(
                    block, roots[tree], row, partition_by_bundle
                ):
                    yield record | {
                        "block": block_id,
                        "turn": int(partition_ids.searchsorted(record["bundle"])),
                    }

    # An explicit partition count stops AQE from coalescing partitions that are small but expensive to process.
    num_pairs = trees.rows[np.isin(top_trees.bundle, wave)].sum()
    num_cores = tables[0].batches.context.defaultParallelism
    num_partitions = min(
        max(math.ceil(num_pairs / PAIRS_AT_ONCE / 2), num_cores), len(partition_ids)
    )
    routed_df = reduce(
        DataFrame.union,
        (
            table.mapped(route_batch, f"{ROUTED_BLOCK_SCHEMA}, block long, turn int")
            for table in tables
        ),
    )
    return routed_df.repartitionById(num_partitions, "turn").groupBy("turn")


def _fit_subtrees(
    top_trees: TopTrees, node_seeds: np.ndarray, routed_blocks: pa.Table
) -> Iterator[tuple[int, Trees]]:
    """Yield each bundle of a partition with the subtrees fitted on its training rows."""
    group, trees = top_trees.grove, top_trees.trees
    quantized_labels = group.steps(block := group.block(routed_blocks))
    for bundle, stub_index, row in top_trees.arrivals(block, routed_blocks):
        tree_ids = trees.tree[stubs := top_trees.stubs[bundle]]
        weight = group.weights(
            block, group.numbers[tree_ids][stub_index], block.ids[row, None]
        )[:, 0]
        rows = NodeRows(
            block.x,
            block.labels,
            quantized_labels,
            row,
            weight,
            np.bincount(stub_index),
        )
        yield bundle, group.growth.grow(
            rows, tree_ids, node_seeds[stubs], trees.level[stubs[0]].item()
        )[0]
