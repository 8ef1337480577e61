"""Random forests (Breiman, 2001) and extra trees (Geurts, Ernst and Wehenkel, 2006) of any depth, on any table.

The top levels of each tree are fitted with distributed aggregations, and individual tasks then fit each subtree on
the rows that reach it. MLlib's forests are limited to 30 levels and held in a single process; these are stored as a
table, and the rows to predict are shuffled to them. Forests trained only for scoring vote in the tasks that fit them,
and are never stored.
"""

import itertools
import math
from abc import abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    expr,
    length,
    monotonically_increasing_id,
    try_divide,
)

from assayflow.functions.segments import offsets_of, run_offsets
from assayflow.learners.base import (
    PREDICTION_SCHEMA,
    LabelStats,
    Learner,
    TreePredictor,
    Trial,
    group_by_key,
    filter_trial_views,
    compute_label_stats,
)
from assayflow.learners.binning import MAX_BINS, compute_bin_edges
from assayflow.learners.blocks import to_blocks, repartition_examples
from assayflow.learners.crowns import (
    MAX_PARTITION_PAIRS,
    TASK_BYTES,
    TOP_TREES_BUNDLE,
    ROUTED_BLOCK_SCHEMA,
    TopTrees,
    TreeGroup,
    PredictionInput,
    fit_tree_group,
    fit_and_vote,
    shuffle_row_bytes,
)
from assayflow.learners.growth import TreeGrowthConfig
from assayflow.learners.trees import Trees
from assayflow.learners.votes import (
    VOTE_SCHEMA,
    VoteAggregator,
    split_votes_by_block,
    limits_of,
)
from assayflow.operators.batches import (
    CACHED_BATCH_BYTES,
    CachedBatchTable,
    held_for_scans,
    map_batches,
)
from assayflow.runtime import parallel_map, stored, create_df_from_rows

# Working memory a task needs per row, excluding the features.
WORKING_BYTES = 200
# Up to this size, shuffling the rows is faster than aggregating a forest level by level.
FEW_BYTES = 2**28
# Maximum open nodes in a group's top trees, and maximum tree groups trained concurrently.
MAX_OPEN_NODES = 2**14
MAX_CONCURRENT_TREE_GROUPS = 4
FORESTS_PER_BATCH = 50
# Approximate on-disk size of a fully grown tree, per training row.
TREE_BYTES = 12

_PART_KEY_COLUMNS = ["grove", "bundle"]


def _to_blocks_with_ids(
    examples: DataFrame, edges: Mapping[int, np.ndarray] | None
) -> DataFrame:
    return to_blocks(examples, edges).withColumn("block", monotonically_increasing_id())


class ForestPredictor(TreePredictor):
    """Forests stored as a table of `parts`. Each group's top trees route rows to the partitions with their subtrees."""

    def __init__(
        self,
        trials: Sequence[Trial],
        top_trees: Sequence[TopTrees],
        parts: DataFrame | None,
        edges: Mapping[int, np.ndarray] | None,
        task_rows: int,
    ):
        super().__init__(trials)
        self.crowns = top_trees
        self.parts = parts
        self.edges = edges
        self.task_rows = task_rows

    @property
    def groves(self) -> list[TreeGroup]:
        return [top_trees.grove for top_trees in self.crowns]

    def predict(self, examples: DataFrame) -> DataFrame:
        spark = examples.sparkSession
        groups = self.groves
        trials_by_inputs = group_by_key(self.trials, lambda trial: trial.inputs)
        if not trials_by_inputs:
            return create_df_from_rows(spark, [], PREDICTION_SCHEMA)
        aggregator = VoteAggregator(self.trials, groups[0].labels)
        view_groups = [
            (view, group_id)
            for view, width in trials_by_inputs
            for group_id in self._groves_of(view, width)
        ]
        top_trees_by_group = {
            group_id: self.crowns[group_id] for _, group_id in view_groups
        }

        def route_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            """For each block and tree group, yield the routed blocks and a record with the top trees' votes in `x`."""
            for i, (view, block_id) in enumerate(
                zip(batch["view"].to_pylist(), batch["block"].to_pylist())
            ):
                for group_id, top_trees in (
                    (group_id, top_trees_by_group[group_id])
                    for group_view, group_id in view_groups
                    if group_view == view
                ):
                    pairs = top_trees.grove.pairs(
                        block := top_trees.grove.block(batch[i : i + 1])
                    )
                    aggregator.add(
                        votes := aggregator.blank(block),
                        block,
                        top_trees.grove.numbers,
                        top_trees.trees,
                        *pairs,
                    )
                    top_votes = block._replace(x=votes.T).as_row() | {
                        "bundle": TOP_TREES_BUNDLE,
                        "marks": b"",
                        "pairs": 0,
                    }
                    metadata = {
                        "grove": group_id,
                        "width": block.x.shape[1],
                        "block": block_id,
                    }
                    for record in itertools.chain(
                        [top_votes], top_trees.visits(block, *pairs, top_trees.host)
                    ):
                        yield pa.RecordBatch.from_pylist([record | metadata])

        def vote_partition(routed_blocks: pa.Table, parts: pa.Table) -> Iterator[dict]:
            """For each routed block, yield a block whose `x` holds this partition's votes for each trial."""
            top_trees = top_trees_by_group[parts["grove"][0].as_py()]
            bundles = parts["bundle"].to_pylist()
            part_index_by_bundle = {bundle: i for i, bundle in enumerate(bundles)}
            pair_offsets = offsets_of(routed_blocks["pairs"].to_numpy())
            for start, end in itertools.pairwise(
                run_offsets(pair_offsets[:-1] // MAX_PARTITION_PAIRS)
            ):
                votes = aggregator.blank(
                    block := top_trees.grove.block(chunk := routed_blocks[start:end])
                )
                for bundle, *pairs in top_trees.arrivals(block, chunk):
                    aggregator.add(
                        votes,
                        block,
                        top_trees.grove.numbers,
                        Trees.from_row(parts, part_index_by_bundle[bundle]),
                        *pairs,
                    )
                yield from split_votes_by_block(votes, block, chunk)

        blocks_df = _to_blocks_with_ids(
            filter_trial_views(examples, self.trials), self.edges
        )
        routed_df = stored(
            map_batches(
                blocks_df,
                route_batch,
                f"{ROUTED_BLOCK_SCHEMA}, grove long, width long, block long",
            ),
            "visits",
        )
        votes_df = self._meet(
            routed_df.where(col("bundle") != TOP_TREES_BUNDLE),
            vote_partition,
            VOTE_SCHEMA,
        )
        return aggregator.predictions(
            votes_df.union(
                routed_df.where(col("bundle") == TOP_TREES_BUNDLE).select(
                    votes_df.columns
                )
            )
        )

    def input_gains(self, trial: Trial) -> np.ndarray:
        """Return each feature's share of a tree's row-weighted impurity decrease, summed over the trial's trees."""
        limits = limits_of(trial)
        groups_by_id = {
            group_id: self.groves[group_id]
            for group_id in self._groves_of(*trial.inputs)
        }

        def extract_gains(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            for row, group_id in enumerate(batch["grove"].to_pylist()):
                tree, *split_columns = Trees.from_row(batch, row).gains(*limits)
                gains = pa.record_batch(
                    [groups_by_id[group_id].numbers[tree], *split_columns],
                    ["tree", "feature", "gain"],
                )
                yield gains.filter(groups_by_id[group_id].views[tree] == trial.view)

        parts_df = self.parts.where(col("grove").isin(list(groups_by_id)))
        splits_df = map_batches(
            parts_df, extract_gains, "tree long, feature int, gain double"
        )
        splits_df = splits_df.where(col("tree") < trial.setting["trees"])
        share = try_divide("gain", F.sum("gain").over(Window.partitionBy("tree")))
        shares_df = (
            splits_df.groupBy("tree", "feature")
            .agg(F.sum("gain").alias("gain"))
            .withColumn("share", share)
        )
        importances = dict(shares_df.groupBy("feature").sum("share").collect())
        return np.array(
            [importances.get(feature) or 0.0 for feature in range(trial.width)]
        )

    def _groves_of(self, view: int, width: int) -> list[int]:
        """Return the IDs of the tree groups that contain the forest for this view and width."""
        return [
            group_id
            for group_id, group in enumerate(self.groves)
            if group.growth.width == width and view in group.views
        ]

    def _meet(
        self, routed_df: DataFrame, func: Callable[..., Iterator[dict]], schema: str
    ) -> DataFrame:
        """Cogroup routed blocks with tree parts by prediction partition and apply `func(routed_blocks, parts)`.

        Partitions that receive many rows are salted across several tasks.
        """

        def process_cogroup(routed_blocks: pa.Table, parts: pa.Table) -> pa.Table:
            return (
                pa.Table.from_pylist(list(func(routed_blocks, parts)))
                if routed_blocks.num_rows
                else pa.table({})
            )

        spark = routed_df.sparkSession
        cogroup_keys = ["grove", "host", "task"]
        task_counts = (
            routed_df.groupBy(*_PART_KEY_COLUMNS)
            .agg(ceil(F.sum(length("ids")) / (8 * self.task_rows)))
            .collect()
        )
        assignments = [
            (group_id, bundle, partition_id, num_tasks)
            for group_id, partition_id, num_tasks in task_counts
            for bundle in np.flatnonzero(self.crowns[group_id].host == partition_id)
        ]
        lookup_dfs = (
            create_df_from_rows(
                spark, assignments, "grove long, bundle long, host long, tasks long"
            )
            for _ in range(2)
        )
        blocks_df, parts_df = (
            df.join(broadcast(lookup_df), _PART_KEY_COLUMNS)
            for df, lookup_df in zip((routed_df, self.parts), lookup_dfs)
        )
        blocks_df = blocks_df.withColumn("task", expr("pmod(xxhash64(block), tasks)"))
        parts_df = parts_df.withColumn("task", expr("explode(sequence(0L, tasks - 1))"))
        # An explicit partition count stops AQE from coalescing partitions that are small but expensive to process.
        num_cogroups = sum(num_tasks for *_, num_tasks in task_counts)
        num_partitions = max(
            min(2 * num_cogroups, spark.sparkContext.defaultParallelism),
            num_cogroups // 4,
            1,
        )
        left, right = (
            df.repartition(num_partitions, *cogroup_keys).groupBy(*cogroup_keys)
            for df in (blocks_df, parts_df)
        )
        return left.cogroup(right).applyInArrow(process_cogroup, schema)


def _should_use_histograms(config: TreeGrowthConfig, trees: int, rows: int) -> bool:
    """Return whether to fit whole trees from aggregates, because a batch's aggregates are smaller than its row copies."""
    num_copies = min(trees, config.width)
    bytes_per_feature = 32 if config.random_cuts else 24 * MAX_BINS
    aggregate_bytes = (
        trees * 2.0 ** min(config.depth, 64) * config.tried * bytes_per_feature
    )
    return (
        aggregate_bytes <= num_copies * CACHED_BATCH_BYTES
        and num_copies * rows * shuffle_row_bytes(config) > FEW_BYTES
    )


def _plan_tree_groups(
    trials: Sequence[Trial],
    config: TreeGrowthConfig,
    labels: Mapping[int, LabelStats],
    task_rows: int,
) -> list[tuple[TreeGroup, int]]:
    """Split the forests of one width, each sized for its largest trial, into groups whose top trees stay small.

    Each group is paired with its maximum rows per stub, which is 0 if its top trees cover the full depth.
    """
    trials_by_view = group_by_key(trials, lambda trial: trial.view)
    forest_sizes = {
        view: max(trial.setting["trees"] for trial in view_trials)
        for view, view_trials in trials_by_view.items()
    }
    views, tree_numbers = np.array(
        [
            (view, tree_number)
            for view, num_trees in forest_sizes.items()
            for tree_number in range(num_trees)
        ]
    ).T
    max_stub_rows = (
        0
        if _should_use_histograms(
            config,
            max(forest_sizes.values()),
            max(labels[view].n for view in forest_sizes),
        )
        else task_rows
    )
    peak_open_nodes = [
        math.ceil(
            labels[view].n / max_stub_rows if max_stub_rows else 2 ** (config.depth - 2)
        )
        for view in views
    ]
    spans = itertools.pairwise(
        run_offsets(offsets_of(peak_open_nodes)[:-1] // MAX_OPEN_NODES)
    )
    return [
        (
            TreeGroup(config, views[start:end], tree_numbers[start:end], labels),
            max_stub_rows,
        )
        for start, end in spans
    ]


class _TrainingPlan(NamedTuple):
    """The `trials` that have rows, their tree groups with maximum rows per stub (`groves`), and the training `blocks`."""

    trials: Sequence[Trial]
    groves: Sequence[tuple[TreeGroup, int]]
    blocks: DataFrame
    edges: Mapping[int, np.ndarray] | None
    task_rows: int

    def predictor(self) -> ForestPredictor:
        """Fit and store the forests."""
        top_trees, part_dfs = self._grown(
            lambda blocks, group_id: fit_tree_group(
                blocks, group_id, *self.groves[group_id]
            )
        )
        return ForestPredictor(
            self.trials,
            top_trees,
            reduce(DataFrame.union, part_dfs),
            self.edges,
            self.task_rows,
        )

    def predictions(self, unseen: DataFrame) -> DataFrame:
        """Fit the forests and predict `unseen`, storing only the votes.

        A task receives all prediction rows of its partition, so if those outnumber the training rows the forests are
        stored instead.
        """
        labels, unseen = self.groves[0][0].labels, filter_trial_views(
            unseen, self.trials
        )
        if any(
            n > labels[view].n for view, n in unseen.groupBy("view").count().collect()
        ):
            return self.predictor().predict(unseen)
        aggregator = VoteAggregator(self.trials, labels)
        used_features = F.slice("x", 1, max(trial.width for trial in self.trials))

        def vote_with_top_trees(batch: pa.RecordBatch) -> Iterator[dict]:
            for i, view in enumerate(batch["view"].to_pylist()):
                for top_trees in (
                    top_trees
                    for top_trees in all_top_trees
                    if view in top_trees.grove.views
                ):
                    pairs = top_trees.grove.pairs(
                        block := top_trees.grove.block(record := batch[i : i + 1])
                    )
                    aggregator.add(
                        votes := aggregator.blank(block),
                        block,
                        top_trees.grove.numbers,
                        top_trees.trees,
                        *pairs,
                    )
                    yield from split_votes_by_block(votes, block, record)

        with held_for_scans(
            _to_blocks_with_ids(unseen.withColumn("x", used_features), self.edges)
        ) as unseen_blocks:
            all_top_trees, vote_dfs = self._grown(
                lambda blocks, group_id: fit_and_vote(
                    blocks,
                    PredictionInput(unseen_blocks, aggregator),
                    *self.groves[group_id],
                )
            )
            top_votes_df = stored(
                unseen_blocks.mapped(vote_with_top_trees, VOTE_SCHEMA), "votes"
            )
        return aggregator.predictions(reduce(DataFrame.union, vote_dfs, top_votes_df))

    def _grown(
        self, fit_group: Callable[[CachedBatchTable, int], tuple]
    ) -> tuple[Sequence[TopTrees], list[DataFrame]]:
        with held_for_scans(self.blocks) as blocks:
            spark = self.blocks.sparkSession
            group_ids = range(len(self.groves))
            top_trees, dfs_by_group = zip(
                *parallel_map(
                    spark,
                    lambda group_id: fit_group(blocks, group_id),
                    group_ids,
                    MAX_CONCURRENT_TREE_GROUPS,
                )
            )
        return top_trees, list(itertools.chain(*dfs_by_group))


def _build_training_plan(
    examples: DataFrame,
    trials: Sequence[Trial],
    max_features_fn: Callable[[int], int],
    bins: int | None,
    task_rows: int | None,
) -> _TrainingPlan | None:
    """Plan one forest per feature set, or return None if no trial has rows. Thresholds are random without `bins`."""
    for trial in trials:
        depth, min_split = limits_of(trial)
        if (
            trial.setting["trees"] < 1
            or not (depth is None or depth >= 1)
            or min_split < 2
        ):
            raise ValueError(f"not a forest setting: {dict(trial.setting)}")
    labels = compute_label_stats(examples, trials)
    if not (trials := [trial for trial in trials if trial.view in labels]):
        return None
    edges = compute_bin_edges(examples, trials, bins) if bins else None
    task_rows = task_rows or TASK_BYTES // (
        WORKING_BYTES + max(trial.width for trial in trials) * (1 if bins else 8)
    )

    groups = []
    for width, width_trials in group_by_key(trials, lambda trial: trial.width).items():
        config = TreeGrowthConfig(
            width,
            max_features_fn(width),
            max(trial.setting["depth"] or math.inf for trial in width_trials),
            not bins,
        )
        groups += _plan_tree_groups(width_trials, config, labels, task_rows)
    max_view_rows = max(stats.n for stats in labels.values())
    cost_per_row = max(len(group.views) * group.growth.tried for group, _ in groups)
    return _TrainingPlan(
        trials,
        groups,
        to_blocks(
            repartition_examples(examples, trials, max_view_rows, cost_per_row, edges)
        ),
        edges,
        task_rows,
    )


class _ForestLearner(Learner):
    @abstractmethod
    def _planted(
        self, examples: DataFrame, trials: Sequence[Trial]
    ) -> _TrainingPlan | None:
        """Build the training plan for the trials' forests."""

    def fit(self, examples: DataFrame, trials: Sequence[Trial]) -> ForestPredictor:
        plan = self._planted(examples, trials)
        return plan.predictor() if plan else ForestPredictor([], [], None, None, 0)

    def fit_predict(
        self, examples: DataFrame, trials: Sequence[Trial], unseen: DataFrame
    ) -> DataFrame:
        plan = self._planted(examples, trials)
        return (
            plan.predictions(unseen)
            if plan
            else create_df_from_rows(examples.sparkSession, [], PREDICTION_SCHEMA)
        )

    def batches(self, trials: Sequence[Trial]) -> list[list[Trial]]:
        trials_per_forest = group_by_key(
            sorted(trials, key=lambda trial: trial.width), lambda trial: trial.inputs
        ).values()
        return [
            sum(batch, [])
            for batch in itertools.batched(trials_per_forest, FORESTS_PER_BATCH)
        ]

    def stored_bytes(self, trials: Sequence[Trial]) -> int:
        return TREE_BYTES * max(trial.setting["trees"] for trial in trials)


@dataclass(frozen=True)
class RandomForest(_ForestLearner):
    """Bootstrapped trees with the settings `trees`, `depth` (None for unlimited) and `min_split` (default 2).

    Regression considers all features at each split, and classification the square root of their number; on a 0/1
    label the variance is half the Gini impurity. Split thresholds lie between `bins` quantile bins. `task_rows`
    overrides how many rows of a node one task handles, which changes where trees are fitted but not the result.
    """

    classification: bool
    bins: int = MAX_BINS
    task_rows: int | None = None

    def _planted(
        self, examples: DataFrame, trials: Sequence[Trial]
    ) -> _TrainingPlan | None:
        return _build_training_plan(
            examples,
            trials,
            math.isqrt if self.classification else int,
            self.bins,
            self.task_rows,
        )


@dataclass(frozen=True)
class ExtraTrees(_ForestLearner):
    """A classifier with the same settings as `RandomForest`, in which every tree is trained on all rows.

    Each split samples sqrt(number of features) candidates from the features that vary in the node, draws one uniform
    threshold within the node's range of each, and picks the best by Gini impurity.
    """

    task_rows: int | None = None

    def _planted(
        self, examples: DataFrame, trials: Sequence[Trial]
    ) -> _TrainingPlan | None:
        return _build_training_plan(examples, trials, math.isqrt, None, self.task_rows)
