"""Aggregation of per-tree votes into forest predictions.

Votes are stored as blocks whose `x` has one column per trial. They are fixed-point integers in units of the trial's
scale, so the result depends neither on the summation order nor on where a tree was evaluated.
"""

import itertools
import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from assayflow.functions.columns import LABEL, ROW_ID
from assayflow.functions.segments import offsets_of, run_offsets
from assayflow.learners.base import PREDICTION_SCHEMA, LabelStats, Trial, group_by_key
from assayflow.learners.blocks import BLOCK_SCHEMA, Block
from assayflow.learners.trees import Trees

# `block` is the ID of the rows' source block, and `width` is the forest's number of features.
VOTE_SCHEMA = f"{BLOCK_SCHEMA}, width long, block long"


def limits_of(trial: Trial) -> tuple[int | None, int]:
    """Return a trial's maximum tree depth and the minimum number of rows required to split a node."""
    return trial.setting["depth"], trial.setting.get("min_split", 2)


class VoteAggregator:
    """Accumulates votes for a set of trials. `labels` holds the training label statistics of each view."""

    def __init__(self, trials: Sequence[Trial], labels: Mapping[int, LabelStats]):
        max_abs_label = {
            view: max(-stats.least, stats.greatest) for view, stats in labels.items()
        }
        self.by_inputs = group_by_key(trials, lambda trial: trial.inputs)
        self.unit = {
            trial.id: 2.0
            ** (math.frexp(max_abs_label[trial.view] * trial.setting["trees"])[1] - 62)
            for trial in trials
        }

    def blank(self, block: Block) -> np.ndarray:
        """Return a zeroed vote matrix of shape (trials, rows)."""
        return np.zeros(
            (len(self.by_inputs[block.view, block.x.shape[1]]), len(block.ids)),
            np.int64,
        )

    def add(
        self,
        votes: np.ndarray,
        block: Block,
        tree_indices: np.ndarray,
        trees: Trees,
        *pairs: np.ndarray,
    ) -> None:
        """Add the trees' votes for (root, row) pairs in place. `tree_indices` gives each tree's index in its forest."""
        trials, (roots, rows) = self.by_inputs[block.view, block.x.shape[1]], pairs
        end_nodes = trees.ends(block.x, roots, rows)
        tree_indices = tree_indices[trees.numbers][roots]
        values = {
            limits: trees.values(*limits, trees.levels[0] > 0)[end_nodes]
            for limits in set(map(limits_of, trials))
        }
        for trial_votes, trial in zip(votes, trials):
            quantised = np.rint(values[limits_of(trial)] / self.unit[trial.id]) * (
                tree_indices < trial.setting["trees"]
            )
            np.add.at(trial_votes, rows, quantised.astype(np.int64))

    def predictions(self, votes_df: DataFrame) -> DataFrame:
        """Average each row's complete set of votes (`VOTE_SCHEMA`) into predictions (`PREDICTION_SCHEMA`)."""

        def average_votes(votes: pa.Table) -> pa.Table:
            trials = self.by_inputs[
                (block := _sum_votes_by_row(votes)).view, votes["width"][0].as_py()
            ]
            totals = block.x * [self.unit[trial.id] for trial in trials]
            columns = {
                "trial": np.tile(
                    np.array([trial.id for trial in trials], np.int32), len(block.ids)
                ),
                ROW_ID: block.ids.repeat(len(trials)),
                LABEL: block.labels.repeat(len(trials)),
                "prediction": (
                    totals / [trial.setting["trees"] for trial in trials]
                ).ravel(),
            }
            return pa.table(columns)

        return votes_df.groupBy("block", "width").applyInArrow(
            average_votes, PREDICTION_SCHEMA
        )


def split_votes_by_block(
    votes: np.ndarray, block: Block, source_blocks: pa.Table
) -> Iterator[dict]:
    """Split the votes for a block concatenated from `source_blocks` into one `VOTE_SCHEMA` row per source block."""
    spans = itertools.pairwise(
        offsets_of([len(ids.as_buffer()) // 8 for ids in source_blocks["ids"]])
    )
    for span, block_id in zip(spans, source_blocks["block"].to_pylist()):
        yield block._replace(x=votes.T).take(slice(*span)).as_row() | {
            "width": block.x.shape[1],
            "block": block_id,
        }


def combine_votes(votes_df: DataFrame) -> DataFrame:
    """Sum partial votes so that each row appears once per forest. The result keeps `VOTE_SCHEMA`."""

    def merge_votes(votes: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            [
                _sum_votes_by_row(votes).as_row()
                | votes.select(["width", "block"])[:1].to_pylist()[0]
            ]
        )

    return votes_df.groupBy("block", "width").applyInArrow(merge_votes, VOTE_SCHEMA)


def _sum_votes_by_row(votes: pa.Table) -> Block:
    block = Block.of(votes, np.int64)
    block = block.take(np.argsort(block.ids))
    run_starts = run_offsets(block.ids)[:-1]
    return block.take(run_starts)._replace(x=np.add.reduceat(block.x, run_starts))
