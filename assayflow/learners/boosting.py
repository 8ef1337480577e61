"""Gradient-boosted trees with squared error or log-loss (Friedman, 2001).

Each tree is fitted to the residuals of all earlier trees, one level per scan. Rows stay in their partitions, and only
residual histograms are merged. A histogram is built for the smaller sibling only; the other is derived by subtracting
it from the parent's. MLlib's GBT starts from a full-weight tree, applies no Newton step to log-loss leaves, and scans
separately for each fold and hyperparameter setting. Here hundreds of ensembles share each scan, and those with the
same width and depth are trained together as an *ensemble group*.

Tree depth is unrestricted. Only existing nodes are stored, and a level too wide for one scan is spread over several.

Per-row state is only persisted at periodic checkpoints, and each scan replays the few trees built since the last one.
Recovering from a lost executor therefore costs no more than rereading its partitions.
"""

import itertools
import pickle
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from assayflow.functions.columns import LABEL
from assayflow.functions.matrices import split_batch_by_key, to_vector
from assayflow.functions.segments import offsets_of, ranges, run_offsets
from assayflow.learners.base import (
    BatchPredictor,
    Learner,
    TreePredictor,
    Trial,
    group_by_key,
    compute_label_stats,
)
from assayflow.learners.binning import MAX_BINS, compute_bin_edges, assign_bins
from assayflow.learners.blocks import to_input_matrix, repartition_examples
from assayflow.learners.linear import sigmoid
from assayflow.operators.batches import (
    CachedBatchTable,
    compute_fan_in,
    held_for_scans,
    map_batches,
    merge_by_key,
)
from assayflow.runtime import create_df_from_rows

# Approximate limit on the total histogram cells of ensembles that share scans.
CELLS_PER_BATCH = 2**21
# Tree depth is capped at this value when estimating that total.
PLANNED_DEPTH = 12
# Maximum histogram cells per ensemble group and scan. A scan always covers at least one node.
CELLS_PER_SCAN = 2**22
# Margins are checkpointed after one scan per feature, clipped to these bounds, so a replay costs about one scan.
FEWEST_SCANS_PER_CHECKPOINT = 32
MOST_SCANS_PER_CHECKPOINT = 100
# State size per ensemble and row: a margin and a node index, in two stored versions and one cached copy.
ROW_STATE_BYTES = 30
# Number of top tree levels fused into a single update. Node indices at that depth fit in one byte.
LEAP_LEVELS = 6
# The highest possible bin. Used as a threshold, it sends all rows of an unsplit node left.
NO_SPLIT_BIN = MAX_BINS - 1
# Sentinel node for rows that have reached a leaf. As an index, it selects the extra last entry of an update's arrays.
INACTIVE_NODE = -1
# Minimum per-row reduction in squared error, which rules out splits on rounding noise.
MIN_SPLIT_GAIN = 1e-20
# A feature is sparse in a state block if at most this fraction of rows fall outside its most frequent bin.
SPARSE_THRESHOLD = 0.4

# A state block is a pickled batch of examples sorted by view. It holds their views, feature-major bins, labels and
# sparse features, plus their margins and node indices for each ensemble group.
_STATE_BLOCK_SCHEMA = "slab binary"


class TreeNodes(NamedTuple):
    """Tree nodes as parallel arrays. A row goes to child `left`, or to `left + 1` if its bin exceeds `last_left`.

    A leaf is its own left child. `value` is the node's contribution to the margin if it is a leaf.
    """

    feature: np.ndarray
    last_left: np.ndarray
    gain: np.ndarray
    left: np.ndarray
    rows: np.ndarray
    value: np.ndarray


class Ensemble(NamedTuple):
    """A fitted ensemble. `nodes` stores the trees consecutively, each starting with its root."""

    start: float
    logistic: bool
    roots: np.ndarray
    nodes: TreeNodes

    def margins(self, bins: np.ndarray) -> np.ndarray:
        """Return the cumulative margin after each tree, indexed by (tree, row)."""
        nodes = self.nodes
        node = self.roots[:, None].repeat(len(bins), axis=1)
        rows = np.arange(len(bins))
        while ((left := nodes.left.take(node)) != node).any():
            node = left + (
                bins[rows, nodes.feature.take(node)] > nodes.last_left.take(node)
            )
        return self.start + np.cumsum(nodes.value.take(node), axis=0)


class _LevelUpdate(NamedTuple):
    """Per-node splits and margin updates for one tree level.

    `steps` holds the margin increments by node and side, or None if no row reaches a leaf.
    `left` is the index of the left child in the next level, or None if this is the last level.
    """

    feature: np.ndarray
    last_left: np.ndarray
    steps: np.ndarray | None
    left: np.ndarray | None


class _Leap(NamedTuple):
    """A fused update for the top tree levels: per ensemble, a perfect tree's splits and its leaves' `steps` and `node`.

    Each level lists all left children, then all right children. `node` is None if there are no further levels.
    """

    feature: np.ndarray
    last_left: np.ndarray
    steps: np.ndarray
    node: np.ndarray | None

    @classmethod
    def at_roots(cls, n_members: int) -> "_Leap":
        return cls(
            *np.zeros((2, n_members, 0), np.uint8),
            np.zeros((n_members, 1)),
            np.arange(n_members)[:, None],
        )

    def then(self, update: _LevelUpdate) -> "_Leap":
        """Return this fused update extended by one level."""
        splits = [
            np.hstack([previous, new[self.node]])
            for previous, new in zip(self[:2], update[:2])
        ]
        parent = np.tile(self.node, 2)
        side = np.arange(2).repeat(self.node.shape[1])
        steps = np.tile(self.steps, 2) + (
            0 if update.steps is None else update.steps[2 * parent + side]
        )
        if update.left is None:
            return _Leap(*splits, steps, None)
        return _Leap(
            *splits,
            steps,
            (left := update.left[parent]) + side * (left != INACTIVE_NODE),
        )


def _find_leaf_indices(
    bins: np.ndarray, feature: np.ndarray, split_bin: np.ndarray
) -> np.ndarray:
    """Return leaf indices by (tree, row) for perfect binary trees whose splits are indexed by (node, tree).

    Comparing all rows at every node, one byte each, is much faster than looking up each row's current node.
    """
    goes_right = (bins[feature] > split_bin[..., None]).view(np.uint8)
    leaves = np.arange(len(feature) + 1, dtype=np.uint8)[:, None, None]
    while half := len(leaves) // 2:
        selected = goes_right[half - 1 : 2 * half - 1]
        selected *= leaves[half:] - leaves[:half]
        leaves = np.add(selected, leaves[:half], out=selected)
    return leaves[0]


def _best_cuts(left: np.ndarray) -> tuple[np.ndarray, ...]:
    """Find the split with the largest variance reduction for each node, given cumulative histograms.

    Returns the split's histogram cell, its gain, the left child's sums and the node's total sums.
    """
    totals = left[:, :, -1:]
    left_fraction = left[1] / np.maximum(totals[1], 1)
    weight = left_fraction * (totals[1] - left[1])
    centered_sum = left[0] - left_fraction * totals[0]
    # Round to float32 so that equivalent splits tie regardless of the order in which residuals were summed.
    gains = (centered_sum * centered_sum / np.where(weight > 0, weight, np.inf)).astype(
        np.float32
    )
    best = np.arange(len(gains)), gains.argmax(axis=1)
    return best[1], gains[best], left[:, *best], totals[:, :, 0].copy()


class _EnsembleGroup:
    """Training state for member ensembles with the same width and depth.

    The nodes of a level are numbered across all members, with siblings adjacent.
    """

    def __init__(
        self,
        trials: Sequence[Trial],
        starts: Mapping[int, float],
        logistic: bool,
        bins: int,
    ):
        self.keys = sorted(set(map(_ensemble_key, trials)))
        self.views, (self.width, *_), self.rates, (self.depth, *_) = map(
            np.array, zip(*self.keys)
        )
        self.starts = np.array([starts[view] for view in self.views])
        self.logistic = logistic
        self.bins = bins
        self.trees_to_grow = max(trial.setting["trees"] for trial in trials)
        self._most_counted = max(CELLS_PER_SCAN // (self.width * bins), 1)
        # Pending updates that have not been applied to the checkpointed row state.
        self.moves: list[_Leap | _LevelUpdate] = []
        # All nodes built so far and the members they belong to, level by level.
        self._levels = []
        self._owners = []
        self._roots = []
        self._size = 0
        # Every tree has the same rows at its root, so root counts are computed for the first tree only.
        self._root_counts: np.ndarray | None = None
        self._open(np.arange(len(self.keys)), 0)

    def _open(self, members: np.ndarray, level: int) -> None:
        self._members, self._level, self._cuts, self._parents = members, level, [], None
        self._counted = np.arange(min(self._most_counted, len(members)))

    @property
    def _at_all_roots(self) -> bool:
        return self._level == 0 and len(self._counted) == len(self._members)

    def task(self) -> "_Errand":
        """Build the task spec that executors need for the next scan."""
        common_args = self.views, self.width, self.bins, self.logistic, [*self.moves]
        if self._at_all_roots:
            return _Errand(*common_args, None, self._root_counts is None)
        slots = np.full(len(self._members) + 1, -1)
        slots[self._counted] = np.arange(len(self._counted))
        return _Errand(*common_args, slots, True)

    def handed_over(self) -> "_Errand":
        """Dequeue the updates to checkpoint and return them as a task spec. An incomplete fused update stays queued."""
        task = self.task()
        n_complete = len(self.moves) - (0 < self._level < LEAP_LEVELS)
        del self.moves[:n_complete]
        return task._replace(moves=task.moves[:n_complete])

    def advance(self, histograms: np.ndarray) -> None:
        """Find splits for the scanned nodes from their merged histograms, and split the level once all are known."""
        if self._at_all_roots and self._root_counts is None:
            self._root_counts = histograms[1].copy()
        elif self._at_all_roots:
            histograms = np.insert(histograms, 1, self._root_counts, axis=0)
        left = (
            histograms.reshape(-1, self.bins)
            .cumsum(axis=1)
            .reshape(len(histograms), -1, self.width * self.bins)
        )
        if self._parents is not None:
            siblings = np.empty((len(left), len(self._members), left.shape[2]))
            siblings[:, self._counted], siblings[:, self._counted ^ 1] = (
                left,
                self._parents - left,
            )
            left = siblings
        self._cuts.append(_best_cuts(left))
        if (n_done := sum(len(splits[0]) for splits in self._cuts)) < len(
            self._members
        ):
            self._counted = np.arange(
                n_done, min(n_done + self._most_counted, len(self._members))
            )
        else:
            self._split(left if len(self._cuts) == 1 else None)

    def _split(self, histograms: np.ndarray | None) -> None:
        cell, gain, left_sums, totals = (
            np.concatenate(parts, axis=-1) for parts in zip(*self._cuts)
        )
        is_split = gain > MIN_SPLIT_GAIN * totals[1]
        feature = cell // self.bins * is_split
        split_bin = np.where(is_split, cell % self.bins, NO_SPLIT_BIN)
        child = np.where(is_split, 2 * is_split.cumsum() - 2, INACTIVE_NODE)
        node_ids = np.arange(len(cell))
        if (depth := self._level) == 0:
            self._roots.append(self._size + node_ids)
        splits = (
            feature,
            split_bin,
            gain * is_split,
            np.where(is_split, len(node_ids) + child, node_ids),
        )
        level = self._record(self._members, totals, *splits)
        steps = np.append(level.value * ~is_split, 0).repeat(2)

        members = self._members[is_split].repeat(2)
        sums = np.stack([left_sums, totals - left_sums], axis=2)[:, is_split].reshape(
            len(totals), -1
        )
        if is_last := self._level + 1 == self.depth or not len(members):
            zeros = np.zeros(len(members), int)
            leaves = self._record(
                members,
                sums,
                zeros,
                zeros + NO_SPLIT_BIN,
                zeros,
                np.arange(len(members)),
            )
            steps[:-2][is_split.repeat(2)] = leaves.value
            self.trees_to_grow -= 1
            self._open(np.arange(len(self.keys)), 0)
        else:
            self._open(members, self._level + 1)
            if histograms is not None and is_split.sum() <= self._most_counted:
                self._counted = np.arange(0, len(members), 2) + (
                    sums[1, ::2] > sums[1, 1::2]
                )
                self._parents = (
                    histograms if is_split.all() else histograms[:, is_split]
                )
        rules = np.append(level.feature, np.uint8(0)), np.append(
            level.last_left, np.uint8(NO_SPLIT_BIN)
        )
        update = _LevelUpdate(
            *rules,
            steps if steps.any() else None,
            None if is_last else np.append(child, INACTIVE_NODE),
        )
        if depth < LEAP_LEVELS:
            update = (
                self.moves.pop() if depth else _Leap.at_roots(len(self.keys))
            ).then(update)
        self.moves.append(update)

    def _record(
        self, members: np.ndarray, sums: np.ndarray, *splits: np.ndarray
    ) -> TreeNodes:
        """Append and return a level of nodes.

        `splits` holds the feature, split bin, gain and left child index, the latter relative to the level's first node.
        """
        feature, split_bin, gain, left = splits
        # Divide residual sums by the last term: the counts, or the Hessians for log-loss.
        value = (
            self.rates[members]
            * sums[0]
            / np.where((sums[1] > 0) & (sums[-1] > 1e-150), sums[-1], np.inf)
        )
        downcast = (
            feature.astype(np.min_scalar_type(self.width)),
            split_bin.astype(np.uint8),
            gain.astype(np.float32),
        )
        self._levels.append(
            TreeNodes(*downcast, self._size + left, sums[1].astype(np.int64), value)
        )
        self._owners.append(members)
        self._size += len(members)
        return self._levels[-1]

    def ensembles(self) -> dict[tuple, Ensemble]:
        """Return the fitted ensembles by ensemble key."""
        owners = np.concatenate(self._owners)
        nodes = TreeNodes(*map(np.concatenate, zip(*self._levels)))
        order = owners.argsort(kind="stable")
        ensembles = {}
        ids_by_member = np.split(order, run_offsets(owners[order])[1:-1])
        for key, start, roots, node_ids in zip(
            self.keys, self.starts, np.transpose(self._roots), ids_by_member
        ):
            reindexed_left = node_ids.searchsorted(nodes.left[node_ids]).astype(
                np.int32
            )
            member_nodes = TreeNodes(*(column[node_ids] for column in nodes))._replace(
                left=reindexed_left
            )
            ensembles[key] = Ensemble(
                start, self.logistic, node_ids.searchsorted(roots), member_nodes
            )
        return ensembles


class _Sparse(NamedTuple):
    """CSR-style encoding of a state block's sparse features.

    `inputs` holds the feature indices and `common` the most frequent bin of each. `cells` lists, row by row, the
    histogram cells of values outside those bins, and `sizes` gives the number of such cells per row.
    """

    inputs: np.ndarray
    common: np.ndarray
    sizes: np.ndarray
    cells: np.ndarray

    @classmethod
    def of(cls, bins: np.ndarray, count: int) -> "_Sparse":
        modes = np.array([np.bincount(column).argmax() for column in bins], np.uint8)
        (inputs,) = np.nonzero(
            (is_rare := bins != modes[:, None]).mean(axis=1) <= SPARSE_THRESHOLD
        )
        row, col = np.nonzero(is_rare[inputs].T)
        cells = (inputs[col] * count + bins[inputs[col], row]).astype(
            np.min_scalar_type(len(bins) * count)
        )
        return cls(
            inputs,
            modes[inputs],
            np.bincount(row, minlength=bins.shape[1]).astype(cells.dtype),
            cells,
        )

    def add_to(
        self, sums: np.ndarray, node: np.ndarray, row: np.ndarray, terms: Sequence
    ) -> None:
        """Accumulate entries into `sums`, indexed by (term, node, feature, bin).

        Each feature's most frequent bin is derived by subtracting its other bins from the node total.
        """
        sizes = self.sizes.take(row).astype(np.intp)
        cells = (node * sums[0, 0].size).repeat(sizes) + self.cells.take(
            ranges(offsets_of(self.sizes)[row], sizes)
        )
        for hist, term in zip(sums, terms):
            partial = np.bincount(
                cells, None if term is None else term.repeat(sizes), hist.size
            ).reshape(hist.shape)
            remainder = np.bincount(node, term, len(hist))[:, None] - partial[
                :, self.inputs
            ].sum(axis=2)
            hist += partial
            hist[:, self.inputs, self.common] += remainder


def _dense_histograms(
    columns: Sequence[np.ndarray], node: np.ndarray, terms: Sequence, count: int
) -> np.ndarray:
    """Build histograms by (term, node, feature, bin) from binned feature columns. A second term of None counts entries.

    Processing one feature at a time keeps the accumulators in the CPU cache. Residuals and Hessians (or counts, if
    there are no Hessians) are summed in a single pass as the real and imaginary parts of complex numbers.
    """
    offsets = node * count
    size = (node.max() + 1) * count
    packed = np.zeros(len(node), complex)
    packed_terms = sorted({0, len(terms) - 1})
    for i, component in zip(packed_terms, (packed.real, packed.imag)):
        component[:] = 1 if terms[i] is None else terms[i]
    packed_sums = np.zeros((len(columns), size), complex)
    sums = np.empty((len(terms), len(columns), size))
    for i, column in enumerate(columns):
        np.add.at(
            packed_sums[i],
            cells := offsets + column if size > count else column.astype(np.intp),
            packed,
        )
        if len(packed_terms) < len(terms):
            sums[1, i] = np.bincount(cells, minlength=size)
    sums[packed_terms] = (packed_sums.real, packed_sums.imag)[: len(packed_terms)]
    return sums.reshape(len(terms), len(columns), size // count, count).swapaxes(1, 2)


class _Errand(NamedTuple):
    """Executor-side task spec for an ensemble group. A state block has one entry per member and row of its view.

    `slots` maps each node to its histogram index, or to -1 if the scan skips it. It is None if all rows are at their
    roots and every root is scanned.
    """

    views: np.ndarray
    width: int
    bins: int
    logistic: bool
    moves: Sequence[_Leap | _LevelUpdate]
    slots: np.ndarray | None
    needs_counts: bool

    @property
    def nodes(self) -> int:
        """The number of nodes to build histograms for."""
        return len(self.views) if self.slots is None else int(self.slots.max()) + 1

    def entries(self, views: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the member index and row index of each entry."""
        offsets = views.searchsorted(self.views)
        sizes = views.searchsorted(self.views, "right") - offsets
        return np.arange(len(sizes)).repeat(sizes), ranges(offsets, sizes)

    def caught_up(
        self, views: np.ndarray, bins: np.ndarray, margin: np.ndarray, node: np.ndarray
    ) -> tuple:
        """Replay the pending updates and return each entry's new margin and node."""
        (member, row), node = self.entries(views), node.astype(np.intp)
        if not len(member):
            return margin, node
        for n_leaves, updates in itertools.groupby(
            self.moves, lambda u: isinstance(u, _Leap) and u.steps.shape[1]
        ):
            if n_leaves:
                fused_updates = list(updates)
                leaf_offsets = member * n_leaves
                for fused, leaves in zip(
                    fused_updates, self._landings(fused_updates, views, bins)
                ):
                    margin = margin + fused.steps.take(leaves := leaf_offsets + leaves)
                node = member if fused.node is None else fused.node.take(leaves)
                continue
            for feature, split_bin, steps, left in updates:
                goes_right = bins.take(
                    (feature.astype(np.intp) * len(views)).take(node) + row
                ) > split_bin.take(node)
                if steps is not None:
                    margin = margin + steps.take(2 * node + goes_right)
                node = member if left is None else left.take(node) + goes_right
        return margin, node

    def _landings(
        self, updates: Sequence[_Leap], views: np.ndarray, bins: np.ndarray
    ) -> np.ndarray:
        """Return leaf indices by (update, entry). All fused updates must span the same number of levels."""
        splits = [
            np.transpose([update[i] for update in updates], (2, 0, 1)) for i in (0, 1)
        ]
        leaves = []
        for start, end in itertools.pairwise(run_offsets(views)):
            if (in_view := self.views == views[start]).any():
                view_splits = (
                    field[:, :, in_view].reshape(len(field), -1) for field in splits
                )
                leaves.append(
                    _find_leaf_indices(bins[:, start:end], *view_splits).reshape(
                        len(updates), -1
                    )
                )
        return np.hstack(leaves)

    def histograms(self, blocks: Iterable[tuple]) -> np.ndarray:
        """Sum residuals, counts (if needed) and Hessians (for log-loss) by scanned node, feature and bin."""
        sums = np.zeros(
            (1 + self.needs_counts + self.logistic, self.nodes, self.width, self.bins)
        )
        for views, bins, labels, sparse, state in blocks:
            (margin, node), (_, row) = self.caught_up(
                views, bins, *state
            ), self.entries(views)
            if self.slots is not None:
                selected = np.flatnonzero((slot := self.slots.take(node)) >= 0)
                margin, node, row = margin[selected], slot[selected], row[selected]
            if not len(node):
                continue
            fitted = sigmoid(margin) if self.logistic else margin
            counts = [None] if self.needs_counts else []
            terms, is_dense = (
                labels[row] - fitted,
                *counts,
                fitted * (1 - fitted),
            ), np.ones(self.width, bool)
            active_sums = sums[:, node.min() : node.max() + 1]
            node = node - node.min()
            if self.width == len(bins) and len((sparse := _Sparse(*sparse)).inputs):
                sparse.add_to(active_sums, node, row, terms)
                is_dense[sparse.inputs] = False
            dense_columns = (bins[i] for i in np.flatnonzero(is_dense))
            if not np.array_equal(row, np.arange(len(views))):
                dense_columns = (
                    column.take(row, mode="clip") for column in dense_columns
                )
            active_sums[:, :, is_dense] += _dense_histograms(
                list(dense_columns), node, terms[: len(sums)], self.bins
            )
        return sums.reshape(len(sums), -1)


def _ensemble_key(trial: Trial) -> tuple:
    return *trial.inputs, trial.setting["rate"], trial.setting["depth"]


class BoostedPredictor(BatchPredictor, TreePredictor):
    """Predicts from per-view bin edges and shared ensembles, each trial using its configured number of trees."""

    def __init__(
        self,
        trials: Sequence[Trial],
        edges: Mapping[int, np.ndarray],
        ensembles: Mapping[tuple, Ensemble],
    ):
        super().__init__(trials)
        self.edges, self.ensembles = edges, ensembles

    def of_trials(self, trials: Iterable[Trial]) -> "BoostedPredictor":
        subset = super().of_trials(trials)
        subset.ensembles = {
            key: self.ensembles[key] for key in map(_ensemble_key, subset.trials)
        }
        return subset

    def score(self, x: np.ndarray, trials: Sequence[Trial]) -> Iterable[np.ndarray]:
        bins, scores = assign_bins(x, self.edges[trials[0].view]), {}
        for key, ensemble_trials in group_by_key(trials, _ensemble_key).items():
            margins = self.ensembles[key].margins(bins)[
                [trial.setting["trees"] - 1 for trial in ensemble_trials]
            ]
            predictions = sigmoid(margins) if self.ensembles[key].logistic else margins
            scores |= zip((trial.id for trial in ensemble_trials), predictions)
        return [scores[trial.id] for trial in trials]

    def input_gains(self, trial: Trial) -> np.ndarray:
        _, _, roots, nodes = self.ensembles[_ensemble_key(trial)]
        end = np.append(roots, len(nodes.gain))[trial.setting["trees"]]
        return np.bincount(nodes.feature[:end], nodes.gain[:end], trial.width)

    def node_table(
        self, spark: SparkSession, trial_id: int, inputs: Sequence[str]
    ) -> DataFrame:
        """Return a trial's model as (tree, node, feature, threshold, n, value) rows; empty if it was not fitted.

        Tree 0 holds the initial margin. Roots are node 1. Rows at or below the threshold go from node k to 2k, and
        the rest to 2k + 1. `n` is the training row count, and a row's margin is the sum of its leaf values.
        This node numbering supports trees of up to 30 levels.
        """
        rows = [
            row
            for trial in self.trials
            if trial.id == trial_id
            for row in self._nodes(trial, inputs)
        ]
        return create_df_from_rows(
            spark,
            rows,
            "tree int, node int, feature string, threshold double, n long, value double",
        )

    def _nodes(self, trial: Trial, inputs: Sequence[str]) -> Iterator[tuple]:
        start, _, roots, nodes = self.ensembles[_ensemble_key(trial)]
        yield 0, 1, None, None, nodes.rows[0], start
        for tree, root in enumerate(roots[: trial.setting["trees"]], 1):
            for node_id, i in (queue := [(1, root)]):
                if (left := nodes.left[i]) == i:
                    yield tree, node_id, None, None, nodes.rows[i], nodes.value[i]
                else:
                    threshold = self.edges[trial.view][
                        nodes.feature[i], nodes.last_left[i]
                    ]
                    yield tree, node_id, inputs[
                        nodes.feature[i]
                    ], threshold, nodes.rows[i], None
                    queue += [(2 * node_id, left), (2 * node_id + 1, left + 1)]


@dataclass(frozen=True)
class GradientBoosting(Learner):
    """Gradient boosting initialized with the mean label or its log-odds, tuned by `trees`, `rate` and `depth`.

    A depth of None means unlimited. Candidate splits are the boundaries between `bins` quantile bins.
    """

    classification: bool
    bins: int = 32

    refits_alongside = True

    def batches(self, trials: Sequence[Trial]) -> list[list[Trial]]:
        batches = []
        for depth, depth_trials in group_by_key(
            trials, lambda trial: trial.setting["depth"]
        ).items():
            ensembles = group_by_key(
                sorted(depth_trials, key=lambda trial: trial.width), _ensemble_key
            )
            n_leaves = 2 ** min(depth or PLANNED_DEPTH, PLANNED_DEPTH)
            cell_counts = [
                width * self.bins * n_leaves // 4 for _, width, _, _ in ensembles
            ]
            batch_ids = dict(zip(ensembles, offsets_of(cell_counts) // CELLS_PER_BATCH))
            batches += group_by_key(
                depth_trials, lambda trial: batch_ids[_ensemble_key(trial)]
            ).values()
        return batches

    def stored_bytes(self, trials: Sequence[Trial]) -> int:
        return ROW_STATE_BYTES * len(set(map(_ensemble_key, trials)))

    def fit(self, examples: DataFrame, trials: Sequence[Trial]) -> BoostedPredictor:
        for _, _, _, setting in trials:
            is_valid_depth = setting["depth"] is None or setting["depth"] >= 1
            if not (setting["trees"] >= 1 and setting["rate"] > 0 and is_valid_depth):
                raise ValueError(f"not a boosting setting: {dict(setting)}")
        label_stats = compute_label_stats(examples, trials)
        starts = {
            view: (
                np.log(stats.mean / (1 - stats.mean))
                if self.classification
                else stats.mean
            )
            for view, stats in label_stats.items()
            if 0 < stats.mean < 1 or not self.classification
        }
        if not (trials := [trial for trial in trials if trial.view in starts]):
            return BoostedPredictor([], {}, {})
        trial_groups = group_by_key(
            trials, lambda trial: (trial.width, trial.setting["depth"])
        ).values()
        groups = [
            _EnsembleGroup(group_trials, starts, self.classification, self.bins)
            for group_trials in trial_groups
        ]
        n_rows = max(stats.n for stats in label_stats.values())
        cost = sum(int(g.width) * len(g.keys) for g in groups)
        edges = compute_bin_edges(examples, trials, self.bins)
        _run_boosting(
            _build_state_blocks(
                repartition_examples(examples, trials, n_rows, cost // 4 + 1, edges),
                groups,
            ),
            groups,
        )
        return BoostedPredictor(
            trials,
            edges,
            {key: model for g in groups for key, model in g.ensembles().items()},
        )


def _encode_state(
    margin: np.ndarray, node: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Prepare margins and node indices for storage, downcasting the indices to the smallest signed type that fits."""
    return margin, node.astype(np.min_scalar_type(-1 - node.max(initial=0)))


def _build_state_blocks(
    examples: DataFrame, groups: Sequence[_EnsembleGroup]
) -> DataFrame:
    tasks = [(group.task(), group.starts) for group in groups]
    width = max(group.width for group in groups)

    def pack_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        views = to_vector(batch["view"])
        bins = np.zeros((width, len(batch)), np.uint8)
        for view, rows in split_batch_by_key(batch, "view"):
            view_bins = to_input_matrix(rows)
            bins[: view_bins.shape[1], views == view] = view_bins.T
        states = [
            _encode_state(starts[member := task.entries(views)[0]], member)
            for task, starts in tasks
        ]
        # Use a plain tuple so that workers without this module can unpickle it.
        sparse = tuple(_Sparse.of(bins, tasks[0][0].bins))
        block = views, bins, to_vector(batch[LABEL]), sparse, dict(enumerate(states))
        yield pa.record_batch({"slab": [pickle.dumps(block)]})

    return map_batches(examples, pack_batch, _STATE_BLOCK_SCHEMA)


def _aggregate_histograms(
    state_table: CachedBatchTable, tasks: Mapping[int, _Errand]
) -> dict[int, np.ndarray]:
    def build_histograms(batch: pa.RecordBatch) -> dict[int, np.ndarray]:
        blocks = [pickle.loads(block.as_buffer()) for block in batch["slab"]]
        return {
            i: task.histograms((*data, states[i]) for *data, states in blocks)
            for i, task in tasks.items()
        }

    n_values = sum(
        3 * task.nodes * int(task.width) * task.bins for task in tasks.values()
    )
    return state_table.aggregate(
        build_histograms, merge_by_key(np.add), compute_fan_in(n_values)
    )


def _caught_up(
    state_table: CachedBatchTable, tasks: Mapping[int, _Errand]
) -> DataFrame:
    def apply_updates(batch: pa.RecordBatch) -> Iterator[tuple[bytes]]:
        for views, bins, *rest, states in (
            pickle.loads(block.as_buffer()) for block in batch["slab"]
        ):
            states = {
                i: _encode_state(*task.caught_up(views, bins, *states[i]))
                for i, task in tasks.items()
            }
            yield (pickle.dumps((views, bins, *rest, states)),)

    return state_table.mapped(apply_updates, _STATE_BLOCK_SCHEMA)


def _run_boosting(state_df: DataFrame, groups: Sequence[_EnsembleGroup]) -> None:
    """Train all ensemble groups to completion. At most two versions of the state blocks exist at a time."""

    def build_tasks() -> dict[int, _Errand]:
        return {
            i: group.task() for i, group in enumerate(groups) if group.trees_to_grow
        }

    checkpoint_interval = int(
        np.clip(groups[0].width, FEWEST_SCANS_PER_CHECKPOINT, MOST_SCANS_PER_CHECKPOINT)
    )
    with ExitStack() as stack:
        while True:
            with stack.pop_all():
                cached = stack.enter_context(held_for_scans(state_df))
            for _ in range(checkpoint_interval):
                for i, histograms in _aggregate_histograms(
                    cached, build_tasks()
                ).items():
                    groups[i].advance(histograms)
                if not any(group.trees_to_grow for group in groups):
                    return
            state_df = _caught_up(
                cached,
                {i: g.handed_over() for i, g in enumerate(groups) if g.trees_to_grow},
            )
