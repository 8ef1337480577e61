"""Level-wise tree growth for forests, based on per-node aggregates.

Each node's random seed is derived from its path, and its split is chosen from integer sums. The resulting tree is
therefore identical whether its rows are local to one task (`NodeRows`) or are aggregated across a cluster by another
implementation of the same interface.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

from assayflow.functions.segments import offsets_of, run_offsets, splitmix64
from assayflow.learners.trees import LEAF, STUB, Trees
from assayflow.operators.splits import SEED

# Splits are scored on labels quantized to this many steps over their range. Leaves store the unquantized means.
LABEL_QUANTIZATION_STEPS = 2**24 - 1
BIN_BITS = 8
# Average rows per node at which building a dense histogram becomes faster than sorting.
HISTOGRAM_MIN_ROWS = 48
# Poisson(1) CDF for bootstrap counts 0 to 14, scaled by 2**53.
_POISSON_CDF = (
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(15)]) * 2**53
).astype(np.uint64)
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def tree_seeds(tree_ids: np.ndarray) -> np.ndarray:
    """Return the seed that determines all random choices of each tree."""
    return splitmix64((tree_ids.astype(np.uint64) + 1) * _GOLDEN_GAMMA + SEED)


def bootstrap_weights(tree_ids: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
    """Return how often each row occurs in each tree's bootstrap sample, indexed by (tree, row)."""
    hashes = splitmix64(
        tree_seeds(tree_ids)[:, None] ^ splitmix64(row_ids.view(np.uint64))
    )
    return np.searchsorted(_POISSON_CDF, hashes >> 11)


def _split_gain(
    left_weight: np.ndarray,
    left_sum: np.ndarray,
    node_weight: np.ndarray,
    node_sum: np.ndarray,
) -> np.ndarray:
    """Return a split's reduction in squared error, up to a per-node constant, or -1 if either side is empty."""
    right_weight, left_sum, right_sum = (
        node_weight - left_weight,
        left_sum.astype(float),
        (node_sum - left_sum).astype(float),
    )
    gain = left_sum * left_sum / np.maximum(
        left_weight, 1
    ) + right_sum * right_sum / np.maximum(right_weight, 1)
    return np.where((left_weight > 0) & (right_weight > 0), gain, -1.0)


def find_best_bin_splits(
    bin_keys: np.ndarray, cum_weights: np.ndarray, cum_sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gain and threshold of each group's best split. Thresholds lie midway between two non-empty bins.

    `bin_keys` holds the sorted keys (group << BIN_BITS | bin) of the non-empty bins. `cum_weights` and `cum_sums` are
    exclusive prefix sums over those bins, with the grand total appended.
    """
    offsets = run_offsets(bin_keys >> BIN_BITS)
    starts, sizes = offsets[:-1], np.diff(offsets)
    left_totals = (
        prefix[1:] - prefix[starts].repeat(sizes) for prefix in (cum_weights, cum_sums)
    )
    gain = _split_gain(
        *left_totals,
        *(np.diff(prefix[offsets]).repeat(sizes) for prefix in (cum_weights, cum_sums)),
    )
    best_gain = np.maximum.reduceat(gain, starts)
    ties = np.flatnonzero(gain == best_gain.repeat(sizes))
    best_idx = ties[np.searchsorted(ties, starts)]
    return (
        best_gain,
        (
            bin_keys[best_idx] % 2**BIN_BITS
            + bin_keys.take(best_idx + 1, mode="clip") % 2**BIN_BITS
        )
        / 2,
    )


@dataclass(frozen=True)
class NodeRows:
    """Training rows stored contiguously by node, with `sizes` entries of `row` index and sample `weight` per node.

    `steps` holds the quantized labels. Methods take one row of `feature_ids` per node and return results indexed by
    (node, feature). They are fastest when `x` is in column-major order.
    """

    x: np.ndarray
    label: np.ndarray
    steps: np.ndarray
    row: np.ndarray
    weight: np.ndarray
    sizes: np.ndarray

    @cached_property
    def _starts(self) -> np.ndarray:
        return offsets_of(self.sizes)[:-1]

    def _values(self, feature_ids: np.ndarray) -> Iterator[np.ndarray]:
        values, num_rows = self.x.ravel("F"), len(self.x)
        for node_features in feature_ids.T:
            if (node_features == node_features[0]).all():
                yield values[node_features[0] * num_rows :].take(self.row)
            else:
                yield values.take(
                    self.row + (node_features * num_rows).repeat(self.sizes)
                )

    def totals(self) -> tuple[np.ndarray, ...]:
        """Return each node's row count, total weight, weighted quantized and raw label sums, and min and max label."""
        label = self.label[self.row]
        terms = self.weight, self.weight * self.steps[self.row], self.weight * label
        extrema = (
            ufunc.reduceat(label, self._starts) for ufunc in (np.minimum, np.maximum)
        )
        return (
            self.sizes,
            *(np.add.reduceat(term, self._starts) for term in terms),
            *extrema,
        )

    def ranges(self, feature_ids: np.ndarray) -> np.ndarray:
        """Return the minimum and maximum value for each node and feature."""
        ufuncs = np.minimum, np.maximum
        extrema = [
            [ufunc.reduceat(values, self._starts) for ufunc in ufuncs]
            for values in self._values(feature_ids)
        ]
        return np.transpose(extrema, (1, 2, 0))

    def left_sums(self, feature_ids: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return the total weight and weighted quantized label sum of the rows at or below each threshold."""
        terms = self.weight, self.weight * self.steps[self.row]
        left_masks = (
            values <= threshold.repeat(self.sizes)
            for values, threshold in zip(self._values(feature_ids), thresholds.T)
        )
        sums = [
            [np.add.reduceat(term * is_left, self._starts) for term in terms]
            for is_left in left_masks
        ]
        return np.transpose(sums, (1, 2, 0))

    def cells(
        self, feature_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield per-node histograms for `find_best_bin_splits`, one per column of `feature_ids`. `x` must be binned."""
        is_dense = len(self.row) >= HISTOGRAM_MIN_ROWS * len(self.sizes)
        return (
            self._counted_cells(feature_ids)
            if is_dense
            else self._sorted_cells(feature_ids)
        )

    def _counted_cells(
        self, feature_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        node_offsets = np.arange(len(self.sizes)).repeat(self.sizes) << BIN_BITS
        terms = self.weight.astype(float), (self.weight * self.steps[self.row]).astype(
            float
        )
        for bins in self._values(feature_ids):
            row_keys = node_offsets + bins
            weights, sums = (np.bincount(row_keys, term) for term in terms)
            bin_keys = np.flatnonzero(weights > 0)
            yield bin_keys, offsets_of(weights[bin_keys]), offsets_of(sums[bin_keys])

    def _sorted_cells(
        self, feature_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        # Pack the weight and weighted quantized label into the low 32 bits of the sort key to avoid a lookup after sorting.
        packed = np.arange(len(self.sizes)).repeat(self.sizes) << 32 + BIN_BITS
        packed |= self.weight << 28 | self.weight * self.steps[self.row]
        for bins in self._values(feature_ids):
            ordered = np.sort(packed | bins.astype(np.int64) << 32)
            runs = run_offsets(row_keys := ordered >> 32)
            yield row_keys[runs[:-1]], offsets_of(ordered >> 28 & 15)[runs], offsets_of(
                ordered & 2**28 - 1
            )[runs]

    def best_cuts(self, feature_ids: np.ndarray) -> np.ndarray:
        """Return the gain and threshold of the best split for each node and feature."""
        return np.transpose(
            [find_best_bin_splits(*histogram) for histogram in self.cells(feature_ids)],
            (1, 2, 0),
        )

    def only(self, node_mask: np.ndarray) -> "NodeRows":
        """Return the rows of the nodes selected by `node_mask`."""
        if node_mask.all():
            return self
        row_mask = node_mask.repeat(self.sizes)
        return replace(
            self,
            row=self.row[row_mask],
            weight=self.weight[row_mask],
            sizes=self.sizes[node_mask],
        )

    def divided(self, feature: np.ndarray, threshold: np.ndarray) -> "NodeRows":
        """Split each node, returning the rows of all left children followed by those of all right children."""
        goes_right = next(self._values(feature[:, None])) > threshold.repeat(self.sizes)
        right_sizes = np.add.reduceat(goes_right, self._starts, dtype=np.int64)
        order = np.concatenate(
            [np.flatnonzero(~goes_right), np.flatnonzero(goes_right)]
        )
        sizes = np.concatenate([self.sizes - right_sizes, right_sizes])
        return replace(
            self, row=self.row[order], weight=self.weight[order], sizes=sizes
        )


@dataclass(frozen=True)
class TreeGrowthConfig:
    """Grows trees up to `depth`, sampling `tried` of `width` features per split, with optimal or random thresholds."""

    width: int
    tried: int
    depth: float
    random_cuts: bool

    def grow(
        self,
        rows: NodeRows,
        tree_ids: np.ndarray,
        seeds: np.ndarray,
        start_level: int = 0,
        max_stub_rows: int = 0,
    ) -> tuple[Trees, np.ndarray]:
        """Grow trees from the nodes in `rows`, and return them with the seeds of all their nodes.

        Splittable descendants with at most `max_stub_rows` rows are left as stubs. Before the depth limit is reached,
        a node becomes a leaf only if its labels are all equal or no feature separates its rows.
        """
        levels = []
        while True:
            count, weight, quantized_sum, label_sum, min_label, max_label = (
                rows.totals()
            )
            is_splittable = (min_label < max_label) & (
                start_level + len(levels) < self.depth
            )
            is_stub = is_splittable & (count <= (max_stub_rows if levels else 0))
            feature = np.where(is_stub, STUB, LEAF)
            threshold = np.zeros(len(seeds))
            levels.append(
                (
                    feature,
                    threshold,
                    count,
                    weight,
                    (label_sum / np.maximum(weight, 1)),
                    seeds,
                )
            )
            if not (is_splittable := is_splittable & ~is_stub).any():
                break
            rows = rows.only(is_splittable)
            find_splits = self._random_splits if self.random_cuts else self._best_splits
            feature[is_splittable], threshold[is_splittable] = find_splits(
                rows,
                seeds[is_splittable],
                weight[is_splittable],
                quantized_sum[is_splittable],
            )
            if not (is_split := feature >= 0).any():
                break
            rows = rows.only(is_split[is_splittable]).divided(
                feature[is_split], threshold[is_split]
            )
            seeds = splitmix64(
                np.concatenate([seeds[is_split] + 1, seeds[is_split] + 2])
            )

        *columns, seeds = map(np.concatenate, zip(*levels))
        return (
            Trees(
                tree_ids,
                start_level + np.arange(len(levels)),
                np.array([len(level[0]) for level in levels]),
                *columns,
            ),
            seeds,
        )

    def _draws(self, seeds: np.ndarray) -> list[np.ndarray]:
        """Shuffle the features independently for each node and split them into batches of `tried`.

        Random splits use the first non-constant features regardless of batching, so they get progressively larger batches.
        """
        order = np.argsort(
            _feature_sampling_hashes(seeds, np.arange(self.width)), axis=1
        )
        boundaries = range(0, self.width, self.tried)
        return np.split(
            order,
            [boundary for i, boundary in enumerate(boundaries) if self._ends_a_draw(i)],
            axis=1,
        )

    def _ends_a_draw(self, boundary_idx: int) -> bool:
        return boundary_idx in (1, 2, 4) if self.random_cuts else boundary_idx > 0

    def _best_splits(
        self, rows: NodeRows, seeds: np.ndarray, *_
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find each node's best split among its sampled features, retrying with the next batch if all are constant."""
        feature = np.full(len(seeds), LEAF)
        threshold = np.zeros(len(seeds))
        pending = np.arange(len(seeds))
        for candidates in self._draws(seeds):
            feature[pending], threshold[pending] = _select_best_splits(
                candidates[pending], *self._best_cuts(rows, candidates[pending])
            )
            if not (needs_retry := feature[pending] == LEAF).any():
                break
            rows = rows.only(needs_retry)
            pending = pending[needs_retry]
        return feature, threshold

    def _best_cuts(self, rows: NodeRows, candidates: np.ndarray) -> list[np.ndarray]:
        """Return the best gain and threshold for each candidate feature.

        When all features are candidates, every node scans them in the same order for CPU cache locality.
        """
        if self.tried < self.width:
            return list(rows.best_cuts(candidates))
        all_features = np.broadcast_to(np.arange(self.width), candidates.shape)
        return [
            np.take_along_axis(result, candidates, axis=1)
            for result in rows.best_cuts(all_features)
        ]

    def _random_splits(
        self,
        rows: NodeRows,
        seeds: np.ndarray,
        weight: np.ndarray,
        quantized_sum: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample a uniform threshold for each of a node's first `tried` non-constant features and return the best split."""
        feature_ids, (low, high) = np.zeros((len(seeds), self.tried), int), np.zeros(
            (2, len(seeds), self.tried)
        )
        num_found = np.zeros(len(seeds), int)
        pending = np.arange(len(seeds))
        pending_rows = rows
        for candidates in self._draws(seeds):
            mins, maxs = pending_rows.ranges(candidates := candidates[pending])
            ranks = num_found[pending, None] + np.cumsum(mins < maxs, axis=1)
            selected = np.nonzero((mins < maxs) & (ranks <= self.tried))
            target_idx = pending[selected[0]], ranks[selected] - 1
            feature_ids[target_idx], low[target_idx], high[target_idx] = (
                candidates[selected],
                mins[selected],
                maxs[selected],
            )
            num_found[pending] = ranks[:, -1]
            if not (needs_more := num_found[pending] < self.tried).any():
                break
            pending_rows = pending_rows.only(needs_more)
            pending = pending[needs_more]

        thresholds = low + (
            _feature_sampling_hashes(~seeds, feature_ids) >> 11
        ) / 2**53 * (high - low)
        thresholds = np.where(thresholds < high, thresholds, low)
        gain = _split_gain(
            *rows.left_sums(feature_ids, thresholds),
            weight[:, None],
            quantized_sum[:, None],
        )
        return _select_best_splits(
            feature_ids, np.where(low < high, gain, -1.0), thresholds
        )


def _feature_sampling_hashes(seeds: np.ndarray, feature_ids: np.ndarray) -> np.ndarray:
    return splitmix64(
        seeds[:, None] + (feature_ids.astype(np.uint64) + 1) * _GOLDEN_GAMMA
    )


def _select_best_splits(
    feature_ids: np.ndarray, gain: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and threshold with the highest gain for each node, breaking ties by sampling order."""
    best = np.arange(len(feature_ids)), gain.argmax(axis=1)
    return np.where(gain[best] < 0, LEAF, feature_ids[best]), np.where(
        gain[best] < 0, 0.0, thresholds[best]
    )
