"""Decision trees stored as node arrays, which can be evaluated under stricter growth limits without retraining."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from assayflow.functions.segments import offsets_of

# Sentinel values of `feature`: a leaf node, and a node whose subtree is stored separately.
LEAF, STUB = -1, -2

_FIELD_DTYPES = {
    "numbers": "<i4",
    "levels": "<i4",
    "level_sizes": "<i4",
    "feature": "<i4",
    "cut": "<f8",
    "rows": "<f4",
    "weight": "<f4",
    "mean": "<f8",
}
TREE_SCHEMA = ", ".join(f"{name} binary" for name in _FIELD_DTYPES)


@dataclass(frozen=True)
class Trees:
    """A batch of trees or subtrees in level order, starting with the roots of the trees identified by `numbers`.

    Rows whose `feature` value is at most `cut` go left. Each level lists the left children of the previous level,
    then the right children. Each node stores its count of distinct training `rows`, their total `weight` and their
    `mean` label.
    """

    numbers: np.ndarray
    levels: np.ndarray
    level_sizes: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    rows: np.ndarray
    weight: np.ndarray
    mean: np.ndarray

    @classmethod
    def from_row(cls, table: pa.Table | pa.RecordBatch, row: int = 0) -> "Trees":
        """Deserialise the trees from the `TREE_SCHEMA` columns of one row."""
        return cls(
            *(
                np.frombuffer(table[name][row].as_py(), dtype)
                for name, dtype in _FIELD_DTYPES.items()
            )
        )

    def as_row(self) -> dict[str, list[bytes]]:
        """Serialise the trees as the `TREE_SCHEMA` columns of one row."""
        return {
            name: [np.asarray(getattr(self, name), dtype).tobytes()]
            for name, dtype in _FIELD_DTYPES.items()
        }

    def __getstate__(self) -> dict[str, np.ndarray]:
        """Exclude cached properties from pickling, since tasks can recompute them."""
        return {name: getattr(self, name) for name in _FIELD_DTYPES}

    @cached_property
    def level(self) -> np.ndarray:
        """The depth of each node, measured from the root of the full tree."""
        return np.repeat(self.levels, self.level_sizes)

    @cached_property
    def children(self) -> np.ndarray:
        """The indices of each node's left and right children. Leaves and stubs point to themselves."""
        children = np.repeat(np.arange(len(self.feature))[:, None], 2, axis=1)
        for start, end in pairwise(offsets_of(self.level_sizes)):
            split_nodes = start + np.flatnonzero(self.feature[start:end] >= 0)
            children[split_nodes] = (
                end + np.arange(2 * len(split_nodes)).reshape(2, -1).T
            )
        return children

    @cached_property
    def parent(self) -> np.ndarray:
        """The index of each node's parent. Roots point to themselves."""
        parent = np.arange(len(self.feature))
        split_nodes = np.flatnonzero(self.feature >= 0)
        parent[self.children[split_nodes]] = split_nodes[:, None]
        return parent

    @cached_property
    def root(self) -> np.ndarray:
        """The index of each node's root."""
        return self._topmost(np.ones(len(self.feature), bool))

    @cached_property
    def branch(self) -> np.ndarray:
        """For each node, the index of the root's child whose subtree contains it."""
        return self._topmost(self.level > self.levels[0])

    @cached_property
    def tree(self) -> np.ndarray:
        """The tree number of each node."""
        return self.numbers[self.root]

    def ends(
        self, x: np.ndarray, root_indices: np.ndarray, row_indices: np.ndarray
    ) -> np.ndarray:
        """Route each (root, row of `x`) pair down its tree and return the leaf or stub it reaches."""
        values = x.ravel("F")
        column_offsets = self.feature.clip(0).astype(np.intp) * len(x)
        children = self.children.ravel()
        end_nodes = root_indices.astype(np.intp)
        active = np.arange(len(root_indices))
        while len(active := active[self.feature[end_nodes[active]] >= 0]):
            nodes = end_nodes[active]
            active_rows = row_indices[active]
            # Leaves and stubs point to themselves, so finished rows need not be filtered out after every step.
            for _ in range(min(len(self.levels) - 1, 5)):
                nodes = children.take(
                    2 * nodes
                    + (
                        values.take(active_rows + column_offsets.take(nodes))
                        > self.cut.take(nodes)
                    )
                )
            end_nodes[active] = nodes
        return end_nodes

    def values(
        self, max_depth: int | None, min_split: int, is_subtree: bool
    ) -> np.ndarray:
        """Return the prediction for a row ending at each node, with the trees pruned to `max_depth` and `min_split`.

        The values of a stub and its subtree are summed: the part in which the pruned tree does not end contributes 0.
        """
        is_stopped = self._stops(max_depth, min_split)
        ends_elsewhere = (
            is_stopped[self.root]
            if is_subtree
            else (self.feature == STUB) & ~is_stopped
        )
        return np.where(ends_elsewhere, 0.0, self.mean[self._topmost(is_stopped)])

    def gains(
        self, max_depth: int | None, min_split: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the tree number, split feature and share of the impurity decrease for each child in the pruned trees."""
        is_retained_child = (self.parent != np.arange(len(self.parent))) & ~self._stops(
            max_depth, min_split
        )[self.parent]
        parent = self.parent[is_retained_child]
        mean_diff = self.mean[is_retained_child] - self.mean[parent]
        return (
            self.tree[parent],
            self.feature[parent],
            self.weight[is_retained_child] * mean_diff**2,
        )

    def _stops(self, max_depth: int | None, min_split: int) -> np.ndarray:
        return (self.level >= (max_depth or math.inf)) | (self.rows < min_split)

    def _topmost(self, is_marked: np.ndarray) -> np.ndarray:
        """Return each node's highest marked ancestor, or the node itself. Children of marked nodes must be marked."""
        ancestors = np.arange(len(is_marked))
        for start, end in pairwise(offsets_of(self.level_sizes)[1:]):
            parent = self.parent[start:end]
            ancestors[start:end] = np.where(
                is_marked[parent], ancestors[parent], ancestors[start:end]
            )
        return ancestors
