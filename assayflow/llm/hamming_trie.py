"""Hamming-distance self-join of 64-bit fingerprints, by traversing pairs of binary trie nodes.

Spark partitions the trie into subtries of bounded size, and each task self-joins its subtries.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from assayflow.functions.segments import run_offsets
from assayflow.llm.joins import broadcast_if_small
from assayflow.llm.scratch import stored

MAX_SUBTRIE_LEAVES = 8192
PAIRS_PER_BATCH = 2**16


@dataclass(frozen=True)
class Tries:
    """Path-compressed binary tries, one for each run of sorted, distinct fingerprints.

    Node `n` covers the leaves starting at `first[n]` that agree in all but their lowest `height[n]` bits.
    Its children are `child[n]` and `child[n] + 1`. Leaves have height 0.
    """

    leaves: np.ndarray
    first: np.ndarray
    height: np.ndarray
    child: np.ndarray

    @classmethod
    def over(cls, leaves: np.ndarray, offsets: np.ndarray) -> "Tries":
        """Build all tries together, one level at a time."""
        low = offsets[:-1]
        high = offsets[1:] - 1
        levels = []
        n_nodes = 0
        while len(low):
            diff_mask = leaves[low] ^ leaves[high]
            for shift in (1, 2, 4, 8, 16, 32):
                diff_mask |= diff_mask >> shift
            is_internal = diff_mask > 0
            n_nodes = n_nodes + len(low)
            levels.append(
                (
                    low,
                    np.bitwise_count(diff_mask),
                    n_nodes + 2 * (np.cumsum(is_internal) - 1),
                )
            )

            low, high = low[is_internal], high[is_internal]
            left_limit = leaves[low] | (diff_mask[is_internal] >> 1)
            last_left = low
            first_right = high
            while (first_right - last_left > 1).any():
                middle = (last_left + first_right) // 2
                is_left = leaves[middle] <= left_limit
                last_left = np.where(is_left, middle, last_left)
                first_right = np.where(is_left, first_right, middle)
            low = np.column_stack([low, first_right]).ravel()
            high = np.column_stack([last_left, high]).ravel()
        return cls(leaves, *map(np.concatenate, zip(*levels)))

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of index pairs for all leaves in the same trie that differ in at most `max_distance` bits.

        Traversal starts from every pair of siblings. A pair of nodes is pruned once their prefixes differ in more
        than `max_distance` of the bits fixed in both; otherwise the higher node is replaced by its two children.
        """
        paths = self.leaves[self.first]
        left = self.child[self.height > 0]
        stack = [(left, left + 1)]
        while stack:
            nodes_a, nodes_b = stack.pop()
            if len(nodes_a) > PAIRS_PER_BATCH:
                stack += zip(np.array_split(nodes_a, 2), np.array_split(nodes_b, 2))
                continue
            is_lower = self.height[nodes_a] < self.height[nodes_b]
            higher = np.where(is_lower, nodes_b, nodes_a)
            lower = np.where(is_lower, nodes_a, nodes_b)
            height = self.height[higher]
            in_range = (
                np.bitwise_count((paths[higher] ^ paths[lower]) >> height)
                <= max_distance
            )
            if (is_match := in_range & (height == 0)).any():
                yield self.first[higher[is_match]], self.first[lower[is_match]]
            if (to_expand := in_range & (height > 0)).any():
                left = self.child[higher[to_expand]]
                stack.append(
                    (np.concatenate([left, left + 1]), np.tile(lower[to_expand], 2))
                )


def _roots(size: int, pairs: Iterable[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Run union-find on `pairs` and return, for each of `size` indices, the lowest index in its connected component."""
    root = np.arange(size)
    for left, right in pairs:
        while (unmerged := root[left] != root[right]).any():
            left = root[left[unmerged]]
            right = root[right[unmerged]]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while ((grandparent := root[root]) != root).any():
                root = grandparent
    return root


def partition_into_subtries(
    fingerprints: DataFrame, max_distance: int, most_leaves: int
) -> DataFrame:
    """Partition distinct fingerprints into groups of bounded size, so that every close pair shares at least one group.

    A group holds the fingerprints with the same `prefix` in the bits of a `mask`. If it is oversized, its remaining
    bits are split into `max_distance + 1` parts. A close pair must agree on at least one whole part, so the group is
    replaced by the subtries for each part. This also splits large clusters of near-duplicates.
    """
    free_bits = "filter(sequence(0, 63), bit -> getbit(mask, bit) = 0)"
    part_bits = (
        f"filter({free_bits}, (bit, place) -> place % {max_distance + 1} = part)"
    )
    extended_mask = (
        f"aggregate({part_bits}, mask, (bits, bit) -> bits | shiftleft(1L, bit))"
    )
    extended_masks = expr(
        f"transform(sequence(0, {max_distance}), part -> {extended_mask})"
    ).alias("masks")

    pending = fingerprints.selectExpr("fingerprint", "0L AS mask")
    completed = []
    while True:
        pending = pending.withColumn("prefix", expr("fingerprint & mask"))
        # A group of more than 2**max_distance fingerprints has more than `max_distance` free bits, so no part is empty.
        sizes = (
            pending.groupBy("mask", "prefix")
            .count()
            .where(col("count") > max(most_leaves, 2**max_distance))
        )
        oversized = stored(sizes.select("mask", "prefix", extended_masks), "crowded")
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, completed, pending)
        joined = pending.join(
            broadcast_if_small(oversized, 64 + 8 * max_distance),
            ["mask", "prefix"],
            "left",
        )
        completed.append(joined.where("masks IS NULL").drop("masks"))
        pending = joined.selectExpr("fingerprint", "explode(masks) AS mask")


def _iter_complete_groups(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield fingerprints and group offsets from sorted rows, buffering a group that may continue in the next batch."""
    buffer = np.empty((3, 0), np.int64)
    for batch in filter(len, batches):
        rows = np.hstack(
            [
                buffer,
                [batch[name].to_numpy() for name in ("mask", "prefix", "fingerprint")],
            ]
        )
        offsets = run_offsets(rows[0], rows[1])[:-1]
        buffer = rows[:, offsets[-1] :]
        if offsets[-1]:
            yield rows[2, : offsets[-1]], offsets
    if buffer.size:
        yield buffer[2], np.array([0, buffer.shape[1]])


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, most_leaves: int = MAX_SUBTRIE_LEAVES
) -> DataFrame:
    """Return edges (`node`, `other`) with the same connected components as all pairs within `max_distance` bits.

    The `fingerprint` column must be distinct. Each subtrie produces fewer edges than it has leaves.
    """

    def build_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for leaves, offsets in _iter_complete_groups(batches):
            roots = leaves[
                _roots(
                    len(leaves),
                    Tries.over(leaves.view(np.uint64), offsets).close_pairs(
                        max_distance
                    ),
                )
            ]
            yield pa.record_batch(
                {"node": leaves[roots != leaves], "other": roots[roots != leaves]}
            )

    partitioned = partition_into_subtries(
        fingerprints, max_distance, most_leaves
    ).repartition("mask", "prefix")
    unsigned_order = (col("fingerprint") < 0, "fingerprint")
    return partitioned.sortWithinPartitions(
        "mask", "prefix", *unsigned_order
    ).mapInArrow(build_edges, "node long, other long")
