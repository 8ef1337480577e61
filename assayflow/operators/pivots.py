"""Voronoi partitioning around pivots, with distance lower bounds for pruning the cells a query must search.

Bounding boxes overlap nearly everywhere in high dimensions. These bounds do not depend on the axes:

- By the triangle inequality, the distance to any point of a cell is at least the pivot distance minus the cell's radius.
- A cell lies beyond the hyperplane bisecting its pivot and any other, so none of its points is nearer than that plane.

Points are assigned to the nearest pivot by Euclidean distance, and the same cells serve both metrics.
"""

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

MINKOWSKI_POWERS = {"manhattan": 1, "euclidean": 2}

LLOYD_ITERATIONS = 3
# Number of a query's nearest pivots whose bisecting hyperplanes are used for pruning.
NUM_PLANES = 3
# Number of point-to-pivot distances computed per batch.
PAIRS_PER_BATCH = 2**18
# Number of distances that stay in the CPU cache while their terms are summed.
PAIRS_PER_CACHE_BLOCK = 2**16
# Bounds are relaxed by this fraction of their operands, which far exceeds any rounding error.
ROUNDING_TOLERANCE = 1e-12


def length(offsets: np.ndarray, power: int) -> np.ndarray:
    """Return each row's Manhattan (1) or Euclidean (2) norm. Terms are summed in order, so equal rows tie exactly."""
    sums = np.zeros(len(offsets))
    for column in offsets.T:
        sums += np.abs(column) if power == 1 else column * column
    return sums if power == 1 else np.sqrt(sums)


def powered_distances(
    queries: np.ndarray, points: np.ndarray, power: int
) -> np.ndarray:
    """Compute a fast pairwise distance ** power between queries and a small set of points, never overestimating."""
    if power == 1:
        distances = np.empty((len(queries), len(points)))
        block_size = max(PAIRS_PER_CACHE_BLOCK // len(points), 1)
        for block in (
            slice(start, start + block_size)
            for start in range(0, len(queries), block_size)
        ):
            block_sums, term = np.zeros((2, len(points), len(queries[block])))
            for query_coords, point_coords in zip(queries[block].T.copy(), points.T):
                block_sums += np.abs(
                    np.subtract(query_coords, point_coords[:, None], out=term), out=term
                )
            distances[block] = block_sums.T
        return distances
    sq_distances = queries @ (-2 * points.T)
    sq_distances += (1 - ROUNDING_TOLERANCE) * (queries * queries).sum(axis=1)[:, None]
    sq_distances += (1 - ROUNDING_TOLERANCE) * (points * points).sum(axis=1)
    return sq_distances


def manhattan_lower_bounds(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute lower bounds on the pairwise Manhattan distances between queries and a tight cluster of points.

    A vector's L1 norm is at least any signed sum of its components. Using the signs of a query's offset from the
    centroid makes all those sums one matrix product. The bound is loose only where the query lies within the cluster.
    """
    queries, points = queries - (centroid := points.mean(axis=0)), points - centroid
    bounds = (signs := np.sign(queries)) @ -points.T
    bounds += (
        (1 - ROUNDING_TOLERANCE) * np.einsum("ij,ij->i", signs, queries)
        - ROUNDING_TOLERANCE * np.abs(points).sum(axis=1).max()
    )[:, None]
    return bounds


def kd_partition(points: np.ndarray, max_size: int) -> list[np.ndarray]:
    """Partition point indices into groups of up to `max_size` by median splits along the highest-variance axis.

    A group of identical points may be larger. Equal values stay together, because splitting the many zeros
    of a sparse input would separate close neighbours.
    """
    stack, groups = [np.arange(len(points))], []
    while stack:
        group_points = points[indices := stack.pop()]
        if (
            len(indices) <= max_size
            or not (variances := (group_points - group_points[0]).var(axis=0)).any()
        ):
            groups.append(indices)
            continue
        values = group_points[:, variances.argmax()]
        is_left = values <= min(np.median(values), values[values < values.max()].max())
        stack += [indices[is_left], indices[~is_left]]
    return groups


def _batch_slices(num_rows: int, num_pivots: int) -> Iterator[slice]:
    batch_size = max(PAIRS_PER_BATCH // num_pivots, 1)
    return (
        slice(start, start + batch_size) for start in range(0, num_rows, batch_size)
    )


class Cells(NamedTuple):
    """Voronoi cells: `pivots` relative to a central `origin`, the cell `sizes`, and `radii` by Minkowski power."""

    origin: np.ndarray
    pivots: np.ndarray
    sizes: np.ndarray | None = None
    radii: np.ndarray | None = None

    @classmethod
    def over(cls, points: np.ndarray, cell_size: int) -> "Cells":
        """Fit pivots for cells of about `cell_size` points: k-d partition medians refined by a few k-means steps."""
        origin = np.median(points, axis=0)
        cells = cls(
            origin,
            np.array(
                [
                    np.median(points[group], axis=0)
                    for group in kd_partition(points, cell_size)
                ]
            )
            - origin,
        )
        for _ in range(LLOYD_ITERATIONS):
            _, cell_ids, sizes = np.unique(
                cells.of(points), return_inverse=True, return_counts=True
            )
            cells = cls(
                origin,
                np.transpose(
                    [
                        np.bincount(cell_ids, column) / sizes
                        for column in (points - origin).T
                    ]
                ),
            )
        return cells

    def of(self, points: np.ndarray) -> np.ndarray:
        """Return the cell id of each point."""
        batches = (
            points[batch_slice] - self.origin
            for batch_slice in _batch_slices(len(points), len(self.pivots))
        )
        return np.concatenate(
            [
                powered_distances(batch, self.pivots, 2).argmin(axis=1)
                for batch in batches
            ]
        )

    def measured(self, points: np.ndarray, cell_ids: np.ndarray) -> "Cells":
        """Return a copy with sizes and radii computed from the points and their cell assignments."""
        radii = np.zeros((3, len(self.pivots)))
        offsets = points - self.origin - self.pivots[cell_ids]
        for power in MINKOWSKI_POWERS.values():
            np.maximum.at(radii[power], cell_ids, length(offsets, power))
        return self._replace(
            sizes=np.bincount(cell_ids, minlength=len(self.pivots)), radii=radii
        )

    def merge(self, other: "Cells") -> "Cells":
        """Combine the cell sizes and radii computed from two sets of points."""
        return self._replace(
            sizes=self.sizes + other.sizes, radii=np.maximum(self.radii, other.radii)
        )

    def home(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return each query's nearest cell with at least k points, falling back to the largest cells if none has k."""
        (eligible_cells,) = np.nonzero(self.sizes >= min(k, self.sizes.max()))
        return eligible_cells[
            self._replace(pivots=self.pivots[eligible_cells]).of(queries)
        ]

    def bounds(
        self, queries: np.ndarray, power: int
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each query batch's slice, with distance lower bounds and pivot distances indexed by query and cell.

        Lower bounds use the metric given by `power`; pivot distances are squared Euclidean.
        """
        pivots = self.pivots
        pivot_norms = length(self.pivots, 1)

        @functools.lru_cache(PAIRS_PER_BATCH // len(pivots))
        def compute_dual_norms(pivot_idx: int) -> np.ndarray:
            return np.maximum(
                2
                * np.linalg.norm(
                    pivots - pivots[pivot_idx], 2 if power == 2 else np.inf, axis=1
                ),
                1e-150,
            )

        for batch_slice in _batch_slices(len(queries), len(pivots)):
            centred = queries[batch_slice] - self.origin
            sq_distances = powered_distances(centred, pivots, 2)
            scale = length(centred, 1)[:, None] + pivot_norms
            pivot_distances = (
                powered_distances(centred, pivots, 1)
                if power == 1
                else np.sqrt(sq_distances.clip(0))
            )
            lower_bounds = np.maximum(pivot_distances - self.radii[power], 0, order="C")
            relaxed_sq = sq_distances - 8 * ROUNDING_TOLERANCE * scale**2
            for nearest_idx in np.argpartition(
                sq_distances, min(NUM_PLANES, len(pivots)) - 1, axis=1
            ).T[:NUM_PLANES]:
                unique_pivots, inverse_idx = np.unique(nearest_idx, return_inverse=True)
                # The distance to a hyperplane is the difference in squared distances over the dual norm of its normal.
                plane_distances = relaxed_sq - np.take_along_axis(
                    sq_distances, nearest_idx[:, None], axis=1
                )
                plane_distances /= np.array(
                    [
                        compute_dual_norms(pivot_idx)
                        for pivot_idx in unique_pivots.tolist()
                    ]
                )[inverse_idx]
                np.maximum(lower_bounds, plane_distances, out=lower_bounds)
            lower_bounds -= ROUNDING_TOLERANCE * scale
            lower_bounds[:, self.sizes == 0] = np.nan
            yield batch_slice, lower_bounds, sq_distances
