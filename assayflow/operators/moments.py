"""Means and co-moments of many columns in one scan.

As SQL aggregates, 200 columns would need 20,000 expressions; as a matrix product per Arrow batch
they need one. Sums are always centred and merged by the update of Chan, Golub and LeVeque (1979),
so columns that span many orders of magnitude keep their precision and constants have exactly zero variance.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from assayflow.functions.matrices import to_matrix
from assayflow.operators.batches import aggregate_batches

# Directions with less than this fraction of the standardised variance come from collinear columns.
VARIANCE_TOLERANCE = 1e-13


class Moments(NamedTuple):
    """The row count, column means and centred cross-products (`scatter`) of complete rows."""

    n: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> "Moments":
        num_rows, num_columns = matrix.shape
        if not num_rows:
            return cls(0, np.zeros(num_columns), np.zeros((num_columns, num_columns)))
        centred = matrix - matrix[0]
        shift = centred.mean(axis=0)
        centred -= shift
        return cls(num_rows, matrix[0] + shift, centred.T @ centred)

    def merge(self, other: "Moments") -> "Moments":
        if not (self.n and other.n):
            return self if self.n else other
        weight = other.n / (self.n + other.n)
        delta = other.mean - self.mean
        scatter = (
            self.scatter + other.scatter + np.outer(delta, delta) * (self.n * weight)
        )
        return Moments(self.n + other.n, self.mean + delta * weight, scatter)

    def of_columns(self, indices: Sequence[int]) -> "Moments":
        """Return the moments of the columns at the given indices."""
        return Moments(
            self.n, self.mean[indices], self.scatter[np.ix_(indices, indices)]
        )

    def rescaled(self, centre: np.ndarray, scale: np.ndarray) -> "Moments":
        """Return the moments of (x - centre) / scale."""
        return Moments(
            self.n, (self.mean - centre) / scale, self.scatter / np.outer(scale, scale)
        )

    def principal_axes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the principal components' sample variances in descending order, and their loadings as rows.

        Each component has unit length and its largest loading is positive. A zero-variance component gets
        zero loadings, because its direction is arbitrary and its scores would be floating-point noise.
        """
        norms = np.sqrt(np.diag(self.scatter))
        scale = np.where(norms > 0, norms, 1.0)
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.scatter / np.outer(scale, scale)
        )
        is_nonzero = eigenvalues > VARIANCE_TOLERANCE * len(eigenvalues)
        # The singular values of this matrix square root stay accurate when column scales differ widely.
        scatter_sqrt = (
            np.sqrt(np.where(is_nonzero, eigenvalues, 0.0))[:, None]
            * eigenvectors.T
            * norms
        )
        _, singular_values, loadings = np.linalg.svd(scatter_sqrt)
        largest = np.take_along_axis(
            loadings, np.abs(loadings).argmax(axis=1)[:, None], axis=1
        )
        has_variance = np.arange(len(singular_values)) < is_nonzero.sum()
        return (
            has_variance * singular_values**2 / max(self.n - 1, 1),
            loadings * np.sign(largest) * has_variance[:, None],
        )


def moments(df: DataFrame, expressions: Sequence[str]) -> Moments:
    """Compute the moments of SQL expressions over the rows where all of them are non-null and finite."""

    def compute_batch_moments(batch) -> Moments:
        matrix = to_matrix(batch["row"])
        return Moments.of(matrix[np.isfinite(matrix).all(axis=1)])

    packed_df = df.selectExpr(
        f"array({', '.join(f'double({expr})' for expr in expressions)}) AS row"
    )
    return aggregate_batches(
        packed_df, compute_batch_moments, Moments.merge
    ) or Moments.of(np.empty((0, len(expressions))))


def resolve_component_count(
    variances: np.ndarray, components: int | float | None
) -> int:
    """Resolve `components` to a count: all for None, that many for an integer, and for a fraction
    below 1 the fewest that explain more than that fraction of the variance."""
    if components is None:
        return len(variances)
    if components <= 0:
        raise ValueError(f"components must be positive: {components}")
    if components >= 1:
        return int(components)
    if not variances.any():
        return 0
    return int(np.argmax(np.cumsum(variances) / variances.sum() > components)) + 1
