"""Truncated PCA for thousands of features, using randomised block Krylov iteration.

The covariance matrix is never materialised. Each scan multiplies it by a block of a few dozen vectors, using two thin
matrix products per batch of rows. A small eigenproblem gives the best components in the current subspace, and their
residuals form the next block (Musco and Musco, 2015). Iteration continues until the residuals are within tolerance, so
the error is measured rather than assumed. Aggregation state is linear, not quadratic, in the number of features.

The input is not cached and is re-read on every scan, so it must return the same rows each time.
"""

import functools
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StructField, StructType

from assayflow.errors import FitError, InputError
from assayflow.operators.batches import aggregate_batches, compute_fan_in, map_batches
from assayflow.operators.splits import SEED
from assayflow.operators.wide_tables import (
    VALUES,
    WideTable,
    coalesce_for_aggregation,
    iter_row_blocks,
    iter_feature_batches,
)
from assayflow.runtime import create_df_from_columns
from assayflow.stages.components import component_names

BLOCK_CELLS = 2**20
# Oversampling (vectors per block beyond the component count), and the number of blocks retained in the basis.
SPARE_DIRECTIONS, KEPT_BLOCKS = 30, 6
MOST_SCANS = 200
# Below this explained variance ratio, a component has no well-defined direction.
MIN_VARIANCE_RATIO = 1e-9


class LeadingComponents(NamedTuple):
    """Fitted PCA: feature `means`, unit `loadings` (component x feature), component `variances` and `total` variance."""

    names: Sequence[str]
    means: np.ndarray
    loadings: np.ndarray
    variances: np.ndarray
    total: float

    def scores(self, table: WideTable) -> DataFrame:
        """Replace the features with centred scores pc1, pc2, etc. Requires all fitted features, in any order."""
        positions = {name: i for i, name in enumerate(table.names)}
        means = self.means
        loadings = self.loadings
        if missing := [name for name in self.names if name not in positions]:
            raise InputError(
                f"{len(missing)} features are missing, such as {missing[0]}"
            )
        indices = np.array([positions[name] for name in self.names])
        score_columns = component_names(len(loadings))
        derive = table.derive

        def project(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            for rows, matrix in iter_feature_batches(batch, derive):
                scores = (
                    loadings @ _centre_matrix(matrix.take(indices, axis=1), means).T
                )
                passthrough = rows.drop_columns(VALUES)
                yield pa.record_batch(
                    [*passthrough.columns, *scores],
                    [*passthrough.schema.names, *score_columns],
                )

        fields = [
            *table.rows.drop(VALUES).schema,
            *(StructField(name, DoubleType()) for name in score_columns),
        ]
        return map_batches(table.rows, project, StructType(fields))

    def loading_table(self, spark: SparkSession) -> DataFrame:
        """Return the loadings as (component, feature, loading, explained, share), with components numbered from 1."""
        component, feature = np.indices(self.loadings.shape).reshape(2, -1)
        explained = self.variances[component]
        names = np.array(self.names)
        columns = [
            component + 1,
            names[feature],
            self.loadings.ravel(),
            explained,
            explained / (self.total or 1),
        ]
        schema = "component int, feature string, loading double, explained double, share double"
        return create_df_from_columns(spark, columns, schema)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the components to `path` as Parquet, overwriting any existing data."""
        fields = (
            [list(self.names)],
            [self.means],
            [self.loadings.ravel()],
            [self.variances],
            [self.total],
        )
        schema = "names array<string>, means array<double>, loadings array<double>, variances array<double>"
        create_df_from_columns(spark, fields, f"{schema}, total double").write.parquet(
            path, mode="overwrite"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LeadingComponents":
        """Load the components written to `path` by `save`."""
        names, means, loadings, variances, total = spark.read.parquet(path).first()
        return cls(
            names,
            np.array(means),
            np.reshape(loadings, (-1, len(names))),
            np.array(variances),
            total,
        )


def _centre_matrix(matrix: np.ndarray, means: np.ndarray) -> np.ndarray:
    centred = matrix - means
    centred[~np.isfinite(centred)] = 0
    return centred


def _scan(table: WideTable, map_block: Callable, merge: Callable, numbers: int):
    """Map and merge all feature blocks into an aggregate of `numbers` values. Return None for an empty table."""
    derive = table.derive

    def aggregate_batch(batch: pa.RecordBatch):
        return functools.reduce(
            merge, map(map_block, iter_row_blocks([batch], BLOCK_CELLS, derive))
        )

    return aggregate_batches(
        table.rows, aggregate_batch, merge, compute_fan_in(numbers + 1)
    )


def _feature_moments(table: WideTable, width: int) -> tuple:
    """Return the row count, plus the count, mean and centred sum of squares of each feature's finite values."""

    def compute_block_moments(matrix: np.ndarray) -> tuple:
        is_finite = np.isfinite(matrix)
        # Shift by an observed value so that a constant feature centres to exactly 0.
        origin = np.where(
            is_finite.any(axis=0), matrix[is_finite.argmax(axis=0), np.arange(width)], 0
        )
        mean = origin + _centre_matrix(matrix, origin).sum(axis=0) / np.maximum(
            n := is_finite.sum(axis=0), 1
        )
        return len(matrix), n, mean, np.square(_centre_matrix(matrix, mean)).sum(axis=0)

    def merge(left: tuple, right: tuple) -> tuple:
        right_fraction = right[1] / np.maximum(left[1] + right[1], 1)
        delta = right[2] - left[2]
        sum_squares = left[3] + right[3] + delta * delta * left[1] * right_fraction
        return (
            left[0] + right[0],
            left[1] + right[1],
            left[2] + delta * right_fraction,
            sum_squares,
        )

    return _scan(table, compute_block_moments, merge, 3 * width) or (
        0,
        *np.zeros((3, width)),
    )


def leading_eigenpairs(
    matmul: Callable[[np.ndarray], np.ndarray],
    width: int,
    count: int,
    tolerance: float,
    eigenvalue_floor: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top eigenvalues and column eigenvectors of the positive semi-definite matrix applied by `matmul`.

    Each residual norm is at most `tolerance * max(eigenvalue, eigenvalue_floor)`.
    """
    block_size = min(count + SPARE_DIRECTIONS, width)
    basis = products = np.empty((width, 0))
    block = np.random.default_rng(SEED).normal(size=(width, block_size))
    for _ in range(MOST_SCANS):
        block = np.linalg.qr(np.hstack([basis, block]))[0][:, basis.shape[1] :]
        basis, products = np.hstack([basis, block]), np.hstack(
            [products, matmul(block)]
        )
        eigvals, rotation = (
            x[..., ::-1][..., : KEPT_BLOCKS * block_size]
            for x in np.linalg.eigh(basis.T @ products)
        )
        basis, products = basis @ rotation.copy(), products @ rotation.copy()
        block = (products - basis * eigvals)[:, :block_size]
        if (
            np.linalg.norm(block, axis=0)
            <= tolerance * np.maximum(eigvals[:block_size], eigenvalue_floor)
        )[:count].all():
            return eigvals[:count], basis[:, :count]
    raise FitError(f"the components have not converged after {MOST_SCANS} scans")


def fit_leading_components(
    table: WideTable, count: int, tolerance: float = 2e-5
) -> LeadingComponents:
    """Fit up to `count` principal components to the centred, unscaled features, mean-imputing missing values.

    For covariance C, each satisfies |Cv - variance * v| <= tolerance * variance, and its largest loading is positive.
    Components with negligible variance are dropped, so a table with fewer than two distinct rows yields none.
    """
    if count < 1:
        raise ValueError(f"the number of components must be positive: {count}")
    width, table = len(table.names), table._replace(
        rows=coalesce_for_aggregation(table)[0]
    )
    num_rows, _, means, sum_squares = _feature_moments(table, width)
    if not (total_variance := float(sum_squares.sum()) / max(num_rows - 1, 1)):
        return LeadingComponents(
            table.names, means, np.empty((0, width)), np.empty(0), 0.0
        )

    def apply_covariance(directions: np.ndarray) -> np.ndarray:
        # Broadcast the directions: if captured in the closure, they would stay in memory as long as the query plan.
        broadcast_directions = table.rows.sparkSession.sparkContext.broadcast(
            directions
        )

        def multiply_block(matrix: np.ndarray) -> np.ndarray:
            centred = _centre_matrix(matrix, means)
            return centred.T @ (centred @ broadcast_directions.value)

        try:
            return _scan(table, multiply_block, np.add, directions.size) / (
                num_rows - 1
            )
        finally:
            broadcast_directions.destroy()

    variances, vectors = leading_eigenpairs(
        apply_covariance, width, count, tolerance, MIN_VARIANCE_RATIO * total_variance
    )
    loadings = vectors.T[
        is_retained := variances >= MIN_VARIANCE_RATIO * total_variance
    ]
    signs = np.sign(
        np.take_along_axis(loadings, np.abs(loadings).argmax(axis=1)[:, None], axis=1)
    )
    return LeadingComponents(
        table.names, means, loadings * signs, variances[is_retained], total_variance
    )
