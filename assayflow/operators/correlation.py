"""Pearson correlations between columns, using pairwise-complete observations."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number

from assayflow.functions import numeric
from assayflow.functions.matrices import to_matrix
from assayflow.operators.batches import aggregate_batches
from assayflow.operators.moments import Moments
from assayflow.operators.reshaping import POSITION, complete_column_stats
from assayflow.runtime import create_df_from_columns

# A centred sum of squares below this fraction of the raw sum is unreliable due to catastrophic cancellation.
CANCELLATION_THRESHOLD = 1e-4


class PairMoments(NamedTuple):
    """Centred moments of every (left, right) pair of columns. `mean` and `squares` hold both sides."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray

    @classmethod
    def of_complete(
        cls, moments: Moments, left: Sequence[int], right: Sequence[int]
    ) -> "PairMoments":
        indices = np.array(np.meshgrid(left, right, indexing="ij"))
        n = np.full(indices.shape[1:], float(moments.n))
        return cls(
            n,
            moments.mean[indices],
            np.diag(moments.scatter)[indices],
            moments.scatter[*indices],
        )

    @classmethod
    def of(cls, left: np.ndarray, right: np.ndarray) -> "PairMoments":
        (a, has_a, origin_a), (b, has_b, origin_b) = _shift_columns(
            left
        ), _shift_columns(right)
        n = has_a.T @ has_b
        sums = np.array([a.T @ has_b, has_a.T @ b])
        raw_squares = np.array([(a * a).T @ has_b, has_a.T @ (b * b)])
        shift = sums / np.maximum(n, 1)
        origin = np.array(np.broadcast_arrays(origin_a[:, None], origin_b))
        pairs = cls(
            n,
            (origin + shift) * (n > 0),
            raw_squares - sums * shift,
            a.T @ b - sums[0] * shift[1],
        )

        # A pair's shared rows can lie far from a column's origin, which loses precision; re-centre those individually.
        for i, j in np.argwhere(
            (pairs.squares < CANCELLATION_THRESHOLD * raw_squares).any(axis=0)
        ):
            shared = np.array([left[:, i], right[:, j]])[
                :, has_a[:, i] * has_b[:, j] > 0
            ]
            centred = shared - shared[:, :1]
            pairs.mean[:, i, j] = shared[:, 0] + centred.mean(axis=1)
            centred -= centred.mean(axis=1, keepdims=True)
            pairs.squares[:, i, j], pairs.products[i, j] = (centred**2).sum(
                axis=1
            ), centred[0] @ centred[1]
        return pairs

    def merge(self, other: "PairMoments") -> "PairMoments":
        other_fraction = other.n / np.maximum(self.n + other.n, 1)
        delta = other.mean - self.mean
        weight = self.n * other_fraction
        return PairMoments(
            self.n + other.n,
            self.mean + delta * other_fraction,
            self.squares + other.squares + delta * delta * weight,
            self.products + other.products + delta[0] * delta[1] * weight,
        )

    def correlations(self) -> np.ndarray:
        """Return Pearson's r per pair, or NaN if the pair has fewer than two rows or either side is constant."""
        denominator = np.sqrt(np.maximum(self.squares, 0)).prod(axis=0)
        return np.clip(
            self.products
            / np.where((self.n > 1) & (denominator > 0), denominator, np.nan),
            -1,
            1,
        )


def _shift_columns(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shift each column by its first finite value. Return the zero-filled result, 0/1 validity mask and origins."""
    is_finite = np.isfinite(matrix)
    origin = np.where(
        is_finite.any(axis=0),
        matrix[is_finite.argmax(axis=0), np.arange(matrix.shape[1])],
        0.0,
    )
    return np.where(is_finite, matrix - origin, 0.0), is_finite.astype(float), origin


def _pairwise_correlations(
    df: DataFrame, left: Sequence[str], right: Sequence[str]
) -> DataFrame:
    columns = list(dict.fromkeys([*left, *right]))
    left_idx, right_idx = (
        [columns.index(name) for name in side] for side in (left, right)
    )

    def summarise(batch) -> PairMoments:
        matrix = to_matrix(batch["row"])
        # Complete rows need one matrix product, whereas rows with missing values need six.
        is_complete = np.isfinite(matrix).all(axis=1)
        complete = matrix[is_complete]
        incomplete = matrix[~is_complete]
        pairs = PairMoments.of_complete(Moments.of(complete), left_idx, right_idx)
        return (
            pairs.merge(
                PairMoments.of(incomplete[:, left_idx], incomplete[:, right_idx])
            )
            if len(incomplete)
            else pairs
        )

    pairs = aggregate_batches(
        df.selectExpr(f"{numeric.packed(columns)} AS row"), summarise, PairMoments.merge
    )
    shape = (len(left), len(right))
    n, r = (
        (pairs.n, pairs.correlations())
        if pairs
        else (np.zeros(shape), np.full(shape, np.nan))
    )
    a, b = np.indices(shape).reshape(2, -1)
    return create_df_from_columns(
        df.sparkSession,
        [
            a,
            b,
            np.array(left)[a],
            np.array(right)[b],
            n.ravel().astype(np.int64),
            r.ravel(),
        ],
        "position_a int, position_b int, col_a string, col_b string, n bigint, r double",
    )


def correlations(
    df: DataFrame, columns: Sequence[str], other_columns: Sequence[str] | None = None
) -> DataFrame:
    """Correlate `columns` with `other_columns`, or with each other by default: (col_a, col_b, n, r).

    `r` is null where the pair shares fewer than two rows or either column is constant over them.
    """
    return _pairwise_correlations(df, columns, other_columns or columns).drop(
        "position_a", "position_b"
    )


def target_correlations(
    df: DataFrame, features: Sequence[str], targets: Sequence[str]
) -> DataFrame:
    """Compute the signed correlation of every feature with every target: (feature, target, n, r)."""
    return correlations(df, features, targets).toDF("feature", "target", "n", "r")


def top_correlated(correlations_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` strongest `target_correlations` for each target: (target, place, feature, abs_r).

    Absolute correlations are compared to nine decimal places, with ties broken by feature name.
    """
    rank_window = Window.partitionBy("target").orderBy(
        F.round("abs_r", 9).desc(), "feature"
    )
    return (
        correlations_df.where("r IS NOT NULL")
        .withColumn("abs_r", F.abs("r"))
        .select(
            "target", row_number().over(rank_window).alias("place"), "feature", "abs_r"
        )
        .where(col("place") <= top_n)
    )


def near_duplicates(
    df: DataFrame, columns: Sequence[str], threshold: float
) -> DataFrame:
    """Flag columns that are highly correlated with an earlier column: (feature, max_abs_r, dropped, first_match).

    A column is `dropped` if its absolute correlation with an earlier one, even a dropped one, exceeds
    `threshold`; `first_match` is the earliest such column.
    """
    exceeds = f"abs(r) > {numeric.literal(threshold)}"
    stats = (
        _pairwise_correlations(df, columns, columns)
        .where("position_a < position_b")
        .groupBy(col("position_b").alias(POSITION))
        .agg(
            expr("max(abs(r)) AS max_abs_r"),
            expr(f"min_by(col_a, if({exceeds}, position_a, NULL)) AS first_match"),
        )
    )
    return complete_column_stats(stats, columns, "feature").selectExpr(
        "feature", "max_abs_r", "first_match IS NOT NULL AS dropped", "first_match"
    )
