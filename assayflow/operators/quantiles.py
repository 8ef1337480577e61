"""Exact quantiles for many columns at once, at any table size, using iterative histogram refinement.

Spark's `percentile` collects a column's distinct values in one task, and sorting would shuffle every
value. Instead, each pass only counts values per bucket. Cumulative counts identify the buckets that
contain the target ranks, and the next pass subdivides only those, until each has one distinct value.
This takes two scans for a small table and about five for 10^11 rows. Only bucket counts are shuffled,
and skew is harmless: a value that makes up a third of a column is simply found sooner.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from assayflow.functions import numeric
from assayflow.functions.matrices import to_vector
from assayflow.operators.reshaping import POSITION, VALUE, explode_array
from assayflow.runtime import create_df_from_columns, create_df_from_rows

ALL_ROWS = ("true",)

# Value ranges are unknown on the first pass, so it uses log-scale buckets, each 1% wide, from e^-40 to e^40.
_LOGARITHMIC_BUCKET = f"""
    if({VALUE} = 0, 0, int(signum({VALUE})) * int(4001 + least(greatest(100 * ln(abs({VALUE})), -4000), 4000)))"""

# Bucket budget for each later pass, split across the unresolved ranges.
BUCKETS_PER_PASS = 2**20
FEWEST_DIVISIONS, MOST_DIVISIONS = 16, 4096


class _Buckets(NamedTuple):
    """The non-empty histogram buckets from one pass, sorted by range and value."""

    range_id: np.ndarray
    low: np.ndarray
    high: np.ndarray
    size: np.ndarray
    counts: np.ndarray

    @classmethod
    def count(
        cls,
        values_df: DataFrame,
        range_column: str,
        bucket: str,
        subset_flags: Sequence[str],
    ) -> "_Buckets":
        histogram = (
            values_df.groupBy(
                col(range_column).alias("range_id"), expr(bucket).alias("bucket")
            )
            .agg(
                F.min(VALUE).alias("low"),
                F.max(VALUE).alias("high"),
                F.count("*").alias("size"),
                *(expr(f"sum({flag}) AS {flag}") for flag in subset_flags),
            )
            .toArrow()
            .sort_by([("range_id", "ascending"), ("low", "ascending")])
        )
        columns = [
            to_vector(histogram[name]) for name in ("range_id", "low", "high", "size")
        ]
        return cls(
            *columns, np.array([to_vector(histogram[flag]) for flag in subset_flags])
        )

    def totals(self, mask: np.ndarray, num_ranges: int) -> np.ndarray:
        """Sum the counts of the buckets selected by `mask`, by subset and range."""
        totals = np.zeros((num_ranges, len(self.counts)), np.int64)
        np.add.at(totals, self.range_id[mask], self.counts.T[mask])
        return totals.T

    def locate(
        self, subset: np.ndarray, range_id: np.ndarray, rank: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map each rank within a range to its bucket index and its rank within that bucket."""
        cumulative_counts = np.concatenate([[0], np.cumsum(self.counts)])
        subset_offset = subset * len(self.low)
        global_rank = (
            cumulative_counts[subset_offset + np.searchsorted(self.range_id, range_id)]
            + rank
        )
        flat_index = np.searchsorted(cumulative_counts, global_rank, side="right") - 1
        return flat_index - subset_offset, global_rank - cumulative_counts[flat_index]


class OrderStatistics:
    """Finds the values at given ranks, for each element of an array expression and each subset of rows.

    Subsets are SQL predicates and may overlap (e.g. the training sets of cross-validation folds); they all
    share the same scans. `n_present` and `n_missing` are indexed by subset and element. The SQL expression
    `first` offsets each row's element indices, so different groups of rows can use separate index ranges.
    """

    def __init__(
        self,
        df: DataFrame,
        array_expr: str,
        width: int,
        subsets: Sequence[str] = ALL_ROWS,
        first: str = "0",
    ):
        self._members = [f"in_subset_{i}" for i in range(len(subsets))]
        # Aliasing the filter predicates directly would make the planner enumerate every combination of aliases.
        flag_exprs = [
            f"if({condition}, 1, 0) AS {flag}"
            for condition, flag in zip(subsets, self._members)
        ]
        values_df = explode_array(
            df.where(numeric.any_of(subsets)),
            array_expr,
            [*flag_exprs, f"{first} AS first_element"],
        )
        self._cells = values_df.withColumn(
            POSITION, col(POSITION) + col("first_element")
        )
        self._coarse = _Buckets.count(
            self._cells, POSITION, _LOGARITHMIC_BUCKET, self._members
        )
        is_missing = np.isnan(self._coarse.low)
        self.n_present = self._coarse.totals(~is_missing, width)
        self.n_missing = self._coarse.totals(is_missing, width)

    def at(
        self, ranks: np.ndarray, rank_error: float = 0.0, divisions: int | None = None
    ) -> np.ndarray:
        """Return the non-missing values at the zero-based `ranks[subset, element, :]`, or NaN if out of range.

        With `rank_error`, a result's rank may be too low by up to that fraction of its column's count. Fixing
        the number of `divisions` per pass makes such an approximation independent of the other columns.
        """
        values = np.full(ranks.shape, np.nan)
        pending = np.flatnonzero((ranks >= 0) & (ranks < self.n_present[..., None]))
        subset, element, _ = np.unravel_index(pending, ranks.shape)
        buckets, range_id, rank = self._coarse, element, ranks.ravel()[pending]
        while True:
            bucket, rank = buckets.locate(subset, range_id, rank)
            values.flat[pending] = buckets.low[bucket]
            exceeds_tolerance = (
                buckets.counts[subset, bucket]
                >= rank_error * self.n_present[subset, element]
            )
            unresolved = exceeds_tolerance & (
                buckets.low[bucket] < buckets.high[bucket]
            )
            if not unresolved.any():
                return values
            pending, subset, element, rank = (
                array[unresolved] for array in (pending, subset, element, rank)
            )
            to_split, first_index, range_id = np.unique(
                bucket[unresolved], return_index=True, return_inverse=True
            )
            ranges = (
                element[first_index],
                buckets.low[to_split],
                buckets.high[to_split],
                buckets.size[to_split],
            )
            default_divisions = min(
                max(BUCKETS_PER_PASS // len(to_split), FEWEST_DIVISIONS), MOST_DIVISIONS
            )
            buckets = self._divide(*ranges, divisions or default_divisions)

    def after_filling(self, ranks: np.ndarray) -> np.ndarray:
        """Return the values that would be at `ranks` after imputing missing values with the column median."""
        n_present = self.n_present[..., None]
        n_missing = self.n_missing[..., None]
        below = ranks < n_present // 2
        above = ranks >= n_present // 2 + n_missing
        observed_ranks = np.where(below, ranks, np.where(above, ranks - n_missing, -1))
        values = self.at(
            np.concatenate(
                [(n_present - 1) // 2, n_present // 2, observed_ranks], axis=-1
            )
        )
        return np.where(
            below | above,
            values[..., 2:],
            _interpolate(values[..., :1], values[..., 1:2], 0.5),
        )

    def quantiles(
        self, probabilities: Sequence[float], fill_gaps: bool = False
    ) -> np.ndarray:
        """Return quantiles indexed by subset, element and probability, interpolated at position p(n - 1)."""
        sizes = self.n_present + self.n_missing if fill_gaps else self.n_present
        get_values: Callable = self.after_filling if fill_gaps else self.at
        position = np.asarray(probabilities) * np.maximum(sizes - 1, 0)[..., None]
        ranks = np.concatenate([np.floor(position), np.ceil(position)], axis=-1).astype(
            np.int64
        )
        return _interpolate(
            *np.split(get_values(ranks), 2, axis=-1), position - np.floor(position)
        )

    def _divide(
        self,
        element: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        size: np.ndarray,
        divisions: int,
    ) -> _Buckets:
        """Count each range's values in equal-width buckets, or per distinct value if the range has few values."""
        ranges_df = create_df_from_columns(
            self._cells.sparkSession,
            [np.arange(len(low)), element, low, high, size <= divisions],
            f"open_range int, {POSITION} int, start double, stop double, is_small boolean",
        )
        # Each range lies within one first-pass bucket, so this join key limits every value to a few candidate ranges.
        coarse_bucket = expr(_LOGARITHMIC_BUCKET).alias("coarse")
        keyed_ranges_df = ranges_df.withColumn(VALUE, col("start")).select(
            *ranges_df.columns, coarse_bucket
        )
        candidates_df = self._cells.select("*", coarse_bucket).join(
            broadcast(keyed_ranges_df), [POSITION, "coarse"]
        )
        in_range_df = candidates_df.where(f"{VALUE} >= start AND {VALUE} <= stop")
        bucket = f"if(is_small, {VALUE}, floor(({VALUE} - start) / (stop - start) * {divisions}))"
        return _Buckets.count(in_range_df, "open_range", bucket, self._members)


def _interpolate(
    low: np.ndarray, high: np.ndarray, share: np.ndarray | float
) -> np.ndarray:
    return low + (high - low) * share


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Return linearly interpolated quantiles of each column's finite values; each is None if there are none."""
    if not all(0 <= probability <= 1 for probability in probabilities):
        raise ValueError(f"probabilities must lie between 0 and 1: {probabilities}")
    if not columns:
        return {}
    (quantiles,) = OrderStatistics(df, numeric.packed(columns), len(columns)).quantiles(
        probabilities
    )
    return {
        name: [None if np.isnan(value) else float(value) for value in row]
        for name, row in zip(columns, quantiles)
    }


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the median of each column's finite values, or None if there are none."""
    return {
        name: median for name, (median,) in exact_quantiles(df, columns, [0.5]).items()
    }


def approximate_percentiles(
    df: DataFrame,
    columns: Sequence[str],
    percents: Sequence[int],
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles as (column_name, pct, n, estimate), usually in two scans regardless of table size.

    Refinement stops once a bucket holds less than a `rank_error` fraction of the column's `n` finite values,
    so each estimate is an actual column value whose rank is within that tolerance. This is several times
    faster than the single scan of `percentile_approx`, which sorts every value into a sketch.
    """
    order_stats = OrderStatistics(df, numeric.packed(columns), len(columns))
    (estimates,) = order_stats.at(
        (order_stats.n_present[..., None] - 1) * np.array(percents) // 100, rank_error
    )
    rows = [
        (name, percent, n, estimate)
        for name, n, column_estimates in zip(
            columns, order_stats.n_present[0], estimates
        )
        for percent, estimate in zip(percents, column_estimates)
    ]
    return create_df_from_rows(
        df.sparkSession, rows, "column_name string, pct int, n bigint, estimate double"
    )
