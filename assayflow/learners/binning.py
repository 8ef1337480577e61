"""Quantile binning of features, which provides the candidate split points for tree learners."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from assayflow.learners.base import Trial, filter_trial_views
from assayflow.operators.quantiles import FEWEST_DIVISIONS, OrderStatistics

MAX_BINS = 256


def compute_bin_edges(
    examples: DataFrame, trials: Sequence[Trial], num_bins: int
) -> dict[int, np.ndarray]:
    """Compute the upper edge of every bin except the last, per view and feature.

    Edges are quantiles over all rows, accurate to half a bin, and are independent of the other views requested.
    """
    if not 2 <= num_bins <= MAX_BINS:
        raise ValueError(
            f"the number of bins must lie between 2 and {MAX_BINS}: {num_bins}"
        )
    views = sorted({trial.view for trial in trials})
    width = max(trial.width for trial in trials)
    view_offset = (
        f"{width} * int(array_position(array({', '.join(map(str, views))}), view) - 1)"
    )
    order_stats = OrderStatistics(
        filter_trial_views(examples, trials),
        f"slice(x, 1, {width})",
        width * len(views),
        first=view_offset,
    )
    ranks = order_stats.n_present[..., None] * np.arange(1, num_bins) // num_bins
    return dict(
        zip(
            views,
            order_stats.at(ranks, 0.5 / num_bins, FEWEST_DIVISIONS).reshape(
                len(views), width, -1
            ),
        )
    )


def assign_bins(x: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return the bin index of every value as a (rows, features) matrix."""
    return np.column_stack(
        [
            np.searchsorted(column_edges, column).astype(np.uint8)
            for column, column_edges in zip(x.T, edges)
        ]
    )
