"""Test that replaying recent boosted trees several levels at a time matches level-by-level replay."""

import numpy as np
import pytest

from assayflow.learners import boosting
from assayflow.learners.base import Trial


def fit_boosted_ensembles(
    depth: int | None, checkpoint_interval: int
) -> tuple[list, int]:
    """Fit ensembles for two views and two learning rates; return their nodes and the maximum replay steps per scan."""
    rng = np.random.default_rng(72)
    views = np.repeat([0, 1, 2], 150)
    bins = rng.integers(0, 32, (3, 450), np.uint8)
    labels = rng.normal(size=450) * (rng.random(450) < 0.3)
    settings = [{"trees": 12, "rate": rate, "depth": depth} for rate in (0.1, 1)]
    group = boosting._EnsembleGroup(
        [Trial(0, view, 3, setting) for view in (0, 2) for setting in settings],
        {0: 0.0, 2: 0.0},
        False,
        32,
    )
    ensemble_ids = group.task().entries(views)[0]
    sparse = boosting._Sparse.of(bins, 32)
    replay_counts = []
    state = group.starts[ensemble_ids], ensemble_ids
    while group.trees_to_grow:
        replay_counts.append(len(group.moves))
        group.advance(group.task().histograms([(views, bins, labels, sparse, state)]))
        if len(replay_counts) % checkpoint_interval == 0:
            state = group.handed_over().caught_up(views, bins, *state)
    return [list(ensemble.nodes) for ensemble in group.ensembles().values()], max(
        replay_counts
    )


@pytest.mark.parametrize("depth", [1, 3, 5, 6, 8, None])
def test_multi_level_replay_matches_single_level_replay(monkeypatch, depth):
    actual = [fit_boosted_ensembles(depth, interval)[0] for interval in (1, 7, 32)]
    monkeypatch.setattr(boosting, "LEAP_LEVELS", 0)
    np.testing.assert_equal(actual, [fit_boosted_ensembles(depth, 32)[0]] * 3)


def test_scan_replays_one_step_per_shallow_tree():
    assert fit_boosted_ensembles(5, 32)[1] <= 8
