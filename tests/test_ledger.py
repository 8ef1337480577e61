"""An interrupted grid search resumes from its recorded scores."""

import json
import threading
from collections import Counter
from dataclasses import replace

import pytest

from assayflow.learners.base import group_by_key
from assayflow.learners.linear import Ridge
from assayflow.plans.grids import ModelSpec
from assayflow.plans.search import SearchProgress, cross_validation
from assayflow.plans.tasks import Task
from assayflow.stages.columnwise import CorrelationFilter
from assayflow.stages.preparation import PackedTable, by_correlation
from tests.test_jobs import make_linear_signal_df


class InterruptibleLearner(Ridge):
    """Ridge learner that batches trials by alpha, counts fits and can simulate a cluster failure at a given alpha."""

    def __init__(self, breaks_at: float | None = None):
        self.breaks_at = breaks_at
        self.fits = Counter()
        self._counting = threading.Lock()

    def batches(self, trials):
        return list(group_by_key(trials, lambda trial: trial.setting["alpha"]).values())

    def fit(self, examples, trials):
        if trials[0].setting["alpha"] == self.breaks_at:
            raise ConnectionError("made-up loss of the cluster")
        fitted = super().fit(examples, trials)
        with self._counting:
            self.fits.update(trial.setting["alpha"] for trial in trials)
        return fitted


def make_tasks(learner: Ridge, *alphas: float) -> list[Task]:
    return [
        Task(
            "t",
            "cc50",
            lambda df: df,
            [ModelSpec("m", learner, {"alpha": alphas, "components": (2, 99)})],
        )
    ]


def test_resumed_search_refits_stages_only_for_incomplete_folds(spark):
    spec = ModelSpec(
        "m",
        Ridge(),
        {"filter.threshold": (0.9,), "alpha": (1, 1e6)},
        {"filter": CorrelationFilter()},
    )
    packed = PackedTable.of(
        make_linear_signal_df(spark), ["a", "b", "c"], keep=["row_id"]
    )
    recorded_scores = []
    with cross_validation(
        packed, [spec], classification=False, scorer=by_correlation, folds=2
    ) as cv:
        uninterrupted = cv.search(
            spec, progress=SearchProgress(record=recorded_scores.extend)
        )
        partial_progress = SearchProgress(
            [score for score in recorded_scores if score.fold == 0]
        )
        resumed = cv.search(
            replace(spec, learner=(learner := InterruptibleLearner())),
            progress=partial_progress,
        )
    assert len(recorded_scores) == 4 and resumed.mean_scores == pytest.approx(
        uninterrupted.mean_scores
    )
    assert learner.fits == {1: 2, 1e6: 1} and [
        stages is None for stages in resumed.fold_stages[0]
    ] == [True, False]
