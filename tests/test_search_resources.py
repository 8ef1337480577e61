"""Memory and disk usage of hyperparameter searches on shared resources."""

import threading
import time
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark import SparkFiles

from assayflow.learners.base import MAX_BATCH_BYTES, Trial
from assayflow.learners.boosting import GradientBoosting
from assayflow.learners.linear import Ridge
from assayflow.operators.batches import compute_fan_in, held_for_scans
from assayflow.plans import search
from assayflow.plans.grids import ModelSpec
from assayflow.runtime import parallel_map
from assayflow.stages.preparation import PackedTable, by_correlation
from tests.test_jobs import make_linear_signal_df

CONSTRAINT_PROPAGATION_KEY = "spark.sql.constraintPropagation.enabled"
RIDGE = ModelSpec("ridge", Ridge(), {"alpha": (1, 2, 3)})


def two_fold_cross_validation(spark, *specs: ModelSpec):
    packed = PackedTable.of(
        make_linear_signal_df(spark), ["a", "b", "c"], keep=["row_id"]
    )
    return search.cross_validation(
        packed, specs, classification=False, scorer=by_correlation, folds=2
    )


@pytest.mark.parametrize("own", [None, "true"])
def test_preparation_disables_constraint_propagation_unless_set_by_caller(
    spark, monkeypatch, own
):
    session, seen_values = spark.newSession(), set()
    if own:
        session.conf.set(CONSTRAINT_PROPAGATION_KEY, own)

    def checkpoint_spy(df, checkpointed=search.checkpointed):
        seen_values.add(session.conf.get(CONSTRAINT_PROPAGATION_KEY))
        return checkpointed(df)

    monkeypatch.setattr(search, "checkpointed", checkpoint_spy)
    with two_fold_cross_validation(session, RIDGE):
        assert (
            seen_values == {own or "false"}
            and session.conf.get(CONSTRAINT_PROPAGATION_KEY, None) == own
        )


def test_boosting_batches_trials_on_large_inputs_to_limit_stored_margins():
    learner = GradientBoosting(True)
    params = {"trees": 100, "rate": 0.1, "depth": 3}
    trials = [Trial(view, view, 5, params) for view in range(140)]
    assert learner.portions(trials, 1000) == [trials]
    trial_batches = learner.portions(trials, 10**6)
    assert sum(trial_batches, []) == trials and max(map(len, trial_batches)) < 20


def test_scan_with_large_aggregates_leaves_no_shuffle_files(spark):
    def list_shuffle_files() -> set[Path]:
        return set(
            Path(SparkFiles.getRootDirectory())
            .parents[1]
            .glob("blockmgr-*/*/shuffle_*")
        )

    with held_for_scans(spark.range(1)) as cached:
        cached, files_before = (
            cached._replace(batches=spark.sparkContext.parallelize("abcdef", 6)),
            list_shuffle_files(),
        )
        assert (
            cached.aggregate(str.upper, str.__add__, compute_fan_in(2**21)) == "ABCDEF"
        )
        assert list_shuffle_files() <= files_before


@pytest.mark.parametrize(("portions", "at_once"), [(1, 2), (5, 1)])
def test_concurrent_searches_share_disk_budget(spark, portions, at_once):
    active_threads, concurrency_samples = set(), []

    class DiskHeavyLearner(Ridge):
        def stored_bytes(self, trials):
            return portions * MAX_BATCH_BYTES // folds.n_train

        def fit(self, examples, trials):
            active_threads.add(threading.get_ident())
            time.sleep(0.1)
            concurrency_samples.append(len(active_threads))
            active_threads.remove(threading.get_ident())
            raise ValueError("made-up failure, which spares the test any scoring")

    specs = [replace(RIDGE, name=name, learner=DiskHeavyLearner()) for name in "pq"]
    with two_fold_cross_validation(spark, *specs) as folds:
        parallel_map(spark, folds.search, specs, len(specs))
    assert len(concurrency_samples) == 20 and max(concurrency_samples) == at_once
