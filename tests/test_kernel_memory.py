"""Concurrent kernel fits run their eigendecompositions serially to limit peak memory."""

import threading

import numpy as np

from assayflow.learners.base import make_trials
from assayflow.learners.svr import SupportVectorRegression
from assayflow.runtime import parallel_map
from tests.test_learners import make_examples


def test_concurrent_fits_decompose_kernel_matrices_on_single_thread(spark, monkeypatch):
    x = np.random.default_rng(71).normal(size=(600, 3))
    thread_ids = []
    examples = make_examples(spark, x, x[:, 0])
    learner = SupportVectorRegression(landmarks=520, tolerance=1)

    def spy_eigh(matrix, eigh=np.linalg.eigh):
        thread_ids.append(threading.get_ident())
        return eigh(matrix)

    monkeypatch.setattr(np.linalg, "eigh", spy_eigh)
    trials = make_trials(
        x.T, [{"c": c, "epsilon": 0.1, "kernel": "rbf"} for c in (0.001, 0.002)]
    )
    parallel_map(spark, lambda trial: learner.fit(examples, [trial]), trials, 2)
    assert len(thread_ids) == 4 and len(set(thread_ids)) == 1
