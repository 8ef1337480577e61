"""Hyperparameter settings evaluated in the same scan share passes over the kernel matrix."""

import numpy as np

from assayflow.learners import svr, whitening
from assayflow.learners.newton import LossQuery


def test_batched_loss_queries_use_two_matmuls_and_match_individual_results():
    rng, ufunc_calls = np.random.default_rng(70), []

    class SpyArray(np.ndarray):
        def __array_ufunc__(self, ufunc, method, *operands):
            ufunc_calls.append(ufunc)
            return ufunc(*map(np.asarray, operands))

    def compute_terms(queries: dict[int, LossQuery]) -> dict[int, np.ndarray]:
        return whitening._compute_loss_terms(
            x, x[:, 0], lambda rows, dtype: rows.astype(dtype).view(SpyArray), queries
        )

    x = rng.normal(size=(50, 4))
    loss = svr._TubeLoss(0.1, 0.5)
    queries = {
        i: LossQuery(loss, rng.normal(size=5), direction=np.ones(5) if i % 2 else None)
        for i in range(9)
    }
    batched_terms = compute_terms(queries)
    assert ufunc_calls == [np.matmul] * 2
    for i, query in queries.items():
        np.testing.assert_allclose(
            batched_terms[i], compute_terms({i: query})[i], atol=1e-4
        )
