"""Regularisation paths converge to their optima with warm starts and without materialising the full Hessian."""

import numpy as np
import pytest

from assayflow.learners import newton
from assayflow.learners.linear import Logistic, _LogLoss
from assayflow.learners.newton import Objective, solve_paths
from assayflow.plans.paths import compute_regularisation_paths
from assayflow.plans.tasks import TASKS
from tests import brute_force as brute
from tests.test_learners import predictions


def load_scaled_training_set(
    data_dir: str, task: str
) -> tuple[list[str], np.ndarray, np.ndarray]:
    train, _ = brute.split(
        brute.task_table(brute.load_compounds(data_dir), task).dropna(subset="label")
    )
    imputed = train.fillna(train.median()).drop(columns="label")
    selected = imputed.loc[:, imputed.var(ddof=0) > 0.01]
    return (
        [*selected, "intercept"],
        brute.with_intercept(brute.fit_scaler(selected)(selected)),
        train.label.to_numpy(),
    )


def solve_svr_admm(x: np.ndarray, y: np.ndarray, c: float, epsilon: float) -> float:
    """Return the minimum SVR objective, solved with ADMM as an independent reference."""
    solution_operator = np.linalg.solve(
        np.diag([*[1.0] * (x.shape[1] - 1), 0.0]) + 3 * c * x.T @ x, x.T
    )
    dual, residual = np.zeros((2, len(y)))
    for _ in range(20_000):
        weights = solution_operator @ (dual + 3 * c * (y - residual))
        prox_input = y - x @ weights + dual / (3 * c)
        residual = prox_input - np.sign(prox_input) * np.clip(
            np.abs(prox_input) - epsilon, 0, 1 / 3
        )
        dual = 3 * c * (prox_input - residual)
    return (
        c * np.maximum(np.abs(y - x @ weights) - epsilon, 0).sum()
        + weights[:-1] @ weights[:-1] / 2
    )


def test_rejects_model_incompatible_with_task():
    with pytest.raises(ValueError, match="no paths"):
        compute_regularisation_paths(None, TASKS["ic50"], "logistic", [1])


def make_correlated_classification_data(
    num_features: int,
) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(60)
    x = rng.normal(size=(1500, num_features)) + rng.normal(size=(1500, 1)) / 2
    return x, 1.0 * (x[:, :6] @ [3, -3, 2, -2, 1, 1] + rng.logistic(size=1500) > 0)


@pytest.mark.parametrize(("l1", "l2"), [(1, 0), (0, 1)])
def test_warm_starts_reduce_evaluations_and_small_blocks_reach_same_weights(
    monkeypatch, l1, l2
):
    x, label = make_correlated_classification_data(60)
    objectives = {
        c: Objective(_LogLoss(), c, l1, l2, np.zeros(61), 1e-13)
        for c in (0.1, 0.3, 1, 3, 10)
    }

    def fit_paths(paths: list) -> tuple[np.ndarray, list[int]]:
        def scan(queries: dict) -> dict:
            terms = {
                c: newton._compute_loss_terms(brute.with_intercept(x).T, label, query)
                for c, query in queries.items()
            }
            sizes.extend(map(len, terms.values()))
            return terms

        sizes = []
        return (
            np.array(
                [
                    weights
                    for _, weights in sorted(
                        solve_paths(paths, objectives, scan).items()
                    )
                ]
            ),
            sizes,
        )

    (warm, warm_sizes), (cold, cold_sizes) = fit_paths([list(objectives)]), fit_paths(
        [[c] for c in objectives]
    )
    monkeypatch.setattr(newton, "BLOCK_WEIGHTS", 8)
    blockwise, blockwise_sizes = fit_paths([list(objectives)])
    np.testing.assert_allclose([warm, blockwise], [cold, cold], atol=1e-5)
    assert len(warm_sizes) < 0.8 * len(cold_sizes) and max(blockwise_sizes) < 6 * 61


def test_hessian_vector_products_are_summed_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(newton, "BLOCK_WEIGHTS", 5)
    x, label = make_correlated_classification_data(6)
    (predicted,) = predictions(
        spark, Logistic(), [{"c": 0.1, "penalty": "l1"}], x, label
    )
    np.testing.assert_allclose(
        predicted, brute.probability(x, brute.logistic(x, label, 0.1, "l1")), atol=1e-5
    )
