"""Ridge, lasso, elastic-net and logistic regression. Features are not standardised and intercepts are not penalised."""

from collections.abc import Iterable, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame

from assayflow.functions.matrices import deterministic_matmul
from assayflow.learners.base import (
    BatchPredictor,
    Learner,
    Hyperparameters,
    Trial,
    to_examples,
    make_trials,
    compute_label_stats,
    compute_view_moments,
)
from assayflow.learners.newton import (
    Basis,
    Objective,
    minimise_objectives,
    proximal_newton_step,
)
from assayflow.stages.linear import LinearModel

# Approximate number of feature values to materialise per chunk of rows when scoring.
FEATURES_PER_SCORING_CHUNK = 2**21


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.maximum(margin, -700)))


class LinearPredictor(BatchPredictor):
    """Applies linear weights, keyed by trial id with the intercept last, to the raw inputs or their basis expansion."""

    def __init__(
        self,
        trials: Sequence[Trial],
        weights: Mapping[int, np.ndarray],
        logistic: bool = False,
        bases: Mapping[int, Basis] | None = None,
    ):
        super().__init__(trials)
        self.weights = weights
        self.logistic = logistic
        self.bases = bases or {}

    def score(self, x: np.ndarray, trials: Sequence[Trial]) -> Iterable[np.ndarray]:
        for trial in trials:
            weights = self.weights[trial.id]
            basis, num_chunks = (
                self.bases.get(trial.id, np.asarray),
                len(x) * len(weights) // FEATURES_PER_SCORING_CHUNK + 1,
            )
            dot_products = [
                deterministic_matmul(basis(chunk), weights[:-1, None])[:, 0]
                for chunk in np.array_split(x, num_chunks)
            ]
            margin = np.concatenate(dot_products) + weights[-1]
            yield sigmoid(margin) if self.logistic else margin

    def stage(
        self, trial_id: int, input_cols: Sequence[str], output_col: str
    ) -> LinearModel:
        """Return a trial's model as a pipeline stage over `input_cols`. It predicts null if the trial was not fitted."""
        if trial_id in self.bases:
            raise ValueError("a kernel model is not linear in its inputs")
        null_weights = [None] * (len(input_cols) + 1)
        *weights, intercept = (
            self.weights[trial_id].tolist()
            if trial_id in self.weights
            else null_weights
        )
        return LinearModel(
            columns=list(input_cols),
            weights=weights,
            intercept=intercept,
            logistic=self.logistic,
            output=output_col,
        )


class ElasticNet(Learner):
    """Minimises SSE / 2n + alpha * l1_ratio * sum(|w|) + alpha * (1 - l1_ratio) * sum(w^2) / 2.

    The objective depends on the data only through its co-moments, so all trials are fitted in a single scan.
    """

    def penalties(self, params: Hyperparameters, num_rows: int) -> tuple[float, float]:
        """Return the coefficients of sum(|w|) and sum(w^2) / 2, scaled for a loss term of SSE / 2."""
        strength = params["alpha"] * num_rows
        return strength * params["l1_ratio"], strength * (1 - params["l1_ratio"])

    def fit(self, examples: DataFrame, trials: Sequence[Trial]) -> LinearPredictor:
        moments = compute_view_moments(examples, trials)
        feasible_trials = [trial for trial in trials if trial.view in moments]
        weights = {}
        for trial_id, view, width, params in feasible_trials:
            n, mean, scatter = moments[view]
            l1, l2 = self.penalties(params, n)
            if min(l1, l2) < 0:
                raise ValueError(f"penalties must not be negative: {dict(params)}")
            hessian = scatter[:width, :width] + l2 * np.eye(width)
            coefficients = proximal_newton_step(
                hessian, -scatter[-1, :width], np.full(width, l1), np.zeros(width)
            )
            weights[trial_id] = np.append(
                coefficients, mean[-1] - mean[:width] @ coefficients
            )
        return LinearPredictor(feasible_trials, weights)

    def fit_columns(
        self,
        df: DataFrame,
        input_cols: Sequence[str],
        params: Hyperparameters,
        output_col: str,
    ) -> LinearModel:
        """Fit one model on `input_cols` and the `label` column, and return a pipeline stage that adds `output_col`."""
        return self.fit(
            to_examples(df, input_cols), make_trials(input_cols, [params])
        ).stage(0, input_cols, output_col)


class Lasso(ElasticNet):
    """Minimises SSE / 2n + alpha * sum(|w|)."""

    def penalties(self, params: Hyperparameters, num_rows: int) -> tuple[float, float]:
        return params["alpha"] * num_rows, 0.0


class Ridge(ElasticNet):
    """Minimises SSE + alpha * sum(w^2)."""

    def penalties(self, params: Hyperparameters, num_rows: int) -> tuple[float, float]:
        return 0.0, params["alpha"]


class _LogLoss:
    def terms(
        self, margin: np.ndarray, label: np.ndarray
    ) -> tuple[float, float, np.ndarray, np.ndarray]:
        odds = np.exp(-np.abs(margin))
        min_prob = odds / (1 + odds)
        loss = np.log1p(odds) + np.maximum(margin, 0) - label * margin
        return (
            loss.sum(),
            0.0,
            np.where(margin > 0, 1 - label - min_prob, min_prob - label),
            min_prob * (1 - min_prob),
        )

    def sharper(self) -> "_LogLoss":
        return self


class Logistic(Learner):
    """Minimises c * the summed log-loss, plus sum(|w|) for penalty "l1" or sum(w^2) / 2 for "l2".

    Trials whose training rows contain only one class are skipped.
    """

    PENALTIES = {"l1": (1.0, 0.0), "l2": (0.0, 1.0)}
    TOLERANCE = 1e-13

    def fit(self, examples: DataFrame, trials: Sequence[Trial]) -> LinearPredictor:
        if (
            unknown_penalties := {trial.setting["penalty"] for trial in trials}
            - self.PENALTIES.keys()
        ):
            raise ValueError(
                f"penalty must be one of {tuple(self.PENALTIES)}: {unknown_penalties}"
            )
        label_stats = compute_label_stats(examples, trials)
        positive_rates = {view: stats.mean for view, stats in label_stats.items()}
        max_rows = max((stats.n for stats in label_stats.values()), default=0)
        feasible_trials = [
            trial for trial in trials if 0 < positive_rates.get(trial.view, 0) < 1
        ]
        objectives = {}
        for trial_id, view, width, params in feasible_trials:
            l1, l2 = self.PENALTIES[params["penalty"]]
            initial_weights = np.append(
                np.zeros(width),
                np.log(positive_rates[view] / (1 - positive_rates[view])),
            )
            objectives[trial_id] = Objective(
                _LogLoss(), params["c"], l1, l2, initial_weights, self.TOLERANCE
            )
        return LinearPredictor(
            feasible_trials,
            minimise_objectives(examples, feasible_trials, objectives, max_rows),
            logistic=True,
        )
