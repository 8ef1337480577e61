"""Support vector regression, solved in the primal so that the cost is linear in the number of rows."""

import itertools
import math
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from assayflow.functions.columns import ROW_ID
from assayflow.functions.matrices import split_batch_by_key, to_matrix, to_vector
from assayflow.functions.segments import splitmix64
from assayflow.learners.base import (
    Learner,
    Trial,
    group_by_key,
    filter_trial_views,
    compute_view_moments,
)
from assayflow.learners.linear import LinearPredictor
from assayflow.learners.newton import BLOCK_WEIGHTS, Objective, minimise_objectives
from assayflow.learners.whitening import (
    FEATURES_PER_CHUNK,
    Whitening,
    minimise_whitened,
)
from assayflow.operators.batches import aggregate_batches, merge_by_key
from assayflow.operators.moments import Moments

KERNELS = ("linear", "rbf")
# Kernel trials have large Hessians, so only a few of them share a scan.
KERNEL_TRIALS_PER_BATCH = 9
# Memory per task is quadratic in the number of landmarks.
FEWEST_LANDMARKS, MOST_LANDMARKS = 400, 4096
KERNEL_RIDGE = 1e-8
# Oversampling factor: the first sampling scan computes weights for about this many rows per requested point.
FIRST_REACH = 16

_decomposition_executor = ThreadPoolExecutor(max_workers=1)


def _decompose_serially[Result](decompose: Callable[..., Result], *args) -> Result:
    """Run one kernel matrix decomposition at a time across concurrent fits, as each needs five times the matrix size.

    Threads retain the memory they free, so all decompositions run on the same thread.
    """
    return _decomposition_executor.submit(decompose, *args).result()


@dataclass(frozen=True)
class _TubeLoss:
    """Epsilon-insensitive loss max(0, |error| - epsilon), with both kinks smoothed over a width of `smoothing`."""

    epsilon: float
    smoothing: float

    def terms(
        self, margin: np.ndarray, label: np.ndarray
    ) -> tuple[float, float, np.ndarray, np.ndarray]:
        error = margin - label
        upper = error - self.epsilon
        lower = error + self.epsilon
        upper_dist = np.sqrt(upper**2 + self.smoothing**2)
        lower_dist = np.sqrt(lower**2 + self.smoothing**2)
        slope = (upper / upper_dist + lower / lower_dist) / 2
        curvature = (
            self.smoothing**2
            / 2
            * (1 / (upper_dist**2 * upper_dist) + 1 / (lower_dist**2 * lower_dist))
        )
        # The slopes are a feasible dual solution, and this is its duality gap under the unsmoothed loss.
        gap = (
            np.maximum(np.abs(error) - self.epsilon, 0)
            + self.epsilon * np.abs(slope)
            - slope * error
        )
        return (
            ((upper_dist + lower_dist) / 2 - self.epsilon).sum(),
            gap.sum(),
            slope,
            curvature,
        )

    def sharper(self) -> "_TubeLoss":
        return _TubeLoss(self.epsilon, self.smoothing / 2)


@dataclass(frozen=True, eq=False)
class _GaussianBasis:
    """RBF feature map: kernel values exp(-gamma * d^2) at the landmarks, optionally projected by `mixing`."""

    landmarks: np.ndarray
    gamma: float
    mixing: np.ndarray | None = None

    def __call__(self, x: np.ndarray) -> np.ndarray:
        exponent = x @ (2 * self.gamma * self.landmarks.T)
        exponent -= self.gamma * (x * x).sum(axis=1)[:, None]
        exponent -= self.gamma * (self.landmarks * self.landmarks).sum(axis=1)
        kernel = np.exp(np.clip(exponent, -50, 0, out=exponent), out=exponent)
        return kernel if self.mixing is None else kernel @ self.mixing

    def values(self, x: np.ndarray, kind: type) -> np.ndarray:
        """Return the kernel values with dtype `kind`, computing the exponent in a single matrix product."""
        augmented = np.column_stack([x, (x * x).sum(axis=1), np.ones(len(x))])
        exponent = (augmented @ self._exponent_weights).astype(kind, copy=False)
        return np.exp(np.clip(exponent, -50, 0, out=exponent), out=exponent)

    @cached_property
    def _exponent_weights(self) -> np.ndarray:
        squared_norms = (self.landmarks * self.landmarks).sum(axis=1)
        return -self.gamma * np.vstack(
            [-2 * self.landmarks.T, np.ones(len(squared_norms)), squared_norms]
        )

    def chunks(self, x: np.ndarray) -> list[np.ndarray]:
        """Split the rows into chunks whose kernel values fit in the CPU cache."""
        return np.array_split(x, len(x) * len(self.landmarks) // FEATURES_PER_CHUNK + 1)

    def whitening(
        self, rows: int, sums: np.ndarray, squared_sums: np.ndarray
    ) -> Whitening:
        """Build a whitening transform like `whitened`, using each kernel feature's sum and sum of squares over all rows.

        These estimate how many rows each landmark represents, which varies widely under leverage score sampling.
        """
        kernel = self(self.landmarks)
        scale = np.sqrt(squared_sums / np.einsum("ij,ij->j", kernel, kernel))
        kernel[np.diag_indices(len(kernel))] += KERNEL_RIDGE
        kernel *= scale
        kernel *= scale[:, None]
        eigenvalues, mixing = np.linalg.eigh(kernel)
        mixing *= scale[:, None]
        mixing /= np.sqrt(
            eigenvalues := eigenvalues.clip(KERNEL_RIDGE * scale.min() ** 2)
        )
        return Whitening(self.values, mixing, sums @ mixing / rows, eigenvalues / rows)

    def whitened(self, ridge: float) -> "_GaussianBasis":
        """Return a basis that is orthonormal under the ridge-regularised kernel and nearly uncorrelated across rows."""
        eigenvalues, eigenvectors = np.linalg.eigh(self(self.landmarks))
        return replace(self, mixing=eigenvectors / np.sqrt(eigenvalues.clip(0) + ridge))

    def leverage(self, x: np.ndarray) -> np.ndarray:
        """Return each row's residual under a whitened basis, which is proportional to its ridge leverage score."""
        return np.maximum(
            1
            - np.concatenate(
                [(self(chunk) ** 2).sum(axis=1) for chunk in self.chunks(x)]
            ),
            1e-12,
        )


@dataclass(frozen=True)
class SupportVectorRegression(Learner):
    """Minimises |w|^2 / 2 + c * sum(max(0, |error| - epsilon)), to within `tolerance` of the optimum.

    The "rbf" kernel uses gamma = 1 / (number of features * variance of all feature values). Every row contributes to
    the loss, but only a sample of distinct rows serve as support vectors. These `landmarks` are sampled by ridge
    leverage score (Musco and Musco, 2017), and by default their number grows with the square root of the row count.
    The landmarks' kernel matrix is used as a preconditioner.
    """

    landmarks: int | None = None
    tolerance: float = 2e-4

    def batches(self, trials: Sequence[Trial]) -> list[list[Trial]]:
        rbf_trials = sorted(
            (trial for trial in trials if trial.setting["kernel"] == "rbf"),
            key=lambda trial: trial.view,
        )
        batches = [
            list(batch)
            for batch in itertools.batched(rbf_trials, KERNEL_TRIALS_PER_BATCH)
        ] or [[]]
        batches[0] += [trial for trial in trials if trial.setting["kernel"] != "rbf"]
        return batches

    def fit(self, examples: DataFrame, trials: Sequence[Trial]) -> LinearPredictor:
        if unknown := {trial.setting["kernel"] for trial in trials} - set(KERNELS):
            raise ValueError(f"kernel must be one of {KERNELS}: {unknown}")
        moments = compute_view_moments(examples, trials)
        feasible = [trial for trial in trials if trial.view in moments]
        bases = self._bases(
            examples,
            [trial for trial in feasible if trial.setting["kernel"] == "rbf"],
            moments,
        )
        # For bases larger than one Hessian block, projecting every row's kernel values would dominate the cost.
        large = [
            trial
            for trial in feasible
            if trial.id in bases and bases[trial.id].mixing is None
        ]
        whitenings = _compute_whitenings(examples, large, bases, moments)

        objectives = {}
        for trial_id, view, width, setting in feasible:
            n, mean, scatter = moments[view]
            loss = _TubeLoss(
                setting["epsilon"], smoothing=np.sqrt(scatter[-1, -1] / n) / 2 or 1.0
            )
            initial_weights = np.append(
                np.zeros(
                    len(bases[trial_id].landmarks) if trial_id in bases else width
                ),
                mean[-1],
            )
            objectives[trial_id] = Objective(
                loss, setting["c"], 0.0, 1.0, initial_weights, self.tolerance
            )
        objectives |= {
            trial.id: replace(
                objectives[trial.id], variances=whitenings[trial.inputs].variances
            )
            for trial in large
        }
        small = [trial for trial in feasible if trial not in large]
        max_rows = max((m.n for m in moments.values()), default=0)
        weights = minimise_objectives(
            examples,
            small,
            {trial.id: objectives[trial.id] for trial in small},
            max_rows,
            bases,
        )
        weights |= {
            trial_id: np.append(bases[trial_id].mixing @ w[:-1], w[-1])
            for trial_id, w in weights.items()
            if trial_id in bases
        }
        weights |= minimise_whitened(examples, large, objectives, max_rows, whitenings)
        kernels = {
            trial_id: replace(basis, mixing=None) for trial_id, basis in bases.items()
        }
        return LinearPredictor(feasible, weights, bases=kernels)

    def _bases(
        self, examples: DataFrame, trials: Sequence[Trial], moments: dict[int, Moments]
    ) -> dict[int, _GaussianBasis]:
        if not trials:
            return {}
        examples = filter_trial_views(examples, trials)
        gammas = {}
        counts = {}
        for view, width in group_by_key(trials, lambda trial: trial.inputs):
            n, mean, scatter = moments[view].of_columns(range(width))
            variance = np.diag(scatter).mean() / n + mean.var()
            gammas[view, width] = 1 / (width * variance) if variance else 1.0
            counts[view, width] = self.landmarks or min(
                max(4 * math.isqrt(n), FEWEST_LANDMARKS), MOST_LANDMARKS
            )

        # Estimate the leverage scores from a uniform pilot sample.
        row_counts = {key: moments[key[0]].n for key in counts}
        uniform_samples = _sample_weighted_points(
            examples, row_counts, counts, dict.fromkeys(counts, lambda x: 1.0), seed=1
        )
        pilots = {
            key: _GaussianBasis(points, gammas[key])
            for key, points in uniform_samples.items()
        }
        pilots = {
            key: _decompose_serially(basis.whitened, math.sqrt(len(basis.landmarks)))
            for key, basis in pilots.items()
        }
        landmarks = _sample_weighted_points(
            examples,
            row_counts,
            counts,
            {key: pilots.pop(key).leverage for key in uniform_samples},
            seed=2,
        )
        bases = {
            key: _GaussianBasis(points, gammas[key])
            for key, points in landmarks.items()
        }
        bases |= {
            key: basis.whitened(KERNEL_RIDGE)
            for key, basis in bases.items()
            if len(basis.landmarks) < BLOCK_WEIGHTS
        }
        return {trial.id: bases[trial.inputs] for trial in trials}


def _compute_whitenings(
    examples: DataFrame,
    trials: Sequence[Trial],
    bases: Mapping[int, _GaussianBasis],
    moments: Mapping[int, Moments],
) -> dict[tuple, Whitening]:
    """Compute the whitening transforms of the trials' bases in one scan, keyed by (view, width)."""
    if not (bases_by_inputs := {trial.inputs: bases[trial.id] for trial in trials}):
        return {}

    def sum_kernel_values(batch: pa.RecordBatch) -> dict[tuple, np.ndarray]:
        partial_sums = {}
        by_view = dict(split_batch_by_key(batch, "view"))
        for (view, width), basis in (
            item for item in bases_by_inputs.items() if item[0][0] in by_view
        ):
            kernels = (
                basis.values(x, np.float32)
                for x in basis.chunks(to_matrix(by_view[view]["x"])[:, :width])
            )
            partial_sums[view, width] = sum(
                np.array([k.sum(axis=0), (k * k).sum(axis=0)], float) for k in kernels
            )
        return partial_sums

    sums = aggregate_batches(
        filter_trial_views(examples, trials), sum_kernel_values, merge_by_key(np.add)
    )
    return {
        key: _decompose_serially(basis.whitening, moments[key[0]].n, *sums[key])
        for key, basis in bases_by_inputs.items()
    }


def _sample_weighted_points(
    examples: DataFrame,
    rows: Mapping[tuple, int],
    counts: Mapping[tuple, int],
    weights: Mapping[tuple, Callable],
    seed: int,
) -> dict[tuple, np.ndarray]:
    """Sample `counts` distinct points per (view, width), with probability proportional to each row's weight.

    The rows with the smallest weighted draws are selected. Weights are at most 1, so weighting can only increase a
    draw. The first scan therefore computes weights only for the rows with the smallest unweighted draws. If needed,
    a second scan covers every row that could still rank ahead of the last one selected.
    """
    thresholds = {key: FIRST_REACH * count / rows[key] for key, count in counts.items()}
    samples = _smallest_weighted_draws(examples, thresholds, counts, weights, seed)
    max_draws = {
        key: draws[-1] if len(draws) == counts[key] else math.inf
        for key, (draws, _) in samples.items()
    }
    if any(max_draws[key] > thresholds[key] for key in counts):
        samples = _smallest_weighted_draws(examples, max_draws, counts, weights, seed)
    return {key: points for key, (_, points) in samples.items()}


def _smallest_weighted_draws(
    examples: DataFrame,
    thresholds: Mapping[tuple, float],
    counts: Mapping[tuple, int],
    weights: Mapping[tuple, Callable],
    seed: int,
) -> dict[tuple, tuple[np.ndarray, np.ndarray]]:
    """Return the `counts` smallest weighted draws and their distinct points for each key.

    Only rows whose unweighted draw is at most the key's threshold are considered.
    """

    def take_smallest(
        key: tuple, draws: np.ndarray, points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(draws)
        selected = order[
            np.sort(np.unique(points[order], axis=0, return_index=True)[1])[
                : counts[key]
            ]
        ]
        return draws[selected], points[selected]

    def sample_batch(batch: pa.RecordBatch) -> dict[tuple, tuple]:
        samples = {}
        by_view = dict(split_batch_by_key(batch, "view"))
        for key in (key for key in counts if key[0] in by_view):
            x = to_matrix(by_view[key[0]]["x"])[:, : key[1]]
            ids = to_vector(by_view[key[0]][ROW_ID])
            uniform = (
                (splitmix64(splitmix64(ids.view(np.uint64)) + seed) >> 11) + 1
            ) / 2**53
            x = x[is_candidate := (draws := -np.log(uniform)) <= thresholds[key]]
            samples[key] = key, *take_smallest(
                key, draws[is_candidate] / weights[key](x), x
            )
        return samples

    merge = merge_by_key(
        lambda left, right: (
            left[0],
            *take_smallest(left[0], *map(np.concatenate, zip(left[1:], right[1:]))),
        )
    )
    return {
        key: (draws, points)
        for key, draws, points in aggregate_batches(
            examples, sample_batch, merge
        ).values()
    }
