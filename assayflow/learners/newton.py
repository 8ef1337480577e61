"""Newton's method for penalised linear models along regularisation paths, with scans shared across trials.

Each scan aggregates every trial's loss, gradient and Hessian over the partitioned examples, and the Newton step is
computed from those aggregates. About twenty scans fit an entire grid to full precision, whereas a quasi-Newton solver
such as MLlib's needs up to a hundred per trial and stalls on poorly scaled features.

Only fixed-size diagonal blocks of the Hessian are materialised. They precondition a conjugate gradient solver that
needs just one Hessian-vector product per scan, so the aggregates grow linearly rather than quadratically with the
number of weights. With a single block, the initial step is already exact.
"""

import functools
import itertools
from collections import defaultdict
from collections.abc import Callable, Generator, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Protocol, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from assayflow.errors import FitError
from assayflow.learners.base import Trial, group_by_key
from assayflow.learners.blocks import Block, to_blocks, repartition_examples
from assayflow.operators.batches import (
    CachedBatchTable,
    compute_fan_in,
    held_for_scans,
    merge_by_key,
)

MOST_SCANS = 200
MAX_SIGN_CHANGES = 10_000
# Relative damping added to the Hessian's diagonal so that duplicate features do not make it singular.
DAMPING, PRECONDITIONER_DAMPING = 1e-13, 1e-9
# Rows are expanded into features in small chunks that fit in the CPU cache.
FEATURES_PER_CHUNK = 2**19
BLOCK_WEIGHTS = 512
# Conjugate gradient stopping criteria: residual relative to the step's predicted decrease, and maximum number of
# Hessian-vector products.
RESIDUAL_SHARE, MOST_PRODUCTS = 1e-3, 200
# Without Hessian blocks, also stop when the last iteration's improvement falls below this fraction of the average.
GAIN_SHARE = 0.25
# Relative optimality gap below which a fit is close enough to convergence to warm-start the next one on its path.
NEAR_CONVERGENCE_THRESHOLD = 0.2

# Basis expansion that maps an input matrix to the features of a linear model.
Basis = Callable[[np.ndarray], np.ndarray]


class Loss(Protocol):
    def terms(
        self, margin: np.ndarray, label: np.ndarray
    ) -> tuple[float, float, np.ndarray, np.ndarray]:
        """Return the total loss, an upper bound on its smoothing error, and per-row first and second derivatives."""

    def sharper(self) -> "Loss":
        """Return the same loss with less smoothing."""


class LossQuery(NamedTuple):
    """A request to evaluate a loss at `weights`. If `direction` is set, only the Hessian-vector product is computed."""

    loss: Loss
    weights: np.ndarray
    is_near: bool = False
    direction: np.ndarray | None = None


# A coroutine that yields a `LossQuery` for each scan it needs and receives the resulting aggregates.
SolverCoroutine = Generator[LossQuery, np.ndarray, TypeVar("Result")]


def proximal_newton_step(
    hessian: np.ndarray, gradient: np.ndarray, l1: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the step s that minimises gradient @ s + s @ hessian @ s / 2 + l1 @ |weights + s|.

    Uses feature-sign search (Lee et al., 2007). For fixed signs the problem is a linear solve, so a weight leaves the
    active set when it would cross zero and enters when its gradient exceeds its penalty, until neither happens.
    """
    scale = np.sqrt(np.where(np.diag(hessian) > 0, np.diag(hessian), 1.0))
    hessian = hessian / np.outer(scale, scale)
    gradient = gradient / scale
    l1 = l1 / scale
    initial = weights * scale
    np.fill_diagonal(hessian, 1 + DAMPING)
    tolerance = 1e-12 * (np.abs(gradient).max() + np.abs(initial).max())

    current, signs = initial.copy(), np.sign(initial)
    for _ in range(MAX_SIGN_CHANGES):
        is_active = (signs != 0) | (l1 == 0)
        delta = np.zeros(len(initial))
        current_gradient = gradient + hessian @ (current - initial)
        delta[is_active] = np.linalg.solve(
            hessian[np.ix_(is_active, is_active)],
            -(current_gradient + l1 * signs)[is_active],
        )
        (crossing_idx,) = np.nonzero((l1 > 0) & (signs * (current + delta) < 0))
        if len(crossing_idx):
            step_sizes = -current[crossing_idx] / delta[crossing_idx]
            current += step_sizes.min() * delta
            dropped_idx = crossing_idx[step_sizes.argmin()]
            current[dropped_idx] = signs[dropped_idx] = 0.0
            continue

        current = current + delta
        current_gradient = current_gradient + hessian @ delta
        violation = np.where(is_active, 0.0, np.abs(current_gradient) - l1)
        if violation.max() <= tolerance:
            return np.where(current == 0, -weights, (current - initial) / scale)
        signs[violation.argmax()] = -np.sign(current_gradient[violation.argmax()])
    raise FitError(
        f"the signs of the weights have not settled after {MAX_SIGN_CHANGES} changes"
    )


@dataclass(frozen=True)
class Objective:
    """The objective c * total `loss` + l1 * sum(|w|) + l2 * sum(w^2) / 2, minimised to a relative `tolerance`.

    `start` holds the initial weights, used when no warm start is available. The last is the unpenalised intercept.
    If `variances` is given, the features are assumed centred and nearly uncorrelated, so no Hessian blocks are needed.
    """

    loss: Loss
    c: float
    l1: float
    l2: float
    start: np.ndarray
    tolerance: float
    variances: np.ndarray | None = None

    def __post_init__(self):
        if not self.c > 0:
            raise ValueError(f"c must be positive: {self.c}")

    def value(self, loss: float, weights: np.ndarray) -> float:
        """Evaluate the objective at `weights`, given the total loss at that point."""
        return (
            self.c * loss
            + self.l1 * np.abs(weights[:-1]).sum()
            + self.l2 * weights[:-1] @ weights[:-1] / 2
        )


def _hessian_block_slices(size: int) -> list[slice]:
    return [
        slice(start, min(start + BLOCK_WEIGHTS, size))
        for start in range(0, size, BLOCK_WEIGHTS)
    ]


def _compute_loss_terms(
    features: np.ndarray, label: np.ndarray, query: LossQuery
) -> np.ndarray:
    """Return the Hessian-vector product if the query has a direction, or else the loss, smoothing error, gradient and
    lower triangles of the Hessian's diagonal blocks, concatenated. `features` has one row per feature.
    """
    loss, smoothing_error, derivative, curvature = query.loss.terms(
        query.weights @ features, label
    )
    if query.direction is not None:
        return features @ (curvature * (query.direction @ features))
    weighted_blocks = (
        features[block_slice] * np.sqrt(curvature)
        for block_slice in _hessian_block_slices(len(features))
    )
    triangles = (
        (block @ block.T)[np.tri(len(block), dtype=bool)] for block in weighted_blocks
    )
    return np.concatenate([[loss, smoothing_error], features @ derivative, *triangles])


class _QuadraticApproximation:
    """Local model of an objective at a query point: its gradient, diagonal Hessian blocks and L1 penalty."""

    def __init__(self, objective: Objective, query: LossQuery, aggregates: np.ndarray):
        self.c = objective.c
        self.probe = query
        self.weights = query.weights
        size = len(query.weights)
        self.l1, self.l2 = (
            np.append(np.full(size - 1, float(penalty)), 0.0)
            for penalty in (objective.l1, objective.l2)
        )
        self.gradient = self.c * aggregates[2 : 2 + size] + self.l2 * self.weights
        self.blocks = []
        offset = 2 + size
        for block_slice in _hessian_block_slices(size):
            is_lower = np.tri(block_slice.stop - block_slice.start, dtype=bool)
            block, triangle = (
                np.empty(is_lower.shape),
                self.c * aggregates[offset : (offset := offset + is_lower.sum())],
            )
            block[is_lower] = block.T[is_lower] = triangle
            self.blocks.append((block_slice, block + np.diag(self.l2[block_slice])))

    def slope(self, step: np.ndarray) -> float:
        """Return the predicted change in the objective for `step`, ignoring curvature."""
        return self.gradient @ step + self.l1 @ (
            np.abs(self.weights + step) - np.abs(self.weights)
        )

    def step(self) -> SolverCoroutine[np.ndarray]:
        """Compute the Newton step per block, then correct for any cross-block terms using Hessian-vector products."""
        subproblems = (
            (
                block,
                self.gradient[block_slice],
                self.l1[block_slice],
                self.weights[block_slice],
            )
            for block_slice, block in self.blocks
        )
        block_step = np.concatenate(
            [proximal_newton_step(*subproblem) for subproblem in subproblems]
        )
        if len(self.blocks) == 1 or self.slope(block_step) >= 0:
            return block_step
        hessian_product = yield from self._product(block_step)
        step_size = min(-self.slope(block_step) / (block_step @ hessian_product), 1)
        fallback_change = (
            self.slope(step_size * block_step)
            + step_size**2 * (block_step @ hessian_product) / 2
        )
        step = yield from self._conjugated(block_step, hessian_product)
        return (
            step
            if self.slope(step) + step @ (yield from self._product(step)) / 2
            < fallback_change
            else step_size * block_step
        )

    def _product(self, direction: np.ndarray) -> SolverCoroutine[np.ndarray]:
        return (
            self.c * (yield self.probe._replace(direction=direction))
            + self.l2 * direction
        )

    def _conjugated(
        self, step: np.ndarray, hessian_product: np.ndarray
    ) -> SolverCoroutine[np.ndarray]:
        """Refine a step with preconditioned conjugate gradients, preserving the signs of the L1-penalised weights.

        A penalised weight that reaches zero is removed from the active set, and the solver restarts without it.
        """
        signs = np.sign(self.weights + step)
        tolerance = -RESIDUAL_SHARE * self.slope(step)
        residual = -(self.gradient + hessian_product + self.l1 * signs)
        inverses = None
        for _ in range(MOST_PRODUCTS):
            if inverses is None:
                inverses = self._inverses((signs != 0) | (self.l1 == 0))
                direction = 0.0
                sq_norm = 1.0
            preconditioned = np.zeros(len(step))
            for active_idx, inverse in inverses:
                preconditioned[active_idx] = inverse @ residual[active_idx]
            if residual @ preconditioned <= tolerance:
                break
            direction = preconditioned + residual @ preconditioned / sq_norm * direction
            sq_norm = residual @ preconditioned
            hessian_product = yield from self._product(direction)
            (shrinking_idx,) = np.nonzero((self.l1 > 0) & (signs * direction < 0))
            max_step_sizes = (
                -(self.weights + step)[shrinking_idx] / direction[shrinking_idx]
            )
            step_size = max_step_sizes.min(
                initial=sq_norm / max(direction @ hessian_product, DAMPING * sq_norm)
            )
            step = step + step_size * direction
            residual = residual - step_size * hessian_product
            if len(zeroed_idx := shrinking_idx[max_step_sizes == step_size]):
                step[zeroed_idx], signs[zeroed_idx], inverses = (
                    -self.weights[zeroed_idx],
                    0,
                    None,
                )
        return step

    def _inverses(self, is_active: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return, for each Hessian block, the indices of its active weights and the inverse of their damped submatrix."""
        inverses = []
        for block_slice, block in self.blocks:
            block = block[np.ix_(is_active[block_slice], is_active[block_slice])]
            damped = block + np.diag(PRECONDITIONER_DAMPING * np.diag(block) + 1e-300)
            inverses.append(
                (
                    block_slice.start + np.flatnonzero(is_active[block_slice]),
                    np.linalg.inv(damped),
                )
            )
        return inverses


class _DiagonalApproximation:
    """Local model of an objective with uncorrelated features, built from its gradient and total curvature."""

    def __init__(self, objective: Objective, query: LossQuery, aggregates: np.ndarray):
        self.c = objective.c
        self.probe = query
        self.l2 = np.append(np.full(len(query.weights) - 1, objective.l2), 0.0)
        self.gradient = self.c * aggregates[3:] + self.l2 * query.weights
        self.diagonal = (
            self.c * aggregates[2] * np.append(objective.variances, 1.0) + self.l2
        )

    def slope(self, step: np.ndarray) -> float:
        """Return the predicted change in the objective for `step`, ignoring curvature."""
        return self.gradient @ step

    def step(self) -> SolverCoroutine[np.ndarray]:
        """Compute a truncated Newton step with conjugate gradients (Nash and Sofer, 1990)."""
        step = np.zeros(len(self.gradient))
        residual = -self.gradient
        direction = 0.0
        sq_norm = 1.0
        total_gain = 0.0
        for iteration in range(1, MOST_PRODUCTS + 1):
            if (
                new_sq_norm := residual @ (preconditioned := residual / self.diagonal)
            ) <= RESIDUAL_SHARE * total_gain:
                break
            direction = preconditioned + new_sq_norm / sq_norm * direction
            sq_norm = new_sq_norm
            hessian_product = (
                self.c * (yield self.probe._replace(direction=direction))
                + self.l2 * direction
            )
            step_size = sq_norm / max(direction @ hessian_product, DAMPING * sq_norm)
            step = step + step_size * direction
            residual = residual - step_size * hessian_product
            total_gain = total_gain + step_size * sq_norm
            if iteration * step_size * sq_norm <= GAIN_SHARE * total_gain:
                break
        return step


def _newton_descent(
    objective: Objective, query: LossQuery
) -> SolverCoroutine[LossQuery]:
    """Minimise one trial's objective from an initial query, using Newton steps with a backtracking line search."""
    aggregates, model_cls = (yield query), (
        _QuadraticApproximation
        if objective.variances is None
        else _DiagonalApproximation
    )
    for _ in range(MOST_SCANS):
        current_value = objective.value(aggregates[0], query.weights)
        model = model_cls(objective, query, aggregates)
        step = yield from model.step()
        slope = model.slope(step)
        smoothing_error = objective.c * aggregates[1]
        loss = query.loss
        if (gap := smoothing_error - slope / 2) <= objective.tolerance * max(
            current_value, 1e-6
        ):
            return query
        is_near_convergence = gap <= NEAR_CONVERGENCE_THRESHOLD * current_value
        if -slope / 2 < smoothing_error:
            # Reducing the smoothing never increases the loss, so a step that improves the current loss remains valid.
            loss = loss.sharper()
        while True:
            aggregates = yield (
                candidate := LossQuery(loss, query.weights + step, is_near_convergence)
            )
            if (
                change := objective.value(aggregates[0], candidate.weights)
                - current_value
            ) <= 1e-4 * slope:
                break
            # The step overshot, so backtrack to the minimum of the interpolating quadratic.
            shrink_factor = np.clip(-slope / (2 * (change - slope)), 0.1, 0.5)
            step = shrink_factor * step
            slope = shrink_factor * slope
            if not -slope > 1e-15 * current_value:
                # Any further decrease is below floating-point precision, so treat this as the minimum.
                return query
        query = candidate
    raise FitError(f"a fit has not converged after {MOST_SCANS} steps")


def solve_paths(
    paths: Iterable[Sequence[int]],
    objectives: Mapping[int, Objective],
    scan: Callable[[dict[int, LossQuery]], dict[int, np.ndarray]],
) -> dict[int, np.ndarray]:
    """Return each objective's optimal weights, warm-starting from its path predecessor once that nears convergence."""
    successors = {}
    solvers = {}
    queries = {}
    solutions = {}

    def start_solver(trial_id: int, query: LossQuery) -> None:
        solvers[trial_id] = _newton_descent(objectives[trial_id], query)
        queries[trial_id] = next(solvers[trial_id])

    for path in paths:
        successors |= itertools.pairwise(path)
        start_solver(
            path[0], LossQuery(objectives[path[0]].loss, objectives[path[0]].start)
        )
    while queries:
        for trial_id, aggregates in scan(queries).items():
            try:
                queries[trial_id] = query = solvers[trial_id].send(aggregates)
            except StopIteration as stop:
                query, solutions[trial_id] = stop.value, stop.value.weights
                del queries[trial_id]
            if trial_id in successors and (query.is_near or trial_id in solutions):
                start_solver(
                    successors.pop(trial_id), LossQuery(query.loss, query.weights)
                )
    return solutions


def regularisation_paths(trials: Sequence[Trial]) -> list[list[int]]:
    """Group the ids of trials that differ only in `c`, ordered from strongest to weakest penalty."""
    sorted_trials = sorted(trials, key=lambda trial: trial.setting["c"])
    paths = group_by_key(
        sorted_trials, lambda trial: (trial.inputs, repr({**trial.setting, "c": None}))
    )
    return [[trial.id for trial in path] for path in paths.values()]


def minimise_objectives(
    examples: DataFrame,
    trials: Sequence[Trial],
    objectives: Mapping[int, Objective],
    rows: int,
    bases: Mapping[int, Basis] | None = None,
) -> dict[int, np.ndarray]:
    """Return the weights that minimise each trial's objective, keyed by trial id.

    `rows` is the maximum row count of any view, and `bases` holds optional basis expansions by trial id. Trials that
    differ only in `c` form a regularisation path, solved from the strongest penalty down. Raises `FitError` if a fit
    does not converge.
    """
    if not trials:
        return {}
    bases = bases or {}
    trial_groups = group_by_key(
        trials, lambda trial: (trial.inputs, id(bases.get(trial.id)))
    ).values()
    total_weights = sum(len(objective.start) for objective in objectives.values())
    with held_for_scans(
        to_blocks(repartition_examples(examples, trials, rows, total_weights))
    ) as blocks:
        scan = functools.partial(_scan, blocks, trial_groups, bases)
        return solve_paths(regularisation_paths(trials), objectives, scan)


def _scan(
    blocks: CachedBatchTable,
    trial_groups: Iterable[Sequence[Trial]],
    bases: Mapping[int, Basis],
    probes: Mapping[int, LossQuery],
) -> dict[int, np.ndarray]:
    """Compute the aggregates for all queries in `probes` in one pass. Trials in a group share the same features."""
    groups_by_view = defaultdict(list)
    merge = merge_by_key(np.add)
    for first, *others in trial_groups:
        if queries := {
            trial.id: probes[trial.id]
            for trial in (first, *others)
            if trial.id in probes
        }:
            groups_by_view[first.view].append(
                (first.width, bases.get(first.id, np.asarray), queries)
            )

    def iter_partial_aggregates(block: Block) -> Iterator[dict[int, np.ndarray]]:
        for width, basis, queries in groups_by_view[block.view]:
            chunk_size = (
                FEATURES_PER_CHUNK
                // max(len(query.weights) for query in queries.values())
                + 1
            )
            for chunk in (
                block.take(slice(start, start + chunk_size))
                for start in range(0, len(block.x), chunk_size)
            ):
                features = np.vstack(
                    [basis(chunk.x[:, :width]).T, np.ones(len(chunk.x))]
                ).copy()
                yield {
                    trial_id: _compute_loss_terms(features, chunk.labels, query)
                    for trial_id, query in queries.items()
                }

    def aggregate_batch(batch: pa.RecordBatch) -> dict[int, np.ndarray]:
        batch_blocks = (Block.of(batch[row : row + 1]) for row in range(len(batch)))
        return functools.reduce(
            merge,
            itertools.chain.from_iterable(map(iter_partial_aggregates, batch_blocks)),
            {},
        )

    aggregate_size = sum(
        len(query.weights) * min(len(query.weights), BLOCK_WEIGHTS)
        for query in probes.values()
    )
    return blocks.aggregate(aggregate_batch, merge, compute_fan_in(aggregate_size))
