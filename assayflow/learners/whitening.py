"""Newton's method for thousands of features with roughly known correlations (Rudi, Carratino and Rosasco, 2017).

The solver works in a whitened space of nearly uncorrelated features. Whitening every row would be quadratic in the
number of features, so the weights are mapped to the original space before each scan, and the resulting sums are
whitened afterwards. Each task then does linear work per row and returns one vector per trial.
"""

import functools
import itertools
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from assayflow.learners.base import Trial, group_by_key
from assayflow.learners.blocks import Block, to_blocks, repartition_examples
from assayflow.learners.newton import (
    Objective,
    LossQuery,
    solve_paths,
    regularisation_paths,
)
from assayflow.operators.batches import (
    CachedBatchTable,
    compute_fan_in,
    held_for_scans,
    merge_by_key,
)

FEATURES_PER_CHUNK = 2**18


class Whitening(NamedTuple):
    """A whitening transform, with the `means` and `variances` of the transformed features.

    `features` computes the original features of rows in the requested dtype, and `mixing` is the whitening matrix.
    Inexact means and variances slow convergence but do not change the minimum.
    """

    features: Callable[[np.ndarray, type], np.ndarray]
    mixing: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    def unmixed(self, weights: np.ndarray) -> np.ndarray:
        """Map weights and intercept from the centred, whitened space to the original feature space."""
        return np.append(
            self.mixing @ weights[:-1], weights[-1] - self.means @ weights[:-1]
        )

    def mixed(self, sums: np.ndarray) -> np.ndarray:
        """Map the trailing per-feature and intercept sums to the centred, whitened space, keeping any leading entries."""
        leading_sums, feature_sums = np.split(sums[:-1], [-len(self.mixing)])
        return np.concatenate(
            [
                leading_sums,
                feature_sums @ self.mixing - self.means * sums[-1],
                sums[-1:],
            ]
        )


def minimise_whitened(
    examples: DataFrame,
    trials: Sequence[Trial],
    objectives: Mapping[int, Objective],
    num_rows: int,
    whitenings: Mapping[tuple[int, int], Whitening],
) -> dict[int, np.ndarray]:
    """Minimise each trial's objective in its whitened space and return the original feature weights by trial ID."""
    if not trials:
        return {}
    transforms = {trial.id: whitenings[trial.inputs] for trial in trials}
    num_weights = sum(len(objectives[trial_id].start) for trial_id in transforms)
    with held_for_scans(
        to_blocks(repartition_examples(examples, trials, num_rows, num_weights))
    ) as blocks:

        def evaluate_queries(queries: Mapping[int, LossQuery]) -> dict[int, np.ndarray]:
            by_inputs = group_by_key(
                (trial for trial in trials if trial.id in queries),
                lambda trial: trial.inputs,
            )
            query_groups = [
                (
                    *inputs,
                    whitenings[inputs].features,
                    {
                        trial_id: _unwhiten_query(
                            queries[trial_id], transforms[trial_id]
                        )
                        for trial_id, *_ in group
                    },
                )
                for inputs, group in by_inputs.items()
            ]
            return {
                trial_id: transforms[trial_id].mixed(sums)
                for trial_id, sums in _scan(blocks, query_groups, num_weights).items()
            }

        return {
            trial_id: transforms[trial_id].unmixed(weights)
            for trial_id, weights in solve_paths(
                regularisation_paths(trials), objectives, evaluate_queries
            ).items()
        }


def _unwhiten_query(query: LossQuery, whitening: Whitening) -> LossQuery:
    direction = None if query.direction is None else whitening.unmixed(query.direction)
    return query._replace(weights=whitening.unmixed(query.weights), direction=direction)


def _compute_loss_terms(
    x: np.ndarray,
    label: np.ndarray,
    feature_fn: Callable,
    queries: Mapping[int, LossQuery],
) -> dict[int, np.ndarray]:
    """Evaluate each query on the given rows.

    A query with a direction gets its Hessian-vector product. Others get the loss, smoothing cost, curvature and gradient.
    """
    directions = [
        query.direction for query in queries.values() if query.direction is not None
    ]
    # Hessian-vector products only choose the step, which is then evaluated exactly, so single precision is enough.
    dtype = np.float32 if len(directions) == len(queries) else np.float64
    weights = np.array([*(query.weights for query in queries.values()), *directions])
    coefficients = weights[:, :-1].astype(dtype)
    totals = np.zeros((len(queries), 3))
    sums = np.zeros((len(queries), weights.shape[1]))
    chunk_size = FEATURES_PER_CHUNK // weights.shape[1] + 1
    for chunk in (
        slice(start, start + chunk_size) for start in range(0, len(x), chunk_size)
    ):
        features = feature_fn(x[chunk], dtype)
        margins = np.add((features @ coefficients.T).T, weights[:, -1:], order="C")
        factors = []
        direction_margins = iter(margins[len(queries) :])
        for query, margin, total in zip(queries.values(), margins, totals):
            loss, smoothing_cost, slope, curvature = query.loss.terms(
                margin, label[chunk]
            )
            total += loss, smoothing_cost, curvature.sum()
            factors.append(
                slope
                if query.direction is None
                else curvature * next(direction_margins)
            )
        sums[:, :-1] += np.array(factors, dtype) @ features
        sums[:, -1] += np.sum(factors, axis=1)
    results = zip(queries.items(), totals, sums)
    return {
        trial_id: np.append(total, vector) if query.direction is None else vector
        for (trial_id, query), total, vector in results
    }


def _scan(
    blocks: CachedBatchTable, query_groups: Sequence[tuple], result_size: int
) -> dict[int, np.ndarray]:
    merge = merge_by_key(np.add)

    def evaluate_block(block: Block) -> Iterator[dict[int, np.ndarray]]:
        for view, width, feature_fn, queries in query_groups:
            if view == block.view:
                yield _compute_loss_terms(
                    block.x[:, :width], block.labels, feature_fn, queries
                )

    def evaluate_batch(batch: pa.RecordBatch) -> dict[int, np.ndarray]:
        batch_blocks = (Block.of(batch[row : row + 1]) for row in range(len(batch)))
        return functools.reduce(
            merge, itertools.chain.from_iterable(map(evaluate_block, batch_blocks)), {}
        )

    return blocks.aggregate(evaluate_batch, merge, compute_fan_in(result_size))
