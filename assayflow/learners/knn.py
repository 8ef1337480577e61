"""K-nearest neighbours regression and classification."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, first

from assayflow.functions.columns import LABEL, ROW_ID
from assayflow.learners.base import Learner, Predictor, Trial, filter_trial_views
from assayflow.operators.neighbours import NeighbourIndex
from assayflow.operators.pivots import MINKOWSKI_POWERS
from assayflow.runtime import create_df_from_rows

WEIGHTING_SCHEMES = ("uniform", "distance")
# Approximate bytes that a search stores and shuffles per feature and per neighbour of a training row.
BYTES_PER_INPUT = 64

_WEIGHTED_VOTE_SQL = f"""CASE WHEN weights = 'uniform' THEN avg({LABEL})
                 WHEN min(distance) = 0 THEN avg({LABEL}) FILTER (WHERE distance = 0)
                 ELSE sum(try_divide({LABEL}, distance)) / sum(try_divide(1D, distance)) END"""


@dataclass(frozen=True)
class NearestNeighbours(Learner):
    """Predicts the mean label of the nearest `neighbours`, which for binary labels is the vote share of class 1.

    When `weights` is "distance", votes are weighted by 1 / distance, and any neighbours at distance 0 share all the
    weight. `metric` is "euclidean" (default) or "manhattan". All trials share a single search. It is exact by default;
    a `recall` below 1 enables approximate search, which is faster on large, high-dimensional tables.
    """

    recall: float = 1.0

    def stored_bytes(self, trials: Sequence[Trial]) -> int:
        return BYTES_PER_INPUT * (
            trials[0].width + max(trial.setting["neighbours"] for trial in trials)
        )

    def fit(self, examples: DataFrame, trials: Sequence[Trial]) -> "NeighbourPredictor":
        for trial in trials:
            metric, neighbours, weights = _knn_params(trial)
            if (
                metric not in MINKOWSKI_POWERS
                or neighbours < 1
                or weights not in WEIGHTING_SCHEMES
            ):
                raise ValueError(f"not a neighbour setting: {dict(trial.setting)}")
        space_ids = {
            inputs: space_id
            for space_id, inputs in enumerate(
                sorted({trial.inputs for trial in trials})
            )
        }
        max_neighbours = max(trial.setting["neighbours"] for trial in trials)
        index = NeighbourIndex(
            _expand_to_feature_spaces(examples, trials, space_ids), max_neighbours
        )
        return NeighbourPredictor(trials, index, space_ids, self.recall)


class NeighbourPredictor(Predictor):
    """Predicts from an index of the training rows, with one feature space per (view, width) pair."""

    def __init__(
        self,
        trials: Sequence[Trial],
        index: NeighbourIndex,
        space_ids: Mapping[tuple[int, int], int],
        recall: float,
    ):
        super().__init__(trials)
        self.index = index
        self.spaces = space_ids
        self.recall = recall

    def predict(self, examples: DataFrame) -> DataFrame:
        queries_df = _expand_to_feature_spaces(examples, self.trials, self.spaces).toDF(
            "space", "query_id", "own_label", "x"
        )
        trial_params_df = create_df_from_rows(
            examples.sparkSession,
            [
                (trial.id, self.spaces[trial.inputs], *_knn_params(trial))
                for trial in self.trials
            ],
            "trial int, space int, metric string, neighbours int, weights string",
        )
        metrics = sorted({metric for metric, _, _ in map(_knn_params, self.trials)})
        return (
            self.index.nearly_nearest(queries_df, metrics, self.recall)
            .join(broadcast(trial_params_df), ["space", "metric"])
            .where("place <= neighbours")
            .groupBy("space", "query_id", "trial", "weights")
            .agg(
                first("own_label").alias("own_label"),
                expr(_WEIGHTED_VOTE_SQL).alias("prediction"),
            )
            .selectExpr(
                "trial", f"query_id AS {ROW_ID}", f"own_label AS {LABEL}", "prediction"
            )
        )


def _knn_params(trial: Trial) -> tuple[str, int, str]:
    return (
        trial.setting.get("metric", "euclidean"),
        trial.setting["neighbours"],
        trial.setting["weights"],
    )


def _expand_to_feature_spaces(
    examples: DataFrame,
    trials: Sequence[Trial],
    space_ids: Mapping[tuple[int, int], int],
) -> DataFrame:
    rows = sorted({(*trial.inputs, space_ids[trial.inputs]) for trial in trials})
    space_lookup_df = create_df_from_rows(
        examples.sparkSession, rows, "view int, width int, space int"
    )
    expanded_df = filter_trial_views(examples, trials).join(
        broadcast(space_lookup_df), "view"
    )
    return expanded_df.selectExpr("space", ROW_ID, LABEL, "slice(x, 1, width) AS x")
