"""Adapter that exposes any MLlib estimator as a learner."""

import functools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from assayflow.functions.columns import LABEL, ROW_ID
from assayflow.learners.base import (
    PREDICTION_SCHEMA,
    Learner,
    Predictor,
    Trial,
    filter_trial_views,
)
from assayflow.runtime import choose_partition_count, create_df_from_rows


def _to_feature_vectors(examples: DataFrame, trial: Trial) -> DataFrame:
    return examples.select(
        ROW_ID, LABEL, array_to_vector(F.slice("x", 1, trial.width)).alias("features")
    )


def training_vectors(
    examples: DataFrame, trial: Trial, num_partitions: int
) -> DataFrame:
    """Return a trial's examples with the `features` and `label` columns that MLlib expects.

    MLlib seeds its sampling per partition, so rows are partitioned and sorted by row id to make runs reproducible.
    """
    return _to_feature_vectors(
        filter_trial_views(examples, [trial])
        .repartition(num_partitions, ROW_ID)
        .sortWithinPartitions(ROW_ID),
        trial,
    )


class MllibPredictor(Predictor):
    """Predicts with fitted MLlib models, keyed by trial id."""

    def __init__(self, trials: Sequence[Trial], models: Mapping[int, Model]):
        super().__init__([trial for trial in trials if trial.id in models])
        self.models = models

    def predict(self, examples: DataFrame) -> DataFrame:
        prediction_dfs = [
            create_df_from_rows(examples.sparkSession, [], PREDICTION_SCHEMA)
        ]
        for trial in self.trials:
            scored_df = self.models[trial.id].transform(
                _to_feature_vectors(filter_trial_views(examples, [trial]), trial)
            )
            prediction_col = (
                vector_to_array("probability")[1]
                if "probability" in scored_df.columns
                else col("prediction")
            )
            prediction_dfs.append(
                scored_df.select(lit(trial.id), ROW_ID, LABEL, prediction_col)
            )
        return functools.reduce(DataFrame.union, prediction_dfs)


@dataclass(frozen=True)
class MllibLearner(Learner):
    """Fits an estimator on `features` and `label` once per trial. Hyperparameter keys must match its param names."""

    estimator: Estimator

    def batches(self, trials: Sequence[Trial]) -> list[list[Trial]]:
        return [[trial] for trial in trials]

    def fit(self, examples: DataFrame, trials: Sequence[Trial]) -> MllibPredictor:
        models = {}
        for trial in trials:
            if num_rows := filter_trial_views(examples, [trial]).count():
                train_df = training_vectors(
                    examples, trial, choose_partition_count(num_rows, trial.width)
                )
                param_map = {
                    self.estimator.getParam(name): value
                    for name, value in trial.setting.items()
                }
                models[trial.id] = self.estimator.fit(train_df, param_map)
        return MllibPredictor(trials, models)
