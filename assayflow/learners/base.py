"""Base classes and shared helpers for learners.

Learners read *examples*: rows of (view, row_id, label, x). A view is one version of the features, such
as one fold's preprocessed components, and `x` is a row's feature array in that view. A *trial* is a single
fit of one hyperparameter setting on the first `width` features of a view.
"""

import copy
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from typing import Any, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from assayflow.functions import numeric
from assayflow.functions.columns import LABEL, ROW_ID, quoted
from assayflow.functions.matrices import split_batch_by_key, to_matrix, to_vector
from assayflow.operators.batches import aggregate_batches, map_batches, merge_by_key
from assayflow.operators.moments import Moments
from assayflow.runtime import create_df_from_rows

EXAMPLE_SCHEMA = f"view int, {ROW_ID} bigint, {LABEL} double, x array<double>"
PREDICTION_SCHEMA = f"trial int, {ROW_ID} bigint, {LABEL} double, prediction double"

# Approximate disk budget for a batch of trials that are fitted together.
MAX_BATCH_BYTES = 2**29

Hyperparameters = Mapping[str, Any]


class Trial(NamedTuple):
    id: int
    view: int
    width: int
    setting: Hyperparameters

    @property
    def inputs(self) -> tuple[int, int]:
        """The (view, width) key shared by trials that read the same feature matrix."""
        return self.view, self.width


class Predictor(ABC):
    """Fitted models for a set of trials."""

    def __init__(self, trials: Sequence[Trial]):
        self.trials = list(trials)

    def of_trials(self, trials: Iterable[Trial]) -> Self:
        """Return a shallow copy that predicts only for the given trials."""
        trial_ids = {trial.id for trial in trials}
        predictor = copy.copy(self)
        predictor.trials = [trial for trial in self.trials if trial.id in trial_ids]
        return predictor

    @abstractmethod
    def predict(self, examples: DataFrame) -> DataFrame:
        """Return (trial, row_id, label, prediction) for the examples in each trial's view.

        Classifiers predict the probability of class 1. Trials that could not be fitted produce no rows.
        """


class Learner(ABC):
    """Base class for learning algorithms."""

    # True if fitting takes so many scans that a search should refit all settings during its cross-validation scans.
    refits_alongside = False

    @abstractmethod
    def fit(self, examples: DataFrame, trials: Sequence[Trial]) -> Predictor:
        """Fit each trial on all examples in its view. Cache `examples` first, as it is scanned repeatedly."""

    def fit_predict(
        self, examples: DataFrame, trials: Sequence[Trial], test_examples: DataFrame
    ) -> DataFrame:
        """Fit the trials and predict on `test_examples`. Use this when the models are not needed afterwards."""
        return self.fit(examples, trials).predict(test_examples)

    def batches(self, trials: Sequence[Trial]) -> list[list[Trial]]:
        """Group the trials into batches that are efficient to fit in a single call."""
        return [list(trials)]

    def stored_bytes(self, trials: Sequence[Trial]) -> int:
        """Estimate disk usage per training row for trials with the same inputs, excluding a copy of the row."""
        return 0

    def portions(self, trials: Sequence[Trial], num_rows: int) -> list[list[Trial]]:
        """Return the `batches`, splitting any that would exceed the disk budget for `num_rows` training rows."""
        chunks = []
        for batch in self.batches(trials):
            chunk_ids, used_bytes, chunk_id = {}, 0, 0
            for inputs, trial_group in group_by_key(
                batch, lambda trial: trial.inputs
            ).items():
                if (
                    used_bytes := used_bytes
                    + (group_bytes := num_rows * self.stored_bytes(trial_group))
                ) > MAX_BATCH_BYTES:
                    used_bytes, chunk_id = group_bytes, chunk_id + 1
                chunk_ids[inputs] = chunk_id
            chunks += group_by_key(
                batch, lambda trial: chunk_ids[trial.inputs]
            ).values()
        return chunks


def group_by_key[Item](
    items: Iterable[Item], key: Callable[[Item], Hashable]
) -> dict[Hashable, list[Item]]:
    """Group items by key, in order of first appearance."""
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)


def to_examples(
    df: DataFrame, feature_cols: Sequence[str], label_col: str = LABEL
) -> DataFrame:
    """Convert feature and label columns to examples in a single view."""
    columns = (
        "0 AS view",
        f"bigint({ROW_ID}) AS {ROW_ID}",
        f"double({quoted(label_col)}) AS {LABEL}",
    )
    return df.selectExpr(*columns, f"{numeric.packed(feature_cols)} AS x")


def make_trials(
    feature_cols: Sequence[str], settings: Iterable[Hyperparameters]
) -> list[Trial]:
    """Create one trial per hyperparameter setting, numbered from 0, on the view produced by `to_examples`."""
    return [
        Trial(trial_id, 0, len(feature_cols), setting)
        for trial_id, setting in enumerate(settings)
    ]


def filter_trial_views(examples: DataFrame, trials: Iterable[Trial]) -> DataFrame:
    """Filter the examples to the views used by the trials."""
    views = ", ".join(map(str, sorted({trial.view for trial in trials})))
    return examples.where(f"view IN ({views})" if views else "false")


def compute_view_moments(
    examples: DataFrame, trials: Sequence[Trial]
) -> dict[int, Moments]:
    """Compute the moments of the features and label (last column) for each non-empty view used by the trials."""

    def compute_batch_moments(batch: pa.RecordBatch) -> dict[int, Moments]:
        return {
            view: Moments.of(
                np.column_stack([to_matrix(rows["x"]), to_vector(rows[LABEL])])
            )
            for view, rows in split_batch_by_key(batch, "view")
        }

    return (
        aggregate_batches(
            filter_trial_views(examples, trials),
            compute_batch_moments,
            merge_by_key(Moments.merge),
        )
        or {}
    )


class LabelStats(NamedTuple):
    """A view's row count, its mean, minimum and maximum label, and its minimum row ID."""

    n: int
    mean: float
    least: float
    greatest: float
    first_id: int


def compute_label_stats(
    examples: DataFrame, trials: Sequence[Trial]
) -> dict[int, LabelStats]:
    """Compute label statistics for each non-empty view used by the trials."""
    agg_exprs = count("*"), avg(LABEL), F.min(LABEL), F.max(LABEL), F.min(ROW_ID)
    return {
        view: LabelStats(*stats)
        for view, *stats in filter_trial_views(examples, trials)
        .groupBy("view")
        .agg(*agg_exprs)
        .collect()
    }


class BatchPredictor(Predictor):
    """Predictor whose models are small enough to ship to every Spark task, where they score Arrow batches."""

    @abstractmethod
    def score(self, x: np.ndarray, trials: Sequence[Trial]) -> Iterable[np.ndarray]:
        """Return each trial's predictions for feature matrix `x`. The trials must share a view and width."""

    def predict(self, examples: DataFrame) -> DataFrame:
        trials_by_view = group_by_key(self.trials, lambda trial: trial.view)

        def predict_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            for view, rows in split_batch_by_key(batch, "view"):
                x = to_matrix(rows["x"])
                for width, trials in group_by_key(
                    trials_by_view[view], lambda trial: trial.width
                ).items():
                    for trial, prediction in zip(
                        trials, self.score(x[:, :width], trials)
                    ):
                        columns = [
                            np.full(len(x), trial.id, np.int32),
                            rows[ROW_ID],
                            rows[LABEL],
                            prediction,
                        ]
                        yield pa.record_batch(
                            columns, names=["trial", ROW_ID, LABEL, "prediction"]
                        )

        return map_batches(
            filter_trial_views(examples, self.trials), predict_batch, PREDICTION_SCHEMA
        )


class TreePredictor(Predictor):
    """Predictor for tree ensembles, which also provide feature importances."""

    @abstractmethod
    def input_gains(self, trial: Trial) -> np.ndarray:
        """Return the split gain per feature for a fitted trial, on an arbitrary scale."""

    def importances(
        self, spark: SparkSession, trial_id: int, feature_cols: Sequence[str]
    ) -> DataFrame:
        """Return normalised split gains as (feature, importance). All are 0 if the trees have no splits."""
        gains = sum(
            (self.input_gains(trial) for trial in self.trials if trial.id == trial_id),
            np.zeros(len(feature_cols)),
        )
        return create_df_from_rows(
            spark,
            zip(feature_cols, gains / (gains.sum() or 1)),
            "feature string, importance double",
        )
