"""Regularisation paths for linear models, showing which features become and stay active as the penalty decreases."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from assayflow.functions.columns import LABEL, ROW_ID
from assayflow.functions.matrices import to_list_array, to_matrix
from assayflow.learners.base import (
    EXAMPLE_SCHEMA,
    Learner,
    Hyperparameters,
    make_trials,
)
from assayflow.learners.linear import LinearPredictor, Logistic
from assayflow.learners.svr import SupportVectorRegression
from assayflow.operators.batches import map_batches
from assayflow.operators.splits import IS_TEST, split_holdout
from assayflow.plans.tasks import Task
from assayflow.runtime import checkpointed, create_df_from_rows
from assayflow.stages.preparation import (
    FEATURES_COL,
    by_correlation,
    profile_training_sets,
)


class _PathModel(NamedTuple):
    """A learner, the hyperparameter `key` swept over `variants`, and a SQL expression for per-row loss given the margin."""

    learner: Learner
    is_classifier: bool
    fixed: Hyperparameters
    key: str
    variants: Sequence
    loss: str


PATH_MODELS = {
    "logistic": _PathModel(
        Logistic(),
        True,
        {},
        "penalty",
        ("l1", "l2"),
        f"log1p(exp(-abs(margin))) + greatest(margin, 0) - {LABEL} * margin",
    ),
    "svr": _PathModel(
        SupportVectorRegression(),
        False,
        {"kernel": "linear"},
        "epsilon",
        (0.01, 0.1, 0.5),
        f"greatest(abs(margin - {LABEL}) - variant, 0)",
    ),
}


def scaled_training_rows(
    cleaned_df: DataFrame, task: Task
) -> tuple[DataFrame, list[str]]:
    """Return a task's imputed and scaled training examples and their feature names, excluding constant features."""
    packed_df, feature_names = task.packed(cleaned_df).stored()
    train_df = split_holdout(packed_df).where(f"NOT {IS_TEST}")
    (profile,) = profile_training_sets(train_df, len(feature_names), by_correlation)
    feature_indices = profile.varied()
    medians = profile.medians[feature_indices]
    scales = profile.scales[feature_indices]

    def impute_and_scale(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        x = to_matrix(batch[FEATURES_COL])[:, feature_indices]
        x = to_list_array((np.where(np.isfinite(x), x, medians) - medians) / scales)
        yield pa.record_batch(
            {
                "view": np.zeros(len(x), np.int32),
                ROW_ID: batch[ROW_ID],
                LABEL: batch[LABEL],
                "x": x,
            }
        )

    return checkpointed(map_batches(train_df, impute_and_scale, EXAMPLE_SCHEMA)), [
        feature_names[i] for i in feature_indices
    ]


def compute_regularisation_paths(
    cleaned_df: DataFrame,
    task: Task,
    model_name: str,
    c_values: Sequence[float],
    variants: Sequence | None = None,
) -> DataFrame:
    """Compute a model's weights for each variant and value of c: (model, variant, c, term, weight, objective).

    Variants are penalty types for "logistic" and epsilon values for "svr". Terms are the task's IQR-scaled features
    plus "intercept". `objective` is the training objective evaluated at the returned weights. The result is empty
    if the training set is empty or, for a classifier, contains only one class.
    """
    if (
        model_name not in PATH_MODELS
        or PATH_MODELS[model_name].is_classifier != task.is_classification
    ):
        raise ValueError(
            f"{model_name!r} has no paths for the {task.kind} task {task.name}"
        )
    learner, _, fixed_params, key, defaults, loss_expr = PATH_MODELS[model_name]
    param_grid = [
        {**fixed_params, key: variant, "c": c}
        for variant in variants or defaults
        for c in dict.fromkeys(c_values)
    ]
    train_df, feature_names = scaled_training_rows(cleaned_df, task)
    model = learner.fit(train_df, make_trials(feature_names, param_grid))

    margins_df = (
        LinearPredictor(model.trials, model.weights)
        .predict(train_df)
        .withColumnRenamed("prediction", "margin")
    )
    margins_df = margins_df.withColumn(
        "variant", lit([params[key] for params in param_grid])[col("trial")]
    )
    rows = []
    for trial, total_loss in (
        margins_df.groupBy("trial").agg(expr(f"sum({loss_expr})")).collect()
    ):
        (variant, c), weights = (
            param_grid[trial][name] for name in (key, "c")
        ), model.weights[trial]
        objective = c * total_loss + (
            np.abs(weights[:-1]).sum()
            if variant == "l1"
            else weights[:-1] @ weights[:-1] / 2
        )
        rows += [
            (model_name, str(variant), float(c), *term, objective)
            for term in zip([*feature_names, "intercept"], weights)
        ]
    schema = "model string, variant string, c double, term string, weight double, objective double"
    return create_df_from_rows(cleaned_df.sparkSession, rows, schema)
