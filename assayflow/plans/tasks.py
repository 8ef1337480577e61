"""The seven prediction tasks, each defined by a target, a feature recipe and candidate models."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from assayflow.functions import numeric
from assayflow.functions.columns import LABEL, ROW_ID, quoted, with_expressions
from assayflow.operators.cleaning import drop_incomplete
from assayflow.operators.labels import LabelRule, Threshold, add_labels, median
from assayflow.plans import grids, recipes
from assayflow.plans.grids import CLASSIFIERS, REGRESSORS, ModelSpec
from assayflow.plans.presets import PROMISING_SELECTIVITY
from assayflow.runtime import wide_plan_settings
from assayflow.sources.schema import feature_columns
from assayflow.stages.preparation import (
    PackedTable,
    Scorer,
    by_anova_f,
    by_correlation,
    by_mutual_information,
)

REGRESSION = "regression"
CLASSIFICATION = "classification"


@dataclass(frozen=True)
class Task:
    """Regression on ln(1 + target) or, given a threshold, classification of whether the target exceeds it.

    `scorer` ranks features for selection. It defaults to correlation for regression and ANOVA F for classification.
    """

    name: str
    target: str
    recipe: recipes.Recipe
    models: Sequence[ModelSpec]
    threshold: Threshold | None = None
    scorer: Scorer | None = None

    @property
    def is_classification(self) -> bool:
        return self.threshold is not None

    @property
    def kind(self) -> str:
        return CLASSIFICATION if self.is_classification else REGRESSION

    @property
    def feature_scorer(self) -> Scorer:
        return self.scorer or (by_anova_f if self.is_classification else by_correlation)

    def with_models(self, *names: str) -> "Task":
        """Return a copy of the task with only the named models."""
        return replace(self, models=grids.select_specs(self.models, *names))

    def quick(self) -> "Task":
        """Return a copy of the task with reduced hyperparameter grids."""
        return replace(self, models=grids.quick(self.models))

    def table(self, cleaned_df: DataFrame) -> DataFrame:
        """Build the task's `row_id`, `label` and feature columns from a cleaned assay table.

        Regression keeps rows with missing features, which preprocessing imputes. Classification drops
        them before computing its threshold.
        """
        df = self.recipe(cleaned_df)
        features = [name for name in feature_columns(df) if name != self.target]
        if self.is_classification:
            complete_df = drop_incomplete(df, [self.target, *features])
            with wide_plan_settings(cleaned_df.sparkSession):
                df = add_labels(
                    complete_df, {LABEL: LabelRule(self.target, self.threshold)}
                )
        else:
            df = with_expressions(df, {LABEL: numeric.log1p(quoted(self.target))})
        return df.selectExpr(ROW_ID, LABEL, *map(quoted, features))

    def packed(self, cleaned_df: DataFrame) -> PackedTable:
        """Return the labelled rows of `table` with all features packed into one array column."""
        task_df = self.table(cleaned_df)
        return PackedTable.of(
            task_df, feature_columns(task_df), keep=[f"bigint({ROW_ID}) AS {ROW_ID}"]
        )


TASKS = {
    task.name: task
    for task in (
        Task("ic50", "ic50", recipes.ic50_regression, REGRESSORS),
        Task("cc50", "cc50", recipes.cc50_regression, REGRESSORS),
        Task(
            "si", "si", recipes.si_regression, REGRESSORS, scorer=by_mutual_information
        ),
        Task("ic50_median", "ic50", recipes.fragment_presence, CLASSIFIERS, median),
        Task("cc50_median", "cc50", recipes.fragment_presence, CLASSIFIERS, median),
        Task("si_median", "si", recipes.si_median, CLASSIFIERS, median),
        Task("si_gt8", "si", recipes.si_gt8, CLASSIFIERS, PROMISING_SELECTIVITY),
    )
}

REGRESSION_TASKS = tuple(task for task in TASKS.values() if task.kind == REGRESSION)
