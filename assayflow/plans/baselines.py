"""Baseline models for the full tasks, fitted once on selected descriptors without feature engineering or tuning."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from assayflow.functions import numeric
from assayflow.functions.columns import LABEL, ROW_ID, quoted
from assayflow.learners.base import (
    Learner,
    Predictor,
    Hyperparameters,
    to_examples,
    make_trials,
)
from assayflow.operators.cleaning import drop_incomplete
from assayflow.operators.splits import IS_TEST, split_holdout
from assayflow.plans.presets import PROMISING_SELECTIVITY, SELECTIVITY, STANDARD
from assayflow.plans.recipes import CONCENTRATION_OFFSET
from assayflow.runtime import checkpointed
from assayflow.stages.columnwise import RobustScaler

# SQL expressions that derive labels from the measured concentrations.
LOG_IC50 = "log1p(ic50)"
OFFSET_SELECTIVITY = f"try_divide(cc50, ic50 + {numeric.literal(CONCENTRATION_OFFSET)})"
LOG_SELECTIVITY = f"log1p({OFFSET_SELECTIVITY})"
IS_PROMISING = f"int({SELECTIVITY} > {numeric.literal(PROMISING_SELECTIVITY)})"


def select_valid_assays(
    assays: DataFrame,
    inputs: Sequence[str],
    label_expr: str,
    also_finite: Sequence[str] = (),
) -> DataFrame:
    """Return (row_id, label, *inputs) for assays with finite inputs and a positive IC50 below the standard limit."""
    valid_df = drop_incomplete(assays, [*inputs, *also_finite]).where(
        f"ic50 > 0 AND ic50 < {STANDARD.limits['ic50']}"
    )
    return valid_df.selectExpr(ROW_ID, f"{label_expr} AS {LABEL}", *map(quoted, inputs))


@dataclass(frozen=True)
class HoldoutStudy:
    """A labelled dataset split by `is_test`, for fitting models once and predicting on the test set."""

    rows: DataFrame
    inputs: Sequence[str]

    @classmethod
    def of_activity(cls, assays: DataFrame, inputs: Sequence[str]) -> "HoldoutStudy":
        """Create a regression study with ln(1 + IC50) as the label."""
        return cls(split_holdout(select_valid_assays(assays, inputs, LOG_IC50)), inputs)

    @classmethod
    def of_promise(cls, assays: DataFrame, inputs: Sequence[str]) -> "HoldoutStudy":
        """Create a binary classification study with selectivity above 8 as the positive class."""
        return cls(
            split_holdout(
                select_valid_assays(assays, inputs, IS_PROMISING, also_finite=["cc50"])
            ),
            inputs,
        )

    @property
    def training(self) -> DataFrame:
        return self.rows.where(f"NOT {IS_TEST}")

    @property
    def test(self) -> DataFrame:
        return self.rows.where(IS_TEST)

    def scaled(self) -> "HoldoutStudy":
        """Return a copy with inputs scaled by their training set medians and interquartile ranges."""
        return HoldoutStudy(
            RobustScaler(columns=self.inputs).fit(self.training).transform(self.rows),
            self.inputs,
        )

    def fit(self, learner: Learner, *param_sets: Hyperparameters) -> Predictor:
        """Fit one trial per hyperparameter set, numbered from 0, on the checkpointed training rows."""
        return learner.fit(
            checkpointed(to_examples(self.training, self.inputs)),
            make_trials(self.inputs, param_sets),
        )

    def predict(self, predictor: Predictor) -> DataFrame:
        """Return test set predictions as (trial, row_id, label, prediction)."""
        return predictor.predict(to_examples(self.test, self.inputs))
