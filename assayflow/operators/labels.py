"""Derive binary labels from measured values and report class balance."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from assayflow.functions import numeric
from assayflow.functions.columns import quoted, with_expressions
from assayflow.operators.quantiles import exact_medians
from assayflow.runtime import checkpointed

# A constant, or a function that computes the threshold from a DataFrame and a column name.
Threshold = float | Callable[[DataFrame, str], float | None]


def median(df: DataFrame, column: str) -> float | None:
    """Return the column's median, a threshold that puts at most half of the rows in class 1."""
    return _medians(df, [column])[column]


@dataclass(frozen=True)
class LabelRule:
    """A rule that assigns class 1 to rows whose `column` is strictly above the threshold."""

    column: str
    threshold: Threshold = median


def fit_thresholds(
    df: DataFrame, rules: Mapping[str, LabelRule]
) -> dict[str, LabelRule]:
    """Resolve each rule's threshold to a constant for reuse on other tables. All medians share the same scans."""
    medians = _medians(
        df, sorted({rule.column for rule in rules.values() if rule.threshold is median})
    )

    def resolve_threshold(rule: LabelRule) -> float | None:
        if rule.threshold is median:
            return medians[rule.column]
        return (
            rule.threshold(df, rule.column)
            if callable(rule.threshold)
            else rule.threshold
        )

    return {
        name: LabelRule(rule.column, resolve_threshold(rule))
        for name, rule in rules.items()
    }


def add_labels(df: DataFrame, rules: Mapping[str, LabelRule]) -> DataFrame:
    """Add one 0/1 column per named rule, computing thresholds from `df` where they are not constant."""
    fitted_rules = fit_thresholds(df, rules)
    return with_expressions(
        df,
        {
            name: numeric.flag_above(quoted(rule.column), rule.threshold)
            for name, rule in fitted_rules.items()
        },
    )


def class_balance(df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Count the rows per class of each 0/1 column, including empty classes, as (label_name, label, n)."""
    count_structs = ", ".join(
        f"struct('{name}' AS label_name, {label} AS label, count_if({quoted(name)} = {label}) AS n)"
        for name in labels
        for label in (0, 1)
    )
    return df.selectExpr(f"array({count_structs}) AS counts").selectExpr(
        "inline(counts)"
    )


def _medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    return (
        exact_medians(checkpointed(df.selectExpr(*map(quoted, columns))), columns)
        if columns
        else {}
    )
