"""Filter rules for incomplete rows and outliers, and a funnel report of how many rows each rule removes."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from assayflow.functions import numeric
from assayflow.functions.columns import integer_columns, quoted, with_expressions
from assayflow.operators.quantiles import exact_medians, exact_quantiles
from assayflow.runtime import checkpointed


class Rule(NamedTuple):
    """A named SQL predicate that rows must satisfy to be kept."""

    name: str
    keeps: str


def completeness_predicate(df: DataFrame, columns: Sequence[str]) -> str:
    """Build a SQL predicate that is true for rows with no null, NaN or infinite value in `columns`."""
    integer_cols = integer_columns(df)
    return numeric.all_of(
        [
            (
                f"{quoted(name)} IS NOT NULL"
                if name in integer_cols
                else numeric.is_finite(quoted(name))
            )
            for name in columns
        ]
    )


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the rows that have a null, NaN or infinite value in `columns`."""
    return df.where(completeness_predicate(df, columns))


def upper_limit_rule(name: str, value_expr: str, limit: float) -> Rule:
    """Build a rule that keeps values strictly below `limit`."""
    return Rule(f"{name}_limit", f"{value_expr} < {numeric.literal(limit)}")


def compute_trim_cutoffs(
    df: DataFrame, columns: Sequence[str], quantile: float
) -> dict[str, float | None]:
    """Compute each column's exact quantile over the rows at or below the cutoffs of all preceding columns."""
    cutoffs: dict[str, float | None] = {}
    values = checkpointed(df.selectExpr(*map(quoted, columns)))
    for name in columns:
        (cutoffs[name],) = exact_quantiles(
            apply_rules(values, build_trim_rules(cutoffs)), [name], [quantile]
        )[name]
    return cutoffs


def build_trim_rules(cutoffs: Mapping[str, float | None]) -> list[Rule]:
    """Build one rule per column that keeps values at or below its cutoff."""
    return [
        Rule(f"{name}_trim", f"{quoted(name)} <= {numeric.literal(cutoff)}")
        for name, cutoff in cutoffs.items()
    ]


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that satisfy every rule."""
    return df.where(numeric.all_of([rule.keeps for rule in rules]))


def compute_rule_funnel(
    df: DataFrame, presets: Mapping[str, Sequence[Rule]]
) -> DataFrame:
    """Count the rows before and after each rule of each preset, in a single scan.

    Columns: preset, step_no, rule_name, rows_in, rows_out.
    """
    conditions = list(
        dict.fromkeys(rule.keeps for rules in presets.values() for rule in rules)
    )
    # Put all outcomes in one array so each condition is evaluated once, however many counts use it.
    outcomes = df.selectExpr(f"array({', '.join(conditions)}) AS passes")

    def build_count_expr(rules: Sequence[Rule]) -> str:
        return f"count_if({numeric.all_of([f'passes[{conditions.index(rule.keeps)}]' for rule in rules])})"

    steps = [
        f"""struct('{preset}' AS preset, {i + 1} AS step_no, '{rule.name}' AS rule_name,
                   {build_count_expr(rules[:i])} AS rows_in, {build_count_expr(rules[: i + 1])} AS rows_out)"""
        for preset, rules in presets.items()
        for i, rule in enumerate(rules)
    ]
    return outcomes.selectExpr(f"array({', '.join(steps)}) AS steps").selectExpr(
        "inline(steps)"
    )


def fill_missing(df: DataFrame, defaults: Mapping[str, float | None]) -> DataFrame:
    """Replace missing values in each given column with its default. The columns are cast to double."""
    return with_expressions(
        df,
        {
            name: numeric.finite_or_default(quoted(name), value)
            for name, value in defaults.items()
        },
    )


def fill_with_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute each column's missing values with its median over the whole table. No rows or columns are dropped."""
    return fill_missing(df, exact_medians(df, columns))
