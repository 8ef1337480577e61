"""Null-safe arithmetic that treats null, NaN and infinity as missing and returns missing results as null.

Arguments and results are SQL strings, so a projection over hundreds of columns reaches Catalyst
in a single call. Building it from `Column` objects would take seconds.
"""

import math
from collections.abc import Sequence

from assayflow.functions.columns import quoted

INFINITY = "double('Infinity')"


def literal(value: float | None) -> str:
    """Format a SQL double literal that round-trips exactly. None and NaN become null."""
    if value is None or math.isnan(value):
        return "double(NULL)"
    if math.isinf(value):
        return INFINITY if value > 0 else f"(-{INFINITY})"
    return f"({float(value)!r}D)"


def is_finite(value: str) -> str:
    """Check that the value is finite. Spark orders NaN above infinity, so one comparison rejects both."""
    return f"abs(double({value})) < {INFINITY}"


def finite_or_default(value: str, default: float | None = None) -> str:
    """Cast the value to double, falling back to `default` where it is missing."""
    return f"if({is_finite(value)}, double({value}), {literal(default)})"


def log1p(value: str) -> str:
    """Return ln(1 + value), or null for values <= -1."""
    return f"log1p({finite_or_default(value)})"


def sqrt(value: str) -> str:
    """Return the square root, or null for negative values."""
    return finite_or_default(f"sqrt({value})")


def safe_divide(numerator: str, denominator: str, offset: float = 0.0) -> str:
    """Return numerator / (denominator + offset), or null on division by zero."""
    return finite_or_default(
        f"try_divide(double({numerator}), {finite_or_default(denominator)} + {literal(offset)})"
    )


def safe_multiply(left: str, right: str) -> str:
    """Return left * right, or null on overflow."""
    return finite_or_default(f"double({left}) * double({right})")


def flag_above(value: str, threshold: float | None) -> str:
    """Return 1 if the value is strictly above the threshold, otherwise 0 (including for missing values)."""
    return f"if({value} > {literal(threshold)} AND {value} < {INFINITY}, 1, 0)"


def round_significant(value: str, digits: int) -> str:
    """Round to `digits` significant digits so that floating-point noise cannot break ties."""
    return f"try_cast(format_string('%.{digits - 1}e', {value}) AS double)"


def combine_balanced(terms: Sequence[str], operator: str, identity: str) -> str:
    """Combine terms into a balanced expression tree. A chain of hundreds would nest too deeply for the optimiser."""
    if len(terms) < 2:
        return f"({terms[0]})" if terms else identity
    mid = len(terms) // 2
    return f"({combine_balanced(terms[:mid], operator, identity)} {operator} {combine_balanced(terms[mid:], operator, identity)})"


def total(terms: Sequence[str]) -> str:
    """Sum the terms, returning 0 if there are none."""
    return combine_balanced(terms, "+", "0L")


def all_of(conditions: Sequence[str]) -> str:
    """Combine the conditions with AND, returning true if there are none."""
    return combine_balanced(conditions, "AND", "true")


def any_of(conditions: Sequence[str]) -> str:
    """Combine the conditions with OR, returning false if there are none."""
    return combine_balanced(conditions, "OR", "false")


def boolean_array(conditions: Sequence[str]) -> str:
    """Build a boolean array from the conditions, treating null as false."""
    return f"array({', '.join(f'coalesce({condition}, false)' for condition in conditions)})"


def weighted_sum(values: Sequence[str], weights: Sequence[float]) -> str:
    """Return the dot product of a row's values with constant weights."""
    return total(
        [
            f"{value} * {literal(weight)}"
            for value, weight in zip(values, weights, strict=True)
        ]
    )


def packed(columns: Sequence[str]) -> str:
    """Pack the named columns into a single array of doubles."""
    return f"CAST(array({', '.join(f'double({quoted(name)})' for name in columns)}) AS array<double>)"


def sample_std(array: str) -> str:
    """Return the sample standard deviation of an array's finite values: null for fewer than two, 0 if constant."""
    sum_squares = (
        "aggregate(kept, 0D, (acc, item) -> acc + pow(item - summed / size(kept), 2))"
    )
    raw_std = f"aggregate(kept, 0D, (acc, item) -> acc + item, summed -> sqrt({sum_squares} / (size(kept) - 1)))"
    std = f"CASE WHEN size(kept) < 2 THEN NULL WHEN array_min(kept) = array_max(kept) THEN 0D ELSE {raw_std} END"
    # The single-element transform binds the filtered array to a variable, so it is evaluated once per row.
    return f"transform(array(filter({array}, item -> {is_finite('item')})), kept -> {std})[0]"
