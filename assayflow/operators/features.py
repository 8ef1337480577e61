"""Row-wise derived features.

A feature is skipped on tables that lack one of its inputs, and one with the same name as an existing
column replaces it in place. Each operator is a single projection of built-in expressions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from assayflow.functions import numeric
from assayflow.functions.columns import (
    columns_with_prefix,
    integer_columns,
    existing_columns,
    quoted,
    with_expressions,
)

ColumnPairs = Mapping[str, tuple[str, str]]


def add_logs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add `log_<column>` = ln(1 + column), null where that is undefined."""
    return with_expressions(
        df,
        {
            f"log_{name}": numeric.log1p(quoted(name))
            for name in existing_columns(df, columns)
        },
    )


def add_logs_and_roots(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add adjacent `log_<column>` and `sqrt_<column>` columns, each null where it is undefined."""
    transforms = {"log": numeric.log1p, "sqrt": numeric.sqrt}
    return with_expressions(
        df,
        {
            f"{prefix}_{name}": func(quoted(name))
            for name in existing_columns(df, columns)
            for prefix, func in transforms.items()
        },
    )


def add_ratios(df: DataFrame, ratios: ColumnPairs, offset: float = 0.0) -> DataFrame:
    """Add numerator / (denominator + offset) for each named pair; the offset keeps zero denominators usable."""
    return with_expressions(
        df,
        {
            name: numeric.safe_divide(*pair, offset)
            for name, pair in _available_pairs(df, ratios).items()
        },
    )


def add_products(df: DataFrame, products: ColumnPairs) -> DataFrame:
    """Add the product of each named pair of columns."""
    return with_expressions(
        df,
        {
            name: numeric.safe_multiply(*pair)
            for name, pair in _available_pairs(df, products).items()
        },
    )


def add_totals(
    df: DataFrame, groups: Mapping[str, Sequence[str]], keep_empty: bool = False
) -> DataFrame:
    """Add the row sum of each named column group, treating missing values as 0. Integer sums stay integers.

    A group with none of its columns in the table is skipped, or sums to 0 if `keep_empty` is set.
    """
    columns_by_group = {
        name: existing_columns(df, columns) for name, columns in groups.items()
    }
    return with_expressions(
        df,
        {
            name: _row_sum(df, columns)
            for name, columns in columns_by_group.items()
            if columns or keep_empty
        },
    )


def add_block_stats(
    df: DataFrame, *prefixes: str, exclude: Sequence[str] = ()
) -> DataFrame:
    """Add `<prefix>_sum` and the sample `<prefix>_std` across each prefix's columns, ignoring missing values."""
    expressions = {}
    for prefix in prefixes:
        if block_columns := columns_with_prefix(df, prefix, exclude=exclude):
            expressions[f"{prefix}_sum"] = f"double({_row_sum(df, block_columns)})"
            expressions[f"{prefix}_std"] = numeric.sample_std(
                numeric.packed(block_columns)
            )
    return with_expressions(df, expressions)


def add_presence_flags(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add `<column>_bin`: 1 where the column is positive, otherwise 0 (including missing values)."""
    return with_expressions(
        df,
        {
            f"{name}_bin": numeric.flag_above(quoted(name), 0)
            for name in existing_columns(df, columns)
        },
    )


def _available_pairs(df: DataFrame, pairs: ColumnPairs) -> dict[str, list[str]]:
    return {
        name: [quoted(column) for column in pair]
        for name, pair in pairs.items()
        if len(existing_columns(df, pair)) == 2
    }


def _row_sum(df: DataFrame, columns: Sequence[str]) -> str:
    int_columns = integer_columns(df)
    return numeric.total(
        [
            (
                f"coalesce({quoted(name)}, 0L)"
                if name in int_columns
                else numeric.finite_or_default(quoted(name), 0)
            )
            for name in columns
        ]
    )
