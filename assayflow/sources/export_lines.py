"""Parsing and type inference for raw lines of CSV exports.

Spark's CSV parser silently pads short records and truncates long ones. Export validation
depends on the field count, so lines are split with string functions instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from assayflow.functions import numeric
from assayflow.operators.reshaping import POSITION, complete_column_stats
from assayflow.sources.schema import EXPORT_FIELDS

# Lowercase tokens that represent missing values in exports.
MISSING_TOKENS = ("", "na", "n/a", "#n/a", "nan", "null", "none")

_FIELD_AND_COMMA_PATTERN = r'(\s*+"(?:[^"]++|"")*+"\s*+|[^,]*+),'
_DECIMAL_PATTERN = r"^[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
_INTEGER_PATTERN = r"^[+-]?+[0-9]++\z"
_SIMPLE_NUMBER_PATTERN = r"(?<![^,])-?+[0-9]{1,15}+(?:(\.)[0-9]*+)?+(?![^,])"


def trim_whitespace(text: str) -> str:
    """Return SQL that trims leading and trailing whitespace."""
    return rf"btrim({text}, ' \t\r\n')"


def is_missing(field: str) -> str:
    """Return SQL that checks whether a trimmed field is null or a missing-value token."""
    return f"coalesce(lower({field}) IN {MISSING_TOKENS}, true)"


def is_integer(field: str) -> str:
    """Return SQL that checks whether a trimmed field is an optionally signed integer."""
    return f"{field} RLIKE r'{_INTEGER_PATTERN}'"


def number(field: str) -> str:
    """Return SQL that casts a trimmed field to double, yielding null unless it is a finite decimal number."""
    return f"if({field} RLIKE r'{_DECIMAL_PATTERN}', {numeric.finite_or_default(f'try_cast({field} AS double)')}, NULL)"


def has_only_numeric_chars(text: str) -> str:
    """Return SQL that checks whether text contains only commas and characters used in decimal numbers."""
    return f"NOT {text} RLIKE '[^-+.,0-9eE]'"


def numbers(fields: str, numeric_only: str) -> str:
    """Return SQL that casts an array of fields to doubles. Non-decimal values become null; huge ones may be infinite.

    When `numeric_only` holds, a cast accepts only decimal numbers, so most lines skip the per-field regex.
    """
    per_field_expr = f"transform(transform({fields}, field -> {trim_whitespace('field')}), field -> {number('field')})"
    return f"if({numeric_only}, try_cast({fields} AS array<double>), {per_field_expr})"


def mask_numbers(text: str) -> str:
    """Return SQL that replaces each simple number in comma-separated text with "0" or "0.", preserving its type.

    This reduces each column's cardinality, so values can be counted first and type-checked afterwards.
    """
    return f"regexp_replace({text}, r'{_SIMPLE_NUMBER_PATTERN}', '0$1')"


def split_fields(text: str, numeric_only: str | None = None) -> str:
    """Return SQL that splits a line into unquoted, trimmed fields.

    `numeric_only` is an optional, cheaper predicate to use in place of `has_only_numeric_chars(text)`.
    """
    unquoted = """if(field LIKE '"%"', replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    raw_fields = (
        f"regexp_extract_all(concat({text}, ','), r'{_FIELD_AND_COMMA_PATTERN}', 1)"
    )
    parsed_fields = f"transform(transform({raw_fields}, field -> {trim_whitespace('field')}), field -> {trim_whitespace(unquoted)})"
    return f"if({numeric_only or has_only_numeric_chars(text)}, split({text}, ','), {parsed_fields})"


def parse_data_lines(lines_df: DataFrame, text: str = "line_text") -> DataFrame:
    """Drop header and blank lines, and split `text` into an unquoted, trimmed `fields` array."""
    fields = expr(split_fields(text, has_only_numeric_chars("line_text")))
    return lines_df.where(
        f"line_no != 1 AND {trim_whitespace('line_text')} != ''"
    ).withColumn("fields", fields)


def parse_header_names(text: str) -> str:
    """Return SQL that parses a header into lowercase column names, stripping any byte-order mark."""
    return split_fields(f"lower(ltrim('\N{ZERO WIDTH NO-BREAK SPACE}', {text}))")


def profile_fields(
    lines_df: DataFrame, names: Sequence[str] = EXPORT_FIELDS
) -> DataFrame:
    """Profile an export before loading it by inferring each field's type and counting its values.

    Lines with too many fields are ignored, and the absent fields of short lines count as missing.
    """
    conditions = {
        "n_fields": "true",
        "n_filled": f"NOT {is_missing('field')}",
        "n_text": f"NOT {is_missing('field')} AND {number('field')} IS NULL",
        "n_integer": is_integer("field"),
    }
    counts_df = (
        parse_data_lines(lines_df, mask_numbers("line_text"))
        .selectExpr(
            f"posexplode(if(size(fields) <= {len(names)}, fields, NULL)) AS ({POSITION}, field)"
        )
        .groupBy(POSITION, "field")
        .count()
        .groupBy(POSITION)
        .agg(
            *(
                expr(f"sum(if({condition}, count, 0)) AS {name}")
                for name, condition in conditions.items()
            )
        )
    )
    return complete_column_stats(counts_df, names, zero=list(conditions)).selectExpr(
        f"{POSITION} AS field_no",
        "column_name",
        """CASE WHEN n_text > 0 THEN 'string' WHEN n_filled > 0 AND n_integer = n_filled THEN 'long'
                ELSE 'double' END AS inferred_type""",
        # Every line has a first field, so the max is the row count. The unpartitioned window has one row per field.
        "max(n_fields) OVER () AS n_rows",
        "n_filled",
        "n_text",
    )
