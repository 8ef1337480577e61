"""Ingest a batch of raw CSV exports into one typed table, parsing each file with its own header."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, row_number

from assayflow.errors import InputError
from assayflow.functions.columns import ROW_ID
from assayflow.operators.batches import map_batches
from assayflow.operators.joins import join_group_summary
from assayflow.operators.ordering import add_running_totals
from assayflow.runtime import short_lived_tables, stored
from assayflow.sources.export_lines import (
    split_fields,
    parse_header_names,
    is_missing,
    has_only_numeric_chars,
    numbers,
)
from assayflow.sources.reports import Reports
from assayflow.sources.schema import DESCRIPTORS, TARGETS
from assayflow.sources.text_files import (
    plain_lines,
    plan_splits,
    create_splits_df,
    splits_from_batch,
)

# Number of splits per task when computing running totals of loaded lines.
SPLITS_PER_SLICE = 4096

COLUMNS = (*TARGETS, *DESCRIPTORS)
# Lowercase CSV header names corresponding to COLUMNS.
HEADER_NAMES = ("ic50, mm", "cc50, mm", "si", *DESCRIPTORS)


def _read_headers(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    yield pa.record_batch(
        {
            "split": batch["number"],
            "header": [split.header(plain_lines) for split in splits_from_batch(batch)],
        }
    )


def _read_data_lines(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for split in splits_from_batch(batch):
        for start, lines in split.batches(plain_lines):
            metadata = {
                "split": pa.repeat(split.number, len(lines)),
                "file_name": pa.repeat(split.name, len(lines)),
            }
            yield pa.record_batch(
                metadata | {"place": start + np.arange(len(lines)), "line_text": lines}
            )


def _validate_lines(splits_df: DataFrame) -> DataFrame:
    """Return each data line with its validation `status` and required values (`numbers`), matched by header name."""
    lines_df = map_batches(
        splits_df,
        _read_data_lines,
        "split long, file_name string, place long, line_text string",
    )
    required_names = f"array{HEADER_NAMES}"
    positions = f"transform({required_names}, name -> int(array_position(names, name)))"
    is_valid_header = f"forall({required_names}, name -> size(array_remove(names, name)) = size(names) - 1)"
    headers_df = (
        map_batches(splits_df, _read_headers, "split long, header string")
        .withColumn("names", expr(parse_header_names("header")))
        .selectExpr(
            "split",
            "size(names) AS width",
            f"if({is_valid_header}, {positions}, NULL) AS places",
        )
    )
    is_non_numeric = f"(field, number) -> NOT coalesce(abs(number) < double('Infinity'), {is_missing('field')})"
    status = f"""CASE WHEN places IS NULL THEN 'bad_header' WHEN size(fields) > width THEN 'too_many_fields'
                      WHEN array_contains(zip_with(wanted, numbers, {is_non_numeric}), true) THEN 'not_numeric'
                      ELSE 'loaded' END"""
    return (
        join_group_summary(
            lines_df, headers_df, ["split"], row_bytes=4 * len(COLUMNS) + 512
        )
        .withColumn("fields", expr(split_fields("line_text")))
        .withColumn(
            "wanted", expr("transform(places, place -> get(fields, place - 1))")
        )
        .withColumn(
            "numbers", expr(numbers("wanted", has_only_numeric_chars("line_text")))
        )
        .withColumn("status", expr(status))
    )


def _add_row_ids(lines_df: DataFrame, num_splits: int) -> DataFrame:
    """Add a consecutive, 0-based `row_id`, ordered by split and line position."""
    boundaries = list(map(float, range(SPLITS_PER_SLICE, num_splits, SPLITS_PER_SLICE)))
    totals_df = add_running_totals(
        lines_df.groupBy("split").count(), [], "split", ["count"], boundaries
    )
    joined_df = join_group_summary(
        lines_df,
        totals_df.selectExpr("split", "running_count - count - 1 AS before"),
        ["split"],
    )
    split_row_number = row_number().over(Window.partitionBy("split").orderBy("place"))
    return joined_df.withColumn(ROW_ID, col("before") + split_row_number)


def ingest_exports(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    strict: bool = False,
    split_bytes: int | None = None,
) -> DataFrame:
    """Ingest all files under a folder, writing valid lines to `<output>/assays` and the rest to `<output>/quarantine`.

    The first non-blank line of a file is its header, which must list each target and descriptor exactly once, in any
    case and order; other columns are ignored. Invalid lines are quarantined as `bad_header`, `too_many_fields` or
    `not_numeric`, whichever applies first. With `strict`, any invalid line fails the load before any output is
    written. A rerun overwrites both tables, and `assays` is ready for downstream jobs.

    Files are not filtered by name. Loaded lines get a 0-based `row_id`, ordered by file name (in code-point order) and
    then by position, so neither IDs nor train/test splits depend on how the files were read.

    Returns one row for each data line: (file_name, status, ic50, cc50, si, molwt, n_missing).
    """
    reports = Reports(output_folder)
    splits = plan_splits(spark, input_folder, False, split_bytes)
    with short_lived_tables():
        validated_df = _validate_lines(create_splits_df(spark, splits)).select(
            "split",
            "place",
            "file_name",
            "status",
            expr("if(status = 'loaded', numbers, NULL) AS numbers"),
            expr("if(status = 'loaded', NULL, line_text) AS line_text"),
        )
        validated_df = stored(validated_df, "judged-lines")
        invalid_df = validated_df.where("status != 'loaded'").select(
            "file_name", "line_text", "status"
        )
        if strict and (example := invalid_df.first()):
            raise InputError(
                f"{invalid_df.count()} lines are bad, such as one of {example.file_name}: {example.status}"
            )
        value_exprs = (
            f"numbers[{index}] AS {name}" for index, name in enumerate(COLUMNS)
        )
        indexed_df = _add_row_ids(validated_df.where("status = 'loaded'"), len(splits))
        assays_df = reports.write(
            "assays", indexed_df.selectExpr(ROW_ID, "file_name", *value_exprs)
        )
        quarantine_df = reports.write("quarantine", invalid_df)

    n_missing = f"{len(COLUMNS)} - size(array_compact(array({', '.join(COLUMNS)}))) AS n_missing"
    loaded_df = assays_df.selectExpr(
        "file_name", "'loaded' AS status", *TARGETS, "molwt", n_missing
    )
    return loaded_df.unionByName(
        quarantine_df.drop("line_text"), allowMissingColumns=True
    )
