"""Streaming job that parses, validates and cleans assay export lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from assayflow.functions import numeric
from assayflow.plans.presets import PROMISING_SELECTIVITY, SELECTIVITY, STANDARD
from assayflow.runtime import cached, create_df_from_rows
from assayflow.sources import storage
from assayflow.sources.export_lines import (
    parse_data_lines,
    is_missing,
    has_only_numeric_chars,
    numbers,
)
from assayflow.sources.schema import DESCRIPTORS, EXPORT_FIELDS, TARGETS
from assayflow.streaming.runner import StreamJob, start

EXPORT_LINE_SCHEMA = (
    "line_id bigint, file_name string, line_no bigint, line_text string"
)
QUARANTINE_SCHEMA = f"{EXPORT_LINE_SCHEMA}, reason string"


def judged_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate data lines, adding a `numbers` array and a rejection `reason` (null for valid lines)."""
    value_fields = f"slice(fields, 2, {len(EXPORT_FIELDS) - 1})"
    # NaN cannot occur in the array, so array_contains returns null if and only if an element is null.
    has_null = "array_contains(numbers, double('NaN')) IS NULL"
    has_overflow = (
        f"greatest(array_max(numbers), -array_min(numbers)) = {numeric.INFINITY}"
    )
    reason_expr = f"""CASE
        WHEN size(fields) < {len(EXPORT_FIELDS)} THEN 'too_few_fields'
        WHEN size(fields) > {len(EXPORT_FIELDS)} THEN 'too_many_fields'
        WHEN {has_null} OR {has_overflow}
            THEN if(exists({value_fields}, field -> {is_missing("field")}), 'missing_value', 'not_a_number')
        WHEN ic50 = 0 THEN 'zero_ic50'
        WHEN ic50 >= {STANDARD.limits["ic50"]} THEN 'ic50_limit'
        WHEN {SELECTIVITY} >= {STANDARD.limits["si"]} THEN 'si_limit' END"""
    return (
        parse_data_lines(lines)
        .withColumn(
            "numbers", expr(numbers(value_fields, has_only_numeric_chars("line_text")))
        )
        .withColumns({"ic50": expr("get(numbers, 0)"), "cc50": expr("get(numbers, 1)")})
        .withColumn("reason", expr(reason_expr))
        .drop("fields")
    )


def extract_measurements(validated_df: DataFrame) -> DataFrame:
    """Convert valid lines to typed rows: targets (with `si` recomputed), log targets, `si_gt8` and descriptors."""
    return (
        validated_df.where("reason IS NULL")
        .withColumn("si", expr(SELECTIVITY))
        .selectExpr(
            "line_id",
            *TARGETS,
            *(f"{numeric.log1p(target)} AS log_{target}" for target in TARGETS),
            f"{numeric.flag_above('si', PROMISING_SELECTIVITY)} AS si_gt8",
            *(
                f"numbers[{i}] AS {name}"
                for i, name in enumerate(DESCRIPTORS, start=len(TARGETS))
            ),
        )
    )


def select_quarantined_lines(validated_df: DataFrame) -> DataFrame:
    """Return the rejected data lines unchanged, with their rejection reason."""
    return validated_df.where("reason IS NOT NULL").select(
        *StructType.fromDDL(QUARANTINE_SCHEMA).names
    )


def clean_exports(
    lines: DataFrame, output_dir: str, interval: str | None = None
) -> StreamJob:
    """Append valid lines to `<output_dir>/measurements` and rejected lines to `<output_dir>/quarantine`.

    Each micro-batch overwrites its own partition in both tables, so replaying a batch is idempotent.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(judged_lines(batch_df)) as validated_df:
            extract_measurements(validated_df).write.parquet(
                f"{output_dir}/measurements/batch={batch_id}", mode="overwrite"
            )
            select_quarantined_lines(validated_df).write.parquet(
                f"{output_dir}/quarantine/batch={batch_id}", mode="overwrite"
            )

    query = start(lines, output_dir, write_batch, interval=interval)
    schema = extract_measurements(judged_lines(lines)).schema
    return StreamJob(
        query,
        lambda: _read_batches(lines.sparkSession, f"{output_dir}/measurements", schema),
    )


def read_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the lines that `clean_exports` has quarantined so far."""
    return _read_batches(
        spark, f"{output_dir}/quarantine", StructType.fromDDL(QUARANTINE_SCHEMA)
    )


def _read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    if not storage.exists(spark, path):
        return create_df_from_rows(spark, [], schema)
    return spark.read.schema(schema).parquet(path).drop("batch")
