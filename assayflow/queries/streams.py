"""Streaming queries that process all available input in a data directory and return their final output table."""

from pyspark.sql import DataFrame, SparkSession

from assayflow.queries.inputs import read_compounds
from assayflow.runtime import new_run_folder
from assayflow.sources.schema import LOG_TARGETS, TARGETS
from assayflow.sources.tables import table_path
from assayflow.streaming import candidates, exports, monitoring
from assayflow.streaming.runner import read_parquet_stream


def stream_clean_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid measurements from the raw exports and quarantine rejected lines with a reason."""
    lines = read_parquet_stream(
        spark, table_path(data_dir, "export_lines"), exports.EXPORT_LINE_SCHEMA
    )
    measurements = exports.clean_exports(
        lines, new_run_folder(spark, "stream_clean_exports")
    ).result()
    return measurements.select("line_id", *TARGETS, *LOG_TARGETS, "si_gt8")


def stream_descriptor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running statistics and missing value counts for each descriptor of the submitted compounds."""
    submissions = read_parquet_stream(
        spark, table_path(data_dir, "screening_compounds")
    )
    return candidates.profile_descriptors(
        submissions, new_run_folder(spark, "stream_descriptor_profile")
    ).result()


def stream_score_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one log IC50 prediction per submitted compound, using a saved model."""
    submissions = read_parquet_stream(
        spark, table_path(data_dir, "screening_compounds")
    )
    run_dir = new_run_folder(spark, "stream_score_screening")
    return candidates.score_submissions(
        submissions, lambda: read_compounds(spark, data_dir), run_dir
    ).result()


def stream_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily error metrics for each regression run."""
    scores = read_parquet_stream(
        spark,
        table_path(data_dir, "regression_scores"),
        monitoring.REGRESSION_SCORE_SCHEMA,
    )
    return monitoring.track_regression_errors(
        scores, new_run_folder(spark, "stream_regression_metrics")
    ).result()


def stream_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily confusion matrix counts and accuracy for each classifier run."""
    scores = read_parquet_stream(
        spark,
        table_path(data_dir, "classifier_scores"),
        monitoring.CLASSIFIER_SCORE_SCHEMA,
    )
    return monitoring.track_confusion_counts(
        scores, new_run_folder(spark, "stream_confusion_counts")
    ).result()
