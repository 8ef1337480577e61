"""Exploratory data analysis: profile the assays, trim outliers and compute correlations with the targets."""

from pyspark.sql import DataFrame, SparkSession

from assayflow.functions.columns import ROW_ID
from assayflow.operators import correlation, distributions
from assayflow.operators.cleaning import drop_incomplete
from assayflow.operators.features import add_logs
from assayflow.operators.labels import add_labels, class_balance
from assayflow.operators.ordering import with_row_index
from assayflow.operators.profiling import TableProfile
from assayflow.plans.presets import (
    EXPLORATORY,
    LABEL_RULES,
    clean_assays,
    build_outlier_rules,
    apply_cleaning_rules,
)
from assayflow.runtime import checkpointed, run_concurrently
from assayflow.sources.reports import Reports
from assayflow.sources.schema import (
    LOG_TARGETS,
    TARGETS,
    feature_columns,
    value_columns,
)
from assayflow.sources.tables import read_assays, read_ratings

ALL_TARGETS = (*TARGETS, *LOG_TARGETS)


def select_complete_targets(assays_df: DataFrame) -> DataFrame:
    """Return the IDs and targets of complete rows, checkpointed to avoid rescanning the descriptors."""
    return checkpointed(
        drop_incomplete(assays_df, value_columns(assays_df)).select(ROW_ID, *TARGETS)
    )


def build_exploratory_table(assays_df: DataFrame) -> DataFrame:
    """Clean the assays with the exploratory preset and add log-transformed targets."""
    return add_logs(clean_assays(assays_df, EXPLORATORY), TARGETS)


def descriptor_correlations(trimmed_df: DataFrame) -> DataFrame:
    """Compute each descriptor's correlation with the raw and log-transformed targets."""
    return correlation.target_correlations(
        trimmed_df, feature_columns(trimmed_df), ALL_TARGETS
    )


def label_balance(trimmed_df: DataFrame) -> DataFrame:
    """Count the rows per class for each of the four labels."""
    return class_balance(add_labels(trimmed_df, LABEL_RULES), list(LABEL_RULES))


def export_ratings(ratings_df: DataFrame, reports: Reports) -> DataFrame:
    """Write the feature group ratings to CSV with a zero-based index in sheet order, and read them back."""
    indexed_df = with_row_index(ratings_df, "entry_no").drop("entry_no")
    return reports.write_csv("applicability", indexed_df.orderBy("row_index"))


def run_exploration(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    ratings_path: str | None = None,
    text_as_missing: bool = False,
) -> DataFrame:
    """Write all exploratory reports for CSV or Parquet assays, overwriting existing ones.

    Returns the ten descriptors most correlated with each target: (target, place, feature, abs_r).
    """
    assays_df = read_assays(spark, input_path, text_as_missing)
    reports = Reports(output_folder)
    steps = [
        lambda: _write_target_reports(assays_df, reports),
        lambda: _write_column_reports(assays_df, reports),
    ]
    if ratings_path:
        steps.append(lambda: export_ratings(read_ratings(spark, ratings_path), reports))
    return run_concurrently(spark, *steps)[0]


def _write_column_reports(assays_df: DataFrame, reports: Reports) -> None:
    profile = TableProfile(assays_df)
    columns = value_columns(assays_df)
    reports.write_csv("statistics", profile.describe(columns))
    reports.write("column_types", profile.column_types())
    reports.write("missing_counts", profile.missing_counts(columns))


def _write_target_reports(assays_df: DataFrame, reports: Reports) -> DataFrame:
    """Write the target reports before and after outlier trimming, and return the top ten descriptors per target."""
    targets_df = select_complete_targets(assays_df)
    top_correlated_df, *_ = run_concurrently(
        assays_df.sparkSession,
        lambda: _write_trimmed_reports(assays_df, targets_df, reports),
        lambda: reports.write(
            "target_histograms", distributions.column_histograms(targets_df, TARGETS)
        ),
        lambda: reports.write(
            "target_densities", distributions.column_densities(targets_df, TARGETS)
        ),
        lambda: reports.write(
            "target_box_stats", distributions.box_stats(targets_df, TARGETS)
        ),
    )
    return top_correlated_df


def _write_trimmed_reports(
    assays_df: DataFrame, untrimmed_df: DataFrame, reports: Reports
) -> DataFrame:
    """Write the post-trim reports. Cutoffs use the checkpointed targets, so only correlations rescan the descriptors."""
    rules = build_outlier_rules(untrimmed_df, EXPLORATORY)
    complete_df = drop_incomplete(assays_df, value_columns(assays_df))
    targets_df, features_df = (
        add_logs(apply_cleaning_rules(df, rules), TARGETS)
        for df in (untrimmed_df, complete_df)
    )
    top_correlated_df, *_ = run_concurrently(
        assays_df.sparkSession,
        lambda: reports.write(
            "top_correlated",
            correlation.top_correlated(descriptor_correlations(features_df)),
        ),
        lambda: reports.write(
            "trimmed_histograms",
            distributions.column_histograms(targets_df, ALL_TARGETS),
        ),
        lambda: reports.write(
            "trimmed_densities", distributions.column_densities(targets_df, ALL_TARGETS)
        ),
        lambda: reports.write(
            "target_correlation_matrix",
            correlation.correlations(targets_df, ALL_TARGETS),
        ),
        lambda: reports.write("label_balance", label_balance(targets_df)),
    )
    return top_correlated_df
