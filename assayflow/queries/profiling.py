"""Data profiling queries: schemas, missing values, distributions and correlations."""

from pyspark.sql import DataFrame, SparkSession

from assayflow.operators import correlation, distributions, quantiles
from assayflow.operators.profiling import TableProfile
from assayflow.plans import exploration
from assayflow.queries.inputs import read_compounds
from assayflow.runtime import new_run_folder
from assayflow.sources.export_lines import profile_fields
from assayflow.sources.reports import Reports
from assayflow.sources.schema import TARGETS, value_columns
from assayflow.sources.tables import read_table, table_path


def exploratory_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every exploratory report, and return the ten descriptors most correlated with each target."""
    return exploration.run_exploration(
        spark,
        table_path(data_dir, "compounds"),
        new_run_folder(spark, "exploratory_analysis"),
        table_path(data_dir, "feature_applicability"),
    )


def csv_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred type and non-missing count of each field in the raw CSV exports."""
    return profile_fields(read_table(spark, data_dir, "export_lines"))


def applicability_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature group ratings as an indexed CSV report and read it back."""
    ratings = read_table(spark, data_dir, "feature_applicability")
    return exploration.export_ratings(
        ratings, Reports.of_new_run(spark, "applicability_export")
    )


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and non-missing count of each column in the compound table."""
    return TableProfile(read_compounds(spark, data_dir)).column_types()


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute descriptive statistics for every raw target and descriptor and save them as a CSV report."""
    assays = read_compounds(spark, data_dir)
    statistics = TableProfile(assays).describe(value_columns(assays))
    return Reports.of_new_run(spark, "describe_columns").write_csv(
        "statistics", statistics
    )


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each column's quartiles and 99th-percentile trimming cutoff, with a relative rank error of 0.001."""
    assays = read_compounds(spark, data_dir)
    return quantiles.approximate_percentiles(
        assays, value_columns(assays), percents=(25, 50, 75, 99)
    )


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the targets and descriptors that have missing values by descending missing count."""
    assays = read_compounds(spark, data_dir)
    return TableProfile(assays).missing_counts(value_columns(assays))


def column_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram for every target and descriptor."""
    assays = read_compounds(spark, data_dir)
    return distributions.column_histograms(assays, value_columns(assays))


def _load_complete_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return exploration.select_complete_targets(read_compounds(spark, data_dir))


def target_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates for the three targets, scaled to overlay their histograms."""
    return distributions.column_densities(
        _load_complete_targets(spark, data_dir), TARGETS
    )


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot quartiles, whiskers and outlier counts for the three targets."""
    return distributions.box_stats(_load_complete_targets(spark, data_dir), TARGETS)


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target values that fall outside the box plot whiskers."""
    return distributions.box_outliers(_load_complete_targets(spark, data_dir), TARGETS)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of all targets and descriptors using pairwise-complete rows."""
    assays = read_compounds(spark, data_dir)
    return correlation.correlations(assays, value_columns(assays))


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each descriptor's correlation with the trimmed targets and their log transforms."""
    return exploration.descriptor_correlations(
        exploration.build_exploratory_table(read_compounds(spark, data_dir))
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per class for each of the four labels after exploratory cleaning."""
    return exploration.label_balance(
        exploration.build_exploratory_table(_load_complete_targets(spark, data_dir))
    )
