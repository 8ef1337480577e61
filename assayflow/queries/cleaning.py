"""Cleaned tables, labels and derived features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from assayflow.functions.columns import ROW_ID
from assayflow.operators import cleaning, features
from assayflow.operators.labels import add_labels
from assayflow.plans import presets, recipes
from assayflow.plans.exploration import ALL_TARGETS, build_exploratory_table
from assayflow.plans.presets import (
    EXPLORATORY,
    LABEL_RULES,
    STANDARD,
    STRICT,
    CleaningPreset,
)
from assayflow.plans.tasks import TASKS
from assayflow.queries.inputs import read_compounds
from assayflow.runtime import checkpointed
from assayflow.sources.reports import Reports
from assayflow.sources.schema import TARGETS, value_columns


def _added_columns(derived_df: DataFrame, source: DataFrame) -> list[str]:
    source_columns = set(source.columns)
    return [name for name in derived_df.columns if name not in source_columns]


def quantile_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the top 1% of each target sequentially, and return the remaining targets with the three cutoffs."""
    targets_df = cleaning.drop_incomplete(
        read_compounds(spark, data_dir).select(ROW_ID, *TARGETS), TARGETS
    )
    cutoffs = cleaning.compute_trim_cutoffs(targets_df, TARGETS, EXPLORATORY.trim)
    cutoff_columns = {
        f"{target}_cutoff": lit(cutoff).cast("double")
        for target, cutoff in cutoffs.items()
    }
    return cleaning.apply_rules(
        targets_df, cleaning.build_trim_rules(cutoffs)
    ).withColumns(cutoff_columns)


def clean_exploratory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned table for exploratory analysis, and return its raw and log-transformed targets."""
    cleaned_df = build_exploratory_table(read_compounds(spark, data_dir))
    return (
        Reports.of_new_run(spark, "clean_exploratory")
        .write("cleaned", cleaned_df)
        .select(ROW_ID, *ALL_TARGETS)
    )


def _build_cleaned_table(
    spark: SparkSession, data_dir: str, preset: CleaningPreset
) -> DataFrame:
    assays_df = read_compounds(spark, data_dir)
    cleaned_df = Reports.of_new_run(spark, f"clean_{preset.name}").write(
        "cleaned", presets.clean_assays(assays_df, preset)
    )
    return cleaned_df.select(ROW_ID, *TARGETS, *_added_columns(cleaned_df, assays_df))


def clean_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned input table for all modelling tasks, and return its targets and base features."""
    return _build_cleaned_table(spark, data_dir, STANDARD)


def clean_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `clean_standard` but with tighter outlier limits, for models intended only for typical compounds."""
    return _build_cleaned_table(spark, data_dir, STRICT)


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows each rule of the three cleaning presets removes."""
    return presets.compare_presets(read_compounds(spark, data_dir))


def fill_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all compounds with missing target and descriptor values imputed with the column median."""
    assays_df = read_compounds(spark, data_dir)
    columns = value_columns(assays_df)
    return cleaning.fill_with_medians(assays_df.selectExpr(ROW_ID, *columns), columns)


def class_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four binary labels for each compound within the standard limits."""
    cleaned_df = presets.clean_assays(
        read_compounds(spark, data_dir),
        CleaningPreset("labels", STANDARD.limits, base_features=False),
    )
    return add_labels(
        checkpointed(cleaned_df.select(ROW_ID, *TARGETS)), LABEL_RULES
    ).select(ROW_ID, *LABEL_RULES)


def block_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-compound sum and standard deviation of each of the three surface-area descriptor families."""
    assays_df = read_compounds(spark, data_dir)
    derived_df = features.add_block_stats(assays_df, *recipes.SURFACE_FAMILIES)
    return derived_df.select(ROW_ID, *_added_columns(derived_df, assays_df))


def base_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 16 features shared by every task, for all compounds."""
    assays_df = read_compounds(spark, data_dir)
    derived_df = recipes.add_base_features(assays_df)
    return derived_df.select(ROW_ID, *_added_columns(derived_df, assays_df))


def _export_task_table(spark: SparkSession, data_dir: str, task: str) -> DataFrame:
    """Write a task's full table, and return its label and derived features."""
    assays_df = read_compounds(spark, data_dir)
    task_df = Reports.of_new_run(spark, f"recipe_{task}").write(
        "task_table", TASKS[task].table(presets.clean_assays(assays_df))
    )
    return task_df.select(ROW_ID, *_added_columns(task_df, assays_df))


def recipe_ic50_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and derived features for regression on log IC50."""
    return _export_task_table(spark, data_dir, "ic50")


def recipe_cc50_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and derived features for regression on log CC50."""
    return _export_task_table(spark, data_dir, "cc50")


def recipe_si_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and derived features for regression on log SI."""
    return _export_task_table(spark, data_dir, "si")


def recipe_ic50_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and derived features, including fragment flags, for classifying IC50 above its median."""
    return _export_task_table(spark, data_dir, "ic50_median")


def recipe_cc50_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and derived features, including fragment flags, for classifying CC50 above its median."""
    return _export_task_table(spark, data_dir, "cc50_median")


def recipe_si_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and derived features for classifying SI above its median."""
    return _export_task_table(spark, data_dir, "si_median")


def recipe_si_gt8(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and derived features for classifying SI above 8."""
    return _export_task_table(spark, data_dir, "si_gt8")
