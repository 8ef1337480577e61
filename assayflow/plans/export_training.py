"""Train and tune models from a folder of raw CSV exports. Row IDs and the train/test split depend only on the files."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from assayflow.functions.columns import LABEL, ROW_ID
from assayflow.operators.splits import IS_TEST, split_holdout
from assayflow.plans.experiment import ExperimentResult, run_experiments
from assayflow.plans.presets import STANDARD, CleaningPreset, clean_assays
from assayflow.plans.tasks import Task
from assayflow.sources.ingest import ingest_exports
from assayflow.sources.reports import Reports


def train_on_exports(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    task: Task,
    preset: CleaningPreset = STANDARD,
) -> DataFrame:
    """Ingest the exports, tune the task's models, and return each loaded record's split assignment and predictions.

    Returns one row per model and record, with `row_id`, `file_name`, `role` (train, test, or dropped if filtered out
    or unlabelled), the `actual` label and `model`. `best_params` and `predicted` are populated for test rows only.
    Writes the `ingest_exports` tables, the task's reports and the `roles` table to the output folder.
    """
    ingest_exports(spark, input_folder, output_folder)
    reports = Reports(output_folder)
    assays_df = spark.read.parquet(reports.path("assays"))
    cleaned_df = reports.write(
        "cleaned", clean_assays(assays_df.drop("file_name"), preset)
    )
    _, results = run_experiments(cleaned_df, task, reports)

    split_df = split_holdout(task.packed(cleaned_df).rows.select(ROW_ID, LABEL))
    role_expr = f"CASE {IS_TEST} WHEN true THEN 'test' WHEN false THEN 'train' ELSE 'dropped' END AS role"
    roles_df = assays_df.select(ROW_ID, "file_name").join(split_df, ROW_ID, "left")
    roles_df = roles_df.selectExpr(ROW_ID, "file_name", role_expr, f"{LABEL} AS actual")
    roles_df = reports.keyed(task=task.name).write("roles", roles_df)

    def join_predictions(result: ExperimentResult) -> DataFrame:
        predicted_col = col(
            "probability" if task.is_classification else "predicted"
        ).alias("predicted")
        best_params_col = (
            lit(result.search.best_params).cast("string").alias("best_params")
        )
        predictions_df = result.predictions.select(
            ROW_ID, best_params_col, predicted_col
        )
        return roles_df.withColumn("model", lit(result.spec.name)).join(
            predictions_df, ROW_ID, "left"
        )

    return reduce(DataFrame.union, map(join_predictions, results))
