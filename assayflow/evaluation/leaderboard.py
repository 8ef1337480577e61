"""Rank logged training runs within each task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from assayflow.evaluation.classification import confusion_counts
from assayflow.evaluation.regression import regression_metrics


def build_leaderboard(
    runs: DataFrame,
    regression_scores: DataFrame,
    classifier_scores: DataFrame,
    regression_tasks: Sequence[str],
) -> DataFrame:
    """Rank runs by test score within each task, returning (run_id, task, model_name, n, score, place).

    The score is R-squared for `regression_tasks` and accuracy otherwise. Ties at nine decimal places are
    broken by run ID, and runs without a score rank last. Prediction logs are aggregated before the join.
    """
    r2_df = regression_metrics(regression_scores, ["run_id"]).selectExpr(
        "run_id", "true AS is_regression", "n", "r2 AS score"
    )
    accuracy_df = confusion_counts(classifier_scores, ["run_id"]).selectExpr(
        "run_id", "false", "tp + fn + fp + tn", "accuracy"
    )
    rank_window = Window.partitionBy("task").orderBy(
        F.round("score", 9).desc_nulls_last(), "run_id"
    )
    return (
        runs.withColumn("is_regression", col("task").isin(list(regression_tasks)))
        .join(r2_df.union(accuracy_df), ["run_id", "is_regression"], "left")
        .fillna(0, subset=["n"])
        .select(
            "run_id",
            "task",
            "model_name",
            "n",
            "score",
            row_number().over(rank_window).alias("place"),
        )
    )
