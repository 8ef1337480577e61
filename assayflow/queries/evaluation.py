"""Metrics and diagnostics for every logged model run."""

from pyspark.sql import DataFrame, SparkSession

from assayflow.evaluation import classification, ranking, regression
from assayflow.evaluation.leaderboard import build_leaderboard
from assayflow.plans.tasks import REGRESSION_TASKS
from assayflow.runtime import checkpointed
from assayflow.sources.reports import Reports
from assayflow.sources.tables import read_table

BY_RUN = ["run_id"]


def _read_regression_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "regression_scores").select(
        "run_id", "sample_id", "actual", "predicted"
    )


def _read_classifier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "classifier_scores")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return MAE, MSE, RMSE and R-squared for each regression run, on the log scale."""
    return regression.regression_metrics(
        _read_regression_scores(spark, data_dir), BY_RUN
    )


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points for each run's residual and actual-vs-predicted plots."""
    return regression.residual_points(_read_regression_scores(spark, data_dir), BY_RUN)


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 30-bin histogram of residuals for each regression run."""
    return regression.residual_histogram(
        _read_regression_scores(spark, data_dir), BY_RUN
    )


def residual_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a density curve of residuals for each regression run."""
    return regression.residual_density(_read_regression_scores(spark, data_dir), BY_RUN)


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class precision, recall, F1 and support for each classifier run, with averages and accuracy."""
    return classification.class_report(_read_classifier_scores(spark, data_dir), BY_RUN)


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix for each classifier run."""
    return classification.confusion_matrix(
        _read_classifier_scores(spark, data_dir), BY_RUN
    )


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ROC curve for each classifier run, without redundant points."""
    return ranking.roc_curve(
        ranking.exact_thresholds(_read_classifier_scores(spark, data_dir), BY_RUN),
        BY_RUN,
    )


def precision_recall_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the precision-recall curve for each classifier run."""
    return ranking.precision_recall_curve(
        ranking.exact_thresholds(_read_classifier_scores(spark, data_dir), BY_RUN),
        BY_RUN,
    )


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact ROC AUC and average precision for each classifier run."""
    return ranking.ranking_metrics(
        ranking.exact_thresholds(_read_classifier_scores(spark, data_dir), BY_RUN),
        BY_RUN,
    )


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC AUC and average precision to within 0.005, and write their bounded-size curves for plotting."""
    thresholds_df = checkpointed(
        ranking.approx_thresholds(_read_classifier_scores(spark, data_dir), BY_RUN)
    )
    reports = Reports.of_new_run(spark, "approx_ranking_metrics")
    reports.write("roc_curve", ranking.roc_curve(thresholds_df, BY_RUN))
    reports.write(
        "precision_recall_curve", ranking.precision_recall_curve(thresholds_df, BY_RUN)
    )
    return ranking.ranking_metrics(thresholds_df, BY_RUN)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all logged runs by test score within each task."""
    runs_df = read_table(spark, data_dir, "model_runs")
    regression_tasks = [task.name for task in REGRESSION_TASKS]
    return build_leaderboard(
        runs_df,
        _read_regression_scores(spark, data_dir),
        _read_classifier_scores(spark, data_dir),
        regression_tasks,
    )
