"""Run a task on a cleaned table: tune each model, score the test set and write diagnostic reports.

Reports are written to `<output>/<report>/task=<task>/model=<model>`, so a rerun overwrites only its own
partitions, and reading `<output>/<report>` returns a single table covering all tasks and models.
"""

import threading
from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from assayflow.errors import FitError
from assayflow.evaluation import classification, ranking, regression
from assayflow.functions.columns import LABEL, ROW_ID
from assayflow.operators.embedding import MAP_COLUMNS, add_tsne_maps
from assayflow.operators.labels import class_balance
from assayflow.operators.splits import IS_TEST
from assayflow.plans.grids import ModelSpec
from assayflow.plans.presets import STANDARD, CleaningPreset, clean_assays
from assayflow.plans.search import (
    CrossValidation,
    SearchProgress,
    SearchResult,
    to_evaluation_schema,
    cross_validation,
)
from assayflow.plans.tasks import Task
from assayflow.runtime import (
    checkpointed,
    parallel_map,
    run_concurrently,
    create_df_from_rows,
)
from assayflow.sources.reports import Reports
from assayflow.sources.tables import read_assays
from assayflow.stages.preparation import PreparationModel

BY_MODEL = ["model"]

_BEST_SETTING_SCHEMA = "n_train long, n_test long, n_test_positive long, n_settings int, best_params string, cv_score double"
_REGRESSION_SCHEMA = "actual double, predicted double"
_CLASSIFICATION_SCHEMA = "actual_class int, predicted_class int, probability double"


@dataclass(frozen=True)
class ExperimentResult:
    """The grid search result and persisted test predictions for one model on one task."""

    task: Task
    spec: ModelSpec
    search: SearchResult
    n_train: int
    n_test: int
    predictions: DataFrame


def run_task(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    task: Task,
    preset: CleaningPreset = STANDARD,
    tsne: bool = False,
    text_as_missing: bool = False,
) -> DataFrame:
    """Load and clean CSV or Parquet assays, tune and evaluate each model, and return one summary row per model."""
    cleaned_df = clean_assays(read_assays(spark, input_path, text_as_missing), preset)
    summary_df, _ = run_experiments(cleaned_df, task, Reports(output_folder), tsne)
    return summary_df


def run_experiments(
    cleaned_df: DataFrame,
    task: Task,
    reports: Reports,
    tsne: bool = False,
    on_finished: Callable[[ExperimentResult], None] = lambda result: None,
    progress_factory: Callable[
        [Task, ModelSpec], SearchProgress
    ] = lambda task, spec: SearchProgress(),
) -> tuple[DataFrame, list[ExperimentResult]]:
    """Tune the task's models in parallel on a shared split and return the summary and per-model results.

    Regression errors are on the ln(1 + target) scale. Classification predictions include embedding
    coordinates from PCA, or from t-SNE if `tsne` is set. `on_finished` is called for each model after its
    predictions are written. The last call is deferred until all diagnostics are written, so it signals that
    no writes are pending. `progress_factory` lets each search resume from recorded scores.
    """
    spark, reports = cleaned_df.sparkSession, reports.keyed(task=task.name)
    completed: list[ExperimentResult] = []
    completion_lock, n_test_positive = threading.Lock(), None

    with cross_validation(
        task.packed(cleaned_df),
        task.models,
        task.is_classification,
        task.feature_scorer,
    ) as cv:
        if task.is_classification:
            reports.write(
                "class_balance", class_balance(cv.rows, [LABEL]).drop("label_name")
            )
            embeddings_df = checkpointed(_compute_embeddings(cv, tsne))
            n_test_positive = embeddings_df.where(col(LABEL) == 1).count()

        def run_experiment(spec: ModelSpec) -> ExperimentResult:
            model_reports = reports.keyed(model=spec.name)
            search = cv.search(spec, progress=progress_factory(task, spec))
            scored_df = to_evaluation_schema(
                cv.test_predictions(search), task.is_classification
            )
            if task.is_classification:
                scored_df = scored_df.join(embeddings_df.drop(LABEL), ROW_ID)
            else:
                scored_df = regression.with_residuals(scored_df)
            best_row = (
                cv.n_train,
                cv.n_test,
                n_test_positive,
                len(search.settings),
                search.best_params,
                search.best_score,
            )
            model_reports.write(
                "best_setting",
                create_df_from_rows(spark, [best_row], _BEST_SETTING_SCHEMA),
            )
            model_reports.write("fold_scores", search.fold_table(spark))
            predictions_df = model_reports.write(f"{task.kind}_predictions", scored_df)
            result = ExperimentResult(
                task, spec, search, cv.n_train, cv.n_test, predictions_df
            )
            with completion_lock:
                completed.append(result)
                if len(completed) < len(task.models):
                    on_finished(result)
            return result

        results = parallel_map(spark, run_experiment, task.models, len(task.models))

    if task.is_classification:
        summary_df = _write_classification_diagnostics(spark, reports)
    else:
        summary_df = _write_regression_diagnostics(spark, reports)
    saved_summary_df = reports.write(f"{task.kind}_summary", summary_df, BY_MODEL)
    on_finished(completed[-1])
    return (
        saved_summary_df.where(col("model").isin([spec.name for spec in task.models])),
        results,
    )


def _write_regression_diagnostics(spark: SparkSession, reports: Reports) -> DataFrame:
    """Write diagnostics for all of a task's regressors from their saved predictions and return the summary."""
    scored_df = reports.read(
        spark, "regression_predictions", f"model string, {_REGRESSION_SCHEMA}"
    )
    run_concurrently(
        spark,
        lambda: reports.write(
            "residual_histogram",
            regression.residual_histogram(scored_df, BY_MODEL),
            BY_MODEL,
        ),
        lambda: reports.write(
            "residual_density",
            regression.residual_density(scored_df, BY_MODEL),
            BY_MODEL,
        ),
    )
    best_df = reports.read(
        spark, "best_setting", f"model string, {_BEST_SETTING_SCHEMA}"
    ).withColumnRenamed("cv_score", "cv_r2")
    return best_df.join(
        regression.regression_metrics(scored_df, BY_MODEL), BY_MODEL, "left"
    ).drop("n", "n_test_positive")


def _write_classification_diagnostics(
    spark: SparkSession, reports: Reports
) -> DataFrame:
    """Write diagnostics for all of a task's classifiers from their saved predictions and return the summary."""
    scored_df = reports.read(
        spark, "classification_predictions", f"model string, {_CLASSIFICATION_SCHEMA}"
    )
    thresholds_df = checkpointed(ranking.exact_thresholds(scored_df, BY_MODEL))
    per_class_df, *_ = run_concurrently(
        spark,
        lambda: reports.write(
            "class_report", classification.class_report(scored_df, BY_MODEL), BY_MODEL
        ),
        lambda: reports.write(
            "confusion_matrix",
            classification.confusion_matrix(scored_df, BY_MODEL),
            BY_MODEL,
        ),
        lambda: reports.write(
            "roc_curve", ranking.roc_curve(thresholds_df, BY_MODEL), BY_MODEL
        ),
        lambda: reports.write(
            "precision_recall_curve",
            ranking.precision_recall_curve(thresholds_df, BY_MODEL),
            BY_MODEL,
        ),
    )
    metrics_df = per_class_df.groupBy(*BY_MODEL, "accuracy").agg(
        expr("max(if(entry = '1', f1, 0D)) AS f1")
    )
    auc_df = ranking.ranking_metrics(thresholds_df, BY_MODEL).drop("n", "n_positive")
    best_df = reports.read(
        spark, "best_setting", f"model string, {_BEST_SETTING_SCHEMA}"
    )
    return (
        best_df.withColumnRenamed("cv_score", "cv_accuracy")
        .join(metrics_df, BY_MODEL, "left")
        .join(auc_df, BY_MODEL, "left")
    )


def _compute_embeddings(cv: CrossValidation, tsne: bool) -> DataFrame:
    """Return each test row's label and its 2-D and 3-D embeddings, using the default feature selection."""
    test_df = cv.rows.where(IS_TEST)
    component_cols = []
    with suppress(FitError):
        projection = cv.profiles[None].projection()
        preprocessor = PreparationModel.of(
            projection if tsne else projection.leading(3), cv.features
        )
        test_df, component_cols = (
            preprocessor.transform_packed(test_df, cv.features),
            preprocessor.outputs(),
        )
    if tsne and component_cols:
        return add_tsne_maps(checkpointed(test_df), component_cols).select(
            ROW_ID, LABEL, *MAP_COLUMNS
        )
    x, y, z = [*component_cols, "0D", "0D", "0D"][:3]
    return test_df.selectExpr(
        ROW_ID,
        LABEL,
        *(f"{axis} AS {name}" for axis, name in zip((x, y, x, y, z), MAP_COLUMNS)),
    )
