"""The command line: `python -m assayflow <job> ...`. Spark settings come from spark-submit or its defaults."""

import argparse
import json
import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from assayflow.errors import InputError
from assayflow.functions.columns import ROW_ID
from assayflow.learners.knn import NearestNeighbours
from assayflow.operators.pivots import MINKOWSKI_POWERS
from assayflow.operators.wide_tables import WideTable
from assayflow.plans import screening
from assayflow.plans.experiment import run_task
from assayflow.plans.exploration import run_exploration
from assayflow.plans.export_training import train_on_exports
from assayflow.plans.grids import ModelSpec
from assayflow.plans.paths import compute_regularisation_paths
from assayflow.plans.presets import PRESETS, STANDARD, clean_assays
from assayflow.plans.similarity import nearest_rows
from assayflow.plans.sweep import MODES, SWEEP_TASKS, run_search, run_sweep
from assayflow.plans.tasks import TASKS, Task
from assayflow.plans.tuned_screening import screen_with_winners
from assayflow.plans.wide_features import (
    compute_principal_components,
    find_correlated_pairs,
)
from assayflow.queries.catalog import REPORTS
from assayflow.runtime import build_session
from assayflow.sources.csv_files import load_csv_files
from assayflow.sources.ingest import ingest_exports
from assayflow.sources.reports import Reports
from assayflow.sources.schema import feature_columns
from assayflow.sources.tables import validate_schema, read_assays, read_candidates
from assayflow.streaming import candidates, exports, monitoring
from assayflow.streaming.runner import read_parquet_stream

MAX_DISPLAY_ROWS = 60

# Job name -> (job function, input schema). A schema of None is inferred from the existing files.
STREAMING_JOBS = {
    "clean-exports": (exports.clean_exports, exports.EXPORT_LINE_SCHEMA),
    "descriptor-profile": (candidates.profile_descriptors, None),
    "regression-errors": (
        monitoring.track_regression_errors,
        monitoring.REGRESSION_SCORE_SCHEMA,
    ),
    "confusion-counts": (
        monitoring.track_confusion_counts,
        monitoring.CLASSIFIER_SCORE_SCHEMA,
    ),
}


def configure_tasks(tasks: Sequence[Task], options: argparse.Namespace) -> list[Task]:
    """Apply the CLI model and grid options to the tasks, dropping any task left without models."""
    known_models = {spec.name for task in tasks for spec in task.models}
    if unknown_models := {*options.models, *options.grid} - known_models:
        raise ValueError(
            f"unknown models {', '.join(sorted(unknown_models))}; choose from {', '.join(sorted(known_models))}"
        )

    def configure_model(spec: ModelSpec) -> ModelSpec:
        if isinstance(spec.learner, NearestNeighbours):
            spec = replace(spec, learner=NearestNeighbours(options.recall))
        return spec.narrowed(**options.grid.get(spec.name, {}))

    def configure_task(task: Task) -> Task:
        specs = (task.quick() if options.quick else task).models
        return replace(
            task,
            models=[
                configure_model(spec)
                for spec in specs
                if spec.name in (options.models or known_models)
            ],
        )

    return [task for task in map(configure_task, tasks) if task.models]


def _run_explore(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    top_features = run_exploration(
        spark, options.input, options.output, options.ratings, options.text_as_missing
    )
    return top_features.orderBy("target", "place")


def _run_task(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    (task,), preset = options.tasks, PRESETS[options.cleaning]
    summary = run_task(
        spark,
        options.input,
        options.output,
        task,
        preset,
        options.tsne,
        options.text_as_missing,
    )
    return summary.orderBy("model")


def _run_sweep(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    preset = PRESETS[options.cleaning]
    results = run_sweep(
        spark,
        options.mode,
        options.input,
        options.output,
        options.tasks,
        preset,
        options.text_as_missing,
    )
    return results.orderBy("task", "model")


def _search(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    preset = PRESETS[options.cleaning]
    scores = run_search(
        spark,
        options.input,
        options.output,
        options.tasks,
        preset,
        options.text_as_missing,
    )
    return (
        Reports(options.output)
        .write("all_scores", scores)
        .where("is_best")
        .orderBy("task", "model", "fold")
    )


def _run_train_exports(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    results = train_on_exports(
        spark, options.input, options.output, *options.tasks, PRESETS[options.cleaning]
    )
    return (
        results.groupBy("model", "role", "best_params").count().orderBy("model", "role")
    )


def _run_weight_paths(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    cleaned = clean_assays(read_assays(spark, options.input, options.text_as_missing))
    task = TASKS[options.name]
    paths = compute_regularisation_paths(
        cleaned, task, "logistic" if task.is_classification else "svr", options.c
    )
    return Reports(options.output).keyed(task=task.name).write("weight_paths", paths)


def _run_neighbours(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    train_df = validate_schema(spark.read.parquet(options.input), [ROW_ID])
    query_df = validate_schema(
        spark.read.parquet(options.queries), [ROW_ID, *feature_columns(train_df)]
    )
    neighbours = nearest_rows(
        train_df, query_df, feature_columns(train_df), options.count, [options.metric]
    )
    return Reports(options.output).write("neighbours", neighbours)


def _read_wide_table(spark: SparkSession, path: str) -> WideTable:
    df = validate_schema(spark.read.parquet(path), required=())
    return WideTable.of(df, feature_columns(df))


def _run_correlate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return find_correlated_pairs(
        _read_wide_table(spark, options.input), options.output, options.threshold
    )


def _run_compress(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    loadings = compute_principal_components(
        _read_wide_table(spark, options.input), options.output, options.components
    )
    return (
        loadings.select("component", "explained", "share")
        .distinct()
        .orderBy("component")
    )


def _run_load_csv(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return (
        load_csv_files(spark, options.input, options.output, options.text)
        .groupBy("file_name")
        .count()
    )


def _run_train_screening(spark: SparkSession, options: argparse.Namespace) -> None:
    screening.save_screening_models(
        read_assays(spark, options.input, options.text_as_missing), options.output
    )


def _run_screen(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    predictions = screening.score_candidates(
        read_candidates(spark, options.input), options.model_folder
    )
    return Reports(options.output).write("predictions", predictions)


def _run_screen_best(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    paths = (options.input, options.candidates, options.output)
    preset = PRESETS[options.cleaning]
    return screen_with_winners(
        spark, *paths, options.tasks, preset, options.text_as_missing
    )


def _run_ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return (
        ingest_exports(spark, options.input, options.output, options.strict)
        .groupBy("status")
        .count()
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job, schema = STREAMING_JOBS[options.name]
    stream_df = read_parquet_stream(
        spark, options.input, schema, options.files_per_batch
    )
    return job(stream_df, options.output, options.interval).result()


def _run_stream_scores(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    stream_df = read_parquet_stream(
        spark, options.input, files_per_batch=options.files_per_batch
    )
    job = candidates.score_submissions(
        stream_df,
        lambda: read_assays(spark, options.assays),
        options.output,
        options.interval,
    )
    return job.result()


def _run_report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return Reports(options.output).write(
        options.name, REPORTS[options.name](spark, options.data)
    )


def build_parser() -> argparse.ArgumentParser:
    assay_args = argparse.ArgumentParser(add_help=False)
    assay_args.add_argument(
        "--input", required=True, help="assays as a CSV or Parquet file or folder"
    )
    assay_args.add_argument(
        "--text-as-missing",
        action="store_true",
        help="accept text in numeric CSV columns as gaps",
    )

    tuning_args = argparse.ArgumentParser(add_help=False)
    tuning_args.add_argument("--cleaning", choices=PRESETS, default=STANDARD.name)
    tuning_args.add_argument(
        "--models", nargs="+", default=[], metavar="MODEL", help="run only these models"
    )
    tuning_args.add_argument(
        "--quick",
        action="store_true",
        help="use narrowed grids instead of the full ones",
    )
    tuning_args.add_argument(
        "--grid",
        type=json.loads,
        default={},
        help='values by model, as {"ridge": {"alpha": [1, 10]}}',
    )
    tuning_args.add_argument(
        "--recall",
        type=float,
        default=1.0,
        help="below 1, knn may miss some true neighbours",
    )

    feature_args = argparse.ArgumentParser(add_help=False)
    feature_args.add_argument(
        "--input",
        required=True,
        help="a Parquet table; all but ids and targets are features",
    )

    stream_args = argparse.ArgumentParser(add_help=False)
    stream_args.add_argument(
        "--input", required=True, help="a folder in which Parquet files arrive"
    )
    stream_args.add_argument(
        "--interval", help='keep polling, as "1 minute"; by default stop when caught up'
    )
    stream_args.add_argument("--files-per-batch", type=int)

    parser = argparse.ArgumentParser(prog="assayflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, dest="job")

    def add_job(
        name: str, handler, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        job = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        job.add_argument(
            "--output", required=True, help="a folder that all executors can reach"
        )
        job.set_defaults(run=handler)
        return job

    job = add_job(
        "explore",
        _run_explore,
        "profile the assays and write the exploratory reports",
        assay_args,
    )
    job.add_argument("--ratings", help="ratings of feature groups, as CSV or Parquet")
    job = add_job(
        "task",
        _run_task,
        "tune and report the models of one task",
        assay_args,
        tuning_args,
    )
    job.add_argument("name", choices=TASKS)
    job.add_argument(
        "--tsne",
        action="store_true",
        help="map classified rows by t-SNE, not principal components",
    )
    job = add_job(
        "sweep",
        _run_sweep,
        "run every model on every task, resuming after a stop",
        assay_args,
        tuning_args,
    )
    job.add_argument("mode", choices=MODES)
    job = add_job(
        "search",
        _search,
        "run a sweep and list every setting's score on every fold",
        assay_args,
        tuning_args,
    )
    job.add_argument("mode", choices=MODES)
    job = add_job(
        "train-exports",
        _run_train_exports,
        "ingest raw CSV exports and tune one task's models on them",
        tuning_args,
    )
    job.add_argument("name", choices=TASKS)
    job.add_argument(
        "--input", required=True, help="a folder of CSV files, each with its own header"
    )
    job = add_job(
        "paths",
        _run_weight_paths,
        "trace the weights of a task's linear model along penalty strengths",
        assay_args,
    )
    job.add_argument("name", choices=TASKS)
    job.add_argument(
        "--c",
        type=float,
        nargs="+",
        default=[0.01, 0.1, 1, 10],
        help="the larger, the less penalty",
    )
    job = add_job(
        "neighbours",
        _run_neighbours,
        "find exactly the nearest rows of a table for each query row",
        feature_args,
    )
    job.add_argument(
        "--queries",
        required=True,
        help="a Parquet table with row_id and the same features",
    )
    job.add_argument("--count", type=int, default=9)
    job.add_argument("--metric", choices=MINKOWSKI_POWERS, default="euclidean")
    job = add_job(
        "correlate",
        _run_correlate,
        "correlate thousands of features and list the near duplicates",
        feature_args,
    )
    job.add_argument("--threshold", type=float, default=0.95)
    job = add_job(
        "compress",
        _run_compress,
        "score rows on the leading components of thousands of features",
        feature_args,
    )
    job.add_argument("--components", type=int, default=10)
    job = add_job(
        "load-csv",
        _run_load_csv,
        "load any CSV files, whose quoted fields may span lines, as a typed table",
    )
    job.add_argument(
        "--input",
        required=True,
        help="a CSV file or a folder of them, each with a header",
    )
    job.add_argument(
        "--text",
        nargs="+",
        default=[],
        metavar="COLUMN",
        help="keep these columns as text",
    )
    add_job(
        "train-screening",
        _run_train_screening,
        "save models for scoring unmeasured compounds",
        assay_args,
    )
    job = add_job(
        "screen",
        _run_screen,
        "predict activity, toxicity and selectivity of unmeasured compounds",
    )
    job.add_argument(
        "--input", required=True, help="candidates as a Parquet file or folder"
    )
    job.add_argument(
        "--model-folder", required=True, help="the output of train-screening"
    )
    job = add_job(
        "screen-best",
        _run_screen_best,
        "tune all models and score candidates with the winners",
        assay_args,
        tuning_args,
    )
    job.add_argument(
        "names",
        nargs="+",
        choices=TASKS,
        metavar="task",
        help=f"any of {', '.join(TASKS)}",
    )
    job.add_argument(
        "--candidates", required=True, help="candidates as a Parquet file or folder"
    )
    job = add_job(
        "ingest",
        _run_ingest,
        "load raw CSV exports into one table, setting bad lines aside",
    )
    job.add_argument(
        "--input", required=True, help="a folder of CSV files, each with its own header"
    )
    job.add_argument(
        "--strict", action="store_true", help="load nothing if any line is bad"
    )
    job = add_job(
        "stream", _stream, "run a streaming job, resuming after a stop", stream_args
    )
    job.add_argument("name", choices=STREAMING_JOBS)
    job = add_job(
        "stream-scores",
        _run_stream_scores,
        "predict the activity of compounds as they arrive",
        stream_args,
    )
    job.add_argument(
        "--assays", required=True, help="the assays to train on at the first start"
    )
    job = add_job("report", _run_report, "store one of the ready-made reports")
    job.add_argument(
        "name", choices=REPORTS, metavar="name", help=f"one of {', '.join(REPORTS)}"
    )
    job.add_argument(
        "--data",
        required=True,
        help="a folder with the report's tables, each as <table>.parquet",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and show the first rows of its result. Options are validated before Spark starts."""
    parser = build_parser()
    options = parser.parse_args(argv)
    try:
        if options.job in ("task", "train-exports"):
            options.tasks = configure_tasks([TASKS[options.name]], options)
        elif options.job == "screen-best":
            options.tasks = configure_tasks(
                [TASKS[name] for name in dict.fromkeys(options.names)], options
            )
        elif options.job in ("sweep", "search"):
            options.tasks = configure_tasks(
                [task for task in SWEEP_TASKS if options.mode in (task.kind, "all")],
                options,
            )
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        result = options.run(
            SparkSession.getActiveSession() or build_session(), options
        )
    except InputError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
