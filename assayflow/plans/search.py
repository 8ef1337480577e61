"""Cross-validated grid search that refits preprocessing on the training rows of each fold.

MLlib's `CrossValidator` would run the whole pipeline once per parameter setting and fold: 9,100 times for one
classification task. Here the rows are profiled once for all folds, and one more scan caches their component
scores for every fold and number of selected features. Learners then fit on that narrow table.
"""

import itertools
import json
import logging
import math
import re
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.errors import (
    ArithmeticException,
    IllegalArgumentException,
    PythonException,
    SparkRuntimeException,
)
from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, expr

from assayflow.errors import FitError, InputError
from assayflow.evaluation.classification import predict_class, confusion_counts
from assayflow.evaluation.regression import regression_metrics
from assayflow.functions import numeric
from assayflow.functions.columns import LABEL, ROW_ID, quoted
from assayflow.functions.matrices import to_list_array, to_matrix, to_vector
from assayflow.learners.base import (
    EXAMPLE_SCHEMA,
    MAX_BATCH_BYTES,
    PREDICTION_SCHEMA,
    Learner,
    Predictor,
    Hyperparameters,
    Trial,
    group_by_key,
)
from assayflow.operators.batches import map_batches
from assayflow.operators.splits import (
    FOLD,
    NUM_FOLDS,
    IS_TEST,
    assign_holdout_and_folds,
)
from assayflow.plans.grids import PREPROCESSING_GRID, ModelSpec
from assayflow.runtime import (
    ResourceBudget,
    cached,
    checkpointed,
    parallel_map,
    choose_partition_count,
    short_lived_tables,
    shuffle_cleanup,
    create_df_from_rows,
    wide_plan_settings,
)
from assayflow.sources.schema import feature_columns
from assayflow.stages.columnwise import DEFAULT_NUM_FEATURES, ColumnDropModel
from assayflow.stages.preparation import (
    FEATURES_COL,
    PackedTable,
    Projection,
    Scorer,
    TrainingProfile,
    profile_training_sets,
)

logger = logging.getLogger(__name__)

FITS_PER_BATCH = 10
# Each running fit holds query plans, aggregates and cached rows, so this limit is shared by all searches in a process.
MAX_CONCURRENT_FITS = 6
# Disk budget shared by all searches. Two full batches keep the cores busy: one executes while the other is planned.
DISK_BUDGET_BYTES = 2 * MAX_BATCH_BYTES

# Grids up to this size refit every setting during the cross-validation scans, which is faster than a separate refit.
SMALL_GRID_THRESHOLD = 2

# If at most this many features are needed, prune the feature array before sending it for projection.
SMALL_FEATURE_THRESHOLD = 64

# Round mean scores so that equal accuracies tie regardless of how they are distributed across folds.
SCORE_DECIMALS = 12

_fit_semaphore = threading.BoundedSemaphore(MAX_CONCURRENT_FITS)
_disk_budget = ResourceBudget(DISK_BUDGET_BYTES)


def is_deterministic_fit_error(error: Exception) -> bool:
    """Return whether an error is caused by invalid parameters or a numeric failure, and so would recur on retry.

    Any other error, such as a task running out of memory or a lost cluster, must abort the search to keep scores
    reproducible.
    """
    if isinstance(error, PythonException):
        error_types = re.findall(
            r"^(?:\w+\.)*(\w+(?:Error|Exception))\b", str(error), re.MULTILINE
        )
        return error_types[-1:] in (
            ["FitError"],
            ["LinAlgError"],
            ["FloatingPointError"],
            ["ZeroDivisionError"],
        )
    if isinstance(error, SparkRuntimeException):
        # MLlib raises this condition for labels and values that an estimator does not support.
        return error.getCondition() == "USER_RAISED_EXCEPTION"
    return isinstance(
        error,
        ValueError | ArithmeticError | IllegalArgumentException | ArithmeticException,
    )


@dataclass(frozen=True)
class TunedModel:
    """Optional custom `stages`, preprocessing and a model, fitted together on the full training set."""

    features: Sequence[str]
    projection: Projection
    trial: Trial
    predictor: Predictor
    stages: PipelineModel | None = None

    def predict(
        self, df: DataFrame, key: str = ROW_ID, label: str | None = None
    ) -> DataFrame:
        """Return (key, prediction) for any DataFrame with the task's features and an integer key.

        Rows that share a key must be exact duplicates, and are deduplicated. The `label` column, if given, is
        passed through.
        """
        packed_df = (self.stages.transform(df) if self.stages else df).selectExpr(
            f"bigint({key}) AS {ROW_ID}",
            f"double({quoted(label) if label else 'NULL'}) AS {LABEL}",
            f"0 AS {FOLD}",
            f"{numeric.packed(self.features)} AS {FEATURES_COL}",
        )
        view = _View(self.trial.view, None, self.projection)
        predictions = self.predictor.predict(
            _build_examples(packed_df.distinct(), [view])
        )
        return predictions.select(
            col(ROW_ID).alias(key), *([LABEL] if label else []), "prediction"
        )


class FoldScore(NamedTuple):
    """The score of the setting at grid index `position` on a fold of `n_rows` rows; None if the fit failed."""

    position: int
    fold: int
    n_rows: int
    score: float | None


class SearchProgress(NamedTuple):
    """Resume state: the scores `known` from an earlier search, and a callback to `record` new ones as they arrive."""

    known: Sequence[FoldScore] = ()
    record: Callable[[Sequence[FoldScore]], None] | None = None


@dataclass(frozen=True)
class SearchResult:
    """Scores per setting and fold (None for failed fits), and the refitted best model, if any.

    If the model has custom stages, `fold_stages` holds the fitted stages per setting and fold.
    """

    settings: Sequence[Hyperparameters]
    fold_scores: Sequence[Sequence[float | None]]
    model: TunedModel | None = None
    fold_stages: Sequence[Sequence[PipelineModel | None]] = ()

    @classmethod
    def of(
        cls,
        settings: Sequence[Hyperparameters],
        scores: Iterable[FoldScore],
        folds: Sequence[int],
    ) -> "SearchResult":
        score_lookup = {(entry.position, entry.fold): entry.score for entry in scores}
        return cls(
            settings,
            [
                [score_lookup.get((i, fold)) for fold in folds]
                for i in range(len(settings))
            ],
        )

    @cached_property
    def mean_scores(self) -> list[float | None]:
        return [
            (
                None
                if None in scores
                else round(math.fsum(scores) / len(scores), SCORE_DECIMALS)
            )
            for scores in self.fold_scores
        ]

    @cached_property
    def best(self) -> int | None:
        """The index of the setting with the highest mean score. Ties resolve to the lowest index."""
        valid_scores = {
            i: score for i, score in enumerate(self.mean_scores) if score is not None
        }
        return max(valid_scores, key=valid_scores.get, default=None)

    @property
    def best_score(self) -> float | None:
        return None if self.best is None else self.mean_scores[self.best]

    @property
    def best_setting(self) -> Hyperparameters | None:
        return None if self.best is None else self.settings[self.best]

    @property
    def best_params(self) -> str | None:
        """The best setting as a JSON object."""
        return None if self.best is None else json.dumps(self.best_setting)

    def fold_table(self, spark: SparkSession) -> DataFrame:
        """Return (setting, params, fold, score) for each setting and fold, with settings numbered from 1."""
        rows = [
            (i + 1, json.dumps(setting), fold, score)
            for i, setting in enumerate(self.settings)
            for fold, score in enumerate(self.fold_scores[i])
        ]
        return create_df_from_rows(
            spark, rows, "setting int, params string, fold int, score double"
        )


@dataclass(frozen=True)
class _View:
    """A projection to component scores, fitted with `fold` held out, or on the full training set if it is None."""

    id: int
    fold: int | None
    projection: Projection

    def reading(self, positions: Sequence[int]) -> "_View":
        """Return this view reindexed for feature arrays pruned to `positions`, which must be in ascending order."""
        remapped_positions = np.searchsorted(positions, self.projection.positions)
        return replace(
            self, projection=self.projection._replace(positions=remapped_positions)
        )


class _TrialResult(NamedTuple):
    """A trial's validation score if a fold was held out, otherwise its fitted model."""

    score: float | None = None
    predictor: Predictor | None = None


def _build_examples(rows: DataFrame, views: Iterable[_View]) -> DataFrame:
    """Project each row into each view, flagging rows outside the view's training set as `held_out`.

    Test rows have no fold and appear only in views fitted on the full training set.
    """
    views = list(views)
    if (
        0
        < len(
            used_positions := sorted(
                {i for view in views for i in view.projection.positions}
            )
        )
        <= SMALL_FEATURE_THRESHOLD
    ):
        rows = rows.withColumn(
            FEATURES_COL,
            expr(f"array({', '.join(f'{FEATURES_COL}[{i}]' for i in used_positions)})"),
        )
        views = [view.reading(used_positions) for view in views]

    def project_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        features = to_matrix(batch[FEATURES_COL])
        folds = to_vector(batch[FOLD].fill_null(-1))
        for view in views:
            mask = (folds >= 0) | (view.fold is None)
            yield pa.record_batch(
                {
                    "view": np.full(mask.sum(), view.id, np.int32),
                    ROW_ID: batch[ROW_ID].filter(mask),
                    LABEL: batch[LABEL].filter(mask),
                    "x": to_list_array(view.projection.scores(features)[mask]),
                    "held_out": folds[mask] == (-1 if view.fold is None else view.fold),
                }
            )

    return map_batches(rows, project_batch, f"{EXAMPLE_SCHEMA}, held_out boolean")


def _training_predicate(fold: int | None) -> str:
    """Return a SQL predicate for the training rows outside `fold`, or for all training rows if it is None."""
    return f"NOT {IS_TEST}" if fold is None else f"{FOLD} != {fold}"


def _preprocessing_params(
    setting: Hyperparameters,
) -> tuple[int | str, int | float | None]:
    return setting.get("kept_features", DEFAULT_NUM_FEATURES), setting.get("components")


def _drop_stage_params(setting: Hyperparameters) -> Hyperparameters:
    return {key: value for key, value in setting.items() if "." not in key}


def _build_views(
    profiles: Mapping[int | None, TrainingProfile], specs: Sequence[ModelSpec]
) -> dict[tuple[int | None, int | str], _View]:
    """Build one view per fold and number of selected features, with the most components that any setting needs."""
    rules_by_num_features: dict[int | str, set] = {}
    for num_features, components in (
        _preprocessing_params(setting) for spec in specs for setting in spec.settings()
    ):
        rules_by_num_features.setdefault(num_features, set()).add(components)

    views = {}
    for fold, profile in profiles.items():
        for num_features, component_rules in rules_by_num_features.items():
            with suppress(FitError):
                projection, widths = profile.projection(num_features), [1]
                for rule in component_rules:
                    with suppress(ValueError):
                        widths.append(profile.width(projection, rule))
                views[fold, num_features] = _View(
                    len(views), fold, projection.leading(max(widths))
                )
    return views


@dataclass(frozen=True)
class CrossValidation:
    """A task's train/test split, folds and preprocessed inputs, shared by the searches of all its models."""

    rows: DataFrame
    features: Sequence[str]
    classification: bool
    scorer: Scorer
    n_train: int
    n_test: int
    fold_sizes: Sequence[int]
    profiles: Mapping[int | None, TrainingProfile]
    views: Mapping[tuple[int | None, int | str], _View]
    examples: DataFrame

    def search(
        self,
        spec: ModelSpec,
        parallelism: int = FITS_PER_BATCH,
        progress: SearchProgress = SearchProgress(),
        refit: bool = True,
    ) -> SearchResult:
        """Score every setting on every fold by accuracy or R-squared, and refit the best on the full training set.

        Fits already in `progress` are skipped, and new scores are recorded after each batch. Without `refit`, the
        result has a model only if it was fitted during the cross-validation scans; `with_model` can add it later.
        """
        result = (self._search_with_stages if spec.stages else self._search_views)(
            spec, parallelism, progress
        )
        return self.with_model(spec, result) if refit else result

    def with_model(self, spec: ModelSpec, result: SearchResult) -> SearchResult:
        """Return the search result with its best setting refitted on the full training set, if possible."""
        if result.best is None or result.model:
            return result
        if not spec.stages:
            return replace(
                result, model=self._refitted(spec.learner, result.best_setting, {}, {})
            )
        with self._after_stages(spec, result.best_setting, None) as (
            stages,
            transformed_cv,
        ):
            model = transformed_cv._refitted(
                spec.learner, _drop_stage_params(result.best_setting), {}, {}
            )
        return replace(result, model=model and replace(model, stages=stages))

    def _search_views(
        self, spec: ModelSpec, parallelism: int, progress: SearchProgress
    ) -> SearchResult:
        settings, unique_trials = spec.settings(), {}
        if len(settings) <= SMALL_GRID_THRESHOLD or spec.learner.refits_alongside:
            for setting in settings:
                self._trial(setting, None, unique_trials)
        scores, trial_results = self._fold_scores(
            spec.learner,
            dict(enumerate(settings)),
            unique_trials,
            parallelism,
            progress,
        )
        result = SearchResult.of(settings, [*progress.known, *scores], self._folds)
        trial = (
            None
            if result.best is None
            else self._trial(result.best_setting, None, unique_trials)
        )
        if trial is None or trial.id not in trial_results:
            return result
        return replace(
            result,
            model=self._refitted(
                spec.learner, result.best_setting, unique_trials, trial_results
            ),
        )

    def test_predictions(self, result: SearchResult) -> DataFrame:
        """Return the refitted model's (row_id, label, prediction) for the test set; empty if there is no model."""
        if result.model is None:
            return create_df_from_rows(
                self.rows.sparkSession, [], PREDICTION_SCHEMA
            ).drop("trial")
        if result.model.stages:
            return result.model.predict(self._named_rows(IS_TEST), label=LABEL)
        return result.model.predictor.predict(self.examples.where("held_out")).drop(
            "trial"
        )

    @property
    def _folds(self) -> list[int]:
        return [fold for fold in self.profiles if fold is not None]

    def _fold_scores(
        self,
        learner: Learner,
        settings: Mapping[int, Hyperparameters],
        unique_trials: dict[tuple, Trial],
        parallelism: int,
        progress: SearchProgress,
    ) -> tuple[list[FoldScore], dict[int, _TrialResult]]:
        """Compute the missing fold scores and their trial results.

        Trials already in `unique_trials` are fitted in the same batches.
        """
        completed = {entry[:2] for entry in progress.known}
        refit_ids = {trial.id for trial in unique_trials.values()}
        trials = {
            (i, fold): self._trial(settings[i], fold, unique_trials)
            for i in settings
            for fold in self._folds
        }
        pending = group_by_key(
            (key for key in trials if key not in completed),
            lambda key: trials[key] and trials[key].id,
        )
        scores, trial_results = [], {}

        def record_scores(trial_ids: Iterable[int | None]) -> None:
            new_scores = [
                FoldScore(
                    i,
                    fold,
                    self.fold_sizes[fold],
                    trial_results.get(trial_id, _TrialResult()).score,
                )
                for trial_id in trial_ids
                for i, fold in pending.get(trial_id, ())
            ]
            if new_scores and progress.record:
                progress.record(new_scores)
            scores.extend(new_scores)

        def fit_batch(batch: Sequence[Trial]) -> None:
            if any(trial.id in pending for trial in batch):
                trial_results.update(
                    self._fit(
                        learner,
                        [
                            trial
                            for trial in batch
                            if trial.id in pending or trial.id in refit_ids
                        ],
                    )
                )
                record_scores(trial.id for trial in batch)

        record_scores([None])
        # Build batches from all trials so that a resumed search groups them the same way as an uninterrupted one.
        batches = learner.portions(list(unique_trials.values()), self.n_train)
        parallel_map(self.rows.sparkSession, fit_batch, batches, parallelism)
        return scores, trial_results

    def _refitted(
        self,
        learner: Learner,
        setting: Hyperparameters,
        unique_trials: dict[tuple, Trial],
        trial_results: Mapping[int, _TrialResult],
    ) -> TunedModel | None:
        """Fit a setting on the full training set, reusing the model in `trial_results` if there is one."""
        trial = self._trial(setting, None, unique_trials)
        if not (
            result := trial
            and (
                trial_results.get(trial.id) or self._fit(learner, [trial]).get(trial.id)
            )
        ):
            return None
        projection = self.views[
            None, _preprocessing_params(setting)[0]
        ].projection.leading(trial.width)
        selected = [self.features[i] for i in projection.positions]
        return TunedModel(
            selected,
            projection._replace(positions=np.arange(len(selected))),
            trial,
            result.predictor,
        )

    def _search_with_stages(
        self, spec: ModelSpec, parallelism: int, progress: SearchProgress
    ) -> SearchResult:
        """Search with custom stages, fitting them and the preprocessing once per fold and set of stage parameters."""
        settings = spec.settings()
        model_settings = list(map(_drop_stage_params, settings))
        stage_groups = group_by_key(
            range(len(settings)),
            lambda i: repr([settings[i][key] for key in spec.grid if "." in key]),
        )
        scores = list(progress.known)
        fold_stages = [[None] * len(self._folds) for _ in settings]

        def build_fold_jobs(
            fold: int,
        ) -> list[tuple[list[int], int, Transformer | None]]:
            completed = {
                entry.position for entry in progress.known if entry.fold == fold
            }
            pending = [
                positions
                for positions in stage_groups.values()
                if set(positions) - completed
            ]
            first_stages = self._first_stages(
                spec, [settings[positions[0]] for positions in pending], fold
            )
            return [
                (positions, fold, first_stages.get(i))
                for i, positions in enumerate(pending)
            ]

        def run_job(job: tuple[list[int], int, Transformer | None]) -> None:
            positions, fold, first_stage = job
            with self._after_stages(
                spec, settings[positions[0]], fold, first_stage
            ) as (stages, transformed_cv):
                job_settings = {i: model_settings[i] for i in positions}
                scores.extend(
                    transformed_cv._fold_scores(
                        spec.learner, job_settings, {}, 1, progress
                    )[0]
                )
            for i in positions:
                fold_stages[i][fold] = stages

        jobs = parallel_map(
            self.rows.sparkSession, build_fold_jobs, self._folds, parallelism
        )
        parallel_map(
            self.rows.sparkSession, run_job, itertools.chain(*jobs), parallelism
        )
        return replace(
            SearchResult.of(settings, scores, self._folds), fold_stages=fold_stages
        )

    def _named_rows(self, condition: str) -> DataFrame:
        return PackedTable(
            self.rows.where(condition).drop(IS_TEST, FOLD), self.features
        ).unpacked()

    def _first_stages(
        self, spec: ModelSpec, settings: Sequence[Hyperparameters], fold: int
    ) -> dict[int, Transformer]:
        """Return the first stage fitted with `fold` held out, by setting index, if it overrides `fitMultiple`."""
        name, stage = next(iter(spec.stages.items()))
        if (
            len(settings) < 2
            or not isinstance(stage, Estimator)
            or type(stage).fitMultiple is Estimator.fitMultiple
        ):
            return {}
        grid_keys = {param: f"{name}.{param.name}" for param in stage.params}
        param_maps = [
            {param: setting[key] for param, key in grid_keys.items() if key in setting}
            for setting in settings
        ]
        try:
            return dict(
                stage.fitMultiple(
                    self._named_rows(_training_predicate(fold)), param_maps
                )
            )
        except Exception as error:
            if not is_deterministic_fit_error(error):
                raise
            return {}

    @contextmanager
    def _after_stages(
        self,
        spec: ModelSpec,
        setting: Hyperparameters,
        fold: int | None,
        first: Transformer | None = None,
    ) -> Iterator[tuple[PipelineModel | None, "CrossValidation"]]:
        """Yield the stages fitted with `fold` held out, and a single-fold `CrossValidation` over their output.

        If the stages cannot be fitted, the `CrossValidation` has no views.
        """
        fold_cv = replace(self, profiles={fold: self.profiles[fold]})
        stages = None
        views = {}
        try:
            pipeline = spec.pipeline(setting)
            if first is not None:
                pipeline.setStages([first, *pipeline.getStages()[1:]])
            stages = pipeline.fit(self._named_rows(_training_predicate(fold)))
        except Exception as error:
            if not is_deterministic_fit_error(error):
                raise
            logger.warning(
                "the stages of %s could not be fitted with %s: %s",
                spec.name,
                dict(setting),
                error,
            )
        else:
            fold_cv = fold_cv._transformed(stages, fold)
            views = _build_views(fold_cv.profiles, [spec])
        with cached(_build_examples(fold_cv.rows, views.values())) as examples:
            yield stages, replace(fold_cv, views=views, examples=examples)

    def _transformed(
        self, stages: PipelineModel, fold: int | None
    ) -> "CrossValidation":
        if all(isinstance(stage, ColumnDropModel) for stage in stages.stages):
            # The remaining features are unchanged, so their profile can be reused.
            dropped = {name for stage in stages.stages for name in stage["dropped"]}
            excluded = [i for i, name in enumerate(self.features) if name in dropped]
            return replace(
                self, profiles={fold: replace(self.profiles[fold], excluded=excluded)}
            )

        def transform_and_pack(condition: str, assigned_fold: int) -> PackedTable:
            transformed_df = stages.transform(self._named_rows(condition))
            return PackedTable.of(
                transformed_df,
                feature_columns(transformed_df),
                keep=[ROW_ID, f"{assigned_fold} AS {FOLD}"],
            )

        # The fold column is dropped before the stages run, so assign all their training rows to the next fold.
        next_fold = (fold or 0) + 1
        rows, features = transform_and_pack(_training_predicate(fold), next_fold)
        rows = checkpointed(
            rows
            if fold is None
            else rows.union(transform_and_pack(f"{FOLD} = {fold}", fold).rows)
        )
        (profile,) = profile_training_sets(
            rows, len(features), self.scorer, [f"{FOLD} = {next_fold}"]
        )
        return replace(self, rows=rows, features=features, profiles={fold: profile})

    def _trial(
        self,
        setting: Hyperparameters,
        fold: int | None,
        unique_trials: dict[tuple, Trial],
    ) -> Trial | None:
        """Return the trial for a setting and held-out fold, or None if infeasible. Equivalent settings share a trial."""
        num_features, components = _preprocessing_params(setting)
        learner_params = {
            key: value
            for key, value in setting.items()
            if key not in PREPROCESSING_GRID
        }
        try:
            view = self.views[fold, num_features]
            width = self.profiles[fold].width(view.projection, components)
        except (KeyError, ValueError):
            return None
        return unique_trials.setdefault(
            (view.id, width, repr(learner_params)),
            Trial(len(unique_trials), view.id, width, learner_params),
        )

    def _fit(
        self, learner: Learner, trials: Sequence[Trial]
    ) -> dict[int, _TrialResult]:
        """Fit a batch of trials and return results by trial id. On a fit error, bisect to isolate the failing trials."""
        try:
            return self._fit_and_score(learner, trials) if trials else {}
        except Exception as error:
            if not is_deterministic_fit_error(error):
                raise
            if len(trials) == 1:
                logger.warning(
                    "%s could not fit %s: %s",
                    type(learner).__name__,
                    dict(trials[0].setting),
                    error,
                )
                return {}
        middle = len(trials) // 2
        return self._fit(learner, trials[:middle]) | self._fit(learner, trials[middle:])

    def _fit_and_score(
        self, learner: Learner, trials: Sequence[Trial]
    ) -> dict[int, _TrialResult]:
        refit_view_ids = {view.id for view in self.views.values() if view.fold is None}
        cv_trials = [trial for trial in trials if trial.view not in refit_view_ids]
        train_df = self.examples.where("NOT held_out")
        held_out_df = self.examples.where("held_out")

        def score_predictions(predictions: DataFrame) -> dict[int, _TrialResult]:
            scores = model_scores(
                to_evaluation_schema(predictions, self.classification),
                self.classification,
                ["trial"],
            )
            return {
                trial_id: _TrialResult(score) for trial_id, score in scores.collect()
            }

        row_bytes = sum(
            map(
                learner.stored_bytes,
                group_by_key(trials, lambda trial: trial.inputs).values(),
            )
        )
        with _disk_budget.taken(
            row_bytes * self.n_train
        ), _fit_semaphore, shuffle_cleanup(self.rows.sparkSession):
            if len(cv_trials) == len(trials):
                with short_lived_tables():
                    return score_predictions(
                        learner.fit_predict(train_df, trials, held_out_df)
                    )
            predictor = learner.fit(train_df, trials)
            refit_trials = (
                trial for trial in predictor.trials if trial.view in refit_view_ids
            )
            results = {
                trial.id: _TrialResult(predictor=predictor.of_trials([trial]))
                for trial in refit_trials
            }
            return results | (
                score_predictions(predictor.of_trials(cv_trials).predict(held_out_df))
                if cv_trials
                else {}
            )


def to_evaluation_schema(predictions: DataFrame, classification: bool) -> DataFrame:
    """Convert a learner's `label` and `prediction` columns to the schema that evaluation expects."""
    if not classification:
        return predictions.withColumnsRenamed(
            {LABEL: "actual", "prediction": "predicted"}
        )
    class_columns = {
        "actual_class": col(LABEL).cast("int"),
        "predicted_class": predict_class("prediction"),
    }
    return predictions.withColumns(
        class_columns | {"probability": col("prediction")}
    ).drop(LABEL, "prediction")


def model_scores(
    predictions: DataFrame, classification: bool, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the `score` used to tune and compare models: accuracy or R-squared."""
    if classification:
        return confusion_counts(predictions, group_cols).selectExpr(
            *group_cols, "accuracy AS score"
        )
    return regression_metrics(predictions, group_cols).selectExpr(
        *group_cols, "r2 AS score"
    )


@contextmanager
def cross_validation(
    table: PackedTable,
    specs: Sequence[ModelSpec],
    classification: bool,
    scorer: Scorer,
    folds: int = NUM_FOLDS,
) -> Iterator[CrossValidation]:
    """Split a task's rows into a test set and training folds, and preprocess them for the given models.

    Folds are stratified by label for classification tasks.
    """
    if not specs:
        raise ValueError("a search needs at least one model")
    packed_df, features = table
    with wide_plan_settings(spark := packed_df.sparkSession), shuffle_cleanup(spark):
        keys_df = checkpointed(packed_df.select(ROW_ID, LABEL))
        n_rows, n_distinct = keys_df.agg(count("*"), count_distinct(ROW_ID)).first()
        if n_distinct < n_rows:
            raise InputError(
                f"{ROW_ID} must be unique, but {n_rows} rows have only {n_distinct} values of it"
            )
        n_partitions = choose_partition_count(n_rows, len(features), spark)
        rows = checkpointed(
            assign_holdout_and_folds(
                packed_df,
                LABEL if classification else None,
                folds,
                keys_df,
                n_partitions,
            )
        )

    held_out_folds = [*range(folds), None]
    profiles = dict(
        zip(
            held_out_folds,
            profile_training_sets(
                rows, len(features), scorer, [*map(_training_predicate, held_out_folds)]
            ),
        )
    )
    views = _build_views(profiles, [spec for spec in specs if not spec.stages])
    n_train = profiles[None].moments.n
    with cached(_build_examples(rows, views.values())) as examples:
        examples.count()
        sizes = (
            n_train,
            n_rows - n_train,
            [n_train - profiles[fold].moments.n for fold in range(folds)],
        )
        yield CrossValidation(
            rows, features, classification, scorer, *sizes, profiles, views, examples
        )
