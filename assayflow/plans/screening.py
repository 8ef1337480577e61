"""Virtual screening: score untested candidate compounds with models trained on assay data."""

import functools
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, desc

from assayflow.errors import FitError
from assayflow.functions.columns import LABEL
from assayflow.learners.linear import Ridge
from assayflow.operators.ordering import top_n_with_rank
from assayflow.operators.splits import IS_TEST, split_holdout
from assayflow.plans.baselines import LOG_SELECTIVITY, select_valid_assays
from assayflow.plans.presets import clean_assays
from assayflow.plans.recipes import add_base_features, fit_charge_components
from assayflow.plans.tasks import REGRESSION_TASKS, Task
from assayflow.runtime import parallel_map
from assayflow.sources.schema import CANDIDATE_ID, CORE_DESCRIPTORS
from assayflow.stages.columnwise import ImputerModel, RobustScaler
from assayflow.stages.linear import LinearModel
from assayflow.stages.preparation import Preparation

RIDGE_ALPHA = 1.0
SHORTLIST_SIZE = 100

_CHARGE_COMPONENTS = "charge_components"


def _fit_ridge(
    df: DataFrame, input_cols: Sequence[str], output_col: str
) -> LinearModel:
    return Ridge().fit_columns(df, input_cols, {"alpha": RIDGE_ALPHA}, output_col)


def _prediction_column(task: Task) -> str:
    return f"log_{task.name}"


def save_screening_models(
    assays_df: DataFrame, model_folder: str, tasks: Sequence[Task] = REGRESSION_TASKS
) -> None:
    """Fit a preprocessing and ridge pipeline on each regression task's training set and save it."""
    charge_components = fit_charge_components(assays_df)
    charge_components.write().overwrite().save(f"{model_folder}/{_CHARGE_COMPONENTS}")
    cleaned_df = clean_assays(assays_df, charge_components=charge_components)

    def fit_and_save(task: Task) -> None:
        packed_df, feature_names = task.packed(cleaned_df).stored()
        train_df = split_holdout(packed_df).where(f"NOT {IS_TEST}")
        try:
            preprocessor = Preparation(columns=feature_names).fit_packed(train_df)
            preprocessed_df = preprocessor.transform_packed(train_df, feature_names)
            stages = [
                preprocessor,
                _fit_ridge(
                    preprocessed_df, preprocessor.outputs(), _prediction_column(task)
                ),
            ]
        except FitError:
            # No usable features: fall back to predicting the mean label, or null if the training set is empty.
            (mean_label,) = train_df.agg(avg(LABEL)).first()
            stages = [
                LinearModel(
                    columns=[],
                    weights=[],
                    intercept=mean_label,
                    output=_prediction_column(task),
                )
            ]
        PipelineModel(stages).write().overwrite().save(f"{model_folder}/{task.name}")

    parallel_map(assays_df.sparkSession, fit_and_save, tasks, len(tasks))


def score_candidates(
    candidates_df: DataFrame,
    model_folder: str,
    tasks: Sequence[Task] = REGRESSION_TASKS,
) -> DataFrame:
    """Return one row per candidate with each saved model's prediction, `log_<task>`, on the ln(1 + target) scale.

    Candidates are never dropped or used for fitting; missing values are imputed with the training medians. Each
    model reads only its own features, and only the predictions are shuffled to deduplicate candidates.
    """
    model_names = [_CHARGE_COMPONENTS, *(task.name for task in tasks)]
    charge_components, *models = parallel_map(
        candidates_df.sparkSession,
        lambda name: PipelineModel.load(f"{model_folder}/{name}"),
        model_names,
        len(model_names),
    )
    features_df = add_base_features(candidates_df, charge_components)
    prediction_dfs = [
        model.transform(task.recipe(features_df)).select(
            CANDIDATE_ID, _prediction_column(task)
        )
        for task, model in zip(tasks, models)
    ]
    union_df = functools.reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        prediction_dfs,
    )
    return union_df.groupBy(CANDIDATE_ID).agg(
        *(F.max(name).alias(name) for name in map(_prediction_column, tasks))
    )


def fit_core_descriptor_model(
    assays_df: DataFrame, label_expr: str, output_col: str
) -> PipelineModel:
    """Fit a median imputation, robust scaling and ridge pipeline on the core descriptors of all valid assays."""
    train_df = select_valid_assays(assays_df, CORE_DESCRIPTORS, label_expr)
    scaler = RobustScaler(columns=CORE_DESCRIPTORS).fit(train_df)
    imputer = ImputerModel(
        fills={name: median or 0.0 for name, median in scaler["centres"].items()}
    )
    return PipelineModel(
        [
            imputer,
            scaler,
            _fit_ridge(scaler.transform(train_df), CORE_DESCRIPTORS, output_col),
        ]
    )


def shortlist_candidates(
    assays_df: DataFrame, candidates_df: DataFrame, top_n: int = SHORTLIST_SIZE
) -> DataFrame:
    """Return the top candidates to assay next, ranked by predicted selectivity: (place, candidate_id, log_si)."""
    valid_cc50_df = assays_df.where("cc50 > 0 AND cc50 < double('Infinity')")
    scored_df = fit_core_descriptor_model(
        valid_cc50_df, LOG_SELECTIVITY, "log_si"
    ).transform(candidates_df)
    deduplicated_df = scored_df.groupBy(CANDIDATE_ID).agg(
        F.max("log_si").alias("log_si")
    )
    return top_n_with_rank(
        deduplicated_df, [desc("log_si"), CANDIDATE_ID], top_n
    ).select("place", CANDIDATE_ID, "log_si")
