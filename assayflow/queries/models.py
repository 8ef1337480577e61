"""Queries that fit each model type on a fixed descriptor set and predict on the held-out compounds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, lit

from assayflow.evaluation.classification import predict_class
from assayflow.functions.columns import LABEL, ROW_ID
from assayflow.learners.base import Learner, Hyperparameters
from assayflow.learners.boosting import GradientBoosting
from assayflow.learners.forest import ExtraTrees, RandomForest
from assayflow.learners.knn import WEIGHTING_SCHEMES, NearestNeighbours
from assayflow.learners.linear import ElasticNet, Lasso, Logistic, Ridge
from assayflow.learners.svr import SupportVectorRegression
from assayflow.operators.embedding import MAP_COLUMNS, add_tsne_maps
from assayflow.operators.ordering import top_n_with_rank
from assayflow.operators.pivots import MINKOWSKI_POWERS
from assayflow.plans.baselines import HoldoutStudy
from assayflow.plans.tree_studies import boosted_nodes, forest_scores
from assayflow.queries.inputs import read_compounds
from assayflow.sources.reports import Reports
from assayflow.sources.schema import BULK_PROPERTIES, CORE_DESCRIPTORS, DESCRIPTORS
from assayflow.stages.components import PrincipalComponents

NUM_NEIGHBOURS = 5
FOREST_CLASSIFIER_PARAMS = {"trees": 100, "depth": 5}
BOOSTING_PARAMS = {"trees": 100, "rate": 0.1, "depth": 3}
TOP_IMPORTANCES = 30


def _activity_study(
    spark: SparkSession, data_dir: str, inputs: Sequence[str]
) -> HoldoutStudy:
    return HoldoutStudy.of_activity(read_compounds(spark, data_dir), inputs)


def _selectivity_study(
    spark: SparkSession, data_dir: str, inputs: Sequence[str]
) -> HoldoutStudy:
    return HoldoutStudy.of_promise(read_compounds(spark, data_dir), inputs)


def _format_regression_predictions(predictions: DataFrame) -> DataFrame:
    return predictions.selectExpr(
        ROW_ID, f"{LABEL} AS actual", "prediction AS predicted"
    )


def _format_class_predictions(predictions: DataFrame, *key_columns) -> DataFrame:
    return predictions.select(
        *(key_columns or [ROW_ID]),
        col(LABEL).cast("int").alias("actual"),
        predict_class("prediction").alias("predicted"),
        col("prediction").alias("probability"),
    )


def _fit_and_predict(
    study: HoldoutStudy, learner: Learner, *param_grid: Hyperparameters
) -> DataFrame:
    return study.predict(study.fit(learner, *param_grid))


def _trial_param(param_grid: Sequence[Hyperparameters], key: str):
    """Return a column with the value of hyperparameter `key` for each prediction's trial."""
    return lit([params[key] for params in param_grid])[col("trial")].alias(key)


def _predict_least_squares(
    spark: SparkSession, data_dir: str, learner: ElasticNet, params: Hyperparameters
) -> DataFrame:
    study = _activity_study(spark, data_dir, CORE_DESCRIPTORS).scaled()
    model = learner.fit_columns(study.training, study.inputs, params, "prediction")
    Reports.of_new_run(spark, "linear_model").write("weights", model.terms(spark))
    return _format_regression_predictions(model.transform(study.test))


def ridge_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict log IC50 with ridge regression and write the coefficients."""
    return _predict_least_squares(spark, data_dir, Ridge(), {"alpha": 10})


def lasso_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict log IC50 with lasso regression and write the coefficients."""
    return _predict_least_squares(spark, data_dir, Lasso(), {"alpha": 0.01})


def elastic_net_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict log IC50 with elastic net regression and write the coefficients."""
    return _predict_least_squares(
        spark, data_dir, ElasticNet(), {"alpha": 0.1, "l1_ratio": 0.5}
    )


def svr_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear SVR model for log IC50, write its predictions and return its coefficients."""
    study = _activity_study(spark, data_dir, CORE_DESCRIPTORS).scaled()
    fitted = study.fit(
        SupportVectorRegression(), {"c": 1, "epsilon": 0.1, "kernel": "linear"}
    )
    model = fitted.stage(0, study.inputs, "prediction")
    Reports.of_new_run(spark, "svr_linear").write(
        "predictions", _format_regression_predictions(model.transform(study.test))
    )
    return model.terms(spark)


def svr_rbf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict log IC50 with RBF-kernel support vector regression."""
    study = _activity_study(spark, data_dir, CORE_DESCRIPTORS).scaled()
    return _format_regression_predictions(
        _fit_and_predict(
            study, SupportVectorRegression(), {"c": 1, "epsilon": 0.1, "kernel": "rbf"}
        )
    )


def random_forest_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict log IC50 with a random forest trained on all descriptors."""
    study = _activity_study(spark, data_dir, DESCRIPTORS)
    return _format_regression_predictions(
        _fit_and_predict(
            study, RandomForest(classification=False), {"trees": 50, "depth": 10}
        )
    )


def gbt_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict log IC50 with gradient-boosted trees trained on all descriptors."""
    study = _activity_study(spark, data_dir, DESCRIPTORS)
    return _format_regression_predictions(
        _fit_and_predict(study, GradientBoosting(classification=False), BOOSTING_PARAMS)
    )


def knn_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict log IC50 as the uniform and distance-weighted means of the five nearest training compounds."""
    param_grid = [
        {"neighbours": NUM_NEIGHBOURS, "weights": weights}
        for weights in WEIGHTING_SCHEMES
    ]
    predictions = _fit_and_predict(
        _activity_study(spark, data_dir, BULK_PROPERTIES).scaled(),
        NearestNeighbours(),
        *param_grid,
    )
    return predictions.groupBy(ROW_ID, col(LABEL).alias("actual")).agg(
        expr("max(if(trial = 0, prediction, NULL)) AS predicted_uniform"),
        expr("max(if(trial = 1, prediction, NULL)) AS predicted_weighted"),
    )


def logistic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict SI > 8 with logistic regression for each penalty and write the coefficients."""
    study = _selectivity_study(spark, data_dir, CORE_DESCRIPTORS).scaled()
    param_grid = [{"c": 0.1, "penalty": penalty} for penalty in Logistic.PENALTIES]
    fitted = study.fit(Logistic(), *param_grid)
    reports = Reports.of_new_run(spark, "logistic_classifier")
    for trial, params in enumerate(param_grid):
        reports.keyed(penalty=params["penalty"]).write(
            "weights", fitted.stage(trial, study.inputs, "p").terms(spark)
        )
    return _format_class_predictions(
        study.predict(fitted), _trial_param(param_grid, "penalty"), ROW_ID
    )


def knn_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict SI > 8 from the five nearest training compounds, for each distance metric and weighting scheme."""
    param_grid = [
        {"neighbours": NUM_NEIGHBOURS, "metric": metric, "weights": weights}
        for metric in MINKOWSKI_POWERS
        for weights in WEIGHTING_SCHEMES
    ]
    predictions = _fit_and_predict(
        _selectivity_study(spark, data_dir, BULK_PROPERTIES).scaled(),
        NearestNeighbours(),
        *param_grid,
    )
    return _format_class_predictions(
        predictions,
        ROW_ID,
        _trial_param(param_grid, "metric"),
        _trial_param(param_grid, "weights"),
    )


def random_forest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict SI > 8 with a random forest trained on all descriptors."""
    study = _selectivity_study(spark, data_dir, DESCRIPTORS)
    return _format_class_predictions(
        _fit_and_predict(
            study, RandomForest(classification=True), FOREST_CLASSIFIER_PARAMS
        )
    )


def extra_trees_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict SI > 8 with extremely randomised trees trained on all descriptors."""
    return _format_class_predictions(
        _fit_and_predict(
            _selectivity_study(spark, data_dir, DESCRIPTORS),
            ExtraTrees(),
            {"trees": 100, "depth": 10},
        )
    )


def gbt_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict SI > 8 with gradient-boosted trees trained on all descriptors."""
    return _format_class_predictions(
        _fit_and_predict(
            _selectivity_study(spark, data_dir, DESCRIPTORS),
            GradientBoosting(classification=True),
            BOOSTING_PARAMS,
        )
    )


def full_depth_forests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three forests of unlimited depth and score both the training and test sets to measure overfitting."""
    return forest_scores(read_compounds(spark, data_dir), trees=100, depth=None)


def boosting_tree_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per tree node of the `gbt_regressor` and `gbt_classifier` models."""
    return boosted_nodes(read_compounds(spark, data_dir), **BOOSTING_PARAMS)


def top_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all random forest feature importances for SI > 8 and return the top 30."""
    forest = _selectivity_study(spark, data_dir, DESCRIPTORS).fit(
        RandomForest(classification=True), FOREST_CLASSIFIER_PARAMS
    )
    importances = forest.importances(spark, 0, DESCRIPTORS)
    saved_df = Reports.of_new_run(spark, "top_importances").write(
        "importances", importances
    )
    return top_n_with_rank(
        saved_df, [desc("importance"), "feature"], TOP_IMPORTANCES
    ).select("place", *saved_df.columns)


def _predict_test_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scaled test set with actual classes and logistic regression predictions."""
    study = _selectivity_study(spark, data_dir, CORE_DESCRIPTORS).scaled()
    model = study.fit(Logistic(), {"c": 1, "penalty": "l2"}).stage(
        0, study.inputs, "probability"
    )
    return model.transform(study.test).withColumns(
        {"actual": col(LABEL), "predicted": predict_class("probability")}
    )


def class_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test set class predictions with coordinates from a three-component PCA fitted on the test set."""
    test_df = _predict_test_classes(spark, data_dir)
    projected_df = (
        PrincipalComponents(columns=CORE_DESCRIPTORS, components=3)
        .fit(test_df)
        .transform(test_df)
    )
    return projected_df.selectExpr(
        ROW_ID, "actual", "predicted", "pc1 AS x", "pc2 AS y", "pc3 AS z"
    )


def class_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test set class predictions with 2-D and 3-D t-SNE embeddings."""
    embedded_df = add_tsne_maps(
        _predict_test_classes(spark, data_dir), CORE_DESCRIPTORS
    )
    return embedded_df.select(ROW_ID, "actual", "predicted", *MAP_COLUMNS)
