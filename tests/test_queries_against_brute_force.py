"""Queries that fit statistics or models match a brute-force reference on sample and edge-case data."""

import itertools
import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from assayflow.queries import cleaning, evaluation, models, profiling, streams
from assayflow.queries.evaluation_sql import AREAS_UNDER_CURVES
from tests import brute_force as brute
from tests.brute_force import CORE_DESCRIPTORS
from tests.tables import assert_same_rows, run_sql

PC_COLUMNS = [f"pc{number}" for number in range(1, 6)]


@pytest.fixture(scope="module", params=["medium_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def frame(data_dir) -> pd.DataFrame:
    return brute.load_compounds(data_dir)


def select_derived_columns(table: pd.DataFrame, frame: pd.DataFrame) -> pd.DataFrame:
    return table.drop(columns=frame.columns.drop(brute.TARGETS)).reset_index()


def select_labelled_core_rows(
    frame: pd.DataFrame, classes: bool = False
) -> pd.DataFrame:
    rows = frame.dropna(subset=CORE_DESCRIPTORS + ["cc50"] * classes).query(
        "0 < ic50 < 1001"
    )
    return rows.assign(
        label=1 * (rows.cc50 / rows.ic50 > 8) if classes else np.log(1 + rows.ic50)
    )


def split_and_scale(
    rows: pd.DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pd.DataFrame]:
    """Return scaled training features, training labels, scaled test features, and test IDs with `actual` labels."""
    train, test = brute.split(rows)
    scale = brute.fit_scaler(train[CORE_DESCRIPTORS])
    actual = test.label.rename("actual").reset_index()
    return (
        scale(train).to_numpy(),
        train.label.to_numpy(),
        scale(test).to_numpy(),
        actual,
    )


def test_base_features(spark, data_dir, frame):
    assert_same_rows(
        cleaning.base_features(spark, data_dir),
        brute.base_features(frame, frame).reset_index(),
    )


@pytest.mark.parametrize(
    ("query", "limits"),
    [
        (cleaning.clean_standard, {}),
        (cleaning.clean_strict, {"ic50": 400, "cc50": 1500, "si": 60}),
    ],
)
def test_cleaning_presets(spark, data_dir, frame, query, limits):
    assert_same_rows(
        query(spark, data_dir),
        select_derived_columns(brute.clean_compounds(frame, **limits), frame),
    )


@pytest.mark.parametrize(
    ("query", "task", "width"),
    [
        (cleaning.recipe_ic50_regression, "ic50", 234),
        (cleaning.recipe_cc50_regression, "cc50", 234),
        (cleaning.recipe_si_regression, "si", 234),
        (cleaning.recipe_ic50_median, "ic50_median", 320),
        (cleaning.recipe_cc50_median, "cc50_median", 320),
        (cleaning.recipe_si_median, "si_median", 232),
        (cleaning.recipe_si_gt8, "si_gt8", 232),
    ],
)
def test_recipes_write_task_table(spark, data_dir, frame, query, task, width):
    expected = brute.task_table(frame, task)
    result = query(spark, data_dir)
    assert_same_rows(result, select_derived_columns(expected, frame))
    assert spark.read.parquet(*result.inputFiles()).columns == [
        "row_id",
        *expected.columns,
    ]
    assert len(expected.columns) == 1 + width


@pytest.mark.parametrize(
    ("query", "fit"),
    [
        (models.ridge_regressor, lambda x, y: brute.fit_ridge(x, y, 10)),
        (models.lasso_regressor, lambda x, y: brute.fit_elastic_net(x, y, 0.01, 1)),
        (
            models.elastic_net_regressor,
            lambda x, y: brute.fit_elastic_net(x, y, 0.1, 0.5),
        ),
    ],
)
def test_least_squares_models(spark, data_dir, frame, query, fit):
    x, y, x_test, actual = split_and_scale(select_labelled_core_rows(frame))
    assert_same_rows(
        query(spark, data_dir),
        actual.assign(predicted=brute.with_intercept(x_test) @ fit(x, y)),
        1e-8,
    )


def test_linear_svr_converges_to_optimum(spark, data_dir, frame):
    x, y, _, _ = split_and_scale(select_labelled_core_rows(frame))
    weights = (
        models.svr_linear(spark, data_dir)
        .toPandas()
        .set_index("term")
        .weight[[*CORE_DESCRIPTORS, "intercept"]]
        .to_numpy()
    )
    objective = (
        weights[:-1] @ weights[:-1] / 2
        + np.maximum(np.abs(brute.with_intercept(x) @ weights - y) - 0.1, 0).sum()
    )
    _, _, optimum = brute.solve_svr_dual(x @ x.T, y, 1, 0.1)
    assert optimum <= objective <= 1.0005 * optimum


def test_rbf_svr_approximates_exact_solution(spark, data_dir, frame):
    x, y, x_test, actual = split_and_scale(select_labelled_core_rows(frame))
    dual, intercept, _ = brute.solve_svr_dual(
        np.exp(-brute.distances(x, x) ** 2 / (20 * x.var())), y, 1, 0.1
    )
    exact = np.exp(-brute.distances(x_test, x) ** 2 / (20 * x.var())) @ dual + intercept
    result = (
        models.svr_rbf(spark, data_dir)
        .toPandas()
        .set_index("row_id")
        .loc[actual.row_id]
    )
    assert (
        brute.r_squared(result.actual, result.predicted)
        > brute.r_squared(actual.actual, exact) - 0.02
    )
    assert np.corrcoef(result.predicted, exact)[0, 1] > 0.98


def test_logistic_classifier(spark, data_dir, frame):
    x, y, x_test, actual = split_and_scale(
        select_labelled_core_rows(frame, classes=True)
    )
    probabilities = {
        penalty: brute.probability(x_test, brute.logistic(x, y, 0.1, penalty))
        for penalty in ("l1", "l2")
    }
    expected = pd.concat(
        pd.DataFrame(
            {
                "penalty": penalty,
                **actual,
                "predicted": 1 * (probability > 0.5),
                "probability": probability,
            }
        )
        for penalty, probability in probabilities.items()
    )
    assert_same_rows(models.logistic_classifier(spark, data_dir), expected, 1e-5)


def test_class_projection(spark, data_dir, frame):
    x, y, x_test, actual = split_and_scale(
        select_labelled_core_rows(frame, classes=True)
    )
    predicted = 1 * (brute.probability(x_test, brute.logistic(x, y, 1, "l2")) > 0.5)
    expected = actual.assign(
        predicted=predicted, **dict(zip("xyz", brute.components(x_test)[0](x_test).T))
    )
    assert_same_rows(models.class_projection(spark, data_dir), expected)


def test_class_embedding_preserves_neighbours_better_than_pca(spark, data_dir, frame):
    _, _, x_test, actual = split_and_scale(
        select_labelled_core_rows(frame, classes=True)
    )
    result = models.class_embedding(spark, data_dir).toPandas().set_index("row_id")
    assert sorted(result.index) == sorted(actual.row_id)
    points, first_idx = np.unique(x_test, axis=0, return_index=True)

    def knn_recall(embedding: np.ndarray) -> float:
        before, after = (
            brute.distances(coords, coords).argsort(axis=1)[:, 1:6]
            for coords in (points, embedding)
        )
        return np.mean(
            [
                len(set(original) & set(embedded)) / 5
                for original, embedded in zip(before, after)
            ]
        )

    for axes in (["x_2d", "y_2d"], ["x_3d", "y_3d", "z_3d"]):
        pca_points = brute.components(points)[0](points)[:, : len(axes)]
        assert knn_recall(result.loc[actual.row_id[first_idx], axes].to_numpy()) > max(
            knn_recall(pca_points), 0.35
        )


def prepare_folds(
    train: pd.DataFrame, score, n_features=20, stratified=False
) -> list[tuple]:
    """Return each fold's training features and labels, validation features and labels, and component variances."""
    prepared = []
    for fold_train, val in brute.make_folds(train, stratified):
        project, variances = brute.fit_preparation(fold_train, score, n_features)
        prepared.append(
            (
                project(fold_train),
                fold_train.label.to_numpy(),
                project(val),
                val.label.to_numpy(),
                variances,
            )
        )
    return prepared


def mean_r_squared(prepared: list[tuple], fit, *penalty) -> float:
    return np.mean(
        [
            brute.r_squared(y_val, brute.with_intercept(x_val) @ fit(x, y, *penalty))
            for x, y, x_val, y_val, _ in prepared
        ]
    )


def predict_from_core_descriptors(
    rows: pd.DataFrame, label: pd.Series, candidates: pd.DataFrame
) -> np.ndarray:
    scale = brute.fit_scaler(rows[CORE_DESCRIPTORS])
    return (
        brute.with_intercept(scale(candidates))
        * brute.fit_ridge(scale(rows).to_numpy(), label, 1)
    ).sum(axis=1)


def test_stream_score_screening(spark, data_dir, frame):
    rows = select_labelled_core_rows(frame)
    candidates = brute.candidates(data_dir)
    n_missing = candidates[CORE_DESCRIPTORS].isna().sum(axis=1)
    predicted = predict_from_core_descriptors(rows, rows.label, candidates)
    expected = pd.DataFrame(
        {"n_filled": n_missing, "log_ic50": predicted}
    ).reset_index()
    assert_same_rows(streams.stream_score_screening(spark, data_dir), expected)


def test_approximate_quantiles_stay_within_rank_error(spark, data_dir, frame):
    result = profiling.approx_quantiles(spark, data_dir).collect()
    assert {(row.column_name, row.pct) for row in result} == set(
        itertools.product(frame.columns, (25, 50, 75, 99))
    )
    for name, pct, n, estimate in result:
        values = np.sort(frame[name].dropna())
        low, high = np.clip(
            [np.floor((pct / 100 - 0.001) * n), np.ceil((pct / 100 + 0.001) * n) + 1],
            1,
            n,
        ).astype(int)
        assert n == len(values)
        assert values[low - 1] <= estimate <= values[high - 1]


def test_approximate_auc_is_close_to_exact_auc(spark, data_dir):
    assert_same_rows(
        evaluation.approx_ranking_metrics(spark, data_dir),
        run_sql(AREAS_UNDER_CURVES, data_dir),
        1e-3,
    )
