"""End-to-end tests for hyperparameter searches, tasks, the sweep and the CLI."""

import json
import re
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import raise_error

from assayflow import cli
from assayflow.learners.linear import Ridge
from assayflow.plans import grids
from assayflow.plans.experiment import run_task
from assayflow.plans.grids import CLASSIFIERS, REGRESSORS, ModelSpec
from assayflow.plans.search import cross_validation
from assayflow.plans.tasks import TASKS
from assayflow.queries import models, profiling, profiling_sql
from assayflow.stages.preparation import PackedTable, by_correlation
from tests import brute_force as brute
from tests import made_up
from tests.tables import assert_same_rows, run_sql, make_df


def make_linear_signal_df(spark, spoil_test_rows: bool = False):
    x = np.random.default_rng(18).normal(size=(200, 4))
    if spoil_test_rows:
        x[brute.split(pd.DataFrame(x))[1].index] = 1e6
    return make_df(
        spark, label=x[:, 0] - x[:, 1] + 0.1 * x[:, 3], a=x[:, 0], b=x[:, 1], c=x[:, 2]
    )


def run_search(df, spec: ModelSpec):
    packed = PackedTable.of(df, ["a", "b", "c"], keep=["row_id"])
    with cross_validation(
        packed, [spec], classification=False, scorer=by_correlation
    ) as cv:
        result = cv.search(spec)
        return result, cv.test_predictions(result).drop("label").toArrow()


def test_failed_fits_score_null_and_ties_select_first_setting(spark):
    spec = ModelSpec(
        "ridge",
        Ridge(),
        {"alpha": (-1, 1, 1000), "kept_features": (3, "all"), "components": (3, 9)},
    )
    result, _ = run_search(make_linear_signal_df(spark), spec)
    assert [score is None for score in result.mean_scores] == [True] * 4 + [
        False,
        True,
    ] * 4
    assert result.best_setting == {"alpha": 1, "kept_features": 3, "components": 3}
    assert result.best_score > 0.98


class ExecutorFailingLearner(Ridge):
    """Ridge learner that simulates an executor failure when any trial has an alpha of 10."""

    def fit(self, examples, trials):
        if any(trial.setting["alpha"] == 10 for trial in trials):
            examples = examples.withColumn(
                "label", raise_error("made-up failure in a task").cast("double")
            )
        return super().fit(examples, trials)


def test_search_continues_after_fit_fails_on_executor(spark):
    result, predictions = run_search(
        make_linear_signal_df(spark),
        ModelSpec("ridge", ExecutorFailingLearner(), {"alpha": (10, 1)}),
    )
    assert result.mean_scores[0] is None and result.best_setting == {"alpha": 1}
    assert predictions.num_rows == 60


def test_holdout_rows_do_not_leak_into_cv_scores_or_fitted_model(spark):
    df, (spec,) = make_linear_signal_df(spark), grids.select_specs(REGRESSORS, "ridge")
    (clean_result, predictions), (corrupted_result, _) = run_search(
        df, spec
    ), run_search(make_linear_signal_df(spark, spoil_test_rows=True), spec)
    assert corrupted_result.mean_scores == pytest.approx(
        clean_result.mean_scores, abs=1e-11
    )
    assert_same_rows(
        corrupted_result.model.predict(
            df.where(df.row_id.isin(predictions["row_id"].to_pylist()))
        ),
        predictions,
    )


def list_reports(output_dir: Path) -> set[str]:
    return {path.name for path in output_dir.iterdir()}


def test_regression_reports_match_written_predictions(spark, medium_dir, tmp_path):
    summary = run_task(
        spark, f"{medium_dir}/compounds.parquet", str(tmp_path), TASKS["si"].quick()
    )
    summary = summary.toPandas().set_index("model")
    train, test = brute.split(
        brute.task_table(brute.load_compounds(medium_dir), "si").dropna(subset="label")
    )
    assert sorted(summary.index) == sorted(spec.name for spec in REGRESSORS)
    assert set(zip(summary.n_train, summary.n_test)) == {(len(train), len(test))}
    assert summary.r2.min() > 0.05 and summary.r2.max() > 0.15

    predictions = (
        spark.read.parquet(str(tmp_path / "regression_predictions"))
        .toPandas()
        .set_index("row_id")
    )
    for model, group in predictions.groupby("model"):
        assert summary.r2[model] == pytest.approx(
            brute.r_squared(group.actual, group.predicted)
        )
        assert summary.rmse[model] == pytest.approx(np.sqrt(np.mean(group.residual**2)))

    transform, _ = brute.fit_preparation(train, brute.information_score)
    weights = brute.fit_ridge(
        transform(train), train.label, json.loads(summary.best_params["ridge"])["alpha"]
    )
    ridge_predictions = predictions[predictions.model == "ridge"].predicted[test.index]
    np.testing.assert_allclose(
        ridge_predictions, brute.with_intercept(transform(test)) @ weights, atol=1e-7
    )
    rows_per_model = {
        "residual_histogram": 30,
        "residual_density": 200,
        "best_setting": 1,
        "regression_summary": 1,
    }
    for report, num_rows in rows_per_model.items():
        counts = (
            spark.read.parquet(str(tmp_path / report)).groupBy("task", "model").count()
        )
        assert sorted(counts.collect()) == [
            ("si", model, num_rows) for model in sorted(summary.index)
        ]


def test_classification_reports_match_written_predictions(spark, odd_dir, tmp_path):
    summary = run_task(
        spark,
        f"{odd_dir}/compounds.parquet",
        str(tmp_path),
        TASKS["cc50_median"].quick(),
        tsne=True,
    )
    summary = summary.toPandas().set_index("model")
    predictions = spark.read.parquet(
        str(tmp_path / "classification_predictions")
    ).toPandas()
    assert (
        set(predictions.model)
        == set(summary.index)
        == {spec.name for spec in CLASSIFIERS}
    )
    assert (
        predictions.filter(regex="_[23]d$").notna().sum().tolist()
        == [len(predictions)] * 5
    )
    for model, group in predictions.groupby("model"):
        row = summary.loc[model]
        is_correct = group.actual_class == group.predicted_class
        assert (row.n_test, row.n_test_positive) == (
            len(group),
            group.actual_class.sum(),
        )
        assert row.accuracy == pytest.approx(is_correct.mean())
        true_positives = group.actual_class[is_correct].sum()
        assert row.f1 == pytest.approx(
            2 * true_positives / (group.actual_class + group.predicted_class).sum()
        )
        assert row.auc == pytest.approx(
            brute.roc_area(group.actual_class, group.probability)
        )
    diagnostics = {
        "class_balance",
        "class_report",
        "confusion_matrix",
        "roc_curve",
        "precision_recall_curve",
    }
    assert list_reports(tmp_path) > diagnostics


class SpyRidge(Ridge):
    """Ridge learner that counts `fit` calls and can simulate a lost cluster connection."""

    def __init__(self, should_fail: bool = False):
        self.breaks, self.fits = should_fail, 0

    def fit(self, examples, trials):
        if self.breaks:
            raise ConnectionError("made-up loss of the cluster")
        self.fits += 1
        return super().fit(examples, trials)


def test_cli_explores_csv_export(spark, small_dir, tmp_path, capsys):
    compounds = pd.read_parquet(f"{small_dir}/compounds.parquet").drop(
        columns=["row_id", "compound_id"]
    )
    csv_path = str(tmp_path / "assays.csv")
    ratings_path = f"{small_dir}/feature_applicability.parquet"
    compounds.rename(
        columns={"ic50_mm": "IC50, mM", "cc50_mm": "CC50, mM", "molwt": "MolWt"}
    ).to_csv(csv_path)
    cli.main(
        [
            "explore",
            "--input",
            csv_path,
            "--output",
            str(tmp_path / "out"),
            "--ratings",
            ratings_path,
        ]
    )

    assert "log_ic50" in capsys.readouterr().out
    expected = run_sql(profiling_sql.MOST_CORRELATED_DESCRIPTORS, small_dir)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out" / "top_correlated")), expected
    )
    assert len(list_reports(tmp_path / "out")) == 12


def test_cli_screens_candidates_with_saved_models(spark, small_dir, tmp_path):
    model_dir = str(tmp_path / "models")
    candidates_path = f"{small_dir}/screening_compounds.parquet"
    cli.main(
        [
            "train-screening",
            "--input",
            f"{small_dir}/compounds.parquet",
            "--output",
            model_dir,
        ]
    )
    cli.main(
        [
            "screen",
            "--input",
            candidates_path,
            "--model-folder",
            model_dir,
            "--output",
            str(tmp_path),
        ]
    )
    predictions = pd.read_parquet(tmp_path / "predictions").dropna()
    assert sorted(predictions.candidate_id) == sorted(brute.candidates(small_dir).index)


def test_cli_writes_builtin_report(spark, small_dir, tmp_path):
    cli.main(
        ["report", "missing_counts", "--data", small_dir, "--output", str(tmp_path)]
    )
    report_df = spark.read.parquet(str(tmp_path / "missing_counts"))
    assert_same_rows(
        report_df, run_sql(profiling_sql.MISSING_COUNTS_PER_COLUMN, small_dir)
    )


def test_readme_example_runs(spark, small_dir, tmp_path):
    (example,) = re.findall(
        r"```python\n(.*?)```",
        (Path(__file__).parents[1] / "README.md").read_text(),
        re.DOTALL,
    )
    exec(
        example,
        {
            "spark": spark,
            "assay_path": f"{small_dir}/compounds.parquet",
            "output_folder": str(tmp_path),
        },
    )
    (summary,) = spark.read.parquet(str(tmp_path / "classification_summary")).collect()
    assert (summary.task, summary.model, summary.n_settings) == (
        "potent",
        "tree",
        2,
    ) and summary.accuracy > 0.5


def test_cli_defaults_to_full_grids_and_rejects_unknown_names():
    base_args = ["task", "ic50", "--input", "nowhere", "--output", "nowhere"]
    (default_task,) = cli.configure_tasks(
        [TASKS["ic50"]], cli.build_parser().parse_args(base_args)
    )
    assert tuple(default_task.models) == REGRESSORS
    options = cli.build_parser().parse_args(
        [*base_args, "--models", "ridge", "--grid", '{"ridge": {"alpha": [3]}}']
    )
    assert [
        spec.settings()
        for spec in cli.configure_tasks([TASKS["ic50"]], options)[0].models
    ] == [[{"alpha": 3}]]
    for invalid_args in (
        ["--models", "logistic"],
        ["--grid", '{"ridge": {"depth": [3]}}'],
    ):
        with pytest.raises(SystemExit):
            cli.main([*base_args, *invalid_args])


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (profiling.class_balance, 8),
        (models.ridge_regressor, 0),
        (models.knn_regressor, 0),
        (models.extra_trees_classifier, 0),
        (models.class_embedding, 0),
    ],
)
def test_tables_without_complete_rows_return_empty_or_null_results(
    spark, small_dir, tmp_path, query, rows
):
    made_up.write_incomplete_tables(Path(small_dir), tmp_path)
    assert len(query(spark, str(tmp_path)).collect()) == rows
