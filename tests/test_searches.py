"""Hyperparameter search failures, reruns, custom stages, and scoring with the resulting models."""

import json
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from assayflow import cli
from assayflow.errors import InputError
from assayflow.learners.boosting import GradientBoosting
from assayflow.learners.linear import Logistic, Ridge
from assayflow.learners.svr import SupportVectorRegression
from assayflow.plans.experiment import run_task
from assayflow.plans.grids import ModelSpec
from assayflow.plans.search import cross_validation
from assayflow.plans.tasks import TASKS, Task
from assayflow.stages.columnwise import CorrelationFilter
from tests import brute_force as brute
from tests.tables import make_df
from tests.test_jobs import make_linear_signal_df, run_search


def write_few_columns(small_dir: str, path, n_rows: int | None = None) -> str:
    columns = ["row_id", "ic50_mm", "cc50_mm", "si", "molwt", "tpsa", "mollogp"]
    pd.read_parquet(f"{small_dir}/compounds.parquet", columns=columns)[
        :n_rows
    ].to_parquet(path)
    return str(path)


class OutOfMemoryLearner(Ridge):
    """Ridge learner that simulates a worker out-of-memory error while `is_starved` is true."""

    is_starved = True

    def fit(self, examples, trials):
        def fail(batches):
            raise MemoryError("made-up lack of memory")

        return super().fit(
            examples.mapInArrow(fail, examples.schema) if self.is_starved else examples,
            trials,
        )


def test_rerunning_one_model_on_new_data_preserves_other_summary_rows(
    spark, small_dir, tmp_path
):
    specs = [
        ModelSpec(name, Logistic(), {"c": (1,), "penalty": ("l2",)})
        for name in ("kept", "rerun")
    ]
    summaries = []
    for n_rows, models in ((None, specs), (120, specs[1:])):
        source = write_few_columns(small_dir, tmp_path / f"{n_rows}.parquet", n_rows)
        run_task(
            spark,
            source,
            str(tmp_path / "out"),
            Task("t", "si", lambda df: df, models, threshold=8.0),
        )
        summary = spark.read.parquet(str(tmp_path / "out" / "classification_summary"))
        summaries.append(summary.orderBy("model").collect())
    assert (
        summaries[0][0] == pytest.approx(summaries[1][0])
        and summaries[1][1].n_test < summaries[0][1].n_test
    )


def test_unconverged_fit_has_null_scores(spark, monkeypatch):
    monkeypatch.setattr("assayflow.learners.newton.MOST_SCANS", 1)
    spec = ModelSpec(
        "svr",
        SupportVectorRegression(),
        {"c": (1,), "epsilon": (0.1,), "kernel": ("linear",)},
    )
    result, test_predictions = run_search(make_linear_signal_df(spark), spec)
    assert result.fold_scores == [[None] * 5] and not test_predictions.num_rows


def test_rejects_duplicate_row_ids(spark):
    with pytest.raises(InputError, match="must be unique"):
        run_search(
            make_linear_signal_df(spark).union(make_linear_signal_df(spark).limit(3)),
            ModelSpec("m", Ridge(), {"alpha": (1,)}),
        )


def test_held_out_rows_do_not_leak_into_stage_fit(spark):
    frame = pd.DataFrame(
        np.random.default_rng(30).normal(size=(200, 3)), columns=["a", "c", "label"]
    )
    train, test = brute.split(frame := frame.assign(b=frame.a))
    frame.loc[
        [*test.index, *brute.make_folds(train, stratified=False)[2][1].index], "b"
    ] = 100.0
    spec = ModelSpec("ridge", Ridge(), {"alpha": (1,)}, {"filter": CorrelationFilter()})
    result, _ = run_search(make_df(spark, **frame), spec)
    assert [fitted.stages[0]["dropped"] for fitted in result.fold_stages[0]] == [
        [],
        [],
        ["b"],
        [],
        [],
    ]


def test_cli_screens_candidates_with_best_model_per_task(spark, small_dir, tmp_path):
    raw_candidates = pd.read_parquet(f"{small_dir}/screening_compounds.parquet").drop(
        columns="submitted_at"
    )
    raw_candidates.rename(columns={"molwt": "MolWt", "tpsa": "TPSA"}).to_parquet(
        tmp_path / "candidates.parquet"
    )
    path_args = [
        "--input",
        f"{small_dir}/compounds.parquet",
        "--candidates",
        str(tmp_path / "candidates.parquet"),
    ]
    model_args = ["--models", "ridge", "lasso", "logistic"]
    cli.main(
        [
            "screen-best",
            "ic50",
            "si_gt8",
            *path_args,
            "--output",
            str(tmp_path),
            *model_args,
        ]
    )

    predictions, searches = (
        spark.read.parquet(str(tmp_path / name)).toPandas()
        for name in ("predictions", "best_setting")
    )
    best_models = searches.loc[searches.groupby("task").cv_score.idxmax()].set_index(
        "task"
    )
    assert len(searches) == 3 and set(zip(predictions.task, predictions.model)) == set(
        best_models.model.items()
    )
    ic50_preds, si_preds = (
        group.set_index("candidate_id") for _, group in predictions.groupby("task")
    )
    assert (
        ic50_preds.predicted_class.isna().all()
        and (si_preds.predicted_class == (si_preds.score > 0.5)).all()
    )

    frame = brute.load_compounds(small_dir)
    candidates = brute.candidates(small_dir)
    train, _ = brute.split(brute.task_table(frame, "ic50").dropna(subset="label"))
    project, _ = brute.fit_preparation(train, brute.correlation_score)
    fit_args = (
        project(train),
        train.label.to_numpy(),
        json.loads(best_models.best_params["ic50"])["alpha"],
    )
    weights = (
        brute.fit_ridge(*fit_args)
        if best_models.model["ic50"] == "ridge"
        else brute.fit_elastic_net(*fit_args, l1_ratio=1)
    )
    features = project(
        brute.task_features(
            candidates.join(brute.base_features(candidates, frame)), "ic50"
        )
    )
    assert (
        sorted(ic50_preds.index) == sorted(si_preds.index) == sorted(candidates.index)
    )
    np.testing.assert_allclose(
        ic50_preds.score[candidates.index],
        brute.with_intercept(features) @ weights,
        atol=1e-5,
    )
