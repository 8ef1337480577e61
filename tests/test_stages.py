"""Stages are fitted on training rows only, compose into a pipeline, and can be saved and reloaded."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel

from assayflow.errors import FitError
from assayflow.stages.columnwise import (
    TopKFeatureSelector,
    CorrelationFilter,
    MedianImputer,
    RobustScaler,
    VarianceFilter,
)
from assayflow.stages.components import PrincipalComponents
from assayflow.stages.preparation import Preparation, PreparationModel
from tests.made_up import NAN
from tests.tables import assert_same_rows, collect_column, make_df


def test_imputer_applies_training_medians_to_new_data(spark):
    model = MedianImputer(columns=["x", "empty"]).fit(
        make_df(spark, x=[1, 2, 3, 10, None], empty=[None] * 5)
    )
    imputed_df = model.transform(make_df(spark, x=[NAN, 100], empty=[1, 1]))
    assert imputed_df.columns == ["row_id", "x"]
    assert collect_column(imputed_df, "x") == [2.5, 100]


def test_sparse_column_is_filtered_by_population_variance_and_left_unscaled(spark):
    df = make_df(spark, b=[0, 0, 0, 0, 0, 5])
    assert VarianceFilter(columns=["b"], threshold=4).fit(df).transform(df).columns == [
        "row_id"
    ]
    assert VarianceFilter(columns=["b"], threshold=3.4).fit(df).transform(
        df
    ).columns == ["row_id", "b"]
    assert collect_column(RobustScaler(columns=["b"]).fit(df).transform(df), "b") == [
        0,
        0,
        0,
        0,
        0,
        5,
    ]


def test_correlation_filter_keeps_earlier_column(spark):
    df = make_df(spark, a=[1, 2, 3, 4], b=[1, 0, 0, 1], c=[-2, -4, -6, -8])
    assert CorrelationFilter(columns=["c", "b", "a"]).fit(df).transform(df).columns == [
        "row_id",
        "b",
        "c",
    ]


@pytest.mark.parametrize("score", ["regression_f", "anova_f"])
def test_selector_ranks_perfect_features_first_constants_last_and_breaks_ties_by_later_column(
    spark, score
):
    perfect = [0.1] * 3 + [0.7] * 3
    noisy = [0.3, 0.1, 0.9, 0.7, 0.8, 1.1]
    df = make_df(
        spark,
        label=[0, 0, 0, 1, 1, 1],
        perfect=perfect,
        noisy=noisy,
        copy=noisy,
        constant=[0.1] * 6,
    )
    report = TopKFeatureSelector(columns=df.columns[2:], score=score, count=2).report(
        df
    )
    assert collect_column(report, "feature", order="place") == [
        "perfect",
        "copy",
        "noisy",
        "constant",
    ]
    assert collect_column(report, "score", order="place")[::3] == [float("inf"), None]


@pytest.mark.parametrize(
    ("fused", "single"), [("correlation", "regression_f"), ("mutual_information",) * 2]
)
def test_fused_preparation_matches_five_stage_pipeline(
    spark, tmp_path, small_batches, fused, single
):
    rng = np.random.default_rng(12)
    label = rng.normal(size=200)
    columns = {}
    for i in range(12):
        is_missing = rng.random(200) < i / 40
        columns[f"x{i}"] = np.where(
            is_missing, NAN, (i + 1) * (label * rng.random() + rng.normal(size=200))
        )
    columns |= {"faint": 0.01 * label, "empty": [None] * 200}
    df = make_df(spark, label=label, **columns)
    names = list(columns)
    train_df = df.where("row_id < 150")

    stages = [
        MedianImputer(columns=names),
        VarianceFilter(columns=names),
        RobustScaler(columns=names),
        TopKFeatureSelector(columns=names, score=single, count=9),
        PrincipalComponents(columns=names),
    ]
    Pipeline(stages=stages).fit(train_df).save(str(tmp_path / "stages"))
    Preparation(columns=names, score=fused, kept_features=9).fit(train_df).save(
        str(tmp_path / "unit")
    )

    fused_model = PreparationModel.load(str(tmp_path / "unit"))
    pipeline = PipelineModel.load(str(tmp_path / "stages"))
    output_cols = ["row_id", *fused_model.outputs()]
    assert len(output_cols) == 10
    assert_same_rows(
        fused_model.transform(df).select(output_cols),
        pipeline.transform(df).select(output_cols).toArrow(),
    )


def test_preparation_fails_with_too_few_usable_features(spark):
    df = make_df(spark, label=[0, 1, 2], x=[1, 5, 2], constant=[1, 1, 1])
    with pytest.raises(FitError):
        Preparation(columns=["constant"]).fit(df)
    with pytest.raises(FitError):
        Preparation(columns=["x", "constant"], components=2).fit(df)
