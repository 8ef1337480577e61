"""Test metrics against hand-computed cases and check the error bound of the approximate curves."""

import numpy as np
import pandas as pd
import pytest

from assayflow.evaluation import classification, ranking, regression
from assayflow.operators import distributions
from assayflow.runtime import checkpointed
from tests.tables import assert_same_rows, collect_column, make_df


def test_rmse_is_square_root_of_mse(spark):
    scores = make_df(spark, actual=[0, 4], predicted=[2, 2])
    assert regression.regression_metrics(scores).collect() == [(2, 2, 4, 2, 0)]


@pytest.mark.parametrize(("actual_only", "axis"), [(False, (-1, 9)), (True, (0, 4))])
def test_axis_limits_span_plotted_values(spark, actual_only, axis):
    scores = make_df(spark, actual=[0, 4, 50], predicted=[-1, 9, None])
    points = regression.residual_points(scores, actual_only=actual_only)
    assert points.select("axis_low", "axis_high").collect() == [axis] * 2


def test_average_precision_is_not_interpolated(spark):
    scores = make_df(
        spark, actual_class=[0, 0, 1, 1], probability=[0.1, 0.4, 0.35, 0.8]
    )
    assert ranking.ranking_metrics(ranking.exact_thresholds(scores)).collect() == [
        (4, 2, 0.75, pytest.approx(5 / 6))
    ]


def test_predicted_class_without_support_has_zero_f1(spark):
    report = classification.class_report(
        make_df(spark, actual_class=[0, 0], predicted_class=[0, 1])
    )
    assert collect_column(report, "entry", order="entry") == [
        "0",
        "1",
        "macro",
        "weighted",
    ]
    assert collect_column(report, "f1", order="entry") == pytest.approx(
        [2 / 3, 0, 1 / 3, 2 / 3]
    )


def test_histogram_includes_max_value_in_last_bin(spark):
    df = make_df(spark, x=[0, 1, 4, 4, None])
    bins = distributions.histogram(df, "x", bins=4)
    assert sorted(bins.collect()) == [
        (0, 0, 1, 1),
        (1, 1, 2, 1),
        (2, 2, 3, 0),
        (3, 3, 4, 2),
    ]
    assert distributions.histogram(df.limit(0), "x").isEmpty()
    assert distributions.kernel_density(df.where("x = 4"), "x").isEmpty()


def test_approximate_curves_have_bounded_size_and_error_across_distributions(spark):
    rng, num_rows = np.random.default_rng(17), 60_000
    probs = rng.random(num_rows)
    runs = {
        "even": (rng.random(num_rows) < probs, probs),
        "squeezed": (rng.random(num_rows) < probs, 0.5 + 1e-9 * probs),
        "rare": (rng.random(num_rows) < probs**400, probs),
        "inverted": (rng.random(num_rows) > probs, probs**30),
        "tied": (
            rng.random(num_rows) < probs,
            np.where(np.abs(probs - 0.7) < 0.2, 0.7, probs),
        ),
    }
    frames = [
        pd.DataFrame({"run": run, "actual_class": 1 * label, "probability": score})
        for run, (label, score) in runs.items()
    ]
    scores = checkpointed(spark.createDataFrame(pd.concat(frames)))
    approx = ranking.approx_thresholds(scores, ["run"])
    exact = ranking.exact_thresholds(scores, ["run"])
    assert max(row["count"] for row in approx.groupBy("run").count().collect()) < 4096
    assert_same_rows(
        ranking.ranking_metrics(approx, ["run"]),
        ranking.ranking_metrics(exact, ["run"]).toArrow(),
        1e-3,
    )
