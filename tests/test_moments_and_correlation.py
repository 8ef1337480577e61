"""Matrix aggregates are numerically stable and independent of partitioning and batching."""

import numpy as np
import pandas as pd
import pytest

from assayflow.operators import correlation
from assayflow.operators.batches import aggregate_batches
from assayflow.operators.moments import Moments, resolve_component_count, moments
from tests import brute_force as brute
from tests.made_up import NAN
from tests.tables import make_df

pytestmark = pytest.mark.usefixtures("small_batches")


def compute_correlation_matrix(spark, **columns) -> pd.DataFrame:
    pairs = correlation.correlations(
        make_df(spark, **columns), list(columns)
    ).toPandas()
    return pairs.pivot(index="col_a", columns="col_b", values="r").loc[
        list(columns), list(columns)
    ]


def test_tree_aggregation_preserves_partition_order(spark):
    df = spark.range(0, 500, numPartitions=11).where("id < 100 OR id >= 200")
    merged = aggregate_batches(
        df,
        lambda batch: batch["id"].to_pylist(),
        lambda left, right: left + right,
        fan_in=2,
    )
    assert merged == [*range(100), *range(200, 500)]
    assert aggregate_batches(df.where("false"), len, max) is None


def test_constant_column_has_exactly_zero_scatter(spark):
    values = 1e9 + np.random.default_rng(3).normal(size=200)
    stats = moments(
        make_df(spark, x=[*values, NAN], constant=[0.1] * 201), ["x", "constant"]
    )
    assert stats.n == 200
    assert stats.scatter[0, 0] == pytest.approx(200 * values.var(), rel=1e-6)
    assert stats.scatter[1].tolist() == [0, 0]


def test_pca_is_accurate_with_large_magnitude_column():
    rng = np.random.default_rng(4)
    matrix = (
        rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * [1, 1e7, 1, 0.1, 3, 1]
    )
    project, expected_variances = brute.components(matrix)
    variances, loadings = Moments.of(matrix).principal_axes()
    np.testing.assert_allclose(variances, expected_variances, rtol=1e-7)
    np.testing.assert_allclose(
        (matrix - matrix.mean(axis=0)) @ loadings.T,
        project(matrix),
        rtol=1e-7,
        atol=1e-6,
    )


def test_duplicate_column_adds_component_with_zero_variance_and_loadings():
    matrix = np.random.default_rng(5).normal(size=(50, 2))[:, [0, 1, 0]]
    variances, loadings = Moments.of(matrix).principal_axes()
    assert variances[2] == 0 and not loadings[2].any()


def test_explained_variance_must_strictly_exceed_threshold():
    assert resolve_component_count(np.array([3.0, 1.0]), 0.75) == 2
    assert resolve_component_count(np.array([3.0, 1.0]), 0.74) == 1
    assert resolve_component_count(np.zeros(2), 0.95) == 0


def test_correlation_uses_pairwise_complete_rows(spark):
    rng = np.random.default_rng(6)
    signal = rng.normal(size=300)
    columns = {
        name: np.where(
            rng.random(300) < 0.3, NAN, offset + scale * (signal + rng.normal(size=300))
        )
        for name, offset, scale in (
            ("plain", 0, 1),
            ("shifted", 1e6, -1),
            ("huge", 0, 1e12),
        )
    }
    np.testing.assert_allclose(
        compute_correlation_matrix(spark, **columns),
        pd.DataFrame(columns).corr(),
        atol=1e-9,
    )


def test_correlation_is_undefined_for_column_constant_on_pairwise_complete_rows(spark):
    corr_matrix = compute_correlation_matrix(
        spark,
        a=[1e9, 7.3, 5.1] + [0.1] * 9,
        b=[None] * 3 + list(range(9)),
        c=[1e12] * 3 + list(range(9)),
    )
    assert np.isnan(corr_matrix.loc["a", "b"]) and np.isnan(corr_matrix.loc["b", "a"])
    assert corr_matrix.loc["c", "b"] == pytest.approx(1, abs=1e-12)


def test_near_duplicate_of_dropped_column_is_also_dropped(spark):
    base, noise = np.random.default_rng(7).normal(size=(2, 400))
    df = make_df(
        spark,
        a=base,
        b=base + 0.25 * noise,
        c=base + 0.5 * noise,
        constant=[1] * 400,
        d=noise,
    )
    report = correlation.near_duplicates(df, df.columns[1:], 0.95).collect()
    assert {row.feature: row.first_match for row in report if row.dropped} == {
        "b": "a",
        "c": "b",
    }
