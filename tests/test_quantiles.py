"""Exact quantiles match NumPy for any input, regardless of partitioning."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from assayflow.operators import quantiles
from assayflow.operators.quantiles import OrderStatistics, exact_quantiles
from tests.made_up import INF, NAN
from tests.tables import make_df

PROBABILITIES = [0, 0.01, 0.25, 0.5, 0.75, 0.99, 1]


def test_quartiles_interpolate_and_ignore_null_and_non_finite_values(spark):
    df = make_df(spark, x=[1, 2, 3, 10, None, NAN, INF, -INF], empty=[None] * 8)
    assert exact_quantiles(df, ["x", "empty"], [0.25, 0.5, 0.75]) == {
        "x": [1.75, 2.5, 4.75],
        "empty": [None] * 3,
    }
    assert exact_quantiles(df.limit(0), ["x"], [0.5]) == {"x": [None]}
    with pytest.raises(ValueError):
        exact_quantiles(df, ["x"], [1.5])


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.floats(-1e300, 1e300), min_size=1, max_size=40))
def test_order_statistics_match_sorted_values(spark, values):
    result = OrderStatistics(make_df(spark, x=values), "array(x)", 1).at(
        np.arange(len(values))[None, None]
    )
    assert result.ravel().tolist() == sorted(values)


def test_multi_pass_quantiles_handle_pathological_distributions(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "MOST_DIVISIONS", 16)
    rng = np.random.default_rng(1)
    columns = {
        "narrow": 1e9 + rng.random(6000),
        "hot": np.where(rng.random(6000) < 0.4, 5.0, rng.normal(5, 0.01, 6000)),
        "wide": rng.choice([-1, 1], 6000) * 10 ** rng.uniform(-25, 25, 6000),
    }
    result = exact_quantiles(make_df(spark, **columns), list(columns), PROBABILITIES)
    for name, values in columns.items():
        np.testing.assert_allclose(
            result[name], np.quantile(values, PROBABILITIES), rtol=1e-13
        )


def test_overlapping_subsets_with_median_imputation(spark):
    rng = np.random.default_rng(2)
    columns = {
        f"x{i}": np.where(rng.random(61) < missing_rate, NAN, rng.normal(size=61))
        for i, missing_rate in enumerate((0, 0.2, 0.7))
    }
    subsets = [f"row_id % 4 != {i}" for i in range(4)]
    order_stats = OrderStatistics(
        make_df(spark, **columns), "array(x0, x1, x2)", 3, subsets
    )
    for fold, by_column in enumerate(
        order_stats.quantiles(PROBABILITIES, fill_gaps=True)
    ):
        for values, result in zip(columns.values(), by_column):
            subset = values[np.arange(61) % 4 != fold]
            np.testing.assert_allclose(
                result,
                np.quantile(
                    np.nan_to_num(subset, nan=np.nanmedian(subset)), PROBABILITIES
                ),
            )


def test_approximate_percentiles_stay_within_rank_error(spark):
    df = spark.range(0, 200_000, numPartitions=7).selectExpr(
        "double(pmod(id * 7919, 200000)) AS x"
    )
    for _, pct, n, estimate in quantiles.approximate_percentiles(
        df, ["x"], (25, 50, 99)
    ).collect():
        assert n == 200_000
        assert abs(estimate / n - pct / 100) <= 0.001
