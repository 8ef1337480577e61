"""Test row-level arithmetic, features and labels on cases small enough to check by hand."""

import math

import pytest
from pyspark.sql import functions as F

from assayflow.functions import numeric
from assayflow.operators import cleaning, features, labels
from assayflow.operators.labels import LabelRule
from assayflow.plans import recipes
from tests.made_up import INF, NAN
from tests.tables import collect_column, physical_plan, make_df


def test_literals_round_trip_through_sql_exactly(spark):
    values = [0.1, -1e-8, 5e-324, 1.7976931348623157e308, 1 / 3, INF, -INF]
    literals = ", ".join(map(numeric.literal, [*values, NAN, None]))
    assert list(spark.sql(f"SELECT {literals}").first()) == [*values, None, None]


def test_undefined_logs_and_roots_are_null(spark):
    result = features.add_logs_and_roots(
        make_df(spark, x=[-2, -1, -0.5, 0, 4, NAN, INF, None]), ["x", "absent"]
    )
    assert result.columns == ["row_id", "x", "log_x", "sqrt_x"]
    assert collect_column(result, "log_x") == pytest.approx(
        [None, None, math.log(0.5), 0, math.log(5), None, None, None]
    )
    assert collect_column(result, "sqrt_x") == [
        None,
        None,
        None,
        0,
        2,
        None,
        None,
        None,
    ]


def test_undefined_ratios_and_products_are_null(spark):
    df = make_df(spark, a=[6, 1, 1, NAN, 1e308], b=[2, -1, INF, 1, 3])
    assert collect_column(
        features.add_ratios(df, {"r": ("a", "b")}, offset=1), "r"
    ) == [2, None, None, None, 2.5e307]
    assert collect_column(features.add_products(df, {"p": ("a", "b")}), "p") == [
        12,
        -1,
        None,
        None,
        None,
    ]


def test_block_statistics_ignore_null_and_non_finite_values(spark):
    df = make_df(
        spark,
        v1=[1, 0.1, None, NAN],
        v2=[2, 0.1, 5, None],
        v3=[6, 0.1, INF, None],
        v_other=[9] * 4,
    )
    result = features.add_block_stats(df, "v", "absent", exclude=["v_other"])
    assert collect_column(result, "v_sum") == pytest.approx([9, 0.3, 5, 0])
    assert collect_column(result, "v_std") == [
        pytest.approx(math.sqrt(7)),
        0,
        None,
        None,
    ]


def test_fragment_totals_include_previously_derived_totals(spark):
    names = "fr_nh0 fr_nh1 fr_nh2 fr_nitro fr_nitro_arom fr_nitro_arom_nonortho fr_halogen numaromaticrings".split()
    base_df = recipes.add_base_features(
        spark.createDataFrame([(1, 2, 0, 1, 1, 0, 3, 9)], names)
    )
    assert base_df.columns == [*names, "fr_nitro_total", "fr_amine_total", "fr_total"]
    assert base_df.first().fr_total == 13

    row = recipes.fragment_presence(base_df).first()
    assert (row.fr_total, row.fr_nitro_total, row.fr_amine_total) == (26, 2, 3)
    assert (
        row.fr_aromatic_total,
        row.fr_halogen_total,
        row.fr_nh2_bin,
        row.fr_total_bin,
    ) == (1, 3, 0, 1)


def test_column_names_can_contain_special_characters(spark):
    name = "IC50, mM > `x`.y"
    df = make_df(spark, **{name: [0, None, 3, 100]})
    assert collect_column(cleaning.fill_with_medians(df, [name]), name) == [
        0,
        3,
        3,
        100,
    ]
    assert cleaning.compute_trim_cutoffs(
        cleaning.drop_incomplete(df, [name]), [name], 0.5
    ) == {name: 3}
    assert collect_column(features.add_logs(df, [name]), f"log_{name}")[0] == 0


def test_positive_labels_require_value_strictly_above_threshold(spark):
    rules = {
        "by_median": LabelRule("si"),
        "by_constant": LabelRule("si", 8),
        "by_least": LabelRule(
            "si", lambda df, column: df.agg(F.min(column)).first()[0]
        ),
        "never": LabelRule("si", 100),
    }
    labelled_df = labels.add_labels(make_df(spark, si=[1, 2, 3, 8, 9, NAN]), rules)
    assert collect_column(labelled_df, "by_median") == [0, 0, 0, 1, 1, 0]
    assert collect_column(labelled_df, "by_constant") == [0, 0, 0, 0, 1, 0]
    assert collect_column(labelled_df, "by_least") == [0, 1, 1, 1, 1, 0]
    assert sorted(labels.class_balance(labelled_df, ["never"]).collect()) == [
        ("never", 0, 6),
        ("never", 1, 0),
    ]


def test_recipes_avoid_python_udfs_and_shuffles(spark, small_dir):
    base_df = recipes.add_base_features(
        spark.read.parquet(f"{small_dir}/compounds.parquet")
    )
    for recipe in (
        recipes.ic50_regression,
        recipes.si_regression,
        recipes.fragment_presence,
    ):
        plan = physical_plan(recipe(base_df))
        assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan
