"""Physical plans prune columns, push down filters, and avoid cross joins and single-partition shuffles."""

import re

import pytest

from assayflow.queries import cleaning, evaluation, models, profiling
from tests.tables import physical_plan

ROW_LEVEL_QUERIES = [
    cleaning.quantile_trim,
    evaluation.precision_recall_points,
    evaluation.residuals,
    evaluation.roc_points,
    models.knn_regressor,
    profiling.box_outliers,
]


@pytest.mark.parametrize("query", ROW_LEVEL_QUERIES, ids=lambda query: query.__name__)
def test_row_level_queries_stay_distributed(spark, small_dir, query):
    plan = physical_plan(query(spark, small_dir))
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoopJoin|BatchEvalPython", plan
    )


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (evaluation.regression_metrics, "run_id:bigint,actual:double,predicted:double"),
        (
            evaluation.ranking_metrics,
            "run_id:bigint,actual_class:int,probability:double",
        ),
        (evaluation.class_report, "run_id:bigint,actual_class:int,predicted_class:int"),
        (
            cleaning.quantile_trim,
            "row_id:bigint,ic50_mm:double,cc50_mm:double,si:double",
        ),
    ],
)
def test_scans_prune_unused_columns(spark, small_dir, query, columns):
    assert set(
        re.findall("ReadSchema: struct<(.*?)>", physical_plan(query(spark, small_dir)))
    ) == {columns}


def test_quantile_trim_pushes_down_filters(spark, small_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    plan = physical_plan(cleaning.quantile_trim(spark, small_dir))
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert (
        re.search(r"PushedFilters: .*LessThanOrEqual\(ic50_mm", plan)
        and "Exchange" not in plan
    )
