"""Global ordering is exact without shuffling to a single partition, and skewed joins preserve every row."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import count

from assayflow.operators import splits
from assayflow.operators.joins import join_group_summary
from assayflow.operators.ordering import add_running_totals, compute_slice_boundaries
from tests import brute_force as brute
from tests.tables import assert_same_rows, physical_plan


@pytest.mark.parametrize("rows", [0, 1, 10, 20_001])
def test_holdout_selects_rows_with_smallest_hashes(spark, rows):
    _, expected = brute.split(pd.DataFrame(index=range(rows)))
    holdout_df = splits.split_holdout(
        spark.range(0, rows, numPartitions=5).toDF("row_id")
    ).where("is_test")
    assert sorted(row.row_id for row in holdout_df.collect()) == sorted(expected.index)


def test_stratified_folds_balance_rare_class(spark):
    df = spark.range(0, 9001, numPartitions=7).selectExpr(
        "id AS row_id", "int(id % 17 = 0) AS label"
    )
    assignments = (
        splits.assign_holdout_and_folds(df, stratify_by="label")
        .toPandas()
        .set_index("row_id")
    )
    train, test = brute.split(assignments)
    assert test.is_test.all() and test.fold.isna().all()
    assert [
        set(held_out.fold) for _, held_out in brute.make_folds(train, stratified=True)
    ] == [{0}, {1}, {2}, {3}, {4}]
    assert np.ptp(pd.crosstab(train.label, train.fold).to_numpy(), axis=1).max() <= 1


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_carry_across_slices(spark, descending):
    rng = np.random.default_rng(8)
    pdf = pd.DataFrame(
        {
            "key": rng.choice(3, 500, p=[0.8, 0.19, 0.01]),
            "at": rng.permutation(500) - 250,
        }
    )
    pdf["n"] = rng.integers(0, 5, 500)
    df = spark.createDataFrame(pdf)
    totals_df = add_running_totals(
        df, ["key"], "at", ["n"], compute_slice_boundaries(df, "at"), descending
    )

    groups = pdf.sort_values("at", ascending=not descending).groupby("key").n
    assert_same_rows(
        totals_df,
        pdf.assign(
            running_n=groups.cumsum(),
            total_n=groups.transform("sum"),
            next_n=groups.shift(-1),
        ),
    )
    assert "SinglePartition" not in physical_plan(totals_df)


def test_uses_salted_join_when_summary_exceeds_broadcast_threshold(spark):
    df = spark.range(0, 900, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 0, id % 40) AS key", "id % 2 AS value"
    )
    summary = df.groupBy("key").agg(count("*").alias("n"))
    broadcast_df = join_group_summary(df, summary, ["key"])
    salted_df = join_group_summary(df, summary, ["key"], broadcast_bytes=1024)
    assert_same_rows(salted_df, broadcast_df.toArrow())
    assert salted_df.count() == 900
    assert "BroadcastHashJoin" in physical_plan(
        broadcast_df
    ) and "Broadcast" not in physical_plan(salted_df)
