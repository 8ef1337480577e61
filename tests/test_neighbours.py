"""The nearest-neighbour join matches brute force with many cells, ties, heavily duplicated points and outliers."""

import tracemalloc

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from assayflow.operators.neighbours import NeighbourIndex
from assayflow.operators.pivots import MINKOWSKI_POWERS, Cells, manhattan_lower_bounds
from tests import brute_force as brute
from tests.tables import assert_same_rows, physical_plan

# Neighbour recall@10 for the first 3,000 distinct sample compounds after 1,000 exact (all-pairs) t-SNE iterations.
EXACT_TSNE_NEIGHBOUR_RECALL = 0.579


def make_points_df(spark, id_col: str, points_by_space: dict[int, np.ndarray]):
    rows = [
        (space, i, point.tolist())
        for space, points in points_by_space.items()
        for i, point in enumerate(points)
    ]
    return spark.createDataFrame(rows, f"space int, {id_col} bigint, x array<double>")


def make_edge_case_points(
    rng: np.random.Generator, num_rows: int
) -> dict[int, np.ndarray]:
    heavy_tailed = rng.standard_cauchy((num_rows, 6))
    heavy_tailed[::3] = 0.25
    return {
        0: heavy_tailed,
        1: rng.integers(-3, 4, (num_rows, 3)).astype(float),
        2: rng.normal(size=(3, 2)),
    }


def test_exact_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(9)
    points = make_edge_case_points(rng, 3000)
    queries = make_edge_case_points(rng, 150)
    expected = [
        (space, metric, query_id, rank + 1, row_id, distances[row_id])
        for space in points
        for metric, power in MINKOWSKI_POWERS.items()
        for query_id, distances in enumerate(
            brute.distances(queries[space], points[space], power)
        )
        for rank, row_id in enumerate(np.argsort(distances, kind="stable")[:5])
    ]
    columns = ["space", "metric", "query_id", "place", "row_id", "distance"]
    for cell_points, task_points in ((40, 40), (1500, 1500), (1500, 400)):
        index = NeighbourIndex(
            make_points_df(spark, "row_id", points),
            5,
            cell_points,
            task_points,
            task_queries=30,
        )
        result = index.nearest(
            make_points_df(spark, "query_id", queries | {7: np.zeros((1, 2))}),
            list(MINKOWSKI_POWERS),
        )
        assert_same_rows(
            result.select(columns), pd.DataFrame(expected, columns=columns)
        )
    assert "Cartesian" not in physical_plan(
        result
    ) and "NestedLoop" not in physical_plan(result)


@settings(deadline=None, database=None)
@given(
    st.integers(0, 10_000),
    st.sampled_from([0, 1]),
    st.sampled_from([0, 1e9]),
    st.sampled_from([1, 2]),
)
def test_cell_lower_bounds_never_exceed_true_distances(seed, space, offset, power):
    points, queries = np.split(
        make_edge_case_points(np.random.default_rng(seed), 330)[space] ** 3 + offset,
        [300],
    )
    cells = Cells.over(points, 20)
    ((_, lower_bounds, _),) = cells.measured(
        points, cell_ids := cells.of(points)
    ).bounds(queries, power)
    assert (lower_bounds[:, cell_ids] <= brute.distances(queries, points, power)).all()


def prepare_train_test(data_dir: str) -> list[pd.DataFrame]:
    splits = brute.split(
        brute.task_table(brute.load_compounds(data_dir), "ic50").dropna(subset="label")
    )
    project, _ = brute.fit_preparation(splits[0], brute.correlation_score)
    return [
        pd.DataFrame(project(split), split.index).join(split.label).sort_index()
        for split in splits
    ]


def test_distance_computations_per_query_grow_sublinearly_with_table_size(
    spark, data_root
):
    train, test = (
        split.values[:, :-1] for split in prepare_train_test(str(data_root / "sf0.1"))
    )
    queries_df = make_points_df(spark, "query_id", {0: np.unique(test, axis=0)[::20]})
    cost_per_query = {}
    for num_rows in (2000, 16_000):
        index = NeighbourIndex(
            make_points_df(spark, "row_id", {0: train[:num_rows]}), 9
        )
        for metric in MINKOWSKI_POWERS:
            distance_counter = spark.sparkContext.accumulator(0)
            num_queries = (
                len(index.nearest(queries_df, [metric], distance_counter).collect()) / 9
            )
            cost_per_query[metric, num_rows] = distance_counter.value / num_queries
    assert cost_per_query["euclidean", 16_000] < min(
        5 * cost_per_query["euclidean", 2000], 4000
    ), cost_per_query
    assert (
        cost_per_query["manhattan", 16_000] < 7 * cost_per_query["manhattan", 2000]
    ), cost_per_query


@pytest.mark.parametrize("width", [2, 12])
def test_approximate_search_tunes_probe_count_to_target_recall(spark, width):
    points, queries = np.split(
        np.random.default_rng(10).normal(size=(4800, width)), [4000]
    )
    index = NeighbourIndex(
        make_points_df(spark, "row_id", {0: points}), 5, cell_points=64
    )
    # Make every second ID divisible by 100, so half of the queries are sampled for recall.
    queries_df = make_points_df(spark, "query_id", {0: queries}).selectExpr(
        "space", "50 * query_id AS query_id", "x"
    )
    num_probes = index.probes_for(queries_df, recall=0.95)
    result = (result_df := index.probed(queries_df, num_probes)).toPandas()
    kth_distance = np.sort(brute.distances(queries, points), axis=1)[:, 4]
    hits = result.distance <= kth_distance[result.query_id // 50] * (1 + 1e-12)
    assert len(result) == 5 * len(queries) and num_probes <= 2 * width
    assert 0.93 < hits.mean() < 1
    assert index.recall_of(result_df, queries_df).first()[1:] == (
        400,
        pytest.approx(hits[result.query_id % 100 == 0].mean()),
    )


def test_approximate_search_returns_k_neighbours_for_isolated_points(spark):
    # Each of the two outliers ends up alone in its bounding box.
    line = np.column_stack([np.linspace(0, 1, 12_000), np.zeros(12_000)])
    points = np.vstack([line, [[0.5, 9.0], [0.2, -7.0]]])
    index = NeighbourIndex(
        make_points_df(spark, "row_id", {0: points}), 5, cell_points=500
    )
    assert (
        index.nearly_nearest(
            make_points_df(spark, "query_id", {0: points[-500:]})
        ).count()
        == 5 * 500
    )


@settings(deadline=None, database=None)
@given(st.integers(0, 10_000), st.sampled_from([0, 1]), st.sampled_from([0, 1e9]))
def test_manhattan_lower_bounds_never_exceed_true_distances(seed, space, offset):
    points, queries = np.split(
        make_edge_case_points(np.random.default_rng(seed), 90)[space] ** 3 + offset,
        [60],
    )
    assert (
        manhattan_lower_bounds(queries, points) <= brute.distances(queries, points, 1)
    ).all()


def test_manhattan_lower_bounds_are_tight_for_clustered_points():
    points, queries = np.random.default_rng(13).normal(size=(2, 50, 20)) * [
        [[0.1]],
        [[1]],
    ]
    assert (
        manhattan_lower_bounds(queries, points) / brute.distances(queries, points, 1)
    ).mean() > 0.98
