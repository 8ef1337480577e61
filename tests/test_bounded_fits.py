"""Test that model fitting bounds data transfer, memory and storage without changing the results."""

import threading
import time
import tracemalloc

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark import RDD

from assayflow.learners import base, boosting, crowns, forest, growth, svr
from assayflow.learners.base import Trial, make_trials
from assayflow.learners.blocks import Block, to_blocks, repartition_examples
from assayflow.learners.forest import ExtraTrees, RandomForest
from assayflow.learners.linear import Ridge
from assayflow.learners.trees import STUB, Trees
from assayflow.operators.batches import CachedBatchTable, compute_fan_in, held_for_scans
from assayflow.plans import search
from assayflow.plans.grids import CLASSIFIERS, ModelSpec, select_specs
from assayflow.runtime import parallel_map
from assayflow.stages import columnwise
from assayflow.stages.preparation import PackedTable, by_correlation
from tests.tables import assert_same_rows, make_df
from tests.test_jobs import make_linear_signal_df
from tests.test_learners import make_examples, predictions


@pytest.mark.parametrize(
    "learner",
    [RandomForest(True), ExtraTrees()],
    ids=lambda value: type(value).__name__,
)
def test_shallow_forests_on_large_tables_skip_row_shuffle_with_same_predictions(
    spark, monkeypatch, learner
):
    x = np.random.default_rng(50).normal(size=(300, 9)) * [1, 1, 0, 0, 0, 0, 0, 1, 1]
    examples = make_examples(spark, x, x[:, 0] * x[:, 1] > 0)
    trials = make_trials(x.T, [{"trees": 10, "depth": 2}])
    shuffled_fit = learner.fit(examples, trials)
    monkeypatch.setattr(forest, "FEW_BYTES", 0)
    aggregated_fit = learner.fit(examples, trials)
    assert aggregated_fit.parts.count() == 1 < shuffled_fit.parts.count()
    assert_same_rows(
        aggregated_fit.predict(examples), shuffled_fit.predict(examples).toArrow(), 0
    )


def test_subtree_bundles_share_shuffled_rows(spark, monkeypatch):
    x = np.random.default_rng(51).normal(size=(300, 2))
    examples = make_examples(spark, x, x.prod(axis=1) > 0)
    trials = make_trials(x.T, [{"trees": 20, "depth": None}])
    test_examples = make_examples(spark, x + 0.1, np.zeros(300))
    expected = ExtraTrees().fit(examples, trials).predict(test_examples).toArrow()
    monkeypatch.setattr(crowns, "TASK_BYTES", 100 * 32)
    monkeypatch.setattr(crowns, "WAVE_BYTES", 0)
    monkeypatch.setattr(crowns, "HOST_NODES", 6000)
    (top_trees,) = (fitted := ExtraTrees().fit(examples, trials)).crowns
    block = Block(0, np.arange(300), np.zeros(300), x)
    assert (
        len(list(top_trees.visits(block, *top_trees.grove.pairs(block)))) == 4
        and len(top_trees.stubs) > 20
    )
    assert len(crowns._plan_waves(top_trees, 0)) == 4 and len(set(top_trees.host)) == 2
    assert_same_rows(fitted.predict(test_examples), expected, 0)


@pytest.mark.parametrize(
    "spec",
    select_specs(CLASSIFIERS, "knn", "random_forest", "extra_trees"),
    ids=lambda spec: spec.name,
)
def test_nonparametric_models_fit_one_view_at_a_time_on_large_tables(spec):
    fits = [(view, setting) for view in range(20) for setting in spec.settings()[::28]]
    trials = [Trial(i, view, 10, setting) for i, (view, setting) in enumerate(fits)]
    assert spec.learner.portions(trials, 1000) == spec.learner.batches(trials)
    trial_batches = spec.learner.portions(trials, 10**6)
    assert trial_batches == list(
        base.group_by_key(trials, lambda trial: trial.view).values()
    )


def test_parallel_searches_share_fit_concurrency_limit(spark):
    active_threads, concurrency_samples = set(), []

    class SlowFailingRidge(Ridge):
        def batches(self, trials):
            return [[trial] for trial in trials]

        def fit(self, examples, trials):
            active_threads.add(threading.get_ident())
            time.sleep(0.5)
            concurrency_samples.append(len(active_threads))
            active_threads.remove(threading.get_ident())
            raise ValueError("made-up failure, which spares the test any scoring")

    specs = [
        ModelSpec(name, SlowFailingRidge(), {"alpha": (1, 2, 3)}) for name in "pqr"
    ]
    packed = PackedTable.of(
        make_linear_signal_df(spark), ["a", "b", "c"], keep=["row_id"]
    )
    with search.cross_validation(
        packed, specs, classification=False, scorer=by_correlation, folds=2
    ) as cv:
        parallel_map(spark, cv.search, specs, len(specs))
    assert (
        len(concurrency_samples) == 18
        and 1 < max(concurrency_samples) <= search.MAX_CONCURRENT_FITS
    )


@pytest.mark.parametrize("dense", [0, 3, 6])
def test_boosting_reconstructs_full_histograms_from_sparse_features(dense):
    rng = np.random.default_rng(52)
    zeros = np.zeros(500, int)
    bins = rng.integers(0, 32, (6, 500), np.uint8)
    labels = rng.normal(size=500)
    bins[dense:, 50:], node_ids = 7, rng.integers(0, 3, 500)
    assert len((sparse := boosting._Sparse.of(bins, 32)).inputs) == 6 - dense and len(
        sparse.cells
    ) <= 50 * (6 - dense)
    task = boosting._Errand(
        np.array([0]), 6, 32, False, [], np.array([1, -1, 0, -1]), True
    )
    actual = task.histograms([(zeros, bins, labels, sparse, (np.zeros(500), node_ids))])
    expected = [
        np.bincount(feature_bins, term * (node_ids == node), 32)
        for term in (labels, 1)
        for node in (2, 0)
        for feature_bins in bins
    ]
    np.testing.assert_allclose(actual.ravel(), np.ravel(expected), atol=1e-12)


def test_large_nodes_produce_same_histograms_without_sorting(monkeypatch):
    rng = np.random.default_rng(53)
    x = rng.integers(0, 256, (600, 3), np.uint8)
    quantized_labels = rng.integers(0, growth.LABEL_QUANTIZATION_STEPS, 600)
    weights = rng.integers(1, 15, 600)
    node_sizes = np.array([2, 598])
    rows = growth.NodeRows(
        x,
        quantized_labels / 7,
        quantized_labels,
        rng.permutation(600),
        weights,
        node_sizes,
    )
    expected = list(
        rows._sorted_cells(feature_indices := np.array([[0, 1, 2], [2, 1, 0]]))
    )
    monkeypatch.delattr(growth.NodeRows, "_sorted_cells")
    np.testing.assert_equal(list(rows.cells(feature_indices)), expected)


def test_svr_with_many_landmarks_reaches_same_minimum_aggregating_only_vectors(
    spark, monkeypatch
):
    x, sizes = (rng := np.random.default_rng(54)).normal(size=(900, 4)), []
    labels = np.sin(x[:, 0] * x[:, 1]) + rng.normal(size=900)
    setting = {"c": 0.1, "epsilon": 0.1, "kernel": "rbf"}

    def fit_and_compute_objective() -> float:
        fitted = svr.SupportVectorRegression(landmarks=520).fit(
            make_examples(spark, x, labels), make_trials(x.T, [setting])
        )
        (predicted,), basis, weights = (
            fitted.score(x, fitted.trials),
            fitted.bases[0],
            fitted.weights[0][:-1],
        )
        return (
            0.1 * (np.abs(predicted - labels) - 0.1).clip(0).sum()
            + weights @ basis(basis.landmarks) @ weights / 2
        )

    def spy_aggregate(cached_table, *args, aggregate=CachedBatchTable.aggregate):
        sizes.append((sums := aggregate(cached_table, *args))[0].size)
        return sums

    monkeypatch.setattr(CachedBatchTable, "aggregate", spy_aggregate)
    actual = fit_and_compute_objective()
    assert max(sizes) == 524
    monkeypatch.setattr(svr, "BLOCK_WEIGHTS", 1000)
    assert actual == pytest.approx(fit_and_compute_objective(), rel=2e-4)


def test_landmark_sampling_matches_exhaustive_weighted_sampling(spark, monkeypatch):
    examples = make_examples(
        spark, np.random.default_rng(55).uniform(size=(500, 2)), np.zeros(500)
    )
    samples = []
    for oversampling_factor in (0, 2, np.inf):
        monkeypatch.setattr(svr, "FIRST_REACH", oversampling_factor)
        samples.append(
            svr._sample_weighted_points(
                examples,
                {(0, 2): 500},
                {(0, 2): 10},
                {(0, 2): lambda x: x[:, 0] ** 4},
                2,
            )
        )
    np.testing.assert_equal(samples[:2], samples[2:] * 2)


def test_boosting_checkpoints_margins_from_cached_batches(spark, monkeypatch):
    def checkpoint_with_empty_table(
        cached_table, tasks, checkpoint=boosting._caught_up
    ):
        return checkpoint(
            cached_table._replace(table=cached_table.table.limit(0)), tasks
        )

    monkeypatch.setattr(boosting, "_caught_up", checkpoint_with_empty_table)
    monkeypatch.setattr(boosting, "FEWEST_SCANS_PER_CHECKPOINT", 2)
    x = np.arange(20.0)[:, None] % 2
    setting = {"trees": 4, "rate": 0.5, "depth": 1}
    (actual,) = predictions(
        spark, boosting.GradientBoosting(False), [setting], x, x[:, 0]
    )
    np.testing.assert_allclose(actual, x[:, 0] - (x[:, 0] - 0.5) / 16)


def test_correlations_are_computed_once_per_fold_for_all_thresholds(spark, monkeypatch):
    a, noise, calls = *np.random.default_rng(56).normal(size=(2, 200)), []

    def spy_near_duplicates(*args, near_duplicates=columnwise.near_duplicates):
        calls.append(args)
        return near_duplicates(*args)

    monkeypatch.setattr(columnwise, "near_duplicates", spy_near_duplicates)
    grid = {"filter.threshold": (0.5, 0.99), "alpha": (1,)}
    stages = {"filter": columnwise.CorrelationFilter()}
    packed = PackedTable.of(
        make_df(spark, a=a, b=a + noise / 2, label=a), ["a", "b"], keep=["row_id"]
    )
    spec = ModelSpec("m", Ridge(), grid, stages)
    with search.cross_validation(
        packed, [spec], classification=False, scorer=by_correlation, folds=2
    ) as cv:
        fold_stages = cv.search(spec).fold_stages
    assert [
        [fitted.stages[0]["dropped"] for fitted in by_fold] for by_fold in fold_stages
    ] == [[["b"], ["b"]], [[], []]]
    assert len(calls) == 3


@pytest.mark.parametrize(
    "learner",
    [RandomForest(False, task_rows=120), ExtraTrees()],
    ids=["binned", "random"],
)
def test_fit_predict_matches_fit_then_predict_without_storing_forest(
    spark, monkeypatch, learner
):
    x = np.random.default_rng(57).normal(size=(300, 3))
    stored_names = set()
    examples = make_examples(spark, x, x[:, 0] * x[:, 1] > 0)
    test_examples = make_examples(spark, x[:4] + 0.1, np.ones(4))
    settings = [
        {"trees": 9, "depth": None},
        {"trees": 4, "depth": 1},
        {"trees": 9, "depth": 4, "min_split": 30},
    ]
    trials = [
        *make_trials(x.T, settings),
        Trial(3, 0, 2, settings[0]),
        Trial(4, 1, 2, settings[0]),
    ]
    expected = learner.fit(examples, trials).predict(test_examples).toArrow()

    def spy_stored(df, name, *args, stored=crowns.stored):
        stored_names.add(name)
        return stored(df, name, *args)

    monkeypatch.setattr(crowns, "stored", spy_stored)
    assert_same_rows(learner.fit_predict(examples, trials, test_examples), expected, 0)
    assert len(expected) == 16 and stored_names == {"votes"}


def test_large_partial_aggregates_are_merged_in_order_before_collect(
    spark, monkeypatch
):
    collected_counts = []

    def spy_collect(rdd, collect=RDD.collect):
        collected_counts.append(len(states := collect(rdd)))
        return states

    monkeypatch.setattr(RDD, "collect", spy_collect)
    with held_for_scans(spark.range(1)) as cached_table:
        cached_table = cached_table._replace(
            batches=spark.sparkContext.parallelize("abcdef", 6)
        )
        assert (
            cached_table.aggregate(str.upper, str.__add__, compute_fan_in(2**21))
            == "ABCDEF"
        )
    assert collected_counts == [1]


def test_expensive_trees_with_same_root_split_are_distributed_across_tasks():
    tree_ids = np.arange(100)
    row_counts = np.repeat([100_000, 50_000, 50_000], 100)
    zeros = np.zeros(300, int)
    trees = Trees(
        tree_ids,
        np.arange(2),
        np.array([100, 200]),
        np.repeat([0, STUB, STUB], 100),
        zeros,
        row_counts,
        row_counts,
        zeros,
    )
    groups = (
        crowns.TreeGroup(
            growth.TreeGrowthConfig(210, max_features, np.inf, False),
            zeros[:100],
            tree_ids,
            {},
        )
        for max_features in (14, 210)
    )
    cheap_task_count, expensive_task_count = (
        len(set(crowns.TopTrees(trees, group).site)) for group in groups
    )
    assert cheap_task_count <= 6 and expensive_task_count >= 60


def test_stored_forest_has_bounded_row_group_size(spark):
    x, labels = np.random.default_rng(58).normal(size=(2, 3000, 1))
    fitted = ExtraTrees().fit(
        make_examples(spark, x, labels[:, 0] > 0),
        make_trials(x.T, [{"trees": 200, "depth": None}]),
    )
    footers = [
        pq.read_metadata(path.removeprefix("file://"))
        for path in fitted.parts.inputFiles()
    ]
    sizes = [
        footer.row_group(i).total_byte_size
        for footer in footers
        for i in range(footer.num_row_groups)
    ]
    assert sum(sizes) > 20e6 and max(sizes) < 8e6


def test_binning_before_shuffle_produces_same_blocks(spark):
    x = np.random.default_rng(59).normal(size=(200, 5))
    edges = {0: np.tile(np.linspace(-1, 1, 255), (5, 1))}
    examples = make_examples(spark, x, x[:, 0])
    trials = make_trials(x.T, [{}])
    binned_df = repartition_examples(examples, trials, 200, 1, edges)
    assert {len(row.x) for row in binned_df.collect()} == {5} and dict(
        binned_df.dtypes
    )["x"] == "binary"
    assert (
        to_blocks(binned_df).collect()
        == to_blocks(repartition_examples(examples, trials, 200, 1), edges).collect()
    )


@pytest.mark.parametrize(
    ("unit", "most", "cell_bytes"),
    [(growth.LABEL_QUANTIZATION_STEPS, 200, 4), (0, 200, 4), (1, 2**40, 18)],
)
def test_histogram_packing_is_lossless_and_compact(unit, most, cell_bytes):
    cells = (rng := np.random.default_rng(60)).permutation(
        chunk_size := 2**crowns.SHEAF_BITS
    )[:1000]
    weights, sums = rng.integers(1, most, (2, 1000)) * [[1], [unit]]
    packed = crowns._pack_histogram(
        np.column_stack([3 * chunk_size + cells, weights, sums])
    )
    unpacked_cells, *unpacked_stats = crowns._unpack_histogram(packed)
    np.testing.assert_equal(
        [unpacked_cells % chunk_size, *unpacked_stats], [cells, weights, sums]
    )
    assert len(packed) == 32 + 1000 * cell_bytes


@pytest.mark.parametrize(
    ("nodes", "kept"), [(1, [0]), (1, [0, 2]), (3, [0, 1]), (3, [0, 1, 2])]
)
def test_single_pass_gradient_and_hessian_histograms_match_separate_passes(nodes, kept):
    rng = np.random.default_rng(61)
    bins = rng.integers(0, 32, (4, 500), np.uint8)
    node_ids = rng.integers(0, nodes, 500)
    terms = [None if i == 1 else rng.normal(size=500) for i in kept]
    expected = [
        [
            np.bincount(32 * node_ids + feature_bins, term, 32 * nodes).reshape(-1, 32)
            for feature_bins in bins
        ]
        for term in terms
    ]
    np.testing.assert_equal(
        boosting._dense_histograms(bins, node_ids, terms, 32),
        np.swapaxes(expected, 1, 2),
    )


def test_boosting_fits_views_with_different_feature_counts_together(spark):
    x = np.arange(20.0)[:, None] % [2, 3, 5]
    setting = {"trees": 1, "rate": 1, "depth": 1}
    wide_df = make_examples(spark, x, x[:, 0])
    examples = wide_df.union(
        wide_df.selectExpr("1 AS view", "row_id", "label", "slice(x, 1, 1) AS x")
    )
    fitted = boosting.GradientBoosting(False).fit(
        examples, [Trial(0, 0, 3, setting), Trial(1, 1, 1, setting)]
    )
    assert (
        len(actual := fitted.predict(examples).toPandas()) == 40
        and (actual.prediction == actual.label).all()
    )
