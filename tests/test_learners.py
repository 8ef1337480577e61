"""Every model type recovers a planted signal, and linear ones reach known optima."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.ml.classification import LogisticRegression

from assayflow.errors import FitError
from assayflow.learners import boosting
from assayflow.learners.base import Trial, to_examples, make_trials
from assayflow.learners.binning import assign_bins
from assayflow.learners.blocks import Block
from assayflow.learners.boosting import GradientBoosting
from assayflow.learners.crowns import TopTrees
from assayflow.learners.forest import ExtraTrees, RandomForest
from assayflow.learners.growth import bootstrap_weights
from assayflow.learners.knn import NearestNeighbours
from assayflow.learners.linear import ElasticNet, Lasso, Logistic, Ridge, sigmoid
from assayflow.learners.mllib import MllibLearner
from assayflow.learners.newton import proximal_newton_step
from assayflow.learners.svr import SupportVectorRegression
from assayflow.learners.trees import Trees
from assayflow.operators.batches import CachedBatchTable, held_for_scans
from assayflow.plans.baselines import HoldoutStudy
from assayflow.queries import models
from assayflow.queries.inputs import read_compounds
from assayflow.sources.schema import DESCRIPTORS
from tests import brute_force as brute
from tests.tables import assert_same_rows, make_df


def make_examples(spark, x: np.ndarray, label, partitions: int = 3):
    inputs = {f"x{at}": each for at, each in enumerate(x.T)}
    return to_examples(
        make_df(spark, partitions, label=np.asarray(label, float), **inputs),
        list(inputs),
    )


def predictions(
    spark, learner, settings, x, label, unseen=None, partitions: int = 3
) -> np.ndarray:
    """By setting, the predictions for `unseen`, or else for the training rows."""
    unseen = x if unseen is None else unseen
    fitted = learner.fit(
        make_examples(spark, x, label, partitions), make_trials(x.T, settings)
    )
    found = fitted.predict(
        make_examples(spark, unseen, np.zeros(len(unseen)))
    ).toPandas()
    return (
        found.sort_values(["trial", "row_id"])
        .prediction.to_numpy()
        .reshape(-1, len(unseen))
    )


@pytest.mark.parametrize(
    ("learner", "setting", "weights"),
    [
        (Ridge(), {"alpha": 10}, [2.16537, -0.74208]),
        (Lasso(), {"alpha": 0.5}, [2.43991, -1.31668]),
        (ElasticNet(), {"alpha": 0.5, "l1_ratio": 0.5}, [2.41044, -1.25912]),
        (Lasso(), {"alpha": 100}, [0, 0]),
    ],
)
def test_known_least_squares_weights(spark, learner, setting, weights):
    table = make_df(
        spark,
        a=[1, 2, 3, 10, 11, 12],
        b=[0, 0, 0, 0, 0, 5],
        label=[2, 5, 4, 20, 30, 21],
    )
    fitted = learner.fit(
        to_examples(table, ["a", "b"]), make_trials(["a", "b"], [setting])
    )
    assert fitted.stage(0, ["a", "b"], "predicted")["weights"] == pytest.approx(
        weights, abs=1e-5
    )


@settings(deadline=None, database=None)
@given(st.integers(0, 10_000), st.floats(0, 30))
@example(seed=16, strength=0.0078125)
def test_a_penalised_step_meets_the_optimality_conditions(seed, strength):
    random = np.random.default_rng(seed)
    x = (random.normal(size=(40, 5)) @ random.normal(size=(5, 5)))[
        :, [0, 1, 2, 3, 4, 0]
    ] * [1, 1, 0, 50, 1, 1]
    hessian = x.T @ x
    gradient = x.T @ random.normal(size=40)
    start = random.normal(size=6)
    step = proximal_newton_step(hessian, gradient, np.full(6, strength), start)
    slope = gradient + hessian @ step
    reached = start + step
    is_free = (np.abs(reached) > 1e-9) & x.any(axis=0)
    assert (np.abs(slope) <= strength + 1e-4).all()
    np.testing.assert_allclose(
        slope[is_free], -strength * np.sign(reached[is_free]), atol=1e-4
    )


def test_logistic_regression_agrees_with_mllib(spark, small_batches):
    random = np.random.default_rng(13)
    x = random.normal(size=(300, 3))
    label = x @ [1, -2, 0] + random.logistic(size=300) > 0.5
    mllib = MllibLearner(LogisticRegression(standardization=False, tol=1e-12))
    same_penalties = [
        {"regParam": 1 / 30, "elasticNetParam": share} for share in (0.0, 1.0)
    ]
    expected = predictions(spark, mllib, same_penalties, x, label)
    found = predictions(
        spark,
        Logistic(),
        [{"c": 0.1, "penalty": penalty} for penalty in ("l2", "l1")],
        x,
        label,
    )
    np.testing.assert_allclose(found, expected, atol=1e-4)


def test_logistic_regression_converges_on_a_heavy_tailed_input(spark):
    random = np.random.default_rng(14)
    x = np.column_stack([random.normal(size=400), np.exp(5 * random.normal(size=400))])
    label = 1.0 * (x[:, 0] + np.log(x[:, 1]) + random.logistic(size=400) > 0)
    (found,) = predictions(spark, Logistic(), [{"c": 10, "penalty": "l1"}], x, label)
    np.testing.assert_allclose(
        found, brute.probability(x, brute.logistic(x, label, 10, "l1")), atol=1e-5
    )


def test_a_single_class_gives_no_classifier(spark):
    x = np.arange(6.0)[:, None]
    assert not predictions(
        spark, Logistic(), [{"c": 1, "penalty": "l2"}], x, np.ones(6)
    ).size
    assert not predictions(
        spark,
        GradientBoosting(True),
        [{"trees": 2, "rate": 0.1, "depth": 2}],
        x,
        np.ones(6),
    ).size


def test_support_vectors_ignore_errors_inside_the_tube(spark):
    x = np.arange(8.0)[:, None]
    both_kernels = [
        {"c": 10, "epsilon": 0.5, "kernel": kernel} for kernel in ("linear", "rbf")
    ]
    assert (
        np.ptp(
            predictions(
                spark, SupportVectorRegression(), both_kernels, x, 3 + x[:, 0] / 20
            ),
            axis=1,
        ).max()
        < 1e-3
    )


def test_exact_matches_take_all_the_weight(spark):
    x = np.array([[0.0], [0.0], [1.0], [4.0]])
    ways = [{"neighbours": 3, "weights": each} for each in ("uniform", "distance")]
    found = predictions(
        spark,
        NearestNeighbours(),
        ways,
        x,
        [1, 3, 8, 100],
        unseen=np.array([[0.0], [2.0]]),
    )
    np.testing.assert_allclose(found, [[4, 4], [2, 5]])


def test_boosting_shrinks_each_step_by_its_rate(spark):
    x = np.array([[a, b] for a in (0.0, 1.0) for b in (0.0, 1.0)] * 10)
    label = 4 * x[:, 0] + x[:, 0] * x[:, 1]
    found = predictions(
        spark,
        GradientBoosting(False),
        [{"trees": trees, "rate": 0.1, "depth": 2} for trees in (1, 20)],
        x,
        label,
    )
    np.testing.assert_allclose(
        found,
        [label - 0.9**trees * (label - label.mean()) for trees in (1, 20)],
        atol=1e-9,
    )


@pytest.mark.parametrize("classification", [False, True])
def test_boosting_equals_the_textbook(spark, classification):
    random = np.random.default_rng(22)
    x = random.integers(0, 8, (500, 4)).astype(float)
    label = x[:, 0] * np.sin(x[:, 1]) + x[:, 2] + random.normal(size=500)
    label = 1.0 * (label > 4) if classification else label
    margin = np.full(
        500,
        np.log(label.mean() / (1 - label.mean())) if classification else label.mean(),
    )
    for _ in range(12):
        fitted = sigmoid(margin) if classification else margin
        steps = brute.fit_predict_tree(x, label - fitted, depth=3)
        curvature = (
            pd.Series(fitted * (1 - fitted)).groupby(steps).transform("mean")
            if classification
            else 1
        )
        margin = margin + 0.1 * steps / np.asarray(curvature)

    learner = GradientBoosting(classification)
    (found,) = predictions(
        spark, learner, [{"trees": 12, "rate": 0.1, "depth": 3}], x, label
    )
    np.testing.assert_allclose(
        found, sigmoid(margin) if classification else margin, atol=1e-9
    )


@pytest.mark.parametrize(("depth", "nodes_a_scan"), [(12, 1000), (12, 9), (None, 1000)])
def test_deep_boosting_equals_the_textbook_with_bounded_histograms(
    spark, monkeypatch, depth, nodes_a_scan
):
    random, cells = np.random.default_rng(30), []
    x = np.column_stack([np.arange(160) % 16, random.integers(0, 8, 160)]).astype(float)
    label = 3.0 ** x[:, 0] * (1 + random.normal(size=160) / 100) / 1000
    margin = np.full(160, label.mean())
    for _ in range(2):
        margin = margin + 0.5 * brute.fit_predict_tree(x, label - margin, depth or 160)
    assert not np.allclose(
        brute.fit_predict_tree(x, label, 12), brute.fit_predict_tree(x, label, 160)
    )

    def measuring(team, counted, advance=boosting._EnsembleGroup.advance):
        cells.append(counted.shape[1])
        advance(team, counted)

    monkeypatch.setattr(boosting._EnsembleGroup, "advance", measuring)
    monkeypatch.setattr(boosting, "CELLS_PER_SCAN", nodes_a_scan * 2 * 32)
    (found,) = predictions(
        spark,
        GradientBoosting(False),
        [{"trees": 2, "rate": 0.5, "depth": depth}],
        x,
        label,
    )
    np.testing.assert_allclose(found, margin, atol=1e-8)
    assert max(cells) <= boosting.CELLS_PER_SCAN


def test_boosting_counts_the_rows_of_its_roots_only_once(spark, monkeypatch):
    x = np.random.default_rng(31).normal(size=(80, 2))
    kinds_of_sums = []

    def measuring(team, counted, advance=boosting._EnsembleGroup.advance):
        kinds_of_sums.append(len(counted))
        advance(team, counted)

    monkeypatch.setattr(boosting._EnsembleGroup, "advance", measuring)
    trials = make_trials(x.T, [{"trees": 3, "rate": 0.1, "depth": 2}])
    GradientBoosting(False).fit(make_examples(spark, x, x.prod(axis=1)), trials)
    assert kinds_of_sums == [2, 2, 1, 2, 1, 2]


def test_boosted_trees_without_a_cut_are_single_leaves(spark):
    x = np.arange(6.0)[:, None]
    trials = [Trial(0, 0, 1, {"trees": 2, "rate": 0.1, "depth": 40})]
    fitted = GradientBoosting(False).fit(make_examples(spark, x, np.full(6, 3)), trials)
    nodes = (
        fitted.node_table(spark, 0, ["x0"])
        .select("tree", "node", "n", "value")
        .collect()
    )
    assert list(map(tuple, nodes)) == [(0, 1, 6, 3), (1, 1, 6, 0), (2, 1, 6, 0)]


def test_boosting_survives_the_loss_of_its_cached_rows(spark, monkeypatch):
    x = np.random.default_rng(21).normal(size=(200, 3))
    fit = [
        GradientBoosting(False),
        [{"trees": 18, "rate": 0.2, "depth": 2}],
        x,
        x[:, 0] * x[:, 1],
    ]
    undisturbed = predictions(spark, *fit)

    def after_losing_the_cache(held, *arguments, aggregate=CachedBatchTable.aggregate):
        held.batches.unpersist(blocking=True)
        return aggregate(held, *arguments)

    monkeypatch.setattr(CachedBatchTable, "aggregate", after_losing_the_cache)
    np.testing.assert_allclose(predictions(spark, *fit), undisturbed, atol=1e-12)


def test_unlimited_extra_trees_separate_all_distinct_points(spark):
    x = np.vstack([np.eye(9), np.zeros((4, 9))])
    label = [0, 1] * 4 + [0] + [1, 1, 1, 0]
    (found,) = predictions(spark, ExtraTrees(), [{"trees": 2, "depth": None}], x, label)
    assert found.tolist() == label[:9] + [0.75] * 4


def test_smaller_forests_are_read_from_the_largest(spark):
    x = np.random.default_rng(15).normal(size=(100, 1))
    sizes = [
        {"trees": 1, "depth": 1},
        {"trees": 1, "depth": 4, "min_split": 500},
        {"trees": 5, "depth": 4},
    ]
    stump, root, largest = (
        len(set(each))
        for each in predictions(spark, RandomForest(False), sizes, x, x[:, 0])
    )
    assert (stump, root) == (2, 1) and largest > 16


@pytest.mark.parametrize(
    ("learner", "setting"),
    [
        (RandomForest(classification=True), {"trees": 20, "depth": 6}),
        (ExtraTrees(), {"trees": 30, "depth": 7}),
        (GradientBoosting(classification=True), {"trees": 18, "rate": 0.3, "depth": 3}),
        (
            SupportVectorRegression(landmarks=60),
            {"c": 1, "epsilon": 0.1, "kernel": "rbf"},
        ),
    ],
    ids=lambda value: type(value).__name__,
)
def test_a_ring_is_learned_alike_under_any_partitioning(spark, learner, setting):
    x = np.random.default_rng(16).normal(size=(900, 4))
    x[::3] = x[0]
    inside = 1.0 * (np.hypot(x[:, 0], x[:, 1]) < 1.2)
    once, again = (
        predictions(spark, learner, [setting], x[:600], inside[:600], x[600:], parts)[0]
        for parts in (1, 5)
    )
    assert brute.roc_area(inside[600:], once) > 0.95
    assert np.ptp(once[::3]) < 1e-12
    np.testing.assert_allclose(once, again, atol=1e-6)


@pytest.mark.parametrize(
    ("learner", "setting"),
    [
        (ExtraTrees(), {"trees": 30, "depth": 4}),
        (GradientBoosting(True), {"trees": 8, "rate": 0.3, "depth": 2}),
    ],
    ids=lambda value: type(value).__name__,
)
def test_importances_single_out_the_informative_input(spark, learner, setting):
    x = np.random.default_rng(19).normal(size=(400, 4)) * [1, 1, 0, 1]
    names = ["noise", "signal", "constant", "other"]
    fitted = learner.fit(
        make_examples(spark, x, x[:, 1] > 0.3), make_trials(names, [setting])
    )
    shares = dict(fitted.importances(spark, 0, names).collect())
    assert sum(shares.values()) == pytest.approx(1)
    assert shares["signal"] > 0.8 and shares["constant"] == 0


def test_a_forest_that_is_grown_in_groves_has_all_its_trees(spark):
    x = np.random.default_rng(20).normal(size=(3000, 40))
    examples = make_examples(spark, x, x[:, 0])
    fitted = RandomForest(False).fit(
        examples, make_trials(x.T, [{"trees": 31, "depth": 8}])
    )
    parts = fitted.parts.toArrow()
    groves = [Trees.from_row(parts, row) for row in range(len(parts))]
    assert (
        len({mean for grove in groves for mean in grove.mean[grove.level == 0]}) == 31
    )
    found = fitted.predict(examples).toPandas()
    assert brute.r_squared(found.label, found.prediction) > 0.95


def test_a_bootstrapped_tree_equals_the_textbook_tree_of_its_resample(spark):
    random = np.random.default_rng(23)
    x = random.integers(0, 8, (400, 3)).astype(float)
    label = x[:, 0] * np.sin(x[:, 1]) + random.normal(size=400)
    resample = np.repeat(
        np.arange(400),
        bootstrap_weights(np.array([0]), np.arange(400))[0].clip(np.arange(400) == 0),
    )
    (found,) = predictions(
        spark, RandomForest(False), [{"trees": 1, "depth": 4}], x, label
    )
    np.testing.assert_allclose(
        found[resample],
        brute.fit_predict_tree(x[resample], label[resample], depth=4),
        atol=1e-9,
    )


@pytest.mark.parametrize(
    "learner",
    [RandomForest(True), ExtraTrees()],
    ids=lambda value: type(value).__name__,
)
def test_trees_are_the_same_however_many_levels_are_summed_over_the_table(
    spark, learner
):
    random = np.random.default_rng(24)
    x = random.uniform(size=(600, 5)) * [1, 1, 0, 0, 1]
    x[::6] = x[0]
    examples = make_examples(
        spark, x, x[:, 0] + x[:, 1] + random.normal(size=600) / 3 > 1
    )
    sizes = [
        {"trees": 3, "depth": None},
        {"trees": 2, "depth": 1},
        {"trees": 3, "depth": 5, "min_split": 30},
    ]
    whole, divided = (
        each.fit(examples, make_trials(x.T, sizes))
        for each in (learner, replace(learner, task_rows=250))
    )
    heights = [
        len(Trees.from_row(own.parts.where("bundle < 0").toArrow()).levels)
        for own in (whole, divided)
    ]
    assert 2 == heights[0] < heights[1]
    assert_same_rows(divided.predict(examples), whole.predict(examples).toArrow(), 0)
    np.testing.assert_allclose(
        divided.input_gains(whole.trials[2]), whole.input_gains(whole.trials[2])
    )


@pytest.mark.parametrize(
    "learner",
    [RandomForest(True), ExtraTrees()],
    ids=lambda value: type(value).__name__,
)
def test_no_task_that_finishes_subtrees_gets_all_rows(spark, learner):
    x = np.random.default_rng(27).normal(size=(300, 2))
    fitted = learner.fit(
        make_examples(spark, x, x.prod(axis=1) > 0),
        make_trials(x.T, [{"trees": 40, "depth": None}]),
    )
    (grove,), top = fitted.groves, Trees.from_row(
        fitted.parts.where("bundle < 0").toArrow()
    )
    block = Block(
        0,
        np.arange(300),
        np.zeros(300),
        assign_bins(x, fitted.edges[0]) if fitted.edges else x,
    )
    visits = list(TopTrees(top, grove).visits(block, *grove.pairs(block)))
    assert (top.feature[:40] >= 0).all() and len(
        visits
    ) == fitted.parts.count() - 1 <= 4
    assert all(len(own["ids"]) < block.ids.nbytes for own in visits)


@pytest.mark.parametrize(
    ("learner", "setting"),
    [
        (GradientBoosting(True), {"trees": 2, "rate": 0.1, "depth": 2}),
        (Logistic(), {"c": 1, "penalty": "l2"}),
        (ExtraTrees(), {"trees": 2, "depth": 2}),
    ],
    ids=lambda value: type(value).__name__,
)
def test_even_few_rows_stay_partitioned(spark, monkeypatch, learner, setting):
    x = np.random.default_rng(28).normal(size=(40, 2))
    partitions = []

    def counting(held, *arguments, aggregate=CachedBatchTable.aggregate):
        partitions.append(aggregate(held, lambda batch: 1, np.add))
        return aggregate(held, *arguments)

    monkeypatch.setattr(CachedBatchTable, "aggregate", counting)
    learner.fit(
        make_examples(spark, x, x[:, 0] > 0, partitions=1), make_trials(x.T, [setting])
    )
    assert set(partitions) == {2}


def test_the_sums_of_many_partitions_are_merged_in_their_order(spark):
    with held_for_scans(spark.range(0, 40, numPartitions=7)) as held:
        found = [
            held.aggregate(lambda batch: batch["id"].to_pylist(), list.__add__, fan_in)
            for fan_in in (2, 32)
        ]
    assert found[0] == found[1] and sorted(found[0]) == list(range(40))


@pytest.mark.parametrize(
    "learner",
    [GradientBoosting(True), RandomForest(True), ExtraTrees()],
    ids=lambda value: type(value).__name__,
)
def test_ensembles_that_share_their_scans_equal_those_grown_alone(
    spark, small_batches, learner
):
    x = np.random.default_rng(29).normal(size=(300, 3))
    examples = make_examples(spark, x, x.sum(axis=1) > 0).selectExpr(
        "int(row_id % 3) AS view", "row_id", "label", "x"
    )
    shapes = [
        (0, 3, 0.1, 2),
        (2, 3, 0.5, 2),
        (2, 3, 0.1, 2),
        (1, 2, 0.1, 3),
        (0, 1, 0.3, 1),
    ]
    trials = [
        Trial(at, view, width, {"trees": 2, "rate": rate, "depth": depth})
        for at, (view, width, rate, depth) in enumerate(shapes)
    ]
    together = learner.fit(examples, trials).predict(examples)
    for trial in trials[1::2]:
        alone = learner.fit(examples, [trial]).predict(examples).toArrow()
        assert_same_rows(together.where(together.trial == trial.id), alone)


def test_few_landmarks_stay_near_the_exact_kernel_solution(spark, data_root):
    frame = (
        brute.load_compounds(str(data_root / "sf0.1"))[
            ["ic50", *brute.CORE_DESCRIPTORS]
        ]
        .dropna()
        .query("0 < ic50 < 1001")
    )
    training, test = (side[:5000] for side in brute.split(frame))
    x, unseen = (
        brute.fit_scaler(training[brute.CORE_DESCRIPTORS])(side).to_numpy()
        for side in (training, test)
    )
    label = np.log1p(training.ic50).to_numpy()
    actual = np.log1p(test.ic50)
    kernel, beyond = (
        np.exp(-brute.distances(rows, x) ** 2 / (20 * x.var())) for rows in (x, unseen)
    )
    dual, intercept, _ = brute.solve_svr_dual(kernel, label, 1, 0.1)
    setting = {"c": 1, "epsilon": 0.1, "kernel": "rbf"}
    (found,) = predictions(
        spark, SupportVectorRegression(), [setting], x, label, unseen
    )
    assert (
        brute.r_squared(actual, found)
        > brute.r_squared(actual, beyond @ dual + intercept) - 0.04
    )


def test_large_tables_get_fully_grown_trees(spark):
    random = np.random.default_rng(25)
    x = random.uniform(size=(100_000, 4))
    label = random.integers(0, 2, 100_000)
    (pure,) = predictions(
        spark, ExtraTrees(task_rows=60_000), [{"trees": 1, "depth": None}], x, label
    )
    assert (pure == label).all()
    splits = [{"trees": 1, "depth": None, "min_split": least} for least in (2, 10)]
    finest, coarser = predictions(spark, RandomForest(True), splits, x, label)
    assert (
        np.isin(finest, (0, 1)).mean() > 0.999 > 0.7 > np.isin(coarser, (0, 1)).mean()
    )


def test_a_fit_that_does_not_converge_is_refused(spark, monkeypatch):
    monkeypatch.setattr("assayflow.learners.newton.MOST_SCANS", 2)
    x = np.random.default_rng(26).normal(size=(100, 2))
    with pytest.raises(FitError, match="converged"):
        predictions(spark, Logistic(), [{"c": 10, "penalty": "l2"}], x, x[:, 0] > 0)


def load_labelled_rows(data_dir: str, classification: bool) -> pd.DataFrame:
    frame = brute.load_compounds(data_dir).drop(
        columns=["si"] if classification else ["cc50", "si"]
    )
    frame = frame.dropna().query("0 < ic50 < 1001")
    return frame.assign(
        label=(
            1.0 * (frame.cc50 / frame.ic50 > 8)
            if classification
            else np.log1p(frame.ic50)
        )
    )


def test_forests_of_full_depth_overfit_as_they_should(spark, medium_dir):
    result = models.full_depth_forests(spark, medium_dir).toPandas().set_index("row_id")
    assert result.model.nunique() == 3
    for model, own in result.groupby("model"):
        training, test = brute.split(
            load_labelled_rows(medium_dir, "classifier" in model)
        )
        assert sorted(own.index[own.is_test]) == sorted(test.index) and len(own) == len(
            training
        ) + len(test)
        copies = training.groupby(list(DESCRIPTORS)).label
        errors = (own.actual - own.score) ** 2
        assert (
            errors[training.index[copies.transform("size") == 1]].mean()
            < 0.3 * errors[test.index].mean()
        )
        if model == "extra_trees_classifier":
            np.testing.assert_allclose(
                own.score[training.index], copies.transform("mean"), atol=1e-9
            )
        quality, floor = (
            (brute.roc_area, 0.68) if "classifier" in model else (brute.r_squared, 0.4)
        )
        assert quality(test.label, own.score[test.index]) > floor


def test_the_node_table_follows_from_the_training_rows(spark, medium_dir):
    table = (
        models.boosting_tree_table(spark, medium_dir)
        .toPandas()
        .sort_values(["tree", "node"])
    )
    assert set(table.model) == {"gbt_regressor", "gbt_classifier"}
    for model, nodes in table.groupby("model"):
        training, _ = brute.split(
            load_labelled_rows(medium_dir, logistic := model == "gbt_classifier")
        )
        label, (start,) = training.label.to_numpy(), nodes.value[nodes.tree == 0]
        assert (sigmoid(start) if logistic else start) == pytest.approx(
            label.mean()
        ) and nodes.tree.nunique() == 101
        cuts = nodes[["feature", "threshold"]].dropna().drop_duplicates()
        sides = training[cuts.feature].to_numpy() <= cuts.threshold.to_numpy()
        margin = np.full(len(label), start)
        for _, tree in nodes[nodes.tree > 0].groupby("tree"):
            fitted = sigmoid(margin) if logistic else margin.copy()
            members = {1: np.arange(len(label))}
            for node in tree.itertuples():
                errors = (label - fitted)[rows := members.pop(node.node)]
                assert node.n == len(rows) > 0
                if node.feature is None:
                    curvature = (
                        (fitted * (1 - fitted))[rows].sum() if logistic else len(rows)
                    )
                    assert node.value == pytest.approx(
                        0.1 * errors.sum() / curvature, abs=1e-9
                    )
                    margin[rows] += node.value
                    continue
                left = training[node.feature].to_numpy()[rows] <= node.threshold
                members |= {2 * node.node: rows[left], 2 * node.node + 1: rows[~left]}
                rivals = np.column_stack([left, sides[rows]])
                gains = ((errors - errors.mean()) @ rivals) ** 2 / np.maximum(
                    rivals.sum(0) * (~rivals).sum(0), 1
                )
                assert gains[0] >= gains.max() - 1e-6
            assert not members


@pytest.mark.parametrize(
    "query", [models.random_forest_regressor, models.gbt_regressor]
)
def test_tree_regressors_predict_held_out_compounds(spark, medium_dir, query):
    frame = (
        brute.load_compounds(medium_dir)
        .drop(columns=["cc50", "si"])
        .dropna()
        .query("0 < ic50 < 1001")
    )
    result = query(spark, medium_dir).toPandas()
    assert sorted(result.row_id) == sorted(brute.split(frame)[1].index)
    assert brute.r_squared(result.actual, result.predicted) > 0.45


@pytest.mark.parametrize(
    "query",
    [
        models.random_forest_classifier,
        models.extra_trees_classifier,
        models.gbt_classifier,
    ],
)
def test_tree_classifiers_rank_held_out_compounds(spark, medium_dir, query):
    frame = (
        brute.load_compounds(medium_dir)
        .drop(columns="si")
        .dropna()
        .query("0 < ic50 < 1001")
    )
    result = query(spark, medium_dir).toPandas()
    assert sorted(result.row_id) == sorted(brute.split(frame)[1].index)
    assert (
        result.probability.between(0, 1).all()
        and (result.predicted == (result.probability > 0.5)).all()
    )
    assert brute.roc_area(result.actual, result.probability) > 0.7


def test_importances_are_shares_that_skip_constants(spark, medium_dir):
    top = models.top_importances(spark, medium_dir)
    stored = (
        spark.read.parquet(*top.inputFiles()).toPandas().set_index("feature").importance
    )
    assert len(stored) == 210 and stored.sum() == pytest.approx(1)
    assert not stored[
        brute.load_compounds(medium_dir)[stored.index].nunique() == 1
    ].any()
    assert (
        top.toPandas().sort_values("place").feature.tolist()
        == stored.nlargest(30).index.tolist()
    )

    areas = []
    for inputs in (DESCRIPTORS, stored.nlargest(30).index.tolist()):
        study = replace(
            HoldoutStudy.of_promise(read_compounds(spark, medium_dir), DESCRIPTORS),
            inputs=inputs,
        )
        tested = study.predict(
            study.fit(RandomForest(True), models.FOREST_CLASSIFIER_PARAMS)
        ).toPandas()
        areas.append(brute.roc_area(tested.label, tested.prediction))
    assert areas[1] > areas[0] - 0.04
