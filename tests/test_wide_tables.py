"""Test correlations and PCA on tables with thousands of features against NumPy."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from assayflow import cli
from assayflow.functions.matrices import to_list_array
from assayflow.operators import batches, subspace, tiled_correlation
from assayflow.operators.subspace import fit_leading_components, leading_eigenpairs
from assayflow.operators.tiled_correlation import tiled_correlations
from assayflow.operators.wide_tables import VALUES, WideTable
from assayflow.plans.wide_features import find_correlated_pairs
from tests import brute_force as brute
from tests.tables import make_df

WIDTH = 5000


def make_wide_table(spark, x: np.ndarray) -> WideTable:
    df = spark.createDataFrame(
        pa.table({"row_id": np.arange(len(x)), VALUES: to_list_array(x)})
    )
    return WideTable(df.repartition(3), [f"f{i}" for i in range(x.shape[1])])


@pytest.fixture(scope="module")
def x() -> np.ndarray:
    rng = np.random.default_rng(40)
    x = (
        1000
        + rng.normal(size=(150, 6)) @ rng.normal(size=(6, WIDTH))
        + rng.normal(size=(150, WIDTH)) / 3
    )
    x[:, 7], x[:, 4999] = 0.1, -2 * x[:, 3]
    return x


@pytest.fixture
def without_a_square_matrix():
    """Yield a post-run check that peak traced driver memory stayed below a sixth of a full correlation matrix."""
    tracemalloc.start()
    yield lambda: tracemalloc.get_traced_memory()[1] < 8 * WIDTH**2 / 6
    tracemalloc.stop()


def test_wide_table_correlations_match_numpy(
    spark, x, tmp_path, without_a_square_matrix
):
    pairs = find_correlated_pairs(
        make_wide_table(spark, x), str(tmp_path), 0.98, learn_from="row_id < 120"
    ).toPandas()
    assert without_a_square_matrix()
    with np.errstate(invalid="ignore"):
        expected = np.corrcoef(x[:120].T - x[0, :, None])
    matrix = pq.read_table(
        tmp_path / "correlations", columns=["position_a", "position_b", "r"]
    )
    a, b, r = (column.to_numpy() for column in matrix.columns)
    assert (
        len(matrix) == WIDTH * (WIDTH - 1) // 2
        and (a < b).all()
        and matrix["r"].null_count == WIDTH - 1
    )
    np.testing.assert_allclose(r, expected[a, b], atol=1e-10)

    expected_pairs = np.argwhere(np.triu(np.abs(expected) > 0.98, 1))
    assert sorted(zip(pairs.col_a, pairs.col_b)) == sorted(
        (f"f{a}", f"f{b}") for a, b in expected_pairs
    )
    selected = pq.read_table(tmp_path / "kept_features")["feature"].to_pylist()
    assert (
        selected == [f"f{i}" for i in np.setdiff1d(range(WIDTH), expected_pairs[:, 1])]
        and len(selected) < WIDTH
    )


@pytest.mark.parametrize("rows", [0, 1, 90])
def test_correlations_use_pairwise_complete_rows(spark, monkeypatch, rows):
    monkeypatch.setattr(tiled_correlation, "BLOCK_CELLS", 40)
    monkeypatch.setattr(tiled_correlation, "FAN_IN", 2)
    rng = np.random.default_rng(41)
    x = rng.normal(size=(90, 7)) * [1, 1e9, 0, 1, 1, 1, 1]
    x += rng.choice([0, np.nan, np.inf], x.shape, p=[0.9, 0.07, 0.03])
    df = make_df(spark, 5, **{f"x.{i}": column[:rows] for i, column in enumerate(x.T)})
    actual = (
        tiled_correlations(WideTable.of(df, df.columns[1:]), 3)
        .orderBy("position_a", "position_b")
        .toPandas()
    )
    pdf = brute.mask_non_finite(df.toPandas().iloc[:, 1:])
    upper = np.triu_indices(7, 1)
    np.testing.assert_allclose(actual.r, pdf.corr().to_numpy()[upper], atol=1e-12)
    assert (
        actual.n.tolist()
        == (pdf.notna().T.to_numpy(int) @ pdf.notna().to_numpy(int))[upper].tolist()
    )


@pytest.mark.parametrize(
    "spectrum",
    [np.linspace(1, 0.5, 900), 0.1 ** np.arange(900), np.repeat([3.0, 0.0], [4, 896])],
)
def test_eigenpairs_meet_tolerance_for_flat_steep_and_low_rank_spectra(spectrum):
    values, vectors = leading_eigenpairs(
        lambda block: spectrum[:, None] * block, 900, 10, 1e-5, 1e-9
    )
    np.testing.assert_allclose(values, spectrum[:10], rtol=1e-5, atol=1e-14)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(10), atol=1e-10)


def test_pca_imputes_means_and_drops_zero_variance_components(spark, monkeypatch):
    monkeypatch.setattr(subspace, "BLOCK_CELLS", 3)
    df = make_df(
        spark, a=[1, 3, None, np.inf], b=[0.1] * 4, c=[-4, -8, -6, -6], d=[None] * 4
    )
    model = fit_leading_components(table := WideTable.of(df, list("abcd")), 3)
    np.testing.assert_allclose(
        model.loadings, np.array([[-1, 0, 2, 0]]) / 5**0.5, atol=1e-12
    )
    assert model.variances == pytest.approx([10 / 3])
    for empty_model in (
        fit_leading_components(table.where(f"row_id < {n_rows}"), 3)
        for n_rows in (0, 1)
    ):
        assert (
            empty_model.loading_table(spark).isEmpty()
            and empty_model.scores(table).count() == 4
        )


def test_cli_runs_load_correlate_compress_and_neighbours_on_arbitrary_schema(
    spark, tmp_path
):
    (tmp_path / "in.csv").write_text(
        "row_id,a,b,c\n0,0,0,5\n1,1,2,5\n2,9,18,4\n3,3,6,1\n"
    )
    table_path = str(tmp_path / "records")
    output_args = ["--output", str(tmp_path)]
    cli.main(["load-csv", "--input", str(tmp_path / "in.csv"), *output_args])
    for command in (
        ["correlate"],
        ["compress"],
        ["neighbours", "--queries", table_path, "--count", "2"],
    ):
        cli.main([*command, "--input", table_path, *output_args])
    assert pq.read_table(tmp_path / "kept_features")["feature"].to_pylist() == [
        "a",
        "c",
    ]
    assert pq.read_table(tmp_path / "scores").column_names == [
        "file_name",
        "record_no",
        "row_id",
        "pc1",
        "pc2",
    ]
    actual = pq.read_table(
        tmp_path / "neighbours", filters=[("place", "=", 2)]
    ).sort_by("row_id")
    assert actual["neighbour_id"].to_pylist() == [1, 0, 3, 1]


@pytest.mark.parametrize("band_pairs", [18, 1000])
def test_task_emits_each_tile_once_regardless_of_block_count(
    spark, monkeypatch, band_pairs
):
    x = np.random.default_rng(42).normal(size=(90, 7)) + 1000
    partial_count = spark.sparkContext.accumulator(0)

    def counting_partial(*args, original=tiled_correlation._partial):
        partial_count.add(1)
        return original(*args)

    monkeypatch.setattr(tiled_correlation, "_partial", counting_partial)
    monkeypatch.setattr(tiled_correlation, "BLOCK_CELLS", 40)
    monkeypatch.setattr(tiled_correlation, "BAND_PAIRS", band_pairs)
    actual = (
        tiled_correlations(make_wide_table(spark, x), 3)
        .toPandas()
        .sort_values(["position_a", "position_b"])
    )
    np.testing.assert_allclose(
        actual.r, np.corrcoef(x.T)[np.triu_indices(7, 1)], atol=1e-10
    )
    assert partial_count.value == 6 * (
        min(3, spark.sparkContext.defaultParallelism) + 1
    )


def test_pca_does_not_copy_stored_or_derived_features(spark, monkeypatch):
    def append_squares(x: np.ndarray) -> np.ndarray:
        return np.hstack([x, x * x])

    x = np.random.default_rng(43).normal(size=(900, 3)) * [1, 2, 3]
    monkeypatch.delattr(batches, "stored")
    expanded, (project, variances) = make_wide_table(
        spark, append_squares(x)
    ), brute.components(append_squares(x))
    for table in (
        expanded,
        WideTable(make_wide_table(spark, x).rows, expanded.names, append_squares),
    ):
        np.testing.assert_allclose(
            (model := fit_leading_components(table, 2)).variances, variances[:2]
        )
        scores = model.scores(table).toPandas().set_index("row_id").sort_index()
        np.testing.assert_allclose(scores, project(append_squares(x))[:, :2], atol=1e-8)
