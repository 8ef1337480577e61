"""Test that the tables and models written as side outputs are consistent with query results."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from assayflow.plans.exploration import run_exploration
from assayflow.queries import cleaning, models, profiling
from assayflow.sources import reports
from assayflow.sources.schema import DESCRIPTORS
from tests import brute_force as brute


@pytest.fixture
def written(monkeypatch, tmp_path) -> Path:
    """Redirect query output to a temporary directory and return its path."""
    monkeypatch.setattr(reports, "new_run_folder", lambda spark, name: str(tmp_path))
    return tmp_path


def test_statistics_report_lists_columns_in_schema_order(spark, odd_dir, written):
    profiling.describe_columns(spark, odd_dir)
    (report,) = (written / "statistics").glob("*.csv")
    assert (
        pd.read_csv(report, index_col=0).index.tolist()
        == brute.load_compounds(odd_dir).columns.tolist()
    )


def test_logistic_weights_are_written_per_penalty_and_term(spark, odd_dir, written):
    models.logistic_classifier(spark, odd_dir)
    weights = pd.read_parquet(written / "weights").pivot(
        index="term", columns="penalty", values="weight"
    )
    assert set(weights.index) == {"intercept", *brute.CORE_DESCRIPTORS}
    assert (weights["l1"] == 0).any() and (weights["l2"] != 0).all()


def test_exploration_reports_match_trimmed_targets(spark, odd_dir, tmp_path):
    run_exploration(spark, f"{odd_dir}/compounds.parquet", str(tmp_path))
    trimmed = cleaning.clean_exploratory(spark, odd_dir).drop("row_id").toPandas()

    matrix = pd.read_parquet(tmp_path / "target_correlation_matrix").pivot(
        index="col_a", columns="col_b", values="r"
    )
    np.testing.assert_allclose(
        matrix.loc[trimmed.columns, trimmed.columns], trimmed.corr(), atol=1e-9
    )
    histograms = pd.read_parquet(tmp_path / "trimmed_histograms").groupby("column_name")
    assert histograms.n.sum().to_dict() == trimmed.count().to_dict()
    assert histograms.bin_high.max().to_dict() == pytest.approx(trimmed.max().to_dict())
    assert len(pd.read_parquet(tmp_path / "trimmed_densities")) == 6 * 200
    assert set(
        pd.read_parquet(tmp_path / "label_balance").groupby("label_name").n.sum()
    ) == {len(trimmed)}
    assert set(pd.read_parquet(tmp_path / "target_box_stats").n) == {
        len(brute.load_compounds(odd_dir).dropna())
    }
