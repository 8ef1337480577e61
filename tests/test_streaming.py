"""Streaming output is unaffected by micro-batch size or by a crash between write and commit."""

import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from assayflow.queries import streams
from assayflow.queries.inputs import read_compounds
from assayflow.streaming import candidates, exports, monitoring, runner
from tests.tables import assert_same_rows


@pytest.fixture
def crash_once(monkeypatch):
    """Make the second micro-batch fail once, after its output is written and before it is committed."""
    real_start, crash_batch_ids = runner.start, [1]

    def start(stream, folder, write_batch, *args, **kwargs):
        def write_then_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id in crash_batch_ids:
                raise RuntimeError(f"made-up crash in batch {crash_batch_ids.pop()}")

        return real_start(stream, folder, write_then_crash, *args, **kwargs)

    for module in (runner, exports, candidates):
        monkeypatch.setattr(module, "start", start)


def run_with_restart(spark, source: Path, tmp_path: Path, job):
    """Run the job on two files until it crashes, add the remaining files, restart, and return the final table."""
    input_dir = tmp_path / "arrivals"
    files = sorted(source.glob("*.parquet"), reverse=True)
    input_dir.mkdir()

    def run(new_files):
        for file in new_files:
            shutil.copy(file, input_dir)
        return job(
            runner.read_parquet_stream(spark, str(input_dir), files_per_batch=1),
            str(tmp_path / "out"),
        ).result()

    with pytest.raises(StreamingQueryException, match="made-up crash"):
        run(files[:2])
    return run(files[2:])


@pytest.mark.parametrize(
    ("table", "job", "unbroken"),
    [
        (
            "screening_compounds",
            candidates.profile_descriptors,
            streams.stream_descriptor_profile,
        ),
        (
            "regression_scores",
            monitoring.track_regression_errors,
            streams.stream_regression_metrics,
        ),
        (
            "classifier_scores",
            monitoring.track_confusion_counts,
            streams.stream_confusion_counts,
        ),
    ],
)
def test_aggregates_count_rows_exactly_once_after_restart(
    spark, odd_dir, tmp_path, crash_once, table, job, unbroken
):
    resumed_df = run_with_restart(
        spark, Path(odd_dir) / f"{table}.parquet", tmp_path, job
    )
    assert_same_rows(resumed_df, unbroken(spark, odd_dir).toArrow())


def test_each_data_line_is_loaded_or_quarantined_exactly_once(
    spark, odd_dir, tmp_path, crash_once
):
    source = Path(odd_dir) / "export_lines.parquet"
    valid_df = run_with_restart(spark, source, tmp_path, exports.clean_exports)
    expected_df = streams.stream_clean_exports(spark, odd_dir)
    assert_same_rows(valid_df.select(expected_df.columns), expected_df.toArrow())
    assert len(valid_df.columns) == len(expected_df.columns) + 210
    (padded_row,) = valid_df.where("line_id = -6").collect()
    assert (
        padded_row.maxabsestateindex,
        padded_row.maxestateindex,
        padded_row.fr_urea,
    ) == (5, -0.001, 1)

    quarantined_rows = exports.read_quarantine(spark, str(tmp_path / "out")).collect()
    data_lines = spark.read.parquet(str(source)).where(
        "line_no > 1 AND trim(line_text) != ''"
    )
    assert len(quarantined_rows) + valid_df.count() == data_lines.count()
    assert {
        row.line_id: row.reason for row in quarantined_rows if row.line_id < -7
    } == {
        -8: "zero_ic50",
        -9: "ic50_limit",
        -10: "si_limit",
        -11: "not_a_number",
        -12: "not_a_number",
        -13: "missing_value",
        -14: "too_few_fields",
        -15: "too_many_fields",
        -16: "too_many_fields",
    }


def test_restart_reuses_saved_model(spark, odd_dir, tmp_path, crash_once):
    single_use_training_data = [read_compounds(spark, odd_dir)]

    def job(stream, folder):
        return candidates.score_submissions(
            stream, single_use_training_data.pop, folder
        )

    resumed_df = run_with_restart(
        spark, Path(odd_dir) / "screening_compounds.parquet", tmp_path, job
    )
    assert_same_rows(
        resumed_df, streams.stream_score_screening(spark, odd_dir).toArrow()
    )
