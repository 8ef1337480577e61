from collections import Counter

import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from assayflow.llm.pieces import decode_documents
from assayflow.llm.queries import SENTENCEPIECE_MODEL, tokenizer_path
from assayflow.llm.scratch import stored
from assayflow.llm.stage_tables import StageTables
from assayflow.sources.storage import exists
from tests.llm.corpus import (
    count_rows_by_value,
    replace_words,
    edge_case_rows,
    generate_text,
    table,
)

FOOTER = generate_text(12, 1)
ITEM = generate_text(30, 2)
LONG = generate_text(3000, 3)
ROWS = [
    (1, "too short"),
    (2, " | ".join(generate_text(80, 4).split())),
    *((doc_id, f"{generate_text(70, doc_id)}\n{FOOTER}") for doc_id in range(10, 15)),
    (20, LONG),
    (21, replace_words(LONG, 2999)),
    (30, f"{generate_text(50, 5)} {ITEM}"),
    *edge_case_rows(),
]


def write_data_folder(spark, data_dir, rows) -> str:
    table(spark, rows).withColumn("n_chars", length("text").cast("long")).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame([(0, ITEM)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory) -> dict:
    data_dir = write_data_folder(spark, tmp_path_factory.mktemp("corpus"), ROWS)
    corpus_pipeline.run(spark, data_dir, f"{data_dir}/out")
    stage_outputs = {
        name: spark.read.parquet(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    }
    return {
        "documents": spark.read.parquet(f"{data_dir}/documents.parquet")
    } | stage_outputs


def test_each_stage_drops_expected_rows(stages):
    id_counts = [
        Counter(row.doc_id for row in docs.select("doc_id").collect())
        for docs in stages.values()
    ]
    dropped_ids = [
        set(before - after) for before, after in zip(id_counts, id_counts[1:])
    ]
    assert dropped_ids == [
        {1, 2, 9001, 9002, 9003, 9004, 9005, 9007, None},
        set(),
        {21, 9008},
        {30},
        set(),
    ]


def test_filters_preserve_schema_and_keep_duplicate_line_in_last_document(stages):
    assert all(
        docs.dtypes == stages["documents"].dtypes for docs in list(stages.values())[:-1]
    )
    assert count_rows_by_value(
        stages["decontamination"].where(col("text").contains(FOOTER)), "doc_id"
    ) == {(14,): 1}
    assert stages["line_dedup"].where("n_chars <> length(text)").isEmpty()


def test_token_ids_decode_to_filtered_text(stages):
    decoded_df = decode_documents(
        stages["piece_encoding"], tokenizer_path(SENTENCEPIECE_MODEL)
    )
    assert count_rows_by_value(decoded_df, "doc_id", "text") == count_rows_by_value(
        stages["decontamination"], "doc_id", "text"
    )


def test_interrupted_run_resumes_from_incomplete_stage(spark, tmp_path, monkeypatch):
    data_dir = write_data_folder(spark, tmp_path, ROWS[:7])
    calls = []

    def make_stage(name: str, condition: str) -> tuple:
        return name, lambda spark, docs, data_dir: calls.append(name) or docs.where(
            condition
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_stage("a", "doc_id > 1"), make_stage("b", "1 / (doc_id - 12) > 0")],
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        corpus_pipeline.run(spark, data_dir, f"{data_dir}/out")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_stage("a", "doc_id > 1"), make_stage("b", "doc_id > 12")],
    )
    for _ in range(2):
        assert count_rows_by_value(
            corpus_pipeline.run(spark, data_dir, f"{data_dir}/out"), "doc_id"
        ) == {(13,): 1, (14,): 1}
    assert calls == ["a", "b", "b"]

    with pytest.raises(ValueError, match="other input"):
        corpus_pipeline.run(
            spark,
            write_data_folder(spark, tmp_path / "other", ROWS[:2]),
            f"{data_dir}/out",
        )


def test_completed_stage_deletes_only_its_own_scratch_tables(spark, tmp_path):
    upstream_df = stored(spark.range(5), "earlier")
    scratch_files = []

    def run_stage():
        scratch_df = stored(upstream_df.where("id > 1"), "own")
        scratch_files.extend(scratch_df.inputFiles())
        return scratch_df

    assert StageTables(spark, str(tmp_path)).once("stage", run_stage).count() == 3
    assert scratch_files and not any(exists(spark, path) for path in scratch_files)
    assert upstream_df.count() == 5


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, [])).isEmpty()
