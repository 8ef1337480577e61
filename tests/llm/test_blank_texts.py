"""Tests for tables, and therefore entire batches, in which every text is null, empty or whitespace."""

import pytest

from assayflow.llm import queries
from tests.llm.corpus import generate_text, table


@pytest.fixture(scope="module")
def blank_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("blank")
    for rows in ([(1, None), (None, None), (2, "")], [(3, " \n\n")]):
        table(spark, rows, partitions=1).write.parquet(
            f"{data_dir}/documents.parquet", mode="append"
        )
    spark.createDataFrame(
        [(0, generate_text(20, 1))], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    spark.createDataFrame([(1, 0), (3, 1)], "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (queries.simhash_groups, 4),
        (queries.benchmark_leaks, 0),
        (queries.language_model_scores, 4),
        (queries.token_file_index, 4),
        (queries.shard_assignment, 4),
        (queries.quality_verdicts, 4),
        (queries.license_labels, 4),
        (queries.deduplicated_lines, 4),
        (queries.piece_ids, 4),
        (queries.shared_passages, 0),
        (queries.quality_scores, 4),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_queries_handle_blank_texts(spark, blank_dir, query, rows):
    assert len(query(spark, blank_dir).collect()) == rows
