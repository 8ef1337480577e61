"""Tests for the built-in report queries, run against the sample tables."""

import math
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from assayflow.llm import queries, queries_sql
from tests.llm.corpus import (
    count_rows_by_value,
    ascii_lower,
    edge_case_rows,
    table,
    split_words,
)
from tests.llm.test_sharding import expected_shard
from tests.llm.test_simhash import close_pairs, components, simhash


@pytest.fixture(scope="module")
def texts(medium_dir) -> dict[int, str]:
    documents = pq.read_table(f"{medium_dir}/documents.parquet").sort_by("doc_id")
    return dict(
        zip(
            documents["doc_id"].to_pylist(), documents["text"].fill_null("").to_pylist()
        )
    )


@pytest.fixture(scope="module")
def mixed_dir(spark, texts, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("mixed")
    edge_cases = {-i: row[1] for i, row in enumerate(edge_case_rows(), 1)}
    table(spark, list((texts | edge_cases).items())).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.quality_verdicts, queries_sql.QUALITY_METRICS),
        (queries.license_labels, queries_sql.LICENSE_PHRASES),
        (queries.deduplicated_lines, queries_sql.LINES_WITHOUT_BOILERPLATE),
    ],
    ids=["quality", "licenses", "lines"],
)
def test_reports_match_reference_sql(spark, mixed_dir, query, statement):
    conn = duckdb.connect()
    conn.read_parquet(f"{mixed_dir}/documents.parquet/*.parquet").select(
        "doc_id", "text"
    ).create_view("documents")
    expected = conn.sql(statement)
    assert count_rows_by_value(query(spark, mixed_dir), *expected.columns) == Counter(
        expected.fetchall()
    )


def test_standard_policy_matches_quality_labels(spark, medium_dir):
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet")
    verdicts_df = queries.quality_verdicts(spark, medium_dir).join(labels_df, "doc_id")
    assert verdicts_df.where("base_failed AND kept").isEmpty()
    assert (
        verdicts_df.where("NOT base_failed")
        .selectExpr("avg(int(int(kept) = quality))")
        .first()[0]
        > 0.99
    )


def test_ablation_counts_match_quality_verdicts(spark, medium_dir):
    kept_counts = count_rows_by_value(
        queries.quality_ablations(spark, medium_dir).where("policy = 'standard-1'"),
        "n_kept",
    )
    assert list(kept_counts) == [
        (queries.quality_verdicts(spark, medium_dir).where("kept").count(),)
    ]


def test_simhash_groups(spark, medium_dir, texts):
    fingerprints = {doc_id: simhash(text) for doc_id, text in texts.items()}
    expected = Counter()
    for group in components(
        fingerprints.values(), close_pairs(set(fingerprints.values()), 4)
    ):
        members = [doc_id for doc_id in texts if fingerprints[doc_id] in group]
        expected.update(
            (doc_id, f"{fingerprints[doc_id]:016x}", members[0]) for doc_id in members
        )
    assert (
        count_rows_by_value(
            queries.simhash_groups(spark, medium_dir),
            "doc_id",
            "fingerprint",
            "component_id",
        )
        == expected
    )


def test_every_verbatim_leak_is_reported(spark, medium_dir, texts):
    items = pq.read_table(f"{medium_dir}/benchmark.parquet").to_pylist()
    leaks = {
        (doc_id, item["item_id"])
        for doc_id, text in texts.items()
        for item in items
        if item["text"] in text
    }
    exact_matches_df = queries.benchmark_leaks(spark, medium_dir).where(
        "similarity = 1"
    )
    assert (
        leaks
        and count_rows_by_value(exact_matches_df, "doc_id", "item_id").keys() == leaks
    )


def test_language_model_scores(spark, medium_dir, texts):
    tokens = {
        doc_id: [*split_words(ascii_lower(text)), None]
        for doc_id, text in texts.items()
    }
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    counts = Counter(
        token for doc_id in texts.keys() - held_out for token in tokens[doc_id]
    )
    total = counts.total()
    rows = queries.language_model_scores(spark, medium_dir).orderBy("doc_id").collect()
    for row, (doc_id, doc_tokens) in zip(rows, tokens.items(), strict=True):
        assert row[:5] == (
            doc_id,
            doc_id in held_out,
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            total,
        )
        probabilities = [
            (counts[token] + 1) / (total + len(counts) + 1) for token in doc_tokens
        ]
        assert row.base_score == pytest.approx(sum(map(math.log10, probabilities)))
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_token_file_index(spark, medium_dir, texts):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.WORD_TOKENIZER))
    expected = Counter()
    start = 0
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        expected[doc_id, start, len(ids), zlib.crc32(ids)], start = 1, start + len(ids)
    assert (
        count_rows_by_value(
            queries.token_file_index(spark, medium_dir),
            "doc_id",
            "start",
            "n_tokens",
            "ids_crc32",
        )
        == expected
    )


def test_shard_assignment(spark, medium_dir, texts):
    actual = count_rows_by_value(
        queries.shard_assignment(spark, medium_dir).drop("slot"), "*"
    )
    encoded = ((doc_id, text.encode()) for doc_id, text in texts.items())
    expected = (
        (
            i,
            len(data) + 1,
            zlib.crc32(data),
            "key",
            expected_shard(i, 8),
            expected_shard(i, 9),
        )
        for i, data in encoded
    )
    assert actual == Counter(expected)


def test_piece_ids_are_lossless(spark, medium_dir, texts):
    assert count_rows_by_value(
        queries.piece_ids(spark, medium_dir), "doc_id", "is_lossless"
    ) == Counter((i, True) for i in texts)


def test_shared_passages_cover_all_exact_duplicates(spark, medium_dir, texts):
    def extract_windows(text: str) -> set[tuple]:
        words = split_words(ascii_lower(text))
        return {tuple(words[i : i + 50]) for i in range(len(words) - 49)}

    covered = {doc_id: set() for doc_id in texts}
    seen = set()
    for row in (
        queries.shared_passages(spark, medium_dir).where("NOT is_source").collect()
    ):
        passage = texts[row.doc_id][row.start : row.end]
        covered[row.doc_id] |= extract_windows(passage)
        assert row.source_id < row.doc_id and len(split_words(passage)) >= 40
    for doc_id, text in texts.items():
        doc_windows = extract_windows(text)
        assert doc_windows & seen <= covered[doc_id]
        seen |= doc_windows
