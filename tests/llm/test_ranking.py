from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from assayflow.llm import queries, ranking
from assayflow.llm.ranking import (
    build_feature_table,
    fit_ranking_weights,
    build_preference_pairs,
    rank_documents,
    aggregate_majority_labels,
)
from assayflow.llm.text_features import (
    MAX_NGRAM_SIZE,
    NUM_STYLE_FEATURES,
    NUM_FEATURES,
    extract_text_features,
)
from tests.llm.corpus import (
    count_rows_by_value,
    ascii_lower,
    edge_case_rows,
    generate_text,
    table,
    split_words,
)

LABEL_SCHEMA = "doc_id long, quality int"


def corrupt_text(text: str, kind: int) -> str:
    """Return a synthetic low-quality variant of the text: uppercase, symbol-heavy or repetitive."""
    return [text.upper(), " ### ".join(text.split()), " ".join(text.split()[:3] * 30)][
        kind % 3
    ]


ROWS = [
    (
        i,
        (
            corrupt_text(generate_text(60 + i, i), i)
            if i % 4 == 0
            else generate_text(60 + i, i)
        ),
    )
    for i in range(120)
]
TRUE_LABELS = [(i, int(i % 4 > 0)) for i in range(120)]


def test_features_are_independent_of_other_texts_in_batch():
    texts = [text or "" for _, text in [*ROWS[:9], *edge_case_rows()]]
    batch_features = extract_text_features(pa.array(texts))
    assert (
        batch_features.shape == (len(texts), NUM_FEATURES)
        and np.isfinite(batch_features).all()
    )
    for text, features in zip(texts, batch_features):
        assert (extract_text_features(pa.array([text]))[0] == features).all()
        words = split_words(ascii_lower(text))
        ngrams_by_size = [
            list(zip(*(words[i:] for i in range(size + 1))))
            for size in range(MAX_NGRAM_SIZE)
        ]
        duplicate_ratios = [
            (len(ngrams) - len(set(ngrams))) / max(len(ngrams), 1)
            for ngrams in ngrams_by_size
        ]
        top_word_ratio = max(Counter(words).values(), default=0) / max(len(words), 1)
        assert features[
            NUM_STYLE_FEATURES - MAX_NGRAM_SIZE - 1 : NUM_STYLE_FEATURES
        ] == pytest.approx([top_word_ratio, *duplicate_ratios])


@pytest.mark.parametrize("bad", [1, 150, 599])
def test_pairs_cover_all_documents_and_stay_bounded_under_class_imbalance(
    spark, monkeypatch, bad
):
    monkeypatch.setattr(ranking, "HEAT_DOCUMENTS", 100)
    pairs = build_preference_pairs(
        spark.range(600).selectExpr("id AS doc_id", f"id >= {bad} AS is_good")
    ).collect()
    assert {row.loser for row in pairs} == set(range(bad)) and {
        row.winner for row in pairs
    } == set(range(bad, 600))
    assert len(pairs) <= 2 * 600


def test_labels_are_aggregated_by_majority_vote(spark):
    labels = [
        (1, 1),
        (1, 1),
        (1, 0),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 0),
        (4, None),
        (None, 1),
    ]
    assert count_rows_by_value(
        aggregate_majority_labels(spark.createDataFrame(labels, LABEL_SCHEMA)), "*"
    ) == {(1, True): 1, (4, False): 1}


def test_weights_minimise_loss_for_arbitrary_pairs(spark, at_scale):
    pairs = [
        *np.random.default_rng(2).integers(0, 120, (300, 2)).tolist(),
        *[[1, 0]] * 20,
    ]
    pairs_df = spark.createDataFrame(
        [*pairs, (None, 1), (5000, 1)], "winner long, loser long"
    )
    weights = fit_ranking_weights(
        build_feature_table(table(spark, ROWS + ROWS[:5])), pairs_df, penalty=0.5
    )
    features = extract_text_features(pa.array([text for _, text in ROWS]))
    x = np.array([features[winner] - features[loser] for winner, loser in pairs], float)
    np.testing.assert_allclose(
        x.T @ (1 / (1 + np.exp(x @ weights))), 0.5 * weights, atol=1e-7
    )


def test_rejects_unlabelled_low_quality_documents_and_scores_edge_cases(spark):
    result = rank_documents(
        table(spark, ROWS + edge_case_rows()),
        spark.createDataFrame([*TRUE_LABELS[:60], (777, 0)], LABEL_SCHEMA),
    )
    scores_df = result.scores.withColumn("score", result.cut.score(0.7))
    assert count_rows_by_value(scores_df, "doc_id") == Counter(
        row[:1] for row in ROWS + edge_case_rows()
    )
    assert count_rows_by_value(
        scores_df.where("doc_id BETWEEN 0 AND 119"), "doc_id", "kept"
    ) == Counter(TRUE_LABELS)
    assert scores_df.where(
        "NOT (score BETWEEN 0 AND 1 AND (score >= 0.7D) = kept) OR score IS NULL"
    ).isEmpty()
    assert all(
        len(count_rows_by_value(scores_df.where(predicate), "strength")) == 1
        for predicate in ("doc_id IN (9001, 9002)", "doc_id = 9008")
    )


def test_explicit_quantile_rejects_matching_fraction_of_rows(spark):
    result = rank_documents(
        table(spark, ROWS),
        spark.createDataFrame(TRUE_LABELS[:30], LABEL_SCHEMA),
        quantile=0.6,
    )
    scores_pdf = result.scores.toPandas()
    assert (
        result.cut.strength == pytest.approx(scores_pdf.strength.quantile(0.6))
        and scores_pdf.kept.sum() == 48
    )


@pytest.mark.parametrize(
    ("rows", "labels"), [([], TRUE_LABELS), (ROWS, []), (ROWS, [(0, 0), (4, 0)])]
)
def test_keeps_all_documents_without_preference_pairs(spark, rows, labels):
    scores_df = rank_documents(
        table(spark, rows), spark.createDataFrame(labels, LABEL_SCHEMA)
    ).scores
    assert count_rows_by_value(scores_df, "strength", "kept") == Counter(
        (0.0, True) for _ in rows
    )


def test_held_out_labels_are_predicted_without_leaking_into_training(
    spark, medium_dir, tmp_path
):
    scores_df = queries.quality_scores(spark, medium_dir)
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet")
    eval_df = scores_df.join(labels_df, "doc_id")
    assert (
        eval_df.where("held_out").selectExpr("avg(int(predicted = quality))").first()[0]
        > 0.95
    )

    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    flipped_labels_df = eval_df.selectExpr(
        "doc_id", "if(held_out, 1 - quality, quality) AS quality"
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    baseline_pdf, retrained_pdf = (
        df.toPandas().sort_values("doc_id")
        for df in (scores_df, queries.quality_scores(spark, tmp_path))
    )
    np.testing.assert_allclose(baseline_pdf.score, retrained_pdf.score, atol=1e-9)
