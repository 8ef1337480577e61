import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, pmod

from assayflow.llm.language_model import fit_interpolation_weights, score_documents
from tests.llm.corpus import (
    count_rows_by_value,
    ascii_lower,
    generate_words,
    edge_case_rows,
    table,
    split_words,
)

VOCABULARY = generate_words(60, 1)


def generate_markov_text(seed: int) -> str:
    """Generate synthetic text in which each word is mostly determined by the previous two."""
    rng = random.Random(seed)
    word_ids = [rng.randrange(6), rng.randrange(6)]
    for _ in range(rng.randrange(120)):
        next_id = (7 * word_ids[-2] + word_ids[-1] + 1) % 12
        word_ids.append(next_id if rng.random() < 0.8 else rng.randrange(60))
    return " ".join(VOCABULARY[word_id] for word_id in word_ids)


ROWS = [
    (doc_id, generate_markov_text(doc_id)) for doc_id in range(300)
] + edge_case_rows()


def extract_trigrams(text: str | None) -> list[tuple]:
    tokens = [0, 0, *split_words(ascii_lower(text)), 1]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceLanguageModel:
    def __init__(self, texts: list[str | None], vocabulary: int | None = None):
        ngrams = [
            trigram[3 - order :]
            for text in texts
            for trigram in extract_trigrams(text)
            for order in (1, 2, 3)
        ]
        self.counts = Counter(ngrams)
        self.contexts = Counter(ngram[:-1] for ngram in ngrams)
        self.vocabulary = (
            sum(len(ngram) == 1 for ngram in self.counts)
            if vocabulary is None
            else vocabulary
        )

    def estimate(self, trigram: tuple, order: int) -> tuple[float, int]:
        context_count = self.contexts[trigram[3 - order : -1]]
        return (
            self.counts[trigram[3 - order :]] / max(context_count, 1),
            context_count.bit_length(),
        )

    def probability(self, trigram: tuple, weights) -> float:
        interpolated = 1 / (self.vocabulary + 1)
        for order, order_weights in enumerate(weights, 1):
            estimate, bucket = self.estimate(trigram, order)
            interpolated = (
                order_weights[bucket] * estimate
                + (1 - order_weights[bucket]) * interpolated
            )
        return interpolated


def assign_fold(doc_id: int | None) -> int | None:
    return None if doc_id is None else doc_id % 5


def score_corpus(spark, rows, **options):
    fold = pmod("doc_id", lit(5))
    return score_documents(
        table(spark, rows), held_out=fold == 1, tuning=fold == 2, **options
    )


@pytest.fixture(scope="module")
def scored(spark):
    return score_corpus(spark, ROWS, block_tokens=3000)


@pytest.fixture(scope="module")
def model():
    return ReferenceLanguageModel(
        [text for doc_id, text in ROWS if assign_fold(doc_id) != 1]
    )


def test_scores_match_brute_force(scored, model):
    expected, total = [], model.contexts[()] + model.vocabulary + 1
    for doc_id, text in ROWS:
        counts = [model.counts[trigram[2:]] for trigram in extract_trigrams(text)]
        base_score = sum(math.log10((count + 1) / total) for count in counts)
        score = sum(
            math.log10(model.probability(trigram, scored.mixture.weights))
            for trigram in extract_trigrams(text)
        )
        expected.append(
            (
                doc_id,
                assign_fold(doc_id) == 1,
                len(counts),
                sum(map(bool, counts)),
                base_score,
                score,
            )
        )
    result_sets = scored.scores.collect(), expected
    actual, expected = (
        sorted(rows, key=lambda row: (str(row[0]), row[2])) for rows in result_sets
    )
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    np.testing.assert_allclose(
        [row[4:6] for row in actual], [row[4:] for row in expected], rtol=1e-9
    )
    assert (scored.mixture.tokens, scored.mixture.vocabulary) == (
        model.contexts[()],
        model.vocabulary,
    )


@pytest.mark.parametrize("doc_id", [0, 2, 6, 33, 9002, 9008])
def test_unseen_scores_match_leave_one_out_model(scored, model, doc_id):
    i = [row_id for row_id, _ in ROWS].index(doc_id)
    loo_model = ReferenceLanguageModel(
        [text for row_id, text in ROWS[:i] + ROWS[i + 1 :] if assign_fold(row_id) != 1],
        model.vocabulary,
    )
    expected = sum(
        math.log10(loo_model.probability(trigram, scored.mixture.weights))
        for trigram in extract_trigrams(ROWS[i][1])
    )
    assert scored.scores.where(col("doc_id") == doc_id).collect()[
        0
    ].unseen_score == pytest.approx(expected)


def test_unseen_score_uses_uniform_distribution_for_single_training_text(spark):
    assert score_corpus(
        spark, [(0, "one two one")]
    ).scores.first().unseen_score == pytest.approx(-4 * math.log10(4))


def test_weights_match_deleted_interpolation_on_tuning_set(scored, model):
    train_model = ReferenceLanguageModel(
        [text for doc_id, text in ROWS if assign_fold(doc_id) not in (1, 2)],
        model.vocabulary,
    )
    tuning_trigrams = [
        trigram
        for doc_id, text in ROWS
        if assign_fold(doc_id) == 2
        for trigram in extract_trigrams(text)
    ]
    weights = []
    for order in (1, 2, 3):
        estimate, bucket = map(
            np.array,
            zip(*(train_model.estimate(trigram, order) for trigram in tuning_trigrams)),
        )
        ratio = estimate / [
            train_model.probability(trigram, weights) for trigram in tuning_trigrams
        ]
        weights.append(
            fit_interpolation_weights(
                bucket[bucket > 0], ratio[bucket > 0], np.ones((bucket > 0).sum())
            )
        )
    np.testing.assert_allclose(scored.mixture.weights, weights, atol=1e-3)


def test_learned_weights_maximise_likelihood():
    ratio = np.random.default_rng(0).choice([0, 0.5, 9], 50_000)
    grid = np.linspace(0.01, 0.99, 99)
    best_weight = grid[
        np.log(grid[:, None] * ratio + 1 - grid[:, None]).sum(axis=1).argmax()
    ]
    assert fit_interpolation_weights(
        np.full(len(ratio), 3), ratio, np.ones(len(ratio))
    )[3] == pytest.approx(best_weight, abs=0.01)


@pytest.mark.parametrize(
    "context",
    [(0, 0), (VOCABULARY[1], VOCABULARY[2]), ("unseen", VOCABULARY[3]), ("a", "b")],
)
def test_probabilities_sum_to_one(scored, model, context):
    tokens = [ngram[0] for ngram in model.counts if len(ngram) == 1] + [
        "any unknown word"
    ]
    assert sum(
        model.probability((*context, token), scored.mixture.weights) for token in tokens
    ) == pytest.approx(1)


def test_model_outperforms_unigram_baseline_on_held_out_texts(scored):
    held_out_df = scored.scores.where("held_out AND doc_id BETWEEN 0 AND 299")
    base_score, score = held_out_df.groupBy().sum("base_score", "score").first()
    assert score > 0.75 * base_score


def test_held_out_texts_do_not_affect_training(spark, scored):
    rescored = score_corpus(
        spark,
        [
            (doc_id, "other" if assign_fold(doc_id) == 1 else text)
            for doc_id, text in ROWS
        ],
    )
    assert rescored.mixture.tokens == scored.mixture.tokens
    np.testing.assert_allclose(
        rescored.mixture.weights, scored.mixture.weights, atol=1e-9
    )


def test_handles_empty_training_set(spark):
    assert score_corpus(spark, [], order=1).scores.isEmpty()
    scores = score_corpus(spark, [(1, "never seen")], order=2).scores
    assert count_rows_by_value(
        scores, "n_tokens", "n_known", "base_score", "score"
    ) == {(3, 0, 0, 0): 1}
