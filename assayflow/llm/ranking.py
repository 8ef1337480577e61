"""A quality classifier trained on pairwise document preferences (Bradley and Terry, 1952).

A document's *strength* is a weighted sum of its text features, and the probability that it is preferred to another
is the logistic function of their strength difference. Newton's method minimises the logistic loss on the pairwise
feature differences in about ten passes. The corpus is then thresholded at an exact quantile of all strengths.

Texts are read once and never shuffled. Training uses all pairs, and the driver only collects fixed-size aggregates.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    exp,
    expr,
    greatest,
    least,
    lit,
    when,
    xxhash64,
)

from assayflow.errors import FitError
from assayflow.functions.matrices import (
    deterministic_matmul,
    to_list_array,
    to_matrix,
    to_vector,
)
from assayflow.llm.joins import salted_join
from assayflow.llm.scratch import release, stored
from assayflow.llm.text_features import NUM_FEATURES, extract_text_features
from assayflow.llm.texts import document_id, map_chunks, select_text_columns
from assayflow.operators.batches import aggregate_batches, map_batches
from assayflow.operators.quantiles import exact_quantiles

# Labelled documents are paired within buckets: the approximate bucket size and minimum minority-class count.
HEAT_DOCUMENTS, HEAT_MINORITY = 2048, 32
MOST_SCANS, TOLERANCE = 100, 1e-9
# Number of quantiles to evaluate when calibrating the threshold on labels.
NUM_CANDIDATE_THRESHOLDS = 1000


def build_feature_table(docs: DataFrame) -> DataFrame:
    """Materialise `doc_id` and `features` for every row. Null text is treated as empty."""

    def extract(chunk: pa.RecordBatch) -> dict:
        return {
            "doc_id": chunk["doc_id"],
            "features": to_list_array(extract_text_features(chunk["text"])),
        }

    return stored(
        map_chunks(
            select_text_columns(docs), extract, "doc_id long, features array<float>"
        ),
        "text-features",
    )


def aggregate_majority_labels(labels: DataFrame, label: str = "quality") -> DataFrame:
    """Return `doc_id` and `is_good` for each id by majority vote of its 0/1 labels. Nulls and ties are dropped."""
    votes = labels.select(
        document_id().alias("doc_id"), (col(label) > 0).cast("int").alias("vote")
    ).dropna()
    vote_shares = votes.groupBy("doc_id").agg(avg("vote").alias("share"))
    return vote_shares.where("share != 0.5").selectExpr(
        "doc_id", "share > 0.5 AS is_good"
    )


def build_preference_pairs(
    majority_labels: DataFrame, pairs_per_doc: int = 2
) -> DataFrame:
    """Pair good (`winner`) with bad (`loser`) documents so that each appears in at least `pairs_per_doc` pairs.

    There are about `pairs_per_doc` pairs per document, and the pairing depends only on the ids. Returns no pairs if
    only one class is present.
    """
    class_sizes = {True: 0, False: 0} | dict(
        majority_labels.groupBy("is_good").count().collect()
    )
    n_buckets = max(math.ceil(sum(class_sizes.values()) / HEAT_DOCUMENTS), 1)
    good_copies, bad_copies = (
        min(math.ceil(n_buckets * HEAT_MINORITY / max(n, 1)), n_buckets)
        for n in class_sizes.values()
    )
    replicas = majority_labels.selectExpr(
        "*", f"explode(sequence(1, if(is_good, {good_copies}, {bad_copies}))) AS entry"
    )
    replicas = replicas.withColumn(
        "heat", expr(f"(pmod(xxhash64(doc_id), {n_buckets}) + entry) % {n_buckets}")
    )

    def pair_documents(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("lot")
        ids = to_vector(bucket["doc_id"])
        is_good = to_vector(bucket["is_good"])
        winners, losers = ids[is_good], ids[~is_good]
        pair_ids = np.arange(
            pairs_per_doc * max(len(winners), len(losers))
            if len(winners) and len(losers)
            else 0
        )
        idx = (
            (pair_ids // pairs_per_doc, pair_ids)
            if len(winners) > len(losers)
            else (pair_ids, pair_ids // pairs_per_doc)
        )
        return pa.table(
            {
                "winner": winners.take(idx[0], mode="wrap"),
                "loser": losers.take(idx[1], mode="wrap"),
            }
        )

    with_sort_key = replicas.withColumn("lot", xxhash64("heat", "doc_id"))
    return with_sort_key.groupBy("heat").applyInArrow(
        pair_documents, "winner long, loser long"
    )


def _pair_feature_differences(features: DataFrame, pairs: DataFrame) -> DataFrame:
    pairs = stored(
        pairs.selectExpr("bigint(winner) AS winner", "bigint(loser) AS loser").dropna(),
        "preferences",
    )
    paired_ids = pairs.selectExpr("explode(array(winner, loser)) AS doc_id").distinct()
    lookup = (
        salted_join(features, paired_ids, "doc_id")
        .groupBy("doc_id")
        .agg(F.min("features").alias("features"))
    )
    lookup = stored(lookup, "compared-features")
    with_losers = salted_join(pairs, lookup.toDF("loser", "worse"), "loser")
    joined = salted_join(with_losers, lookup.toDF("winner", "better"), "winner")
    differences = stored(
        joined.selectExpr("zip_with(better, worse, (a, b) -> a - b) AS x"),
        "feature-differences",
    )
    release(pairs, lookup)
    return differences


def _aggregate_logistic_loss(
    differences: DataFrame, weights: np.ndarray
) -> list | None:
    """Return the logistic loss, gradient and Hessian summed over all pairs."""

    def summarise(batch: pa.RecordBatch) -> list:
        x = to_matrix(batch["x"]).astype(float)
        loss = np.logaddexp(0, -x @ weights)
        error_prob = -np.expm1(-loss)
        return [loss.sum(), -error_prob @ x, x.T * (error_prob * (1 - error_prob)) @ x]

    return aggregate_batches(
        differences, summarise, lambda left, right: list(map(np.add, left, right))
    )


def fit_ranking_weights(
    features: DataFrame, pairs: DataFrame, penalty: float = 0.01
) -> np.ndarray:
    """Fit weights that minimise the loss on (`winner`, `loser`) pairs plus the L2 term `penalty * ||w||^2 / 2`.

    Duplicate pairs count each time, and opposite pairs cancel out. Pairs with a null or unknown id are skipped. For
    duplicate ids, the lexicographically smallest feature vector is used. If there are no pairs, all weights are 0.
    """
    if not penalty > 0:
        raise ValueError(f"the penalty must be positive: {penalty}")
    differences = _pair_feature_differences(features, pairs)
    accepted = np.zeros(NUM_FEATURES)
    step = np.zeros(NUM_FEATURES)
    best_objective = math.inf
    for _ in range(MOST_SCANS):
        weights = accepted + step
        loss, gradient, hessian = _aggregate_logistic_loss(differences, weights) or (
            0.0,
            0.0,
            0.0,
        )
        if (objective := loss + penalty * weights @ weights / 2) > best_objective:
            step /= 2
            continue
        gradient = gradient + penalty * weights
        accepted = weights
        best_objective = objective
        step = np.linalg.solve(hessian + penalty * np.eye(NUM_FEATURES), -gradient)
        if -gradient @ step <= TOLERANCE * objective:
            release(differences)
            return accepted + step
    raise FitError(f"the strengths have not converged after {MOST_SCANS} scans")


def strengths(features: DataFrame, weights: np.ndarray) -> DataFrame:
    """Return `doc_id` and `strength` for every row. Identical texts get bitwise identical strengths."""

    def score_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        strength = deterministic_matmul(
            to_matrix(batch["features"]).astype(float), weights[:, None]
        )[:, 0]
        yield pa.record_batch({"doc_id": batch["doc_id"], "strength": strength})

    return map_batches(features, score_batch, "doc_id long, strength double")


@dataclass(frozen=True)
class Cut:
    """A `strength` threshold at a `quantile` of a corpus. Documents exactly at the threshold are kept."""

    quantile: float
    strength: float

    @classmethod
    def at(cls, scored: DataFrame, quantile: float) -> "Cut":
        """Return the threshold at the given quantile of all rows."""
        return cls(
            quantile,
            exact_quantiles(scored, ["strength"], [quantile])["strength"][0] or 0.0,
        )

    @classmethod
    def calibrated(cls, scored: DataFrame, majority_labels: DataFrame) -> "Cut":
        """Choose the corpus quantile with the fewest misclassifications; ties go to the one nearest their midpoint."""
        quantiles = np.arange(NUM_CANDIDATE_THRESHOLDS) / NUM_CANDIDATE_THRESHOLDS
        thresholds = np.nan_to_num(
            np.array(
                exact_quantiles(scored, ["strength"], quantiles)["strength"], float
            )
        )

        def count_errors(batch: pa.RecordBatch) -> np.ndarray:
            strength = to_vector(batch["strength"])
            is_good = to_vector(batch["is_good"])
            good_below, bad_below = (
                np.searchsorted(np.sort(strength[mask]), thresholds)
                for mask in (is_good, ~is_good)
            )
            return good_below + np.count_nonzero(~is_good) - bad_below

        error_counts = aggregate_batches(
            salted_join(scored, majority_labels, "doc_id"), count_errors, np.add
        )
        best = (
            np.zeros(1, int)
            if error_counts is None
            else np.flatnonzero(error_counts == error_counts.min())
        )
        chosen = best[
            np.abs(thresholds[best] - thresholds[best[[0, -1]]].mean()).argmin()
        ]
        return cls(float(quantiles[chosen]), float(thresholds[chosen]))

    def score(self, threshold_score: float = 0.5) -> Column:
        """Convert strength to a preference probability, shifted so that the threshold maps to `threshold_score`."""
        margin = col("strength") - self.strength
        prob = 1 / (1 + exp(-margin) * (1 / threshold_score - 1))
        # Clamp so that rounding error cannot move a document across the threshold.
        above = greatest(prob, lit(threshold_score))
        below = least(prob, lit(math.nextafter(threshold_score, 0)))
        return when(margin >= 0, above).otherwise(below)


@dataclass(frozen=True)
class RankedCorpus:
    """The `doc_id`, `strength` and `kept` flag of every row, with the fitted weights and threshold."""

    scores: DataFrame
    weights: np.ndarray
    cut: Cut


def rank_documents(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    quantile: float | None = None,
) -> RankedCorpus:
    """Train on pairs sampled from 0/1 `labels` keyed by `doc_id`, score all rows, and threshold at `quantile`.

    By default the quantile is calibrated on the labels. A row's score depends only on its full text, so null and
    empty texts tie. Null ids and duplicate rows are preserved, and labels for unknown ids are ignored. Unless both
    classes are present, all strengths are 0 and all rows are kept. Other columns of either table are ignored
    regardless of name, and empty input returns no rows.
    """
    features = build_feature_table(docs)
    majority_labels = stored(
        aggregate_majority_labels(labels, label).join(
            features.select("doc_id").distinct(), "doc_id"
        ),
        "verdicts",
    )
    weights = fit_ranking_weights(features, build_preference_pairs(majority_labels))
    scored = stored(strengths(features, weights), "strengths")
    threshold = (
        Cut.calibrated(scored, majority_labels)
        if quantile is None
        else Cut.at(scored, quantile)
    )
    release(features, majority_labels)
    return RankedCorpus(
        scored.withColumn("kept", col("strength") >= threshold.strength),
        weights,
        threshold,
    )
