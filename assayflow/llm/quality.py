"""Rule-based quality filtering: compute text metrics once and record each failed rule as a bit in a bitmask.

Policies and ablations are evaluated on the bitmasks, so stored results can be re-evaluated without reading the texts.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
)

from assayflow.functions.segments import offsets_of, ranges
from assayflow.llm.arrays import (
    factorize,
    from_arrow_binary,
    segment_ids,
    reduce_segments,
)
from assayflow.llm.texts import (
    Words,
    chunk_slices,
    document_id,
    limit_arrow_batch_size,
    sanitized_text,
)

MEASUREMENTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_digits",
    "n_broken_chars",
    "n_letter_words",
    "n_capital_words",
    "n_links",
    "longest_word",
    "top_word_count",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)


@dataclass(frozen=True)
class QualityRule:
    """A named SQL predicate on the metrics that is true when a text fails. A bit is never reused for another rule."""

    bit: int
    name: str
    fails: str


RULES = (
    QualityRule(0, "too_few_words", "n_words < 50"),
    QualityRule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    QualityRule(2, "short_words", "word_chars < 3 * n_words"),
    QualityRule(3, "long_words", "word_chars > 10 * n_words"),
    QualityRule(4, "symbols", "100 * n_symbols > 10 * n_words"),
    QualityRule(5, "few_letter_words", "100 * n_letter_words < 80 * n_words"),
    QualityRule(6, "shouting", "100 * n_capital_words > 50 * n_words"),
    QualityRule(7, "digits", "100 * n_digits > 30 * word_chars"),
    QualityRule(8, "one_word_dominates", "100 * top_word_count > 30 * n_words"),
    QualityRule(9, "mostly_repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
    QualityRule(10, "bullet_list", "100 * n_bullet_lines > 90 * n_lines"),
    QualityRule(11, "truncated_lines", "100 * n_ellipsis_lines > 30 * n_lines"),
    QualityRule(12, "broken_encoding", "100 * n_broken_chars > word_chars"),
    QualityRule(13, "link_list", "100 * n_links > 20 * n_words"),
    QualityRule(14, "some_repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    QualityRule(15, "unbroken_run", "longest_word > 1000"),
    QualityRule(16, "too_many_words", "n_words > 100000"),
)


@dataclass(frozen=True)
class Policy:
    """A versioned filtering policy: a text is kept if it passes every rule whose bit is set in `mask`."""

    version: str
    mask: int = 0

    def extended(
        self, version: str, *rule_names: str, rules: Sequence[QualityRule] = RULES
    ) -> "Policy":
        """Return a new policy version that also enforces the named rules."""
        bits = {rule.name: 1 << rule.bit for rule in rules}
        return Policy(
            version,
            reduce(operator.or_, (bits[name] for name in rule_names), self.mask),
        )

    def keeps(self, failures: Column) -> Column:
        """Return a boolean column that is true when the `failures` bitmask contains no enforced rule."""
        return failures.bitwiseAND(self.mask) == 0


BASE_POLICY = Policy("none").extended("base-1", "too_few_words", "repeated_phrases")
STANDARD_POLICY = BASE_POLICY.extended(
    "standard-1",
    "short_words",
    "long_words",
    "symbols",
    "few_letter_words",
    "shouting",
    "digits",
    "one_word_dominates",
    "mostly_repeated_lines",
    "bullet_list",
    "truncated_lines",
    "broken_encoding",
    "link_list",
)
STRICT_POLICY = STANDARD_POLICY.extended(
    "strict-1", "some_repeated_lines", "unbroken_run", "too_many_words"
)
POLICIES = (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY)


def _in_repeated_trigram(local_codes: np.ndarray, words: Words) -> np.ndarray:
    """Flag words in a trigram that repeats within their text. `local_codes` must not be shared across texts."""
    trigram_starts = ranges(words.offsets[:-1], np.maximum(words.counts - 2, 0))
    bigrams, _ = factorize(
        local_codes[trigram_starts] * len(local_codes) + local_codes[trigram_starts + 1]
    )
    trigrams, _ = factorize(
        bigrams * len(local_codes) + local_codes[trigram_starts + 2]
    )
    is_covered = np.zeros(len(local_codes), bool)
    is_covered[
        trigram_starts[np.bincount(trigrams)[trigrams] > 1, None] + np.arange(3)
    ] = True
    return is_covered


def _word_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words.of(texts)
    codes, vocabulary = factorize(words.strings())
    vocab_strings, (data, offsets) = vocabulary.cast(
        pa.large_string()
    ), from_arrow_binary(vocabulary)

    def count_chars(characters: bytes) -> np.ndarray:
        return reduce_segments(
            np.add, np.isin(np.arange(256), list(characters))[data], offsets
        )

    per_word = {
        "word_chars": pc.utf8_length(vocab_strings),
        "n_symbols": count_chars(b"#*$%&|<>"),
        "n_digits": count_chars(b"0123456789"),
        "n_broken_chars": pc.count_substring(
            vocab_strings, "\N{REPLACEMENT CHARACTER}"
        ),
        "n_letter_words": pc.match_substring_regex(vocab_strings, r"\pL"),
        "n_capital_words": pc.utf8_is_upper(vocab_strings),
        "n_links": pc.match_substring(vocab_strings, "://"),
    }
    local_codes, _ = factorize(segment_ids(words.offsets) * len(vocabulary) + codes)
    return {
        name: reduce_segments(np.add, np.asarray(value)[codes], words.offsets)
        for name, value in per_word.items()
    } | {
        "n_words": words.counts,
        "longest_word": reduce_segments(
            np.maximum, np.asarray(per_word["word_chars"])[codes], words.offsets
        ),
        "top_word_count": reduce_segments(
            np.maximum, np.bincount(local_codes)[local_codes], words.offsets
        ),
        "n_repeat_words": reduce_segments(
            np.add, _in_repeated_trigram(local_codes, words), words.offsets
        ),
    }


def _line_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    offsets = offsets_of(lines_per_text.value_lengths().to_numpy())
    trimmed = pc.ascii_trim_whitespace(lines)
    has_word = pc.binary_length(trimmed).to_numpy() > 0
    is_duplicate = has_word.copy()
    is_duplicate[
        np.unique(
            segment_ids(offsets) * len(lines) + factorize(lines)[0], return_index=True
        )[1]
    ] = False
    per_line = {
        "n_lines": has_word,
        "n_dup_lines": is_duplicate,
        "n_bullet_lines": pc.match_substring_regex(trimmed, "^[-*\N{BULLET}]"),
        "n_ellipsis_lines": pc.or_(
            pc.ends_with(trimmed, "..."),
            pc.ends_with(trimmed, "\N{HORIZONTAL ELLIPSIS}"),
        ),
    }
    return {
        name: reduce_segments(np.add, np.asarray(value), offsets)
        for name, value in per_line.items()
    }


def _metrics_struct() -> Column:
    """Return a struct column with all quality metrics for a row's text."""

    def compute_metrics(texts: pa.Array) -> pa.Array:
        chunks = (
            texts[rows] for rows in chunk_slices(pc.binary_length(texts).to_numpy())
        )
        chunk_metrics = [
            _word_metrics(chunk) | _line_metrics(chunk) for chunk in chunks
        ]
        columns = [
            np.concatenate(
                [np.empty(0, np.int64), *(metrics[name] for metrics in chunk_metrics)]
            )
            for name in MEASUREMENTS
        ]
        return pa.StructArray.from_arrays(columns, MEASUREMENTS)

    # Marked non-deterministic only so that downstream filters reuse the result instead of re-evaluating the UDF.
    return arrow_udf(
        compute_metrics, ", ".join(f"{name} long" for name in MEASUREMENTS)
    ).asNondeterministic()(sanitized_text())


def _build_quality_metrics(
    docs: DataFrame, passthrough: Column, alias: str, rules: Sequence[QualityRule]
) -> DataFrame:
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not all(0 <= bit < 63 for bit in bits):
        raise ValueError("every rule needs a bit of its own, from 0 to 62")
    failures_sql = " | ".join(
        ["0L", *(f"if({rule.fails}, {1 << rule.bit}L, 0L)" for rule in rules)]
    )
    limit_arrow_batch_size(docs.sparkSession)
    metrics = docs.select(
        passthrough.alias(alias), _metrics_struct().alias("measured")
    ).select(alias, "measured.*")
    return metrics.withColumn("failures", expr(failures_sql))


def compute_quality_metrics(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Return `doc_id`, all `MEASUREMENTS` and the `failures` bitmask for each row, without a shuffle.

    Words are split on ASCII whitespace and keep their case. Blank lines are not counted. Null, empty and blank
    texts score 0 on every metric and so fail `too_few_words`. A ratio equal to its threshold passes. Rows are
    evaluated independently, so duplicate rows and null ids are preserved.
    Texts are never truncated, other columns are ignored regardless of name, and empty input returns no rows.
    """
    return _build_quality_metrics(docs, document_id(), "doc_id", rules)


def apply_policy(metrics: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add a boolean `kept` column and a `policy` column with the version that was applied."""
    return metrics.withColumns(
        {"kept": policy.keeps(col("failures")), "policy": lit(policy.version)}
    )


def drop_low_quality(
    docs: DataFrame,
    policy: Policy = STANDARD_POLICY,
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Return the rows that pass `policy`, preserving all columns. See `compute_quality_metrics` for how texts are scored."""
    return (
        _build_quality_metrics(docs, struct("*"), "row", rules)
        .where(policy.keeps(col("failures")))
        .select("row.*")
    )


def compute_rule_ablations(
    metrics: DataFrame,
    policies: Sequence[Policy] = POLICIES,
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Compute each rule's impact on each policy from one aggregation by failure bitmask. Empty input returns no rows.

    `n_failing` counts texts that fail the rule, and `n_kept` counts texts the policy keeps. Toggling only that rule
    (off if `enforced`, on otherwise) changes the outcome for `n_changed` texts containing `words_changed` words.
    """
    policy_rule_pairs = [
        struct(
            lit(policy.version).alias("policy"),
            lit(rule.name).alias("rule"),
            lit(policy.mask).cast("long").alias("mask"),
            lit(1 << rule.bit).cast("long").alias("bit"),
        )
        for policy in policies
        for rule in rules
    ]
    counts_by_mask = metrics.groupBy("failures").agg(
        count("*").alias("texts"), F.sum("n_words").alias("words")
    )
    outcome_changed = "(failures & mask = 0) <> (failures & (mask ^ bit) = 0)"
    return (
        counts_by_mask.select("*", inline(array(*policy_rule_pairs)))
        .groupBy("policy", "rule", expr("mask & bit <> 0").alias("enforced"))
        .agg(
            expr("sum(if(failures & bit <> 0, texts, 0)) AS n_failing"),
            expr("sum(if(failures & mask = 0, texts, 0)) AS n_kept"),
            expr(f"sum(if({outcome_changed}, texts, 0)) AS n_changed"),
            expr(f"sum(if({outcome_changed}, words, 0)) AS words_changed"),
        )
    )
