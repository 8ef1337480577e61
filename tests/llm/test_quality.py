import string
from collections import Counter
from operator import itemgetter

import pytest

from assayflow.llm import quality
from assayflow.llm.quality import (
    RULES,
    STANDARD_POLICY,
    STRICT_POLICY,
    Policy,
    QualityRule,
)
from tests.llm.corpus import (
    count_rows_by_value,
    check_filtered_rows,
    generate_words,
    edge_case_rows,
    generate_text,
    table,
    split_words,
)

WORDS = generate_words(120, 1)
# Synthetic texts, keyed by the quality rule each is designed to fail.
LOW_QUALITY_TEXTS = {
    "too_few_words": generate_text(49, 2),
    "repeated_phrases": " ".join(WORDS[:20] * 4),
    "short_words": " ".join(word[1:3] for word in WORDS),
    "long_words": " ".join(word * 3 for word in WORDS),
    "symbols": " ".join(f"{word}##" for word in WORDS),
    "few_letter_words": " ".join(
        f"{word} -" if i % 2 else word for i, word in enumerate(WORDS)
    ),
    "shouting": generate_text(80, 3).upper(),
    "digits": " ".join(f"{word}{1000 + i}" for i, word in enumerate(WORDS)),
    "one_word_dominates": " spam ".join(WORDS),
    "mostly_repeated_lines": generate_text(100, 4) + "\nmenu" * 5,
    "bullet_list": "\n".join(f"- {generate_text(20, line)}" for line in range(5)),
    "truncated_lines": "\n".join(f"{generate_text(20, line)}..." for line in range(5)),
    "broken_encoding": generate_text(80, 5).replace("ö", "\ufffd"),
    "link_list": " ".join(f"x://{word}" for word in WORDS),
    "some_repeated_lines": generate_text(100, 6) + "\nmenu" * 2,
    "unbroken_run": f"{generate_text(900, 7)} {'y' * 1001}",
    "too_many_words": generate_text(100_001, 8),
}
CLEAN_TEXTS = [
    generate_text(50, 9),
    " ".join(WORDS[:15] + WORDS[20:50] + WORDS[:15]),
    f"{generate_text(90, 10)}\n\n \n\n{generate_text(9, 11)}",
]
MIXED_TEXT = " • ÉCOLE A1 42 …\r\n\t*Mixed a://b://c..\n-\nend... \n٣ x - y"
ROWS = (
    list(enumerate([*LOW_QUALITY_TEXTS.values(), *CLEAN_TEXTS, MIXED_TEXT]))
    + edge_case_rows()
)


def measured(text: str) -> dict[str, int]:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_digits": sum(map(text.count, string.digits)),
        "n_broken_chars": text.count("\ufffd"),
        "n_letter_words": sum(any(map(str.isalpha, word)) for word in words),
        "n_capital_words": sum(map(str.isupper, words)),
        "n_links": sum("://" in word for word in words),
        "longest_word": max(map(len, words), default=0),
        "top_word_count": max(Counter(words).values(), default=0),
        "n_repeat_words": len(repeated_positions),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_bullet_lines": sum(
            split_words(line)[0].startswith(("-", "*", "•")) for line in lines
        ),
        "n_ellipsis_lines": sum(
            split_words(line)[-1].endswith(("...", "…")) for line in lines
        ),
    }


@pytest.fixture(scope="module")
def ledger(spark):
    return spark.createDataFrame(
        quality.compute_quality_metrics(table(spark, ROWS)).toArrow()
    )


def test_metrics_match_brute_force(ledger):
    get_metric_values = itemgetter(*quality.MEASUREMENTS)
    expected = Counter(
        (doc_id, *get_metric_values(measured(text or ""))) for doc_id, text in ROWS
    )
    assert count_rows_by_value(ledger, "doc_id", *quality.MEASUREMENTS) == expected


def test_each_rule_flags_its_text_and_boundary_values_pass(ledger):
    failures = dict(ledger.select("doc_id", "failures").collect())
    assert [
        rule.name for i, rule in enumerate(RULES) if failures[i] >> rule.bit & 1
    ] == list(LOW_QUALITY_TEXTS)
    assert [failures[len(LOW_QUALITY_TEXTS) + i] for i in range(len(CLEAN_TEXTS))] == [
        0
    ] * len(CLEAN_TEXTS)


def test_ablations_match_reevaluating_with_one_rule_toggled(ledger):
    rows = ledger.select("failures", "n_words").collect()
    expected = Counter()
    for policy in quality.POLICIES:
        for rule in RULES:
            rule_mask = 1 << rule.bit
            changed_word_counts = [
                n_words
                for failures, n_words in rows
                if bool(failures & policy.mask)
                != bool(failures & (policy.mask ^ rule_mask))
            ]
            n_failing = sum(bool(failures & rule_mask) for failures, _ in rows)
            n_kept = sum(not failures & policy.mask for failures, _ in rows)
            expected[
                policy.version,
                rule.name,
                bool(policy.mask & rule_mask),
                n_failing,
                n_kept,
                len(changed_word_counts),
                sum(changed_word_counts),
            ] = 1
    assert count_rows_by_value(quality.compute_rule_ablations(ledger), "*") == expected


@pytest.mark.parametrize("policy", [STANDARD_POLICY, STRICT_POLICY])
def test_drop_low_quality_matches_policy(spark, ledger, policy):
    docs_df = table(spark, ROWS)
    passing_keys = count_rows_by_value(
        quality.apply_policy(ledger, policy).where("kept"), "doc_id", "n_words"
    )
    expected = Counter(
        row for row in ROWS if (row[0], len(split_words(row[1]))) in passing_keys
    )
    assert (
        check_filtered_rows(quality.drop_low_quality(docs_df, policy), docs_df)
        == expected
    )
    assert (ROWS[16] in expected) == (policy is STANDARD_POLICY)


def test_metrics_udf_appears_once_in_query_plan(spark, capsys):
    quality.apply_policy(quality.compute_quality_metrics(table(spark, ROWS[:1]))).where(
        "kept"
    ).explain()
    assert capsys.readouterr().out.count("EvalPython") == 1


def test_custom_rules(spark):
    rules = [QualityRule(40, "odd", "n_words % 2 = 1")]
    docs_df = table(spark, [(1, "a"), (2, "a b")])
    even_policy = Policy("none").extended("even-1", "odd", rules=rules)
    assert count_rows_by_value(
        quality.drop_low_quality(docs_df, even_policy, rules), "doc_id"
    ) == {(2,): 1}
    with pytest.raises(ValueError):
        quality.compute_quality_metrics(docs_df, rules * 2)


def test_empty_input(spark):
    assert quality.compute_rule_ablations(
        quality.compute_quality_metrics(table(spark, []))
    ).isEmpty()
