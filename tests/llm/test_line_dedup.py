from collections import Counter, defaultdict

import numpy as np
import pytest

from assayflow.llm import line_dedup
from assayflow.llm.line_dedup import (
    BoilerplateRule,
    RepeatFilter,
    drop_repeated_lines,
    line_report,
    may_hold,
)
from tests.llm.corpus import (
    count_rows_by_value,
    check_filtered_rows,
    ascii_lower,
    edge_case_rows,
    generate_text,
    table,
)

FOOTER = "Made-up footer " * 4
RARE = generate_text(12, 1)
SHORT = "é" * 39
WIDE = "é" * 40
ROWS = [
    *(
        (
            i,
            f"{generate_text(15, i)}\n{FOOTER.upper() if i % 2 else FOOTER}\r\n\n{SHORT}",
        )
        for i in range(10, 40)
    ),
    *((i, f"{RARE}\n{RARE}\n\t{WIDE}") for i in range(40, 44)),
    (5, f"{FOOTER}\n{WIDE}\n{FOOTER}"),
    (50, f"{FOOTER}\nown\n{FOOTER}"),
    (20, f"{FOOTER}\nanother text under a used id"),
    (43, f"{RARE}\n{RARE}\n\t{WIDE}"),
    (None, f"first\n{FOOTER}"),
    *edge_case_rows(),
]


def reference_line_dedup(rule: BoilerplateRule) -> Counter:
    def normalize(line: str) -> str:
        return ascii_lower(line).strip(" \t\n\x0b\x0c\r")

    doc_ids_by_line = defaultdict(set)
    result = Counter()
    for doc_id, text in ROWS:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_id_by_line = {
        line: (max if rule.descending else min)(ids - {None})
        for line, ids in doc_ids_by_line.items()
        if len(line) >= rule.min_chars and len(ids) >= rule.min_documents
    }
    for doc_id, text in ROWS:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_id_by_line.get(normalize(line), doc_id) == doc_id
        ]
        result[
            doc_id,
            len(lines),
            len(lines) - len(retained_lines),
            text and "\n".join(retained_lines),
        ] += 1
    return result


@pytest.mark.parametrize(
    "rule",
    [BoilerplateRule(descending=True), BoilerplateRule(min_chars=0, min_documents=2)],
)
def test_line_report_matches_brute_force(spark, rule, monkeypatch):
    monkeypatch.setattr(line_dedup, "SLICE_LINES", 300)
    assert count_rows_by_value(
        line_report(table(spark, ROWS), rule), "*"
    ) == reference_line_dedup(rule)


def test_saturated_filter_drops_same_lines(spark, at_scale):
    docs_df = table(spark, ROWS)
    expected = Counter(
        (row[0], row[3]) for row in reference_line_dedup(BoilerplateRule()).elements()
    )
    assert (
        check_filtered_rows(drop_repeated_lines(docs_df, bits_per_line=0), docs_df)
        == expected
    )


@pytest.mark.parametrize("slices", [1, 16, 64])
def test_false_positive_rate_is_low_for_any_slice_count(spark, slices, monkeypatch):
    monkeypatch.setattr(line_dedup, "SLICE_LINES", 3200)
    rows = [
        (i, "\n".join(f"{FOOTER} {i} {line}" for line in range(3200)))
        for i in range(slices)
    ]
    assert (
        line_dedup.find_candidate_hashes(table(spark, rows), 40).count()
        < 0.03 * 3200 * slices
    )


def test_rare_lines_are_filtered_out_when_all_lines_are_candidates(spark, any_scale):
    docs_df = table(spark, ROWS)
    candidates_df = line_dedup.find_candidate_hashes(docs_df, 40, bits_per_line=0)
    key_counts = count_rows_by_value(
        line_dedup.suspected_lines(docs_df, candidates_df.where("rows >= 5"), 40), "key"
    )
    assert candidates_df.count() > 3200
    assert key_counts == {
        (ascii_lower(FOOTER).strip().encode(),): 34,
        (RARE.encode(),): 5,
        (WIDE.encode(),): 6,
    }


def test_repeat_filter_detects_duplicates_within_and_across_batches():
    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 2**64, 3000, np.uint64)
    repeat_filter = RepeatFilter.empty(700)
    for batch in np.array_split(
        rng.permutation(np.concatenate([hashes, hashes[:500]])), 8
    ):
        repeat_filter.add(batch)
    is_candidate = may_hold(repeat_filter.twice, hashes)
    assert is_candidate[:500].all() and is_candidate[500:].mean() < 0.03


def test_empty_input(spark):
    assert line_report(table(spark, [])).isEmpty()
