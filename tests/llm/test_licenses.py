"""The license notices in these tests are synthetic."""

import random
import re
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from assayflow.llm.license_rules import (
    BASE_RULES,
    GRANT_RE,
    HINT,
    LINK,
    NAME,
    RULES,
    Rule,
)
from assayflow.llm.licenses import Match, resolve_overlaps, scan_licenses
from tests.llm.corpus import (
    count_rows_by_value,
    ascii_lower,
    edge_case_rows,
    generate_text,
    table,
)

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache", "apache-2.0"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl",
        "gpl-3.0",
    ],
    "the GNU Lesser General Public\nLicense v2.1 or later": ["gpl", "lgpl-2.1"],
    "the GNU Affero General Public Licence": ["agpl"],
    "Licensed under CC BY-NC-SA 4.0. All rights reserved.": [
        "all-rights-reserved",
        "cc-by-nc-sa",
    ],
    "See https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "Tous droits réservés": ["all-rights-reserved"],
    "A GPL-compatible 3-clause BSD license": ["bsd-3-clause"],
    "It is not released under the GNU GPL.": [],
    "It is not released under the MIT license.": ["mit"],
    "Submit license forms, mit licenses, or Émit license.": [],
}


@pytest.fixture(scope="module")
def scanned(spark):
    rows = [
        (i, f"{generate_text(3, i)} {notice} {generate_text(2, i)}")
        for i, notice in enumerate(NOTICES)
    ]
    return dict(
        zip(NOTICES, scan_licenses(table(spark, rows)).orderBy("doc_id").collect())
    )


def test_notices_get_most_specific_and_base_labels(scanned):
    assert {notice: row.labels for notice, row in scanned.items()} == NOTICES


def test_detections_include_positions_and_grant_increases_score(scanned):
    with_grant = scanned["Licensed under the Apache License, Version 2.0."]
    without_grant = scanned["Tous droits réservés"]
    assert [tuple(detection)[:4] for detection in with_grant.detections] == [
        ("apache-2.0", "version", 6, 5)
    ]
    assert [tuple(detection)[:4] for detection in with_grant.base] == [
        ("apache", "name", 6, 2)
    ]
    assert (
        1
        >= with_grant.score
        > without_grant.score
        > scanned["It is not released under the GNU GPL."].score
        == 0
    )


def test_rule_set_has_over_200_unique_patterns():
    assert len({rule.pattern for rule in RULES}) == len(RULES) > 200


@settings(deadline=None, max_examples=20, suppress_health_check=list(HealthCheck))
@given(
    st.tuples(
        *(st.from_regex(rule.pattern, fullmatch=True) for rule in RULES + BASE_RULES)
    )
)
def test_keyword_prefilter_has_no_false_negatives(matches):
    assert not [
        rule
        for rule, match in zip(RULES + BASE_RULES, matches)
        if rule.keyword not in match.split(" ")
    ]


def brute_force_resolve_overlaps(matches: list[Match]) -> list[Match]:
    def rank(match: Match) -> tuple:
        return match.end - match.start, match.rule.evidence.priority, -match.place

    outer = [
        m
        for m in matches
        if not any(
            o.start <= m.start < m.end <= o.end and rank(o) > rank(m) for o in matches
        )
    ]
    resolved = [
        m
        for m in outer
        if not any(
            o.start < m.end and m.start < o.end and rank(o)[1] > rank(m)[1]
            for o in outer
        )
    ]
    return sorted(resolved, key=lambda match: match.start)


@given(
    st.lists(
        st.tuples(
            st.integers(0, 12), st.integers(1, 5), st.sampled_from([HINT, NAME, LINK])
        ),
        max_size=8,
    )
)
def test_resolve_overlaps_matches_brute_force(spans):
    matches = [
        Match(start, start + n, rule_index, Rule("", evidence, "", ""), 1)
        for rule_index, (start, n, evidence) in enumerate(spans)
    ]
    assert resolve_overlaps(matches) == brute_force_resolve_overlaps(matches)


def detected_by_every_rule(text: str) -> list[tuple]:
    normalized = " ".join(
        ["", *re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)), ""]
    )
    matches = []
    for rule_index, rule in enumerate(RULES):
        for regex_match in re.finditer(f" (?:{rule.pattern})(?= )", normalized):
            grant = re.search(f" {GRANT_RE}$", normalized[: regex_match.start()])
            start, end = (
                normalized.count(" ", 0, offset) for offset in regex_match.span()
            )
            matches.append(
                Match(start, end, rule_index, rule, not (grant and grant["denial"]))
            )
    detections = (
        match
        for match in brute_force_resolve_overlaps(matches)
        if match.rule.label and match.confidence
    )
    return [
        (
            match.rule.label,
            match.rule.evidence.name,
            match.start,
            match.end - match.start,
        )
        for match in detections
    ]


@settings(deadline=None, max_examples=3, suppress_health_check=list(HealthCheck))
@given(st.tuples(*(st.from_regex(rule.pattern, fullmatch=True) for rule in RULES)))
def test_scan_matches_running_all_rules_without_prefilter(spark, phrases):
    rng = random.Random(0)
    fragments = [*phrases, *NOTICES, *(generate_text(2, seed) for seed in range(60))]
    texts = [
        ", ".join([phrase.title(), *rng.sample(fragments, 4)]) for phrase in phrases
    ]
    results = (
        scan_licenses(table(spark, list(enumerate(texts)))).orderBy("doc_id").collect()
    )
    assert [
        [tuple(detection)[:4] for detection in row.detections] for row in results
    ] == list(map(detected_by_every_rule, texts))
    assert sum(len(row.detections) for row in results) > len(RULES)


def test_handles_edge_cases_and_many_notices_per_document(spark):
    rows = [(1, "MIT license; " * 5000), *edge_case_rows()]
    word_re = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    result_df = scan_licenses(table(spark, rows)).selectExpr(
        "doc_id", "n_words", "size(base)", "size(detections)"
    )
    expected = Counter(
        (i, len(word_re.findall(ascii_lower(text))), *[5000 * (i == 1)] * 2)
        for i, text in rows
    )
    assert count_rows_by_value(result_df, "*") == expected
    assert scan_licenses(table(spark, [])).isEmpty()
