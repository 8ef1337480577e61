"""Detect licenses mentioned or included in documents using ordered signature rules. Requires no shuffle."""

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from assayflow.llm.license_rules import BASE_RULES, GRANT_RE, RULES, Rule
from assayflow.llm.texts import map_chunks, select_text_columns

# Lower-cases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
_GRANT_CONTEXT_BYTES = 80
_DETECTION_FIELDS = dict(
    label="string",
    evidence="string",
    first_word="int64",
    n_words="int64",
    confidence="double",
)
_DETECTIONS_TYPE = "array<struct<label string, evidence string, first_word long, n_words long, confidence double>>"


@dataclass(frozen=True)
class Match:
    """A rule match over the word range [`start`, `end`). `place` is the rule's index in its rule table."""

    start: int
    end: int
    place: int
    rule: Rule
    confidence: float


def resolve_overlaps(matches: Iterable[Match]) -> list[Match]:
    """Resolve overlapping matches and return the remaining ones in text order.

    Matches contained in another match are dropped first. For identical spans, the highest priority wins, with ties
    broken by rule order. Any remaining match that overlaps a higher-priority match is then dropped as well.
    """
    outermost: list[Match] = []
    for match in sorted(
        matches, key=lambda m: (m.start, -m.end, -m.rule.evidence.priority, m.place)
    ):
        if not outermost or match.end > outermost[-1].end:
            outermost.append(match)

    suppressed = set()
    for i, match in enumerate(outermost):
        for j in range(i + 1, bisect_left(outermost, match.end, key=lambda m: m.start)):
            if (
                priority_diff := match.rule.evidence.priority
                - outermost[j].rule.evidence.priority
            ):
                suppressed.add(j if priority_diff > 0 else i)
    return [match for i, match in enumerate(outermost) if i not in suppressed]


class LicenseScanner:
    """Matches license rules, indexed by keyword so that a rule only runs on texts containing its keyword."""

    def __init__(self, rules: Sequence[Rule]):
        self._grant = re.compile(f" {GRANT_RE}$".encode())
        self._gated = {}
        for rule_index, rule in enumerate(rules):
            pattern = re.compile(f" (?:{rule.pattern})(?= )".encode())
            self._gated.setdefault(rule.keyword.encode(), []).append(
                (rule_index, rule, pattern)
            )
        self.keywords = frozenset(self._gated)

    def matches(
        self, words: list[bytes], present_keywords: frozenset[bytes]
    ) -> Iterator[Match]:
        """Yield all matches of rules whose keyword is in `present_keywords`. Negated mentions get confidence 0."""
        if not (keywords := self.keywords & present_keywords):
            return
        text, word_offsets = b" ".join([b"", *words, b""]), None
        for rule_index, rule, pattern in (
            entry for keyword in keywords for entry in self._gated[keyword]
        ):
            for match in pattern.finditer(text):
                word_offsets = word_offsets or list(
                    accumulate((len(word) + 1 for word in words), initial=0)
                )
                confidence = rule.evidence.confidence
                if grant := self._grant.search(
                    text, max(match.start() - _GRANT_CONTEXT_BYTES, 0), match.start()
                ):
                    confidence = 0.0 if grant["denial"] else 1 - (1 - confidence) / 4
                yield Match(
                    *(bisect_left(word_offsets, offset) for offset in match.span()),
                    rule_index,
                    rule,
                    confidence,
                )


def _to_detection_tuples(matches: Iterable[Match]) -> list[tuple]:
    return [
        (m.rule.label, m.rule.evidence.name, m.start, m.end - m.start, m.confidence)
        for m in matches
    ]


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    base_rules: Sequence[Rule] = BASE_RULES,
) -> DataFrame:
    """Scan each row for licenses and return `doc_id`, `n_words`, `base`, `detections`, `labels` and `score`.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. Each detection has a `label`,
    an `evidence` type, a zero-based `first_word`, `n_words` and a `confidence`. `detections` holds the matches of
    `rules` after overlap resolution; `base` holds the matches of `base_rules`, which are never suppressed. Across
    both, `labels` lists the sorted distinct labels and `score` is the highest confidence.

    A null or empty text has no words, no labels and a score of 0. Rows are scanned independently, so duplicate
    rows and null ids are preserved.
    Long texts are not truncated, other columns are ignored regardless of name, and empty input returns no rows.
    """
    scanner = LicenseScanner(rules)
    base_scanner = LicenseScanner(base_rules)
    keywords = scanner.keywords | base_scanner.keywords
    detections_type = pa.list_(pa.struct(_DETECTION_FIELDS.items()))

    def scan_text(text: bytes) -> tuple[int, list, list]:
        words = text.translate(_NORMALISATION_TABLE).split()
        present_keywords = keywords.intersection(words)
        base_matches = sorted(
            base_scanner.matches(words, present_keywords),
            key=lambda m: (m.start, m.place),
        )
        resolved = (
            m
            for m in resolve_overlaps(scanner.matches(words, present_keywords))
            if m.rule.label and m.confidence
        )
        return (
            len(words),
            _to_detection_tuples(base_matches),
            _to_detection_tuples(resolved),
        )

    def scan_chunk(chunk: pa.RecordBatch) -> dict:
        n_words, *results = zip(
            *map(scan_text, chunk["text"].cast(pa.large_binary()).to_pylist())
        )
        columns = {
            name: pa.array(values, detections_type)
            for name, values in zip(("base", "detections"), results)
        }
        return {
            "doc_id": chunk["doc_id"],
            "n_words": pa.array(n_words, pa.int64()),
        } | columns

    schema = f"doc_id long, n_words long, base {_DETECTIONS_TYPE}, detections {_DETECTIONS_TYPE}"
    scanned = map_chunks(select_text_columns(docs), scan_chunk, schema)
    return scanned.select(
        "*",
        expr("array_sort(array_union(base.label, detections.label)) AS labels"),
        expr(
            "coalesce(array_max(concat(base.confidence, detections.confidence)), 0D) AS score"
        ),
    )
