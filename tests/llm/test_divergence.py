import random
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import lit

from assayflow.llm import divergence, queries, queries_sql
from assayflow.llm.divergence import VocabularyConfig, audit_sources
from tests.llm.corpus import SYLLABLES, count_rows_by_value, ascii_lower, edge_case_rows

SCHEMA = "doc_id long, text string, lang string, source string"
VOCABULARY = VocabularyConfig(min_documents=3)


def build_corpus() -> list[tuple]:
    rng = random.Random(1)
    rows = [
        (
            i,
            rng.choice(" ,1_").join(
                rng.choices([*SYLLABLES[i % 7 :], "KA", "É"], k=i % 40)
            ),
            lang,
            f"s{i % 7}",
        )
        for i, lang in enumerate(rng.choices(["en", "de", None, ""], k=200))
    ]
    duplicate_rows = [
        (1, "ka lo lo", "en", source)
        for source in ("twin", "twiñ", None, "")
        for _ in range(2)
    ]
    sparse_rows = [
        (2, "rare", "xx", "one"),
        (3, None, "xx", "other"),
        (4, "123", "en", "wordless"),
        (5, "a", "yy", "only"),
    ]
    return [
        *rows,
        *duplicate_rows,
        *sparse_rows,
        *((*row, "en", "odd") for row in edge_case_rows()),
    ]


def brute_force_divergence(rows: list[tuple], top: int) -> tuple[Counter, Counter]:
    term_counts = defaultdict(Counter)
    doc_freqs = defaultdict(Counter)
    distances = Counter()
    distinctive_terms = Counter()
    for _, text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))
        doc_freqs[lang or ""].update(set(terms))
        for group in (source or "", None):
            term_counts[lang or "", group].update(terms)

    def compute_distribution(lang: str, source: str | None) -> dict[str, int]:
        smoothed = {
            term: term_counts[lang, source][term] + 5
            for term, n in doc_freqs[lang].items()
            if n >= 3
        }
        total = sum(smoothed.values())
        return {term: 1 + 10**9 * count // total for term, count in smoothed.items()}

    def rank_by_value(group: tuple, values: dict) -> list[tuple]:
        sorted_items = sorted(
            values.items(), key=lambda item: (-item[1], item[0].encode())
        )
        return [(*group, *item, rank) for rank, item in enumerate(sorted_items, 1)]

    distributions = {group: compute_distribution(*group) for group in term_counts}
    for (lang, source), p in (
        item for item in distributions.items() if item[0][1] is not None
    ):
        other_sources = {
            group[1]: q
            for group, q in distributions.items()
            if group[0] == lang and group[1] not in (source, None)
        }
        distances.update(
            rank_by_value(
                (lang, source),
                {
                    name: sum(abs(p[t] - q[t]) for t in p)
                    for name, q in other_sources.items()
                },
            )
        )
        deltas = {
            term: p[term] - distributions[lang, None][term]
            for term in p
            if term_counts[lang, source][term]
        }
        distinctive_terms.update(
            rank_by_value(
                (lang, source),
                {term: delta for term, delta in deltas.items() if delta > 0},
            )[:top]
        )
    return distances, distinctive_terms


@pytest.mark.parametrize("in_small_blocks", [False, True])
def test_audit_matches_brute_force(spark, monkeypatch, in_small_blocks):
    small_limits = {
        "BLOCK_TERMS": 60,
        "PANEL_GROUPS": 3,
        "PRODUCT_TERMS": 4,
        "PRODUCT_COLUMNS": 5,
        "HELD_ROWS": 50,
    }
    for name, value in small_limits.items() if in_small_blocks else ():
        monkeypatch.setattr(divergence, name, value)
    colliding_cols = dict.fromkeys(
        ["term", "count", "share", "panel", "block", "rank"], lit("clash")
    )
    audit = audit_sources(
        spark.createDataFrame(build_corpus(), SCHEMA).withColumns(colliding_cols),
        VOCABULARY,
    )
    assert (
        count_rows_by_value(audit.distances(), "*"),
        count_rows_by_value(audit.telling_terms(top=4), "*"),
    ) == brute_force_divergence(build_corpus(), top=4)


def test_distances_support_custom_cost_function(spark):
    rows = [(0, "a a b", "en", "one"), (1, "a a c", "en", "other")]
    audit = audit_sources(
        spark.createDataFrame(rows, SCHEMA), VocabularyConfig(min_documents=1)
    )
    assert count_rows_by_value(audit.distances(price=np.not_equal), "distance") == {
        (2,): 2
    }


def test_shares_are_exact_when_scaled_counts_exceed_long_range(spark):
    count, total = 3 * 10**13 - 6, 9 * 10**13 - 50
    counts_df = spark.range(1).selectExpr(
        f"{count} AS count", f"{total} AS total", "10L AS n_terms"
    )
    assert counts_df.select(VocabularyConfig().share("count", "total")).first()[
        0
    ] == 1 + 10**9 * (count + 5) // (total + 50)


def test_empty_table_produces_empty_audit(spark):
    audit = audit_sources(spark.createDataFrame([], SCHEMA))
    assert audit.distances().isEmpty() and audit.telling_terms().isEmpty()


def test_report_matches_reference_sql(spark, medium_dir):
    conn = duckdb.connect()
    conn.read_parquet(f"{medium_dir}/documents.parquet").create_view("documents")
    expected = conn.sql(queries_sql.SOURCE_DISTANCES_AND_TERMS)
    actual = queries.source_divergence(spark, medium_dir)
    assert actual.columns == expected.columns and count_rows_by_value(
        actual, "*"
    ) == Counter(expected.fetchall())
