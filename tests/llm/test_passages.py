import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from assayflow.functions.segments import offsets_of
from assayflow.llm import first_holders, passages, prefix_filter
from assayflow.llm.compact_windows import compact_windows, find_overlapping_intervals
from assayflow.llm.passages import (
    PassageSearchConfig,
    remove_repeated_passages,
    find_repeated_passages,
)
from assayflow.llm.tiles import Occurrences, Shingles, stirred, verified
from tests.llm.corpus import (
    count_rows_by_value,
    replace_words,
    check_filtered_rows,
    ascii_lower,
    edge_case_rows,
    generate_text,
    table,
)

PASSAGE = generate_text(50, 1)
LONG = generate_text(200, 2)
COMMON = generate_text(70, 3)
NEAR_DUPLICATE = replace_words(LONG, 130).replace(
    " ".join(LONG.split()[60:62]), " inserted ".join(LONG.split()[60:62])
)
ROWS = [
    (1, f"{generate_text(30, 11)} {PASSAGE} {generate_text(20, 12)}"),
    (2, f"{PASSAGE.replace(' ', '\n ').replace('k', 'K')} {generate_text(40, 13)}"),
    (3, LONG),
    (4, f"{generate_text(10, 14)} {NEAR_DUPLICATE} {generate_text(10, 15)}"),
    (
        5,
        f"{generate_text(60, 16)} {' '.join(PASSAGE.split()[:30])} {generate_text(60, 17)}",
    ),
    (6, f"{generate_text(60, 18)} {generate_text(60, 18)}"),
    (7, "la " * 300),
    (8, "la " * 80),
    (9, "la " * 900),
    *(
        (i, f"{generate_text(i % 9, 100 + i)} in{i} {COMMON} out{i}")
        for i in range(20, 100)
    ),
    (21, f"{generate_text(30, 19)} {COMMON}"),
    (3, LONG),
    (None, COMMON),
    *edge_case_rows(),
]


@given(
    st.lists(st.lists(st.integers(0, 12), max_size=40), min_size=1, max_size=3),
    st.integers(1, 20),
)
def test_windows_map_each_subsequence_to_its_minimum_once(sequences, length):
    values, offsets = np.array(sum(sequences, []), np.uint64), offsets_of(
        list(map(len, sequences))
    )
    values *= 2**64 // 13
    windows = zip(*compact_windows(values, offsets, length))
    actual = [
        (start, values[centre])
        for centre, first, last in windows
        for start in range(first, last + 1)
    ]
    starts = [
        start
        for low, high in zip(offsets, offsets[1:])
        for start in range(low, high - length + 1)
    ]
    assert sorted(actual) == [
        (start, values[start : start + length].min()) for start in starts
    ]


def test_windows_cover_ranges_with_only_large_values():
    values = np.random.default_rng(1).integers(0, 2**64, 900, np.uint64)
    for low, high in [(0, 46), (100, 145), (200, 246), (400, 600), (854, 900)]:
        values[low:high] |= 2**63
    windows = zip(*compact_windows(values, np.array([0, 500, 900]), 46))
    actual = [
        (start, values[centre])
        for centre, first, last in windows
        for start in range(first, last + 1)
    ]
    assert sorted(actual) == [
        (start, values[start : start + 46].min())
        for start in [*range(455), *range(500, 855)]
    ]


def test_window_count_is_small_even_for_repetitive_text():
    values = np.random.default_rng(0).integers(0, 2**64, 47_000, np.uint64)
    assert len(compact_windows(values, np.array([0, 47_000]), 46)[0]) == pytest.approx(
        2000, rel=0.05
    )
    assert (
        len(compact_windows(np.tile(values[:30], 100), np.array([0, 3000]), 46)[0]) == 1
    )


@given(*[st.lists(st.integers(0, 6), min_size=8, max_size=64)] * 2, st.integers(1, 8))
def test_subsequence_sizes_and_overlaps_match_python_sets(left, right, length):
    left_sets, right_sets = (
        [set(seq[i : i + length]) for i in range(len(seq) - length + 1)]
        for seq in (left, right)
    )
    left, right = (
        Occurrences(np.array(seq), np.array([0, len(seq)]), length)
        for seq in (left, right)
    )
    assert left.set_sizes()[0].tolist() == [
        *map(len, left_sets),
        *[0] * (64 - len(left_sets)),
    ]
    assert left.overlaps(right)[0, : len(left_sets), : len(right_sets)].tolist() == [
        [len(a & b) for b in right_sets] for a in left_sets
    ]


@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.integers(1, 4), st.integers(0, 5)), max_size=15
    ),
    st.integers(1, 3),
)
def test_interval_join_matches_brute_force(interval_specs, depth):
    end_by_hash_fn, intervals = Counter(), []
    for hash_fn, gap, extent in interval_specs:
        intervals.append(
            (
                end_by_hash_fn[hash_fn] + gap,
                end_by_hash_fn[hash_fn] + gap + extent,
                hash_fn,
            )
        )
        end_by_hash_fn[hash_fn] += gap + extent
    first, last, hash_fn = np.array(sorted(intervals), np.int64).reshape(-1, 3).T
    candidates = map(list, combinations(range(len(first)), depth))
    expected = [
        members for members in candidates if first[members].max() <= last[members].min()
    ]
    assert (
        sorted(
            map(
                sorted,
                find_overlapping_intervals(hash_fn, first, last, depth).T.tolist(),
            )
        )
        == expected
    )


def test_minhash_collision_rate_matches_independent_hashes():
    texts = [generate_text(50, 40_000 + i) for i in range(3000)]
    shingle_hashes = [
        Shingles(pa.array(batch), 5).hashes()
        for batch in (texts, [replace_words(text, 25) for text in texts])
    ]
    match_counts = 0
    for _ in range(6):
        shingle_hashes = list(map(stirred, shingle_hashes))
        match_counts += np.equal(
            *(hashes.reshape(-1, 46).min(axis=1) for hashes in shingle_hashes)
        )
    jaccard = 41 / 51
    assert (match_counts.mean(), match_counts.var()) == pytest.approx(
        (6 * jaccard, 6 * jaccard * (1 - jaccard)), abs=0.08
    )
    assert np.mean(match_counts >= 2) > 0.996


def find_expected_span(row: tuple, passage: str, source_id: int) -> tuple:
    """Return the row's expected span, from the passage's first two words through its last two."""
    words = passage.split()
    match = re.search(
        rf"{words[0]}\s+{words[1]}\s.*{words[-2]}\s+{words[-1]}",
        ascii_lower(row[1]),
        re.DOTALL,
    )
    return row[0], source_id, *match.span(), row[0] == source_id


EXPECTED_SPANS = Counter(
    [
        *(find_expected_span(row, PASSAGE, 1) for row in ROWS[:2]),
        *(find_expected_span(row, LONG, 3) for row in ROWS[2:4]),
        *(find_expected_span(row, "la la", 7) for row in ROWS[6:9]),
        *(find_expected_span(row, COMMON, 20) for row in ROWS[9:90]),
    ]
)


def test_finds_only_injected_passages_with_exact_offsets(spark, any_scale, monkeypatch):
    monkeypatch.setattr(first_holders, "BLOCK_BYTES", 2**15)
    assert (
        count_rows_by_value(
            find_repeated_passages(table(spark, ROWS)),
            "doc_id",
            "source_id",
            "start",
            "end",
            "is_source",
        )
        == EXPECTED_SPANS
    )


def test_finds_exact_duplicate_when_earlier_documents_contain_all_shingles(spark):
    words = PASSAGE.split()
    shingle_rows = [(i, " ".join(words[i : i + 5] * 12)) for i in range(46)]
    docs_df = table(spark, [*shingle_rows, (100, PASSAGE), (101, f"a {PASSAGE}")])
    spans_df = find_repeated_passages(docs_df, PassageSearchConfig(agreeing=6))
    assert count_rows_by_value(spans_df, "doc_id", "source_id", "start", "end") == {
        (100, 100, 0, len(PASSAGE)): 1,
        (101, 100, 2, len(PASSAGE) + 2): 1,
    }


def test_finds_near_duplicates_when_earlier_documents_contain_all_shingles(
    spark, at_scale
):
    originals = {10_000 + 2 * i: generate_text(70, 500 + i) for i in range(12)}
    shingle_texts = [
        " ".join(text.split()[i : i + 5] * 12)
        for text in originals.values()
        for i in range(66)
    ]
    # Replace the middle word so that no 50-word window is an exact duplicate.
    near_duplicates = [
        (doc_id + 1, replace_words(text, 35)) for doc_id, text in originals.items()
    ]
    spans_df = find_repeated_passages(
        table(
            spark,
            [
                *enumerate(shingle_texts),
                *originals.items(),
                *near_duplicates,
                *near_duplicates,
            ],
        )
    )
    expected = Counter(
        (doc_id, doc_id // 2 * 2, 0, len(text))
        for doc_id, text in [*originals.items(), *near_duplicates]
    )
    assert (
        count_rows_by_value(spans_df, "doc_id", "source_id", "start", "end") == expected
    )


def test_finds_exact_duplicate_when_earlier_near_duplicate_shares_minhashes(spark):
    originals = {10 * i: generate_text(50, 600 + i) for i in range(5)}
    duplicates = [
        (doc_id + offset, text)
        for doc_id, text in originals.items()
        for offset in (1, 2)
    ]
    docs_df = table(
        spark,
        [
            *((doc_id, replace_words(text, 0)) for doc_id, text in originals.items()),
            *duplicates,
        ],
    )
    spans_df = find_repeated_passages(docs_df, PassageSearchConfig(similarity=1.0))
    expected = Counter(
        (doc_id, doc_id // 10 * 10 + 1, 0, len(text)) for doc_id, text in duplicates
    )
    assert (
        count_rows_by_value(spans_df, "doc_id", "source_id", "start", "end") == expected
    )


def generate_template_variants(count: int, seed: int) -> list[str]:
    """Generate synthetic texts from one template, with varying prefixes and slots filled from a small vocabulary."""
    rng = random.Random(seed)
    words = generate_text(130, seed).split()
    variants = (
        [
            f"slot{i}{rng.choice('abc')}" if i % 12 == 6 else word
            for i, word in enumerate(words)
        ]
        for _ in range(count)
    )
    return [
        " ".join([*generate_text(i % 4 * 20, 1000 * seed + i).split(), *variant])
        for i, variant in enumerate(variants)
    ]


def generate_substitution_revisions(count: int, seed: int) -> list[str]:
    """Generate synthetic revisions, each replacing one more word than the previous one."""
    positions = random.Random(seed).sample(range(90), count)
    return [
        replace_words(generate_text(90, seed), *positions[:i]) for i in range(count)
    ]


def generate_indel_revisions(count: int, seed: int) -> list[str]:
    """Generate synthetic revisions by alternately inserting and deleting one word."""
    rng = random.Random(seed)
    words = generate_text(150, seed).split()
    texts = []
    for revision in range(count):
        position = rng.randrange(len(words))
        words[position : position + revision % 2] = (
            [] if revision % 2 else [f"new{revision}"]
        )
        texts.append(" ".join(words))
    return texts


def compare_with_brute_force(texts: list[str], spans: list) -> tuple[set, set, set]:
    """Check the spans against an all-pairs comparison of 50-word windows.

    Return the near-duplicates of windows in earlier documents, those the spans miss, and the
    word positions that the spans cover outside any near-duplicate window (false positives).
    """
    covered = {
        (row.doc_id, i)
        for row in spans
        for i in range(
            len(texts[row.doc_id][: row.start].split()),
            len(texts[row.doc_id][: row.end].split()),
        )
    }
    seen_windows = set()
    duplicates = set()
    missed = set()
    for doc_id, words in enumerate(map(str.split, texts)):
        shingles = [" ".join(words[i : i + 5]) for i in range(len(words) - 4)]
        windows = [frozenset(shingles[i : i + 46]) for i in range(len(words) - 49)]
        for start, window in enumerate(windows):
            similar = [
                other
                for other in seen_windows
                if (overlap := len(window & other))
                / (len(window) + len(other) - overlap)
                >= 0.8
            ]
            shared_positions = [
                [i for i in range(start, start + 46) if shingles[i] in other]
                for other in similar
            ]
            if shared_positions:
                duplicates.add((doc_id, start))
                if not any(
                    all(
                        (doc_id, i) in covered
                        for i in range(positions[0], positions[-1] + 5)
                    )
                    for positions in shared_positions
                ):
                    missed.add((doc_id, start))
        seen_windows.update(windows)
    return (
        duplicates,
        missed,
        covered
        - {(doc_id, start + i) for doc_id, start in duplicates for i in range(50)},
    )


def test_near_duplicates_among_variants_match_brute_force(spark, at_scale):
    texts = [
        *generate_template_variants(30, 7),
        *generate_substitution_revisions(12, 8),
        *generate_indel_revisions(10, 9),
    ]
    spans = (
        find_repeated_passages(table(spark, list(enumerate(texts))))
        .where("NOT is_source")
        .collect()
    )
    duplicates, missed, false_positives = compare_with_brute_force(texts, spans)
    assert len(duplicates) > 2500
    assert (len(missed), len(false_positives)) == (0, 0), f"of {len(duplicates)}"


def test_comparisons_scale_subquadratically_and_intermediates_are_removed(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr("assayflow.runtime.shared_folder", lambda spark: str(tmp_path))
    comparison_counts = Counter()

    def count_and_verify(candidates_df, *args):
        comparison_counts[size] += candidates_df.count()
        return verified(candidates_df, *args)

    for module in (passages, prefix_filter):
        monkeypatch.setattr(module, "verified", count_and_verify)
    for size in (100, 1600):
        find_repeated_passages(
            table(spark, list(enumerate(generate_template_variants(size, 7))))
        )
    # An all-pairs comparison would cost 16x as much per variant on the larger input.
    assert comparison_counts[1600] / 1600 < 3 * comparison_counts[100] / 100
    assert {path.name.rpartition("-")[0] for path in tmp_path.glob("*/*")} == {
        "verbatim-passages",
        "verified-passages",
    }


def test_passage_removal_keeps_first_occurrence(spark):
    texts = (
        f"é {PASSAGE} {COMMON}",
        f"ü {COMMON} two words {PASSAGE} end",
        PASSAGE,
        None,
    )
    rows = [*enumerate(texts, 1), (None, PASSAGE)]
    docs_df = table(spark, rows)
    expected = Counter([rows[0], (2, "ü  two words  end"), (3, ""), *rows[3:]])
    assert check_filtered_rows(remove_repeated_passages(docs_df), docs_df) == expected


def test_empty_input(spark):
    assert find_repeated_passages(table(spark, [])).isEmpty()
