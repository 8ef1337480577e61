from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
import regex
import xxhash

from assayflow.llm import bitmaps, decontamination, joins
from assayflow.llm.decontamination import (
    MatchConfig,
    benchmark_matches,
    drop_contaminated,
)
from assayflow.llm.scratch import stored
from tests.llm.corpus import (
    count_rows_by_value,
    replace_words,
    check_filtered_rows,
    edge_case_rows,
    generate_text,
    table,
)

REPETITIVE_TEXT = "ra ta ta ra mi " * 8
BENCHMARK_ITEMS = [
    (1, generate_text(14, 101)),
    (2, generate_text(58, 102)),
    (3, generate_text(140, 103)),
    (4, generate_text(58, 102).upper()),
    (5, REPETITIVE_TEXT),
    (6, generate_text(5, 106)),
    (7, "too few words"),
    (8, None),
    (1, generate_text(14, 101)),
    (None, generate_text(20, 109)),
    (10, "two words"),
]
ROWS = [
    (1, BENCHMARK_ITEMS[0][1]),
    (
        2,
        f'{generate_text(90, 2)}: "{BENCHMARK_ITEMS[1][1].title().replace(" ", ",\n", 9)}" {generate_text(31, 3)}',
    ),
    (
        3,
        f"{generate_text(127, 4)} {replace_words(BENCHMARK_ITEMS[2][1], 20, 90)} {BENCHMARK_ITEMS[0][1]}",
    ),
    (
        4,
        f"{generate_text(15, 5)} {replace_words(BENCHMARK_ITEMS[1][1], 30)} {generate_text(9, 6)}",
    ),
    (
        5,
        f"{generate_text(15, 7)} {replace_words(BENCHMARK_ITEMS[1][1], 10, 20, 30, 40)} too few good words, two words",
    ),
    (6, " ".join(BENCHMARK_ITEMS[2][1].split()[:70]) + " " + generate_text(100, 8)),
    (7, REPETITIVE_TEXT * 3),
    (8, "ra ta ta ra mi ra ta ta ra " + generate_text(60, 9)),
    (9, f"{generate_text(33, 10)} {BENCHMARK_ITEMS[5][1]} {BENCHMARK_ITEMS[9][1]}"),
    (9, generate_text(30, 11)),
    (1, BENCHMARK_ITEMS[0][1]),
    (None, f"{BENCHMARK_ITEMS[0][1]} {BENCHMARK_ITEMS[0][1]}"),
    (10, BENCHMARK_ITEMS[1][1].rpartition(" ")[0]),
    (11, replace_words(BENCHMARK_ITEMS[2][1], 70).split(" ", 6)[-1]),
    (12, f"{generate_text(20, 12)} Too few, words!"),
    (13, BENCHMARK_ITEMS[1][1].split(" ", 20)[-1]),
]


def hash_shingles(text: str | None, shingle_size: int) -> list[int]:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    hashes = []
    for start in range(len(words) - shingle_size + 1):
        hash_value = 42
        for word in words[start : start + shingle_size]:
            hash_value = xxhash.xxh64_intdigest(word.encode(), hash_value)
        hashes.append(hash_value)
    return hashes


def simhash_bits(shingles: list[int]) -> np.ndarray:
    return 2 * np.unpackbits(np.array(shingles, np.uint64).view(np.uint8)).reshape(
        -1, 64
    ).sum(0) > len(shingles)


def brute_force_matches(
    config: MatchConfig, rows: list = ROWS, items: list = BENCHMARK_ITEMS
) -> Counter:
    best_matches = Counter()
    for doc_id, text in set(rows):
        for item_id, item in set(items):
            if (n_words := len(hash_shingles(item, 1))) < config.least_words:
                continue
            shingle_size, candidates = min(n_words, 5), []
            doc_shingles = hash_shingles(text, shingle_size)
            item_shingles = hash_shingles(item, shingle_size)
            for start in range(
                max(len(doc_shingles) - len(item_shingles) + 1, 1)
                if doc_shingles
                else 0
            ):
                window = doc_shingles[start : start + len(item_shingles)]
                similarity = (Counter(window) & Counter(item_shingles)).total() / (
                    Counter(window) | Counter(item_shingles)
                ).total()
                distance = int(
                    (simhash_bits(window) != simhash_bits(item_shingles)).sum()
                )
                if similarity >= config.similarity and distance <= config.radius:
                    candidates.append(
                        (
                            doc_id,
                            item_id,
                            start,
                            len(window) + shingle_size - 1,
                            distance,
                            similarity,
                        )
                    )
            best_matches.update(sorted(candidates, key=lambda match: -match[-1])[:1])
    return best_matches


@pytest.fixture
def items(spark):
    return spark.createDataFrame(
        [(*item, "clash") for item in BENCHMARK_ITEMS],
        "item_id long, text string, doc_id string",
    )


def matches(docs, items, config: MatchConfig) -> Counter:
    columns = ("doc_id", "item_id", "first_word", "n_words", "distance", "similarity")
    return count_rows_by_value(benchmark_matches(docs, items, config), *columns)


@pytest.mark.parametrize(
    "matching",
    [
        MatchConfig(),
        MatchConfig(similarity=0.3, radius=19, blocks=10),
        MatchConfig(radius=2),
    ],
)
def test_matches_agree_with_brute_force(spark, items, matching):
    assert matches(table(spark, ROWS), items, matching) == brute_force_matches(matching)


def test_saturated_bitmap_does_not_change_matches(spark, items, monkeypatch, at_scale):
    monkeypatch.setattr(bitmaps, "MOST_WORDS", 1)
    assert matches(table(spark, ROWS), items, MatchConfig()) == brute_force_matches(
        MatchConfig()
    )


@pytest.mark.parametrize("similarity", [0.5, 0.8, 1.0])
def test_guaranteed_run_length_is_tight_lower_bound(similarity):
    for size in range(1, 20):
        max_edits = max(
            n_edits
            for n_edits in range(size)
            if (size - n_edits) / (size + n_edits) >= similarity
        )
        run_boundaries = (
            pairwise([-1, *positions, size])
            for positions in combinations(range(size), max_edits)
        )
        longest_runs = (
            max(right - left - 1 for left, right in boundaries)
            for boundaries in run_boundaries
        )
        assert MatchConfig(similarity=similarity).sure_run([size]) == min(longest_runs)


def test_finds_edited_items_at_every_offset_from_probed_shingles(spark):
    long_items = [
        (1, generate_text(13, 121)),
        (2, generate_text(49, 122)),
        (3, generate_text(94, 123)),
    ]
    variants = [
        long_items[0][1],
        replace_words(long_items[0][1], 0),
        replace_words(long_items[1][1], 24),
    ]
    variants.append(replace_words(long_items[2][1], 30, 60))
    texts = [
        f"{generate_text(offset, offset)} {variant} {suffix}"
        for offset in range(9)
        for variant in variants
        for suffix in ("", "and so on")
    ]
    rows = list(enumerate(texts))
    benchmark = spark.createDataFrame(long_items, "item_id long, text string")
    expected = brute_force_matches(MatchConfig(), rows, long_items)
    assert MatchConfig().sure_run([9, 45, 90]) == 4 and expected.total() > len(rows) / 2
    assert matches(table(spark, rows), benchmark, MatchConfig()) == expected


def test_drops_only_contaminated_rows(spark, items):
    docs = table(spark, ROWS + edge_case_rows())
    clean_rows = [ROWS[i] for i in (4, 5, 7, 9, 15)]
    assert check_filtered_rows(drop_contaminated(docs, items), docs) == Counter(
        clean_rows + edge_case_rows()
    )


def test_hamming_radius_has_high_recall_for_edited_or_truncated_items(spark):
    item_rows = [(i, generate_text(50 + i, 200 + i)) for i in range(40)]
    rows = [
        (
            i,
            f"{generate_text(5, i)} {replace_words(item, 10 + i)} {generate_text(3, i)}",
        )
        for i, item in item_rows
    ]
    rows += [
        (100 + i, " ".join(item.split()[i % 3 : -1 - i % 7])) for i, item in item_rows
    ]
    benchmark = spark.createDataFrame(item_rows, "item_id long, text string")
    similar_pairs = {
        match[:2]
        for match in brute_force_matches(MatchConfig(radius=64), rows, item_rows)
    }
    matched_pairs = {
        match[:2] for match in matches(table(spark, rows), benchmark, MatchConfig())
    }
    assert (
        len(similar_pairs) == len(rows)
        and matched_pairs <= similar_pairs
        and len(matched_pairs) >= 0.95 * len(similar_pairs)
    )


def test_finds_all_matches_for_frequent_item_without_broadcast_joins(spark, at_scale):
    item_rows = [(i, generate_text(50, 300 + i)) for i in range(3)]
    rows = [
        (
            i,
            f"{generate_text(i % 7, i)} {replace_words(item_rows[i % 10 == 0][1], i)} {generate_text(4, i)}",
        )
        for i in range(90)
    ]
    benchmark = spark.createDataFrame(item_rows, "item_id long, text string")
    expected = brute_force_matches(MatchConfig(), rows, item_rows)
    assert (
        expected.total() > 80
        and matches(table(spark, rows * 2), benchmark, MatchConfig()) == expected
    )


@pytest.mark.parametrize("size", [2**13, 2**13 + 1, 2**16])
def test_simhash_counters_do_not_overflow_for_long_items(spark, size):
    shingles = np.random.default_rng(size).integers(
        0, 2**64, size, np.uint64
    ) | np.uint64(2**63 + 2**31 + 1)
    shingles_df = spark.createDataFrame(
        [(shingles.view(np.int64).tolist(),)], "shingles array<long>"
    )
    item = decontamination._build_item_index(
        shingles_df, decontamination._Votes.for_items_up_to(size)
    ).first()
    assert (
        item.item_fingerprint == np.packbits(simhash_bits(shingles)).view(np.int64)[0]
    )


def test_query_plans_avoid_python_udfs_and_per_row_bitmap_copies(
    spark, items, capsys, monkeypatch
):
    for module in (bitmaps, decontamination, joins):
        monkeypatch.setattr(
            module, "stored", lambda df, name: df.explain() or stored(df, name)
        )
    benchmark_matches(table(spark, ROWS), items.where("item_id = 2"))
    plans = capsys.readouterr().out
    assert not regex.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plans)
    assert "Subquery" in plans and "AS bitmap" not in plans


def test_empty_tables_produce_no_matches(spark, items):
    assert benchmark_matches(table(spark, []), items).isEmpty()
    assert drop_contaminated(table(spark, ROWS), items.limit(0)).count() == len(ROWS)
