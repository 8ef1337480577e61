import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from assayflow.llm.components import connected_components
from assayflow.llm.hamming_trie import (
    Tries,
    find_spanning_edges,
    partition_into_subtries,
)
from assayflow.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpus import (
    count_rows_by_value,
    replace_words,
    check_filtered_rows,
    ascii_lower,
    edge_case_rows,
    generate_text,
    table,
    split_words,
)


def simhash(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components(nodes, edges) -> set[frozenset]:
    by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in by_node[src]:
            by_node |= dict.fromkeys(
                by_node[src] | by_node[dst], by_node[src] | by_node[dst]
            )
    return set(by_node.values())


def close_pairs(fingerprints, max_distance: int) -> list[tuple[int, int]]:
    return [
        pair
        for pair in combinations(sorted(fingerprints), 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
    ]


def generate_nearby_hashes(base_hash: int, num_samples: int, seed: int) -> set[int]:
    rng = random.Random(seed)
    return {
        base_hash ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        for _ in range(num_samples)
    }


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.integers(0, 2**64 - 1), min_size=1, max_size=4),
    st.integers(0, 8),
    st.integers(0, 99),
)
def test_trie_search_finds_each_close_pair_once(base_hashes, max_distance, seed):
    fingerprints = sorted(
        set().union(
            *(generate_nearby_hashes(base_hash, 40, seed) for base_hash in base_hashes)
        )
    )
    pair_batches = Tries.over(
        np.array(fingerprints, np.uint64), np.array([0, len(fingerprints)])
    ).close_pairs(max_distance)
    actual = [
        (fingerprints[min(pair)], fingerprints[max(pair)])
        for left, right in pair_batches
        for pair in zip(left, right)
    ]
    assert sorted(actual) == close_pairs(fingerprints, max_distance)


def test_splitting_oversized_trie_preserves_connected_components(spark):
    fingerprints = (
        np.array(
            sorted(
                generate_nearby_hashes(2**63 + 12345, 250, 1)
                | generate_nearby_hashes(77, 40, 2)
            ),
            np.uint64,
        )
        .view(np.int64)
        .tolist()
    )
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    assert (
        max(
            count_rows_by_value(
                partition_into_subtries(fingerprints_df, 4, 80), "mask", "prefix"
            ).values()
        )
        <= 80
    )
    edges = find_spanning_edges(fingerprints_df, 4, most_leaves=80).collect()
    assert components(fingerprints, edges) == components(
        fingerprints, close_pairs(fingerprints, 4)
    )


def test_connected_components_of_chain_star_and_pair(spark, at_scale):
    edges = (
        [(i, i + 1) for i in range(60)]
        + [(100, leaf) for leaf in range(101, 160)]
        + [(-5, 200), (200, -5)]
    )
    labels = connected_components(
        spark.createDataFrame(edges, "node long, other long")
    ).collect()
    nodes = {node for edge in edges for node in edge}
    assert len(labels) == len(nodes) and len({row.label for row in labels}) == 3
    assert components(nodes, labels) == components(nodes, edges)


@pytest.fixture(scope="module")
def rows():
    long_text = generate_text(900, 1)
    near_duplicates = [(i, replace_words(long_text, 7 * i)) for i in range(10, 30)]
    duplicates = [
        (i, generate_text(40, 2).upper() if i % 2 else generate_text(40, 2))
        for i in range(30, 60)
    ]
    return [
        *near_duplicates,
        *duplicates,
        *((i, generate_text(i % 7, i)) for i in range(60, 80)),
        (None, long_text),
        *edge_case_rows(),
    ]


@pytest.fixture(scope="module")
def groups(rows) -> list[list[tuple]]:
    hashed_rows = [(doc_id, text, simhash(text)) for doc_id, text in rows]
    fingerprints = {row[2] for row in hashed_rows}
    return [
        [row for row in hashed_rows if row[2] in group]
        for group in components(fingerprints, close_pairs(fingerprints, 4))
    ]


def min_doc_id(group: list[tuple]) -> int | None:
    return min((row[0] for row in group if row[0] is not None), default=None)


def test_groups_match_brute_force(spark, rows, groups):
    actual = find_near_duplicate_groups(table(spark, rows)).collect()
    expected = Counter(
        (doc_id, fingerprint, min_doc_id(group))
        for group in groups
        for doc_id, _, fingerprint in group
    )
    assert (
        Counter(
            (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
        )
        == expected
    )
    assert len({row.fingerprint for row in actual if row.component_id == 10}) > 5


def test_deduplication_keeps_one_row_per_group(spark, rows, groups, any_scale):
    docs_df = table(spark, rows)
    expected = Counter(
        next(row[:2] for row in group if row[0] == min_doc_id(group))
        for group in groups
    )
    assert check_filtered_rows(drop_near_duplicates(docs_df), docs_df) == expected


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(table(spark, [])).isEmpty()
