import hashlib
from collections import Counter
from itertools import batched

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from assayflow.llm import manifest
from assayflow.llm.manifest import (
    ManifestLayout,
    Manifest,
    build_manifest,
    required_proof_nodes,
)
from tests.llm.corpus import count_rows_by_value, edge_case_rows, generate_text

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
DOC_COUNTS_BY_LANG = {
    "en": 150,
    "de": 64,
    "fr": 65,
    "é": 9,
    "z": 1,
    "": 8,
    "Z": 2,
    "top": 1,
    "-": 1,
}
ROWS = [
    *(
        (7 * i - 500, f"s{i % 3}", lang, i, generate_text(i % 5, i))
        for i, lang in enumerate(Counter(DOC_COUNTS_BY_LANG).elements())
    ),
    *((doc_id, None, None, None, text) for doc_id, text in edge_case_rows()),
]


def sha256_hex(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(row: tuple) -> str:
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_tree(
    nodes: list[str], arity: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and each leaf's proof as (left, right) sibling hashes per level."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = list(batched(nodes, arity))
        for leaf_index, proof in enumerate(proofs):
            group_index, offset = divmod(leaf_index // leaves_per_node, arity)
            proof.append(
                (
                    "".join(groups[group_index][:offset]),
                    "".join(groups[group_index][offset + 1 :]),
                )
            )
        nodes, leaves_per_node = [
            sha256_hex(*group) for group in groups
        ], leaves_per_node * arity
    return nodes[0], proofs


def build_expected_proofs(rows: list[tuple], arity: int) -> list[tuple]:
    """Return the expected (doc_id, leaf, subroot, root, proof) for each row."""
    langs = sorted(
        {row[2] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    partitions = [
        sorted(
            (row[0] is not None, row[0], hash_leaf(row))
            for row in rows
            if row[2] == lang
        )
        for lang in langs
    ]
    trees = [
        build_merkle_tree([leaf for *_, leaf in partition], arity)
        for partition in partitions
    ]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in trees], arity)
    return [
        (doc_id, leaf, subroot, root, (*leaf_proof, *subroot_proof))
        for partition, (subroot, leaf_proofs), subroot_proof in zip(
            partitions, trees, subroot_proofs
        )
        for (_, doc_id, leaf), leaf_proof in zip(partition, leaf_proofs)
    ]


def collect_proofs(proofs_df) -> Counter:
    rows = proofs_df.select("doc_id", "leaf", "subroot", "root", "proof").collect()
    return Counter((*row[:4], tuple(row.proof)) for row in rows)


@given(st.integers(1, 90), st.sets(st.integers(0, 89), min_size=1), st.integers(2, 8))
def test_batch_proof_requires_only_non_derivable_siblings(width, leaves, arity):
    leaves, siblings, derived = {leaf % width for leaf in leaves}, set(), set()
    for level in (level for level in range(8) if arity**level < width):
        derived |= {(level, leaf // arity**level) for leaf in leaves}
        parents = {leaf // arity ** (level + 1) for leaf in leaves}
        siblings |= {
            (level, i)
            for i in range(-(-width // arity**level))
            if i // arity in parents
        }
    assert list(required_proof_nodes(np.array(sorted(leaves)), width, arity)) == sorted(
        siblings - derived
    )


@pytest.mark.parametrize(("arity", "batch_leaves"), [(8, 4096), (3, 20)])
def test_proofs_match_reference_merkle_tree(
    spark, monkeypatch, at_scale, arity, batch_leaves
):
    monkeypatch.setattr(manifest, "BATCH_LEAVES", batch_leaves)
    conflicting_columns = dict.fromkeys(
        ["leaf", "tree", "serial", "position", "width", "root"], lit("clash")
    )
    doc_manifest = build_manifest(
        spark.createDataFrame(ROWS, SCHEMA).withColumns(conflicting_columns),
        ManifestLayout(arity=arity),
    )
    expected = build_expected_proofs(ROWS, arity)
    assert doc_manifest.root == expected[0][3] and collect_proofs(
        doc_manifest.prove(doc_manifest.entries)
    ) == Counter(expected)
    subset_proofs_df = doc_manifest.prove(doc_manifest.entries.where("leaf < '2'"))
    assert collect_proofs(subset_proofs_df) == Counter(
        row for row in expected if row[1] < "2"
    )


def test_saved_manifest_detects_modified_fields_and_unknown_rows(spark, tmp_path):
    build_manifest(spark.createDataFrame(ROWS, SCHEMA)).save(str(tmp_path))
    # Simulate tampering by changing one field per row; the last change is to doc_id.
    changes = [(1, None), (2, "de"), (3, -1), (4, "changed"), (0, 123_456)]
    tampered = [
        (*row[:i], value, *row[i + 1 :]) for row, (i, value) in zip(ROWS, changes)
    ]
    result_df = Manifest.load(spark, str(tmp_path)).verify(
        spark.createDataFrame([*tampered, *ROWS[3:]], SCHEMA)
    )
    expected = [
        *((hash_leaf(row), False) for row in tampered),
        *((hash_leaf(row), True) for row in ROWS[3:]),
    ]
    assert count_rows_by_value(result_df, "presented", "verified") == Counter(expected)
    assert count_rows_by_value(result_df.where("NOT verified"), "leaf") == Counter(
        [(None,), *((hash_leaf(row),) for row in ROWS[:4])]
    )


@pytest.mark.parametrize("rows", [[], ROWS[:1]])
def test_root_is_leaf_hash_for_single_row_and_none_for_empty_input(spark, rows):
    doc_manifest = build_manifest(docs_df := spark.createDataFrame(rows, SCHEMA))
    assert doc_manifest.root == (hash_leaf(rows[0]) if rows else None)
    assert [
        (row.proof, row.verified) for row in doc_manifest.verify(docs_df).collect()
    ] == [([], True)] * len(rows)
