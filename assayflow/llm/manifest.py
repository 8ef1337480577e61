"""A Merkle manifest that commits to every row of a dataset, with per-row inclusion proofs against its root.

Each dataset partition has its own tree with rows as leaves. The roots of these trees (subroots) are the leaves of a top
tree. Digests are lower-case hex SHA-256, and a parent node is the digest of its concatenated children.

Proofs are generated as multiproofs using the Octopus algorithm (Aumasson and Endignoux, 2018). For each batch of
adjacent leaves, the minimal set of nodes that cannot be derived from the batch is fetched once. Shared interior nodes
are then recomputed and expanded into one proof per leaf, so thousands of proofs need only a few dozen fetched digests.
"""

import hashlib
import itertools
import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    sha2,
    shiftright,
    struct,
)
from pyspark.sql.types import StructType

from assayflow.functions.segments import offsets_of, run_offsets
from assayflow.llm.arrays import to_arrow_lists
from assayflow.llm.joins import HotKeys, salted_join
from assayflow.llm.scratch import release, stored
from assayflow.llm.texts import document_id
from assayflow.operators.joins import join_group_summary
from assayflow.runtime import create_df_from_rows

# Maximum number of leaves per proof batch, and of nodes per group when hashing tree levels.
BATCH_LEAVES = 4096
# Name of the top tree. A partition's tree is named "+<value>", or "" if the partition value is null.
TOP_TREE = "top"

_NODE_KEY_SCHEMA = "tree string, level int, position long"
_PROOF_SCHEMA = (
    "subroot string, root string, proof array<struct<before: string, after: string>>"
)


@dataclass(frozen=True)
class ManifestLayout:
    """Manifest settings: the `fields` hashed into each leaf, the partition column and the maximum children per node."""

    fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")
    part_by: str = "lang"
    arity: int = 8

    def __post_init__(self):
        if not self.fields or not 2 <= self.arity <= 64:
            raise ValueError(f"impossible settings: {self}")

    def leaf(self) -> Column:
        """Return the row digest. Each field is encoded as `<byte length>:<text>`, or `-` if null."""
        values = (col(name).cast("string") for name in self.fields)
        encoded = (
            coalesce(concat(octet_length(value), lit(":"), value), lit("-"))
            for value in values
        )
        return sha2(concat(*encoded), 256)

    def tree(self) -> Column:
        """Return the name of the row's tree. Names sort in partition order: null first, then bytewise."""
        return coalesce(
            concat(lit("+"), make_valid_utf8(col(self.part_by).cast("string"))), lit("")
        )


def _hash_children(children: Sequence[str]) -> str:
    return hashlib.sha256("".join(children).encode()).hexdigest()


def _with_sequence_numbers(rows: DataFrame, *order: str) -> DataFrame:
    """Materialise rows with a `serial` that increases in the given order and is consecutive within each Spark partition."""
    # An explicit partition count stops AQE from coalescing partitions that are small but expensive to process.
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = rows.repartitionByRange(n_partitions, *order).sortWithinPartitions(
        *order
    )
    return stored(
        sorted_rows.withColumn("serial", monotonically_increasing_id()), "sorted-leaves"
    )


def _with_tree_positions(rows: DataFrame, *order: str) -> DataFrame:
    """Add each row's `position` in its `tree` and the tree's `width`, without moving a whole tree to a single task."""
    sliced = _with_sequence_numbers(rows, "tree", *order).withColumn(
        "slice", shiftright("serial", 33)
    )
    slice_stats = sliced.groupBy("tree", "slice").agg(
        F.min("serial").alias("first"), count("*").alias("size")
    )
    tree_window = Window.partitionBy("tree")
    offset = (
        F.sum("size").over(tree_window.orderBy("slice")) - col("size") - col("first")
    )
    offsets = slice_stats.select(
        "tree",
        "slice",
        offset.alias("shift"),
        F.sum("size").over(tree_window).alias("width"),
    )
    joined = join_group_summary(sliced, offsets, ["tree", "slice"])
    return joined.withColumn("position", col("serial") + col("shift")).drop(
        "serial", "slice", "shift"
    )


def _grown(leaves: DataFrame, arity: int) -> DataFrame:
    """Build the trees from positioned leaves and return every node with its `digest` and the `width` of its level."""
    levels_per_pass = max(
        levels for levels in range(1, 64) if arity**levels <= max(BATCH_LEAVES, arity)
    )

    def compute_ancestors(span: pa.Table) -> pa.Table:
        span, ancestors = span.sort_by("position"), []
        tree, level, start, width = (
            span[name][0].as_py() for name in ("tree", "level", "position", "width")
        )
        digests, max_level = span["digest"].to_pylist(), level + levels_per_pass
        while width > 1 and level < max_level:
            digests = [
                _hash_children(children)
                for children in itertools.batched(digests, arity)
            ]
            level, start, width = level + 1, start // arity, -(-width // arity)
            ancestors += [
                (tree, level, position, digest, width)
                for position, digest in enumerate(digests, start)
            ]
        return pa.table(
            list(map(list, zip(*ancestors))), span.drop_columns("span").schema
        )

    node_dfs = [
        leaves.selectExpr("tree", "0 AS level", "position", "leaf AS digest", "width")
    ]
    max_width = leaves.agg(F.max("width")).first()[0] or 0
    while max_width > arity ** (level := levels_per_pass * (len(node_dfs) - 1)):
        level_nodes = node_dfs[-1].where(f"level = {level} AND width > 1")
        spans = level_nodes.selectExpr(
            "*", f"position DIV {arity**levels_per_pass} AS span"
        ).groupBy("tree", "span")
        node_dfs.append(
            stored(
                spans.applyInArrow(compute_ancestors, level_nodes.schema),
                "merkle-nodes",
            )
        )
    return reduce(DataFrame.union, node_dfs)


def required_proof_nodes(
    known: np.ndarray, width: int, arity: int
) -> Iterator[tuple[int, int]]:
    """Yield the level and position of each node that is needed to prove the `known` leaves but not derivable from them."""
    level = 0
    while width > 1:
        parents = np.unique(known // arity)
        children = (parents[:, None] * arity + np.arange(arity)).ravel()
        yield from (
            (level, position)
            for position in np.setdiff1d(children[children < width], known).tolist()
        )
        known, width, level = parents, -(-width // arity), level + 1


class _Multiproof:
    """The deduplicated proof `steps` of a batch. Each step holds the sibling digests before and after a node."""

    def __init__(self, fetched: Mapping[tuple[str, int, int], str], arity: int):
        self.fetched = fetched
        self.arity = arity
        self.steps = []

    def climb(
        self, tree: str, positions: np.ndarray, digests: Sequence[str], width: int
    ) -> tuple[np.ndarray, str]:
        """Record the steps from the leaves to the root. Return the step indices by leaf and level, and the computed root."""
        known, arity, paths = dict(zip(positions.tolist(), digests)), self.arity, []
        while width > 1:
            known_positions, parents = sorted(known), {}
            paths.append(len(self.steps) + np.searchsorted(known_positions, positions))
            for parent, known_children in itertools.groupby(
                known_positions, lambda position: position // arity
            ):
                child_positions = range(
                    parent * arity, min((parent + 1) * arity, width)
                )
                siblings = [
                    known.get(position) or self.fetched[tree, len(paths) - 1, position]
                    for position in child_positions
                ]
                self.steps += [
                    ("".join(siblings[: i % arity]), "".join(siblings[i % arity + 1 :]))
                    for i in known_children
                ]
                parents[parent] = _hash_children(siblings)
            known, positions, width = parents, positions // arity, -(-width // arity)
        return np.array(paths, np.int64).reshape(-1, len(positions)).T, known[0]


def _split_by_tree(batch: pa.Table) -> list[tuple[str, np.ndarray, list[str], int]]:
    """Split a sorted batch into one (name, leaf positions, leaf digests, width) tuple per tree."""
    groups = (
        batch[start:end]
        for start, end in itertools.pairwise(run_offsets(batch["part"].to_numpy()))
    )
    return [
        (
            group["tree"][0].as_py(),
            group["position"].to_numpy(),
            group["leaf"].to_pylist(),
            group["width"][0].as_py(),
        )
        for group in groups
    ]


def compute_root_from_proof(leaf_col: str, proof: str = "proof") -> Column:
    """Recompute the Merkle root from a leaf digest and its proof. Requires neither the manifest nor any other row."""
    return aggregate(
        proof,
        col(leaf_col),
        lambda node, step: sha2(concat(step.before, node, step.after), 256),
    )


@dataclass(frozen=True)
class Manifest:
    """A dataset's leaf `entries` (doc_id, leaf, tree, position, width), tree `nodes` and partition index `parts` (tree, part).

    Only `root` needs to be published. It is None for an empty dataset.
    """

    layout: ManifestLayout
    root: str | None
    entries: DataFrame
    nodes: DataFrame
    parts: DataFrame

    def prove(self, entries: DataFrame) -> DataFrame:
        """Add `subroot`, `root` and an inclusion `proof` to any subset of entries. Duplicates and extra columns are allowed.

        A proof lists the siblings `before` and `after` each node on the path from the leaf to the root.
        """
        arity = self.layout.arity
        n_parts = self.parts.count()
        requested = join_group_summary(entries, self.parts, ["tree"]).withColumn(
            "serial", monotonically_increasing_id()
        )
        sorted_entries = _with_sequence_numbers(
            requested := stored(requested, "asked-leaves"), "part", "position", "serial"
        )
        release(requested)
        batches = sorted_entries.withColumn("batch", expr(f"serial DIV {BATCH_LEAVES}"))

        def list_required_nodes(batch: pa.Table) -> pa.Table:
            trees = [
                *_split_by_tree(batch.sort_by("serial")),
                (TOP_TREE, batch["part"].to_numpy(), [], n_parts),
            ]
            node_keys = [
                (tree, *node)
                for tree, known, _, width in trees
                for node in required_proof_nodes(known, width, arity)
            ]
            key_type = pa.struct(
                [("tree", pa.string()), ("level", pa.int32()), ("position", pa.int64())]
            )
            return pa.table(
                {
                    "asker": pa.repeat(batch["batch"][0], len(node_keys)),
                    "node": pa.array(node_keys, key_type),
                }
            )

        projected = batches.select(
            "batch",
            "serial",
            "part",
            "tree",
            "position",
            "width",
            lit("").alias("leaf"),
        )
        required = stored(
            projected.groupBy("batch").applyInArrow(
                list_required_nodes, f"asker long, node struct<{_NODE_KEY_SCHEMA}>"
            ),
            "wanted",
        )
        digests = self.nodes.select(
            struct("tree", "level", "position").alias("node"), "digest"
        )
        fetched = salted_join(required, digests, "node").select(
            "asker", "node.*", "digest"
        )
        input_columns = entries.columns

        def build_proofs(batch: pa.Table, nodes: pa.Table) -> pa.Table:
            batch, key_columns = (
                batch.sort_by("serial"),
                nodes.select(["tree", "level", "position"]).to_pydict(),
            )
            multiproof = _Multiproof(
                dict(zip(zip(*key_columns.values()), nodes["digest"].to_pylist())),
                arity,
            )
            subtree_paths, subroots = zip(
                *(multiproof.climb(*tree) for tree in _split_by_tree(batch))
            )
            top_paths, root = multiproof.climb(
                TOP_TREE, np.unique(batch["part"]), subroots, n_parts
            )
            paths = [
                np.hstack([lower, np.tile(upper, (len(lower), 1))])
                for lower, upper in zip(subtree_paths, top_paths)
            ]
            leaf_counts, proof_lengths = np.transpose(
                [tree_paths.shape for tree_paths in paths]
            )
            steps = pa.array(
                multiproof.steps,
                pa.struct([("before", pa.string()), ("after", pa.string())]),
            )
            proofs = to_arrow_lists(
                steps.take(np.concatenate(paths, axis=None)),
                offsets_of(proof_lengths.repeat(leaf_counts)),
            )
            proof_columns = {
                "subroot": np.repeat(subroots, leaf_counts),
                "root": pa.repeat(root, len(batch)),
                "proof": proofs,
            }
            return pa.table(
                {name: batch[name] for name in input_columns} | proof_columns
            )

        n_partitions = max(
            entries.sparkSession.sparkContext.defaultParallelism,
            sorted_entries.count() // (8 * BATCH_LEAVES),
        )
        left = batches.repartition(n_partitions, "batch").groupBy("batch")
        right = fetched.repartition(n_partitions, "asker").groupBy("asker")
        return left.cogroup(right).applyInArrow(
            build_proofs,
            StructType([*entries.schema, *StructType.fromDDL(_PROOF_SCHEMA)]),
        )

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify each row of `docs`, which may be any subset of the current dataset, against the manifest.

        Each row is matched to the first entry with the same digest, falling back to the first with the same id. The
        result has `doc_id`, the row's `presented` digest, the entry's `leaf`, `subroot`, `root` and `proof`, the
        `folded_root` recomputed from the presented digest and the proof, and `verified`. Rows with an unknown id have
        null entry columns and a null `folded_root`, and fail verification.
        """
        hashed = docs.select(
            struct(document_id().alias("doc_id")).alias("id"),
            self.layout.leaf().alias("digest"),
        )
        hashed = stored(
            hashed.withColumn("copy", monotonically_increasing_id()), "presented-leaves"
        )
        first_entry = F.min(struct("tree", "position", "width", "leaf"))
        by_digest = self.entries.groupBy(col("leaf").alias("digest")).agg(
            first_entry.alias("same")
        )
        by_id = self.entries.groupBy(struct("doc_id").alias("id")).agg(
            first_entry.alias("namesake")
        )
        matched = salted_join(hashed, by_digest, "digest", "left")
        matched = salted_join(matched, by_id, "id", "left", HotKeys.of(hashed, "id"))
        matched = matched.selectExpr(
            "id.doc_id", "digest AS presented", "coalesce(same, namesake) AS entry"
        )
        matched = stored(
            matched.select("doc_id", "presented", "entry.*"), "matched-leaves"
        )
        release(hashed)

        with_proofs = self.prove(matched.where("leaf IS NOT NULL"))
        all_rows = with_proofs.unionByName(
            matched.where("leaf IS NULL"), allowMissingColumns=True
        )
        with_roots = all_rows.drop("tree", "position", "width").withColumn(
            "folded_root", compute_root_from_proof("presented")
        )
        return with_roots.withColumn(
            "verified", coalesce(col("folded_root") == lit(self.root), lit(False))
        )

    def save(self, path: str) -> None:
        """Write the manifest to a new directory. The header is written last, so a partial write cannot be loaded."""
        for name in ("entries", "nodes", "parts"):
            getattr(self, name).write.parquet(f"{path}/{name}")
        header = [(self.root, json.dumps(asdict(self.layout)))]
        create_df_from_rows(
            self.nodes.sparkSession, header, "root string, layout string"
        ).write.parquet(f"{path}/heading")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Manifest":
        """Load a manifest written by `save`."""
        root, layout_json = spark.read.parquet(f"{path}/heading").first()
        fields, *layout_args = json.loads(layout_json).values()
        tables = (
            spark.read.parquet(f"{path}/{name}")
            for name in ("entries", "nodes", "parts")
        )
        return cls(ManifestLayout(tuple(fields), *layout_args), root, *tables)


def build_manifest(
    docs: DataFrame, layout: ManifestLayout = ManifestLayout()
) -> Manifest:
    """Hash each row once, without truncation, and build the Merkle trees. Only digests are shuffled.

    Leaves are sorted by ascending `doc_id`, with nulls first and ties broken by digest. Duplicate rows each get a
    leaf. At each level, consecutive groups of `arity` nodes (the last may be smaller) are hashed into a parent until
    one node remains, so a single leaf is its own subroot. Null and empty fields hash differently. Other columns are
    ignored regardless of name, and empty input produces a manifest with no root.
    """
    hashed = docs.select(
        document_id().alias("doc_id"),
        layout.leaf().alias("leaf"),
        layout.tree().alias("tree"),
    )
    # The serial only lets range partitioning split duplicate rows, whose relative order does not affect the result.
    hashed = stored(
        hashed.withColumn("serial", monotonically_increasing_id()), "leaves"
    )
    entries = _with_tree_positions(hashed, "doc_id", "leaf", "serial")
    release(hashed)
    subtree_nodes = _grown(entries, layout.arity)
    subroots = subtree_nodes.where("width = 1").selectExpr(
        f"'{TOP_TREE}' AS tree", "tree AS name", "digest AS leaf"
    )
    subroots = _with_tree_positions(subroots, "name")
    top_nodes = _grown(subroots, layout.arity)
    root = next((row.digest for row in top_nodes.where("width = 1").collect()), None)
    parts = subroots.selectExpr("name AS tree", "position AS part")
    return Manifest(
        layout, root, entries, subtree_nodes.union(top_nodes).drop("width"), parts
    )
