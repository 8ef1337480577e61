"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, least, lit, min_by, when, xxhash64

from assayflow.llm.joins import HotKeys, salted_join
from assayflow.llm.scratch import release, stored


def _symmetrise_edges(edges_df: DataFrame) -> DataFrame:
    both_directions_sql = (
        "inline(array(struct(node, other), struct(other AS node, node AS other)))"
    )
    return stored(
        edges_df.where("node <> other").selectExpr(both_directions_sql).distinct(),
        "links",
    )


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Return one (`node`, `label`) row per endpoint of the (`node`, `other`) edges, with one label per component.

    In each iteration, every node is relabelled with the node that has the smallest hash among itself and its
    neighbours, and nodes with the same label are merged. This removes a constant fraction of the nodes from any graph,
    even a chain, so the number of iterations is logarithmic. Each label is a node of its component. The edges of at
    most two iterations are stored at a time.
    """
    edges_df = _symmetrise_edges(input_edges_df)
    mappings = []
    for iteration in count():
        if edges_df.isEmpty():
            break
        node_hash, other_hash = (
            xxhash64(lit(iteration), column) for column in ("node", "other")
        )
        representative = min_by(
            when(node_hash < other_hash, col("node")).otherwise(col("other")),
            least(node_hash, other_hash),
        )
        mapping_df = stored(
            edges_df.groupBy("node").agg(representative.alias("label")), "names"
        )
        hot_keys = HotKeys.of(edges_df, "node")
        mappings.append(mapping_df)
        relabelled_df = previous_edges_df = edges_df
        for _ in ("node", "other"):
            relabelled_df = salted_join(
                relabelled_df, mapping_df, "node", hot=hot_keys
            ).selectExpr("other AS node", "label AS other")
        edges_df = _symmetrise_edges(relabelled_df)
        release(previous_edges_df)

    labels_df = (
        mappings.pop() if mappings else edges_df.selectExpr("node", "other AS label")
    )
    for mapping_df in reversed(mappings):
        joined_df = salted_join(
            mapping_df, labels_df.toDF("label", "last_label"), "label", "left"
        )
        labels_df = joined_df.select(
            "node", coalesce("last_label", "label").alias("label")
        )
    return labels_df
