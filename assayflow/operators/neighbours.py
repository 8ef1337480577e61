"""A k-nearest-neighbour join by pivot partitioning (Lu et al., 2012), which avoids an all-pairs comparison.

1. Duplicate points are limited to the k with the smallest ids, since no others can be neighbours.
2. Pivots from a bounded sample partition the space into cells, whose sizes and radii are computed from all points.
3. Each query searches its home cell to find a radius that contains k points.
4. It then searches only the cells that the pivots' bounds cannot prune, and the overall top k are kept.
   Within a cell, finer pivots prune most points in the same way.

The approximate search uses the nearest pivot as a hash (Paulevé, Jégou and Amsaleg, 2010), and probes a bounded
number of nearby cells.

An oversized cell is split into several *buckets*, and a bucket that receives many queries is served by several
tasks. The `space` column isolates independent searches, so all folds of a cross-validation share their shuffles.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    expr,
    inline,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from assayflow.functions.columns import ROW_ID
from assayflow.functions.matrices import split_batch_by_key, to_matrix, to_vector
from assayflow.functions.segments import offsets_of, splitmix64
from assayflow.operators.batches import aggregate_batches, map_batches, merge_by_key
from assayflow.operators.joins import join_group_summary
from assayflow.operators.pivots import (
    MINKOWSKI_POWERS,
    Cells,
    kd_partition,
    manhattan_lower_bounds,
    length,
    powered_distances,
)
from assayflow.runtime import release, stored

MIN_CELL_SIZE = 1024
# Approximate cap on cells across all spaces, since every task holds all of their pivots.
MAX_CELLS = 2**15
SAMPLES_PER_CELL = 32
MIN_LEAF_SIZE = 64
POINTS_PER_TASK, QUERIES_PER_TASK = 2**19, 50_000
# Number of (query, leaf) bounds that a task holds in memory at a time.
BOUNDS_PER_BATCH = 2**22
# Recall is measured against the exact search on queries whose id is a multiple of this.
RECALL_SAMPLE_IDS = 100

_BUCKET_KEYS = ["space", "bucket"]
_SEARCH_KEYS = ["space", "query_id", "metric"]


class _Layout(NamedTuple):
    """One space's `cells`, their bucket offsets (ending with the total), and each cell's smallest row id."""

    cells: Cells
    buckets: np.ndarray
    first_ids: np.ndarray

    def bucket_of(self, cell_ids: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
        """Assign points to buckets by hashed id. A cell's first bucket always gets at least one point."""
        hashes = (splitmix64(row_ids.astype(np.uint64)) >> 1).astype(np.int64) * (
            row_ids != self.first_ids[cell_ids]
        )
        return self.buckets[cell_ids] + hashes % np.diff(self.buckets)[cell_ids]

    def visits(
        self, queries: np.ndarray, radius: np.ndarray, power: int, home_bucket: int
    ) -> pa.Array:
        """List the other buckets that may have a point within each query's radius. `probe` ranks their cells from 1."""
        cell_by_bucket = np.arange(len(self.first_ids)).repeat(np.diff(self.buckets))
        chunks = []
        for batch, lower_bounds, sq_distances in self.cells.bounds(queries, power):
            is_candidate = lower_bounds <= radius[batch, None]
            probe_rank = (
                np.where(is_candidate, sq_distances, np.inf)
                .argsort(axis=1)
                .argsort(axis=1)
                + 1
            )
            # A query with fewer than k neighbours so far must search every candidate, so use rank 0.
            probe_rank *= np.isfinite(radius[batch, None])
            query_idx, bucket_ids = np.nonzero(
                is_candidate[:, cell_by_bucket]
                & (np.arange(len(cell_by_bucket)) != home_bucket)
            )
            probes = pa.StructArray.from_arrays(
                [bucket_ids, probe_rank[query_idx, cell_by_bucket[bucket_ids]]],
                ["bucket", "probe"],
            )
            chunks.append(
                pa.ListArray.from_arrays(
                    query_idx.searchsorted(np.arange(len(lower_bounds) + 1)), probes
                )
            )
        return pa.concat_arrays(chunks)


class NeighbourIndex:
    """A k-NN index of points partitioned into cells.

    Points need `space`, a `row_id` unique within it, and finite coordinates `x`.
    Any other point and query columns are passed through to the result.
    """

    def __init__(
        self,
        points_df: DataFrame,
        k: int,
        cell_points: int | None = None,
        task_points: int = POINTS_PER_TASK,
        task_queries: int = QUERIES_PER_TASK,
    ):
        if k < 1:
            raise ValueError(f"the number of neighbours must be positive: {k}")
        self.k, self.task_queries = k, task_queries
        # Leading with the hash lets the sort skip most full-array comparisons.
        duplicate_rank = row_number().over(
            Window.partitionBy(xxhash64("x"), "space", "x").orderBy(ROW_ID)
        )
        pruned_df = stored(
            points_df.withColumn("_copy", duplicate_rank)
            .where(col("_copy") <= k)
            .drop("_copy"),
            "points",
        )
        space_stats = (
            pruned_df.groupBy("space")
            .agg(F.count("*").alias("n"), F.min(ROW_ID).alias("first_id"))
            .collect()
        )
        cell_points = cell_points or _cell_size([space.n for space in space_stats])
        is_first = col(ROW_ID).isin(sorted({space.first_id for space in space_stats}))
        sample_df = pruned_df.where(
            is_first | (pmod(xxhash64(ROW_ID), lit(cell_points)) < SAMPLES_PER_CELL)
        )
        samples_by_space = split_batch_by_key(
            sample_df.select("space", ROW_ID, "x").toArrow().sort_by(ROW_ID), "space"
        )
        pivots = {
            space: Cells.over(to_matrix(rows["x"]), SAMPLES_PER_CELL)
            for space, rows in samples_by_space
        }

        assigned_df = stored(
            _add_column_by_space(
                pruned_df,
                "cell",
                pivots,
                lambda cells, rows: cells.of(to_matrix(rows["x"])),
            ),
            "cells",
        )
        release(pruned_df)
        self._layouts = _layouts(assigned_df, pivots, task_points)
        self._task_share = min(cell_points / task_points, 1)

        def assign_buckets(layout: _Layout, rows: pa.RecordBatch) -> np.ndarray:
            return layout.bucket_of(to_vector(rows["cell"]), to_vector(rows[ROW_ID]))

        self._points = _add_column_by_space(
            assigned_df, "bucket", self._layouts, assign_buckets
        ).drop("cell")

    def nearest(
        self,
        queries_df: DataFrame,
        metrics: Sequence[str] = ("euclidean",),
        distance_counter: Accumulator | None = None,
    ) -> DataFrame:
        """Return the exact k nearest points of each query (`space`, `query_id`, `x`), or all points if fewer exist.

        Adds the `metric`, the point's `row_id`, its `distance`, and its 1-based rank `place`, with ties broken by
        smaller id. If given, `distance_counter` counts the distances computed, both to points and to pivots.
        """
        return self._search(queries_df, metrics, None, distance_counter).drop("probe")

    def probed(
        self,
        queries_df: DataFrame,
        max_probes: int | None,
        metrics: Sequence[str] = ("euclidean",),
    ) -> DataFrame:
        """Like `nearest`, but probe at most the `max_probes` nearest cells if a query's home bucket has k points."""
        return self._search(queries_df, metrics, max_probes, None).drop("probe")

    def probes_for(
        self,
        queries_df: DataFrame,
        recall: float,
        metrics: Sequence[str] = ("euclidean",),
    ) -> int | None:
        """Return the number of probes needed to reach `recall` on the sampled queries, or None for no limit.

        The target is raised by two standard errors. If the sample is too small for that, return twice the
        maximum that any sampled query needs.
        """
        if recall >= 1:
            return None
        counts_df = (
            self._search(sample_recall_queries(queries_df), metrics, None, None)
            .groupBy("probe")
            .count()
        )
        if not (counts := sorted(counts_df.collect())):
            return None
        probes = [probe for probe, _ in counts]
        cumulative_counts = np.cumsum([count for _, count in counts])
        target = recall + 2 * math.sqrt(
            recall * (1 - recall) * self.k / cumulative_counts[-1]
        )
        return (
            probes[cumulative_counts.searchsorted(target * cumulative_counts[-1])]
            if target < 1
            else 2 * max(probes[-1], 2)
        )

    def nearly_nearest(
        self,
        queries_df: DataFrame,
        metrics: Sequence[str] = ("euclidean",),
        recall: float = 0.96,
    ) -> DataFrame:
        """Run an approximate `probed` search tuned to reach about the given `recall`. Distances are exact."""
        return self.probed(
            queries_df, self.probes_for(queries_df, recall, metrics), metrics
        )

    def recall_of(
        self,
        results_df: DataFrame,
        queries_df: DataFrame,
        metrics: Sequence[str] = ("euclidean",),
    ) -> DataFrame:
        """Return the number of sampled `queries` and their `recall` for each metric.

        Recall is the fraction of their rows in `results_df` that are no further than the true k-th neighbour.
        """
        radii_df = (
            self.nearest(sample_recall_queries(queries_df), metrics)
            .groupBy(*_SEARCH_KEYS)
            .agg(F.max("distance").alias("radius"))
        )
        agg_exprs = (
            "count_if(place = 1) AS queries",
            "avg(int(distance <= radius)) AS recall",
        )
        return (
            sample_recall_queries(results_df)
            .join(radii_df, _SEARCH_KEYS)
            .groupBy("metric")
            .agg(*map(expr, agg_exprs))
        )

    def patches(self, max_size: int) -> DataFrame:
        """Split the indexed points into groups of up to `max_size` nearby points, with the smallest id as `patch`."""

        def assign_patches(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by(ROW_ID).drop_columns("bucket")
            first_idx = np.empty(len(rows), np.int64)
            for group in kd_partition(to_matrix(rows["x"]), max_size):
                first_idx[group] = group.min()
            return rows.append_column("patch", rows[ROW_ID].take(first_idx))

        schema = StructType(list(self._points.drop("bucket").schema)).add(
            "patch", "long"
        )
        return self._points.groupBy(*_BUCKET_KEYS).applyInArrow(assign_patches, schema)

    def _search(
        self,
        queries_df: DataFrame,
        metrics: Sequence[str],
        max_probes: int | None,
        distance_counter: Accumulator | None,
    ) -> DataFrame:
        if unknown_metrics := set(metrics) - MINKOWSKI_POWERS.keys():
            raise ValueError(
                f"the metric must be one of {tuple(MINKOWSKI_POWERS)}: {unknown_metrics}"
            )
        k, layouts = self.k, self._layouts
        metric_structs = [
            struct(lit(metric), lit(MINKOWSKI_POWERS[metric]), lit(0).cast("long"))
            for metric in metrics
        ]
        queries_df = queries_df.select(
            "*", inline(array(*metric_structs)).alias("metric", "power", "probe")
        )
        query_schema = queries_df.drop("x").schema
        point_schema = self._points.drop("x", *_BUCKET_KEYS).schema
        pair_schema = (
            StructType([*query_schema, *point_schema])
            .add("distance", "double")
            .toNullable()
        )
        plan_schema = StructType.fromDDL(
            "x array<double>, radius double, visits array<struct<bucket: long, probe: long>>"
        )

        def search_bucket(
            query_rows: pa.Table, bucket: _Bucket, power: int
        ) -> pa.Table:
            x = to_matrix(query_rows["x"])
            radius = to_vector(query_rows["radius"])
            query_idx, point_idx, distances, num_distances = bucket.best(
                k, x, radius, power
            )
            if distance_counter:
                distance_counter.add(num_distances)
            sides = query_rows.select(query_schema.names).take(
                query_idx
            ), bucket.rows.select(point_schema.names).take(point_idx)
            return pa.table(
                [*sides[0].columns, *sides[1].columns, distances],
                names=pair_schema.names,
            )

        def search_home_bucket(
            query_rows: pa.Table, bucket: _Bucket, power: int
        ) -> pa.Table:
            """Return the home bucket's nearest points, plus one row per query listing the buckets to probe next."""
            pairs = search_bucket(query_rows, bucket, power)
            layout = layouts[query_rows["space"][0].as_py()]
            radius = to_vector(
                pairs["distance"][k - 1 :: k]
                if len(bucket.rows) >= k
                else query_rows["radius"]
            )
            visits = layout.visits(
                to_matrix(query_rows["x"]),
                radius,
                power,
                query_rows["bucket"][0].as_py(),
            )
            if distance_counter:
                distance_counter.add(len(query_rows) * len(layout.first_ids))
            plans = query_rows.select([*query_schema.names, "x"]).append_column(
                "radius", [radius]
            )
            combined = pa.concat_tables(
                [pairs, plans.append_column("visits", visits)],
                promote_options="default",
            )
            return combined.combine_chunks()

        def assign_home_buckets(layout: _Layout, rows: pa.RecordBatch) -> np.ndarray:
            return layout.buckets[layout.cells.home(to_matrix(rows["x"]), k)]

        assigned_df = stored(
            _add_column_by_space(queries_df, "bucket", layouts, assign_home_buckets),
            "queries",
        )
        assigned_df = assigned_df.withColumn("radius", lit(math.inf))
        home_results_df = stored(
            self._meet(
                assigned_df,
                search_home_bucket,
                StructType([*pair_schema, *plan_schema]).toNullable(),
            ),
            "at_home",
        )
        probes_df = home_results_df.drop("probe").select(
            *queries_df.drop("probe").columns, "radius", inline("visits")
        )
        pairs_df = self._meet(
            (
                probes_df
                if max_probes is None
                else probes_df.where(col("probe") <= max_probes)
            ),
            search_bucket,
            pair_schema,
        )
        pairs_df = pairs_df.union(
            home_results_df.where("visits IS NULL").select(pair_schema.names)
        ).repartition("space", "query_id")
        distance_window = Window.partitionBy(*_SEARCH_KEYS).orderBy("distance", ROW_ID)
        ranked_df = pairs_df.withColumn("place", row_number().over(distance_window))
        return ranked_df.where(col("place") <= k).drop("power")

    def _meet(
        self,
        probes_df: DataFrame,
        search_fn: Callable[..., pa.Table],
        schema: StructType,
    ) -> DataFrame:
        """Cogroup queries and points by bucket and apply `search_fn(query_rows, bucket, power)`.

        The queries of a hot bucket are split across several tasks.
        """
        spark = probes_df.sparkSession
        # Collects one row per bucket, bounded by the number of pivots plus the number of full tasks of points.
        bucket_loads = (
            probes_df.groupBy(*_BUCKET_KEYS)
            .agg((F.count("*") / self.task_queries).alias("load"))
            .toArrow()
        )
        task_counts_df = spark.createDataFrame(bucket_loads).select(
            *_BUCKET_KEYS, ceil("load").alias("tasks")
        )
        queries_df, points_df = (
            join_group_summary(df, task_counts_df, _BUCKET_KEYS, row_bytes=32)
            for df in (probes_df, self._points)
        )
        queries_df = queries_df.withColumn(
            "task", expr("pmod(xxhash64(query_id), tasks)")
        )
        points_df = points_df.withColumn(
            "task", expr("explode(sequence(0L, tasks - 1))")
        )

        def search_cogroup(query_rows: pa.Table, point_rows: pa.Table) -> pa.Table:
            if not (query_rows.num_rows and point_rows.num_rows):
                return pa.table({})
            bucket = _Bucket(point_rows)
            return pa.concat_tables(
                search_fn(batch, bucket, power)
                for power, batch in split_batch_by_key(query_rows, "power")
            )

        # An explicit partition count stops AQE from coalescing partitions that are small but expensive.
        loads = to_vector(bucket_loads["load"])
        keys = [*_BUCKET_KEYS, "task"]
        num_groups = int(np.ceil(loads).sum())
        num_full_tasks = math.ceil(max(loads.sum(), num_groups * self._task_share))
        num_partitions = max(
            2 * min(num_groups or 1, spark.sparkContext.defaultParallelism),
            num_full_tasks,
        )
        left_df, right_df = (
            df.drop("tasks").repartition(num_partitions, *keys)
            for df in (queries_df, points_df)
        )
        return (
            left_df.groupBy(*keys)
            .cogroup(right_df.groupBy(*keys))
            .applyInArrow(search_cogroup, schema)
        )


def sample_recall_queries(queries_df: DataFrame) -> DataFrame:
    """Filter to the sample of queries on which recall is measured."""
    return queries_df.where(col("query_id") % RECALL_SAMPLE_IDS == 0)


def _cell_size(space_sizes: Sequence[int]) -> int:
    """Return the target number of points per cell, given the number in each space."""
    return int(
        max(
            MIN_CELL_SIZE,
            8 * math.sqrt(max(space_sizes, default=0)),
            sum(space_sizes) / MAX_CELLS,
        )
    )


def _add_column_by_space(
    df: DataFrame, name: str, by_space: dict, compute_fn: Callable[..., np.ndarray]
) -> DataFrame:
    """Add a column computed by `compute_fn(by_space[space], rows)`. Rows of spaces not in `by_space` are dropped."""

    def add_column(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for space, rows in split_batch_by_key(batch, "space"):
            if space in by_space:
                yield rows.append_column(
                    name, pa.array(compute_fn(by_space[space], rows), pa.int64())
                )

    return map_batches(df, add_column, StructType(list(df.schema)).add(name, "long"))


def _layouts(
    assigned_df: DataFrame, pivots: dict[int, Cells], task_points: int
) -> dict[int, _Layout]:
    def compute_cell_stats(
        batch: pa.RecordBatch,
    ) -> dict[int, tuple[Cells, np.ndarray]]:
        batch_stats = {}
        for space, rows in split_batch_by_key(batch, "space"):
            cell_ids = to_vector(rows["cell"])
            first_ids = np.full(len(pivots[space].pivots), np.iinfo(np.int64).max)
            np.minimum.at(first_ids, cell_ids, to_vector(rows[ROW_ID]))
            batch_stats[space] = (
                pivots[space].measured(to_matrix(rows["x"]), cell_ids),
                first_ids,
            )
        return batch_stats

    merge_stats = merge_by_key(
        lambda left, right: (left[0].merge(right[0]), np.minimum(left[1], right[1]))
    )
    stats_by_space = (
        aggregate_batches(
            assigned_df.select("space", ROW_ID, "x", "cell"),
            compute_cell_stats,
            merge_stats,
        )
        or {}
    )
    return {
        space: _Layout(cells, offsets_of(-(-cells.sizes // task_points)), first_ids)
        for space, (cells, first_ids) in stats_by_space.items()
    }


class _Bucket:
    """The points of one bucket, sorted by id and subdivided into *leaves* so that a query can prune most of them."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by(ROW_ID)
        self.points = to_matrix(self.rows["x"])
        leaves = Cells.over(
            self.points, max(MIN_LEAF_SIZE, math.isqrt(len(self.points)))
        )
        self.leaves = leaves.measured(self.points, leaf_ids := leaves.of(self.points))
        self.members = np.split(
            np.argsort(leaf_ids, kind="stable"), np.cumsum(self.leaves.sizes)[:-1]
        )

    def best(
        self, k: int, queries: np.ndarray, radius: np.ndarray, power: int
    ) -> tuple:
        """Find the k nearest points within each query's radius.

        Returns vectors of query indices, point indices and distances, and the number of distances computed.
        """
        # Deduplicate identical queries, such as those of a control compound, so each is searched once.
        query_keys = np.ascontiguousarray(np.column_stack([queries, radius]))
        _, unique_idx, inverse_idx = np.unique(
            query_keys.view(f"V{query_keys[0].nbytes}")[:, 0],
            return_index=True,
            return_inverse=True,
        )
        batches = np.array_split(
            query_keys[unique_idx],
            math.ceil(len(unique_idx) * len(self.members) / BOUNDS_PER_BATCH),
        )
        best_idx, distances, distance_counts = zip(
            *(self._search(k, batch[:, :-1], batch[:, -1], power) for batch in batches)
        )
        best_idx = np.vstack(best_idx)[inverse_idx]
        distances = np.vstack(distances)[inverse_idx]
        is_found = best_idx < len(self.points)
        return (
            np.nonzero(is_found)[0],
            best_idx[is_found],
            distances[is_found],
            sum(distance_counts),
        )

    def _search(
        self, k: int, queries: np.ndarray, radius: np.ndarray, power: int
    ) -> tuple:
        best_idx = np.full((len(queries), k), len(self.points))
        best_distances = np.repeat(radius[:, None], k, axis=1)
        lower_bounds = np.vstack(
            [bounds for _, bounds, _ in self.leaves.bounds(queries, power)]
        )
        home_leaves = self.leaves.home(queries, k)
        num_distances = lower_bounds.size
        # Search each query's nearest leaf first, which shrinks its radius to nearly the final value.
        for is_home_pass in (True, False):
            for leaf_id, members in enumerate(self.members):
                (active_idx,) = np.nonzero(
                    ((home_leaves == leaf_id) == is_home_pass)
                    & (lower_bounds[:, leaf_id] <= best_distances[:, -1])
                )
                if len(active_idx):
                    num_distances += len(active_idx) * len(members)
                    self._improve(
                        queries, active_idx, members, power, best_idx, best_distances
                    )
        return best_idx, best_distances, num_distances

    def _improve(
        self,
        queries: np.ndarray,
        rows: np.ndarray,
        members: np.ndarray,
        power: int,
        *top_k_state: np.ndarray,
    ) -> None:
        best_idx, best_distances = top_k_state
        active_queries = queries[rows]
        leaf_points = self.points[members]
        k = best_idx.shape[1]
        lower_bounds = (
            manhattan_lower_bounds(active_queries, leaf_points)
            if power == 1
            else powered_distances(active_queries, leaf_points, power)
        )
        query_idx, point_idx = np.divmod(
            np.flatnonzero(lower_bounds <= best_distances[rows, -1:] ** power),
            len(members),
        )
        in_radius = (
            distances := length(
                active_queries[query_idx] - leaf_points[point_idx], power
            )
        ) <= best_distances[query_idx := rows[query_idx], -1]
        updated_idx = np.unique(query_idx := query_idx[in_radius])
        distances = np.append(distances[in_radius], best_distances[updated_idx])
        query_idx = np.append(query_idx, updated_idx.repeat(k))
        point_idx = np.append(members[point_idx[in_radius]], best_idx[updated_idx])
        order = np.lexsort((point_idx, distances, query_idx))
        top_k = order[
            np.searchsorted(query_idx[order], updated_idx)[:, None] + np.arange(k)
        ]
        best_idx[updated_idx], best_distances[updated_idx] = (
            point_idx[top_k],
            distances[top_k],
        )
