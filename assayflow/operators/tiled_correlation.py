"""Distributed correlation matrix for thousands of features, never materialised on a single node.

Features are split into panels, and the upper triangle into *tiles*, one per pair of panels. Each task multiplies a few
thousand rows at a time and pre-aggregates their centred moments before they are shuffled by tile. The reducer merges
the partial moments incrementally and emits the tile's feature pairs. Input rows are not shuffled, and are read once
per *band*, a group of tiles that fits in a task's memory.
"""

import functools
import itertools
import math
import pickle
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from assayflow.operators.correlation import PairMoments
from assayflow.operators.reshaping import POSITION
from assayflow.operators.wide_tables import (
    WideTable,
    coalesce_for_aggregation,
    iter_row_blocks,
)
from assayflow.runtime import create_df_from_rows

FEATURES_PER_PANEL = 512
BLOCK_CELLS = 2**24
# Maximum number of upstream tasks whose moments one reducer merges for a tile.
FAN_IN = 256
# Maximum number of feature pairs per band.
BAND_PAIRS = 2**24

_PARTIALS_SCHEMA = "tile long, part long, moments binary"
_PAIRS_SCHEMA = (
    "position_a int, position_b int, col_a string, col_b string, n bigint, r double"
)


def _tile_moments(
    block: np.ndarray, tiles: Iterable[tuple[slice, slice]]
) -> Iterator[PairMoments]:
    """Yield each tile's moments. Complete rows use a compact form: one count, per-feature means and sums of squares."""
    is_complete = np.isfinite(block).all(axis=1)
    centred = block if is_complete.all() else block[is_complete]
    incomplete = block[~is_complete]
    # Shift by an observed value so that a constant feature centres to exactly 0.
    origin = centred[:1].sum(axis=0)
    centred -= origin
    shift = centred.sum(axis=0) / max(len(centred), 1)
    centred -= shift
    mean = origin + shift
    sum_squares = np.einsum("ij,ij->j", centred, centred)
    n = float(len(centred))
    for a, b in tiles:
        products = centred[:, a].T @ centred[:, b]
        moments = PairMoments(
            n,
            (mean[a, None], mean[b]),
            (sum_squares[a, None], sum_squares[b]),
            products,
        )
        yield (
            _expand_moments(moments).merge(
                PairMoments.of(incomplete[:, a], incomplete[:, b])
            )
            if len(incomplete)
            else moments
        )


def _expand_moments(moments: tuple) -> PairMoments:
    n, mean, sum_squares, products = moments
    return PairMoments(
        np.asarray(n),
        *(np.array(np.broadcast_arrays(*pair)) for pair in (mean, sum_squares)),
        products,
    )


def _merge_moments(left: PairMoments, right: PairMoments) -> PairMoments:
    """Merge two sets of moments, preserving the compact form if both come from complete rows only."""
    if np.ndim(left.n) or np.ndim(right.n):
        return _expand_moments(left).merge(_expand_moments(right))
    right_fraction = right.n / max(left.n + right.n, 1)
    deltas = [y - x for x, y in zip(left.mean, right.mean)]
    weight = left.n * right_fraction
    mean = tuple(
        left_mean + delta * right_fraction
        for left_mean, delta in zip(left.mean, deltas)
    )
    sum_squares = tuple(
        x + y + delta * delta * weight
        for x, y, delta in zip(left.squares, right.squares, deltas)
    )
    return PairMoments(
        left.n + right.n,
        mean,
        sum_squares,
        left.products + right.products + deltas[0] * weight * deltas[1],
    )


def _merged(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, int, PairMoments]]:
    """Merge consecutive partial moments that share the same (tile, part) key."""
    partials = (
        row
        for batch in batches
        for row in zip(*map(np.asarray, batch.columns[:2]), batch["moments"])
    )
    for (tile, part), group in itertools.groupby(partials, lambda row: row[:2]):
        expanded = (
            _expand_moments(pickle.loads(moments.as_buffer())) for *_, moments in group
        )
        yield int(tile), int(part), functools.reduce(PairMoments.merge, expanded)


def _partial(tile: int, part: int, moments: PairMoments) -> pa.RecordBatch:
    return pa.record_batch(
        {"tile": [tile], "part": [part], "moments": [pickle.dumps(tuple(moments))]}
    )


def tiled_correlations(
    table: WideTable, panel_size: int = FEATURES_PER_PANEL
) -> DataFrame:
    """Return (position_a, position_b, col_a, col_b, n, r) for each feature pair with position_a < position_b.

    `r` is the Pearson correlation over the `n` rows where both features are finite. It is null if `n` is less
    than two or either feature is constant over those rows.
    """
    spark = table.rows.sparkSession
    names = pa.array(table.names, pa.string())
    width = len(table.names)
    panels = [
        slice(start, min(start + panel_size, width))
        for start in range(0, width, panel_size)
    ]
    tiles = list(itertools.combinations_with_replacement(panels, 2))
    derive = table.derive

    def aggregate_partition(
        band: Sequence[int], batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        acc = {}
        for block in iter_row_blocks(batches, BLOCK_CELLS, derive):
            for tile, moments in zip(
                band, _tile_moments(block, [tiles[tile] for tile in band])
            ):
                acc[tile] = (
                    _merge_moments(acc[tile], moments) if tile in acc else moments
                )
        # Partition ids run consecutively across all bands; the modulo gives the index within this band.
        return (
            _partial(
                tile, TaskContext.get().partitionId() % num_partitions, acc.pop(tile)
            )
            for tile in list(acc)
        )

    def compute_band_moments(band: Sequence[int]) -> DataFrame:
        return features_df.mapInArrow(
            lambda batches: aggregate_partition(band, batches), _PARTIALS_SCHEMA
        )

    def emit_empty_partials(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield zero-count moments so that every tile emits its pairs even if the table is empty."""
        for tile in itertools.chain.from_iterable(
            batch["id"].to_pylist() for batch in batches
        ):
            yield _partial(
                tile, 0, next(_tile_moments(np.empty((0, width)), [tiles[tile]]))
            )

    def merge_partials(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return itertools.starmap(_partial, _merged(batches))

    def emit_correlations(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tile, _, moments in _merged(batches):
            a, b = np.mgrid[tiles[tile]].astype(np.int32)
            n = np.broadcast_to(moments.n, a.shape)[a < b].astype(np.int64)
            r = moments.correlations()[a < b]
            a, b = a[a < b], b[a < b]
            pair_columns = {
                "position_a": a,
                "position_b": b,
                "col_a": names.take(a),
                "col_b": names.take(b),
            }
            yield pa.record_batch(
                pair_columns | {"n": n, "r": pa.array(r, from_pandas=True)}
            )

    features_df, num_partitions = coalesce_for_aggregation(table)
    parts_per_tile = num_partitions
    parallelism = spark.sparkContext.defaultParallelism
    bands = itertools.batched(range(len(tiles)), max(BAND_PAIRS // panel_size**2, 1))
    initial_df = spark.range(
        len(tiles), numPartitions=len(tiles) // FAN_IN + 1
    ).mapInArrow(emit_empty_partials, _PARTIALS_SCHEMA)
    partials_df = functools.reduce(
        DataFrame.union, [*map(compute_band_moments, bands), initial_df]
    )
    while True:
        parts_per_tile = max(math.ceil(parts_per_tile / FAN_IN), 1)
        # An explicit partition count stops AQE from coalescing partitions that are small but expensive to process.
        partials_df = partials_df.selectExpr(
            "tile", f"part DIV {FAN_IN} AS part", "moments", "part AS turn"
        )
        partials_df = partials_df.repartition(
            max(parts_per_tile * len(tiles) // 2, min(len(tiles), parallelism), 1),
            "tile",
            "part",
        )
        partials_df = partials_df.sortWithinPartitions("tile", "part", "turn").drop(
            "turn"
        )
        if parts_per_tile == 1:
            return partials_df.mapInArrow(emit_correlations, _PAIRS_SCHEMA)
        partials_df = partials_df.mapInArrow(merge_partials, _PARTIALS_SCHEMA)


def features_to_keep(duplicates_df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop the later feature of each duplicate pair and return the rest as (position, feature), sorted by position."""
    features_df = create_df_from_rows(
        duplicates_df.sparkSession, enumerate(names), f"{POSITION} int, feature string"
    )
    redundant_df = duplicates_df.select(col("position_b").alias(POSITION)).distinct()
    return features_df.join(redundant_df, POSITION, "anti").orderBy(POSITION)
