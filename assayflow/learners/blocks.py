"""Pack examples into blocks of a few thousand per row, so that repeated training scans need no data conversion."""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from assayflow.functions.columns import LABEL, ROW_ID
from assayflow.functions.matrices import split_batch_by_key, to_matrix, to_vector
from assayflow.learners.base import Trial, filter_trial_views
from assayflow.learners.binning import assign_bins
from assayflow.operators.batches import map_batches
from assayflow.runtime import choose_partition_count

BLOCK_SCHEMA = "view long, ids binary, labels binary, x binary"
BLOCK_ROWS = 4096
# At about this row count, a partition's partial aggregates are as large as the rows themselves.
MIN_PARTITION_ROWS = 2000

# Bin edges keyed by view.
BinEdges = Mapping[int, np.ndarray]


class Block(NamedTuple):
    """A block of examples from a single view. `x` holds their raw or binned features."""

    view: int
    ids: np.ndarray
    labels: np.ndarray
    x: np.ndarray

    @classmethod
    def of(cls, batch: pa.Table | pa.RecordBatch, dtype: type = float) -> "Block":
        """Deserialize one or more `BLOCK_SCHEMA` rows into one block. They must share a view and feature `dtype`."""
        ids, labels, x = (
            b"".join(batch[name].to_pylist()) for name in ("ids", "labels", "x")
        )
        ids = np.frombuffer(ids, np.int64)
        return cls(
            batch["view"][0].as_py(),
            ids,
            np.frombuffer(labels),
            np.frombuffer(x, dtype).reshape(len(ids), -1),
        )

    def take(self, indices: np.ndarray | slice) -> "Block":
        """Return a block containing the selected examples."""
        return Block(
            self.view, self.ids[indices], self.labels[indices], self.x[indices]
        )

    def as_row(self) -> dict:
        """Serialize the block to a single `BLOCK_SCHEMA` row."""
        return {
            "view": self.view,
            "ids": self.ids.tobytes(),
            "labels": self.labels.tobytes(),
            "x": self.x.tobytes(),
        }


def repartition_examples(
    examples: DataFrame,
    trials: Sequence[Trial],
    n_rows: int,
    row_cost: int,
    edges: BinEdges | None = None,
) -> DataFrame:
    """Hash-partition the trials' examples by row ID into at least two partitions, each sorted deterministically.

    `n_rows` is the maximum row count of a view, and `row_cost` is the approximate number of values a scan computes
    per row across all views. If `edges` is given, features are binned before the shuffle.
    """
    n_partitions = min(
        choose_partition_count(n_rows, row_cost, examples.sparkSession),
        n_rows // MIN_PARTITION_ROWS,
    )
    slice_expr = f"slice(x, 1, {max(trial.width for trial in trials)}) AS x"
    df = filter_trial_views(examples, trials).selectExpr(
        "view", ROW_ID, LABEL, slice_expr
    )
    partitioned_df = (df if edges is None else _bin_examples(df, edges)).repartition(
        max(n_partitions, 2), ROW_ID
    )
    return partitioned_df.sortWithinPartitions("view", ROW_ID)


def _bin_examples(examples: DataFrame, edges: BinEdges) -> DataFrame:
    def bin_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for view, rows in split_batch_by_key(batch, "view"):
            bins = [
                row_bins.tobytes()
                for row_bins in assign_bins(to_matrix(rows["x"]), edges[view])
            ]
            yield rows.drop_columns("x").append_column("x", pa.array(bins, pa.binary()))

    return map_batches(
        examples,
        bin_batch,
        StructType(list(examples.drop("x").schema)).add("x", "binary"),
    )


def to_input_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Return the batch's feature matrix, which holds bin indices if `repartition_examples` was given edges."""
    if isinstance(x := batch["x"], pa.BinaryArray | pa.LargeBinaryArray):
        return np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(len(x), -1)
    return to_matrix(x)


def to_blocks(examples: DataFrame, edges: BinEdges | None = None) -> DataFrame:
    """Pack examples into `BLOCK_SCHEMA` rows, using one byte per feature if already binned or if `edges` is given."""

    def pack_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for view, rows in split_batch_by_key(batch, "view"):
            x = (
                to_input_matrix(rows)
                if edges is None
                else assign_bins(to_matrix(rows["x"]), edges[view])
            )
            block = Block(view, to_vector(rows[ROW_ID]), to_vector(rows[LABEL]), x)
            offsets = range(0, len(x), BLOCK_ROWS)
            yield pa.RecordBatch.from_pylist(
                [block.take(slice(i, i + BLOCK_ROWS)).as_row() for i in offsets]
            )

    return map_batches(examples, pack_batch, BLOCK_SCHEMA)
