"""Tables with thousands of features packed into one array column, since separate columns would take minutes to plan."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from assayflow.functions import numeric
from assayflow.functions.columns import quoted
from assayflow.functions.matrices import to_matrix

VALUES = "feature_values"
# Number of rows per batch when deriving features.
DERIVE_BATCH_ROWS = 256
# A task's partial aggregate is the same size for any row count, so coalesce up to this many partitions per task.
PARTITIONS_PER_TASK = 64

# Maps a matrix of stored values to the feature matrix for the same rows.
FeatureTransform = Callable[[np.ndarray], np.ndarray]


class WideTable(NamedTuple):
    """A DataFrame (`rows`) with a `feature_values` array holding one value per entry in `names`, plus any other columns.

    The array may instead hold a smaller set of source values, from which `derive` computes the features at read time.
    """

    rows: DataFrame
    names: Sequence[str]
    derive: FeatureTransform | None = None

    @classmethod
    def of(cls, df: DataFrame, features: Sequence[str]) -> "WideTable":
        """Pack the numeric `features` columns into an array and pass the other columns through."""
        feature_set = set(features)
        passthrough = (quoted(name) for name in df.columns if name not in feature_set)
        return cls(
            df.selectExpr(*passthrough, f"{numeric.packed(features)} AS {VALUES}"),
            list(features),
        )

    def where(self, condition: Column | str) -> "WideTable":
        """Filter the rows by `condition`."""
        return self._replace(rows=self.rows.where(condition))


def coalesce_for_aggregation(table: WideTable) -> tuple[DataFrame, int]:
    """Select the feature array and coalesce without a shuffle. Return the DataFrame and its partition count."""
    features_df = table.rows.select(VALUES)
    parallelism = table.rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(features_df.rdd.getNumPartitions(), 1)
    num_partitions = min(
        num_partitions,
        parallelism * math.ceil(num_partitions / PARTITIONS_PER_TASK / parallelism),
    )
    return features_df.coalesce(num_partitions), num_partitions


def iter_feature_batches(
    batch: pa.RecordBatch, derive: FeatureTransform | None
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield slices of `batch`, each paired with its feature matrix."""
    chunk_size = DERIVE_BATCH_ROWS if derive else max(len(batch), 1)
    for chunk in (
        batch[start : start + chunk_size] for start in range(0, len(batch), chunk_size)
    ):
        yield chunk, (derive or np.asarray)(to_matrix(chunk[VALUES]))


def iter_row_blocks(
    batches: Iterable[pa.RecordBatch],
    block_cells: int,
    derive: FeatureTransform | None = None,
) -> Iterator[np.ndarray]:
    """Rebatch a task's rows into matrices of about `block_cells` elements, regardless of input batch size."""
    block, offset = None, 0
    for matrix in (
        matrix for batch in batches for _, matrix in iter_feature_batches(batch, derive)
    ):
        while len(matrix):
            if block is None:
                block = np.empty((block_cells // matrix.shape[1] + 1, matrix.shape[1]))
                offset = 0
            chunk, matrix = np.split(matrix, [len(block) - offset])
            block[offset : (offset := offset + len(chunk))] = chunk
            if offset == len(block):
                yield block
                block = None
    if block is not None:
        yield block[:offset]
