"""Convert array columns to and from NumPy for dense linear algebra, which is inefficient in SQL expressions."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

from assayflow.functions import numeric

# Above this many multiplications, the generated method is too large for the JVM to compile.
MAX_SQL_PRODUCTS = 64


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix, mapping null elements to NaN."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow list array, mapping NaN to null."""
    num_rows, num_cols = matrix.shape
    offsets = np.arange(num_rows + 1, dtype=np.int32) * num_cols
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), from_pandas=True))


def to_vector(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a numeric column to a NumPy vector, mapping nulls to NaN."""
    return column.to_numpy(zero_copy_only=False)


def split_batch_by_key(
    batch: pa.RecordBatch | pa.Table, key: str
) -> Iterator[tuple[int, pa.RecordBatch | pa.Table]]:
    """Yield (key value, rows) for each distinct value of a low-cardinality integer column."""
    keys = to_vector(batch[key])
    for value in np.unique(keys):
        yield int(value), batch.filter(keys == value)


def deterministic_matmul(matrix: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Multiply matrices so that identical rows give bitwise identical results, which BLAS does not guarantee."""
    result = np.zeros((weights.shape[1], len(matrix)))
    for column, weight_row in zip(np.ascontiguousarray(matrix.T), weights):
        result += weight_row[:, None] * column
    return result.T


def project_onto_loadings(
    values: Sequence[str], means: Sequence[float], loadings: Sequence[Sequence[float]]
) -> list[Column]:
    """Project mean-centred values onto each vector in `loadings`. Scores are null if any input is null."""
    if len(values) * len(loadings) <= MAX_SQL_PRODUCTS:
        centred = [
            f"({value} - {numeric.literal(mean)})"
            for value, mean in zip(values, means, strict=True)
        ]
        return [expr(numeric.weighted_sum(centred, loading)) for loading in loadings]

    mean_vector = np.array(means)
    weights = np.array(loadings).T

    @arrow_udf("array<double>")
    def project(rows: pa.Array) -> pa.Array:
        return to_list_array(
            deterministic_matmul(to_matrix(rows) - mean_vector, weights)
        )

    # Spark evaluates the UDF only once for all the columns that index into its result.
    scores = project(expr(f"array({', '.join(values)})"))
    return [scores[i] for i in range(len(loadings))]
