"""NumPy helpers for ragged arrays stored as flat values plus offsets, and conversions to and from Arrow."""

import numpy as np
import pyarrow as pa

from assayflow.functions.segments import offsets_of


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, dtype=np.int64
) -> np.ndarray:
    """Reduce each segment to a single value. Empty segments yield 0."""
    is_nonempty = np.diff(offsets) > 0
    result = np.zeros((len(is_nonempty), *values.shape[1:]), dtype)
    result[is_nonempty] = ufunc.reduceat(
        values, offsets[:-1][is_nonempty], axis=0, dtype=dtype
    )
    return result


def to_arrow_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_arrow_lists(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array. Null lists are treated as empty."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(), offsets_of(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_arrow_binary(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from a byte buffer and offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_arrow_binary(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def factorize(values: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode the values, returning the integer codes and the distinct values."""
    encoded = (
        pa.array(values) if isinstance(values, np.ndarray) else values
    ).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary
