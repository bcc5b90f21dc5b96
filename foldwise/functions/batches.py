"""Conversions between Arrow columns and NumPy arrays, for code that runs on executors."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_numpy_vector(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a flat Arrow column to a 1-D NumPy array."""
    return column.to_numpy(zero_copy_only=False)


def to_numpy_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a 2-D NumPy array with one row per list."""
    return to_numpy_vector(pc.list_flatten(column)).reshape(len(column), -1)


def to_list_array(
    values: pa.Array,
    lengths: np.ndarray | list[int],
    null_mask: pa.BooleanArray | None = None,
) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), values, mask=null_mask)
