"""Helpers for ragged data stored as flat NumPy arrays, for code that runs on executors.

Segment `i` of a flat array is `values[offsets[i] : offsets[i + 1]]`.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike

from foldwise.functions.batches import to_numpy_vector


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    """Return the offsets of consecutive segments with the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to 0."""
    is_nonempty = offsets[1:] > offsets[:-1]
    nonempty_sums = np.add.reduceat(values, offsets[:-1][is_nonempty], axis=0)
    sums = np.zeros((len(is_nonempty), *values.shape[1:]), nonempty_sums.dtype)
    sums[is_nonempty] = nonempty_sums
    return sums


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a list column. Null lists are treated as empty."""
    return to_numpy_vector(pc.list_flatten(lists)), lengths_to_offsets(
        to_numpy_vector(pc.list_value_length(lists).fill_null(0))
    )


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string column. Null strings are treated as empty."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    if not len(strings):
        return np.empty(0, np.uint8), lengths_to_offsets([])
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(utf8_bytes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow string array from UTF-8 bytes and offsets."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(utf8_bytes)
    )


def is_continuation_byte(utf8_bytes: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the UTF-8 continuation bytes."""
    return utf8_bytes & 0xC0 == 0x80


def decode_code_points(utf8_bytes: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into Unicode code points."""
    return np.frombuffer(utf8_bytes.tobytes().decode().encode("utf-32-le"), np.uint32)


def lookup_indices(values: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return the index of each value in `vocabulary`, or -1 if it is not found."""
    return to_numpy_vector(
        pc.index_in(values, vocabulary.cast(values.type)).fill_null(-1)
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uniformly distributed 64-bit values with the SplitMix64 finaliser."""
    values = values.astype(np.uint64)
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def hash_to_buckets(strings: pa.Array, n_buckets: int) -> np.ndarray:
    """Hash each string to a bucket, deterministically across machines."""
    utf8_bytes, offsets = flatten_strings(strings)
    positions = np.arange(len(utf8_bytes)) - np.repeat(offsets[:-1], np.diff(offsets))
    return (
        segment_sums(splitmix64(positions << 8 | utf8_bytes), offsets) % n_buckets
    ).astype(np.int64)
