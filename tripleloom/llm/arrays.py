"""NumPy helpers for ragged arrays, stored as flat values plus row offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flat value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def split_by_weight(weights: np.ndarray, limit: int) -> np.ndarray:
    """Return offsets of chunks whose total weight, excluding the last item, is within ``limit``."""
    return np.append(
        find_runs(lengths_to_offsets(weights)[:-1] // limit)[0], len(weights)
    )


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to 64-bit values."""
    # The shifts and multipliers come from the SplitMix64 generator.
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def factorize(values: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode ``values``, returning dense integer codes and the unique values."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def distinct_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask that selects one occurrence of each distinct value."""
    codes, uniques = factorize(values)
    indices = np.arange(len(codes))
    index_by_code = np.empty(len(uniques), np.int64)
    index_by_code[codes] = indices
    return index_by_code[codes] == indices


def unpack_binary_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, which must not contain nulls."""
    binary_array = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary_array.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_list(texts: pa.Array) -> list:
    """Convert a string or binary array to a Python list, many times faster than ``to_pylist``."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of `unpack_binary_array`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def unpack_list_array(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the elements and offsets of a list array. Null lists are treated as empty."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def build_list_array(elements: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from elements and offsets. Inverse of `unpack_list_array`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(elements))
