"""NumPy and Arrow array utilities shared by the tasks of several operators."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def hash_to_bucket(hashes: np.ndarray, num_buckets: int | np.ndarray) -> np.ndarray:
    """Map 64-bit hashes uniformly onto `range(num_buckets)`, preserving their order."""
    return ((hashes >> 32) * np.uint64(num_buckets) >> 32).view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments with these lengths, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor. The first element is always true."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def run_offsets(is_run_start: np.ndarray) -> np.ndarray:
    """Return the start offsets of the runs marked by `is_run_start`, followed by the final end offset."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def encode_big_endian(values: np.ndarray, width: int) -> np.ndarray:
    """Encode unsigned integers as rows of `width` big-endian bytes, preserving their sort order."""
    return np.ascontiguousarray(
        values.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - width :]
    )


def decode_big_endian(rows: np.ndarray) -> np.ndarray:
    """Decode rows of big-endian bytes to unsigned integers. This is the inverse of `encode_big_endian`."""
    num_rows, width = rows.shape
    padded = np.concatenate((rows.ravel(), np.zeros(8, np.uint8)))
    return np.ndarray(num_rows, ">u8", padded, strides=(width,)) >> np.uint64(
        64 - 8 * width
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each slice of `values` into one binary element, so Spark moves one row instead of thousands."""
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    buffers = [
        None,
        pa.py_buffer(np.asarray(offsets, np.int64) * row_bytes),
        pa.py_buffer(values.ravel()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary_array(
    array: pa.Array | pa.ChunkedArray, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values and element offsets of a binary or string array. Nulls are treated as empty."""
    array = array.cast(pa.large_binary())
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    if array.null_count:
        array = array.fill_null(b"")
    if not len(array):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(array) + 1, 8 * array.offset)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize
