"""NumPy helpers for runs, ranges and hashing on flat arrays, and for conversion to and from Arrow."""

import numpy as np
import pyarrow as pa

# Odd multiplier shared by all polynomial hashes: 2**64 divided by the golden ratio.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with a bijective mixer in which every output bit depends on every input bit."""
    mixed = values.astype(np.uint64)
    for shift in (32, 29):
        mixed *= HASH_BASE
        mixed ^= mixed >> shift
    return mixed


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor. The first element is always true."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(run_start_mask(values))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the indices of each range ``[start, start + size)``, concatenated in order."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an Arrow string or binary array into its concatenated bytes and offsets."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, byte_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(byte_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` at the given byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an Arrow array of numeric lists into values and offsets. Null lists are treated as empty."""
    return lists.flatten().to_numpy(), sizes_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at the given offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_lists(lists: pa.Array, group_offsets: np.ndarray) -> pa.Array:
    """Concatenate consecutive lists into one list per group, as delimited by ``group_offsets``."""
    values, list_offsets = flatten_lists(lists)
    return to_list_array(values, list_offsets[group_offsets])


def pack_int32_lists(lists: pa.Array) -> pa.Array:
    """Pack each list into one binary value of little-endian 32-bit integers."""
    values, offsets = flatten_lists(lists)
    return to_binary_array(values.astype("<i4", copy=False), 4 * offsets)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.record_batch(fields).to_struct_array()
