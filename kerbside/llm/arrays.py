"""Vectorised NumPy and Arrow helpers shared by several operators' tasks."""

import numpy as np
import pyarrow as pa

# Fibonacci hashing multiplier (2^64 divided by the golden ratio). It is odd and spreads products evenly over 64 bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand integer ranges and concatenate them into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def duplicate_run_mask(first: np.ndarray) -> np.ndarray:
    """Convert a `run_starts` mask into a mask of all elements in runs of two or more."""
    return ~(first & np.roll(first, -1))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of integers, using a much faster plain sort when key and index pack into an int64."""
    index_bits = len(keys).bit_length()
    if (
        not len(keys)
        or keys.min() < 0
        or int(keys.max()).bit_length() + index_bits > 63
    ):
        return np.argsort(keys, kind="stable")
    packed = keys.astype(np.int64) << index_bits | np.arange(len(keys))
    packed.sort()
    return packed & (1 << index_bits) - 1


def dense_ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct integer keys and each element's zero-based dense rank."""
    order = stable_argsort(keys)
    sorted_keys = keys[order]
    is_run_start = run_starts(sorted_keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(is_run_start) - 1
    return sorted_keys[is_run_start], ranks


def distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left and right values of the sorted distinct integer pairs, and each input pair's dense rank."""
    left_values, left_ranks = dense_ranks(left)
    right_values, right_ranks = dense_ranks(right)
    right_bits = len(right_values).bit_length()
    packed_pairs, pair_ranks = dense_ranks(left_ranks << right_bits | right_ranks)
    return (
        left_values[packed_pairs >> right_bits],
        right_values[packed_pairs & (1 << right_bits) - 1],
        pair_ranks,
    )


def find_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search a sorted array, returning the indices of the matched queries and their positions in the array."""
    positions = np.searchsorted(sorted_values, queries)
    matched = (
        np.flatnonzero(sorted_values.take(positions, mode="clip") == queries)
        if len(sorted_values)
        else positions[:0]
    )
    return matched, positions[matched]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them sorted."""
    order = stable_argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > max_ends[:-1]
    return starts[is_span_start], max_ends[np.roll(is_span_start, -1)]


def make_list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from list lengths and flat values."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def flatten(lists: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list array into a NumPy array."""
    combined = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return combined.flatten().to_numpy(zero_copy_only=False)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
