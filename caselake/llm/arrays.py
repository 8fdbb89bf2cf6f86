"""NumPy helpers for hashing and for ragged arrays stored as flat values and list lengths."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS, strict=True):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash ordered pairs. The values in `first` must already be hashed."""
    return mix64(first * GOLDEN_RATIO_64 + second.astype(np.uint64, copy=False))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that selects the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def occurrence_numbers(values: np.ndarray) -> np.ndarray:
    """Return the number of earlier occurrences of each element's value."""
    order = np.argsort(values, kind="stable")
    run_starts = np.flatnonzero(run_start_mask(values[order]))
    occurrences = np.empty(len(values), np.int64)
    occurrences[order] = concat_ranges(0, np.diff(run_starts, append=len(values)))
    return occurrences


class DistinctValues(NamedTuple):
    """Sorted distinct `values`, an input index of each (`examples`) and the inverse (`numbers`)."""

    values: np.ndarray
    examples: np.ndarray
    numbers: np.ndarray


def distinct(values: np.ndarray) -> DistinctValues:
    """Like `np.unique` with index and inverse, but much faster for unsigned 64-bit hashes."""
    order, sorted_values = sort_hashes(values)
    is_run_start = run_start_mask(sorted_values)
    inverse = np.empty(len(values), np.int32)
    inverse[order] = np.cumsum(is_run_start, dtype=np.int32) - 1
    starts = np.flatnonzero(is_run_start)
    return DistinctValues(
        sorted_values.take(starts), order.take(starts).astype(np.int32), inverse
    )


def sort_hashes(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort indices of unsigned 64-bit values, and the sorted values.

    `sort` is several times faster than `argsort`, so each index is packed into the low bits of its
    value. Values that differ only in those bits, which is rare for hashes, are reordered in a
    second pass.
    """
    if not len(values):
        return np.empty(0, np.int64), values
    index_mask = np.uint64((1 << len(values).bit_length()) - 1)
    packed = values - values.min()
    packed <<= np.uint64(64 - int(packed.max() | 1).bit_length())
    packed &= ~index_mask
    packed |= np.arange(len(values), dtype=np.uint32)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    sorted_values = values.take(order)
    if (sorted_values[1:] < sorted_values[:-1]).any():
        exact_order = np.argsort(sorted_values, kind="stable")
        return order.take(exact_order), sorted_values.take(exact_order)
    return order, sorted_values


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def from_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and lengths of Arrow lists, treating null lists as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(zero_copy_only=False), lengths


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def lists_to_matrix(lists: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Convert lists to matrix rows, zero-padded to `width` (by default, the longest list)."""
    values, lengths = from_list_array(lists)
    width = lengths.max(initial=0) if width is None else width
    matrix = np.zeros((len(lengths), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix
