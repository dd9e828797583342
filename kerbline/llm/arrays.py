"""Array helpers for tasks. Ragged data is one flat array with ``offsets``, as in Arrow."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_BLOCK_SIZE = 1 << 15


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers, one to one."""
    mixed = values + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive parts of these lengths start, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """The number of its part for each element of consecutive parts of these lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all the ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    numbers = np.repeat(starts - offsets[:-1], lengths)
    numbers += np.arange(offsets[-1])
    return numbers


def count_by_segment(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set in each part."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """The positions of integers in rising order, with equal ones in the order given.

    Numbers sort several times faster than positions by key, so each key carries its position in its low
    bits. Keys that must give up bits for that are nearly sorted then, and a merge sort finishes them.
    """
    if not len(keys):
        return np.zeros(0, np.int64)
    packed = keys.astype(np.uint64)
    position_bits = len(keys).bit_length()
    packed -= packed[keys.argmin()]
    lost_bits = max(int(packed.max()).bit_length() + position_bits - 64, 0)
    packed >>= lost_bits
    packed <<= position_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= (1 << position_bits) - 1
    order = packed.view(np.int64)
    return order[np.argsort(keys[order], kind="stable")] if lost_bits else order


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Whether each element is the first, or differs in some key from the one before."""
    is_first = np.zeros(len(keys[0]), bool)
    is_first[:1] = True
    for key in keys:
        is_first[1:] |= key[1:] != key[:-1]
    return is_first


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal keys."""
    return np.append(np.flatnonzero(run_start_mask(*keys)), len(keys[0]))


def sliding_window_reduce(
    extreme: np.ufunc, values: np.ndarray, width: int
) -> np.ndarray:
    """The minimum or maximum of every ``width`` consecutive values, in logarithmically many passes."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = extreme(values[:-step], values[step:])
        covered += step
    return values


def compute_blockwise(
    compute: Callable[[slice], np.ndarray], count: int, dtype: type
) -> np.ndarray:
    """Fill an array slice by slice, so that the temporaries of ``compute`` stay in the CPU's cache."""
    values = np.empty(count, dtype)
    for first in range(0, count, _BLOCK_SIZE):
        block = slice(first, min(first + _BLOCK_SIZE, count))
        values[block] = compute(block)
    return values


def max_over_covering_windows(of_windows: np.ndarray, width: int) -> np.ndarray:
    """For each place, the greatest value among the windows that cover it, given by their starts."""
    return sliding_window_reduce(np.maximum, np.pad(of_windows, (width - 1, 0)), width)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of each part, without a copy."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in a column of lists, and the row of each."""
    return lists.flatten().to_numpy(), lengths_to_parent_indices(
        lists.value_lengths().fill_null(0).to_numpy()
    )
