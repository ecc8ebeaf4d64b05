"""Hashing and ragged-array helpers for the numpy code inside tasks.

A ragged array is flat values with ``bounds``: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    values = (values ^ (values >> 30)) * MULTIPLIERS[0]
    values ^= values >> 27
    values *= MULTIPLIERS[1]
    values ^= values >> 31
    return values


class RangeHasher:
    """Gives any range of a sequence of hashes a 64-bit hash of its content, in constant time."""

    def __init__(self, hashes: np.ndarray, base: np.uint64 = GOLDEN_RATIO_64):
        powers = np.cumprod(np.full(len(hashes) + 1, base))
        self._inverse_powers = np.cumprod(
            np.full(len(hashes) + 1, np.uint64(pow(int(base), -1, 1 << 64)))
        )
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * powers[:-1], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mix64(
            (self._sums[stops] - self._sums[starts]) * self._inverse_powers[starts]
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The bounds of rows with these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_row_indices(lengths: np.ndarray) -> np.ndarray:
    """For each flat value, the number of its row."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start, start + 1, ...`` of these lengths, one after another."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Marks each place where one of the keys differs from its value at the place before."""
    marks = np.ones(len(keys[0]), bool)
    marks[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return marks


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each row along the first axis; zero for an empty row."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    filled = bounds[1:] > bounds[:-1]
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled])
    return sums


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def flatten_list_array(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """The row number and the value of every element. A null list is empty."""
    return (
        parent_row_indices(pc.list_value_length(lists).fill_null(0).to_numpy()),
        lists.flatten(),
    )
