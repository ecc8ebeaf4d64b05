"""An FM-index (Ferragina and Manzini, 2000) over a sequence of word IDs, with vectorized multi-pattern search."""

import numpy as np

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    parent_row_indices,
    concat_ranges,
    run_start_mask,
)


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._ones_before[-1])

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).view(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        low_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - 1
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )


class WaveletTree:
    """A wavelet tree stored level by level, least significant bit first.

    The levels correspond to the passes of a radix sort, so a traversal from a position yields the number of smaller
    symbols plus the symbol's rank at that position.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << bit) != 0
            self._levels.append(BitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute the LF mapping for each position and symbol, defaulting to the symbol stored at that position."""
        for bit, level in enumerate(self._levels):
            is_set = level[positions] if symbols is None else symbols & (1 << bit) != 0
            ranks = level.rank(positions)
            positions = np.where(is_set, level.zeros + ranks, positions - ranks)
        return positions


class FmIndex:
    """An index over positive symbols.

    Stores only the Burrows-Wheeler transform and every ``sample_step``-th suffix position.
    """

    def __init__(self, symbols: np.ndarray, sample_step: int = 16):
        symbols = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(symbols)
        is_sampled = suffixes % sample_step == 0
        self._length = len(symbols)
        self._preceding = WaveletTree(symbols[suffixes - 1])
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def find(
        self, symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pattern index and text position of every occurrence of the patterns ``symbols[start:stop]``."""
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._length)
        active, depth = np.arange(len(starts)), 1
        while len(active):
            query_symbols = symbols[stops[active] - depth]
            low[active] = self._preceding.sorted_rank(low[active], query_symbols)
            high[active] = self._preceding.sorted_rank(high[active], query_symbols)
            active = active[
                (low[active] < high[active]) & (stops[active] - depth > starts[active])
            ]
            depth += 1
        return parent_row_indices(high - low), self._locate(
            concat_ranges(low, high - low)
        )

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by applying the LF mapping until each reaches a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._is_sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            rows = self._preceding.sorted_rank(rows[~is_sampled])
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only ties. ``symbols`` must end in a unique zero."""
    length = len(symbols)
    symbol_bits = max(int(symbols.max()).bit_length(), 8)
    prefix_length = 63 // symbol_bits
    padded = np.pad(symbols, (0, prefix_length))
    keys = np.zeros(length, np.int64)
    for offset in range(prefix_length):
        keys = keys << symbol_bits | padded[offset : offset + length]

    order = np.empty(length, np.int64)
    rank = np.empty(length, np.int64)
    slots = suffixes = np.arange(length)
    while len(slots):
        key_order = np.argsort(keys)
        order[slots] = suffixes = suffixes[key_order]
        is_run_start = run_start_mask(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(slots * is_run_start)
        tied = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = rank[suffixes] * length + rank[suffixes + prefix_length]
        prefix_length *= 2
    return order
