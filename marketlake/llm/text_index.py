"""A text index for vectorized lookups of repeated substrings within a single text."""

import numpy as np

from marketlake.llm.arrays import run_offsets

NOT_FOUND = 1 << 40


class WaveletTree:
    """Range successor queries over an array of distinct non-negative integers.

    Stored as a wavelet matrix: each level stably partitions the values by one bit, zeros first,
    and records the number of zeros before each position.
    """

    def __init__(self, values: np.ndarray):
        self._largest = int(values.max())
        self._zeros = []
        for bit in reversed(range(self._largest.bit_length())):
            is_zero = values & (1 << bit) == 0
            zero_counts = np.zeros(len(values) + 1, np.int32)
            np.cumsum(is_zero, dtype=np.int32, out=zero_counts[1:])
            self._zeros.append((bit, zero_counts))
            values = np.concatenate(
                [values.compress(is_zero), values.compress(~is_zero)]
            )

    def successor(
        self, start: np.ndarray, end: np.ndarray, bound: np.ndarray
    ) -> np.ndarray:
        """Return the smallest value >= `bound` in each `values[start:end]`, or `NOT_FOUND`."""
        rank = self._count_below(start, end, bound)
        found = (rank < end - start) & (bound <= self._largest)
        successors = np.full(len(bound), NOT_FOUND)
        successors[found] = self._select(start[found], end[found], rank[found])
        return successors

    def _count_below(
        self, start: np.ndarray, end: np.ndarray, bound: np.ndarray
    ) -> np.ndarray:
        n_below = np.zeros(len(bound), np.int64)
        for bit, zero_counts in self._zeros:
            is_one = bound & (1 << bit) != 0
            n_below += (zero_counts[end] - zero_counts[start]) * is_one
            start = _next_level_position(zero_counts, start, is_one)
            end = _next_level_position(zero_counts, end, is_one)
        return n_below

    def _select(
        self, start: np.ndarray, end: np.ndarray, rank: np.ndarray
    ) -> np.ndarray:
        value = np.zeros(len(rank), np.int64)
        for bit, zero_counts in self._zeros:
            n_zeros = zero_counts[end] - zero_counts[start]
            is_one = rank >= n_zeros
            rank = rank - n_zeros * is_one
            value = value + (1 << bit) * is_one
            start = _next_level_position(zero_counts, start, is_one)
            end = _next_level_position(zero_counts, end, is_one)
        return value


def _next_level_position(
    zero_counts: np.ndarray, position: np.ndarray, is_one: np.ndarray
) -> np.ndarray:
    """Map a position to the next level, in the zeros or ones partition according to `is_one`."""
    zeros_before = zero_counts[position]
    return np.where(is_one, zero_counts[-1] + position - zeros_before, zeros_before)


class TextIndex:
    """A suffix array over non-negative integer symbols, with a wavelet tree over that array.

    Suffixes are sorted by prefix doubling. Round k ranks each block of 2**k symbols by its first
    position in the suffix array. The ranks are retained for constant-time block comparisons.
    Together, the ranks and the tree use up to 8 log2(n) bytes per symbol for n symbols.
    """

    def __init__(self, symbols: np.ndarray):
        self.size = len(symbols)
        self._names, self._aligned_counts = [], []
        # Append a sentinel so that any block extending past the end of the text is unique.
        keys = np.append(symbols.astype(np.int64), -1)
        ranks = np.zeros(len(keys), np.int32)
        tied = np.arange(len(keys))
        positions = np.arange(len(keys))
        while True:
            order = keys.argsort()
            tied = tied[order]
            group_offsets = run_offsets(keys[order])
            sizes = np.diff(group_offsets)
            ranks = ranks.copy()
            ranks[tied] = np.repeat(positions[group_offsets[:-1]], sizes)
            counts = np.zeros(len(ranks), np.int32)
            counts[tied] = np.repeat(sizes, sizes)
            still_tied = np.flatnonzero(counts[tied] > 1)
            if not len(still_tied):
                break
            width = 1 << self.levels
            tied = tied[still_tied]
            positions = positions[still_tied]
            self._names.append(ranks)
            self._aligned_counts.append(counts[::width].copy())
            keys = ranks[tied].astype(np.int64) << 32 | ranks[tied + width]
        self.suffixes = np.empty(len(ranks), np.int32)
        self.suffixes[ranks] = np.arange(len(ranks))
        self._tree = WaveletTree(self.suffixes)

    @property
    def levels(self) -> int:
        """The smallest k for which every block of 2**k symbols is unique."""
        return len(self._names)

    def repeated_blocks(self, level: int) -> np.ndarray:
        """Return the offsets of aligned blocks of 2**level symbols that occur more than once."""
        return np.flatnonzero(self._aligned_counts[level] > 1) << level

    def next_occurrence(
        self, level: int, block_start: np.ndarray, min_position: np.ndarray
    ) -> np.ndarray:
        """Find each repeated block's first occurrence at or after `min_position`, or `NOT_FOUND`."""
        start = self._names[level][block_start]
        end = start + self._aligned_counts[level][block_start >> level]
        return self._tree.successor(start, end, min_position)

    def stretch(
        self, position: np.ndarray, period: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend `[position, position + period)` to a maximal periodic run; return its bounds."""
        start = position.copy()
        match_end = position.copy()
        for level, ranks in reversed(list(enumerate(self._names))):
            match_end += (ranks[match_end] == ranks[match_end + period]) << level
            candidate = np.maximum(start - (1 << level), 0)
            matches = (start >= 1 << level) & (
                ranks[candidate] == ranks[candidate + period]
            )
            start = np.where(matches, candidate, start)
        return start, match_end + period
