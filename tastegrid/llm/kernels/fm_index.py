"""An FM-index (Ferragina and Manzini, 2000) over a sequence of symbols, with batched phrase search."""

import numpy as np

from tastegrid.kernels.arrays import run_starts, sizes_to_offsets


class BitVector:
    """A packed bit vector with prefix popcounts for constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = sizes_to_offsets(
            np.bitwise_count(self._words).astype(np.int64)
        )
        self.n_zeros = len(bits) - np.count_nonzero(bits)

    def get(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions >> 6] >> (positions & 63).view(np.uint64) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        mask = (1 << (positions & 63).view(np.uint64)) - 1
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & mask
        )


class WaveletTree:
    """A balanced wavelet tree with one bit vector per level, in which all left children precede the right ones."""

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = {}
        for bit in reversed(range(int(symbols.max()).bit_length())):
            goes_right = symbols & (1 << bit) != 0
            self._levels[bit] = BitVector(goes_right)
            symbols = np.concatenate(
                [symbols.compress(~goes_right), symbols.compress(goes_right)]
            )
        starts = run_starts(symbols)
        self._leaf_starts = np.zeros(symbols.max() + 1, np.int64)
        self._leaf_starts[symbols[starts]] = starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the given position. Every symbol must exist in the tree."""
        for bit, level in self._levels.items():
            positions = self._descend(level, positions, symbols >> bit & 1)
        return positions - self._leaf_starts[symbols]

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol and its rank at each position."""
        symbols = np.zeros(len(positions), np.int64)
        for level in self._levels.values():
            goes_right = level.get(positions)
            symbols = 2 * symbols + goes_right
            positions = self._descend(level, positions, goes_right)
        return symbols, positions - self._leaf_starts[symbols]

    @staticmethod
    def _descend(
        level: BitVector, positions: np.ndarray, goes_right: np.ndarray
    ) -> np.ndarray:
        n_ones = level.rank(positions)
        return np.where(goes_right, level.n_zeros + n_ones, positions - n_ones)


class FMIndex:
    """A Burrows-Wheeler transform stored in a wavelet tree, with a sampled suffix array.

    ``symbols`` must be positive. Every ``spacing``-th text position is sampled.
    """

    def __init__(self, symbols: np.ndarray, spacing: int = 8) -> None:
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = build_suffix_array(text)
        self._transform = WaveletTree(text[suffixes - 1])
        self._first_rows = sizes_to_offsets(np.bincount(text))
        is_sampled = suffixes % spacing == 0
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return the half-open range of rows that match each phrase ``symbols[start : start + size]``.

        Uses backward search. Symbols that do not occur in the text must be encoded as 0.
        """
        n_unknown = np.append(0, np.cumsum(symbols == 0))
        active = np.flatnonzero(n_unknown[starts + sizes] == n_unknown[starts])
        bounds = np.zeros((2, len(starts)), np.int64)
        bounds[1, active] = self._is_sampled.n_zeros + len(self._samples)
        for step in range(1, sizes.max(initial=0) + 1):
            active = active[
                (sizes[active] >= step) & (bounds[0, active] < bounds[1, active])
            ]
            next_symbols = symbols[starts[active] + sizes[active] - step]
            bounds[:, active] = self._first_rows[next_symbols] + self._transform.rank(
                next_symbols, bounds[:, active]
            )
        return bounds

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row by following the LF mapping to a sampled row."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        n_steps = 0
        while len(pending):
            is_sampled = self._is_sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + n_steps
            )
            symbols, ranks = self._transform.read(rows[~is_sampled])
            rows = self._first_rows[symbols] + ranks
            pending = pending[~is_sampled]
            n_steps = n_steps + 1
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only ties. ``text`` must end in a unique 0 sentinel."""
    n_bits = max(1, int(text.max()).bit_length())
    depth = min(63 // n_bits, len(text))
    keys = np.zeros(len(text), np.int64)
    for shift in range(depth):
        keys <<= n_bits
        keys[: len(text) - shift] |= text[shift:]

    suffixes = np.arange(len(text))
    rows = np.arange(len(text))
    ranks = np.empty(len(text), np.int64)
    while len(rows):
        order = np.argsort(keys)
        suffixes[rows] = sorted_suffixes = suffixes[rows][order]
        starts = run_starts(keys[order])
        n_tied = np.diff(starts, append=len(rows))
        ranks[sorted_suffixes] = np.repeat(rows[starts], n_tied)
        rows = rows[np.repeat(n_tied > 1, n_tied)]
        keys = ranks[suffixes[rows]] * len(text) + ranks[suffixes[rows] + depth]
        depth *= 2
    return suffixes
