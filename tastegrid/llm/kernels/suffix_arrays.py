"""Suffix arrays sorted up to the minimum match length, and minimizer-based sharding of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tastegrid.kernels.arrays import run_starts
from tastegrid.llm.kernels.words import sliding_byte_view, splitmix64

POSITION_BITS = 15
POSITIONS = np.arange(1 << POSITION_BITS, dtype=np.uint64)
MIN_DEPTH, MAX_DEPTH = 8, len(POSITIONS) // 2


@dataclass(frozen=True)
class SuffixArray:
    """Suffix positions in ``text``, sorted and deduplicated by their ``depth``-byte prefixes."""

    text: bytes
    positions: np.ndarray
    depth: int

    @staticmethod
    def build(text: bytes, positions: np.ndarray, depth: int) -> SuffixArray:
        """Sort the suffixes at ``positions``, keeping the earliest occurrence of each ``depth``-byte prefix."""
        presorted = positions[
            np.argsort(sliding_byte_view(text, ">u8")[positions].astype(np.uint64))
        ]
        ordered = presorted[
            np.argsort(sliding_byte_view(text, f"S{depth}")[presorted], kind="stable")
        ]
        starts = np.flatnonzero(
            np.append(
                len(ordered) > 0,
                ~_suffixes_match(text, ordered[:-1], ordered[1:], depth),
            )
        )
        return SuffixArray(text, np.minimum.reduceat(ordered, starts), depth)

    def without_matches_in(self, other: SuffixArray) -> SuffixArray:
        """Return the suffixes that have no match in ``other``, using a sort-merge anti-join."""
        text, ordered = other._interleave(self)
        self_rows = np.flatnonzero(ordered >= len(other.text))
        matched = (self_rows > 0) & _suffixes_match(
            text, ordered[self_rows - 1], ordered[self_rows], self.depth
        )
        return SuffixArray(self.text, self.positions[~matched], self.depth)

    def merge(self, other: SuffixArray) -> SuffixArray:
        """Merge two suffix arrays into one over the concatenated texts. They must have no matching suffixes."""
        return SuffixArray(*self._interleave(other), self.depth)

    def compacted(self) -> SuffixArray:
        """Return an equivalent array whose text retains only the bytes covered by the indexed prefixes."""
        n_started = np.cumsum(
            np.bincount(self.positions, minlength=len(self.text)), dtype=np.int32
        )
        is_covered = n_started > np.pad(n_started, (self.depth, 0))[: len(n_started)]
        text = np.frombuffer(self.text, np.uint8)[is_covered].tobytes()
        return SuffixArray(
            text, np.cumsum(is_covered, dtype=np.int32)[self.positions] - 1, self.depth
        )

    def _interleave(self, other: SuffixArray) -> tuple[bytes, np.ndarray]:
        """Return the concatenated text and sorted suffix positions. A stable sort of two runs is a linear merge."""
        text = self.text + other.text
        positions = np.concatenate([self.positions, other.positions + len(self.text)])
        return (
            text,
            positions[
                np.argsort(
                    sliding_byte_view(text, f"S{self.depth}")[positions], kind="stable"
                )
            ],
        )


def _suffixes_match(
    text: bytes, left: np.ndarray, right: np.ndarray, depth: int
) -> np.ndarray:
    """Return a mask of the suffix pairs whose ``depth``-byte prefixes are equal.

    Comparing the last eight bytes first rules out most pairs without a full comparison.
    """
    prefixes = sliding_byte_view(text, f"S{depth}")
    tails = sliding_byte_view(text, "<u8")[depth - 8 :]
    is_match = tails[left] == tails[right]
    candidates = np.flatnonzero(is_match)
    is_match[candidates] = prefixes[left[candidates]] == prefixes[right[candidates]]
    return is_match


def anchor_widths(depth: int) -> list[int]:
    """Return increasing anchor widths, from about a third of the window size up to the full window."""
    widths = [max(MIN_DEPTH, depth // 3)]
    while widths[-1] < depth:
        widths.append(depth - (depth - widths[-1]) // 5)
    return widths


def split_into_fragments(
    text: bytes, depth: int, anchor_width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group consecutive ``depth``-byte windows by routing key and return ``route, start, n_windows, periodic``.

    A window's routing key is its minimizer: the smallest hash of its ``anchor_width``-byte substrings.
    It depends only on the window's bytes, so equal windows have equal keys, and adjacent windows usually
    share one. Only a ``periodic`` run repeats that substring and can therefore contain duplicate windows.
    """
    runs = [
        (
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0, bool),
        )
    ]
    for offset in range(0, len(text) - depth + 1, len(POSITIONS) - depth + 1):
        hashes = splitmix64(
            sliding_byte_view(text[offset : offset + len(POSITIONS)], "<u8")
        )
        width = 8
        while step := min(width, anchor_width - width):
            hashes = (
                hashes[:-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * width)
                + hashes[step:]
            )
            width += step
        minimizers = _sliding_minimum(
            hashes >> POSITION_BITS << POSITION_BITS | POSITIONS[: len(hashes)],
            depth - width + 1,
        )
        minimizer_starts = run_starts(minimizers)
        routes = hashes[minimizers[minimizer_starts] & POSITIONS[-1]].view(np.int64)
        route_starts = run_starts(routes)
        starts = minimizer_starts[route_starts]
        ends = np.append(starts[1:], len(minimizers))
        runs.append(
            (
                routes[route_starts],
                starts + offset,
                ends - starts,
                minimizers[starts] != minimizers[ends - 1],
            )
        )
    return tuple(map(np.concatenate, zip(*runs)))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values
