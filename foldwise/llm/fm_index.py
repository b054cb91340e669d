"""A compressed FM-index over word codes, searched for many texts at once."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Ranks of codes in a sequence: one packed bit row for each bit of a code, with running counts."""

    def __init__(self, codes: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (codes >> bit) & 1
            padded = np.zeros((len(codes) // 64 + 1) * 64, np.uint8)
            padded[: len(codes)] = ones
            packed = np.packbits(padded, bitorder="little").view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            zeros = len(codes) - int(before[-1])
            self.levels.append((bit, packed, before, zeros))
            codes = np.concatenate([codes[ones == 0], codes[ones == 1]])

    def ranges(self, codes: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each code: where its run begins in the last level, and lo and hi mapped into that level."""
        start = np.zeros_like(lo)
        for bit, packed, before, zeros in self.levels:
            one = ((codes >> bit) & 1).astype(bool)
            both = []
            for place in (start, lo, hi):
                word = place >> 6
                ones = before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)))
                both.append(np.where(one, zeros + ones, place - ones))
            start, lo, hi = both
        return start, lo, hi


class FMIndex:
    """FM-index of a code sequence, sorted to a fixed depth.

    Suffixes are ordered by their first `depth` codes only, which is all that
    searches for patterns of up to `depth` codes need.  Code 0 separates texts.
    """

    def __init__(self, codes: np.ndarray, depth: int):
        self.depth = depth
        shorter = _prefix_groups(codes, depth - 1)
        group = _extended(shorter, codes.astype(np.int64), depth - 1)
        self.rows = np.argsort(group, kind="stable")
        self.interval = group[self.rows]
        self.starts = _run_starts(self.interval)
        self.wider = np.append(_run_starts(shorter[self.rows]), len(codes))
        self.wider_of = np.searchsorted(self.wider, np.arange(len(codes)), side="right") - 1
        self.before = np.append(0, np.cumsum(np.bincount(codes)))
        self.tree = WaveletMatrix(codes[self.rows - 1], max(1, int(codes.max()).bit_length()))

    def matching_statistics(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each code of each text: how long a match begins there, up to `depth`, and its interval.

        The texts codes[start:end] are read from their ends, all side by side,
        and each step extends every match by one code to the left.  A match of
        full depth gives up its last code before the next step.  A match that
        cannot go on gives up its last code too and is searched again.
        Intervals number the different runs of `depth` codes; shorter matches
        have -1.
        """
        length, interval = np.zeros(len(codes), np.int64), np.full(len(codes), -1, np.int64)
        at, least = ends - 1, starts
        lo, hi = np.zeros(len(at), np.int64), np.full(len(at), len(self.rows))
        size = np.zeros(len(at), np.int64)
        while len(at):
            live = at >= least
            at, least, lo, hi, size = at[live], least[live], lo[live], hi[live], size[live]
            code = np.minimum(codes[at], len(self.before) - 2)
            begin, low, high = self.tree.ranges(code, lo, hi)
            lo, hi = self.before[code] + low - begin, self.before[code] + high - begin
            lost = (lo >= hi) | (code != codes[at])
            longer = np.where(lost, 0, size + 1)
            length[at] = np.maximum(length[at], longer)
            full = np.flatnonzero(longer == self.depth)
            interval[at[full]] = self.interval[lo[full]]
            wide = self.wider_of[lo[full]]
            lo[full], hi[full], longer[full] = self.wider[wide], self.wider[wide + 1], self.depth - 1
            lo[lost], hi[lost] = 0, len(self.rows)
            at = np.where(lost & (size > 0), at + size - 1, at - 1)
            size = longer
        return length, interval


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])


def _prefix_groups(codes: np.ndarray, depth: int) -> np.ndarray:
    """Dense order of each suffix by its first `depth` codes."""
    group, known = codes.astype(np.int64), 1
    while known < depth:
        step = min(known, depth - known)
        group, known = _extended(group, group, step), known + step
    return group


def _extended(group: np.ndarray, following: np.ndarray, step: int) -> np.ndarray:
    """Order by `group`, then by what `following` has `step` places on."""
    after = np.zeros_like(group)
    after[:-step] = following[step:] + 1
    return np.unique(group * (int(after.max()) + 1) + after, return_inverse=True)[1]
