"""An FM-index over sequences of word numbers, searched for many phrases at once.

The index holds the Burrows-Wheeler transform of a text in a wavelet matrix,
whose ranks drive the backward search, and the positions of every few rows,
from which all others are found by stepping back through the text. All
phrases advance together, one word a step, in NumPy.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 8


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared length."""
    n = len(text)
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    step = 1
    while True:
        nxt = np.zeros(n, np.int64)
        nxt[: n - step] = rank[step:] + 1
        pair = rank * (n + 1) + nxt
        order = np.argsort(pair, kind="stable")
        changes = np.diff(pair[order]) != 0
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(changes)])
        step *= 2
        if step >= n or changes.all():
            return order


class WaveletMatrix:
    """Rank of any symbol below any row, one bit level at a time."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = ((symbols >> bit) & 1).astype(bool)
            before = np.concatenate([[0], np.cumsum(ones, dtype=np.int32)]).astype(np.int32)
            self.levels.append((bit, before, len(symbols) - int(before[-1])))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often ``symbol`` stands in the rows before ``row``."""
        at, start = row, np.zeros_like(row)
        for bit, before, zeros in self.levels:
            one = ((symbol >> bit) & 1).astype(bool)
            at = np.where(one, zeros + before[at], at - before[at])
            start = np.where(one, zeros + before[start], start - before[start])
        return at - start


class FMIndex:
    """Finds phrases in ``segments``: word numbers from 1 on, with a 0 after each segment."""

    def __init__(self, segments: np.ndarray, n_symbols: int):
        ends = segments == 0
        # Ends differ from each other and sort before all words: no match or comparison crosses one.
        distinct = np.where(ends, np.cumsum(ends) - 1, segments.astype(np.int64) + ends.sum())
        order = suffix_order(distinct)
        self.bwt = segments[order - 1].astype(np.int64)
        self.ranks = WaveletMatrix(self.bwt, max(1, int(n_symbols).bit_length()))
        counts = np.bincount(segments, minlength=n_symbols + 2)
        self.before = np.concatenate([[0], np.cumsum(counts)])
        starts = np.concatenate([[True], ends[:-1]])
        sampled = starts | (np.arange(len(segments)) % SAMPLE == 0)
        self.known = np.where(sampled[order], order, -1)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row ranges [low, high) of all phrases; ``phrases`` holds each one right-aligned."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.bwt), np.int64)
        width = phrases.shape[1]
        for back in range(width):
            alive = np.flatnonzero((back < lengths) & (low < high))
            if not len(alive):
                break
            word = phrases[alive, width - 1 - back]
            low[alive] = self.before[word] + self.ranks.rank(word, low[alive])
            high[alive] = self.before[word] + self.ranks.rank(word, high[alive])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of rows: step back to the nearest known position, then count forward."""
        found, steps, at = np.full(len(rows), -1, np.int64), 0, rows.copy()
        left = np.arange(len(rows))
        while len(left):
            known = self.known[at]
            done = known >= 0
            found[left[done]] = known[done] + steps
            left, at = left[~done], at[~done]
            word = self.bwt[at]
            at = self.before[word] + self.ranks.rank(word, at)
            steps += 1
        return found
