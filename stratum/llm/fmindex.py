"""An FM-index over a sequence of numbers: finds where patterns occur by backward search."""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in ascending order, by doubling the length that the ranks compare."""
    n, step = len(text), 1
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    while True:
        key = rank * (n + 1)
        key[: n - step] += rank[step:] + 1
        order = np.argsort(key, kind="stable")
        key = key[order]
        rank[order] = np.concatenate(([0], np.cumsum(key[1:] != key[:-1])))
        if rank[order[-1]] == n - 1:
            return order
        step *= 2


class FMIndex:
    """Counts and places of patterns in ``text``, whose numbers are 1 or more.

    A wavelet matrix over the last column of the sorted rotations answers how often a symbol stands before a row.  The
    positions of every ``every``-th suffix are kept; others are reached from them by steps towards the text's start.
    """

    def __init__(self, text: np.ndarray, every: int = 8):
        text = np.append(text, 0).astype(np.int64)
        order = suffix_order(text)
        self.last = text[order - 1]
        self.smaller = np.concatenate(([0], np.cumsum(np.bincount(text))))
        self.bits = max(1, int(text.max()).bit_length())
        self.levels, column = [], self.last
        for bit in range(self.bits - 1, -1, -1):
            ones = (column >> bit) & 1
            self.levels.append((np.concatenate(([0], np.cumsum(ones))), len(text) - int(ones.sum())))
            column = np.concatenate((column[ones == 0], column[ones == 1]))
        self.sampled = order % every == 0
        self.sample_rank = np.concatenate(([0], np.cumsum(self.sampled)))
        self.samples = order[self.sampled]

    def rank(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """How often each symbol stands in the last column above each row."""
        first = np.zeros_like(rows)
        for bit, (ones, zeros) in zip(range(self.bits - 1, -1, -1), self.levels):
            one = (symbols >> bit) & 1 == 1
            first = np.where(one, zeros + ones[first], first - ones[first])
            rows = np.where(one, zeros + ones[rows], rows - ones[rows])
        return rows - first

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The patterns that occur and the range of rows of each; shorter patterns stand at the right of their line."""
        which = np.flatnonzero(patterns[:, -1] < len(self.smaller) - 1)
        low, high = np.zeros(len(which), np.int64), np.full(len(which), len(self.last))
        for k in range(1, patterns.shape[1] + 1):
            symbols, on = patterns[which, -k], lengths[which] >= k
            known = on & (symbols < len(self.smaller) - 1)
            symbols = np.where(known, symbols, 0)
            start = self.smaller[symbols]
            low = np.where(on, start + self.rank(symbols, low), low)
            high = np.where(on, start + self.rank(symbols, high), high)
            alive = (low < high) & (known | ~on)
            which, low, high = which[alive], low[alive], high[alive]
        return which, low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The text positions of the suffixes in ``rows``."""
        out, steps, at = np.zeros_like(rows), 0, np.arange(len(rows))
        while len(at):
            found = self.sampled[rows]
            out[at[found]] = self.samples[self.sample_rank[rows[found]]] + steps
            at, rows = at[~found], rows[~found]
            symbols = self.last[rows]
            rows, steps = self.smaller[symbols] + self.rank(symbols, rows), steps + 1
        return out
