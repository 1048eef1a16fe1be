"""An FM-index over a sequence of small integers: suffix order, wavelet-tree ranks, sampled positions."""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling."""
    n, step = len(symbols), 1
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    while True:
        after = np.zeros(n, np.int64)
        after[:-step] = rank[step:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(key[order[1:]] != key[order[:-1]])])
        rank[order] = new
        if new[-1] == n - 1:
            return order
        step *= 2


class FMIndex:
    """Finds phrases in a text of symbols >= 1; all phrases of a call are searched together.

    The text gets an end mark (0).  Ranks in its Burrows-Wheeler transform come from a wavelet tree stored level by
    level; every ``sample``-th text position is kept, and others are found by stepping back to one.
    """

    def __init__(self, text: np.ndarray, sample: int = 16):
        text = np.append(text, 0).astype(np.int64)
        order = suffix_order(text)
        self.last = text[order - 1]
        self.size, self.symbols = len(text), int(text.max()) + 1
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=self.symbols))])
        kept = order % sample == 0
        self.kept, self.kept_before, self.positions = kept, np.cumsum(kept) - 1, order[kept]
        self.levels: list[tuple[int, np.ndarray, int]] = []
        row = self.last
        for bit in reversed(range(max(1, int(self.symbols - 1).bit_length()))):
            ones = (row >> bit & 1).astype(bool)
            count = np.concatenate([[0], np.cumsum(ones)]).astype(np.int32)
            self.levels.append((bit, count, len(row) - int(count[-1])))
            row = np.concatenate([row[~ones], row[ones]])
        self.base = self._walk(np.arange(self.symbols), np.zeros(self.symbols, np.int64))

    def _walk(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        for bit, ones, zeros in self.levels:
            seen = ones[row]
            row = np.where(symbol >> bit & 1, zeros + seen, row - seen)
        return row

    def _step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """The first row of the suffixes ``symbol`` + (suffixes from ``row`` on)."""
        return self.before[symbol] + self._walk(symbol, row) - self.base[symbol]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``phrases`` (right-aligned, padded with -1 in front) that occur, and where: one pair for each place."""
        number = np.flatnonzero((phrases < self.symbols).all(1))
        low, high = np.zeros(len(number), np.int64), np.full(len(number), self.size)
        for column in reversed(range(phrases.shape[1])):
            symbol = phrases[number, column]
            on = symbol >= 0
            low[on], high[on] = self._step(symbol[on], low[on]), self._step(symbol[on], high[on])
            found = low < high
            number, low, high = number[found], low[found], high[found]
        count = high - low
        row = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        return np.repeat(number, count), self.locate(row)

    def locate(self, row: np.ndarray) -> np.ndarray:
        """The text position of each suffix, given by its row in sorted order."""
        row, steps = row.copy(), np.zeros(len(row), np.int64)
        away = np.flatnonzero(~self.kept[row])
        while len(away):
            row[away] = self._step(self.last[row[away]], row[away])
            steps[away] += 1
            away = away[~self.kept[row[away]]]
        return self.positions[self.kept_before[row]] + steps
