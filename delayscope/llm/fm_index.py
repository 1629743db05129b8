"""A word-level FM-index: counts and finds phrases in a sequence of small integers."""

from __future__ import annotations

import numpy as np

#: Every position that is a multiple of this keeps its place in the text.
SAMPLE = 16


def suffix_order(symbols: np.ndarray, span: int = 1) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling.

    After each round suffixes are ordered by twice as many symbols, and only
    those that still tie are sorted again. Each item of ``symbols`` may stand for
    the next ``span`` symbols of the text.
    """
    n = len(symbols)
    rank = np.zeros(n + 1, np.int64)  # the end of the text sorts first
    order = np.argsort(symbols, kind="stable")
    pending, key = order, symbols[order].astype(np.int64)
    base = np.zeros(n, np.int64)  # where each pending group begins in the order
    while True:
        new = np.ones(len(pending), bool)
        new[1:] = (key[1:] != key[:-1]) | (base[1:] != base[:-1])
        heads = np.flatnonzero(new)
        sizes = np.diff(np.append(heads, len(pending)))
        group_start = np.zeros(len(heads), np.int64)
        # Groups of one old group follow each other in the places it holds.
        first_of_base = np.flatnonzero(np.append(True, base[heads][1:] != base[heads][:-1])) if len(heads) else heads
        group_start = base[heads] + heads - np.repeat(heads[first_of_base], np.diff(np.append(first_of_base, len(heads))))
        starts = np.repeat(group_start, sizes)
        order[starts + np.arange(len(pending)) - np.repeat(heads, sizes)] = pending
        rank[pending] = starts + 1
        tied = np.repeat(sizes > 1, sizes)
        pending, base = pending[tied], starts[tied]
        if not len(pending):
            return order
        key = rank[np.minimum(pending + span, n)]
        again = np.argsort(base * (n + 2) + key)
        pending, base, key = pending[again], base[again], key[again]
        span *= 2


class FmIndex:
    """Backward search by ranks over a wavelet matrix of the Burrows-Wheeler transform.

    ``symbols`` are positive integers; 0 marks a break that no phrase crosses.
    The text is closed by an own end mark, so every suffix has a place.
    """

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols.astype(np.int64) + 1, 0)
        self.size = len(text)
        order = suffix_order(text)
        self.last = text[order - 1]
        counts = np.bincount(text, minlength=2)
        self.first = np.concatenate([[0], np.cumsum(counts)])
        self.sampled = order % SAMPLE == 0
        self.place = order
        self.levels = []
        column = self.last
        for bit in reversed(range(max(1, int(text.max()).bit_length()))):
            ones = (column >> bit) & 1 == 1
            before = np.zeros(self.size + 1, np.int32)
            np.cumsum(ones, out=before[1:])
            zeros = self.size - int(before[-1])
            self.levels.append((bit, before, zeros))
            column = np.concatenate([column[~ones], column[ones]])
        # Only sampled positions are kept; the others are found by walking back.
        self.place = np.where(self.sampled, order, -1).astype(np.int32)

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol stands before each row of the transform."""
        start = np.zeros_like(row)
        for bit, before, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            up, low = before[row], before[start]
            row = np.where(one, zeros + up, row - up)
            start = np.where(one, zeros + low, start - low)
        return row - start

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows ``low .. high - 1`` that begin with each phrase; phrases end at the right edge of the matrix."""
        phrases = np.where(phrases + 1 < len(self.first) - 1, phrases + 1, -1)
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size, np.int64)
        for k in range(phrases.shape[1]):
            live = np.flatnonzero((lengths > k) & (high > low))
            symbol = phrases[live, -1 - k]
            known = symbol > 0
            high[live[~known]] = low[live[~known]]
            live, symbol = live[known], symbol[known]
            low[live] = self.first[symbol] + self.rank(symbol, low[live])
            high[live] = self.first[symbol] + self.rank(symbol, high[live])
        return low, np.maximum(high, low)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The text position of each row, by stepping back to a sampled one."""
        found = np.zeros(len(rows), np.int64)
        live, steps = np.arange(len(rows)), 0
        rows = rows.copy()
        while len(live):
            here = self.sampled[rows]
            found[live[here]] = self.place[rows[here]] + steps
            live, rows = live[~here], rows[~here]
            symbol = self.last[rows]
            rows = self.first[symbol] + self.rank(symbol, rows)
            steps += 1
        return found
