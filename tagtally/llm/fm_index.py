"""FM-index over a run of word numbers: counts and locates phrases by backward search.

Number 0 stands for every word that no phrase holds and for the end of a text.
Each 0 counts as a letter of its own, in text order, so no phrase reaches
across one.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 32


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order, by prefix doubling among suffixes that still tie."""
    size = len(symbols)
    starts = np.r_[0, np.cumsum(np.bincount(symbols))]
    zero = symbols == 0
    rank = starts[symbols]
    rank[zero] = np.arange(starts[1] if len(starts) > 1 else 0)
    tied = np.flatnonzero(~zero)
    reach = 1
    while len(tied):
        after = np.minimum(tied + reach, size - 1)  # the last symbol is a 0, so a tie never runs past it
        key = rank[tied] * size + rank[after]
        order = np.argsort(key)
        tied, key = tied[order], key[order]
        old = rank[tied]
        place = np.arange(len(tied))
        opens = np.r_[True, old[1:] != old[:-1]]
        parts = np.r_[True, key[1:] != key[:-1]]
        group = np.maximum.accumulate(np.where(opens, place, 0))
        first = np.maximum.accumulate(np.where(parts, place, 0))
        rank[tied] = old + first - group
        tied = tied[~(parts & np.r_[parts[1:], True])]
        reach *= 2
    order = np.empty(size, np.int64)
    order[rank] = np.arange(size)
    return order


class FmIndex:
    """Index of ``symbols``, an array of numbers from 0 that ends in a 0."""

    def __init__(self, symbols: np.ndarray):
        order = suffix_array(symbols)
        self.before = symbols[order - 1]  # the last symbol, a 0, stands before the first suffix
        self.starts = np.r_[0, np.cumsum(np.bincount(symbols))]
        # A walk back can't pass a 0, so the suffixes behind one are sampled too.
        self.sampled = (order % SAMPLE_EVERY == 0) | (self.before == 0)
        self.sample_rank = np.cumsum(self.sampled) - 1
        self.samples = order[self.sampled]
        # Wavelet matrix: for each bit, from the highest, the number of ones before every place.
        self.levels = []
        rest = self.before
        for shift in range(int(symbols.max(initial=0)).bit_length() - 1, -1, -1):
            one = (rest >> shift & 1).astype(bool)
            self.levels.append((shift, np.r_[0, np.cumsum(one, dtype=np.int32)], len(rest) - int(one.sum())))
            rest = np.concatenate([rest[~one], rest[one]])

    def step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Row of the first suffix that has ``symbol`` before a suffix at ``row`` or later."""
        low = np.zeros_like(row)
        at = row
        for shift, ones, zeros in self.levels:
            one = (symbol >> shift & 1).astype(bool)
            low = np.where(one, zeros + ones[low], low - ones[low])
            at = np.where(one, zeros + ones[at], at - ones[at])
        return self.starts[symbol] + at - low

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence of phrases of one length (rows, without 0): phrase number and position."""
        number = np.flatnonzero((phrases < len(self.starts) - 1).all(1))
        low, high = np.zeros(len(number), np.int64), np.full(len(number), len(self.before), np.int64)
        for column in range(phrases.shape[1] - 1, -1, -1):
            symbol = phrases[number, column]
            low, high = self.step(symbol, low), self.step(symbol, high)
            there = high > low
            number, low, high = number[there], low[there], high[there]
        count = high - low
        rows = np.repeat(high - np.cumsum(count), count) + np.arange(count.sum())
        return np.repeat(number, count), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, by walking back to the nearest sampled one."""
        position = np.empty(len(rows), np.int64)
        walking, steps = np.arange(len(rows)), 0
        while len(walking):
            there = self.sampled[rows]
            position[walking[there]] = self.samples[self.sample_rank[rows[there]]] + steps
            walking, rows = walking[~there], rows[~there]
            rows = self.step(self.before[rows], rows)
            steps += 1
        return position
