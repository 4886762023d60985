"""Full-text index over a series of integer symbols, searched backwards."""

from __future__ import annotations

import numpy as np

_SAMPLE = 8


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared length."""
    n = len(symbols)
    _, rank = np.unique(symbols, return_inverse=True)
    rank, step = rank.astype(np.int64), 1
    while True:
        after = np.zeros(n, np.int64)
        after[:max(0, n - step)] = rank[step:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        new = np.r_[0, np.cumsum(key[order][1:] != key[order][:-1])] if n else key
        rank[order] = new
        if not n or new[-1] == n - 1 or step >= n:
            return order
        step *= 2


class _Bits:
    """Bits with counts of ones before any position."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.r_[0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64)]

    def ones(self, at: np.ndarray) -> np.ndarray:
        low = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[at >> 6] + np.bitwise_count(self.words[at >> 6] & low)

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(np.int64)


class FMIndex:
    """Finds phrases in ``symbols`` (positive integers) without reading them again.

    The Burrows-Wheeler transform is kept as a wavelet tree, level by level, so
    the occurrences of a symbol before any row are counted in as many steps as
    symbols have bits.  Every eighth text position is kept; others are found by
    walking back to one that is.
    """

    def __init__(self, symbols: np.ndarray):
        text = np.r_[symbols.astype(np.int64), 0]
        order = suffix_array(text)
        last = text[order - 1]
        self.size, self.bits = len(text), max(1, int(text.max()).bit_length())
        self.first = np.r_[0, np.cumsum(np.bincount(text, minlength=(1 << self.bits) + 1))]
        self.kept = _Bits(order % _SAMPLE == 0)
        self.positions = order[order % _SAMPLE == 0]
        self.levels: list[tuple[_Bits, int]] = []
        for level in reversed(range(self.bits)):
            ones = (last >> level & 1).astype(bool)
            self.levels.append((_Bits(ones), int(np.count_nonzero(~ones))))
            last = np.r_[last[~ones], last[ones]]

    def _rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Occurrences of each symbol in the transform before each row."""
        start = np.zeros_like(row)
        for level, (bits, zeros) in zip(reversed(range(self.bits)), self.levels):
            one = (symbol >> level & 1).astype(bool)
            ones, before = bits.ones(row), bits.ones(start)
            row, start = np.where(one, zeros + ones, row - ones), np.where(one, zeros + before, start - before)
        return row - start

    def _symbol(self, row: np.ndarray) -> np.ndarray:
        found = np.zeros_like(row)
        for bits, zeros in self.levels:
            one, ones = bits.get(row), bits.ones(row)
            found, row = found * 2 + one, np.where(one == 1, zeros + ones, row - ones)
        return found

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row range (start, end) of the suffixes that begin with each phrase; one phrase per array row."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        for symbol in phrases.T[::-1]:
            known = np.minimum(symbol, (1 << self.bits) - 1)
            low, high = (self.first[known] + self._rank(known, x) for x in (low, high))
            high = np.where(symbol == known, high, low)
        return low, np.maximum(high, low)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, by their rows."""
        found, row, open_ = np.zeros(len(rows), np.int64), rows.copy(), np.arange(len(rows))
        for steps in range(_SAMPLE + 1):
            here = self.kept.get(row) == 1
            found[open_[here]] = self.positions[self.kept.ones(row[here])] + steps
            row, open_ = row[~here], open_[~here]
            if not len(row):
                break
            symbol = self._symbol(row)
            row = self.first[symbol] + self._rank(symbol, row)
        return found
