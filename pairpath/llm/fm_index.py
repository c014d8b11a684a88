"""An FM-index over a sequence of word numbers, searched for many phrases at once.

The index holds the sequence's Burrows-Wheeler transform in a wavelet tree and every
16th suffix position. A phrase is found from its last word to its first, each step
narrowing an interval of suffixes by two rank queries; an occurrence's position follows by
stepping back to the next sampled suffix. All phrases take each step together.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 16


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Positions of the suffixes of ``text`` in sorted order; its last entry must be 0, the only 0.

    Ranks double the compared length each round, and only suffixes that are still tied
    take part in the next one.
    """
    n = len(text)
    width = max(int(text.max()).bit_length(), 1)
    compared = max(1, 62 // width)
    key = np.zeros(n, np.int64)
    for i in range(compared):
        key <<= width
        key[:max(n - i, 0)] |= text[i:]
    order = np.argsort(key, kind="stable")
    new = np.concatenate([[True], key[order][1:] != key[order][:-1]])
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    tied = order[~(new & np.append(new[1:], True))]
    while len(tied):
        after = tied + compared
        key = rank[tied] * (n + 1) + np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        sort = np.argsort(key, kind="stable")
        tied, key = tied[sort], key[sort]
        group, at = rank[tied], np.arange(len(tied))
        head = np.concatenate([[True], group[1:] != group[:-1]])
        new = np.concatenate([[True], key[1:] != key[:-1]])
        first = lambda starts: np.maximum.accumulate(np.where(starts, at, 0))
        rank[tied] = group + first(new) - first(head)
        tied = tied[~(new & np.append(new[1:], True))]
        compared *= 2
    order = np.empty(n, np.int64)
    order[rank] = np.arange(n)
    return order


class _Bits:
    """A bit vector with constant-time counts of the ones before a position."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])
        self.zeros = len(bits) - int(self.before[-1])

    def ones(self, i: np.ndarray) -> np.ndarray:
        word = i >> 6
        below = (np.uint64(1) << (i & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)

    def get(self, i: np.ndarray) -> np.ndarray:
        return (self.words[i >> 6] >> (i & 63).astype(np.uint64)) & np.uint64(1)


class FMIndex:
    """Counts and locates phrases in ``text``, an array of numbers from 1 up."""

    def __init__(self, text: np.ndarray):
        text = np.append(text, 0).astype(np.int64)
        order = suffix_order(text)
        bwt = text[order - 1]
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.levels: list[tuple[int, _Bits]] = []
        for shift in range(max(int(text.max()).bit_length(), 1) - 1, -1, -1):
            bits = (bwt >> shift) & 1
            self.levels.append((shift, _Bits(bits)))
            bwt = np.concatenate([bwt[bits == 0], bwt[bits == 1]])
        # Where each number's run begins below the last level; ranks count from there.
        self.runs = np.searchsorted(self._mirrored(bwt), self._mirrored(np.arange(len(self.starts) - 1)))
        sampled = (order % SAMPLE == 0).astype(np.uint8)
        self.sampled, self.samples = _Bits(sampled), order[sampled == 1]
        self.size = len(text)

    def _mirrored(self, symbols: np.ndarray) -> np.ndarray:
        """Numbers with their bits in reverse, the order in which the levels leave them."""
        out = np.zeros_like(symbols)
        for shift, _ in self.levels:
            out |= ((symbols >> shift) & 1) << (len(self.levels) - 1 - shift)
        return out

    def _before(self, symbol: np.ndarray, i: np.ndarray) -> np.ndarray:
        """First suffix that begins with ``symbol`` followed by a suffix from ``i`` on."""
        for shift, bits in self.levels:
            one = bits.ones(i)
            i = np.where((symbol >> shift) & 1, bits.zeros + one, i - one)
        return self.starts[symbol] + i - self.runs[symbol]

    def _back(self, i: np.ndarray) -> np.ndarray:
        """The suffix that begins one position earlier than suffix ``i``."""
        symbol = np.zeros_like(i)
        for shift, bits in self.levels:
            bit, one = bits.get(i).astype(np.int64), bits.ones(i)
            symbol |= bit << shift
            i = np.where(bit, bits.zeros + one, i - one)
        return self.starts[symbol] + i - self.runs[symbol]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence of the phrases (one per row, of equal length): row and position."""
        at = np.flatnonzero((phrases < len(self.starts) - 1).all(axis=1))
        low, high = np.zeros(len(at), np.int64), np.full(len(at), self.size)
        for column in range(phrases.shape[1] - 1, -1, -1):
            symbol = phrases[at, column]
            low, high = self._before(symbol, low), self._before(symbol, high)
            found = low < high
            at, low, high = at[found], low[found], high[found]
        counts = high - low
        rows = np.repeat(at, counts)
        suffix = np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)
        position, steps, walking = np.zeros(len(suffix), np.int64), 0, np.arange(len(suffix))
        while len(walking):
            here = self.sampled.get(suffix).astype(bool)
            position[walking[here]] = self.samples[self.sampled.ones(suffix[here])] + steps
            walking, suffix, steps = walking[~here], self._back(suffix[~here]), steps + 1
        return rows, position
