"""A compressed full-text index over words, searched for many passages at once.

The text is kept only as its Burrows-Wheeler transform, in a wavelet tree with 16
children a node: one level for each four bits of a word's number. A level holds
one bitmap for each child with counts every 64 places, so the rank of a place takes two
lookups. The levels run from the lowest bits to the highest, as in a radix sort,
which makes the place after the last level the next place of a backward search.
"""

from __future__ import annotations

import numpy as np

FANOUT_BITS = 4
FANOUT = 1 << FANOUT_BITS


class WaveletTree:
    def __init__(self, symbols: np.ndarray) -> None:
        self.levels = []
        blocks = len(symbols) // 64 + 1
        for shift in range(0, max(1, int(symbols.max(initial=0)).bit_length()), FANOUT_BITS):
            child = ((symbols >> shift) & (FANOUT - 1)).astype(np.uint8)
            padded = np.full(blocks * 64, FANOUT, np.uint8)
            padded[:len(child)] = child
            bits = np.concatenate([np.packbits(padded == c, bitorder="little").view(np.uint64) for c in range(FANOUT)])
            # Running counts over all children in turn: each child's places follow those of the one before.
            counts = np.cumsum(np.bitwise_count(bits), dtype=np.int64)
            self.levels.append((shift, blocks, bits, np.r_[0, counts[:-1]]))
            symbols = symbols[np.argsort(child, kind="stable")]

    def step(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Where rows before ``place`` end that start with ``symbol``, put before what they start with now."""
        for shift, blocks, bits, counts in self.levels:
            at = ((symbol >> shift) & (FANOUT - 1)) * blocks + (place >> 6)
            below = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
            place = counts[at] + np.bitwise_count(bits[at] & below)
        return place


class FMIndex:
    """Index of a text of word numbers for searches of up to ``depth`` words."""

    def __init__(self, text: np.ndarray, depth: int) -> None:
        # Rows are ordered by their first ``depth`` words: known lengths double, the last two may overlap.
        order, rank, known = None, text.astype(np.int64), 1
        while order is None or known < depth:
            ahead = min(known, depth - known) if known < depth else 0
            key = rank * (int(rank.max(initial=0)) + 1) + np.roll(rank, -ahead)
            order = np.argsort(key)
            ordered = key[order]
            rank = np.empty_like(rank)
            rank[order] = np.cumsum(np.r_[False, ordered[1:] != ordered[:-1]])
            known += ahead
        self.size = len(text)
        self.tree = WaveletTree(text[order - 1])

    def matching_statistics(self, text: np.ndarray, ends: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """For each end place in ``text``: how many words up to there, at most ``depth``, the index holds twice.

        Also the first row of the match, which names it among matches of one length.
        """
        length = np.zeros(len(ends), np.int64)
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), self.size)
        going, row = np.arange(len(ends)), np.zeros(len(ends), np.int64)
        for back in range(depth):
            word = text[ends[going] - back]
            low, high = self.tree.step(word, low), self.tree.step(word, high)
            more = high - low > 1
            going, low, high = going[more], low[more], high[more]
            length[going], row[going] = back + 1, low
        return length, row
