"""Byte-pair merges of many words at once.

All words lie end to end in one array of symbols. Each pass finds every word's
lowest-ranked pair, applies it wherever it stands in that word, and ranks only
the pairs next to a change anew. Words without a ranked pair leave the array.
"""

from __future__ import annotations

import json

import numpy as np

NO_RANK = np.iinfo(np.int32).max
# Symbols below this have a dense table of ranks: low ids come from early, frequent merges.
DENSE = 2048


class MergeTable:
    """Merges of a vocabulary file (byte-level BPE in JSON), looked up for whole arrays of pairs."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab = spec["model"]["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        left = np.array([vocab[a] for a, _ in pairs], np.int64)
        right = np.array([vocab[b] for _, b in pairs], np.int64)
        suffix = spec["model"].get("end_of_word_suffix") or ""
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int32)
        order = np.argsort(left << 32 | right)
        self.keys, self.ranks = (left << 32 | right)[order], order.astype(np.int32)
        self.dense = np.full((DENSE, DENSE), NO_RANK, np.int32)
        low = (left < DENSE) & (right < DENSE)
        self.dense[left[low], right[low]] = np.flatnonzero(low)
        self.special = [t["content"] for t in spec["added_tokens"]]
        # Printable bytes stand for themselves in the vocabulary, the others for code points from 256.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = iter(range(256, 512))
        names = [chr(b if b in printable else next(others)) for b in range(256)]
        self.symbols = np.array([vocab[n] for n in names], np.int32)
        self.last_symbols = np.array([vocab[n + suffix] for n in names], np.int32)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        low = (left < DENSE) & (right < DENSE)
        out = self.dense[np.where(low, left, 0), np.where(low, right, 0)]
        rest = np.flatnonzero(~low)
        key = left[rest].astype(np.int64) << 32 | right[rest]
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        out[rest] = np.where(self.keys[at] == key, self.ranks[at], NO_RANK)
        return out


def merge_words(words: list[bytes], table: MergeTable) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words end to end, and how many each word has. Words are not empty."""
    size = np.fromiter(map(len, words), np.int64, len(words))
    data = np.frombuffer(b"".join(words), np.uint8)
    symbol = table.symbols[data]
    last = np.cumsum(size) - 1
    symbol[last] = table.last_symbols[data[last]]
    owner = np.repeat(np.arange(len(words)), size)
    rank = np.full(len(symbol), NO_RANK, np.int32)
    inner = np.flatnonzero(owner[:-1] == owner[1:])
    rank[inner] = table.rank(symbol[inner], symbol[inner + 1])
    done_symbols, done_owners = [], []
    while len(symbol):
        first = np.cumsum(size) - size
        lowest = np.minimum.reduceat(rank, first)
        if (lowest == NO_RANK).any():
            alive = np.repeat(lowest < NO_RANK, size)
            done_symbols.append(symbol[~alive])
            done_owners.append(owner[~alive])
            symbol, owner, rank = symbol[alive], owner[alive], rank[alive]
            size, lowest = size[lowest < NO_RANK], lowest[lowest < NO_RANK]
            if not len(symbol):
                break
        hit = rank == np.repeat(lowest, size)
        after = np.r_[False, hit[:-1]]
        if (hit & after).any():
            # In a run such as "aaa" neighbouring pairs overlap; every second one applies.
            place = np.arange(len(symbol))
            hit &= (place - np.maximum.accumulate(np.where(hit & ~after, place, 0))) % 2 == 0
            after = np.r_[False, hit[:-1]]
        symbol[hit] = table.merged[rank[hit]]
        size = size - np.add.reduceat(hit, np.cumsum(size) - size, dtype=np.int64)
        keep = ~after
        stale = (hit | np.r_[hit[1:], False])[keep]
        symbol, owner, rank = symbol[keep], owner[keep], rank[keep]
        at = np.flatnonzero(stale)
        rank[at] = NO_RANK
        at = at[at + 1 < len(symbol)]
        at = at[owner[at] == owner[at + 1]]
        rank[at] = table.rank(symbol[at], symbol[at + 1])
    owners = np.concatenate(done_owners) if done_owners else np.zeros(0, np.int64)
    symbols = np.concatenate(done_symbols) if done_symbols else np.zeros(0, np.int32)
    return symbols[np.argsort(owners, kind="stable")], np.bincount(owners, minlength=len(words))
