"""Find benchmark passages in training documents, edited copies included.

Passages that share enough rare pairs of neighbouring words with a benchmark item
are aligned with it by Smith-Waterman over words. How many pairs an alignment of a
given score must share follows from the score, so no copy is missed. Items of a
few words count only where they stand exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.hashing import ODD, PUNCTUATION, hash_words, mix
from panelcast.llm.tables import DOCUMENT_COLUMNS, read_text_table

# Edited copies of shorter items can't be told from chance; those are found where they stand exactly.
MIN_EDITED_WORDS = 8
MATCH, MISMATCH, GAP = 2, -1, -1
# Share of a perfect alignment's score from which a passage counts as a copy.
COPY_AT = 0.6
# Benchmark items are sent to the executors in blocks of about this many.
ITEMS_AT_ONCE = 20_000
# Pairs of words that more items hold than this are common; they seed an item only where it needs them.
COMMON = 10
CHARS_AT_ONCE = 250_000


@dataclass
class Items:
    """A block of benchmark items: word hashes of each, which items each pair of words seeds, and short items."""

    ids: list[int]
    words: list[np.ndarray]
    pairs: np.ndarray
    # Pair i seeds the items owners[starts[i]:starts[i + 1]].
    starts: np.ndarray
    owners: np.ndarray
    # How many places of each item its common pairs, left out as seeds, take up.
    unseeded: np.ndarray
    # By number of words: the hash of all words, and the ids of the items.
    short: dict[int, dict[int, list[int]]]

    @staticmethod
    def build(rows: list[tuple[int, str]], copy_at: float) -> Items:
        ids, words, short = [], [], {}
        for item, text in rows:
            hashes, _ = hash_words([text.lower().encode()], PUNCTUATION)
            if len(hashes) >= MIN_EDITED_WORDS:
                ids.append(item)
                words.append(hashes)
            elif len(hashes):
                short.setdefault(len(hashes), {}).setdefault(int(_runs(hashes, len(hashes))[0]), []).append(item)
        held = [np.unique(_runs(w, 2), return_counts=True) for w in words]
        known, holders = np.unique(np.concatenate([np.zeros(0, np.uint64), *(h for h, _ in held)]), return_counts=True)
        # The commonest pairs go, up to half of the places that an alignment must share.
        unseeded = np.zeros(len(words), np.int64)
        for i, (pairs, places) in enumerate(held):
            many = holders[np.searchsorted(known, pairs)]
            order = np.argsort(-many, kind="stable")
            taken = np.cumsum(places[order])
            gone = (many[order] > COMMON) & (taken <= pairs_needed(len(words[i]), copy_at) // 2)
            unseeded[i] = taken[gone].max(initial=0)
            held[i] = np.sort(pairs[order[~gone]])
        owners = np.repeat(np.arange(len(words)), [len(h) for h in held])
        every = np.concatenate([np.zeros(0, np.uint64), *held])
        order = np.argsort(every, kind="stable")
        pairs, starts = np.unique(every[order], return_index=True)
        return Items(ids, words, pairs, np.r_[starts, len(every)], owners[order], unseeded, short)

    def exact(self, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int]]:
        """Text and id of every short item that stands in a text."""
        for length, found in self.short.items():
            known = np.array(sorted(found), np.uint64)
            at, run = _places(words, first, known, length)
            for text, k in np.unique(np.stack([_text_of(first, at), run]), axis=1).T.tolist():
                for item in found[int(known[k])]:
                    yield text, item

    def passages(self, words: np.ndarray, first: np.ndarray, copy_at: float) -> Iterator[tuple[int, int, int, int]]:
        """Text, item, start and end of the stretches of words that can hold a copy.

        With m of an item's n words matched and e words changed, added or left out, the
        score is 2m - e, and at least m - e - 1 matched pairs stay whole. A score of
        2n * copy_at thus needs (2 * copy_at - 1) * n - 1 pairs within n + 2n * (1 - copy_at) words,
        less those places whose pairs are too common to be seeds.
        """
        length = np.array([len(w) for w in self.words], np.int64)
        need = pairs_needed(length, copy_at) - self.unseeded
        span = length + np.floor(2 * (1 - copy_at) * length + 1e-9).astype(np.int64)
        at, pair = _places(words, first, self.pairs, 2)
        many = self.starts[pair + 1] - self.starts[pair]
        item = self.owners[np.arange(many.sum()) + np.repeat(self.starts[pair] - np.cumsum(many) + many, many)]
        at = np.repeat(at, many)
        key = _text_of(first, at) * len(self.words) + item
        order = np.argsort(key, kind="stable")
        key, at, item = key[order], at[order], item[order]
        last = np.arange(len(at)) + need[item] - 1
        inside = np.minimum(last, len(at) - 1)
        near = np.flatnonzero((last == inside) & (key[inside] == key) & (at[inside] + 2 - at <= span[item]))
        key, item, text = key[near], item[near], key[near] // max(1, len(self.words))
        low = np.maximum(first[text], at[last[near]] + 2 - span[item])
        high = np.minimum(first[text + 1], at[near] + span[item])
        # Stretches of one text and item that overlap become one.
        begin = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (low[1:] > high[:-1])][:len(key)])
        end = np.r_[begin[1:], len(key)][:len(begin)] - 1
        yield from zip(text[begin].tolist(), item[begin].tolist(), low[begin].tolist(), high[end].tolist())

    def score(self, item: int, passage: np.ndarray, copy_at: float) -> float:
        """The item's alignment with a passage, or 0 where too few of its words and pairs occur for a copy."""
        words = self.words[item]
        shared = np.isin(words, passage).sum() + np.isin(_runs(words, 2), _runs(passage, 2)).sum()
        return align(words, passage) if shared >= 2 * copy_at * len(words) - 1 - 1e-9 else 0.0


def pairs_needed(length: np.ndarray | int, copy_at: float) -> np.ndarray:
    """Pairs of neighbouring words that a copy shares at least with an item of ``length`` words."""
    return np.maximum(1, np.ceil((2 * copy_at - 1) * np.asarray(length) - 1 - 1e-9)).astype(np.int64)


def _runs(words: np.ndarray, length: int) -> np.ndarray:
    """One number for each run of ``length`` words."""
    count = max(0, len(words) - length + 1)
    out = words[:count]
    for k in range(1, length):
        out = out * ODD + words[k:k + count]
    return mix(out)


def _text_of(first: np.ndarray, at: np.ndarray) -> np.ndarray:
    return np.searchsorted(first, at, side="right") - 1


def _places(words: np.ndarray, first: np.ndarray, known: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the ``known`` runs (sorted) stand within one text, and which run it is."""
    runs = _runs(words, length)
    if not len(known) or not len(runs):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    run = np.minimum(np.searchsorted(known, runs), len(known) - 1)
    at = np.flatnonzero(known[run] == runs)
    at = at[at + length <= first[_text_of(first, at) + 1]]
    return at, run[at]


def _portions(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """A batch in parts of a bounded number of characters, or of one text."""
    part = batch.text.str.len().cumsum() // CHARS_AT_ONCE
    yield from (rows for _, rows in batch.groupby(part, sort=True))


def align(item: np.ndarray, passage: np.ndarray) -> float:
    """Smith-Waterman score over words, as a share of the item's score with itself."""
    steps = -GAP * np.arange(len(passage) + 1)
    row, best = np.zeros(len(passage) + 1), 0.0
    for word in item:
        new = np.maximum(row + GAP, 0.0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(passage == word, MATCH, MISMATCH))
        # A gap along the row: the best earlier cell less a cost for each step since.
        row = np.maximum.accumulate(new + steps) - steps
        best = max(best, row.max())
    return float(best) / (MATCH * len(item))


def copied_passages(docs: DataFrame, benchmark: DataFrame, copy_at: float = COPY_AT, short_items: bool = True) -> DataFrame:
    """``doc_id, item_id, score`` of every document that holds a copy of a benchmark item.

    ``score`` is 1 for a whole exact copy; the best passage counts. Items of fewer
    than ``MIN_EDITED_WORDS`` words are found as exact copies only, or not at all without
    ``short_items``. Null texts, texts
    without words, and repeated items beyond the first give no rows of their own.
    Documents are read whole. Every copy is found if ``copy_at`` is above 0.5625.
    """
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    blocks = max(1, math.ceil(items.count() / ITEMS_AT_ONCE))
    out = None
    for block in range(blocks):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        found = _copies_of(docs, Items.build([(r.item_id, r.text) for r in chosen.collect()], copy_at), copy_at, short_items)
        out = found if out is None else out.unionAll(found)
    return out.groupBy("doc_id", "item_id").agg(F.max("score").alias("score"))


def _copies_of(docs: DataFrame, items: Items, copy_at: float, short_items: bool) -> DataFrame:
    if not short_items:
        items.short.clear()
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = shared.value
        for batch in batches:
            rows = []
            for part in _portions(batch):
                ids = part.doc_id.tolist()
                words, count = hash_words([t.lower().encode() for t in part.text], PUNCTUATION)
                first = np.r_[0, np.cumsum(count)]
                rows += [(ids[text], item, 1.0) for text, item in block.exact(words, first)]
                for text, item, low, high in block.passages(words, first, copy_at):
                    score = block.score(item, words[low:high], copy_at)
                    if score >= copy_at:
                        rows.append((ids[text], block.ids[item], score))
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "score"])

    return docs.where("text is not null").select("doc_id", "text").mapInPandas(
        find, "doc_id long, item_id long, score double")


def benchmark_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the alignment's score."""
    return copied_passages(read_text_table(spark, data_dir, "documents"), read_text_table(spark, data_dir, "benchmark"))


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no copy of a benchmark item, unchanged.

    Items of fewer than ``MIN_EDITED_WORDS`` words cost no document its place, since their words also occur by chance.
    """
    copies = copied_passages(docs, read_text_table(spark, data_dir, "benchmark"), short_items=False)
    return docs.join(copies.select("doc_id").distinct(), "doc_id", "left_anti").select(DOCUMENT_COLUMNS)
