"""Restore words disguised by look-alike characters, spacing and repetition.

A disguised token is read as a noisy copy of plain letters. Every character can
stand for one or more letters, repeat the letter before it, be filler or part two
words; the best path through these choices under a character trigram model gives
the words.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LETTERS = "abcdefghijklmnopqrstuvwxyz"
# Letters that a character may stand for.
LOOK_ALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
               "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "£": "l", "(": "c", "*": LETTERS}
FILLER = set(" .-_~'`^,|+")
# Symbols of the model: 0 is a word's edge, 1-26 are a-z, 27 is any other letter.
SYMBOLS = 28
# Costs, as negative log-probabilities, of a look-alike, a wildcard, a dropped filler and a dropped repeat.
LOOK_ALIKE, WILDCARD, DROPPED, REPEATED = 1.0, 2.0, 0.5, 0.7

# Single characters standing apart, four or more: "i d i o t".
SPACED = re.compile(r"(?: \S){4,}(?=\s)")
EDGE = re.compile(r"^[^\w@$!*]+|(?<![^\w$!*])[^\w$!*]+$|([^\w\s])\1{2,}$|!+$")
REPEATS = re.compile(r"(.)\1\1")
DOUBLED = re.compile(r"(.)\1")
# More than three of a character say no more than three; each * can stand for a letter of its own.
LONG_REPEATS = re.compile(r"([^*])\1{3,}")
# A longer mask hides no word that could be told, and a longer line of marks says no more than one of eight.
LONG_MARKS = re.compile(r"([^\w\s])\1{8,}")
# Amounts, dates and times, or digits standing apart.
NUMBER = re.compile(r"[+-]?[$€£]?\d+(?:[.,:/'-]\d+)*[$€£%]?|(?:\s*\d)+")


def symbol(ch: str) -> int:
    return LETTERS.find(ch) + 1 or 27


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """How often each run of letters stands in all the texts: ``word, n``."""
    words = F.explode(F.split(F.lower(F.col(text_col)), r"[^\p{L}]+")).alias("word")
    return docs.select(words).where("word != ''").groupBy("word").agg(F.count("*").alias("n"))


def trigram_costs(words: DataFrame) -> np.ndarray:
    """Cost of each symbol after the two before it, as an array of ``SYMBOLS`` cubed.

    The counts cover every word; only the sums of at most ``SYMBOLS`` cubed
    trigrams reach the driver. Unseen trigrams fall back on shorter contexts.
    """
    # Letters become one character per symbol, so that a trigram is a substring.
    plain = F.regexp_replace("word", "[^a-z]", "~")
    padded = F.concat(F.lit("^^"), plain, F.lit("^"))
    places = F.sequence(F.lit(1), F.length(plain) + 1)
    grams = words.select(F.explode(F.transform(places, lambda i: F.substr(padded, i, F.lit(3)))).alias("gram"), "n")
    counts = np.zeros((SYMBOLS,) * 3)
    for row in grams.groupBy("gram").agg(F.sum("n").alias("n")).collect():
        counts[tuple(0 if c == "^" else symbol(c) for c in row.gram)] += row.n
    one = counts.sum((0, 1)) + 1.0
    one /= one.sum()
    two = counts.sum(0)
    two = (two + 5 * one) / (two.sum(1, keepdims=True) + 5)
    three = (counts + 5 * two) / (counts.sum(2, keepdims=True) + 5)
    return -np.log(three)


def decode(token: str, costs: list[list[list[float]]]) -> str:
    """The likeliest words behind a token, with blanks between them, by Viterbi search over the last two symbols."""
    # A path is its cost and its letters, each linked to those before it, so long tokens take time in proportion.
    paths: dict[tuple[int, int, str], tuple[float, tuple]] = {(0, 0, ""): (0.0, ())}
    for ch in LONG_REPEATS.sub(r"\1\1\1", token):
        choices = [(ch, 0.0)] if ch.isalpha() else []
        likes = LOOK_ALIKES.get(ch, "")
        choices += [(c, WILDCARD if len(likes) > 2 else LOOK_ALIKE) for c in likes]
        filler = ch in FILLER or not choices
        nexts: dict[tuple[int, int, str], tuple[float, tuple]] = {}

        def offer(state: tuple[int, int, str], cost: float, before: tuple, letter: str) -> None:
            if state not in nexts or cost < nexts[state][0]:
                nexts[state] = (cost, (before, letter) if letter else before)

        for (a, b, last), (cost, word) in paths.items():
            for c, extra in choices:
                s = symbol(c)
                offer((b, s, c), cost + extra + costs[a][b][s], word, c)
                if c == last:
                    offer((a, b, last), cost + REPEATED, word, "")
            if filler or ch == "*":
                offer((a, b, last), cost + (WILDCARD if ch == "*" else DROPPED), word, "")
            if filler and b:
                offer((0, 0, ""), cost + DROPPED + costs[a][b][0], word, " ")
        paths = nexts
    word = min(((cost + (costs[a][b][0] if b else 0.0), word) for (a, b, _), (cost, word) in paths.items()), key=lambda p: p[0])[1]
    letters = []
    while word:
        word, letter = word
        letters.append(letter)
    return "".join(reversed(letters)).strip()


class Restorer:
    """Plain words of a text; each distinct token is judged and decoded once."""

    def __init__(self, costs: np.ndarray, cache_entries: int = 500_000) -> None:
        self.costs, self.cache_entries = costs.tolist(), cache_entries
        self.seen: dict[str, str] = {}

    def restore(self, token: str) -> str:
        core = EDGE.sub("", EDGE.sub("", LONG_MARKS.sub(r"\1" * 8, token)))
        if not core or core.isalpha() and not REPEATS.search(core):
            # A doubled letter may belong there or not, so both readings count.
            plain = decode(core, self.costs) if DOUBLED.search(core) else core
            return core if plain == core else f"{core} {plain}"
        return core if NUMBER.fullmatch(core) else decode(core, self.costs)

    def words(self, text: str) -> set[str]:
        """Distinct restored words of a whole text."""
        if len(self.seen) > self.cache_entries:
            self.seen.clear()
        text = text.lower()
        every = text.split()
        tokens = set(every)
        for new in [t for t in tokens if t not in self.seen]:
            self.seen[new] = self.restore(new)
        words = set(map(self.seen.__getitem__, tokens))
        words.update(decode(m[0], self.costs) for m in SPACED.finditer(f" {' '.join(every)} ") if not NUMBER.fullmatch(m[0]))
        for several in [w for w in words if " " in w]:
            words.remove(several)
            words.update(several.split())
        words.discard("")
        return words
