"""Count the tokens of texts under a byte-level BPE vocabulary file.

Texts are cut at white space, each distinct chunk is cut into pre-tokens, and
each distinct pre-token is merged once per batch: all pre-tokens lie end to end
in one numpy array of symbols, and each pass applies to every sequence the
pair that ranks lowest there. What is left when no pair ranks is its tokens.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.merges import MergeTable, merge_words
from panelcast.llm.tables import read_text_table

WHITE = r" \t\n\x0b\x0c\r\x85\xa0  -     　"
CHUNK = re.compile(rf"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
# The split pattern of the vocabulary family, with white space spelt out.
PRETOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{WHITE}\p{{L}}\p{{N}}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
# The usual chunk, cut the same way by a cheaper pattern: a word and what punctuation follows it.
USUAL = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?$%&*#]*)")
CACHE_ENTRIES = 1_000_000
CHARS_AT_ONCE = 4_000_000


class Counter:
    """Token counts of chunks under one vocabulary file, remembered between batches."""

    def __init__(self, path: str) -> None:
        self.table = MergeTable(path)
        special = sorted(self.table.special, key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        self.chunks: dict[str, int] = {}
        self.pretokens: dict[str, int] = {"": 0}

    def learn(self, chunks: list[str]) -> None:
        cut = [m.groups() if (m := USUAL.fullmatch(c)) else PRETOKEN.findall(c) for c in chunks]
        new = [p for p in set().union(*cut) if p not in self.pretokens]
        _, sizes = merge_words([p.encode("utf-8", "replace") for p in new], self.table)
        self.pretokens.update(zip(new, sizes.tolist()))
        get = self.pretokens.__getitem__
        self.chunks.update(zip(chunks, (get(c[0]) + get(c[1]) if len(c) == 2 else sum(map(get, c)) for c in cut)))


def count_tokens(texts: list[str], counter: Counter) -> list[int]:
    """Tokens of each text; special strings inside a text count as one token."""
    if len(counter.chunks) > CACHE_ENTRIES:
        counter.chunks.clear()
        counter.pretokens = {"": 0}
    specials = [len(counter.special.findall(t)) if counter.special else 0 for t in texts]
    parts = [[c for part in counter.special.split(t) for c in CHUNK.findall(part)] if n else CHUNK.findall(t)
             for n, t in zip(specials, texts)]
    new = [c for c in set().union(*parts) if c not in counter.chunks]
    if new:
        counter.learn(new)
    return [n + sum(map(counter.chunks.__getitem__, chunks)) for n, chunks in zip(specials, parts)]


_COUNTERS: dict[str, Counter] = {}


def token_count(text: Column, vocabulary: str) -> Column:
    """Number of tokens of a text column under the vocabulary file; null counts as empty.

    The file must be readable at this path on every executor.
    """
    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _COUNTERS.get(vocabulary) or _COUNTERS.setdefault(vocabulary, Counter(vocabulary))
        for batch in batches:
            out: list[int] = []
            group, chars = [], 0
            for t in batch:
                group.append(t)
                chars += len(t)
                if chars >= CHARS_AT_ONCE:
                    out += count_tokens(group, counter)
                    group, chars = [], 0
            yield pd.Series(out + count_tokens(group, counter), dtype="int64")

    return count(F.coalesce(text, F.lit("")))


def document_token_counts(spark: SparkSession, data_dir: str, vocabulary: str | None = None,
                          limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_text_table(spark, data_dir, "documents").select("doc_id", "text")
    counted = docs.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
                          token_count(F.col("text"), vocabulary).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
