"""Align the tokens of two tokenizers and count which ids cover the same bytes.

Two ids are linked where their tokens share bytes. Which links are usual depends on
how many documents of the whole corpus hold them, so counting goes by external
sorting: each task writes its pair-document records as runs, radix-partitioned by the
first tokenizer's id, sorted by both ids and compressed. A k-way heap merge of the runs'
pairs adds up the counts. The first id's side leads the order, so its highest
count is known once its last pair has passed. The merged counts then meet
the runs again, and each run streams its documents' shares back.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.merges import MergeTable, merge_words
from panelcast.llm.tables import read_text_table
from panelcast.session import work_dir

# Partitions of the pair records, and how many blocks of documents one task merges.
RADICES, BLOCKS_AT_ONCE = 32, 256
BYTES_AT_ONCE = 8_000_000
# Neither tokenizer joins a blank to a character before it, unless that is white space too.
CUT = re.compile(r"(?<=\S)(?= )")
DOUBLE = re.compile(r"\s ")
# Within a stretch, words, the usual punctuation and single line ends never share a token either.
PARTS = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+|[.,;:!?]+|\n(?!\s)")
STOPS = set(".,;:!?")
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def pack(*columns: np.ndarray) -> bytes:
    """Equally long columns of whole numbers as one compressed string."""
    return zstandard.compress(np.stack(columns).astype("<i8").view(np.uint8).reshape(len(columns), -1, 8)
                              .transpose(0, 2, 1).tobytes(), 3)


def unpack(data: bytes, columns: int) -> np.ndarray:
    flat = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(columns, 8, -1)
    return np.ascontiguousarray(flat.transpose(0, 2, 1)).view("<i8")[:, :, 0]


def spread(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The places ``begin .. begin + size - 1`` of each entry, end to end."""
    return np.arange(size.sum()) + np.repeat(begin - (np.cumsum(size) - size), size)


class Aligner:
    """Tokens of both vocabularies for many texts; each distinct part of them is worked out once."""

    def __init__(self, byte_bpe: str, pieces: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        self.first, self.second = Tokenizer.from_file(byte_bpe), SentencePieceProcessor(model_file=pieces)
        self.first.encode_special_tokens = True
        self.table = MergeTable(byte_bpe)
        # Each character of an entry stands for one byte.
        self.first_size = np.array([len(self.first.id_to_token(i)) for i in range(self.first.get_vocab_size())])
        names = [self.second.id_to_piece(i) for i in range(len(self.second))]
        self.second_bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode()
                             for i, p in enumerate(names)]
        self.second_size = np.array([len(b) for b in self.second_bytes])
        self.blank = self.second.piece_to_id("▁")
        bare = [p.lstrip("▁") for i, p in enumerate(names) if not self.second.is_byte(i)]
        if any("▁" in p or "\n" in p or (STOPS.intersection(p) and any(map(str.isalpha, p))) for p in bare):
            raise ValueError("pieces that join words can't be aligned word by word")
        self.ids = max(len(self.first_size), len(names))
        # An id is followed by a comma, the last of a group on the first side by a bar, on the second by a semicolon.
        self.written = [f"{i}{mark}" for mark in ",|;" for i in range(self.ids)]

    def stretches(self, text: str) -> list[str]:
        """Cut a text, a blank put before it, where both tokenizers start anew."""
        text = " " + text
        return CUT.split(text) if DOUBLE.search(text) else [" " + w for w in text[1:].split(" ")]

    def encode(self, usual: list[str], others: list[str]) -> tuple[np.ndarray, ...]:
        """Ids and their number for each part, under both vocabularies; none where the second loses bytes."""
        ids, sizes = merge_words([p.encode() for p in usual], self.table) if usual else (np.zeros(0, np.int64),) * 2
        more = [e.ids for e in self.first.encode_batch(others, add_special_tokens=False)]
        first = np.r_[ids, np.fromiter(chain.from_iterable(more), np.int64)].astype(np.int64)
        first_count = np.r_[sizes, np.array([len(own) for own in more], np.int64)].astype(np.int64)
        parts = usual + others
        # A blank goes before each text; a part without one is encoded after a line end, which is cut off again.
        second = self.second.encode([p[1:] if p[0] == " " else "\n" + p for p in parts], num_threads=1)
        second = [(own or [self.blank]) if p[0] == " " else own[2:] for p, own in zip(parts, second)]
        if b"".join(map(self.second_bytes.__getitem__, chain.from_iterable(second))) != "".join(parts).encode():
            lost = [b"".join(map(self.second_bytes.__getitem__, own)) != p.encode() for p, own in zip(parts, second)]
            second = [[] if gone else own for gone, own in zip(lost, second)]
            first = first[~np.repeat(lost, first_count)]
            first_count = np.where(lost, 0, first_count)
        return (first, first_count, np.fromiter(chain.from_iterable(second), np.int64),
                np.fromiter(map(len, second), np.int64))

    def align(self, usual: list[str], others: list[str]) -> tuple[np.ndarray, list[str], np.ndarray]:
        """For each part its numbers of tokens, groups and links and its groups as text; and all linked pairs."""
        a, n_a, b, n_b = self.encode(usual, others)
        a_end, b_end = np.cumsum(self.first_size[a]), np.cumsum(self.second_size[b])
        # Between two neighbouring ends lies one token of each side: that is a link.
        ends = np.union1d(a_end, b_end)
        i, j = np.searchsorted(a_end, ends), np.searchsorted(b_end, ends)
        groups = ends[a_end[i] == b_end[j]]
        part_end = np.r_[0, a_end][np.cumsum(n_a)]
        n_links, n_groups = (np.diff(np.searchsorted(e, part_end, side="right"), prepend=0) for e in (ends, groups))
        a_group, b_group = np.searchsorted(groups, a_end), np.searchsorted(groups, b_end)
        code = np.r_[a + self.ids * (a_end == groups[a_group]), b + 2 * self.ids * (b_end == groups[b_group])]
        order = np.argsort(np.r_[2 * a_group, 2 * b_group + 1], kind="stable")
        written = list(map(self.written.__getitem__, code[order].tolist()))
        last = np.cumsum(n_a + n_b).tolist()
        texts = ["".join(written[s:e]) for s, e in zip([0, *last], last)]
        return np.stack([n_a, n_b, n_groups, n_links], axis=1), texts, a[i] << 32 | b[j]

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Counts and digests of each text, and its linked pairs: sorted pair, text and how often."""
        cut = [self.stretches(t) if t else [] for t in texts]
        number = {s: i for i, s in enumerate(set().union(*cut))}
        usual: dict[str, int] = {}
        others: dict[str, int] = {}
        flat, count = [], []
        for s in number:
            if s[1:].isalpha():
                flat.append(usual.setdefault(s, len(usual)))
                count.append(1)
                continue
            own = PARTS.findall(s)
            if "".join(own) == s:
                flat += [usual.setdefault(p, len(usual)) for p in own]
                count.append(len(own))
            else:
                flat.append(-1 - others.setdefault(s, len(others)))
                count.append(1)
        digests, none = [""] * len(texts), np.zeros(0, np.int64)
        if not number:
            return np.zeros((len(texts), len(COUNTS)), np.int64), digests, none, none, none
        part, count = np.array(flat), np.array(count)
        part = np.where(part < 0, len(usual) - 1 - part, part)
        begin = np.cumsum(count) - count
        each, written, pairs = self.align(list(usual), list(others))
        flat, ends = part.tolist(), np.cumsum(count).tolist()
        groups = [written[flat[s]] if e - s == 1 else "".join([written[p] for p in flat[s:e]]) for s, e in zip([0, *ends], ends)]
        whole = np.logical_and.reduceat(each[part, 0] > 0, begin).tolist()
        at = [list(map(number.__getitem__, stretches)) for stretches in cut]
        if not all(whole):
            at = [own if all([whole[s] for s in own]) else [] for own in at]
        for text, own in enumerate(at):
            if own:
                digests[text] = hashlib.sha256("".join(map(groups.__getitem__, own))[:-1].encode()).hexdigest()
        owner = np.repeat(np.arange(len(texts)), [len(own) for own in at])
        at = np.fromiter(chain.from_iterable(at), np.int64)
        owner, part = np.repeat(owner, count[at]), part[spread(begin[at], count[at])]
        counts = np.stack([np.bincount(owner, c, len(texts)) for c in each[part].T], axis=1).astype(np.int64)
        size = each[:, 3]
        pairs, local = np.unique(pairs, return_inverse=True)
        place = spread((np.cumsum(size) - size)[part], size[part])
        record, times = np.unique(local[place] * len(texts) + np.repeat(owner, size[part]), return_counts=True)
        return counts, digests, pairs[record // len(texts)], record % len(texts), times


def _write_runs(byte_bpe: str, pieces: str, id_type: str):
    """Rows of two kinds: one a document, and one a block of documents and radix with its run."""
    schema = (f"block string, place long, id {id_type}, n_a long, n_b long, n_groups long, n_links long, "
              "groups_sha256 string, radix int, pairs binary, records binary")
    names = re.findall(r"(?:^|, )(\w+) ", schema)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = byte_bpe, pieces
        align = _ALIGNERS.get(key) or _ALIGNERS.setdefault(key, Aligner(*key))
        for batch in batches:
            reached = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False)) // BYTES_AT_ONCE
            cuts = (np.flatnonzero(np.diff(reached)) + 1).tolist()
            for first, last in zip([0, *cuts], [*cuts, batch.num_rows]):
                b = batch.slice(first, last - first)
                if not b.num_rows:
                    continue
                counts, digests, pair, text, times = align(b.column(1).to_pylist())
                # Named at random: only rows that were written together carry one name.
                block, n = os.urandom(12).hex(), b.num_rows
                columns = [pa.array([block] * n), pa.array(range(n), pa.int64()), b.column(0),
                           *[pa.array(c) for c in counts.T.copy()], pa.array(digests),
                           pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary()), pa.nulls(n, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=names)
                radix = (pair >> 32) % RADICES
                rows = []
                for r in np.unique(radix).tolist():
                    here = radix == r
                    p, begin, docs = np.unique(pair[here], return_index=True, return_counts=True)
                    rows.append((r, pack(np.diff(p, prepend=0), docs), pack(text[here], times[here])))
                if rows:
                    r, p, t = zip(*rows)
                    n = len(rows)
                    columns = [pa.array([block] * n), pa.nulls(n, pa.int64()), pa.nulls(n, b.column(0).type),
                               *[pa.nulls(n, pa.int64())] * 4, pa.nulls(n, pa.string()),
                               pa.array(r, pa.int32()), pa.array(p, pa.binary()), pa.array(t, pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, names=names)

    return runs, schema


_ALIGNERS: dict[tuple[str, str], Aligner] = {}


def read_pairs(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Sorted pairs of a run and in how many documents each stands."""
    gaps, docs = unpack(data, 2)
    return np.cumsum(gaps), docs


def _merge_runs(table: pa.Table) -> pa.Table:
    """One run out of many: equal pairs follow one another in the merged order, so their counts add up."""
    runs = (zip(*map(np.ndarray.tolist, read_pairs(p))) for p in table["pairs"].to_pylist())
    merged = [(pair, sum(map(itemgetter(1), same))) for pair, same in groupby(heapq.merge(*runs), key=itemgetter(0))]
    pair, docs = np.array(merged, np.int64).T
    return pa.table({"radix": table["radix"][:1], "part": table["part"][:1],
                     "pairs": pa.array([pack(np.diff(pair, prepend=0), docs)], pa.binary())})


def _shares(runs: pa.Table, counted: pa.Table) -> pa.Table:
    """What the pairs of each run add to its documents' links with the highest count and to their sums."""
    pair, docs = read_pairs(counted["pairs"][0].as_py())
    first = np.flatnonzero(np.diff(pair >> 32, prepend=-1))
    best = docs == np.repeat(np.maximum.reduceat(docs, first), np.diff(np.r_[first, len(pair)]))
    out = []
    for block, pairs, records in zip(*(runs[c].to_pylist() for c in ("block", "pairs", "records"))):
        own, held = read_pairs(pairs)
        text, times = unpack(records, 2)
        at = np.repeat(np.searchsorted(pair, own), held)
        places, place = np.unique(text, return_inverse=True)
        sums = np.zeros((2, len(places)), np.int64)
        np.add.at(sums[0], place, times * best[at])
        np.add.at(sums[1], place, times * docs[at])
        out.append(pa.table({"block": pa.array([block] * len(places)), "place": places, "n_best": sums[0], "count_sum": sums[1]}))
    return pa.concat_tables(out)


def align_tokens(docs: DataFrame, byte_bpe: str, pieces: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's tokens under both vocabularies, their groups and links, and how usual the links are.

    ``byte_bpe`` is a byte-level BPE in JSON and ``pieces`` a sentencepiece model;
    both must be readable at these paths on every executor. Texts are encoded with
    one blank before them and without special tokens. A text that is null or
    empty, or whose bytes a tokenizer doesn't keep, has no tokens: all counts are 0
    and ``groups_sha256`` is empty. Each row counts as a document of its own, also
    when ids are null or equal. Other columns play no part.
    """
    spark = docs.sparkSession
    id_type = docs.schema[id_col].dataType.simpleString()
    write, schema = _write_runs(byte_bpe, pieces, id_type)
    folder = f"{work_dir(spark, 'alignment')}/runs"
    texts = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts.mapInArrow(write, schema).write.parquet(folder)
    written = spark.read.parquet(folder)
    runs = written.where("radix is not null")
    # Blocks are dealt to parts, so no task holds all runs of a radix; merged parts are merged again.
    parts = spread = -(-runs.select("block").distinct().count() // BLOCKS_AT_ONCE) or 1
    runs = runs.select("radix", "block", "pairs", "records", F.expr(f"cast(pmod(xxhash64(block), {parts}) as int)").alias("part"))
    merged = runs.select("radix", "part", "pairs")
    while True:
        merged = merged.groupBy("radix", "part").applyInArrow(_merge_runs, "radix int, part int, pairs binary")
        if parts == 1:
            break
        parts = -(-parts // BLOCKS_AT_ONCE)
        merged = merged.withColumn("part", F.expr(f"part % {parts}"))
    everywhere = merged.select("radix", "pairs", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("part"))
    shares = (runs.groupBy("radix", "part").cogroup(everywhere.groupBy("radix", "part"))
              .applyInArrow(_shares, "block string, place long, n_best long, count_sum long")
              .groupBy("block", "place").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    rows = written.where("radix is null").select("block", "place", "id", *COUNTS, "groups_sha256")
    none = F.lit(0).cast("long")
    return rows.join(shares, ["block", "place"], "left").select(
        F.col("id").alias(id_col), *COUNTS, F.coalesce("n_best", none).alias("n_best"),
        F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256")


def aligned_documents(spark: SparkSession, data_dir: str, vocabularies: str | None = None) -> DataFrame:
    """Align all documents' tokens under the byte-level and the sentencepiece vocabulary."""
    folder = vocabularies or os.environ["TOKENIZER_DIR"]
    return align_tokens(read_text_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                        os.path.join(folder, "piece_bpe_32k.model"))
