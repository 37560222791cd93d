"""Pack tokenised documents into training sequences of near-equal length.

A document longer than a window fills whole windows by itself; what remains of
it, and every shorter document, is shared out by Karmarkar-Karp differencing:
the two most uneven partial partitions are merged, the fullest windows of one
with the emptiest of the other. If a window then exceeds the capacity, the
number of windows rises and the batch is shared out again.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.merges import MergeTable, merge_words
from panelcast.llm.tables import read_text_table

END_OF_DOCUMENT = 1
CACHE_ENTRIES = 1_000_000
DOCS_AT_ONCE = 1024
SPARE_STEP = 1 / 256
# Strings for which a text may not be cut at white space as Python sees it.
WHOLE = re.compile("[\x1c-\x1f]|<[|]")
# Letters and punctuation are never in one token, so "The," is "the" and ",".
USUAL = re.compile("([A-Za-zß-öø-ÿ]+)([.,;:!?$%&*#]*)")
PIECES = ("sequence_id long, offset long, start long, length long, doc_tokens long, ids binary")


class WordTokenizer:
    """Token ids by word: white space separates tokens and gives none, so distinct words are encoded once.

    Plain words go through ``merge_words`` many at a time; the library encodes the others.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.library = Tokenizer.from_file(path)
        self.table = MergeTable(path)
        self.words: dict[str, bytes] = {}
        self.cores: dict[str, bytes] = {"": b""}

    def encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.library.encode_batch(texts, add_special_tokens=False)]

    def learn(self, words: list[str]) -> None:
        usual = [(w, m[1].lower(), m[2]) for w in words if (m := USUAL.fullmatch(w))]
        new = [p for p in {p for _, *parts in usual for p in parts} if p not in self.cores]
        ids, sizes = merge_words([p.encode() for p in new], self.table)
        data, ends = ids.astype("<u4").tobytes(), (4 * np.cumsum(sizes)).tolist()
        self.cores.update(zip(new, (data[a:b] for a, b in zip([0, *ends], ends))))
        self.words.update((w, self.cores[a] + self.cores[b]) for w, a, b in usual)
        others = [w for w in words if w not in self.words]
        self.words.update(zip(others, self.encode(others)))

    def __call__(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        if len(self.words) > CACHE_ENTRIES:
            self.words.clear()
            self.cores = {"": b""}
        split = [[text] if WHOLE.search(text) else text.split() for text in texts]
        new = [w for w in set().union(*split) if w not in self.words]
        if new:
            self.learn(new)
        return [b"".join(map(self.words.__getitem__, words)) for words in split]


def difference_windows(lengths: list[int], windows: int) -> list[tuple[int, list[int]]]:
    """Share items out over ``windows`` by multiway differencing: ``(total, items)`` of each window in use.

    A partial partition lists its windows in use, fullest first; the others are
    empty. Its imbalance is the fullest window less the emptiest.
    """
    heap = [(-n, i, [(n, [i])]) for i, n in enumerate(lengths)]
    heapq.heapify(heap)
    tie = len(lengths)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        if len(a) < len(b):
            a, b = b, a
        # The fullest windows of b meet the emptiest of a: first those not in use, then from the end.
        free = min(windows - len(a), len(b))
        merged, rest = a[:], b[free:]
        for k, (n, items) in enumerate(rest):
            at = len(a) - 1 - k
            merged[at] = (merged[at][0] + n, merged[at][1] + items)
        merged += b[:free]
        merged.sort(key=lambda w: -w[0])
        least = merged[-1][0] if len(merged) == windows else 0
        tie += 1
        heapq.heappush(heap, (least - merged[0][0], tie, merged))
    return heap[0][2] if heap else []


def pack_lengths(lengths: list[int], capacity: int, spare: float = 0.0) -> list[list[int]]:
    """Windows of items, each at most ``capacity`` in total; no item exceeds it.

    The first try takes the fewest windows that could do, and the part ``spare`` of them more.
    """
    windows = max(1, math.ceil(sum(lengths) / capacity * (1 + spare)))
    while True:
        shared = difference_windows(lengths, windows)
        if not shared or shared[0][0] <= capacity:
            return [items for _, items in shared]
        windows += max(1, windows // 128)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, batch: int = 1024,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of documents, placed in sequences of at most ``capacity`` tokens.

    One row a piece: the document's id, ``sequence_id`` and ``offset`` there,
    ``start`` and ``length`` in the document, ``doc_tokens`` and the ``ids``
    (unsigned, 32 bits, little-endian). Each document ends with one extra id. A
    null or empty text gives that id alone; rows with equal or null ids are packed
    like any other. Each task packs its own rows, ``batch`` documents at a
    time, so memory is bounded and nothing is shuffled.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize = _TOKENIZERS.get(tokenizer) or _TOKENIZERS.setdefault(tokenizer, WordTokenizer(tokenizer))
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        first = TaskContext.get().partitionId() << 32
        made, rows, waiting, spare = 0, [], [], 0.0

        def place(pieces: list[tuple]) -> None:
            nonlocal made
            offset = 0
            for doc, start, total, ids in pieces:
                rows.append((doc, first + made, offset, start, len(ids) // 4, total, ids))
                offset += len(ids) // 4
            made += 1

        def share_out() -> None:
            nonlocal spare
            lengths = [len(p[3]) // 4 for p in waiting]
            shared = pack_lengths(lengths, capacity, spare)
            for window in shared:
                place([waiting[i] for i in window])
            # The next batch starts just below what this one needed, so it seldom has to be shared out often.
            spare = max(0.0, len(shared) * capacity / max(1, sum(lengths)) - 1 - SPARE_STEP)
            waiting.clear()

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
            rows.clear()
            return out

        names = [id_col, "sequence_id", "offset", "start", "length", "doc_tokens", "ids"]
        for b in batches:
            types = [b.schema.field(0).type, *[pa.int64()] * 5, pa.binary()]
            for at in range(0, b.num_rows, DOCS_AT_ONCE):
                part = b.slice(at, DOCS_AT_ONCE)
                for doc, ids in zip(part.column(0).to_pylist(), tokenize(part.column(1).to_pylist())):
                    ids += end
                    total, whole = len(ids) // 4, len(ids) // 4 // capacity * capacity
                    for start in range(0, whole, capacity):
                        place([(doc, start, total, ids[4 * start:4 * (start + capacity)])])
                    if total > whole:
                        waiting.append((doc, whole, total, ids[4 * whole:]))
                if len(waiting) >= batch:
                    share_out()
                if len(rows) >= batch:
                    yield flush()
        share_out()
        if rows:
            yield flush()

    texts = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    return texts.mapInArrow(pack, f"`{id_col}` {id_type}, {PIECES}")


_TOKENIZERS: dict[str, WordTokenizer] = {}


def packed_pieces(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(docs, tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    return packed_pieces(read_text_table(spark, data_dir, "documents"))
