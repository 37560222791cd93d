"""Remove passages of 20 words or more that stood earlier in the corpus.

Searching every document in the index of every shard would cost the square of the
corpus, so text meets only where it can match. The least hash among a window's
runs of five words is the same wherever the window stands: neighbouring windows
with the same least hash form a passage, and passages go to the shard of that
hash. Passages whose hash stands nowhere else are left out. Each shard is a
compressed index of its passages; backward search through it gives matching
statistics for all of them, and windows matched in full are known by their row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.fm_index import FMIndex
from panelcast.llm.hashing import ODD, SPACE, hash_words, mix
from panelcast.llm.tables import read_text_table

WINDOW, RUN = 20, 5
# A hash that stands at more places than this has its windows dealt one by one.
HOT_PLACES = 10_000
# Words in one index, and bytes of text hashed at a time.
SHARD_WORDS, BYTES_AT_ONCE = 1_000_000, 2_000_000


def portions(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[pa.RecordBatch]:
    """Batches cut so that column ``text`` holds about ``BYTES_AT_ONCE`` bytes in each."""
    for b in batches:
        if b.num_rows:
            reached = np.cumsum(pc.binary_length(b.column(text)).to_numpy(zero_copy_only=False)) // BYTES_AT_ONCE
            cuts = np.flatnonzero(np.diff(reached)) + 1
            for first, last in zip([0, *cuts.tolist()], [*cuts.tolist(), b.num_rows]):
                yield b.slice(first, last - first)


def passages(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """All windows of the texts, neighbours with the same least hash together.

    Returns for each passage its text's number, the first window's start in words, the
    number of windows, the hash, and at how many places the passage holds that hash.
    """
    word, count = hash_words(texts, SPACE)
    if len(word) < WINDOW:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    run = np.zeros(len(word) - RUN + 1, np.uint64)
    for k in range(RUN):
        run = run * ODD + word[k:len(word) - RUN + 1 + k]
    run = mix(run)
    least, span, spread = run, 1, WINDOW - RUN + 1
    while span < spread:
        ahead = min(span, spread - span)
        least, span = np.minimum(least[:-ahead], least[ahead:]), span + ahead
    owner = np.repeat(np.arange(len(count)), count)
    whole = owner[:len(least)] == owner[WINDOW - 1:]
    first = np.flatnonzero(whole & ~(np.r_[False, whole[:-1]] & np.r_[False, least[1:] == least[:-1]]))
    if not len(first):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    windows = np.add.reduceat(whole, first, dtype=np.int64)
    size = windows + spread - 1
    begin = np.cumsum(size) - size
    at = np.arange(size.sum()) + np.repeat(first - begin, size)
    places = np.add.reduceat(run[at] == np.repeat(least[first], size), begin, dtype=np.int64)
    text = owner[first]
    # 48 bits tell passages apart well enough to bring them together, and take less room in a shuffle.
    key = (least[first] >> np.uint64(16)).view(np.int64)
    return text, first - (np.cumsum(count) - count)[text], windows, key, places


def _find_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in portions(batches, 1):
        text, start, windows, key, places = passages(b.column(1).cast(pa.binary()).to_pylist())
        yield pa.RecordBatch.from_arrays([b.column(0).take(pa.array(text)), pa.array(start), pa.array(windows),
                                          pa.array(key), pa.array(places)],
                                         names=["doc", "start", "windows", "key", "places"])


def _lists(column: pa.Array) -> Iterator[zip]:
    """The structs of each row of a list column as tuples; nothing for null."""
    fields = [f.to_pylist() for f in column.flatten().flatten()]
    ends = np.cumsum(pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)).tolist()
    for first, last in zip([0, *ends], ends):
        yield zip(*(f[first:last] for f in fields))


def _cut_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each passage; of equal ones in a portion only the earliest."""
    for b in portions(batches, 1):
        doc = b.column(0)
        order = pc.sort_indices(pa.table(doc.flatten(), names=["id", "hash"]), null_placement="at_start",
                                sort_keys=[("id", "ascending"), ("hash", "ascending")])
        b = b.take(order)
        seen: dict[bytes, tuple[int, int, int]] = {}
        for row, (text, found) in enumerate(zip(b.column(1).cast(pa.binary()).to_pylist(), _lists(b.column(2)))):
            words = text.split()
            for start, windows, key, hot in sorted(found):
                if hot:
                    for at in range(start, start + windows):
                        part = b" ".join(words[at:at + WINDOW])
                        if part not in seen:
                            digest = hashlib.blake2b(part, digest_size=8).digest()
                            seen[part] = int.from_bytes(digest, "little", signed=True), row, at
                else:
                    seen.setdefault(b" ".join(words[start:start + windows + WINDOW - 1]), (key, row, start))
        key, row, start = zip(*seen.values()) if seen else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(key, pa.int64()), pa.array(list(seen), pa.binary()), b.column(0).take(pa.array(row, pa.int64())),
             pa.array(start, pa.int64())], names=["key", "words", "doc", "start"])


def first_windows(texts: list[bytes]) -> list[np.ndarray]:
    """For passages in corpus order, whether each window stands there first."""
    numbers: dict[bytes, int] = {}
    split = [t.split(b" ") for t in texts]
    size = np.fromiter(map(len, split), np.int64, len(split))
    # Word numbers start at 1; a 0 after each passage keeps matches inside it.
    text = np.zeros(size.sum() + len(size), np.int64)
    ends = np.cumsum(size + 1) - 1
    text[np.delete(np.arange(len(text)), ends)] = np.fromiter(
        (numbers.setdefault(w, len(numbers) + 1) for words in split for w in words), np.int64, size.sum())
    windows = size - WINDOW + 1
    begin = np.cumsum(windows) - windows
    last_word = np.arange(windows.sum()) + np.repeat(ends - windows - begin, windows)
    length, row = FMIndex(text, WINDOW).matching_statistics(text, last_word, WINDOW)
    repeated = np.flatnonzero(length == WINDOW)
    first = length < WINDOW
    first[repeated[np.unique(row[repeated], return_index=True)[1]]] = True
    return np.split(first, begin[1:])


def _search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows that stand in their passage first, from rows sorted by hash."""
    shard: dict[bytes, tuple] = {}
    held, last = 0, None
    id_type = None

    def search() -> pa.RecordBatch:
        order = sorted(shard.items(), key=lambda item: item[1])
        doc, text_hash, start, windows = [], [], [], []
        for (_, (_, doc_id, code, at)), first in zip(order, first_windows([words for words, _ in order])):
            turns = np.flatnonzero(np.diff(np.r_[False, first, False])).tolist()
            for a, b in zip(turns[::2], turns[1::2]):
                doc.append(doc_id)
                text_hash.append(code)
                start.append(at + a)
                windows.append(b - a)
        docs = pa.StructArray.from_arrays([pa.array(doc, id_type), pa.array(text_hash, pa.int64())], ["id", "hash"])
        return pa.RecordBatch.from_arrays([docs, pa.array(start, pa.int64()), pa.array(windows, pa.int64())],
                                          names=["doc", "start", "windows"])

    for b in batches:
        doc_id, code = b.column(2).flatten()
        id_type = doc_id.type
        for key, words, i, h, start in zip(*(c.to_pylist() for c in (b.column(0), b.column(1), doc_id, code, b.column(3)))):
            if key != last and held >= SHARD_WORDS:
                yield search()
                shard, held = {}, 0
            last, place = key, (i is not None, i, h, start)
            known = shard.get(words)
            if known is None:
                held += words.count(b" ") + 1
            if known is None or place < known:
                shard[words] = place
    if shard:
        yield search()


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in portions(batches, 1):
        total, removed, texts = [], [], []
        for text, found, kept in zip(b.column(1).cast(pa.binary()).to_pylist(), _lists(b.column(2)), _lists(b.column(3))):
            words = text.split()
            total.append(len(words))
            late = np.zeros(len(words) + WINDOW, np.int64)
            for start, windows, *_ in found:
                late[start + WINDOW:start + WINDOW + windows] = 1
            for start, windows in kept:
                late[start + WINDOW:start + WINDOW + windows] = 0
            if late.any():
                running = np.cumsum(late)
                stays = running[WINDOW:] == running[:-WINDOW]
                words = [words[i] for i in np.flatnonzero(stays).tolist()]
            removed.append(total[-1] - len(words))
            texts.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [b.column(0).field("id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(texts, pa.large_binary()).cast(pa.binary())], names=["id", "n_words", "n_removed", "kept"])


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    hot_places: int = HOT_PLACES) -> DataFrame:
    """Each document without the words of windows that stood earlier in the corpus.

    Words are parted by ASCII white space. A window is ``WINDOW`` words in a row of
    one document; earlier means a smaller id, or an earlier start in the same
    document. Windows are judged on the input. Returns the id, ``n_words``,
    ``n_removed`` and ``kept``, the words left, joined by one blank, in UTF-8.

    A null text has no words. Null ids come first. Rows with equal ids and different texts
    come in the order of a hash of the text; rows equal in both count as one document, so each gets
    the same result. Other columns play no part.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    doc_type = f"doc struct<id: {id_type}, hash: bigint>"
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("hash")).alias("doc"), text.alias("text"))
    found = texts.mapInArrow(_find_passages, f"{doc_type}, start long, windows long, key long, places long")
    repeated = found.groupBy("key").agg(F.sum("places").alias("total")).where("total > 1")
    candidates = (found.join(repeated, "key").groupBy("doc")
                  .agg(F.collect_list(F.struct("start", "windows", "key", (F.col("total") > hot_places).alias("hot"))).alias("found")))
    texts = texts.join(candidates, "doc", "left")
    cut = texts.where("found is not null").mapInArrow(_cut_passages, f"key long, words binary, {doc_type}, start long")
    first = (cut.repartition("key").sortWithinPartitions("key")
             .mapInArrow(_search_shards, f"{doc_type}, start long, windows long")
             .groupBy("doc").agg(F.collect_list(F.struct("start", "windows")).alias("first")))
    return (texts.join(first, "doc", "left").select("doc", "text", "found", "first")
            .mapInArrow(_remove, f"id {id_type}, n_words long, n_removed long, kept binary")
            .withColumnRenamed("id", id_col))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words, removed words and a digest of what is left of every document."""
    left = without_repeats(read_text_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
