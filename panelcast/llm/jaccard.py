"""Join documents whose sets of five-word shingles overlap by at least 80 per cent.

Documents and shingles form a sparse incidence matrix. Equal rows are one node.
If two sets overlap by 80 per cent, they share a column among the rarest fifth
of either set, so only those columns are compared. Documents that meet in a
column join the group of its hub, the document there with the commonest text.
Products of matrix blocks add up the overlaps within a group. In a group of more
than one block, documents linked to the hub are not compared with one another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.components import connected_components
from panelcast.llm.hashing import ODD, SPACE, hash_words, mix, powers
from panelcast.llm.tables import DOCUMENT_COLUMNS, read_text_table
from panelcast.session import work_dir

WORDS = 5
# Two sets are linked when 100 * overlap >= PERCENT * union.
PERCENT = 80
# Columns are ranked by how many documents hold a shingle of the same bucket: an array of fixed size.
BUCKETS = 1 << 17
# Documents in one block of a matrix product, and columns multiplied at a time.
BLOCK, COLUMNS = 512, 4096
CHARS_AT_ONCE = 2_000_000


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's runs of five words.

    A-Z count as lower case, and white space is ASCII. A text of one to four words
    has one shingle; without words it has none. All texts are hashed in one go.
    """
    word, count = hash_words(texts, SPACE)
    code = np.zeros(max(0, len(word) - WORDS + 1), np.uint64)
    for k in range(WORDS):
        code = code * ODD + word[k:len(word) - WORDS + 1 + k]
    code, start = mix(code), np.cumsum(count) - count
    out = []
    for at, n in zip(start.tolist(), count.tolist()):
        if n >= WORDS:
            out.append(np.unique(code[at:at + n - WORDS + 1]))
        else:
            short = np.full(min(n, 1), n, np.uint64)
            for k in range(at, at + n):
                short = mix(short * ODD + word[k])
            out.append(short)
    return out


def _least_shared(size: int) -> int:
    """How many of its rarest columns a set of this size must share with a similar set of at least this size."""
    return max(1, size // 20)


def _set_id(shingles: np.ndarray) -> int:
    """One number for a set: documents with equal sets are one node."""
    place = powers(ODD, len(shingles) + 1)[1:]
    return int(mix(np.array([(mix(shingles) * place).sum(dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Keys and shingle sets of ``(key, text)`` rows, a bounded amount of text at a time."""
    for batch in batches:
        keys, texts = batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()
        at, size = 0, 0
        for i, text in enumerate(texts):
            size += len(text)
            if size >= CHARS_AT_ONCE or i == len(texts) - 1:
                yield keys[at:i + 1], shingle_sets(texts[at:i + 1])
                at, size = i + 1, 0


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(40)).astype(np.int64) % BUCKETS


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row a document, and at the end the task's bucket counts as rows without a document."""
    counts = np.zeros(BUCKETS, np.int64)
    for keys, sets in _sets(batches):
        for s in sets:
            counts += np.bincount(_bucket(s), minlength=BUCKETS) if len(s) > BUCKETS else 0
        small = [s for s in sets if len(s) <= BUCKETS]
        if small:
            counts += np.bincount(_bucket(np.concatenate(small)), minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.int64()), pa.array(map(len, sets), pa.int64()),
             pa.array([_set_id(s) for s in sets], pa.int64()), pa.nulls(len(sets), pa.int32())],
            names=["doc_id", "n_shingles", "node", "bucket"])
    held = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays(
        [pa.nulls(len(held), pa.int64()), pa.array(counts[held]), pa.nulls(len(held), pa.int64()),
         pa.array(held.astype(np.int32))], names=["doc_id", "n_shingles", "node", "bucket"])


def _near(overlap: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return 100 * overlap >= PERCENT * (a + b - overlap)


def links_in_block(left: list[np.ndarray], right: list[np.ndarray] | None = None) -> list[tuple[int, int]]:
    """Links between rows of two matrix blocks (or within one), enough of them to connect what they connect.

    Overlaps are added up over blocks of columns; a column that one row holds adds nothing.
    """
    sets = left + (right or [])
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = held > 1
    number = np.cumsum(shared) - 1
    keep = shared[column]
    column, owner = number[column[keep]], owner[keep]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        block = np.zeros((len(sets), COLUMNS), np.float32)
        block[owner[a:b], column[a:b] - start] = 1
        overlap += block @ block.T
    near = _near(overlap.astype(np.int64), size[:, None], size[None, :])
    if right is not None:
        near[:len(left), :len(left)] = near[len(left):, len(left):] = False
    links, todo = [], set(range(len(sets)))
    while todo:
        front = [todo.pop()]
        while front:
            i = front.pop()
            found = [j for j in np.flatnonzero(near[i]).tolist() if j in todo]
            todo.difference_update(found)
            links += [(i, j) for j in found]
            front += found
    return links


def _with_similar_size(members: DataFrame) -> DataFrame:
    """Members of a group in which another set has a size that allows a link."""
    size, by_size = F.col("size"), Window.partitionBy("hub").orderBy("size")
    fits = (F.col("n") > 1) | (100 * F.lag("size").over(by_size) >= PERCENT * size) \
        | (100 * size >= PERCENT * F.lead("size").over(by_size))
    sizes = members.groupBy("hub", "size").agg(F.count("*").alias("n")).withColumn("fits", fits)
    return members.join(sizes.where("fits").select("hub", "size"), ["hub", "size"], "left_semi")


def _promising(members: DataFrame) -> DataFrame:
    """Leave each document out of the groups in which it shares the fewest columns, up to half of what a link needs.

    The columns that two similar sets share can't all lie in groups that one of
    them left, so they still meet. A document that shares less than a link needs
    in all its groups together leaves them all.
    """
    # A similar set may be a fifth smaller, so that many fewer shared columns are enough.
    needed = F.greatest(F.lit(1), F.floor(F.ceil(PERCENT * F.col("size") / 100) / 20))
    groups = Window.partitionBy("node")
    rising = groups.orderBy("columns", "hub").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return members.withColumn("all", F.sum("columns").over(groups)).withColumn("below", F.sum("columns").over(rising)) \
        .where((F.col("all") >= needed) & (2 * F.col("below") >= needed)).drop("all", "below")


def similar_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links. Null and
    empty texts, and texts without words, have no shingles and stand alone.
    Rows with equal ids are one document for linking and keep their own rows;
    a null ``doc_id`` keeps a null component.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "jaccard")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts.mapInArrow(_summaries, "doc_id long, n_shingles long, node long, bucket int").write.parquet(f"{folder}/summary")
    summary = spark.read.parquet(f"{folder}/summary")
    documents = summary.where("bucket is null").select("doc_id", "n_shingles", "node")
    counts = np.zeros(BUCKETS, np.int64)
    frequency = summary.where("bucket is not null").groupBy("bucket").agg(F.sum("n_shingles").alias("n")).toPandas()
    counts[frequency.bucket] = frequency.n
    ranks = spark.sparkContext.broadcast(counts)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The columns each set must share with any similar one; copies seen before are left out."""
        common, seen = ranks.value, set()
        for _, sets in _sets(batches):
            columns, nodes, sizes, ranked = [], [], [], []
            for s in sets:
                node = _set_id(s)
                if not len(s) or node in seen:
                    continue
                if len(seen) < 1_000_000:
                    seen.add(node)
                rank = common[_bucket(s)]
                order = np.lexsort((s, rank))[:len(s) - -(-PERCENT * len(s) // 100) + _least_shared(len(s))]
                columns.append(s[order])
                nodes += [node] * len(order)
                sizes += [len(s)] * len(order)
                ranked += [int(np.median(rank[order]))] * len(order)
            if columns:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(columns).view(np.int64)), pa.array(nodes, pa.int64()),
                     pa.array(sizes, pa.int64()), pa.array(ranked, pa.int64())], names=["column", "node", "size", "common"])

    held = texts.mapInArrow(rarest, "column long, node long, size long, common long")
    column = Window.partitionBy("column")
    groups = held.withColumn("hub", F.max(F.struct("common", "node", "size")).over(column)) \
        .withColumn("least", F.min("node").over(column)).withColumn("most", F.max("node").over(column)) \
        .where("least != most").select(F.col("hub.node").alias("hub"), F.col("hub.size").alias("hub_size"), "node", "size")
    groups.groupBy("hub", "hub_size", "node", "size").agg(F.count("*").alias("columns")).write.parquet(f"{folder}/met")
    _promising(_with_similar_size(spark.read.parquet(f"{folder}/met"))).write.parquet(f"{folder}/members")
    _with_similar_size(spark.read.parquet(f"{folder}/members")).write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    totals = groups.groupBy("hub").agg(F.count("*").alias("all")).where("all > 1")

    # The sets of the documents that meet another one, from one document for each node.
    chosen = documents.groupBy("node").agg(F.min("doc_id").alias("doc_id")).join(
        groups.select("node").distinct(), "node", "left_semi")

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, sets in _sets(batches):
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                                             names=["node", "shingles"])

    texts.join(chosen, "doc_id").select("node", "text").mapInArrow(store, "node long, shingles binary") \
        .write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    @F.pandas_udf("boolean")
    def near(a: pd.Series, b: pd.Series) -> pd.Series:
        pairs = ((np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)) for x, y in zip(a, b))
        return pd.Series([bool(_near(len(np.intersect1d(x, y, True)), len(x), len(y))) for x, y in pairs], dtype=bool)

    fits = 100 * F.least("size", "hub_size") >= PERCENT * F.greatest("size", "hub_size")
    hub_sets = sets.select(F.col("node").alias("hub"), F.col("shingles").alias("hub_shingles"))
    large = totals.where(F.col("all") > BLOCK)
    compared = groups.where((F.col("node") != F.col("hub")) & fits).join(large, "hub").join(sets, "node").join(hub_sets, "hub").select(
        "hub", "node", near("shingles", "hub_shingles").alias("near"))
    compared.where("near").select("hub", "node").write.parquet(f"{folder}/near")
    linked = spark.read.parquet(f"{folder}/near")

    # What isn't linked to the hub of a large group is compared with all others of the group.
    near_hub = F.when(F.col("all") > BLOCK, F.coalesce("near", F.col("node") == F.col("hub"))).otherwise(False)
    rest = groups.join(totals, "hub").join(linked.withColumn("near", F.lit(True)), ["hub", "node"], "left") \
        .select("hub", "node", near_hub.alias("near"))
    blocks = rest.groupBy("hub").agg(F.count_if(~F.col("near")).alias("far"), F.count_if("near").alias("close")) \
        .where("far > 0").select("hub", F.ceil(F.col("far") / BLOCK).alias("far_blocks"),
                                 F.ceil(F.col("close") / BLOCK).alias("near_blocks"))
    share = lambda n: F.pmod(F.xxhash64("node"), F.col(n))
    placed = rest.join(blocks, "hub").withColumn("block", F.when(
        F.col("near"), F.col("far_blocks") + share("near_blocks")).otherwise(share("far_blocks")))
    others = F.when(F.col("near"), F.col("far_blocks")).otherwise(F.col("far_blocks") + F.col("near_blocks"))
    cells = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), others - 1))).select(
        "hub", F.least("block", "other").alias("p"), F.greatest("block", "other").alias("q"), "block", "node")

    def multiply(cell: pd.DataFrame) -> pd.DataFrame:
        if len(cell) < 2:
            return pd.DataFrame({"a": [], "b": []})
        cell = cell.sort_values("block", kind="stable")
        rows = [np.frombuffer(s, np.uint64) for s in cell.shingles]
        first = int((cell.block == cell.p).sum())
        links = links_in_block(rows[:first], rows[first:] if first < len(rows) else None)
        node = cell.node.to_numpy()
        return pd.DataFrame({"a": node[[i for i, _ in links]], "b": node[[j for _, j in links]]})

    products = cells.join(sets, "node").groupBy("hub", "p", "q").applyInPandas(multiply, "a long, b long")
    edges = linked.select(F.col("hub").alias("a"), F.col("node").alias("b")).unionAll(products)
    return _with_components(documents, connected_components(edges))


def _with_components(documents: DataFrame, roots: DataFrame) -> DataFrame:
    """Turn roots of nodes into the smallest document of each component."""
    classes = documents.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("first")) \
        .join(roots, "node", "left").select("node", "first", F.coalesce("root", "node").alias("root"))
    least = classes.groupBy("root").agg(F.min("first").alias("component"))
    classes = classes.join(least, "root").select("node", "component")
    return documents.join(classes, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document."""
    return similar_documents(read_text_table(spark, data_dir, "documents"))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each component, that with the smallest id; documents without words all stay."""
    kept = similar_documents(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(DOCUMENT_COLUMNS)
