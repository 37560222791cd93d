"""Approximate nearest neighbours by largest inner product.

Vectors are dealt to lists around centroids, and a query scans the lists
nearest to it. Within a list, vectors are rotated at random and compared a block
of columns at a time. After each block a test asks whether a candidate can
still reach the query's current k-th best; if that is unlikely, the rest of its columns are never read.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.tables import read_text_table

# Vectors read to place the centroids and to choose how many lists to scan.
SAMPLE = 20_000
TARGET_RECALL = 0.97
# Largest block of a list's vectors, and of its queries, in one task group.
VECTORS_AT_ONCE, QUERIES_AT_ONCE, TILE = 8192, 2048, 1024
COLUMNS = 16
# Standard deviations a partial product may fall short before its candidate is given up.
PATIENCE = 3.0


@dataclass
class Index:
    centroids: np.ndarray
    probes: int
    rotation: np.ndarray


def usable(vector: Column, size: int | None = None) -> Column:
    """True for vectors with finite components that aren't all zero, of the given size."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    ok = fine & F.exists(vector, lambda x: x != 0)
    return F.coalesce(ok if size is None else ok & (F.size(vector) == size), F.lit(False))


def fit_index(vectors: DataFrame, k: int, seed: int = 7) -> Index | None:
    """Place centroids on a bounded sample, and find how many lists reach the target recall there."""
    rows = vectors.count()
    sample = vectors.orderBy(F.xxhash64("vec_id", F.lit(seed)), "vec_id").limit(SAMPLE).toPandas()
    if not len(sample):
        return None
    x = np.stack(sample.embedding.to_numpy()).astype(np.float64)
    rng = np.random.default_rng(seed)
    rotation = np.linalg.qr(rng.standard_normal((x.shape[1],) * 2))[0]
    # Lists grow with the root of the table, as long as the sample holds a few vectors for each.
    lists = max(1, min(len(x) // 4, int(np.sqrt(rows) / 4)))
    centroids = x[rng.permutation(len(x))[:lists]]
    for _ in range(10):
        nearest = (x @ centroids.T - (centroids ** 2).sum(1) / 2).argmax(1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, x)
        size = np.bincount(nearest, minlength=lists)
        centroids = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centroids)
    nearest = (x @ centroids.T - (centroids ** 2).sum(1) / 2).argmax(1)
    queries = x[:500]
    best = np.argsort(-(queries @ x.T), axis=1)[:, 1:k + 1]
    place = np.argsort(np.argsort(-(queries @ centroids.T), axis=1), axis=1)
    needed = np.sort(np.take_along_axis(place, nearest[best], axis=1).ravel())
    probes = int(needed[int(TARGET_RECALL * (len(needed) - 1))]) + 1 if len(needed) else lists
    return Index(centroids, probes, rotation)


def scan(queries: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs ``(query, vector)`` that may be among the ``k`` largest products, by rotated vectors."""
    n, dim = vectors.shape
    q_norm, x_norm = np.linalg.norm(queries, axis=1), np.linalg.norm(vectors, axis=1)
    bar = np.full(len(queries), -np.inf)
    top = np.full((len(queries), k), -np.inf, np.float32)
    found = []
    for at in range(0, n, TILE):
        tile, size = vectors[at:at + TILE], x_norm[at:at + TILE]
        part = np.zeros((len(queries), len(tile)), np.float32)
        alive = np.ones(part.shape, bool)
        pairs = None
        for start in range(0, dim, COLUMNS):
            stop = min(dim, start + COLUMNS)
            if pairs is None:
                part += queries[:, start:stop] @ tile[:, start:stop].T
            else:
                i, j, value = pairs
                value = value + np.einsum("ij,ij->i", queries[i, start:stop], tile[j, start:stop])
                pairs = i, j, value
            if stop == dim or at == 0:
                continue
            # Under a random rotation the first columns hold their share of a product, with this spread.
            share = stop / dim
            spread = PATIENCE * np.sqrt(share * (1 - share) / (dim + 2))
            if pairs is None:
                floor = bar * share - spread * np.sqrt(q_norm ** 2 * size.max() ** 2 + bar ** 2)
                alive &= part >= floor[:, None]
                if alive.mean() < 0.2:
                    i, j = np.nonzero(alive)
                    pairs = i, j, part[i, j]
            else:
                keep = value >= bar[i] * share - spread * np.sqrt((q_norm[i] * size[j]) ** 2 + bar[i] ** 2)
                pairs = i[keep], j[keep], value[keep]
        if pairs is None:
            slack = 1e-5 * (1 + q_norm * size.max())
            i, j = np.nonzero(alive & (part >= (bar - slack)[:, None]))
            pairs = i, j, part[i, j]
        i, j, value = pairs
        found.append((i, j + at, value))
        full = np.full(part.shape, -np.inf, np.float32)
        full[i, j] = value
        both = np.concatenate([top, full], axis=1)
        top = np.partition(both, both.shape[1] - k, axis=1)[:, -k:]
        bar = top.min(axis=1).astype(np.float64)
    i, j, value = (np.concatenate(c) for c in zip(*found))
    keep = value >= bar[i] - 1e-5 * (1 + q_norm[i] * x_norm[j])
    return i[keep], j[keep]


def search(vectors: DataFrame, queries: Column, k: int = 20) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` (``vec_id, embedding``) for each row where ``queries`` holds.

    Columns ``query_id, rank, vec_id, score``. A row is never its own
    neighbour; ties go to the smaller ``vec_id``. Vectors that are null, zero,
    hold null or non-finite components or have an unusual size take no part,
    nor do rows without an id. Large lists are split into blocks, so a vector
    repeated in many rows doesn't land in one task.
    """
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select("vec_id", "embedding")
    common = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    empty = "query_id long, rank int, vec_id long, score double"
    if common is None:
        return vectors.sparkSession.createDataFrame([], empty)
    rows = rows.where(F.size("embedding") == common["size"])
    index = fit_index(rows, k)
    centroids, probes, rotation = index.centroids, index.probes, index.rotation
    offsets = (centroids ** 2).sum(1) / 2

    @F.pandas_udf("int")
    def nearest_list(v: pd.Series) -> pd.Series:
        return pd.Series((np.stack(v.to_numpy()).astype(float) @ centroids.T - offsets).argmax(1).astype("int32"))

    @F.pandas_udf("array<int>")
    def probed_lists(v: pd.Series) -> pd.Series:
        order = np.argsort(-(np.stack(v.to_numpy()).astype(float) @ centroids.T), axis=1, kind="stable")
        return pd.Series(list(order[:, :probes].astype("int32")))

    placed = rows.withColumn("list", nearest_list("embedding"))
    asked = rows.where(queries).select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"), F.explode(probed_lists("embedding")).alias("list"))
    # At most as many rows as there are lists.
    blocks = placed.groupBy("list").agg(F.ceil(F.count("*") / VECTORS_AT_ONCE).cast("int").alias("v_blocks")).join(
        asked.groupBy("list").agg(F.ceil(F.count("*") / QUERIES_AT_ONCE).cast("int").alias("q_blocks")), "list")
    blocks = F.broadcast(blocks)
    block = lambda key, n: F.pmod(F.xxhash64(key), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = asked.join(blocks, "list").withColumn("q", block("query_id", "q_blocks")).withColumn("v", every("v_blocks"))
    right = placed.join(blocks, "list").withColumn("v", block("vec_id", "v_blocks")).withColumn("q", every("q_blocks"))
    cell = ["list", "q", "v"]
    left, right = left.select(*cell, "query_id", "query"), right.select(*cell, "vec_id", "embedding")

    def compare(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asking) or not len(held):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        q, x = np.stack(asking["query"].to_numpy()), np.stack(held.embedding.to_numpy())
        q_id, x_id = asking.query_id.to_numpy(), held.vec_id.to_numpy()
        # Of equal vectors only the k + 1 smallest ids can be among the nearest.
        order = np.lexsort((x_id, np.unique(x, axis=0, return_inverse=True)[1].ravel()))
        same = np.r_[False, (x[order[1:]] == x[order[:-1]]).all(1)]
        place = np.arange(len(order))
        order = np.sort(order[place - np.maximum.accumulate(np.where(same, 0, place)) <= k])
        x, x_id = x[order], x_id[order]
        turn = rotation.astype(np.float32)
        i, j = scan(q.astype(np.float32) @ turn, x.astype(np.float32) @ turn, min(k + 1, len(x)))
        other = q_id[i] != x_id[j]
        i, j = i[other], j[other]
        score = np.concatenate([(q[i[a:a + 65536]].astype(float) * x[j[a:a + 65536]].astype(float)).sum(1)
                                for a in range(0, len(i), 65536)] or [np.zeros(0)])
        order = np.lexsort((x_id[j], -score, i))
        i, j, score = i[order], j[order], score[order]
        place = np.arange(len(i))
        keep = place - np.maximum.accumulate(np.where(np.r_[True, i[1:] != i[:-1]][:len(i)], place, 0)) < k
        return pd.DataFrame({"query_id": q_id[i[keep]], "vec_id": x_id[j[keep]], "score": score[keep]})

    found = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInPandas(
        compare, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every row whose id is divisible by 20."""
    return search(read_text_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
