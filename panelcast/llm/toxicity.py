"""Score texts for toxicity after restoring disguised words.

Words and the starts of words that are clearly commoner in toxic texts carry
weights, learnt from labelled rows; a logistic curve over a text's summed
weights, fitted on other labelled rows, turns them into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.deobfuscation import Restorer, trigram_costs, word_counts
from panelcast.llm.tables import DOCUMENT_COLUMNS, read_text_table

# At most so many labelled texts are used for learning, chosen by a hash of their id.
LABELLED_TEXTS = 12_000
PREFIXES = (4, 5, 6)
REJECT_AT = 0.7


def held_out(doc_id: Column) -> Column:
    """True for the third of ids whose labels are never used."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def features(word: str) -> list[str]:
    return [word, *(word[:n] + "*" for n in PREFIXES if len(word) >= n)]


def _restored(costs: np.ndarray) -> Column:
    """Pandas UDF: distinct restored words of a text."""
    @F.pandas_udf("array<string>")
    def restore(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        restorer = Restorer(costs)
        for texts in batches:
            yield pd.Series([sorted(restorer.words(t)) for t in texts])
    return restore(F.coalesce("text", F.lit("")))


def learn_weights(words: DataFrame) -> dict[str, float]:
    """Weight of each telling word or word start, from rows of ``toxic`` and an array of ``words``.

    The weight is the log of how much commoner it is in toxic texts, less two
    standard errors, so chance finds in a few texts get none.
    """
    each = words.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(
        F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    starts = F.array("word", *[F.when(F.length("word") >= n, F.concat(F.substring("word", 1, n), F.lit("*")))
                               for n in PREFIXES])
    counts = each.select(F.explode(F.array_compact(starts)).alias("feature"), "bad", "good").groupBy("feature").agg(
        F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    total = words.agg(F.sum(F.when(F.col("toxic") == 1, F.size("words"))).alias("bad"),
                      F.sum(F.when(F.col("toxic") == 0, F.size("words"))).alias("good")).first()
    if not total.bad or not total.good:
        return {}
    bad, good = F.col("bad") + 0.5, F.col("good") + 0.5
    weight = F.log(bad / total.bad) - F.log(good / total.good) - 2 * F.sqrt(1 / bad + 1 / good)
    found = counts.where("bad >= 5").select("feature", weight.alias("weight")).where("weight > 0.7")
    return {r.feature: r.weight for r in found.collect()}


def evidence(words: Iterator[str], weights: dict[str, float]) -> tuple[float, float]:
    """Summed and largest weight over a text's words; a word counts by its best feature."""
    found = [w for word in words if (w := max(map(weights.get, features(word), [0.0] * 4), default=0.0)) > 0]
    return sum(found), max(found, default=0.0)


def fit_curve(x: np.ndarray, y: np.ndarray, steps: int = 30) -> np.ndarray:
    """Logistic regression by Newton's method with a small ridge."""
    beta = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(x.shape[1])
        beta += np.linalg.solve(hessian, x.T @ (y - p) - 0.1 * beta)
    return beta


def curve_inputs(total: np.ndarray, most: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(total)), np.log1p(total), most, total / np.sqrt(n_words + 20.0)], axis=1)


class Model:
    """What scoring needs: the character model, the weights and the curve."""

    def __init__(self, costs: np.ndarray, weights: dict[str, float], curve: np.ndarray) -> None:
        self.costs, self.weights, self.curve = costs, weights, curve

    def score(self, texts: Column) -> Column:
        """Probability between 0 and 1 that a text is toxic; null and empty texts get a score too."""
        costs, weights, curve = self.costs, self.weights, self.curve

        @F.pandas_udf("double")
        def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            restorer = Restorer(costs)
            known: dict[str, float] = {}
            for batch in batches:
                rows = []
                for text in batch:
                    words = restorer.words(text)
                    for w in [w for w in words if w not in known]:
                        known[w] = evidence([w], weights)[0]
                    found = [v for v in map(known.__getitem__, words) if v]
                    rows.append((sum(found), max(found, default=0.0), len(words)))
                    if len(known) > restorer.cache_entries:
                        known.clear()
                x = curve_inputs(*np.array(rows, float).reshape(-1, 3).T)
                yield pd.Series(1 / (1 + np.exp(-np.clip(x @ curve, -30, 30))))

        return scores(F.coalesce(texts, F.lit("")))


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn from ``labels`` (``doc_id, toxic``) of rows outside the held-out third.

    The character model counts every text of ``docs``. At most
    ``LABELLED_TEXTS`` labelled texts are read for the weights (two thirds of
    them) and the curve (the others). Without labels of both kinds every score is 0.5 or less.
    """
    costs = trigram_costs(word_counts(docs))
    chosen = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1)).select(
        "doc_id", F.col("toxic").cast("int").alias("toxic")).dropDuplicates(["doc_id"]) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_TEXTS)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    words = texts.select("toxic", (F.xxhash64("doc_id", F.lit("fold")) % 3 == 0).alias("curve"),
                         _restored(costs).alias("words")).persist()
    weights = learn_weights(words.where("not curve"))

    @F.pandas_udf("struct<total double, most double, n_words double>")
    def summed(batch: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(*evidence(w, weights), float(len(w))) for w in batch], columns=["total", "most", "n_words"])

    rows = words.where("curve").select("toxic", summed("words").alias("e")).select("toxic", "e.*").toPandas()
    words.unpersist()
    x = curve_inputs(rows.total.to_numpy(), rows.most.to_numpy(), rows.n_words.to_numpy())
    # With nothing to tell toxic texts by, every score is a half.
    learnt = weights and rows.toxic.nunique() == 2
    return Model(costs, weights, fit_curve(x, rows.toxic.to_numpy(float)) if learnt else np.zeros(x.shape[1]))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with a model learnt from two thirds of the labels."""
    docs = read_text_table(spark, data_dir, "documents")
    model = train(docs, read_text_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= REJECT_AT).cast("int"))


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject, unchanged."""
    model = train(docs, read_text_table(spark, data_dir, "labels"))
    return docs.withColumn("_score", model.score(F.col("text"))).where(F.col("_score") < REJECT_AT).select(DOCUMENT_COLUMNS)
