"""Rebuild conversations from messages that quote one another.

Each message is cut into its own words and what it quotes, by quote level.
Quoted lines are normalised, hashed and joined to the messages that wrote them.
The message that wrote most of the lines at the first level with a known writer
is the parent: usually the one replied to, or the one before it where that was
empty or is missing. Parents give the threads and the order of replies, and the
quotes are left out of the texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.session import work_dir

MARKS = re.compile(r"^[ \t]*((?:>[ \t]?)+)")
ATTRIBUTION = re.compile(r"^(on .{3,200} wrote|.{1,80} (wrote|schrieb|escribió|a écrit)) ?:\s*$", re.I)
PARTS = "struct<body: string, own: array<string>, quoted: array<struct<level: int, line: string>>, levels: int>"
# Message ids in one stretch when looking for the latest earlier writer of a line.
STRETCH = 65_536


def normalised(line: str) -> str:
    return " ".join(line.casefold().split())


def split_quotes(text: str) -> tuple[str, list[str], list[tuple[int, str]], int]:
    """Own text, own lines, quoted lines with their levels, and the deepest level; lines are normalised."""
    own, quoted, deepest = [], [], 0
    for line in text.split("\n"):
        marks = MARKS.match(line)
        level = marks[1].count(">") if marks else 0
        if level and not deepest and own and ATTRIBUTION.match(own[-1]):
            own.pop()
        deepest = max(deepest, level)
        if level == 0:
            own.append(line)
        elif words := normalised(line[marks.end():]):
            quoted.append((level, words))
    return "\n".join(own).strip(), [n for n in map(normalised, own) if n], quoted, deepest


def _parts(text: Column) -> Column:
    @F.pandas_udf(PARTS)
    def split(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = pd.DataFrame([split_quotes(t) for t in batch], columns=["body", "own", "quoted", "levels"])
            parts["quoted"] = [[{"level": level, "line": line} for level, line in lines] for lines in parts["quoted"]]
            yield parts
    return split(F.coalesce(text, F.lit("")))


def latest_writers(quoted: DataFrame, written: DataFrame) -> DataFrame:
    """For each ``message_id, level, line`` in ``quoted``, ``writer``: the latest earlier message in ``written`` with it.

    Lines are compared within stretches of message ids, and one row for each
    stretch carries the last writer on, so a line that a third of all messages share
    never meets in one task.
    """
    stretch = F.floor(F.col("message_id") / STRETCH)
    rows = written.select("line", "message_id", F.lit(0).alias("level"), F.lit(0).alias("size"),
                          F.col("message_id").alias("wrote")).unionByName(
        quoted.select("line", "message_id", "level", "size", F.lit(None).cast("long").alias("wrote"))).withColumn("stretch", stretch)
    here = Window.partitionBy("line", "stretch").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    near = rows.withColumn("writer", F.max("wrote").over(here)).where("wrote is null")
    before = Window.partitionBy("line").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy("line", "stretch").agg(F.max("wrote").alias("last")).select(
        "line", "stretch", F.max("last").over(before).alias("carried"))
    return near.join(carried, ["line", "stretch"]).select(
        "message_id", "level", "size", F.coalesce("writer", "carried").alias("writer")).where("writer is not null")


def _threads(parents: DataFrame) -> DataFrame:
    """``message_id, parent_id, thread_id, depth`` by following parents, twice as far in each round.

    Messages that have reached the start of their thread are ``done`` and are
    only looked up from then on, so long threads cost the short ones nothing.
    """
    spark, folder, step = parents.sparkSession, work_dir(parents.sparkSession, "threads"), 0
    root = F.col("parent_id").isNull()
    parents.select("message_id", "parent_id", F.coalesce("parent_id", "message_id").alias("thread_id"),
                   F.when(root, 0).otherwise(1).alias("depth"), root.alias("done")).write.parquet(f"{folder}/0")
    finished = None
    while True:
        now = spark.read.parquet(f"{folder}/{step}")
        finished = finished.unionByName(now.where("done")) if finished else now.where("done")
        following = now.where("not done")
        if not following.take(1):
            return finished.drop("done")
        above = finished.unionByName(following).select(
            F.col("message_id").alias("up"), F.col("thread_id").alias("top"), F.col("depth").alias("more"), F.col("done").alias("ends"))
        step += 1
        following.join(above, F.col("thread_id") == F.col("up")).select(
            "message_id", "parent_id", F.col("top").alias("thread_id"), (F.col("depth") + F.col("more")).alias("depth"),
            F.col("ends").alias("done")).write.parquet(f"{folder}/{step}")


def link_quotations(messages: DataFrame) -> DataFrame:
    """Threads in reply order, without quotes.

    ``messages`` has ``message_id`` (a long that grows with time), ``role`` and
    ``text``. Returned are ``thread_id`` (its first message), ``depth``,
    ``message_id``, ``parent_id``, ``levels`` (deepest quote), ``body`` and ``turn``, the body under its
    role's chat header, sorted by thread, depth and message. A message that
    quotes nothing known starts a thread. Null texts count as empty; rows
    without an id are left out, and of rows with the same id one stays.
    """
    folder = work_dir(messages.sparkSession, "quotes")
    messages.where("message_id is not null").dropDuplicates(["message_id"]).select(
        "message_id", "role", _parts(F.col("text")).alias("p")).select("message_id", "role", "p.*").write.parquet(folder)
    parts = messages.sparkSession.read.parquet(folder)
    written = parts.select("message_id", F.explode(F.array_distinct("own")).alias("line")).select(
        "message_id", F.xxhash64("line").alias("line"))
    quoted = parts.select("message_id", F.inline(F.array_distinct("quoted"))).select(
        "message_id", "level", F.xxhash64("line").alias("line"), F.length("line").alias("size"))
    votes = latest_writers(quoted, written).groupBy("message_id", "level", "writer").agg(F.sum("size").alias("size"))
    parents = votes.groupBy("message_id").agg(F.max(F.struct(-F.col("level"), "size", "writer")).alias("best")).select(
        "message_id", F.col("best.writer").alias("parent_id"))
    threads = _threads(parts.select("message_id").join(parents, "message_id", "left"))
    header = F.concat(F.lit("<|"), F.coalesce("role", F.lit("user")), F.lit("|>\n"), F.col("body"))
    return threads.join(parts, "message_id").select(
        "thread_id", "depth", "message_id", "parent_id", "levels", "body", header.alias("turn")
    ).orderBy("thread_id", "depth", "message_id")
