"""Idempotent micro-batch sinks and their readers.

Each micro-batch is written by ``foreachBatch`` into its own folder named by
the batch id, overwriting. Structured Streaming replays a batch after a
failure with the same id and the same data, so a replay rewrites the same
folder and nothing is lost or counted twice: together with the query's
checkpoint this gives exactly-once output on plain files.

A keyed table is such a batch log read back as the latest row per key (the
row from the greatest batch id), which is how an upsert of changed rows reads.
"""

from __future__ import annotations

from typing import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

BATCH_COL = "batch_id"


def batch_folder(table: str, batch_id: int) -> str:
    return f"{table}/{BATCH_COL}={batch_id:012d}"


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch to its own folder, replacing an earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(batch_folder(table, batch_id))


def append_sink(table: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function appending each batch to ``table`` exactly once."""
    def sink(df: DataFrame, batch_id: int) -> None:
        write_batch(df, table, batch_id)
    return sink


def read_log(spark: SparkSession, table: str) -> DataFrame | None:
    """All batches of a table with their ``batch_id``, or None before the first batch."""
    try:
        return spark.read.parquet(table)
    except AnalysisException:
        return None


def read_appended(spark: SparkSession, table: str, columns: Sequence[str]) -> DataFrame | None:
    log = read_log(spark, table)
    return None if log is None else log.select(*columns)


def _subfolders(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Numbers ``n`` of the committed ``<prefix>=<n>`` folders under ``path`` (a file-system listing)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix + "=") and name[len(prefix) + 1:].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name[len(prefix) + 1:]))
    return out


def _snapshots(table: str) -> str:
    # A name starting with '_' keeps the snapshots out of the batch log's file listing.
    return f"{table}/_snapshots"


def _rows_since_snapshot(spark: SparkSession, table: str, columns: Sequence[str],
                         up_to: int | None = None) -> DataFrame | None:
    """The newest snapshot (tagged with the batch it covers) plus the batch rows after it."""
    snaps = _subfolders(spark, _snapshots(table), "through")
    through = max(snaps) if snaps else None
    log = read_log(spark, table)
    if log is not None:
        if up_to is not None:
            log = log.where(F.col(BATCH_COL) <= up_to)
        if through is not None:
            log = log.where(F.col(BATCH_COL) > through)
        log = log.select(*columns, F.col(BATCH_COL).cast("long"))
    if through is None:
        return log
    snap = spark.read.parquet(f"{_snapshots(table)}/through={through}").select(
        *columns, F.lit(through).cast("long").alias(BATCH_COL))
    return snap if log is None else snap.unionByName(log)


def _latest_per_key(rows: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    value = [c for c in columns if c not in keys]
    best = F.max_by(F.struct(*value), F.col(BATCH_COL)).alias("_v")
    return rows.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value]).select(*columns)


def read_latest(spark: SparkSession, table: str, keys: Sequence[str], columns: Sequence[str]) -> DataFrame | None:
    """The keyed table: per key, the row written by the latest batch.

    When the table has been compacted, the newest snapshot stands in for every
    batch it covers, so only later batch folders are read.
    """
    rows = _rows_since_snapshot(spark, table, columns)
    return None if rows is None else _latest_per_key(rows, keys, columns)


def compact(spark: SparkSession, table: str, keys: Sequence[str], columns: Sequence[str]) -> int | None:
    """Write the current keyed table as a snapshot covering every batch so far; returns that batch id.

    Readers then skip the covered batch folders (they stay in place). Batches
    appended while compacting are left for the next snapshot, and a snapshot is
    used only once its write has committed.
    """
    batches = _subfolders(spark, table, BATCH_COL)
    if not batches:
        return None
    through = max(batches)
    current = _latest_per_key(_rows_since_snapshot(spark, table, columns, up_to=through), keys, columns)
    current.write.mode("overwrite").parquet(f"{_snapshots(table)}/through={through}")
    return through
