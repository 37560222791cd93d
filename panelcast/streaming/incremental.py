"""Incremental weekly counts merged day by day from newly arrived reports.

The store keeps per-day deltas (each ingest day's kept rows counted per
category and Monday week) and a table of merged days. A run counts only the
days not merged yet, in one distributed job, and commits in two steps: it
writes its deltas to a folder of its own (``counts/run_id=<run>/``), then
appends its days, tagged with the run, to ``merged_days``. Readers use only the
deltas of committed runs, so a run that stopped between the steps leaves
nothing behind that counts, and its days are simply merged again next time.
Rerunning never adds a day twice. The stored counts are the sum of the
committed deltas per (series, week): an upsert that adds to existing weeks and
inserts new ones.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from panelcast.functions.time import monday_of
from panelcast.operators.panel import kept_reports
from panelcast.operators.sizing import broadcast_if_small
from panelcast.session import work_dir
from panelcast.sources.tables import read_offense_reports
from panelcast.streaming.jobs import STREAMING_WEEKLY_COUNTS_SQL


def merged_days(spark: SparkSession, store: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{store}/merged_days")
    except AnalysisException:
        return None


def merge_daily_batches(spark: SparkSession, reports: DataFrame, store: str,
                        through: dt.date | None = None, max_day_rows: int = 1_000_000,
                        complete: bool = False) -> int:
    """Merge every not-yet-merged ingest day (up to ``through``) into the store; returns days merged.

    The newest ingest day may still receive rows, so it is merged only once a
    later day has begun, or when the caller says that the feed is ``complete``.
    """
    if not complete:
        newest = reports.agg(F.to_date(F.max("ingested_at"))).first()[0]
        if newest is not None:
            closed = newest - dt.timedelta(days=1)
            through = min(through, closed) if through is not None else closed
    if through is not None:
        # On the stored column itself, so Parquet can skip what arrived later.
        end = dt.datetime.combine(through + dt.timedelta(days=1), dt.time())
        reports = reports.where(F.col("ingested_at") < F.lit(end.isoformat(" ")).cast("timestamp_ntz"))
    kept = kept_reports(reports).select(
        F.to_date("ingested_at").alias("ingest_date"), F.col("offense_category_id").alias("series_id"),
        monday_of("reported_at").alias("period"), "offense_id")
    done = merged_days(spark, store)
    if done is not None:
        # One row per calendar day: bounded by the time span, checked before broadcasting.
        days = broadcast_if_small(done.select("ingest_date").distinct(), max_day_rows)
        kept = kept.join(days, "ingest_date", "left_anti")
    run_id = f"r{uuid.uuid4().hex}"
    run_path = f"{store}/counts/run_id={run_id}"
    deltas = kept.groupBy("ingest_date", "series_id", "period").agg(F.count("offense_id").alias("target"))
    deltas.write.mode("overwrite").parquet(run_path)
    new = spark.read.parquet(run_path).select("ingest_date").distinct().withColumn("run_id", F.lit(run_id))
    new = new.persist()
    try:
        n = new.count()
        if n:
            new.write.mode("append").parquet(f"{store}/merged_days")
    finally:
        new.unpersist()
    return n


def stored_counts(spark: SparkSession, store: str, max_run_rows: int = 1_000_000) -> DataFrame:
    """The stored weekly counts: the sum of the committed runs' deltas per (series, week)."""
    done = merged_days(spark, store)
    if done is None:
        return spark.createDataFrame([], "series_id string, period date, target bigint")
    runs = broadcast_if_small(done.select("run_id").distinct(), max_run_rows)
    c = spark.read.parquet(f"{store}/counts").join(runs, "run_id", "left_semi")
    return c.groupBy("series_id", "period").agg(F.sum("target").cast("bigint").alias("target"))


def incremental_panel_merge(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Merge the feed into stored weekly counts in two runs (older days first), rerun once, and return the store.

    The first run merges the days up to the middle of the ingest span, the
    second the rest; the third finds nothing new. The result equals counting
    the whole feed at once.
    """
    store = store or work_dir(spark, "incremental_panel_merge")
    reports = read_offense_reports(spark, data_dir)
    span = reports.agg(F.min(F.to_date("ingested_at")).alias("lo"), F.max(F.to_date("ingested_at")).alias("hi")).first()
    if span["lo"] is not None:
        middle = span["lo"] + (span["hi"] - span["lo"]) / 2
        merge_daily_batches(spark, reports, store, through=middle)
    merge_daily_batches(spark, reports, store, complete=True)
    merge_daily_batches(spark, reports, store, complete=True)
    return stored_counts(spark, store)


# DuckDB: the stored counts after every day is merged equal the sparse weekly counts of the whole feed.
INCREMENTAL_PANEL_MERGE_SQL = STREAMING_WEEKLY_COUNTS_SQL
