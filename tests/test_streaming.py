"""Streaming jobs over a feed split into ordered files, with stops and restarts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck_for
from panelcast.plans import panels
from panelcast.sources.tables import read_offense_codes, read_offense_reports
from panelcast.streaming import incremental, jobs


def split_feed(spark, data_dir, folder, parts=4):
    """Write the feed in ingested_at order as ``parts`` files, returned oldest first."""
    r = read_offense_reports(spark, data_dir)
    secs = F.unix_timestamp(F.col("ingested_at").cast("timestamp"))
    cuts = r.agg(F.percentile_approx(secs, [i / parts for i in range(1, parts)])).first()[0]
    bounds = [None, *cuts, None]
    paths = []
    for i in range(parts):
        cond = F.lit(True)
        if bounds[i] is not None:
            cond = cond & (secs > bounds[i])
        if bounds[i + 1] is not None:
            cond = cond & (secs <= bounds[i + 1])
        p = f"{folder}/part{i + 1}"
        r.where(cond).coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def feed_into(spark, src_parts, inbox):
    """Move ready-made parts into the watched folder (copying their files with Spark)."""
    for p in src_parts:
        spark.read.parquet(p).coalesce(1).write.mode("append").parquet(inbox)


@pytest.fixture(scope="module")
def feed(spark, small_dir, tmp_path_factory):
    base = tmp_path_factory.mktemp("feed")
    return str(base), split_feed(spark, small_dir, str(base / "parts"))


def test_weekly_counts_survive_restarts(spark, small_dir, feed, tmp_path):
    base, parts = feed
    inbox, table, ckpt = str(tmp_path / "inbox"), str(tmp_path / "counts"), str(tmp_path / "ckpt")
    feed_into(spark, parts[:2], inbox)
    jobs.run_weekly_counts(jobs.report_stream(spark, inbox, None, 1), table, ckpt)
    feed_into(spark, parts[2:], inbox)
    jobs.run_weekly_counts(jobs.report_stream(spark, inbox, None, 1), table, ckpt)
    jobs.run_weekly_counts(jobs.report_stream(spark, inbox, None, 1), table, ckpt)
    assert_same(jobs.read_weekly_counts(spark, table), duck_for(small_dir), jobs.STREAMING_WEEKLY_COUNTS_SQL)


def test_ingest_is_exactly_once(spark, small_dir, feed, tmp_path):
    base, parts = feed
    inbox = str(tmp_path / "inbox")
    clean, quarantine, ckpt = str(tmp_path / "clean"), str(tmp_path / "q"), str(tmp_path / "ckpt")
    codes = read_offense_codes(spark, small_dir)
    feed_into(spark, parts[:3], inbox)
    jobs.run_ingest(jobs.report_stream(spark, inbox, None, 2), codes, clean, quarantine, ckpt)
    feed_into(spark, parts[3:], inbox)
    jobs.run_ingest(jobs.report_stream(spark, inbox, None, 2), codes, clean, quarantine, ckpt)
    jobs.run_ingest(jobs.report_stream(spark, inbox, None, 2), codes, clean, quarantine, ckpt)
    got = spark.read.parquet(clean).select(*jobs.CLEAN_COLUMNS)
    assert_same(got, duck_for(small_dir), jobs.STREAMING_REPORT_INGEST_SQL)
    total = read_offense_reports(spark, small_dir).count()
    assert got.count() + spark.read.parquet(quarantine).count() == total


def test_current_offenses_survive_restarts(spark, small_dir, feed, tmp_path):
    base, parts = feed
    inbox, table, ckpt = str(tmp_path / "inbox"), str(tmp_path / "cur"), str(tmp_path / "ckpt")
    for p in parts:
        feed_into(spark, [p], inbox)
        jobs.run_current_offenses(jobs.report_stream(spark, inbox, None, 1), table, ckpt)
    assert_same(jobs.read_current_offenses(spark, table), duck_for(small_dir), jobs.STREAMING_CURRENT_OFFENSES_SQL)


def test_watermark_drops_only_late_reports(spark, small_dir, feed, tmp_path):
    base, parts = feed
    inbox, table, ckpt = str(tmp_path / "inbox"), str(tmp_path / "w"), str(tmp_path / "ckpt")
    feed_into(spark, parts, inbox)
    jobs.run(jobs.windowed_counts_query(jobs.report_stream(spark, inbox, None, 1), "14 days"), ckpt,
             jobs.append_sink(table), "append")
    got = spark.read.parquet(table).select("series_id", "period", F.col("target").alias("w"))
    full = spark.createDataFrame(duck_for(small_dir).execute(jobs.STREAMING_WEEKLY_COUNTS_SQL).fetchdf())
    j = got.join(full, ["series_id", "period"], "left")
    assert got.count() > 0
    assert j.where(F.col("target").isNull() | (F.col("w") > F.col("target"))).count() == 0
    assert got.where(F.dayofweek("period") != 2).count() == 0


def test_incremental_merge_skips_merged_days(spark, small_dir, tmp_path):
    store = str(tmp_path / "store")
    reports = read_offense_reports(spark, small_dir)
    first = incremental.merge_daily_batches(spark, reports, store, through=panels.CUTOFF, complete=True)
    rest = incremental.merge_daily_batches(spark, reports, store, complete=True)
    assert first > 0 and rest > 0
    assert incremental.merge_daily_batches(spark, reports, store) == 0
    assert_same(incremental.stored_counts(spark, store), duck_for(small_dir), incremental.INCREMENTAL_PANEL_MERGE_SQL)


def test_incremental_merge_ignores_uncommitted_runs(spark, small_dir, tmp_path):
    store = str(tmp_path / "store")
    reports = read_offense_reports(spark, small_dir)
    incremental.merge_daily_batches(spark, reports, store, complete=True)
    # A run that stopped after writing its deltas but before recording its days.
    stray = spark.read.parquet(f"{store}/counts").drop("run_id")
    stray.write.parquet(f"{store}/counts/run_id=rstopped")
    assert_same(incremental.stored_counts(spark, store), duck_for(small_dir), incremental.INCREMENTAL_PANEL_MERGE_SQL)


def test_current_offenses_with_rocksdb_state(spark, small_dir, feed, tmp_path):
    from pyspark.sql import SparkSession

    from panelcast.session import CLUSTER_SETTINGS

    base, parts = feed
    inbox, table, ckpt = str(tmp_path / "inbox"), str(tmp_path / "cur"), str(tmp_path / "ckpt")
    feed_into(spark, parts, inbox)
    key = "spark.sql.streaming.stateStore.providerClass"
    s2 = SparkSession.builder.getOrCreate().newSession()
    s2.conf.set(key, CLUSTER_SETTINGS[key])
    jobs.run_current_offenses(jobs.report_stream(s2, inbox, None, 2), table, ckpt)
    assert_same(jobs.read_current_offenses(s2, table), duck_for(small_dir), jobs.STREAMING_CURRENT_OFFENSES_SQL)


def test_watermark_drops_a_report_that_arrives_too_late(spark, tmp_path):
    import datetime as dt

    from panelcast.sources.tables import OFFENSE_REPORTS_SCHEMA

    def row(i, reported, ingested):
        # Made-up report rows; only the fields the count uses are filled.
        return (1000 + i, 100000 + i, "2399", 0, "theft_other", "petty_theft", None, None, reported, None, None, None,
                1, 1, "n", 1, 0, 0, ingested)

    early = [row(i, f"2016-01-{4 + i:02d} 10:00:00", dt.datetime(2016, 2, 1)) for i in range(3)]
    later = [row(10, "2016-03-07 10:00:00", dt.datetime(2016, 3, 8))]
    too_late = [row(20, "2016-01-05 11:00:00", dt.datetime(2016, 3, 9))]
    inbox = str(tmp_path / "inbox")
    table, ckpt = str(tmp_path / "w"), str(tmp_path / "ckpt")
    # One file arrives at a time and the stream is restarted after each.
    for batch in [early, later, too_late, later]:
        spark.createDataFrame(batch, OFFENSE_REPORTS_SCHEMA).coalesce(1).write.mode("append").parquet(inbox)
        jobs.run(jobs.windowed_counts_query(jobs.report_stream(spark, inbox, None, 1), "14 days"), ckpt,
                 jobs.append_sink(table), "append")
    got = {r["period"]: r["target"] for r in spark.read.parquet(table).collect()}
    assert got[dt.date(2016, 1, 4)] == 3


def test_compacted_keyed_table_reads_the_same(spark, small_dir, feed, tmp_path):
    from panelcast.streaming import sinks

    base, parts = feed
    inbox, table, ckpt = str(tmp_path / "inbox"), str(tmp_path / "cur"), str(tmp_path / "ckpt")
    feed_into(spark, parts[:2], inbox)
    jobs.run_current_offenses(jobs.report_stream(spark, inbox, None, 1), table, ckpt)
    assert sinks.compact(spark, table, ["offense_id"], jobs.CURRENT_COLUMNS) is not None
    feed_into(spark, parts[2:], inbox)
    jobs.run_current_offenses(jobs.report_stream(spark, inbox, None, 1), table, ckpt)
    assert_same(jobs.read_current_offenses(spark, table), duck_for(small_dir), jobs.STREAMING_CURRENT_OFFENSES_SQL)
    sinks.compact(spark, table, ["offense_id"], jobs.CURRENT_COLUMNS)
    assert_same(jobs.read_current_offenses(spark, table), duck_for(small_dir), jobs.STREAMING_CURRENT_OFFENSES_SQL)
    counts_table, counts_ckpt = str(tmp_path / "counts"), str(tmp_path / "cckpt")
    jobs.run_weekly_counts(jobs.report_stream(spark, inbox, None, 2), counts_table, counts_ckpt)
    sinks.compact(spark, counts_table, ["series_id", "period"], jobs.COUNT_COLUMNS)
    assert_same(jobs.read_weekly_counts(spark, counts_table), duck_for(small_dir), jobs.STREAMING_WEEKLY_COUNTS_SQL)
