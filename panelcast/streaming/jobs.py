"""Structured Streaming versions of the count, ingest and current-version jobs.

The report feed is read as a file stream with its declared schema; any number
of files may arrive, in any batch sizes. Every query keeps its progress in a
checkpoint folder, so a stopped query restarted on the same folders resumes
where it stopped, and its sink writes each micro-batch idempotently (see
``sinks``). ``run`` processes everything available and stops, which is how a
scheduled job drives a stream; the same queries run continuously with a
processing-time trigger.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.time import monday_of, parse_report_time
from panelcast.operators.quality import latest_versions, with_reasons
from panelcast.plans.panels import CURRENT_OFFENSES_SQL, REPORTED_AT_SQL
from panelcast.session import work_dir
from panelcast.sources.tables import OFFENSE_REPORTS_SCHEMA, read_offense_codes
from panelcast.streaming.sinks import append_sink, read_appended, read_latest, write_batch

REPORTS_FILE = "offense_reports*.parquet"
EPOCH_NTZ = "1970-01-01 00:00:00"


def report_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """The report feed as a stream of the Parquet files in ``folder`` (optionally only names matching ``file_glob``).

    A feed folder of part files needs no glob; a data folder holding several
    tables uses ``REPORTS_FILE`` to pick the report table, be it one file or a folder of part files.
    """
    r = spark.readStream.schema(OFFENSE_REPORTS_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(f"{folder}/{file_glob}" if file_glob else folder)


def run(query_builder, checkpoint: str, sink: Callable[[DataFrame, int], None], output_mode: str) -> None:
    """Run a streaming DataFrame through ``sink`` until everything available is processed."""
    q = (query_builder.writeStream.outputMode(output_mode)
         .option("checkpointLocation", checkpoint)
         .foreachBatch(sink)
         .trigger(availableNow=True)
         .start())
    q.awaitTermination()


def kept_stream(stream: DataFrame) -> DataFrame:
    t = stream.withColumn("reported_at", parse_report_time("reported_date"))
    return t.where(F.col("reported_at").isNotNull() & F.col("offense_category_id").isNotNull())


# --- weekly counts: unbounded state, every late report still updates its week --------------------------------------

COUNT_COLUMNS = ["series_id", "period", "target"]


def weekly_counts_query(stream: DataFrame) -> DataFrame:
    """Running count per (category, Monday week); emits the changed weeks with their new totals."""
    k = kept_stream(stream).select(F.col("offense_category_id").alias("series_id"),
                             monday_of("reported_at").alias("period"), "offense_id")
    return k.groupBy("series_id", "period").agg(F.count("offense_id").alias("target"))


def run_weekly_counts(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Keep ``table`` (a keyed batch log of changed weeks) up to date from ``stream``."""
    run(weekly_counts_query(stream), checkpoint, append_sink(table), "update")


def read_weekly_counts(spark: SparkSession, table: str) -> DataFrame | None:
    return read_latest(spark, table, ["series_id", "period"], COUNT_COLUMNS)


def streaming_weekly_counts(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Stream the feed into weekly counts per category and return the counts once all of it has arrived."""
    work = work or work_dir(spark, "streaming_weekly_counts")
    run_weekly_counts(report_stream(spark, data_dir, REPORTS_FILE), f"{work}/counts", f"{work}/checkpoint")
    return read_weekly_counts(spark, f"{work}/counts")


# --- weekly counts in event-time windows with a watermark -----------------------------------------------------------

def as_instant(ntz_col: str) -> F.Column:
    """A wall-clock ``timestamp_ntz`` as the ``timestamp`` instant of that wall clock in UTC (zone-free)."""
    secs = F.timestamp_diff("SECOND", F.lit(EPOCH_NTZ).cast("timestamp_ntz"), F.col(ntz_col))
    return F.timestamp_seconds(secs)


def instant_date(c: F.Column) -> F.Column:
    """The UTC calendar date of an instant, without consulting the session zone."""
    ntz = F.timestamp_add("SECOND", F.unix_seconds(c), F.lit(EPOCH_NTZ).cast("timestamp_ntz"))
    return F.to_date(ntz)


def windowed_counts_query(stream: DataFrame, delay: str = "14 days") -> DataFrame:
    """Counts per category in Monday-aligned weekly windows of report time, finalised by the watermark.

    Weekly windows start on 1970-01-05 (a Monday) plus whole weeks. A report
    whose week closed more than ``delay`` before the latest report seen is
    dropped; state for closed weeks is released, so memory stays bounded.
    """
    k = kept_stream(stream).withColumn("event_time", as_instant("reported_at"))
    w = (k.withWatermark("event_time", delay)
         .groupBy(F.col("offense_category_id").alias("series_id"),
                  F.window("event_time", "7 days", "7 days", "4 days").alias("w"))
         .agg(F.count("offense_id").alias("target")))
    return w.select("series_id", instant_date(F.col("w.start")).alias("period"), "target")


def streaming_weekly_counts_watermarked(spark: SparkSession, data_dir: str, delay: str = "14 days",
                                        work: str | None = None) -> DataFrame:
    """Finalised weekly windows per category from the streamed feed (late reports past the watermark dropped)."""
    work = work or work_dir(spark, "streaming_weekly_counts_watermarked")
    run(windowed_counts_query(report_stream(spark, data_dir, REPORTS_FILE), delay), f"{work}/checkpoint",
        append_sink(f"{work}/windows"), "append")
    out = read_appended(spark, f"{work}/windows", COUNT_COLUMNS)
    if out is None:
        return spark.createDataFrame([], "series_id string, period date, target bigint")
    return out


# --- ingest: typed clean rows and a quarantine, exactly once ---------------------------------------------------------

CLEAN_COLUMNS = ["incident_id", "offense_id", "offense_type_id", "offense_category_id", "precinct_id",
                 "reported_at", "ingested_at"]


def ingest_sink(codes: DataFrame, clean: str, quarantine: str) -> Callable[[DataFrame, int], None]:
    def sink(batch: DataFrame, batch_id: int) -> None:
        typed = batch.withColumn("reported_at", parse_report_time("reported_date"))
        v = with_reasons(typed, codes, time_col="reported_at").persist()
        try:
            write_batch(v.where(F.size("reasons") == 0).select(*CLEAN_COLUMNS), clean, batch_id)
            write_batch(v.where(F.size("reasons") > 0).drop("reported_at"), quarantine, batch_id)
        finally:
            v.unpersist()
    return sink


def run_ingest(stream: DataFrame, codes: DataFrame, clean: str, quarantine: str, checkpoint: str) -> None:
    run(stream, checkpoint, ingest_sink(codes, clean, quarantine), "append")


def streaming_report_ingest(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Stream the feed into a clean table and a quarantine; return the clean table once all has arrived."""
    work = work or work_dir(spark, "streaming_report_ingest")
    run_ingest(report_stream(spark, data_dir, REPORTS_FILE), read_offense_codes(spark, data_dir), f"{work}/clean",
               f"{work}/quarantine", f"{work}/checkpoint")
    out = read_appended(spark, f"{work}/clean", CLEAN_COLUMNS)
    if out is None:
        return spark.createDataFrame([], "incident_id bigint, offense_id bigint, offense_type_id string, "
                                         "offense_category_id string, precinct_id bigint, "
                                         "reported_at timestamp_ntz, ingested_at timestamp_ntz")
    return out


# --- current version of every offense --------------------------------------------------------------------------------

CURRENT_COLUMNS = ["offense_id", "incident_id", "offense_type_id", "offense_category_id", "reported_date",
                   "victim_count", "ingested_at"]


def current_versions_query(stream: DataFrame) -> DataFrame:
    """Greatest version per offense (latest ``ingested_at``, ties to the greatest row); emits changed offenses.

    The same aggregate as the batch job; in a stream its state holds the
    current row of every offense seen so far.
    """
    return latest_versions(stream, "offense_id", "ingested_at", OFFENSE_REPORTS_SCHEMA.fieldNames())


def run_current_offenses(stream: DataFrame, table: str, checkpoint: str) -> None:
    run(current_versions_query(stream), checkpoint, append_sink(table), "update")


def read_current_offenses(spark: SparkSession, table: str) -> DataFrame | None:
    return read_latest(spark, table, ["offense_id"], CURRENT_COLUMNS)


def streaming_current_offenses(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Stream corrections into the current offense table and return it once all of the feed has arrived."""
    work = work or work_dir(spark, "streaming_current_offenses")
    run_current_offenses(report_stream(spark, data_dir, REPORTS_FILE), f"{work}/offenses", f"{work}/checkpoint")
    return read_current_offenses(spark, f"{work}/offenses")


# DuckDB statements of the final tables once the whole feed has arrived.
STREAMING_WEEKLY_COUNTS_SQL = f"""
SELECT offense_category_id AS series_id, CAST(date_trunc('week', {REPORTED_AT_SQL}) AS DATE) AS period,
       count(offense_id) AS target
FROM offense_reports WHERE {REPORTED_AT_SQL} IS NOT NULL AND offense_category_id IS NOT NULL
GROUP BY ALL
"""

STREAMING_REPORT_INGEST_SQL = f"""
SELECT incident_id, offense_id, offense_type_id, offense_category_id, precinct_id, {REPORTED_AT_SQL} AS reported_at,
       ingested_at
FROM offense_reports
WHERE offense_id IS NOT NULL AND {REPORTED_AT_SQL} IS NOT NULL
  AND offense_category_id IN (SELECT offense_category_id FROM offense_codes)
  AND (offense_code, offense_code_extension) IN (SELECT (offense_code, offense_code_extension) FROM offense_codes)
"""

STREAMING_CURRENT_OFFENSES_SQL = f"""
SELECT offense_id, incident_id, offense_type_id, offense_category_id, reported_date, victim_count, ingested_at
FROM ({CURRENT_OFFENSES_SQL})
"""
