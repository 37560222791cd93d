"""A table of forecast weeks with their actual counts, kept up to date as reports stream in.

Each micro-batch changes some series' weekly counts and may bring the first reports
of a new week. Only the forecast rows that either touches are written, into the
batch's own folder, so a replayed batch rewrites the same rows and the table reads
as the latest row of each series and week.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.time import monday_of
from panelcast.operators.forecasts import BAND_NAMES, MODEL, forecast_lines, unpack_bands
from panelcast.plans.forecasts import DEFAULT_MODEL, LINES_SQL, SERIES_KEYS
from panelcast.plans.panels import PRECINCT_PANEL_SQL
from panelcast.session import work_dir
from panelcast.sources.tables import read_forecast_records
from panelcast.streaming.jobs import REPORTS_FILE, kept_stream, report_stream, run
from panelcast.streaming.sinks import BATCH_COL, read_latest, read_log, write_batch

BANDS = list(BAND_NAMES.values())
WEEK_KEYS = [*SERIES_KEYS, "period"]
MONITOR_COLUMNS = [*WEEK_KEYS, "actual", *BANDS, "status"]


def weekly_bands(records: DataFrame, model: str) -> DataFrame:
    """``q10, q50, q90`` of one model for each series and forecast week, the mean where its lines differ."""
    long = unpack_bands(forecast_lines(records.where(F.col(MODEL) == model)), SERIES_KEYS)
    return long.groupBy(*WEEK_KEYS).agg(*[F.avg(F.when(~F.isnan(q), F.col(q))).alias(q) for q in BANDS])


def series_counts_query(stream: DataFrame) -> DataFrame:
    """Running count per (category, precinct, Monday week); emits the changed weeks with their new totals."""
    kept = kept_stream(stream).where(F.col("precinct_id").isNotNull())
    return (kept.select(*SERIES_KEYS, monday_of("reported_at").alias("period"), "offense_id")
            .groupBy(*WEEK_KEYS).agg(F.count("offense_id").alias("actual")))


def with_status(rows: DataFrame) -> DataFrame:
    """Whether each actual count lies ``below``, ``inside`` or ``above`` its band; null without a band."""
    band = F.col("q10").isNotNull() & F.col("q90").isNotNull()
    return rows.withColumn("status", F.when(band, F.when(F.col("actual") < F.col("q10"), "below")
                                            .when(F.col("actual") > F.col("q90"), "above").otherwise("inside")))


def monitor_sink(bands: DataFrame, table: str) -> Callable[[DataFrame, int], None]:
    weeks = f"{table}_weeks"

    def sink(counts: DataFrame, batch_id: int) -> None:
        spark = counts.sparkSession
        counts.persist()
        try:
            log = read_log(spark, weeks)
            before = None if log is None else log.where(F.col(BATCH_COL) < batch_id).agg(F.max("latest")).first()[0]
            latest = max(filter(None, [before, counts.agg(F.max("period")).first()[0]]), default=None)
            if latest is None:
                return
            new_week = F.lit(before is None) | (F.col("period") > F.lit(before).cast("date"))
            rows = (bands.where(F.col("period") <= F.lit(latest)).join(counts, WEEK_KEYS, "left")
                    .where(F.col("actual").isNotNull() | new_week).fillna(0, ["actual"]))
            write_batch(with_status(rows).select(*MONITOR_COLUMNS), table, batch_id)
            write_batch(spark.range(1).select(F.lit(latest).alias("latest")), weeks, batch_id)
        finally:
            counts.unpersist()

    return sink


def run_forecast_monitor(stream: DataFrame, bands: DataFrame, table: str, checkpoint: str) -> None:
    """Keep ``table`` up to date from ``stream``; late reports of any age still change their week."""
    run(series_counts_query(stream), checkpoint, monitor_sink(bands, table), "update")


def read_forecast_monitor(spark: SparkSession, table: str) -> DataFrame:
    """The monitor: one row per forecast series and week, up to the latest week with a report."""
    rows = read_latest(spark, table, WEEK_KEYS, MONITOR_COLUMNS)
    return rows if rows is not None else spark.createDataFrame(
        [], "offense_category_id string, precinct_id bigint, period date, actual bigint, q10 double, q50 double, "
            "q90 double, status string")


def streaming_forecast_monitor(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL,
                               work: str | None = None) -> DataFrame:
    """Stream the feed against ``model``'s forecast bands and flag weeks outside them, once all has arrived.

    The bands are unpacked once and stored in ``work``; a run on the same folder goes on
    where the last one stopped.
    """
    work = work or work_dir(spark, "streaming_forecast_monitor")
    weekly_bands(read_forecast_records(spark, data_dir), model).write.mode("overwrite").parquet(f"{work}/bands")
    run_forecast_monitor(report_stream(spark, data_dir, REPORTS_FILE), spark.read.parquet(f"{work}/bands"),
                         f"{work}/monitor", f"{work}/checkpoint")
    return read_forecast_monitor(spark, f"{work}/monitor")


STREAMING_FORECAST_MONITOR_SQL = f"""
WITH a AS ({PRECINCT_PANEL_SQL}),
e AS (SELECT offense_category_id, precinct_id, CAST(DATE '2019-12-30' + INTERVAL 7 DAY * (k - 1) AS DATE) AS period,
             quantiles['0.1'][k] AS a, quantiles['0.5'][k] AS b, quantiles['0.9'][k] AS c
      FROM ({LINES_SQL}) l, range(1, 1000) r(k)
      WHERE model_name = '{DEFAULT_MODEL}'
        AND k <= greatest(coalesce(len(quantiles['0.1']), 0), coalesce(len(quantiles['0.5']), 0),
                          coalesce(len(quantiles['0.9']), 0))),
f AS (SELECT offense_category_id, precinct_id, period, avg(a) FILTER (WHERE NOT isnan(a)) AS q10,
             avg(b) FILTER (WHERE NOT isnan(b)) AS q50, avg(c) FILTER (WHERE NOT isnan(c)) AS q90
      FROM e GROUP BY ALL)
SELECT f.offense_category_id, f.precinct_id, f.period, coalesce(a.target, 0)::BIGINT AS actual, q10, q50, q90,
       CASE WHEN q10 IS NULL OR q90 IS NULL THEN NULL WHEN coalesce(a.target, 0) < q10 THEN 'below'
            WHEN coalesce(a.target, 0) > q90 THEN 'above' ELSE 'inside' END AS status
FROM f LEFT JOIN a USING (offense_category_id, precinct_id, period)
WHERE f.period <= (SELECT max(period) FROM a)
"""
