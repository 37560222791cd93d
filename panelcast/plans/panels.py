"""Count panels built from the raw report feed.

Each job is a function of ``(spark, data_dir)`` that reads the tables it needs
from ``data_dir`` and returns a DataFrame; jobs that publish their result write it
to ``output``, overwriting, and return the written copy.

A report row is *kept* when its ``reported_date`` text holds a valid time in one
of the two accepted forms and its series key is not null. ``target`` counts kept
rows with a non-null ``offense_id``; repeated and corrected rows all count (see
``current_weekly_panel`` for the de-duplicated view).

Each job has a DuckDB statement beside it stating the same result over tables
registered under their names; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.time import monday_of, month_label, month_start, calendar_year_week_label, year_start
from panelcast.operators.panel import count_by_period, dense_panel, kept_reports, observed_panel
from panelcast.operators.quality import latest_versions
from panelcast.session import result_dir
from panelcast.sources.panel_csv import read_csv, read_panel_csv, write_csv, write_panel_csv
from panelcast.sources.tables import read_offense_reports

CATEGORY = "offense_category_id"
PRECINCT = "precinct_id"
CUTOFF = dt.date(2019, 12, 30)

# DuckDB: report time parsed from text in the two accepted forms.
REPORTED_AT_SQL = (
    "coalesce(try_strptime(trim(reported_date), '%m/%d/%Y %I:%M:%S %p'), "
    "try_strptime(trim(reported_date), '%Y-%m-%d %H:%M:%S'))"
)


def normal_sql(text: str) -> str:
    """DuckDB: the normal form of a category text, without surrounding white space, in lower case, '-' as '_'."""
    return f"replace(lower(trim({text}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '-', '_')"


def kept_weekly_counts(reports: DataFrame, keys=(CATEGORY,)) -> DataFrame:
    """Sparse weekly counts per series over kept rows (period = Monday of the report date)."""
    kept = kept_reports(reports, keys, require_time=False).withColumn("period", monday_of("reported_at"))
    return count_by_period(kept, keys, "period", "offense_id")


def weekly_panel_from_reports(reports: DataFrame) -> DataFrame:
    """Dense weekly panel per category: ``series_id, period, target``."""
    counts = kept_weekly_counts(reports).withColumnRenamed(CATEGORY, "series_id")
    return dense_panel(counts, ["series_id"], "period", "week")


def weekly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_panel_from_reports(read_offense_reports(spark, data_dir))


def build_weekly_panel(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Dense weekly count panel per offense category, empty weeks 0.

    One row per category among kept rows and per Monday from the earliest to the
    latest week of all kept rows. The panel is written as headered CSV to ``output``
    (by default a new folder under the shared checkpoint folder), overwriting, and
    the written copy is returned.
    """
    output = result_dir(spark, "build_weekly_panel", output)
    write_panel_csv(weekly_panel(spark, data_dir), output)
    return read_panel_csv(spark, output)


WEEKLY_PANEL_SQL = f"""
WITH k AS (
  SELECT offense_category_id AS series_id, offense_id,
         CAST(date_trunc('week', {REPORTED_AT_SQL}) AS DATE) AS period
  FROM offense_reports
  WHERE {REPORTED_AT_SQL} IS NOT NULL AND offense_category_id IS NOT NULL
),
counts AS (SELECT series_id, period, count(offense_id) AS target FROM k GROUP BY series_id, period),
cal AS (SELECT CAST(unnest(generate_series(min(period), max(period), INTERVAL 7 DAY)) AS DATE) AS period FROM k),
ser AS (SELECT DISTINCT series_id FROM k)
SELECT s.series_id, c.period, coalesce(n.target, 0)::BIGINT AS target
FROM ser s CROSS JOIN cal c LEFT JOIN counts n ON n.series_id = s.series_id AND n.period = c.period
"""


def precinct_panel_from_reports(reports: DataFrame) -> DataFrame:
    """Dense weekly panel per (category, precinct)."""
    return keyed_weekly_panel(reports, [CATEGORY, PRECINCT])


def precinct_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return precinct_panel_from_reports(read_offense_reports(spark, data_dir))


def precinct_category_panel(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Dense weekly count panel per (offense category, precinct), the grain forecasts use.

    The panel is written as Parquet to ``output`` (by default a new folder under the
    shared checkpoint folder), overwriting, and the written table is returned.
    """
    output = result_dir(spark, "precinct_category_panel", output)
    precinct_panel(spark, data_dir).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


PRECINCT_PANEL_SQL = f"""
WITH k AS (
  SELECT offense_category_id, precinct_id, offense_id,
         CAST(date_trunc('week', {REPORTED_AT_SQL}) AS DATE) AS period
  FROM offense_reports
  WHERE {REPORTED_AT_SQL} IS NOT NULL AND offense_category_id IS NOT NULL
),
counts AS (SELECT offense_category_id, precinct_id, period, count(offense_id) AS target FROM k GROUP BY ALL),
cal AS (SELECT CAST(unnest(generate_series(min(period), max(period), INTERVAL 7 DAY)) AS DATE) AS period FROM k),
ser AS (SELECT DISTINCT offense_category_id, precinct_id FROM k)
SELECT s.offense_category_id, s.precinct_id, c.period, coalesce(n.target, 0)::BIGINT AS target
FROM ser s CROSS JOIN cal c LEFT JOIN counts n
  ON n.offense_category_id = s.offense_category_id AND n.precinct_id = s.precinct_id AND n.period = c.period
"""


def offense_type_weekly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense weekly panel with one series per offense type (rows with a null category count)."""
    reports = read_offense_reports(spark, data_dir)
    kept = kept_reports(reports, ["offense_type_id"], require_time=False).withColumn("period", monday_of("reported_at"))
    counts = count_by_period(kept, ["offense_type_id"], "period", "offense_id").withColumnRenamed(
        "offense_type_id", "series_id")
    return dense_panel(counts, ["series_id"], "period", "week")


OFFENSE_TYPE_WEEKLY_PANEL_SQL = f"""
WITH k AS (
  SELECT offense_type_id AS series_id, offense_id, CAST(date_trunc('week', {REPORTED_AT_SQL}) AS DATE) AS period
  FROM offense_reports WHERE {REPORTED_AT_SQL} IS NOT NULL AND offense_type_id IS NOT NULL
),
counts AS (SELECT series_id, period, count(offense_id) AS target FROM k GROUP BY ALL),
cal AS (SELECT CAST(unnest(generate_series(min(period), max(period), INTERVAL 7 DAY)) AS DATE) AS period FROM k),
ser AS (SELECT DISTINCT series_id FROM k)
SELECT s.series_id, c.period, coalesce(n.target, 0)::BIGINT AS target
FROM ser s CROSS JOIN cal c LEFT JOIN counts n ON n.series_id = s.series_id AND n.period = c.period
"""


def _kept_category_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    reports = read_offense_reports(spark, data_dir)
    # Every caller counts by a period derived from the time, which drops rows without one.
    return kept_reports(reports, [CATEGORY], require_time=False).withColumnRenamed(CATEGORY, "series_id")


def daily_offense_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per category and report day, only for days on which the category has kept rows."""
    kept = _kept_category_rows(spark, data_dir).withColumn("day", F.to_date("reported_at"))
    return count_by_period(kept, ["series_id"], "day", "offense_id")


DAILY_OFFENSE_COUNTS_SQL = f"""
SELECT offense_category_id AS series_id, CAST({REPORTED_AT_SQL} AS DATE) AS day, count(offense_id) AS target
FROM offense_reports
WHERE {REPORTED_AT_SQL} IS NOT NULL AND offense_category_id IS NOT NULL
GROUP BY ALL
"""


def daily_dense_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense daily panel per category: every day from the first to the last report day."""
    return dense_panel(daily_offense_counts(spark, data_dir), ["series_id"], "day", "day")


DAILY_DENSE_PANEL_SQL = f"""
WITH counts AS ({DAILY_OFFENSE_COUNTS_SQL}),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM counts),
ser AS (SELECT DISTINCT series_id FROM counts)
SELECT s.series_id, c.day, coalesce(n.target, 0)::BIGINT AS target
FROM ser s CROSS JOIN cal c LEFT JOIN counts n ON n.series_id = s.series_id AND n.day = c.day
"""


def monthly_offense_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense monthly panel per category keyed by the first day of each month."""
    kept = _kept_category_rows(spark, data_dir).withColumn("period", month_start("reported_at"))
    counts = count_by_period(kept, ["series_id"], "period", "offense_id")
    return dense_panel(counts, ["series_id"], "period", "month")


MONTHLY_OFFENSE_PANEL_SQL = f"""
WITH counts AS (
  SELECT offense_category_id AS series_id, CAST(date_trunc('month', {REPORTED_AT_SQL}) AS DATE) AS period,
         count(offense_id) AS target
  FROM offense_reports WHERE {REPORTED_AT_SQL} IS NOT NULL AND offense_category_id IS NOT NULL GROUP BY ALL
),
cal AS (SELECT CAST(unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH)) AS DATE) AS period FROM counts),
ser AS (SELECT DISTINCT series_id FROM counts)
SELECT s.series_id, c.period, coalesce(n.target, 0)::BIGINT AS target
FROM ser s CROSS JOIN cal c LEFT JOIN counts n ON n.series_id = s.series_id AND n.period = c.period
"""


def yearly_offense_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense yearly panel per category over every calendar year from the first to the last."""
    kept = _kept_category_rows(spark, data_dir).withColumn("period", year_start("reported_at"))
    counts = count_by_period(kept, ["series_id"], "period", "offense_id")
    return (dense_panel(counts, ["series_id"], "period", "year")
            .select("series_id", F.year("period").alias("year"), "target"))


YEARLY_OFFENSE_COUNTS_SQL = f"""
WITH counts AS (
  SELECT offense_category_id AS series_id, CAST(year({REPORTED_AT_SQL}) AS INTEGER) AS year, count(offense_id) AS target
  FROM offense_reports WHERE {REPORTED_AT_SQL} IS NOT NULL AND offense_category_id IS NOT NULL GROUP BY ALL
),
cal AS (SELECT CAST(unnest(generate_series(min(year), max(year))) AS INTEGER) AS year FROM counts),
ser AS (SELECT DISTINCT series_id FROM counts)
SELECT s.series_id, c.year, coalesce(n.target, 0)::BIGINT AS target
FROM ser s CROSS JOIN cal c LEFT JOIN counts n ON n.series_id = s.series_id AND n.year = c.year
"""


def month_of_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per category by two-digit month of year, pooling each month across years."""
    kept = _kept_category_rows(spark, data_dir).withColumn("month", month_label("reported_at"))
    counts = count_by_period(kept, ["series_id"], "month", "offense_id")
    return observed_panel(counts, ["series_id"], "month")


MONTH_OF_YEAR_COUNTS_SQL = f"""
WITH counts AS (
  SELECT offense_category_id AS series_id, strftime({REPORTED_AT_SQL}, '%m') AS month, count(offense_id) AS target
  FROM offense_reports WHERE {REPORTED_AT_SQL} IS NOT NULL AND offense_category_id IS NOT NULL GROUP BY ALL
),
spine AS (SELECT DISTINCT month FROM counts),
ser AS (SELECT DISTINCT series_id FROM counts)
SELECT s.series_id, m.month, coalesce(n.target, 0)::BIGINT AS target
FROM ser s CROSS JOIN spine m LEFT JOIN counts n ON n.series_id = s.series_id AND n.month = m.month
"""


def year_week_counts(reports: DataFrame, keys=(CATEGORY,)) -> DataFrame:
    """Sparse counts per series and calendar-year/ISO-week label over kept rows."""
    kept = kept_reports(reports, keys, require_time=False).withColumn(
        "year_week", calendar_year_week_label("reported_at"))
    return count_by_period(kept, keys, "year_week", "offense_id")


def build_reference_week_panel(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Weekly panel keyed by calendar-year plus ISO-week labels, spine = labels observed anywhere.

    Labels order as text, so '2016-53' (the first days of January 2016) sorts
    after '2016-52'. The panel is written as headered CSV to ``output`` (by default a
    new folder under the shared checkpoint folder), overwriting, and the written copy is returned.
    """
    output = result_dir(spark, "build_reference_week_panel", output)
    counts = year_week_counts(read_offense_reports(spark, data_dir)).withColumnRenamed(CATEGORY, "series_id")
    write_csv(observed_panel(counts, ["series_id"], "year_week"), output)
    return read_csv(spark, output, "series_id string, year_week string, target bigint")


YEAR_WEEK_PANEL_SQL = f"""
WITH k AS (
  SELECT offense_category_id AS series_id, offense_id,
         strftime({REPORTED_AT_SQL}, '%Y') || '-' || lpad(CAST(weekofyear({REPORTED_AT_SQL}) AS VARCHAR), 2, '0')
           AS year_week
  FROM offense_reports WHERE {REPORTED_AT_SQL} IS NOT NULL AND offense_category_id IS NOT NULL
),
counts AS (SELECT series_id, year_week, count(offense_id) AS target FROM k GROUP BY ALL),
spine AS (SELECT DISTINCT year_week FROM k),
ser AS (SELECT DISTINCT series_id FROM k)
SELECT s.series_id, w.year_week, coalesce(n.target, 0)::BIGINT AS target
FROM ser s CROSS JOIN spine w LEFT JOIN counts n ON n.series_id = s.series_id AND n.year_week = w.year_week
"""

AS_OF = dt.datetime(2020, 1, 6, 0, 0, 0)


def as_of_weekly_panel(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The weekly panel as known at ``as_of``: only rows ingested strictly before it.

    The ``ingested_at`` filter is pushed into the Parquet scan, so rows that
    arrived later are skipped by row-group statistics where possible.
    """
    # Cast from text so the moment stays a wall-clock time whatever the session or process time zone.
    moment = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    reports = read_offense_reports(spark, data_dir).where(F.col("ingested_at") < moment)
    return weekly_panel_from_reports(reports)


AS_OF_WEEKLY_PANEL_SQL = WEEKLY_PANEL_SQL.replace(
    "FROM offense_reports\n",
    "FROM (SELECT * FROM offense_reports WHERE ingested_at < TIMESTAMP '2020-01-06 00:00:00')\n",
)


def current_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of every offense: the row ingested last, ties to the greatest row."""
    reports = read_offense_reports(spark, data_dir)
    return latest_versions(reports, "offense_id", "ingested_at")


def current_weekly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly panel over current offense versions only, so each offense counts at most once."""
    return weekly_panel_from_reports(current_reports(spark, data_dir))


# DuckDB: the greatest row per offense, ingested_at first, then every column in table order (nulls lowest).
CURRENT_OFFENSES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY offense_id
    ORDER BY ingested_at DESC NULLS LAST, incident_id DESC NULLS LAST, offense_id DESC NULLS LAST,
             offense_code DESC NULLS LAST, offense_code_extension DESC NULLS LAST, offense_type_id DESC NULLS LAST,
             offense_category_id DESC NULLS LAST, first_occurrence_date DESC NULLS LAST,
             last_occurrence_date DESC NULLS LAST, reported_date DESC NULLS LAST, incident_address DESC NULLS LAST,
             geo_lon DESC NULLS LAST, geo_lat DESC NULLS LAST, district_id DESC NULLS LAST,
             precinct_id DESC NULLS LAST, neighborhood_id DESC NULLS LAST, is_crime DESC NULLS LAST,
             is_traffic DESC NULLS LAST, victim_count DESC NULLS LAST) AS rn
  FROM offense_reports WHERE offense_id IS NOT NULL
) WHERE rn = 1
"""

CURRENT_WEEKLY_PANEL_SQL = WEEKLY_PANEL_SQL.replace(
    "FROM offense_reports\n", f"FROM ({CURRENT_OFFENSES_SQL})\n")


def reload_panel_csv(spark: SparkSession, data_dir: str, output: str | None = None,
                     decimal_form: bool = True) -> DataFrame:
    """Write the weekly panel as headered CSV text and read it back with a declared schema.

    With ``decimal_form`` counts are written as ``26.0`` (the form a pandas
    zero-fill produces); otherwise as ``26``. Reading accepts both. Without
    ``output`` the text goes to a fresh folder under the shared checkpoint folder.
    """
    from panelcast.session import work_dir

    target = output or work_dir(spark, "reload_panel_csv")
    panel = weekly_panel(spark, data_dir)
    if decimal_form:
        panel = panel.withColumn("target", F.format_string("%d.0", F.col("target")))
    write_panel_csv(panel, target)
    return read_panel_csv(spark, target)
RELOAD_PANEL_CSV_SQL = WEEKLY_PANEL_SQL


def canonical_weekly_panel(spark: SparkSession, data_dir: str, max_dimension_rows: int = 1_000_000) -> DataFrame:
    """The weekly panel with spelling variants folded into their canonical category.

    A category text whose normal form (trimmed, lower case, '-' as '_') is a
    canonical id of the code table counts under that id; any other text keeps
    its own series. Rows are counted by text and week first, so the feed is read
    once and only the few counts are renamed and added up.
    """
    from panelcast.operators.quality import normal_category
    from panelcast.operators.sizing import broadcast_if_small
    from panelcast.sources.tables import read_offense_codes

    counts = kept_weekly_counts(read_offense_reports(spark, data_dir))
    canon = read_offense_codes(spark, data_dir).select(F.col(CATEGORY).alias("_canon")).distinct()
    named = (counts.join(broadcast_if_small(canon, max_dimension_rows),
                         normal_category(F.col(CATEGORY)) == F.col("_canon"), "left")
             .groupBy(F.coalesce("_canon", CATEGORY).alias("series_id"), "period").agg(F.sum("target").alias("target")))
    return dense_panel(named, ["series_id"], "period", "week")


CANONICAL_WEEKLY_PANEL_SQL = WEEKLY_PANEL_SQL.replace(
    "FROM offense_reports\n",
    "FROM (SELECT * REPLACE (coalesce((SELECT max(c.offense_category_id) FROM offense_codes c "
    "WHERE c.offense_category_id = replace(lower(trim(r.offense_category_id)), '-', '_')), "
    "r.offense_category_id) AS offense_category_id) FROM offense_reports r)\n")


def district_weekly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense weekly panel per (category, district): a coarser spatial grain than precincts for sparse categories.

    Kept rows as for the weekly panel, also dropping rows without a district;
    every (category, district) pair with a kept row by every Monday from the
    earliest to the latest week of those rows.
    """
    keys = [CATEGORY, "district_id"]
    return keyed_weekly_panel(read_offense_reports(spark, data_dir), keys)


def keyed_weekly_panel(reports: DataFrame, keys) -> DataFrame:
    """Dense weekly panel over kept rows for any list of series key columns."""
    return dense_panel(kept_weekly_counts(reports, tuple(keys)), list(keys), "period", "week")


DISTRICT_WEEKLY_PANEL_SQL = PRECINCT_PANEL_SQL.replace("precinct_id", "district_id").replace(
    "WHERE {t} IS NOT NULL AND offense_category_id IS NOT NULL".format(t=REPORTED_AT_SQL),
    "WHERE {t} IS NOT NULL AND offense_category_id IS NOT NULL AND district_id IS NOT NULL".format(t=REPORTED_AT_SQL))
