"""Forecast lines from the batch forecasting service: loading, unpacking, reports and scores.

Lines carry no start date; element ``k`` of every path falls on the week
``2019-12-30 + 7 (k - 1)``, the first week after the training cutoff. Exact
repeated lines count once; distinct lines of one series each count in scores
and are averaged where a report needs one value per week.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.time import add_weeks, calendar_year_week_label
from panelcast.operators.forecasts import (BAND_NAMES, MODEL, forecast_lines, level_map, path,
                                           points_with_actuals, report_rows, series_forecast_maps, unpack_bands,
                                           unpack_level)
from panelcast.operators.panel import dense_arrays, observed_panel
from panelcast.plans.panels import (CATEGORY, CUTOFF, PRECINCT, PRECINCT_PANEL_SQL, WEEKLY_PANEL_SQL,
                                    kept_weekly_counts, year_week_counts)
from panelcast.plans.profiles import weekly_arrays
from panelcast.session import result_dir
from panelcast.sources.panel_csv import read_csv, write_csv
from panelcast.sources.tables import QUANTILE_LEVELS, read_forecast_records, read_offense_reports

SERIES_KEYS = [CATEGORY, PRECINCT]
DEFAULT_MODEL = "wkfc-r3-t01-model"


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_lines(read_forecast_records(spark, data_dir))


def precinct_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The precinct panel packed: one row per (category, precinct) with ``start, periods, values``."""
    counts = kept_weekly_counts(read_offense_reports(spark, data_dir), SERIES_KEYS)
    return dense_arrays(counts, SERIES_KEYS, "period", "week")


# DuckDB: distinct forecast lines with a category.
LINES_SQL = "SELECT DISTINCT * FROM forecast_records WHERE offense_category_id IS NOT NULL"


def load_forecast_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast lines as keyed records with a map from level text to path (non-null paths only)."""
    ls = lines(spark, data_dir)
    return ls.select(MODEL, *SERIES_KEYS, level_map(ls).alias("quantiles"))


LOAD_FORECAST_RECORDS_SQL = f"""
SELECT model_name, offense_category_id, precinct_id,
       map_from_entries(list_filter([{{'k': '0.1', 'v': quantiles['0.1']}}, {{'k': '0.5', 'v': quantiles['0.5']}},
                                     {{'k': '0.9', 'v': quantiles['0.9']}}], lambda e: e.v IS NOT NULL)) AS quantiles
FROM ({LINES_SQL})
"""


def forecast_long(spark: SparkSession, data_dir: str, level: str = "0.5") -> DataFrame:
    """One row per line and element of the ``level`` path, with its week (nulls kept)."""
    return unpack_level(lines(spark, data_dir), [MODEL, *SERIES_KEYS], level)


FORECAST_LONG_SQL = f"""
SELECT model_name, offense_category_id, precinct_id, k::INTEGER AS step,
       CAST(DATE '2019-12-30' + INTERVAL 7 DAY * (k - 1) AS DATE) AS period, quantiles['0.5'][k] AS predicted
FROM ({LINES_SQL}) l, range(1, 1000) r(k)
WHERE quantiles['0.5'] IS NOT NULL AND k <= len(quantiles['0.5'])
"""


def forecast_quantile_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per line and step with the 0.1, 0.5 and 0.9 values, passed through as given."""
    return unpack_bands(lines(spark, data_dir), [MODEL, *SERIES_KEYS])


FORECAST_QUANTILE_BANDS_SQL = f"""
SELECT model_name, offense_category_id, precinct_id, k::INTEGER AS step,
       CAST(DATE '2019-12-30' + INTERVAL 7 DAY * (k - 1) AS DATE) AS period,
       quantiles['0.1'][k] AS q10, quantiles['0.5'][k] AS q50, quantiles['0.9'][k] AS q90
FROM ({LINES_SQL}) l, range(1, 1000) r(k)
WHERE k <= greatest(coalesce(len(quantiles['0.1']), 0), coalesce(len(quantiles['0.5']), 0),
                    coalesce(len(quantiles['0.9']), 0))
"""


def forecast_record_audit(spark: SparkSession, data_dir: str, horizon: int = 52) -> DataFrame:
    """Per model: line counts and counts of faulty lines (keys, median, horizon, crossing, negative).

    Repeats are collapsed first with their multiplicity (a partial aggregate), so
    the per-model pass sees each distinct line once and weights it by its copies.
    """
    rec = read_forecast_records(spark, data_dir)
    d = rec.groupBy(*rec.columns).agg(F.count(F.lit(1)).alias("copies"))
    q1, q5, q9 = path("0.1"), path("0.5"), path("0.9")
    bad_length = F.exists(F.array(q1, q5, q9), lambda p: p.isNotNull() & (F.size(p) != horizon))
    longest = F.greatest(*[F.coalesce(F.size(p), F.lit(0)) for p in (q1, q5, q9)])
    positions = F.sequence(F.lit(1), F.greatest(longest, F.lit(1)))

    def crosses(i):
        a, b, c = F.try_element_at(q1, i), F.try_element_at(q5, i), F.try_element_at(q9, i)
        return F.coalesce(a > b, F.lit(False)) | F.coalesce(b > c, F.lit(False))

    crossing = F.exists(positions, crosses) & (longest > 0)
    negative = F.exists(F.array(q1, q5, q9), lambda p: F.coalesce(
        F.exists(p, lambda x: F.coalesce(x < 0, F.lit(False))), F.lit(False)))
    w = F.col("copies")

    def weighted(cond):
        return F.sum(F.when(cond, w).otherwise(0)).cast("bigint")

    return d.groupBy(MODEL).agg(
        F.sum(w).cast("bigint").alias("lines"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.count_distinct(CATEGORY, PRECINCT).alias("series"),
        weighted(F.col(CATEGORY).isNull()).alias("null_category"),
        weighted(q5.isNull()).alias("missing_median"),
        weighted(bad_length).alias("bad_length"),
        weighted(crossing).alias("crossing"),
        weighted(negative).alias("negative"))


FORECAST_RECORD_AUDIT_SQL = """
WITH f AS (SELECT *, quantiles['0.1'] AS a, quantiles['0.5'] AS b, quantiles['0.9'] AS c FROM forecast_records),
g AS (SELECT *,
        (a IS NOT NULL AND len(a) <> 52) OR (b IS NOT NULL AND len(b) <> 52) OR (c IS NOT NULL AND len(c) <> 52) AS bad_len,
        coalesce((SELECT bool_or(coalesce(a[i] > b[i], false) OR coalesce(b[i] > c[i], false))
                  FROM range(1, greatest(coalesce(len(a), 0), coalesce(len(b), 0), coalesce(len(c), 0)) + 1) r(i)),
                 false) AS cross_,
        coalesce(list_min(a) < 0, false) OR coalesce(list_min(b) < 0, false) OR coalesce(list_min(c) < 0, false) AS neg
      FROM f)
SELECT model_name, count(*) AS lines,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM forecast_records x WHERE x.model_name = g.model_name)) AS distinct_lines,
       count(DISTINCT (offense_category_id, precinct_id)) FILTER (WHERE offense_category_id IS NOT NULL) AS series,
       count(*) FILTER (WHERE offense_category_id IS NULL) AS null_category,
       count(*) FILTER (WHERE b IS NULL) AS missing_median,
       count(*) FILTER (WHERE bad_len) AS bad_length,
       count(*) FILTER (WHERE cross_) AS crossing,
       count(*) FILTER (WHERE neg) AS negative
FROM g GROUP BY model_name
"""


def median_report(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    long = unpack_level(lines(spark, data_dir).where(F.col(MODEL) == model), SERIES_KEYS, "0.5")
    return report_rows(precinct_arrays(spark, data_dir), series_forecast_maps(long, SERIES_KEYS), SERIES_KEYS)


def forecast_report(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL,
                    output: str | None = None) -> DataFrame:
    """Every precinct panel row with ``model``'s median forecast for that week (null where none).

    The report is written as headered CSV to ``output`` (by default a new folder under
    the shared checkpoint folder), overwriting, and the written copy is returned.
    """
    output = result_dir(spark, "forecast_report", output)
    write_csv(median_report(spark, data_dir, model), output)
    return read_csv(spark, output, "offense_category_id string, precinct_id bigint, period date, target bigint, "
                                   "predicted double")


# DuckDB: the median forecasts of one model, averaged over distinct lines per series and week.
MEDIAN_SQL = f"""
SELECT offense_category_id, precinct_id, CAST(DATE '2019-12-30' + INTERVAL 7 DAY * (k - 1) AS DATE) AS period,
       avg(quantiles['0.5'][k]) AS predicted
FROM ({LINES_SQL}) l, range(1, 1000) r(k)
WHERE model_name = 'wkfc-r3-t01-model' AND quantiles['0.5'] IS NOT NULL AND k <= len(quantiles['0.5'])
  AND quantiles['0.5'][k] IS NOT NULL
GROUP BY ALL
"""

FORECAST_REPORT_SQL = f"""
SELECT a.offense_category_id, a.precinct_id, a.period, a.target, f.predicted
FROM ({PRECINCT_PANEL_SQL}) a LEFT JOIN ({MEDIAN_SQL}) f
  ON f.offense_category_id = a.offense_category_id AND f.precinct_id = a.precinct_id AND f.period = a.period
"""


def scored_weeks(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """The forecast report rows that carry a prediction."""
    return median_report(spark, data_dir, model).where(F.col("predicted").isNotNull())


SCORED_WEEKS_SQL = f"SELECT * FROM ({FORECAST_REPORT_SQL}) WHERE predicted IS NOT NULL"

# The report calendar of the year-week report: weekly Wednesdays from
# 2020-01-01, at most 54 of them (the extra ticks are cut by the shorter path).
REPORT_FIRST_WEDNESDAY = dt.date(2020, 1, 1)
REPORT_TICKS = 54


def forecast_report_reference_labels(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL,
                                     output: str | None = None) -> DataFrame:
    """The report keyed by calendar-year/ISO-week labels, with forecasts dated on weekly Wednesdays.

    Actuals are counted per label with only observed labels as the spine; element
    ``k`` of the median path is dated ``2020-01-01 + 7 (k - 1)`` for ``k`` up to the
    shorter of the path and 54 ticks, and matched to actuals by its label. The report
    is written as headered CSV like ``forecast_report``'s.
    """
    output = result_dir(spark, "forecast_report_reference_labels", output)
    counts = year_week_counts(read_offense_reports(spark, data_dir), SERIES_KEYS)
    actuals = observed_panel(counts, SERIES_KEYS, "year_week")
    ls = lines(spark, data_dir).where(F.col(MODEL) == model)
    e = ls.select(*SERIES_KEYS, F.posexplode(F.slice(path("0.5"), 1, REPORT_TICKS)).alias("pos", "predicted"))
    e = e.withColumn("week_of", add_weeks(F.lit(REPORT_FIRST_WEDNESDAY), F.col("pos")))
    f = (e.groupBy(*SERIES_KEYS, calendar_year_week_label("week_of").alias("year_week"))
         .agg(F.avg("predicted").alias("predicted"), F.min("week_of").alias("week_of")))
    report = actuals.join(f, [*SERIES_KEYS, "year_week"], "left").select(
        *SERIES_KEYS, "year_week", "target", "predicted", "week_of")
    write_csv(report, output)
    return read_csv(spark, output, "offense_category_id string, precinct_id bigint, year_week string, target bigint, "
                                   "predicted double, week_of date")


YEAR_WEEK_REPORT_SQL = f"""
WITH k AS (
  SELECT offense_category_id, precinct_id, offense_id,
         strftime({{t}}, '%Y') || '-' || lpad(CAST(weekofyear({{t}}) AS VARCHAR), 2, '0') AS year_week
  FROM offense_reports WHERE {{t}} IS NOT NULL AND offense_category_id IS NOT NULL
),
counts AS (SELECT offense_category_id, precinct_id, year_week, count(offense_id) AS target FROM k GROUP BY ALL),
spine AS (SELECT DISTINCT year_week FROM k),
ser AS (SELECT DISTINCT offense_category_id, precinct_id FROM k),
a AS (SELECT s.offense_category_id, s.precinct_id, w.year_week, coalesce(n.target, 0)::BIGINT AS target
      FROM ser s CROSS JOIN spine w LEFT JOIN counts n
        ON n.offense_category_id = s.offense_category_id AND n.precinct_id = s.precinct_id AND n.year_week = w.year_week),
e AS (SELECT offense_category_id, precinct_id, quantiles['0.5'][i] AS predicted,
             CAST(DATE '2020-01-01' + INTERVAL 7 DAY * (i - 1) AS DATE) AS week_of
      FROM ({LINES_SQL}) l, range(1, 55) r(i)
      WHERE model_name = 'wkfc-r3-t01-model' AND quantiles['0.5'] IS NOT NULL AND i <= len(quantiles['0.5'])),
f AS (SELECT offense_category_id, precinct_id,
             strftime(week_of, '%Y') || '-' || lpad(CAST(weekofyear(week_of) AS VARCHAR), 2, '0') AS year_week,
             avg(predicted) AS predicted, min(week_of) AS week_of FROM e GROUP BY ALL)
SELECT a.offense_category_id, a.precinct_id, a.year_week, a.target, f.predicted, f.week_of
FROM a LEFT JOIN f ON f.offense_category_id = a.offense_category_id AND f.precinct_id = a.precinct_id
                   AND f.year_week = a.year_week
""".replace("{t}", "(coalesce(try_strptime(trim(reported_date), '%m/%d/%Y %I:%M:%S %p'), "
                   "try_strptime(trim(reported_date), '%Y-%m-%d %H:%M:%S')))")


def scored_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (line, step) with an actual week: model, series, step, period, q10/q50/q90 and target."""
    return points_with_actuals(lines(spark, data_dir), precinct_arrays(spark, data_dir), SERIES_KEYS)


# DuckDB: every distinct line and step with an actual row of the precinct panel.
POINTS_SQL = f"""
WITH a AS ({PRECINCT_PANEL_SQL}),
b AS (SELECT model_name, offense_category_id, precinct_id, k AS step,
             CAST(DATE '2019-12-30' + INTERVAL 7 DAY * (k - 1) AS DATE) AS period,
             quantiles['0.1'][k] AS q10, quantiles['0.5'][k] AS q50, quantiles['0.9'][k] AS q90, l.line_id
      FROM (SELECT *, row_number() OVER () AS line_id FROM ({LINES_SQL})) l, range(1, 1000) r(k)
      WHERE k <= greatest(coalesce(len(quantiles['0.1']), 0), coalesce(len(quantiles['0.5']), 0),
                          coalesce(len(quantiles['0.9']), 0)))
SELECT b.*, a.target FROM b JOIN a
  ON a.offense_category_id = b.offense_category_id AND a.precinct_id = b.precinct_id AND a.period = b.period
"""


def holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE and MAE of each model's median against held-out actual weeks, per series and pooled per model.

    Distinct lines of one model, series and week are averaged first. Both
    grains come from one grouping-sets aggregate; the pooled row has null keys.
    """
    pts = scored_points(spark, data_dir).where(F.col("q50").isNotNull())
    med = pts.groupBy(MODEL, *SERIES_KEYS, "period").agg(F.avg("q50").alias("median"), F.first("target").alias("y"))
    err = F.col("median") - F.col("y")
    return (med.withColumn("err", err)
            .groupingSets([[MODEL, *SERIES_KEYS], [MODEL]], MODEL, *SERIES_KEYS)
            .agg(F.count(F.lit(1)).alias("points"), F.sqrt(F.avg(F.col("err") * F.col("err"))).alias("rmse"),
                 F.avg(F.abs("err")).alias("mae")))


HOLDOUT_RMSE_SQL = f"""
WITH p AS ({POINTS_SQL}),
m AS (SELECT model_name, offense_category_id, precinct_id, period, avg(q50) - min(target) AS err
      FROM p WHERE q50 IS NOT NULL GROUP BY ALL)
SELECT model_name, offense_category_id, precinct_id, count(*) AS points, sqrt(avg(err * err)) AS rmse,
       avg(abs(err)) AS mae
FROM m GROUP BY GROUPING SETS ((model_name, offense_category_id, precinct_id), (model_name))
"""


def interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often actual counts fall inside each model's 0.1-0.9 band (bounds included)."""
    pts = scored_points(spark, data_dir).where(F.col("q10").isNotNull() & F.col("q90").isNotNull())
    below = F.col("target") < F.col("q10")
    above = F.col("target") > F.col("q90")
    agg = pts.groupBy(MODEL).agg(
        F.count(F.lit(1)).alias("points"), F.count(F.when(below, 1)).alias("below"),
        F.count(F.when(above, 1)).alias("above"), F.count(F.when(~below & ~above, 1)).alias("covered"))
    return agg.withColumn("coverage", F.col("covered") / F.col("points"))


INTERVAL_COVERAGE_SQL = f"""
WITH p AS (SELECT * FROM ({POINTS_SQL}) WHERE q10 IS NOT NULL AND q90 IS NOT NULL)
SELECT model_name, count(*) AS points, count(*) FILTER (WHERE target < q10) AS below,
       count(*) FILTER (WHERE target > q90) AS above,
       count(*) FILTER (WHERE target >= q10 AND target <= q90) AS covered,
       count(*) FILTER (WHERE target >= q10 AND target <= q90) / count(*) AS coverage
FROM p GROUP BY model_name
"""


def weighted_quantile_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted quantile loss per model and level: 2 x sum of pinball losses / sum of |actual|."""
    pts = scored_points(spark, data_dir)
    per_level = pts.select(MODEL, "target", F.explode(F.array(*[
        F.struct(F.lit(lv).alias("level"), F.lit(float(lv)).alias("tau"), F.col(BAND_NAMES[lv]).alias("q"))
        for lv in QUANTILE_LEVELS])).alias("l")).select(MODEL, "target", "l.*").where(F.col("q").isNotNull())
    y, q, tau = F.col("target"), F.col("q"), F.col("tau")
    loss = tau * F.greatest(y - q, F.lit(0.0)) + (1 - tau) * F.greatest(q - y, F.lit(0.0))
    agg = per_level.groupBy(MODEL, "level").agg(
        F.count(F.lit(1)).alias("points"), F.sum(loss).alias("_loss"), F.sum(F.abs(y)).alias("_scale"))
    return agg.select(MODEL, "level", "points",
                      F.when(F.col("_scale") != 0, 2 * F.col("_loss") / F.col("_scale")).alias("wql"))


WEIGHTED_QUANTILE_LOSS_SQL = f"""
WITH p AS ({POINTS_SQL}),
l AS (SELECT model_name, '0.1' AS level, 0.1 AS tau, q10 AS q, target FROM p
      UNION ALL SELECT model_name, '0.5', 0.5, q50, target FROM p
      UNION ALL SELECT model_name, '0.9', 0.9, q90, target FROM p)
SELECT model_name, level, count(*) AS points,
       CASE WHEN sum(abs(target)) <> 0 THEN
         2 * sum(tau * greatest(target - q, 0) + (1 - tau) * greatest(q - target, 0)) / sum(abs(target)) END AS wql
FROM l WHERE q IS NOT NULL GROUP BY model_name, level
"""


def error_by_horizon_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median error by forecast step per model, pooled over series: points, MAE, RMSE and bias."""
    pts = scored_points(spark, data_dir).where(F.col("q50").isNotNull())
    err = F.col("q50") - F.col("target")
    return pts.groupBy(MODEL, "step").agg(
        F.count(F.lit(1)).alias("points"), F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(err).alias("bias"))


ERROR_BY_HORIZON_STEP_SQL = f"""
SELECT model_name, step::INTEGER AS step, count(*) AS points, avg(abs(q50 - target)) AS mae,
       sqrt(avg((q50 - target) * (q50 - target))) AS rmse, avg(q50 - target) AS bias
FROM ({POINTS_SQL}) WHERE q50 IS NOT NULL GROUP BY ALL
"""


def seasonal_naive_forecast(spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF, horizon: int = 52,
                            season_weeks: int = 52) -> DataFrame:
    """Seasonal-naive forecast of every weekly series: each week repeats the count a season earlier."""
    a = weekly_arrays(spark, data_dir)
    e = a.select("series_id", "start", "values", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    period = add_weeks(F.lit(cutoff), F.col("step") - 1)
    prior_pos = F.datediff(add_weeks(period, -season_weeks), F.col("start")) / 7
    inside = (prior_pos >= 0) & (prior_pos < F.size("values"))
    return e.select("series_id", F.col("step").cast("int").alias("step"), period.alias("period"),
                    F.when(inside, F.col("values")[prior_pos.cast("int")].cast("double")).alias("predicted"))


SEASONAL_NAIVE_FORECAST_SQL = f"""
WITH p AS ({WEEKLY_PANEL_SQL}),
s AS (SELECT DISTINCT series_id FROM p),
g AS (SELECT series_id, k::INTEGER AS step, CAST(DATE '2019-12-30' + INTERVAL 7 DAY * (k - 1) AS DATE) AS period
      FROM s, range(1, 53) r(k))
SELECT g.series_id, g.step, g.period, CAST(p.target AS DOUBLE) AS predicted
FROM g LEFT JOIN p ON p.series_id = g.series_id AND p.period = g.period - INTERVAL 364 DAY
"""


def seasonal_naive_report(spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF,
                          horizon: int = 52, season_weeks: int = 52) -> DataFrame:
    """The precinct report with seasonal-naive predictions in the ``horizon`` weeks from ``cutoff``."""
    a = precinct_arrays(spark, data_dir)
    e = a.select(*SERIES_KEYS, "values", F.posexplode("periods").alias("pos", "period"))
    in_horizon = (F.col("period") >= F.lit(cutoff)) & (F.col("period") <= add_weeks(F.lit(cutoff), horizon - 1))
    prior = F.when(in_horizon & (F.col("pos") >= season_weeks),
                   F.col("values")[F.col("pos") - season_weeks].cast("double"))
    return e.select(*SERIES_KEYS, "period", F.col("values")[F.col("pos")].alias("target"), prior.alias("predicted"))


SEASONAL_NAIVE_REPORT_SQL = f"""
WITH p AS ({PRECINCT_PANEL_SQL})
SELECT c.offense_category_id, c.precinct_id, c.period, c.target,
       CASE WHEN c.period BETWEEN DATE '2019-12-30' AND DATE '2019-12-30' + INTERVAL 357 DAY
            THEN CAST(b.target AS DOUBLE) END AS predicted
FROM p c LEFT JOIN p b ON b.offense_category_id = c.offense_category_id AND b.precinct_id = c.precinct_id
                       AND b.period = c.period - INTERVAL 364 DAY
"""


def seasonal_naive_holdout_rmse(spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF,
                                horizon: int = 52) -> DataFrame:
    """Holdout RMSE and MAE of the seasonal-naive stand-in per (category, precinct) and pooled (null keys)."""
    r = seasonal_naive_report(spark, data_dir, cutoff, horizon).where(F.col("predicted").isNotNull())
    err = F.col("predicted") - F.col("target")
    return (r.withColumn("err", err)
            .groupingSets([SERIES_KEYS, []], *SERIES_KEYS)
            .agg(F.count(F.lit(1)).alias("points"), F.sqrt(F.avg(F.col("err") * F.col("err"))).alias("rmse"),
                 F.avg(F.abs("err")).alias("mae")))


SEASONAL_NAIVE_HOLDOUT_RMSE_SQL = f"""
SELECT offense_category_id, precinct_id, count(*) AS points, sqrt(avg((predicted - target) * (predicted - target))) AS rmse,
       avg(abs(predicted - target)) AS mae
FROM ({SEASONAL_NAIVE_REPORT_SQL}) WHERE predicted IS NOT NULL
GROUP BY GROUPING SETS ((offense_category_id, precinct_id), ())
"""


def quantile_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and level, the share of actual weeks below the forecast quantile (0.1, 0.5 and 0.9).

    A calibrated forecaster has ``share_below`` near the level; ``share_at_or_below``
    shows how much of the gap is ties, which are common for small counts.
    """
    pts = scored_points(spark, data_dir)
    per_level = pts.select(MODEL, "target", F.explode(F.array(*[
        F.struct(F.lit(lv).alias("level"), F.col(BAND_NAMES[lv]).alias("q")) for lv in QUANTILE_LEVELS
    ])).alias("l")).select(MODEL, "target", "l.*").where(F.col("q").isNotNull())
    agg = per_level.groupBy(MODEL, "level").agg(
        F.count(F.lit(1)).alias("points"), F.count(F.when(F.col("target") < F.col("q"), 1)).alias("_below"),
        F.count(F.when(F.col("target") <= F.col("q"), 1)).alias("_at_or_below"))
    return agg.select(MODEL, "level", "points", (F.col("_below") / F.col("points")).alias("share_below"),
                      (F.col("_at_or_below") / F.col("points")).alias("share_at_or_below"))


QUANTILE_CALIBRATION_SQL = f"""
WITH p AS ({POINTS_SQL}),
l AS (SELECT model_name, '0.1' AS level, q10 AS q, target FROM p
      UNION ALL SELECT model_name, '0.5', q50, target FROM p
      UNION ALL SELECT model_name, '0.9', q90, target FROM p)
SELECT model_name, level, count(*) AS points, count(*) FILTER (WHERE target < q) / count(*) AS share_below,
       count(*) FILTER (WHERE target <= q) / count(*) AS share_at_or_below
FROM l WHERE q IS NOT NULL GROUP BY model_name, level
"""
