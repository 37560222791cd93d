"""Packed training channels: packing the panels, and checks over packed series.

``training_series`` holds series packed by an earlier export, one row per
channel ('train' or 'test') and series (category, precinct), with text targets.
Jobs here read it with a declared schema, drop exact repeats and work on one
row per series; pairing the two channels of a series is one aggregation by
series key, not a join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.time import add_weeks, calendar_year_week_label
from panelcast.operators.panel import dense_arrays
from panelcast.operators.quality import distinct_rows, normal_category
from panelcast.operators.series import count_equal, non_null_count, numbers_from_text, total_double
from panelcast.plans.panels import (CATEGORY, CUTOFF, PRECINCT, PRECINCT_PANEL_SQL, WEEKLY_PANEL_SQL,
                                    kept_weekly_counts, normal_sql)
from panelcast.session import result_dir
from panelcast.sources.series_json import read_channels, write_channels
from panelcast.sources.tables import read_offense_reports, read_training_series_raw

SERIES_KEYS = [CATEGORY, PRECINCT]
SERIES_KEY_TYPES = [(CATEGORY, T.StringType()), (PRECINCT, T.LongType())]
HORIZON = 52
CONTEXT = 155

# DuckDB: training_series with exact repeats once and targets as numbers.
TRAINING_SERIES_SQL = """
SELECT channel, offense_category_id, precinct_id, CAST(CAST(start AS TIMESTAMP) AS DATE) AS start,
       list_transform(target, lambda x: CASE WHEN x = 'NaN' THEN NULL ELSE CAST(x AS DOUBLE) END) AS target
FROM (SELECT DISTINCT * FROM training_series)
"""


def load_training_series_from(raw: DataFrame) -> DataFrame:
    """Typed packed series: exact repeats once, ``start`` a date, targets doubles ('NaN' null)."""
    return distinct_rows(raw).select(
        "channel", CATEGORY, PRECINCT,
        F.to_date(F.col("start").try_cast("timestamp_ntz")).alias("start"),
        numbers_from_text(F.col("target")).alias("target"))


def load_training_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read packed training series with a declared schema and numeric targets."""
    return load_training_series_from(read_training_series_raw(spark, data_dir))


LOAD_TRAINING_SERIES_SQL = TRAINING_SERIES_SQL


def channel(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return load_training_series(spark, data_dir).where(F.col("channel") == name).drop("channel")


def paired_channels(series: DataFrame) -> DataFrame:
    """One row per series with ``train_start, train, test_start, test`` (null where a channel is missing)."""
    def pick(ch: str, c: str) -> Column:
        return F.max(F.when(F.col("channel") == ch, F.col(c))).alias(f"{ch}_{c}" if c == "start" else ch)

    return series.groupBy(*SERIES_KEYS).agg(
        pick("train", "start"), pick("train", "target"), pick("test", "start"), pick("test", "target"))


def context_budget(spark: SparkSession, data_dir: str, horizon: int = HORIZON, context: int = CONTEXT) -> DataFrame:
    """Per training series: length, longest usable context (length - horizon), and whether ``context`` fits."""
    t = channel(spark, data_dir, "train")
    n = F.size("target")
    return t.select(*SERIES_KEYS, n.alias("train_len"), (n - horizon).alias("max_context"),
                    ((n - horizon) >= context).alias("eligible"))


CONTEXT_BUDGET_SQL = f"""
SELECT offense_category_id, precinct_id, len(target)::INTEGER AS train_len, (len(target) - 52)::INTEGER AS max_context,
       len(target) - 52 >= 155 AS eligible
FROM ({TRAINING_SERIES_SQL}) WHERE channel = 'train'
"""


def windows_from(series: DataFrame, context: int = CONTEXT, horizon: int = HORIZON, stride: int = 1,
                 keys=SERIES_KEYS, short: bool = False) -> DataFrame:
    """Cut packed series into (context, horizon) examples at every ``stride``-th origin where both fit.

    Origin ``o`` is a 0-based position: the context is elements ``o-context ..
    o-1`` and the horizon elements ``o .. o+horizon-1``; ``origin_period`` is the
    date of element ``o``. Series shorter than ``context + horizon`` give no rows;
    with ``short`` each gives one, with the longest context that leaves a whole
    horizon, or with one value of context and the rest as horizon. A single value
    gives no row.
    """
    n = F.size("target")
    first = F.greatest(F.lit(1), F.least(F.lit(context), n - horizon)) if short else F.lit(context)
    origins = F.when(n >= (2 if short else context + horizon),
                     F.sequence(first, F.greatest(first, n - horizon), F.lit(stride)))
    e = series.select(*keys, "start", "target", F.explode(origins).alias("origin"))
    return e.select(
        *keys, F.col("origin").cast("int").alias("origin"), add_weeks("start", F.col("origin")).alias("origin_period"),
        F.slice("target", F.greatest(F.col("origin") - context, F.lit(0)) + 1,
                F.least(F.col("origin"), F.lit(context))).alias("context_values"),
        F.slice("target", F.col("origin") + 1, horizon).alias("horizon_values"))


def training_windows(spark: SparkSession, data_dir: str, context: int = CONTEXT, horizon: int = HORIZON,
                     stride: int = 1) -> DataFrame:
    """Context and horizon examples of every training series at each weekly origin where both fit."""
    return windows_from(channel(spark, data_dir, "train"), context, horizon, stride)


TRAINING_WINDOWS_SQL = f"""
WITH t AS (SELECT * FROM ({TRAINING_SERIES_SQL}) WHERE channel = 'train' AND len(target) >= 207),
o AS (SELECT *, unnest(range(155, len(target) - 52 + 1)) AS origin FROM t)
SELECT offense_category_id, precinct_id, origin::INTEGER AS origin,
       CAST(start + INTERVAL 7 DAY * origin AS DATE) AS origin_period,
       target[origin - 155 + 1 : origin] AS context_values, target[origin + 1 : origin + 52] AS horizon_values
FROM o
"""


def packed_series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel and series: length, missing points, total, zeros, range and mean."""
    s = load_training_series(spark, data_dir)
    v = F.col("target")
    present = non_null_count(v)
    tot = total_double(v)
    return s.select(
        "channel", *SERIES_KEYS, F.size(v).alias("points"), (F.size(v) - present).alias("missing"),
        tot.alias("total"), count_equal(v, 0.0).alias("zeros"),
        F.array_min(v).alias("min_value"), F.array_max(v).alias("max_value"),
        F.when(present > 0, tot / present).alias("mean_value"))


PACKED_SERIES_PROFILE_SQL = f"""
SELECT channel, offense_category_id, precinct_id, len(target)::INTEGER AS points,
       (len(target) - len(list_filter(target, lambda x: x IS NOT NULL)))::INTEGER AS missing,
       list_sum(target) AS total, len(list_filter(target, lambda x: x = 0))::INTEGER AS zeros,
       list_min(target) AS min_value, list_max(target) AS max_value, list_avg(target) AS mean_value
FROM ({TRAINING_SERIES_SQL})
"""


def channel_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: both channel lengths, equal starts, and whether train is a prefix of test."""
    p = paired_channels(load_training_series(spark, data_dir))
    train, test = F.col("train"), F.col("test")
    both = train.isNotNull() & test.isNotNull()
    n_train, n_test = F.size(train), F.size(test)
    positions = F.sequence(F.lit(1), F.greatest(n_train, F.lit(1)))
    # 1-based positions where train differs from test (nulls equal nulls; a missing test element differs).
    differs = F.filter(positions, lambda i: (i <= n_train) & (
        (i > n_test) | ~F.try_element_at(train, i).eqNullSafe(F.try_element_at(test, i))))
    first = F.when(both & (n_train > 0), F.array_min(differs))
    return p.select(
        *SERIES_KEYS,
        F.when(train.isNotNull(), n_train).alias("train_len"),
        F.when(test.isNotNull(), n_test).alias("test_len"),
        F.when(both, F.col("train_start") == F.col("test_start")).alias("same_start"),
        F.when(both, (n_train <= n_test) & first.isNull()).alias("is_prefix"),
        first.cast("int").alias("first_mismatch"))


CHANNEL_CONSISTENCY_SQL = f"""
WITH s AS ({TRAINING_SERIES_SQL}),
p AS (SELECT offense_category_id, precinct_id,
             max(start) FILTER (WHERE channel = 'train') AS train_start,
             max(target) FILTER (WHERE channel = 'train') AS train,
             max(start) FILTER (WHERE channel = 'test') AS test_start,
             max(target) FILTER (WHERE channel = 'test') AS test
      FROM s GROUP BY ALL),
m AS (SELECT *, (SELECT min(i) FROM range(1, len(train) + 1) r(i)
                 WHERE i > len(test) OR train[i] IS DISTINCT FROM test[i]) AS fm FROM p)
SELECT offense_category_id, precinct_id, len(train)::INTEGER AS train_len, len(test)::INTEGER AS test_len,
       CASE WHEN train IS NOT NULL AND test IS NOT NULL THEN train_start = test_start END AS same_start,
       CASE WHEN train IS NOT NULL AND test IS NOT NULL THEN len(train) <= len(test) AND fm IS NULL END AS is_prefix,
       CASE WHEN train IS NOT NULL AND test IS NOT NULL THEN fm END::INTEGER AS first_mismatch
FROM m
"""


def forecast_calendar(spark: SparkSession, data_dir: str, horizon: int = HORIZON) -> DataFrame:
    """For every test series, the dates and week labels of the ``horizon`` weeks after its last input week."""
    t = channel(spark, data_dir, "test")
    last = add_weeks("start", F.size("target") - 1)
    e = t.select(*SERIES_KEYS, last.alias("_last"), F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    period = add_weeks("_last", F.col("step"))
    return e.select(*SERIES_KEYS, F.col("step").cast("int").alias("step"), period.alias("period"),
                    calendar_year_week_label(period).alias("week_label"))


FORECAST_CALENDAR_SQL = f"""
WITH t AS (SELECT * FROM ({TRAINING_SERIES_SQL}) WHERE channel = 'test'),
e AS (SELECT offense_category_id, precinct_id, CAST(start + INTERVAL 7 DAY * (len(target) - 1 + s) AS DATE) AS period,
             s AS step FROM t, range(1, 53) r(s))
SELECT offense_category_id, precinct_id, step::INTEGER AS step, period,
       strftime(period, '%Y') || '-' || lpad(CAST(weekofyear(period) AS VARCHAR), 2, '0') AS week_label
FROM e
"""


def baseline_yardsticks(spark: SparkSession, data_dir: str, horizon: int = HORIZON, season: int = 52) -> DataFrame:
    """RMSE of three stand-in forecasts over the ``horizon`` test elements after each train array.

    Methods: last_value (test element L), seasonal_naive (the element ``season``
    positions earlier) and training_mean (mean of the non-null test elements 1..L),
    L being the train length. Pooled over all series with both channels.
    """
    p = paired_channels(load_training_series(spark, data_dir)).where(
        F.col("train").isNotNull() & F.col("test").isNotNull())
    L = F.size("train")
    first_l = F.slice("test", 1, L)
    mean_l = F.aggregate(first_l, F.lit(0.0), lambda a, x: a + F.coalesce(x, F.lit(0.0))) / non_null_count(first_l)
    p = p.select("test", L.alias("L"), F.when(L > 0, F.try_element_at("test", L)).alias("last_value"),
                 F.when(non_null_count(first_l) > 0, mean_l).alias("training_mean"))
    last_pos = F.least(F.col("L") + horizon, F.size("test"))
    pts = p.select("*", F.explode(F.when(last_pos > F.col("L"), F.sequence(F.col("L") + 1, last_pos))).alias("i"))
    pts = pts.select(
        F.try_element_at("test", F.col("i")).alias("actual"),
        F.explode(F.array(
            F.struct(F.lit("last_value").alias("method"), F.col("last_value").alias("f")),
            F.struct(F.lit("seasonal_naive").alias("method"),
                     F.when(F.col("i") - season >= 1, F.try_element_at("test", F.col("i") - season)).alias("f")),
            F.struct(F.lit("training_mean").alias("method"), F.col("training_mean").alias("f")),
        )).alias("m")).select("actual", "m.method", "m.f")
    err = F.col("f") - F.col("actual")
    return (pts.where(F.col("actual").isNotNull() & F.col("f").isNotNull())
            .groupBy("method").agg(F.count(F.lit(1)).alias("points"), F.sqrt(F.avg(err * err)).alias("rmse")))


BASELINE_YARDSTICKS_SQL = f"""
WITH s AS ({TRAINING_SERIES_SQL}),
p AS (SELECT offense_category_id, precinct_id, max(target) FILTER (WHERE channel = 'train') AS train,
             max(target) FILTER (WHERE channel = 'test') AS test FROM s GROUP BY ALL),
q AS (SELECT test, len(train) AS L, test[len(train)] AS last_value, list_avg(test[1:len(train)]) AS training_mean
      FROM p WHERE train IS NOT NULL AND test IS NOT NULL),
pts AS (SELECT q.*, i, test[i] AS actual FROM q, range(1, 100000) r(i) WHERE i > L AND i <= L + 52 AND i <= len(test)),
m AS (SELECT 'last_value' AS method, actual, last_value AS f FROM pts
      UNION ALL SELECT 'seasonal_naive', actual, CASE WHEN i - 52 >= 1 THEN test[i - 52] END FROM pts
      UNION ALL SELECT 'training_mean', actual, training_mean FROM pts)
SELECT method, count(*) AS points, sqrt(avg((f - actual) * (f - actual))) AS rmse
FROM m WHERE actual IS NOT NULL AND f IS NOT NULL GROUP BY method
"""


def pack_channels(arrays: DataFrame, keys, cutoff: dt.date) -> DataFrame:
    """Packed dense arrays -> one row per channel and series: 'train' (periods before ``cutoff``) and 'test' (all).

    ``start`` is the panel's first week for both channels; targets are doubles in
    week order. A channel with no weeks gives no row.
    """
    zipped = F.arrays_zip(F.col("periods").alias("p"), F.col("values").alias("v"))
    train = F.transform(F.filter(zipped, lambda e: e["p"] < F.lit(cutoff)), lambda e: e["v"].cast("double"))
    test = F.transform("values", lambda v: v.cast("double"))
    e = arrays.select(*keys, "start", F.explode(F.array(
        F.struct(F.lit("train").alias("channel"), train.alias("target")),
        F.struct(F.lit("test").alias("channel"), test.alias("target")))).alias("c"))
    return e.select("c.channel", *keys, "start", "c.target").where(F.size("target") > 0)


def prepare_training_channels(spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF,
                              output: str | None = None) -> DataFrame:
    """Split the weekly panel at ``cutoff`` and pack each category into train and test target arrays.

    Both channels are written as JSON Lines (``output/channel=train`` and
    ``output/channel=test``, one record per series), overwriting, and the written copy is
    returned. By default ``output`` is a new folder under the shared checkpoint folder.
    """
    counts = kept_weekly_counts(read_offense_reports(spark, data_dir)).withColumnRenamed(CATEGORY, "series_id")
    packed = pack_channels(dense_arrays(counts, ["series_id"], "period", "week"), ["series_id"], cutoff)
    output = result_dir(spark, "prepare_training_channels", output)
    write_channels(packed, output)
    return read_channels(spark, output, [("series_id", T.StringType())])


def prepare_precinct_channels(spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF,
                              output: str | None = None) -> DataFrame:
    """Pack the precinct panel into train and test arrays per (category, precinct), written likewise."""
    counts = kept_weekly_counts(read_offense_reports(spark, data_dir), SERIES_KEYS)
    packed = pack_channels(dense_arrays(counts, SERIES_KEYS, "period", "week"), SERIES_KEYS, cutoff)
    output = result_dir(spark, "prepare_precinct_channels", output)
    write_channels(packed, output)
    return read_channels(spark, output, SERIES_KEY_TYPES)


FEATURE_CHANNELS = ("train", "test", "forecast")
FEATURES = [("cat", T.ArrayType(T.IntegerType())), ("dynamic_feat", T.ArrayType(T.ArrayType(T.IntegerType())))]


def category_codes(series: DataFrame, category: str = CATEGORY) -> DataFrame:
    """Add ``code``: the place, from 0, of the category's normal form among all distinct ones in code-point order.

    The forms travel as one row, which holds one text per category whatever the number of series.
    """
    forms = series.select(normal_category(category).alias("_form")).agg(F.array_sort(F.collect_set("_form")).alias("_forms"))
    place = F.array_position("_forms", normal_category(category)) - 1
    return series.crossJoin(F.broadcast(forms)).withColumn("code", place.cast("int")).drop("_forms")


def pack_feature_channels(arrays: DataFrame, cutoff: dt.date, horizon: int) -> DataFrame:
    """Packed dense arrays -> 'train', 'test' and 'forecast' rows with ``cat`` and ``dynamic_feat``.

    ``dynamic_feat`` holds the month and the year of each week. In 'forecast' it runs on for
    ``horizon`` weeks past the target, so the weeks to forecast have their features too.
    """
    weeks = F.size("periods")
    before = F.size(F.filter("periods", lambda d: d < F.lit(cutoff)))
    ahead = F.sequence(F.lit(0), F.size("periods") + horizon - 1)
    coded = category_codes(arrays).withColumn("_weeks", F.transform(ahead, lambda i: add_weeks(F.col("start"), i)))
    each = coded.select("*", F.explode(F.array(*[
        F.struct(F.lit(c).alias("channel"), n.alias("n"), m.alias("m"))
        for c, n, m in zip(FEATURE_CHANNELS, (before, weeks, weeks), (before, weeks, weeks + horizon))])).alias("_c"))
    calendar = F.slice("_weeks", 1, F.col("_c.m"))
    return each.where("_c.n > 0").select(
        "_c.channel", *SERIES_KEYS, "start",
        F.transform(F.slice("values", 1, F.col("_c.n")), lambda v: v.cast("double")).alias("target"),
        F.array("code").alias("cat"),
        F.array(F.transform(calendar, F.month), F.transform(calendar, F.year)).alias("dynamic_feat"))


def prepare_feature_channels(spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF, horizon: int = HORIZON,
                             output: str | None = None) -> DataFrame:
    """Pack the precinct panel with a category code and calendar features per series.

    Each channel is written as JSON Lines under ``output/channel=<name>``, overwriting, and
    the written copy is returned. By default ``output`` is a new folder under the shared checkpoint folder.
    """
    counts = kept_weekly_counts(read_offense_reports(spark, data_dir), SERIES_KEYS)
    packed = pack_feature_channels(dense_arrays(counts, SERIES_KEYS, "period", "week"), cutoff, horizon)
    output = result_dir(spark, "prepare_feature_channels", output)
    write_channels(packed, output, channels=FEATURE_CHANNELS)
    return read_channels(spark, output, SERIES_KEY_TYPES, FEATURE_CHANNELS, FEATURES)


def _channels_sql(panel_sql: str, keys: str) -> str:
    return f"""
WITH p AS ({panel_sql}), b AS (SELECT min(period) AS start FROM p),
c AS (SELECT 'train' AS channel, {keys}, list(CAST(target AS DOUBLE) ORDER BY period) AS target
      FROM p WHERE period < DATE '2019-12-30' GROUP BY {keys}
      UNION ALL
      SELECT 'test' AS channel, {keys}, list(CAST(target AS DOUBLE) ORDER BY period) AS target FROM p GROUP BY {keys})
SELECT channel, {keys}, b.start, target FROM c, b
"""


PREPARE_TRAINING_CHANNELS_SQL = _channels_sql(WEEKLY_PANEL_SQL, "series_id")
PREPARE_PRECINCT_CHANNELS_SQL = _channels_sql(PRECINCT_PANEL_SQL, "offense_category_id, precinct_id")

PREPARE_FEATURE_CHANNELS_SQL = f"""
WITH p AS ({PRECINCT_PANEL_SQL}), b AS (SELECT min(period) AS start, max(period) AS last FROM p),
n AS (SELECT *, {normal_sql('offense_category_id')} AS form FROM p),
k AS (SELECT form, (row_number() OVER (ORDER BY form) - 1)::INTEGER AS code FROM (SELECT DISTINCT form FROM n)),
h AS (SELECT unnest(['train', 'test', 'forecast']) AS channel),
w AS (SELECT channel, CAST(unnest(generate_series(start, CASE WHEN channel = 'forecast' THEN last + INTERVAL 364 DAY ELSE last END,
                                                  INTERVAL 7 DAY)) AS DATE) AS week FROM h, b),
f AS (SELECT channel, [list(month(week)::INTEGER ORDER BY week), list(year(week)::INTEGER ORDER BY week)] AS dynamic_feat
      FROM w WHERE channel <> 'train' OR week < DATE '2019-12-30' GROUP BY channel),
c AS (SELECT channel, offense_category_id, precinct_id, any_value(form) AS form,
             list(CAST(target AS DOUBLE) ORDER BY period) AS target
      FROM n, h WHERE channel <> 'train' OR period < DATE '2019-12-30' GROUP BY ALL)
SELECT channel, offense_category_id, precinct_id, b.start, target, [code] AS cat, dynamic_feat
FROM c JOIN k USING (form) JOIN f USING (channel), b
"""
