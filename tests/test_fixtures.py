"""Hand-worked cases: week keys, packing in both period modes, the report join and edge cases."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from panelcast.functions.time import iso_week_label, monday_of, parse_report_time, calendar_year_week_label
from panelcast.operators.forecasts import report_rows, series_forecast_maps, unpack_level
from panelcast.operators.panel import count_by_period, dense_arrays, dense_panel, observed_panel
from panelcast.operators.series import numbers_from_text
from panelcast.plans.channels import pack_channels

D = dt.date
T = dt.datetime

# Made-up events for the hand-worked cases.
EVENTS = [
    (1, T(2016, 1, 1, 10, 0, 0), "a"),     # ISO week belongs to the previous year
    (2, T(2016, 1, 4, 0, 0, 0), "a"),      # first instant of a week
    (3, T(2016, 1, 10, 23, 59, 59), "a"),  # last second of that week
    (4, T(2016, 1, 5, 12, 0, 0), "b"),     # late-starting series
    (5, T(2016, 1, 18, 8, 0, 0), "b"),     # follows a week with no events
    (None, T(2016, 1, 19, 8, 0, 0), "a"),  # null id counts as 0
    (7, None, "a"),                        # null time is dropped
    (8, T(2016, 1, 6, 9, 0, 0), None),     # null series is dropped
]


@pytest.fixture(scope="module")
def events(spark):
    return spark.createDataFrame(EVENTS, "event_id bigint, ts timestamp_ntz, series_id string")


def _arrays(df):
    return {r["series_id"]: list(r["values"]) for r in df.collect()}


def test_default_weekly_packing(events):
    counts = count_by_period(events.withColumn("period", monday_of("ts")), ["series_id"], "period", "event_id")
    a = dense_arrays(counts, ["series_id"], "period", "week")
    rows = a.collect()
    assert {tuple(r["periods"]) for r in rows} == {(D(2015, 12, 28), D(2016, 1, 4), D(2016, 1, 11), D(2016, 1, 18))}
    assert _arrays(a) == {"a": [1, 2, 0, 0], "b": [0, 1, 0, 1]}


def test_train_split_before_cutoff(events):
    counts = count_by_period(events.withColumn("period", monday_of("ts")), ["series_id"], "period", "event_id")
    packed = pack_channels(dense_arrays(counts, ["series_id"], "period", "week"), ["series_id"], D(2016, 1, 18))
    got = {(r["channel"], r["series_id"]): list(r["target"]) for r in packed.collect()}
    assert got[("train", "a")] == [1.0, 2.0, 0.0]
    assert got[("train", "b")] == [0.0, 1.0, 0.0]
    assert got[("test", "a")] == [1.0, 2.0, 0.0, 0.0]
    assert {r["start"] for r in packed.collect()} == {D(2015, 12, 28)}


def test_year_week_labels_observed_spine(events):
    counts = count_by_period(events.withColumn("year_week", calendar_year_week_label("ts")), ["series_id"],
                             "year_week", "event_id")
    panel = observed_panel(counts, ["series_id"], "year_week")
    got = {}
    for r in panel.orderBy("year_week").collect():
        got.setdefault(r["series_id"], []).append((r["year_week"], r["target"]))
    assert got["a"] == [("2016-01", 2), ("2016-03", 0), ("2016-53", 1)]
    assert got["b"] == [("2016-01", 1), ("2016-03", 1), ("2016-53", 0)]


@pytest.mark.parametrize("day, ref, iso, monday", [
    (D(2016, 1, 1), "2016-53", "2015-53", D(2015, 12, 28)),
    (D(2017, 1, 1), "2017-52", "2016-52", D(2016, 12, 26)),
    (D(2017, 12, 25), "2017-52", "2017-52", D(2017, 12, 25)),
    (D(2018, 12, 31), "2018-01", "2019-01", D(2018, 12, 31)),
    (D(2019, 12, 30), "2019-01", "2020-01", D(2019, 12, 30)),
    (D(2020, 1, 1), "2020-01", "2020-01", D(2019, 12, 30)),
    (D(2021, 1, 1), "2021-53", "2020-53", D(2020, 12, 28)),
])
def test_week_labels(spark, day, ref, iso, monday):
    r = spark.createDataFrame([(day,)], "d date").select(
        calendar_year_week_label("d").alias("ref"), iso_week_label("d").alias("iso"), monday_of("d").alias("m")).first()
    assert (r["ref"], r["iso"], r["m"]) == (ref, iso, monday)


def test_daily_run_gives_year_week_array_lengths(spark):
    days = spark.sql("SELECT explode(sequence(DATE'2016-01-01', DATE'2021-01-07')) AS d")
    labels = days.select(calendar_year_week_label("d").alias("l")).distinct()
    assert labels.count() == 264
    assert labels.where(F.col("l") < "2020-01").count() == 209


def test_forecast_report_join(spark, events):
    counts = count_by_period(events.withColumn("period", monday_of("ts")), ["series_id"], "period", "event_id")
    panel = dense_arrays(counts, ["series_id"], "period", "week")
    # Two made-up forecast lines starting on 2016-01-18.
    lines = spark.createDataFrame(
        [("a", {"0.1": [0.0, 0.0], "0.5": [1.0, 2.0], "0.9": [3.0, 4.0]}),
         ("b", {"0.1": [0.0, 0.0], "0.5": [1.0, 1.0], "0.9": [2.0, 3.0]})],
        "series_id string, q map<string, array<double>>").select(
        "series_id", F.struct(*[F.col("q")[lv].alias(lv) for lv in ("0.1", "0.5", "0.9")]).alias("quantiles"))
    long = unpack_level(lines, ["series_id"], "0.5", D(2016, 1, 18))
    rows = report_rows(panel, series_forecast_maps(long, ["series_id"]), ["series_id"]).collect()
    assert len(rows) == 8
    scored = [(r["series_id"], r["period"], r["target"], r["predicted"]) for r in rows if r["predicted"] is not None]
    assert sorted(scored) == [("a", D(2016, 1, 18), 0, 1.0), ("b", D(2016, 1, 18), 1, 1.0)]
    rmse = math.sqrt(sum((p - t) ** 2 for _, _, t, p in scored) / len(scored))
    assert rmse == pytest.approx(math.sqrt(0.5))


def test_quoted_and_plain_numbers_read_alike(spark):
    df = spark.createDataFrame([(["3.0", "0.0"],), (["3", "0"],), (["1", "NaN", "3"],)], "t array<string>")
    got = [list(r[0]) for r in df.select(numbers_from_text(F.col("t"))).collect()]
    assert got == [[3.0, 0.0], [3.0, 0.0], [1.0, None, 3.0]]


def test_non_number_text_fails(spark):
    # Made-up corrupted series text for the test.
    df = spark.createDataFrame([(["1", "x7"],)], "t array<string>")
    with pytest.raises(Exception):
        df.select(numbers_from_text(F.col("t"))).collect()


def test_packing_keeps_null_targets_in_place(spark):
    counts = spark.createDataFrame([("s", D(2016, 1, 4), 1), ("s", D(2016, 1, 11), None), ("s", D(2016, 1, 18), 3)],
                                   "series_id string, period date, target bigint")
    arr = F.transform(F.array_sort(F.collect_list(F.struct("period", "target"))), lambda e: e["target"])
    assert list(counts.groupBy("series_id").agg(arr.alias("v")).first()["v"]) == [1, None, 3]


def test_zip_is_cut_at_the_shorter_array(spark):
    df = spark.sql("SELECT sequence(1, 54) AS dates, sequence(1, 52) AS vals")
    n = df.select(F.size(F.arrays_zip(F.slice("dates", 1, F.least(F.size("dates"), F.size("vals"))),
                                      "vals")).alias("n")).first()["n"]
    assert n == 52


@pytest.mark.parametrize("text, want", [
    ("6/15/2016 11:31:00 PM", T(2016, 6, 15, 23, 31, 0)),
    (" 1/1/2016 12:57:23 AM ", T(2016, 1, 1, 0, 57, 23)),
    ("12/31/2019 12:02:03 PM", T(2019, 12, 31, 12, 2, 3)),
    ("2016-01-01 00:00:00", T(2016, 1, 1, 0, 0, 0)),
    ("2019-02-30 10:00:00", None),
    ("00/00/0000 00:00:00", None),
    ("13/45/2019 25:61:00 PM", None),
    ("junk", None),
    ("", None),
    (None, None),
])
def test_parse_report_time(spark, text, want):
    got = spark.createDataFrame([(text,)], "s string").select(parse_report_time("s").alias("t")).first()["t"]
    assert got == want


def test_parse_ignores_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Denver")
        # 2:30 AM on 2016-03-13 does not exist in Denver (clocks jump to 3 AM).
        df = spark.createDataFrame([("3/13/2016 2:30:00 AM",)], "s string")
        assert df.select(parse_report_time("s")).first()[0] == T(2016, 3, 13, 2, 30, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_no_events_gives_empty_panel_with_schema(spark):
    empty = spark.createDataFrame([], "series_id string, period date, target bigint")
    p = dense_panel(empty, ["series_id"], "period", "week")
    assert p.count() == 0
    assert [f.name for f in p.schema.fields] == ["series_id", "period", "target"]


def test_as_of_cut_ignores_time_zones(spark, small_dir):
    from panelcast.plans import panels

    zone = spark.conf.get("spark.sql.session.timeZone")
    base = panels.as_of_weekly_panel(spark, small_dir).collect()
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        shifted = panels.as_of_weekly_panel(spark, small_dir).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted(base) == sorted(shifted)
