"""Properties of panels and packing over generated event logs."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelcast.functions.time import monday_of
from panelcast.operators.forecasts import report_rows, series_forecast_maps
from panelcast.operators.panel import count_by_period, dense_arrays, dense_panel
from panelcast.plans.channels import pack_channels

event = st.tuples(
    st.one_of(st.none(), st.integers(1, 10_000)),
    st.datetimes(min_value=dt.datetime(2015, 12, 1), max_value=dt.datetime(2016, 6, 30)),
    st.sampled_from(["a", "b", "c", " a", "A"]),
)
logs = st.lists(event, min_size=1, max_size=60)


def _counts(spark, rows, parts=1):
    df = spark.createDataFrame(rows, "event_id bigint, ts timestamp_ntz, series_id string").repartition(parts)
    return count_by_period(df.withColumn("period", monday_of("ts")), ["series_id"], "period", "event_id")


@settings(max_examples=8, deadline=None)
@given(logs)
def test_zero_fill_keeps_totals_and_shape(spark, rows):
    panel = dense_panel(_counts(spark, rows), ["series_id"], "period", "week")
    n_ids = sum(1 for r in rows if r[0] is not None)
    assert panel.agg(F.sum("target")).first()[0] == n_ids
    series = len({r[2] for r in rows})
    mondays = {r[1].date() - dt.timedelta(days=r[1].weekday()) for r in rows}
    weeks = (max(mondays) - min(mondays)).days // 7 + 1
    assert panel.count() == series * weeks


@settings(max_examples=6, deadline=None)
@given(logs, st.integers(1, 4))
def test_packing_ignores_order_and_partitioning(spark, rows, parts):
    a = dense_arrays(_counts(spark, rows, 1), ["series_id"], "period", "week")
    b = dense_arrays(_counts(spark, list(reversed(rows)), parts), ["series_id"], "period", "week")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@settings(max_examples=6, deadline=None)
@given(logs, st.dates(min_value=dt.date(2015, 12, 1), max_value=dt.date(2016, 7, 1)))
def test_train_is_prefix_of_test(spark, rows, cutoff):
    packed = pack_channels(dense_arrays(_counts(spark, rows), ["series_id"], "period", "week"), ["series_id"], cutoff)
    got = {}
    for r in packed.collect():
        got[(r["channel"], r["series_id"])] = list(r["target"])
    for (ch, s), v in got.items():
        if ch == "train":
            assert got[("test", s)][: len(v)] == v


@settings(max_examples=6, deadline=None)
@given(logs)
def test_report_keeps_every_actual_row(spark, rows):
    arrays = dense_arrays(_counts(spark, rows), ["series_id"], "period", "week")
    long = spark.createDataFrame([("a", dt.date(2016, 1, 4), 2.5), ("zz", dt.date(2016, 1, 4), 1.0)],
                                 "series_id string, period date, predicted double")
    rep = report_rows(arrays, series_forecast_maps(long, ["series_id"]), ["series_id"])
    panel = dense_panel(_counts(spark, rows), ["series_id"], "period", "week")
    assert rep.count() == panel.count()
    assert rep.select("series_id", "period", "target").exceptAll(panel).count() == 0
