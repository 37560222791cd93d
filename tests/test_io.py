"""Round trips through the file boundaries, strict parsing, and the written outputs of jobs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.plans import channels, panels, quality
from panelcast.sources.series_json import read_channel, write_channels

D = dt.date


def test_weekly_panel_written_and_read_back_equals_panel(spark, small_dir, tmp_path):
    out = str(tmp_path / "panel")
    written = panels.build_weekly_panel(spark, small_dir, output=out)
    assert written.exceptAll(panels.weekly_panel(spark, small_dir)).count() == 0
    assert written.count() == panels.weekly_panel(spark, small_dir).count()


def test_reload_panel_csv_both_forms_equal(spark, small_dir, tmp_path):
    a = panels.reload_panel_csv(spark, small_dir, output=str(tmp_path / "a"), decimal_form=True)
    b = panels.reload_panel_csv(spark, small_dir, output=str(tmp_path / "b"), decimal_form=False)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_channels_json_round_trip_with_quoted_numbers(spark, small_dir, tmp_path):
    out = str(tmp_path / "ch")
    packed = channels.prepare_precinct_channels(spark, small_dir, output=out)
    keys = [("offense_category_id", T.StringType()), ("precinct_id", T.LongType())]
    for ch in ("train", "test"):
        back = read_channel(spark, f"{out}/channel={ch}", keys)
        want = packed.where(F.col("channel") == ch).drop("channel")
        assert back.select(*want.columns).exceptAll(want).count() == 0
        assert back.count() == want.count()
    # Quoted numbers in a hand-written record read as numbers.
    (tmp_path / "q").mkdir()
    (tmp_path / "q" / "part.json").write_text(
        '{"offense_category_id":"a","precinct_id":1,"start":"2016-01-04","target":["3.0","0.0"]}\n'
        '{"offense_category_id":"b","precinct_id":1,"start":"2016-01-04","target":[3,0]}\n')
    got = {r["offense_category_id"]: list(r["target"]) for r in read_channel(spark, str(tmp_path / "q"), keys).collect()}
    assert got == {"a": [3.0, 0.0], "b": [3.0, 0.0]}


def test_write_channels_overwrites(spark, tmp_path):
    out = str(tmp_path / "ch")
    # Made-up packed series.
    df = spark.createDataFrame([("train", "a", D(2016, 1, 4), [1.0])], "channel string, series_id string, start date, target array<double>")
    write_channels(df, out)
    write_channels(df.withColumn("target", F.array(F.lit(2.0))), out)
    got = spark.read.json(f"{out}/channel=train").collect()
    assert [list(r["target"]) for r in got] == [[2.0]]


def test_strict_mode_fails_on_unparseable_report_time(spark, small_dir):
    lenient = quality.load_offense_reports(spark, small_dir)
    assert lenient.where(F.col("reported_date").isNotNull() & F.col("reported_at").isNull()).count() > 0
    with pytest.raises(Exception):
        quality.load_offense_reports(spark, small_dir, strict=True).collect()


def test_validate_reports_writes_clean_and_quarantine(spark, small_dir, tmp_path):
    out = str(tmp_path / "v")
    q = quality.validate_reports(spark, small_dir, output=out)
    clean = spark.read.parquet(f"{out}/table=clean")
    quarantine = spark.read.parquet(f"{out}/table=quarantine")
    total = spark.read.parquet(f"{small_dir}/offense_reports.parquet").count()
    assert clean.count() + quarantine.count() == total
    assert quarantine.count() == q.count()
    assert clean.where(F.size("reasons") > 0).count() == 0


def test_merge_current_is_idempotent(spark, small_dir):
    reports = spark.read.parquet(f"{small_dir}/offense_reports.parquet")
    first, second = reports.randomSplit([0.5, 0.5], seed=3)
    once = quality.merge_current(quality.merge_current(None, first), second)
    twice = quality.merge_current(once, second)
    reversed_order = quality.merge_current(quality.merge_current(None, second), first)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.exceptAll(reversed_order).count() == 0
    assert once.count() == once.select("offense_id").distinct().count()


def test_plan_prunes_columns_and_stays_in_the_jvm(spark, small_dir):
    df = panels.weekly_panel(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<offense_id:bigint,offense_category_id:string,reported_date:string>" in \
        df._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "IsNotNull(offense_category_id)" in plan


def test_forecast_jsonl_round_trip(spark, tmp_path):
    from panelcast.sources.forecast_json import read_forecast_jsonl, write_forecast_jsonl

    df = spark.createDataFrame([("a", 1, D(2020, 1, 6), {"0.1": [0.0, 1.0], "0.5": [1.0, 2.0], "0.9": [3.0, 4.0]})],
                               "offense_category_id string, precinct_id bigint, start date, "
                               "quantiles map<string, array<double>>")
    write_forecast_jsonl(df, str(tmp_path / "f"))
    back = read_forecast_jsonl(spark, str(tmp_path / "f") + "/*.json",
                               [("offense_category_id", T.StringType()), ("precinct_id", T.LongType())])
    r = back.first()
    assert r["start"] == D(2020, 1, 6) and r["quantiles"]["0.5"] == [1.0, 2.0]


def test_current_offense_table_upserts(spark, small_dir, tmp_path):
    from compare import duck_for
    from compare import assert_same

    table = str(tmp_path / "offenses")
    reports = spark.read.parquet(f"{small_dir}/offense_reports.parquet")
    older = reports.where(F.col("ingested_at") < F.lit("2018-01-01 00:00:00").cast("timestamp_ntz"))
    assert quality.upsert_current(spark, table, older) == 0
    assert quality.upsert_current(spark, table, reports) == 1
    assert quality.upsert_current(spark, table, reports) == 2
    got = quality.read_current(spark, table)
    assert_same(got, duck_for(small_dir), quality.CURRENT_OFFENSES_QUERY_SQL)
    assert_same(quality.current_offenses(spark, small_dir, table=str(tmp_path / "t2")), duck_for(small_dir),
                quality.CURRENT_OFFENSES_QUERY_SQL)


def test_build_panel_reproduces_the_named_panels(spark, small_dir):
    from panelcast.operators.panel import build_panel, with_report_time
    from panelcast.sources.tables import read_offense_reports

    events = with_report_time(read_offense_reports(spark, small_dir))
    cases = [("week", panels.weekly_panel, "period"), ("month", panels.monthly_offense_panel, "period"),
             ("day", panels.daily_dense_panel, "day")]
    for granularity, job, col in cases:
        got = build_panel(events, ["offense_category_id"], "reported_at", "offense_id", granularity=granularity)
        got = got.select(F.col("offense_category_id").alias("series_id"), F.col("period").alias(col), "target")
        want = job(spark, small_dir)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0, granularity
    yearly = build_panel(events, ["offense_category_id"], "reported_at", "offense_id", granularity="year").select(
        F.col("offense_category_id").alias("series_id"), F.year("period").alias("year"), "target")
    want = panels.yearly_offense_counts(spark, small_dir)
    assert yearly.exceptAll(want).count() == 0 and want.exceptAll(yearly).count() == 0


def test_reports_written_as_headered_csv(spark, small_dir, tmp_path):
    from panelcast.plans import forecasts

    out = str(tmp_path / "report")
    report = forecasts.forecast_report(spark, small_dir, output=out)
    back = spark.read.option("header", True).csv(out)
    assert back.columns == report.columns and back.count() == report.count()
    out2 = str(tmp_path / "yw")
    panel = panels.build_reference_week_panel(spark, small_dir, output=out2)
    back2 = spark.read.option("header", True).csv(out2)
    assert back2.columns == panel.columns and back2.count() == panel.count()
    # Overwriting replaces the earlier files.
    rows = report.count()
    assert forecasts.forecast_report(spark, small_dir, output=out).count() == rows


def test_precinct_panel_written_as_a_table(spark, small_dir, tmp_path):
    out = str(tmp_path / "precinct")
    written = panels.precinct_category_panel(spark, small_dir, output=out)
    fresh = panels.precinct_panel(spark, small_dir)
    assert written.exceptAll(fresh).count() == 0 and fresh.exceptAll(written).count() == 0
