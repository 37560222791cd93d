"""The model registry, backtests without leaks, and the forecast monitor across restarts."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck_for
from panelcast.operators.model import ForecastSettings
from panelcast.plans import registry
from panelcast.sources.tables import read_forecast_records, read_offense_reports
from panelcast.streaming import monitor
from panelcast.streaming.jobs import report_stream

CUTOFF = dt.date(2019, 1, 7)


def test_a_name_registered_again_points_to_its_new_model(spark, tmp_path):
    table = str(tmp_path / "registry")
    with pytest.raises(KeyError):
        registry.registered_path(spark, table, "a")
    registry.register_models(spark, table, {"a": "/models/1", "b": "/models/2"})
    registry.register_models(spark, table, {"a": "/models/3"})
    assert {r.model_name: r.model_path for r in registry.registered_models(spark, table).collect()} == {"a": "/models/3", "b": "/models/2"}
    with pytest.raises(KeyError):
        registry.load_registered(spark, table, "c")


def test_registered_models_forecast_as_they_did(spark, small_dir, tmp_path):
    rows = registry.model_registry(spark, small_dir, n_trials=2, work=str(tmp_path / "search"), registry=str(tmp_path / "registry"),
                                   output=str(tmp_path / "forecasts")).collect()
    assert [r.trial_id for r in rows] == [1, 2] and sum(r.is_best for r in rows) == 1
    assert all(abs(r.loaded_rmse / r.trial_rmse - 1) < 1e-6 for r in rows) and len({r.model_name for r in rows}) == 2
    assert spark.read.json(str(tmp_path / "forecasts")).count() > 0


def made_up_series(spark, after: int):
    """Series that start years before the cutoff, weeks before it, and after it; ``after`` counts from the cutoff on."""
    rng, rows = np.random.default_rng(1), []
    for i, weeks in enumerate((150, 110, 60, 10, 1)):
        past = [float(x) for x in rng.poisson(5 + i, weeks)]
        rows.append((f"s{i}", 1, CUTOFF - dt.timedelta(weeks=weeks), past + [float(after)] * 52))
    rows.append(("late", 1, CUTOFF + dt.timedelta(weeks=3), [float(after)] * 49))
    return spark.createDataFrame(rows, "offense_category_id string, precinct_id long, start date, target array<double>")


def test_backtests_know_nothing_of_later_weeks(spark):
    settings = ForecastSettings(context=52)
    few, many = (sorted(map(tuple, registry.forecast_from(made_up_series(spark, n), CUTOFF, settings).collect())) for n in (1, 90))
    assert few == many and len(few) == 5 * 52
    row = registry.backtest_at(made_up_series(spark, 7), CUTOFF, settings).first()
    assert row.points == 52 + 52 + 52 + 10 + 1 and row.cutoff == CUTOFF
    assert registry.backtest_at(made_up_series(spark, 7), dt.date(2010, 1, 4), settings).collect() == []


def test_monitor_is_the_same_in_any_batches_and_after_restarts(spark, small_dir, tmp_path):
    feed, table, checkpoint = str(tmp_path / "feed"), str(tmp_path / "monitor"), str(tmp_path / "checkpoint")
    reports = read_offense_reports(spark, small_dir)
    bands = monitor.weekly_bands(read_forecast_records(spark, small_dir), "wkfc-r3-t01-model")
    # Late reports come last, the newest week in the middle.
    parts = F.pmod(F.xxhash64("incident_id"), F.lit(3))
    for part in range(3):
        reports.where(parts == part).repartition(2).write.mode("append").parquet(feed)
        monitor.run_forecast_monitor(report_stream(spark, feed, max_files_per_trigger=1), bands, table, checkpoint)
    assert_same(monitor.read_forecast_monitor(spark, table), duck_for(small_dir), monitor.STREAMING_FORECAST_MONITOR_SQL)
    # A batch that is run again after a failure changes nothing.
    monitor.monitor_sink(bands, table)(reports.limit(0).selectExpr(
        "offense_category_id", "precinct_id", "current_date() as period", "offense_id as actual"), 99)
    assert_same(monitor.read_forecast_monitor(spark, table), duck_for(small_dir), monitor.STREAMING_FORECAST_MONITOR_SQL)
