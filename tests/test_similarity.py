"""Correlations, groups and category codes of made-up series."""

from __future__ import annotations

import datetime as dt

import numpy as np

from panelcast.plans.channels import pack_feature_channels

WEEKS = [dt.date(2019, 1, 7) + dt.timedelta(weeks=i) for i in range(60)]


def packed(spark, series: dict[str, np.ndarray]):
    rows = [(k, WEEKS, [int(x) for x in v]) for k, v in series.items()]
    return spark.createDataFrame(rows, "category string, periods array<date>, values array<long>")


def test_feature_channels_share_codes_and_run_ahead(spark):
    rows = [("b-c", 1, WEEKS[0], WEEKS, list(range(60))), (" B_C ", 2, WEEKS[0], WEEKS, [1] * 60), ("a", 1, WEEKS[0], WEEKS, [0] * 60)]
    arrays = spark.createDataFrame(
        rows, "offense_category_id string, precinct_id long, start date, periods array<date>, values array<long>")
    got = {(r.channel, r.offense_category_id): r for r in pack_feature_channels(arrays, WEEKS[50], 5).collect()}
    assert [len(got[c, "b-c"].target) for c in ("train", "test", "forecast")] == [50, 60, 60]
    assert got["train", "b-c"].cat == got["forecast", " B_C "].cat == [1] and got["test", "a"].cat == [0]
    ahead = [WEEKS[0] + dt.timedelta(weeks=i) for i in range(65)]
    assert got["forecast", "a"].dynamic_feat == [[d.month for d in ahead], [d.year for d in ahead]]
    assert got["train", "a"].dynamic_feat == [[d.month for d in WEEKS[:50]], [d.year for d in WEEKS[:50]]]
    assert {r.channel for r in pack_feature_channels(arrays, WEEKS[0], 5).collect()} == {"test", "forecast"}
