"""Texts, folders and counts at the edges of what the readers and the forecaster accept."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.functions.time import parse_report_time
from panelcast.operators.quantiles import count_quantiles
from panelcast.operators.series import numbers_from_text
from panelcast.sources.series_json import write_channels
from panelcast.sources.tables import read_offense_reports
from panelcast.streaming.jobs import REPORTS_FILE, report_stream, streaming_weekly_counts


def test_quantiles_of_large_means_match_sampling():
    r = 1 / 0.0075
    drawn = np.random.default_rng(1).negative_binomial(r, r / (r + 45_000), 400_000)
    got = count_quantiles(np.array([45_000.0]), np.array([0.0075]))[0]
    assert np.allclose(got, np.quantile(drawn, [0.1, 0.5, 0.9]), rtol=0.002)


@pytest.mark.parametrize("mu, alpha", [(1e6, 0.0075), (1e6, 1e-5), (1e6, 1e-12), (1e6, 3.0), (1e5, 0.02), (0.01, 5.0)])
def test_quantiles_are_exact_for_counts_of_any_size(mu, alpha):
    # Every probability from the one before, summed without steps.
    r, last = 1 / alpha, int(mu + 5 * np.sqrt(mu + alpha * mu * mu)) + 5
    k = np.arange(1, last, dtype=np.longdouble)
    log_p = np.cumsum(np.log((k - 1 + r) / k * (mu / (r + np.longdouble(mu))))) - r * np.log1p(np.longdouble(mu) / r)
    cdf = np.cumsum(np.exp(np.r_[-r * np.log1p(np.longdouble(mu) / r), log_p]))
    assert count_quantiles(np.array([mu]), np.array([alpha]))[0].tolist() == [np.argmax(cdf >= lv) for lv in (0.1, 0.5, 0.9)]


def test_report_time_needs_one_or_two_digits(spark):
    rows = [("6/15/2016 11:31:00 PM",), ("006/15/2016 11:31:00 PM",), ("2016-06-15 23:31:00",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(parse_report_time("t")).collect()]
    assert got[0] == got[2] is not None and got[1] is None


@pytest.mark.parametrize("text", ["nan", "3d", "Infinity"])
def test_series_text_that_is_no_number_fails(spark, text):
    with pytest.raises(Exception, match="not a number"):
        spark.createDataFrame([([text],)], "v array<string>").select(numbers_from_text(F.col("v"))).collect()


def test_an_empty_channel_replaces_the_old_one(spark, tmp_path):
    packed = spark.createDataFrame([("train", "a", [1.0]), ("test", "a", [1.0])], "channel string, k string, target array<double>")
    write_channels(packed, str(tmp_path))
    write_channels(packed.where("channel = 'test'"), str(tmp_path))
    read = lambda c: spark.read.schema("k string").json(f"{tmp_path}/channel={c}").count()
    assert (read("train"), read("test")) == (0, 1)


def test_streams_read_a_table_stored_as_a_folder(spark, small_dir, tmp_path):
    read_offense_reports(spark, small_dir).repartition(3).write.parquet(str(tmp_path / "offense_reports.parquet"))
    assert report_stream(spark, str(tmp_path), REPORTS_FILE).isStreaming
    one, many = (sorted(map(tuple, streaming_weekly_counts(spark, d).collect())) for d in (small_dir, str(tmp_path)))
    assert one == many and one
