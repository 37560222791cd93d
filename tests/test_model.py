"""Model checks: exact quantiles, recovery of known coefficients and dispersion, forecast laws, resume."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.operators.model import ForecastSettings, GlobalCountModel, feature_names, fit
from panelcast.operators.quantiles import count_quantiles
from panelcast.plans import modelling
from panelcast.plans.channels import channel, windows_from
from panelcast.plans.panels import weekly_panel


def brute_quantiles(mu, alpha, levels=(0.1, 0.5, 0.9), kmax=20000):
    k = np.arange(kmax, dtype=float)
    if alpha == 0:
        logp = k * math.log(mu) - mu - np.array([math.lgamma(x + 1) for x in k])
    else:
        r = 1 / alpha
        logp = (np.array([math.lgamma(x + r) - math.lgamma(r) - math.lgamma(x + 1) for x in k])
                + r * math.log(r / (r + mu)) + k * math.log(mu / (r + mu)))
    cdf = np.cumsum(np.exp(logp))
    return [float(np.argmax(cdf >= lv - 1e-12)) for lv in levels]


@pytest.mark.parametrize("mu, alpha", [(0.05, 0.0), (0.7, 0.0), (3.2, 0.0), (40.0, 0.0), (600.0, 0.0),
                                       (0.3, 0.5), (5.0, 0.2), (55.0, 0.05), (450.0, 0.45), (2.0, 3.0)])
def test_quantiles_match_brute_force(mu, alpha):
    got = count_quantiles(np.array([mu]), np.array([alpha]))[0].tolist()
    assert got == brute_quantiles(mu, alpha)


def test_quantiles_ordered_and_non_negative():
    rng = np.random.RandomState(0)
    mu = rng.lognormal(1.0, 2.0, 500)
    alpha = rng.uniform(0, 1, 500) * (rng.uniform(size=500) > 0.3)
    q = count_quantiles(mu, alpha)
    assert (q >= 0).all() and (q[:, 0] <= q[:, 1]).all() and (q[:, 1] <= q[:, 2]).all()


def _simulated(spark, alpha, n=20000, seed=11):
    rng = np.random.RandomState(seed)
    s = ForecastSettings(fourier_terms=1, use_recent=False, use_last_season=False)
    x1, x2, x3 = rng.uniform(-1, 1, n), rng.uniform(-1, 1, n), rng.uniform(0, 1, n)
    off = np.log(rng.uniform(1, 50, n))
    b = (0.3, 0.4, -0.25, 0.5)
    mu = np.exp(off + b[0] + b[1] * x1 + b[2] * x2 + b[3] * x3)
    if alpha > 0:
        y = rng.poisson(rng.gamma(1 / alpha, alpha * mu))
    else:
        y = rng.poisson(mu)
    rows = [(float(a), float(c), float(d), float(o), float(v)) for a, c, d, o, v in zip(x1, x2, x3, off, y)]
    df = spark.createDataFrame(rows, "sin1 double, cos1 double, step_frac double, offset double, label double")
    assert feature_names(s) == ["sin1", "cos1", "step_frac"]
    return df, s, b


@pytest.mark.parametrize("alpha", [0.0, 0.3])
def test_fit_recovers_coefficients_and_dispersion(spark, alpha):
    df, s, b = _simulated(spark, alpha)
    model = fit(df, s)
    glm = model.pipeline.stages[-1]
    got = [glm.intercept, *glm.coefficients.toArray()]
    assert np.allclose(got, b, atol=0.06)
    assert model.alpha == pytest.approx(alpha, abs=0.04)


def test_poisson_seasonal_fit_matches_newton(spark, small_dir):
    got = {r["term"]: r["value"] for r in modelling.poisson_seasonal_fit(spark, small_dir).collect()}
    p = weekly_panel(spark, small_dir).where(F.col("period") < F.lit(dt.date(2019, 12, 30))).toPandas()
    v = 1 + p.groupby("series_id").target.transform("mean").to_numpy()
    t = np.array([(d - dt.date(2015, 12, 28)).days for d in p.period]) / 7.0
    w = 2 * math.pi / (365.25 / 7)
    X = np.column_stack([np.ones(len(p)), np.sin(w * t), np.cos(w * t), np.sin(2 * w * t), np.cos(2 * w * t)])
    y = p.target.to_numpy().astype(float)
    off = np.log(v)
    beta = np.zeros(5)
    for _ in range(100):
        mu = np.exp(X @ beta + off)
        beta = beta + np.linalg.solve(X.T @ (X * mu[:, None]), X.T @ (y - mu))
    mu = np.exp(X @ beta + off)
    alpha = max(0.0, float(((y - mu) ** 2 - mu).sum() / (mu ** 2).sum()))
    want = dict(zip(["intercept", "sin1", "cos1", "sin2", "cos2", "alpha"], [*beta, alpha]))
    for k, val in want.items():
        assert got[k] == pytest.approx(val, rel=1e-4, abs=1e-6)


def test_batch_forecast_laws_and_reload(spark, small_dir, tmp_path):
    path = str(tmp_path / "model")
    modelling.fit_global_model(spark, small_dir, model_path=path)
    rows = modelling.batch_forecast(spark, small_dir, model_path=path, output=str(tmp_path / "lines"))
    pdf = rows.toPandas()
    test = channel(spark, small_dir, "test")
    assert len(pdf) == test.count() * 52
    assert (pdf.q10 >= 0).all() and (pdf.q10 <= pdf.q50).all() and (pdf.q50 <= pdf.q90).all()
    assert pdf.groupby(["offense_category_id", "precinct_id"]).step.nunique().eq(52).all()
    again = modelling.batch_forecast(spark, small_dir, model_path=path).toPandas()
    key = ["offense_category_id", "precinct_id", "step"]
    assert pdf.sort_values(key).reset_index(drop=True).equals(again.sort_values(key).reset_index(drop=True))
    lines = spark.read.json(str(tmp_path / "lines"))
    assert lines.count() == test.count()
    assert set(lines.select("quantiles.*").columns) == {"0.1", "0.5", "0.9"}


def test_forecast_ignores_row_order_and_partitioning(spark, small_dir, tmp_path):
    path = str(tmp_path / "model")
    modelling.fit_global_model(spark, small_dir, model_path=path)
    model = GlobalCountModel.load(spark, path)
    test = channel(spark, small_dir, "test")
    a = modelling.forecast_series(model, test)
    b = modelling.forecast_series(model, test.repartition(5).orderBy(F.rand(1)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_fit_uses_only_the_train_channel(spark, small_dir):
    train = channel(spark, small_dir, "train")
    a = modelling.coefficient_table(spark, modelling.fit_series(train, ForecastSettings()))
    # Appending made-up values after each train array would change a fit that looked past it.
    longer = train.withColumn("target", F.concat("target", F.array_repeat(F.lit(999.0), 10)))
    b = modelling.coefficient_table(spark, modelling.fit_series(train, ForecastSettings()))
    c = modelling.coefficient_table(spark, modelling.fit_series(longer, ForecastSettings()))
    assert a.exceptAll(b).count() == 0
    assert c.exceptAll(a).count() > 0


def test_short_series_change_the_fit(spark):
    # Made-up counts: one long series and three that are shorter than context plus horizon.
    schema = "offense_category_id string, precinct_id bigint, start date, target array<double>"
    rng, start = np.random.RandomState(2), dt.date(2014, 1, 6)
    row = lambda name, n, level: (name, 1, start, rng.poisson(level, n).astype(float).tolist())
    long = [row("long", 260, 9)]
    short = [row("year and a half", 80, 30), row("a month", 4, 3), row("one week", 1, 3)]
    a = modelling.coefficient_table(spark, modelling.fit_series(spark.createDataFrame(long, schema), ForecastSettings()))
    both = spark.createDataFrame(long + short, schema)
    b = modelling.coefficient_table(spark, modelling.fit_series(both, ForecastSettings()))
    assert a.exceptAll(b).count() > 0
    windows = windows_from(both.where("offense_category_id != 'long'"), short=True)
    sizes = windows.select("offense_category_id", F.size("context_values"), F.size("horizon_values")).collect()
    assert sorted(map(tuple, sizes)) == [("a month", 1, 3), ("year and a half", 28, 52)]
    only_short = modelling.fit_series(spark.createDataFrame(short, schema), ForecastSettings())
    assert modelling.forecast_series(only_short, both).count() == 4 * 52


def test_changed_data_starts_a_new_search(spark, small_dir):
    train = channel(spark, small_dir, "train")
    more = train.withColumn("target", F.transform("target", lambda x: x * 10))
    assert modelling._fingerprint(train) == modelling._fingerprint(train.repartition(3)) != modelling._fingerprint(more)


def test_tuning_is_seeded_and_resumes(spark, small_dir, tmp_path):
    assert [s.params() for s in modelling.draw_trials(8, 7)] == [s.params() for s in modelling.draw_trials(8, 7)]
    work = str(tmp_path / "search")
    first = modelling.tune_forecaster(spark, small_dir, n_trials=2, work=work).orderBy("trial_id").collect()
    stamp = os.path.getmtime(tmp_path / "search" / "trials" / "trial_id=1")
    again = modelling.tune_forecaster(spark, small_dir, n_trials=2, work=work).orderBy("trial_id").collect()
    assert os.path.getmtime(tmp_path / "search" / "trials" / "trial_id=1") == stamp
    assert [tuple(r) for r in first] == [tuple(r) for r in again]
    assert len(first) == 2 and all(r["rmse"] >= 0 for r in first)
    assert (tmp_path / "search" / "models" / "trial_1" / "pipeline").exists()
    best = min(first, key=lambda r: (r["rmse"], r["trial_id"]))["trial_id"]
    path = modelling.best_model_path(spark, work)
    assert path.endswith(f"trial_{best}")
    assert modelling.batch_forecast(spark, small_dir, model_path=path).count() == channel(spark, small_dir, "test").count() * 52


def test_end_to_end_forecast(spark, small_dir, tmp_path):
    from panelcast.plans.forecasts import precinct_arrays

    out = modelling.end_to_end_forecast(spark, small_dir, n_trials=2, work=str(tmp_path / "run"))
    pdf = out.toPandas()
    assert len(pdf) > 0
    assert (pdf.q10 <= pdf.predicted).all() and (pdf.predicted <= pdf.q90).all() and (pdf.q10 >= 0).all()
    assert (pdf.period >= dt.date(2019, 12, 30)).all() and pdf.step.between(1, 52).all()
    actual = precinct_arrays(spark, small_dir).select(
        "offense_category_id", "precinct_id", F.explode(F.arrays_zip("periods", "values")).alias("e")).select(
        "offense_category_id", "precinct_id", F.col("e.periods").alias("period"), F.col("e.values").alias("target"))
    joined = out.join(actual, ["offense_category_id", "precinct_id", "period"])
    assert joined.count() == len(pdf)
    assert joined.where(out["target"] != actual["target"]).count() == 0
    assert (tmp_path / "run" / "model" / "pipeline").exists()


def test_interval_coverage_near_nominal_on_held_out_weeks(spark):
    # Made-up seasonal negative-binomial series: 30 series x 320 weeks, last 52 held out.
    rng = np.random.RandomState(5)
    weeks, horizon, alpha = 320, 52, 0.15
    rows, held = [], []
    t = np.arange(weeks)
    for s in range(30):
        level = rng.uniform(2, 60)
        mu = level * np.exp(0.3 * np.sin(2 * np.pi * t / (365.25 / 7)) + 0.1 * np.cos(4 * np.pi * t / (365.25 / 7)))
        y = rng.poisson(rng.gamma(1 / alpha, alpha * mu)).astype(float)
        rows.append((f"c{s}", 1, dt.date(2014, 1, 6), y[:-horizon].tolist()))
        held.append(y[-horizon:])
    series = spark.createDataFrame(rows, "offense_category_id string, precinct_id bigint, start date, "
                                         "target array<double>")
    model = modelling.fit_series(series, ForecastSettings())
    fc = modelling.forecast_series(model, series).toPandas().sort_values(["offense_category_id", "step"])
    actual = np.concatenate([held[int(c[1:])] for c in fc.offense_category_id.drop_duplicates()])
    inside = (actual >= fc.q10.to_numpy()) & (actual <= fc.q90.to_numpy())
    assert 0.7 <= inside.mean() <= 0.95
    assert model.alpha == pytest.approx(alpha, abs=0.08)


def test_model_comparison_lists_recorded_models_and_ours(spark, small_dir):
    from panelcast.plans.forecasts import holdout_rmse

    got = {r["model_name"]: r for r in modelling.model_comparison(spark, small_dir).collect()}
    pooled = {r["model_name"]: r for r in holdout_rmse(spark, small_dir).where("offense_category_id is null").collect()}
    assert set(got) == set(pooled) | {modelling.OWN_MODEL}
    for name, r in pooled.items():
        assert got[name]["points"] == r["points"] and got[name]["rmse"] == pytest.approx(r["rmse"])
    own = got[modelling.OWN_MODEL]
    assert own["points"] > 0 and own["rmse"] >= 0 and own["mae"] <= own["rmse"] + 1e-9


def test_data_after_the_cutoff_does_not_change_the_forecast(spark, small_dir):
    from panelcast.operators.panel import dense_arrays
    from panelcast.plans.channels import SERIES_KEYS, pack_channels
    from panelcast.plans.panels import CUTOFF, kept_weekly_counts
    from panelcast.sources.tables import read_offense_reports

    counts = kept_weekly_counts(read_offense_reports(spark, small_dir), SERIES_KEYS)
    # The same counts with every week from the cutoff on tripled and one made-up extra week.
    later = F.col("period") >= F.lit(CUTOFF)
    changed = counts.withColumn("target", F.when(later, F.col("target") * 3).otherwise(F.col("target")))
    extra = counts.where(later).limit(1).withColumn("period", F.date_add("period", 7 * 60))
    changed = changed.unionByName(extra)

    def train_of(c):
        packed = pack_channels(dense_arrays(c, SERIES_KEYS, "period", "week"), SERIES_KEYS, CUTOFF)
        return packed.where(F.col("channel") == "train").drop("channel")

    a, b = train_of(counts), train_of(changed)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    fa = modelling.forecast_series(modelling.fit_series(a, ForecastSettings()), a)
    fb = modelling.forecast_series(modelling.fit_series(b, ForecastSettings()), b)
    assert fa.exceptAll(fb).count() == 0 and fb.exceptAll(fa).count() == 0
