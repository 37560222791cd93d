"""Fitting, tuning and running one global weekly count forecaster across all series.

Every fit is a distributed MLlib job over all series at once; tuning runs a
seeded list of trials, two at a time, each scored by holdout RMSE on the weeks
right after the fitted arrays. Trial results and models are written under a
folder on the shared checkpoint storage, so a stopped search resumes without
rerunning finished trials.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from panelcast import __version__
from panelcast.functions.time import add_weeks
from panelcast.operators.forecasts import BAND_NAMES
from panelcast.operators.model import (ForecastSettings, GlobalCountModel, dispersion_column, examples, feature_names,
                                       fit, forecast_windows)
from panelcast.plans.channels import SERIES_KEY_TYPES, SERIES_KEYS, channel, pack_channels, windows_from
from panelcast.plans.panels import CUTOFF, kept_weekly_counts, weekly_panel
from panelcast.operators.panel import dense_arrays
from panelcast.session import checkpoint_root, result_dir, work_dir
from panelcast.sources.forecast_json import read_forecast_jsonl, write_forecast_jsonl
from panelcast.sources.series_json import read_channel, write_channels
from panelcast.sources.tables import read_offense_reports

# Week 0 of the seasonal regression and its season length in weeks.
SEASONAL_WEEK_ZERO = dt.date(2015, 12, 28)
SEASON = 365.25 / 7
SEASONAL_TERMS = ["sin1", "cos1", "sin2", "cos2"]


def poisson_seasonal_fit(spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF,
                         week_zero: dt.date = SEASONAL_WEEK_ZERO) -> DataFrame:
    """One seasonal Poisson regression over all weekly series before ``cutoff``, with a per-series scale.

    ``mu = v_s exp(b0 + b1 sin(2 pi t/P) + b2 cos(2 pi t/P) + b3 sin(4 pi t/P) + b4 cos(4 pi t/P))``
    with ``v_s = 1 + mean target of s`` as a fixed offset, ``t`` weeks since
    ``week_zero`` and ``P = 365.25 / 7``; unpenalised maximum likelihood by
    IRLS, then the overdispersion ``alpha``. Returns ``term, value`` rows.
    """
    panel = weekly_panel(spark, data_dir).where(F.col("period") < F.lit(cutoff))
    # The panel arrives partitioned by series, so this window adds no shuffle.
    v = F.lit(1.0) + F.avg("target").over(Window.partitionBy("series_id"))
    t = F.datediff("period", F.lit(week_zero)) / 7.0
    w = 2.0 * math.pi / SEASON
    rows = panel.select(
        F.col("target").cast("double").alias("label"), F.log(v).alias("offset"),
        F.sin(F.lit(w) * t).alias("sin1"), F.cos(F.lit(w) * t).alias("cos1"),
        F.sin(F.lit(2 * w) * t).alias("sin2"), F.cos(F.lit(2 * w) * t).alias("cos2"))
    data = VectorAssembler(inputCols=SEASONAL_TERMS, outputCol="features").transform(rows)
    glm = GeneralizedLinearRegression(family="poisson", link="log", offsetCol="offset", labelCol="label",
                                      regParam=0.0, maxIter=100, tol=1e-12, fitIntercept=True)
    model = glm.fit(data)
    coef = [("intercept", float(model.intercept))] + [
        (name, float(c)) for name, c in zip(SEASONAL_TERMS, model.coefficients.toArray())]
    terms = spark.createDataFrame(coef, "term string, value double")
    alpha = dispersion_column(model.transform(data), "label", "prediction").select(
        F.lit("alpha").alias("term"), F.col("alpha").alias("value"))
    return terms.unionByName(alpha)


def fit_windows(windows: DataFrame, s: ForecastSettings) -> GlobalCountModel:
    """Fit the global forecaster on training windows; the examples are cached for the IRLS passes."""
    ex = examples(windows, s, SERIES_KEYS).persist()
    try:
        return fit(ex, s)
    finally:
        ex.unpersist()


def fit_series(series: DataFrame, s: ForecastSettings) -> GlobalCountModel:
    """Fit the global forecaster on packed series (``keys, start, target``); short ones count with what they have."""
    return fit_windows(windows_from(series, s.context, s.horizon, s.stride, short=True), s)


def coefficient_table(spark: SparkSession, model: GlobalCountModel) -> DataFrame:
    glm = model.pipeline.stages[-1]
    rows = [("intercept", float(glm.intercept))]
    rows += [(n, float(c)) for n, c in zip(feature_names(model.settings), glm.coefficients.toArray())]
    rows.append(("alpha", float(model.alpha)))
    return spark.createDataFrame(rows, "term string, value double")


def fit_global_model(spark: SparkSession, data_dir: str, settings: ForecastSettings | None = None,
                     model_path: str | None = None) -> DataFrame:
    """Fit one count forecaster on every training series' windows; return its terms and dispersion.

    With ``model_path`` the fitted model is saved there for batch forecasting.
    """
    s = settings or ForecastSettings()
    model = fit_series(channel(spark, data_dir, "train"), s)
    if model_path:
        model.save(spark, model_path)
    return coefficient_table(spark, model)


def forecast_series(model: GlobalCountModel, series: DataFrame) -> DataFrame:
    """Quantile forecasts for the ``horizon`` weeks after each packed series' last input week."""
    s = model.settings
    ex = examples(forecast_windows(series, s, SERIES_KEYS), s, SERIES_KEYS)
    return model.quantiles(ex).select(*SERIES_KEYS, "step", "period", "q10", "q50", "q90")


def holdout_score(forecasts: DataFrame, fitted: DataFrame, actual: DataFrame) -> DataFrame:
    """Pooled RMSE of the median against ``actual`` arrays at the positions after each fitted array.

    ``fitted`` and ``actual`` are packed series (one row per series); missing
    actual values are skipped. Returns one row: ``points, rmse``.
    """
    lengths = fitted.select(*SERIES_KEYS, F.size("target").alias("_n"))
    j = forecasts.join(lengths, SERIES_KEYS).join(actual.select(*SERIES_KEYS, F.col("target").alias("_a")),
                                                 SERIES_KEYS)
    y = F.try_element_at("_a", F.col("_n") + F.col("step"))
    err = (F.col("q50") - y)
    return (j.where(y.isNotNull())
            .agg(F.count(F.lit(1)).alias("points"), F.sqrt(F.avg(err * err)).alias("rmse")))


# Declared search space of the tuner: a continuous, two integer and one categorical range.
SEARCH_SPACE = {
    "reg_param": ("log-uniform", 1e-6, 1e-1),
    "fourier_terms": ("integer", 1, 4),
    "recent_weeks": ("integer", 2, 13),
    "features": ("categorical", ["season+recent", "season", "recent", "season+recent+year"]),
}
# Settings every trial shares.
STATIC_SETTINGS = {"horizon": 52, "context": 155, "stride": 1, "max_iter": 50}


def draw_trials(n_trials: int, seed: int) -> list[ForecastSettings]:
    """Seeded draws from ``SEARCH_SPACE`` merged with ``STATIC_SETTINGS``; the same seed gives the same list."""
    rng = np.random.RandomState(seed)
    out = []
    for _ in range(n_trials):
        lo, hi = SEARCH_SPACE["reg_param"][1:]
        reg = float(math.exp(rng.uniform(math.log(lo), math.log(hi))))
        fourier = int(rng.randint(SEARCH_SPACE["fourier_terms"][1], SEARCH_SPACE["fourier_terms"][2] + 1))
        recent = int(rng.randint(SEARCH_SPACE["recent_weeks"][1], SEARCH_SPACE["recent_weeks"][2] + 1))
        feats = SEARCH_SPACE["features"][1][int(rng.randint(0, len(SEARCH_SPACE["features"][1])))]
        out.append(ForecastSettings(
            reg_param=round(reg, 8), fourier_terms=fourier, recent_weeks=recent,
            use_recent="recent" in feats, use_last_season="season" in feats, use_year_level="year" in feats,
            **STATIC_SETTINGS))
    return out


TRIALS_SCHEMA = T.StructType([
    T.StructField("trial_id", T.IntegerType()),
    T.StructField("params", T.MapType(T.StringType(), T.StringType())),
    T.StructField("rmse", T.DoubleType()),
])


def _finished(spark: SparkSession, trials_path: str) -> set[int]:
    try:
        return {r[0] for r in spark.read.schema(TRIALS_SCHEMA).parquet(trials_path).select("trial_id").collect()}
    except AnalysisException:
        return set()


def run_trials(spark: SparkSession, fit_on: DataFrame, score_on: DataFrame, trials: list[ForecastSettings],
               work: str, parallel: int = 2) -> DataFrame:
    """Fit and score every trial (at most ``parallel`` at once); finished trials in ``work`` are skipped.

    Each trial saves its model to ``work/models/trial_<id>`` and its row to
    ``work/trials/trial_id=<id>``; the returned table is read back from there.
    """
    trials_path = f"{work}/trials"
    done = _finished(spark, trials_path)
    fit_on = fit_on.persist()
    score_on = score_on.persist()
    # Trials that share the window shape share one cached set of training windows.
    shapes = {(s.context, s.horizon, s.stride) for s in trials}
    windows = {k: windows_from(fit_on, *k, short=True).persist() for k in shapes}

    def one(trial_id: int, s: ForecastSettings) -> None:
        model = fit_windows(windows[(s.context, s.horizon, s.stride)], s)
        model.save(spark, f"{work}/models/trial_{trial_id}")
        score = holdout_score(forecast_series(model, fit_on), fit_on, score_on)
        params = F.create_map(*[x for k, v in s.params().items() for x in (F.lit(k), F.lit(v))])
        row = score.select(F.lit(trial_id).cast("int").alias("trial_id"), params.alias("params"),
                           F.coalesce(F.col("rmse"), F.lit(float("nan"))).alias("rmse"))
        row.coalesce(1).write.mode("overwrite").parquet(f"{trials_path}/trial_id={trial_id}")

    todo = [(i, s) for i, s in enumerate(trials, start=1) if i not in done]
    try:
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            for f in [pool.submit(one, i, s) for i, s in todo]:
                f.result()
    finally:
        for w in windows.values():
            w.unpersist()
        fit_on.unpersist()
        score_on.unpersist()
    got = spark.read.parquet(trials_path)
    return got.select(F.col("trial_id").cast("int"), "params", "rmse")


def _fingerprint(series: DataFrame) -> str:
    """Row count and combined hash of packed series: the same rows in any order give the same text."""
    row = series.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*sorted(series.columns)).cast("decimal(38,0)"))).first()
    return f"{row[0]}:{row[1]}"


def _search_folder(spark: SparkSession, job: str, *parts) -> str:
    digest = hashlib.sha1("|".join(map(str, parts)).encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/{job}-{digest}"


def tuned_search(spark: SparkSession, data_dir: str, n_trials: int, parallel: int, seed: int,
                 work: str | None) -> tuple[DataFrame, str]:
    """Run or resume a search; returns its trials and the folder that holds them and their models.

    Without ``work`` that is a folder under the shared checkpoint storage named after the
    library version, a fingerprint of the series and the drawn settings: the same
    search resumes, and changed data starts a new one.
    """
    settings = draw_trials(n_trials, seed)
    train = channel(spark, data_dir, "train")
    test = channel(spark, data_dir, "test")
    work = work or _search_folder(spark, "tune_forecaster", __version__, _fingerprint(train), _fingerprint(test),
                                  *[sorted(s.params().items()) for s in settings])
    return run_trials(spark, train, test, settings, work, parallel), work


def tune_forecaster(spark: SparkSession, data_dir: str, n_trials: int = 8, parallel: int = 2, seed: int = 7,
                    work: str | None = None) -> DataFrame:
    """Search forecaster settings: fit on every train array, score on the 52 test weeks after it.

    One row per trial: ``trial_id``, ``params`` (setting name to text value) and
    ``rmse``. See ``tuned_search`` for where the search keeps its state.
    """
    return tuned_search(spark, data_dir, n_trials, parallel, seed, work)[0]


def best_settings(trials: DataFrame) -> tuple[int, dict]:
    """The trial with the lowest RMSE (ties to the smallest id) and its settings."""
    row = trials.where(~F.isnan("rmse")).orderBy("rmse", "trial_id").first()
    if row is None:
        raise ValueError("no trial finished with a score")
    return int(row["trial_id"]), dict(row["params"])


def settings_from_params(params: dict) -> ForecastSettings:
    fields = ForecastSettings.__dataclass_fields__
    kw = {}
    for k, v in params.items():
        if k not in fields or k == "extra":
            continue
        kind = fields[k].type
        kw[k] = (v == "True") if kind in ("bool", bool) else (float(v) if kind in ("float", float) else int(v))
    return ForecastSettings(**kw)


def forecast_rows_to_lines(forecasts: DataFrame) -> DataFrame:
    """Forecast rows -> one line per series with its keys, first week and a ``quantiles`` object."""
    paths = F.array_sort(F.collect_list(F.struct("step", "q10", "q50", "q90")))
    g = forecasts.groupBy(*SERIES_KEYS).agg(paths.alias("_p"), F.min("period").alias("start"))
    qmap = F.create_map(
        F.lit("0.1"), F.transform("_p", lambda e: e["q10"]),
        F.lit("0.5"), F.transform("_p", lambda e: e["q50"]),
        F.lit("0.9"), F.transform("_p", lambda e: e["q90"]))
    return g.select(*SERIES_KEYS, "start", qmap.alias("quantiles"))


def batch_forecast(spark: SparkSession, data_dir: str, model_path: str | None = None,
                   output: str | None = None) -> DataFrame:
    """52-week quantile forecasts for every test series from one trained global model.

    The model is loaded from ``model_path``; without one, a model is fitted on
    the train channel, saved under the shared checkpoint storage and loaded back.
    One JSON line per series (keys, start and a quantiles object) is written to ``output``
    (by default a new folder under the shared checkpoint folder), overwriting; the
    returned rows are read back from there.
    """
    if model_path is None:
        model_path = f"{work_dir(spark, 'batch_forecast')}/model"
        fit_series(channel(spark, data_dir, "train"), ForecastSettings()).save(spark, model_path)
    model = GlobalCountModel.load(spark, model_path)
    output = result_dir(spark, "batch_forecast", output)
    write_forecast_jsonl(forecast_rows_to_lines(forecast_series(model, channel(spark, data_dir, "test"))), output)
    return forecast_lines_to_rows(read_forecast_jsonl(spark, output, SERIES_KEY_TYPES))


def forecast_lines_to_rows(lines: DataFrame) -> DataFrame:
    """Forecast lines -> one row per series and step, the reverse of ``forecast_rows_to_lines``."""
    paths = F.arrays_zip(*[F.try_element_at("quantiles", F.lit(lv)).alias(name) for lv, name in BAND_NAMES.items()])
    return lines.select(*SERIES_KEYS, "start", F.posexplode(paths).alias("at", "q")).select(
        *SERIES_KEYS, (F.col("at") + 1).alias("step"), add_weeks("start", F.col("at")).alias("period"),
        *[F.col(f"q.{name}").alias(name) for name in BAND_NAMES.values()])


def end_to_end_forecast(spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF, n_trials: int = 8,
                        parallel: int = 2, seed: int = 7, work: str | None = None) -> DataFrame:
    """Raw reports to a scored forecast report, in one call.

    1. Build the precinct panel and pack it into train (weeks before ``cutoff``)
       and test channels, written as JSON Lines and read back.
    2. Tune on an earlier split: fit on the train arrays without their last 52
       weeks, score on those 52 weeks, so the reported weeks never pick the model.
    3. Refit the best settings on the full train arrays, save and reload the model.
    4. Forecast the 52 weeks from ``cutoff`` and join the quantiles to the actual
       weeks: one row per (series, forecast week) that has an actual.
    """
    work = work or work_dir(spark, "end_to_end_forecast")
    counts = kept_weekly_counts(read_offense_reports(spark, data_dir), SERIES_KEYS)
    packed = pack_channels(dense_arrays(counts, SERIES_KEYS, "period", "week"), SERIES_KEYS, cutoff)
    write_channels(packed, f"{work}/channels")
    key_types = [("offense_category_id", T.StringType()), ("precinct_id", T.LongType())]
    train = read_channel(spark, f"{work}/channels/channel=train", key_types)
    test = read_channel(spark, f"{work}/channels/channel=test", key_types)
    horizon = STATIC_SETTINGS["horizon"]
    earlier = F.slice("target", 1, F.greatest(F.size("target") - horizon, F.lit(0)))
    inner = train.select(*SERIES_KEYS, "start", earlier.alias("target")).where(F.size(earlier) > 0)
    trials = run_trials(spark, inner, train, draw_trials(n_trials, seed), f"{work}/search", parallel)
    _, params = best_settings(trials)
    model = fit_series(train, settings_from_params(params))
    model.save(spark, f"{work}/model")
    model = GlobalCountModel.load(spark, f"{work}/model")
    fc = forecast_series(model, train)
    lengths = train.select(*SERIES_KEYS, F.size("target").alias("_n"))
    actual = test.select(*SERIES_KEYS, F.col("target").alias("_a"))
    j = fc.join(lengths, SERIES_KEYS).join(actual, SERIES_KEYS)
    target = F.try_element_at("_a", F.col("_n") + F.col("step"))
    return (j.where(target.isNotNull())
            .select(*SERIES_KEYS, "period", "step", target.cast("bigint").alias("target"),
                    F.col("q50").alias("predicted"), "q10", "q90"))


def best_model_path(spark: SparkSession, work: str) -> str:
    """The saved model of the lowest-RMSE trial of a finished search in ``work``."""
    trials = spark.read.schema(TRIALS_SCHEMA).parquet(f"{work}/trials")
    trial_id, _ = best_settings(trials)
    return f"{work}/models/trial_{trial_id}"


def load_best_model(spark: SparkSession, work: str) -> GlobalCountModel:
    """Load the chosen trial's model for batch forecasting, instead of naming a trial by hand."""
    return GlobalCountModel.load(spark, best_model_path(spark, work))


OWN_MODEL = "panelcast-glm"


def model_comparison(spark: SparkSession, data_dir: str, settings: ForecastSettings | None = None) -> DataFrame:
    """Pooled holdout RMSE and MAE of every recorded model's median next to this library's forecaster.

    The recorded models' rows are the pooled rows of ``holdout_rmse``. The
    library's forecaster is fitted on the train channel, forecasts the 52 weeks
    after each train array, and its median is matched to the precinct panel by
    week in the same way: one row per model with ``points, rmse, mae``.
    """
    from panelcast.operators.forecasts import actual_at
    from panelcast.plans.forecasts import holdout_rmse, precinct_arrays

    recorded = holdout_rmse(spark, data_dir).where(F.col("offense_category_id").isNull()).select(
        "model_name", "points", "rmse", "mae")
    train = channel(spark, data_dir, "train")
    fc = forecast_series(fit_series(train, settings or ForecastSettings()), train)
    actual = precinct_arrays(spark, data_dir).select(*SERIES_KEYS, "start", "values")
    pts = fc.join(actual, SERIES_KEYS).withColumn("target", actual_at(F.col("period"))).where(
        F.col("target").isNotNull())
    err = F.col("q50") - F.col("target")
    own = pts.agg(F.count(F.lit(1)).alias("points"), F.sqrt(F.avg(err * err)).alias("rmse"),
                  F.avg(F.abs(err)).alias("mae")).where(F.col("points") > 0).select(
        F.lit(OWN_MODEL).alias("model_name"), "points", "rmse", "mae")
    return recorded.unionByName(own)
