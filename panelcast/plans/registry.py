"""Saved forecasters by name, and backtests that fit a new one for every past cutoff.

The registry is a stored table of names and model folders on shared storage. An
entry is only ever added; the newest one of a name counts. So any later session can
load a model by its name alone, and a name registered again points to its new model.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from panelcast.functions.time import add_weeks
from panelcast.operators.model import ForecastSettings, GlobalCountModel
from panelcast.plans.channels import HORIZON, SERIES_KEYS, channel
from panelcast.plans.modelling import batch_forecast, fit_series, forecast_series, holdout_score, tuned_search
from panelcast.session import checkpoint_root, result_dir

ENTRIES = "model_name string, model_path string, entry long"


def registry_table(spark: SparkSession) -> str:
    """The registry shared by all sessions with the same checkpoint folder."""
    return f"{checkpoint_root(spark)}/model_registry"


def registered_models(spark: SparkSession, registry: str) -> DataFrame:
    """The newest entry of each name: ``model_name, model_path``."""
    try:
        entries = spark.read.schema(ENTRIES).parquet(registry)
    except AnalysisException:  # nothing registered yet
        entries = spark.createDataFrame([], ENTRIES)
    return entries.groupBy("model_name").agg(F.max_by("model_path", "entry").alias("model_path"))


def register_models(spark: SparkSession, registry: str, models: dict[str, str]) -> None:
    """Register saved models, given as name to folder; a name that is known gets its entry replaced."""
    try:
        last = spark.read.schema(ENTRIES).parquet(registry).agg(F.max("entry")).first()[0] or 0
    except AnalysisException:
        last = 0
    rows = [(name, path, last + 1) for name, path in sorted(models.items())]
    spark.createDataFrame(rows, ENTRIES).coalesce(1).write.mode("append").parquet(registry)


def registered_path(spark: SparkSession, registry: str, name: str) -> str:
    """The folder of the model registered under ``name``; an unknown name fails."""
    row = registered_models(spark, registry).where(F.col("model_name") == name).first()
    if row is None:
        raise KeyError(f"no model is registered as {name!r}")
    return row["model_path"]


def load_registered(spark: SparkSession, registry: str, name: str) -> GlobalCountModel:
    return GlobalCountModel.load(spark, registered_path(spark, registry, name))


def model_registry(spark: SparkSession, data_dir: str, n_trials: int = 8, parallel: int = 2, seed: int = 7,
                   work: str | None = None, registry: str | None = None, output: str | None = None) -> DataFrame:
    """Register every trial's model, load each back by name and score its forecasts again.

    One row per trial: ``trial_id, model_name, trial_rmse, loaded_rmse, is_best``. The best
    model then forecasts every test series; the forecasts are written as JSON Lines
    to ``output`` (by default a new folder under the shared checkpoint folder).
    """
    registry = registry or registry_table(spark)
    trials, folder = tuned_search(spark, data_dir, n_trials, parallel, seed, work)
    scores = {r["trial_id"]: r["rmse"] for r in trials.collect()}
    search = os.path.basename(folder)
    names = {i: f"{search}-t{i:02d}-model" for i in sorted(scores)}
    register_models(spark, registry, {name: f"{folder}/models/trial_{i}" for i, name in names.items()})
    best = min(scores, key=lambda i: (scores[i] != scores[i], scores[i], i))
    train, test = channel(spark, data_dir, "train").persist(), channel(spark, data_dir, "test").persist()
    try:
        rows = []
        for i, name in names.items():
            forecasts = forecast_series(load_registered(spark, registry, name), train)
            rows.append((i, name, scores[i], holdout_score(forecasts, train, test).first()["rmse"], i == best))
    finally:
        train.unpersist()
        test.unpersist()
    batch_forecast(spark, data_dir, registered_path(spark, registry, names[best]), result_dir(spark, "best_forecasts", output))
    return spark.createDataFrame(
        rows, "trial_id int, model_name string, trial_rmse double, loaded_rmse double, is_best boolean")


# Quarterly, so that five forecast years cover calm weeks and the spring of 2020 alike.
CUTOFFS = tuple(dt.date(2018, 12, 31) + dt.timedelta(weeks=13 * i) for i in range(5))


def known_before(series: DataFrame, cutoff: dt.date) -> DataFrame:
    """Packed series cut off at the first week on or after ``cutoff``; those that start later are left out."""
    weeks = F.ceil(F.datediff(F.lit(cutoff), F.col("start")) / 7).cast("int")
    return series.where(weeks > 0).withColumn("target", F.slice("target", 1, weeks))


def forecast_from(series: DataFrame, cutoff: dt.date, settings: ForecastSettings) -> DataFrame:
    """Fit a new model on all weeks before ``cutoff`` and forecast the series that go on after it."""
    model = fit_series(known_before(series, cutoff), settings)
    going_on = series.where(add_weeks("start", F.size("target")) > F.lit(cutoff))
    return forecast_series(model, known_before(going_on, cutoff))


def backtest_at(series: DataFrame, cutoff: dt.date, settings: ForecastSettings) -> DataFrame:
    """Errors of a model fitted on the weeks before ``cutoff`` and of the value a year earlier, over the same weeks.

    A week of a series counts if it and the week 364 days before are known. One row, or none without such weeks.
    """
    if known_before(series, cutoff).limit(1).count() == 0:
        return series.sparkSession.createDataFrame([], "cutoff date, points long, model_rmse double, naive_rmse double")
    at = (F.datediff("period", "start") / 7).cast("int") + 1
    value = lambda place: F.when((place >= 1) & (place <= F.size("target")), F.try_element_at("target", place))
    points = (forecast_from(series, cutoff, settings).join(series, SERIES_KEYS)
              .select("q50", value(at).alias("actual"), value(at - 52).alias("naive"))
              .where("actual is not null and naive is not null"))
    rmse = lambda c: F.sqrt(F.avg((F.col(c) - F.col("actual")) * (F.col(c) - F.col("actual"))))
    return points.agg(F.count(F.lit(1)).alias("points"), rmse("q50").alias("model_rmse"), rmse("naive").alias("naive_rmse")).where(
        "points > 0").select(F.lit(cutoff).alias("cutoff"), "points", "model_rmse", "naive_rmse")


def rolling_origin_backtest(spark: SparkSession, data_dir: str, cutoffs: tuple[dt.date, ...] = CUTOFFS,
                            settings: ForecastSettings | None = None) -> DataFrame:
    """Backtest the global forecaster at several past cutoffs against the value a year earlier.

    For every cutoff a new model is fitted on all series' weeks before it and forecasts the 52 weeks from it.
    """
    settings = settings or ForecastSettings(horizon=HORIZON)
    series = channel(spark, data_dir, "test")
    return reduce(DataFrame.unionByName, [backtest_at(series, cutoff, settings) for cutoff in cutoffs])
