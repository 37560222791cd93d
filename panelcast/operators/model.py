"""One global count forecaster shared by all series, fitted with MLlib.

Direct multi-step regression: an example is (series, origin, step). Its
features use only values before the origin, so one ``transform`` scores the
whole horizon with no step-by-step loop and no sampling.

- Scale: ``nu = 1 + mean(context)`` per example; ``log nu`` is the offset, so
  series of very different size share one set of coefficients.
- Features: Fourier terms of the target week, the recent level (mean of the
  last ``recent_weeks`` values), the same week one season earlier and,
  optionally, the level of the last season, each relative to ``nu`` on a log
  scale, and the step as a fraction of the horizon.
- Fit: Poisson GLM with log link (IRLS, distributed by MLlib), optional L2.
- Dispersion: ``alpha = max(0, sum((y - mu)^2 - mu) / sum(mu^2))`` over the
  training examples, so that the variance is ``mu + alpha mu^2``
  (negative binomial; Poisson when 0). Quantiles come from ``quantiles``.

The model is saved as an MLlib ``PipelineModel`` plus a one-row JSON table of
its settings and dispersion, both under one folder on shared storage.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass, field
from typing import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.time import EPOCH_MONDAY, add_weeks
from panelcast.operators.quantiles import quantile_struct

# Weeks per year used for the seasonal terms.
SEASON_WEEKS = 365.25 / 7


@dataclass
class ForecastSettings:
    """Settings of one forecaster; every field can be searched by the tuner."""
    horizon: int = 52
    context: int = 155
    stride: int = 1
    fourier_terms: int = 2
    recent_weeks: int = 4
    use_recent: bool = True
    use_last_season: bool = True
    use_year_level: bool = False
    reg_param: float = 0.0
    max_iter: int = 50
    season_lag: int = 52
    extra: dict = field(default_factory=dict)

    def params(self) -> dict[str, str]:
        d = asdict(self)
        d.pop("extra")
        return {k: str(v) for k, v in d.items()}


def feature_names(s: ForecastSettings) -> list[str]:
    names = []
    for k in range(1, s.fourier_terms + 1):
        names += [f"sin{k}", f"cos{k}"]
    if s.use_recent:
        names.append("recent")
    if s.use_last_season:
        names.append("last_season")
    if s.use_year_level:
        names.append("year_level")
    names.append("step_frac")
    return names


def _mean_non_null(values: Column) -> Column:
    present = F.filter(values, lambda x: x.isNotNull())
    s = F.aggregate(present, F.lit(0.0), lambda a, x: a + x)
    return F.when(F.size(present) > 0, s / F.size(present))


def _last(values: Column, n: int) -> Column:
    """The last ``n`` values, or all of a shorter array."""
    return F.slice(values, F.greatest(F.size(values) - n + 1, F.lit(1)), n)


def examples(windows: DataFrame, s: ForecastSettings, keys: Sequence[str]) -> DataFrame:
    """(series, origin, step) rows with features, ``offset`` and ``label`` (null when the value is missing).

    ``windows`` has ``origin_period`` (the date of the first horizon week),
    ``context_values`` and, for training, ``horizon_values``.
    """
    ctx = F.col("context_values")
    nu = F.lit(1.0) + F.coalesce(_mean_non_null(ctx), F.lit(0.0))
    recent = _mean_non_null(_last(ctx, s.recent_weeks))
    year = _mean_non_null(_last(ctx, s.season_lag))
    has_horizon = "horizon_values" in windows.columns
    cols = [*keys, "origin_period", "context_values", nu.alias("nu"), recent.alias("_recent"), year.alias("_year")]
    if has_horizon:
        cols.append("horizon_values")
    base = windows.select(*cols)
    e = base.select("*", F.explode(F.sequence(F.lit(1), F.lit(s.horizon))).alias("step"))
    target_week = add_weeks("origin_period", F.col("step") - 1)
    t = F.datediff(target_week, F.lit(EPOCH_MONDAY)) / 7.0
    feats = {}
    for k in range(1, s.fourier_terms + 1):
        angle = F.lit(2.0 * math.pi * k / SEASON_WEEKS) * t
        feats[f"sin{k}"] = F.sin(angle)
        feats[f"cos{k}"] = F.cos(angle)
    if s.use_recent:
        feats["recent"] = F.log((F.lit(1.0) + F.coalesce(F.col("_recent"), F.col("nu") - 1)) / F.col("nu"))
    if s.use_last_season:
        # Position of the same week one season earlier, counted back from the end of the context.
        back = F.lit(s.season_lag) - F.col("step") + 1
        prior = F.when((back >= 1) & (back <= F.size(ctx)), F.try_element_at(ctx, -back))
        feats["last_season"] = F.log((F.lit(1.0) + F.coalesce(prior, F.col("nu") - 1)) / F.col("nu"))
    if s.use_year_level:
        # The level of the last season against the whole context: a trend signal.
        feats["year_level"] = F.log((F.lit(1.0) + F.coalesce(F.col("_year"), F.col("nu") - 1)) / F.col("nu"))
    feats["step_frac"] = F.col("step") / F.lit(float(s.horizon))
    out = [*keys, "origin_period", F.col("step").cast("int").alias("step"), target_week.alias("period"),
           F.log("nu").alias("offset")]
    out += [v.alias(k) for k, v in feats.items()]
    if has_horizon:
        out.append(F.try_element_at("horizon_values", F.col("step")).alias("label"))
    return e.select(*out)


def forecast_windows(series: DataFrame, s: ForecastSettings, keys: Sequence[str]) -> DataFrame:
    """One window per packed series at its end: the last ``context`` values and the week after the input."""
    n = F.size("target")
    return series.select(*keys, add_weeks("start", n).alias("origin_period"),
                         _last(F.col("target"), s.context).alias("context_values"))


@dataclass
class GlobalCountModel:
    pipeline: PipelineModel
    alpha: float
    settings: ForecastSettings

    def mean(self, ex: DataFrame) -> DataFrame:
        """Add ``mu``, the predicted mean count, to feature rows."""
        return self.pipeline.transform(ex).withColumnRenamed("prediction", "mu").drop("features")

    def quantiles(self, ex: DataFrame) -> DataFrame:
        """Add ``q10, q50, q90`` count quantiles to feature rows."""
        m = self.mean(ex)
        q = quantile_struct(F.col("mu"), F.lit(self.alpha))
        return m.withColumn("_q", q).select("*", "_q.*").drop("_q")

    def save(self, spark: SparkSession, path: str) -> None:
        self.pipeline.write().overwrite().save(f"{path}/pipeline")
        meta = {"alpha": self.alpha, "settings": asdict(self.settings)}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(
            f"{path}/meta")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "GlobalCountModel":
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        return GlobalCountModel(PipelineModel.load(f"{path}/pipeline"), float(meta["alpha"]),
                                ForecastSettings(**meta["settings"]))


def fit(train_examples: DataFrame, s: ForecastSettings) -> GlobalCountModel:
    """Fit the Poisson GLM on examples with a label, then estimate the dispersion on the same rows."""
    data = train_examples.where(F.col("label").isNotNull())
    if data.limit(1).count() == 0:
        raise ValueError("no training windows: no series has two values, or all labels are missing")
    assembler = VectorAssembler(inputCols=feature_names(s), outputCol="features")
    glm = GeneralizedLinearRegression(family="poisson", link="log", offsetCol="offset", labelCol="label",
                                      featuresCol="features", regParam=s.reg_param, maxIter=s.max_iter,
                                      tol=1e-8, fitIntercept=True)
    pipeline = Pipeline(stages=[assembler, glm]).fit(data)
    alpha = dispersion(pipeline.transform(data), "label", "prediction")
    return GlobalCountModel(pipeline, alpha, s)


def dispersion(scored: DataFrame, label: str, mu: str) -> float:
    """``max(0, sum((y - mu)^2 - mu) / sum(mu^2))``: one aggregate over the scored rows."""
    y, m = F.col(label), F.col(mu)
    row = scored.agg(F.sum((y - m) * (y - m) - m).alias("num"), F.sum(m * m).alias("den")).first()
    if row is None or row["den"] is None or row["den"] == 0:
        return 0.0
    return max(0.0, float(row["num"]) / float(row["den"]))


def dispersion_column(scored: DataFrame, label: str, mu: str) -> DataFrame:
    """The dispersion estimate as a one-row DataFrame (``alpha``), without collecting."""
    y, m = F.col(label), F.col(mu)
    return scored.agg(F.greatest(F.lit(0.0), F.sum((y - m) * (y - m) - m) / F.sum(m * m)).alias("alpha"))
