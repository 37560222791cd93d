"""Forecast lines: unpacking quantile paths and lining them up with actual counts.

A forecast line holds one path (array) per quantile level, step 1 first. Lines
are unpacked with ``posexplode``; element ``k`` falls on ``origin + 7 (k - 1)``.

Actuals are matched at the series level, not row by row: the dense panel is
packed as one row per series (``start`` plus an array of counts), the lines are
joined to it on the series key, and each forecast week reads its actual by
position. That join moves one row per series and line instead of one row per
series and week, and an actual "exists" exactly when the week lies inside the
panel's calendar.
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.time import add_weeks
from panelcast.operators.quality import distinct_rows
from panelcast.sources.tables import QUANTILE_LEVELS

FORECAST_ORIGIN = dt.date(2019, 12, 30)
MODEL = "model_name"
# Output column for each quantile level.
BAND_NAMES = {"0.1": "q10", "0.5": "q50", "0.9": "q90"}


def path(level: str) -> Column:
    return F.col("quantiles").getField(level)


def forecast_lines(records: DataFrame, category: str = "offense_category_id") -> DataFrame:
    """Lines with a series category, exact repeated lines once."""
    return distinct_rows(records.where(F.col(category).isNotNull()))


def unpack_level(lines: DataFrame, keys: Sequence[str], level: str = "0.5",
                 origin: dt.date = FORECAST_ORIGIN) -> DataFrame:
    """One row per line and element of the ``level`` path: ``step``, ``period``, ``predicted`` (nulls kept)."""
    e = lines.select(*keys, F.posexplode(path(level)).alias("pos", "predicted"))
    return e.select(*keys, (F.col("pos") + 1).cast("int").alias("step"),
                    add_weeks(F.lit(origin), F.col("pos")).alias("period"), "predicted")


def unpack_bands(lines: DataFrame, keys: Sequence[str], origin: dt.date = FORECAST_ORIGIN) -> DataFrame:
    """One row per line and step up to its longest non-null path, with q10, q50 and q90 (null where short)."""
    longest = F.greatest(*[F.coalesce(F.size(path(lv)), F.lit(0)) for lv in QUANTILE_LEVELS])
    e = lines.select(*keys, "quantiles", F.explode(F.when(longest > 0, F.sequence(F.lit(1), longest))).alias("step"))
    return e.select(*keys, F.col("step").cast("int").alias("step"),
                    add_weeks(F.lit(origin), F.col("step") - 1).alias("period"),
                    *[F.try_element_at(path(lv), F.col("step")).alias(BAND_NAMES[lv]) for lv in QUANTILE_LEVELS])


def level_map(lines: DataFrame) -> Column:
    """``quantiles`` as a map from level text to path, with entries only for non-null paths."""
    m = F.create_map(*[x for lv in QUANTILE_LEVELS for x in (F.lit(lv), path(lv))])
    return F.map_filter(m, lambda k, v: v.isNotNull())


def actual_at(period: Column) -> Column:
    """The packed actual count for ``period`` (needs ``start`` and ``values`` columns); null outside the panel."""
    idx = F.datediff(period, F.col("start"))
    pos = (idx / 7).cast("int")
    inside = (idx >= 0) & (idx % 7 == 0) & (pos < F.size("values"))
    return F.when(inside, F.try_element_at(F.col("values"), pos + 1))


def lines_with_actuals(lines: DataFrame, panel_arrays: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join forecast lines to the packed panel by series; each line gains ``start`` and ``values``."""
    return lines.join(panel_arrays.select(*keys, "start", "values"), list(keys), "inner")


def points_with_actuals(lines: DataFrame, panel_arrays: DataFrame, keys: Sequence[str],
                        origin: dt.date = FORECAST_ORIGIN) -> DataFrame:
    """One row per line and step that has an actual week: q10, q50, q90 and ``target``."""
    j = lines_with_actuals(lines, panel_arrays, keys)
    bands = unpack_bands(j.select(MODEL, *keys, "quantiles", "start", "values"), [MODEL, *keys, "start", "values"],
                         origin)
    return (bands.withColumn("target", actual_at(F.col("period")))
            .where(F.col("target").isNotNull())
            .drop("start", "values"))


def series_forecast_maps(long: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per series, a map from week to the mean non-null prediction over distinct lines."""
    means = (long.where(F.col("predicted").isNotNull())
             .groupBy(*keys, "period").agg(F.avg("predicted").alias("predicted")))
    return means.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("period", "predicted"))).alias("_forecast"))


def report_rows(panel_arrays: DataFrame, forecast_maps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every actual panel row with ``predicted`` from the series' forecast map (null where none)."""
    j = panel_arrays.join(forecast_maps, list(keys), "left")
    e = j.select(*keys, "values", "_forecast", F.posexplode("periods").alias("pos", "period"))
    return e.select(*keys, "period", F.col("values")[F.col("pos")].alias("target"),
                    F.try_element_at(F.col("_forecast"), F.col("period")).alias("predicted"))
