"""Count panels: sparse counts per (series, period) and their dense, zero-filled form.

Plan shape, chosen for very large event logs:

1. ``count_by_period`` is one ``groupBy(keys, period).count``. Spark aggregates
   partially on the map side, so even a series holding a third of all rows sends
   one row per (series, period) per task through the shuffle.
2. The dense panel never joins a grid against the counts. Each series' counts are
   gathered into one map, which has at most one entry per calendar period (a
   bound set by the time span, not by the data volume). The calendar itself comes
   from a one-row global aggregate of the bounds, joined as a broadcast of that
   single row, and is expanded with ``sequence``. Missing periods read as 0.

So a dense panel costs the counting shuffle plus one shuffle of the (small)
count table by series, whatever the number of raw events.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.time import parse_report_time

# Calendar steps for dense panels.
STEPS = {
    "day": "INTERVAL 1 DAY",
    "week": "INTERVAL 7 DAYS",
    "month": "INTERVAL 1 MONTH",
    "year": "INTERVAL 1 YEAR",
}


def _all_not_null(cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def with_report_time(reports: DataFrame, text_col: str = "reported_date", out: str = "reported_at") -> DataFrame:
    """Add the parsed report time (``timestamp_ntz``, null when the text is not a valid time)."""
    return reports.withColumn(out, parse_report_time(text_col))


def kept_reports(reports: DataFrame, series_cols: Sequence[str] = ("offense_category_id",),
                 text_col: str = "reported_date", out: str = "reported_at", require_time: bool = True) -> DataFrame:
    """Rows with a valid report time and a non-null value in every series column.

    ``require_time=False`` leaves the time filter to a later ``count_by_period``,
    whose period is null exactly when the time is; each filter on the parsed
    time is one more evaluation of the parser per row.
    """
    cols = [out, *series_cols] if require_time else list(series_cols)
    return with_report_time(reports, text_col, out).where(_all_not_null(cols))


def count_by_period(events: DataFrame, keys: Sequence[str], period: str, id_col: str,
                    target: str = "target") -> DataFrame:
    """Count non-null ``id_col`` per (keys, period); rows with a null key or period are dropped.

    A group whose ids are all null still appears, with a count of 0: its period
    was observed.
    """
    keys = list(keys)
    return (events.where(_all_not_null([*keys, period]))
            .groupBy(*keys, period)
            .agg(F.count(id_col).alias(target)))


def series_count_maps(counts: DataFrame, keys: Sequence[str], period: str, target: str = "target") -> DataFrame:
    """One row per series with a map period -> count (at most one entry per period)."""
    return counts.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(period), F.col(target)))).alias("_counts"))


def _with_calendar(counts: DataFrame, keys: Sequence[str], period: str, step: str, target: str) -> DataFrame:
    maps = series_count_maps(counts, keys, period, target)
    # The bounds are a global aggregate over the per-series maps (so the plan reuses
    # their shuffle instead of rescanning the events); always exactly one row, so
    # the broadcast is size-bounded.
    bounds = maps.agg(F.min(F.array_min(F.map_keys("_counts"))).alias("_lo"),
                      F.max(F.array_max(F.map_keys("_counts"))).alias("_hi"))
    return (maps.crossJoin(F.broadcast(bounds))
            .withColumn("_calendar", F.sequence(F.col("_lo"), F.col("_hi"), F.expr(STEPS[step]))))


def _lookup(m: Column, k: Column) -> Column:
    return F.coalesce(F.try_element_at(m, k), F.lit(0).cast("bigint"))


def dense_panel(counts: DataFrame, keys: Sequence[str], period: str, step: str = "week",
                target: str = "target") -> DataFrame:
    """Every series that has counts by every calendar period from the first to the last, gaps as 0."""
    keys = list(keys)
    g = _with_calendar(counts, keys, period, step, target)
    return (g.select(*keys, "_counts", F.explode("_calendar").alias(period))
            .select(*keys, period, _lookup(F.col("_counts"), F.col(period)).alias(target)))


def dense_arrays(counts: DataFrame, keys: Sequence[str], period: str, step: str = "week",
                 target: str = "target") -> DataFrame:
    """Packed form of ``dense_panel``: one row per series with ``start``, ``periods`` and ``values``.

    ``values[i]`` is the count of ``periods[i]``; ``start`` is the first calendar
    period, shared by all series, so a late-starting series has leading zeros.
    """
    keys = list(keys)
    g = _with_calendar(counts, keys, period, step, target)
    return g.select(
        *keys,
        F.col("_lo").alias("start"),
        F.col("_calendar").alias("periods"),
        F.transform("_calendar", lambda d: _lookup(F.col("_counts"), d)).alias("values"),
    )


def observed_panel(counts: DataFrame, keys: Sequence[str], label: str, target: str = "target") -> DataFrame:
    """Every series by every label observed anywhere in the counts (no calendar fill), gaps as 0.

    Used where periods are text labels that cannot be stepped (year-week labels,
    pooled months). The spine is a one-row sorted set of observed labels; its
    size is bounded by the number of distinct labels in the time span. It is taken
    from the per-series maps, whose shuffle is reused, so events are read once.
    """
    keys = list(keys)
    maps = series_count_maps(counts, keys, label, target)
    spine = (maps.select(F.explode(F.map_keys("_counts")).alias("_label"))
             .agg(F.array_sort(F.collect_set("_label")).alias("_spine")))
    return (maps.crossJoin(F.broadcast(spine))
            .select(*keys, "_counts", F.explode("_spine").alias(label))
            .select(*keys, label, _lookup(F.col("_counts"), F.col(label)).alias(target)))


def build_panel(events: DataFrame, keys: Sequence[str], time_col: str, id_col: str, granularity: str = "week",
                period_key: str = "date", spine: str = "calendar", target: str = "target") -> DataFrame:
    """Events with caller-named columns -> zero-filled count panel ``keys, period, target``.

    ``granularity`` is 'day', 'week' (Monday), 'month' or 'year'. With
    ``period_key='date'`` periods are first-day dates and the spine is the full
    calendar (``spine='calendar'``) or only periods observed somewhere
    (``spine='observed'``). With ``period_key='label'`` periods are the text
    labels of a calendar-keyed report: 'yyyy-ww' (calendar year and ISO week),
    'yyyy', two-digit month of year (pooled across years) or the date; labels
    cannot be stepped, so the spine is always the observed labels.
    """
    from panelcast.functions.time import (month_label, month_start, monday_of, calendar_year_week_label,
                                          year_start)

    keys = list(keys)
    if period_key == "label":
        label = {"day": F.date_format(F.to_date(time_col), "yyyy-MM-dd"), "week": calendar_year_week_label(time_col),
                 "month": month_label(time_col), "year": F.date_format(F.to_date(time_col), "yyyy")}[granularity]
        counts = count_by_period(events.withColumn("period", label), keys, "period", id_col, target)
        return observed_panel(counts, keys, "period", target)
    key = {"day": F.to_date(time_col), "week": monday_of(time_col), "month": month_start(time_col),
           "year": year_start(time_col)}[granularity]
    counts = count_by_period(events.withColumn("period", key), keys, "period", id_col, target)
    if spine == "observed":
        return observed_panel(counts, keys, "period", target)
    return dense_panel(counts, keys, "period", granularity, target)
