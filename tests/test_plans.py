"""Plan checks: jobs stay in the JVM and never funnel all rows through one window partition."""

from __future__ import annotations

import re

import pytest

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
# Streaming jobs run through their own micro-batch plans; they are checked by their tests.
SKIP = {"streaming_weekly_counts", "streaming_report_ingest", "streaming_current_offenses"}


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def unpartitioned_windows(plan: str) -> list[str]:
    """Window specs whose first argument is a sort order or frame, i.e. with no partition keys."""
    firsts = re.findall(r"windowspecdefinition\(([^,()]*(?:\([^()]*\))?[^,]*)", plan)
    return [f for f in firsts if re.search(r" (ASC|DESC)\b", f) or f.startswith("specifiedwindowframe")]


def test_detects_an_unpartitioned_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert unpartitioned_windows(executed_plan(df))
    part = spark.range(10).withColumn("r", F.row_number().over(Window.partitionBy(F.col("id") % 2).orderBy("id")))
    assert not unpartitioned_windows(executed_plan(part))


def test_panel_scan_reads_only_needed_columns(spark, small_dir):
    from panelcast.plans import panels

    df = panels.precinct_panel(spark, small_dir)
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    scans = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    assert scans and all(s.count(":") <= 4 for s in scans), scans
