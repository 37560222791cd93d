"""Hyperparameter-search records: picking the best trial and summarising each search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.sources.tables import read_tuning_trials

# Declared search ranges of the recorded searches (inclusive bounds).
DECLARED_RANGES = {
    "learning_rate": (0.0001, 0.001),
    "mini_batch_size": (200, 300),
    "num_cells": (70, 100),
    "epochs": (70, 110),
}
SETTINGS = ["learning_rate", "mini_batch_size", "num_cells", "epochs"]


def best_trials(trials: DataFrame) -> DataFrame:
    """Per search, the Completed trial with the lowest objective; ties to the smallest trial name."""
    cand = trials.where((F.col("status") == "Completed") & F.col("objective_rmse").isNotNull())
    best = F.min(F.struct("objective_rmse", "trial_name", *SETTINGS)).alias("b")
    return cand.groupBy("tuning_job").agg(best).select(
        "tuning_job", "b.trial_name", "b.objective_rmse", *[F.col(f"b.{c}") for c in SETTINGS])


def best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best finished trial of every search, instead of a trial name pasted by hand."""
    return best_trials(read_tuning_trials(spark, data_dir))


BEST_TRIAL_SQL = """
SELECT tuning_job, trial_name, objective_rmse, learning_rate, mini_batch_size, num_cells, epochs FROM (
  SELECT *, row_number() OVER (PARTITION BY tuning_job ORDER BY objective_rmse, trial_name) AS rn
  FROM tuning_trials WHERE status = 'Completed' AND objective_rmse IS NOT NULL
) WHERE rn = 1
"""


def out_of_range():
    cond = F.lit(False)
    for c, (lo, hi) in DECLARED_RANGES.items():
        cond = cond | (F.col(c) < lo) | (F.col(c) > hi)
    return cond


def max_parallel(trials: DataFrame) -> DataFrame:
    """Per search, the greatest number of trials running at one instant (start inclusive, end exclusive).

    A sweep over start (+1) and end (-1) events in time order, ends first on
    ties; trials without an end are ignored.
    """
    done = trials.where(F.col("ended_at").isNotNull())
    events = done.select("tuning_job", F.explode(F.array(
        F.struct(F.col("started_at").alias("t"), F.lit(1).alias("d")),
        F.struct(F.col("ended_at").alias("t"), F.lit(-1).alias("d")))).alias("e")).select("tuning_job", "e.*")
    w = Window.partitionBy("tuning_job").orderBy("t", "d").rowsBetween(Window.unboundedPreceding, 0)
    return (events.withColumn("running", F.sum("d").over(w))
            .groupBy("tuning_job").agg(F.max("running").cast("bigint").alias("max_parallel")))


def tuning_job_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per search: trial outcomes, best objective, out-of-range settings, time span and parallelism."""
    t = read_tuning_trials(spark, data_dir)
    s = t.groupBy("tuning_job").agg(
        F.count(F.lit(1)).alias("trials"),
        F.count(F.when(F.col("status") == "Completed", 1)).alias("completed"),
        F.count(F.when(F.col("status") == "Failed", 1)).alias("failed"),
        F.count(F.when(F.col("status") == "Stopped", 1)).alias("stopped"),
        F.min(F.when(F.col("status") == "Completed", F.col("objective_rmse"))).alias("best_rmse"),
        F.count(F.when(out_of_range(), 1)).alias("out_of_range"),
        F.min("started_at").alias("first_start"),
        F.max("ended_at").alias("last_end"))
    return (s.join(max_parallel(t), "tuning_job", "left")
            .withColumn("max_parallel", F.coalesce("max_parallel", F.lit(0).cast("bigint"))))


TUNING_JOB_SUMMARY_SQL = """
WITH e AS (
  SELECT tuning_job, started_at AS t, 1 AS d FROM tuning_trials WHERE ended_at IS NOT NULL
  UNION ALL SELECT tuning_job, ended_at, -1 FROM tuning_trials WHERE ended_at IS NOT NULL
),
r AS (SELECT tuning_job, sum(d) OVER (PARTITION BY tuning_job ORDER BY t, d ROWS UNBOUNDED PRECEDING) AS running FROM e),
m AS (SELECT tuning_job, max(running) AS mp FROM r GROUP BY 1)
SELECT t.tuning_job, count(*) AS trials, count(*) FILTER (WHERE status = 'Completed') AS completed,
       count(*) FILTER (WHERE status = 'Failed') AS failed, count(*) FILTER (WHERE status = 'Stopped') AS stopped,
       min(objective_rmse) FILTER (WHERE status = 'Completed') AS best_rmse,
       count(*) FILTER (WHERE learning_rate NOT BETWEEN 0.0001 AND 0.001 OR mini_batch_size NOT BETWEEN 200 AND 300
                        OR num_cells NOT BETWEEN 70 AND 100 OR epochs NOT BETWEEN 70 AND 110) AS out_of_range,
       min(started_at) AS first_start, max(ended_at) AS last_end, coalesce(max(m.mp), 0)::BIGINT AS max_parallel
FROM tuning_trials t LEFT JOIN m ON m.tuning_job = t.tuning_job
GROUP BY t.tuning_job
"""
