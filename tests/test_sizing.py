"""Broadcasts happen only behind a row-count check."""

from __future__ import annotations

from panelcast.operators.sizing import broadcast_if_small, row_count_at_most


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_small_side_is_broadcast_and_large_side_is_not(spark):
    small = spark.range(10).withColumnRenamed("id", "k")
    large = spark.range(1000).withColumnRenamed("id", "k")
    assert row_count_at_most(small, 10) and not row_count_at_most(large, 10)
    facts = spark.range(5000).withColumnRenamed("id", "k")
    assert "broadcast" in _plan(facts.join(broadcast_if_small(small, 100), "k")).lower()
    assert "broadcast" not in _plan(facts.join(broadcast_if_small(large, 100), "k")).lower()
