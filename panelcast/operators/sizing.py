"""Broadcast only what is proven small.

A broadcast side is shipped whole to every executor, so it must have a bound
that does not grow with the data. ``broadcast_if_small`` checks the row count
with a bounded ``limit(n + 1).count()`` (it never scans more than ``n + 1``
rows past the filters) and falls back to a regular shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows, else leave it to the planner."""
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df
