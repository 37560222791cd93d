"""Operators on packed series: one row per series with its values in period order.

Packed rows are at most one element per calendar period, so every operator
here is a per-row array computation (``transform``, ``filter``, ``aggregate``,
``slice``) with no shuffle, window or join of its own.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(values: Column) -> Column:
    """Sum of the non-null elements (0 for an empty array), as the element type."""
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc + F.coalesce(x, F.lit(0)))


def total_double(values: Column) -> Column:
    """Sum of the non-null elements as double; null when there are none."""
    s = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))
    return F.when(non_null_count(values) > 0, s)


def non_null_count(values: Column) -> Column:
    return F.size(F.filter(values, lambda x: x.isNotNull()))


def count_equal(values: Column, v) -> Column:
    return F.size(F.filter(values, lambda x: x == F.lit(v)))


def longest_run(values: Column, v) -> Column:
    """Greatest number of consecutive elements equal to ``v`` (0 if none)."""
    init = F.struct(F.lit(0).alias("cur"), F.lit(0).alias("best"))

    def step(acc, x):
        cur = F.when(x == F.lit(v), acc["cur"] + 1).otherwise(F.lit(0))
        return F.struct(cur.alias("cur"), F.greatest(acc["best"], cur).alias("best"))

    return F.aggregate(values, init, step)["best"]


# Digits with an optional sign, fraction and exponent; "nan", "Infinity" and "3d" are no numbers here.
NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def numbers_from_text(values: Column, missing: str = "NaN") -> Column:
    """Text elements as doubles: '26' and '26.0' give 26.0, ``missing`` gives null.

    Any other text that is not a number raises an error, so no value is lost silently.
    """
    def conv(x):
        num = F.when(x.rlike(NUMBER), x.try_cast("double"))
        return (F.when(x.isNull() | (x == F.lit(missing)), F.lit(None).cast("double"))
                .when(num.isNull(), F.raise_error(F.concat(F.lit("not a number in a series: "), x)))
                .otherwise(num))

    return F.transform(values, conv)
