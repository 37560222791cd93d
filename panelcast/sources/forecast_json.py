"""Forecast lines as JSON Lines: series keys plus a ``quantiles`` object of level -> path.

The object is declared as a map so level texts such as ``0.5`` stay keys (a
struct would need back-quoted field names) and any set of levels reads alike.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

QUANTILES_MAP = T.MapType(T.StringType(), T.ArrayType(T.DoubleType()))


def forecast_schema(keys: Sequence[tuple[str, T.DataType]], with_start: bool = True) -> T.StructType:
    fields = [T.StructField(k, t) for k, t in keys]
    if with_start:
        fields.append(T.StructField("start", T.DateType()))
    fields.append(T.StructField("quantiles", QUANTILES_MAP))
    return T.StructType(fields)


def write_forecast_jsonl(lines: DataFrame, path: str) -> None:
    """Write one JSON line per forecast line, overwriting ``path``."""
    lines.write.mode("overwrite").option("dateFormat", "yyyy-MM-dd").json(path)


def read_forecast_jsonl(spark: SparkSession, path: str, keys: Sequence[tuple[str, T.DataType]],
                        with_start: bool = True) -> DataFrame:
    """Read forecast lines (files or a glob) with a declared schema."""
    return spark.read.schema(forecast_schema(keys, with_start)).option("mode", "FAILFAST").json(path)
