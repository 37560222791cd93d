"""Packed series as JSON Lines: one record per series with its keys, ``start`` and ``target`` array.

Written in parallel (one file per task) under one folder per channel, the
layout a training service reads by prefix. Reading declares the schema with
``target`` as text elements and converts them, because declaring
``array<double>`` over quoted numbers silently yields nulls.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.operators.series import numbers_from_text


def write_channels(packed: DataFrame, path: str, channel_col: str = "channel",
                   channels: Sequence[str] = ("train", "test")) -> None:
    """Write packed series as JSON Lines under ``path/channel=<name>/``.

    Every channel's folder is replaced, also when it has no series now; a failed write raises.
    """
    for channel in channels:
        (packed.where(F.col(channel_col) == channel).drop(channel_col)
         .write.mode("overwrite").option("dateFormat", "yyyy-MM-dd").json(f"{path}/{channel_col}={channel}"))


def packed_schema(keys: Sequence[tuple[str, T.DataType]], features: Sequence[tuple[str, T.DataType]] = ()) -> T.StructType:
    fields = [("start", T.DateType()), ("target", T.ArrayType(T.StringType()))]
    return T.StructType([T.StructField(k, t) for k, t in [*keys, *fields, *features]])


def read_channel(spark: SparkSession, path: str, keys: Sequence[tuple[str, T.DataType]],
                 features: Sequence[tuple[str, T.DataType]] = ()) -> DataFrame:
    """Read one channel folder of packed series with a declared schema; numbers may be quoted."""
    raw = spark.read.schema(packed_schema(keys, features)).option("mode", "FAILFAST").json(path)
    return raw.withColumn("target", numbers_from_text(F.col("target")))


def read_channels(spark: SparkSession, path: str, keys: Sequence[tuple[str, T.DataType]],
                  channels: Sequence[str] = ("train", "test"),
                  features: Sequence[tuple[str, T.DataType]] = ()) -> DataFrame:
    """Read back the channels that ``write_channels`` wrote, with their names in ``channel``."""
    parts = [read_channel(spark, f"{path}/channel={c}", keys, features).select(F.lit(c).alias("channel"), "*") for c in channels]
    return reduce(DataFrame.unionByName, parts)
