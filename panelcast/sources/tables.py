"""Declared schemas and readers for the offense tables.

Every file boundary declares its schema; nothing is inferred. The readers take
the data folder (or a file path) as an argument and return lazily planned
DataFrames, so filters and column selections made later are pushed into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

OFFENSE_REPORTS_SCHEMA = T.StructType([
    T.StructField("incident_id", T.LongType()),
    T.StructField("offense_id", T.LongType()),
    T.StructField("offense_code", T.StringType()),
    T.StructField("offense_code_extension", T.IntegerType()),
    T.StructField("offense_type_id", T.StringType()),
    T.StructField("offense_category_id", T.StringType()),
    T.StructField("first_occurrence_date", T.StringType()),
    T.StructField("last_occurrence_date", T.StringType()),
    T.StructField("reported_date", T.StringType()),
    T.StructField("incident_address", T.StringType()),
    T.StructField("geo_lon", T.DoubleType()),
    T.StructField("geo_lat", T.DoubleType()),
    T.StructField("district_id", T.IntegerType()),
    T.StructField("precinct_id", T.LongType()),
    T.StructField("neighborhood_id", T.StringType()),
    T.StructField("is_crime", T.IntegerType()),
    T.StructField("is_traffic", T.IntegerType()),
    T.StructField("victim_count", T.IntegerType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

OFFENSE_CODES_SCHEMA = T.StructType([
    T.StructField("offense_type_id", T.StringType()),
    T.StructField("offense_type_name", T.StringType()),
    T.StructField("offense_code", T.StringType()),
    T.StructField("offense_code_extension", T.IntegerType()),
    T.StructField("offense_category_id", T.StringType()),
    T.StructField("offense_category_name", T.StringType()),
    T.StructField("is_crime", T.IntegerType()),
    T.StructField("is_traffic", T.IntegerType()),
])

# Packed series as the training service reads them: targets stay text here,
# because declaring array<double> over quoted numbers silently yields nulls.
TRAINING_SERIES_RAW_SCHEMA = T.StructType([
    T.StructField("channel", T.StringType()),
    T.StructField("offense_category_id", T.StringType()),
    T.StructField("precinct_id", T.LongType()),
    T.StructField("start", T.StringType()),
    T.StructField("target", T.ArrayType(T.StringType())),
])

QUANTILE_LEVELS = ("0.1", "0.5", "0.9")

FORECAST_RECORDS_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("offense_category_id", T.StringType()),
    T.StructField("precinct_id", T.LongType()),
    T.StructField("quantiles", T.StructType([
        T.StructField(level, T.ArrayType(T.DoubleType())) for level in QUANTILE_LEVELS
    ])),
])

TUNING_TRIALS_SCHEMA = T.StructType([
    T.StructField("trial_name", T.StringType()),
    T.StructField("tuning_job", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("learning_rate", T.DoubleType()),
    T.StructField("mini_batch_size", T.IntegerType()),
    T.StructField("num_cells", T.IntegerType()),
    T.StructField("epochs", T.IntegerType()),
    T.StructField("objective_rmse", T.DoubleType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("ended_at", T.TimestampNTZType()),
])

SCHEMAS = {
    "offense_reports": OFFENSE_REPORTS_SCHEMA,
    "offense_codes": OFFENSE_CODES_SCHEMA,
    "training_series": TRAINING_SERIES_RAW_SCHEMA,
    "forecast_records": FORECAST_RECORDS_SCHEMA,
    "tuning_trials": TUNING_TRIALS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named table from a data folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_offense_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "offense_reports")


def read_offense_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "offense_codes")


def read_training_series_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_series")


def read_forecast_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_records")


def read_tuning_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tuning_trials")
