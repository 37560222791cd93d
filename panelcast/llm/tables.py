"""The text tables and the columns the operators rely on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.sources.tables import table_path

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``pages``, ``labels`` or another text table; Parquet files declare their own schema."""
    return spark.read.parquet(table_path(data_dir, name))
