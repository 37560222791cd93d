"""Helpers for the text operators' tests."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

DOCUMENTS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                          T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()),
                          T.StructField("n_chars", T.LongType())])


@pytest.fixture()
def save_documents(spark, tmp_path):
    """Write ``(doc_id, text)`` rows as a documents table and return its folder."""
    def save(rows, name="documents"):
        full = [(i, t, "en", "s", None if t is None else len(t)) for i, t in rows]
        spark.createDataFrame(full, DOCUMENTS).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)
    return save
