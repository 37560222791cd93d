"""Feed hygiene: exact repeats, current versions, validation reasons and category variants.

All of these are single aggregations or broadcast lookups against the small
code dimension:

- Exact repeats collapse with ``dropDuplicates`` over every column, which Spark
  runs as a partial (map-side) aggregate, so a row delivered many times is
  reduced inside each task before anything is shuffled.
- The current version of a record is ``max(struct(order, *row))`` per key, a
  partial aggregate as well; the struct order settles ties by comparing the
  remaining columns left to right with nulls lowest, and text by code point.
- Validation joins the feed against the (size-checked) code dimension.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.time import parse_report_time, strip_space
from panelcast.operators.sizing import broadcast_if_small


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row; nulls equal nulls and NaN equals NaN."""
    return df.dropDuplicates()


def latest_versions(df: DataFrame, key: str, order_col: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per non-null ``key``: the row with the greatest ``order_col``.

    Rows that share the greatest ``order_col`` are compared column by column in
    ``columns`` order (default: table order), nulls lowest, and the greatest is
    kept. The result does not depend on input order or partitioning, and merging
    a batch twice gives the same table.
    """
    cols = list(columns or df.columns)
    best = F.max(F.struct(F.col(order_col).alias("_order"), *[F.col(c) for c in cols])).alias("_best")
    return (df.where(F.col(key).isNotNull())
            .groupBy(F.col(key).alias("_key"))
            .agg(best)
            .select(*[F.col(f"_best.{c}").alias(c) for c in cols]))


def normal_category(c) -> F.Column:
    """Normal form of a category text: trimmed, lower case, '-' turned into '_'."""
    return F.translate(F.lower(strip_space(c)), "-", "_")


REASONS = ("bad_reported_date", "null_category", "null_offense_id", "unknown_category", "unknown_code")


def with_reasons(reports: DataFrame, codes: DataFrame, max_dimension_rows: int = 1_000_000,
                 time_col: str | None = None) -> DataFrame:
    """Add ``reasons``: the sorted distinct checks a report row fails (empty when clean).

    Checks: ``null_offense_id``; ``bad_reported_date`` (no valid time in the two
    accepted forms); ``null_category``; ``unknown_category`` (not exactly a
    category of the code table); ``unknown_code`` (the code and extension pair is
    not in the code table). The code table is a dimension and is broadcast only
    after its row count is checked. ``time_col`` names an already parsed report
    time, so the text is not parsed a second time.
    """
    categories = codes.select(F.col("offense_category_id").alias("_cat")).distinct().withColumn("_cat_ok", F.lit(True))
    pairs = (codes.select(F.col("offense_code").alias("_code"), F.col("offense_code_extension").alias("_ext"))
             .distinct().withColumn("_code_ok", F.lit(True)))
    categories = broadcast_if_small(categories, max_dimension_rows)
    pairs = broadcast_if_small(pairs, max_dimension_rows)
    joined = (reports
              .join(categories, reports["offense_category_id"] == categories["_cat"], "left")
              .join(pairs, (reports["offense_code"] == pairs["_code"])
                    & (reports["offense_code_extension"] == pairs["_ext"]), "left"))
    checks = [
        F.when(F.col("offense_id").isNull(), F.lit("null_offense_id")),
        F.when((F.col(time_col) if time_col else parse_report_time("reported_date")).isNull(),
               F.lit("bad_reported_date")),
        F.when(F.col("offense_category_id").isNull(), F.lit("null_category")),
        F.when(F.col("offense_category_id").isNotNull() & F.col("_cat_ok").isNull(), F.lit("unknown_category")),
        F.when(F.col("_code_ok").isNull(), F.lit("unknown_code")),
    ]
    reasons = F.array_sort(F.array_compact(F.array(*checks)))
    return joined.select(*reports.columns, reasons.alias("reasons"))
