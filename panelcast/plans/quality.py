"""Jobs that read, check and clean the raw report feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.time import parse_report_time
from panelcast.operators.quality import distinct_rows, latest_versions, normal_category, with_reasons
from panelcast.operators.sizing import broadcast_if_small
from panelcast.plans.panels import CURRENT_OFFENSES_SQL, REPORTED_AT_SQL
from panelcast.session import result_dir
from panelcast.sources.tables import read_offense_codes, read_offense_reports


def typed_reports(reports: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``reported_at``, ``first_occurred_at`` and ``last_occurred_at`` parsed from their text.

    Lenient mode gives null for text in neither accepted form. Strict mode fails
    the job on the first non-null ``reported_date`` that does not parse.
    """
    reported = parse_report_time("reported_date")
    if strict:
        reported = F.when(F.col("reported_date").isNotNull() & reported.isNull(),
                          F.raise_error(F.concat(F.lit("unparseable reported_date: "), F.col("reported_date")))
                          ).otherwise(reported)
    return reports.select(
        "*", reported.alias("reported_at"),
        parse_report_time("first_occurrence_date").alias("first_occurred_at"),
        parse_report_time("last_occurrence_date").alias("last_occurred_at"))


def load_offense_reports(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Read the feed with its declared schema and typed report and occurrence times; repeats stay."""
    return typed_reports(read_offense_reports(spark, data_dir), strict).select(
        "incident_id", "offense_id", "offense_type_id", "offense_category_id", "precinct_id", "reported_date",
        "ingested_at", "reported_at", "first_occurred_at", "last_occurred_at")


def _parse_sql(col: str) -> str:
    return REPORTED_AT_SQL.replace("reported_date", col)


LOAD_OFFENSE_REPORTS_SQL = f"""
SELECT incident_id, offense_id, offense_type_id, offense_category_id, precinct_id, reported_date, ingested_at,
       {REPORTED_AT_SQL} AS reported_at, {_parse_sql('first_occurrence_date')} AS first_occurred_at,
       {_parse_sql('last_occurrence_date')} AS last_occurred_at
FROM offense_reports
"""


def validated_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report row with the sorted list of checks it fails (empty when clean)."""
    return with_reasons(read_offense_reports(spark, data_dir), read_offense_codes(spark, data_dir))


def validate_reports(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Quarantined report rows: ``incident_id, offense_id, ingested_at, reasons`` for rows failing a check.

    The feed is written in one pass as two tables, ``output/table=clean`` (rows with no
    reason, all columns) and ``output/table=quarantine`` (failing rows with their
    reasons), overwriting. By default ``output`` is a new folder under the shared checkpoint folder.
    """
    output = result_dir(spark, "validate_reports", output)
    v = validated_reports(spark, data_dir)
    (v.withColumn("table", F.when(F.size("reasons") == 0, "clean").otherwise("quarantine"))
     .write.mode("overwrite").partitionBy("table").parquet(output))
    written = spark.read.schema(T.StructType([*v.schema, T.StructField("table", T.StringType())])).parquet(output)
    return written.where(F.col("table") == "quarantine").select("incident_id", "offense_id", "ingested_at", "reasons")


VALIDATE_REPORTS_SQL = f"""
WITH c AS (SELECT DISTINCT offense_category_id AS cat FROM offense_codes),
p AS (SELECT DISTINCT offense_code AS code, offense_code_extension AS ext FROM offense_codes),
r AS (
  SELECT r.incident_id, r.offense_id, r.ingested_at,
         list_sort(list_filter([
           CASE WHEN r.offense_id IS NULL THEN 'null_offense_id' END,
           CASE WHEN {REPORTED_AT_SQL} IS NULL THEN 'bad_reported_date' END,
           CASE WHEN r.offense_category_id IS NULL THEN 'null_category' END,
           CASE WHEN r.offense_category_id IS NOT NULL AND c.cat IS NULL THEN 'unknown_category' END,
           CASE WHEN p.code IS NULL THEN 'unknown_code' END], lambda x: x IS NOT NULL)) AS reasons
  FROM offense_reports r
  LEFT JOIN c ON c.cat = r.offense_category_id
  LEFT JOIN p ON p.code = r.offense_code AND p.ext = r.offense_code_extension
)
SELECT * FROM r WHERE len(reasons) > 0
"""


def deduplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each distinct report row; corrections that differ in any column all stay."""
    return distinct_rows(read_offense_reports(spark, data_dir))


DEDUPLICATE_REPORTS_SQL = "SELECT DISTINCT * FROM offense_reports"


def current_offenses(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The current version of every offense: greatest ``ingested_at``, ties to the greatest row.

    The feed is merged into the stored offense table ``table`` (new offense ids
    inserted, older versions replaced; by default a new table under the shared
    checkpoint folder) and the merged table is returned.
    """
    table = result_dir(spark, "current_offenses", table)
    upsert_current(spark, table, read_offense_reports(spark, data_dir))
    return read_current(spark, table)


def _latest_version(spark: SparkSession, table: str) -> int | None:
    """The greatest ``version=<n>`` folder under ``table``, from a file-system listing (no data read)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    versions = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version=") and name[8:].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                versions.append(int(name[8:]))
    return max(versions) if versions else None


def read_current(spark: SparkSession, table: str) -> DataFrame | None:
    """The latest snapshot of a stored current-version table (only its folder is scanned)."""
    v = _latest_version(spark, table)
    return None if v is None else spark.read.parquet(f"{table}/version={v}")


def upsert_current(spark: SparkSession, table: str, batch: DataFrame, key: str = "offense_id",
                   order_col: str = "ingested_at") -> int:
    """Merge ``batch`` into the stored table as a new snapshot ``table/version=<n+1>``; returns ``n+1``.

    Snapshots are never rewritten in place: a merge reads the latest complete one
    (a folder with its commit marker), takes the greatest version of every key
    over it and the batch, and writes the next, so a failed merge leaves the
    previous snapshot in use and re-merging a batch changes nothing.
    """
    v = _latest_version(spark, table)
    current = None if v is None else spark.read.parquet(f"{table}/version={v}")
    nxt = 0 if v is None else v + 1
    merge_current(current, batch, key, order_col).write.mode("overwrite").parquet(f"{table}/version={nxt}")
    return nxt


CURRENT_OFFENSES_QUERY_SQL = CURRENT_OFFENSES_SQL


def merge_current(table: DataFrame | None, batch: DataFrame, key: str = "offense_id",
                  order_col: str = "ingested_at") -> DataFrame:
    """Upsert a batch into a current-version table: new keys are inserted, later versions replace older.

    Merging the same batch twice, or batches in any order, gives the same table,
    because the result is the greatest version per key over both inputs.
    """
    cols = batch.columns
    both = batch if table is None else table.select(*cols).unionByName(batch.select(*cols))
    return latest_versions(both, key, order_col, cols)


def category_variants(spark: SparkSession, data_dir: str, max_dimension_rows: int = 1_000_000) -> DataFrame:
    """Category texts that are not canonical, with the canonical id they normalise to and their row count.

    Rows are counted per distinct text first (a partial aggregate), so the
    normalisation and the lookup against the canonical ids run once per distinct
    text, not once per row.
    """
    reports = read_offense_reports(spark, data_dir)
    canon = read_offense_codes(spark, data_dir).select(F.col("offense_category_id").alias("canonical")).distinct()
    canon = broadcast_if_small(canon, max_dimension_rows)
    texts = (reports.where(F.col("offense_category_id").isNotNull())
             .groupBy(F.col("offense_category_id").alias("raw_category")).agg(F.count(F.lit(1)).alias("rows")))
    exact = texts.join(canon, texts["raw_category"] == canon["canonical"], "left_anti")
    return (exact.join(canon, normal_category(exact["raw_category"]) == canon["canonical"], "left")
            .select("raw_category", "canonical", "rows"))


CATEGORY_VARIANTS_SQL = """
WITH c AS (SELECT DISTINCT offense_category_id AS canonical FROM offense_codes),
t AS (SELECT offense_category_id AS raw_category, count(*) AS rows FROM offense_reports
      WHERE offense_category_id IS NOT NULL GROUP BY 1)
SELECT t.raw_category, c.canonical, t.rows
FROM t LEFT JOIN c ON c.canonical = replace(lower(trim(t.raw_category)), '-', '_')
WHERE t.raw_category NOT IN (SELECT canonical FROM c)
"""


def correction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week of an offense's first report: offenses, how many were corrected later, and what changed.

    An offense is corrected when it has more than one distinct version. Its
    first version is the earliest ingested (ties to the smallest row), its
    current version the latest (ties to the greatest row). Counted changes:
    category, report time text and a raised victim count; ``mean_days`` is the
    mean time from first to current version among corrected offenses.
    """
    reports = distinct_rows(read_offense_reports(spark, data_dir)).where(F.col("offense_id").isNotNull())
    cols = ["ingested_at", "offense_category_id", "reported_date", "victim_count", "incident_id", "offense_code",
            "offense_code_extension", "offense_type_id"]
    row = F.struct(*[F.col(c) for c in cols])
    per = reports.groupBy("offense_id").agg(
        F.count(F.lit(1)).alias("versions"), F.min(row).alias("first"), F.max(row).alias("last"))
    first_time = parse_report_time(F.col("first.reported_date"))
    per = per.where(first_time.isNotNull()).select(
        F.trunc(F.to_date(first_time), "week").alias("period"),
        (F.col("versions") > 1).alias("corrected"),
        (~F.col("first.offense_category_id").eqNullSafe(F.col("last.offense_category_id"))).alias("cat"),
        (~F.col("first.reported_date").eqNullSafe(F.col("last.reported_date"))).alias("date"),
        F.coalesce(F.col("last.victim_count") > F.col("first.victim_count"), F.lit(False)).alias("victims"),
        (F.timestamp_diff("SECOND", F.col("first.ingested_at"), F.col("last.ingested_at")) / 86400.0).alias("days"))
    c = F.col("corrected")
    return per.groupBy("period").agg(
        F.count(F.lit(1)).alias("offenses"), F.count(F.when(c, 1)).alias("corrected"),
        F.count(F.when(c & F.col("cat"), 1)).alias("category_changes"),
        F.count(F.when(c & F.col("date"), 1)).alias("date_changes"),
        F.count(F.when(c & F.col("victims"), 1)).alias("victim_raises"),
        F.avg(F.when(c, F.col("days"))).alias("mean_days"))


_VERSION_ORDER = ("ingested_at {d}, offense_category_id {d}, reported_date {d}, victim_count {d}, incident_id {d}, "
                  "offense_code {d}, offense_code_extension {d}, offense_type_id {d}")

# DuckDB: first and current version per offense with nulls lowest, then the weekly profile.
CORRECTION_PROFILE_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM offense_reports WHERE offense_id IS NOT NULL),
v AS (
  SELECT *, count(*) OVER (PARTITION BY offense_id) AS versions,
         row_number() OVER (PARTITION BY offense_id ORDER BY {_VERSION_ORDER.format(d="ASC NULLS FIRST")}) AS up,
         row_number() OVER (PARTITION BY offense_id ORDER BY {_VERSION_ORDER.format(d="DESC NULLS LAST")}) AS down
  FROM r
),
o AS (
  SELECT f.offense_id, f.versions, f.ingested_at AS f_at, l.ingested_at AS l_at,
         f.offense_category_id AS f_cat, l.offense_category_id AS l_cat, f.reported_date AS f_date,
         l.reported_date AS l_date, f.victim_count AS f_v, l.victim_count AS l_v
  FROM v f JOIN v l ON l.offense_id = f.offense_id AND l.down = 1 WHERE f.up = 1
),
p AS (
  SELECT CAST(date_trunc('week', {REPORTED_AT_SQL.replace("reported_date", "f_date")}) AS DATE) AS period,
         versions > 1 AS corrected, f_cat IS DISTINCT FROM l_cat AS cat, f_date IS DISTINCT FROM l_date AS dt,
         coalesce(l_v > f_v, false) AS victims, (epoch(l_at) - epoch(f_at)) / 86400.0 AS days
  FROM o WHERE {REPORTED_AT_SQL.replace("reported_date", "f_date")} IS NOT NULL
)
SELECT period, count(*) AS offenses, count(*) FILTER (WHERE corrected) AS corrected,
       count(*) FILTER (WHERE corrected AND cat) AS category_changes,
       count(*) FILTER (WHERE corrected AND dt) AS date_changes,
       count(*) FILTER (WHERE corrected AND victims) AS victim_raises,
       avg(days) FILTER (WHERE corrected) AS mean_days
FROM p GROUP BY period
"""
