"""Jobs over the table of delivered CSV files (``csv_drops``: file name, whole text)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyflow.operators.cleaning import KEPT, REASONS
from tidyflow.plans.record_reports import classified_sql
from tidyflow.plans.records_etl import FAILED, classify_files
from tidyflow.sources import csv_files
from tidyflow.sources.tables import read_table


def _drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "csv_drops")


def csv_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_files.csv_scan(_drops(spark, tables_dir))


def csv_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_files.csv_records(_drops(spark, tables_dir))


def csv_short_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_files.short_rows(_drops(spark, tables_dir))


def csv_long_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_files.long_rows(_drops(spark, tables_dir))


def csv_header_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_files.header_audit(_drops(spark, tables_dir))


def csv_file_counts(texts: DataFrame) -> DataFrame:
    """Per delivered file: what the cleaning job does with it, and its record counts.

    ``outcome`` is ``empty``, ``duplicate_header`` or ``no_amount_column``
    (the file fails as a whole) or ``accepted``; ``seen`` counts its
    records and the other columns split them by status.  Both inputs of the
    join hold one row per file.
    """
    classified = classify_files(texts)
    per_file = classified.groupBy("file_name").agg(
        F.max(F.when(F.col("status") == FAILED, F.col("cause"))).alias("cause"),
        F.count_if(F.col("status") != FAILED).cast("bigint").alias("seen"),
        F.count_if(F.col("status") == KEPT).cast("bigint").alias("kept"),
        *[F.count_if(F.col("status") == r).cast("bigint").alias(r) for r in REASONS],
    )
    files = csv_files.header_audit(texts).select("file_name", "verdict")
    joined = files.join(per_file, on="file_name", how="left")
    outcome = (
        F.when(F.col("verdict") == F.lit(csv_files.EMPTY), F.lit(csv_files.EMPTY))
        .when(F.col("cause").isNotNull(), F.col("cause"))
        .otherwise(F.lit("accepted"))
    )
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["seen", "kept", *REASONS]]
    return joined.select("file_name", outcome.alias("outcome"), *counts)


def csv_file_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_file_counts(_drops(spark, tables_dir))


# The same results in SQL over a view named csv_drops.  The record and field
# patterns are the ones the readers use, without possessive quantifiers
# (the SQL engine's regexes are linear-time by construction).
_UNQUOTE = (
    "lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '\"') AND ends_with(x, '\"') "
    "THEN replace(substring(x, 2, length(x) - 2), '\"\"', '\"') ELSE x END"
)
_FIELDS = "list_transform(regexp_extract_all({rec} || ',', '(\"(?:[^\"]|\"\")*\"|[^,]*),', 1), " + _UNQUOTE + ")"

_FILES_SQL = (
    "WITH texts AS (SELECT file_name, regexp_replace(content, '^' || chr(65279), '') || chr(10) AS body "
    "FROM csv_drops), "
    "split AS (SELECT file_name, list_filter(list_transform("
    "regexp_extract_all(body, '((?:\"(?:[^\"]|\"\")*\"|[^\"\\n])*)\\n', 1), lambda r: regexp_replace(r, '\\r$', '')), "
    "lambda r: r <> '') AS recs FROM texts), "
    "files AS (SELECT file_name, CASE WHEN len(recs) > 0 THEN " + _FIELDS.format(rec="recs[1]")
    + " END AS header, recs FROM split)"
)

_SCAN_SQL = (
    _FILES_SQL + ", scan AS (SELECT file_name, CAST(i AS INTEGER) AS record_no, header, "
    + _FIELDS.format(rec="recs[i + 1]")
    + " AS fields FROM files, range(1, len(recs)) AS t(i))"
)

# WITH clause defining ``files`` (file_name, header, recs) and ``scan``
# (file_name, record_no, header, fields), for SQL built on the scan.
CSV_SCAN_CTE = _SCAN_SQL

CSV_SCAN_SQL = _SCAN_SQL + " SELECT file_name, record_no, header, fields FROM scan"


def field_pick_sql(name: str) -> str:
    """SQL for the field under the header column named exactly ``name``."""
    pos = f"coalesce(list_position(header, '{name}'), 0)"
    return f"CASE WHEN {pos} > 0 THEN fields[{pos}] END AS {name}"


CSV_RECORDS_SQL = (
    _SCAN_SQL
    + " SELECT file_name, record_no, "
    + ", ".join(field_pick_sql(c) for c in ("id", "name", "amount", "note"))
    + ", CASE WHEN len(fields) > len(header) THEN list_slice(fields, len(header) + 1, len(fields)) END AS surplus"
    " FROM scan WHERE len(list_distinct(header)) = len(header)"
)

CSV_SHORT_ROWS_SQL = (
    _SCAN_SQL
    + " SELECT file_name, record_no, CAST(len(fields) AS INTEGER) AS n_fields,"
    " CAST(len(header) AS INTEGER) AS n_header, list_slice(header, len(fields) + 1, len(header)) AS missing"
    " FROM scan WHERE len(fields) < len(header)"
)

CSV_LONG_ROWS_SQL = (
    _SCAN_SQL
    + " SELECT file_name, record_no, CAST(len(fields) AS INTEGER) AS n_fields,"
    " CAST(len(header) AS INTEGER) AS n_header, list_slice(fields, len(header) + 1, len(fields)) AS surplus"
    " FROM scan WHERE len(fields) > len(header)"
)

CSV_HEADER_AUDIT_SQL = (
    _FILES_SQL
    + " SELECT file_name, coalesce(header, CAST([] AS VARCHAR[])) AS columns,"
    " CAST(greatest(len(recs) - 1, 0) AS BIGINT) AS n_records,"
    " CASE WHEN header IS NULL THEN 'empty'"
    " WHEN len(list_distinct(header)) < len(header) THEN 'duplicate_header'"
    " WHEN NOT list_contains(header, 'name') THEN 'no_name_column'"
    " WHEN NOT list_contains(header, 'amount') THEN 'no_amount_column'"
    " ELSE 'ok' END AS verdict FROM files"
)


# Records of the files the cleaning job accepts, classified, over csv_drops.
CLASSIFIED_FILES_CTE = (
    CSV_SCAN_CTE
    + ", picked AS (SELECT file_name, record_no, header, "
    + ", ".join(field_pick_sql(c) for c in ("id", "name", "amount", "note"))
    + " FROM scan), failed AS (SELECT file_name, CASE WHEN len(list_distinct(header)) < len(header) "
    "THEN 'duplicate_header' ELSE 'no_amount_column' END AS cause FROM files WHERE header IS NOT NULL AND ("
    "len(list_distinct(header)) < len(header) OR (NOT list_contains(header, 'amount') AND file_name IN "
    "(SELECT file_name FROM picked WHERE name IS NOT NULL AND name <> '')))), "
    "accepted AS (SELECT * FROM picked WHERE file_name NOT IN (SELECT file_name FROM failed)), "
    "classified AS (" + classified_sql("accepted") + ")"
)

CSV_FILE_COUNTS_SQL = (
    CLASSIFIED_FILES_CTE
    + ", counts AS (SELECT file_name, COUNT(*) AS seen, COUNT(*) FILTER (WHERE status = 'kept') AS kept, "
    "COUNT(*) FILTER (WHERE status = 'missing_name') AS missing_name, "
    "COUNT(*) FILTER (WHERE status = 'short_row') AS short_row, "
    "COUNT(*) FILTER (WHERE status = 'invalid_amount') AS invalid_amount FROM classified GROUP BY file_name) "
    "SELECT f.file_name, CASE WHEN f.header IS NULL THEN 'empty' WHEN x.cause IS NOT NULL THEN x.cause "
    "ELSE 'accepted' END AS outcome, "
    + ", ".join(f"CAST(coalesce(c.{k}, 0) AS BIGINT) AS {k}" for k in ("seen", "kept", "missing_name", "short_row", "invalid_amount"))
    + " FROM files f LEFT JOIN failed x ON f.file_name = x.file_name LEFT JOIN counts c ON f.file_name = c.file_name"
)
