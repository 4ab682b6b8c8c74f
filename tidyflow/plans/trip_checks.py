"""Data-quality jobs over trips, the trip feed and the shared line items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyflow.operators import audit
from tidyflow.operators.codes import known_values
from tidyflow.plans.trip_queries import TRIP_COLUMNS
from tidyflow.session import scratch_path
from tidyflow.sources.tables import read_table

FEED_VALUE_COLUMNS = [c for c in TRIP_COLUMNS if c != "trip_id"]


def trip_key_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """trip_id values that are null or held by two or more trips."""
    return audit.key_audit(read_table(spark, tables_dir, "trips"), ["trip_id"])


TRIP_KEY_AUDIT_SQL = """
SELECT trip_id, COUNT(*) AS rows FROM trips GROUP BY trip_id
HAVING COUNT(*) > 1 OR trip_id IS NULL
"""


def lineitem_key_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(l_orderkey, l_linenumber) pairs that repeat or have a null part."""
    return audit.key_audit(read_table(spark, tables_dir, "lineitem"), ["l_orderkey", "l_linenumber"])


LINEITEM_KEY_AUDIT_SQL = """
SELECT l_orderkey, l_linenumber, COUNT(*) AS rows FROM lineitem
GROUP BY l_orderkey, l_linenumber
HAVING COUNT(*) > 1 OR l_orderkey IS NULL OR l_linenumber IS NULL
"""


def trip_column_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, nulls, distinct values, min and max of every trip column."""
    return audit.column_profile(read_table(spark, tables_dir, "trips"), TRIP_COLUMNS)


def _profile_sql(c: str) -> str:
    if c in ("pickup_datetime", "dropoff_datetime"):
        lo, hi = (f"strftime(MIN({c}), '%Y-%m-%d %H:%M:%S.%f')", f"strftime(MAX({c}), '%Y-%m-%d %H:%M:%S.%f')")
    else:
        lo, hi = f"CAST(MIN({c}) AS VARCHAR)", f"CAST(MAX({c}) AS VARCHAR)"
    return (
        f"SELECT '{c}' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT({c}) AS nulls, "
        f"COUNT(DISTINCT {c}) AS \"distinct\", {lo} AS min_value, {hi} AS max_value FROM trips"
    )


TRIP_COLUMN_PROFILE_SQL = " UNION ALL ".join(_profile_sql(c) for c in TRIP_COLUMNS)


def duplicate_trip_content_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips that repeat another trip in every column but the key."""
    return audit.duplicate_rows_by_content(read_table(spark, tables_dir, "trips").select(*TRIP_COLUMNS), "trip_id")


DUPLICATE_TRIP_CONTENT_SQL = (
    "SELECT MIN(trip_id) AS first_trip_id, list_sort(list(trip_id)) AS trip_ids, COUNT(*) AS copies FROM trips GROUP BY "
    + ", ".join(FEED_VALUE_COLUMNS)
    + " HAVING COUNT(*) >= 2"
)


def duplicate_trip_members_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per trip that shares its content (all columns but the key) with another."""
    return audit.duplicate_members(read_table(spark, tables_dir, "trips").select(*TRIP_COLUMNS), "trip_id")


DUPLICATE_TRIP_MEMBERS_SQL = (
    "SELECT MIN(trip_id) OVER w AS first_trip_id, trip_id, COUNT(*) OVER w AS copies FROM trips "
    "WINDOW w AS (PARTITION BY "
    + ", ".join(FEED_VALUE_COLUMNS)
    + ") QUALIFY COUNT(*) OVER w >= 2"
)


def unknown_zones(trips: DataFrame, codes: DataFrame) -> DataFrame:
    """Zone values, per zone column, that are not exactly one of the listed zones.

    The per-value counts are taken first (a partial aggregate on each task),
    so the anti join with the zone list only sees one row per distinct value.
    """
    pairs = trips.select(
        F.inline(
            F.array(
                F.struct(F.lit("pickup_zone").alias("column_name"), F.col("pickup_zone").alias("zone_value")),
                F.struct(F.lit("dropoff_zone").alias("column_name"), F.col("dropoff_zone").alias("zone_value")),
            )
        )
    ).filter(F.col("zone_value").isNotNull())
    counted = pairs.groupBy("column_name", "zone_value").agg(F.count(F.lit(1)).alias("trips"))
    known = known_values(codes, "zones").withColumnRenamed("value", "zone_value")
    return counted.join(known, on="zone_value", how="left_anti").select("column_name", "zone_value", "trips")


def unknown_zones_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unknown_zones(read_table(spark, tables_dir, "trips"), read_table(spark, tables_dir, "code_lists"))


UNKNOWN_ZONES_SQL = """
WITH pairs AS (
  SELECT 'pickup_zone' AS column_name, pickup_zone AS zone_value FROM trips
  UNION ALL
  SELECT 'dropoff_zone', dropoff_zone FROM trips
)
SELECT column_name, zone_value, COUNT(*) AS trips FROM pairs
WHERE zone_value IS NOT NULL
  AND zone_value NOT IN (SELECT value FROM code_lists WHERE list_name = 'zones')
GROUP BY column_name, zone_value
"""


def feed_repeated_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export rows sent more than once with identical trip values."""
    return audit.repeated_content(
        read_table(spark, tables_dir, "trip_feed"),
        FEED_VALUE_COLUMNS,
        ["feed_file", "feed_row"],
        ["first_feed_file", "first_feed_row"],
    )


FEED_REPEATED_ROWS_SQL = (
    "SELECT min_by(feed_file, (feed_file, feed_row)) AS first_feed_file, "
    "min_by(feed_row, (feed_file, feed_row)) AS first_feed_row, COUNT(*) AS copies FROM trip_feed GROUP BY "
    + ", ".join(FEED_VALUE_COLUMNS)
    + " HAVING COUNT(*) >= 2"
)


TRIPS_WITHOUT_RETRIES_SQL = """
SELECT min(trip_id) AS trip_id, * EXCLUDE (trip_id) FROM trips GROUP BY ALL
"""


def trips_without_retries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip table without retried inserts, written as a new table and read back."""
    path = scratch_path(spark, "trips-without-retries")
    audit.first_of_equal_rows(read_table(spark, tables_dir, "trips"), "trip_id").write.parquet(path)
    return spark.read.parquet(path)
