"""Loading trips: typed conversion of export rows, dense keys, appends, generation."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tidyflow.operators.generate import generate_trips
from tidyflow.operators.keys import with_dense_keys
from tidyflow.operators.tables import append_by_name, existing_table, largest_key
from tidyflow.operators.typed import TRIP_SCHEMA, TRIP_TYPES, typed_feed, typed_trip_values
from tidyflow.session import scratch_path
from tidyflow.sources.tables import read_table

TRIP_COLUMNS = list(TRIP_TYPES)
LOADED_COLUMNS = ["feed_file", "feed_row", *TRIP_COLUMNS]


def typed_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export rows converted to the typed trip columns."""
    return typed_feed(read_table(spark, tables_dir, "trip_feed"))


def surrogate_key_job(spark: SparkSession, tables_dir: str, start: int = 0) -> DataFrame:
    """Export rows numbered start+1 .. start+n."""
    feed = read_table(spark, tables_dir, "trip_feed").select("feed_file", "feed_row")
    return with_dense_keys(feed, "trip_id", start)


def load_trip_feed(spark: SparkSession, feed: DataFrame, table_path: str) -> None:
    """Convert export rows and append them to the trip table at ``table_path``.

    The table holds the eleven typed trip columns plus ``feed_file`` and
    ``feed_row``, which record where each loaded row came from.  New rows
    are numbered after the table's largest ``trip_id`` (1..n for a new
    table).  A value that does not convert fails the load before anything
    is committed.
    """
    table = existing_table(spark, table_path)
    typed = feed.select("feed_file", "feed_row", *typed_trip_values(feed))
    keyed = with_dense_keys(typed, "trip_id", largest_key(table, "trip_id"))
    append_by_name(keyed.select(*LOADED_COLUMNS), table_path, table)


def load_trip_feed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """trip_feed loaded into a new trip table, read back."""
    path = scratch_path(spark, "trip-table")
    load_trip_feed(spark, read_table(spark, tables_dir, "trip_feed"), path)
    return spark.read.parquet(path)


def insert_select(spark: SparkSession, table_path: str, feed: DataFrame) -> None:
    """Append converted export rows to an existing trip table, by column name.

    New rows take the ids m+1 .. m+k after the table's largest id m.
    """
    table = existing_table(spark, table_path)
    if table is None:
        raise ValueError(f"no trip table at {table_path}")
    typed = feed.select(*typed_trip_values(feed))
    keyed = with_dense_keys(typed, "trip_id", largest_key(table, "trip_id"))
    append_by_name(keyed, table_path, table)


def fill_named_table(spark: SparkSession, table: str, feed: DataFrame) -> None:
    """Append converted export rows to the catalog table ``table``, created with the trip columns if absent.

    New rows are numbered after the table's largest ``trip_id``.  A value that
    does not convert stops the fill before a row is added.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({TRIP_SCHEMA}) USING parquet")
    keyed = with_dense_keys(feed.select(*typed_trip_values(feed)), "trip_id", largest_key(spark.table(table), "trip_id"))
    keyed.select(*TRIP_COLUMNS).write.mode("append").format("parquet").saveAsTable(table)


def trips_named_table_job(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """The exported trips in a catalog table, read by its name; without one it gets a new name.

    The table stays in the catalog until it is dropped.
    """
    table = table or f"trips_{uuid.uuid4().hex}"
    fill_named_table(spark, table, read_table(spark, tables_dir, "trip_feed"))
    return spark.table(table)


def generate_trips_into(
    spark: SparkSession, codes: DataFrame, table_path: str, n: int = 500_000, seed: int = 42
) -> None:
    """Generate n trips into the table at ``table_path``, appending when it exists.

    Ids continue after the table's largest id, so repeated runs keep the
    key dense and unique; a new table gets ids 1..n.
    """
    table = existing_table(spark, table_path)
    first = largest_key(table, "trip_id") + 1
    append_by_name(generate_trips(spark, codes, n, seed, first_id=first), table_path, table)


def generate_trips_job(spark: SparkSession, tables_dir: str, n: int = 500_000, seed: int = 42) -> DataFrame:
    """n generated trips written to a new typed table, read back."""
    path = scratch_path(spark, "generated-trips")
    generate_trips_into(spark, read_table(spark, tables_dir, "code_lists"), path, n, seed)
    return spark.read.parquet(path)


_DRAW = "CAST(CAST('0x' || substr(md5('{seed}:{j}:' || CAST(i AS VARCHAR)), 1, 13) AS BIGINT) AS DOUBLE) / 4503599627370496.0"


def generate_trips_sql(n: int = 500_000, seed: int = 42) -> str:
    """SQL producing the same n generated trips over a ``code_lists`` view."""
    return (
    f"WITH ids AS (SELECT range AS i FROM range(1, {n + 1})), u AS (SELECT i, "
    + ", ".join(_DRAW.format(seed=seed, j=j) + f" AS u{j}" for j in range(1, 11))
    + " FROM ids), z AS (SELECT pos, value FROM code_lists WHERE list_name = 'zones' GROUP BY pos, value), "
    "p AS (SELECT pos, value FROM code_lists WHERE list_name = 'payments' GROUP BY pos, value) "
    "SELECT CAST(i AS BIGINT) AS trip_id, "
    "TIMESTAMP '2023-01-01 00:00:00' + to_microseconds(CAST(floor(u1 * 31449600000000) AS BIGINT)) AS pickup_datetime, "
    "TIMESTAMP '2023-01-01 00:00:00' + to_microseconds(CAST(floor(u2 * 31449600000000) AS BIGINT) + 900000000) AS dropoff_datetime, "
    "(SELECT value FROM z WHERE pos = CAST(floor(u3 * 8 + 1) AS INTEGER)) AS pickup_zone, "
    "(SELECT value FROM z WHERE pos = CAST(floor(u4 * 8 + 1) AS INTEGER)) AS dropoff_zone, "
    "CAST(floor(u5 * 4 + 1) AS INTEGER) AS passenger_count, "
    "CAST(floor(u6 * 3000 + 0.5) AS DOUBLE) / 100 AS trip_distance, "
    "CAST(CAST(floor(u7 * 8000 + 0.5) + 500 AS DECIMAL(20,0)) / 100 AS DECIMAL(10,2)) AS fare_amount, "
    "CAST(CAST(floor(u8 * 2000 + 0.5) AS DECIMAL(20,0)) / 100 AS DECIMAL(10,2)) AS tip_amount, "
    "CAST(CAST(floor(u9 * 10000 + 0.5) + 500 AS DECIMAL(20,0)) / 100 AS DECIMAL(10,2)) AS total_amount, "
    "(SELECT value FROM p WHERE pos = CAST(floor(u10 * 4 + 1) AS INTEGER)) AS payment_type "
    "FROM u"
    )


GENERATE_TRIPS_SQL = generate_trips_sql()

_MONEY_TEXT = "CAST(round(CAST(NULLIF(trim({c}), '') AS DECIMAL(38,10)), 2) AS DECIMAL(10,2))"

TYPED_TABLE_SQL = (
    "SELECT feed_file, feed_row, "
    "CAST(NULLIF(trim(pickup_datetime), '') AS TIMESTAMP) AS pickup_datetime, "
    "CAST(NULLIF(trim(dropoff_datetime), '') AS TIMESTAMP) AS dropoff_datetime, "
    "NULLIF(pickup_zone, '') AS pickup_zone, NULLIF(dropoff_zone, '') AS dropoff_zone, "
    "CAST(NULLIF(trim(passenger_count), '') AS INTEGER) AS passenger_count, "
    "CAST(NULLIF(trim(trip_distance), '') AS DOUBLE) AS trip_distance, "
    + ", ".join(_MONEY_TEXT.format(c=c) + f" AS {c}" for c in ("fare_amount", "tip_amount", "total_amount"))
    + ", NULLIF(payment_type, '') AS payment_type FROM trip_feed"
)
