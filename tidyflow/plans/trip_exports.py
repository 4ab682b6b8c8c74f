"""Trip exports as headered CSV: a small sample file and a full lossless copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyflow.operators.typed import TRIP_SCHEMA
from tidyflow.plans.trip_queries import TRIP_COLUMNS
from tidyflow.session import scratch_path
from tidyflow.sources.csv_io import read_csv, write_csv, write_quoted_csv
from tidyflow.sources.tables import read_table


def first_trips(trips: DataFrame, n: int = 10) -> DataFrame:
    """The n trips with the smallest trip_id, in ascending order.

    Spark plans this as a per-task top-n followed by one merge of at most
    n rows per task, so it never sorts the whole table.
    """
    return trips.orderBy(F.col("trip_id").asc_nulls_last()).limit(n)


def export_sample(trips: DataFrame, folder: str, n: int = 10) -> None:
    """Write the first n trips as one headered CSV file in ``folder``."""
    write_csv(first_trips(trips, n).coalesce(1), folder, records_per_file=0)


def read_trips_csv(spark: SparkSession, folder: str) -> DataFrame:
    return read_csv(spark, folder, TRIP_SCHEMA)


def trip_sample_export_job(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The sample file written for the first n trips, read back with the trip types."""
    folder = scratch_path(spark, "trip-sample")
    export_sample(read_table(spark, tables_dir, "trips").select(*TRIP_COLUMNS), folder, n)
    return read_trips_csv(spark, folder).orderBy("trip_id")


TRIP_SAMPLE_EXPORT_SQL = "SELECT * FROM trips ORDER BY trip_id LIMIT 10"


def trips_csv_roundtrip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole trip table exported as CSV and read back with the trip types."""
    folder = scratch_path(spark, "trips-csv")
    write_quoted_csv(read_table(spark, tables_dir, "trips").select(*TRIP_COLUMNS), folder)
    return read_trips_csv(spark, folder)


TRIPS_CSV_ROUNDTRIP_SQL = "SELECT * FROM trips"
