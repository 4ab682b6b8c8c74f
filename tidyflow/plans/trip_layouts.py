"""Trip tables laid out for selective queries, and the queries answered from them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tidyflow.functions.times import ntz_literal
from tidyflow.operators.layout import (
    drop_copy,
    read_time_range,
    read_year,
    write_clustered_copy,
    write_month_partitioned,
    write_year_partitioned,
    zone_fare_order,
)
from tidyflow.plans.trip_queries import TRIP_COLUMNS, zone_trips_by_fare
from tidyflow.session import scratch_path
from tidyflow.sources.tables import read_table


def zone_fare_copy(
    spark: SparkSession,
    trips: DataFrame,
    table: str,
    partitions: int | None = None,
    location: str | None = None,
) -> bool:
    """Clustered copy of trips on (pickup_zone, fare_amount descending, trip_id)."""
    return write_clustered_copy(spark, trips, table, zone_fare_order(), partitions, location)


def zone_fare_clustered_copy_job(spark: SparkSession, tables_dir: str, zone: str = "JFK") -> DataFrame:
    """One zone's trips by fare, from a new clustered copy; the copy's name leaves the catalog, its files stay."""
    table = f"trips_zone_fare_{uuid.uuid4().hex[:12]}"
    path = scratch_path(spark, table)
    zone_fare_copy(spark, read_table(spark, tables_dir, "trips"), table, location=path)
    drop_copy(spark, table)
    return zone_trips_by_fare(spark.read.parquet(path).select(*TRIP_COLUMNS), zone)


def trips_year_partitioned_job(spark: SparkSession, tables_dir: str, year: int = 2023) -> DataFrame:
    """Query 1 answered from a new year-partitioned copy of trips."""
    path = scratch_path(spark, "trips-by-year")
    write_year_partitioned(read_table(spark, tables_dir, "trips"), path)
    return read_year(spark, path, year).select(*TRIP_COLUMNS)


def trips_time_partitioned_job(
    spark: SparkSession, tables_dir: str, lo: str = "2023-03-01 00:00:00", hi: str = "2023-04-01 00:00:00"
) -> DataFrame:
    """Trips picked up from ``lo`` until before ``hi``, from a new copy partitioned by month."""
    path = scratch_path(spark, "trips-by-month")
    write_month_partitioned(read_table(spark, tables_dir, "trips"), path)
    return read_time_range(spark, path, ntz_literal(lo), ntz_literal(hi)).select(*TRIP_COLUMNS)
