"""Storage layouts that let selective queries read less.

* A clustered copy: rows range-partitioned and sorted on chosen columns, so
  each file (and each Parquet row group) covers a narrow band of those
  columns; its min/max statistics let an equality filter on the leading
  column skip every file and row group outside that band.
* A time-partitioned table: one folder per pickup year, so a filter on the
  partition column skips other years' folders before any file is opened.
  A range on a ``timestamp_ntz`` column alone does not prune (Parquet keeps
  no usable statistics for it), so year queries filter the partition column
  as well as the time range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyflow.functions.times import year_bounds
from tidyflow.operators.tables import table_or_empty
from tidyflow.operators.typed import TRIP_SCHEMA


#: Rows of a clustered copy's files, a few hundred MB of trips.
ROWS_PER_FILE = 5_000_000


def clustered(df: DataFrame, order: list[Column], partitions: int) -> DataFrame:
    """``df`` range-partitioned on ``order`` into ``partitions`` and sorted within each.

    The range boundaries come from a sample, so a value that holds a third
    of all rows is spread over many partitions by the later sort columns.
    """
    return df.repartitionByRange(partitions, *order).sortWithinPartitions(*order)


def write_clustered_copy(
    spark: SparkSession,
    df: DataFrame,
    table: str,
    order: list[Column],
    partitions: int | None = None,
    location: str | None = None,
) -> bool:
    """Save a clustered copy of ``df`` as catalog table ``table`` unless it exists.

    Returns True when the copy was written, False when it already existed.
    ``partitions`` sets the number of files; by default one for every
    ``ROWS_PER_FILE`` rows, and at least the session's shuffle partitions.  Without
    ``location`` the table is managed (in the session's warehouse) and
    :func:`drop_copy` removes its files too; with it, the files stay at that
    location when the table is dropped.
    """
    if spark.catalog.tableExists(table):
        return False
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), df.count() // ROWS_PER_FILE)
    writer = clustered(df, order, n).write.mode("ignore").format("parquet")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(table)
    return True


def drop_copy(spark: SparkSession, table: str) -> None:
    """Drop a copy made by :func:`write_clustered_copy`; no error when absent."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")


def zone_fare_order() -> list[Column]:
    """Pickup zone, then fare highest first, then trip_id: the order Query 2 reads."""
    return [
        F.col("pickup_zone").asc_nulls_first(),
        F.col("fare_amount").desc_nulls_first(),
        F.col("trip_id").asc_nulls_first(),
    ]


def write_year_partitioned(trips: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write trips partitioned by calendar year of pickup (null pickups: their own folder)."""
    years = trips.withColumn("pickup_year", F.year("pickup_datetime"))
    years.hint("rebalance", "pickup_year").write.mode(mode).partitionBy("pickup_year").parquet(path)


def read_year(spark: SparkSession, path: str, year: int) -> DataFrame:
    """Trips of one pickup year from a year-partitioned table, without the partition column.

    The partition filter prunes folders; the time range keeps the answer
    exact whatever the folder holds.
    """
    lo, hi = year_bounds(year)
    table = table_or_empty(spark, path, f"{TRIP_SCHEMA}, pickup_year int")
    picked = table.filter(
        (F.col("pickup_year") == F.lit(year)) & (F.col("pickup_datetime") >= lo) & (F.col("pickup_datetime") < hi)
    )
    return picked.drop("pickup_year")


def _month(time: Column) -> Column:
    return F.year(time) * 100 + F.month(time)


def write_month_partitioned(trips: DataFrame, path: str) -> None:
    """Write trips to a new table partitioned by calendar month of pickup (null pickups: their own folder).

    The rebalance gives each month as many files as its size asks for, rather
    than one per task.
    """
    months = trips.withColumn("pickup_month", _month(F.col("pickup_datetime")))
    months.hint("rebalance", "pickup_month").write.partitionBy("pickup_month").parquet(path)


def read_time_range(spark: SparkSession, path: str, lo: Column, hi: Column) -> DataFrame:
    """Trips with ``lo <= pickup_datetime < hi`` from a table partitioned by month; other months are not read."""
    months, time = F.col("pickup_month"), F.col("pickup_datetime")
    table = table_or_empty(spark, path, f"{TRIP_SCHEMA}, pickup_month int").filter((months >= _month(lo)) & (months <= _month(hi)))
    return table.filter((time >= lo) & (time < hi)).drop("pickup_month")
