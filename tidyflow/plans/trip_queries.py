"""The trip reports: time-range scans, one zone by fare, revenue per zone.

Each report is a function of the trips DataFrame, so it can run on any table
with the trip columns (the stored table, a generated one, a clustered copy),
plus a ``*_job(spark, tables_dir)`` that reads ``trips`` from a tables folder.
The ``*_SQL`` constants state the same results in plain SQL over a view
named ``trips``; the tests run them on DuckDB as an independent check.

Plans, as Catalyst builds them:

* year and range scans: one stage that reads every row (Parquet keeps no statistics
  for times without zone; a copy partitioned by month lets a range skip the rest);
* one zone by fare: pushed equality filter, range exchange, sort;
* revenue per zone: two-column scan, partial aggregate on each task (so a
  zone holding a third of all rows costs no more than any other), hash
  exchange of one row per zone per task, final aggregate, small sort.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyflow.functions.times import ntz_literal, seconds_between, year_bounds
from tidyflow.sources.tables import read_table

TRIP_COLUMNS = [
    "trip_id",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_zone",
    "dropoff_zone",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "total_amount",
    "payment_type",
]

MONEY_SUM = "decimal(38,2)"


def money_sum(column: str) -> Column:
    """Exact sum of a decimal money column: nulls ignored, null if all are null."""
    return F.sum(column).cast(MONEY_SUM)


# ---------------------------------------------------------------- Query 1


def trips_in_year(trips: DataFrame, year: int = 2023) -> DataFrame:
    """Trips picked up in one calendar year, stated as a half-open time range.

    ``year(pickup) = Y`` and ``Y-01-01 <= pickup < (Y+1)-01-01`` select the
    same rows; the range form is the one the scan can use to skip data.
    """
    lo, hi = year_bounds(year)
    return trips.filter((F.col("pickup_datetime") >= lo) & (F.col("pickup_datetime") < hi))


def trips_in_year_by_extract(trips: DataFrame, year: int = 2023) -> DataFrame:
    """The same rows as :func:`trips_in_year`, written as a test on the year."""
    return trips.filter(F.year("pickup_datetime") == F.lit(year))


def trips_in_range(
    trips: DataFrame,
    lo: str | _dt.datetime = "2023-03-01 00:00:00",
    hi: str | _dt.datetime = "2023-04-01 00:00:00",
) -> DataFrame:
    """Trips with ``lo <= pickup_datetime < hi``; empty when ``hi <= lo``."""
    p = F.col("pickup_datetime")
    return trips.filter((p >= ntz_literal(lo)) & (p < ntz_literal(hi)))


TRIPS_IN_YEAR_SQL = """
SELECT * FROM trips
WHERE pickup_datetime >= TIMESTAMP '2023-01-01 00:00:00'
  AND pickup_datetime < TIMESTAMP '2024-01-01 00:00:00'
"""

TRIPS_IN_RANGE_SQL = """
SELECT * FROM trips
WHERE pickup_datetime >= TIMESTAMP '2023-03-01 00:00:00'
  AND pickup_datetime < TIMESTAMP '2023-04-01 00:00:00'
"""


def trips_in_year_job(spark: SparkSession, tables_dir: str, year: int = 2023) -> DataFrame:
    return trips_in_year(read_table(spark, tables_dir, "trips"), year)


def trips_in_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips_in_range(read_table(spark, tables_dir, "trips"))


# ---------------------------------------------------------------- Query 2


def zone_trips_by_fare(trips: DataFrame, zone: str = "JFK") -> DataFrame:
    """All trips from one pickup zone (exact match), highest fare first.

    Null fares sort first, as in SQL's descending order; ``trip_id`` breaks
    ties so the order is total.  No limit: every matching trip is returned.
    """
    return trips.filter(F.col("pickup_zone") == F.lit(zone)).orderBy(
        F.col("fare_amount").desc_nulls_first(), F.col("trip_id").asc_nulls_first()
    )


ZONE_TRIPS_BY_FARE_SQL = """
SELECT * FROM trips
WHERE pickup_zone = 'JFK'
ORDER BY fare_amount DESC NULLS FIRST, trip_id ASC NULLS FIRST
"""


def zone_trips_by_fare_job(spark: SparkSession, tables_dir: str, zone: str = "JFK") -> DataFrame:
    return zone_trips_by_fare(read_table(spark, tables_dir, "trips"), zone)


# ---------------------------------------------------------------- Query 3


def revenue_by_zone(trips: DataFrame) -> DataFrame:
    """Exact revenue per pickup zone, highest first.

    A null zone is a group of its own; revenue is null when every total in
    the group is null and such groups sort first; ties go by zone.
    """
    return (
        trips.groupBy("pickup_zone")
        .agg(money_sum("total_amount").alias("revenue"))
        .orderBy(F.col("revenue").desc_nulls_first(), F.col("pickup_zone").asc_nulls_first())
    )


REVENUE_BY_ZONE_SQL = """
SELECT pickup_zone, CAST(SUM(total_amount) AS DECIMAL(38,2)) AS revenue
FROM trips
GROUP BY pickup_zone
ORDER BY revenue DESC NULLS FIRST, pickup_zone ASC NULLS FIRST
"""


def revenue_by_zone_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_by_zone(read_table(spark, tables_dir, "trips"))


def revenue_by_zone_in_year(trips: DataFrame, year: int = 2023) -> DataFrame:
    """Revenue and trip count per pickup zone over one calendar year."""
    return (
        trips_in_year(trips, year)
        .groupBy("pickup_zone")
        .agg(money_sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("trips"))
        .orderBy(F.col("revenue").desc_nulls_first(), F.col("pickup_zone").asc_nulls_first())
    )


REVENUE_BY_ZONE_IN_YEAR_SQL = """
SELECT pickup_zone, CAST(SUM(total_amount) AS DECIMAL(38,2)) AS revenue, COUNT(*) AS trips
FROM trips
WHERE pickup_datetime >= TIMESTAMP '2023-01-01 00:00:00'
  AND pickup_datetime < TIMESTAMP '2024-01-01 00:00:00'
GROUP BY pickup_zone
ORDER BY revenue DESC NULLS FIRST, pickup_zone ASC NULLS FIRST
"""


def revenue_by_zone_in_year_job(spark: SparkSession, tables_dir: str, year: int = 2023) -> DataFrame:
    return revenue_by_zone_in_year(read_table(spark, tables_dir, "trips"), year)


def revenue_by_zone_payment(trips: DataFrame) -> DataFrame:
    """Trips, exact revenue and exact tips per (pickup zone, payment type)."""
    return trips.groupBy("pickup_zone", "payment_type").agg(
        F.count(F.lit(1)).alias("trips"),
        money_sum("total_amount").alias("revenue"),
        money_sum("tip_amount").alias("tips"),
    )


REVENUE_BY_ZONE_PAYMENT_SQL = """
SELECT pickup_zone, payment_type, COUNT(*) AS trips,
       CAST(SUM(total_amount) AS DECIMAL(38,2)) AS revenue,
       CAST(SUM(tip_amount) AS DECIMAL(38,2)) AS tips
FROM trips
GROUP BY pickup_zone, payment_type
"""


def revenue_by_zone_payment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_by_zone_payment(read_table(spark, tables_dir, "trips"))


# ---------------------------------------------------------------- checks on the trip data


def trips_per_year(trips: DataFrame) -> DataFrame:
    """Trips per calendar year of pickup (wall-clock year), null year included."""
    return trips.groupBy(F.year("pickup_datetime").alias("pickup_year")).agg(
        F.count(F.lit(1)).alias("trips")
    )


TRIPS_PER_YEAR_SQL = """
SELECT CAST(EXTRACT(YEAR FROM pickup_datetime) AS INTEGER) AS pickup_year, COUNT(*) AS trips
FROM trips
GROUP BY 1
"""


def trips_per_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips_per_year(read_table(spark, tables_dir, "trips"))


def trip_time_anomalies(trips: DataFrame) -> DataFrame:
    """Trips whose dropoff is strictly before their pickup, with the gap in seconds."""
    p, d = F.col("pickup_datetime"), F.col("dropoff_datetime")
    return trips.filter(d < p).select(
        "trip_id", "pickup_datetime", "dropoff_datetime", seconds_between(p, d).alias("gap_seconds")
    )


TRIP_TIME_ANOMALIES_SQL = """
SELECT trip_id, pickup_datetime, dropoff_datetime,
       CAST(FLOOR(EPOCH_US(pickup_datetime - dropoff_datetime) / 1000000) AS BIGINT) AS gap_seconds
FROM trips
WHERE dropoff_datetime < pickup_datetime
"""


def trip_time_anomalies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_time_anomalies(read_table(spark, tables_dir, "trips"))


def revenue_by_zone_month(trips: DataFrame) -> DataFrame:
    """Exact revenue and trip count per pickup zone and calendar month of pickup.

    Months in time order (null first), then revenue highest first, then zone.
    """
    p = F.col("pickup_datetime")
    return (
        trips.groupBy(
            "pickup_zone", F.year(p).alias("pickup_year"), F.month(p).alias("pickup_month")
        )
        .agg(money_sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("trips"))
        .orderBy(
            F.col("pickup_year").asc_nulls_first(),
            F.col("pickup_month").asc_nulls_first(),
            F.col("revenue").desc_nulls_first(),
            F.col("pickup_zone").asc_nulls_first(),
        )
    )


REVENUE_BY_ZONE_MONTH_SQL = """
SELECT pickup_zone,
       CAST(EXTRACT(YEAR FROM pickup_datetime) AS INTEGER) AS pickup_year,
       CAST(EXTRACT(MONTH FROM pickup_datetime) AS INTEGER) AS pickup_month,
       CAST(SUM(total_amount) AS DECIMAL(38,2)) AS revenue, COUNT(*) AS trips
FROM trips
GROUP BY 1, 2, 3
ORDER BY pickup_year ASC NULLS FIRST, pickup_month ASC NULLS FIRST, revenue DESC NULLS FIRST,
         pickup_zone ASC NULLS FIRST
"""


def revenue_by_zone_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_by_zone_month(read_table(spark, tables_dir, "trips"))


def fare_quantiles_by_zone(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate fare quartiles per pickup zone, with the number of fares.

    ``percentile_approx`` keeps a mergeable summary per zone, combined on
    each task before the shuffle, so a zone with a third of all trips costs
    one summary per task.  Each quartile's rank is within about
    ``fares / accuracy`` of the exact one.  Null fares are ignored; a zone
    with none has null quartiles.
    """
    q = F.percentile_approx("fare_amount", [0.25, 0.5, 0.75], accuracy)
    return (
        trips.groupBy("pickup_zone")
        .agg(F.count("fare_amount").alias("fares"), q.alias("__q"))
        .select(
            "pickup_zone",
            "fares",
            F.col("__q")[0].alias("fare_p25"),
            F.col("__q")[1].alias("fare_median"),
            F.col("__q")[2].alias("fare_p75"),
        )
    )


def fare_quantiles_by_zone_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fare_quantiles_by_zone(read_table(spark, tables_dir, "trips"))


def zone_pair_trips(trips: DataFrame) -> DataFrame:
    """Trips, exact revenue and average distance (4 places) per (pickup zone, dropoff zone).

    Null zones are values of their own.  Pairs with the most trips come
    first, then by pickup and dropoff zone.
    """
    return (
        trips.groupBy("pickup_zone", "dropoff_zone")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            money_sum("total_amount").alias("revenue"),
            F.round(F.avg("trip_distance"), 4).alias("avg_distance"),
        )
        .orderBy(
            F.col("trips").desc(), F.col("pickup_zone").asc_nulls_first(), F.col("dropoff_zone").asc_nulls_first()
        )
    )


ZONE_PAIR_TRIPS_SQL = """
SELECT pickup_zone, dropoff_zone, COUNT(*) AS trips,
       CAST(SUM(total_amount) AS DECIMAL(38,2)) AS revenue, ROUND(AVG(trip_distance), 4) AS avg_distance
FROM trips
GROUP BY pickup_zone, dropoff_zone
ORDER BY trips DESC, pickup_zone ASC NULLS FIRST, dropoff_zone ASC NULLS FIRST
"""


def zone_pair_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_pair_trips(read_table(spark, tables_dir, "trips"))


def _hour_start(time: Column) -> Column:
    """The start of the clock hour, without passing through the session's time zone."""
    past = F.make_dt_interval(F.lit(0), F.lit(0), F.minute(time), F.extract(F.lit("SECOND"), time))
    return time - past


def zone_balance_by_hour(trips: DataFrame) -> DataFrame:
    """Departures and arrivals per zone and hour, and how many more cabs came than left so far.

    A null zone or time drops only its own side of a trip.  Counting comes
    first, so the running sum sees one row per zone and hour.
    """
    departure = F.struct(F.col("pickup_zone").alias("zone"), F.col("pickup_datetime").alias("time"), F.lit(1).alias("left"))
    arrival = F.struct(F.col("dropoff_zone").alias("zone"), F.col("dropoff_datetime").alias("time"), F.lit(0).alias("left"))
    events = trips.select(F.inline(F.array(departure, arrival))).filter("zone is not null and time is not null")
    hours = events.groupBy("zone", _hour_start(F.col("time")).alias("hour")).agg(
        F.sum("left").alias("departures"), F.sum(1 - F.col("left")).alias("arrivals")
    )
    so_far = Window.partitionBy("zone").orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return hours.withColumn("balance", F.sum(F.col("arrivals") - F.col("departures")).over(so_far))


def zone_balance_by_hour_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_balance_by_hour(read_table(spark, tables_dir, "trips"))


ZONE_BALANCE_BY_HOUR_SQL = """
WITH events AS (
  SELECT pickup_zone AS zone, date_trunc('hour', pickup_datetime) AS hour, 1 AS departures, 0 AS arrivals FROM trips
  UNION ALL
  SELECT dropoff_zone, date_trunc('hour', dropoff_datetime), 0, 1 FROM trips
), hours AS (
  SELECT zone, hour, SUM(departures) AS departures, SUM(arrivals) AS arrivals FROM events
  WHERE zone IS NOT NULL AND hour IS NOT NULL GROUP BY zone, hour
)
SELECT zone, hour, CAST(departures AS BIGINT) AS departures, CAST(arrivals AS BIGINT) AS arrivals,
  CAST(SUM(arrivals - departures) OVER (PARTITION BY zone ORDER BY hour) AS BIGINT) AS balance
FROM hours
"""
