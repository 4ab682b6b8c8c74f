"""Synthetic trips: ten repeatable uniform draws per row, no shuffle.

Row ``trip_id`` takes draw j (1..10, one per column after the key, in table
order).  Times start at 2023-01-01 00:00:00 and spread over 364 days;
dropoff is drawn apart from pickup plus 15 minutes (so about half of all
trips end before they start, as in the data this mimics).  Zones and
payment types are picked by position from the code lists.

The table is one ``spark.range`` followed by a projection: every row is
computed where it is produced, and partitions scale with ``n``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyflow.functions.draws import choice_index, hundredths, hundredths_to_money, uniform
from tidyflow.functions.times import ntz_literal
from tidyflow.operators.codes import code_entries, lookup_expr

START = "2023-01-01 00:00:00"
SPAN_MICROS = 364 * 86400 * 1_000_000
DROPOFF_DELAY_MICROS = 15 * 60 * 1_000_000
ROWS_PER_PARTITION = 2_000_000
#: Entries of the code lists, from the first, that trips take their zones and payment types from.
ZONES, PAYMENTS = 8, 4


def generate_trips(
    spark: SparkSession,
    codes: DataFrame,
    n: int = 500_000,
    seed: int = 42,
    first_id: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Trips with ids first_id .. first_id+n-1 in the typed trip schema."""
    zones = code_entries(codes.filter(F.col("pos").between(1, ZONES)), "zones")
    payments = code_entries(codes.filter(F.col("pos").between(1, PAYMENTS)), "payments")
    if partitions is None:
        partitions = max(spark.sparkContext.defaultParallelism, -(-n // ROWS_PER_PARTITION))
    ids = spark.range(first_id, first_id + n, 1, partitions).withColumnRenamed("id", "trip_id")
    tid = F.col("trip_id")
    u = {j: uniform(seed, j, tid) for j in range(1, 11)}
    t0 = ntz_literal(START)
    pickup = F.timestamp_add("MICROSECOND", F.floor(u[1] * F.lit(float(SPAN_MICROS))), t0)
    dropoff = F.timestamp_add(
        "MICROSECOND", F.floor(u[2] * F.lit(float(SPAN_MICROS))) + F.lit(DROPOFF_DELAY_MICROS), t0
    )
    return ids.select(
        tid.cast("bigint").alias("trip_id"),
        pickup.alias("pickup_datetime"),
        dropoff.alias("dropoff_datetime"),
        lookup_expr(zones, choice_index(u[3], ZONES)).alias("pickup_zone"),
        lookup_expr(zones, choice_index(u[4], ZONES)).alias("dropoff_zone"),
        choice_index(u[5], 4).cast("int").alias("passenger_count"),
        (hundredths(u[6], 30, 0).cast("double") / F.lit(100.0)).alias("trip_distance"),
        hundredths_to_money(hundredths(u[7], 80, 5)).alias("fare_amount"),
        hundredths_to_money(hundredths(u[8], 20, 0)).alias("tip_amount"),
        hundredths_to_money(hundredths(u[9], 100, 5)).alias("total_amount"),
        lookup_expr(payments, choice_index(u[10], PAYMENTS)).alias("payment_type"),
    )
