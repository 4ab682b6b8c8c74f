"""Cleaning trip exports: statuses, spellings, keys and what lands where."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tidyflow.operators.typed import TRIP_TYPES
from tidyflow.plans.trip_feed_etl import VALUE_COLUMNS, FeedRun, run_trip_feed_etl, trip_feed_etl_job
from tidyflow.session import scratch_path
from tidyflow.sources.tables import read_table

FEED = ", ".join(f"{c} string" for c in VALUE_COLUMNS) + ", feed_file string, feed_row int"


def _run(spark, rows: list[dict]):
    """Statuses by row number, loaded trips by row number, and the run's counts."""
    codes = spark.createDataFrame(
        [("zones", 1, "JFK"), ("zones", 2, "Staten Island"), ("zones", 3, "jfk"), ("payments", 1, "cash")],
        "list_name string, pos int, value string",
    )
    feed = spark.createDataFrame([tuple(r.get(c) for c in VALUE_COLUMNS) + ("f", i) for i, r in enumerate(rows)], FEED)
    table, quarantine = scratch_path(spark, "table"), scratch_path(spark, "quarantine")
    run = run_trip_feed_etl(spark, feed, codes, table, quarantine)
    loaded = {r.feed_row: r for r in spark.read.parquet(table).collect()}
    others = {r.feed_row: r for r in spark.read.parquet(quarantine).collect()}
    assert not loaded.keys() & others.keys() and len(loaded) + len(others) == len(rows)
    return loaded, others, run


def test_rows_are_loaded_or_set_aside(spark):
    # Export rows made up for the test.
    good = {
        "pickup_datetime": " 2023-01-02 03:04:05.5 ", "pickup_zone": "\tstaten  ISLAND", "dropoff_zone": "jFk",
        "passenger_count": "+2", "trip_distance": "1.25", "fare_amount": "-78.275", "tip_amount": " ", "payment_type": "CASH",
    }
    bad = [
        {"pickup_datetime": "2023-02-30 00:00:00"}, {"passenger_count": "2.0"}, {"trip_distance": "1e3"},
        {"trip_distance": "9" * 400}, {"fare_amount": "123456789"}, {"tip_amount": "1."}, {"passenger_count": "9999999999"},
        {"total_amount": "x", "pickup_zone": "nowhere"},
    ]
    unknown = [{"pickup_zone": "nowhere"}, {"payment_type": "c ash"}]
    loaded, others, run = _run(spark, [good, {}, *bad, *unknown])
    assert run == FeedRun(12, 2) and sorted(r.trip_id for r in loaded.values()) == [1, 2]
    trip = loaded[0]
    assert trip.pickup_datetime == dt.datetime(2023, 1, 2, 3, 4, 5, 500000)
    assert (trip.pickup_zone, trip.dropoff_zone, trip.payment_type) == ("Staten Island", "JFK", "cash")
    assert (trip.passenger_count, trip.trip_distance, trip.fare_amount, trip.tip_amount) == (2, 1.25, Decimal("-78.28"), None)
    assert [others[i].reason for i in range(2, 12)] == ["invalid_value"] * 8 + ["unknown_code"] * 2
    assert others[11].payment_type == "c ash"


def test_job_returns_every_feed_row(spark, sf_dir):
    rows = trip_feed_etl_job(spark, sf_dir)
    keys = ["feed_file", "feed_row"]
    feed = read_table(spark, sf_dir, "trip_feed").select(keys)
    assert feed.exceptAll(rows.select(keys)).count() == 0 and rows.count() == feed.count()
    loaded = rows.filter("status = 'loaded'")
    n = loaded.count()
    assert 0 < n and loaded.agg({"trip_id": "max"}).first()[0] == n == loaded.select("trip_id").distinct().count()
    assert rows.filter("status <> 'loaded'").dropna("all", subset=list(TRIP_TYPES)).count() == 0
