"""Typed conversion, dense keys, loads, appends and generation."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.helpers import rows_of_duck, rows_of_spark, same_bag
from tidyflow.operators.generate import generate_trips
from tidyflow.operators.keys import with_dense_keys
from tidyflow.operators.typed import to_double, to_int, to_money, to_time, typed_feed
from tidyflow.plans import trip_loading as L
from tidyflow.sources.tables import read_table

FEED_COLUMNS = [
    "pickup_datetime", "dropoff_datetime", "pickup_zone", "dropoff_zone", "passenger_count",
    "trip_distance", "fare_amount", "tip_amount", "total_amount", "payment_type", "feed_file", "feed_row",
]
FEED_SCHEMA = ", ".join(f"{c} {'int' if c == 'feed_row' else 'string'}" for c in FEED_COLUMNS)


def test_typed_table_matches_sql(spark, sf_dir, duck):
    got = rows_of_spark(L.typed_table_job(spark, sf_dir))
    assert same_bag(got, rows_of_duck(duck, L.TYPED_TABLE_SQL))


def test_conversion_rules(spark):
    # Export rows made up for the test.
    rows = [
        (" 2023-01-02 03:04:05 ", "2023-01-02 03:04:05.5", " JFK ", "", " 2 ", " 1.25 ", "22.825", "-78.275", "0.005", "cash", "f", 1),
        ("", "2023-12-31 23:59:59.999999", None, "Bronx", "", "", "", "", "", "", "f", 2),
    ]
    got = typed_feed(spark.createDataFrame(rows, FEED_SCHEMA)).orderBy("feed_row").collect()
    a, b = got
    assert a.pickup_datetime == dt.datetime(2023, 1, 2, 3, 4, 5)
    assert a.dropoff_datetime == dt.datetime(2023, 1, 2, 3, 4, 5, 500000)
    assert (a.pickup_zone, a.dropoff_zone, a.passenger_count, a.trip_distance) == (" JFK ", None, 2, 1.25)
    assert (a.fare_amount, a.tip_amount, a.total_amount) == (Decimal("22.83"), Decimal("-78.28"), Decimal("0.01"))
    assert b.pickup_datetime is None and b.payment_type is None and b.fare_amount is None
    assert b.dropoff_datetime == dt.datetime(2023, 12, 31, 23, 59, 59, 999999)


@pytest.mark.parametrize("column,value", [("fare_amount", "12.5x"), ("pickup_datetime", "2023-13-01 00:00:00"),
                                          ("passenger_count", "2.0"), ("trip_distance", "1d")])
def test_bad_value_fails_and_writes_nothing(spark, scratch, column, value):
    row = {c: "" for c in FEED_COLUMNS}
    row.update(feed_file="f", feed_row=1, **{column: value})
    feed = spark.createDataFrame([tuple(row[c] for c in FEED_COLUMNS)], FEED_SCHEMA)
    path = os.path.join(scratch, f"bad_load_{column}")
    with pytest.raises(Exception):
        L.load_trip_feed(spark, feed, path)
    assert not os.path.exists(path) or not any(f.endswith(".parquet") for f in os.listdir(path))


def test_dense_keys_two_batches(spark, sf_dir):
    feed = read_table(spark, sf_dir, "trip_feed").select("feed_file", "feed_row")
    first = with_dense_keys(feed.filter("feed_row % 2 = 0"), "k", 0).collect()
    top = max(r.k for r in first)
    second = with_dense_keys(feed.filter("feed_row % 2 = 1").repartition(5), "k", top).collect()
    keys = sorted(r.k for r in first + second)
    assert keys == list(range(1, feed.count() + 1))


def test_load_and_append(spark, sf_dir, scratch):
    path = os.path.join(scratch, "trip_table_loads")
    feed = read_table(spark, sf_dir, "trip_feed")
    L.load_trip_feed(spark, feed, path)
    L.load_trip_feed(spark, feed, path)
    table = spark.read.parquet(path)
    n = feed.count()
    assert sorted(r.trip_id for r in table.select("trip_id").collect()) == list(range(1, 2 * n + 1))
    assert table.columns == L.LOADED_COLUMNS


def test_insert_select_numbers_after_existing(spark, sf_dir, scratch):
    path = os.path.join(scratch, "trips_for_insert")
    trips = read_table(spark, sf_dir, "trips")
    trips.write.parquet(path)
    feed = read_table(spark, sf_dir, "trip_feed")
    L.insert_select(spark, path, feed)
    table = spark.read.parquet(path)
    m, k = trips.agg({"trip_id": "max"}).collect()[0][0], feed.count()
    assert table.count() == trips.count() + k
    new = sorted(r.trip_id for r in table.filter(f"trip_id > {m}").collect())
    assert new == list(range(m + 1, m + k + 1))
    assert table.exceptAll(table.filter(f"trip_id > {m}")).exceptAll(trips).count() == 0


def test_generation_matches_sql_and_ignores_partitioning(spark, sf_dir, duck):
    codes = read_table(spark, sf_dir, "code_lists")
    a = generate_trips(spark, codes, n=20000, partitions=3)
    b = generate_trips(spark, codes, n=20000, partitions=7)
    assert a.exceptAll(b).count() == 0
    assert same_bag(rows_of_spark(a), rows_of_duck(duck, L.generate_trips_sql(20000)))


def test_generation_appends_with_dense_ids(spark, sf_dir, scratch):
    codes = read_table(spark, sf_dir, "code_lists")
    path = os.path.join(scratch, "generated")
    L.generate_trips_into(spark, codes, path, n=1000)
    L.generate_trips_into(spark, codes, path, n=500)
    ids = sorted(r.trip_id for r in spark.read.parquet(path).select("trip_id").collect())
    assert ids == list(range(1, 1501))


def test_generation_plan_has_no_exchange(spark, sf_dir):
    codes = read_table(spark, sf_dir, "code_lists")
    plan = generate_trips(spark, codes, n=1000)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan


def test_dense_keys_do_not_depend_on_how_files_are_split(spark, sf_dir, tmp_path):
    feed = read_table(spark, sf_dir, "trip_feed").select("feed_file", "feed_row")
    feed.repartition(3).write.parquet(str(tmp_path / "feed"))
    before = spark.conf.get("spark.sql.files.minPartitionNum", None)
    try:
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        spark.conf.set("spark.sql.files.minPartitionNum", "2")
        keyed = with_dense_keys(spark.read.parquet(str(tmp_path / "feed")), "k")
        spark.conf.set("spark.sql.files.minPartitionNum", "16")
        rows = keyed.collect()
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")
        spark.conf.unset("spark.sql.files.minPartitionNum") if before is None else spark.conf.set(
            "spark.sql.files.minPartitionNum", before
        )
    assert sorted(r.k for r in rows) == list(range(1, feed.count() + 1))
    assert len({(r.feed_file, r.feed_row) for r in rows}) == len(rows)


@pytest.mark.parametrize("convert, name", [(to_int, "n"), (to_double, "d"), (to_money, "m"), (to_time, "t")])
def test_a_line_break_after_a_value_is_an_error(spark, convert, name):
    text = "2023-01-01 00:00:00\n" if name == "t" else "5\n"
    with pytest.raises(Exception, match="cannot convert"):
        spark.createDataFrame([(text,)], "v string").select(convert(F.col("v"), name)).collect()


def test_money_is_rounded_once(spark):
    rows = spark.createDataFrame([("0.00499999999996",), ("22.825",), ("-78.275",)], "v string")
    assert [str(r[0]) for r in rows.select(to_money(F.col("v"), "m")).collect()] == ["0.00", "22.83", "-78.28"]


def test_named_table_is_created_once_and_appended_to(spark, sf_dir):
    feed = read_table(spark, sf_dir, "trip_feed")
    name, n = "test_named_trips", feed.count()
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    assert L.trips_named_table_job(spark, sf_dir, name).columns == L.TRIP_COLUMNS
    L.fill_named_table(spark, name, feed)
    ids = spark.table(name).agg({"trip_id": "max", "*": "count"}).first()
    assert tuple(ids) == (2 * n, 2 * n) and spark.table(name).select("trip_id").distinct().count() == 2 * n
    spark.sql(f"DROP TABLE {name}")
