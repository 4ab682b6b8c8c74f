"""Reviews of the trip table against SQL on DuckDB, and on small made-up tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from tests.helpers import rows_of_duck, rows_of_spark, same_bag
from tidyflow.operators.changes import table_changes
from tidyflow.plans import trip_reviews as r
from tidyflow.sources.tables import read_table

CASES = [
    (r.zone_spelling_repair_job, r.ZONE_SPELLING_REPAIR_SQL),
    (r.zone_replacements_job, r.ZONE_REPLACEMENTS_SQL),
    (r.zone_pair_anomalies_job, r.ZONE_PAIR_ANOMALIES_SQL),
    (r.trips_under_way_job, r.TRIPS_UNDER_WAY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    got, want = rows_of_spark(job(spark, sf_dir)), rows_of_duck(duck, sql)
    assert got and same_bag(got, want)


def test_repaired_zones_stay_as_they_are(spark, sf_dir):
    codes = read_table(spark, sf_dir, "code_lists")
    once = r.repair_zones(read_table(spark, sf_dir, "trips"), codes)
    assert r.repair_zones(once, codes).exceptAll(once).count() == 0
    assert r.zone_replacements(once, codes).filter("replacement IS NOT NULL").count() == 0


def test_unusual_fares_of_a_small_pair(spark):
    rows = [(i, "A", "B", fare) for i, fare in enumerate(["5.00", "5.01", "5.00", "5.01", "9.99", None])] + [(9, None, "B", "1")]
    trips = spark.createDataFrame(rows, "trip_id long, pickup_zone string, dropoff_zone string, fare_amount string")
    found = r.zone_pair_anomalies(trips.withColumn("fare_amount", trips.fare_amount.cast("decimal(10,2)"))).collect()
    assert [(x.trip_id, str(x.usual_fare), str(x.usual_gap)) for x in found] == [(4, "5.010", "0.0100")]


def test_a_peak_lasts_over_a_change_of_trips(spark):
    times = [("08:00", "10:00"), ("10:00", "23:30"), ("09:00", "23:00"), ("12:00", "11:00"), ("13:00", "13:00")]
    rows = [(zone, f"2024-05-01 {a}:00", f"2024-05-01 {b}:00") for zone in ("A", None) for a, b in times]
    text = spark.createDataFrame(rows, "pickup_zone string, a string, b string")
    trips = text.selectExpr("pickup_zone", "CAST(a AS timestamp_ntz) AS pickup_datetime", "CAST(b AS timestamp_ntz) AS dropoff_datetime")
    found = r.trips_under_way(trips).collect()
    assert {(x.pickup_zone, x.trips, x.peak, x.peak_from.hour, x.peak_until.hour) for x in found} == {("A", 3, 2, 9, 23), (None, 3, 2, 9, 23)}
    assert r.trips_under_way(trips.filter("false")).count() == 0


@pytest.mark.parametrize("buckets", [1, 1000])
def test_changes_turn_the_old_version_into_the_new(spark, buckets):
    nan = float("nan")
    schema = "a long, b string, x double, y string"
    old = spark.createDataFrame([(1, "k", nan, "s"), (1, None, 2.0, None), (2, "k", 3.0, "t"), (3, "k", 1.0, "u")], schema)
    new = spark.createDataFrame([(1, "k", nan, "s"), (1, None, 2.5, ""), (3, "k", 1.0, "U"), (4, "k", None, None)], schema)
    found = {(c.a, c.b): tuple(c)[2:] for c in table_changes(old, new, ["a", "b"], buckets).collect()}
    assert found == {
        (1, None): ("changed", ["x", "y"], 2.5, ""),
        (2, "k"): ("removed", [], None, None),
        (3, "k"): ("changed", ["y"], 1.0, "U"),
        (4, "k"): ("added", [], None, None),
    }
    assert table_changes(old, old, ["a", "b"], buckets).count() == 0


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows_match_sql(spark, data_root, job, sql):
    folder = os.path.join(data_root, "odd")
    con = duckdb.connect()
    for name in ("trips", "code_lists"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    assert same_bag(rows_of_spark(job(spark, folder)), rows_of_duck(con, sql))
