"""The trip reports against SQL on DuckDB, plus order and edge-case checks."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests.helpers import rows_of_duck, rows_of_spark, same_bag
from tidyflow.plans import trip_queries as q
from tidyflow.sources.tables import read_table

CASES = [
    (q.trips_in_year_job, q.TRIPS_IN_YEAR_SQL, False),
    (q.trips_in_range_job, q.TRIPS_IN_RANGE_SQL, False),
    (q.zone_trips_by_fare_job, q.ZONE_TRIPS_BY_FARE_SQL, True),
    (q.revenue_by_zone_job, q.REVENUE_BY_ZONE_SQL, True),
    (q.revenue_by_zone_in_year_job, q.REVENUE_BY_ZONE_IN_YEAR_SQL, True),
    (q.revenue_by_zone_payment_job, q.REVENUE_BY_ZONE_PAYMENT_SQL, False),
    (q.trips_per_year_job, q.TRIPS_PER_YEAR_SQL, False),
    (q.trip_time_anomalies_job, q.TRIP_TIME_ANOMALIES_SQL, False),
    (q.revenue_by_zone_month_job, q.REVENUE_BY_ZONE_MONTH_SQL, True),
    (q.zone_pair_trips_job, q.ZONE_PAIR_TRIPS_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql, ordered):
    got = rows_of_spark(job(spark, sf_dir))
    want = rows_of_duck(duck, sql)
    assert len(got) == len(want)
    if ordered:
        assert got == want
    else:
        assert same_bag(got, want)


def test_year_and_range_forms_agree(spark, sf_dir):
    trips = read_table(spark, sf_dir, "trips")
    a = q.trips_in_year(trips, 2023)
    b = q.trips_in_year_by_extract(trips, 2023)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0


def _trips(spark, rows):
    schema = (
        "trip_id bigint, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
        "pickup_zone string, dropoff_zone string, passenger_count int, trip_distance double, "
        "fare_amount decimal(10,2), tip_amount decimal(10,2), total_amount decimal(10,2), payment_type string"
    )
    full = [r + (None,) * (11 - len(r)) for r in rows]
    return spark.createDataFrame(full, schema)


def test_year_edges(spark):
    t = dt.datetime
    df = _trips(
        spark,
        [
            (1, t(2023, 1, 1)),
            (2, t(2023, 12, 31, 23, 59, 59, 999999)),
            (3, t(2024, 1, 1)),
            (4, t(2022, 12, 31, 23, 59, 59, 999999)),
            (5, None),
        ],
    )
    ids = sorted(r.trip_id for r in q.trips_in_year(df, 2023).collect())
    assert ids == [1, 2]
    assert sorted(r.trip_id for r in q.trips_in_year_by_extract(df, 2023).collect()) == [1, 2]
    assert q.trips_in_range(df, "2023-01-01 00:00:00", "2023-01-01 00:00:00").count() == 0


def test_fare_order_nulls_first_and_ties(spark):
    z = "JFK"
    df = _trips(
        spark,
        [
            (1, None, None, z, None, None, None, Decimal("10.00")),
            (2, None, None, z, None, None, None, None),
            (3, None, None, z, None, None, None, Decimal("10.00")),
            (4, None, None, "jfk", None, None, None, Decimal("99.00")),
            (5, None, None, z, None, None, None, Decimal("-5.00")),
            (6, None, None, "JFK ", None, None, None, Decimal("50.00")),
        ],
    )
    assert [r.trip_id for r in q.zone_trips_by_fare(df, z).collect()] == [2, 1, 3, 5]


def test_revenue_null_groups(spark):
    df = _trips(
        spark,
        [
            (1, None, None, "A", None, None, None, None, None, Decimal("1.50")),
            (2, None, None, "B", None, None, None, None, None, None),
            (3, None, None, None, None, None, None, None, None, Decimal("2.25")),
            (4, None, None, "A", None, None, None, None, None, Decimal("2.25")),
            (5, None, None, "C", None, None, None, None, None, Decimal("2.25")),
        ],
    )
    got = [(r.pickup_zone, r.revenue) for r in q.revenue_by_zone(df).collect()]
    assert got == [("B", None), ("A", Decimal("3.75")), (None, Decimal("2.25")), ("C", Decimal("2.25"))]
    assert str(q.revenue_by_zone(df).schema["revenue"].dataType) == "DecimalType(38,2)"


def test_empty_table(spark):
    df = _trips(spark, [])
    assert q.revenue_by_zone(df).count() == 0
    assert q.zone_trips_by_fare(df).count() == 0


def test_gap_seconds_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        t = dt.datetime
        df = _trips(spark, [(1, t(2023, 3, 12, 2, 30, 0, 999999), t(2023, 3, 12, 1, 59, 59))])
        assert q.trip_time_anomalies(df).collect()[0].gap_seconds == 1801
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


def test_fare_quantiles_within_rank_error(spark, sf_dir):
    import bisect

    trips = read_table(spark, sf_dir, "trips")
    got = {r.pickup_zone: r for r in q.fare_quantiles_by_zone_job(spark, sf_dir).collect()}
    fares = {}
    for r in trips.select("pickup_zone", "fare_amount").collect():
        if r.fare_amount is not None:
            fares.setdefault(r.pickup_zone, []).append(r.fare_amount)
    assert {z for z, r in got.items() if r.fares} == set(fares)
    for zone, values in fares.items():
        values.sort()
        n = len(values)
        row = got[zone]
        assert row.fares == n
        for p, v in ((0.25, row.fare_p25), (0.5, row.fare_median), (0.75, row.fare_p75)):
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            target = p * n
            slack = n / 10_000 + 1
            assert lo - slack <= target <= hi + slack, (zone, p, v)


def test_zone_balance_matches_sql(spark, sf_dir, duck):
    got = rows_of_spark(q.zone_balance_by_hour_job(spark, sf_dir))
    assert same_bag(got, rows_of_duck(duck, q.ZONE_BALANCE_BY_HOUR_SQL))
