"""Physical plans: equality filters reach the scan, columns are pruned, narrow jobs stay narrow."""

from __future__ import annotations

from tidyflow.plans import trip_checks, trip_queries


def _plan(df) -> str:
    """The formatted plan text, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_year_range_is_one_narrow_stage(spark, sf_dir):
    assert "Exchange" not in _plan(trip_queries.trips_in_year_job(spark, sf_dir))


def test_repeated_rows_are_not_moved_to_find_them(spark, sf_dir):
    plan = _plan(trip_checks.feed_repeated_rows_job(spark, sf_dir))
    assert "BroadcastHashJoin LeftSemi" in plan and "SortMergeJoin" not in plan


def test_zone_filter_is_pushed(spark, sf_dir):
    plan = _plan(trip_queries.zone_trips_by_fare_job(spark, sf_dir))
    assert "EqualTo(pickup_zone,JFK)" in plan


def test_revenue_reads_two_columns_and_aggregates_partially(spark, sf_dir):
    plan = _plan(trip_queries.revenue_by_zone_job(spark, sf_dir))
    assert "ReadSchema: struct<pickup_zone:string,total_amount:decimal(10,2)>" in plan
    assert "partial_sum" in plan
