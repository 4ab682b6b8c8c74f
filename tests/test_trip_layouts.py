"""Layouts keep every row, answer the same queries, and read less."""

from __future__ import annotations

import os

from tests.helpers import rows_of_duck, rows_of_spark, same_bag
from tidyflow.operators.layout import drop_copy, read_year, write_year_partitioned
from tidyflow.plans import trip_exports as x
from tidyflow.plans import trip_layouts as lay
from tidyflow.plans import trip_queries as q
from tidyflow.sources.csv_io import read_csv, write_quoted_csv
from tidyflow.sources.tables import read_table


def _scan_rows(df) -> int:
    """Rows that left the file scans of an executed DataFrame (its scan metric)."""
    qe = df._jdf.queryExecution()
    df._jdf.collectToPython()
    total, stack = 0, [qe.executedPlan()]
    while stack:
        node = stack.pop()
        name = node.nodeName()
        if "Scan" in name and node.metrics().contains("numOutputRows"):
            total += node.metrics().apply("numOutputRows").value()
        if name.startswith("AdaptiveSparkPlan"):
            stack.append(node.executedPlan())
        children = node.children()
        for i in range(children.size()):
            stack.append(children.apply(i))
        if hasattr(node, "innerChildren"):
            inner = node.innerChildren()
            for i in range(inner.size()):
                stack.append(inner.apply(i))
    return total


def test_clustered_copy(spark, sf_dir):
    trips = read_table(spark, sf_dir, "trips")
    table = "test_zone_fare_copy"
    drop_copy(spark, table)
    assert lay.zone_fare_copy(spark, trips, table)
    assert not lay.zone_fare_copy(spark, trips, table)
    copy = spark.table(table).select(*q.TRIP_COLUMNS)
    assert copy.exceptAll(trips).count() == 0 and trips.exceptAll(copy).count() == 0
    assert rows_of_spark(q.zone_trips_by_fare(copy)) == rows_of_spark(q.zone_trips_by_fare(trips))
    from_copy = _scan_rows(copy.filter("pickup_zone = 'JFK'"))
    from_trips = _scan_rows(trips.filter("pickup_zone = 'JFK'"))
    assert from_copy < from_trips
    drop_copy(spark, table)
    drop_copy(spark, table)
    assert not spark.catalog.tableExists(table)


def test_year_partitioned(spark, sf_dir, scratch):
    trips = read_table(spark, sf_dir, "trips")
    path = os.path.join(scratch, "by_year")
    write_year_partitioned(trips, path)
    whole = spark.read.parquet(path).select(*q.TRIP_COLUMNS)
    assert whole.exceptAll(trips).count() == 0 and trips.exceptAll(whole).count() == 0
    one = read_year(spark, path, 2023)
    assert one.exceptAll(q.trips_in_year(trips, 2023)).count() == 0
    assert q.trips_in_year(trips, 2023).exceptAll(one).count() == 0
    assert _scan_rows(read_year(spark, path, 2022)) < trips.count()


def test_sample_export(spark, sf_dir, duck):
    got = rows_of_spark(x.trip_sample_export_job(spark, sf_dir))
    assert got == rows_of_duck(duck, x.TRIP_SAMPLE_EXPORT_SQL)


def test_csv_roundtrip(spark, sf_dir, duck):
    got = rows_of_spark(x.trips_csv_roundtrip_job(spark, sf_dir))
    assert same_bag(got, rows_of_duck(duck, x.TRIPS_CSV_ROUNDTRIP_SQL))


def test_quoted_csv_keeps_and_quotes_odd_text(spark, scratch):
    # Texts made up for the test.
    texts = [None, "", " a", "a\t", "a,b", 'say "hi"', "two\nlines", "plain", "\u00a0x", "cr\rx"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, `the, text` string").coalesce(1)
    folder = os.path.join(scratch, "quoted_csv")
    write_quoted_csv(rows, folder)
    got = read_csv(spark, folder, rows.schema).orderBy("i").collect()
    assert [r[1] for r in got] == texts
    (name,) = [f for f in os.listdir(folder) if f.startswith("part-")]
    with open(os.path.join(folder, name), encoding="utf-8", newline="") as f:
        assert f.read().startswith('i,"the, text"\n0,\n1,""\n2," a"\n3,"a\t"\n4,"a,b"\n5,"say ""hi"""\n6,"two\nlines"\n7,plain\n')


def test_layout_jobs(spark, sf_dir):
    trips = read_table(spark, sf_dir, "trips")
    tables = spark.catalog.listTables()
    assert rows_of_spark(lay.zone_fare_clustered_copy_job(spark, sf_dir)) == rows_of_spark(q.zone_trips_by_fare(trips))
    assert same_bag(rows_of_spark(lay.trips_year_partitioned_job(spark, sf_dir)), rows_of_spark(q.trips_in_year(trips)))
    assert spark.catalog.listTables() == tables


def test_month_partitions_answer_a_range_and_skip_the_rest(spark, sf_dir, duck):
    march = lay.trips_time_partitioned_job(spark, sf_dir)
    assert same_bag(rows_of_spark(march), rows_of_duck(duck, q.TRIPS_IN_RANGE_SQL))
    assert _scan_rows(march) < read_table(spark, sf_dir, "trips").count() / 5
    lo, hi = "2023-12-30 12:00:00", "2024-01-02 00:00:00"
    assert same_bag(
        rows_of_spark(lay.trips_time_partitioned_job(spark, sf_dir, lo, hi)),
        rows_of_spark(q.trips_in_range(read_table(spark, sf_dir, "trips"), lo, hi)),
    )


def test_quoted_csv_is_whole_when_files_are_limited(spark, sf_dir, tmp_path):
    trips = read_table(spark, sf_dir, "trips").limit(1000)
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 100)
    try:
        write_quoted_csv(trips, str(tmp_path / "csv"))
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    assert read_csv(spark, str(tmp_path / "csv"), trips.schema).count() == 1000
