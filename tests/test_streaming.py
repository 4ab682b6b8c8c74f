"""Streaming jobs: fed in slices with restarts, and with a replayed batch."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tidyflow.operators.cleaning import clean_records, run_counts
from tidyflow.plans.trip_loading import LOADED_COLUMNS
from tidyflow.plans.trip_queries import revenue_by_zone
from tidyflow.sources.tables import read_table
from tidyflow.streaming import records as rs
from tidyflow.streaming import trips as ts


def _slices(df, keys, n=3):
    tagged = df.withColumn("__s", F.pmod(F.xxhash64(*keys), F.lit(n)))
    return [tagged.filter(F.col("__s") == i).drop("__s") for i in range(n)]


def _feed(slices, folder, start):
    for part in slices:
        part.repartition(3).write.mode("append").parquet(folder)
        q = start()
        q.awaitTermination()
        assert q.exception() is None


def _replay_last_batch(checkpoint):
    """Forget that the last batch committed, so the restart runs it again."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_clean_records_stream_with_replay(spark, sf_dir, scratch):
    raw = read_table(spark, sf_dir, "raw_records")
    src, out, ck = (os.path.join(scratch, f"clean_{x}") for x in ("src", "out", "ck"))
    start = lambda: rs.start_clean_records_stream(spark, src, out, ck, max_files_per_trigger=2)
    _feed(_slices(raw, ["source_file", "row_no"]), src, start)
    _replay_last_batch(ck)
    q = start()
    q.awaitTermination()
    got = rs.read_clean_records(spark, out)
    want = clean_records(raw)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_run_counts_stream(spark, sf_dir, scratch):
    raw = read_table(spark, sf_dir, "raw_records")
    src, out, ck = (os.path.join(scratch, f"counts_{x}") for x in ("src", "out", "ck"))
    seen = []

    def start():
        q = rs.start_run_counts_stream(spark, src, out, ck, max_files_per_trigger=2)
        return q

    for part in _slices(raw, ["source_file", "row_no"]):
        part.repartition(3).write.mode("append").parquet(src)
        q = start()
        q.awaitTermination()
        seen.append(spark.read.parquet(out).collect()[0].records_seen)
    assert seen == sorted(seen)
    _replay_last_batch(ck)
    q = start()
    q.awaitTermination()
    assert tuple(spark.read.parquet(out).collect()[0]) == tuple(run_counts(raw).collect()[0])


def test_revenue_stream_with_replay(spark, sf_dir, scratch):
    trips = read_table(spark, sf_dir, "trips")
    src, out, ck = (os.path.join(scratch, f"rev_{x}") for x in ("src", "out", "ck"))
    start = lambda: ts.start_revenue_by_zone_stream(spark, src, out, ck, max_files_per_trigger=2)
    _feed(_slices(trips, ["trip_id"]), src, start)
    _replay_last_batch(ck)
    q = start()
    q.awaitTermination()
    assert ts.read_revenue_by_zone(spark, out).collect() == revenue_by_zone(trips).collect()


def test_trip_feed_stream_with_replay(spark, sf_dir, scratch):
    feed = read_table(spark, sf_dir, "trip_feed")
    src, table, ck = (os.path.join(scratch, f"feed_{x}") for x in ("src", "table", "ck"))
    start = lambda: ts.start_trip_feed_stream_load(spark, src, table, ck, max_files_per_trigger=2)
    _feed(_slices(feed, ["feed_file", "feed_row"]), src, start)
    _replay_last_batch(ck)
    q = start()
    q.awaitTermination()
    loaded = ts.read_trip_table(spark, table)
    assert loaded.columns == LOADED_COLUMNS
    ids = sorted(r.trip_id for r in loaded.select("trip_id").collect())
    assert ids == list(range(1, feed.count() + 1))
    assert loaded.select("feed_file", "feed_row").exceptAll(feed.select("feed_file", "feed_row")).count() == 0


@pytest.mark.parametrize("limit", [0, None])
def test_records_etl_stream_matches_batch(spark, sf_dir, scratch, limit):
    import pyarrow.parquet as pq
    from tidyflow.plans.records_etl import read_etl_records, run_records_etl

    files = pq.read_table(os.path.join(sf_dir, "csv_drops.parquet")).to_pylist()
    folder, out, ck = (os.path.join(scratch, f"etls_{x}_{limit}") for x in ("in", "out", "ck"))
    os.makedirs(folder)
    for i in range(0, len(files), 4):
        for row in files[i : i + 4]:
            with open(os.path.join(folder, row["file_name"]), "w", encoding="utf-8", newline="") as f:
                f.write(row["content"])
        q = rs.start_records_etl_stream(spark, folder, out, ck, max_files_per_trigger=2, whole_file_bytes=limit)
        q.awaitTermination()
    batch_out = os.path.join(scratch, f"etls_batch_{limit}")
    run = run_records_etl(spark, folder, batch_out)
    got, want = rs.read_etl_stream_records(spark, out), read_etl_records(spark, batch_out)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    totals = rs.read_etl_stream_counts(spark, out).collect()[0]
    assert (totals.records_seen, totals.records_kept) == (run.records_seen, run.records_kept)
