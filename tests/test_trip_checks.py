"""Trip, feed and line-item checks against SQL on DuckDB."""

from __future__ import annotations

import pytest

from tests.helpers import rows_of_duck, rows_of_spark, same_bag
from tidyflow.operators import audit
from tidyflow.plans import trip_checks as c

CASES = [
    (c.trip_key_audit_job, c.TRIP_KEY_AUDIT_SQL),
    (c.lineitem_key_audit_job, c.LINEITEM_KEY_AUDIT_SQL),
    (c.trip_column_profile_job, c.TRIP_COLUMN_PROFILE_SQL),
    (c.duplicate_trip_content_job, c.DUPLICATE_TRIP_CONTENT_SQL),
    (c.unknown_zones_job, c.UNKNOWN_ZONES_SQL),
    (c.feed_repeated_rows_job, c.FEED_REPEATED_ROWS_SQL),
    (c.duplicate_trip_members_job, c.DUPLICATE_TRIP_MEMBERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    got = rows_of_spark(job(spark, sf_dir))
    want = rows_of_duck(duck, sql)
    assert len(got) == len(want)
    assert same_bag(got, want)


def test_lineitem_repeats_at_sf001(spark, sf_dir):
    df = c.lineitem_key_audit_job(spark, sf_dir)
    assert df.filter("rows > 1 and l_orderkey is not null and l_linenumber is not null").count() == 11785


def test_key_audit_null_and_repeats(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (2, None), (2, None), (3, 1), (None, 5)], "a bigint, b int")
    got = sorted(audit.key_audit(df, ["a", "b"]).collect(), key=lambda r: (r.a is None, r.a or 0))
    assert [(r.a, r.b, r.rows) for r in got] == [(1, 1, 2), (2, None, 2), (None, 5, 1)]


def test_profile_doubles_and_empty(spark):
    df = spark.createDataFrame([(0.0,), (-0.0,), (None,), (2.5,)], "x double")
    row = audit.column_profile(df).collect()[0]
    assert (row.rows, row.nulls, row.distinct, row.min_value, row.max_value) == (4, 1, 2, "-0.0", "2.5") or (
        row.rows, row.nulls, row.distinct, row.max_value) == (4, 1, 2, "2.5")
    empty = spark.createDataFrame([(None,)], "x string")
    row = audit.column_profile(empty).collect()[0]
    assert (row.rows, row.nulls, row.distinct, row.min_value, row.max_value) == (1, 1, 0, None, None)


def test_repeated_content_treats_zero_signs_and_nulls_as_equal(spark):
    # Rows made up for the test.
    df = spark.createDataFrame(
        [(1, 0.0, None, "a"), (2, -0.0, None, "a"), (3, 1.5, "x", None), (4, 1.5, "x", None), (5, 1.5, None, "x")],
        "k bigint, d double, s string, t string",
    )
    got = sorted(tuple(r) for r in audit.duplicate_rows_by_content(df, "k").collect())
    assert got == [(1, [1, 2], 2), (3, [3, 4], 2)]
    rep = sorted(tuple(r) for r in audit.repeated_content(df, ["d", "s", "t"], ["k"], ["first_k"]).collect())
    assert rep == [(1, 2), (3, 2)]


def test_duplicate_members_agree_with_groups(spark, sf_dir):
    groups = {r.first_trip_id: (sorted(r.trip_ids), r.copies) for r in c.duplicate_trip_content_job(spark, sf_dir).collect()}
    members = {}
    for r in c.duplicate_trip_members_job(spark, sf_dir).collect():
        members.setdefault(r.first_trip_id, []).append((r.trip_id, r.copies))
    assert set(groups) == set(members)
    for first, (ids, copies) in groups.items():
        assert sorted(t for t, _ in members[first]) == ids
        assert {n for _, n in members[first]} == {copies}


def test_retried_inserts_are_repaired_once(spark, sf_dir, duck):
    repaired = c.trips_without_retries_job(spark, sf_dir)
    assert same_bag(rows_of_spark(repaired), rows_of_duck(duck, f"SELECT {', '.join(repaired.columns)} FROM ({c.TRIPS_WITHOUT_RETRIES_SQL})"))
    assert audit.first_of_equal_rows(repaired, "trip_id").count() == repaired.count()


@pytest.mark.parametrize("most", [0, 1_000_000])
def test_repeated_content_is_the_same_with_few_or_many_repeats(spark, sf_dir, duck, monkeypatch, most):
    monkeypatch.setattr(audit, "MAX_SENT_FINGERPRINTS", most)
    got = rows_of_spark(c.feed_repeated_rows_job(spark, sf_dir))
    assert same_bag(got, rows_of_duck(duck, c.FEED_REPEATED_ROWS_SQL))
    assert same_bag(rows_of_spark(c.duplicate_trip_members_job(spark, sf_dir)), rows_of_duck(duck, c.DUPLICATE_TRIP_MEMBERS_SQL))
