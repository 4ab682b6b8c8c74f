"""Column helpers: zone-free time text, CSV splitting pieces, code lookups, draws."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from tidyflow.functions.csvtext import split_fields, split_records, unquote
from tidyflow.functions.draws import uniform
from tidyflow.functions.times import format_ntz, ntz_literal, seconds_between
from tidyflow.operators.codes import with_code


def test_format_ntz_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(
            [(dt.datetime(2023, 3, 12, 2, 30, 0, 120000),), (dt.datetime(2023, 1, 1),), (None,)], "t timestamp_ntz"
        )
        got = [r[0] for r in df.select(format_ntz(F.col("t"))).collect()]
        assert got == ["2023-03-12 02:30:00.120000", "2023-01-01 00:00:00.000000", None]
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


def test_seconds_between_rounds_down(spark):
    row = spark.range(1).select(
        seconds_between(ntz_literal("2023-01-02 00:00:00.999999"), ntz_literal("2023-01-01 00:00:00")).alias("a"),
        seconds_between(ntz_literal("2024-03-01 00:00:00"), ntz_literal("2024-02-28 23:59:59.5")).alias("b"),
    ).collect()[0]
    assert (row.a, row.b) == (86400, 86400)


def test_split_records_and_fields(spark):
    # CSV text made up for the test.
    text = 'a,b\r\n"x\ny",""\n\n"q""r",\n, \nlast'
    df = spark.createDataFrame([(text,)], "t string")
    recs = df.select(split_records(F.col("t"))).collect()[0][0]
    assert recs == ["a,b", '"x\ny",""', '"q""r",', ", ", "last"]
    fields = [df.select(split_fields(F.lit(r))).collect()[0][0] for r in recs]
    assert fields == [["a", "b"], ["x\ny", ""], ['q"r', ""], ["", " "], ["last"]]
    assert df.select(unquote(F.lit('"a,""b')), unquote(F.lit('"'))).first() == ('a,"b', "")


def test_code_lookup_inline_and_joined(spark):
    codes = spark.createDataFrame(
        [("zones", 1, "A"), ("zones", 2, "B"), ("zones", 2, "B"), ("other", 1, "Z")], "list_name string, pos int, value string"
    )
    df = spark.createDataFrame([(1,), (2,), (3,), (None,)], "i int")
    inline = sorted(tuple(r) for r in with_code(df, F.col("i"), codes, "zones", "v").collect() if r.i is not None)
    joined = sorted(
        tuple(r) for r in with_code(df, F.col("i"), codes, "zones", "v", max_entries=1).collect() if r.i is not None
    )
    assert inline == joined == [(1, "A"), (2, "B"), (3, None)]


def test_uniform_matches_md5_rule(spark):
    got = [r.u for r in spark.range(1, 4).select(uniform(42, 3, F.col("id")).alias("u")).orderBy("id").collect()]
    want = [int(hashlib.md5(f"42:3:{i}".encode()).hexdigest()[:13], 16) / 2**52 for i in range(1, 4)]
    assert got == want
