"""Typed tables and CSV exports of kept records: what is written reads back unchanged."""

from __future__ import annotations

import math
import os

import pytest

from tidyflow.operators.cleaning import kept_records
from tidyflow.plans import record_exports as x
from tidyflow.sources.csv_io import read_csv, write_csv, write_quoted_csv
from tidyflow.sources.tables import read_table


def _key(r):
    return (r.source_file, r.row_no)


def test_load_records_round_trip_and_overwrite(spark, sf_dir, scratch):
    raw = read_table(spark, sf_dir, "raw_records")
    path = os.path.join(scratch, "kept_table")
    x.load_records(raw, path)
    x.load_records(raw, path)
    back = x.read_records(spark, path)
    want = kept_records(raw)
    assert back.count() == want.count()
    assert back.exceptAll(want).count() == 0
    x.load_records(raw, path, mode="append")
    assert x.read_records(spark, path).count() == 2 * want.count()


def test_load_records_as_csv(spark, sf_dir, scratch):
    raw = read_table(spark, sf_dir, "raw_records")
    path = os.path.join(scratch, "kept_csv_table")
    x.load_records(raw, path, fmt="csv")
    back = {_key(r): r for r in x.read_records(spark, path, fmt="csv").collect()}
    want = {_key(r): r for r in kept_records(raw).collect()}
    assert back.keys() == want.keys()
    for k, w in want.items():
        b = back[k]
        assert (b.id, b.name, b.note) == (w.id, w.name, w.note)
        assert (math.isnan(w.amount) and math.isnan(b.amount)) or b.amount == w.amount


def test_csv_export_reads_back_text(spark, sf_dir, scratch):
    raw = read_table(spark, sf_dir, "raw_records")
    folder = os.path.join(scratch, "kept_export")
    write_csv(kept_records(raw), folder)
    with open(next(os.path.join(folder, f) for f in sorted(os.listdir(folder)) if f.endswith(".csv")), encoding="utf-8") as f:
        assert f.readline().rstrip("\r\n") == "id,name,amount,note,source_file,row_no"
    back = {(r.source_file, int(r.row_no)): r for r in read_csv(spark, folder, x.KEPT_TEXT_SCHEMA).collect()}
    want = {_key(r): r for r in kept_records(raw).collect()}
    assert back.keys() == want.keys()
    for k, w in want.items():
        b = back[k]
        assert (b.id, b.name, b.note, b.source_file) == (w.id, w.name, w.note, w.source_file)
        parsed = float(b.amount)
        assert (math.isnan(parsed) and math.isnan(w.amount)) or parsed == w.amount


@pytest.mark.parametrize("write", [write_csv, write_quoted_csv])
def test_a_large_partition_becomes_several_csv_files(spark, tmp_path, write):
    folder = str(tmp_path / "csv")
    write(spark.range(250_000).coalesce(1), folder)
    sizes = [sum(1 for _ in open(os.path.join(folder, f))) - 1 for f in os.listdir(folder) if f.startswith("part-")]
    assert sorted(sizes) == [50_000, 100_000, 100_000]
    back = read_csv(spark, folder, "id long")
    assert back.count() == back.distinct().count() == 250_000 and back.agg({"id": "max"}).collect()[0][0] == 249_999


def test_null_and_empty_survive_csv(spark, scratch):
    # Values made up for the test.
    df = spark.createDataFrame(
        [("1", None, " a ", 'q"q,\nx'), ("2", "", "\ttab\t", " nbsp")], "id string, a string, b string, c string"
    )
    folder = os.path.join(scratch, "null_empty")
    write_csv(df, folder)
    back = sorted(read_csv(spark, folder, "id string, a string, b string, c string").collect())
    assert [tuple(r) for r in back] == [("1", None, " a ", 'q"q,\nx'), ("2", "", "\ttab\t", " nbsp")]
