"""The cleaning job over CSV files, against a plain-Python statement of its rules."""

from __future__ import annotations

import csv
import io
import os
import re

import pyarrow.parquet as pq
import pytest

from tidyflow.plans import records_etl
from tidyflow.plans.records_etl import ShortRowError, classify_folder, read_etl_records, run_records_etl

_SPACE = "\t\n\x0b\x0c\r \x85\xa0                　"
_NUMBER = re.compile(
    r"(?i)^[+-]?(?:(?:[0-9]+(?:_[0-9]+)*(?:\.(?:[0-9]+(?:_[0-9]+)*)?)?|\.[0-9]+(?:_[0-9]+)*)"
    r"(?:e[+-]?[0-9]+(?:_[0-9]+)*)?|inf(?:inity)?|nan)$"
)


def _status(name, amount):
    if not name:
        return "missing_name", None
    if amount is None:
        return "short_row", None
    text = amount.strip(_SPACE)
    if not _NUMBER.match(text):
        return "invalid_amount", None
    return "kept", float(text)


def expected_rows(files):
    rows, failed = {}, set()
    for name, content in files:
        recs = [r for r in csv.reader(io.StringIO(content.removeprefix("﻿"), newline="")) if r != []]
        if not recs:
            continue
        header, body = recs[0], recs[1:]
        get = lambda r, c: r[header.index(c)] if c in header and header.index(c) < len(r) else None
        if len(set(header)) < len(header) or ("amount" not in header and any(get(r, "name") for r in body)):
            failed.add(name)
            continue
        for i, r in enumerate(body, 1):
            status, value = _status(get(r, "name"), get(r, "amount"))
            rows[(name, i)] = (get(r, "id"), get(r, "name"), value, get(r, "note"), status)
    return rows, failed


def _write(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, content in files:
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(content)


def _nan_safe(rows):
    return {k: tuple("NaN" if isinstance(x, float) and x != x else x for x in v) for k, v in rows.items()}


def _check(spark, folder, out, files, whole_file_bytes=0):
    run = run_records_etl(spark, folder, out, whole_file_bytes=whole_file_bytes)
    got = {
        (r.file_name, r.record_no): (r.id, r.name, r.amount, r.note, r.status)
        for r in read_etl_records(spark, out).collect()
    }
    want, failed = expected_rows(files)
    assert _nan_safe(got) == _nan_safe(want)
    assert {r.file_name for r in spark.read.parquet(run.failed_path).collect()} == failed
    assert run.records_seen == len(want)
    assert run.records_kept == sum(1 for v in want.values() if v[4] == "kept")
    return run


def test_job_on_delivered_files(spark, sf_dir, scratch):
    files = [(r["file_name"], r["content"]) for r in pq.read_table(os.path.join(sf_dir, "csv_drops.parquet")).to_pylist()]
    folder = os.path.join(scratch, "etl_in")
    _write(folder, files)
    out = os.path.join(scratch, "etl_out")
    first = _check(spark, folder, out, files)
    again = _check(spark, folder, out, files, whole_file_bytes=None)
    _check(spark, folder, out, files, whole_file_bytes=3000)
    assert (first.records_seen, first.records_kept) == (again.records_seen, again.records_kept)
    assert read_etl_records(spark, out).count() == first.records_seen


# Files made up for the test.
ODD_FILES = [
    ("bom_blank.csv", "﻿\r\nid,name,amount\r\n1,\"x\r\n\r\ny\",2\r\n"),
    ("a.csv", 'id,name,amount,note\n1,Ann,12.5,x\n1,Ann,12.5,x\n2,,5,\n3, ,1_000,"a,""b"""\n4,Bo,1d,\n'),
    ("b.csv", "id,Name,amount\n5,Cy,1\n"),
    ("c.csv", "id,name\n6,Di\n"),
    ("d.csv", "id,name\n7,\n"),
    ("e.csv", "id,name,amount,name\n8,a,1,b\n"),
    ("f.csv", "id,name,amount\n9,Ed\n10\n11,Fa,nan,extra\n"),
    ("g.csv", "amount,id,name,note,channel\n７,12,Gi,,web\n-inf,13,Ho,n,\n"),
]


@pytest.mark.parametrize("limit", [0, None, 40])
def test_job_rules_on_odd_files(spark, scratch, limit):
    folder = os.path.join(scratch, f"etl_odd_in_{limit}")
    _write(folder, ODD_FILES)
    run = _check(spark, folder, os.path.join(scratch, f"etl_odd_out_{limit}"), ODD_FILES, limit)
    causes = {r.file_name: r.cause for r in spark.read.parquet(run.failed_path).collect()}
    assert causes == {"c.csv": "no_amount_column", "e.csv": "duplicate_header"}
    kept = {r.record_no: r.extra for r in spark.read.parquet(run.kept_path).filter("file_name = 'g.csv'").collect()}
    assert kept == {2: {"channel": ""}}


def test_stop_at_short_row(spark, scratch):
    folder = os.path.join(scratch, "etl_short_in")
    _write(folder, ODD_FILES)
    out = os.path.join(scratch, "etl_short_out")
    with pytest.raises(ShortRowError):
        run_records_etl(spark, folder, out, stop_at_short_row=True)
    assert not os.path.exists(out)


def test_needs_input_folder(spark):
    with pytest.raises(ValueError):
        run_records_etl(spark, "", "/nowhere")


def test_job_on_files_split_into_small_blocks(spark, sf_dir, scratch):
    files = [(r["file_name"], r["content"]) for r in pq.read_table(os.path.join(sf_dir, "csv_drops.parquet")).to_pylist()]
    folder = os.path.join(scratch, "etl_blocks_in")
    _write(folder, files)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert spark.read.text(folder).rdd.getNumPartitions() > 4 * len(files)
        _check(spark, folder, os.path.join(scratch, "etl_blocks_out"), files)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_command_line(spark, scratch, capsys):
    from tidyflow.__main__ import main

    folder = os.path.join(scratch, "etl_cli_in")
    _write(folder, ODD_FILES)
    assert main(["records-etl", folder, os.path.join(scratch, "etl_cli_out")]) == 0
    assert "records seen" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["records-etl"])


def test_csv_outputs_read_back_the_same(spark, scratch):
    folder = os.path.join(scratch, "etl_csv_in")
    _write(folder, ODD_FILES)
    parquet_out, csv_out = os.path.join(scratch, "etl_parquet_out"), os.path.join(scratch, "etl_csv_out")
    run_records_etl(spark, folder, parquet_out)
    run_records_etl(spark, folder, csv_out, output_format="csv")
    a = read_etl_records(spark, parquet_out)
    b = read_etl_records(spark, csv_out, output_format="csv")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    extra = {r.record_no: r.extra for r in spark.read.options(header=True, multiLine=True, escape='"').csv(
        os.path.join(csv_out, "kept")).filter("file_name = 'g.csv'").collect()}
    assert extra == {"2": '{"channel":""}'}


def test_files_are_not_listed_again_for_a_known_size(spark, tmp_path, monkeypatch):
    (tmp_path / "a.csv").write_text("name,amount\nann,1\n")
    monkeypatch.setattr(records_etl, "_has_file_larger_than", None)
    rows = {limit: classify_folder(spark, [str(tmp_path / "a.csv")], limit, largest=18).collect() for limit in (17, 18)}
    assert [[(r.name, r.status) for r in found] for found in rows.values()] == [[("ann", "kept")]] * 2
