"""CSV readers against Python's csv module, plus the dialect's edge cases."""

from __future__ import annotations

import csv
import io
import os

import pyarrow.parquet as pq
import pytest

from tidyflow.plans import csv_jobs
from tidyflow.sources import csv_files, csv_lines


def _python_records(content: str) -> list[list[str]]:
    text = content.removeprefix("﻿")
    return [r for r in csv.reader(io.StringIO(text, newline="")) if r != []]


def _drops(sf_dir):
    return pq.read_table(os.path.join(sf_dir, "csv_drops.parquet")).to_pylist()


def test_scan_matches_python_csv(spark, sf_dir):
    got = {(r.file_name, r.record_no): (r.header, r.fields) for r in csv_jobs.csv_scan_job(spark, sf_dir).collect()}
    want = {}
    for row in _drops(sf_dir):
        recs = _python_records(row["content"])
        for i, r in enumerate(recs[1:], 1):
            want[(row["file_name"], i)] = (recs[0], r)
    assert got == want


def test_records_short_long_and_audit_match_python(spark, sf_dir):
    records = {(r.file_name, r.record_no): r for r in csv_jobs.csv_records_job(spark, sf_dir).collect()}
    short = {(r.file_name, r.record_no): r for r in csv_jobs.csv_short_rows_job(spark, sf_dir).collect()}
    long_ = {(r.file_name, r.record_no): r for r in csv_jobs.csv_long_rows_job(spark, sf_dir).collect()}
    audit = {r.file_name: r for r in csv_jobs.csv_header_audit_job(spark, sf_dir).collect()}
    want_records, want_short, want_long = {}, {}, {}
    for row in _drops(sf_dir):
        name = row["file_name"]
        recs = _python_records(row["content"])
        header = recs[0] if recs else []
        a = audit[name]
        assert a.columns == header and a.n_records == max(len(recs) - 1, 0)
        if not recs:
            assert a.verdict == "empty"
        elif len(set(header)) < len(header):
            assert a.verdict == "duplicate_header"
        elif "name" not in header:
            assert a.verdict == "no_name_column"
        elif "amount" not in header:
            assert a.verdict == "no_amount_column"
        else:
            assert a.verdict == "ok"
        for i, r in enumerate(recs[1:], 1):
            if len(r) < len(header):
                want_short[(name, i)] = (len(r), len(header), header[len(r):])
            if len(r) > len(header):
                want_long[(name, i)] = (len(r), len(header), r[len(header):])
            if len(set(header)) == len(header):
                pick = {c: (r[header.index(c)] if c in header and header.index(c) < len(r) else None)
                        for c in ("id", "name", "amount", "note")}
                pick["surplus"] = r[len(header):] if len(r) > len(header) else None
                want_records[(name, i)] = pick
    assert {k: (v.n_fields, v.n_header, v.missing) for k, v in short.items()} == want_short
    assert {k: (v.n_fields, v.n_header, v.surplus) for k, v in long_.items()} == want_long
    assert {k: {c: getattr(v, c) for c in ("id", "name", "amount", "note", "surplus")} for k, v in records.items()} == want_records


# File texts made up for the test.
EDGE_FILES = [
    ("stray.csv", 'id,name,amount,note\n2,5" pipe,6,x\n3,Ann,7,y\n4,"a"b"c,8,"u\nv"w\n5,"""q""",9,6"\n'),
    ("bom.csv", "﻿id,name,amount\n1,Ann,12.5\n"),
    ("crlf.csv", 'id,name,amount\r\n1,"a,""b""",5\r\n\r\n2,"x\r\ny",3\r\n'),
    ("nofinal.csv", "id,name,amount\n1,,5\n2,\"\",5"),
    ("blank.csv", "\n\nid,name,amount\n\n3, ,5\n"),
    ("short_long.csv", "id,name,amount\n9,Bo\n10\n11,Bo,5,x,\"y,z\"\n"),
    ("empty.csv", ""),
    ("header_only.csv", "id,name,amount\n"),
    ("dup.csv", "id,name,amount,name\n1,a,2,b\n"),
    ("order.csv", "amount,id,name,note\n7,1,Cy,\n"),
]


def test_edge_cases(spark):
    texts = spark.createDataFrame(EDGE_FILES, "file_name string, content string")
    rows = {(r.file_name, r.record_no): r for r in csv_files.csv_records(texts).collect()}
    assert rows[("bom.csv", 1)].id == "1"
    assert rows[("crlf.csv", 1)].name == 'a,"b"'
    assert rows[("crlf.csv", 2)].name == "x\r\ny"
    assert ("crlf.csv", 3) not in rows
    assert rows[("nofinal.csv", 1)].name == "" and rows[("nofinal.csv", 2)].name == ""
    assert rows[("blank.csv", 1)].name == " "
    assert rows[("short_long.csv", 1)].amount is None
    assert rows[("short_long.csv", 2)].name is None
    assert rows[("short_long.csv", 3)].surplus == ["x", "y,z"]
    assert not any(k[0] in ("empty.csv", "header_only.csv", "dup.csv") for k in rows)
    assert (rows[("order.csv", 1)].amount, rows[("order.csv", 1)].name, rows[("order.csv", 1)].note) == ("7", "Cy", "")
    audit = {r.file_name: r.verdict for r in csv_files.header_audit(texts).collect()}
    assert audit["empty.csv"] == "empty" and audit["dup.csv"] == "duplicate_header"
    assert audit["header_only.csv"] == "ok"


def test_folder_reader(spark, scratch):
    folder = os.path.join(scratch, "csv_folder")
    os.makedirs(folder)
    for name, content in EDGE_FILES:
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(content)
    texts = csv_files.read_csv_texts(spark, folder)
    # A zero-length file holds no records; Spark's reader skips it.
    assert sorted(r.file_name for r in texts.collect()) == sorted(n for n, c in EDGE_FILES if c)
    from_files = {(r.file_name, r.record_no, tuple(r.fields)) for r in csv_files.csv_scan(texts).collect()}
    from_table = {
        (r.file_name, r.record_no, tuple(r.fields))
        for r in csv_files.csv_scan(spark.createDataFrame(EDGE_FILES, "file_name string, content string")).collect()
    }
    assert from_files == from_table
    with pytest.raises(Exception):
        csv_files.read_csv_texts(spark, os.path.join(scratch, "no_such_folder")).count()


def test_scan_has_no_shuffle(spark, sf_dir):
    plan = csv_jobs.csv_records_job(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


SQL_CASES = [
    (csv_jobs.csv_scan_job, csv_jobs.CSV_SCAN_SQL),
    (csv_jobs.csv_records_job, csv_jobs.CSV_RECORDS_SQL),
    (csv_jobs.csv_short_rows_job, csv_jobs.CSV_SHORT_ROWS_SQL),
    (csv_jobs.csv_long_rows_job, csv_jobs.CSV_LONG_ROWS_SQL),
    (csv_jobs.csv_header_audit_job, csv_jobs.CSV_HEADER_AUDIT_SQL),
    (csv_jobs.csv_file_counts_job, csv_jobs.CSV_FILE_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    from tests.helpers import rows_of_duck, rows_of_spark, same_bag

    df = job(spark, sf_dir)
    assert df.columns == [d[0] for d in duck.execute(sql).description]
    assert same_bag(rows_of_spark(df), rows_of_duck(duck, sql))


def test_size_split_reads_each_file_once(spark, scratch):
    from tidyflow.sources.csv_lines import csv_scan_lines

    folder = os.path.join(scratch, "size_split")
    os.makedirs(folder)
    # Files made up for the test: one small, one larger than the limit.
    small, large = "id,name,amount\n1,a,2\n", "id,name,amount\n" + "".join(f"{i},n{i},{i}\n" for i in range(200))
    for name, text in (("small.csv", small), ("large.csv", large)):
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    limit = len(small.encode()) + 10
    whole = {r.file_name for r in csv_files.read_csv_texts(spark, folder, max_bytes=limit).collect()}
    headers, scanned = csv_scan_lines(spark, folder, min_bytes=limit + 1)
    assert whole == {"small.csv"}
    assert {r.file_name for r in headers.collect()} == {"large.csv"}
    assert scanned.count() == 200


def test_quotes_inside_fields_read_alike_whole_and_as_lines(spark, tmp_path):
    """Texts made up for the test; a quote opens a quoted part only at the start of a field."""
    texts = {
        "a b.csv": 'id,name,amount\n2,5" pipe,6\n3,"x\ny",7\n"4,5"" ""\n"z,B,1\n',
        "p%20q+r.csv": 'id,name,amount\n1,"a",""\n\n"\n",b"",3"\n',
    }
    for name, text in texts.items():
        (tmp_path / name).write_text(text, newline="")
    want = {(n, i): r for n, t in texts.items() for i, r in enumerate(_python_records(t)[1:], 1)}
    whole = csv_files.csv_scan(csv_files.read_csv_texts(spark, str(tmp_path)))
    assert {(r.file_name, r.record_no): r.fields for r in whole.collect()} == want
    lines = csv_lines.csv_scan_lines(spark, str(tmp_path))[1]
    assert {(r.file_name, r.record_no): r.fields for r in lines.collect()} == want


# Made up for the test: quotes that never close, with and without a last line break.
OPEN_TEXTS = [
    'id,name,amount\n1,"abc,5\n2,x,6\n3,y,7\n',
    'id,name,amount\n1,"abc,5\n2,x,6\n3,y,7',
    'id,name,amount\r\n1,z,2\r\n2,"a ""b"", c\r\n\r\n3,y,7\r\n',
    'id,name,amount\n1,x,"',
    'id,name,amount\n1,x,"\n',
    'id,"name,amount\n1,x,2\n',
    'id,name,amount\n1,"two\nlines",3\n4,"d""',
]


@pytest.mark.parametrize("block_bytes", [None, 20])
def test_open_quotes_take_the_rest_of_the_file(spark, tmp_path, block_bytes):
    want = {}
    for i, text in enumerate(OPEN_TEXTS):
        (tmp_path / f"{i}.csv").write_text(text, encoding="utf-8", newline="")
        header, *records = _python_records(text)
        want |= {(f"{i}.csv", n): (header, r) for n, r in enumerate(records, 1)}
    if block_bytes:
        spark.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    try:
        _, scanned = csv_lines.csv_scan_lines(spark, str(tmp_path))
        assert {(r.file_name, r.record_no): (r.header, r.fields) for r in scanned.collect()} == want
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    texts = spark.createDataFrame([(f"{i}.csv", t) for i, t in enumerate(OPEN_TEXTS)], "file_name string, content string")
    whole = csv_files.csv_scan(texts)
    assert {(r.file_name, r.record_no): (r.header, r.fields) for r in whole.collect()} == want
