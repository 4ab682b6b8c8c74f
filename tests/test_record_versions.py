"""Record history and similar names against SQL on DuckDB, and on small made-up records."""

from __future__ import annotations

import string
import time
from collections import Counter


from tests.helpers import rows_of_duck, rows_of_spark, same_bag
from tidyflow.plans import party_names, record_history
from tidyflow.sources.tables import read_table

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
RAW = "id string, name string, amount string, note string, source_file string, row_no int"


def test_history_matches_sql(spark, sf_dir, duck):
    got = rows_of_spark(record_history.record_history_job(spark, sf_dir))
    assert got and same_bag(got, rows_of_duck(duck, record_history.RECORD_HISTORY_SQL))


def test_history_moves_each_record_once(spark, sf_dir, tmp_path):
    record_history.add_records(spark, read_table(spark, sf_dir, "raw_records"), str(tmp_path / "store"))
    records = spark.read.parquet(str(tmp_path / "store"))
    by_id = record_history.record_history(records)
    by_file = record_history.record_history(records, many_records=0)
    assert same_bag(rows_of_spark(by_id), rows_of_spark(by_file))
    plan = record_history._versions(record_history._starts(records))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def one_error(a, b):
    """Whether what is left without the common start and end is one error."""
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    while a and b and a[-1] == b[-1]:
        a, b = a[:-1], b[:-1]
    return max(len(a), len(b)) == 1 or (len(a) == 2 and a == b[::-1])


def test_similar_names_match_comparing_all_pairs(spark, tiny_dir):
    records = read_table(spark, tiny_dir, "raw_records")
    plain = Counter(" ".join(r.name.split()).translate(LOWER) for r in records.collect() if r.name and r.name.strip())
    names = sorted(plain)
    want = {(a, b, plain[a], plain[b]) for i, a in enumerate(names) for b in names[i + 1 :] if abs(len(a) - len(b)) < 2 and one_error(a, b)}
    got = [tuple(r) for r in party_names.similar_party_names_job(spark, tiny_dir).collect()]
    assert want and set(got) == want and len(got) == len(want)


def test_one_error_of_each_kind(spark):
    names = ["ab", "ba", "a", "b", "abc", "axc", "acb", "Ab ", " ", "", None, "é", "日本", "本日", "x" * 3000, "x" * 2999 + "y", "xaby", "xbya"]
    found = party_names.similar_names(spark.createDataFrame([(n,) for n in names], "name string")).collect()
    want = {("a", "ab"), ("a", "b"), ("a", "ba"), ("ab", "b"), ("b", "ba"), ("ab", "ba"), ("ab", "abc"), ("ab", "acb"), ("abc", "axc"),
            ("abc", "acb"), ("a", "é"), ("b", "é"), ("日本", "本日"), ("x" * 3000, "x" * 2999 + "y")}
    assert {(r.name_a, r.name_b) for r in found} == want and len(found) == len(want)
    assert {(r.records_a, r.records_b) for r in found if r.name_a == "ab"} == {(2, 1)}


def test_a_long_name_is_not_compared_with_itself(spark):
    """Each text shorter by a character leads a name back to itself; comparing it every time takes minutes."""
    name = " ".join(f"n{i}" for i in range(1500))
    start = time.monotonic()
    found = party_names.similar_names(spark.createDataFrame([(name,), ("ab",), ("b",), (" ",)], "name string")).collect()
    assert [tuple(r) for r in found] == [("ab", "b", 1, 1)] and time.monotonic() - start < 30


def test_a_late_file_splits_a_version(spark, tmp_path):
    def batch(*rows):
        return spark.createDataFrame(list(rows), RAW)

    first = batch(("1", "A", "5", None, "f1", 1), ("1", "A", "5.0", None, "f1", 2), ("1", "A", "5", None, "f3", 1), ("1", "", "5", None, "f3", 2))
    late = batch(("1", "A", "nan", None, "f2", 1), ("1", "A", "NaN", None, "f2", 7))
    paths = [str(tmp_path / str(i)) for i in range(3)]
    record_history.add_records(spark, first, paths[0])
    versions = record_history.record_history(spark.read.parquet(paths[0])).collect()
    assert [(v.version, v.source_file, v.until_file) for v in versions] == [(1, "f1", None)]
    record_history.add_records(spark, late, paths[1], paths[0])
    record_history.add_records(spark, late, paths[2], paths[1])
    for path in paths[1:]:
        versions = record_history.record_history(spark.read.parquet(path)).orderBy("version").collect()
        assert [(v.version, v.source_file, v.row_no, v.until_file, v.until_row) for v in versions] == [
            (1, "f1", 1, "f2", 1), (2, "f2", 1, "f3", 1), (3, "f3", 1, None, None)]
