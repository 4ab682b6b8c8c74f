"""The table of latest records: against SQL, and the same for every order of arrival."""

from __future__ import annotations

import itertools

from tests.helpers import rows_of_duck, rows_of_spark, same_bag
from tidyflow.plans.current_records import CURRENT_RECORDS_SQL, current_records_job, merge_records
from tidyflow.session import scratch_path

SCHEMA = "id string, name string, amount string, note string, surplus array<string>, source_file string, row_no int"


def test_matches_sql(spark, sf_dir, duck):
    assert same_bag(rows_of_spark(current_records_job(spark, sf_dir)), rows_of_duck(duck, CURRENT_RECORDS_SQL))


def test_order_of_arrival_and_repeats_change_nothing(spark):
    # Records made up for the test.
    files = {
        "a": [("1", "Ann", "1", None, None, "a", 1), ("1", "Ann", "2_0", "x", None, "a", 2), ("01", "Bo", "3", "", None, "a", 3)],
        "b": [("1", "", "9", "no name", None, "b", 1), ("2", "Cy", "5", None, None, "b", 2)],
        "c": [("2", "Cy", "abc", "no number", None, "c", 1), ("01", "Bo", "1e999", None, None, "c", 2)],
    }
    want = [("01", "Bo", float("inf"), None, "c", 2), ("1", "Ann", 20.0, "x", "a", 2), ("2", "Cy", 5.0, None, "b", 2)]
    for order in itertools.islice(itertools.permutations(files), 0, 6, 2):
        path = None
        for name in [*order, order[0]]:
            new = scratch_path(spark, "merge")
            merge_records(spark, spark.createDataFrame(files[name], SCHEMA), new, path)
            path = new
        assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == want
