"""Record cleaning jobs against SQL on DuckDB and against Python's float()."""

from __future__ import annotations

import math

import pytest
from tidyflow.functions.numbers import is_number, number_value
from tidyflow.operators import cleaning


# Odd amount texts, made up for the test.  Python's float() is the yardstick
# for ASCII input; non-ASCII digits and the suffixed forms Java would accept
# are refused on purpose.
AMOUNTS = [
    "12.5", " 7 ", "-3", "+.5", "5.", "1e3", "1E-2", "nan", "-nan", "NaN", "inf", "-Infinity",
    "+inf", "1e999", "-1e999", "1_000", "1_0.0_1", "", "abc", "1,000", "$5", "1__0", "_1", "1_",
    "1d", "1.5f", "0x1p3", " 7", "7　", "\t8\n", "e5", ".", "+", "1e", "1e+", "--1",
    "７", "٧", "0", "-0", "00012", "1.2.3", "inf inity", "infinity", "INFINITY", " ",
]


def _python_number(text):
    if any(ch.isdigit() and not ch.isascii() for ch in text):
        return False, None
    if any(ch.isalpha() and ch.lower() in "dfxp" for ch in text.strip()) and text.strip().lower() not in (
        "inf", "+inf", "-inf", "infinity", "+infinity", "-infinity"
    ):
        try:
            float(text)
        except ValueError:
            return False, None
        return False, None
    try:
        return True, float(text)
    except ValueError:
        return False, None


def test_amount_grammar_matches_python(spark):
    df = spark.createDataFrame([(a,) for a in AMOUNTS], "a string")
    got = df.select("a", is_number(df.a).alias("ok"), number_value(df.a).alias("v")).collect()
    for row in got:
        ok, value = _python_number(row.a)
        assert row.ok == ok, row.a
        if ok:
            assert (math.isnan(value) and math.isnan(row.v)) or value == row.v, row.a


def test_status_rules(spark):
    # Records made up for the test.
    rows = [
        ("1", "Ann", "12.5"), ("2", "", "5"), ("3", " ", "5"), ("4", "NULL", "5"), ("5", None, "abc"),
        ("6", "Bo", None), ("7", "Bo", "abc"), ("8", "Bo", "1_000"), ("9", "", None), ("10", "Bo", ""),
    ]
    df = spark.createDataFrame(rows, "id string, name string, amount string")
    got = {x.id: (x.status, x.amount_value) for x in cleaning.classify(df).collect()}
    assert got == {
        "1": ("kept", 12.5), "2": ("missing_name", None), "3": ("kept", 5.0), "4": ("kept", 5.0),
        "5": ("missing_name", None), "6": ("short_row", None), "7": ("invalid_amount", None),
        "8": ("kept", 1000.0), "9": ("missing_name", None), "10": ("invalid_amount", None),
    }
