"""The cleaning job for trip exports: load the valid rows, set the others aside with a reason.

Every field loses the Unicode white space around it, and an empty one is null.
Times are ``yyyy-MM-dd HH:mm:ss`` with up to six fraction digits, numbers plain
ASCII digits with an optional sign and point.  Zones and payment types take the
spelling of the listed value that they equal when the case of A to Z and the
kind and length of white space are ignored.  The first of these that applies is
a row's status:

* ``invalid_value`` - a time or number breaks its form or does not fit its column;
* ``unknown_code`` - a zone or payment type equals no listed value;
* ``loaded`` - otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyflow.functions.numbers import UNICODE_SPACE_CLASS, strip_unicode_space
from tidyflow.operators.keys import with_dense_keys
from tidyflow.operators.tables import append_by_name, existing_table, largest_key
from tidyflow.operators.typed import TIME_PATTERN, TRIP_TYPES
from tidyflow.session import scratch_path
from tidyflow.sources.tables import read_table

LOADED, INVALID_VALUE, UNKNOWN_CODE = "loaded", "invalid_value", "unknown_code"
CODE_LISTS = {"pickup_zone": "zones", "dropoff_zone": "zones", "payment_type": "payments"}
VALUE_COLUMNS = [c for c in TRIP_TYPES if c != "trip_id"]
WHOLE_PATTERN = r"^[+-]?[0-9]+\z"
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


@dataclass(frozen=True)
class FeedRun:
    """What one run saw and loaded; the rest is in the quarantine."""

    rows_seen: int
    rows_loaded: int


def code_key(text: Column) -> Column:
    """What two spellings of a code have in common."""
    spaced = F.regexp_replace(text, UNICODE_SPACE_CLASS + "+", " ")
    return F.translate(spaced, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _converted(column: str, field: Column) -> Column:
    """The typed value of a time or number, null where the text is not one that fits."""
    target = TRIP_TYPES[column]
    pattern = {"timestamp_ntz": TIME_PATTERN, "int": WHOLE_PATTERN}.get(target, NUMBER_PATTERN)
    value = field.try_cast(target)
    fits = field.rlike(pattern)
    if target == "double":
        fits = fits & (F.abs(value) < F.lit(float("inf")))
    return F.when(fits, value)


def classify_feed(feed: DataFrame, codes: DataFrame) -> DataFrame:
    """The feed's rows as they are, with their ``status`` and their typed values in struct ``trip``."""
    fields = F.struct(*[F.nullif(strip_unicode_space(F.col(c)), F.lit("")).alias(c) for c in VALUE_COLUMNS])
    rows = feed.select(F.struct(*feed.columns).alias("sent"), fields.alias("field"))
    for column, list_name in CODE_LISTS.items():
        listed = (
            codes.filter(F.col("list_name") == list_name)
            .groupBy(code_key(F.col("value")).alias(f"{column}_key"))
            .agg(F.min_by("value", "pos").alias(column))
        )
        rows = rows.join(listed, code_key(F.col(f"field.{column}")) == F.col(f"{column}_key"), "left")
    values = {c: F.col(c) if c in CODE_LISTS else _converted(c, F.col(f"field.{c}")) for c in VALUE_COLUMNS}
    rows = rows.select("sent", "field", F.struct(*[v.alias(c) for c, v in values.items()]).alias("trip"))

    def lost(columns) -> Column:
        return reduce(
            lambda a, b: a | b, [F.col(f"field.{c}").isNotNull() & F.col(f"trip.{c}").isNull() for c in columns]
        )

    status = (
        F.when(lost([c for c in VALUE_COLUMNS if c not in CODE_LISTS]), INVALID_VALUE)
        .when(lost(CODE_LISTS), UNKNOWN_CODE)
        .otherwise(LOADED)
    )
    return rows.select("sent.*", status.alias("status"), "trip")


def run_trip_feed_etl(
    spark: SparkSession, feed: DataFrame, codes: DataFrame, table_path: str, quarantine_path: str
) -> FeedRun:
    """Append the feed's valid rows to the trip table and the others to the quarantine.

    The trip table is created if absent; new trips are numbered after its
    largest ``trip_id`` and keep ``feed_file`` and ``feed_row``.  The quarantine
    holds the feed's own columns, text unchanged, and the ``reason``.
    """
    rows = classify_feed(feed, codes)
    table = existing_table(spark, table_path)
    valid = rows.filter(F.col("status") == LOADED).select("feed_file", "feed_row", "trip.*")
    loaded = with_dense_keys(valid, "trip_id", largest_key(table, "trip_id"))
    others = rows.filter(F.col("status") != LOADED).select(*feed.columns, F.col("status").alias("reason"))
    n_loaded, n_others = loaded.count(), others.count()
    others.write.mode("append").parquet(quarantine_path)
    append_by_name(loaded.select("feed_file", "feed_row", *TRIP_TYPES), table_path, table)
    return FeedRun(n_loaded + n_others, n_loaded)


def trip_feed_etl_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row with its status, and the trip it became, after loading into a new table."""
    table_path, quarantine_path = scratch_path(spark, "clean-trips"), scratch_path(spark, "trip-quarantine")
    feed, codes = read_table(spark, tables_dir, "trip_feed"), read_table(spark, tables_dir, "code_lists")
    run_trip_feed_etl(spark, feed, codes, table_path, quarantine_path)
    loaded = spark.read.parquet(table_path)
    others = spark.read.parquet(quarantine_path)
    return loaded.select("feed_file", "feed_row", F.lit(LOADED).alias("status"), *TRIP_TYPES).unionByName(
        others.select(
            *["feed_file", "feed_row", F.col("reason").alias("status")],
            *[F.lit(None).cast(kind).alias(c) for c, kind in TRIP_TYPES.items()],
        )
    )
