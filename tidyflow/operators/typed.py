"""Converting exported trip text rows to the typed trip columns.

Rules: an empty field is null; numeric and time fields ignore the spaces
around them; times are ``yyyy-MM-dd HH:mm:ss`` with an optional fraction of
one to six digits, read without zone; counts are integers; distances are
the nearest double; money is ``decimal(10,2)`` rounded half away from zero.
Text columns stay exactly as exported (an empty one is null).

A non-empty field that does not convert raises an error (``raise_error``)
instead of turning into a null, whatever the session's ANSI setting, so a
load either converts every value or writes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
DOUBLE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

TIME_COLUMNS = ["pickup_datetime", "dropoff_datetime"]
TEXT_COLUMNS = ["pickup_zone", "dropoff_zone", "payment_type"]
MONEY_COLUMNS = ["fare_amount", "tip_amount", "total_amount"]

TRIP_TYPES = {
    "trip_id": "bigint",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "pickup_zone": "string",
    "dropoff_zone": "string",
    "passenger_count": "int",
    "trip_distance": "double",
    "fare_amount": "decimal(10,2)",
    "tip_amount": "decimal(10,2)",
    "total_amount": "decimal(10,2)",
    "payment_type": "string",
}

TRIP_SCHEMA = ", ".join(f"{c} {t}" for c, t in TRIP_TYPES.items())


def _strict(text: Column, pattern: str, value_of, target: str, name: str) -> Column:
    trimmed = F.trim(text)
    value = value_of(trimmed)
    bad = ~trimmed.rlike(pattern) | value.isNull()
    message = F.concat(F.lit(f"cannot convert {name} value "), F.to_json(F.array(text)))
    return (
        F.when(text.isNull() | (trimmed == F.lit("")), F.lit(None).cast(target))
        .when(bad, F.raise_error(message).cast(target))
        .otherwise(value)
    )


def to_time(text: Column, name: str) -> Column:
    return _strict(text, TIME_PATTERN, lambda t: t.try_cast("timestamp_ntz"), "timestamp_ntz", name)


def to_int(text: Column, name: str) -> Column:
    return _strict(text, INTEGER_PATTERN, lambda t: t.try_cast("int"), "int", name)


def to_double(text: Column, name: str) -> Column:
    return _strict(text, DOUBLE_PATTERN, lambda t: t.try_cast("double"), "double", name)


def to_money(text: Column, name: str) -> Column:
    """decimal(10,2), rounded half away from zero (22.825 -> 22.83, -78.275 -> -78.28)."""
    return _strict(
        text,
        DECIMAL_PATTERN,
        lambda t: t.try_cast("decimal(10,2)"),
        "decimal(10,2)",
        name,
    )


def typed_trip_values(feed: DataFrame) -> list[Column]:
    """The ten converted trip value columns, in table order, from text columns."""
    out = []
    for c in TRIP_TYPES:
        if c == "trip_id":
            continue
        src = F.col(c)
        if c in TIME_COLUMNS:
            out.append(to_time(src, c).alias(c))
        elif c in MONEY_COLUMNS:
            out.append(to_money(src, c).alias(c))
        elif c == "passenger_count":
            out.append(to_int(src, c).alias(c))
        elif c == "trip_distance":
            out.append(to_double(src, c).alias(c))
        else:
            out.append(F.nullif(src, F.lit("")).alias(c))
    return out


def typed_feed(feed: DataFrame) -> DataFrame:
    """feed_file, feed_row and the ten typed trip value columns."""
    return feed.select("feed_file", "feed_row", *typed_trip_values(feed))
