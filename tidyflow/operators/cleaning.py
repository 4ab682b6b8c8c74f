"""The record cleaning rules and the reports built on them.

A record is kept when its name is present and non-empty and its amount text
is a valid number (see :mod:`tidyflow.functions.numbers`).  The first rule a
record fails is its status:

* ``missing_name`` - name is null or '' (no trimming: ' ' and 'NULL' count
  as names);
* ``short_row`` - name present but the record ended before the amount
  field (amount is null);
* ``invalid_amount`` - the amount text is not a number;
* ``kept`` - otherwise; the amount becomes a double.

Classification is one projection, so every job here runs as narrow stages
on the scan; the count reports add one partial-then-final aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyflow.functions.numbers import NUMBER_PATTERN, is_number, strip_unicode_space, value_of_valid

KEPT = "kept"
MISSING_NAME = "missing_name"
SHORT_ROW = "short_row"
INVALID_AMOUNT = "invalid_amount"
REASONS = [MISSING_NAME, SHORT_ROW, INVALID_AMOUNT]

RECORD_COLUMNS = ["id", "name", "amount", "note", "source_file", "row_no"]


def has_name(name: Column) -> Column:
    """The name rule: present and not the empty string."""
    return name.isNotNull() & (name != F.lit(""))


def record_status(name: Column, amount: Column) -> Column:
    """The status of a record by the cleaning rules, first failed rule wins."""
    return (
        F.when(~has_name(name), F.lit(MISSING_NAME))
        .when(amount.isNull(), F.lit(SHORT_ROW))
        .when(~is_number(amount), F.lit(INVALID_AMOUNT))
        .otherwise(F.lit(KEPT))
    )


def classify(records: DataFrame, name: str = "name", amount: str = "amount") -> DataFrame:
    """Add ``status`` and ``amount_value`` (the double for kept rows, else null).

    The stripped amount text is computed once and shared by the grammar test
    and the conversion.
    """
    stripped = F.col("__amount_stripped")
    status = (
        F.when(~has_name(F.col(name)), F.lit(MISSING_NAME))
        .when(F.col(amount).isNull(), F.lit(SHORT_ROW))
        .when(~stripped.rlike(NUMBER_PATTERN), F.lit(INVALID_AMOUNT))
        .otherwise(F.lit(KEPT))
    )
    return (
        records.withColumn("__amount_stripped", strip_unicode_space(F.col(amount)))
        .withColumn("status", status)
        .withColumn("amount_value", F.when(F.col("status") == KEPT, value_of_valid(stripped)))
        .drop("__amount_stripped")
    )


def clean_records(raw: DataFrame) -> DataFrame:
    """Every raw record with its status; kept amounts converted to double."""
    return classify(raw).select(
        "source_file",
        "row_no",
        "id",
        "name",
        F.col("amount_value").alias("amount"),
        "note",
        "status",
    )


def require_field(records: DataFrame, field: str = "name") -> DataFrame:
    """Records whose ``field`` is neither null nor '' (exact test, no trimming)."""
    return records.filter(has_name(F.col(field)))


def parse_numeric(records: DataFrame, field: str = "amount") -> DataFrame:
    """Records whose ``field`` is a valid number, with its double value."""
    stripped = F.col("__stripped")
    return (
        records.withColumn("__stripped", strip_unicode_space(F.col(field)))
        .filter(stripped.rlike(NUMBER_PATTERN))
        .withColumn(f"{field}_value", value_of_valid(stripped))
        .drop("__stripped")
    )


def kept_records(raw: DataFrame) -> DataFrame:
    """Kept records with the amount as a double and other columns unchanged."""
    return (
        classify(raw)
        .filter(F.col("status") == KEPT)
        .select("id", "name", F.col("amount_value").alias("amount"), "note", "source_file", "row_no")
    )


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Rejected records, unconverted, with the first rule each one failed."""
    return (
        classify(raw)
        .filter(F.col("status") != KEPT)
        .select("source_file", "row_no", "id", "name", "amount", "note", F.col("status").alias("reject_reason"))
    )


def _count_status(status: str) -> Column:
    return F.count_if(F.col("status") == status).cast("bigint")


def run_counts(raw: DataFrame) -> DataFrame:
    """One row: records seen, kept and rejected."""
    return (
        classify(raw)
        .agg(F.count(F.lit(1)).alias("records_seen"), _count_status(KEPT).alias("records_kept"))
        .withColumn("records_rejected", F.col("records_seen") - F.col("records_kept"))
    )


def run_counts_by_file(raw: DataFrame) -> DataFrame:
    """Per source file: records seen, kept, and rejected for each reason."""
    return classify(raw).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("seen"),
        _count_status(KEPT).alias("kept"),
        *[_count_status(r).alias(r) for r in REASONS],
    )


def reject_reason_counts(raw: DataFrame) -> DataFrame:
    """Rejected records per reason (reasons that occur)."""
    return (
        classify(raw)
        .filter(F.col("status") != KEPT)
        .groupBy(F.col("status").alias("reason"))
        .agg(F.count(F.lit(1)).alias("records"))
    )


def amount_by_name(raw: DataFrame) -> DataFrame:
    """Kept records and the IEEE sum of their amounts per exact name.

    The partial aggregate on each task collapses a hot name (say one that
    holds a third of all rows) before the shuffle, so the skew never reaches
    a single reducer.
    """
    return (
        kept_records(raw)
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("records"), F.sum("amount").alias("total_amount"))
    )
