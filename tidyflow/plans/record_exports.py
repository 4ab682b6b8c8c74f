"""Delivering cleaned records: typed tables, CSV exports and CSV round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyflow.operators.cleaning import classify, kept_records
from tidyflow.session import scratch_path
from tidyflow.sources.csv_files import csv_records, read_csv_texts
from tidyflow.sources.csv_io import read_csv, write_csv
from tidyflow.sources.tables import read_table

KEPT_SCHEMA = "id string, name string, amount double, note string, source_file string, row_no int"
KEPT_TEXT_SCHEMA = "id string, name string, amount string, note string, source_file string, row_no string"


def write_records(records: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet") -> None:
    """Write records as a table at ``path``: Parquet by default, CSV on request.

    ``mode`` is ``overwrite`` (a rerun replaces the table) or ``append``.
    """
    if fmt == "csv":
        write_csv(records, path, mode)
    elif fmt == "parquet":
        records.write.mode(mode).parquet(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")


def read_records(spark: SparkSession, path: str, fmt: str = "parquet", schema: str = KEPT_SCHEMA) -> DataFrame:
    if fmt == "csv":
        return read_csv(spark, path, schema)
    return spark.read.parquet(path)


def load_records(raw: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet") -> None:
    """Write the records the cleaning rules keep, amount as double, to ``path``."""
    write_records(kept_records(raw), path, mode, fmt)


def load_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept raw records written to a new table, then read back."""
    path = scratch_path(spark, "kept-records")
    load_records(read_table(spark, tables_dir, "raw_records"), path)
    return read_records(spark, path)


def write_records_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept raw records exported as headered CSV, then read back as text."""
    folder = scratch_path(spark, "kept-records-csv")
    write_csv(kept_records(read_table(spark, tables_dir, "raw_records")), folder)
    return read_csv(spark, folder, KEPT_TEXT_SCHEMA)


def csv_round_trip_clean(spark: SparkSession, records: DataFrame, folder: str) -> DataFrame:
    """Write text records (id, name, amount, note) as CSV, read them back, clean them.

    The files are read back with this library's own CSV reader, so each part
    file's header decides which field is which, exactly as for delivered
    files.  Returns id, name, amount (double for kept rows) and status.
    """
    write_csv(records.select("id", "name", "amount", "note"), folder)
    back = csv_records(read_csv_texts(spark, folder))
    return classify(back).select("id", "name", F.col("amount_value").alias("amount"), "status")
