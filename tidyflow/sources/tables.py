"""Tables stored as one Parquet file or folder per table under a tables folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``.

    Parquet keeps the column types (timestamps without zone, exact decimals),
    and Catalyst pushes column pruning and filters into this scan.
    """
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def file_name() -> Column:
    """The name of the file that a row was read from; Spark gives it with ``%20`` for a space and the like."""
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
