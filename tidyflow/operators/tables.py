"""Typed tables stored as Parquet folders: create, append by name, next key."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Conditions of a path that does not exist, and of a folder without data files.
NO_TABLE = {"PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"}


def existing_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None when nothing has been written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in NO_TABLE:
            return None
        raise


def table_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``; one without rows, of the given schema, when no row has been written there."""
    table = existing_table(spark, path)
    return spark.createDataFrame([], schema) if table is None else table


def largest_key(table: DataFrame | None, key: str) -> int:
    """The largest value of ``key`` in a table, 0 for no table or no rows."""
    if table is None:
        return 0
    top = table.agg(F.max(key).alias("m")).collect()[0].m
    return int(top) if top is not None else 0


def append_by_name(rows: DataFrame, path: str, table: DataFrame | None) -> None:
    """Append ``rows`` to the table at ``path``, matching columns by name.

    When the table does not exist yet, this write creates it; because the
    write either commits as a whole or not at all, a failed conversion
    leaves no table and no partial rows behind.
    """
    if table is not None:
        missing = [c for c in table.columns if c not in rows.columns]
        extra = [c for c in rows.columns if c not in table.columns]
        if missing or extra:
            raise ValueError(f"columns differ from the table: missing {missing}, extra {extra}")
        rows = rows.select(*[F.col(c).cast(f.dataType) for c, f in zip(table.columns, table.schema.fields)])
    rows.write.mode("append").parquet(path)
