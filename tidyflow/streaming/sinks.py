"""Idempotent micro-batch writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyflow.operators.tables import existing_table


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``batch_id=<id>`` in the table at ``path``.

    Only that batch's partition is replaced, so a replay of the batch is
    idempotent and other batches are untouched.
    """
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """All batches written to ``path`` (with the ``batch_id`` column), or None."""
    return existing_table(spark, path)


def replace_table(df: DataFrame, path: str) -> None:
    """Rewrite a small result table (an aggregate's complete output)."""
    df.write.mode("overwrite").parquet(path)
