"""Streaming record cleaning: over raw records, and over CSV files arriving in a folder."""

from __future__ import annotations

import re

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidyflow.operators.cleaning import KEPT, classify
from tidyflow.operators.tables import table_or_empty
from tidyflow.plans.records_etl import (
    FAILED,
    WHOLE_FILE_BYTES,
    classify_folder,
    failed_output,
    kept_output,
    rejected_output,
)
from tidyflow.streaming.sinks import read_batches, replace_table, write_batch

RAW_RECORDS_SCHEMA = (
    "id string, name string, amount string, note string, surplus array<string>, "
    "source_file string, row_no int"
)

# What the readers need of the outputs; a stream may have written no file of one kind yet.
RAW_KEPT = "source_file string, row_no int, id string, name string, amount double, note string"
RAW_REJECTED = "source_file string, row_no int, id string, name string, amount string, note string, reject_reason string"
FILE_KEPT = RAW_KEPT.replace("source_file", "file_name").replace("row_no", "record_no")
FILE_REJECTED = RAW_REJECTED.replace("source_file", "file_name").replace("row_no", "record_no")


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def raw_record_stream(
    spark: SparkSession, source_folder: str, max_files_per_trigger: int | None = None, schema: str = RAW_RECORDS_SCHEMA
) -> DataFrame:
    """Raw records from Parquet files arriving in ``source_folder``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_folder)


def start_clean_records_stream(
    spark: SparkSession,
    source_folder: str,
    output_folder: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Classify arriving raw records; append kept rows and rejected rows to two tables.

    Outputs: ``<output>/kept`` (amount as double) and ``<output>/rejected``
    (amount as text, with ``reject_reason``), each partitioned by batch id.
    """
    classified = classify(raw_record_stream(spark, source_folder, max_files_per_trigger))
    out = output_folder.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            kept = batch.filter(F.col("status") == KEPT).select(
                "source_file", "row_no", "id", "name", F.col("amount_value").alias("amount"), "note"
            )
            rejected = batch.filter(F.col("status") != KEPT).select(
                "source_file", "row_no", "id", "name", "amount", "note", F.col("status").alias("reject_reason")
            )
            write_batch(kept, f"{out}/kept", batch_id)
            write_batch(rejected, f"{out}/rejected", batch_id)
        finally:
            batch.unpersist()

    writer = classified.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def _escaped(path: str) -> str:
    """The path with the characters that Spark would read as a pattern escaped."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def read_clean_records(spark: SparkSession, output_folder: str) -> DataFrame:
    """The stream's kept and rejected outputs as one table, in clean_records' shape."""
    out = output_folder.rstrip("/")
    kept = spark.read.schema(RAW_KEPT).parquet(f"{out}/kept").select(
        "source_file", "row_no", "id", "name", "amount", "note", F.lit(KEPT).alias("status")
    )
    rejected = spark.read.schema(RAW_REJECTED).parquet(f"{out}/rejected").select(
        "source_file", "row_no", "id", "name", F.lit(None).cast("double").alias("amount"), "note",
        F.col("reject_reason").alias("status"),
    )
    return kept.unionByName(rejected)


def start_run_counts_stream(
    spark: SparkSession,
    source_folder: str,
    counts_path: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running counts of records seen and kept, kept in the state store.

    After each batch the one-row total is rewritten at ``counts_path``; the
    totals only grow, and a restart resumes them from the checkpoint.
    """
    classified = classify(raw_record_stream(spark, source_folder, max_files_per_trigger))
    totals = classified.agg(
        F.count(F.lit(1)).alias("records_seen"),
        F.count_if(F.col("status") == KEPT).cast("bigint").alias("records_kept"),
    ).withColumn("records_rejected", F.col("records_seen") - F.col("records_kept"))

    def write(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, counts_path)

    writer = (
        totals.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, interval).start()


def start_records_etl_stream(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = 1000,
    whole_file_bytes: int | None = WHOLE_FILE_BYTES,
) -> StreamingQuery:
    """The cleaning job over CSV files as they arrive in ``input_folder``.

    The stream only lists new files (a ``binaryFile`` source with the
    content column pruned, so nothing is read there); each micro-batch then
    reads its own files as the batch job does (:func:`classify_folder`:
    small files whole, large files as lines over many tasks).  Every file is
    handled whole within one micro-batch; the batch's file list is bounded
    by ``max_files_per_trigger``.

    Per batch the job appends kept records, rejected records, failed files
    and a ledger row of the batch's counts; running totals are the sums of
    the ledger (:func:`read_etl_stream_counts`).
    """
    if not input_folder:
        raise ValueError("records_etl_stream needs an input folder")
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    out = output_folder.rstrip("/")
    files = (
        reader.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .load(input_folder)
        .select("path", "length")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.collect()
        if not arrived:
            return
        paths, largest = [_escaped(r.path) for r in arrived], max(r.length for r in arrived)
        cache: list[DataFrame] = []
        classified = classify_folder(spark, paths, whole_file_bytes, cache, largest).persist(StorageLevel.MEMORY_AND_DISK)
        cache.append(classified)
        try:
            write_batch(kept_output(classified), f"{out}/kept", batch_id)
            write_batch(rejected_output(classified), f"{out}/rejected", batch_id)
            write_batch(failed_output(classified), f"{out}/failed_files", batch_id)
            ledger = classified.agg(
                F.count_if(F.col("status") != FAILED).cast("bigint").alias("records_seen"),
                F.count_if(F.col("status") == KEPT).cast("bigint").alias("records_kept"),
            )
            write_batch(ledger, f"{out}/counts", batch_id)
        finally:
            for df in cache:
                df.unpersist()

    writer = files.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def read_etl_stream_records(spark: SparkSession, output_folder: str) -> DataFrame:
    """Kept and rejected records written so far, in records_etl's shape."""
    out = output_folder.rstrip("/")
    kept = table_or_empty(spark, f"{out}/kept", FILE_KEPT).select(
        "file_name", "record_no", "id", "name", "amount", "note", F.lit(KEPT).alias("status")
    )
    rejected = table_or_empty(spark, f"{out}/rejected", FILE_REJECTED).select(
        "file_name", "record_no", "id", "name", F.lit(None).cast("double").alias("amount"), "note",
        F.col("reject_reason").alias("status"),
    )
    return kept.unionByName(rejected)


def read_etl_stream_counts(spark: SparkSession, output_folder: str) -> DataFrame:
    """Running totals of records seen and kept over all processed batches."""
    ledger = read_batches(spark, f"{output_folder.rstrip('/')}/counts")
    return ledger.agg(
        F.coalesce(F.sum("records_seen"), F.lit(0)).cast("bigint").alias("records_seen"),
        F.coalesce(F.sum("records_kept"), F.lit(0)).cast("bigint").alias("records_kept"),
    )
