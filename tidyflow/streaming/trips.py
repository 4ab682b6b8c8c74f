"""Streaming trip jobs: the running revenue report and the trip feed load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidyflow.operators.keys import with_dense_keys
from tidyflow.operators.tables import existing_table, table_or_empty
from tidyflow.operators.typed import TRIP_SCHEMA, typed_feed
from tidyflow.plans.trip_loading import LOADED_COLUMNS
from tidyflow.plans.trip_queries import MONEY_SUM
from tidyflow.streaming.sinks import replace_table, write_batch

TRIP_FEED_SCHEMA = (
    "pickup_datetime string, dropoff_datetime string, pickup_zone string, dropoff_zone string, "
    "passenger_count string, trip_distance string, fare_amount string, tip_amount string, "
    "total_amount string, payment_type string, feed_file string, feed_row int"
)


def _source(spark: SparkSession, folder: str, schema: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_revenue_by_zone_stream(
    spark: SparkSession,
    source_folder: str,
    result_path: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Exact revenue per pickup zone over trips arriving as Parquet files.

    The per-zone sums live in the state store (one small row per zone);
    after each batch the whole per-zone table is rewritten at
    ``result_path``.  A restart resumes the sums from the checkpoint.
    """
    trips = _source(spark, source_folder, TRIP_SCHEMA, max_files_per_trigger)
    totals = trips.groupBy("pickup_zone").agg(F.sum("total_amount").cast(MONEY_SUM).alias("revenue"))

    def write(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, result_path)

    writer = totals.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def read_revenue_by_zone(spark: SparkSession, result_path: str) -> DataFrame:
    """The latest per-zone totals, highest revenue first (nulls first), then zone."""
    return spark.read.parquet(result_path).orderBy(
        F.col("revenue").desc_nulls_first(), F.col("pickup_zone").asc_nulls_first()
    )


def _next_start(spark: SparkSession, ledger_path: str, batch_id: int) -> int:
    """The largest key handed out by batches before ``batch_id`` (0 for none)."""
    ledger = existing_table(spark, ledger_path)
    if ledger is None:
        return 0
    top = ledger.filter(F.col("batch_id") < batch_id).agg(F.max("last_key")).collect()[0][0]
    return int(top) if top is not None else 0


def start_trip_feed_stream_load(
    spark: SparkSession,
    source_folder: str,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Convert arriving export rows and append them to the trip table with unique keys.

    Keys are dense across batches: each batch numbers its rows after the
    last key of earlier batches, read from a small key ledger (one row per
    batch) beside the table.  A replayed batch sees the same ledger, so it
    rewrites the same rows with the same keys.
    """
    feed = _source(spark, source_folder, TRIP_FEED_SCHEMA, max_files_per_trigger)
    ledger_path = f"{table_path.rstrip('/')}_keys"

    def write(batch: DataFrame, batch_id: int) -> None:
        start = _next_start(spark, ledger_path, batch_id)
        keyed = with_dense_keys(typed_feed(batch), "trip_id", start)
        keyed = keyed.select(*LOADED_COLUMNS).persist()
        try:
            write_batch(keyed, table_path, batch_id)
            used = keyed.agg(F.count(F.lit(1)).alias("n")).collect()[0].n
            ledger = spark.createDataFrame([(start, start + used)], "first_key bigint, last_key bigint")
            write_batch(ledger, ledger_path, batch_id)
        finally:
            keyed.unpersist()

    writer = feed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def read_trip_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The loaded trip table without its batch column."""
    schema = f"feed_file string, feed_row int, {TRIP_SCHEMA}"
    return table_or_empty(spark, table_path, schema).select(*LOADED_COLUMNS)
