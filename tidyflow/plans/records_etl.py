"""The record cleaning job end to end: CSV files in, kept and rejected records out.

Steps, all on Spark:

1. read every CSV file of the input folder;
2. split each file into its header and records, and check the file: a
   header that repeats a name fails the file, and so does a file without
   an ``amount`` column in which any record has a non-empty name;
3. pick ``id``, ``name``, ``amount`` and ``note`` by exact header name and
   classify every record of the other files (``kept``, ``missing_name``,
   ``short_row``, ``invalid_amount``);
4. write the kept records (amount as double), the rejected records
   (unconverted, with their reason), the failed files with their cause and
   the run counts, each replacing the previous run's output.

Files up to 64 MiB are read whole, which makes steps 1-3 one narrow stage
with no shuffle; larger files are read as lines by Spark's splittable text
reader, so a single huge file is read by many tasks
(:mod:`tidyflow.sources.csv_lines`).  The classified rows are persisted once so the four
outputs do not parse the files again; lost blocks are recomputed from the
lineage.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyflow.functions.csvtext import split_fields
from tidyflow.operators.cleaning import KEPT, REASONS, SHORT_ROW, classify
from tidyflow.sources.csv_files import (
    RECORD_FIELDS,
    csv_files,
    field_by_name,
    has_duplicate_names,
    read_csv_texts,
    surplus_fields,
)
from tidyflow.sources.csv_io import read_csv, write_csv
from tidyflow.sources.csv_lines import csv_scan_lines

log = logging.getLogger(__name__)

FAILED = "failed"
DUPLICATE_HEADER = "duplicate_header"
NAMES_WITHOUT_AMOUNT = "no_amount_column"

class ShortRowError(RuntimeError):
    """Raised when the job is asked to stop at a record that ends before its amount."""


@dataclass
class EtlRun:
    """What one run wrote and counted."""

    output_folder: str
    records_seen: int
    records_kept: int
    failed_files: int

    @property
    def kept_path(self) -> str:
        return f"{self.output_folder}/kept"

    @property
    def rejected_path(self) -> str:
        return f"{self.output_folder}/rejected"

    @property
    def failed_path(self) -> str:
        return f"{self.output_folder}/failed_files"

    @property
    def counts_path(self) -> str:
        return f"{self.output_folder}/counts"


def file_failure(header, records) -> F.Column:
    """Why a file fails as a whole, or null when its records can be classified."""
    names_present = F.exists(
        records,
        lambda r: F.coalesce(field_by_name(header, split_fields(r), "name") != F.lit(""), F.lit(False)),
    )
    return (
        F.when(header.isNull(), F.lit(None).cast("string"))
        .when(has_duplicate_names(header), F.lit(DUPLICATE_HEADER))
        .when(~F.array_contains(header, F.lit("amount")) & names_present, F.lit(NAMES_WITHOUT_AMOUNT))
    )


def extra_columns(header, fields) -> F.Column:
    """map<string,string> of the header columns other than the four record fields."""
    pairs = F.arrays_zip(header.alias("h"), fields.alias("v"))
    others = F.filter(pairs, lambda p: p["h"].isNotNull() & ~p["h"].isin(*RECORD_FIELDS))
    return F.map_from_entries(F.transform(others, lambda p: F.struct(p["h"], p["v"])))


def classify_files(texts: DataFrame) -> DataFrame:
    """One row per record of each accepted file, one row per failed file.

    Columns: file_name, record_no, id, name, amount (text), note, extra,
    surplus, status, amount_value, cause.  A failed file's row has a null
    record_no, status ``failed`` and its ``cause``.
    """
    files = csv_files(texts).withColumn("cause", file_failure(F.col("header"), F.col("records")))
    exploded = files.select(
        "file_name",
        "header",
        "cause",
        F.posexplode(
            F.when(F.col("cause").isNull(), F.col("records")).otherwise(F.array(F.lit(None).cast("string")))
        ).alias("__pos", "__record"),
    )
    fields = split_fields(F.col("__record"))
    rows = exploded.select(
        "file_name",
        F.when(F.col("cause").isNull(), F.col("__pos") + 1).cast("int").alias("record_no"),
        "cause",
        "header",
        fields.alias("__fields"),
    )
    h, f = F.col("header"), F.col("__fields")
    picked = rows.select(
        "file_name",
        "record_no",
        *[field_by_name(h, f, c).alias(c) for c in RECORD_FIELDS],
        extra_columns(h, f).alias("extra"),
        surplus_fields(h, f).alias("surplus"),
        "cause",
    )
    classified = classify(picked)
    return classified.withColumn(
        "status", F.when(F.col("cause").isNotNull(), F.lit(FAILED)).otherwise(F.col("status"))
    ).withColumn("amount_value", F.when(F.col("cause").isNull(), F.col("amount_value")))


def classify_scanned(headers: DataFrame, scanned: DataFrame) -> DataFrame:
    """:func:`classify_files` for files read as lines (see :mod:`tidyflow.sources.csv_lines`).

    ``headers`` has one row per file (file_path, file_name, header) and
    ``scanned`` one row per record (file_path, file_name, record_no, header,
    fields).  A file without an amount column fails when any of its records
    has a non-empty name.
    """
    h, f = F.col("header"), F.col("fields")
    picked = scanned.filter(~has_duplicate_names(h)).select(
        "file_path",
        "file_name",
        "record_no",
        "header",
        *[field_by_name(h, f, c).alias(c) for c in RECORD_FIELDS],
        extra_columns(h, f).alias("extra"),
        surplus_fields(h, f).alias("surplus"),
    )
    # Files without an amount column come from the header table (one row per
    # file); only their records are searched for a name, and the joins use
    # broadcasts bounded by the header count, so a hot file never meets a
    # shuffle keyed by file.
    no_amount = headers.filter(~F.array_contains(h, F.lit("amount"))).select("file_path")
    n_no_amount = no_amount.limit(MAX_BROADCAST_FILES + 1).count()
    if n_no_amount == 0:
        named_without_amount = no_amount
        accepted = picked
    else:
        small = n_no_amount <= MAX_BROADCAST_FILES
        candidates = picked.join(F.broadcast(no_amount) if small else no_amount, on="file_path", how="left_semi")
        named_without_amount = (
            candidates.filter(F.coalesce(F.col("name") != F.lit(""), F.lit(False))).select("file_path").distinct()
        )
        side = F.broadcast(named_without_amount) if small else named_without_amount
        accepted = picked.join(side, on="file_path", how="left_anti")
    classified = classify(accepted).select(
        "file_name", "record_no", *RECORD_FIELDS, "extra", "surplus",
        F.lit(None).cast("string").alias("cause"), "status", "amount_value",
    )
    duplicate = headers.filter(has_duplicate_names(h)).select(
        "file_name", F.lit(DUPLICATE_HEADER).alias("cause")
    )
    named_files = named_without_amount.join(headers, on="file_path", how="inner").select(
        "file_name", F.lit(NAMES_WITHOUT_AMOUNT).alias("cause")
    )
    failed = duplicate.unionByName(named_files).select(
        "file_name",
        F.lit(None).cast("int").alias("record_no"),
        *[F.lit(None).cast("string").alias(c) for c in RECORD_FIELDS],
        F.lit(None).cast("map<string,string>").alias("extra"),
        F.lit(None).cast("array<string>").alias("surplus"),
        "cause",
        F.lit(FAILED).alias("status"),
        F.lit(None).cast("double").alias("amount_value"),
    )
    return classified.unionByName(failed)


def kept_output(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("status") == KEPT).select(
        "file_name", "record_no", "id", "name", F.col("amount_value").alias("amount"), "note", "extra", "surplus"
    )


def rejected_output(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("status").isin(*REASONS)).select(
        "file_name", "record_no", "id", "name", "amount", "note", "extra", "surplus",
        F.col("status").alias("reject_reason"),
    )


def failed_output(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("status") == FAILED).select("file_name", "cause")


def write_outputs(
    classified: DataFrame,
    output_folder: str,
    stop_at_short_row: bool = False,
    output_format: str = "parquet",
) -> EtlRun:
    """Write the kept, rejected, failed-file and count outputs of classified records."""
    classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = classified.agg(
            F.count_if(F.col("status") != FAILED).cast("bigint").alias("records_seen"),
            F.count_if(F.col("status") == KEPT).cast("bigint").alias("records_kept"),
            F.count_if(F.col("status") == FAILED).cast("bigint").alias("failed_files"),
            F.min(F.when(F.col("status") == SHORT_ROW, F.struct("file_name", "record_no"))).alias("first_short"),
            F.count_if(F.col("status") == SHORT_ROW).alias("short_rows"),
        )
        run_totals = counts.collect()[0]
        if stop_at_short_row and run_totals.short_rows > 0:
            first = run_totals.first_short
            raise ShortRowError(f"record {first.record_no} of {first.file_name} ends before its amount field")
        counts = counts.select("records_seen", "records_kept")
        out = output_folder.rstrip("/")
        _write_records(kept_output(classified), f"{out}/kept", output_format)
        _write_records(rejected_output(classified), f"{out}/rejected", output_format)
        failed_output(classified).write.mode("overwrite").parquet(f"{out}/failed_files")
        counts.write.mode("overwrite").parquet(f"{out}/counts")
    finally:
        classified.unpersist()
    run = EtlRun(out, run_totals.records_seen, run_totals.records_kept, run_totals.failed_files)
    log.info("records seen %d, kept %d, failed files %d", run.records_seen, run.records_kept, run.failed_files)
    return run


def _write_records(records: DataFrame, path: str, output_format: str) -> None:
    """Parquet keeps every column as is; CSV holds ``extra`` and ``surplus`` as JSON text."""
    if output_format == "parquet":
        records.write.mode("overwrite").parquet(path)
    elif output_format == "csv":
        flat = records.withColumn("extra", F.to_json("extra")).withColumn("surplus", F.to_json("surplus"))
        write_csv(flat, path)
    else:
        raise ValueError(f"unsupported output format {output_format!r}")


WHOLE_FILE_BYTES = 64 * 1024 * 1024

# File lists (one row per file read as lines) up to this many rows are
# broadcast; beyond it they are joined without a broadcast.
MAX_BROADCAST_FILES = 100_000


def classify_folder(
    spark: SparkSession,
    files: str | list[str],
    whole_file_bytes: int | None = WHOLE_FILE_BYTES,
    cache: list[DataFrame] | None = None,
    largest: int | None = None,
) -> DataFrame:
    """Classified records (as :func:`classify_files`) of the CSV files in a folder or list.

    Files up to ``whole_file_bytes`` are read whole, one task each (their
    size bounds that task); larger files are read as lines and split over
    as many tasks as they have blocks.  Each file is read by exactly one of
    the two readers: the size test prunes files before they are opened.
    ``None`` reads every file whole; 0 reads every file as lines.  When a
    ``cache`` list is given, the records read as lines are persisted (they
    feed several branches) and appended to it for the caller to unpersist.
    A caller that knows the ``largest`` file's bytes saves listing the files
    once more.
    """
    if whole_file_bytes is None:
        return classify_files(read_csv_texts(spark, files))
    whole = classify_files(read_csv_texts(spark, files, max_bytes=whole_file_bytes))
    if largest is not None:
        has_large = largest > whole_file_bytes
    else:
        has_large = _has_file_larger_than(spark, files, whole_file_bytes)
    if not has_large:
        return whole
    headers, scanned = csv_scan_lines(spark, files, min_bytes=whole_file_bytes + 1)
    if cache is not None:
        headers = headers.persist(StorageLevel.MEMORY_AND_DISK)
        scanned = scanned.persist(StorageLevel.MEMORY_AND_DISK)
        cache += [headers, scanned]
    return whole.unionByName(classify_scanned(headers, scanned))


def _has_file_larger_than(spark: SparkSession, files: str | list[str], limit: int) -> bool:
    """Whether any file is larger than ``limit`` bytes, from the file listing alone."""
    listing = spark.read.format("binaryFile").load(files).select("path", "length")
    return bool(listing.filter(F.col("length") > F.lit(limit)).limit(1).collect())


def run_records_etl(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    stop_at_short_row: bool = False,
    whole_file_bytes: int | None = WHOLE_FILE_BYTES,
    output_format: str = "parquet",
) -> EtlRun:
    """Read every CSV file in ``input_folder`` and write the cleaned outputs.

    ``stop_at_short_row`` stops the run, before anything is written, at the
    first record that ends before its amount field; by default such records
    are rejected as ``short_row``.  Files larger than ``whole_file_bytes``
    are read as lines by many tasks (see :func:`classify_folder`).  Kept and
    rejected records are written as Parquet, or as headered CSV with
    ``output_format="csv"``.
    """
    if not input_folder:
        raise ValueError("records_etl needs an input folder")
    if not output_folder:
        raise ValueError("records_etl needs an output folder")
    cache: list[DataFrame] = []
    try:
        classified = classify_folder(spark, input_folder, whole_file_bytes, cache)
        return write_outputs(classified, output_folder, stop_at_short_row, output_format)
    finally:
        for df in cache:
            df.unpersist()


KEPT_CSV_SCHEMA = (
    "file_name string, record_no int, id string, name string, amount double, note string, extra string, surplus string"
)
REJECTED_CSV_SCHEMA = (
    "file_name string, record_no int, id string, name string, amount string, note string, extra string, "
    "surplus string, reject_reason string"
)


def read_etl_records(spark: SparkSession, output_folder: str, output_format: str = "parquet") -> DataFrame:
    """Kept and rejected records of a run, as one table with their status."""
    out = output_folder.rstrip("/")
    if output_format == "csv":
        kept_table = read_csv(spark, f"{out}/kept", KEPT_CSV_SCHEMA)
        rejected_table = read_csv(spark, f"{out}/rejected", REJECTED_CSV_SCHEMA)
    else:
        kept_table = spark.read.parquet(f"{out}/kept")
        rejected_table = spark.read.parquet(f"{out}/rejected")
    kept = kept_table.select(
        "file_name", "record_no", "id", "name", "amount", "note", F.lit(KEPT).alias("status")
    )
    rejected = rejected_table.select(
        "file_name", "record_no", "id", "name", F.lit(None).cast("double").alias("amount"), "note",
        F.col("reject_reason").alias("status"),
    )
    return kept.unionByName(rejected)
