"""CSV files as records: one row per file is split into one row per record.

The input is a DataFrame of whole file texts, ``(file_name, content)``, as
:func:`read_csv_texts` returns for a folder of files, or as a table of
delivered files already holds.  Each file is one row, so splitting it into
records and fields is a projection and a generator on the task that holds
the file: there is no shuffle anywhere in these readers, and the per-record
work after the split is spread over the cluster like any other rows.

Header names are taken exactly as written (case kept, a leading byte-order
mark removed), every file keeps its own header, and records shorter or
longer than their header are kept whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyflow.functions.csvtext import split_fields, split_records, strip_byte_order_mark
from tidyflow.sources.tables import file_name

RECORD_FIELDS = ["id", "name", "amount", "note"]


def read_csv_texts(spark: SparkSession, folder: str | list[str], max_bytes: int | None = None) -> DataFrame:
    """Whole-file texts of the CSV files in ``folder``: ``file_name``, ``content``.

    Files are read as UTF-8, one row per file; a zero-length file gives no
    row (it holds no records).  With ``max_bytes`` only files up to that
    size are read (the size test prunes files before any is opened).  A
    missing folder is an error raised by the read (``PATH_NOT_FOUND``).
    """
    texts = spark.read.text(folder, wholetext=True)
    if max_bytes is not None:
        texts = texts.filter(F.col("_metadata.file_size") <= F.lit(max_bytes))
    return texts.select(file_name().alias("file_name"), F.col("value").alias("content"))


def csv_files(texts: DataFrame, name_col: str = "file_name", text_col: str = "content") -> DataFrame:
    """One row per file: ``file_name``, ``header`` (null for an empty file), ``records``.

    ``records`` holds the raw text of each record after the header, in file
    order, blank lines left out.
    """
    all_records = split_records(strip_byte_order_mark(F.col(text_col)))
    files = texts.select(F.col(name_col).alias("file_name"), all_records.alias("__records"))
    n = F.size("__records")
    return files.select(
        "file_name",
        F.when(n > 0, split_fields(F.col("__records")[0])).alias("header"),
        F.when(n > 1, F.slice("__records", 2, n - 1))
        .otherwise(F.array().cast("array<string>"))
        .alias("records"),
    )


def csv_scan(texts: DataFrame, name_col: str = "file_name", text_col: str = "content") -> DataFrame:
    """One row per record: ``file_name``, ``record_no`` (from 1), ``header``, ``fields``.

    Fields are unquoted and untrimmed, '' for an empty field, as many as the
    record has.  Empty files give no rows.
    """
    files = csv_files(texts, name_col, text_col)
    rows = files.select("file_name", "header", F.posexplode("records").alias("__pos", "__record"))
    return rows.select(
        "file_name",
        (F.col("__pos") + 1).cast("int").alias("record_no"),
        "header",
        split_fields(F.col("__record")).alias("fields"),
    )


def has_duplicate_names(header: Column) -> Column:
    """True when a header repeats a name (exact comparison)."""
    return F.size(F.array_distinct(header)) < F.size(header)


def field_by_name(header: Column, fields: Column, name: str) -> Column:
    """The field under the header column named exactly ``name``.

    Null when the header has no such column or the record ends before it.
    """
    pos = F.array_position(header, F.lit(name)).cast("int")
    return F.when(pos > 0, F.try_element_at(fields, pos))


def surplus_fields(header: Column, fields: Column) -> Column:
    """Fields beyond the header's count, in order; null when there are none."""
    extra = F.size(fields) - F.size(header)
    return F.when(extra > 0, F.slice(fields, F.size(header) + 1, extra))


def csv_records(texts: DataFrame, name_col: str = "file_name", text_col: str = "content") -> DataFrame:
    """Records as the named fields the cleaning rules read.

    ``id``, ``name``, ``amount`` and ``note`` come from the header column of
    exactly that name, in any order; ``surplus`` holds fields beyond the
    header.  Files whose header repeats a name give no rows.
    """
    scanned = csv_scan(texts, name_col, text_col).filter(~has_duplicate_names(F.col("header")))
    h, f = F.col("header"), F.col("fields")
    return scanned.select(
        "file_name",
        "record_no",
        *[field_by_name(h, f, c).alias(c) for c in RECORD_FIELDS],
        surplus_fields(h, f).alias("surplus"),
    )


def short_rows(texts: DataFrame, name_col: str = "file_name", text_col: str = "content") -> DataFrame:
    """Records with fewer fields than their header, and the names of the absent fields."""
    scanned = csv_scan(texts, name_col, text_col)
    n_fields, n_header = F.size("fields"), F.size("header")
    return scanned.filter(n_fields < n_header).select(
        "file_name",
        "record_no",
        n_fields.cast("int").alias("n_fields"),
        n_header.cast("int").alias("n_header"),
        F.slice("header", n_fields + 1, n_header - n_fields).alias("missing"),
    )


def long_rows(texts: DataFrame, name_col: str = "file_name", text_col: str = "content") -> DataFrame:
    """Records with more fields than their header, and the surplus fields."""
    scanned = csv_scan(texts, name_col, text_col)
    n_fields, n_header = F.size("fields"), F.size("header")
    return scanned.filter(n_fields > n_header).select(
        "file_name",
        "record_no",
        n_fields.cast("int").alias("n_fields"),
        n_header.cast("int").alias("n_header"),
        surplus_fields(F.col("header"), F.col("fields")).alias("surplus"),
    )


EMPTY = "empty"
DUPLICATE_HEADER = "duplicate_header"
NO_NAME_COLUMN = "no_name_column"
NO_AMOUNT_COLUMN = "no_amount_column"
HEADER_OK = "ok"


def header_verdict(header: Column) -> Column:
    """The first header problem that applies, or ``ok``."""
    return (
        F.when(header.isNull(), F.lit(EMPTY))
        .when(has_duplicate_names(header), F.lit(DUPLICATE_HEADER))
        .when(~F.array_contains(header, F.lit("name")), F.lit(NO_NAME_COLUMN))
        .when(~F.array_contains(header, F.lit("amount")), F.lit(NO_AMOUNT_COLUMN))
        .otherwise(F.lit(HEADER_OK))
    )


def header_audit(texts: DataFrame, name_col: str = "file_name", text_col: str = "content") -> DataFrame:
    """One row per file: its header names, its record count and a verdict."""
    files = csv_files(texts, name_col, text_col)
    return files.select(
        "file_name",
        F.coalesce("header", F.array().cast("array<string>")).alias("columns"),
        F.size("records").cast("bigint").alias("n_records"),
        header_verdict(F.col("header")).alias("verdict"),
    )
