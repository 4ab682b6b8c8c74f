"""Writing and reading headered CSV with Spark's own CSV source.

The dialect keeps text exactly: double quotes around values that need them,
inner quotes doubled, no trimming of leading or trailing white space, and
quoted line breaks read back with ``multiLine``.  A null is written as an
empty field and an empty string as ``""``; on reading, an empty field is
null again while ``""`` stays the empty string (the reader's null marker is
set to a text that never occurs, so only truly empty fields become null).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidyflow.functions.numbers import UNICODE_SPACE_CLASS
from tidyflow.functions.times import format_ntz

TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Marker the reader treats as null; unquoted empty fields also read as null.
_NEVER_WRITTEN = "\u0000"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT,
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": _NEVER_WRITTEN,
    "emptyValue": "",
    "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT,
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}

#: Records of a part file.  A file whose quotes may hold line breaks is read by one task, so files must not grow with the table.
RECORDS_PER_FILE = 100_000

#: Text that :func:`write_quoted_csv` puts in quotes.
NEEDS_QUOTES = rf'[,"\r\n]|^{UNICODE_SPACE_CLASS}|{UNICODE_SPACE_CLASS}\z|^\z'


def write_csv(df: DataFrame, folder: str, mode: str = "overwrite", records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write ``df`` as headered CSV part files into ``folder``, of up to ``records_per_file`` records each (0: no limit)."""
    df.write.mode(mode).options(**WRITE_OPTIONS).option("maxRecordsPerFile", records_per_file).csv(folder)


def _field(text: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), "").when(text.rlike(NEEDS_QUOTES), quoted).otherwise(text)


def _text(df: DataFrame, name: str) -> Column:
    column = F.col(f"`{name}`")
    return format_ntz(column) if isinstance(df.schema[name].dataType, T.TimestampNTZType) else column.cast("string")


def write_quoted_csv(df: DataFrame, folder: str, mode: str = "overwrite") -> None:
    """Write ``df`` as CSV part files into ``folder``, each with the header as its first line.

    Unlike :func:`write_csv` it also quotes text with white space at an end,
    which other readers may trim.  Spark names the part files ``.txt``, as the
    lines are built from column expressions and written as text.
    """
    header = F.concat_ws(",", *[_field(F.lit(c)) for c in df.columns])
    line = F.concat_ws(",", *[_field(_text(df, c)) for c in df.columns])
    # The lower 33 bits count the rows of a partition, which is cut into files of equally many rows.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) % RECORDS_PER_FILE == 0
    lines = df.select(F.when(first, F.concat(header, F.lit("\n"), line)).otherwise(line))
    lines.write.mode(mode).option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder)


def read_csv(spark: SparkSession, folder: str, schema) -> DataFrame:
    """Read CSV part files written by the functions above with a given schema."""
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(folder)
