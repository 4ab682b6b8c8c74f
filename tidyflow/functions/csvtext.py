"""Splitting CSV text into records and fields with JVM-side regular expressions.

The dialect is the common one: comma separated, fields optionally wrapped in
double quotes, a doubled quote inside quotes standing for one quote, commas
and line breaks allowed inside quotes, LF or CRLF ending a record, blank
lines ignored.

Spark's CSV reader fixes the number of columns from one schema, so it cannot
return records that are shorter or longer than their own file's header, nor
keep the surplus fields, nor read files whose headers differ.  These
expressions keep every field of every record instead.  Both patterns use
possessive quantifiers, so matching is linear in the text and does not
recurse per character (several-kB quoted values are safe).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "﻿"

# One field.  A quote opens a quoted part, which may hold commas and line
# breaks, only as the field's first character; anywhere else it is text.
_FIELD = r'(?:"(?:[^"]++|"")*+"[^,\n]*+|[^",\n][^,\n]*+|)'

# A quoted part that never closes holds the rest of the text.
_OPEN_FIELD = r'"(?:[^"]++|"")*+\z'

# One record: fields joined by commas, up to a line feed outside quotes or the
# end of the text; a line feed is appended to the text, so either way a record
# ends in one that is not its own.
_FIELDS = f"{_FIELD}(?:,{_FIELD})*+"
RECORD_PATTERN = f"{_FIELDS}\\n|(?:{_FIELD},)*+{_OPEN_FIELD}"

# A line at whose end no quoted part is open, if none was at its start.
CLOSED_LINE_PATTERN = f"\\A{_FIELDS}\\z"

# One field followed by the comma that ends it; a comma is appended to each
# record so that every field, the last included, has one.
FIELD_PATTERN = f"{_FIELD},|{_OPEN_FIELD}"

# The quoted part of a field, and what follows it.
QUOTED_PATTERN = r'(?s)\A"((?:[^"]++|"")*+)"(.*)\z'


def strip_byte_order_mark(text: Column) -> Column:
    """Drop a byte-order mark at the very start of a text."""
    return F.regexp_replace(text, F.lit("^" + BYTE_ORDER_MARK), F.lit(""))


def _without_last(text: Column) -> Column:
    return F.substring(text, F.lit(1), F.length(text) - 1)


def split_records(text: Column) -> Column:
    """array<string>: the non-blank records of a CSV text, in order.

    The carriage return of a CRLF line end is removed; a missing final line
    break changes nothing, unless a quote is still open: then it belongs to
    the last field.
    """
    raw = F.regexp_extract_all(F.concat(text, F.lit("\n")), F.lit(RECORD_PATTERN), 0)
    trimmed = F.transform(raw, lambda r: F.regexp_replace(_without_last(r), F.lit("\r\\z"), F.lit("")))
    return F.filter(trimmed, lambda r: r != F.lit(""))


def unquote(field: Column) -> Column:
    """The value of one raw field: outer quotes removed, doubled quotes halved.

    Text after the closing quote belongs to the value as it is.  The value of
    a field whose quote never closes is all that follows the quote.
    """
    inner, after = (F.regexp_extract(field, QUOTED_PATTERN, group) for group in (1, 2))
    halved = lambda text: F.replace(text, F.lit('""'), F.lit('"'))
    return (
        F.when(field.rlike(QUOTED_PATTERN), F.concat(halved(inner), after))
        .when(field.startswith('"'), halved(F.substring(field, F.lit(2), F.length(field))))
        .otherwise(field)
    )


def split_fields(record: Column) -> Column:
    """array<string>: the unquoted fields of one record, in order.

    An empty field is ''; nothing is trimmed.
    """
    raw = F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(FIELD_PATTERN), 0)
    return F.transform(raw, lambda field: unquote(_without_last(field)))
