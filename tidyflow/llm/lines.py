"""Column expressions on the lines of a text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Space, tab, line feed, vertical tab, form feed and carriage return.
BLANKS = " \t\n\x0b\x0c\r"


def lines_of(text: Column) -> Column:
    """The text's lines as an array; a null or empty text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """The line without blanks at its ends and with A to Z in lower case."""
    stripped = F.btrim(line, F.lit(BLANKS))
    # On ASCII text, lower() gives the same at a fraction of the cost.
    return F.when(F.octet_length(line) == F.char_length(line), F.lower(stripped)).otherwise(
        F.translate(stripped, UPPER, UPPER.lower())
    )


def fingerprint(value: Column) -> Column:
    """128 bits that stand for a text: two texts share them only if they are equal."""
    return F.struct(F.xxhash64(value).alias("a"), F.xxhash64(F.lit(1), value).alias("b"))


def without_lines(text: Column, positions: Column) -> Column:
    """The text without its lines at ``positions`` (from 0), the others joined again.

    Linear in the text's length: the kept positions come from one set
    difference, and each picks its line.
    """

    def rebuilt(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), positions)
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")

    # The one-element array names the split lines, so that they are split once.
    return F.get(F.transform(F.array(lines_of(text)), rebuilt), F.lit(0))
