"""Comparing spellings: a plain form of texts, and texts that are one typing error apart."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidyflow.functions.numbers import UNICODE_SPACE_CLASS, strip_unicode_space


def plain_form(text: Column) -> Column:
    """The text without white space at its ends, each inner run of it as one space, ASCII letters in lower case."""
    spaced = F.regexp_replace(strip_unicode_space(text), F.lit(UNICODE_SPACE_CLASS + "+"), F.lit(" "))
    return F.translate(spaced, string.ascii_uppercase, string.ascii_lowercase)


def shortened_hashes(text: Column) -> Column:
    """Hashes of the text and of every text that has one of its characters left out.

    Two texts that are one typing error apart always share one of them.
    """
    left_out = F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))),
        lambda i: F.xxhash64(F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))),
    )
    return F.array_distinct(F.array_append(left_out, F.xxhash64(text)))


def one_error_apart(a: Column, b: Column) -> Column:
    """True if one character inserted, deleted or replaced, or two neighbours swapped, turns ``a`` into ``b``."""
    swapped = F.exists(
        F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))),
        lambda i: F.concat(
            F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), F.substring(a, i + 2, F.length(a))
        )
        == b,
    )
    steps = F.levenshtein(a, b, 2)
    return (steps == 1) | ((steps == 2) & (F.length(a) == F.length(b)) & swapped)
