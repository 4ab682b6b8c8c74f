"""The amount grammar: which texts are numbers, and their double values.

A text is a valid amount when, after removing leading and trailing Unicode
white space and ignoring case, it reads

    [sign](digits[.digits] | digits. | .digits)[e[sign]digits]
    [sign](inf | infinity | nan)

where digits are ASCII 0-9 and a single underscore may stand between two
digits.  The value is the nearest double to the text with underscores
removed; overflow gives a signed infinity and any ``nan`` gives NaN.

Spark's own string-to-double cast is close but not the same: it accepts
``1d``, ``1.5f`` and ``0x1p3`` and refuses ``1_000`` and ``-nan``, so the
grammar is checked first with a regular expression and the cast only sees
texts that passed it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space code points: tab to carriage return, space, next
# line, no-break space, ogham space mark, en quad to hair space, line
# separator, paragraph separator, narrow no-break space, medium mathematical
# space and ideographic space.  The same class works in Java and RE2 regexes.
UNICODE_SPACE_CLASS = (
    r"[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# Digit runs with single underscores between digits.
_DIGITS = r"[0-9]+(?:_[0-9]+)*"

# The full amount grammar, case-insensitive, applied to the stripped text.
NUMBER_PATTERN = (
    r"(?i)^[+-]?(?:(?:" + _DIGITS + r"(?:\.(?:" + _DIGITS + r")?)?|\." + _DIGITS + r")"
    r"(?:e[+-]?" + _DIGITS + r")?|inf(?:inity)?|nan)$"
)

# The same code points as one string, for trimming without a regex.
UNICODE_SPACES = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip_unicode_space(text: Column) -> Column:
    """Remove leading and trailing Unicode white space (no-break space included)."""
    return F.btrim(text, F.lit(UNICODE_SPACES))


def value_of_valid(stripped: Column) -> Column:
    """The double of an already stripped text known to match the grammar."""
    return F.when(F.lower(stripped).endswith("nan"), F.lit(float("nan"))).otherwise(
        F.replace(stripped, F.lit("_"), F.lit("")).try_cast("double")
    )


def is_number(text: Column) -> Column:
    """True when ``text`` is a valid amount, false when not, null when null."""
    return strip_unicode_space(text).rlike(NUMBER_PATTERN)


def number_value(text: Column) -> Column:
    """The double value of a valid amount text; null for anything else."""
    stripped = strip_unicode_space(text)
    return F.when(stripped.rlike(NUMBER_PATTERN), value_of_valid(stripped))
