"""Repeatable uniform draws from a hash of (seed, draw number, row id).

``u = H / 2**52`` where ``H`` is the first 13 hex digits of
``md5('<seed>:<draw>:<id>')`` read as an integer.  The value depends only on
those three numbers, never on partitioning or task order, so a generated
table is the same on any cluster, and plain SQL can recompute it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = float(2**52)


def uniform(seed: int, draw: int, row_id: Column) -> Column:
    """A double in [0, 1) for this seed, draw number and row id."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(str(draw)), row_id.cast("string"))
    h = F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("bigint")
    return h.cast("double") / F.lit(TWO_POW_52)


def choice_index(u: Column, count: int) -> Column:
    """Position 1..count: floor(u * count + 1)."""
    return F.floor(u * F.lit(float(count)) + F.lit(1.0))


def hundredths(u: Column, width: int, low: int) -> Column:
    """floor(u * width*100 + 0.5) + low*100: an amount in hundredths, as bigint."""
    return F.floor(u * F.lit(float(width * 100)) + F.lit(0.5)) + F.lit(low * 100)


def hundredths_to_money(h: Column) -> Column:
    """decimal(10,2) from a whole number of hundredths, exactly."""
    return (h.cast("decimal(20,0)") / F.lit(100)).cast("decimal(10,2)")
