"""Time helpers for timestamps without zone (``timestamp_ntz``).

Spark's ``date_format`` and ``timestampdiff`` pass a ``timestamp_ntz`` value
through the session time zone, which moves wall-clock times that fall in a
daylight-saving gap.  These helpers only use zone-free operations (casts to
string and date, interval arithmetic, field extraction), so results never
depend on the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz_literal(value: str | _dt.datetime | _dt.date) -> Column:
    """A ``timestamp_ntz`` constant from text or a naive datetime."""
    if isinstance(value, _dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, _dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def year_bounds(year: int) -> tuple[Column, Column]:
    """The half-open range [year-01-01, (year+1)-01-01) as two constants.

    Two comparisons cost less per row than taking the year out of each time.
    """
    return ntz_literal(f"{year:04d}-01-01 00:00:00"), ntz_literal(f"{year + 1:04d}-01-01 00:00:00")


def format_ntz(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSSSSS`` text of a ``timestamp_ntz`` value."""
    micros = (F.extract(F.lit("SECOND"), ts) * 1000000).cast("int") % 1000000
    whole = F.substring(ts.cast("string"), 1, 19)
    return F.when(ts.isNull(), F.lit(None).cast("string")).otherwise(
        F.format_string("%s.%06d", whole, micros)
    )


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down, as bigint."""
    gap = later - earlier
    total = (
        F.extract(F.lit("DAY"), gap).cast("decimal(20,6)") * 86400
        + F.extract(F.lit("HOUR"), gap) * 3600
        + F.extract(F.lit("MINUTE"), gap) * 60
        + F.extract(F.lit("SECOND"), gap)
    )
    return F.floor(total).cast("bigint")
