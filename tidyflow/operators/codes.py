"""Code lists: small, fixed lists of values addressed by position from 1.

A lookup by position is a projection when the list is small enough to hold
as a constant in the plan (checked against ``max_entries`` before it is
fetched); a longer list is joined instead, with no broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_INLINE_CODES = 10_000


def code_entries(codes: DataFrame, list_name: str, max_entries: int = MAX_INLINE_CODES) -> list[tuple[int, str]] | None:
    """(pos, value) pairs of one list, or None when it has more than ``max_entries``.

    Rows repeated under the same position are copies and count once.
    """
    entries = (
        codes.filter(F.col("list_name") == F.lit(list_name))
        .select("pos", "value")
        .dropDuplicates(["pos"])
        .limit(max_entries + 1)
        .collect()
    )
    if len(entries) > max_entries:
        return None
    return sorted((int(r.pos), r.value) for r in entries)


def lookup_expr(entries: list[tuple[int, str]], index: Column) -> Column:
    """The value at ``index`` from a fetched list; null where no entry has that position."""
    if not entries:
        return F.lit(None).cast("string")
    mapping = F.create_map(*[x for pos, value in entries for x in (F.lit(pos), F.lit(value))])
    return F.try_element_at(mapping, index.cast("int"))


def with_code(
    df: DataFrame,
    index: Column,
    codes: DataFrame,
    list_name: str,
    out: str,
    max_entries: int = MAX_INLINE_CODES,
) -> DataFrame:
    """Add column ``out``: the ``list_name`` value at position ``index``."""
    entries = code_entries(codes, list_name, max_entries)
    if entries is not None:
        return df.withColumn(out, lookup_expr(entries, index))
    key = f"__{out}_pos"
    table = (
        codes.filter(F.col("list_name") == F.lit(list_name))
        .dropDuplicates(["pos"])
        .select(F.col("pos").alias(key), F.col("value").alias(out))
    )
    return df.withColumn(key, index.cast("int")).join(table, on=key, how="left").drop(key)


def known_values(codes: DataFrame, list_name: str) -> DataFrame:
    """One row per distinct value of a list, column ``value``."""
    return codes.filter(F.col("list_name") == F.lit(list_name)).select("value").distinct()
