"""Key audits, repeated-content detection and column profiles.

All of these are grouped aggregations: Spark combines rows on each task
before the shuffle, so a key or a group of copies holding a third of the
rows adds one partial row per task, not a third of the table, to a reducer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidyflow.functions.times import format_ntz


def key_audit(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values held by two or more rows, and key values with a null part.

    Nulls group together, so all rows with the same null pattern form one
    group; ``rows`` counts the rows holding each listed value.  A valid key
    gives no rows.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter((F.col("rows") > 1) | any_null)
    )


def content_fingerprint(df: DataFrame, columns: list[str]) -> Column:
    """A 64-bit hash of ``columns`` that is equal for rows equal under grouping.

    Doubles are normalised first (-0.0 is 0.0), as grouping does.  Different
    rows may share a fingerprint; callers confirm candidates exactly.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = []
    for c in columns:
        col = F.col(c)
        if isinstance(types[c], (T.DoubleType, T.FloatType)):
            col = F.when(col == F.lit(0.0), F.lit(0.0).cast(types[c])).otherwise(col)
        parts.append(col)
    return F.xxhash64(*parts)


#: Fingerprints, of 8 bytes each, that are sent to every task at most.
MAX_SENT_FINGERPRINTS = 1_000_000


def repeated_fingerprints(df: DataFrame, columns: list[str]) -> DataFrame | None:
    """The fingerprints (``__fp``) of ``columns`` that two or more rows share, or None if they are too many to send."""
    tagged = df.select(content_fingerprint(df, columns).alias("__fp"))
    repeated = tagged.groupBy("__fp").agg(F.count(F.lit(1)).alias("__n")).filter(F.col("__n") >= 2).select("__fp")
    repeated = repeated.checkpoint()
    return None if repeated.count() > MAX_SENT_FINGERPRINTS else repeated


def rows_with_repeated_content(df: DataFrame, columns: list[str]) -> DataFrame:
    """A part of ``df`` that holds every row equal to another in ``columns``.

    Only fingerprints are shuffled to find it (8 bytes per row, combined on
    each task first).  The repeated ones are sent to the tasks that read the
    rows, so no row moves.  If they are too many for that, most rows would be
    kept, and all are returned.  Callers group what is left exactly, which also
    separates rows that only share a fingerprint.
    """
    repeated = repeated_fingerprints(df, columns)
    if repeated is None:
        return df
    tagged = df.withColumn("__fp", content_fingerprint(df, columns))
    return tagged.join(F.broadcast(repeated), on="__fp", how="left_semi").drop("__fp")


def repeated_content(
    df: DataFrame,
    value_columns: list[str],
    order_columns: list[str],
    first_names: list[str],
) -> DataFrame:
    """Groups of rows equal in every ``value_columns`` (nulls equal), two or more rows.

    Each group is reported once, at the smallest ``order_columns`` tuple it
    holds (compared left to right, text by code point), named
    ``first_names``, with ``copies`` the group's row count.  Wide rows are
    only shuffled when their fingerprint repeats
    (:func:`rows_with_repeated_content`).
    """
    candidates = rows_with_repeated_content(df.select(*value_columns, *order_columns), value_columns)
    first = F.min(F.struct(*[F.col(c) for c in order_columns])).alias("first")
    grouped = (
        candidates.groupBy(*value_columns)
        .agg(first, F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )
    return grouped.select(
        *[F.col(f"first.{c}").alias(n) for c, n in zip(order_columns, first_names)], "copies"
    )


def duplicate_rows_by_content(df: DataFrame, key: str) -> DataFrame:
    """Rows equal in every column but ``key``: the smallest key, all keys, and the count.

    The output lists every key of a group in one array, as the report asks;
    that row is as long as the group is large.  Only rows whose content
    fingerprint repeats are grouped exactly.
    """
    values = [c for c in df.columns if c != key]
    candidates = rows_with_repeated_content(df, values)
    return (
        candidates.groupBy(*values)
        .agg(
            F.min(key).alias(f"first_{key}"),
            F.sort_array(F.collect_list(key)).alias(f"{key}s"),
            F.count(F.lit(1)).alias("copies"),
        )
        .filter(F.col("copies") >= 2)
        .select(f"first_{key}", f"{key}s", "copies")
    )


def duplicate_members(df: DataFrame, key: str) -> DataFrame:
    """One row per row of a duplicate group: its key, the group's smallest key, the group size.

    The scalable form of :func:`duplicate_rows_by_content`: groups are
    summarised with a partial aggregate (a group of copies holding a third
    of all rows adds one row per task), then joined back to the candidate
    rows on fingerprint and content with null-safe equality.  Adaptive
    execution broadcasts the group summary when it is small, or splits the
    hot group's side of the join when it is not.
    """
    values = [c for c in df.columns if c != key]
    candidates = rows_with_repeated_content(df, values).withColumn("__fp", content_fingerprint(df, values))
    groups = (
        candidates.groupBy("__fp", *values)
        .agg(F.min(key).alias(f"first_{key}"), F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )
    g = groups.alias("g")
    c = candidates.alias("c")
    same = F.col("c.__fp") == F.col("g.__fp")
    for v in values:
        same = same & F.col(f"c.{v}").eqNullSafe(F.col(f"g.{v}"))
    return c.join(g, on=same, how="inner").select(
        F.col(f"g.first_{key}").alias(f"first_{key}"), F.col(f"c.{key}").alias(key), F.col("g.copies").alias("copies")
    )


def _as_text(c: Column, dtype: T.DataType) -> Column:
    """Display text of a min or max value in the column's own type."""
    if isinstance(dtype, T.TimestampNTZType):
        return format_ntz(c)
    return c.cast("string")


def _distinct_key(c: Column, dtype: T.DataType) -> Column:
    """Text that is equal for two values exactly when the values are equal.

    Numbers, times and text cast to one canonical text each; -0.0 and 0.0
    are the same double, and every NaN is the same NaN, as in SQL grouping.
    """
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(c == F.lit(0.0), F.lit("0.0")).otherwise(c.cast("string"))
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType, T.BinaryType)):
        return F.to_json(F.array(c))
    return c.cast("string")


def column_profile(df: DataFrame, columns: list[str] | None = None, approx_rsd: float | None = None) -> DataFrame:
    """Rows, nulls, distinct non-null values, min and max for each column.

    Rows, nulls, min and max for all columns come from one global
    aggregation (one partial row per task).  Exact distinct counts stack the
    columns as (column, value) pairs and count distinct pairs per column:
    each task drops repeated pairs before the single shuffle, so a value that
    fills a third of a column costs one row per task.  With ``approx_rsd``
    the distinct counts are HyperLogLog++ estimates taken in the same single
    pass (column ``approx_distinct``), the form for very large tables.  Min
    and max use each column's own order (numbers by value, text by code
    point) and are reported as text.
    """
    columns = columns or df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(columns):
        col = F.col(c)
        aggs += [F.count(col).alias(f"__n{i}"), F.min(col).alias(f"__lo{i}"), F.max(col).alias(f"__hi{i}")]
        if approx_rsd is not None:
            aggs.append(F.approx_count_distinct(col, approx_rsd).alias(f"__d{i}"))
    one = df.agg(*aggs)
    distinct_name = "distinct" if approx_rsd is None else "approx_distinct"

    def entry(i: int, c: str) -> Column:
        distinct = F.col(f"__d{i}") if approx_rsd is not None else F.lit(None)
        return F.struct(
            F.lit(i).alias("__pos"),
            F.lit(c).alias("column_name"),
            F.col("__rows").cast("bigint").alias("rows"),
            (F.col("__rows") - F.col(f"__n{i}")).cast("bigint").alias("nulls"),
            distinct.cast("bigint").alias(distinct_name),
            _as_text(F.col(f"__lo{i}"), types[c]).alias("min_value"),
            _as_text(F.col(f"__hi{i}"), types[c]).alias("max_value"),
        )

    stats = one.select(F.inline(F.array(*[entry(i, c) for i, c in enumerate(columns)])))
    if approx_rsd is not None:
        return stats.drop("__pos")
    pairs = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(i).alias("__pos"), _distinct_key(F.col(c), types[c]).alias("__value"))
                    for i, c in enumerate(columns)
                ]
            )
        )
    ).filter(F.col("__value").isNotNull())
    distinct_counts = (
        pairs.dropDuplicates(["__pos", "__value"]).groupBy("__pos").agg(F.count(F.lit(1)).alias("__distinct"))
    )
    return (
        stats.join(distinct_counts, on="__pos", how="left")
        .withColumn("distinct", F.coalesce(F.col("__distinct"), F.lit(0)).cast("bigint"))
        .select("column_name", "rows", "nulls", "distinct", "min_value", "max_value")
    )


def first_of_equal_rows(table: DataFrame, key: str) -> DataFrame:
    """One row per set of rows that agree in all columns but ``key``: the one with the smallest key.

    Rows are combined before the shuffle, so a set of any size costs one row
    per task.  Zeros of either sign are equal, as are NaNs; the values kept
    are those of the smallest key's row.
    """
    others = [c for c in table.columns if c != key]
    kept = table.groupBy(*[F.col(c).alias(f"by_{c}") for c in others]).agg(F.min(F.struct(key, *others)).alias("row"))
    return kept.select(*[F.col(f"row.{c}").alias(c) for c in table.columns])
