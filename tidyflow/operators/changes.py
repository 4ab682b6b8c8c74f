"""Compare two versions of a table by key."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ADDED, REMOVED, CHANGED = "added", "removed", "changed"
#: Rows are dealt by a hash of their key to this many buckets, whose digests are compared first.
BUCKETS = 1 << 16


def _digests(rows: DataFrame, columns: list[str], bucket: Column) -> DataFrame:
    content = [F.col(f"`{c}`") for c in columns]
    return rows.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.bit_xor(F.xxhash64(*content)).alias("mixed"),
        F.sum(F.xxhash64(F.lit("sum"), *content).cast("decimal(20,0)")).alias("total"),
    )


def table_changes(old: DataFrame, new: DataFrame, keys: list[str], buckets: int = BUCKETS) -> DataFrame:
    """Rows that only one version holds, or that differ in a column that is no key.

    Both versions have the same columns, and no key twice.  Returns the keys,
    ``change`` (added, removed or changed), ``changed_columns`` in table
    order (empty unless changed), and the other columns as in ``new``, null
    for removed rows.  A null equals only null, and NaN equals NaN.

    Each version is first summed up to one digest per bucket of keys.
    Buckets with equal digests hold equal rows, so only rows of the others
    are shuffled and compared: a few corrections to a large table cost two
    scans of it and little more.
    """
    columns = old.columns
    others = [c for c in columns if c not in keys]
    bucket = F.pmod(F.xxhash64(*[F.col(f"`{k}`") for k in keys]), F.lit(buckets)).cast("int")
    digests = [_digests(rows.select(*columns), columns, bucket) for rows in (old, new)]
    equal = digests[0].join(digests[1], ["bucket", "rows", "mixed", "total"]).select("bucket")
    differing = digests[0].unionByName(digests[1]).select("bucket").distinct().join(equal, "bucket", "left_anti")

    def side(rows: DataFrame, name: str) -> DataFrame:
        # At most ``buckets`` whole numbers are broadcast, whatever the tables hold.
        picked = rows.select(*columns, bucket.alias("bucket")).join(F.broadcast(differing), "bucket", "left_semi")
        return picked.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias(name))

    same_key = reduce(Column.__and__, [F.col(f"old.`{k}`").eqNullSafe(F.col(f"new.`{k}`")) for k in keys])
    both = side(old, "old").join(side(new, "new"), same_key, "full_outer")
    change = F.when(F.col("old").isNull(), ADDED).when(F.col("new").isNull(), REMOVED).otherwise(CHANGED)
    names = [F.when(~F.col(f"old.`{c}`").eqNullSafe(F.col(f"new.`{c}`")), F.lit(c)) for c in others]
    changed = F.when(change == CHANGED, F.array_compact(F.array(*names))).otherwise(F.array().cast("array<string>"))
    held = F.when(F.col("new").isNull(), F.col("old")).otherwise(F.col("new"))
    return (
        both.select(held.alias("held"), F.col("new"), change.alias("change"), changed.alias("changed_columns"))
        .filter((F.col("change") != CHANGED) | (F.size("changed_columns") > 0))
        .select(*[F.col(f"held.`{k}`") for k in keys], "change", "changed_columns", *[F.col(f"new.`{c}`") for c in others])
    )
