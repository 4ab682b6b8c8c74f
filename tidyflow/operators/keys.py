"""Dense surrogate keys: number rows start+1 .. start+n, each exactly once.

A global ``row_number()`` would pull every row through one task, and
``monotonically_increasing_id()`` alone leaves gaps between partitions.  The
numbering here is distributed:

1. write the rows to the checkpoint folder, which fixes their partitions (a
   file scan may split the same files differently each time it runs, as the
   splits depend on the executors present);
2. tag each row with ``monotonically_increasing_id()``, whose upper bits are
   the partition index and lower 33 bits the position within the partition;
3. count rows per partition and turn the counts into running offsets, one
   row per partition;
4. key = start + offset + position + 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_POSITION_BITS = 33
#: An offset is two numbers; a table of up to this many is sent to every task, a longer one joined.
BROADCAST_PARTITIONS = 1_000_000


def with_dense_keys(df: DataFrame, key: str, start: int = 0) -> DataFrame:
    """Add column ``key`` holding start+1 .. start+n (bigint), one per row."""
    df = df.checkpoint()
    tagged = df.withColumn("__mono", F.monotonically_increasing_id()).withColumn(
        "__part", F.shiftright(F.col("__mono"), _POSITION_BITS)
    )
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy("__part")
        .agg(F.count(F.lit(1)).alias("__n"))
        .select("__part", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__offset"))
    )
    if df.rdd.getNumPartitions() <= BROADCAST_PARTITIONS:
        offsets = F.broadcast(offsets)
    position = F.col("__mono").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    missing = F.raise_error(F.lit("rows changed their partition while they were numbered")).cast("bigint")
    return (
        tagged.join(offsets, on="__part", how="left")
        .withColumn(key, (F.coalesce("__offset", missing) + position + F.lit(start + 1)).cast("bigint"))
        .drop("__mono", "__part", "__offset")
    )
