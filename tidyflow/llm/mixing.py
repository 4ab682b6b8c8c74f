"""Mix sources to target weights, with a limit on how often a source is repeated."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyflow.llm.columns import broadcast_if_small, pack, unpack
from tidyflow.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
KEY_BITS = 63
BUCKET_BITS = 12
#: A source's target is filled in passes until this share of it is open, or the last pass is done.
OPEN_SHARE = 0.002
FILL_PASSES = 8


def fill_to_weights(sources: DataFrame, max_repeats: float) -> DataFrame:
    """Add ``target``: the total size shared out by ``weight``, never above ``max_repeats`` times ``size``.

    What a full source cannot take goes to the others by their weights,
    until none is above its limit.  Each step gets three sums from the
    cluster, however many sources there are.
    """
    limit = F.col("size") * F.lit(float(max_repeats))
    total, weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    total, level, full = total or 0, math.inf, -1
    free_weight, held = weight or 0, 0.0
    while free_weight > 0:
        level = (total - held) / free_weight
        above = F.col("weight") * F.lit(level) >= limit
        row = sources.agg(
            F.count_if(above), F.coalesce(F.sum(F.when(above, limit)), F.lit(0.0)), F.sum(F.when(~above, F.col("weight")))
        ).first()
        if row[0] == full:
            break
        full, held, free_weight = row[0], row[1], row[2] or 0
    share = limit if free_weight <= 0 else F.least(limit, F.col("weight") * F.lit(level))
    return sources.withColumn("target", F.when(F.col("weight") > 0, share).otherwise(0.0))


def _cut(sizes: DataFrame, wanted: DataFrame) -> DataFrame:
    """Per source, the hash up to which its documents add up to the wanted size at most.

    ``wanted`` has ``source``, ``rest`` (the size wanted), ``most`` (larger
    documents are passed over) and ``cut`` (documents up to it are used
    already).  Sizes are summed per range of hashes first; only the range
    that the wanted size ends in is looked at document by document.
    """
    bucket = F.shiftright("key", KEY_BITS - BUCKET_BITS)
    left = (
        sizes.join(broadcast_if_small(wanted), sizes.source.eqNullSafe(wanted.source))
        .filter((F.col("key") > F.col("cut")) & (F.col("size") <= F.col("most")) & (F.col("size") > 0))
        .select(sizes.source, "key", "size", "rest", bucket.alias("bucket"))
    )
    by_source = Window.partitionBy("source")
    ranges = (
        left.groupBy("source", "bucket", "rest")
        .agg(F.sum("size").alias("size"))
        .withColumn("reach", F.sum("size").over(by_source.orderBy("bucket")))
        .withColumn("inside", F.col("reach") > F.col("rest"))
        .filter("inside")
        .groupBy(F.col("source").alias("at_source"))
        .agg(F.min(F.struct("bucket", (F.col("reach") - F.col("size")).alias("before"))).alias("at"))
    )
    at = left.join(
        broadcast_if_small(ranges), F.col("source").eqNullSafe(F.col("at_source")) & (F.col("bucket") == F.col("at.bucket"))
    )
    return (
        at.withColumn("reach", F.col("at.before") + F.sum("size").over(by_source.orderBy("key")))
        .groupBy("source")
        .agg(
            F.first("at").alias("at"),
            F.max(F.when(F.col("reach") <= F.col("rest"), F.struct("reach", "key"))).alias("last"),
        )
        .select(
            F.col("source").alias("at_source"),
            F.coalesce("last.key", F.shiftleft("at.bucket", KEY_BITS - BUCKET_BITS) - 1).alias("new_cut"),
            F.coalesce("last.reach", "at.before").alias("got"),
        )
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    max_repeats: int = 3,
    seed: int = 7,
) -> DataFrame:
    """Say how often a training mix takes each document.

    ``weights`` has ``source`` and ``weight``, a row per source; one that it
    lacks gets nothing.  The targets share the size (words) of all documents
    by weight, up to ``max_repeats`` times a source's size.  Adds ``size``,
    ``source_size``, ``target`` (its source's) and ``copies``.

    A target of 2.4 times a source's size takes every document twice, and
    documents in the order of a seeded hash of their ids a third time as
    long as they fit; smaller ones fill what is left, to within half of the
    smallest document not used.  Only whole documents
    are taken, and the same input always gives the same mix.

    A null text has size 0.  A null source is a source of its own.  Rows
    that agree in id and size are taken alike.
    """
    key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("id"), F.col("size")), 1)
    packed = (
        pack(docs, id=id_col, text=text_col, source=source_col)
        .withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
        .withColumn("key", key)
    )
    sizes = packed.select("source", "key", "size").checkpoint()
    totals = sizes.groupBy("source").agg(F.sum("size").alias("size"))
    given = weights.select(F.col("source").alias("at_source"), F.col("weight").cast("double").alias("weight"))
    sources = (
        totals.join(given, F.col("source").eqNullSafe(F.col("at_source")), "left")
        .select("source", "size", F.coalesce("weight", F.lit(0.0)).alias("weight"))
        .checkpoint()
    )
    whole = F.when(F.col("size") > 0, F.floor(F.col("target") / F.col("size"))).otherwise(0)
    plan = fill_to_weights(sources, max_repeats).select(
        "source",
        F.col("size").alias("source_size"),
        "target",
        whole.alias("whole"),
        (F.col("target") - whole * F.col("size")).alias("rest"),
        F.col("size").cast("double").alias("most"),
        F.lit(-1).cast("long").alias("cut"),
        F.array().cast("array<struct<most:double,cut:bigint>>").alias("cuts"),
    )
    for _ in range(FILL_PASSES):
        found = _cut(sizes, plan.select("source", "rest", "most", "cut"))
        rest = F.col("rest") - F.coalesce("got", F.lit(0))
        plan = (
            plan.join(found, F.col("source").eqNullSafe(F.col("at_source")), "left")
            .select(
                *["source", "source_size", "target", "whole"],
                rest.alias("rest"),
                F.least("most", rest).alias("most"),
                F.coalesce("new_cut", "cut").alias("cut"),
                F.when(F.col("new_cut").isNull(), F.col("cuts"))
                .otherwise(F.array_append("cuts", F.struct("most", F.col("new_cut").alias("cut"))))
                .alias("cuts"),
            )
            .checkpoint()
        )
        if plan.filter(F.col("rest") > OPEN_SHARE * F.col("target")).isEmpty():
            break
    in_cut = F.exists("cuts", lambda c: (F.col("key") <= c.cut) & (F.col("size") <= c.most) & (F.col("size") > 0))
    plan = plan.withColumnRenamed("source", "of")
    unused = sizes.join(broadcast_if_small(plan), F.col("source").eqNullSafe(F.col("of"))).filter(~in_cut)
    # The smallest unused document goes in as well where that ends nearer to the target.
    last = (
        unused.filter((F.col("size") > 0) & (F.col("size") < 2 * F.col("rest")))
        .groupBy(F.col("source").alias("at_source"))
        .agg(F.min(F.struct("size", "key")).alias("last"))
    )
    plan = plan.join(last, F.col("of").eqNullSafe(F.col("at_source")), "left").select(
        "of", "source_size", "target", "whole", "cuts", "last"
    )
    is_last = F.struct("size", "key").eqNullSafe(F.col("last"))
    mixed = packed.join(broadcast_if_small(plan.checkpoint()), F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "copies", F.col("whole") + (in_cut | is_last).cast("long")
    )
    added = ["size", "source_size", "target", "copies"]
    return unpack(mixed, docs.columns, added, id=id_col, text=text_col, source=source_col)


def cycled_weights(docs: DataFrame, cycle: tuple[float, ...] = (5, 2, 1), source_col: str = "source") -> DataFrame:
    """One weight per source: the ``cycle`` again and again over the sources by name, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    sources = docs.select(F.col(source_col).alias("source")).distinct()
    return sources.select("source", F.get(weights, place % len(cycle)).alias("weight"))


def mixing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes of it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    mixed = mix_sources(docs, cycled_weights(docs))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
