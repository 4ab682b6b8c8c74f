"""Token totals by source, language and tokenizer, kept up to date by signed changes.

A store is a folder of two tables that are only appended to: ``deltas``, the
sums of each batch's signed changes, and ``commits``, which names the write
that counts for each batch.  Totals are sums of deltas, so a batch costs what
changed in it, not what the corpus holds.  :func:`compact` sums up the deltas
so far, so that totals stay quick to read after many batches.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyflow.llm.columns import pack, unpack
from tidyflow.llm.encoders import ByteLevelEncoder
from tidyflow.operators.tables import existing_table

KEYS = ["source", "lang", "tokenizer"]
RANKS_FILE = "byte_bpe_50k.tiktoken"


@lru_cache(maxsize=2)
def _encoder(ranks: bytes) -> ByteLevelEncoder:
    pairs = (line.split() for line in ranks.splitlines())
    return ByteLevelEncoder({base64.b64decode(token): int(rank) for token, rank in pairs})


def count_tokens(docs: DataFrame, ranks_path: str, text_col: str = "text") -> DataFrame:
    """Add ``tokenizer`` (the rank file's name, its version) and ``n_tokens`` of the whole text; 0 for null.

    ``ranks_path`` is read where the job starts; the vocabulary is sent to the tasks.
    """
    with open(ranks_path, "rb") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(sent.value)
        for batch in batches:
            yield pd.Series([len(encoder.encode(text)) if text else 0 for text in batch], dtype="int64")

    packed = pack(docs, text=text_col).select(
        "*",
        F.lit(os.path.basename(ranks_path)).alias("tokenizer"),
        F.pandas_udf(count, "long")("text").alias("n_tokens"),
    )
    return unpack(packed, docs.columns, ["tokenizer", "n_tokens"], text=text_col)


def signed_changes(added: DataFrame | None, removed: DataFrame | None) -> DataFrame:
    """Sum a batch's changes: added rows count up, removed rows down.

    Both have ``source``, ``lang``, ``tokenizer`` and ``n_tokens``.  A revised
    document is in both: as it was in ``removed``, as it is in ``added``.
    """
    parts = [
        rows.select(*KEYS, F.lit(sign).alias("n_docs"), (sign * F.coalesce("n_tokens", F.lit(0))).alias("n_tokens"))
        for rows, sign in ((added, 1), (removed, -1))
        if rows is not None
    ]
    if not parts:
        raise ValueError("a batch needs added or removed rows")
    changes = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return _summed(changes)


def _summed(changes: DataFrame) -> DataFrame:
    sums = changes.groupBy(*KEYS).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
    return sums.filter((F.col("n_docs") != 0) | (F.col("n_tokens") != 0))


def _committed(spark: SparkSession, store: str) -> DataFrame | None:
    """The write that counts for each batch: the first by name, should two writers have raced."""
    commits = existing_table(spark, f"{store}/commits")
    return None if commits is None else commits.groupBy("batch").agg(F.min("write").alias("write"))


def commit_batch(
    spark: SparkSession, store: str, batch: int, added: DataFrame | None = None, removed: DataFrame | None = None
) -> bool:
    """Add a batch of changes to the store; false if the batch was committed before.

    A batch that failed halfway left rows that no commit names, so it can be
    sent again, as can one whose success was not reported.
    """
    commits = _committed(spark, store)
    if commits is not None and not commits.filter(F.col("batch") == batch).isEmpty():
        return False
    write = uuid.uuid4().hex
    mark = [F.lit(batch).cast("long").alias("batch"), F.lit(write).alias("write")]
    signed_changes(added, removed).select(*mark, *KEYS, "n_docs", "n_tokens").write.mode("append").parquet(f"{store}/deltas")
    spark.range(1).select(*mark).write.mode("append").parquet(f"{store}/commits")
    return True


def token_totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens per source, language and tokenizer; null is a value of its own."""
    commits = _committed(spark, store)
    if commits is None:
        return spark.createDataFrame([], "source string, lang string, tokenizer string, n_docs long, n_tokens long")
    return _summed(spark.read.parquet(f"{store}/deltas").join(commits, ["batch", "write"]))


def compact(spark: SparkSession, store: str, new_store: str) -> None:
    """Write the store to a new folder with one row of deltas per total.

    The new store knows all batches of the old one, so none of them can count
    twice.  The totals stand under the last batch; its commit is written
    last, so a store that was left half written has no totals.
    """
    commits = _committed(spark, store)
    if commits is None:
        return
    last = commits.agg(F.max("batch").alias("batch")).first().batch
    write = uuid.uuid4().hex
    mark = [F.lit(last).cast("long").alias("batch"), F.lit(write).alias("write")]
    token_totals(spark, store).select(*mark, *KEYS, "n_docs", "n_tokens").coalesce(1).write.parquet(f"{new_store}/deltas")
    known = commits.select("batch", F.when(F.col("batch") == last, write).otherwise(F.col("write")).alias("write"))
    known.coalesce(1).write.parquet(f"{new_store}/commits")
