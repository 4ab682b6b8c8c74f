"""Group near copies: a chosen-path join on the Jaccard similarity of word n-grams.

A text is the set of its word n-grams.  Each run deals the sets into buckets
by one token sampled from each, the same for equal sets and likely the same
for similar ones.  Buckets that are too large are split again on further
sampled tokens, two per bucket, chosen by the bucket's own path.  Small
buckets are compared set by set.  A pair can miss each other in one run, so
runs are repeated until the target recall is reached.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyflow.llm.columns import pack, unpack
from tidyflow.llm.components import components
from tidyflow.llm.words import mix, seeds, windows, word_hashes
from tidyflow.sources.tables import read_table

#: How often a bucket is split at most, the sampled tokens to choose from, and those chosen at each split.
SPLITS, CHOICES, CHOSEN = 3, 16, 2
#: Sets that one task compares at a time.
BUCKET_SETS = 500
COLUMNS = 4096


def runs_needed(similarity: float, recall: float) -> int:
    """Runs that a pair of the least similarity needs to share a bucket with the target probability."""
    meets = 1.0
    for _ in range(SPLITS):
        meets = 1 - (1 - similarity * meets) ** CHOSEN
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - similarity * meets)))


def token_set(text: str | None, words: int) -> np.ndarray:
    return np.unique(windows(word_hashes(text), words))


def _sketches(texts: Iterator[pd.Series], words: int, samples: int) -> Iterator[pd.DataFrame]:
    """Two hashes that stand for the whole set, and its sampled tokens; null for a text without words."""
    odd = seeds(samples + 1, 200) | np.uint64(1)
    for batch in texts:
        rows = []
        for text in batch:
            tokens = token_set(text, words)
            if len(tokens) == 0:
                rows.append((None, None, None))
                continue
            whole = mix(tokens).sum(), mix(tokens ^ odd[-1]).sum()
            sampled = np.array([(tokens * seed).min() for seed in odd[:-1]])
            rows.append((*(int(x.view(np.int64)) for x in whole), sampled.view(np.int64)))
        out = pd.DataFrame(rows, columns=["a", "b", "sampled"])
        yield out.astype({"a": "Int64", "b": "Int64"})


def _buckets(texts: DataFrame, runs: int) -> DataFrame:
    """``node``, ``path`` and ``parts`` for every bucket of two or more texts that a text is in.

    ``parts`` is the number of pieces that a bucket has which the last split left too large.
    """
    roots = F.array(*[F.xxhash64(F.lit(run), F.get("sampled", F.lit(run))) for run in range(runs)])
    level = texts.select("node", "sampled", F.explode(roots).alias("path"))
    done = []
    for split in range(SPLITS + 1):
        level = level.checkpoint()
        sizes = level.groupBy("path").agg(F.count("*").alias("size")).filter("size > 1").checkpoint()
        sized = level.join(sizes, "path")
        last = split == SPLITS or sizes.filter(F.col("size") > BUCKET_SETS).isEmpty()
        parts = F.ceil(F.col("size") / BUCKET_SETS).cast("int")
        done.append(sized.filter(F.lit(last) | (F.col("size") <= BUCKET_SETS)).select("node", "path", parts.alias("parts")))
        if last:
            break
        children = F.array(*[_child(runs, k) for k in range(CHOSEN)])
        level = sized.filter(F.col("size") > BUCKET_SETS).select("node", "sampled", F.explode(children).alias("path"))
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out


def _child(first: int, k: int) -> Column:
    """The bucket's path lengthened by the k-th token that the path itself chooses.

    Paths of different runs choose differently, so that two texts that part
    in one run can stay together in the next.
    """
    choice = F.pmod(F.col("path") + k, F.lit(CHOICES)).cast("int") + first
    return F.xxhash64("path", choice, F.get("sampled", choice))


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """The size of every pair's intersection."""
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    place = np.cumsum(shared) - 1
    kept = shared[column]
    owner, column = owner[kept], place[column[kept]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((n, n), dtype=np.float32)
    for start in range(0, int(shared.sum()), COLUMNS):
        first, last = np.searchsorted(column, (start, start + COLUMNS))
        has = np.zeros((n, min(COLUMNS, int(shared.sum()) - start)), dtype=np.float32)
        has[owner[first:last], column[first:last] - start] = 1
        total += has @ has.T
    return total


def _compare(bucket: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Per text of one bucket: the smallest text it is linked to there, and its links first seen there."""
    bucket = bucket.sort_values("node", ignore_index=True)
    sets = [np.frombuffer(tokens, dtype=np.uint32) for tokens in bucket["tokens"]]
    sizes = np.array([len(s) for s in sets], dtype=np.float32)
    shared = shared_counts(sets)
    linked = shared >= similarity * (sizes[:, None] + sizes - shared) - 1e-3
    part, node = bucket["part"].to_numpy(), bucket["node"].to_numpy()
    linked &= node[:, None] != node
    if bucket["i"].iat[0] != bucket["j"].iat[0]:
        linked &= part[:, None] != part
    if not linked.any():
        return pd.DataFrame({"node": [], "root": [], "links": []}, dtype="int64")
    path = bucket["path"].iat[0]
    met = shared_counts([np.unique(p[p < path]) for p in map(np.asarray, bucket["paths"])]) > 0
    links = (linked & ~met) @ bucket["copies"].to_numpy()
    root = np.arange(len(bucket))
    while True:
        lower = np.minimum(root, np.where(linked, root, len(root)).min(axis=1))
        if (lower == root).all():
            break
        root = lower
    found = linked.any(axis=1)
    return pd.DataFrame({"node": node[found], "root": node[root[found]], "links": links[found]})


def _compare_buckets(batches: Iterator[pd.DataFrame], similarity: float) -> Iterator[pd.DataFrame]:
    """Compare buckets that arrive one after another, each possibly over several batches."""
    keys = ["path", "i", "j"]
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        values = rows[keys].to_numpy()
        starts = np.flatnonzero(np.append(True, (values[1:] != values[:-1]).any(axis=1))) if len(rows) else []
        for start, end in zip(starts[:-1], starts[1:], strict=True):
            if end - start > 1:
                yield _compare(rows.iloc[start:end], similarity)
        rest = rows.iloc[starts[-1] :] if len(rows) else None
    if rest is not None and len(rest) > 1:
        yield _compare(rest, similarity)


def group_near_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 5,
    similarity: float = 0.8,
    recall: float = 0.9999,
) -> DataFrame:
    """``id``, ``class_id`` and ``n_links`` for every document.

    Documents are linked if the sets of their runs of ``words`` words have a
    Jaccard similarity of ``similarity`` or more; a text of fewer words, but
    not none, is one run.  ``n_links`` counts the documents that one is
    linked to, and ``class_id`` is the smallest id that links lead to.  Links
    are checked on the full sets; at least ``recall`` of the pairs at the
    least similarity are found, and more of closer ones.

    A text without words, or null, has no links, nor has a document without
    an id.  Rows that share an id count as copies if their sets are equal.

    Equal sets are joined into one first, however many there are.  Buckets
    that stay large hold different texts that are all alike; they are
    compared piece by piece in separate tasks, with one row per text as the
    result, never one per pair.
    """
    runs = runs_needed(similarity, recall)
    samples = runs + CHOICES

    def sketches(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        return _sketches(texts, words, samples)

    def tokens(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(lambda text: token_set(text, words).astype(np.uint32).tobytes())

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketch = F.pandas_udf(sketches, "a long, b long, sampled array<long>").asNondeterministic()
    known = rows.select("id", sketch("text").alias("s")).select("id", "s.*").checkpoint()
    texts = (
        known.filter("id is not null and a is not null")
        .groupBy("a", "b")
        .agg(F.min("id").alias("node"), F.count("*").alias("copies"), F.first("sampled").alias("sampled"))
        .checkpoint()
    )
    member = (
        _buckets(texts, runs)
        .groupBy("node")
        .agg(F.collect_list(F.struct("path", "parts")).alias("buckets"))
        .join(texts.select("node", "copies"), "node")
    )
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    pieces = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1), lambda k: F.struct(F.least("part", k).alias("i"), F.greatest("part", k).alias("j"))
    )
    dealt = (
        rows.join(member, F.col("id") == F.col("node"))
        .select("node", "copies", "buckets", F.pandas_udf(tokens, "binary").asNondeterministic()("text").alias("tokens"))
        .select("node", "copies", "tokens", F.col("buckets.path").alias("paths"), F.explode("buckets").alias("bucket"))
        .select("node", "copies", "tokens", "paths", "bucket.*")
        .withColumn("part", part)
        .select("*", F.explode(pieces).alias("piece"))
        .select("path", "piece.*", "part", "node", "copies", "paths", "tokens")
        .repartition("path", "i", "j")
        .sortWithinPartitions("path", "i", "j")
    )
    found = dealt.mapInPandas(
        lambda batches: _compare_buckets(batches, similarity), "node long, root long, links long"
    ).checkpoint()
    classes = components(found, "node", "root").withColumnRenamed("component", "class")
    linked = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = (
        texts.select("a", "b", "node", "copies")
        .join(classes, "node", "left")
        .join(linked, "node", "left")
        .select(
            *["a", "b"],
            F.coalesce("class", "node").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
        .checkpoint()
    )
    return known.join(named, ["a", "b"], "left").select(
        "id",
        F.when(F.col("id").isNotNull(), F.coalesce("class_id", "id")).alias("class_id"),
        F.when(F.col("id").isNotNull(), F.coalesce("n_links", F.lit(0))).otherwise(0).alias("n_links"),
    )


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with only the one with the smallest id of each class of near copies."""
    packed = pack(docs, id=id_col, text=text_col)
    extra = group_near_copies(packed, "id").filter("class_id <> id").select(F.col("id").alias("extra")).distinct()
    kept = packed.join(extra, F.col("id") == F.col("extra"), "left_anti")
    return unpack(kept, docs.columns, [], id=id_col, text=text_col)


def near_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its class of near copies and the number of documents it is linked to."""
    return group_near_copies(read_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")
