"""Align the tokens that two tokenizers make of the same texts, and count which tokens meet.

Both tokenizers cut the same bytes, so tokens can be matched by the places
where they end.  Most tokens of ordinary text end together one after another,
at a constant shift between the two sequences; such stretches are jumped over
by comparing ever longer pieces.  Only where the cuts differ are the tokens
walked one at a time, after which the shift is a new one.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyflow.llm.columns import broadcast_if_small, pack, unpack, written
from tidyflow.llm.encoders import ByteLevelEncoder, PieceEncoder
from tidyflow.sources.tables import read_table

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
ADDED = ["n_a", "n_b", "n_groups", "groups", "pairs", "times"]
_SHAPE = "n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<long>"


#: Tokens compared first; most stretches of ordinary text are about as long.
FIRST_STEP = 8


def common_run(ends_a: list[int], ends_b: list[int], i: int, j: int) -> int:
    """How many tokens from ``i`` and ``j`` on end together, one by one.

    The length compared doubles while all are equal, then halves down to the
    first difference.
    """
    start, step, growing = i, FIRST_STEP, True
    while step:
        if ends_a[i : i + step] == ends_b[j : j + step]:
            i, j = i + step, j + step
            if i >= len(ends_a):
                return len(ends_a) - start
        else:
            growing = False
        step = step * 2 if growing else step // 2
    return i - start


def crossings(ends_a: list[int], ends_b: list[int]) -> tuple[list[int], list[int]]:
    """Positions of the tokens of both sides that overlap without ending together, in order."""
    cross_a, cross_b = [], []
    i = j = 0
    while i < len(ends_a):
        n = common_run(ends_a, ends_b, i, j)
        i, j = i + n, j + n
        if i < len(ends_a):
            end_a, end_b = ends_a[i], ends_b[j]
            while end_a != end_b:
                cross_a.append(i)
                cross_b.append(j)
                if end_a < end_b:
                    i += 1
                    end_a = ends_a[i]
                else:
                    j += 1
                    end_b = ends_b[j]
            i, j = i + 1, j + 1
    return cross_a, cross_b


@dataclass
class Vocabulary:
    """The bytes of each id and their number."""

    tokens: list[bytes]
    lengths: np.ndarray


@lru_cache(maxsize=4)
def _vocabulary(encoder: ByteLevelEncoder | PieceEncoder) -> Vocabulary:
    tokens = encoder.token_bytes()
    return Vocabulary(tokens, np.array([len(token) for token in tokens]))


@lru_cache(maxsize=2)
def _names(size_a: int, size_b: int) -> list[str]:
    """How each side's ids are written inside a group and at the end of their side of it."""
    return [f"{i}{mark}" for size, end in ((size_a, "|"), (size_b, ";")) for mark in (",", end) for i in range(size)]


def align_text(text: str | None, encoder_a: ByteLevelEncoder, encoder_b: PieceEncoder) -> tuple:
    """One text's numbers of tokens and groups, its groups, and its pairs of overlapping tokens with their numbers.

    Both sides read a space and the text; the second adds that space itself.
    A null or empty text, and one whose bytes either side does not give
    back, has no tokens.
    """
    nothing = (0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int32))
    if not text:
        return nothing
    ids, ends, sizes = [], [], []
    for encoder, read in ((encoder_a, f" {text}"), (encoder_b, text)):
        vocabulary, found = _vocabulary(encoder), encoder.encode(read)
        if b"".join([vocabulary.tokens[i] for i in found]) != f" {text}".encode():
            return nothing
        ids.append(np.array(found, dtype=np.int64))
        ends.append(np.cumsum(vocabulary.lengths[ids[-1]]))
        sizes.append(len(vocabulary.tokens))
    (ids_a, ids_b), (ends_a, ends_b), (size_a, size_b) = ids, ends, sizes
    cross_a, cross_b = (np.array(c, dtype=np.int64) for c in crossings(ends_a.tolist(), ends_b.tolist()))

    # Of two tokens that cross, the one that ends first stands inside a group; all others end one.
    last_a, last_b = np.ones(len(ids_a), dtype=np.int64), np.ones(len(ids_b), dtype=np.int64)
    a_first = ends_a[cross_a] < ends_b[cross_b]
    last_a[cross_a[a_first]] = 0
    last_b[cross_b[~a_first]] = 0
    end_a, end_b = np.flatnonzero(last_a), np.flatnonzero(last_b)

    # A group's tokens of the first side are written before those of the second.
    order = np.empty(len(ids_a) + len(ids_b), dtype=np.int64)
    before = np.append(0, end_b + 1)[np.cumsum(last_a) - last_a]
    order[np.arange(len(ids_a)) + before] = ids_a + last_a * size_a
    before = (end_a + 1)[np.cumsum(last_b) - last_b]
    order[np.arange(len(ids_b)) + before] = 2 * size_a + ids_b + last_b * size_b
    names = _names(size_a, size_b)
    groups = "".join([names[i] for i in order.tolist()])[:-1]

    links = ids_a[np.append(end_a, cross_a)] << 32 | ids_b[np.append(end_b, cross_b)]
    pairs, times = np.unique(links, return_counts=True)
    return len(ids_a), len(ids_b), len(end_a), groups, pairs, times.astype(np.int32)


def align_documents(
    docs: DataFrame, encoder_a: ByteLevelEncoder, encoder_b: PieceEncoder, text_col: str = "text"
) -> DataFrame:
    """Align both sides' tokens of every whole text; see :func:`align_text` for texts without tokens.

    Adds ``n_a``, ``n_b`` and ``n_groups``, the ``groups`` as
    ``a1,a2|b1;a3|b2,b3`` with the ids of both sides, and the pairs of
    tokens that overlap: ``pairs`` holds each once, as the first side's id
    times 2**32 plus the second's, and ``times`` how often it occurs.
    """
    sent = docs.sparkSession.sparkContext.broadcast((encoder_a, encoder_b))

    @F.pandas_udf(_SHAPE)
    def aligned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([align_text(text, *sent.value) for text in texts], columns=ADDED)

    packed = pack(docs, text=text_col).withColumn("found", aligned.asNondeterministic()("text"))
    return unpack(packed.select("*", *[f"found.{c}" for c in ADDED]), docs.columns, ADDED, text=text_col)


def count_pairs(aligned: DataFrame) -> DataFrame:
    """Per pair of tokens that overlap anywhere: ``pair``, the number of its ``links``, and if its second token has ``best`` none with more."""
    links = aligned.select(F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    counts = written(links.groupBy(F.col("link.pairs").alias("pair")).agg(F.sum("link.times").alias("links")))
    token_b = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)).alias("token_b")
    most = counts.groupBy(token_b).agg(F.max("links").alias("most"))
    return (
        counts.select("pair", "links", token_b)
        .join(broadcast_if_small(most), "token_b")
        .select("pair", "links", (F.col("links") == F.col("most")).alias("best"))
    )


def token_alignment_job(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Per document: its tokens on both sides, groups and links, and how usual its links are in all documents.

    ``n_best`` counts the links to the token that the second side's token
    meets most often anywhere, ``count_sum`` adds up how often each link's
    pair occurs anywhere.  ``tokenizers`` is the folder with both tokenizer
    files, by default the one that ``TOKENIZER_DIR`` names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_LEVEL_FILE), "rb") as file_a, open(os.path.join(folder, PIECE_FILE), "rb") as file_b:
        encoders = ByteLevelEncoder.from_json(file_a.read()), PieceEncoder(file_b.read())
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    aligned = written(
        align_documents(docs, *encoders).select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups", digest, "pairs", "times"
        )
    )
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    usual = (
        links.select("row", F.col("link.pairs").alias("pair"), F.col("link.times").cast("long").alias("times"))
        .join(broadcast_if_small(count_pairs(aligned), 1_000_000), "pair")
        .groupBy("row")
        .agg(
            F.sum("times").alias("n_links"),
            F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("times") * F.col("links")).alias("count_sum"),
        )
    )
    sums = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("n_links", "n_best", "count_sum")]
    return aligned.join(usual, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", *sums, "groups_sha256")
