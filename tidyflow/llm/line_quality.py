"""Reject low-quality documents: fixed rules on the text, then lines that a host repeats everywhere."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyflow.llm.columns import broadcast_if_small, pack, unpack
from tidyflow.llm.lines import BLANKS, fingerprint, line_key, lines_of, without_lines
from tidyflow.llm.words import NOT_SPACE, windows, word_hashes
from tidyflow.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
WORD = r"[^\x20\x09-\x0D]+"
STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_IS_SYMBOL = np.isin(np.arange(256), np.frombuffer(SYMBOLS, dtype=np.uint8))
#: First bytes of characters other than white space.
_STARTS_CHAR = NOT_SPACE & ((np.arange(256) & 0xC0) != 0x80)


def text_stats(text: str | None) -> tuple[int, int, int, int, int]:
    """The values of ``STATS`` for a whole text."""
    if not text:
        return 0, 0, 0, 0, 0
    data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    words = word_hashes(text, NOT_SPACE, fold_case=False)
    repeated = 0
    if len(words) >= 3:
        _, which, counts = np.unique(windows(words, 3), return_inverse=True, return_counts=True)
        again = counts[which] > 1
        inside = np.zeros(len(words), dtype=bool)
        for k in range(3):
            inside[k : k + len(again)] |= again
        repeated = int(inside.sum())
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return (
        len(words),
        int(_STARTS_CHAR[data].sum()),
        int(_IS_SYMBOL[data].sum()),
        len(lines) - len(set(lines)),
        repeated,
    )


def _stats(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        yield pd.DataFrame([text_stats(text) for text in batch], columns=STATS)


def filter_by_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_docs: int = 10,
    max_host_percent: float = 2,
    min_left_percent: float = 50,
) -> DataFrame:
    """Drop the lines that a host puts on many documents; judge documents by what is left.

    A line, compared by :func:`~tidyflow.llm.lines.line_key`, is boilerplate
    on a host when at least ``min_docs`` of the host's documents, and more
    than ``max_host_percent`` of them, have it.  Documents with equal texts
    count once, so that copies do not make their own text boilerplate.

    Adds the counts of ``STATS``, ``n_boilerplate_words``, ``base_failed``
    (fewer than ``min_words`` words, or more than ``max_repeat_percent`` of
    them in repeated three-word runs) and ``kept``: false if ``base_failed``
    or if less than ``min_left_percent`` of the words are outside boilerplate.
    The text comes back without its boilerplate lines.

    A null text has no words, fails and stays null.  Documents without a
    host count as one host's.  Rows with equal id, host and text are treated
    alike.

    Lines travel as hashes with their word counts, combined before each
    shuffle; the texts move only if the result's texts are asked for.
    """
    packed = pack(docs, id=id_col, text=text_col, host=host_col).withColumn("mark", F.xxhash64("text"))
    keys = F.transform(lines_of(F.col("text")), line_key)
    hashed = F.transform(
        keys,
        lambda key, pos: F.when(
            key != "",
            F.struct(pos.alias("pos"), fingerprint(key).alias("line"), F.regexp_count(key, F.lit(WORD)).alias("words")),
        ),
    )
    lines = packed.select("id", "host", "mark", F.array_compact(hashed).alias("lines"))
    sizes = (
        packed.groupBy(F.col("host").alias("of_host"))
        .agg(F.count_distinct("mark").alias("host_docs"))
        .filter(F.col("host_docs") >= min_docs)
    )
    boilerplate = (
        lines.select("host", "mark", F.explode(F.array_distinct("lines.line")).alias("line"))
        .groupBy("host", "line")
        .agg(F.count_distinct("mark").alias("docs"))
        .filter(F.col("docs") >= min_docs)
        .join(broadcast_if_small(sizes), F.col("host").eqNullSafe(F.col("of_host")))
        .filter(100 * F.col("docs") > max_host_percent * F.col("host_docs"))
        .select("of_host", F.col("line").alias("its_line"))
        .checkpoint()
    )
    found = (
        lines.select("id", "host", "mark", F.explode("lines").alias("at"))
        .join(
            broadcast_if_small(boilerplate),
            F.col("host").eqNullSafe(F.col("of_host")) & (F.col("at.line") == F.col("its_line")),
        )
        .groupBy(F.col("id").alias("at_id"), F.col("host").alias("at_host"), F.col("mark").alias("at_mark"))
        .agg(F.map_from_entries(F.collect_set(F.struct("at.pos", "at.words"))).alias("removed"))
    )
    stats = F.pandas_udf(_stats, ", ".join(f"{name} long" for name in STATS)).asNondeterministic()
    judged = packed.withColumn("stats", stats("text")).join(
        found,
        F.col("id").eqNullSafe(F.col("at_id"))
        & F.col("host").eqNullSafe(F.col("at_host"))
        & F.col("mark").eqNullSafe(F.col("at_mark")),
        "left",
    )
    lost = F.aggregate(F.map_values("removed"), F.lit(0).cast("long"), lambda a, n: a + n)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    judged = (
        judged.select("*", *[f"stats.{name}" for name in STATS])
        .withColumn("n_boilerplate_words", F.coalesce(lost, F.lit(0)))
        .withColumn("base_failed", failed)
        .withColumn(
            "kept",
            ~F.col("base_failed")
            & (100 * (F.col("n_words") - F.col("n_boilerplate_words")) >= min_left_percent * F.col("n_words")),
        )
        .withColumn(
            "text",
            F.when(F.col("removed").isNull() | F.col("text").isNull(), F.col("text")).otherwise(
                without_lines(F.col("text"), F.map_keys("removed"))
            ),
        )
    )
    added = [*STATS, "n_boilerplate_words", "base_failed", "kept"]
    return unpack(judged, docs.columns, added, id=id_col, text=text_col, host=host_col)


def line_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the counts that the rules use, and whether it is kept."""
    judged = filter_by_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text", "source"))
    return judged.select("doc_id", *STATS, "base_failed", "kept", "n_boilerplate_words")
