"""Find passages of benchmark items in documents by multi-pattern search over words.

The search is Wu and Manber's, with words as its alphabet.  Every pattern (a
run of item words) has the same length.  A table tells for each pair of
neighbouring words how far from a pattern's end it can stand; a pair that no
pattern has lets the search skip almost a whole pattern length.  Where the
shift is zero, the last pair selects a bucket of patterns, and comparing the
words decides.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyflow.llm.columns import pack, unpack
from tidyflow.sources.tables import read_table

#: Words in UTF-8 after lower-casing A to Z: digits, letters and all beyond ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
FOUND = "n_words long, hits array<int>, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    return WORD.findall(text.encode("utf-8", "replace").lower()) if text else []


class PatternTable:
    """Shift table and suffix buckets for patterns of one length."""

    def __init__(self, patterns: dict[tuple[bytes, ...], set[str]], length: int):
        self.length = length
        self.block = min(2, length)
        self.longest_shift = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set[str]]] = defaultdict(dict)
        for pattern, items in patterns.items():
            for end in range(self.block, length + 1):
                block = pattern[end - self.block : end]
                self.shift[block] = min(self.shift.get(block, self.longest_shift), length - end)
            self.buckets[pattern[-self.block :]][pattern] = items

    def search(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """Start of every occurrence, with the items that have the pattern."""
        end = self.length
        while end <= len(words):
            block = tuple(words[end - self.block : end])
            shift = self.shift.get(block, self.longest_shift)
            if shift == 0:
                items = self.buckets[block].get(tuple(words[end - self.length : end]))
                if items is not None:
                    yield end - self.length, items
                shift = 1
            end += shift


def pattern_tables(items: list[tuple[object, str | None]], window: int) -> list[PatternTable]:
    """One table per pattern length: ``window`` words, or a whole shorter item."""
    patterns: dict[int, dict[tuple[bytes, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    for item_id, text in items:
        words = words_of(text)
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if length else 0):
            patterns[length][tuple(words[start : start + length])].update([] if item_id is None else [str(item_id)])
    return [PatternTable(found, length) for length, found in sorted(patterns.items())]


def _scanner(spark: SparkSession, items: list[tuple[object, str | None]], window: int) -> Callable:
    sent = spark.sparkContext.broadcast(items)
    built: list[list[PatternTable]] = []

    @F.pandas_udf(FOUND)
    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        if not built:
            built.append(pattern_tables(sent.value, window))
        for batch in texts:
            rows = []
            for text in batch:
                words = words_of(text)
                hits: set[int] = set()
                found: set[str] = set()
                for table in built[0]:
                    for start, names in table.search(words):
                        hits.update(range(start, start + table.length))
                        found |= names
                rows.append((len(words), sorted(hits), sorted(found)))
            yield pd.DataFrame(rows, columns=["n_words", "hits", "items"])

    # Keeps filters on the result from running the search twice.
    return scan.asNondeterministic()


def _blocks(items: DataFrame, id_col: str, text_col: str, block_chars: int) -> Iterator[list[tuple[object, str | None]]]:
    """The items in lists of about ``block_chars`` characters; there is always one list."""
    block, chars = [], 0
    for row in items.select(id_col, text_col).toLocalIterator():
        if block and chars + len(row[1] or "") > block_chars:
            yield block
            block, chars = [], 0
        block.append((row[0], row[1]))
        chars += len(row[1] or "")
    yield block


def mark_contamination(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 10,
    block_chars: int = 20_000_000,
) -> DataFrame:
    """Add to each document the benchmark items that it quotes.

    A window is ``window`` consecutive words of an item; an item of fewer
    words, but not none, is one window.  Adds ``n_words``, ``hits`` (sorted
    positions, from 0, of the words inside any occurrence of a window) and
    ``items`` (the ids, as text, of the items with occurring windows).

    A null text has no words, so nothing is found in it or for it.  An item
    without an id marks words but is not named; items that share an id count
    as one.  With no items at all, nothing is marked.

    The documents are not shuffled.  The items go to every task in blocks of
    ``block_chars`` characters, which bounds a task's memory; more than one
    block takes one pass over the documents each.
    """
    spark = docs.sparkSession
    packed = pack(docs, text=text_col)
    for k, block in enumerate(_blocks(items, item_id, item_text, block_chars)):
        scan = _scanner(spark, block, window)
        if k == 0:
            packed = packed.withColumn("found", scan("text"))
            continue
        # The earlier pass is written out, so that no task holds the tables of two blocks.
        packed = packed.checkpoint().withColumn("more", scan("text"))
        packed = packed.withColumn(
            "found",
            F.struct(
                F.col("found.n_words").alias("n_words"),
                F.array_sort(F.array_union("found.hits", "more.hits")).alias("hits"),
                F.array_sort(F.array_union("found.items", "more.items")).alias("items"),
            ),
        ).drop("more")
    added = ["n_words", "hits", "items"]
    return unpack(packed.select("*", *[f"found.{c}" for c in added]), docs.columns, added, text=text_col)


def contamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and a digest of the items it quotes."""
    found = mark_contamination(
        read_table(spark, tables_dir, "documents").select("doc_id", "text"), read_table(spark, tables_dir, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
