"""Identify languages with Bloom filters that hold one bit per language.

The model is one array of bit masks.  An n-gram that is typical of a language
sets the language's bit in a few slots; the AND of an n-gram's slots names
every language that has it, at the price of a known rate of false positives.
A text is given to the language that has the most of its n-grams once the
expected false positives are taken off.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyflow.llm.columns import broadcast_if_small, pack, unpack, written
from tidyflow.llm.words import mix, seeds
from tidyflow.sources.tables import read_table

UNKNOWN = "und"
SIZES = (2, 3, 4)
HASHES = 3
SLOT_BITS = 18
LANGUAGES_PER_MASK = 64
BLOCK = 1 << 19
_SIZE_SEEDS = seeds(8, 50)
_SLOT_SEEDS = seeds(HASHES, 70)
_ODD = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every character its lower-case letter, or 0 if it is no letter."""
    table = np.zeros(0x110000, dtype=np.uint64)
    for code in range(0x110000):
        if chr(code).isalpha():
            table[code] = ord(chr(code).lower()[0])
    return table


def grams(text: str | None) -> Iterator[np.ndarray]:
    """Hashes of the whole text's letter n-grams, a bounded block at a time.

    Runs of other characters count as one gap, which n-grams may hold at
    their ends only, so they show how words begin and end.
    """
    if not text:
        return
    text = unicodedata.normalize("NFC", text)
    longest = max(SIZES)
    for start in range(0, len(text), BLOCK):
        piece = text[max(0, start - longest) : start + BLOCK]
        codes = np.frombuffer(f" {piece} ".encode("utf-32-le", "replace"), dtype=np.uint32)
        codes = _letters()[codes]
        codes = codes[(codes > 0) | np.append(True, codes[:-1] > 0)]
        for size in SIZES:
            n = len(codes) - size + 1
            if n <= 0:
                continue
            gram = np.full(n, _SIZE_SEEDS[size])
            for k in range(size):
                gram = gram * _ODD + codes[k : n + k]
            whole = np.ones(n, dtype=bool)
            for k in range(1, size - 1):
                whole &= codes[k : n + k] > 0
            yield mix(gram[whole])


@dataclass
class LanguageFilters:
    """Bit-sliced Bloom filters: ``slots[i, m]`` has the bits of languages 64*m to 64*m+63."""

    languages: list[str]
    slots: np.ndarray
    false_rate: np.ndarray

    @classmethod
    def build(cls, typical: dict[str, list[int]]) -> LanguageFilters:
        """From each language's typical n-gram hashes."""
        languages = sorted(typical)
        masks = max(1, -(-len(languages) // LANGUAGES_PER_MASK))
        slots = np.zeros((1 << SLOT_BITS, masks), dtype=np.uint64)
        rates = []
        for i, language in enumerate(languages):
            mask, bit = divmod(i, LANGUAGES_PER_MASK)
            held = np.zeros(1 << SLOT_BITS, dtype=bool)
            for slot in _slots(np.array(typical[language], dtype=np.int64).view(np.uint64)):
                held[slot] = True
            slots[held, mask] |= np.uint64(1 << bit)
            rates.append(held.mean() ** HASHES)
        return cls(languages, slots, np.array(rates))

    def shares(self, text: str | None) -> np.ndarray:
        """Per language, the share of the text's n-grams that it has, false positives taken off."""
        counts, total = np.zeros(len(self.languages)), 0
        for found in grams(text):
            first, *others = _slots(found)
            masks = self.slots[first]
            for slot in others:
                masks &= self.slots[slot]
            for i in range(len(self.languages)):
                mask, bit = divmod(i, LANGUAGES_PER_MASK)
                counts[i] += np.count_nonzero(masks[:, mask] & np.uint64(1 << bit))
            total += len(found)
        return np.clip((counts / max(total, 1) - self.false_rate) / (1 - self.false_rate), 0, 1)


def _slots(found: np.ndarray) -> list[np.ndarray]:
    return [((found * (seed | np.uint64(1))) >> np.uint64(64 - SLOT_BITS)).astype(np.int64) for seed in _SLOT_SEEDS]


def _sample(labelled: DataFrame, per_language: int) -> DataFrame:
    """Up to ``per_language`` rows of each language, picked by a hash of their id.

    Only the lowest hashes, about twice as many as wanted, are put in order,
    so that no task grows with a language's documents.
    """
    ids = written(labelled.groupBy("lang").agg(F.approx_count_distinct("id").alias("ids")))
    place = F.xxhash64("id")
    lowest = (
        labelled.select("id", "lang")
        .join(broadcast_if_small(ids), "lang")
        .filter(place / 2.0**64 + 0.5 <= 2 * per_language / F.col("ids"))
    )
    order = Window.partitionBy("lang").orderBy(place, "id")
    chosen = (
        lowest.withColumn("place", F.row_number().over(order))
        .filter(F.col("place") <= per_language)
        .select("id", "lang")
        .distinct()
    )
    return labelled.join(broadcast_if_small(chosen), ["id", "lang"], "left_semi")


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for language, texts in batch.groupby("lang")["text"]:
            seen = [np.unique(np.concatenate(parts)) for text in texts if (parts := list(grams(text)))]
            if seen:
                found, docs = np.unique(np.concatenate(seen), return_counts=True)
                yield pd.DataFrame({"lang": language, "gram": found.view(np.int64), "docs": docs.astype(np.int64)})


def fit_languages(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    per_language: int = 1000,
    grams_per_language: int = 3000,
) -> LanguageFilters:
    """Learn each language's typical n-grams from labelled documents.

    Typical are the ``grams_per_language`` n-grams found in the most
    documents of the language, out of a sample of at most ``per_language``
    documents of each.  Rows with a null id, text or language teach nothing.
    The driver gets only those n-grams, a fixed number per language.
    """
    rows = labelled.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
    ).dropna()
    counts = (
        _sample(rows, per_language)
        .select("lang", "text")
        .mapInPandas(_count_grams, "lang string, gram long, docs long")
        .groupBy("lang", "gram")
        .agg(F.sum("docs").alias("docs"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("docs"), "gram")
    top = counts.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= grams_per_language)
    typical: dict[str, list[int]] = {}
    for row in top.select("lang", "gram").toLocalIterator():
        typical.setdefault(row.lang, []).append(row.gram)
    return LanguageFilters.build(typical)


def identify_languages(docs: DataFrame, model: LanguageFilters, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the share of n-grams typical of that language.

    A text that is null or has no letter gets ``und`` and score 0, as does
    every text when the model knows no language.  Of languages with equal
    shares, the first by name is taken.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        filters = sent.value
        for batch in texts:
            rows = []
            for text in batch:
                if not filters.languages or not text or not any(map(str.isalpha, text)):
                    rows.append((UNKNOWN, 0.0))
                    continue
                shares = filters.shares(text)
                best = int(np.argmax(shares))
                rows.append((filters.languages[best], float(shares[best])))
            yield pd.DataFrame(rows, columns=["lang_pred", "score"])

    added = ["lang_pred", "score"]
    packed = pack(docs, text=text_col).withColumn("found", predict.asNondeterministic()("text"))
    return unpack(packed.select("*", *[f"found.{c}" for c in added]), docs.columns, added, text=text_col)


def is_held_out(doc_id: Column) -> Column:
    """A fixed fifth of all documents, kept from the learning to measure accuracy on."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: whether it was held out of the learning, its language and the score."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = fit_languages(docs.filter(~is_held_out(F.col("doc_id"))))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
