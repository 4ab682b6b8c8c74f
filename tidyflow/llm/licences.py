"""Find licence texts in documents by the Dice coefficient over word bigrams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyflow.llm.columns import pack, unpack
from tidyflow.llm.licence_texts import LICENCES
from tidyflow.llm.words import windows, word_hashes
from tidyflow.sources.tables import read_table

FOUND = "array<struct<licence:string,score:double,start_word:bigint,end_word:bigint>>"


@dataclass
class Template:
    licence: str
    bigrams: np.ndarray
    counts: np.ndarray
    size: int


class Templates(list[Template]):
    @cached_property
    def known(self) -> np.ndarray:
        """All bigrams of the templates, in order."""
        return np.unique(np.concatenate([t.bigrams for t in self]))

    @cached_property
    def holds(self) -> np.ndarray:
        """Per known bigram and template, whether the template has it."""
        return np.stack([np.isin(self.known, t.bigrams) for t in self], axis=1)


def templates_of(licences: list[tuple[str, str]]) -> Templates:
    out = Templates()
    for licence, text in licences:
        bigrams = windows(word_hashes(text), 2)
        out.append(Template(licence, *np.unique(bigrams, return_counts=True), len(bigrams)))
    return out


def dice(bigrams: np.ndarray, template: Template) -> float:
    """Twice the shared bigrams over those of both, repeats counted."""
    found, counts = np.unique(bigrams, return_counts=True)
    _, ours, theirs = np.intersect1d(found, template.bigrams, assume_unique=True, return_indices=True)
    shared = np.minimum(counts[ours], template.counts[theirs]).sum()
    return 2 * float(shared) / (len(bigrams) + template.size)


def find_licences(text: str | None, templates: Templates, min_score: float) -> list[tuple]:
    """The best passage per licence that scores ``min_score``: (licence, score, start word, end word).

    Where passages overlap, the one that shares most bigrams with its
    template stands, and of equals the one with the highest score.  So a
    licence's own text counts before others that it mentions, and before
    those of its other versions.
    """
    words = word_hashes(text)
    if len(words) < 2:
        return []
    bigrams = windows(words, 2)
    nearest = np.minimum(np.searchsorted(templates.known, bigrams), len(templates.known) - 1)
    places = np.flatnonzero(templates.known[nearest] == bigrams)
    held = templates.holds[nearest[places]]
    best: dict[str, tuple[int, float, int, int]] = {}
    for template, n_hits, is_hit in zip(templates, held.sum(axis=0).tolist(), held.T, strict=True):
        # A passage of n bigrams shares at most min(n, size), which bounds both its size and what it must share.
        least = min_score * template.size / (2 - min_score)
        if n_hits < least:
            continue
        hits = places[is_hit]
        longest = int((2 - min_score) * template.size / min_score)
        ends = np.searchsorted(hits, hits + longest)
        inside = ends - np.arange(len(hits))
        firsts = np.flatnonzero(inside >= least)
        # The template's own length from here on, and up to the last shared bigram within the size bound.
        lasts = np.concatenate([np.searchsorted(hits, hits[firsts] + template.size), ends[firsts]]) - 1
        firsts = np.tile(firsts, 2)
        # No passage scores more than if the template shared all its known bigrams; the most promising come first.
        most = 2 * (lasts - firsts + 1) / (hits[lasts] - hits[firsts] + 1 + template.size)
        top = (min_score, 0, 0)
        for i in np.argsort(-most, kind="stable").tolist():
            if most[i] < top[0]:
                break
            start, end = int(hits[firsts[i]]), int(hits[lasts[i]]) + 1
            top = max(top, (dice(bigrams[start:end], template), -start, end))
        score, start, end = top[0], -top[1], top[2]
        if end:
            shared = round(score * (end - start + template.size) / 2)
            best[template.licence] = max(best.get(template.licence, (0, 0.0, 0, 0)), (shared, score, -start, end + 1))
    found: list[tuple] = []
    for licence, (_, score, start, end) in sorted(best.items(), key=lambda p: (-p[1][0], -p[1][1], p[0])):
        if all(end <= other[2] or -start >= other[3] for other in found):
            found.append((licence, score, -start, end))
    return found


def scan_licences(
    docs: DataFrame, text_col: str = "text", licences: list[tuple[str, str]] = LICENCES, min_score: float = 0.85
) -> DataFrame:
    """One row per document and licence found in it, with the best passage.

    Texts are compared as lower-case words.  Adds ``licence``, ``score`` (the
    Dice coefficient of the passage and the licence's wording) and the
    passage's ``start_word`` and ``end_word`` (from 0, end excluded).  Of
    equal passages the first is given.  Documents without a licence, such as
    null texts, have no row; repeated documents have theirs each.
    """
    templates = Templates(t for t in templates_of(licences) if t.size)

    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([find_licences(text, templates, min_score) if templates else [] for text in batch])

    packed = pack(docs, text=text_col).withColumn("found", F.explode(F.pandas_udf(scan, FOUND)("text")))
    added = ["licence", "score", "start_word", "end_word"]
    return unpack(packed.select("*", "found.*"), docs.columns, added, text=text_col)


def licence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences found in the documents, each with its best passage."""
    return scan_licences(read_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")
