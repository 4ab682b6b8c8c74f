"""Rows made up for the tests: nulls, empty and repeated texts, and columns with the operators' own names."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, source string, lang string, id string, rest int, line string, size int, hits int"


def documents(spark, texts, sources=None, langs=None):
    """One document per text, with ids from 1, and further columns whose names operators use themselves."""
    sources, langs = sources or ["s"] * len(texts), langs or ["en"] * len(texts)
    rows = [(i, t, s, g, f"x{i}", i, "l", 7, 9) for i, (t, s, g) in enumerate(zip(texts, sources, langs, strict=True), 1)]
    return spark.createDataFrame(rows, SCHEMA)


ODD_TEXTS = [None, "", " \n\t", "word", "word", "!?", "\n\n", "é " * 30_000]
