"""Near copies, shared passages and benchmark passages against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pandas as pd
import pytest

from tests.llm.odd_rows import ODD_TEXTS, documents
from tidyflow.llm.decontamination import contamination_job, mark_contamination
from tidyflow.llm.near_copies import group_near_copies, keep_one_of_each, runs_needed
from tidyflow.sources.tables import read_table


def _words(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def _classes(texts):
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := t.split()) else set() for t in texts]
    links = [[j for j, b in enumerate(sets) if i != j and a and b and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    label = list(range(len(texts)))
    while (lower := [min([label[i], *(label[j] for j in links[i])]) for i in range(len(texts))]) != label:
        label = lower
    return {i + 1: (c + 1, len(links[i])) for i, c in enumerate(label)}


def test_near_copies_match_brute_force(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(12):
        base = _words(rng, 200)
        for edits in (0, 0, 1, 3, 6, 12):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    found = group_near_copies(documents(spark, texts))
    assert {r.id: (r.class_id, r.n_links) for r in found.collect()} == _classes(texts)
    assert runs_needed(0.8, 0.99) < runs_needed(0.8, 0.9999)


def test_a_large_group_of_near_copies_is_compared_in_pieces(spark):
    base = _words(random.Random(4), 300)
    texts = [" ".join([*base[:i], "changed", *base[i + 1 :]]) for i in range(300)] * 2 + [" ".join([*base, f"x{i}"]) for i in range(300)]
    rows = group_near_copies(documents(spark, texts), recall=0.999999).collect()
    assert {r.class_id for r in rows} == {1} and {r.n_links for r in rows} == {899}


def test_near_copies_of_odd_rows(spark):
    docs = documents(spark, ODD_TEXTS)
    found = {r.id: (r.class_id, r.n_links) for r in group_near_copies(docs).collect()}
    assert found == {i: (i, 0) for i in (1, 2, 3, 6, 7, 8)} | {4: (4, 1), 5: (4, 1)}
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 4, 6, 7, 8]
    assert group_near_copies(docs.filter("false")).count() == 0


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_contamination_matches_brute_force(spark, sf_dir):
    patterns = {}
    for item in read_table(spark, sf_dir, "benchmark").collect():
        words = WORD.findall((item.text or "").translate(LOWER))
        n = min(10, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            patterns.setdefault(tuple(words[i : i + n]), set()).add(str(item.item_id))
    want = set()
    for doc in read_table(spark, sf_dir, "documents").collect():
        words, hit, items = WORD.findall((doc.text or "").translate(LOWER)), set(), set()
        for n in {len(p) for p in patterns}:
            for i in range(len(words) - n + 1):
                if found := patterns.get(tuple(words[i : i + n])):
                    hit.update(range(i, i + n))
                    items |= found
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        want.add((doc.doc_id, len(words), len(hit), len(items), digest, bool(hit)))
    assert {tuple(r) for r in contamination_job(spark, sf_dir).collect()} == want


def test_contamination_by_short_items_in_blocks(spark):
    items = spark.createDataFrame([(1, "Big CAT"), (10, "cat"), (2, None), (3, "!"), (None, "dog")], "item_id int, text string")
    docs = documents(spark, ["a big, cat ran", "the dog", "École cats", *ODD_TEXTS])
    for block_chars in (1, 1000):
        rows = {r.doc_id: r for r in mark_contamination(docs, items, block_chars=block_chars).collect()}
        assert (rows[1].hits, rows[1]["items"], rows[1].n_words) == ([1, 2], ["1", "10"], 4)
        assert (rows[2].hits, rows[2]["items"]) == ([1], []) and not any(rows[i].hits for i in range(3, 12))
    assert mark_contamination(docs, items.filter("false")).filter("size(hits) > 0").count() == 0
