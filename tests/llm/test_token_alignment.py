"""Aligned tokens of two tokenizers against a byte-by-byte comparison, on odd and random texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from functools import lru_cache

import pytest

from tests.llm.odd_rows import ODD_TEXTS, documents
from tidyflow.llm.encoders import ByteLevelEncoder, PieceEncoder
from tidyflow.llm.token_alignment import BYTE_LEVEL_FILE, PIECE_FILE, align_documents, align_text, common_run, token_alignment_job


@pytest.fixture(scope="module")
def encoders():
    folder = os.environ.get("TOKENIZER_DIR", "")
    if not os.path.exists(os.path.join(folder, PIECE_FILE)):
        pytest.skip("TOKENIZER_DIR names no folder with the tokenizer files")
    with open(os.path.join(folder, BYTE_LEVEL_FILE), "rb") as a, open(os.path.join(folder, PIECE_FILE), "rb") as b:
        return ByteLevelEncoder.from_json(a.read()), PieceEncoder(b.read())


_token_bytes = lru_cache(lambda encoder: encoder.token_bytes())


def byte_by_byte(text, encoders):
    """Groups and links from the token that each byte belongs to."""
    if not text:
        return 0, 0, [], []
    ids = [encoders[0].encode(f" {text}"), encoders[1].encode(text)]
    tokens = [[_token_bytes(encoder)[i] for i in side] for encoder, side in zip(encoders, ids, strict=True)]
    if any(b"".join(side) != f" {text}".encode() for side in tokens):
        return 0, 0, [], []
    of_byte = [[k for k, token in enumerate(side) for _ in token] for side in tokens]
    links = [(ids[0][a], ids[1][b]) for a, b in sorted(set(zip(*of_byte, strict=True)))]
    groups, start = [], 0
    for end in range(1, len(of_byte[0]) + 1):
        if end == len(of_byte[0]) or all(side[end] != side[end - 1] for side in of_byte):
            groups.append("|".join(",".join(str(own[k]) for k in sorted(set(side[start:end]))) for own, side in zip(ids, of_byte, strict=True)))
            start = end
    return len(ids[0]), len(ids[1]), groups, links


def test_common_runs_of_every_length():
    for n in range(40):
        a, b = [*range(1, n + 1), 1000, 1001], [*range(1, n + 1), 999, 1001]
        assert common_run(a, b, 0, 0) == n and common_run([0, *a], b, 1, 0) == n
        assert common_run(a[:n], b[:n], 0, 0) == n


def test_texts_align_as_byte_by_byte(encoders):
    source = random.Random(5)
    parts = ["the ", "naïve", " 東京", "\n\n", "  ", "<s>", "<|endoftext|>", "x" * 9, "123,4", "▁", "\x00", "🙂", "Donaudampfschiff "]
    texts = ["".join(source.choices(parts, k=source.randrange(1, 30))) for _ in range(200)] + [" " * 5000 + "x", *ODD_TEXTS]
    for text in texts:
        n_a, n_b, groups, links = byte_by_byte(text, encoders)
        found = align_text(text, *encoders)
        assert found[:4] == (n_a, n_b, len(groups), ";".join(groups))
        assert dict(zip(found[4].tolist(), found[5].tolist(), strict=True)) == Counter((a << 32) + b for a, b in links)


def test_links_are_counted_over_all_documents(spark, encoders, tmp_path):
    texts = ["The cat sat.", "The cat sat.", "Unbelievable, the cats!", *ODD_TEXTS]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    per_text = [byte_by_byte(text, encoders) for text in texts]
    counts = Counter(link for *_, links in per_text for link in links)
    most = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    want = []
    for i, (n_a, n_b, groups, links) in enumerate(per_text, 1):
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        best = sum(counts[link] == most[link[1]] for link in links)
        want.append((i, n_a, n_b, len(groups), len(links), best, sum(counts[link] for link in links), digest))
    assert sorted(map(tuple, token_alignment_job(spark, str(tmp_path)).collect())) == want


def test_no_documents_and_columns_of_the_same_names(spark, encoders):
    docs = documents(spark, ["one two"]).withColumnRenamed("line", "pairs").withColumnRenamed("hits", "found")
    row = align_documents(docs, *encoders).first()
    assert row.found == 9 and len(row.pairs) == len(row.times) > 0
    assert align_documents(docs.filter("false"), *encoders).count() == 0
