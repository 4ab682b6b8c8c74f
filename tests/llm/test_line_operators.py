"""Shared-line removal and line-frequency quality rules."""

from __future__ import annotations

import re
from collections import Counter

from tests.helpers import rows_of_duck, rows_of_spark, same_bag
from tests.llm.odd_rows import ODD_TEXTS, documents
from tidyflow.llm.line_dedup import LINE_DEDUP_SQL, drop_shared_lines, line_dedup_job
from tidyflow.llm.line_quality import filter_by_lines, text_stats

NOTICE = "This notice stands under every page of the É site."
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_line_dedup_matches_sql(spark, sf_dir, duck):
    assert same_bag(rows_of_spark(line_dedup_job(spark, sf_dir)), rows_of_duck(duck, LINE_DEDUP_SQL))


def test_shared_line_stays_in_the_last_document_only(spark):
    docs = documents(spark, [f"text {i}\n  {NOTICE.upper() if i == 2 else NOTICE}\t\nshort" for i in range(5)])
    kept = {r.doc_id: r for r in drop_shared_lines(docs).collect()}
    # Only A to Z lose their case, so É is the same letter in all five lines.
    assert [kept[i].text for i in range(1, 5)] == [f"text {i}\nshort" for i in range(4)]
    assert kept[5].text == f"text 4\n  {NOTICE}\t\nshort" and kept[1].n_dropped == 1 and kept[1].n_lines == 3
    assert kept[1].line == "l" and kept[1].rest == 1


def test_line_dedup_of_odd_rows(spark):
    docs = documents(spark, ODD_TEXTS)
    assert {r.doc_id: r.text for r in drop_shared_lines(docs).collect()} == dict(enumerate(ODD_TEXTS, 1))
    assert drop_shared_lines(docs.filter("false")).count() == 0
    copies = docs.filter("false").union(documents(spark, [NOTICE])).selectExpr("*", "explode(sequence(1, 6)) n").drop("n")
    assert [r.text for r in drop_shared_lines(copies).collect()] == [NOTICE] * 6


def _plain_stats(text):
    words = WORD.findall(text or "")
    runs = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i in range(len(words) - 2) for k in range(3) if runs[tuple(words[i : i + 3])] > 1}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside)


def test_text_stats_match_a_plain_count():
    texts = [*ODD_TEXTS, "a b c a b c", "a a a a", "x\nx\n \n \ny|#é€𝄞 z", "A b C a b c\r\nA b C"]
    assert [text_stats(t) for t in texts] == [_plain_stats(t) for t in texts]


def test_documents_of_boilerplate_are_rejected(spark):
    menu = "\n".join(f"menu entry number {i} of this host" for i in range(10))
    body = " ".join(f"word{i}" for i in range(80))
    texts = [f"{menu}\nonly {i}" for i in range(12)] + [f"{body} {i}" for i in range(12)] + [body] * 12
    rows = filter_by_lines(documents(spark, texts)).collect()
    kept = {r.doc_id: r.kept for r in rows}
    assert not any(kept[i] for i in range(1, 13)) and all(kept[i] for i in range(13, 37))
    assert {r.doc_id: r.text for r in rows}[3] == "only 2"


def test_line_quality_of_odd_rows(spark):
    docs = documents(spark, ODD_TEXTS, sources=[None] * len(ODD_TEXTS))
    rows = {r.doc_id: r for r in filter_by_lines(docs).collect()}
    assert len(rows) == len(ODD_TEXTS) and all(r.base_failed and not r.kept for r in rows.values())
    assert rows[1].text is None and rows[1].size == 7
    assert filter_by_lines(docs.filter("false")).count() == 0
