"""Languages, main texts of pages, licences, token totals, source mixing and the n-gram hashes."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import mix
from tests.llm.odd_rows import ODD_TEXTS, documents
from tidyflow.llm.html_text import extract_main_text, main_text
from tidyflow.llm.language import fit_languages, identify_languages, language_job
from tidyflow.llm.licence_texts import BSD_2, BSD_LAST, GPL, LICENCES, LONG_TEXTS, MIT, MIT_LAST
from tidyflow.llm.licences import find_licences, scan_licences, templates_of
from tidyflow.llm.mixing import cycled_weights, fill_to_weights, mix_sources, mixing_job
from tidyflow.llm.token_totals import RANKS_FILE, commit_batch, compact, count_tokens, token_totals
from tidyflow.llm.words import word_hashes
from tidyflow.sources.tables import read_table


def test_word_hashes_do_not_depend_on_place_or_length():
    words = word_hashes("One two, ONE " + "x" * 3_000_000 + " one " + "two " * 400_000)
    assert words[0] == words[2] == words[4] and words[1] == words[5] == words[-1] and len(set(words.tolist())) == 3


def test_held_out_languages_are_told_apart(spark, sf_dir):
    found = language_job(spark, sf_dir).filter("held_out").join(read_table(spark, sf_dir, "documents"), "doc_id")
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98


def test_languages_of_odd_rows(spark):
    docs = documents(spark, ["the cat and the dog", "der Hund und die Katze", *ODD_TEXTS], langs=["en", "de", *[None] * 8])
    found = {r.doc_id: r for r in identify_languages(docs, fit_languages(docs)).collect()}
    assert (found[1].lang_pred, found[2].lang_pred) == ("en", "de")
    assert {i for i, r in found.items() if r.lang_pred == "und"} == {3, 4, 5, 8, 9}
    assert all(0 <= r.score <= 1 for r in found.values())
    nothing = identify_languages(docs, fit_languages(docs.filter("false")))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}


PAGE = """<html><head><title>T</title><script>var x = "<p>no</p>";</script></head><body><nav><a href=/>Home</a></nav>
<div class="cookie-notice">We use cookies, of course, to count you.</div>
<article><h1>A&nbsp;title</h1><p>First  line,<br>with <b>bold</b>ed &amp; more.<p>Second paragraph, longer, with text.</p>
<ul><li>One item.<li>Another item.</ul><div class="comments"><p>Nice, thanks, really a very good read.</p></div></article>
<footer>(c) us</footer></body></html>"""
ARTICLE = "A title\nFirst line, with bolded & more.\nSecond paragraph, longer, with text.\nOne item.\nAnother item."


def test_main_text_is_the_article(spark):
    assert main_text(PAGE) == ARTICLE
    assert main_text(PAGE.replace("article>", "div>")) == ARTICLE
    rows = spark.createDataFrame([(1, PAGE, "a"), (2, None, "b"), (3, "", "c"), (4, "<p>", None)], "id int, html string, rest string")
    assert [r.main_text for r in extract_main_text(rows).orderBy("id").collect()] == [ARTICLE, "", "", ""]
    assert extract_main_text(rows.filter("false")).count() == 0


def test_layouts_named_after_furniture_keep_the_article():
    for wrapper in ('class="site has-sidebar"', 'id="page" class="no-header"', 'class="sidebar layout"', 'class="widget"'):
        page = PAGE.replace("<article>", f"<div {wrapper}><article>").replace("</article>", "</article></div>")
        assert main_text(page) == main_text(page.replace("article>", "section>")) == ARTICLE
    assert main_text(PAGE.replace("<h1>", '<header class="entry-header"><h1>').replace("</h1>", "</h1></header>")) == ARTICLE
    comments = '<div id="comments">' + "<article class=comment><p>I liked it, thanks, and more.</p></article>" * 12 + "</div>"
    assert main_text(PAGE.replace("<footer>", f"{comments}<footer>")) == ARTICLE


def test_pages_without_a_head_end_in_a_form_or_with_buttons_keep_the_article():
    for page in (PAGE, PAGE.replace("article>", "div>")):
        assert main_text(page.replace("</head>", "")) == main_text(page.replace("</head><body>", "")) == ARTICLE
        assert main_text(page.replace("<body>", "<body><form action=/>").replace("</body>", "</form></body>")) == ARTICLE
        search = "<form action=/find><label>Find, in all pages, what you seek.</label><select><option>All</select></form>"
        assert main_text(page.replace("<h1>", f"{search}<h1>")) == ARTICLE
        assert main_text(page.replace("ed &amp;", "ed <button><div>Copy</div></button>&amp;")) == ARTICLE


def test_content_beside_the_main_section_and_references_are_kept():
    long = [f"Paragraph {i} tells, at some length, what happened; then it ends, as all do." for i in range(24)]
    lead, last = "The lead says, in short, what the whole text is about; read on, please.", "The end, which stands apart, closes it; that is all, dear reader."
    links = ["First source", "Second source", "Third source"]

    def page(tag):
        menu = "<ul><li><a href=/>Home</a><li><a href=/a>About</a><li><a href=/b>Contact</a></ul>"
        listed = "".join(f"<li><a href=/{i}>{link}</a>" for i, link in enumerate(links))
        body = "".join(f"<p>{text}</p>" for text in long) + f"<h2>References</h2><ol>{listed}</ol>"
        return f"<body>{menu}<div><p>{lead}</p></div><{tag}>{body}</{tag}><div><h2>Coda</h2><p>{last}</p></div></body>"

    assert main_text(page("div")).split("\n") == [lead, *long, "References", *links, "Coda", last]
    assert main_text(page("article")).split("\n") == [*long, "References", *links]


def test_licences_are_found_with_their_place(spark):
    texts = [
        "Some words first.\nThis work is licensed under the GNU General Public License, version 3.",
        "released under the MIT license",
        "The work has no licence, version or public release.",
    ]
    rows = scan_licences(documents(spark, [*texts, *ODD_TEXTS])).collect()
    assert {(r.doc_id, r.licence, r.start_word, r.end_word) for r in rows} == {(1, "GPL-3.0", 3, 15), (2, "MIT", 0, 5)}
    assert scan_licences(documents(spark, texts).filter("false")).count() == 0


def test_related_licences_are_told_apart_and_found_whole():
    templates = templates_of(LICENCES)
    for text, licence in (
        (GPL.format("Affero ", 3), "AGPL-3.0"),
        (GPL.format("Lesser ", 3).replace("program", "library"), "LGPL-3.0"),
        (GPL.format("", 2), "GPL-2.0"),
        ("Licensed under the BSD 3-Clause License.", "BSD-3-Clause"),
        ("Released under the ISC License.", "ISC"),
        (MIT + MIT_LAST, "MIT"),
        (BSD_2 + BSD_LAST, "BSD-2-Clause"),
    ):
        found = find_licences(f"Before it. {text} After it.", templates, 0.85)
        assert [(f[0], f[2], f[3]) for f in found] == [(licence, 2, 2 + len(word_hashes(text)))]


def test_full_texts_are_found_once_under_their_own_name():
    templates = templates_of(LICENCES)
    assert len(LONG_TEXTS) >= 13
    for licence, text in LONG_TEXTS:
        # Every 50th word is changed, as in copies that were filled in or cut from a web page.
        words = [w if i % 50 else "changed" for i, w in enumerate(text.split(), 1)]
        for copy in (text, " ".join(words)):
            found = find_licences(f"Before it. {copy} After it.", templates, 0.85)
            assert [f[0] for f in found] == [licence]
            assert found[0][3] - found[0][2] > 0.95 * len(word_hashes(copy))


def test_token_totals_follow_signed_batches(spark, tmp_path):
    store = str(tmp_path / "store")
    assert token_totals(spark, store).count() == 0

    def rows(*values):
        return spark.createDataFrame([(*v[:2], "t1", v[2]) for v in values], "source string, lang string, tokenizer string, n_tokens long")

    assert commit_batch(spark, store, 1, added=rows(("a", "en", 5), ("a", "en", 7), (None, "de", 2)))
    assert not commit_batch(spark, store, 1, added=rows(("a", "en", 5)))
    assert commit_batch(spark, store, 2, added=rows(("a", "en", 9)), removed=rows(("a", "en", 7), (None, "de", 2)))
    assert [tuple(r) for r in token_totals(spark, store).collect()] == [("a", "en", "t1", 2, 14)]


def test_a_compacted_store_knows_its_batches(spark, tmp_path):
    rows = spark.createDataFrame([("a", "en", "t1", 5), (None, "de", "t1", 2)], "source string, lang string, tokenizer string, n_tokens long")
    store, compacted = str(tmp_path / "store"), str(tmp_path / "compacted")
    for batch in (1, 2, 3):
        commit_batch(spark, store, batch, added=rows)
    compact(spark, store, compacted)
    assert sorted(map(str, token_totals(spark, compacted).collect())) == sorted(map(str, token_totals(spark, store).collect()))
    assert spark.read.parquet(f"{compacted}/deltas").count() == 2
    assert not commit_batch(spark, compacted, 2, added=rows) and commit_batch(spark, compacted, 4, removed=rows)
    assert {r.n_docs for r in token_totals(spark, compacted).collect()} == {2}


def test_tokens_are_counted_in_whole_texts(spark):
    ranks = os.path.join(os.environ.get("TOKENIZER_DIR", ""), RANKS_FILE)
    if not os.path.exists(ranks):
        pytest.skip("TOKENIZER_DIR names no folder with the rank file")
    counts = {r.doc_id: r.n_tokens for r in count_tokens(documents(spark, ["Hello world", None, "", "x " * 5000]), ranks).collect()}
    assert counts[1] == 2 and counts[2] == counts[3] == 0 and counts[4] >= 5000


def test_mix_meets_targets_and_repeats(spark, sf_dir):
    rows = mixing_job(spark, sf_dir).join(read_table(spark, sf_dir, "documents").select("doc_id", "source"), "doc_id")
    sums = rows.groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target"), F.sum("size").alias("size"), F.max("source_size").alias("own"))
    for r in sums.collect():
        assert r["size"] == r.own and abs(r.taken - r.target) < 0.1 * r.target
    assert rows.filter("taken > 3 * size").count() == 0
    assert sorted(rows.collect()) == sorted(mixing_job(spark, sf_dir).join(read_table(spark, sf_dir, "documents").select("doc_id", "source"), "doc_id").collect())


def test_full_sources_hand_on_their_excess(spark):
    sources = spark.createDataFrame([("a", 10, 5.0), ("b", 100, 2.0), ("c", 100, 1.0), ("d", 0, 4.0)], "source string, size long, weight double")
    targets = {r.source: r.target for r in fill_to_weights(sources, 3).collect()}
    assert targets == {"a": 30.0, "b": 120.0, "c": 60.0, "d": 0.0}


def test_mix_of_odd_rows(spark):
    docs = documents(spark, ODD_TEXTS, sources=[None, "a", "a", "a", "b", "b", None, None])
    rows = mix_sources(docs, cycled_weights(docs)).collect()
    assert len(rows) == len(ODD_TEXTS) and all(0 <= r.copies <= 3 for r in rows)
    assert mix_sources(docs.filter("false"), cycled_weights(docs)).count() == 0


def test_the_training_mix_holds_only_documents_it_takes(spark, sf_dir):
    docs = read_table(spark, sf_dir, "documents")
    taken = mix_sources(docs, cycled_weights(docs)).filter("copies > 0").count()
    rows = mix(spark, docs, sf_dir)
    assert 0 < rows.count() == taken < docs.count() and rows.filter("copies < 1").count() == 0
