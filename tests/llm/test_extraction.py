"""Main text of web pages on layouts kept from training; all pages are made up for the test."""

import re
from html import unescape
from itertools import product
from random import Random

import numpy as np
import pytest

from lakeforge.llm import extraction
from lakeforge.llm.layouts import Layout
from lakeforge.llm.pages import Page, Trees

SENTENCES = ["The river rose again, as it had the year before.", "Nobody asked why.", "In all, 34 boats were lost; two came back.", "Short one.",
             "She wrote: “the bridge & its keeper stay.”", "日本の川は長い。", "A much longer sentence follows here, with a clause, and another, until it ends."]


@pytest.fixture(scope="module")
def pages(spark, sf001):
    return spark.read.parquet(f"{sf001}/pages.parquet")


@pytest.fixture(scope="module")
def forest(pages):
    return extraction.fit(pages)


def article_lines(html):
    article = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
    lines = (" ".join(unescape(re.sub("<[^>]*>", "", block)).split()) for block in re.split("</?p>|</?h1>", article))
    return "\n".join(filter(None, lines))


def test_articles_of_a_corpus_are_found_whole(pages, forest):
    found = {r.page_id: (r.text, r.n_chars) for r in extraction.extract_text(pages, forest).collect()}
    wanted = {r.page_id: article_lines(r.html) for r in pages.collect()}
    assert found.keys() == wanted.keys()
    assert np.mean([found[k] == (text, len(text)) for k, text in wanted.items()]) >= 0.99


def test_unseen_layouts(forest):
    hit = kept = wanted = 0
    for key in range(10 ** 6, 10 ** 6 + 300):
        page = Page(Layout(Random(key), SENTENCES).page())
        marked = np.array(page.marked)
        for node in range(1, len(marked)):
            marked[node] |= marked[page.parents[node]]
        text = [t for node, t in page.texts if marked[node]]
        found = extraction.main_texts([page], forest)[0].split("\n")
        common = sum(map(len, set(text) & set(found)))
        hit, kept, wanted = hit + common, kept + sum(map(len, set(found))), wanted + sum(map(len, set(text)))
    assert hit / kept > 0.95 and hit / wanted > 0.95


def test_odd_pages(spark, forest):
    body = "<p>One  &amp;\n two<br>three&nbsp;&#233;</p><script>if (a < b) no()</script><p><b>bold</b>ly</p>"
    html = [None, "", "no markup at all", f"<nav><a href='#'>menu</a></nav><article><h1>Title here.</h1>{body}</article><div class='ad'>Buy this.</div>",
            "<div>" * 3000 + "deep", "<article><p>" + "long text, " * 100_000, "<!", "<table><tr><td>a<td>b", "<p>repeated"]
    rows = [(i, "u", h, "clash") for i, h in enumerate(html)] + [(8, "u", html[8], "clash"), (None, None, "<p>no id", None)]
    found = extraction.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string"), forest).collect()
    texts = {r.page_id: r.text for r in found}
    assert len(found) == len(rows) and all(r.n_chars == len(r.text) for r in found)
    assert texts[0] == texts[1] == "" and texts[2] == "no markup at all"
    assert texts[3] == "Title here.\nOne & two three é\nboldly"
    assert len(texts[5]) == 1_099_999


def test_no_pages(pages):
    assert extraction.fit(pages.limit(0)) is None
    assert extraction.extract_text(pages.limit(0), None).count() == 0


def test_selection_is_the_likeliest_of_all():
    page = Page("<div><p>a</p><ul><li>b<li>c</ul></div><div><p>d</p></div>")
    trees = Trees([page])
    parents, n = page.parents, len(page.parents)
    valid = [s for s in product([False, True], repeat=n) if s[0] and all(s[parents[i]] or not s[i] for i in range(1, n))]
    draws = np.random.default_rng(1)
    for _ in range(50):
        odds = draws.normal(size=n) * 3
        chance = 1 / (1 + np.exp(-odds))
        likely = lambda s: sum(np.log(chance[i] if s[i] else 1 - chance[i]) for i in range(1, n) if s[parents[i]])
        assert tuple(trees.likeliest_selection(odds)) == max(valid, key=likely)
