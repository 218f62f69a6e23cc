"""Main text of web pages: whole pages written by hand, and accuracy on layouts that were not learned from. All pages are made up."""

from collections import Counter

import pytest

from crease.llm.main_text import fit_page_model, kept_elements, main_texts
from crease.llm.page_layouts import MARK, Layout
from crease.llm.page_tree import Page

SCHEMA = "page_id long, url string, html string, text int, place string"


@pytest.fixture(scope="module")
def trees(spark):
    return fit_page_model(spark)


def shown(source):
    page = Page(source)
    return page.text([True] * len(page.tags))


def test_pages_are_read_as_browsers_read_them():
    assert shown("<p>a&amp;b &lt;i&gt;<p>c<b>d</b>e<br>f<!-- <p>x --><li>g<li>h") == "a&b <i> cde f g h"
    assert shown("<title>x</title><style>y</style><body>one<script>var t='</p>';</script> <a title='a > b'>two</a>&nbsp;three") == "one two three"
    assert shown("text <b class=\"never closed>more</b> end</div></p>") == "text more end"
    assert shown("") == shown("<!-- open") == "" and shown("a < b <3") == "a < b <3"


def test_no_element_is_kept_inside_a_dropped_one():
    parents = [-1, 0, 1, 1, 0, 4]
    assert kept_elements(parents, Page("<p>").features()[:1, 0].repeat(6) + [1, -1, 3, -2, -5, 4]).tolist() == [True, True, True, False, False, False]


def test_articles_are_found_in_layouts_not_learned_from(spark, trees):
    held_out = [Layout(seed).page() for seed in range(10 ** 6, 10 ** 6 + 400)]
    pages = spark.createDataFrame([(k, "u", source, 1, "x") for k, source in enumerate(held_out)], SCHEMA)
    found = {r["page_id"]: Counter(r["text"].split()) for r in main_texts(pages, trees).collect()}
    words = missed = added = 0
    for k, source in enumerate(held_out):
        page = Page(source)
        want = Counter("".join(text for node, text in page.pieces if node < 0 or MARK in text).split())
        words, missed, added = words + want.total(), missed + (want - found[k]).total(), added + (found[k] - want).total()
    assert missed < 0.01 * words and added < 0.01 * words


def test_odd_pages(spark, trees):
    body = "<nav><a href='/'>Home</a> <a href='/b'>News</a></nav><article><h1>Tea</h1><p>Water &amp; leaves,\n five minutes.</p></article><footer>Imprint</footer>"
    long_text = "word " * 300_000
    rows = [(1, "u", None, 1, "x"), (2, None, "", 1, "x"), (None, "u", body, 1, "x"), (None, "u", body, 1, "x"), (3, "u", "<div>" * 3000 + "deep", 1, "x"),
            (4, "u", f"<article><p>{long_text}</p></article>", 1, "x")]
    found = [(r["page_id"], r["text"]) for r in main_texts(spark.createDataFrame(rows, SCHEMA), trees).collect()]
    assert found.count((None, "Tea Water & leaves, five minutes.")) == 2 and len(found) == len(rows)
    assert {(1, ""), (2, ""), (4, long_text.strip())} <= set(found)
    assert main_texts(spark.createDataFrame([], SCHEMA), trees).count() == 0
