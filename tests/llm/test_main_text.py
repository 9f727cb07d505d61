"""Main texts of pages made up for the tests."""

from __future__ import annotations

import html
import os
import re

import pytest

from fraudlens.llm.common import read_table
from fraudlens.llm.main_text import extract_main_text, main_text

LONG = "This sentence is one of many in an article, and it is long enough to tell it from a menu. "


def long(n: int) -> str:
    return (LONG * n).strip()


PAGES = {
    "article tag": (
        f"<title>No</title><nav><ul><li><a href=/>Home</a></ul></nav><article><h1>Head&amp;line</h1><p>{long(3)}<p>Short.</article>"
        f"<footer>{long(1)}</footer>",
        f"Head&line {long(3)} Short.",
    ),
    "page in a form, no article tag": (
        f"<body class='has-sidebar'><form><header><a>Site</a></header><div id=content><h1>Title</h1><div>{long(2)}</div><p>a<b>b</b>c"
        f"<br>d&nbsp;\n e</div><div class='side sidebar'>{long(4)}</div><div class=comments><p>{long(3)}</div></form>",
        f"Title {long(2)} abc d e",
    ),
    "menu never closed": (f"<nav><ul><li>x<article><header><h1>T</h1><p>by me</header><p>{long(1)}</article>", f"T {long(1)}"),
    "comments as articles": (f"<article><p>{long(2)}</article><article class=comment><p>{long(2)}</article>", long(2)),
    "script and notice": (f"<script>var t='</p>{long(5)}'</script><div role=alert>{long(2)}</div><p>{long(1)}<p>End", f"{long(1)} End"),
    "words alone": ("just words", "just words"),
    "cut tag": ("words <a href='", "words"),
    "no text": ("<p><br></p>", ""),
    "empty": ("", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    page, expected = PAGES[name]
    assert main_text(page) == expected


def test_broken_pages_end_soon():
    assert main_text("hi <a " * 50_000) == "hi"
    assert len(main_text("<div>a" * 30_000).split()) == 30_000


def test_whole_table(spark, sf001):
    pages = read_table(spark, sf001, "pages")
    rows = extract_main_text(pages).collect()
    assert len(rows) == pages.count()
    for row in rows:
        article = re.search(r"<article>(.*?)</article>", row.html, re.S).group(1)
        article = re.sub(r"</?b>", "", re.sub(r"</?(?:p|h1|br)>", " ", article))
        assert row.text == " ".join(html.unescape(article).split())
        assert row.n_chars == len(row.text)


def test_odd_rows(spark, odd):
    schema = "page_id bigint, html string, text int, n_chars string"
    frame = spark.createDataFrame([(1, None, 5, "a"), (1, None, 5, "a"), (None, "<p>é", 6, None)], schema)
    rows = [tuple(r) for r in extract_main_text(frame).orderBy("page_id").collect()]
    assert rows == [(None, "<p>é", "é", 1), (1, None, "", 0), (1, None, "", 0)]
    assert extract_main_text(frame.limit(0)).collect() == []
    assert all(r.text == "" for r in extract_main_text(read_table(spark, odd, "pages")).where("html is null").collect())
