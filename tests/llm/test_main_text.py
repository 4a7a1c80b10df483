"""Main text extraction on made-up pages of several layouts."""

from __future__ import annotations

import time

import pytest

from marklake.llm.main_text import extract_main_text, main_text

ARTICLE = [
    "A short heading",
    "The first paragraph is long enough, has commas, and ends with a stop. It goes on & on.",
    "Short.",
    "A second long paragraph follows, with words, more words, and punctuation; it also ends.",
]
BODY = (
    "<h1>A short heading</h1><p>The first <b>paragraph</b> is\n  long enough, has <i>commas</i>, and ends with a stop. It goes on &amp; on."
    "<p>Short.</p><p>A second long paragraph&nbsp;follows, with words, more words, and punctuation; it also ends."
)
MENU = "<ul><li><a href='/a'>Home</a></li><li><a href='/b'>News</a></li></ul>"


@pytest.mark.parametrize(
    "page",
    [
        f"<html><head><title>T</title><script>if (a < b) x('</p>');</script></head><body><nav>{MENU}</nav><article>{BODY}</article>"
        "<footer>&copy; 2024, a site.</footer></body></html>",
        f"<html><body><header><h1>Site</h1></header><div class='wrap'><div class='post-body'>{BODY}</div><div class='sidebar'><p>Buy now, it is "
        "cheap, really.</p></div><div id='comments'><p>I think, therefore, this is a comment. Yes, it is.</p></div></div></body></html>",
        f"<!DOCTYPE html><html><body><!-- <p>old, text.</p> --><div><div>{MENU}</div></div><div class=x><section>{BODY}</section></div>"
        "<form><p>Your name, please:</p><input name='a>b'></form><div class='cookie-notice'>We use cookies, as all do.</div></body></html>",
        f"<body class='no-sidebar'><div class='layout with-sidebar'>{BODY}</div><div class='cookieBanner'>Cookies, yes, cookies.</div>"
        "<section class='comments'><p>A comment, too.</p></section></body>",
        f"<main><style>p {{ margin: 0 }}</style>{BODY}<aside>Read this, too.</aside><div hidden>Unseen, unread.</div></main><p>Outside, after.</p>",
    ],
)
def test_layouts(page):
    assert main_text(page).split("\n") == ARTICLE


@pytest.mark.parametrize("menu", [MENU, MENU.replace("</li>", ""), "<table><tr><td>Home<td>News<tr><td>Shop</table>", "<dl><dt>Home<dd>News</dl>"])
def test_ratios_decide_without_names(menu):
    """Nothing but the text on its paths tells the article from the lists around it."""
    items = "<ul><li>A list item of the article, with a comma.<li>One more such item, with a stop at its end.</ul>"
    page = f"<html><body><div>{menu}</div><div><div>{BODY}{items}</div></div><div>{menu}(c) a site</div></body></html>"
    found = main_text(page).split("\n")
    assert found == [*ARTICLE, "A list item of the article, with a comma.", "One more such item, with a stop at its end."]


def test_weak_paths_go_inside_an_article_too():
    """A marked article with a list of links, none of which a name gives away."""
    links = "".join(f"<li><a href='/{i}'>Page {i}</a></li>" for i in range(9))
    long = "".join(f"<p>Paragraph {i} of this page, as others, goes on for a while; then it ends, at last, with a stop.</p>" for i in range(9))
    assert "Page 1" not in main_text(f"<article>{long}<div><ul>{links}</ul></div></article>")


def test_unclosed_items_take_little_time():
    began = time.monotonic()
    found = main_text("<ul>" + "<li>An item, with text." * 10_000 + "</ul><table>" + "<tr><td>A cell, with text." * 10_000)
    assert found.count("\n") == 19_999 and time.monotonic() - began < 5


def test_sample_pages(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    rows = extract_main_text(pages).collect()
    assert len(rows) == pages.count()
    for r in rows:
        assert r.text and r.n_chars == len(r.text)
        assert "<" not in r.text and "track(" not in r.text and "©" not in r.text and "  " not in r.text


def test_odd_rows(spark):
    rows = [(1, None, "u"), (None, "", None), (3, "plain text", "v"), (3, "<p>" * 5000 + "deep, text.", "w"), (4, "<br><script>x", "u")]
    rows += [(5, "a < b <p title='x", "u"), (6, "<article></article>", "u"), (2**60 + 1, "<div>" * 3000 + "&#x41;&lt;b&gt;", "u")]
    frame = spark.createDataFrame([(*r, "t") for r in rows], "page_id long, html string, url string, text string")
    got = sorted((r.page_id or 0, r.text) for r in extract_main_text(frame).collect())
    want = [(0, ""), (1, ""), (3, "deep, text."), (3, "plain text"), (4, ""), (5, "a < b <p title='x"), (6, ""), (2**60 + 1, "A<b>")]
    assert got == want
    assert extract_main_text(frame.limit(0)).count() == 0
