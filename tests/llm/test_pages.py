"""Main text of web pages."""

from __future__ import annotations

import html
import re

import pytest

from tagatlas.llm.pages import Page, main_text
from tagatlas.sources.tables import read_table

SCHEMA = "page_id long, url string, html string, text int"


@pytest.mark.parametrize(("source", "text"), [
    ("", ""),
    ("plain &amp; simple", "plain & simple"),
    ("<p>a\n  b&nbsp;<b>c</b>d<p>e<br>f</p>g", "a b cd\ne f\ng"),
    ("<title>t</title><script>var x='</p><article>no';</script><style>p{}</style><body><p>x</p></body>", "x"),
    ("<nav>n</nav><article><h1>T</h1><p>a &lt;b&gt;</p><!-- <p>c --><aside>s</aside></article><p>outside</p>", "T\na <b>"),
    ("<div class='page-header'>h</div><div id=main-text>body <i>text</i></div><div class=\"user comments\"><p>c</p></div>", "body text"),
    ("<ul><li>one<li>two</ul><table><tr><td>3<td>4</table>", "one\ntwo\n3\n4"),
    ("<article><p>a > b</p><p title='>x'>c</p></b></div><p>d", "a > b\nc\nd"),
    ("<p>1 < 2 and <unclosed", "1 < 2 and <unclosed"),
    ("<article><p><b>first<br><p>second<br></article><footer>f</footer>", "first\nsecond"),
    ("<div><form>f<input></form>x<script>never closed <p>y", "x"),
    # A word in a name does not hide the text; a whole name does, but never the only article.
    ("<div class='content no-sidebar'><p>text</p></div>", "text"),
    ("<article class='post comment-open has-banner'><p>text</p></article>", "text"),
    ("<div class='sidebar'><p>s</p><article><p>text</p></article></div><p>outside</p>", "text"),
    ("<div class='site-header'><article><p>teaser</p></article></div><article><p>text</p></article>", "text"),
    ("<main><p>text</p></main><ol class='comment-list'><li><article class='comment'><p>c</p></article></ol>", "text"),
    ("<p>text</p><div id='comments'><article><p>c</p></article></div>", "text"),
    # The header of an article holds its headline; that of the page does not belong to it.
    ("<header><h1>Site</h1></header><article><header class='header'><h1>T</h1></header><p>text</p><footer>f</footer></article>", "T\ntext"),
])
def test_page_text(source, text):
    assert Page(source).text() == text


def test_recurring_subtrees_go(spark):
    promise = "<section><p>All our articles are <i>free</i></p></section>"
    rows = [(i, f"https://u@Site.example:80/{i}", f"<body>{promise}<p>story {i}</p></body>", 0) for i in range(40)]
    rows += [(100 + i, f"http://other.example/{i}", f"<body>{promise}<p>story {i}</p></body>", 0) for i in range(5)]
    # One article published many times is no template.
    rows += [(200 + i, "http://copies.example/", "<p>the same article</p>", 0) for i in range(30)]
    rows += [(None, None, None, None), (None, None, None, None), (300, "no url", "", 0)]
    pages = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = main_text(pages).collect()
    assert len(got) == len(rows)
    for r in got:
        page = r["page_id"]
        if page is None or page == 300:
            expected = ""
        elif page < 100:
            expected = f"story {page}"
        elif page < 200:
            expected = f"All our articles are free\nstory {page - 100}"
        else:
            expected = "the same article"
        assert (r["text"], r["n_chars"]) == (expected, len(expected))
    assert main_text(pages.where("page_id < 0")).count() == 0


def test_every_page_of_the_tables(spark, sf001):
    """Pages whose article is one marked element with headings, paragraphs and simple markup."""
    pages = read_table(spark, sf001, "pages")
    sources = {r["page_id"]: r["html"] for r in pages.collect()}
    for r in main_text(pages).collect():
        article = re.search("<article>(.*?)</article>", sources[r["page_id"]], re.DOTALL)[1]
        blocks = [re.sub("<[^>]*>", " ", re.sub("</?(?:b|i|em|strong|a|span)(?: [^>]*)?>", "", b)) for b in re.split("</?(?:p|h[1-6])>", article)]
        lines = [" ".join(html.unescape(b).split()) for b in blocks]
        assert r["text"] == "\n".join(filter(None, lines))
