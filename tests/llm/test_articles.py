"""Main texts of made-up pages of several layouts, broken ones included."""

from __future__ import annotations

import random
import time

import pytest
from pyspark.sql import functions as F

from patchlens.llm.articles import main_text, with_articles

LONG = "This sentence was made up for the test, it has a comma, and it is long enough to count as text."
MENU = '<ul class="menu"><li><a href="/a">First</a></li><li><a href="/b">Second</a></li></ul>'

PAGES = {
    "furniture around an article": (
        f'<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body><header>Site</header><nav>{MENU}</nav>'
        f'<div id="cookie-notice">We use cookies, {LONG}</div><article><header><h1>Head</h1></header><p>{LONG}</p><div class="ad">Buy, buy, {LONG}</div><p>Short.</p></article>'
        f'<aside>{LONG}</aside><section id="comments"><p>{LONG} {LONG}</p><p>{LONG}</p></section><footer>&copy; me</footer></body></html>',
        f"Head\n{LONG}\nShort."),
    "divisions only": (
        f'<body><div class="top">{MENU}</div><div><div class="links"><p><a href="/x">{LONG}</a></p><p><a href="/y">{LONG}</a></p></div><h1>Head</h1><div class="text"><p>{LONG}</p>'
        f"<p>{LONG}</p><ul><li>One</li><li>Two</li></ul></div></div></body>", f"Head\n{LONG}\n{LONG}\nOne\nTwo"),
    "sections of one text": (f"<body><main>{''.join(f'<section><h2>{i}</h2><p>{LONG}</p></section>' for i in range(4))}</main></body>", "\n".join(f"{i}\n{LONG}" for i in range(4))),
    "unclosed paragraphs": ("<article><h1>A &amp; B</h1><p><b>Bold<br><p>Next  line\n here&nbsp;too<p>x &lt;b&gt; y", "A & B\nBold\nNext line here too\nx <b> y"),
    "a name that holds the whole page": (f'<body class="has-sidebar"><div class="page-with-sidebar"><article><p>{LONG}</p></article></div></body>', LONG),
    "no markup": ("only  text < 5", "only text < 5"),
    "hidden text": ('<article><p>Seen</p><p hidden>Unseen</p><p style="display: none">Unseen</p></article>', "Seen"),
    "an unfinished comment": ("<p>Seen</p><!-- <p>Unseen</p>", "Seen"),
    "nothing to read": ("<html><body><script>1</script></body></html>", ""),
    "empty": ("", ""),
}


@pytest.mark.parametrize("html,text", PAGES.values(), ids=PAGES)
def test_main_text_of_each_layout(html, text):
    assert main_text(html) == text


def test_broken_markup_is_read_in_linear_time():
    rng = random.Random(1)
    parts = ["<p>", "</p>", "<div class='ad'>", "</div>", "<li>", "<ul>", "</ul>", "<![CDATA[", "<!", "<!--", "-->", "<", "</", "&#x", "<script>", "text, more", "<a href='", "'", "<td>", "<b>", "\0", "<?x", ">", "<article>", "<title>"]
    for _ in range(3000):
        main_text("".join(rng.choices(parts, k=rng.randrange(30))))
    began = time.process_time()
    for part in [*parts, "<a <a", "<p>a", "<li>a", "<b>x</i>"]:
        main_text(part * 10000)
    assert time.process_time() - began < 30


def test_pages_keep_their_rows_and_columns(spark):
    rows = [(1, "<p>One</p>"), (1, "<p>One</p>"), (2, None), (None, "<p>Two</p>"), (3, "")]
    pages = spark.createDataFrame(rows, "page_id long, html string").withColumn("text", F.lit("own"))
    found = sorted(with_articles(pages).collect(), key=str)
    assert [(r["page_id"], r["text"], r["article"]) for r in found] == [(1, "own", "One"), (1, "own", "One"), (2, "own", ""), (3, "own", ""), (None, "own", "Two")]
    assert with_articles(pages.where("false")).count() == 0
