"""Main text of web pages, on pages made up for these tests and on a table of real-looking ones."""

from __future__ import annotations

import html
import re

from saleslake.llm.jobs import page_texts
from saleslake.llm.main_text import extract_main_text, main_text

SHOP = """<html><head><title>T</title></head><body class="has-sidebar no-comments"><header><h1>Shop</h1></header>
<form id="aspnet"><div id="main-menu"><a href=/>Home</a></div>
<div class="post-{n} content"><header><h2>By</h2></header><p>First&nbsp;&amp;   <i>best</i><br>line {n}<p>Second <ul><li>one<li>two</ul>
<div class="cookie-notice">We use cookies</div><form><p>Your mail</p></form><aside>More</aside></div>
<section id="comments"><article class="comment"><p>I am a reader with a very, very, very long opinion on all this.</p></article></section>
</form><footer>&copy; Shop</footer></body>"""
SHOP_TEXT = "First & best line {n}\n\nSecond\n\none\n\ntwo"


def test_template_of_a_host(spark):
    rows = [(n, f"http://shop.example/{n}", SHOP.format(n=n), "x") for n in range(5)]
    # A page whose menu outweighs its text still follows the host.
    short = '<body class="x"><form><div class="intro">Longer text than the content of this page has</div><div class="post-77 content">Brief'
    rows += [(9, "http://shop.example/9", short, "x"), (9, "http://shop.example/9", short, "x")]
    rows += [(20, None, "<p>No host", "x"), (21, "http://shop.example/e", None, "x"), (22, "no address", "", "x"), (None, None, None, None)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted(((r.page_id, r.text) for r in extract_main_text(table).collect()), key=str)
    want = [(n, SHOP_TEXT.format(n=n)) for n in range(5)] + [(9, "Brief")] * 2
    want += [(20, "No host"), (21, ""), (22, ""), (None, "")]
    assert got == sorted(want, key=str)
    assert extract_main_text(table.where("false")).collect() == []


def test_broken_and_long_pages():
    assert main_text("</div></p>a<div>b", None) == "a\n\nb"
    assert main_text("<div>" * 20_000 + "deep" + "</div>" * 20_000, None) == "deep"
    assert main_text("<article><header><h1>Title</h1><p>5 min</p></header><p>Text", None) == "Title\n\nText"
    assert main_text("<p>" + "word " * 300_000, None) == ("word " * 300_000).strip()
    assert main_text("<p>x &lt;b&gt; &#228; <!-- gone --><script>var t='</p>'</script>y", None) == "x <b> ä\n\ny"


def test_articles_of_a_table(spark, sf001):
    """Each article, cut out by a pattern that fits this table's only template."""

    def plain(page: str) -> str:
        article = re.search(r"(?s)<article>(.*)</article>", page)[1]
        blocks = re.split(r"</?(?:p|h1)>", article)
        texts = [" ".join(html.unescape(re.sub(r"<[^<>]*>", " " , b)).split()) for b in blocks]
        return "\n\n".join(t for t in texts if t)

    pages = {r.page_id: r.html for r in spark.read.parquet(sf001 + "/pages.parquet").collect()}
    got = page_texts(spark, sf001).collect()
    assert len(got) == len(pages)
    for row in got:
        assert row.text == plain(pages[row.page_id]) and row.n_chars == len(row.text)
