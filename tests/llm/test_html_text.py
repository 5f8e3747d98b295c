from __future__ import annotations

import pytest

from reelpulse.llm.html_text import extract_text, main_text

LONG = "Plain words of an article that goes on for a while, as articles do."
PAGE = f"""<!DOCTYPE html><html><head><title>No title</title><style>p{{x}}</style><script>var t="</p>";</script></head><body class="home">
<header><h1>Site name</h1></header><nav><ul><li><a href="/a">Menu</a></li></ul></nav><!-- <p>gone</p> -->
<div class="cookie-notice">We use cookies</div><div class="ad-slot">Buy {LONG}</div>
<div id="content"><article><header><h1>Head&amp;line</h1></header><p>{LONG}<p><b>Second {LONG}<br>after
 the   break</b></p><ul><li>One<li>Two &lt;b&gt;</ul><img alt="a > b" src=x><p>{LONG} <a href="#">A link</a>.</p>
<form><input><label>Mail</label></form><footer>By someone</footer></article></div>
<aside>More {LONG}</aside><div class="comments"><p>Nice! {LONG}</p></div><footer>&copy; us</footer></body></html>"""


def test_article_without_its_surroundings():
    assert main_text(PAGE).split("\n") == [
        "Head&line", LONG, f"Second {LONG} after the break", "One", "Two <b>", f"{LONG} A link."]


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("just text", "just text"), ("<p>a<p>b", "a\nb"), ("<p>open <b>bold", "open bold"),
    ("</div></p>x<", "x<"), ("<p>a &lt; b &amp; c&nbsp;d</p>", "a < b & c d"), ("<script>x", ""), ("<!-- x", ""), ("<p title='a", ""),
    ("<article><h1>T</h1><p>Short.</p></article><footer>A far longer footer than the text is</footer>", "T\nShort."),
])
def test_small_and_broken_pages(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("article, blocks", [
    (f"<h1>Head</h1><p><b>{LONG * 9}<br><p>short", ["Head", LONG * 9, "short"]),
    (f"<h1>Head</h1><section><h2>A</h2><p>{LONG * 9}</p></section><section><h2>B</h2><p>short</p></section>", ["Head", "A", LONG * 9, "B", "short"]),
])
def test_articles_keep_headline_and_short_paragraphs(article, blocks):
    page = f"<html><head><title>T</title></head><body><nav>Menu</nav><article>{article}</article><footer>x</footer></body></html>"
    assert main_text(page).split("\n") == blocks


ARTICLE = f"<article><h1>Head</h1><p>{LONG}</p></article>"
POST = f"<h1>Head</h1><p>{LONG}</p><p>{LONG}</p>"
COMMENTS = f'<div class="comments"><article><p>Nice! {LONG * 3}</p></article><article><p>No! {LONG}</p></article></div>'


@pytest.mark.parametrize("body, blocks", [
    (f'<div class="content has-sidebar">{ARTICLE}<div class="sidebar">{LONG}</div></div>', ["Head", LONG]),
    (f'<div class="post no-comments">{POST}<div class="share">Share this</div></div>', ["Head", LONG, LONG]),
    (f'<form action="/"><input>{POST}<div class="ad">Buy</div></form>', ["Head", LONG, LONG]),
    (f'<div class="post no-comments">{ARTICLE}{COMMENTS}</div>', ["Head", LONG]),
    (f"{ARTICLE}{COMMENTS}<form>{LONG * 9}</form>", ["Head", LONG]),
    (f'{POST}<div class="related"><article>Read on</article></div>', ["Head", LONG, LONG]),
    ("<div><h1>Head</h1>" + f'<div class="widget"><p>{LONG}</p></div>' * 4 + "</div>", ["Head", *[LONG] * 4]),
])
def test_names_do_not_hide_the_article(body, blocks):
    assert main_text(f"<html><body><nav>Menu</nav>{body}<footer>x</footer></body></html>").split("\n") == blocks


def test_deep_nesting_and_quotes_end():
    assert main_text("<div>" * 20_000 + "deep") == "deep"
    main_text("<a " + "'\"" * 50_000)


def test_pages_table(spark):
    rows = [(1, "u", PAGE, "x"), (1, "u", PAGE, "x"), (2, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")
    got = extract_text(pages).orderBy("page_id").collect()
    assert [r["text"][:9] for r in got] == ["Head&line", "Head&line", ""]
    assert extract_text(pages.limit(0)).isEmpty()
