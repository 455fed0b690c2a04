"""Main text of small made-up pages."""

from __future__ import annotations

from fleetlog.llm.main_text import extract_main_text, main_text

LONG = "A sentence of the article that is long enough to matter to every reader of it."


def test_marked_article():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
    <nav><ul><li><a href="/x">Home</a></li></ul></nav><!-- ad --><div class="ad">Buy &amp; save {LONG}</div>
    <article><h1>Title &amp; more</h1><p>One<br>two &eacute;&#33;  <b>bold</b> text</p><p>{LONG}<p>Short.
    <div class="share-buttons">Share</div><section id="comments"><article><p>First! {LONG}</p></article></section></article>
    <footer>&copy; all</footer></body></html>"""
    assert main_text(page) == f"Title & more\nOne two é! bold text\n{LONG}\nShort."


def test_unmarked_article_lies_between_surge_and_dive():
    page = f"<div>Home</div><div>About</div><div>News</div><div>{LONG}</div><p>Short.</p><p>{LONG}</p><div>x</div><div>y</div>"
    assert main_text(page) == f"{LONG}\nShort.\n{LONG}"


def test_short_headline_and_last_paragraph_stay():
    links = "<ul><li><a href='/a'>Home</a><li><a href='/b'>About us</a></ul>"
    page = f"{links}<h1>Rain</h1><p>{LONG}</p><p>{LONG}</p><p>It <a href='/c'>ended</a> well.</p>{links}"
    assert main_text(page) == f"Rain\n{LONG}\n{LONG}\nIt ended well."


def test_elements_without_end_tags():
    many = range(300)
    for furniture in (
        "<select>" + "".join(f"<option>{i}" for i in many) + "</select>",
        "<div class='menu'>" + "".join(f"<li>{i}" for i in many) + "</div>",
        "<div id='comments'>" + "".join(f"<span>{i}" for i in many) + "</div>",
        "<table class='ads'>" + "".join(f"<tr><td>{i}" for i in many) + "</table>",
        "<ul><li class='ad'>Buy<li hidden>Buy</ul>",
        "<p class='ad'>Buy",
    ):
        assert main_text(f"<html><head><title>T</title><body>{furniture}<p>{LONG}<p>{LONG}") == f"{LONG}\n{LONG}"
    assert main_text(f"<ul><li class='ad'>Buy<li>{LONG}<ul><li>{LONG}</ul>{LONG}</ul>") == "\n".join([LONG] * 3)


def test_wrappers_named_after_what_they_hold_keep_their_text():
    links = "<div class='sidebar'><a href='/a'>Home</a> <a href='/b'>About</a></div>"
    for name in ("content with-sidebar", "layout has-sidebar", "no-ads page", "search-layout", "withSidebar", "page banner"):
        assert main_text(f"<div class='{name}'>{links}<p>{LONG}</p><p>Short.</p><p>{LONG}</p></div>") == f"{LONG}\nShort.\n{LONG}"
    for name in ("comments", "ad", "cookie-notice"):
        assert main_text(f"<p>{LONG}</p><div class='{name}'><p>{LONG}</p><p>{LONG}</p></div>") == LONG


def test_topics_in_an_article_are_no_furniture():
    links = "".join(f"<li><a href='/{i}'>Another story {i} that may please you</a>" for i in range(9))
    page = f"<article><p>{LONG}</p><p>{LONG}</p><section id='related-work'><h2 id='share'>Earlier</h2><p>{LONG}</p></section><p id='search'>Short.</p>{{}}</article>"
    want = f"{LONG}\n{LONG}\nEarlier\n{LONG}\nShort."
    for more in ("", f"<section id='related'><ul>{links}</ul></section>", f"<div class='related'>{LONG}</div>", f"<section id='comments'>{LONG}</section>"):
        assert main_text(page.format(more)) == want


def test_menu_of_long_links_on_an_unmarked_page():
    menu = "".join(f"<div><a href='/{i}'>{LONG}</a></div>" for i in range(20))
    assert main_text(f"{menu}<h1>Rain</h1><p>{LONG}</p><p>See <a href='/x'>this</a>.</p><p>{LONG}</p>{menu}") == f"Rain\n{LONG}\nSee this.\n{LONG}"


def test_odd_pages(spark):
    rows = [(1, "u", None), (2, None, ""), (3, "u", "<p>"), (4, "u", "plain text"), (5, "u", "<article><p>cut off &am"), (None, "u", "<b>x"),
            (6, "u", "<nav>menu<article>text</article>"), (7, "u", "<p>" + "word " * 50000 + "</p>"), (4, "u", "plain text"), (8, "u", "<div>" * 5000 + "deep")]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    want = ["", "", "", "plain text", "cut off &am", "x", "text", ("word " * 50000).strip(), "plain text", "deep"]
    assert [r.text for r in got] == want
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string, text string")).collect() == []
