"""Main text of pages and url rules, on small pages made up for the tests."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest

from tickertape.llm import html_text
from tickertape.llm.html_text import extract_pages, main_text
from tickertape.llm.url_filters import filter_urls, page_aliases

LONG = "This paragraph is long enough to stand out from the short lines of menus and notices around it."


@pytest.mark.parametrize("html, text", [
    (f"<nav><ul><li>Home<li>News</ul></nav><article><h1>Title</h1><p>{LONG}<p>Of.</article><footer>(c)</footer>",
     f"Title {LONG} Of."),
    (f"<div id=main-menu><a>Home</a></div><div><h2>A &amp; B</h2><p>{LONG}</p><p>{LONG}</p><p>Ok.</p></div>"
     "<div class='cookie-notice'>We use cookies</div>", f"A & B {LONG} {LONG} Ok."),
    (f"<main><p>{LONG}</p><form>Your name<input></form><section class=comments><p>{LONG}</p></section></main>", LONG),
    (f"<body><script>var t='<p>no</p>';</script><style>p{{}}</style><p>{LONG} <b>bold<br>next\n\t line", f"{LONG} bold next line"),
    ("<div>" + f"<p>{LONG * 3}</p>" * 5 + f"<p>{LONG * 50}</p>" + f"<p>{LONG * 3}</p>" * 5 + "</div>",
     " ".join([LONG * 3] * 5 + [LONG * 50] + [LONG * 3] * 5)),
    (f"<ul><li><a>Home</a><li><a>News</a></ul><h1>Title</h1><p>Lead.</p><div><p>{LONG}</p><p>{LONG}</p></div>",
     f"Title Lead. {LONG} {LONG}"),
    (f"<div class='content has-sidebar'><article><p>{LONG}</p></article><div class=sidebar>{LONG}</div></div>", LONG),
    (f"<div class='site no-sidebar'><p>{LONG}</p><p>{LONG}</p><div class=share>Share this</div></div>", f"{LONG} {LONG}"),
    (f"<form action=/><div id=search>Search</div><h1>Title</h1><p>{LONG}</p></form>", f"Title {LONG}"),
    (f"<div><p>{LONG}</p></div><div id=comments><article><p>{LONG * 3}</p></article></div>", LONG),
    (f"<div><p>{LONG}</p><p>{LONG}</p></div><div class=sidebar><article>{LONG}</article></div>", f"{LONG} {LONG}"),
    ("just text", "just text"), ("", ""), (None, ""), ("<script>only", ""), ("<div><p></p></div>", ""),
])
def test_main_text(html, text):
    assert main_text(html) == text


def test_density_leaves_out_what_no_name_tells(monkeypatch):
    notice, foot = "<div>Opening hours changed</div>", "<div>Acme Ltd, all rights reserved.</div>"
    pages = {
        f"<div>Acme daily</div><div><p>{LONG}</p><p>Short.</p><p>{LONG}</p></div>{foot}": f"{LONG} Short. {LONG}",
        f"{notice}<h1>Title</h1><p>{LONG}</p><p>{LONG}</p><p>The end.</p>{foot}": f"Title {LONG} {LONG} The end.",
        f"<div><h1>Title</h1></div><div>{LONG}</div><div>{LONG}</div>{notice}{foot}": f"Title {LONG} {LONG}",
    }
    assert {html: main_text(html) for html in pages} == pages
    monkeypatch.setattr(html_text, "content_lines", lambda ratios: np.ones(len(ratios), dtype=bool))
    assert all("Acme" in main_text(html) for html in pages)


def test_planted_articles_are_found():
    """Random articles amid random menus, notices and footers, with and without telling names and end tags."""
    draw = random.Random(4)
    words = lambda low, high: " ".join("".join(draw.choices("abcdefg", k=5)) for _ in range(draw.randint(low, high)))
    for _ in range(300):
        paragraphs = [words(15, 90) for _ in range(draw.randint(3, 12))]
        paragraphs.insert(draw.randint(1, len(paragraphs)), words(1, 4))
        title, end = words(3, 8), draw.choice(["</p>", ""])
        menu = "<ul>" + "".join(f"<li><a href=/>{words(1, 2)}</a></li>" for _ in range(draw.randint(2, 9))) + "</ul>"
        body = f"<h1>{title}</h1>" + "".join(f"<p>{text}{end}" for text in paragraphs)
        body = draw.choice(["<article>{}</article>", "<div>{}</div>", "<section><div>{}</div></section>"]).format(body)
        foot = draw.choice(["<footer>{}</footer>", "<div>{}</div>", "<div class=notice>{}</div>"]).format(words(2, 5))
        html = f"<html><body>{draw.choice(['', '<nav>'])}{menu}</nav>{body}{foot}</body></html>"
        assert main_text(html) == " ".join([title, *paragraphs]), html


@pytest.mark.parametrize("piece", ["<div>", "<div>a", "<div class=nav>b", "<article>c", "<li>d", "<b></i>", "<p>e</p>"])
def test_time_grows_with_the_page_alone(piece):
    started = time.process_time()
    main_text(piece * 100_000)
    assert time.process_time() - started < 30


def test_pages_keep_rows_and_columns(spark):
    pages = spark.createDataFrame([(1, f"<p>{LONG}", "old"), (1, None, "old")], "page_id long, html string, text string")
    assert [(r.page_id, r.text, r.n_chars) for r in extract_pages(pages).collect()] == [(1, LONG, len(LONG)), (1, "", 0)]
    assert extract_pages(pages.limit(0)).count() == 0


def test_rules_and_aliases(spark):
    aliases = spark.createDataFrame([
        ("http://a.org/x", "https://example.com/en/1"), ("http://a.org/x", "http://b.org/y?z"),
        ("http://c.org/", "http://www.example.com/en/"), ("http://c.org/", "http://d.net/es/"),
        ("http://f.org", "http://example.com/en/2"), ("http://g.org/", "http://example.com/en/3"),
        (None, "http://a.org/x"), ("no url", "http://e.org/")], "source string, target string")
    cases = [
        ("http://A.org/x#q", "a.org", "/x", None, "block"), ("http://b.org/y", "b.org", "/y", None, "block"),
        ("http://c.org/", "c.org", "/", None, "allow"), ("http://e.org/", "e.org", "/", None, "allow"),
        (None, "", "", None, "allow"), ("nothing", "", "", None, "allow"), ("http://x.com", "x.com", "", None, "allow"),
        ("HTTP://M.Example.com/en/?a", "m.example.com", "/en/", "example.com/en/", "block"),
        ("https://www.example.com/en/2", "www.example.com", "/en/2", "www.example.com/en/", "allow"),
        ("https://notexample.com/en/2", "notexample.com", "/en/2", "com/", "allow"),
        ("https://f.org/", "f.org", "/", None, "block"), ("https://g.org", "g.org", "", None, "block"),
        ("https://a.net/fr", "a.net", "/fr", None, "allow"), ("x://n://a/b", "n:", "//a/b", None, "allow"),
    ]
    pages = spark.createDataFrame([(i, c[0], "x") for i, c in enumerate(cases)], "page_id long, url string, host string")
    found = sorted(map(tuple, filter_urls(pages, aliases).collect()))
    assert found == [(i, *case[1:]) for i, case in enumerate(cases)]
    assert filter_urls(pages.limit(0), aliases.limit(0)).count() == 0


def test_declared_aliases(spark):
    pages = spark.createDataFrame([
        ("http://a.org/p/q", '<link href="/z" rel=canonical>'), ("http://a.org", '<LINK rel="canonical" href="https://b.org/1">'),
        ("http://a.org/p/q", '<meta http-equiv="refresh" content="0; url=next.html">'), ("http://a.org/p", None),
        ("http://a.org/p", '<link rel="stylesheet" href="/s.css">')], "url string, html string")
    assert {tuple(r) for r in page_aliases(pages).collect()} == {
        ("http://a.org/p/q", "http://a.org/z"), ("http://a.org", "https://b.org/1"), ("http://a.org/p/q", "http://a.org/p/next.html")}
