"""Odd and broken web pages: their text stays, and time and output grow in line with the page."""

import random
import re
import time

import pytest

from relaytide.llm.pages import render

# Made-up broken pages.
BROKEN = {
    "<p>a</p><![foo[x]]> b": "a\n\nb",
    "<p>a</p><![CDATA[x]]> b": "a\n\nb",
    "a <![\n": "a <![",
    f'<ol start="{"9" * 5000}"><li>x</ol>': "1. x",
    '<ol start="-2"><li>x<li>y</ol>': "-2. x\n-1. y",
    f"a&#{'9' * 5000};b": "a�b",
    f"&#{'0' * 5000}65;": "A",
}


@pytest.mark.parametrize("page", BROKEN)
def test_broken_pages_keep_their_text(page):
    assert render(page) == BROKEN[page]


GROWING = {
    "unclosed": lambda n: "<b>x" * n, "unmatched": lambda n: "<b>" * n + "</i>x" * n, "items": lambda n: "<ul><li>x" * n,
    "tables": lambda n: "<table><tr><td>x" * n, "long cell": lambda n: f"<table><tr><td>{'y' * n * 10}<td>z" + "<tr><td>x<td>z" * n,
    "wide and tall": lambda n: "<table>" + "<tr><td>x" * n + "<tr>" + "<td>x" * n, "tall cell": lambda n: "<table><tr>" + "<td>x" * n + "<td>" + "y<br>" * n,
    "paragraphs": lambda n: "<div><p>x" * n, "references": lambda n: "&x &#x;" * n, "brackets": lambda n: "x < y </ z <! " * n,
}


@pytest.mark.parametrize("kind", GROWING)
def test_growth_in_line_with_the_page(kind):
    page = GROWING[kind](8000)
    start = time.process_time()
    text = render(page)
    assert time.process_time() - start < 5 and len(text) < 40 * len(page)
    assert sum(map(text.count, "xyz")) == sum(map(re.sub(r"<[/a-z]+>", "", page).count, "xyz"))


def test_random_markup_never_fails():
    rng = random.Random(9)
    parts = ["<", ">", "</", "<!", "<![", "<!--", "-->", "]]>", "<?", "&", "&#", "&#x", ";", '"', "'", "=", "/", " ", "\n", "\0", "p", "table", "td", "tr",
             "li", "ol start=", "head", "body", "script", "title", "textarea", "plaintext", "doctype", "CDATA[", "9", "é", "<p>", "<td>", "</table>", "<li>", "<pre>"]
    for _ in range(5000):
        assert isinstance(render("".join(rng.choices(parts, k=rng.randint(1, 40)))), str)
