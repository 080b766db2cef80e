"""Attributes that hide an element, and those that only look like it."""

import time

import pytest

from railfeed.llm.html_text import parse, render


@pytest.mark.parametrize("attributes", [
    'title="a hidden gem"', 'class="nav hidden md:flex"', 'style="overflow: hidden !important"', "data-hidden=1",
    "title='style=\"display:none\"'", 'data-style="display:none"',
])
def test_shown(attributes):
    assert render(parse(f"<p {attributes}>text</p>")) == "text"


@pytest.mark.parametrize("attributes", [
    "hidden", 'HIDDEN=""', 'class="a"hidden', 'style="color:red; display : none"', "style=display:none",
    "style='visibility:hidden !important;'",
])
def test_hidden(attributes):
    assert render(parse(f"<p {attributes}>text</p>")) == ""


def test_spans_are_read_from_their_own_attribute():
    page = '<table><tr><td title="colspan=2">a<td>b<tr><td>long<td>c</table>'
    assert render(parse(page)) == "a     b\nlong  c"


def test_layout_stays_in_proportion_to_the_page():
    wide = "<table>" + "<tr><td>a<td>b" * 500 + f"<tr><td>{'long ' * 2000}<td>c</table>"
    text = render(parse(wide))
    assert len(text) < len(wide) * 2 and text.endswith("long  c") and text.startswith("a  b\n")
    many = "<table><tr>" + "<td>cell" * 900 + "<tr><td colspan=899><td>x" * 300 + "</table>"
    assert len(render(parse(many))) < 300 * 210 + 900 * 10
    lists = "<ul><li>x" * 2000
    assert len(render(parse(lists))) < 2000 * 50


def test_deep_pages_take_linear_time():
    started = time.process_time()
    for tag in ("div", "button", "td", "ul"):
        text = render(parse("<p><button>" + f"<{tag}>x" * 20_000))
        assert text.count("x") == 20_000
    assert time.process_time() - started < 10
