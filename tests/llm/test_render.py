"""Rendered pages against the layout a reader would see."""

from __future__ import annotations

import time

import pytest

from eventmoves.llm.render import render_pages, visible_text

CASES = {
    "<p>One<p>Two <b>bold</b>\n text<br>next": "One\n\nTwo bold text\nnext",
    "<title>no</title><h1>Head</h1><div>a</div><div>b</div><!-- c --><script>var x='</p>';</script>": "Head\n\na\nb",
    "<ul><li>one<li>two<ol><li>in<li>ner</ol></ul>after": "- one\n- two\n  1. in\n  2. ner\n\nafter",
    "<table><caption>Cap<tr><th>Name<th>N<tr><td>a long one<td>1<tr><td>b</td><td><p>22</p></td></table>": "Cap\nName        N\na long one  1\nb           22",
    "<table><tbody><tr><td>a<td><table><tr><td>x<td>y</table><td>b</table>": "a  x  y  b",
    '<p hidden>no</p><p style="display: none">no</p><i aria-hidden="true">no</i><a title="hidden">yes</a><input type=hidden value=x>': "yes",
    "<pre>\n a\n   b &lt;\n</pre>": " a\n   b <",
    "a &amp; b &copy; <3 < 4": "a & b © <3 < 4",
    "<dl><dt>t<dd>d<dt>u<dd>e</dl>": "t\nd\nu\ne",
    "<div title='a>b'>x</div></div></p>y": "x\ny",
    "<ul>Intro<li>a</ul>": "Intro\n- a",
    "<ol>1 < 2 <b>holds</b><li>a</li>and<li>b</ol>": "1 < 2 holds\n1. a\nand\n2. b",
    "<table>one <i>two</i><caption>Cap</caption><tbody>three<tr>four<td>a<td>b</table>": "one two\nthree\nfour\nCap\na  b",
    "<ul><textarea></textarea><li>a</ul>": "- a",
    "a<textarea>b &amp; c</textarea>": "ab & c",
    "<p title='it>one</p><p>two": "one\n\ntwo",
    "one<b two": "one",
    "<style>x</style <p>one": "one",
    "<!doctype html>a<?x?>b": "ab",
    "": "",
    "<script>never ends": "",
    "<!-- never ends": "",
    None: "",
}


@pytest.mark.parametrize("page", CASES)
def test_layout(page):
    assert visible_text(page) == CASES[page]


def test_deep_and_long_pages_take_linear_time():
    began = time.time()
    assert visible_text("<div>" * 20_000 + "x") == "x"
    assert visible_text("<b>y" * 50_000).count("y") == 50_000
    assert visible_text("<a '" * 2_000) is not None
    assert time.time() - began < 20


@pytest.mark.parametrize("part", ["<a ", "<a '", '<a ">" ', "<!", "</style", "<style></style ", "<table><tr><td>a<td>b<tr><td>", "<td>x"])
def test_broken_pages_take_linear_time_and_room(part):
    """A megabyte of made-up broken markup."""
    began = time.time()
    assert len(visible_text("<table><tr><td>a" + part * (1_000_000 // len(part)))) < 8_000_000
    assert time.time() - began < 30


def test_a_long_cell_does_not_widen_other_rows():
    text = visible_text("<table>" + "<tr><td>a<td>b" * 10_000 + "<tr><td>" + "c" * 100_000 + "<td>d</table>")
    assert len(text) < 200_000 and text.startswith("a  b\na  b\n") and text.endswith("c  d")


@pytest.mark.parametrize("depth", range(190, 203))
def test_no_text_is_lost_below_the_depth_limit(depth):
    page = "<font>" * depth + "<table><caption>c</caption><tbody><tr><td>a</td><td>b</td></tr></table><ul><li>d</li></ul>"
    assert sorted(filter(str.isalpha, visible_text(page))) == ["a", "b", "c", "d"]


def test_rows(spark):
    schema = "page_id long, html string, text string"
    assert render_pages(spark.createDataFrame([], schema)).count() == 0
    got = render_pages(spark.createDataFrame([(1, "<p>a", "z"), (1, "<p>a", "z"), (None, None, None)], schema)).collect()
    assert sorted((r.page_id or 0, r.text) for r in got) == [(0, ""), (1, "a"), (1, "a")]
