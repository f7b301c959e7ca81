"""Tests that HTML-to-text rendering preserves layout and excludes hidden content."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricetide.llm.html_text import extract_visible_text, render
from tests.support import assert_rows_equal, create_df

LAYOUT_CASES = {
    "<h1>Title</h1><p>One  <b>two</b>\n<i>th</i>ree<p>Four": "Title\n\nOne two three\n\nFour",
    "<div>a</div><div><div>b</div></div>c<br>d<br><br>e<hr>f": "a\nb\nc\nd\n\ne\n\nf",
    "<ul><li>a<li>b<ul><li>c<br>d</ul><li></ul>e": "- a\n- b\n  - c\n    d\n\ne",
    "<ol start=9><li>a<li hidden>x<li><p>b<p>c<li value=2>d</ol>": "9. a\n10. b\n\n    c\n2. d",
    "<dl><dt>term<dd>sense<dt>next</dl><blockquote>said": "term\n  sense\nnext\n\n  said",
    "a<pre>\n x  &lt;\n\n  y</pre>b": "a\n\n x  <\n\n  y\n\nb",
    "<span style='display:block'>a</span><div style=display:inline>b</div>c": "a\nbc",
    "&copy; &amp &#x41;&nbsp;1 < 2 <a title='x>y'>link</a>": "© & A\xa01 < 2 link",
    "<b><p>one</b> two</p><a hidden><p>x</a></p>three": "one two\n\nthree",
    "<H2>a</h3>b</p>c</br>d</div>e<a href='": "a\n\nb\n\nc\nde",
}
TABLE_CASES = {
    "<tr><th>Coin<th>Price<tr><td>quorlin<td align=right>5": "Coin     Price\nquorlin      5",
    "<td rowspan=2>a<td>bb<td>c<tr><td colspan=2>long one": "a  bb  c\n   long one",
    "<tr><td>漢字<td>x<tr><td>a<br>b<td>y": "漢字  x\na     y\nb",
    "stray<caption>Name</caption><tr><td><table><td>a<td>b</table><td>c": "stray\nName\na  b  c",
    "<form><tr><td>a<td hidden>x<td>b</form><tr hidden><td>y": "a  b",
}
HIDDEN_CONTENT_CASES = [
    "<head><title>x</title><script>var t='</p><p>x'</script></head>shown<!-- <p>x -->",
    "<p hidden>x<p>shown<template><p>x</template><noscript>x</noscript><dialog>x</dialog>",
    "<div style='color: red; DISPLAY: none'><b style='display:block'>x</b></div>shown",
    "<div style=visibility:hidden>x<b style=visibility:visible>shown</b><i>x</i></div>",
    "<details><summary>shown</summary>x<p>x</details>",
    "<style>.ad, i#b {display:none} @media print {b {display:none}}</style>"
    "<p class='big ad'>x</p><i id=b>x</i><b>shown</b>",
]


@pytest.mark.parametrize(("html", "text"), LAYOUT_CASES.items())
def test_preserves_layout(html, text):
    assert render(html) == text


@pytest.mark.parametrize(("rows", "text"), TABLE_CASES.items())
def test_table_cells_are_aligned(rows, text):
    assert render(f"<table>{rows}</table>") == text


@pytest.mark.parametrize("html", HIDDEN_CONTENT_CASES)
def test_excludes_hidden_content(html):
    assert render(html) == "shown"


TAGS = "a b br blockquote caption dd div h1 li ol p pre table tbody td th tr ul".split()


@settings(deadline=None, max_examples=500, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from([f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")])
    )
)
def test_renders_each_word_once_for_any_nesting_of_visible_tags(tags):
    html = "".join(f"{tag} w{i} " for i, tag in enumerate(tags))
    assert sorted(map(int, re.findall(r"w(\d+)", render(html)))) == list(
        range(len(tags))
    )


@pytest.mark.parametrize(
    "opening", ["<div>", "<ul><li>", "<table><tr><td>", "<blockquote>", "<b>"]
)
def test_preserves_text_in_deeply_nested_pages(opening):
    assert render(f"{opening}word " * 3000).count("word") == 3000


def test_handles_null_empty_duplicate_and_long_pages(spark):
    rows = [(1, None), (2, ""), (3, "<p>a"), (3, "<p>a"), (None, "<p>b" * 100_000)]
    result = extract_visible_text(create_df(spark, "page_id bigint, html string", rows))
    expected = [
        (1, ""),
        (2, ""),
        (3, "a"),
        (3, "a"),
        (None, "\n\n".join("b" * 100_000)),
    ]
    assert_rows_equal(result.select("page_id", "text"), expected)
