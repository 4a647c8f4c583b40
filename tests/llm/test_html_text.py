"""Tests for HTML text extraction. The pages are synthetic, and some are deliberately malformed."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowcast.llm import queries
from flowcast.llm.html_text import extract_text, render_page
from tests.llm.support import collect_by_id, collect_records, table
from tests.support import assert_rows, get_executed_plan

LAYOUT_CASES = {
    "<h1>Title</h1><p>one\n  <b>two</b>s<p>three<div>a</div><div>b</div>": (
        "Title\n\none twos\n\nthree\n\na\nb"
    ),
    "a<br>b<br><br>c</br>d</p>e": "a\nb\n\nc\nd\n\ne",
    "<ul><li>a<li>b<ol start=9><li>c<br>d<li>e<li value=3>f</ol><li><p>g</ul>h": (
        "* a\n* b\n  9. c\n     d\n  10. e\n  3. f\n\n* g\n\nh"
    ),
    "<dl><dt>term<dd>sense<dt>next</dl><blockquote>said</blockquote>": (
        "term\n  sense\nnext\n\n  said"
    ),
    "<pre>\nif x:\r\n    <i>y</i><br>z</pre>": "if x:\n    y\nz",
    "<table><caption>Fruit<tr><th>name<th>n<tr><td>fig<td align=right>7<tr><td>quince<td>120": (
        "Fruit\nname    n\nfig       7\nquince  120"
    ),
    "<table><td rowspan=2>a<td colspan=2>wide cell<td>z<tr><td>b<br>b<td>c<td>y</table>": (
        "a  wide cell  z\n   b  c       y\n   b"
    ),
    "<table>stray<tr><td><table><td>a<td>b</table><td>c<tr><td><td>d</table>": (
        "stray\na  b  c\n      d"
    ),
    "<table><tr><td>東京<td>1<tr><td>Ko&#x308;ln<td>2<tr><td>Paris<td>3</table>": (
        "東京   1\nKo\N{COMBINING DIAERESIS}ln   2\nParis  3"
    ),
    "<td>no</td><td>table</td>": "no table",
    "<div style='display: inline'>a</div>b<span style=display:block>c</span>": "ab\nc",
    '1 < 2 &amp;&#x41;&copy; <a title="a>b" href=/x/>link</a>': "1 < 2 &A© link",
    "<b><p>x</b>y</p>": "xy",
}
HIDDEN_CONTENT_CASES = [
    "<head><title>no</title><meta x><style>p{}</style>yes",
    "<script>if (a<b) t = '</p>no'</SCRIPT ><!-- <p>no --><!doctype no>yes<!-- no",
    "<p hidden>no<p>yes<template><td>no</template><dialog>no</dialog>",
    "<div style='color:red; DISPLAY:none !important'><div>no</div>no</div>yes",
    "<p style=visibility:hidden>no<b style='visibility: visible'>yes</b>no",
    "<svg><title/><desc>no</desc><text>yes</text></svg><noscript><p>no</noscript>",
    "<table><tr hidden><td>no<tr><td hidden>no<td>yes</table>",
    "<style>@import x; .ad, #top, i {display: none} /* p {display: none} */ #own {display: block}"
    "@media print {p {display: none}}</style><style media=print>p {display: none}</style>"
    "<p id=own class=ad>y<b class='big ad'>no</b>e<b id=top>no</b>s<i>no</i>",
]


@pytest.mark.parametrize(("page", "text"), LAYOUT_CASES.items())
def test_renders_layout(page, text):
    assert render_page(page) == text


@pytest.mark.parametrize("page", HIDDEN_CONTENT_CASES)
def test_excludes_hidden_content(page):
    assert render_page(page) == "yes"


TAGS = "p b li ul ol td tr table tbody caption colgroup pre br h1 h2 dd select option div".split()


@settings(max_examples=500)
@given(
    st.lists(
        st.sampled_from([f"<{slash}{tag}>" for tag in TAGS for slash in ("", "", "/")])
    )
)
def test_preserves_all_words_for_arbitrary_tag_sequences(tags):
    page = "".join(f"{tag} w{index} " for index, tag in enumerate(tags))
    assert sorted(re.findall(r"w\d+", render_page(page))) == sorted(
        re.findall(r"w\d+", page)
    )


@pytest.mark.parametrize(
    "unit", ["<div>", "<ul><li>", "<b></i>", "<table><td>", "< ", "<td>"]
)
def test_deep_and_wide_pages_keep_all_text_with_bounded_output_size(unit):
    text = render_page(
        "<table>" + f"{unit}x " * 1_500 + "&#" + "9" * 5_000 + '<a href="'
    )
    assert text.count("x") == 1_500
    assert len(text) < 100 * 1_500


def test_query_extracts_exactly_the_body_words(spark, small_dir):
    result_df = queries.page_texts(spark, small_dir)
    assert "Exchange" not in get_executed_plan(result_df)
    results_by_id = collect_by_id(result_df, "page_id")
    for page in collect_records(queries.load(spark, small_dir, "pages")):
        body = page["html"].partition("<body>")[2].replace("<li>", " * ")
        expected_words = html.unescape(re.sub("<[^>]*>", " ", body)).split()
        assert results_by_id[page["page_id"]]["text"].split() == expected_words


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "old", None),
        (None, None, ""),
        *2 * [(2, "old", "<p>a")],
        (3, "", "b " * 500_000),
    ]
    pages_df = table(spark, rows, "page_id BIGINT, text STRING, html STRING")
    expected = [(1, ""), (None, ""), (2, "a"), (2, "a"), (3, ("b " * 500_000).strip())]
    assert_rows(extract_text(pages_df), expected)
    assert_rows(extract_text(pages_df.limit(0)), [])
    assert extract_text(pages_df.withColumnRenamed("page_id", "a.b")).columns == [
        "a.b",
        "text",
    ]
