"""Tests for HTML-to-text rendering. The pages are synthetic, and many are intentionally malformed."""

import re
from html import unescape

import pytest

from marketloom.llm import queries
from marketloom.llm.html_text import extract_text, render_text
from tests.frames import create_df
from tests.llm.corpus import (
    to_multiset,
    random_strings,
    read_stored_rows,
    with_conflicting_columns,
)

CASES = {
    "<title>t</title><h1>A</h1><p>b  c\n d<p>e<div>f</div><div>g</div>": "A\n\nb c d\n\ne\n\nf\ng",
    "a<b>b</b> <i> c</i><br>d<br><br>e</p>f": "ab c\nd\n\ne\n\nf",
    "<b><p>one</b> still</p>two": "one still\n\ntwo",
    "<script>var a = '</p><p>x';</script><style>p{}</style><!-- <p>no --><!DOCTYPE x>yes": "yes",
    "<p hidden>a<p>b<span style='color:red; DISPLAY: none'>c<span>d</span>e</span>f": "bf",
    "<div style='visibility:hidden'>a<i style='visibility:visible'>b</i>c</div><template><td>d</template>e": "b\ne",
    "<details><summary>a</summary>b</details><details open>c</details><dialog>d</dialog>": "a\nc",
    "1 < 2 &amp;&nbsp;&copy; &#x41;&#66; &bogus; <a title='x>y' href=z>link</a>": "1 < 2 & © AB &bogus; link",
    "<ul><li>a<ol start=9><li>b<li>c<br>d</ol><li>e</ul>f": "* a\n  9. b\n  10. c\n      d\n* e\n\nf",
    "<dl><dt>a<dd>b<dt>c</dl><blockquote>d<p>e</blockquote>": "a\n  b\nc\n\n  d\n\n  e",
    "x<pre>\n a  b\r\n\n\n  c</pre>y": "x\n\n a  b\n\n\n  c\n\ny",
    "<table><caption>T<tr><th>name<th>n<tr><td>x<td>100</table>z": "T\nname | n\nx    | 100\n\nz",
    "<table>stray<td rowspan=2>a<td colspan=2>b<td>c<tr><td>dd<td>e<br>f<td>g": (
        "stray\na | b  |   | c\n  | dd | e | g\n  |    | f |"
    ),
    "<table><tr><td><table><tr><td>a<td>b</table><td>c<tr><td>d<td>e</table>": "a | b | c\nd     | e",
    "before<a href='never closed>after": "before",
    "<a><span hidden>a</a>b": "b",
    "<svg><title/><path style='display:none'/><desc>a</desc><text>b</text></svg> c <desc>d</desc>": "b c d",
    "<math><mi>x</mi><annotation>tex</annotation></math><svg hidden/>y<span hidden/>z": "xy",
    "<p class='x off'>a<p id=ad>b<p class=off style='display:block'>c<style>/*{*/.off, #ad {display: none}": "c",
    "<style>.m{display:none} .on .m{display:block} @media print{.n{display:none}}</style><i class='m n'>a": "a",
    "<noscript><style>.a{display:none}</style></noscript><style media=print>.a{display:none}</style><i class=a>b": "b",
    "<font>" * 200 + "<table><tr><td>a<td>b</table>": "a | b",
}


@pytest.mark.parametrize("html", CASES)
def test_renders_expected_layout(html):
    assert render_text(html) == CASES[html]


@pytest.mark.parametrize(
    "opening",
    ["<div>", "<b>", "<ul><li>", "<table><td>", "<p>", "</span>", "<svg><g/>"],
)
def test_deep_nesting_preserves_text(opening):
    assert render_text(f"{opening}x" * 1_500).count("x") == 1_500


def test_malformed_html_preserves_all_words():
    tags = "p div b ul ol li table tbody tr td th caption pre h1 dl dd select option br".split()
    for html in random_strings(
        2_000,
        [f"<{slash}{tag}>" for tag in tags for slash in ("", "/")] + ["w"] * 12,
        40,
    ):
        assert render_text(html).count("w") == html.count("w"), html


@pytest.mark.parametrize("count", [0, 2])
def test_extracts_text_from_edge_case_pages(spark, count):
    cases = [
        (1, None, ""),
        (None, "", ""),
        (1, f"&#{'9' * 9_000};", "\ufffd"),
        (2, "<b>x</b>" * 50_000, "x" * 50_000),
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, "page_id bigint, html string, text string", cases * count)
    )
    assert to_multiset(extract_text(pages_df)) == to_multiset(
        (page_id, text) for page_id, _, text in cases * count
    )


def test_query_preserves_all_body_text(spark, small_data):
    texts = dict(queries.page_texts(spark, small_data).collect())
    for page_id, html in read_stored_rows(small_data, "pages", "page_id", "html"):
        body = unescape(re.sub("<[^>]*>", "", html.partition("<body>")[2]))
        assert re.sub(r"[\s*]", "", texts[page_id]) == re.sub(r"[\s*]", "", body)
