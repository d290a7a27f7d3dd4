"""Tests for HTML-to-text rendering on hand-written pages, some deliberately malformed."""

import html
import random
import re

import pytest

from dialtally.llm.html_text import extract_text, page_texts, render_html
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.samples import sample_rows

HTML_TO_TEXT_CASES = {
    "<h1>Top</h1><p>one  <b> two</b>\nthree<p>four<br>five": "Top\n\none two three\n\nfour\nfive",
    "a<div>b</div><div>c<br><br>d</div>e<span>f</span></p>g": "a\nb\nc\n\nd\nef\n\ng",
    "&lt;&amp;&copy &#x41;&nbsp;b &unknown; 1 < 2": "<&© A b &unknown; 1 < 2",
    "<head><title>t</title><style>p{}</style><script>'</p>'</script>a<!-- b -->": "a",
    "<A title='>' href=x>a</A><![x y]><?z?><textarea><b>&lt;</textarea><!-- c": "a\n<b><",
    "<p hidden>a<p style='color:red; DISPLAY: none'>b<p>c<template><p>d</template>": "c",
    "<i style='visibility:hidden'>a<b style='visibility:visible'>b</b></i>": "b",
    "<details><summary>a</summary>b</details><details open>c</details><dialog>d</dialog>": "a\nc",
    "<ul><li>a<ol start=9><li>b<li>c<br>d</ol><li>e</ul>f": (
        "* a\n  9. b\n  10. c\n      d\n* e\n\nf"
    ),
    "<ol reversed><li>a<li hidden>b<li>c</ol>": "2. a\n1. c",
    "<ol><font><li>a<li>b</font>c<li>d<ul><li>e</ul></ol>": "1. a\n2. bc\n3. d\n   * e",
    "<ol reversed><div><li>a</li><li value=7>b</li></div><li>c</ol>": "3. a\n7. b\n6. c",
    "<b><p>un</b>broken</p><a href=x><div><h2>ti</a>tle</h2></div>": "unbroken\n\ntitle",
    "<b hidden>a<div>b<p>c</b>d</p>e</div>f": "d\n\ne\nf",
    "<dl><dt>a<dd>b<dt>c</dl><blockquote><p>d<p>e</blockquote>": "a\n  b\nc\n\n  d\n\n  e",
    "a<pre>\n b  c\n\n  d</pre>": "a\n\n b  c\n\n  d",
    "<span style='display:block'>a</span><div style='display:inline'>b</div>c": "a\nbc",
    "<table><caption>c<tr><th>name<th>n<tr><td>a<td>10</table>": "c\nname  n\na     10",
    "<table><td>a<br>bb<td>c<tr><td><td>d</tr>stray</table>": "stray\na   c\nbb\n    d",
    "<table><tr><td rowspan=2>a<td>b<td>c<tr><td colspan=2>wide</table>": "a  b  c\n   wide",
    "<table><tr><td>漢字<td>a<tr><td>x<td><table><td>b<td>c</table></table>": "漢字  a\nx     b  c",
    "<table><tr hidden><td>a<tr><td><div>b<td>c</div>d</table>e": "b  cd\n\ne",
}


@pytest.mark.parametrize("page", HTML_TO_TEXT_CASES)
def test_renders_expected_text(page):
    assert render_html(page) == HTML_TO_TEXT_CASES[page]


def test_malformed_html_preserves_all_visible_words():
    rng = random.Random(9)
    tags = "p div b a ul ol li table tr td tbody caption pre h1 br dd select option button".split()
    for _ in range(500):
        page = "".join(
            f"<{rng.choice(['', '', '/'])}{rng.choice(tags)}>w{n} " for n in range(40)
        )
        assert sorted(map(int, re.findall(r"w(\d+)", render_html(page)))) == list(
            range(40)
        ), page


@pytest.mark.parametrize(
    "nesting", ["<div>", "<b>", "<table><td>", "<ul><li>", "<b><i><ol></b>"]
)
def test_handles_deeply_nested_elements(nesting):
    assert render_html(f"{nesting}word " * 2000).count("word") == 2000


@pytest.mark.parametrize("opening", ["<a ", "<!--", "<a b='", "</", "<script>"])
def test_unclosed_markup_is_parsed_in_one_pass(opening):
    assert render_html("word" + opening * 200_000) == "word"


def test_edge_case_rows(spark):
    rows = [
        (1, None, ""),
        (None, "", ""),
        (3, f"&#{'9' * 5000};<![if x]>a<b c='", "�a"),
        *[(4, "<p>x" * 50_000, "\n\n".join("x" * 50_000))] * 2,
    ]
    pages = make_df(
        spark,
        "page_id bigint, html string, text string",
        [(*r[:2], "old") for r in rows],
    )
    assert_same_rows(
        extract_text(pages), [(page_id, text) for page_id, _, text in rows]
    )
    assert extract_text(pages.limit(0)).collect() == []


def test_sample_pages_preserve_words_in_order(spark, sample_dir):
    data_dir = sample_dir("sf0.01")
    texts = {row.page_id: row.text for row in page_texts(spark, data_dir).collect()}
    for page_id, page in sample_rows(data_dir, "pages", "page_id", "html"):
        body = page.partition("<body>")[2].replace("<li>", " * ")
        assert (
            texts[page_id].split()
            == html.unescape(re.sub("<[^>]*>", " ", body)).split()
        )
