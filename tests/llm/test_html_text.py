"""Tests for HTML parsing, visibility and layout on synthetic pages with hand-written expected text."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martflow.llm.html_text import extract_page_text, render_page
from tests.llm.corpus import evaluate_on_texts

RENDERING_CASES = {
    "<h1>Title</h1><p>One\n  two<p>Three<div>4</div>5": "Title\n\nOne two\n\nThree\n\n4\n5",
    "un<b>bro</b>ken <i> and </i> spaced": "unbroken and spaced",
    "a<br>b<br><br>c</br>d": "a\nb\n\nc\nd",
    "<p><b>never closed<br><p>next</p>after</p>end": "never closed\n\nnext\n\nafter\n\nend",
    "<b>bold<p>still</b> one</p>": "bold\n\nstill one",
    "<h1>one<h2>two</h3>three": "one\n\ntwo\n\nthree",
    "<pre>\n  if x:\n\n    y</pre>z": "  if x:\n\n    y\n\nz",
    "1 < 2 &amp;&lt;b&gt; &copy 3&nbsp;&nbsp;4 &#233;&#x41;&#0065;": "1 < 2 &<b> © 3  4 éAA",
    "<a title='a > b' href=x/>link</a><img alt=picture>": "link",
    "<ul><li>a<ul><li>b<li>c</ul><li>d<br>e</ul>": "* a\n  * b\n  * c\n* d\n  e",
    "<ol start=9><li>a<li hidden>x<li>b<li value=1>c</ol>": "9. a\n10. b\n1. c",
    "<dl><dt>term<dd>meaning<dt>other</dl>": "term\n  meaning\nother",
    "said<blockquote><p>a<p>b</blockquote>": "said\n\n  a\n\n  b",
    "<table><caption>Sizes<tr><th>name<th>n<tr><td>a<td>100</table>": "Sizes\nname  n\na     100",
    "<table><td rowspan=2>tall<td>b<tr><td>c</table>": "tall  b\n      c",
    "<table><tr><td colspan=2>wide cell<td>z<tr><td>a<td>b<td>c": "wide cell   z\na     b     c",
    "<table><td>東京<td>x<tr><td>e\u0301<td>y<tr><td><td>z": "東京  x\ne\u0301     y\n      z",
    "<table><td>a<br>b<td><table><td>c<td>d<tr><td>e</table><td>f": "a  c  d  f\nb  e",
    "<table>stray<tr><td><p>open</div><td>cell</table>": "stray\nopen  cell",
    "<script>if (a<b) x = '</p>'</script><style>p{}</style><!-- <p>no -->yes": "yes",
    "<p hidden>no<p style='color:red; DISPLAY: none !important'>no<p>yes": "yes",
    "<div style='visibility:hidden'>no<b style='visibility:visible'>yes</b></div>": "yes",
    "<div hidden><button>never closed</div>yes": "yes",
    "<details><summary>yes</summary>no</details><details open>too</details>": "yes\ntoo",
    "<template><td>no</template><dialog>no</dialog><noscript>no</noscript>yes": "yes",
    "<svg><title>no</title><path/><text>yes</text></svg>": "yes",
    "<head><meta charset=utf-8>yes<!-- never closed": "yes",
    "<div style='display:inline'>a</div>b<span style='display:block'>c</span>": "ab\nc",
    "hy&shy;phen": "hyphen",
    "<style media=print>p{display:none}</style><p>yes": "yes",
    "<style>p{display:block}</style><p hidden>no<p hidden style='display:block'>yes": "yes",
}

STYLED_HTML = "<p class='x y' id=first>a<p class=x>b<div class=x style='display:block'>c</div><p>d"

VISIBLE_TEXT_BY_STYLESHEET = {
    ".x { display: none }": "cd",
    ".x { display: none ! important }": "d",
    ".X, #second { display: none }": "abcd",
    "P{visibility:hidden} .y{visibility:visible}": "ac",
    "#first{display:block} p.x{display:none} .x{display:block}": "acd",
    ".y{display:block} .x{display:none}": "cd",
    ".x{display:none} .y{display:block}": "acd",
    "@import 'a{'; /* p{display:none} */ b{content:'}'} .y{display:none": "bcd",
    "@media print { p{display:none} } .y{display:none}": "bcd",
    "div p, p:hover, :is(b, .x, i) b, p[lang] { display: none }": "abcd",
    ".x{display:none} .x.y{display:block}": "acd",
    ".x{display:none} @media (min-width: 9em) { .y{display:block} }": "acd",
    ".x{display:none} body > *{display:block}": "abcd",
    "body{display:none}": "abcd",
}

TAGS = "p div b a ul ol li table caption tbody tr td th pre h1 dl dd br blockquote form".split()


@pytest.mark.parametrize("markup", RENDERING_CASES)
def test_rendering(markup):
    assert render_page(markup) == (None, RENDERING_CASES[markup])


@pytest.mark.parametrize("sheet", VISIBLE_TEXT_BY_STYLESHEET)
def test_stylesheets_remove_only_unambiguously_hidden_text(sheet):
    _, text = render_page(f"{STYLED_HTML}<style>{sheet}</style>")
    assert "".join(text.split()) == VISIBLE_TEXT_BY_STYLESHEET[sheet]


@pytest.mark.parametrize(
    "piece", ["{", "}", "/*", "'", "(", "[", " a", ".x,", ".x{display:none}"]
)
def test_pathological_stylesheets_preserve_unrelated_text(piece):
    markup = (
        f"<style>{piece * 50_000}{{display:block}}</style>" + "<b class=x></b>" * 5_000
    )
    assert render_page(markup + "last")[1] == "last"


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["<", "</"]), st.sampled_from(TAGS)), max_size=40
    )
)
def test_malformed_html_renders_each_word_exactly_once(tags):
    markup = "".join(f"{prefix}{tag}> w{i} " for i, (prefix, tag) in enumerate(tags))
    words = [word for word in render_page(markup)[1].split() if word.startswith("w")]
    assert sorted(words) == sorted(f"w{i}" for i in range(len(tags)))


@pytest.mark.parametrize(
    "piece",
    [
        "<div>",
        "<ul><li>",
        "<table><td>",
        "<td colspan=999>",
        "<a b='",
        "<!--",
        "&#9",
        "9",
    ],
)
def test_output_size_is_bounded_for_pathological_pages(piece):
    markup = "first<table>&#" + piece * 20_000 + " last"
    _, text = render_page(markup)
    assert text.startswith("first") and len(text) < 2 * len(markup)


def test_extract_page_text_handles_null_empty_and_long_pages(spark):
    long_page = "<p>word " * 200_000
    results = evaluate_on_texts(
        spark,
        extract_page_text("text"),
        [None, "", "<title> A &amp;\nB</title>x", long_page],
    )
    assert [tuple(row.values()) for row in results[:3]] == [
        (None, ""),
        (None, ""),
        ("A & B", "x"),
    ]
    assert results[3]["text"] == "\n\n".join(["word"] * 200_000)
