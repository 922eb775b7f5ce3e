"""Test HTML text extraction on synthetic markup, some of it deliberately malformed."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickspark.llm.html_text import extract_text, extract_visible_text
from clickspark.sources.literals import literal_table
from tests.helpers import plan_operators, collect_rows

HTML_TO_TEXT_CASES = {
    "<h1>Title</h1> a\n  <b>b</b>c<div>d</div>e<br>f<br><br>g": "Title\n\na bc\nd\ne\nf\n\ng",
    "<P>one<p><b>two<div>three</div></p>four": "one\n\ntwo\n\nthree\n\nfour",
    "<h1>a<h2>b</h1>c": "a\n\nb\n\nc",
    "<ul><li>a<li>b<ol start=9><li>c<br>d<li>e</ol><li><p>f</ul>g": (
        "- a\n- b\n  9. c\n     d\n  10. e\n\n- f\n\ng"
    ),
    "<ol><li hidden>x<li>a<li value=7>b<li>c</ol>": "1. a\n7. b\n8. c",
    "<dl><dt>term<dd>meaning<dt>next</dl>": "term\n  meaning\nnext",
    "a<pre>\n  x\n\n    y</pre>b": "a\n\n  x\n\n    y\n\nb",
    "<table><caption>Cap</caption><th>Name<th>N<tr><td>x<td>12<tr><td>longer<td>3</table>": (
        "Cap\nName   | N\nx      | 12\nlonger | 3"
    ),
    "<table><td rowspan=2>a<td>b<br>c<td>d<tr><td>eee<td>f<tr><td colspan=2>g<td>h</table>": (
        "a | b   | d\n  | c\n  | eee | f\ng       | h"
    ),
    "<table><tr><td>in</td>stray<tr hidden><td>x</table>": "stray\nin",
    "<table><td><table><td>a<td>b</table><td>c</table>": "a | b | c",
    "<head><title>x</title><meta>a<script>if (1<2) '</p>'</script><!-- <p>x -->b": "ab",
    "a<p hidden>x<p>b<span style='color:red; DISPLAY: none'>x</span>": "a\n\nb",
    "<div style=visibility:hidden>x<i style='visibility:visible'>a</i>x</div>": "a",
    "<style>/*{*/.h,#i{display:none}@media print{b{display:none}}</style>"
    "<i class='g h'>x</i><i id=i>x</i><b>a</b><i class=h style=display:inline>b</i>": "ab",
    "<details><summary>a</summary>x</details><dialog>x</dialog><template><p>x</template>": "a",
    "<svg><title/><desc>x</desc><text>a</text></svg>": "a",
    "<a title='>' href=x>1 < 2 &amp;&nbsp;&copy &#x41;</a>": "1 < 2 & © A",
    "a &#" + "9" * 5000 + "; <b": "a \N{REPLACEMENT CHARACTER}",
    "a<!-- never closed <p>x": "a",
    "": "",
}


@pytest.mark.parametrize(
    ("html", "text"), HTML_TO_TEXT_CASES.items(), ids=range(len(HTML_TO_TEXT_CASES))
)
def test_extracts_expected_visible_text(html, text):
    assert extract_visible_text(html) == text


@pytest.mark.parametrize("rowspan", [0, 80, 9999])
def test_rowspan_extends_to_end_of_row_group(rowspan):
    html = f"<table><tbody><tr><td rowspan={rowspan}>a<td>b" + "<tr><td>b" * 79
    lines = extract_visible_text(f"{html}</tbody><tr><td>c<td>d").split("\n")
    assert lines == ["a | b", *["  | b"] * 79, "c | d"]


def test_large_colspan_preserves_column_alignment():
    first_row, second_row = extract_visible_text(
        "<table><td colspan=70>a<td>z<tr>" + "<td>b" * 71
    ).split("\n")
    assert first_row.index("z") == second_row.rindex("b")


@pytest.mark.parametrize(
    ("cell", "width"),
    [("word " * 30, 59), ("w" * 90, 90), (f"<pre>{'w  ' * 30}</pre>", 88)],
)
def test_wide_cell_preserves_column_alignment(cell, width):
    text = extract_visible_text(f"<table><td>{cell}<td>x<tr><td>a<td>y")
    lines = text.split("\n")
    assert lines[0].index(" | x") == lines[-1].index(" | y") == width
    assert re.findall(r"w\w*", text) == re.findall(r"w\w*", cell)


TAGS = """p div b a ul ol li dl dd table caption tbody tr td th pre h1 br button select
    option""".split()


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.tuples(st.sampled_from(["<", "</"]), st.sampled_from(TAGS)), max_size=40
    )
)
def test_malformed_html_does_not_drop_or_duplicate_words(tags):
    html = "".join(f"{prefix}{tag}> w{n} " for n, (prefix, tag) in enumerate(tags))
    assert sorted(map(int, re.findall(r"w(\d+)", extract_visible_text(html)))) == list(
        range(len(tags))
    )


def test_large_deeply_nested_page_is_not_truncated():
    assert (
        extract_visible_text("<div><b><ul><li>word</i>" * 20_000).count("word")
        == 20_000
    )


def test_extracts_text_without_shuffle(spark):
    rows = [(1, "<p>a", "old"), (1, "<p>a", "old"), (2, "", None), (None, None, "old")]
    pages_df = literal_table(spark, rows, "page_id bigint, html string, text string")
    extracted_df = extract_text(pages_df)
    assert collect_rows(extracted_df, "page_id", "text") == [
        (None, None),
        (1, "a"),
        (1, "a"),
        (2, ""),
    ]
    assert not any(line.startswith("Exchange") for line in plan_operators(extracted_df))
    assert extract_text(pages_df.filter("false")).isEmpty()
