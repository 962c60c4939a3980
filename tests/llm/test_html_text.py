"""Test that HTML renders to the text a browser would show. The pages are synthetic and often deliberately malformed."""

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docketry.llm import queries
from docketry.llm.html_text import extract_text, render
from tests.llm.corpus import collect_sorted_tuples, with_clashing_columns
from tests.support import read_rows, collect_rows

PAGES = {
    "spaces collapse": ("  a \n <b> b</b><i>c </i> d&nbsp;e ", "a bc d\xa0e"),
    "blocks": (
        "<h1>T</h1><p>a</p><div>b</div><div><div>c</div></div>d<hr>e",
        "T\n\na\n\nb\nc\nd\n\ne",
    ),
    "line breaks": ("a<br>b <br/> <br>c</br>d", "a\nb\n\nc\nd"),
    "preformatted": ("a<pre>\n x  <b>y</b>\n\n  z\n</pre>b", "a\n\n x  y\n\n  z\n\nb"),
    "entities": (
        "&lt;p&gt; &amp;amp; &copy &#x4e2d;&#000000000065;",
        "<p> &amp; © 中A",
    ),
    "endless entity": ("&#" + "9" * 5000 + ";", "\N{REPLACEMENT CHARACTER}"),
    "not markup": ('1 < 2 <a title="x > y" href=a/b>ok</a> <3', "1 < 2 ok <3"),
    "head": (
        '<!DOCTYPE html><title>t</title><script>s="</p>"</script><!-- <p>c --><body>a<noscript>n</noscript>',
        "a",
    ),
    "implied paragraph end": ("<p hidden>a<b>b<p>c<div>d</div>", "c\n\nd"),
    "stray ends": ("a</div></b>b</p>c", "ab\n\nc"),
    "misnested": ("<b hidden>a<p>b</b></p>c", "c"),
    "hidden": (
        'a<i style="color:red; DISPLAY: none">b</i><template><p>c</template><dialog>d</dialog>e',
        "ae",
    ),
    "visibility": (
        '<p style="visibility:hidden">a<i style="visibility:visible">b</i>',
        "b",
    ),
    "style sheet": (
        "<style>/* i{display:none} */ .x, b#y {display:none} @media print {i{display:none}} s{display:block}</style>"
        '<u class="w x">1</u><b id=y>2</b><i id=y>3</i><s>4</s>',
        "3\n4",
    ),
    "the more specific rule wins": (
        "<style>.tab.active{display:block} .tab{display:none}</style><p class=tab>a<p class='active tab'>b",
        "b",
    ),
    "the later rule wins": (
        "<style>.a{display:none} .b{display:inline}</style><i class='b a'>x</i>",
        "x",
    ),
    "important rules win": (
        "<style>i{display:none !important} #k{display:inline}</style>a<i id=k style='display:block'>b</i>",
        "a",
    ),
    "ancestors and parents": (
        "<style>NAV u, .x>b i, body.home s{display:none} nav:hover u{display:inline}</style><body class=home>"
        "<nav><b><u>1</u></b></nav><u>2</u><q class=x><b><b><i>3</i></b></b><u><b><i>4</i></b></u></q><s>5</s>",
        "24",
    ),
    "a body that waits for scripts": (
        "<style>body{display:none}</style><body hidden>a</body>b",
        "ab",
    ),
    "letters and numerals": (
        "<ol type=a start=26><li>x<li>y<ol type=I start=0><li>p<li value=1994>q</ol></ol>",
        "z. x\naa. y\n    0. p\n    MCMXCIV. q",
    ),
    "details": (
        "<details><summary>s</summary>a</details><details open>b</details>",
        "s\nb",
    ),
    "foreign": ("<svg><title/><desc>d</desc><text>t</text></svg> a", "t a"),
    "lists": (
        "<ul><li>a<ol start=9><li>b<li>c<br>d</ol><li>e</ul>f",
        "- a\n  9. b\n  10. c\n      d\n- e\n\nf",
    ),
    "numbering": (
        "<ol reversed><li>a<li hidden>x<li>b<li value=7>c</ol>",
        "3. a\n2. b\n7. c",
    ),
    "definitions": (
        "<dl><dt>t<dd>d<dt>u</dl><blockquote>q</blockquote>",
        "t\n  d\nu\n\n  q",
    ),
    "table": (
        "<table><caption>C<tfoot><td>sum<td>12<thead><th>Name<th>N<tbody><tr><td>中文字<td>1<tr><td><td>11</table>",
        "C\nName   | N\n中文字 | 1\n       | 11\nsum    | 12",
    ),
    "spans": (
        "<table><td rowspan=2>a<td colspan=2>wide cell<td>z<tr><td>b<td>c<br>d<td>y</table>",
        "a | wide cell | z\n  | b | c     | y\n  |   | d     |",
    ),
    "outside cells": ("<table>x<tr><td>a</td><b>y</b></table>", "xy\n\na"),
    "layout table": (
        "<table><td><p>a<p>b<td><table><td>c<td>d</table></table>",
        "a\n\nb\n\nc | d",
    ),
    "cut off": ('a<p>b<a href="x', "a\n\nb"),
}

TAGS = "p div b a ul ol li dl dd table caption thead tbody tr td th pre h1 h2 br hr select option button".split()


@pytest.mark.parametrize("name", PAGES)
def test_renders_expected_text(name):
    page, expected = PAGES[name]
    assert render(page) == expected


@settings(deadline=None, database=None, max_examples=1000)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["<", "<", "</"]), st.sampled_from(TAGS), st.booleans()
        ),
        max_size=30,
    )
)
def test_malformed_html_does_not_drop_or_duplicate_words(parts):
    page = "".join(
        f"{tag_prefix}{tag}>" + f" w{n} " * has_word
        for n, (tag_prefix, tag, has_word) in enumerate(parts)
    )
    assert sorted(re.findall(r"w\d+", render(page))) == sorted(
        re.findall(r"w\d+", page)
    )


@pytest.mark.parametrize(
    "opening, piece",
    [
        ("", "<div>"),
        ("", "<ul><li>"),
        ("", "<table><td>"),
        ("", "<b></i>"),
        ("<table>", "<tr><td rowspan=0>"),
    ],
)
def test_deep_and_wide_pages_render_all_text_in_linear_time(opening, piece):
    start_time = time.process_time()
    assert render(opening + f"{piece}x " * 10_000).count("x") == 10_000
    assert time.process_time() - start_time < 10


@pytest.mark.parametrize("opening", ["<div>", "<font>", "<ul><li>", "<table><td>"])
def test_hidden_text_stays_hidden_at_any_depth(opening):
    hidden_html = "<div hidden><p><b>no</b></p></div><span class=x><i>no</i></span>"
    assert (
        render(
            f"<style>main .x i{{display:none}}</style><main>{opening * 3000}{hidden_html}yes"
        ).lstrip("- ")
        == "yes"
    )


def test_wide_table_columns_are_aligned():
    rows = [["w" * 70, *map(str, range(200))], ["x"] * 201]
    first_line, second_line = render(
        "<table>" + "".join("<tr><td>" + "<td>".join(row) for row in rows)
    ).split("\n")
    separator_positions = [
        [i for i, char in enumerate(line) if char == "|"]
        for line in (first_line, second_line)
    ]
    assert (
        separator_positions[0] == separator_positions[1]
        and len(separator_positions[0]) == 200
    )


def test_padding_limit_drops_only_spaces():
    page = PAGES["lists"][0] + PAGES["table"][0]
    assert render(page, max_padding=0) != render(page)
    assert render(page, max_padding=0).replace(" ", "") == render(page).replace(" ", "")


STYLES = [
    "",
    "",
    "hidden",
    "class=a",
    "class=b",
    "style=visibility:hidden",
    "style=visibility:visible",
]
ELEMENTS = st.sampled_from(["div", "span"]), st.sampled_from(STYLES)
TREES = st.recursive(
    st.integers(0, 99), lambda children: st.tuples(*ELEMENTS, st.lists(children))
)


@settings(deadline=None, database=None, max_examples=300)
@given(TREES)
def test_visibility_matches_reference_tree_traversal(tree):
    def to_html(node):
        if isinstance(node, int):
            return f" {node} "
        return f"<{node[0]} {node[1]}>{''.join(map(to_html, node[2]))}</{node[0]}>"

    def get_visible_words(node, ancestor_styles):
        if isinstance(node, int):
            return [str(node)] * (
                [style for style in ancestor_styles if "visibility" in style][-1:]
                != [STYLES[-2]]
            )
        tag, style, children = node
        if (
            style == "hidden"
            or tag == "div"
            and "class=a" in ancestor_styles
            or tag == "span"
            and ancestor_styles[-1:] == ["class=b"]
        ):
            return []
        return [
            word
            for child in children
            for word in get_visible_words(child, [*ancestor_styles, style])
        ]

    assert render(
        "<style>.a div, .b > span {display: none}</style>" + to_html(tree)
    ).split() == get_visible_words(tree, [])


def test_query_extracts_exactly_the_visible_characters(spark, sample_dir):
    def strip_formatting(text):
        return re.sub(r"[\s-]", "", text)

    def extract_visible_chars(page):
        return strip_formatting(
            html.unescape(re.sub(r"(?s)<head>.*?</head>|<!--.*?-->|<[^>]*>", "", page))
        )

    rendered = {
        row["page_id"]: strip_formatting(row["text"])
        for row in collect_rows(queries.page_texts(spark, sample_dir))
    }
    assert rendered == {
        row["page_id"]: extract_visible_chars(row["html"])
        for row in read_rows(sample_dir, "pages")
    }


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "old"),
        ("", "old"),
        ("<p>a", None),
        ("<p>a", None),
        ("<p>word" * 200_000, "old"),
    ]
    pages_df = with_clashing_columns(
        spark.createDataFrame(rows, "html string, text string")
    )
    lengths_df = extract_text(pages_df).selectExpr("length(text) AS n")
    assert collect_sorted_tuples(lengths_df, "n") == [
        (0,),
        (0,),
        (1,),
        (1,),
        (1_199_998,),
    ]
    assert extract_text(pages_df.limit(0)).isEmpty()
