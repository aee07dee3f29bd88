"""Tests for HTML text extraction. All pages are synthetic, some with deliberately malformed markup."""

from __future__ import annotations

import html
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendloom.llm import queries
from spendloom.llm.html_text import extract_main_text, extract_article_text
from tests.llm.corpus import make_df, load_sample_rows

FIRST_PARAGRAPH = "The river rose overnight, and by morning the lower town, with its mills, stood in a foot of water."
SECOND_PARAGRAPH = "Nobody was hurt, the mayor said, although the bridge will stay closed until it has been inspected."
BOILERPLATE = "Other stories, offers, and remarks, which are long, full of commas, and not part of the article at all."
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
LINKS_HTML = "".join(f"<li><a href='/{n}'>{BOILERPLATE}</a>" for n in range(6))

LAYOUTS = {
    "semantic": f"<header>{BOILERPLATE}</header><nav>{BOILERPLATE}</nav><article>{ARTICLE_HTML}</article><aside>{BOILERPLATE}</aside>",
    "named": f"<div id=topMenu>{BOILERPLATE}</div><div class='post'>{ARTICLE_HTML}</div><div class='site-footer'>{BOILERPLATE}</div>",
    "nameless": f"<div><ul>{LINKS_HTML}</ul></div><div><div>{ARTICLE_HTML}</div></div><div>Imprint</div>",
    "table": f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<tr><td>Imprint</table>",
    "split": f"<div><div><p>{FIRST_PARAGRAPH}</div><div class=ad>{BOILERPLATE}</div><div><p>{SECOND_PARAGRAPH}</div></div><div>Imprint</div>",
    "divisions": f"<div><div>{FIRST_PARAGRAPH}</div><div>{SECOND_PARAGRAPH}</div></div><div><a href=/>Home</a></div>",
    "comments": f"<main><article>{ARTICLE_HTML}</article><section id=comments>{f'<p>{BOILERPLATE}' * 30}</section></main>",
    "inserts": f"<article><p>{FIRST_PARAGRAPH}<div class='share'>{BOILERPLATE}</div><form>{BOILERPLATE}</form><ul>{LINKS_HTML}</ul><p>{SECOND_PARAGRAPH}",
    "hidden": f"<div hidden>{BOILERPLATE}</div><div style='display: none'>{BOILERPLATE}</div><!-- <p>{BOILERPLATE} -->{ARTICLE_HTML}",
    "scripts": f"<title>{BOILERPLATE}</title><script>a = '<p>{BOILERPLATE}</p>'</script><style>p {{}}</style>{ARTICLE_HTML}",
    "one form": f"<body class='sidebar'><form><div class='has-sidebar'>{ARTICLE_HTML}</div><button>Go</button></form>",
    "wrapped": f"<div class='sidebar-left'><div>{BOILERPLATE}</div><article class='tag-social'>{ARTICLE_HTML}</article></div>",
    "notice": f"<div class='cookie-notice'><p>{BOILERPLATE}<p>{BOILERPLATE}<p>{BOILERPLATE}</div><div role=main>{ARTICLE_HTML}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert (
        extract_article_text(LAYOUTS[layout])
        == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


def test_decodes_entities_and_preserves_block_order():
    page = """<article><header><h1> Fish &amp;\n chips</h1><span>Posted today</span></header><p><b>Un<i>closed<br>
        <p>caf&eacute;&nbsp;&#x1F600; <a href=/>link</a> &lt;p&gt;<ul><li>a<li>b</ul><h2>End</h2>tail</article>"""
    assert (
        extract_article_text(page)
        == "Fish & chips\nUnclosed\ncafé 😀 link <p>\na\nb\nEnd\ntail"
    )


def test_keeps_short_sibling_sections():
    page = f"<article><h1>Flood</h1><div><section>{ARTICLE_HTML * 9}</section><section><p>Later.</section></div></article>"
    assert extract_article_text(page) == "\n".join(
        ["Flood", *[FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 9, "Later."]
    )


def test_empty_article_returns_empty_string():
    assert (
        extract_article_text(
            f"<div class=sidebar>{BOILERPLATE}</div><article><h1> </h1></article><div class=ad>{BOILERPLATE}</div>"
        )
        == ""
    )


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert (
        extract_article_text("<div><b>" * 20_000 + ARTICLE_HTML)
        == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )
    assert extract_article_text(
        f"<article>{ARTICLE_HTML * 10_000}</article>"
    ) == "\n".join([FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 10_000)


TAGS = "p div a li td h1 article header form script br table".split()
EDGE_CASE_FRAGMENTS = ["x, y", " ", "<", "&#", "<![x", "<!--", "<p/>"]
FRAGMENTS = [
    *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")),
    *EDGE_CASE_FRAGMENTS,
]


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from([*FRAGMENTS, "&#" + "9" * 5000 + ";"]), max_size=40).map(
        "".join
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(page):
    text = extract_article_text(page)
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n")
    )


def test_returns_one_row_per_input_row_for_edge_cases(spark):
    schema = pa.schema(
        {
            "page_id": pa.int64(),
            "url": pa.string(),
            "html": pa.string(),
            "text": pa.string(),
        }
    )
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", f"<ul>{LINKS_HTML}"),
        (None, "u", "é😀"),
        (None, "u", "é😀"),
    ]
    expected = [
        (None, "u", "é😀", 2),
        (None, "u", "é😀", 2),
        (1, None, "", 0),
        (2, "u", "", 0),
        (3, "u", "", 0),
    ]
    assert (
        list(
            map(
                tuple,
                extract_main_text(make_df(spark, rows, schema))
                .orderBy("page_id")
                .collect(),
            )
        )
        == expected
    )
    assert extract_main_text(make_df(spark, [], schema)).count() == 0


def test_page_texts_query_extracts_article_element_from_sample_pages(spark, sample_dir):
    expected = {}
    for page_id, page in load_sample_rows(sample_dir, "pages", "page_id", "html"):
        blocks = re.split(
            "<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        expected[page_id] = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
    assert {
        row.page_id: row.text for row in queries.page_texts(spark, sample_dir).collect()
    } == expected
