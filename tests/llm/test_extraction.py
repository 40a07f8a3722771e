"""Tests for main text extraction from web pages. All pages and reader comments are synthetic."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm.extraction import extract_main_text, extract_page_text
from riskframe.runtime import create_small_df
from tests.support import records

FIRST_PARAGRAPH = "The harbour reopened on Monday, after a week of repairs, and the first ferry left at dawn."
SECOND_PARAGRAPH = (
    "Fares, the operator says, will stay as they are until the end of the year."
)
BOILERPLATE_TEXT = (
    "Well, well, well, I, for one, never thought that this, of all things, would ever be finished. "
    * 3
)
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
LINK_LIST_HTML = (
    "<ul>"
    + '<li><a href="/more">Another story, with commas, that you might like to read</a>'
    * 8
    + "</ul>"
)


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav>{LINK_LIST_HTML}</nav><article>{ARTICLE_HTML}</article><footer>{BOILERPLATE_TEXT}</footer>",
        f"<div>{LINK_LIST_HTML}</div><div><div>{ARTICLE_HTML}</div></div><div>All rights reserved.</div>",
        f"<div class=post>{ARTICLE_HTML}</div><div id=readerComments>{f'<article><p>{BOILERPLATE_TEXT}</article>' * 9}</div>",
        f"<article><p>{FIRST_PARAGRAPH}<div class='ad-slot'>{BOILERPLATE_TEXT}</div><aside>{BOILERPLATE_TEXT}</aside><p>{SECOND_PARAGRAPH}{LINK_LIST_HTML}</article>",
        f"<article>{ARTICLE_HTML}<p><a href=/next>Read more</a><form><label>{BOILERPLATE_TEXT}</label></form></article>",
        f"<div class='page has-sidebar'><div class='post tag-social'>{ARTICLE_HTML}</div><div id=sidebar>{BOILERPLATE_TEXT}</div>",
        f"<form><div class='sidebar-left'><main>{ARTICLE_HTML}</main><div>{BOILERPLATE_TEXT}</div></div></form>",
        f"<table><tr><td>{LINK_LIST_HTML}<td>{FIRST_PARAGRAPH}<br> <br>{SECOND_PARAGRAPH}<tr><td>Imprint</table>",
        f"<div><section><p>{FIRST_PARAGRAPH}</p></section><section><p>{SECOND_PARAGRAPH}</p></section></div><div>{LINK_LIST_HTML}</div>",
        f"<TITLE>x</TITLE><script>var t='</p><p>no';</script><style>p>b{{}}</style><!-- <p>no -->{ARTICLE_HTML}",
        f"<main>{ARTICLE_HTML}<p hidden>{BOILERPLATE_TEXT}<p style='display: none'>{BOILERPLATE_TEXT}<div role=dialog>{BOILERPLATE_TEXT}</div>",
        f"<div title='a > b'><p><b>{FIRST_PARAGRAPH}<br><p>{SECOND_PARAGRAPH}<span class=share>Share</span><a href='cut off",
    ],
)
def test_extracts_only_article_text(page):
    assert extract_page_text(page) == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


def test_preserves_headings_lists_and_short_blocks_in_document_order():
    page = f"<div><h1>News</h1><div class=entry><p>{FIRST_PARAGRAPH}<ul><li>One<li>Two</ul>Loose<h2>More</h2><p>Ok.</div></div>"
    assert (
        extract_page_text(page)
        == f"News\n{FIRST_PARAGRAPH}\nOne\nTwo\nLoose\nMore\nOk."
    )


def test_decodes_html_entities_once_and_collapses_whitespace():
    page = "<p> Fish &amp;amp;\n\t<i>ch</i>ips&nbsp;&lt;b&gt; 1 < 2, caf&eacute;<br>&#x41;&#0000000066; </p>"
    assert extract_page_text(page) == "Fish &amp; chips <b> 1 < 2, café AB"


def test_selects_first_article_on_tie():
    assert (
        extract_page_text(
            "<article><p>first text</article><article><p>other text</article>"
        )
        == "first text"
    )


@pytest.mark.parametrize(
    "piece",
    ["<div>", "<b>x", "</i>", "<a ", '<a x="', "<!--", "<![", "<", "1", "<li><ul>"],
)
def test_parses_pathological_markup_in_linear_time(piece):
    start_time = time.process_time()
    assert isinstance(
        extract_page_text(f"<p>{FIRST_PARAGRAPH}</p>&#{piece * 50_000}"), str
    )
    assert time.process_time() - start_time < 10


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <h1> </h2> <li> <td> <tr> <b> </b> <a> <main> <hr> x".split()
        )
    )
)
def test_extracts_only_text_from_arbitrary_tag_soup(tokens):
    text = extract_page_text("".join(tokens))
    assert set(text) <= set("x\n") and bool(text) == ("x" in tokens)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    pages = [
        None,
        "",
        "<nav>Home</nav>",
        "plain",
        "plain",
        f"<p>{FIRST_PARAGRAPH}" * 20_000,
    ]
    pages_df = create_small_df(
        spark,
        [(i, page, 7) for i, page in enumerate(pages)],
        "n int, html string, text int",
    )
    texts = [row["text"] for row in records(extract_main_text(pages_df).orderBy("n"))]
    assert texts == [
        "",
        "",
        "",
        "plain",
        "plain",
        "\n".join([FIRST_PARAGRAPH] * 20_000),
    ]
    assert records(extract_main_text(pages_df.limit(0))) == []


@pytest.mark.parametrize(
    "title", ["Comments", "2 comments", "Reader comments (2)", "Leave a reply"]
)
def test_detects_comment_section_by_heading_alone(title):
    assert (
        extract_page_text(
            f"<div>{ARTICLE_HTML}</div><div><h3>{title}</h3><p>{BOILERPLATE_TEXT}</div>"
        )
        == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


def test_preserves_comments_heading_within_article():
    page = f"<div><h2>Comments</h2>{ARTICLE_HTML}<h2>Comments</h2>{ARTICLE_HTML}</div>"
    assert (
        extract_page_text(page).split("\n")
        == ["Comments", FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 2
    )


def test_drops_non_content_columns_of_layout_table():
    page = f"<table><tr><td><a href=/>Home</a><td>{ARTICLE_HTML}<td>Buy our mugs today</table>"
    assert extract_page_text(page) == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


def test_preserves_content_of_page_wrapped_in_form():
    page = f"<form><div id=menu>Home</div><div id=content>{ARTICLE_HTML}</div><button>Go</button></form>"
    assert extract_page_text(page) == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    assert (
        extract_page_text("<form><p class=text>Please sign in to read on.</p></form>")
        == ""
    )
