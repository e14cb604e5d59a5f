"""All pages and reader comments in these tests are synthetic."""

import html
import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from colink.llm import queries
from colink.llm.html_blocks import split_blocks
from colink.llm.main_text import extract_main_text, extract_page_text
from tests.helpers import create_df, in_order, rows, read_table_rows

FIRST_PARAGRAPH = (
    "The council met on a wet evening to decide what would become of the old mill, which has stood"
    " empty by the river for as long as most of the town can remember, and it was clear from the"
    " start that there would be no easy vote."
)
SECOND_PARAGRAPH = FIRST_PARAGRAPH.replace("council", "committee")
MEDIUM_PARAGRAPH = (
    "It was the third time in a year that the matter had come before them in this room."
)
KEYWORD_SPAM = "cheap flights hotels insurance loans casino bonus poker slots mortgage crypto deals"
NAV_LINKS_HTML = '<div><a href="/a">Home</a> | <a href="/b">News of the day and of the week</a></div>'


@pytest.mark.parametrize(
    "page, expected",
    [
        ("<P>a <b>bo</b>ld\n\t move</P>next", ["a bold move", "next"]),
        (
            "a&amp;b &lt;p&gt; &#233;&#x1F600;&nbsp;&amp;lt; &nosuch;",
            ["a&b <p> é😀 &lt; &nosuch;"],
        ),
        ("one<br>line<br> <br>another", ["one line", "another"]),
        (
            'a<script>var t="</p><p>x";</script>b<style>p{}</style><!-- <p>no --> c',
            ["ab c"],
        ),
        ("<p title=\"1 > 0\">x < y<img alt='>'></p>", ["x < y"]),
        (
            "<ul><li>one<li>two</ul><table><tr><td>3<td>4</table>",
            ["one", "two", "3", "4"],
        ),
        ("<p>Read <button>Share</button>on<span hidden>!</span></p>", ["Read on"]),
        ("<!DOCTYPE html><title>Tab</title></div></p>cut <a hre", ["cut"]),
        ("text<script>never closed", ["text"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
    ],
    ids=range(10),
)
def test_splits_html_into_text_blocks(page, expected):
    assert [block.text for block in split_blocks(page)] == expected


def test_classifies_blocks_by_density_and_context_without_semantic_markup():
    blocks = [
        KEYWORD_SPAM,
        "Log in",
        "<h1>Mill vote</h1>",
        FIRST_PARAGRAPH,
        "So it went.",
    ]
    blocks += [SECOND_PARAGRAPH, MEDIUM_PARAGRAPH, "Print"]
    page = NAV_LINKS_HTML + "".join(f"<div>{block}</div>" for block in blocks)
    page += f"{NAV_LINKS_HTML}<div>{MEDIUM_PARAGRAPH}</div>{NAV_LINKS_HTML}<div>&copy; {FIRST_PARAGRAPH}</div>"
    assert extract_page_text(page).split("\n") == [
        "Mill vote",
        FIRST_PARAGRAPH,
        "So it went.",
        SECOND_PARAGRAPH,
        MEDIUM_PARAGRAPH,
    ]


def test_removes_boilerplate_containing_prose():
    page = f"""
        <body class="has-sidebar"><header><p>{SECOND_PARAGRAPH}</p></header>
        <div id="cookieNotice">{SECOND_PARAGRAPH}</div>
        <main><article class="post tag-ads"><header><h1><a href="/">Mill vote</a></h1></header>
        <p>{FIRST_PARAGRAPH}<div class="ad-slot">{SECOND_PARAGRAPH}</div><p>Short.<aside>{SECOND_PARAGRAPH}</aside>
        <ul><li>Stone<li>{KEYWORD_SPAM}</ul>{NAV_LINKS_HTML}
        <section class="comments"><article><p>{SECOND_PARAGRAPH}</p></article></section></article></main>
        <form><p>{SECOND_PARAGRAPH}</p></form><div role="complementary">{SECOND_PARAGRAPH}</div>
        <footer>{SECOND_PARAGRAPH}</footer>"""
    assert extract_page_text(page).split("\n") == [
        "Mill vote",
        FIRST_PARAGRAPH,
        "Short.",
        "Stone",
        KEYWORD_SPAM,
    ]


def test_prefers_article_over_unmarked_prose_unless_it_is_a_teaser():
    page = f"<h1>Mill vote</h1><article>{FIRST_PARAGRAPH}</article><h2>Readers</h2><div>{SECOND_PARAGRAPH}</div>"
    assert extract_page_text(page) == f"Mill vote\n{FIRST_PARAGRAPH}"
    assert extract_page_text(
        f"<div>{FIRST_PARAGRAPH}</div><article>Next week</article>"
    ).startswith(FIRST_PARAGRAPH)


def test_extracts_main_element_nested_in_page_level_form():
    assert (
        extract_page_text(
            f"<form><p>{SECOND_PARAGRAPH}</p><main><p>{FIRST_PARAGRAPH}</p></main></form>"
        )
        == FIRST_PARAGRAPH
    )


@pytest.mark.parametrize(
    "wrapper",
    [
        "<form>",
        '<div class="layout sidebar-left">',
        '<div class="page fixed-header"><article>',
        '<form><div id="menu-push"><article class="post comments-open">',
    ],
)
def test_article_wrapper_is_not_treated_as_boilerplate(wrapper):
    article = f'<h1>Mill vote</h1><p>{FIRST_PARAGRAPH}</p><div class="ad">{SECOND_PARAGRAPH}</div>'
    comments = f'<div class="comments"><p>{SECOND_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div>'
    assert (
        extract_page_text(NAV_LINKS_HTML + wrapper + article + comments)
        == f"Mill vote\n{FIRST_PARAGRAPH}"
    )


def test_removes_boilerplate_with_its_own_heading():
    notice = f'<div class="modal"><h1>Subscribe</h1><p>{SECOND_PARAGRAPH}</div>'
    assert (
        extract_page_text(f"{notice}<p>{FIRST_PARAGRAPH}<p>{FIRST_PARAGRAPH}")
        == f"{FIRST_PARAGRAPH}\n{FIRST_PARAGRAPH}"
    )
    assert (
        extract_page_text(
            f'<div class="masthead"><h1>Town news</h1>{MEDIUM_PARAGRAPH}</div>'
        )
        == ""
    )
    assert (
        extract_page_text(
            f'<aside><h1>About</h1>{FIRST_PARAGRAPH}</aside><div class="ad">{FIRST_PARAGRAPH}</div>'
        )
        == ""
    )


@pytest.mark.parametrize("heading", ["Comments", "12 Kommentare", "Comentarios (3)"])
def test_detects_unmarked_comment_section_by_heading(heading):
    page = f"<p>{FIRST_PARAGRAPH}<div><h3>{heading}</h3><p>{SECOND_PARAGRAPH}</p>{SECOND_PARAGRAPH}</div><p>{FIRST_PARAGRAPH}"
    assert extract_page_text(page) == f"{FIRST_PARAGRAPH}\n{FIRST_PARAGRAPH}"


def test_keeps_article_section_about_comments_and_text_after_title_comment_count():
    page = f"<article><p>{FIRST_PARAGRAPH}<h2>Comments</h2><p>{SECOND_PARAGRAPH}<h2>2 comments</h2><p>{SECOND_PARAGRAPH}"
    assert extract_page_text(page) == f"{FIRST_PARAGRAPH}\nComments\n{SECOND_PARAGRAPH}"
    assert extract_page_text(
        f"<h1>Mill vote</h1><h4>2 comments</h4><p>{FIRST_PARAGRAPH}"
    ).endswith(FIRST_PARAGRAPH)


def test_removes_short_block_between_link_lists_inside_article():
    assert (
        extract_page_text(
            f"<article><p>{FIRST_PARAGRAPH}{NAV_LINKS_HTML}<p>See also{NAV_LINKS_HTML}</article>"
        )
        == FIRST_PARAGRAPH
    )


@given(
    st.lists(
        st.sampled_from(
            [*"<>/=\"' &#;x\n", "<p", "<a href", "</", "<li>", "<!--", "nav"]
        )
    )
)
def test_malformed_html_yields_whitespace_normalized_lines(fragments):
    text = extract_page_text("<article>" + "".join(fragments))
    assert all(
        line == " ".join(line.split()) != "" for line in text.split("\n") if text
    )


@pytest.mark.parametrize(
    "unit",
    [
        "<",
        "<a ",
        '<a b="',
        "<!--",
        "<div>x",
        "<b>",
        "</b>",
        "<p><b>x",
        "<script>",
        "&",
        "<li>",
    ],
)
def test_pathological_html_is_processed_in_linear_time(unit):
    start_time = time.process_time()
    extract_page_text(unit * 50_000)
    assert time.process_time() - start_time < 5


def test_edge_cases_return_one_row_per_input_row(spark):
    long_page = f"<p>{FIRST_PARAGRAPH}</p>" * 5000
    pages = [(1, None, None, "x"), (2, "u", "", "x"), (None, "u", NAV_LINKS_HTML, None)]
    pages += [(3, "u", long_page, "x")] * 2
    schema = "page_id bigint, url string, html string, text string"
    expected = [(1, None, ""), (2, "u", ""), (None, "u", "")]
    expected += [(3, "u", "\n".join([FIRST_PARAGRAPH] * 5000))] * 2
    assert rows(extract_main_text(create_df(spark, pages, schema))) == in_order(
        expected
    )
    assert extract_main_text(create_df(spark, [], schema)).count() == 0


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, page_html in read_table_rows(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        parts = (
            re.sub("<[^>]*>", "", part) for part in re.split("</?(?:p|h1)>", article)
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page_id, url, text, len(text)))
    assert rows(queries.page_texts(spark, sample_dir)) == sorted(expected)
