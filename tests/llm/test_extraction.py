"""Tests for main text extraction, using hand-written synthetic HTML pages."""

import html
import re

import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    conflicting_columns_preserved,
    read_sample_rows,
    with_conflicting_columns,
)
from tripmart.llm.extraction import extract_main_text, main_text
from tripmart.llm.queries import page_texts
from tripmart.sources.spines import create_local_table

FIRST_PARAGRAPH = "The ferry left at dawn, as it always had, with a dozen people and two goats on board."
SECOND_PARAGRAPH = (
    "By noon, however, the wind had turned, and the captain made for the nearest bay."
)
BOILERPLATE_TEXT = "Readers also liked this, that, and a good many other things, none of them relevant."
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
LINKS_HTML = f'<p><a href="/other">{BOILERPLATE_TEXT}</a></p>' * 6


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>Imprint</div>",
        f"<div>{ARTICLE_HTML}<div>{LINKS_HTML}</div></div>",
        f"<div><div><div><p>{FIRST_PARAGRAPH}</div></div><div>Buy</div><div><div><p>{SECOND_PARAGRAPH}</div></div>",
        f"<header>{BOILERPLATE_TEXT}</header><nav>{BOILERPLATE_TEXT}</nav><main>{ARTICLE_HTML}</main><aside>{BOILERPLATE_TEXT}</aside>",
        f'<div class="post">{ARTICLE_HTML}</div><div id="userComments">{f"<p>{BOILERPLATE_TEXT}</p>" * 40}</div>',
        f'<article><p>{FIRST_PARAGRAPH}<div class="ad-slot">{BOILERPLATE_TEXT}</div><p>{SECOND_PARAGRAPH}<footer>x</footer>',
        f'<article>{ARTICLE_HTML}<form><p>{BOILERPLATE_TEXT}</p></form><p hidden>x<p style="display: none">y',
        f'<form><div class="has-sidebar"><div>{ARTICLE_HTML}</div><div class="sidebar">{BOILERPLATE_TEXT}</div></div>',
        f'<title>{BOILERPLATE_TEXT}</title><script>"</p><p>{BOILERPLATE_TEXT}"</script>{ARTICLE_HTML}<!-- {BOILERPLATE_TEXT} -->',
        f'<style>p {{}}</style><div class="content-sidebar-wrap"><main>{ARTICLE_HTML}</main>{BOILERPLATE_TEXT}</div>',
        f"<table><tr><td>{LINKS_HTML}<td>{FIRST_PARAGRAPH}<br>\n<br>{SECOND_PARAGRAPH}</table>",
        f"<DIV><P><b>{FIRST_PARAGRAPH}<br><P>{SECOND_PARAGRAPH}</b></span></DIV></div><![if x]><![?]>",
        f"<article><div><p>{FIRST_PARAGRAPH}</p></div><ul><li>{SECOND_PARAGRAPH}</ul></article><div><p>{BOILERPLATE_TEXT}</div>",
        f'<div class="content-sidebar-wrap"><div role="main">{ARTICLE_HTML}</div>{BOILERPLATE_TEXT}</div>',
        f"<article>{ARTICLE_HTML}<section><article>{f'<p>{BOILERPLATE_TEXT}' * 9}</article></section></article>",
        f"<p>{BOILERPLATE_TEXT}</p><article><article>{ARTICLE_HTML}</article></article>",
        f"<div>{ARTICLE_HTML}</div><div><h3>Comments (9)</h3>{f'<div><p>{BOILERPLATE_TEXT}</div>' * 9}</div>",
        f'<div class="masthead"><h1>Site</h1><p>{BOILERPLATE_TEXT}</div><div>{ARTICLE_HTML}</div>',
        "<div>" * 20_000 + ARTICLE_HTML,
    ],
    ids=lambda page: page[:40],
)
def test_removes_boilerplate(page):
    assert main_text(page) == f"{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"


@pytest.mark.parametrize(
    "page",
    [
        f'<div class="sidebar-left"><div><h1>Social life</h1>{ARTICLE_HTML}</div><p id="sidebar">{BOILERPLATE_TEXT}',
        f'<article class="post comments-open"><h1>Social life</h1>{ARTICLE_HTML}</article><p>{BOILERPLATE_TEXT}',
        f'<article><h2 id="social-life">Social life</h2>{ARTICLE_HTML}</article>',
        f'<div><h1>Social life</h1>{ARTICLE_HTML}</div><div id="modal"><h1>Hi</h1>{f"<p>{BOILERPLATE_TEXT}" * 40}',
    ],
    ids=lambda page: page[:40],
)
def test_extracts_article_despite_misleading_class_or_id(page):
    assert main_text(page) == f"Social life\n\n{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"


def test_comments_heading_inside_article_does_not_truncate_text():
    page = (
        f"<div><p>{FIRST_PARAGRAPH}</p><h2>Comments</h2><p>{SECOND_PARAGRAPH}</p></div>"
    )
    assert main_text(page) == f"{FIRST_PARAGRAPH}\n\nComments\n\n{SECOND_PARAGRAPH}"


def test_banner_only_page_returns_empty_text():
    assert main_text('<div class="banner"><h1>The Ferry Times</h1></div>') == ""


def test_decodes_entities_and_collapses_whitespace():
    page = """<article><header><h1> Fish &amp;\n chips </h1></header>
        <p>So<i>m</i>e&nbsp; <a href="/x">link</a> &#8364;5 &lt;b&gt; &amp;amp;<br>more</p>
        loose <p>Ok.</p><pre> a\n  b </pre></article>"""
    blocks = ["Fish & chips", "Some link €5 <b> &amp; more", "loose", "Ok.", "a b"]
    assert main_text(page).split("\n\n") == blocks


def test_selects_first_article_on_tie():
    articles = (
        f"<article><p>{FIRST_PARAGRAPH} {word}</p></article>" for word in ("one", "two")
    )
    assert main_text("".join(articles)) == f"{FIRST_PARAGRAPH} one"


def test_handles_edge_case_pages_and_empty_input(spark):
    rows = [
        (None, "old"),
        ("", "old"),
        ("<nav>x</nav><p>", "old"),
        *[(ARTICLE_HTML * 5_000, None)] * 2,
    ]
    pages_df = with_conflicting_columns(
        create_local_table(spark, rows, "html string, text string")
    )
    result_rows = extract_main_text(pages_df).collect()
    assert [row.text for row in result_rows] == [
        "",
        "",
        "",
        *["\n\n".join([FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 5_000)] * 2,
    ]
    assert conflicting_columns_preserved(result_rows)
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_page_texts_extracts_article_from_every_sample_page(spark, sample_source):
    expected = []
    for page in read_sample_rows("pages", "sf0.01"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(text).split())
            for text in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_rows(page_texts(spark, sample_source)) == sorted(expected)
