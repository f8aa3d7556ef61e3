"""Tests for main text extraction from synthetic HTML pages with various layouts."""

from __future__ import annotations

import html
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paystar.llm import queries
from paystar.llm.html_text import extract_main_text, main_text
from tests.llm.support import with_clashing_columns


def make_paragraph(topic, num_sentences=3):
    sentence = (
        f"This is a sentence about the {topic}, and it is as long as it has to be."
    )
    return " ".join([sentence] * num_sentences)


LINES = [
    "A headline",
    "Brief.",
    make_paragraph("first"),
    "Short.",
    make_paragraph("second"),
    "End.",
]
ARTICLE = f"<h1>{LINES[0]}</h1>" + "".join(f"<p>{line}</p>" for line in LINES[1:])
MENU = "<ul><li><a href=/>Home</a><li><a href=/about>About us</a></ul>"
UNRELATED_PARAGRAPH = f"<p>{make_paragraph('other thing')}</p>"
ARTICLE_WITH_H2 = ARTICLE.replace("h1", "h2")
POST = f"<div><b>Ada</b> wrote:{UNRELATED_PARAGRAPH}</div>"
LAYOUTS = {
    "semantic tags": f"<header><h1>Site</h1>{UNRELATED_PARAGRAPH}</header><nav>{MENU}</nav><main><article>"
    f"{ARTICLE}</article><section>{UNRELATED_PARAGRAPH * 5}</section></main><aside>{UNRELATED_PARAGRAPH}</aside><footer>c",
    "class names": f"<div id=topMenu>Menu</div><div class='cookie-notice'>{UNRELATED_PARAGRAPH}</div>"
    f"<div class=post>{ARTICLE}<div class=comments>{UNRELATED_PARAGRAPH * 5}</div></div>"
    "<div class=footer>c</div>",
    "meaningless names": f"<div class=x1>{MENU}</div><div class=x2>{UNRELATED_PARAGRAPH}</div>"
    f"<div class=x3>{ARTICLE}</div><div class=x4>{UNRELATED_PARAGRAPH}</div><div>All rights reserved</div>",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<td>Buy now<tr><td>Imprint</table>",
    "form around all": f"<form class=has-sidebar>{MENU}<div>{ARTICLE}</div><p>Imprint</form>",
    "header in the article": f"<article><header><h1>{LINES[0]}</h1></header>"
    + "<div class=ad>Buy now</div>".join(f"<p>{line}" for line in LINES[1:])
    + f"<h2>Related</h2>{MENU}<form>{UNRELATED_PARAGRAPH}</form></article>",
    "site name as h1": f"<div><div><h1>Site</h1>{MENU}</div><div>{ARTICLE_WITH_H2}</div>"
    f"<div>{UNRELATED_PARAGRAPH}</div></div><div>Imprint</div>",
    "unmarked posts": f"<main>{ARTICLE}<div>{POST * 6}</div></main>",
    "announced comments": f"<article>{ARTICLE}<h3>12 Comments</h3>{UNRELATED_PARAGRAPH * 12}</article>",
    "misleading names": f"<div class='story no-ads tag-cookies'>{ARTICLE_WITH_H2}</div>",
    "teasers": f"<article><h2>Teaser</h2></article><article>{ARTICLE}</article>",
}
A, B, C = (f"<p>{make_paragraph(topic)}</p>" for topic in ("sun", "sea", "sky"))
SECTIONS = f"<section><h1>T</h1>{A}</section><section><h2>S</h2>{B}</section><section><h2>U</h2>{C}"
SPLIT_ARTICLES = {
    "sections": f"<main>{SECTIONS}</main>",
    "sections without a wrapper": f"{SECTIONS}</section>",
    "unmarked sections": f"<div>{SECTIONS.replace('section', 'div')}</div></div>",
    "opening and body": f"<div><div><h1>T</h1>{A}</div></div><div class=x>{B}{C}<p>End.</div>",
    "boxed paragraphs": f"<div><h1>T</h1>{A}</div><div>{B}</div><div>{C}</div>",
    "unlike boxes": f"<main><div><div class=x><h1>T</h1>{A}</div><div>{B}</div></div></main>",
    "loose paragraphs": f"<div><div><h1>T</h1>{A}</div><h2>S</h2>{B}{C}<p>End.</div>",
    "loose text": f"<div><div><h1>T</h1>{A}</div>{make_paragraph('sea')}<br><br>End.</div>",
    "long middle section": f"<div><h2>T</h2>{A}</div><div><h2>S</h2>{B * 4}</div>"
    f"<div><h2>U</h2>{C}</div>",
    "code and lists": f"<section><h1>T</h1>{A}</section><div><pre>{'x=1;' * 30}</pre></div>"
    f"<section>{B}</section><section><h2>U</h2><ul><li>One<li>Two</ul></section>",
}
TAG_SOUP = [*re.findall("<[^>]*>|[^<]+", "".join(LAYOUTS.values())), "<", "'"]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    page = (
        f"<!DOCTYPE html><html><head><title>Title</title></head><body>{LAYOUTS[layout]}"
    )
    assert main_text(page).split("\n") == LINES


@pytest.mark.parametrize(
    "frame", ["{}", f"{MENU}{{}}<div>Imprint</div>"], ids=["bare", "framed"]
)
@pytest.mark.parametrize("layout", SPLIT_ARTICLES)
def test_extracts_full_article_split_across_siblings(layout, frame):
    expected = [line for line in re.split("<[^>]*>", SPLIT_ARTICLES[layout]) if line]
    assert main_text(frame.format(SPLIT_ARTICLES[layout])).split("\n") == expected


def test_skips_boilerplate_between_sections_without_truncating():
    page = (
        f"<section>{ARTICLE}</section><aside>{UNRELATED_PARAGRAPH}</aside>{MENU}"
        f"<section><h2>S</h2>{B}</section><section class=related><h2>More</h2>{UNRELATED_PARAGRAPH}</section>"
    )
    assert main_text(page).split("\n") == [*LINES, "S", make_paragraph("sea")]


def test_classifies_short_blocks_by_neighbours_without_markup_hints():
    keywords = "cheap pills casino bonus watches loans " * 4
    first = make_paragraph("first")
    second = make_paragraph("second")
    page = (
        f"{MENU}<div>Sign in</div>{MENU}<h2>Topic</h2><p>{first}</p><div>Between.</div><p>{second}"
        f"<p>Last words.<div>Copyright</div><p>{keywords}<p>Stray."
    )
    assert main_text(page).split("\n") == [
        "Topic",
        first,
        "Between.",
        second,
        "Last words.",
    ]


@pytest.mark.parametrize(
    ("tag", "opening"), [("article", "<b>Term</b>"), ("div", "<h4>Term</h4>")]
)
def test_article_sections_are_not_classified_as_comments(tag, opening):
    sections = f"<div>{opening}{UNRELATED_PARAGRAPH}</div>" * 3
    page = f"{MENU}<{tag}>{ARTICLE}<div>{sections}</div></{tag}>"
    assert (
        main_text(page).split("\n")
        == LINES + ["Term", make_paragraph("other thing")] * 3
    )


def test_handles_entities_whitespace_inline_tags_and_hidden_content():
    page = """<article><p id="a > b">Fish &amp;\n\t chi<b>ps</b> &lt;p&gt; &#x1F600;&nbsp;&amp;lt;
        <script>let s = "</p><p>code";</script><!-- <p>note</p> -->1 < 2<br>same<br> <br>next
        <span style="display: none">hidden</span><button>Share</button><p hidden>gone<p>a
        <a href="/x">linked</a> word here<style>p { margin: 0 }</style></article>"""
    expected = ["Fish & chips <p> 😀 &lt; 1 < 2 same", "next", "a linked word here"]
    assert main_text(page).split("\n") == expected


@pytest.mark.parametrize(
    "piece", ["<div>", "<b>x", "</p>", "<", "<a x='", "<!--", "<![x", "1"]
)
def test_parses_long_malformed_markup_in_one_pass(piece):
    assert main_text(f"<article><h1>Kept</h1></article>&#{piece * 100_000}") == "Kept"


@given(st.lists(st.sampled_from(TAG_SOUP)))
@settings(deadline=None, max_examples=300)
def test_tag_soup_yields_normalized_non_empty_lines(fragments):
    text = main_text("".join(fragments))
    assert all(line == " ".join(line.split()) != "" for line in text.splitlines())


def test_preserves_columns_for_edge_case_rows(spark):
    long_page = f"<article>{'<p>line' * 50_000}"
    rows = [
        (1, None),
        (1, ""),
        (None, "<nav>menu</nav>"),
        (2, long_page),
        (2, long_page),
    ]
    pages_df = with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, html string"), "text"
    )
    result_df = extract_main_text(pages_df)
    assert result_df.columns == ["page_id", "html", "text"]
    assert Counter(row.text for row in result_df.collect()) == {
        "": 3,
        "\n".join(["line"] * 50_000): 2,
    }
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_job_extracts_article_from_every_page(spark, data_root):
    data_dir, expected = str(data_root / "sf0.1"), {}
    for page in queries.read_table(spark, data_dir, "pages").collect():
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(b).split()) for b in blocks if b.strip()
        )
        expected[page.page_id] = (page.url, text, len(text))
    assert {
        row[0]: row[1:] for row in queries.main_texts(spark, data_dir).collect()
    } == expected
