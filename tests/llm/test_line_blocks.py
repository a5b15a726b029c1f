"""Tests for main-text extraction from HTML. The pages defined here are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import documents, sort_rows, random_text
from tests.support import read_input_rows, collect_sorted_tuples
from wardlens.llm import queries
from wardlens.llm.line_blocks import (
    find_article_bounds,
    extract_main_text,
    extract_article_text,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"
ONE = random_text(40, 1)
TWO = random_text(50, 2)
OTHER = random_text(20, 3)
LONG = random_text(200, 4)
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section number {n}</a>' for n in range(12))
    + "</ul>"
)
BODY = f"<h1>Title</h1><p>{ONE}<p>Short.<p>{TWO}</p><p>End.</p>"
LINKS = "".join(f'<p><a href="/{n}">Section number {n}</a></p>' for n in range(4))
FIRST = f"<p>{ONE}</p><p>Short.</p>"
SECOND = f"<p>{TWO}</p><p>End.</p>"

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{OTHER}</header><nav>{MENU}</nav>
        <main><article>{BODY}<footer>{OTHER}</footer></article>
        <section id="comments"><article><p>{LONG}</article></section></main>
        <aside><p>{LONG}</aside><form><p>{OTHER}</form><footer>{OTHER}</footer>""",
    "named boxes": f"""<div class="cookieNotice">{OTHER}</div><div class="page has-sidebar">
        <div class="post">{BODY}</div><div class="sidebar">{OTHER}</div></div>""",
    "unnamed boxes": f"""<div><div>{MENU}</div><div>{OTHER}</div><div>{BODY}</div>
        <div><h3>More</h3>{MENU}<p>{OTHER}</div><div><div><b>Ann</b><p>{TWO}</div>
        <div><b>Bo</b><p>{ONE}</div></div><div>{OTHER}</div></div>""",
    "table": f"""<table><tr><td colspan=3>{OTHER}<tr><td>{MENU}<td>{BODY}<td>{OTHER}
        <tr><td colspan=3>{OTHER}</table>""",
    "interrupted": f"""<div>{MENU}</div><div><h1>Title</h1><p>{ONE}</p><div class="ad">{OTHER}</div>
        <p>Short.</p><p>{TWO}</p>{MENU}<p>End.</p></div><div>{OTHER}</div>""",
    "headline apart": f"""<div>{OTHER}</div><div><h1>Title</h1>
        <div>{ONE}<br><br>Short.<br>{TWO}<br>End.</div></div><div><div>{OTHER}</div></div>""",
    "boxed paragraphs": f"""<div>{OTHER}</div><div><h1>Title</h1><div>{ONE}</div><div>Short.</div>
        <div>{TWO}</div><div>End.</div></div><div>{OTHER}</div>""",
    "nested blocks": f"""<div>{OTHER}</div><div><h1>Title</h1><p>{ONE}</p>
        <div><table><tr><td>Short.</table></div><blockquote>{TWO}</blockquote>
        <ul><li>End.</ul></div>""",
    "inside a form": f"<form><div>{MENU}</div><div>{BODY}</div></form>",
    "never closed": f"<nav>{MENU}<div>{BODY}",
    "two parts": f"""<main><h1>Title</h1><div class=intro>{FIRST}</div>
        <div class=body>{SECOND}</div></main>""",
    "two sections": f"""{MENU}<div><h1>Title</h1><section class=a>{FIRST}</section>
        <section class=b>{SECOND}</section></div>""",
    "two plain boxes": f"""<div id=content><h1>Title</h1><div>{FIRST}</div><div>{SECOND}</div></div>
        <div><p>(c) 2024 Example</p></div>""",
    "deep wrappers": f"""<div><div><div><h1>Title</h1>{FIRST}</div></div></div>
        <div><div><div>{SECOND}</div></div></div>""",
    "misleading ids": f"""<article><h1>Title</h1><section id=side-effects>{FIRST}</section>
        <section id=discussion><p>{TWO}</section><section id=cookies><p>End.</section></article>""",
    "misleading classes": f"""<div class=social-history><h1>Title</h1><p>{ONE}
        <span class=share-price>Short.</span><p class=menu-planning>{TWO}<p>End.</div>""",
    "links in an article": f"""<article><h1>Title</h1><p>{ONE}<ul><li><a href=x>Short.</a></ul>
        <p>{TWO}<table><tr><td><a href=x>End.</a></table></article>""",
    "a link between the bounds": f"<h1>Title</h1><p>{ONE}<ul><li><a href=x>Short.</a></ul>{SECOND}",
    "articles as teasers": f"<div>{BODY}</div><div><article><p>{OTHER}</article></div>",
    "headline above the article": f"<h1>Title</h1><article>{FIRST}{SECOND}</article><p>{OTHER}",
    "closing table": f"<div><h1>Title</h1>{FIRST}<p>{TWO}<table><tr><td>End.</table></div>",
    "flat": f"<p>Welcome to Example Site</p>{LINKS}{BODY}{LINKS}<p>(c) 2024 Example</p>",
    "flat with menus": f"<body><h1>Example Site</h1>{MENU}{BODY}{MENU}<p>(c) 2024 Example</body>",
    "flat without links": f"<div>Welcome to Example Site</div>{BODY}<div>(c) 2024 Example</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract_article_text(LAYOUTS[layout]) == f"Title {ONE} Short. {TWO} End."


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p>a<b>b</b> \n&amp;&nbsp;&lt;i&gt; &#x1D11E; 1 < 2", "ab & <i> 𝄞 1 < 2"),
        (
            '<title>no</title><script>"</p>no"</script><!-- <p>no --><p title="a>b">yes',
            "yes",
        ),
        ('<p>yes<span hidden>no</span><p style="display: none">no', "yes"),
        ("<p>&#" + "9" * 5000 + ";", "\N{REPLACEMENT CHARACTER}"),
        (f"<div>{OTHER}</div><article><p>Tiny.</article>", "Tiny."),
        ("<div class=a><p>first</div><div class=b><p>other</div>", "first"),
        (
            "<article><h1><a href=x>Head</a></h1><p>Body</p><p><a href=x>Link</a></article>",
            "Head Body Link",
        ),
        ("<article><p>a<aside><p>no</aside><p>b<select><option>no</select>c", "a b c"),
        (
            f"<article class=tag-ads><h1>a</h1><h2 id=related>b</article><aside>{LONG}",
            "a b",
        ),
        ("just text", "just text"),
        (MENU, ""),
        ("<p>kept<script>cut off", "kept"),
    ],
)
def test_parses_markup_like_a_browser(page, text):
    assert extract_article_text(page) == text


@given(
    st.lists(st.sampled_from([0, 0, 0, 5, 30, 200]), max_size=30),
    st.integers(1, 4),
    st.sampled_from([1, 40, 80]),
)
def test_article_bounds_maximize_score_over_all_candidates(lengths, window, surge):
    window_sums = [sum(lengths[i : i + window]) for i in range(len(lengths) + 1)]
    threshold = max(1, min(surge, max(window_sums) / 2))
    density_profile = "".join(
        "^" if total >= threshold else "-" if total else "_" for total in window_sums
    )
    scores = {
        (start, stop): sum(lengths[start:stop])
        - surge * window_sums[start:stop].count(0)
        for start in (
            region.start() for region in re.finditer(r"-*\^[-^]*", density_profile)
        )
        for stop in (
            region.end() for region in re.finditer(r"-*\^[-^]*", density_profile)
        )
        if start < stop
    } or {(0, 0): 0}
    assert scores[find_article_bounds(lengths, window, surge)] == max(scores.values())


def test_window_and_threshold_control_article_bounds():
    page = f"<p>{LONG}</p>{LINKS}<p>{OTHER}</p>"
    link_text = " ".join(f"Section number {n}" for n in range(4))
    assert extract_article_text(page) == LONG
    assert (
        extract_article_text(page, window=5)
        == extract_article_text(page, surge=40)
        == f"{LONG} {link_text} {OTHER}"
    )


def test_includes_headline_separated_from_body_by_byline():
    page = f"<div>{OTHER}</div><div><h1>Title</h1><div>By Ann</div></div><div><p>{ONE}</div>"
    assert extract_article_text(page) == f"Title By Ann {ONE}"


def test_extracts_most_sample_articles_without_semantic_markup(medium_dir):
    def strip_semantic_markup(page):
        page = re.sub(
            r"(</?)(article|aside|footer|header|main|nav|section)\b", r"\1div", page
        )
        return re.sub(r' (class|id|role)="[^"]*"', "", page)

    pages = [row["html"] for row in read_input_rows(medium_dir, "pages")]
    matches = [
        extract_article_text(strip_semantic_markup(page)) == extract_article_text(page)
        for page in pages
    ]
    assert sum(matches) / len(matches) >= 0.9


@pytest.mark.parametrize(
    "junk", ["<div>", "<a b='", "</b>", "<!--", "<b>x", "<div><p>word</div>"]
)
def test_parses_pathological_html_in_linear_time(junk):
    assert extract_article_text(f"<article>{LONG}</article>" + junk * 30_000) == LONG


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "<p>a"),
        *[(3, "u", f"<p>{LONG}" * 900)] * 2,
    ]
    expected_long_row = (3, "u", " ".join([LONG] * 900))
    assert collect_sorted_tuples(
        extract_main_text(documents(spark, rows, PAGES_SCHEMA))
    ) == [
        (1, None, ""),
        (2, "u", ""),
        expected_long_row,
        expected_long_row,
        (None, "u", "a"),
    ]
    assert extract_main_text(documents(spark, [], PAGES_SCHEMA)).isEmpty()


def test_html_main_text_query_matches_reference(spark, medium_dir):
    def extract_text_and_length(page):
        markup = re.search("(?s)<article>(.*)</article>", page)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split())
        return text, len(text)

    expected = [
        (row["page_id"], row["url"], *extract_text_and_length(row["html"]))
        for row in read_input_rows(medium_dir, "pages")
    ]
    assert collect_sorted_tuples(
        queries.html_main_text(spark, medium_dir)
    ) == sort_rows(expected)
