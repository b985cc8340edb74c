"""Main text extraction tests. All pages are synthetic."""

from __future__ import annotations

import html
import math
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelhouse.llm import queries
from funnelhouse.llm.main_text import (
    SELF_WEIGHT,
    PROPAGATION_FACTOR,
    extract_main_text,
    extract_page_text,
)
from tests.llm.support import colliding_columns_preserved, with_colliding_columns

FIRST_PARAGRAPH = (
    "The harbour reopened on Monday, after three weeks of repairs. Ferries run as before. "
    * 3
)
SECOND_PARAGRAPH = (
    "Engineers, who worked day and night, replaced the old piles. More work is planned. "
    * 2
)
BODY_HTML = f"<p>{FIRST_PARAGRAPH}</p><h2>What next</h2><ul><li>Paint<li>Lights</ul><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_TEXT = "\n".join(
    [
        "Harbour open",
        FIRST_PARAGRAPH.strip(),
        "What next",
        "Paint",
        "Lights",
        SECOND_PARAGRAPH.strip(),
    ]
)
NAV_LINKS_HTML = "<ul><li><a href='/'>Home</a></li><li><a href='/n'>News, views and more.</a></li></ul>"
COMMENTS_HTML = (
    "<p>I was there, and it is true. Well done, all of you! It took long, though.</p>"
    * 12
)
COOKIE_NOTICE = (
    "We use cookies, as all sites do, to count our readers. By reading on, you agree."
)
THREAD_HTML = "<div><div><a href='/u'>Sam</a> today</div><p>I was there, and it is true. Bravo!</div>"
TEASER_HTML = "<h4><a href='/t'>Bridge shut</a></h4><p>The old bridge, built in 1901, shuts for a month."

LAYOUTS = {
    "semantic": f"""<header><h1>The Paper</h1></header><nav>{NAV_LINKS_HTML}</nav><main><article><header>
        <h1>Harbour open</h1></header>{BODY_HTML}<footer>Filed under ports.</footer></article>
        <section id="comments"><article>{COMMENTS_HTML}</article></section></main>
        <aside>{COMMENTS_HTML}</aside><footer>All rights reserved.</footer>""",
    "classes": f"""<div class="cookieBanner">We use cookies, as all do.</div>
        <div class="wrap has-sidebar"><h1>Harbour open</h1><div class="txt">{BODY_HTML}
        <div class="ad-slot">Buy boats, now.</div></div>
        <div id="side">Weather: fine.</div></div>""",
    "no hints": f"""<div>{NAV_LINKS_HTML}</div><div class="a">Sign up today, it is free.</div>
        <div class="b"><h1>Harbour open</h1>{BODY_HTML}</div><div class="c"><p>Contact us.</p></div>""",
    "bare containers": f"""<div><h1>The Paper</h1>{NAV_LINKS_HTML}</div><div><p>We use cookies.</p></div>
        <div><div><h1>Harbour open</h1>{BODY_HTML}</div><div><p>Weather: fine.</p></div></div>""",
    "paragraphs as containers": f"""<div>Sign up, now.</div><div><h1>Harbour open</h1>
        {re.sub("(</?)(p|h2)>", r"\1div>", BODY_HTML)}</div><div>Since 1901.</div>""",
    "article in parts": f"""<div class="main-bar">Hello.</div><div class="post comments-open">
        <h1>Harbour open</h1><div class="lead">{FIRST_PARAGRAPH}</div><section><h2>What next</h2>
        <table><tr><td>Paint<td>Lights</table></section><div class="rest"><p>{SECOND_PARAGRAPH}</div>
        <div class="share">Share this, please.</div></div><div class="comment">{COMMENTS_HTML}</div>""",
    "table in a form": f"""<form><table><tr><td class="l">{NAV_LINKS_HTML}<td><h1>Harbour open</h1>{BODY_HTML}
        <tr><td class="z">Since 1901.</table><label>Search</label><input></form>""",
    "numbered columns": f"""<div class="row"><div class="col-8"><h1>Harbour open</h1>{BODY_HTML}</div>
        <div class="col-4"><p>{COOKIE_NOTICE}</p></div></div>""",
    "numbered paragraphs": f"""<div>{COOKIE_NOTICE}</div><div><h1>Harbour open</h1>
        <div id="p1">{FIRST_PARAGRAPH}</div><div id="p2">What next</div><div id="p3">Paint</div>
        <div id="p4">Lights</div><div id="p5">{SECOND_PARAGRAPH}</div></div>""",
    "wrapped paragraphs": f"""<div><p>{COOKIE_NOTICE}</div><div><h1>Harbour open</h1>
        {BODY_HTML.replace("<p>", "<div><p>").replace("</p>", "</p></div>")}</div>""",
    "unnamed comments": f"<div><h1>Harbour open</h1>{BODY_HTML}</div><div>{THREAD_HTML * 200}</div>",
    "unnamed teasers": f"""<div><h1>Harbour open</h1>{BODY_HTML}</div>
        <ul>{f"<li>{TEASER_HTML}</li>" * 40}</ul>""",
    "teasers tagged as articles": f"""<div><h1>Harbour open</h1>{BODY_HTML}</div>
        <div>{f"<article>{TEASER_HTML}</article>" * 6}</div>""",
    "comments beside the article": f"""<main><div><h1>Harbour open</h1>{BODY_HTML}</div>
        <section>{THREAD_HTML * 30}</section></main>""",
    "lead beside the headline": f"""<div class="top"><h1>Harbour open</h1><p>{FIRST_PARAGRAPH}</div>
        <div class="rest">{BODY_HTML.partition("</p>")[2]}</div><div class="end">Since 1901.</div>""",
    "site name as headline": f"""<div><h1><a href="/">The Paper</a></h1><p>{COOKIE_NOTICE}</div>
        <div><h2>Harbour open</h2>{BODY_HTML}</div>""",
    "bare sections": f"""<div><section><h1>Harbour open</h1>
        {BODY_HTML.replace("<h2>", "</section><section><h2>")}</section></div><div>{COOKIE_NOTICE}</div>""",
    "lesser headline in a wrapper": f"""<div class="page sidebar-left"><div class="content">
        <h2>Harbour open</h2>{BODY_HTML}</div><div class="sidebar"><p>{COOKIE_NOTICE}</div></div>""",
    "topic in the article's id": f"""<h1>Harbour open</h1>
        <article id="chocolate-chip-cookies">{BODY_HTML}</article><div id="cookies">{COOKIE_NOTICE}</div>""",
    "wrapper below the headline": f"""<h1>Harbour open</h1><div class="content-sidebar-wrap">
        <article>{BODY_HTML}</article><div class="sidebar"><p>{COOKIE_NOTICE}</div></div>
        <div class="comments">{COMMENTS_HTML * 9}</div>""",
    "topics in the ids of parts": f"""<article><h1>Harbour open</h1><section id="discussion">
        <p>{FIRST_PARAGRAPH}</section><h2 id="side-effects">What next</h2><ul><li>Paint<li>Lights</ul>
        <section id="related-work"><p>{SECOND_PARAGRAPH}</section>
        <section id="comments">{COMMENTS_HTML}</section></article>""",
    "linked cells": f"""<article><h1>Harbour open</h1><p>{FIRST_PARAGRAPH}<h2>What next</h2><table><tr>
        <td><a href="/p">Paint</a><td><a href="/l">Lights</a></table><p>{SECOND_PARAGRAPH}</article>""",
    "linked items": f"""<div>{NAV_LINKS_HTML}<h1>Harbour open</h1>
        {BODY_HTML.replace("<li>", "<li><a href='/x'>")}{NAV_LINKS_HTML}</div>""",
    "bare comments in the article": f"<article><h1>Harbour open</h1>{BODY_HTML}{THREAD_HTML * 5}</article>",
    "signed comments in the article": f"""<article><h1>Harbour open</h1>{BODY_HTML}
        <ol>{f"<li><p><b>Sam</b> says:</p>{COMMENTS_HTML}</li>" * 5}</ol></article>""",
    "services in the article": f"""<article><h1>Harbour open</h1>{BODY_HTML}
        <ins class="adsbygoogle">Buy boats.</ins><div class="adsbygoogle">Buy more, now.</div>
        <div id="disqus_thread">{COMMENTS_HTML}</div></article>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_page_text(LAYOUTS[layout], 0.5) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p>Fish &amp; chips,\n\t caf&eacute; &#x41;&lt;b&gt;.</p>",
            "Fish & chips, café A<b>.",
        ),
        (
            "<p>A <b>bo</b>ld <a href=x>link</a>.<p><b>Two.<br><p>End.",
            "A bold link.\nTwo.\nEnd.",
        ),
        (
            '<title>T</title><script>a="</p>"</script><style>p{}</style><!-- c --><p>Kept.',
            "Kept.",
        ),
        ("<p hidden>No.</p><p style='display: none'>No.</p><p>Yes.", "Yes."),
        (
            '<p>At <span class="share-price">41.20</span> now.<span class=ad>Buy.',
            "At 41.20 now.",
        ),
        (f'<div class="cookie-notice">{COOKIE_NOTICE}</div>', ""),
        ("No markup at all.", "No markup at all."),
        (
            "<div class=a><p>Tie one.</div><div class=b><p>Tie two.</div>",
            "Tie one.\nTie two.",
        ),
        (f"<nav>{NAV_LINKS_HTML}</nav><footer>Only furniture, here.</footer>", ""),
    ],
)
def test_parses_html_like_a_browser(page, text):
    assert extract_page_text(page, 0.5) == text


@pytest.mark.parametrize(
    "label", ["<div>Step 1</div>", "<p>Why now?</p>", "<h3><a href=x>A</h3>"]
)
def test_steps_questions_and_titled_items_are_not_classified_as_comments(label):
    page = f"<article><h1>Harbour open</h1>{BODY_HTML}{f'<div>{label}<p>{COOKIE_NOTICE}</div>' * 4}</article>"
    assert extract_page_text(page, 0.5).count(COOKIE_NOTICE) == 4


@pytest.mark.parametrize("threshold", [0.1, 0.3, 0.5, 0.9])
def test_pages_without_hints_match_reference_implementation(threshold):
    def compute_smoothed_ratios(sections: list[list[str]], metric) -> list[float]:
        ratios = [
            (1 + sum(map(metric, section))) / math.sqrt(len(section))
            for section in sections
        ]
        return [
            SELF_WEIGHT * ratio
            + (1 - SELF_WEIGHT) * max(ratio, PROPAGATION_FACTOR * max(ratios))
            for ratio in ratios
        ]

    rng = random.Random(threshold)
    for _ in range(200):
        sections = [
            [
                "x" * rng.randint(1, max_length) + "," * rng.randrange(9)
                for _ in range(rng.randint(1, 5))
            ]
            for max_length in rng.choices([9, 90, 900], k=4)
        ]
        length_ratios, punct_ratios = compute_smoothed_ratios(
            sections, len
        ), compute_smoothed_ratios(sections, lambda text: text.count(","))
        scores = [
            math.sqrt(length * punct)
            for length, punct in zip(length_ratios, punct_ratios)
        ]
        expected_sections = [
            section
            for section, score in zip(sections, scores)
            if score >= threshold * max(scores)
        ]
        page = "".join(
            f"<div class={css_class}><p>{'<p>'.join(section)}</div>"
            for css_class, section in zip("abcd", sections)
        )
        assert extract_page_text(page, threshold) == "\n".join(
            sum(expected_sections, [])
        )


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert extract_page_text("<p><b>Again, and on." * 20_000, 0.5).count("\n") == 19_999
    assert extract_page_text("<div>" * 20_000 + "Deep.", 0.5) == "Deep."


HTML_FRAGMENTS = "<p> </p> <div </div> <![x <!-- --> <li> <h1> </h2> <a> <script> &# ; > < x . \0".split()


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=25).map("".join))
def test_handles_malformed_html(page):
    text = extract_page_text(page, 0.5)
    assert text == text.strip()


def test_handles_nulls_duplicates_column_collisions_and_empty_input(spark):
    rows = [(1, None), (2, ""), (None, "<p>Twice."), (None, "<p>Twice.")]
    pages = with_colliding_columns(
        spark.createDataFrame(rows, "page_id long, html string"), "text"
    )
    result = extract_main_text(pages).collect()
    assert [row.text for row in result] == ["", "", "Twice.", "Twice."]
    assert colliding_columns_preserved(result)
    assert extract_main_text(pages.limit(0)).collect() == []


def test_sample_page_text_matches_article_element(spark, sample_dir):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            r"</?(?:p|h1|br)>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    pages = queries.read_table(spark, sample_dir, "pages").collect()
    rows_by_id = {
        row.page_id: row for row in queries.page_texts(spark, sample_dir).collect()
    }
    assert {page_id: row.text for page_id, row in rows_by_id.items()} == {
        p.page_id: extract_article_text(p.html) for p in pages
    }
    for page in pages:
        assert extract_page_text(
            re.sub(' (?:class|id)="[^"]*"', "", page.html), 0.5
        ) == extract_article_text(page.html)
    assert all(row.n_chars == len(row.text) for row in rows_by_id.values())
