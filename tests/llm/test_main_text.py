"""Tests for main text extraction. All HTML pages in this file are synthetic."""

import html
import math
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelsift.llm import main_text as extraction
from reelsift.llm import queries
from reelsift.llm.main_text import (
    dense_lines,
    extract_main_text,
    main_text,
    gaussian_smooth,
    two_means_threshold,
)
from reelsift.session import create_small_df
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.helpers import (
    query_duckdb,
    generate_text,
    get_data_dir,
    with_conflicting_columns,
)

BLOCKS = [
    "The headline",
    generate_text(70, 1),
    "Short.",
    generate_text(45, 2),
    generate_text(60, 3),
    "The end.",
]
HEADLINE = f"<h1>{BLOCKS[0]}</h1>"
PARAGRAPHS = "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
ARTICLE_HTML = HEADLINE + PARAGRAPHS
LINKS_HTML = (
    "<ul>"
    + "".join(
        f'<li><a href="/{link}">{generate_text(3, link)}</a></li>' for link in range(6)
    )
    + "</ul>"
)
SIDEBAR_TEXT = generate_text(25, 4)
COMMENTS_HTML = "".join(
    f"<div><b>reader {n}</b><div><p>{generate_text(40, 10 + n)}</p></div><a href='#'>Reply</a></div>"
    for n in range(8)
)
HTML_FRAGMENTS = [
    "<a href=x>",
    *"<p> </p> <div> </div> <article> <h1> </a> <nav> <li> <td> <svg> <![x <!-- &# < word".split(),
]

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{SIDEBAR_TEXT}</header><nav>{LINKS_HTML}</nav>"
    f"<main><article>{ARTICLE_HTML}</article></main><aside>{SIDEBAR_TEXT}</aside>",
    "named": f'<div id="cookieNotice">{SIDEBAR_TEXT}</div><div class="post">{ARTICLE_HTML}<div id="comments">{COMMENTS_HTML}</div></div>',
    "unnamed": f"<div>{LINKS_HTML}</div><div>{SIDEBAR_TEXT}</div>"
    f"<div><div>{ARTICLE_HTML}</div><div>{COMMENTS_HTML}</div></div><div>{SIDEBAR_TEXT}</div>",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<td>{SIDEBAR_TEXT}<tr><td>{SIDEBAR_TEXT}</table>",
    "wrapped in a form": f'<form><div class="with-sidebar"><div>{ARTICLE_HTML}</div>'
    f'<div class="sidebar">{SIDEBAR_TEXT}</div></div></form>',
    "headline apart": f"<div>{LINKS_HTML}</div><div>{HEADLINE}</div><div>{PARAGRAPHS}</div><div>{SIDEBAR_TEXT}</div>",
    "article header": f"<article><header>{HEADLINE}</header>{PARAGRAPHS}<footer>{SIDEBAR_TEXT}</footer></article>"
    f"<div>{COMMENTS_HTML}</div>",
    "sections": f"<div>{HEADLINE}"
    + "".join(f"<section>{block}</section>" for block in BLOCKS[1:])
    + f"</div><div>{SIDEBAR_TEXT}</div>",
    "lead": f"<div>{HEADLINE}<p>{BLOCKS[1]}</p></div>{LINKS_HTML}<article>{'<p>'.join(BLOCKS[2:])}</article>",
    "divisions": f"<div>{HEADLINE}<div>{'</div><div>'.join(BLOCKS[1:])}</div></div><div>{LINKS_HTML}</div>",
    "announced comments": f"<div>{ARTICLE_HTML}<h3>8 Comments</h3>{COMMENTS_HTML}</div>",
    "nested articles": f"<article>{ARTICLE_HTML}<article>{SIDEBAR_TEXT}</article></article>",
    "line breaks": f"<div>{LINKS_HTML}</div><div>{HEADLINE}{'<br><br>'.join(BLOCKS[1:])}</div><div>{SIDEBAR_TEXT}</div>",
    "flat": f"<p>Welcome</p>{LINKS_HTML}{ARTICLE_HTML}{LINKS_HTML}<p>Imprint</p>",
    "interrupted": "<article>"
    + ARTICLE_HTML.replace(
        "<p>Short",
        f'<p class="ad">{SIDEBAR_TEXT}<form>{SIDEBAR_TEXT}<input></form>{LINKS_HTML}<p hidden>{SIDEBAR_TEXT}<p>Short',
    )
    + "</article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = "<head><title>Title</title><style>p {}</style><script>let end = '</p>';</script></head>"
    assert (
        main_text(
            f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}</body></html>"
        ).split("\n")
        == BLOCKS
    )


RETAINED_SNIPPETS = {
    '<h2 class="section-header">Costs</h2>': ["Costs"],
    '<h2 id="related-work"><a href="#r"><img></a><span><b>Related work</b></span></h2>': [
        "Related work"
    ],
    f'<section id="social-impact"><h2>Impact</h2><p>{SIDEBAR_TEXT}<p>Yes.</section>': [
        "Impact",
        SIDEBAR_TEXT,
        "Yes.",
    ],
    '<p>It closed at <span class="share-price">41.20</span> <i class="ad">euros</i>.': [
        "It closed at 41.20 euros."
    ],
    "<ul><li>See <a href=x>the full budget report</a></li></ul>": [
        "See the full budget report"
    ],
    "<table>" + "<tr><td><b>a</b></td><td>1</td></tr>" * 9 + "</table>": ["a", "1"] * 9,
    "<pre>" + '<span class="comment">#</span> ' * 9 + "</pre>": [" ".join("#" * 9)],
    "<figure><a href=x><picture><source><img></picture></a></figure><p>Ah.</p>": [
        "Ah."
    ],
}
AD_SNIPPETS = [
    '<div class="box"><a href=x><img></a><a href=x><b>Buy</b></a> <span>now</span> <i>at 50% off</i></div>',
    "<div><div><a href=x><img></a><p>Try it today</p></div></div>",
    "<div><span>Sponsored</span><script>show()</script><iframe></iframe><img></div>",
    f'<div class="ad-slot top">{SIDEBAR_TEXT}</div>',
]


def make_page_with_snippet(snippet, wrapper="article"):
    article = ARTICLE_HTML.replace("<p>Short", f"{snippet}<p>Short")
    return f"<div>{LINKS_HTML}</div><{wrapper}>{article}</{wrapper}><div>{LINKS_HTML}</div>"


def strip_semantic_markup(page):
    """Remove class and id attributes and replace semantic tags with divs."""
    return re.sub(
        r"(</?)(article|nav|footer|header|aside|main)\b",
        r"\1div",
        re.sub(r' (class|id)=".*?"', "", page),
    )


@pytest.mark.parametrize("wrapper", ["article", "div"])
def test_keeps_content_despite_misleading_attributes_and_drops_ads(wrapper):
    for snippet, lines in (RETAINED_SNIPPETS | dict.fromkeys(AD_SNIPPETS, [])).items():
        assert (
            main_text(make_page_with_snippet(snippet, wrapper)).split("\n")
            == BLOCKS[:2] + lines + BLOCKS[2:]
        ), snippet
    page = f'{LINKS_HTML}<{wrapper} class="post category-social">{ARTICLE_HTML.replace("h1", "h2")}</{wrapper}>'
    assert main_text(page).split("\n") == BLOCKS


def test_extraction_depends_on_text_to_tag_ratios(monkeypatch):
    monkeypatch.setattr(
        extraction,
        "dense_lines",
        lambda ratios, *args: dense_lines(np.ones(len(ratios)), *args),
    )
    assert all(
        main_text(make_page_with_snippet(ad)).split("\n") != BLOCKS
        for ad in AD_SNIPPETS
    )
    assert sum(main_text(page).split("\n") != BLOCKS for page in LAYOUTS.values()) >= 5


@given(
    st.lists(
        st.tuples(st.integers(1, 900), st.integers(1, 40)), min_size=1, max_size=25
    ),
    st.floats(0.5, 3),
)
def test_dense_lines_match_reference_smoothing_and_exhaustive_threshold_search(
    lines, sigma
):
    log_ratios = [math.log(1 + characters / tags) for characters, tags in lines]
    densities = []
    for i, (_, tags) in enumerate(lines):
        neighbors = [j for j in range(len(lines)) if abs(j - i) <= math.ceil(3 * sigma)]
        weights = [math.exp(-((j - i) ** 2) / (2 * sigma**2)) for j in neighbors]
        smoothed = sum(
            weight * log_ratios[j] for weight, j in zip(weights, neighbors)
        ) / sum(weights)
        densities.append(((tags - 1) * log_ratios[i] + smoothed) / tags)

    def within_cluster_sse(dense_mask):
        low_cluster = [0] * len(lines) + [
            density for density, is_dense in zip(densities, dense_mask) if not is_dense
        ]
        return sum(
            len(cluster) * np.var(cluster)
            for cluster in (low_cluster, np.compress(dense_mask, densities))
        )

    characters, tags = np.array(lines).T
    min_sse = min(
        within_cluster_sse([density >= threshold for density in densities])
        for threshold in densities
    )
    assert within_cluster_sse(
        dense_lines(characters / tags, tags, sigma)
    ) == pytest.approx(min_sse, abs=1e-9)


def test_unmatched_end_tags_under_deep_nesting_take_linear_time():
    def time_extraction(depth):
        start_time = time.process_time()
        assert (
            main_text(f"<i><div>{'<b>' * depth}{SIDEBAR_TEXT * 200}{'</i>' * depth}")
            == SIDEBAR_TEXT * 200
        )
        return time.process_time() - start_time

    assert time_extraction(32_000) < 24 * time_extraction(4000)


def test_handles_html_entities_inline_tags_and_whitespace():
    page = "<p>\n Caf&eacute;\t&amp;amp; <b>b</b>ar&nbsp;&#x1F600; <a href=x>&lt;i&gt;</a><!-- no --> <p>Next"
    assert main_text(page) == "Café &amp; bar 😀 <i>\nNext"


def test_smoothing_and_clustering():
    np.testing.assert_allclose(gaussian_smooth(np.full(2, 5.0), 2), 5)
    np.testing.assert_allclose(
        gaussian_smooth(np.eye(15)[7], 1)[6:9], [0.242, 0.399, 0.242], atol=1e-3
    )
    assert two_means_threshold(np.array([9, 0, 1, 7, 2, 8.0])) == 7


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_malformed_html(fragments):
    assert "\n\n" not in main_text("".join(fragments))


def test_handles_edge_case_pages(spark):
    long_text = generate_text(100_000, 1)
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS_HTML}</nav>", ""),
        ("just  text", "just text"),
    ]
    cases += [("<div><b>" * 5000 + long_text, long_text)]
    pages_df = create_small_df(
        spark,
        "page_id bigint, url string, html string",
        [(None, None, page) for page, _ in cases * 2],
    )
    result_df = extract_main_text(
        with_conflicting_columns(pages_df).selectExpr("*", "1 AS text")
    )
    assert collect_tuples(result_df) == [(None, None, text) for _, text in cases * 2]
    assert extract_main_text(pages_df.filter("false")).collect() == []


def test_extracts_exact_article_text_from_every_page(spark):
    expected = []
    for page_id, url, page in query_duckdb(get_data_dir("sf0.01"), "FROM pages"):
        blocks = re.split(
            r"</?p>|<br>|</h1>",
            re.search(r"<article>(.*)</article>", page, re.DOTALL)[1],
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(
        collect_tuples(queries.page_texts(spark, get_data_dir("sf0.01"))), expected
    )
    pages = query_duckdb(get_data_dir("sf0.01"), "SELECT html FROM pages")
    assert (
        np.mean(
            [
                main_text(strip_semantic_markup(page)) == row[2]
                for (page,), row in zip(pages, expected)
            ]
        )
        > 0.97
    )
