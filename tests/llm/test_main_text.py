"""Tests for main text extraction. The pages defined here are synthetic."""

import html
import itertools
import re

import numpy as np
import pytest

from loadwright.llm import jobs
from loadwright.llm.boosting import fit_trees
from loadwright.llm.main_text import (
    NUM_SYNTHETIC_PAGES,
    fit_extraction,
    general_model,
    main_text,
)
from loadwright.llm.page_features import Forest
from loadwright.llm.page_layouts import MAIN_CONTENT_ATTRIBUTE, generate_synthetic_pages
from loadwright.llm.page_tree import parse_page
from tests.llm.samples import generate_text
from tests.support import assert_rows, create_df, read_table_rows, write_tables

ONE, TWO, THREE, OTHER = (
    generate_text(seed, 45).capitalize() + "." for seed in range(4)
)
LINKS = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "World", "Sport", "About")
)
BODY = f"<h1>A title</h1><p>{ONE}</p><h2>Part two</h2><p>{TWO}</p><p>{THREE}</p>"
ARTICLE = f"A title {ONE} Part two {TWO} {THREE}"

LAYOUTS = [
    f"""<header><h1>Site</h1><nav><ul>{LINKS}</ul></nav></header><main><article>{BODY}</article>
        <section id="comments"><h3>Comments</h3><article><p>{OTHER * 4}</p></article></section>
        </main><aside><p>{OTHER}</p></aside><footer><p>All rights reserved.</p></footer>""",
    f"""<div class="cookie-banner">We use cookies to improve this site.</div>
        <ul id="menu">{LINKS}</ul><div class="wrap has-sidebar"><div class="post">{BODY}</div>
        <div class="sidebar">{OTHER}</div>
        <div class="userComments"><div><b>Ann</b><p>{OTHER}</p></div></div></div>
        <form><p>Join our list for weekly news.</p><input></form><div id="footer">Imprint</div>""",
    f"<div><ul>{LINKS}</ul></div><div><div>{BODY}</div>"
    f"<div><ul>{LINKS}</ul></div></div><div>2024</div>",
    f"<table><tr><td><ul>{LINKS}</ul><td>{BODY}<tr><td colspan=2>Made by <a href=x>us</a></table>",
    f"""<article>{BODY.replace("<h2>", '<div class="ad">Buy one, get one free.</div><h2>')}
        <div class="share"><a href=x>Share</a></div><footer>Filed under news.</footer></article>""",
    BODY,
]

# Pages modelled on common blog and documentation themes, with misleading class names and IDs.
COMMENT = f'<li class="comment"><div class="meta"><a href=x>Ann</a> says</div><p>{OTHER}</p></li>'
COMMENTS = f'<div id="comments"><h3>2 responses</h3><ol>{COMMENT * 2}</ol></div>'
WRAPPERS = [
    '<main><article class="post category-legal">{}</article>{}</main>',
    '<article class="post tag-social-media">{}</article>{}',
    '<article class="entry comments-open">{}</article>{}',
    '<div class="content-sidebar-wrap"><main><article>{}</article>{}</main></div>',
    '<div class="widget Blog">{}{}</div>',
    '<div id="primary" class="right-sidebar"><div class="hentry tag-ads">{}</div>{}</div>',
    '<div class="nav-is-closed"><section class="story sharing-enabled">{}</section>{}</div>',
]
CHAPTERS = [
    BODY.replace("<h2>", '<h2 id="binary-search">'),
    BODY.replace("<h2>", '<section id="related-work"><h2>') + "</section>",
    BODY.replace("<h2>", '<div id="cookie-recipes"><h2>').replace(TWO, f"{TWO}</div>"),
]
MISLEADING_LAYOUTS = [
    f"""{nav}{content}{sidebar}<footer><p>Copyright 2024 Example. All rights reserved.</p></footer>"""
    for nav, sidebar in [
        (
            f"<nav><ul>{LINKS}</ul></nav>",
            f"<aside><h3>Archive</h3><ul>{LINKS}</ul></aside>",
        ),
        (
            f'<ul class="menu">{LINKS}</ul>',
            f'<div class="sidebar"><h3>About</h3><p>{OTHER}</div>',
        ),
    ]
    for content in [
        *(
            wrapper.format(BODY, comments)
            for wrapper in WRAPPERS
            for comments in ("", COMMENTS)
        ),
        *(f"<main><article>{chapters}</article></main>" for chapters in CHAPTERS),
    ]
]


def extract_texts(spark, pages: list, model=None) -> list[str]:
    pages_df = create_df(spark, "text int, html string", enumerate(pages))
    return [
        text
        for _, text in sorted(pages_df.select("text", main_text(model=model)).collect())
    ]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a<b>b</b>c<br>d<p>e &amp;lt; &#233;&nbsp; f", ["abc d", "e &lt; é f"]),
        ('<script>var t="</p><p>x"</script>a<!-- <p>b -->c<style>p{}</style>', ["ac"]),
        (
            '<P TITLE="a>b">1 < 2</P></div></p><div>x<p>y</div>z',
            ["1 < 2", "x", "y", "z"],
        ),
        (
            '<p>a<span hidden>b</span><svg/><svg><text>c</text></svg>d<p style="display: none">e',
            ["ad"],
        ),
        ("<title>t</title><ul><li>a<li>b</ul><p>cut <a href=", ["a", "b", "cut"]),
        ("<p hidden>a<p>b<li hidden>c<li>d", ["b", "d"]),
    ],
)
def test_parses_html_like_a_browser(page, blocks):
    assert [node.text for node in parse_page(page) if node.text] == blocks


def test_decode_finds_optimal_tree_consistent_labels():
    page = "<div><p>a<p>b</div><div>c<div><p>d</div></div>"
    parents = [node.parent for node in parse_page(page)]
    rng = np.random.default_rng(0)
    masks = map(np.array, itertools.product([False, True], repeat=len(parents)))
    valid_masks = [mask for mask in masks if (mask <= mask[parents]).all()]
    for log_odds in rng.normal(size=(100, len(parents))):
        assert (
            Forest([page]).decode(log_odds) == max(valid_masks, key=log_odds.dot)
        ).all()


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).normal(size=(6_000, 4)).astype(np.float32)
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > -0.2)
    model = fit_trees(features[:4_000], labels[:4_000])
    assert np.mean((model.log_odds(features[4_000:]) > 0) == labels[4_000:]) > 0.95


def test_high_precision_and_recall_on_held_out_layouts():
    forest = Forest(
        generate_synthetic_pages(NUM_SYNTHETIC_PAGES + 300)[NUM_SYNTHETIC_PAGES:]
    )
    is_main = (
        forest.path_sums(
            np.array([MAIN_CONTENT_ATTRIBUTE in text for text in forest.attributes])
        )
        > 0
    )
    predicted = forest.decode(general_model().log_odds(forest.features()))
    true_positives = forest.chars[predicted & is_main].sum()
    assert (
        true_positives / forest.chars[predicted].sum() > 0.98
        and true_positives / forest.chars[is_main].sum() > 0.98
    )


def test_extracts_article_from_handwritten_layouts(spark):
    assert extract_texts(spark, LAYOUTS) == [ARTICLE] * len(LAYOUTS)


def test_extracts_article_without_boilerplate_despite_misleading_attributes(spark):
    assert extract_texts(spark, MISLEADING_LAYOUTS) == [ARTICLE] * len(
        MISLEADING_LAYOUTS
    )


def test_job_preserves_duplicate_rows_and_null_ids(spark, data_dir, tmp_path):
    pages = [{"page_id": page_id, "html": BODY} for page_id in (1, 1, None)]
    result_df = jobs.extract_main_text(
        spark, write_tables(tmp_path, data_dir, pages=pages)
    )
    assert_rows(
        result_df, [(page_id, None, ARTICLE, len(ARTICLE)) for page_id in (1, 1, None)]
    )


def test_handles_edge_case_pages(spark):
    nested_page = "<div>" * 3_000 + LAYOUTS[0]
    long_page = f"<article>{f'<p>{ONE}' * 5_000}</article>"
    pages = [
        None,
        "",
        "<a " * 50_000,
        f"<nav><ul>{LINKS}</ul></nav>",
        nested_page,
        long_page,
    ]
    assert extract_texts(spark, pages) == [
        "",
        "",
        "",
        "",
        ARTICLE,
        " ".join([ONE] * 5_000),
    ]
    assert extract_texts(spark, []) == []


def test_fits_model_on_custom_labels(spark):
    pages = [
        (
            f"<p>{generate_text(i, 40)}</p><footer {MAIN_CONTENT_ATTRIBUTE}>{generate_text(-i, i)}</footer>",
        )
        for i in range(1, 60)
    ]
    model = fit_extraction(create_df(spark, "html string", [*pages, (None,)]))
    assert extract_texts(spark, [f"<p>{ONE}</p><footer>{TWO}</footer>"], model) == [TWO]


def test_job_extracts_article_text_from_sample_pages(spark, data_dir):
    expected = []
    for page in read_table_rows(data_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.S)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(jobs.extract_main_text(spark, data_dir), expected)
