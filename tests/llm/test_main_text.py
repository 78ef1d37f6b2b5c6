"""Tests for main-text extraction on handwritten HTML pages with synthetic content."""

import html
import random
import re
from itertools import product

import numpy as np
import pytest

from caremarts.llm import jobs
from caremarts.llm.boosting import fit_boosted_trees
from caremarts.llm.corpus import read_table
from caremarts.llm.main_text import (
    select_content_nodes,
    extract_main_text,
    fit_extractor,
    generate_synthetic_examples,
)
from caremarts.llm.page_layouts import example_page
from caremarts.llm.page_trees import PageTrees
from tests.comparison import assert_rows
from tests.llm.corpora import PAGES_SCHEMA, collect_column, with_conflicting_columns
from tests.tables import create_df

TITLE = "The ferry returns"
FIRST_PARAGRAPH = "After two winters in the yard, the old ferry crossed the sound again on Monday morning, "
FIRST_PARAGRAPH = 3 * FIRST_PARAGRAPH + "and nobody was late."
SECOND_PARAGRAPH = "The crew expects to keep the summer timetable, provided that the new engine behaves well."
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
MENU_HTML = "<ul><li><a href='/'>Home</a><li><a href='/n'>News</a><li><a href='/s'>Sport</a></ul>"
COMMENT_TEXT = (
    "I took this boat as a child and have waited many years to see it on the water again. "
    * 4
)

LAYOUTS = [
    ARTICLE_HTML,
    f"<header><h1>Harbour Post</h1><nav>{MENU_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>"
    f"<section id='comments'><h2>Comments</h2>{f'<article><p>{COMMENT_TEXT}</p></article>' * 9}</section>"
    f"</main><aside><p>{COMMENT_TEXT}</p></aside><footer>All rights reserved</footer>",
    f"<div class='cookieBanner'>We use cookies to count visits. <button>Fine</button></div>"
    f"<div id='top-menu'>{MENU_HTML}</div><div class='wrap has-sidebar'><div class='entry'>{ARTICLE_HTML}</div>"
    f"<div class='sidebar'><h3>About</h3>{COMMENT_TEXT}</div></div><div class=site-footer>Imprint</div>",
    f"<div class='x1'>{MENU_HTML}</div><div class='x2'>{ARTICLE_HTML}</div><div class='x3'><h3>More</h3>{MENU_HTML}"
    "</div><div class='x4'>© Harbour Post <a href='/i'>Imprint</a></div>",
    f"<article><header><h1>{TITLE}</h1></header><p>{FIRST_PARAGRAPH}<div class='ad-slot'>Buy a boat today"
    f"</div><p>{SECOND_PARAGRAPH}<form>Sign up for our letter <input></form>"
    f"<div class='comments'><p>{COMMENT_TEXT}</div>",
    f"<form><table><tr><td>{MENU_HTML}<td><h2>{TITLE}</h2>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}</table></form>",
    f"<main>{ARTICLE_HTML}<div class=share>Share this</div></main><div class=notice>Closed today</div>",
    f"<div>{MENU_HTML}</div><div><div>{ARTICLE_HTML}</div></div><div>Copyright by the Harbour Post</div>",
    f"<article><h1>{TITLE}</h1><aside>{COMMENT_TEXT}</aside><blockquote>{FIRST_PARAGRAPH}</blockquote><ul><li>"
    f"{SECOND_PARAGRAPH}</ul><footer>Posted in news</footer></article><div><h3>Readers</h3><p>{COMMENT_TEXT}</div>",
    f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div><h3>Readers</h3>"
    f"{f'<div><a href=/u>Bo</a><p>{COMMENT_TEXT[:100]}</p></div>' * 3}</div>",
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(generate_synthetic_examples(spark))


def _extract_texts(spark, model, pages):
    pages_df = create_df(spark, enumerate(pages), "page_id long, html string")
    return collect_column(extract_main_text(pages_df, model), "text")


def test_parses_blocks_entities_and_malformed_html():
    cases = {
        "<p>a <b>b</b>c\n\t d<p> e&nbsp;&amp;&#x1F600;&lt;p&gt; <br>f": "a bc d\ne &😀<p>\nf",
        "<title>t</title><style>p{}</style><script>'</p><p>'</script>a<!-- <p>b -->c": "ac",
        "<ul><li>a<li>b<ul><li>c</ul></ul></div>d": "a\nb\nc\nd",
        "<p id='1 > 0'>1 < 2 <svg><title>i</title></svg>and<span hidden>x</span> 3": "1 < 2 and 3",
        "<div style='display: none'><div>a</div>b</div><![if x]>c<svg/>d<p class=": "cd",
        "<p>a<span hidden><span>b</span>c</span>d": "ad",
        f"&#{'9' * 5000};": "\ufffd",
    }
    trees = PageTrees(cases)
    assert trees.join_blocks(np.ones(len(trees.text), bool)) == list(cases.values())


def test_decoding_finds_optimal_tree_consistent_labeling():
    trees = PageTrees(["<div><p>a</p><div><p>b</p>c</div></div><p>d</p>"])
    rng = random.Random(14)
    labelings = np.array(list(product([False, True], repeat=len(trees.text))))
    consistent = labelings[(labelings <= labelings[:, trees.parent]).all(axis=1)]
    for _ in range(200):
        log_odds = np.array([rng.gauss() for _ in trees.text])
        assert (
            select_content_nodes(trees, log_odds)
            == consistent[(consistent @ log_odds).argmax()]
        ).all()


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(15).random((5, 6000))
    labels = (features[0] > 0.3) ^ (features[1] > 0.6)
    trees = fit_boosted_trees(features[:, :4000], labels[:4000])
    assert np.mean((trees.log_odds(features[:, 4000:]) > 0) == labels[4000:]) > 0.96


def test_extracts_article_from_each_layout(spark, model):
    assert _extract_texts(spark, model, LAYOUTS) == [
        f"{TITLE}\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    ] * len(LAYOUTS)


def test_generalizes_to_unseen_layouts(spark, model):
    pages, expected_texts = zip(*map(example_page, range(10_000, 10_400)))
    actual_lines, expected_lines = (
        {line for text in texts for line in text.split("\n")}
        for texts in (_extract_texts(spark, model, pages), expected_texts)
    )
    assert len(actual_lines & expected_lines) > 0.97 * max(
        len(actual_lines), len(expected_lines)
    )


def test_report_matches_article_text(spark, medium_dir):
    expected = []
    for page in read_table(spark, medium_dir, "pages").collect():
        article = re.search("(?s)<article>(.*)</article>", page.html)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]+>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page.page_id, page.url, text, len(text)))
    assert_rows(jobs.main_texts(spark, medium_dir), expected)


def test_handles_edge_case_rows(spark, model):
    cases = [
        (None, None, ""),
        (1, "", ""),
        (2, f"<nav>{MENU_HTML}</nav>", ""),
        *[(3, SECOND_PARAGRAPH, SECOND_PARAGRAPH)] * 2,
        (
            4,
            f"<article>{f'<p>{SECOND_PARAGRAPH}' * 20_000}",
            "\n".join([SECOND_PARAGRAPH] * 20_000),
        ),
        (
            5,
            "<div>" * 20_000 + ARTICLE_HTML,
            f"{TITLE}\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}",
        ),
        (6, "<a x='" * 100_000, ""),
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, [(case[0], None, case[1]) for case in cases], PAGES_SCHEMA)
    )
    extracted_df = extract_main_text(pages_df.withColumn("text", pages_df.url), model)
    expected = [(page_id, text, "extra") for page_id, _, text in cases]
    assert_rows(extracted_df["page_id", "text", "node"], expected)


def test_unclosed_hidden_element_does_not_hide_siblings():
    trees = PageTrees(
        ["<p>one<p hidden>unseen<p>two", "<ul><li hidden><p>unseen<li>three</ul>"]
    )
    assert trees.join_blocks(trees.length > 0) == ["one\ntwo", "three"]
