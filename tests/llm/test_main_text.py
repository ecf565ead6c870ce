"""Tests for main text extraction, using handwritten pages that differ from the synthetic training pages."""

import html
import itertools
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from modulelake.llm.boosting import fit_trees
from modulelake.llm.dom import DomForest
from modulelake.llm.main_text import (
    MAX_TRAINING_PAGES,
    decode,
    extract_main_text,
    fit_extractor,
    predict_main_texts,
)
from modulelake.llm.practice_pages import (
    generate_synthetic_page,
    generate_synthetic_pages,
)
from modulelake.llm.queries import page_texts
from tests.llm.support import (
    assert_clashing_columns_kept,
    make_df,
    with_clashing_columns,
)
from tests.support import read_rows, collect_sorted

FIRST_PARAGRAPH = (
    "The river rose through the night, and by dawn the lower meadows were under water. "
    * 3
)
SECOND_PARAGRAPH = (
    "Farmers moved their herds uphill while the council opened the old sluices. " * 4
)
ARTICLE_HTML = f"<h1>Flood in the valley</h1><p>{FIRST_PARAGRAPH}</p><h2>What now</h2><p>{SECOND_PARAGRAPH}</p><p>Rain.</p>"
ARTICLE_TEXT = f"Flood in the valley {FIRST_PARAGRAPH}What now {SECOND_PARAGRAPH}Rain."
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(5))
    + "</ul>"
)
READER_COMMENT = (
    "I have lived here for forty years and have never seen anything like it before. "
    * 5
)

PAGES = {
    "semantic": f"""<header><h1><a href="/">The Daily</a></h1><nav>{LINKS}</nav></header>
        <main><article>{ARTICLE_HTML}<footer>Filed under weather</footer></article>
        <section id="comments"><h2>2 comments</h2>{f"<article><p>{READER_COMMENT}</p></article>" * 2}
        </section></main><aside><p>{READER_COMMENT}</p></aside><footer>&copy; The Daily</footer>""",
    "class names": f"""<body class="single has-sidebar"><div id="cookieNotice">We use cookies.</div>
        <div class="top-menu">{LINKS}</div><div class="post">{ARTICLE_HTML}</div>
        <div class="sidebar"><h3>About</h3><p>{READER_COMMENT}</p></div>
        <ol class="comment-list"><li><p>{READER_COMMENT}</li></ol><div id="footer">Imprint</div>""",
    "no hints": f"""<div>{LINKS}</div><div><div>{ARTICLE_HTML}</div><div><h3>More</h3>{LINKS}</div></div>
        <div>All rights reserved. <a href="/terms">Terms</a></div>""",
    "unmarked comments": f"""<div>{LINKS}</div><div>{ARTICLE_HTML}</div>
        <div><h3>Readers say</h3>{f"<div><b>Kim</b> wrote:<p>{READER_COMMENT}</p></div>" * 3}</div>""",
    "clutter inside": f"""<article>{ARTICLE_HTML.replace("<h2>", '<div class="ad">Buy boots</div><h2>')}
        <form><label>Your address</label><input><button>Join</button></form>
        <aside>Read next: drought</aside><p style="display: none">unseen</p>
        <script>document.write("<p>no</p>")</script><style>p {{}}</style><!-- <p>no</p> -->
        <div class="comments"><p>{READER_COMMENT}</p></div></article>""",
    "one form around all": f"<form><nav>{LINKS}</nav><div id='content'>{ARTICLE_HTML}</div></form>",
    "table layout": f"<table><tr><td>{LINKS}<td>{ARTICLE_HTML}<tr><td class=footer>Imprint</table>",
    "bare": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(generate_synthetic_pages(spark, MAX_TRAINING_PAGES))


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_article_from_each_layout(model, layout):
    assert predict_main_texts([PAGES[layout]], model) == [ARTICLE_TEXT]


def test_decodes_entities_and_normalizes_whitespace(model):
    page = f"""<article><h1>A&amp;B &#233;t&eacute;</h1><p>un<b>bro</b>ken\n\t<i>a</i> <i>b</i><br>c
        <p>{FIRST_PARAGRAPH}1 < 2<ul><li>one<li>two</ul><p>left open"""
    assert predict_main_texts([page], model) == [
        f"A&B été unbroken a b c {FIRST_PARAGRAPH}1 < 2 one two left open"
    ]


@pytest.mark.parametrize(
    "embedded",
    [
        "<svg><svg></svg><text>axis label</text></svg>",
        "<template><template></template><div>first row</div>second row</template>",
        "<object><param name=movie><object></object>No player</object>",
        "<svg><path d='M0 0'>",
    ],
)
def test_skips_embedded_content_and_keeps_surrounding_text(embedded):
    forest = DomForest([f"<div>before{embedded}</div><p>after</p>"])
    assert list(filter(None, forest.texts)) == ["before", "after"]


def test_accuracy_on_held_out_synthetic_pages(model):
    pages = [
        generate_synthetic_page(seed)
        for seed in range(MAX_TRAINING_PAGES, MAX_TRAINING_PAGES + 200)
    ]
    forest = DomForest(pages)
    expected = [""] * len(pages)
    for node in np.flatnonzero(forest.label):
        expected[forest.page[node]] += forest.texts[node].replace(" ", "")
    predicted = [text.replace(" ", "") for text in predict_main_texts(pages, model)]
    assert (
        np.mean(
            [prediction == target for prediction, target in zip(predicted, expected)]
        )
        >= 0.95
    )


@given(
    st.lists(st.tuples(st.integers(0, 7), st.integers(-5, 5)), min_size=1, max_size=8)
)
@settings(deadline=None, max_examples=50)
def test_decode_maximizes_log_odds_under_parent_constraint(nodes):
    parent = np.array(
        [raw_parent % max(index, 1) for index, (raw_parent, _) in enumerate(nodes)]
    )
    log_odds = np.array([value for _, value in nodes], float)
    masks = map(np.array, itertools.product([False, True], repeat=len(nodes)))
    best_score = max(
        log_odds[mask].sum() for mask in masks if (mask <= mask[parent]).all()
    )
    selected = decode(parent, log_odds)
    assert (selected <= selected[parent]).all() and log_odds[
        selected
    ].sum() == best_score


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(13).integers(0, 10, (5, 4000)).astype(np.float32)
    labels = (features[0] > 6) ^ (features[1] > 2) & (features[2] < 5)
    trees = fit_trees(features[:, :3000], labels[:3000], trees=15)
    assert np.array_equal(trees.log_odds(features[:, 3000:]) > 0, labels[3000:])


FRAGMENTS = "<p> </p> <div> </div> <a> </a> <li> <b> </b> <td> <![x <!-- < & &#x; word <br> </html>"


@given(
    st.lists(
        st.sampled_from([*FRAGMENTS.split(), " ", "<b class=ad>", "<svg/>"]),
        max_size=25,
    )
)
@settings(deadline=None, max_examples=60)
def test_handles_malformed_markup(model, fragments):
    assert len(predict_main_texts(["".join(fragments), ""], model)) == 2


def test_oversized_character_reference_becomes_replacement_character(model):
    page = f"<article>{ARTICLE_HTML}<p>&#{'9' * 5000};</article>"
    assert predict_main_texts([page], model) == [f"{ARTICLE_TEXT} {chr(0xFFFD)}"]


def test_extract_main_text_handles_edge_case_rows(spark, model):
    long_page = f"<nav>{LINKS}</nav><article><h1>Long</h1>{f'<p>{FIRST_PARAGRAPH}</p>' * 5000}</article>"
    nested_page = f"{'<div>' * 5000}<article>{ARTICLE_HTML}</article>"
    pages = [
        None,
        "",
        f"<nav>{LINKS}</nav>",
        ARTICLE_HTML,
        ARTICLE_HTML,
        long_page,
        nested_page,
    ]
    pages_df = make_df(
        spark, [(None, page) for page in pages], "page_id BIGINT, html STRING"
    )
    pages_df = with_clashing_columns(pages_df).withColumn("text", lit(0))
    result = extract_main_text(pages_df, model).collect()
    long_text = f"Long {FIRST_PARAGRAPH * 5000}".strip()
    assert [row.text for row in result] == [
        "",
        "",
        "",
        ARTICLE_TEXT,
        ARTICLE_TEXT,
        long_text,
        ARTICLE_TEXT,
    ]
    assert_clashing_columns_kept(result)
    assert extract_main_text(pages_df.limit(0), model).collect() == []


def test_page_texts_query_returns_article_element_text(spark, data_dir):
    expected = []
    for row in read_rows(data_dir, "pages"):
        article = "".join(
            re.findall("<article>(.*)</article>", row["html"] or "", re.DOTALL)
        )
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert collect_sorted(page_texts(spark, data_dir)) == sorted(expected)
