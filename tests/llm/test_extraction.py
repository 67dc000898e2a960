"""Test main-text extraction on synthetic pages and its components against brute-force references."""

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cityclimate.llm import queries
from cityclimate.llm.boosting import fit_trees
from cityclimate.llm.dom import Forest
from cityclimate.llm.extraction import (
    decode,
    extract_main_text,
    fit_extractor,
    predict_main_texts,
    standard_extractor,
)
from cityclimate.llm.layouts import generate_synthetic_pages
from tests.llm.corpora import generate_text

FIRST, SECOND, CHATTER = (
    f"{generate_text(seed, 30)}, {generate_text(-seed, 25)}." for seed in (1, 2, 3)
)
MENU = "".join(
    f'<a href="/{name}">{name}</a> ' for name in ("Home", "News", "Sport", "About us")
)

PAGES = {
    "semantic": (
        f"<header><h1>The Daily</h1><nav>{MENU}</nav></header><div class='cookie-bar'>{CHATTER}</div><main><article>"
        f"<h1>Title</h1><p>{FIRST}</p><aside>{CHATTER}</aside><div class=ad>Buy now</div><p>{SECOND}</p>"
        f"<section id=comments><article><p>{CHATTER}</p></article></section></article></main><footer>Imprint</footer>"
    ),
    "class names": (
        f"<div id=topMenu>{MENU}</div><div class='page has-sidebar'><div class=entry-content><h1>Title</h1>"
        f"<div>{FIRST}</div><form><p>Join our list</p><button>Go</button></form><div>{SECOND}</div></div>"
        f"<div class=sidebar><p>{CHATTER}</div><div class=comment-list>{f'<div><p>{CHATTER}</p></div>' * 9}</div></div>"
    ),
    "no hints": (
        f"<table><tr><td>{MENU}<td><h1>Title</h1>{FIRST}<br><br>{SECOND}</table>"
        f"<div>© 2024 Example {MENU}</div>"
    ),
    "unmarked article": f"<nav>{MENU}</nav><h1>Title</h1><p>{FIRST}<p>{SECOND}<footer>{CHATTER}</footer>",
    "nothing else": f"<p>Title<p>{FIRST}<p>{SECOND}",
    "unclosed": f"<title>x</title><nav>{MENU}</nav><article><h1>Title</h2><p><b>{FIRST}<p>{SECOND}",
}


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_article_from_each_layout(layout):
    assert predict_main_texts(standard_extractor(), [PAGES[layout]]) == [
        f"Title {FIRST} {SECOND}"
    ]


def test_handles_html_entities_whitespace_and_hidden_content():
    page = (
        "<script>var a = '</p><p>no';</script><article><h1> Fish &amp;\n chips&#33; </h1><!-- no -->"
        f"<p>un<i>broken</i> &lt;b&gt;<span hidden>no</span> caf&eacute;<br>{FIRST}</p><style>p {{}}</style>"
        "<ul><li>one<li>two</ul><div style='display: none'><p>no</p></div></article>"
    )
    assert predict_main_texts(standard_extractor(), [page]) == [
        f"Fish & chips! unbroken <b> café {FIRST} one two"
    ]


BOILERPLATE_LOOKALIKES = {
    'It closed at <span class="share-price">42 dollars</span>.': "It closed at 42 dollars.",
    '<p>See <a class="related-link" href="/">the earlier report</a>, too.</p>': "See the earlier report, too.",
    f'<section id="social-impact"><h2>Social impact</h2><p>{CHATTER}</p></section>': f"Social impact {CHATTER}",
    '<section id="legal-history"><h2>Courts</h2><p>The law was changed twice.</p></section>': (
        "Courts The law was changed twice."
    ),
    '<h2 id="side-effects">Side effects</h2>': "Side effects",
    '<h2><span class="headline" id="Popular_culture">In popular culture</span></h2>': "In popular culture",
    "<p>It is un<my-x>break</my-x>able.</p>": "It is unbreakable.",
    "<p>Take 2<math><mi>x</mi><annotation>tex</annotation></math>+1 of them.</p>": "Take 2x+1 of them.",
    '<span class="ad">Advertisement</span>': "",
    f"<cookie-banner><p>{CHATTER}</p></cookie-banner>": "",
    f'<section class="newsletter"><h3>Stay in touch</h3><p>{CHATTER}</p></section>': "",
}


@pytest.mark.parametrize(
    "part", BOILERPLATE_LOOKALIKES, ids=range(len(BOILERPLATE_LOOKALIKES))
)
def test_boilerplate_like_name_alone_does_not_remove_content(part):
    pages = [
        f"<article><h1>Title</h1><p>{FIRST}</p>{part}{suffix}</article>"
        for suffix in ("", f"<p>{SECOND}</p>")
    ]
    expected = [
        " ".join(filter(None, ["Title", FIRST, BOILERPLATE_LOOKALIKES[part], suffix]))
        for suffix in ("", SECOND)
    ]
    assert predict_main_texts(standard_extractor(), pages) == expected


# Full pages modelled on common site types, each paired with its expected main text.
SITES = {
    "encyclopedia": (
        f'<div id="mw-navigation">{MENU}</div><main id="content"><h1>Otters</h1><div id="bodyContent"><p>{FIRST}'
        f'<sup class="reference">[1]</sup></p><h2 id="Social_behaviour">Social behaviour</h2><p>{SECOND}</p></div>'
        f'</main><footer id="footer"><ul><li>{CHATTER}</li></ul></footer>',
        f"Otters {FIRST}[1] Social behaviour {SECOND}",
    ),
    "manual": (
        f'<nav class="side-nav">{MENU}</nav><div role="main"><section id="search-syntax"><h1>Search syntax</h1>'
        f'<p>{FIRST}</p><section id="skip-lists"><h2>Skip lists</h2><p>{SECOND}</p><pre>find --all</pre></section>'
        '</section></div><div class="footer">Built with care.</div>',
        f"Search syntax {FIRST} Skip lists {SECOND} find --all",
    ),
    "market report": (
        f'<header class="masthead">{MENU}</header><article><h1>Markets</h1><p>{FIRST}</p><table id="share-prices">'
        f'<tr><th>Firm<th>Price<tr><td>Acme<td><span class="share-price">42</span></table><p>{SECOND}</p>'
        f'<div class="share-buttons">{MENU}</div></article><div id="comments-area"><p>{CHATTER}</p></div>',
        f"Markets {FIRST} Firm Price Acme 42 {SECOND}",
    ),
    "web components": (
        f"<app-root><app-navbar>{MENU}</app-navbar><app-post><h1>Bread</h1><p>{FIRST}</p><ol><li>Mix the flour.</li>"
        f"<li>Bake for <x-timer>40</x-timer> minutes.</li></ol></app-post><app-comments><p>{CHATTER}</p></app-comments>"
        "<app-footer><p>All rights reserved.</p></app-footer></app-root>",
        f"Bread {FIRST} Mix the flour. Bake for 40 minutes.",
    ),
    "blog": (
        f'<div id="cookie-law-info"><p>{CHATTER}</p></div><div class="post"><h1 id="top-ten-walks">Top ten walks</h1>'
        f'<p>{FIRST}</p><blockquote><p>{SECOND}</p></blockquote></div><section id="related-reading"><h3>More</h3>'
        f"{MENU}</section>",
        f"Top ten walks {FIRST} {SECOND}",
    ),
}


@pytest.mark.parametrize("site", SITES)
def test_extracts_main_text_from_common_site_types(site):
    page, expected = SITES[site]
    assert predict_main_texts(standard_extractor(), [page]) == [expected]


def test_accuracy_on_held_out_layouts():
    pages, expected = zip(*generate_synthetic_pages(200, first_seed=50_000))
    assert (
        np.mean(
            np.array(predict_main_texts(standard_extractor(), list(pages)), object)
            == expected
        )
        > 0.85
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/&'=x ",
                "<p>",
                "</p>",
                "<a>",
                "<li>",
                "</div>",
                "<![",
                "<!--",
                "<svg>",
                "&#99",
            ]
        )
    )
)
def test_arbitrary_markup_parses_to_valid_tree(fragments):
    forest = Forest.parse(["".join(fragments)])
    assert (forest.end <= forest.end[forest.parent]).all() and forest.end[0] == len(
        forest.texts
    )


def test_decode_finds_highest_scoring_valid_labelling():
    forest = Forest.parse(["<div>a<p>b</p><p></p></div><div><p>c</p>d</div>"])
    labellings = np.array(list(product([False, True], repeat=len(forest.texts))))
    has_child = labellings[:, 1:] @ (
        forest.parent[1:, None] == np.arange(len(forest.texts))
    )
    valid_labellings = labellings[
        (
            ~labellings
            | labellings[:, forest.parent] & (has_child | forest.has("text"))
        ).all(axis=1)
    ]
    for log_odds in np.random.default_rng(0).normal(size=(300, len(forest.texts))):
        assert (
            decode(forest, log_odds).tolist()
            == valid_labellings[(valid_labellings @ log_odds).argmax()].tolist()
        )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).normal(size=(4000, 4)).astype(np.float32)
    labels = (features[:, 0] > 0.5) ^ (features[:, 1] > 0)
    assert (
        np.mean(
            (fit_trees(features[:3000], labels[:3000]).log_odds(features[3000:]) > 0)
            == labels[3000:]
        )
        > 0.95
    )


def test_handles_empty_duplicate_long_and_deeply_nested_pages(spark):
    long_page = f"<article>{f'<p>{FIRST}' * 5000}</article>"
    nested_page = "<div>" * 5000 + PAGES["unclosed"]
    rows = [
        (None, None),
        (1, ""),
        (2, f"<nav>{MENU}</nav>"),
        (3, long_page),
        (4, nested_page),
        (4, nested_page),
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, html string").selectExpr(
        "*", "7 AS text"
    )
    actual = [
        row.text for row in extract_main_text(pages_df).orderBy("page_id").collect()
    ]
    assert actual == [
        "",
        "",
        "",
        " ".join([FIRST] * 5000),
        *[f"Title {FIRST} {SECOND}"] * 2,
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extractor_learns_from_custom_labels(spark):
    rows = [
        (
            f"<article>{generate_text(seed, 40)}</article><aside>{generate_text(-seed, 9)}",
            generate_text(-seed, 9),
        )
        for seed in range(1, 90)
    ]
    model = fit_extractor(
        spark.createDataFrame(
            [*rows, (None, ""), ("<p>x", None)], "html string, text string"
        )
    )
    assert predict_main_texts(
        model, [f"<article>{FIRST}</article><aside>{generate_text(0, 9)}"]
    ) == [generate_text(0, 9)]


def test_extracts_articles_from_sample_pages(spark, sample):
    pages_df = queries.main_text(spark, sample).join(
        queries.read_corpus(spark, sample, "pages"), "page_id"
    )
    for page in pages_df.collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        assert page.text == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )
        assert page.n_chars == len(page.text)
