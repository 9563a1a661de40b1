"""Tests for HTML parsing, label decoding and content extraction. All pages here are synthetic."""

from itertools import product

import numpy as np
import pytest

from tableferry.llm import queries
from tableferry.llm.html import fit_extractor
from tableferry.llm.html.boosting import fit_boosted_trees
from tableferry.llm.html.dom import parse
from tableferry.llm.html.extraction import decode
from tableferry.llm.html.features import Forest
from tableferry.llm.html.layouts import MAIN_LETTER, generate_page
from tests.llm.corpora import with_conflicting_columns

TITLE = "Ferries return to the bay"
FIRST_PARAGRAPH = (
    "After three idle winters, the first ferry crossed the bay on Monday. " * 3 + "So."
)
LAST_PARAGRAPH = "Tickets cost the same as before, and bicycles travel free until the end of the summer."
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><h2>Fares</h2><p>Yes.</p><p>{LAST_PARAGRAPH}</p>"
LINKS = "".join(
    f'<li><a href="/{word}">{word}</a></li>' for word in ("Home", "News", "About us")
)
READER_COMMENT = "I took this ferry every day for twenty years and I am glad that it is finally back."
PAGES = {
    "semantic": f"""<header><h1><a href="/">Bay Post</a></h1><nav><ul>{LINKS}</ul></nav></header>
        <main><article>{ARTICLE_HTML}<footer>Filed under travel</footer></article>
        <section id="comments"><h3>Comments</h3><article><p>{READER_COMMENT}</p></article></section></main>
        <aside><h3>About</h3><p>{READER_COMMENT}</p></aside><footer>&copy; The Bay Post</footer>""",
    "named": f"""<div class="cookie-notice"><p>We use cookies to improve this site.</p></div>
        <div id="topNav"><ul>{LINKS}</ul></div>
        <div class="wrap"><div class="post-body">{ARTICLE_HTML}</div>
        <div class="sidebar"><p>{READER_COMMENT}</p></div></div>
        <div class="comments"><div class="comment"><p>{READER_COMMENT * 9}</p></div></div>""",
    "inserts": f"""<article>{ARTICLE_HTML.replace("<h2>", '<div class="ad">Buy now!</div><h2>')}
        <form><label>Your address</label><input><button>Sign up</button></form>
        <div class="share"><a href="#">Share</a></div>
        <div id="comments"><p>{READER_COMMENT}</p><p>{READER_COMMENT}</p></div></article>""",
    "unnamed": f"""<div class="x1"><ul>{LINKS}</ul></div><div><div class="x2">{ARTICLE_HTML}</div>
        <div class="x3"><h3>More</h3><ul>{LINKS}</ul></div></div><div>&copy; The Bay Post</div>""",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{ARTICLE_HTML}</table><div><a href=/>Imprint</a></div>",
    "custom": f"""<site-header>The Bay Post</site-header><article class="post has-comments">
        {ARTICLE_HTML}<span class="ad"><b>Buy</b> now!</span></article><div id="pagefooter">Bye</div>""",
    "captioned": f"""<nav><ul>{LINKS}</ul></nav><main><div>{ARTICLE_HTML}</div>
        <section><h2>2 Comments</h2><p>{READER_COMMENT * 3}</p><p>{READER_COMMENT}</p></section></main>""",
    "small print": f"""<div><p>We use cookies to improve this site.</p></div><ul>{LINKS}</ul>
        {ARTICLE_HTML}<hr><p>&copy; 2024 The Bay Post</p>""",
    "controls": f"""<ul>{LINKS}</ul><div>{ARTICLE_HTML}</div>
        <div><p>Get the news of the bay every morning.</p><input><button>Go</button></div>""",
    "bare": ARTICLE_HTML,
}


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p><b>a<br>b<p>c</b>d</p>e", ["a b", "cd", "e"]),
        (
            "<title>t</title><script>x='</p><p>'</SCRIPT >a<!-- <p>b --><style>p{}</style>c",
            ["ac"],
        ),
        ("<P title='a>b' x=\"<p>\"> 1 < 2</P>", ["1 < 2"]),
        ("&lt;b&gt; &#233;&#x1F600;&nbsp;\n&amp", ["<b> é😀 &"]),
        (
            "<ul><li>a<ul><li>b</ul><li>c</ul><table><td>d<td>e</table>",
            ["a", "b", "c", "d", "e"],
        ),
        (
            "<p hidden>a<p>b<span style='display: none'>c</span><svg/>d<select><option>e",
            ["bd"],
        ),
        ("<div>a</span></div></div>b<hr>c<a href='cut off", ["a", "b", "c"]),
        ("<div>" * 5000 + "deep" + "</b>" * 5000 + "<" * 5000, ["deep" + "<" * 5000]),
    ],
    ids=lambda value: str(value)[:12],
)
def test_parses_malformed_html_like_a_browser(html, blocks):
    assert [node.text for node in parse(html) if node.text] == blocks


def test_attributes_form_controls_to_nearest_text_block():
    nodes = parse(
        "<p>a</p><div>b<div><span><input></span></div><button>c</button></div>"
    )
    assert [(node.text, node.controls) for node in nodes] == [
        ("", 0),
        ("a", 0),
        ("b", 2),
    ]


def test_decode_finds_optimal_consistent_labeling():
    forest = Forest([parse("<div><p>a<p>b</div><div>c<ul><li>d<li>e</ul></div>")])
    children = [
        np.flatnonzero((forest.parent == i) & (forest.index != i)) for i in forest.index
    ]
    valid_masks = [
        mask
        for mask in map(np.array, product([False, True], repeat=len(children)))
        if all(mask[i] == mask[ids].any() for i, ids in enumerate(children) if len(ids))
    ]
    for log_odds in np.random.default_rng(0).normal(size=(200, len(children))):
        best_mask = max(valid_masks, key=lambda mask: log_odds[mask].sum())
        assert decode(forest, log_odds).tolist() == best_mask.tolist()


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(0).random((4, 4000), np.float32)
    labels = (features[0] > 0.3) ^ (features[1] > features[2])
    trees = fit_boosted_trees(features[:, :3000].copy(), labels[:3000])
    predictions = sum(tree.predict(features[:, 3000:].copy()) for tree in trees) > 0
    assert (predictions == labels[3000:]).mean() > 0.95


@pytest.fixture(scope="module")
def extract(spark, tables_at, frame):
    extractor = fit_extractor(queries.read_table(spark, tables_at("sf0.001"), "pages"))

    def extract_texts(pages):
        pages_df = with_conflicting_columns(
            frame(enumerate(pages), "id long, html string"), "text", "n_blocks"
        )
        return [row.text for row in sorted(extractor.extract(pages_df).collect())]

    return extract_texts


def test_extracts_article_from_unseen_layouts(extract):
    article = "\n\n".join([TITLE, FIRST_PARAGRAPH, "Fares", "Yes.", LAST_PARAGRAPH])
    assert dict(zip(PAGES, extract(PAGES.values()))) == dict.fromkeys(PAGES, article)


def test_handles_edge_case_pages(extract):
    long_page = f"<article>{f'<p>{LAST_PARAGRAPH}' * 5000}</article>"
    boilerplate = f"<nav><ul>{LINKS}</ul></nav><div class=ad>{LAST_PARAGRAPH}</div><footer>{READER_COMMENT}</footer>"
    texts = extract([None, "", "<script>x", boilerplate, long_page, long_page])
    assert texts == ["", "", "", "", *["\n\n".join([LAST_PARAGRAPH] * 5000)] * 2]


def test_high_precision_and_recall_on_held_out_layouts(extract):
    pages = [generate_page(seed) for seed in range(10**6, 10**6 + 300)]
    expected_count = sum(
        node.text.count(MAIN_LETTER) for page in pages for node in parse(page)
    )
    extracted = "".join("".join(extract(pages)).split())
    assert extracted.count(MAIN_LETTER) > 0.98 * max(expected_count, len(extracted))
