"""Tests for main text extraction from HTML. All pages are synthetic."""

import html
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airstrata.llm import html_blocks, queries
from airstrata.llm.decision_tree import fit_tree
from airstrata.llm.html_blocks import FEATURES, extract_blocks
from airstrata.llm.html_examples import LABELLED_PAGES_SCHEMA, generate_training_pages
from airstrata.llm.main_text import (
    extract_main_text,
    fit_extractor,
    extract_main_text_batch,
)
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    measure_peak_memory_mb,
    random_text,
    table,
    with_clashing_columns,
)

HEADLINE = "Ferry returns after repairs"
FIRST = random_text(1, 70)
SHORT = "It sails at noon."
LAST = random_text(2, 45)
STORY = f"<h1>{HEADLINE}</h1>\n<p>{FIRST}\n<p>{SHORT}</p>\n<p>{LAST}</p>"
MENU = "<ul><li><a href=/>Home</a><li><a href=/news>Local news</a><li><a href=/sport>Sport</a></ul>"
LAYOUTS = {
    "elements": f"""<header><h1>The Harbour Post</h1><p>News since long ago</header><nav>{MENU}</nav>
        <main><article><header><h1>{HEADLINE}</h1></header><p>{FIRST}<aside><p>{random_text(3, 40)}</aside>
        <p>{SHORT}<p class=sponsored>{random_text(15, 50)}<p>{LAST}<footer>Filed under boats</footer></article>
        <section id=comments><h2>2 comments</h2><article><p>{random_text(4, 90)}</article></section></main>
        <form><p>{random_text(5, 25)}<input><button>Send</button></form><footer><p>{random_text(6, 30)}</footer>""",
    "classes": f"""<body class="has-sidebar"><div class="cookieBanner">{random_text(7, 35)}</div><div id=topNav>{MENU}</div>
        <div class="page with-sidebar"><div class="story-body tag-social">{STORY}<div class="ad-slot">{random_text(8, 20)}
        </div></div><div class="sidebar"><h3>About</h3><p>{random_text(9, 60)}</div>
        <div class="comments"><div class="comment-content"><p>{random_text(10, 120)}</div></div></div>""",
    "bare": f"""<div><a href=/>The Harbour Post</a></div><div>{MENU}</div><div>{STORY}</div>
        <div><h3>More</h3>{MENU}</div><div>All rights reserved by the publisher.</div>""",
    "table": f"""<table><tr><td colspan=2><a href=/>The Harbour Post</a><tr><td>{MENU}<td>{STORY}
        <tr><td colspan=2>Last changed in spring. <a href=/contact>Contact</a></table>""",
    "teasers": f"""<div>{MENU}</div><div><h1 class="post-title" id=social-news>{HEADLINE}</h1><p>{FIRST}<p>{SHORT}
        <p>{LAST}</div><div>{f"<article><h3><a href=/1>Older news</a></h3><p>{random_text(11, 14)}</article>" * 3}</div>""",
    "blog": f"""<a class=skip href=#main>Skip to content</a><div id=page><header id=masthead><p><a href=/>Logbook</a>
        </header><div id=content class=site-content><main><article class="post-7 category-ads hentry">
        <header class=entry-header><h1 class=entry-title>{HEADLINE}</h1></header><div class=entry-content><p>{FIRST}
        <p>{SHORT}<p>{LAST}<div class=sharing>Share this: <a href=/m>Mail</a></div></div></article>
        <div id=comments><ol><li><article class=comment-body><p>{random_text(12, 150)}</article></ol></div></main>
        <div id=secondary class=widget-area><section><h2>Archives</h2>{MENU}</section></div></div></div>""",
    "unnamed comments": f"""<div class=a1>{MENU}</div><div class=b2>{random_text(13, 24)} <a href=#>OK</a></div>
        <div class=c3>{STORY}</div><div class=d4><h3>Readers say</h3>
        {f"<div><p><a href=/u>skipper</a> wrote<p>{random_text(14, 30)}<p><a href=#>Reply</a></div>" * 3}</div>""",
    "within a form": f"<form id=page><nav>{MENU}</nav><article>{STORY}</article><footer>Imprint</footer></form>",
}
# Page bodies with misleading or uninformative tag, class and id names. Each is wrapped in a menu and footer below.
MISLEADING_LAYOUTS = {
    "state of comments": f"<article class='post comments-open'>{STORY}</article><div>Print this page</div>",
    "state of adverts": f"<main class=ads-enabled>{STORY}</main>",
    "wrapper of both": f"<div class=content-sidebar-wrap><div>{STORY}</div><aside><p>{random_text(3, 40)}</aside></div>",
    "side of sidebar": f"<div class=sidebar-right><div>{STORY}</div><div class=sidebar><p>{random_text(3, 140)}</div></div>",
    "titled dialog": f"<div role=dialog><h1>Your choices</h1><p>{random_text(3, 300)}</div><div>{STORY}</div>",
    "nested articles": f"<article>{STORY}<section>{f'<article><p>{random_text(4, 90)}</article>' * 2}</section></article>",
    "sibling articles": f"""<article>{STORY}</article>
        {f"<article><h1><a href=/1>Older news</a></h1><p>{random_text(11, 24)}</article>" * 3}""",
    "inline adverts": f"""<article><h1><span class=banner>{HEADLINE}</span></h1><p>{FIRST}</p>
        <span class=advert>{random_text(4, 12)}</span><p>It <span class=search>sails</span> at noon.
        <pre><span class=comment>{LAST}</span></pre><ins class=adsbygoogle>Advertisement</ins></article>""",
    "custom elements": f"""<app-header>News since long ago</app-header><app-story><h1>{HEADLINE}</h1><share-bar/>
        <p>{FIRST}</p><amp-ad><div>Loading</div></amp-ad><p>It sails at <local-time>noon</local-time>.<p>{LAST}</p>
        </app-story><app-footer><p>{random_text(3, 20)}</p></app-footer>""",
    "comment list": f"<div id=content>{STORY}<ol class=commentlist><li><p>{random_text(4, 50)}</ol></div>",
    "header in main": f"<main><header><h1>{HEADLINE}</h1></header><p>{FIRST}<p>{SHORT}<p>{LAST}</main>",
    "header beside body": f"""<div class=article-header><h1>{HEADLINE}</h1></div>
        <div class=article-body><p>{FIRST}<p>{SHORT}<p>{LAST}</div>""",
    "decorations": f"""<article><h1>{HEADLINE}<a aria-hidden=true href=#h>¶</a></h1><p>{FIRST}
        <p>{SHORT}<span class="x sr-only"> (opens in a new window)</span><p>{LAST}</article>""",
    "sections named by topic": f"""<article><h1>{HEADLINE}</h1><section id=social-life><p>{FIRST}</section>
        <section id=search-and-rescue><p>{SHORT}<p>{LAST}</section>
        <section id=reader-comments><p>{random_text(4, 50)}</section></article>""",
}
LAYOUTS |= {
    name: f"<nav>{MENU}</nav>{body}<footer>Imprint</footer>"
    for name, body in MISLEADING_LAYOUTS.items()
}


@pytest.fixture(scope="module")
def tree(spark):
    return fit_extractor(generate_training_pages(spark))


def extract_texts(pages, tree):
    return extract_main_text_batch(pa.array(pages), tree)[0].to_pylist()


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a <b>b</b>c<p>d<DIV>e</div>f<hr>g", ["a bc", "d", "e", "f", "g"]),
        ("a<br>b<br> <br/>c", ["a b", "c"]),
        (
            "\ufeff &lt;p&gt;&nbsp;\n &amp;amp; &#x1F600;&#233;&copy &unknown; a < b",
            ["<p> &amp; 😀é© &unknown; a < b"],
        ),
        (f"&#{'9' * 5000};&#{'0' * 5000}65;&#xD800;", ["\ufffdA\ufffd"]),
        (
            "<title>t</title><script>'</p><p>x'</SCRIPT >a<style>p{}</style><!-- <p>y -->b<!-->c<?x?>",
            ["abc"],
        ),
        (
            "<p title='1 > 0' id=it's>a<svg><text>x</text></svg><svg/>b<select><option>y</select><script/>c",
            ["abc"],
        ),
        (
            "<p hidden>x<p>a<span style='display: none'>y</span><p class=hidden-gem>b",
            ["a", "b"],
        ),
        *[
            (f"a{unterminated}", ["a"])
            for unterminated in ("<!-- b", "<script>b", '<p id="b>c', "<p", "</")
        ],
    ],
)
def test_splits_html_into_text_blocks(page, blocks):
    assert extract_blocks([page]).texts.to_pylist() == blocks


def test_neighbour_features_do_not_cross_page_boundaries():
    features = extract_blocks(
        ["<p>a b<p><a href=x>c</a><p><a href=x>de</a> f", "", "<a name=x>g</a>"]
    ).features
    assert features[:, :6].tolist() == [
        [2, 0, 0, 0, 1, 1],
        [1, 1, 2, 0, 2, 0.5],
        [2, 0.5, 1, 1, 0, 0],
        [1, *[0] * 5],
    ]


@settings(max_examples=300, deadline=None)
@given(st.text("ab \n\u00a0", max_size=30))
def test_windowed_whitespace_collapse_matches_split_and_join(text):
    assert html_blocks._collapse_whitespace(text, 3) == " ".join(text.split())


def test_decision_tree_learns_nested_thresholds():
    features = np.random.default_rng(0).integers(10, size=(3000, 3))
    labels = np.where(features[:, 2] <= 3, features[:, 0] > 7, features[:, 0] > 1)
    model = fit_tree(features[:2000], labels[:2000])
    assert (model.predict(features[2000:]) == labels[2000:]).all()
    assert set(re.findall("if (.*):", model.describe("xyz"))) == {
        "z <= 3.5",
        "x <= 7.5",
        "x <= 1.5",
    }
    assert fit_tree(features, labels, max_depth=1).low.low is None


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_hand_written_layouts(tree, layout):
    assert extract_texts([LAYOUTS[layout]], tree) == [
        "\n\n".join([HEADLINE, FIRST, SHORT, LAST])
    ]


def test_batch_extraction_matches_single_page_extraction(tree):
    pages = list(LAYOUTS.values())
    assert extract_texts(pages, tree) == [
        extract_texts([page], tree)[0] for page in pages
    ]


def test_precision_and_recall_on_held_out_pages(spark, tree):
    pages = generate_training_pages(spark, 300, seed=1).collect()
    expected, actual = (
        {
            (page_index, block)
            for page_index, text in enumerate(texts)
            for block in text.split("\n\n")
            if block
        }
        for texts in (
            [page.text for page in pages],
            extract_texts([page.html for page in pages], tree),
        )
    )
    assert len(expected & actual) >= 0.97 * max(len(expected), len(actual))
    assert set(FEATURES[:6]) <= set(tree.describe(FEATURES).split())


def test_keeps_unlinked_article_text_regardless_of_surrounding_boilerplate(tree):
    rng, pages, expected = random.Random(0), [], []
    for _ in range(500):
        ad_text, *article_blocks = (
            random_text(seed, round(rng.lognormvariate(2, 1.5)) + 1)
            for seed in range(rng.randint(2, 5))
        )
        article_html = "".join(
            "<{0}>{1}</{0}>".format(rng.choice(["h1", "p", "p", "div"]), block)
            for block in article_blocks
        )
        before, after = rng.choices(
            [f"<nav>{MENU}</nav>", f"<div class=ad>{ad_text}</div>", ""], k=2
        )
        pages.append(f"{before}<article>{article_html}</article>{after}")
        expected.append("\n\n".join(article_blocks))
    assert extract_texts(pages, tree) == expected


def test_edge_case_rows(spark, tree):
    html_values = [
        None,
        "",
        " <p> ",
        f"<nav>{MENU}</nav><footer>{LAST}</footer>",
        *["<article>é</article>"] * 2,
        FIRST,
    ]
    pages = spark.createDataFrame(
        [(*row, "old") for row in enumerate(html_values)],
        "n int, html string, text string",
    )
    result = extract_main_text(with_clashing_columns(pages), tree)
    assert [row.text for row in result.orderBy("n").collect()] == [
        "",
        "",
        "",
        "",
        "é",
        "é",
        FIRST,
    ]
    assert_clashing_columns_preserved(result)
    assert extract_main_text(pages.limit(0), tree).collect() == []


def test_fit_handles_empty_and_null_training_data(spark):
    for rows, expected in (([], "a"), ([(None, "b")], "a"), ([("<p>b", None)], "")):
        assert extract_texts(
            ["a"], fit_extractor(spark.createDataFrame(rows, LABELLED_PAGES_SCHEMA))
        ) == [expected]


def test_long_page_is_not_truncated_and_uses_bounded_memory(tree):
    body = " ".join([FIRST] * 44_000)
    pages = pa.array([f"<article><p>{body}<p>{SHORT}"])
    (texts, *_), peak_mb = measure_peak_memory_mb(
        lambda: extract_main_text_batch(pages, tree)
    )
    assert (
        len(body) > 19e6 and texts[0].as_py() == f"{body}\n\n{SHORT}" and peak_mb < 200
    )


def test_pathological_markup_takes_linear_time(tree):
    fragments = [
        "<",
        "<a ",
        "<div>",
        "<b>x",
        "</i>",
        "<!--",
        "<script>",
        '<p a="',
        "&",
        "<li><ul>",
        "<p class='has-",
    ]
    start_time = time.process_time()
    extract_texts([fragment * 50_000 for fragment in fragments], tree)
    assert time.process_time() - start_time < 20


def test_page_texts_query_returns_article_text(spark, data_root):
    expected = {}
    for page in table(data_root, "pages", "sf0.1"):
        parts = re.split(
            "</?(?:h1|p)>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        blocks = [
            " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
            for part in parts
        ]
        expected[page["page_id"]] = (
            page["url"],
            text := "\n\n".join(filter(None, blocks)),
            len(text),
        )
    assert {
        row[0]: row[1:4]
        for row in queries.page_texts(spark, str(data_root / "sf0.1")).collect()
    } == expected
