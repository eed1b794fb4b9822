"""All pages in this module, including their comments and notices, are synthetic test data."""

from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimsift.llm.html.dom import Node, parse
from claimsift.llm.html.extraction import MainTextExtractor, decode
from claimsift.llm.html.features import Forest, node_features
from tests.llm.support import (
    create_documents_df,
    assert_extra_columns_preserved,
    generate_text,
)
from tests.support import get_physical_plan

TITLE = "A day at the mill"
FIRST = generate_text(1, 70)
SHORT = "Not so."
LAST = generate_text(2, 45)
ARTICLE = [TITLE, FIRST, SHORT, LAST]
BODY = f"<p>{FIRST}<p>{SHORT}</p><p>{LAST}</p>"
LINKS = "".join(f"<li><a href='/{i}'>{generate_text(i, 2)}</a>" for i in range(7))
COMMENT_TEXT = generate_text("remark", 60)
FRAGMENTS = "<p> </p> <li> <b> </b> <a> <div> </div> <td> <tr> <svg> </svg> <button> <![ <!-- < > & x".split()

# Layouts that do not appear in this form in the training data.
PAGES = {
    "semantic": f"""<header><h2>The Paper</h2><nav><ul>{LINKS}</ul></nav></header>
        <div id="cookieBar"><p>{generate_text(3, 25)}</p><button>OK</button></div>
        <main><article><header><h1>{TITLE}</h1></header>{BODY}<footer>Filed under <a>mills</a></footer></article>
        <section id="comments"><h2>2 replies</h2>{f'<article><p>{COMMENT_TEXT}</p></article>' * 2}</section></main>
        <aside><p>{generate_text(4, 50)}</p></aside><footer><p>{generate_text(5, 30)}</p></footer>""",
    "named": f"""<div class="page sidebar-right"><div class="top-menu"><ul>{LINKS}</ul></div>
        <div class="left sidebar"><p>{generate_text(4, 50)}</p></div>
        <div class="story tag-social"><h1>{TITLE}</h1><p>{FIRST}</p>
        <div class="sponsored-box"><p>{generate_text(6, 20)}</p></div>
        <p>{SHORT}</p><p>{LAST}</p><form><p>{generate_text(7, 15)}</p><input></form></div>
        <div class="user_comments">{f'<div><b>Ann</b><p>{COMMENT_TEXT}</p></div>' * 12}</div></div>""",
    "nameless": f"""<div><ul>{LINKS}</ul></div><div><div><h1>{TITLE}</h1>{BODY}</div>
        <div><h3>See also</h3><ul>{LINKS}</ul></div></div><div>{generate_text(8, 9)} <a>Imprint</a></div>""",
    "nameless with comments": f"""<div class="x1"><ul>{LINKS}</ul></div>
        <div class="x2"><div class="x3"><h1>{TITLE}</h1>{BODY}</div>
        <div class="x4"><h3>Your say</h3>{f'<div><a>Ann</a><p>{COMMENT_TEXT}</p></div>' * 4}</div></div>""",
    "table": f"""<table><tr><td><ul>{LINKS}</ul><td><h1>{TITLE}</h1>{BODY}<tr><td><a>Home</a> | <a>Help</a></table>""",
    "one form": f"""<form id="all"><nav>{LINKS}</nav><div id="content"><h1>{TITLE}</h1>{BODY}</div><footer>{COMMENT_TEXT}""",
    "bare": f"<h1>{TITLE}</h1>{BODY}",
}


def extract_text_runs(html):
    return [node.text for node in parse(html) if node.text]


@pytest.fixture(scope="module")
def extractor(spark, data_dir):
    return MainTextExtractor.fit(spark.read.parquet(f"{data_dir}/pages.parquet"))


@pytest.fixture(scope="module")
def extracted(spark, extractor):
    pages_df = create_documents_df(spark, PAGES.items(), "url string, html string")
    return dict(extractor.extract(pages_df).select("url", "text").collect())


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_article_from_unseen_layout(extracted, layout):
    assert extracted[layout].split("\n\n") == ARTICLE


def test_decodes_entities_and_skips_hidden_content():
    html = """<title>No</title><script>if (a<b) write("</p>no")</script><p>A &amp; B&nbsp;&#x43;<!-- no -->,
        <b>bo</b>ld<br>next<span hidden>no</span></i> <p>Two<div style="display: none"><p>no</div>three &lt;p&gt;"""
    assert extract_text_runs(html) == ["A & B C, bold next", "Two", "three <p>"]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_arbitrary_markup_parses_to_tree_with_finite_features(fragments):
    nodes = parse("".join(fragments))
    assert all(node.parent < i for i, node in enumerate(nodes) if i)
    assert np.isfinite(node_features(Forest([nodes]))).all()


def test_decode_finds_highest_scoring_rooted_subtree():
    rng = np.random.default_rng(9)
    for _ in range(30):
        parents = [0, *(rng.integers(i) for i in range(1, 9))]
        log_odds = rng.normal(size=9)
        masks = (np.array([True, *flags]) for flags in product([False, True], repeat=8))
        best_mask = max(
            (mask for mask in masks if (mask <= mask[parents]).all()),
            key=lambda mask: log_odds[mask].sum(),
        )
        assert (
            decode(Forest([[Node("div", parent) for parent in parents]]), log_odds)
            == best_mask
        ).all()


def test_handles_null_empty_nested_long_and_duplicate_pages(spark, extractor):
    paragraphs = [generate_text(i, 30) for i in range(3000)]
    long_page = f"<nav>{LINKS}</nav><article><h1>{TITLE}</h1><p>{'<p>'.join(paragraphs)}</article>"
    pages = [None, "", "<script>", long_page, long_page, "<div>" * 3000 + PAGES["bare"]]
    rows = [(None, page, 1) for page in pages]
    result_df = extractor.extract(
        create_documents_df(spark, rows, "url string, html string, text int")
    )
    texts = [row.text for row in result_df.collect()]
    assert texts == [
        "",
        "",
        "",
        *["\n\n".join([TITLE, *paragraphs])] * 2,
        "\n\n".join(ARTICLE),
    ]
    assert "Exchange" not in get_physical_plan(result_df)
    assert_extra_columns_preserved(result_df)


def test_handles_empty_input(spark):
    pages_df = create_documents_df(spark, [], "html string")
    assert MainTextExtractor.fit(pages_df).extract(pages_df).collect() == []
