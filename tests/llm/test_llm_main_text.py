"""Main-text extraction: exact marginals, held-out accuracy and odd pages."""

import html
import itertools
import os
import random
import re

import numpy as np
import pytest

from crowdpulse.llm.labelled_pages import labelled_pages
from crowdpulse.llm.main_text import Model, Page, extract_main_text, marginals
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def model():
    return Model().fit(labelled_pages())


def test_messages_give_the_marginals_of_all_assignments():
    rng = random.Random(1)
    parent = [-1, 0, 0, 1, 1, 2, 5]
    odds = [rng.uniform(0.1, 5) for _ in parent]
    pair = np.array([[1.5, 0.2], [0.7, 3.0]])
    total, content, counts = 0.0, np.zeros(len(parent)), np.zeros((2, 2))
    for states in itertools.product((0, 1), repeat=len(parent)):
        weight = np.prod([o if s else 1 for o, s in zip(odds, states, strict=True)])
        for child, above in list(enumerate(parent))[1:]:
            weight *= pair[states[above], states[child]]
        total += weight
        content += weight * np.array(states)
        for child, above in list(enumerate(parent))[1:]:
            counts[states[above], states[child]] += weight
    found, expected = marginals(parent, odds, pair)
    assert np.allclose(found, content / total)
    assert np.allclose(expected, counts / total)


def test_held_out_layouts(model):
    right = total = 0
    for page in (Page(html, labelled=True) for html in labelled_pages(200, seed=77)):
        content, _ = model.content(page)
        for element, _, _ in page.blocks:
            total += 1
            right += (content[element] > 0.5) == page.label[element]
    assert right >= 0.98 * total


def test_stored_pages_give_their_article(spark, model):
    """On these pages the text inside the article element is the main text."""
    pages = spark.read.parquet(os.path.join(data_dir("sf0.01"), "pages.parquet"))
    found = {r["page_id"]: r["text"] for r in extract_main_text(pages, model).collect()}
    for row in pages.collect():
        article = re.search("<article>(.*)</article>", row["html"], re.S)[1]
        blocks = [" ".join(html.unescape(re.sub("<[^>]*>", " ", b)).split()) for b in re.split("</?(?:h1|p)>", article)]
        assert found[row["page_id"]] == "\n\n".join(filter(None, blocks))


def test_markup_inside_blocks(model):
    page = (
        "<body><script>if (a < b) '</p>'</script><div class=ad>Buy now, buy this.</div><article><h1>A &lt;b&gt; &eacute;</h1>"
        "<p>One\n <b>bold</b>er&nbsp;word &amp;amp; more text in this sentence.<br>Next line.<p>Second <a href=x>link</a> paragraph that goes on."
        "<!-- not this --><form><p>Name <input></p></form></article><footer>&copy; us</footer>"
    )
    assert model.extract(page).split("\n\n") == [
        "A <b> é", "One bolder word &amp; more text in this sentence. Next line.", "Second link paragraph that goes on.",
    ]


@pytest.mark.parametrize("head", [
    "<head><title>x</title><body>", "<head><meta charset=utf-8><title>x</title><style>p {}</style>", "<head><noscript><link href=x><body>",
    "<head><title>x</title><noscript>Turn scripts on.</noscript></head><body>", "<head><object></head><body>", "<title>x</title>",
])
def test_the_head_ends_where_the_body_starts(model, head):
    article = "<article><h1>Title</h1><p>A paragraph of the article, with a full stop.</p></article>"
    assert model.extract(f"<!doctype html><html>{head}{article}</html>") == "Title\n\nA paragraph of the article, with a full stop."


FIRST, SECOND = "The first paragraph of the article is here.", "The second paragraph goes on, and then it ends."


@pytest.mark.parametrize("odd", ["button", "video", "select", "svg"])
def test_unclosed_elements_end_with_their_parent(model, odd):
    page = f"<article><h1>Title</h1><div><{odd}><b>lost</b><div>lost</div></div><p>{FIRST}</p><p>{SECOND}</p></article>"
    assert model.extract(page) == f"Title\n\n{FIRST}\n\n{SECOND}"
    closed = page.replace("<b>lost", f"<{odd}>x</{odd}><b>lost").replace("lost</div>", f"lost</div></{odd}>")
    assert model.extract(closed) == f"Title\n\n{FIRST}\n\n{SECOND}"


@pytest.mark.parametrize("value", ["", "yes", "1", "0", "{}"])
def test_pages_may_use_the_label_attribute(model, value):
    assert model.extract(f"<article data-main='{value}'><p>{FIRST}</p><p>{SECOND}</p></article>") == f"{FIRST}\n\n{SECOND}"


def test_captions_formulas_and_plain_divisions(model):
    page = f"<article><h1>Title</h1><p>{FIRST}</p><figure><img src=x><figcaption>What it shows.</figcaption></figure><p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds, as was said.</p></article>"
    assert model.extract(page) == f"Title\n\n{FIRST}\n\nWhat it shows.\n\nSo x=2 holds, as was said."
    text = " ".join([FIRST, SECOND] * 3)
    assert model.extract(f"<body><div><a href=/>Home</a></div><div><div>{text}</div><div>{text}</div></div></body>") == f"{text}\n\n{text}"


def test_odd_pages(spark, model):
    long_page = "<article>" + "<p>A paragraph of the article, with a full stop.</p>" * 20_000 + "</article>"
    deep = "<div>" * 3000 + "text" + "</div>" * 3000
    rows = [(1, None), (2, ""), (3, "plain < text"), (4, "<nav><a href=x>Menu</a></nav>"), (5, long_page), (6, deep), (7, "</p></div><"), (7, "</p></div><")]
    pages = spark.createDataFrame([(*r, "old", 1) for r in rows], "page_id bigint, html string, text string, content int")
    out = extract_main_text(pages, model)
    assert out.columns == ["page_id", "content", "text"]
    found = {r["page_id"]: r["text"] for r in out.collect()}
    assert found[1] == found[2] == found[4] == found[7] == ""
    assert found[5].count("\n\n") == 19_999
    assert out.count() == 8 and extract_main_text(pages.where("false"), model).count() == 0
