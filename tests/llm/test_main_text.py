"""Main texts of made-up pages, with and without a marked article."""

import random

import numpy as np
import pytest

from lakeshore.llm import main_text as m

LONG = "This paragraph tells a good part of the story in a dozen plain words."
EXTRAS = """<header class="site-header"><h1>The Daily Page</h1></header><nav><ul><li><a href="/a">News</a><li><a href="/b">Sport</a></ul></nav>
<div class="cookie-notice"><p>We use cookies to make this page better for all of our readers.</p></div>"""
TAIL = """<section id="comments"><h2>Comments</h2><article class="comment"><p>What a fine article, I have read it twice and then once more today!</p></article>
<form action="/c"><label>Name</label><textarea>Write here</textarea></form></section><aside><p>Read these ten other stories that have little to do with it.</p></aside>
<footer>&copy; 2024 The Daily Page</footer></body></html>"""
BODY = f"""<h1>A <i>Title</i> &amp; more</h1><p>{LONG}</p><p>Short.<br>Line two&nbsp;ends</p>
<div class="ad-slot">Buy one, get one free, only today and only here!</div><ul><li>first<li>second <a href="x?a>b">thing</a></ul><p>1 < 2 &gt; 0 caf&eacute;</p><p>{LONG}</p><p>End"""
TEXT = "\n\n".join(["A Title & more", LONG, "Short. Line two ends", "first", "second thing", "1 < 2 > 0 café", LONG, "End"])


@pytest.mark.parametrize("opening, closing", [("<article>", "</article>"), ('<main class="post">', "</main>"), ('<div class="post with-sidebar">', "</div>"), ("", "")])
def test_extras_are_left_out(opening, closing):
    page = f'<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body class="has-sidebar">{EXTRAS}{opening}{BODY}{closing}{TAIL}'
    assert m.main_text(page) == TEXT


def test_broken_pages():
    assert m.main_text(None) == m.main_text("") == m.main_text("<p></p><!-- only") == m.main_text("<script>var a = '<p>no</p>'") == ""
    assert m.main_text("just some plain text\nof two lines") == "just some plain text of two lines"
    assert m.main_text("<article><p>It is cut off in a ta<a hre") == "It is cut off in a ta"
    assert m.main_text('<article><p class="x>y">a quote" and</p></b><p>' + "more " * 200_000) == 'a quote" and\n\n' + "more " * 199_999 + "more"
    assert m.main_text("<article><header><h1>Own header</h1></header><p>stays here.</p><footer>Tags</footer></article>") == "Own header\n\nstays here."


def test_best_stretch_equals_trying_all():
    rng = np.random.default_rng(3)
    for _ in range(200):
        scores = rng.integers(-4, 5, rng.integers(0, 12)).astype(float)
        sums = [scores[a:b].sum() for a in range(len(scores) + 1) for b in range(a, len(scores) + 1)]
        start, end = m.best_stretch(scores)
        assert scores[start:end].sum() == max(sums)


def unnamed_page(rng, mark):
    """A page whose extras can only be told from its article by how much text stands between their tags."""
    words = lambda n: " ".join(rng.choices(["lorem", "ipsum", "dolor", "sit"], k=n))
    links = "".join(f"<li><a href='/{i}'>{words(rng.randrange(1, 4))}</a></li>" for i in range(rng.randrange(3, 12)))
    paragraphs = [words(rng.randrange(1, 60)) for _ in range(rng.randrange(4, 12))] + [words(40)]
    text = "".join(f"<p>{p}</p>" for p in paragraphs)
    page = f"<body><div><ul>{links}</ul></div><div>{words(rng.randrange(2, 9))}</div><{mark}>{text}</{mark}><div>{words(5)}</div></body>"
    return page, "\n\n".join(paragraphs)


def test_learned_weights_find_unmarked_articles(spark):
    rng = random.Random(1)
    marked = [(unnamed_page(rng, "article")[0],) for _ in range(200)]
    weights = m.train_weights(spark.createDataFrame(marked + [(None,), ("<main",)], "html string"))
    assert weights[m.WORD] == 1 and (weights[m.CONTAINER :] < 0).all()
    unmarked = [unnamed_page(rng, "div") for _ in range(200)]
    untrained = np.where(np.arange(len(weights)) < m.CONTAINER, 1.0, -0.1)
    right = [sum(m.main_text(page, w) == text for page, text in unmarked) for w in (weights, untrained)]
    assert right[0] >= 195 and right[1] < 100


def test_pages_table(spark):
    rows = [(1, None, 0), (2, "<article><p>Some words</p></article>", 0), (2, "<article><p>Some words</p></article>", 0), (None, "", 1)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text int")
    got = pages.select("page_id", m.extract_main_text(pages).alias("found")).collect()
    assert sorted((r.page_id or 0, r.found) for r in got) == [(0, ""), (1, ""), (2, "Some words"), (2, "Some words")]
    none = pages.limit(0)
    assert none.select(m.extract_main_text(none)).count() == 0
