"""Main text of web pages: the article without menus, adverts, forms, comments and other extras.

A page is read as a sequence of words and tags. Words score positive and tags negative,
and a linear scan finds the stretch with the highest score: the article, which has much
text between few tags. What a word in a link or a tag of some kind weighs is learned from
pages that mark their article themselves, by an ``article`` or ``main`` element, without
looking at that mark. A bounded share of them is enough for so few weights.

The stretch is then cut to whole elements. If a marked article holds most of it, that
element is the article. Otherwise it takes in the paragraphs, headings and lists beside it
up to the next container. Elements whose names or classes say that they are no article
text, such as ``nav``, ``aside`` or ``comments``, score nothing and are left out wherever
they stand.

White space in a block becomes one space; blocks are joined by an empty line. A null or
empty page, or one without words, has an empty text. Pages may lack end tags, be cut off
anywhere, and be of any length; every row counts for itself, so repeated rows get equal texts.
"""

import html
import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.common import read_spread, text_function

# About so many pages that mark their article teach the weights.
TRAIN_PAGES = 5_000
MARKED = r"(?i)<(article|main)[\s>]"

# What a word or tag is to the scan, and the weights that learning starts from.
WORD, LINK_WORD, CONTAINER, BLOCK, ITEM, LINK, INLINE = range(7)
START = np.array([1.0, 0.5, -4.0, -0.5, -1.5, -1.0, -0.1])
# A tag never weighs more than a few words, so that one list can't split an article.
LEAST, MOST = np.array([[1, 0.1, -8, -8, -8, -8, -8], [1, 1, -0.1, -0.1, -0.1, -0.1, -0.01]])

# By how much words outside the article count more while learning.
MARGIN = 0.5

# Elements by their part in the layout; all others stand within a line.
CONTAINERS = set("html body div section article main header footer nav aside form fieldset dialog table tbody thead tfoot details center".split())
BLOCKS = set("p h1 h2 h3 h4 h5 h6 hgroup blockquote pre figure figcaption address hr summary".split())
ITEMS = set("ul ol dl li dt dd tr menu legend caption".split())
CELLS = set("td th br".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# An element of the first kind ends where another begins, if none of the second kind lies between them.
ENDS_ITSELF = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr", "table"), "td": ("td th", "tr"), "th": ("td th", "tr")}

# Elements, and words in classes, ids and roles, that tell what is no part of an article.
EXTRA_ELEMENTS = set("nav aside footer form dialog menu button select label".split())
EXTRA_WORDS = set(
    "ad ads adv advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner cookie cookies consent gdpr "
    "notice notices notification popup modal overlay newsletter subscribe subscription signup login search nav navbar navigation menu "
    "breadcrumb breadcrumbs masthead topbar footer sidebar widget comment comments respond disqus replies share sharing social related "
    "recommended recommendations pagination pager toolbar contentinfo complementary".split()
)
SITE_HEADER = re.compile(r"(site|page|main|global|top)?[-_]?header|banner", re.I)
# A class such as with-sidebar or comments-open describes the page and not the element.
STATE = re.compile(r"(has|with|no|without|is|hide)[-_]|[-_](open|closed|enabled|disabled|on|off)$", re.I)

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|object|textarea|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*+)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.I | re.S,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def is_extra(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is no part of an article by its name, or by its classes, id and role."""
    if name in EXTRA_ELEMENTS or name == "header" and not in_article:
        return True
    if name in ("html", "body", "main") or "=" not in attributes:
        return False
    for values in NAMES.findall(attributes):
        for value in "".join(values).split():
            if not STATE.search(value) and any(part.lower() in EXTRA_WORDS for part in PARTS.findall(value)):
                return True
            if not in_article and SITE_HEADER.fullmatch(value):
                return True
    return False


class Page:
    """A page's words and tags in order: what each is, how often it counts, the text it stands for, and if it is extra."""

    def __init__(self, source: str):
        self.kinds, self.counts, self.texts, self.extra = [], [], [], []
        self.articles: list[tuple[int, int]] = []
        open_names: list[str] = []
        # How many elements were open when the extra part began, if inside one; open articles and where they began.
        self.outside, self.began = None, []
        at = 0
        for token in TOKEN.finditer(source):
            if token.start() > at:
                self._add_text(source[at : token.start()], "a" in open_names[-4:])
            at = token.end()
            if token[3]:
                self._tag(token[3].lower(), bool(token[2]), token[4], open_names)
        if at < len(source):
            self._add_text(source[at:], "a" in open_names[-4:])
        self._close(0, open_names)

    def _add(self, kind: int, count: int, text: str) -> None:
        self.kinds.append(kind)
        self.counts.append(count)
        self.texts.append(text)
        self.extra.append(self.outside is not None)

    def _add_text(self, text: str, linked: bool) -> None:
        text = html.unescape(text)
        self._add(LINK_WORD if linked else WORD, len(text.split()), text)

    def _tag(self, name: str, closing: bool, attributes: str, open_names: list[str]) -> None:
        if closing:
            if name in open_names:
                self._close(len(open_names) - 1 - open_names[::-1].index(name), open_names)
        else:
            self._end_earlier(name, open_names)
            if name not in VOID:
                if self.outside is None and is_extra(name, attributes, bool(self.began)):
                    self.outside = len(open_names)
                if name in ("article", "main") and self.outside is None:
                    self.began.append((len(open_names), len(self.kinds)))
                open_names.append(name)
        if name in CONTAINERS:
            self._add(CONTAINER, 1, "")
        elif name in BLOCKS or name in ITEMS:
            self._add(BLOCK if name in BLOCKS else ITEM, 1, "")
        else:
            self._add(LINK if name == "a" else INLINE, 1, " " if name in CELLS else "")

    def _end_earlier(self, name: str, open_names: list[str]) -> None:
        """Close the paragraph, list item or cell that ends because ``name`` begins."""
        ended, kept = ENDS_ITSELF.get(name, ("p", ""))
        if name in CONTAINERS or name in BLOCKS or name in ITEMS or name in ENDS_ITSELF:
            for depth in range(len(open_names) - 1, -1, -1):
                if open_names[depth] in ended.split():
                    return self._close(depth, open_names)
                if open_names[depth] in kept.split() or (not kept and open_names[depth] in CONTAINERS):
                    return None
        return None

    def _close(self, depth: int, open_names: list[str]) -> None:
        del open_names[depth:]
        if self.outside is not None and self.outside >= depth:
            self.outside = None
        while self.began and self.began[-1][0] >= depth:
            self.articles.append((self.began.pop()[1], len(self.kinds)))


def best_stretch(scores: np.ndarray) -> tuple[int, int]:
    """Start and end of the stretch with the highest sum; empty if no score is positive."""
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    gains = sums - np.minimum.accumulate(sums)
    end = int(np.argmax(gains))
    return int(np.argmin(sums[: end + 1])), end


def features(page: Page, start: int, end: int) -> np.ndarray:
    return np.bincount(page.kinds[start:end], page.counts[start:end], len(START))


def learn(pages, weights: np.ndarray = START, passes: int = 3) -> tuple[np.ndarray, int]:
    """Weights under which the best stretch of each page is its marked article, as far as possible.

    Whenever another stretch wins, what it has more of loses weight and what the article has
    more of gains. Words outside the article count a little more meanwhile, so that it wins
    clearly. The mean over all steps is returned, with the number of pages.
    """
    own, total, steps, known = weights.copy(), np.zeros(len(weights)), 0, []
    for source in pages:
        page = Page(source)
        if page.articles:
            known.append((page, max(page.articles, key=lambda span: features(page, *span)[WORD])))
    for _ in range(passes):
        for page, span in known:
            scores = np.multiply(own[page.kinds], page.counts)
            scores[: span[0]] += MARGIN * np.maximum(scores[: span[0]], 0)
            scores[span[1] :] += MARGIN * np.maximum(scores[span[1] :], 0)
            found = best_stretch(scores)
            missed = features(page, *span) - features(page, *found)
            if missed.any():
                own = own + 0.1 * missed / np.abs(missed).sum()
                own = np.clip(own / max(own[WORD], 0.5), LEAST, MOST)
            total, steps = total + own, steps + 1
    return (total / steps if steps else weights), len(known)


def main_text(source: str | None, weights: np.ndarray = START) -> str:
    """The main text of one page."""
    page = Page(source or "")
    kinds, extra = np.array(page.kinds, int), np.array(page.extra, bool)
    scores = np.where(extra, 0.0, weights[kinds] * page.counts)
    start, end = best_stretch(scores)
    if start == end:
        return ""
    words = np.where(extra | (kinds > LINK_WORD), 0, page.counts)
    within = [(words[max(start, a) : min(end, b)].sum(), a - b, a, b) for a, b in page.articles if a < end and b > start]
    if within and 2 * max(within)[0] > words[start:end].sum():
        start, end = max(within)[2:]
    else:
        # Containers of extra parts don't end the article.
        walls = (kinds == CONTAINER) & ~extra
        before, after = np.flatnonzero(walls[:start]), np.flatnonzero(walls[end:])
        start = int(before[-1]) + 1 if len(before) else 0
        end = end + int(after[0]) if len(after) else len(kinds)
    blocks = [[]]
    for kind, text, left_out in zip(page.kinds[start:end], page.texts[start:end], page.extra[start:end]):
        if kind in (CONTAINER, BLOCK, ITEM):
            blocks.append([])
        elif kind > LINK_WORD or not left_out:
            blocks[-1].append(text)
    return "\n\n".join(filter(None, (" ".join("".join(block).split()) for block in blocks)))


def train_weights(pages: DataFrame, body: str = "html", limit: int = TRAIN_PAGES) -> np.ndarray:
    """Weights learned from about ``limit`` of the ``pages`` that mark their article, or from all if they are fewer."""
    marked = pages.select(F.col(body).alias("body")).where(F.col("body").rlike(MARKED))
    share = min(1.0, limit / max(marked.count(), 1))

    def lesson(frames):
        found, n = learn(source for frame in frames for source in frame["body"])
        yield pd.DataFrame({"kind": np.arange(len(found)), "total": found * n, "n": float(n)})

    sample = marked.where(F.pmod(F.xxhash64("body"), F.lit(1_000_000)) < share * 1_000_000)
    sums = sample.mapInPandas(lesson, "kind long, total double, n double").groupBy("kind").agg(F.sum("total"), F.sum("n"))
    weights = START.copy()
    for kind, total, n in sums.collect():
        weights[kind] = total / n if n else weights[kind]
    return weights


def main_text_function(weights: np.ndarray):
    """A column function from pages to structs with their ``text``."""
    return text_function("text string", lambda: lambda source: (main_text(source, weights),))


def extract_main_text(pages: DataFrame, body: str = "html") -> Column:
    """A column with the main text of each of the ``pages``."""
    return main_text_function(train_weights(pages, body))(pages[body])["text"]


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of all pages, with its length in characters."""
    pages = read_spread(spark, base_dir, "pages")
    texts = pages.select("page_id", "url", extract_main_text(pages).alias("text"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
