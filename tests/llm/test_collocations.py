"""Phrase counts and scores against plain counting in Python."""

import random
import re
from collections import Counter

import pytest

from lakeshore.llm import collocations as c


def pieces(text):
    lower = "".join(ch.lower() if "A" <= ch <= "Z" else ch for ch in text or "")
    return [re.findall(r"[^ \t]+", piece) for piece in re.split(r"[.,;:!?\n-\r]", lower)]


def count_all(rows):
    counts = Counter()
    for _, text, lang in rows:
        for words in pieces(text):
            counts[lang or "und", ()] += len(words)
            for k in range(1, 6):
                for i in range(len(words) - k + 1):
                    counts[lang or "und", tuple(words[i : i + k])] += 1
    return counts


def ranked(counts, least, top):
    frequent = {(lang, p): a for (lang, p), a in counts.items() if a >= least and len(p) > 1}
    out = []
    for (lang, p), a in frequent.items():
        inside = any(
            o == lang and len(q) > len(p) and f >= a and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            for (o, q), f in frequent.items()
        )
        if not inside:
            n = counts[lang, ()]
            cuts = [(1000 * a * n // (counts[lang, p[:k]] * counts[lang, p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            out.append((lang, score, a, " ".join(p), counts[lang, p[:k]], counts[lang, p[k:]], n))
    out.sort(key=lambda r: (r[0], -r[1], -r[2], r[3].encode()))
    places = Counter()
    for lang, score, a, phrase, l, r, n in out:
        places[lang] += 1
        if places[lang] <= top:
            yield lang, places[lang], phrase, a, l, r, n, score


def corpus(seed):
    rng = random.Random(seed)
    words = ["The", "the", "of", "café", "x", "日本", "\xa0", "a-b", "New", "York", "It's"]
    weights = [9, 9, 7, 3, 3, 2, 1, 2, 4, 4, 1]
    gaps = [" "] * 12 + ["  ", "\t", ", ", ".", "\n", " ;", "\x0b", "\r\n"]
    rows = []
    for i in range(150):
        text = "".join(w + rng.choice(gaps) for w in rng.choices(words, weights, k=rng.choice([0, 1, 5, 40])))
        rows.append((i, text.rstrip() if i % 2 else " " + text, rng.choice(["en", "en", "fr", None])))
    rows += [(1, None, "en"), (None, "new york of", None), (2, "", "fr")] + [(3, "one day in New York", "en")] * 12
    return rows + [(4, "the end of the very long line " * 3000, "en")]


@pytest.mark.parametrize("bits", [64, 7])
def test_collocations_equal_plain_counts(spark, monkeypatch, bits):
    """With fingerprints of seven bits nearly all of them are shared by several phrases."""
    monkeypatch.setattr(c, "FINGERPRINT_BITS", bits)
    monkeypatch.setattr(c, "BLOCK_BYTES", 50)
    monkeypatch.setattr(c, "SLICE_BYTES", 2000)
    monkeypatch.setattr(c, "HELD", 1000)
    rows = corpus(bits)
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, lang string, n long").repartition(3)
    phrases = c.frequent_phrases(docs, min_count=6)
    counts = count_all(rows)
    got = {(r.lang, r.phrase): r.n for r in phrases.collect()}
    assert got == {(lang, " ".join(p)): n for (lang, p), n in counts.items() if n >= (6 if p else 1)}
    found = [tuple(r) for r in c.collocations(phrases, top=40).orderBy("lang", "rank").collect()]
    assert found == list(ranked(counts, 6, 40))


def test_products_beyond_64_bits(spark):
    n = 3_000_000_000_000
    rows = [("en", "", 0, n), ("en", "a", 1, n // 7), ("en", "b", 1, n // 11), ("en", "a b", 2, n // 13)]
    (row,) = c.collocations(spark.createDataFrame(rows, "lang string, phrase string, words int, n long")).collect()
    assert row.score == 1000 * (n // 13) * n // ((n // 7) * (n // 11))


def test_no_words(spark):
    docs = spark.createDataFrame([(1, None, "en"), (2, " .", None)], "doc_id long, text string, lang string")
    assert c.collocations(c.frequent_phrases(docs)).count() == 0
    assert c.collocations(c.frequent_phrases(docs.limit(0))).count() == 0
