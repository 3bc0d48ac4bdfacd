"""Language-model scores: exact base scores, and gradients and probabilities that add up."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from lakeshore.llm import language_model as m
from lakeshore.llm.recurrent import GatedNetwork


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    network = GatedNetwork.start(np.array([3.0, 2, 1, 1]), 5)
    network.weights = {name: w.astype(float) for name, w in network.weights.items()}
    window = rng.integers(0, 4, (6, 3)).astype(np.int16)
    window[-1, 2] = -1
    before, state = np.array([0, 1, 2], np.int16), rng.normal(size=(3, 5))

    def loss():
        states = network._read(window, before, state)[1]
        logs = network._log_probabilities(states)[np.arange(window.size), np.maximum(window, 0).ravel()]
        return -logs[window.ravel() >= 0].mean()

    found, _ = network._gradients(window, before, state)
    for name, w in network.weights.items():
        place = tuple(rng.integers(0, n) for n in w.shape)
        kept = w[place]
        w[place] = kept + 1e-5
        up = loss()
        w[place] = kept - 1e-5
        slope = (up - loss()) / 2e-5
        w[place] = kept
        assert abs(found[name][place] - slope) < 1e-5


def test_state_is_carried_over_windows():
    network = GatedNetwork.start(np.ones(6), 8)
    rng = np.random.default_rng(1)
    texts = [np.r_[rng.integers(1, 6, n), 0].astype(np.int16) for n in (0, 3, 200, 70)]
    whole = network.score(texts, lanes=2, window=1000)
    assert np.allclose(whole, network.score(texts, lanes=3, window=7), atol=1e-3)


def test_scores_of_documents(spark):
    rng = random.Random(2)
    rows = []
    for i in range(400):  # each document keeps to one of two made-up languages
        words = ["alpha", "beta", "Gamma", "delta"] if i % 2 else ["uno", "dos", "tres", "quatro"]
        rows.append((i, " ".join(rng.choices(words, k=60)) + f" rare{i % 90}"))
    rows += [(400, None), (401, ""), (402, "alpha " * 50_000), (403, "never seen"), (404, rows[4][1]), (404, rows[4][1]), (None, "uno")]
    docs = spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id long, text string, score double")
    got = m.score_documents(docs, F.col("doc_id") % 10 != 3).collect()
    split = lambda t: (t or "").lower().split()
    learn = [split(t) for i, t in rows if i is None or i % 10 != 3]
    counts = Counter(w for words in learn for w in words)
    total, distinct, ends = sum(counts.values()) + len(learn), len(counts) + 1, len(learn)
    log = lambda c: math.log10((c + 0.1) / (total + 0.1 * (distinct + 1)))
    want = sorted((i or -1, len(split(t)) + 1, round(sum(log(counts[w]) for w in split(t)) + log(ends), 3)) for i, t in rows)
    assert sorted((r.doc_id or -1, r.n_tokens, round(r.base_score, 3)) for r in got) == want
    assert {r.train_tokens for r in got} == {total}
    held = [r for r in got if not r.learned and r.doc_id < 400]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert m.score_documents(docs.limit(0), F.lit(True)).count() == 0


def test_network_learns_from_every_training_document(spark, monkeypatch):
    taught, train = [], m.train_network

    def watched(docs, text, vocabulary):
        taught.extend(r[text] for r in docs.select(text).collect())
        return train(docs, text, vocabulary)

    monkeypatch.setattr(m, "train_network", watched)
    rows = [(i, f"word{i} common words") for i in range(40)]
    m.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 10 != 0)
    assert sorted(taught) == sorted(text for i, text in rows if i % 10)


def test_tasks_without_documents_count_nothing(spark):
    docs = spark.createDataFrame([("one two two",), (None,)], "text string").repartition(7)
    counts = {r.word: r.n for r in m.count_words(docs, "text").collect()}
    assert counts == {"one": 1, "two": 2}


def test_scores_match_a_plain_walk_through_the_text(spark, monkeypatch):
    """Every word's class by single steps of the network, and its share of the class by counting."""
    monkeypatch.setattr(m, "COMMON_WORDS", 120)
    networks = []

    def untrained(docs, text, vocabulary):
        networks.append(GatedNetwork.start(vocabulary.shares, m.HIDDEN))
        return networks[0]

    monkeypatch.setattr(m, "train_network", untrained)
    rng = random.Random(7)
    words = [f"w{i}{'abcde'[i % 5]}" for i in range(160)]
    rows = [(i, " ".join(rng.choices(words, weights=range(160, 0, -1), k=80))) for i in range(60)] + [(60, "unseen w1b"), (61, None)]
    got = m.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 50).collect()
    counts = Counter(w for i, text in rows if i < 50 for w in text.split())
    own = {w: 1 + i for i, w in enumerate(sorted(counts, key=lambda w: (-counts[w], w))[: m.OWN_CLASS])}
    others = {}
    for word in counts.keys() - own.keys():
        others.setdefault(m.ending(word.encode()), []).append(counts[word])
    weights, size = {name: w.astype(float) for name, w in networks[0].weights.items()}, m.HIDDEN

    def score(text):
        total, state, last = 0.0, np.zeros(size), 0
        for word in [*(text or "").split(), None]:
            symbol = 0 if word is None else own.get(word) or m.ending(word.encode())
            enter, again = weights["enter"][last], state @ weights["again"]
            keep, reset = (1 / (1 + np.exp(-(enter + again)[i * size : (i + 1) * size])) for i in (0, 1))
            new = np.tanh(enter[2 * size :] + reset * again[2 * size :])
            state, last = new + keep * (state - new), symbol
            logits = state @ weights["leave"] + weights["bias"]
            total += (logits[symbol] - np.log(np.exp(logits).sum())) / np.log(10)
            if word is not None and word not in own:
                alike = others.get(symbol, [])
                share = counts[word] - m.DISCOUNT if word in counts else len(alike) * m.DISCOUNT + 1
                total += np.log10(share / (sum(alike) + 1))
        return total

    for row in got:
        text = dict(rows)[row.doc_id]
        assert abs(row.score - score(text)) < 1e-2
        assert row.n_known == 1 + sum(w in counts for w in (text or "").split())
