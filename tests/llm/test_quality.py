"""Importance resampling: what is drawn resembles the documents labelled good."""

import math
import random
import re
import zlib
from collections import Counter

import pytest

from lakeshore.llm import quality as q


def made_up_docs():
    rng = random.Random(4)
    good, junk = ["river", "stone", "walks", "under", "light"], ["BUY", "!!", "now", "$$", "click"]
    return [(i, " ".join(rng.choices(junk if i % 3 == 0 else good, k=rng.randrange(20, 200)))) for i in range(300)]


def test_draws_documents_like_the_good_ones(spark):
    docs = spark.createDataFrame([(*d, 1) for d in made_up_docs()], "doc_id long, text string, log_weight int")
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(100)], "doc_id long, quality int, text int")
    drawn = q.resample(q.importance(docs, labels), 2 / 3).collect()
    assert len(drawn) == 200 and all(r.doc_id % 3 for r in drawn)
    assert sorted(r.place for r in drawn) == list(range(1, 201))


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (None, ""), (2, "word " * 100_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(2, None), (None, 1)], "doc_id long, quality int")
    weighed = q.importance(docs, labels)
    assert [r.log_weight for r in weighed.collect()] == [0.0] * 4
    assert q.resample(weighed, 1.0).count() == 4
    assert q.resample(q.importance(docs.limit(0), labels), 0.5).count() == 0


def test_noise_is_gumbel(spark):
    """Drawn by weight: a document e times as important is drawn first e times as often."""
    rows = spark.range(40_000).selectExpr("id as doc_id", "id as body_hash", "cast(id % 2 as double) as log_weight")
    first = q.resample(rows, 0.02).groupBy().agg({"log_weight": "avg"}).first()[0]
    assert first == pytest.approx(2.718 / 3.718, abs=0.06)


def test_selection_from_documents(spark, sf_small):
    labels = spark.read.parquet(f"{sf_small}/labels.parquet")
    drawn = q.quality_selection(spark, sf_small).select("doc_id")
    share = {r.quality: r.share for r in labels.join(drawn.selectExpr("doc_id", "1 as hit"), "doc_id", "left").groupBy("quality").agg(
        {"hit": "count", "doc_id": "count"}).selectExpr("quality", "`count(hit)` / `count(doc_id)` as share").collect()}
    assert share[1] > 0.95 and share[0] < 0.2


def test_importance_matches_plain_counts(spark):
    docs = made_up_docs()[:60] + [(60, "A river, née 42!"), (61, "")]
    labels = [(i, int(i % 3 > 0)) for i in range(30)]

    def grams(text):
        codes = [zlib.crc32(t.encode()) for t in re.findall(r"\w+|[^\w\s]+", text)]
        pairs = [(a * 0x9E3779B1 + b) % 2**64 for a, b in zip(codes, codes[1:])]
        return [c % q.BUCKETS for c in codes] + [(p ^ p >> 29) % q.BUCKETS for p in pairs]

    good = {i for i, quality in labels if quality}
    raw = Counter(g for _, text in docs for g in grams(text))
    target = Counter(g for i, text in docs if i in good for g in grams(text))
    n_raw, n_target, smooth = sum(raw.values()) + q.BUCKETS, sum(target.values()), q.SMOOTHING * q.BUCKETS
    prior = [(raw[b] + 1) / n_raw for b in range(q.BUCKETS)]
    wanted = [(target[b] + smooth * prior[b]) / (n_target + smooth) for b in range(q.BUCKETS)]
    ratio = [math.log(w / p) for w, p in zip(wanted, prior)]
    typical = sum(w * r for w, r in zip(wanted, ratio))

    def weight(text):
        found = grams(text)
        mean = (sum(ratio[g] for g in found) + q.PRIOR_GRAMS * typical) / (len(found) + q.PRIOR_GRAMS)
        return mean * q.SCALE_GRAMS if found else 0.0

    weighed = q.importance(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int")
    )
    assert {r.doc_id: r.log_weight for r in weighed.collect()} == pytest.approx({i: weight(text) for i, text in docs})
