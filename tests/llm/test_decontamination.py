"""Benchmark passages against a direct comparison of every window."""

import hashlib
import random
import re

from lakeshore.llm import decontamination as d


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(text, items, size=10):
    have, hit, found = words(text), set(), set()
    for item, body in items:
        want = words(body)
        n = min(size, len(want))
        for s in range(len(want) - n + 1) if n else ():
            for i in range(len(have) - n + 1):
                if have[i : i + n] == want[s : s + n]:
                    hit.update(range(i, i + n))
                    found.add(str(item))
    return len(have), len(hit), sorted(found)


def made_up_rows():
    """Random texts over few words, so that partial and overlapping matches are common."""
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice(["a", "B", "cé", "d,e", "9"]) for _ in range(n))
    items = [(i, text(rng.choice([1, 2, 5, 9, 10, 11, 14]))) for i in range(3, 14)] + [(1, None), (2, "?!"), (14, "zz yy")]
    docs = [(i, text(rng.randrange(0, 120))) for i in range(60)]
    docs += [(60, None), (61, ""), (62, "ZZ--yy " * 3000), (63, items[0][1]), (63, items[0][1]), (None, items[5][1])]
    return docs, items


def test_matches_direct_comparison(spark):
    docs, items = made_up_rows()
    table = spark.createDataFrame([(*r, 1) for r in docs], "doc_id long, text string, passages int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = sorted(
        (r.doc_id or -1, r.n_words, sum(p.end - p.start for p in r.passages), r["items"])
        for r in d.find_benchmark_passages(table, bench).collect()
    )
    assert got == sorted((i or -1, *expected(t, items)) for i, t in docs)


def test_large_benchmarks_take_several_passes(spark, monkeypatch):
    docs, items = made_up_rows()
    table = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    key = lambda r: (r.doc_id or -1, r.n_words, [tuple(p) for p in r.passages], r["items"])
    once = sorted(map(key, d.find_benchmark_passages(table, bench).collect()))
    kept = d.drop_contaminated(table, bench).count()
    monkeypatch.setattr(d, "TABLE_BYTES", 60)
    assert sorted(map(key, d.find_benchmark_passages(table, bench).collect())) == once
    assert d.drop_contaminated(table, bench).count() == kept == sum(not r[2] for r in once)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    assert d.find_benchmark_passages(docs, bench).first().passages == []
    assert d.find_benchmark_passages(docs.limit(0), bench).count() == 0
    assert d.drop_contaminated(docs, bench).count() == 1


def test_document_report(spark, sf_tiny):
    rows = d.document_contamination(spark, sf_tiny).collect()
    docs = spark.read.parquet(f"{sf_tiny}/documents.parquet").collect()
    items = [tuple(r) for r in spark.read.parquet(f"{sf_tiny}/benchmark.parquet").select("item_id", "text").collect()]
    grams = {}
    for item, body in items:
        w = words(body)
        for s in range(max(1, len(w) - 9)):
            grams.setdefault(tuple(w[s : s + 10]), set()).add(str(item))
    want = {}
    for doc in docs:
        w = words(doc.text)
        found, hit = set(), set()
        for i in range(len(w)):
            for n in {len(g) for g in grams}:
                if ids := grams.get(tuple(w[i : i + n])):
                    found |= ids
                    hit.update(range(i, i + n))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        want[doc.doc_id] = (len(w), len(hit), len(found), digest, bool(hit))
    assert {r.doc_id: tuple(r)[1:] for r in rows} == want
    assert any(r.contaminated for r in rows) and not all(r.contaminated for r in rows)
