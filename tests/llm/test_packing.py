"""Packed sequences hold every token of every document once."""

import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from lakeshore.llm import packing as p


@pytest.mark.parametrize("shard_tokens", [3_000_000, 3_000])
def test_round_trip(spark, monkeypatch, shard_tokens):
    monkeypatch.setattr(p, "SHARD_TOKENS", shard_tokens)
    rng = random.Random(9)
    texts = [" ".join(rng.choices(["River", "stone's", "42", "é́t", "a,b!", "\n", "\x1c", "日本"], k=rng.randrange(90))) for _ in range(200)]
    texts += [None, "", "word " * 9_000, "<|endoftext|> is text here", " \t"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, deal int")
    model = Tokenizer.from_file(p.tokenizer_file())
    want = {i: [*model.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    got, filled = {}, {}
    for r in sorted(p.pack_documents(docs, sequence_tokens=512).collect(), key=lambda r: (r.sequence_id, r.offset)):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.length == len(ids) and r.doc_tokens == len(want[r.doc_id]) and r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
        got.setdefault(r.doc_id, {})[r.start] = ids
    assert {i: sum((parts[s] for s in sorted(parts)), []) for i, parts in got.items()} == want
    assert max(filled.values()) == 512
    shards = {s >> 32 for s in filled}
    assert sum(n < 512 for n in filled.values()) <= len(shards)


def test_signs_that_end_a_word_are_encoded_apart(monkeypatch):
    monkeypatch.setattr(p, "KNOWN_WORDS", 12)
    with open(p.tokenizer_file(), encoding="utf-8") as file:
        encoder = p.Encoder(file.read(), 2, {})
    texts = ["river, river. River; (river) stone's. it's, dogs' ...", "e\u0301. e\u0301te\u0301, x= 4. a_b_ a.b.. '. 日本。 ²! «ça»."]
    for text in texts + [" ".join(f"word{c}ly{c}!" for c in "abcdefgh"), texts[0]]:
        want = [*encoder.model.encode(text, add_special_tokens=False).ids, 2]
        assert np.frombuffer(encoder.encode([text])[0], encoder.dtype).tolist() == want
    assert "river" in encoder.known and "river," not in encoder.known and len(encoder.known) <= 12


def test_words_are_known_in_any_case():
    with open(p.tokenizer_file(), encoding="utf-8") as file:
        encoder = p.Encoder(file.read(), 2, {})
    texts = ["River RIVER, river", "H\u0331 h\u0331 \u1e96! \u0130 \u0130s, i\u0307 \u01c5a \u00aa \u1112\u1161\u11ab \ufb01n \u03a3\u03a3. \u212aa", None, "  "]
    for text, ids in zip(texts, encoder.encode(texts)):
        want = [*encoder.model.encode(text or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(ids, encoder.dtype).tolist() == want
    assert "river" in encoder.known and not {"River", "RIVER"} & encoder.known.keys()


def test_neighbours_share_a_sequence():
    docs = [np.array([10 * (i % 4) + 1, 10 * (i % 4) + 2, 5], "<u2") for i in range(40)]
    index = p.ShardIndex(docs, np.r_[np.ones(5), 0.01, np.ones(40)].astype(np.float32), 3.0)
    topics = {}
    for doc, _, _, sequence, _ in p.fill_sequences(docs, index, 15):
        topics.setdefault(sequence, []).append(doc % 4)
    assert all(len(set(t)) == 1 for t in topics.values())


def test_short_documents_are_followed_by_all_their_neighbours(monkeypatch):
    monkeypatch.setattr(p, "NEIGHBOURS", 2)
    docs = [np.array([i % 4 + 1, 5], "<u2") for i in range(40)]
    index = p.ShardIndex(docs, np.r_[0, np.ones(4), 0].astype(np.float32), 2.0)
    topics = {}
    for doc, _, _, sequence, _ in p.fill_sequences(docs, index, 20):
        topics.setdefault(sequence, set()).add(doc % 4)
    assert all(len(t) == 1 for t in topics.values())


def test_documents_on_a_rare_subject_share_a_shard(spark, monkeypatch):
    monkeypatch.setattr(p, "SHARD_TOKENS", 3_000)
    rng = random.Random(3)
    common = "the river runs past old stone houses and green fields to a quiet sea".split()
    texts = [" ".join(rng.choices(common, k=60) + ["volcano"] * 4 * (i % 50 == 0)) for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    rows = p.pack_documents(docs, sequence_tokens=512).collect()
    assert len({r.sequence_id >> 32 for r in rows}) > 4
    assert len({r.sequence_id >> 32 for r in rows if r.doc_id % 50 == 0}) <= 2


def test_empty_table(spark):
    assert p.pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_neighbours_match_plain_bm25():
    rng = random.Random(12)
    docs = [rng.choices(range(200), weights=[1 / (i + 1) for i in range(200)], k=rng.randrange(1, 80)) for _ in range(p.NEIGHBOURS)]
    counts, mean = [Counter(doc) for doc in docs], sum(map(len, docs)) / len(docs)
    held = Counter(t for c in counts for t in c)
    rarity = [np.log(1 + (len(docs) - held[t] + 0.5) / (held[t] + 0.5)) for t in range(200)]

    def weight(doc, term):
        n = counts[doc][term]
        return rarity[term] * n * (p.K1 + 1) / (n + p.K1 * (1 - p.B + p.B * len(docs[doc]) / mean))

    index = p.ShardIndex([np.array(doc, "<u2") for doc in docs], np.array(rarity, np.float32), mean)
    index.unused[::5] = False
    for seed in range(0, len(docs), 5):
        terms = sorted(counts[seed], key=lambda t: (-weight(seed, t), t))[: p.QUERY_TERMS]
        score = {i: sum(weight(i, t) for t in terms if t in counts[i]) for i in range(len(docs)) if i % 5}
        found = index.neighbours(seed)
        assert set(found) == {i for i, s in score.items() if s > 0}
        assert [score[i] for i in found] == pytest.approx(sorted((score[i] for i in found), reverse=True), rel=1e-4)


def test_repeated_documents_are_all_packed(spark):
    docs = spark.createDataFrame([(1, "one river"), (1, "one river"), (2, "one river"), (None, None), (None, None)], "doc_id long, text string")
    rows = p.pack_documents(docs).collect()
    assert Counter(r.doc_id for r in rows) == {1: 2, 2: 1, None: 2}
    assert sorted(r.offset for r in rows)[0] == 0 and len({(r.sequence_id, r.offset) for r in rows}) == 5
