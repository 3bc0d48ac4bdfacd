"""Toxicity scores on made-up documents that the model has not seen."""

import random

import numpy as np
import pytest

from lakeshore.llm import toxicity as t

# Mild made-up insults stand in for real ones.
INSULTS = ["blorkhead", "snivelgrub", "muckwit"]


def made_up_docs(n, seed):
    rng = random.Random(seed)
    syllables = ["an", "ter", "lo", "mi", "res", "ta", "ve", "on", "du", "ker"]
    docs = []
    for i in range(n):
        words = ["".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(60)]
        toxic = i % 4 == 0
        if toxic:
            words[rng.randrange(60)] = rng.choice(INSULTS)
        docs.append((i, " ".join(words), int(toxic)))
    return docs


def fitted(spark, docs):
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, toxic int, label string")
    return t.train_toxicity(table.select("doc_id", "text", "label"), table.select("doc_id", "toxic", "label"))


def test_held_out_accuracy_and_changed_spellings(spark):
    model = fitted(spark, made_up_docs(400, 1))
    score = t.toxicity(spark, model)
    unseen = made_up_docs(200, 2)
    odd = [(900, None, 0), (901, "", 0), (902, "lo mi " * 50_000, 0), (903, "you blorkkhead", 1), (904, "Blork-head!", 1), (905, "m u c k w i t", 1)]
    rows = spark.createDataFrame(unseen + odd, "doc_id long, text string, toxic int").select("toxic", "doc_id", score("text")["score"].alias("p"))
    wrong = [r for r in rows.collect() if (r.p >= 0.5) != bool(r.toxic)]
    assert len([r for r in wrong if r.doc_id < 900]) <= 4
    assert not [r for r in wrong if r.doc_id >= 900]


def test_a_repeated_insult_counts_more_than_one():
    rng = random.Random(4)
    clean = [t.text_words(text) for _, text, toxic in made_up_docs(400, 3) if not toxic]
    # Toxic documents hold two insults, as real ones mostly do.
    toxic = [words + rng.sample(INSULTS, 2) for words in clean[:100]]
    model = t.train_on_words(toxic, clean[100:])

    def score(text):
        return model.probability(np.array([t.worst_two(model.score_words(t.text_words(text)).tolist())]))[0]

    once, often = score("ter lo blorkhead mi"), score("blorkhead ter blorkhead lo mi blorkhead")
    assert once < often and often >= 0.5


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(None, 1), (1, None), (5, 1)], "doc_id long, toxic int")
    score = t.toxicity(spark, t.train_toxicity(docs, labels))
    assert all(r[0] < 0.01 for r in docs.select(score("text")["score"]).collect())
    assert docs.limit(0).select(score("text")).count() == 0


def test_kernel_matches_its_definition():
    words = ["banana", "bandana", "x"]

    def features(word):
        chars, out = f"\n{word}\r", {}
        for i in range(len(chars)):
            for j in range(i + 1, len(chars)):
                for k in range(j + 1, min(len(chars), i + t.MAX_SPAN + 1)):
                    key = chars[i], chars[j], chars[k]
                    out[key] = out.get(key, 0) + t.DECAY ** (k - i + 1)
        norm = sum(v * v for v in out.values()) ** 0.5
        return {key: v / norm for key, v in out.items()}

    word, _, weight = t.subsequences(words)
    for i, text in enumerate(words):
        assert sorted(weight[word == i]) == pytest.approx(sorted(features(text).values()), abs=1e-6)


def test_report_on_documents(spark, sf_small):
    rows = t.document_toxicity(spark, sf_small).join(spark.read.parquet(f"{sf_small}/labels.parquet"), "doc_id").collect()
    held = [r for r in rows if r.held_out]
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    assert sum(r.predicted == r.toxic for r in held) / len(held) > 0.93
