"""Fingerprints and their groups against all-pairs comparison of small sets."""

import random

import numpy as np
import pytest

from lakeshore.llm import simhash as s
from lakeshore.llm.graph import components


def groups_of(points, max_bits):
    """Smallest reachable index of each point, by comparing all pairs."""
    label = list(range(len(points)))
    for i in range(len(points)):
        for j in range(i):
            if (points[i] ^ points[j]).bit_count() <= max_bits:
                a, b = sorted((label[i], label[j]))
                label = [a if x == b else x for x in label]
    return label


def test_fingerprint_by_definition():
    import xxhash

    text = "The  cat\tsat on THE mat. the cat sat"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert s.fingerprint(text) % 2**64 == want
    assert s.fingerprint("One two") % 2**64 == xxhash.xxh64_intdigest("one two", 42)
    assert s.fingerprint(None) == s.fingerprint(" \n") == 0


@pytest.mark.parametrize("shard_points", [4_000, 40])
def test_links_join_the_same_groups_as_all_pairs(spark, monkeypatch, shard_points):
    monkeypatch.setattr(s, "SHARD_POINTS", shard_points)
    rng = random.Random(5)
    points = [rng.getrandbits(64) for _ in range(300)]
    for _ in range(500):  # chains and dense groups
        points.append(rng.choice(points[-200:]) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    points = sorted(set(points))
    table = spark.createDataFrame([(p - 2**64 if p >= 2**63 else p,) for p in points] + [(None,)], "point long")
    found = components(s.close_points(table)).collect()
    label = {r.node % 2**64: r.component for r in found}
    got = [label.get(p, p) for p in points]
    want = groups_of(points, 2)
    assert len(set(zip(got, want))) == len(set(got)) == len(set(want))


def test_groups_of_documents(spark):
    base = " ".join(f"w{i}" for i in range(400))
    rows = [(9, base), (4, base), (4, base), (7, base + " w1"), (2, "other words entirely here"), (None, base), (5, None), (3, "")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, point int")
    got = sorted((r.doc_id or 0, r.component_id) for r in s.near_duplicate_groups(docs).collect())
    assert got == [(0, 4), (2, 2), (3, 3), (4, 4), (4, 4), (5, 3), (7, 4), (9, 4)]
    assert s.near_duplicate_groups(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    rows = [(i, i + 1) for i in range(10, 90)] + [(5, 5), (None, 3), (200, 100), (100, 150)]
    found = {r.node: r.component for r in components(spark.createDataFrame(rows, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(10, 91), 10), 100: 100, 150: 100, 200: 100}


def test_distances_count_bits():
    assert s.distances(np.array([0, 7, 2**63], np.uint64), 1).tolist() == [1, 2, 2]
