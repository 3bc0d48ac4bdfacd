"""Nearest neighbours against comparison with every vector."""

import numpy as np
import pytest

from lakeshore.llm import neighbours as n

SCHEMA = "vec_id long, embedding array<float>, score int"


def by_comparison(rows, queries, k):
    ids = np.array([i for i, _ in rows])
    x = np.array([v for _, v in rows], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    out = {}
    for q in queries:
        scores = np.round(x @ x[ids == q][0], 12)
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:k]
        out[q] = [(int(ids[i]), pytest.approx(scores[i], abs=1e-9)) for i in order]
    return out


def found(frame):
    out = {}
    for r in sorted(frame.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return out


@pytest.mark.parametrize("block_rows", [20_000, 50])
def test_recall_with_copies_and_split_buckets(spark, monkeypatch, block_rows):
    monkeypatch.setattr(n, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 24))
    rows = [(i, (centres[i % 40] + 0.5 * rng.normal(size=24)).tolist()) for i in range(1500)]
    rows += [(i, rows[0][1]) for i in range(1500, 2000)]  # many equal vectors
    table = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)
    got = found(n.nearest_neighbours(table.where("vec_id % 50 = 0"), table))
    want = by_comparison(rows, range(0, 2000, 50), 5)
    assert got[0] == want[0] and [v for v, _ in got[0]] == [1500, 1501, 1502, 1503, 1504]
    hits = sum(len({v for v, _ in got[q]} & {v for v, _ in want[q]}) for q in want)
    assert hits / (5 * len(want)) > 0.9


def test_small_tables_are_searched_fully(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=6).tolist()) for i in range(4)]
    odd = [(4, None), (5, [0.0] * 6), (6, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (7, [float("nan")] * 6), (8, [1.0]), (None, rows[1][1]), rows[2]]
    table = spark.createDataFrame([(*r, 0) for r in rows + odd], SCHEMA)
    assert found(n.nearest_neighbours(table, table)) == by_comparison(rows, range(4), 5)
    assert n.nearest_neighbours(table, table.limit(0)).count() == 0
    assert n.nearest_neighbours(table.limit(0), table).count() == 0


def test_hadamard_transform_keeps_lengths():
    x = np.random.default_rng(3).normal(size=(5, 16))
    assert np.allclose(np.linalg.norm(n.hadamard(x), axis=1), np.linalg.norm(x, axis=1))
    assert np.allclose(n.hadamard(n.hadamard(x)), x)
