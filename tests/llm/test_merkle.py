"""The manifest against trees built in one piece, with superblocks of every depth."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from lakeshore.llm import merkle as m


def sha(text):
    return sha256(text.encode()).hexdigest()


def tree_of(leaves):
    """The root, and each leaf's siblings from the bottom up."""
    siblings, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            first = i - i % 3
            siblings[leaf] += nodes[first:i] + nodes[i + 1 : first + 3]
        at = [i // 3 for i in at]
        nodes = [sha("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], siblings


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


@pytest.mark.parametrize("levels", [8, 1, 2, 7])
def test_manifest_equals_whole_trees(spark, monkeypatch, levels):
    monkeypatch.setattr(m, "LEVELS", levels)
    monkeypatch.setattr(m, "BLOCK", 3**levels)
    # Both sides of each exchange must be dealt alike, also if no partitions are joined.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", levels == 8)
    rng = random.Random(levels)
    rows = [(i * 7, rng.choice(["a", "a", "a", "é", "Z", None]), rng.choice(["x\ny", "", None, "long " * 999])) for i in range(60)]
    rows += [(900, "single", "one\n"), (None, "a", "no id"), (14, "a", "repeated"), (14, "a", "repeated")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, source string, text string, place int")
    lost = F.replace("text", F.lit("\n"), F.lit(""))
    digests = [m.field_digest(F.col("doc_id"), F.col("source"), text) for text in (F.col("text"), lost)]
    got = m.manifest(docs, F.col("doc_id"), F.col("source"), *digests).collect()
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")

    groups = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for group in groups:
        own = [(r[0] is not None, r[0] or 0, sha("".join(map(field, r))), r) for r in rows if r[1] == group]
        own.sort(key=lambda leaf: leaf[:3])
        trees[group] = own, *tree_of([leaf[2] for leaf in own])
    root, outer = tree_of([trees[g][1] for g in groups])
    want = []
    for group, above in zip(groups, outer):
        own, subroot, siblings = trees[group]
        for (*_, digest, row), near in zip(own, siblings):
            want.append((row[0], digest, subroot, root, "".join(near + above), "\n" not in (row[2] or "")))
    found = [(r.id, r.leaf, r.subroot, r.root, r.proof.replace("*", "").replace("/", ""), r.folded_root == r.root) for r in got]
    assert sorted(found, key=str) == sorted(want, key=str)


def test_no_rows_and_one_row(spark):
    one = spark.createDataFrame([(5, None)], "doc_id long, source string")
    digest = m.field_digest(F.col("doc_id"))
    (row,) = m.manifest(one, F.col("doc_id"), F.col("source"), digest).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root == sha("1:5") and row.proof == ""
    assert m.manifest(one.limit(0), F.col("doc_id"), F.col("source"), digest).count() == 0
