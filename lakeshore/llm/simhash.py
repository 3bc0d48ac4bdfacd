"""SimHash near-dedup: documents whose fingerprints differ in few bits.

A fingerprint summarises a document's word shingles in 64 bits. Fingerprints
are partitioned by a vantage-point tree: each node splits its points at the
median Hamming distance to a vantage point, and by the triangle inequality a
point can only have a close partner on the other side if it lies near the
boundary. Such points also visit the shards across it, so every close pair meets
in one shard, where smaller trees prune the exact comparison.

Null and empty texts have fingerprint zero and are linked like any other. Equal
fingerprints are handled once, however many documents share them. A null
``doc_id`` is never a component's id unless all its documents lack one.
"""

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.common import read_spread, stage, text_function
from lakeshore.llm.graph import components
from lakeshore.operators.joins import bounded_broadcast

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
# Fingerprints a shard should hold, and how many of a sample decide a split.
# Both only balance the shards: any tree gives the same pairs.
SHARD_POINTS = 4_000
SPLIT_SAMPLE = 16
MAX_SAMPLE = 200_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority bits of the shingles' hashes, as a signed 64-bit number."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    digest = xxhash.xxh64_intdigest
    n = max(1, len(words) - shingle_words + 1)
    if n == 1:
        hashes = np.array([digest(line, HASH_SEED)], dtype=np.uint64)
    else:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = np.concatenate(([0], ends[: n - 1])).tolist()
        stops = (ends[shingle_words - 1 :] - 1).tolist()
        hashes = np.fromiter((digest(line[i:j], HASH_SEED) for i, j in zip(starts, stops)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, 65_536):
        part = hashes[start : start + 65_536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > n, bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, doc_key, point``: each document's fingerprint as a signed 64-bit number.

    ``doc_key`` is the same for equal rows only.
    """
    make = text_function("point long", lambda: lambda body: (fingerprint(body, shingle_words),))
    key = F.xxhash64(doc_id, text).alias("doc_key")
    return docs.select(F.col(doc_id).alias("doc_id"), key, make(F.col(text)).alias("f")).select("doc_id", "doc_key", "f.point")


def distances(points: np.ndarray, vantage: int) -> np.ndarray:
    """Differing bits between each of ``points`` (unsigned) and ``vantage``."""
    return np.bitwise_count(points ^ np.uint64(vantage)).astype(np.int16)


def grow_tree(points: np.ndarray, leaf_points: int, seed: int = 0):
    """A vantage-point tree over ``points``: (vantage, median, inside, outside) or None for a leaf."""
    if len(points) <= leaf_points:
        return None
    rng = np.random.default_rng(seed)
    best = None
    for vantage in rng.choice(points, 3):
        apart = distances(points, vantage)
        median = int(np.sort(apart)[(len(points) - 1) // 2])
        median -= median == apart.max()
        inside = apart <= median
        lost = abs(2 * int(inside.sum()) - len(points)) + int((abs(apart - median) <= 1).sum())
        if inside.any() and not inside.all() and (best is None or lost < best[0]):
            best = lost, int(vantage), median, inside
    if best is None:
        return None
    _, vantage, median, inside = best
    return (
        vantage,
        median,
        grow_tree(points[inside], leaf_points, 2 * seed + 1),
        grow_tree(points[~inside], leaf_points, 2 * seed + 2),
    )


def visit(tree, points: np.ndarray, at_home: np.ndarray, max_bits: int, shard: int = 1):
    """(shard, points, at_home) of the leaves each point must visit.

    Every point has one home. Of two points on different sides of a boundary, the
    inner one visits the outer one's shard; a visitor looks on both sides.
    """
    if tree is None:
        yield shard, points, at_home
        return
    vantage, median, inner, outer = tree
    apart = distances(points, vantage)
    inside = apart <= median
    goes_in = np.where(at_home, inside, apart - max_bits <= median)
    goes_out = np.where(at_home, ~inside | (apart + max_bits > median), apart + max_bits > median)
    if goes_in.any():
        yield from visit(inner, points[goes_in], at_home[goes_in], max_bits, 2 * shard)
    if goes_out.any():
        home = at_home & ~inside
        yield from visit(outer, points[goes_out], home[goes_out], max_bits, 2 * shard + 1)


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``labels`` after joining the groups at both ends of each link; a group's label is its least member."""
    while True:
        low = np.minimum(labels[left], labels[right])
        if (labels[left] == labels[right]).all():
            return labels
        np.minimum.at(labels, labels[left], low)
        np.minimum.at(labels, labels[right], low)
        while (labels != labels[labels]).any():
            labels = labels[labels]


def close_links(home: np.ndarray, visitors: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all pairs within ``max_bits`` of which one is at home.

    Every point is linked to one member of its group here, not to every
    partner, so a dense group leaves at most one link a point.
    """
    everyone = np.concatenate([home, visitors])
    labels = np.arange(len(everyone))
    block = max(1, 2_000_000 // max(1, len(home)))
    for start in range(0, len(everyone), block):
        part = everyone[start : start + block]
        rows, cols = np.nonzero(np.bitwise_count(part[:, None] ^ home[None, :]) <= max_bits)
        labels = merge_labels(labels, rows + start, cols)
    moved = np.nonzero(labels != np.arange(len(labels)))[0]
    return everyone[moved], everyone[labels[moved]]


def close_points(points: DataFrame, point: str = "point", max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` between fingerprints that differ in at most ``max_bits`` bits.

    The links join the same groups as all close pairs would. Shards hold about
    ``SHARD_POINTS`` fingerprints; only the split points, found on a bounded
    sample, are sent to the tasks.
    """
    spark = points.sparkSession
    distinct = points.select(F.col(point).alias("point")).where(F.col(point).isNotNull()).distinct()
    total = distinct.count()
    shards = total / SHARD_POINTS
    share = min(1.0, min(MAX_SAMPLE, SPLIT_SAMPLE * shards * 4) / max(total, 1))
    picked = distinct.where(F.pmod(F.xxhash64("point"), F.lit(1_000_000)) < int(1_000_000 * share) + 1)
    sample = np.array([r[0] for r in picked.collect()], np.int64).view(np.uint64)
    tree = grow_tree(sample, max(SPLIT_SAMPLE, int(len(sample) / max(shards, 1)))) if shards > 1 else None

    def deal(frames):
        for frame in frames:
            own = frame["point"].to_numpy(np.int64).view(np.uint64)
            for shard, some, at_home in visit(tree, own, np.ones(len(own), bool), max_bits):
                yield pd.DataFrame({"shard": shard, "point": some.view(np.int64), "at_home": at_home})

    def link(frame: pd.DataFrame) -> pd.DataFrame:
        found = [np.empty((2, 0), np.uint64)]
        own = frame["point"].to_numpy(np.int64).view(np.uint64)
        local = grow_tree(own, 1_000)
        for _, some, at_home in visit(local, own, frame["at_home"].to_numpy(bool), max_bits):
            found.append(np.stack(close_links(some[at_home], some[~at_home], max_bits)))
        a, b = np.concatenate(found, axis=1)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    dealt = distinct.mapInPandas(deal, "shard long, point long, at_home boolean")
    return dealt.groupBy("shard").applyInPandas(link, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """``doc_id, doc_key, point, component_id`` for every document.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links of
    at most ``max_bits`` differing bits. Other columns of ``docs`` are ignored.
    """
    marked = stage(fingerprints(docs, doc_id, text, shingle_words), "fingerprints")
    firsts = marked.groupBy("point").agg(F.min("doc_id").alias("first"))
    groups = components(close_points(marked, max_bits=max_bits))
    named = firsts.join(groups, firsts["point"] == groups["node"], "left").select(
        "point", "first", F.coalesce("component", "point").alias("group")
    )
    least = named.groupBy("group").agg(F.min("first").alias("component_id"))
    names = named.join(least, "group").select("point", "component_id")
    return marked.join(names, "point").select("doc_id", "doc_key", "point", "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs``, all columns, with one document of each near-duplicate group.

    The one with the smallest id stays, the first of equal rows.
    """
    groups = stage(near_duplicate_groups(docs, doc_id, text), "near-duplicates")
    # Documents without an id form groups of their own, by fingerprint.
    group = F.coalesce("component_id", "point"), F.col("component_id").isNull().alias("unnamed")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "doc_key")
    chosen = groups.groupBy(*group).agg(F.min(order)["doc_key"].alias("doc_key")).select("doc_key")
    copies = groups.groupBy("doc_key").agg(F.count(F.lit(1)).alias("copies"))
    chosen = stage(chosen.join(copies, "doc_key"), "chosen-documents")
    match = F.xxhash64(docs[doc_id], docs[text]) == chosen["doc_key"]
    single, repeated = (chosen.where(test) for test in ("copies = 1", "copies > 1"))
    once = docs.join(bounded_broadcast(single), match, "left_semi")
    return once.union(docs.join(bounded_broadcast(repeated), match, "left_semi").dropDuplicates([doc_id, text]))


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's fingerprint (hexadecimal) and near-duplicate component."""
    groups = near_duplicate_groups(read_spread(spark, base_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("point"), 16, "0")).alias("fingerprint"), "component_id")
