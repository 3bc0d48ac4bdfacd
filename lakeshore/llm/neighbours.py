"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-random rotation (random signs and a fast Hadamard transform, three
times over) turns a vector, and its bucket is the signed axis it then lies
nearest to. Several tables use different rotations, and a query looks into the
buckets of its nearest few axes in each. The vectors found there are ranked by
their exact cosine.

Vectors that are null, zero or hold null or non-finite components take no part,
nor do rows without an id or with another number of components than most rows
have. An id with several vectors keeps the smallest. Of equal vectors only the
first few ids can be among the nearest, so the others are not compared.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.llm.common import read_spread, stage
from lakeshore.operators.relational import top_k_per_group

TABLES = 6
PROBES = 12
# Vectors of a bucket that one task compares at once; larger buckets are split.
BLOCK_ROWS = 20_000
SEED = 17


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row, whose length is a power of two."""
    n, half = x.shape[1], 1
    while half < n:
        pairs = x.reshape(len(x), -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), n)
        half *= 2
    return x / np.sqrt(n)


def axes(vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
    """The ``probes`` signed axes nearest to each vector after the table's rotation."""
    size = 1 << max(1, int(vectors.shape[1] - 1).bit_length())
    signs = np.random.default_rng([SEED, table]).choice([-1.0, 1.0], (3, size))
    turned = np.pad(vectors, ((0, 0), (0, size - vectors.shape[1])))
    for sign in signs:
        turned = hadamard(turned * sign)
    near = np.concatenate([turned, -turned], axis=1)
    if probes == 1:
        return near.argmax(axis=1)[:, None]
    return np.argsort(-near, axis=1, kind="stable")[:, :probes]


def unit_rows(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def usable_vectors(rows: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """``vec_id, vector`` of the rows that take part, one for each id."""
    vectors = rows.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    vectors = vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    sizes = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return vectors.where(F.size("vector") == (sizes.size if sizes else 0)).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _search(queries: DataFrame, index: DataFrame, k: int, tables: int, probes: int) -> DataFrame:
    """The best ``k`` vectors of every bucket that a query looks into."""
    blocks: dict[tuple[int, int], int] = {}

    def deal(probes: int, every_block: bool):
        def run(frames):
            for frame in frames:
                if not len(frame):
                    continue
                unit = unit_rows(frame["vector"])
                for table in range(tables):
                    for bucket in axes(unit, table, probes).T:
                        out = frame.assign(table=table, bucket=bucket)
                        parts = np.array([blocks.get((table, b), 1) for b in bucket.tolist()])
                        if every_block:
                            out = out.loc[out.index.repeat(parts)]
                            out["block"] = out.groupby(level=0).cumcount()
                            if probes > 1:
                                out = out.reset_index(drop=True)
                        else:
                            out["block"] = out["vec_id"].to_numpy() % parts
                        yield out

        return run

    schema = "vec_id long, vector array<double>, table long, bucket long, block long"
    sizes = index.mapInPandas(deal(1, False), schema).groupBy("table", "bucket").count()
    blocks.update({(r.table, r.bucket): -(-r["count"] // BLOCK_ROWS) for r in sizes.collect()})

    def best(near: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if len(near) and len(asked):
            x, ids = unit_rows(near["vector"]), near["vec_id"].to_numpy()
            for start in range(0, len(asked), 200):
                q, who = unit_rows(asked["vector"][start : start + 200]), asked["vec_id"].to_numpy()[start : start + 200]
                rough = np.where(who[:, None] == ids[None, :], -np.inf, q @ x.T)
                least = np.partition(rough, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(q), -2.0)
                i, j = np.nonzero(rough >= np.maximum(least, -2.0)[:, None] - 1e-9)
                # Added up in the same order for equal vectors, so that their scores tie.
                found.append(pd.DataFrame({"query_id": who[i], "vec_id": ids[j], "score": (q[i] * x[j]).sum(axis=1)}))
        return pd.concat(found[1:] or found)

    keys = ["table", "bucket", "block"]
    near = index.mapInPandas(deal(1, False), schema).groupBy(*keys)
    asked = queries.mapInPandas(deal(probes, True), schema).groupBy(*keys)
    found = near.cogroup(asked).applyInPandas(best, "query_id long, vec_id long, score double")
    # A pair can meet in several tables.
    pairs = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_neighbours(
    queries: DataFrame,
    rows: DataFrame,
    k: int = 5,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    tables: int = TABLES,
    probes: int = PROBES,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest rows found for each query.

    A row with the query's own id is no candidate. Equal scores are ranked by id.
    Queries whose buckets held fewer than ``k`` rows are compared with all rows.
    """
    index = stage(usable_vectors(rows, vec_id, vector), "vectors")
    asked = stage(usable_vectors(queries, vec_id, vector), "vectors")
    firsts = top_k_per_group(index, ["vector"], [F.col("vec_id")], k + 1, F.xxhash64("vec_id")).select("vec_id", "vector")
    firsts = stage(firsts, "vectors")
    found = stage(_search(asked, firsts, k, tables, probes), "neighbours")
    full = found.groupBy("query_id").count().where(F.col("count") >= k)
    short = asked.join(full, asked["vec_id"] == full["query_id"], "left_anti")
    if not short.isEmpty():
        axis_count = 4 * (asked.select(F.size("vector")).first()[0])
        rest = _search(short, firsts, k, 1, axis_count)
        found = found.join(full, "query_id", "left_semi").unionByName(rest)
    return found.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, searched among all."""
    rows = read_spread(spark, base_dir, "embeddings")
    return nearest_neighbours(rows.where(F.col("vec_id") % 50 == 0), rows)
