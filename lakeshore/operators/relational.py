"""Row-level relational operators: predicates, ordering, paging and sampling.

Ordering work never funnels a whole table through one task: positions over a
sorted table come from per-partition counts (``row_positions``), top-k uses
Spark's distributed take-ordered, and top-k per group pre-selects candidates in
salted sub-groups so a hot group is split before its final cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def like(col: Column, pattern: str, escape: str | None = None) -> Column:
    """SQL LIKE with ``%`` and ``_`` wildcards and an optional escape character.

    Case-sensitive. With ``escape='/'`` the pattern ``'%/%%'`` matches a
    literal percent sign.
    """
    if escape is None:
        return col.like(pattern)
    return col.like(pattern, escape)


def matches_ci(col: Column, kind: str, text: str) -> Column:
    """Case-insensitive prefix, suffix or contains test on Unicode letters."""
    low, t = F.lower(col), F.lower(F.lit(text))
    if kind == "prefix":
        return F.startswith(low, t)
    if kind == "suffix":
        return F.endswith(low, t)
    return F.contains(low, t)


def keep_latest_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` (newest-N retention). Distributed top-k:
    every partition keeps its own best ``n`` before the final merge."""
    return df.orderBy(*order).limit(n)


def page_rows(df: DataFrame, order: Sequence[Column], skip: int, take: int, pos: str = "pos") -> DataFrame:
    """Rows at 1-based positions ``skip + 1`` to ``skip + take`` with their position.

    Only ``skip + take`` rows survive the distributed top-k, so numbering them
    in one ordered frame is bounded by the page, not by the table.
    """
    top = df.orderBy(*order).limit(skip + take)
    numbered = top.withColumn(pos, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return numbered.where(F.col(pos) > skip)


def row_positions(df: DataFrame, order: Sequence[Column], pos: str = "pos") -> DataFrame:
    """Number every row 1..N in a total ``order`` without a single-partition window.

    The table is range-partitioned and sorted; each row's id within its
    partition comes from ``monotonically_increasing_id`` and each partition's
    first position from a prefix sum over per-partition counts (one small row
    per partition). The sorted, tagged table is checkpointed to the shared
    checkpoint folder first, so the counts and the ids come from the same
    materialisation even if tasks are retried. ``order`` must be total (add a
    unique tie-breaker) for positions to be deterministic.
    """
    tagged = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    with_part = tagged.withColumn("_part", F.shiftright("_mid", 33))
    counts = with_part.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_start"),
    )
    # One row per partition of the sorted table.
    out = with_part.join(F.broadcast(starts), "_part")
    local = F.col("_mid") - F.shiftleft(F.col("_part"), 33)
    return out.select(*df.columns, (F.col("_start") + local + 1).cast("bigint").alias(pos))


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    k: int,
    salt_col: Column,
    salts: int = 32,
    rank: str = "_rank",
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with their 1-based rank.

    Rows are first cut to the best ``k`` inside (group, salt) sub-groups, so a
    hot group is spread over ``salts`` tasks; the final cut then ranks at most
    ``k * salts`` candidates per group. ``salt_col`` should be a stable hash of
    a row identifier.
    """
    keys = list(keys)
    salted = df.withColumn("_salt", F.pmod(salt_col, F.lit(salts)))
    w1 = Window.partitionBy(*keys, "_salt").orderBy(*order)
    cands = salted.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= k).drop("_r1", "_salt")
    w2 = Window.partitionBy(*keys).orderBy(*order)
    return cands.withColumn(rank, F.row_number().over(w2)).where(F.col(rank) <= k)


def sample_n(df: DataFrame, n: int, seed: int, key: str) -> DataFrame:
    """Exactly ``min(n, rows)`` rows chosen uniformly at random, reproducibly.

    Each row gets a pseudo-random rank from a hash of the seed and its key, so
    the choice does not depend on partitioning or row order; the ``n`` smallest
    ranks are taken with a distributed top-k.
    """
    rank = F.xxhash64(F.lit(seed), F.col(key))
    return df.orderBy(rank, F.col(key)).limit(n)
