"""Merkle manifest: digests that pin down every row of a table, and a proof for each row.

The rows of a group, in order, are the leaves of its tree. Runs of three nodes are
hashed into their parent until one is left, and the groups' roots are hashed the same
way into the root of the table. Whoever knows that root can check a single row with
the row's proof, and any change to a row shows.

Trees are worked on in superblocks of ``3 ** LEVELS`` consecutive leaves. A first
pass reduces every superblock to one node; these are reduced the same way until each
tree, and then the table, is down to its root. On the way back each superblock gets
the outer nodes that its proofs need. They are cogrouped with its leaves, and one task
rebuilds the superblock's own levels, joins the proofs and folds them.

Nulls are allowed everywhere. A missing group comes first, rows with a missing order
come first in their group, and rows that tie are ordered by their digests, so equal
rows are interchangeable. Other columns are ignored. An empty table has no manifest rows.
"""

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.llm.common import read_spread, stage
from lakeshore.operators.joins import bounded_broadcast

RUN = 3
LEVELS = 8
BLOCK = RUN**LEVELS


def field_digest(*columns: Column) -> Column:
    """SHA-256 of the columns' texts, each with its length in bytes, so that no two rows read alike."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def parents(nodes: list[str]) -> list[str]:
    return [sha256("".join(nodes[i : i + RUN]).encode()).hexdigest() for i in range(0, len(nodes), RUN)]


def block_levels(nodes: list[str], tree_size: int) -> list[list[str]]:
    """The levels of one superblock, from ``nodes`` up to the single node that stands for it."""
    levels = [nodes]
    while tree_size > 1 and len(levels) <= LEVELS:
        levels.append(parents(levels[-1]))
        tree_size = -(-tree_size // RUN)
    return levels


def block_proofs(nodes: list[str], tree_size: int, outer: str) -> list[str]:
    """The proof of each node: the runs it passes on its way up, with ``*`` where its own digest belongs."""
    proofs = [outer]
    for level in reversed(block_levels(nodes, tree_size)[:-1]):
        above, proofs = proofs, []
        for i in range(len(level)):
            first = i - i % RUN
            run = "".join(level[first:i]) + "*" + "".join(level[i + 1 : first + RUN])
            proofs.append(f"{run}/{above[i // RUN]}" if above[i // RUN] else run)
    return proofs


def fold(digest: str, proof: str) -> str:
    """The root that ``proof`` leads to from a row's ``digest``."""
    for run in filter(None, proof.split("/")):
        digest = sha256(run.replace("*", digest).encode()).hexdigest()
    return digest


def numbered(rows: DataFrame, order: str) -> DataFrame:
    """``rows`` with their ``place`` in their ``tree``, from 0, and its ``size``.

    Rows are sorted over the whole cluster, so a tree may span many tasks; only the
    number of rows that each task holds of each tree is added up.
    """
    ranged = rows.repartitionByRange("tree", order).sortWithinPartitions("tree", order, "digest")
    marked = ranged.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row"))
    marked = stage(marked, "merkle-rows")
    parts = marked.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    starts = bounded_broadcast(stage(starts, "merkle-starts"))
    return marked.join(starts, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def _blocks(nodes: DataFrame):
    return nodes.withColumn("block", F.floor(F.col("place") / BLOCK)).groupBy("tree", "block")


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and the superblocks' nodes above them, up to one node a tree."""

    def reduce(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("place")
        size = int(frame["size"].iloc[0])
        top = block_levels(frame["digest"].tolist(), size)[-1]
        return pd.DataFrame(
            {"tree": frame["tree"].iloc[:1], "place": frame["place"].iloc[:1] // BLOCK, "size": -(-size // BLOCK), "digest": top}
        )

    levels = [nodes]
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while len(levels) == 1 or largest > 1:
        above = _blocks(levels[-1].select("tree", "place", "size", "digest"))
        levels.append(stage(above.applyInPandas(reduce, "tree string, place long, size long, digest string"), "merkle-blocks"))
        largest = -(-largest // BLOCK)
    return levels


def _descend(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """``nodes`` with their ``proof`` and the roots they belong to, by those of their superblocks."""

    def join(own: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("place")
        proofs = block_proofs(own["digest"].tolist(), int(own["size"].iloc[0]), outer["proof"].iloc[0])
        own = own.assign(proof=proofs, subroot=outer["subroot"].iloc[0], root=outer["root"].iloc[0])
        if "claimed" in own:
            own["folded"] = [fold(*pair) for pair in zip(own["claimed"], proofs)]
        return own.drop(columns="block")

    fields = [f"`{name}` {dtype}" for name, dtype in nodes.dtypes] + ["proof string", "subroot string", "root string"]
    if "claimed" in nodes.columns:
        fields.append("folded string")
    outer = above.select("tree", F.col("place").alias("block"), "proof", "subroot", "root").groupBy("tree", "block")
    return _blocks(nodes).cogroup(outer).applyInPandas(join, ", ".join(fields))


def manifest(rows: DataFrame, order: Column, group: Column, digest: Column, claimed: Column | None = None) -> DataFrame:
    """The place of every row in the table's Merkle tree.

    ``digest`` is what is known of a row, ``claimed`` the digest of what is now found
    in its place (by default the same). Returns ``id`` (the order), ``leaf, subroot,
    root, proof`` and ``folded_root``, which equals ``root`` exactly if the row is intact.
    """
    leaves = rows.select(
        order.alias("id"),
        F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit("")).alias("tree"),
        digest.alias("digest"),
        (digest if claimed is None else claimed).alias("claimed"),
    )
    trees = _climb(numbered(stage(leaves, "merkle-leaves"), "id"))
    groups = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    table = _climb(numbered(groups, "group"))
    above = table[-1].select("tree", "place", F.lit("").alias("proof"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    for nodes in reversed(table[:-1]):
        above = _descend(nodes, above)
    above = stage(above.select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", F.col("digest").alias("subroot"), "root"), "merkle-roots")
    for nodes in reversed(trees[1:-1]):
        above = stage(_descend(nodes, above), "merkle-proofs")
    return _descend(trees[0], above).select(
        "id", F.col("digest").alias("leaf"), "subroot", "root", "proof", F.col("folded").alias("folded_root")
    )


def document_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Proofs of all documents, checked against a copy in which half of them lost their line breaks."""
    docs = read_spread(spark, base_dir, "documents")
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars", "text")]
    joined = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit("")))
    changed = field_digest(*fields[:-1], F.coalesce(joined, F.col("text")))
    found = manifest(docs, F.col("doc_id"), F.col("source"), field_digest(*fields), changed)
    siblings = F.sha2(F.translate("proof", "*/", ""), 256)
    return found.select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root", siblings.alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
