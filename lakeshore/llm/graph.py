"""Connected components of a large graph with DataFrame joins and aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.common import stage


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """One contraction: nodes are linked to the smallest node of their neighbourhood.

    ``edges`` has a ``high`` and a ``low`` end. With ``larger``, every node hands
    its smallest neighbour to its larger neighbours; without, to its smaller ones.
    The smallest neighbour comes from a partial aggregate, so a hub's edges are
    reduced before they are shuffled.
    """
    if larger:
        around = edges.union(edges.select(F.col("low"), F.col("high"))).toDF("node", "near")
    else:
        around = edges.toDF("node", "near")
    least = around.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
    met = around.join(least, "node")
    if larger:
        links = met.where(F.col("near") > F.col("node")).select(F.col("near").alias("high"), F.col("least").alias("low"))
    else:
        links = met.select(F.col("near").alias("high"), F.col("least").alias("low")).union(
            least.select(F.col("node").alias("high"), F.col("least").alias("low"))
        )
    return links.where(F.col("high") != F.col("low")).distinct()


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The component of every node that has an edge: ``node, component``.

    ``component`` is the smallest node that can be reached. Links are contracted
    towards the smallest node in alternating steps until nothing changes, which
    takes about as many rounds as the logarithm of the longest chain. Each round
    is written to the shared folder. Self-links and nulls are ignored.
    """
    ends = edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"), F.col(a).isNull() | F.col(b).isNull())
    ends = ends.toDF("high", "low", "absent").where("NOT absent AND high != low").select("high", "low").distinct()
    current, before = stage(ends, "components"), None
    while True:
        state = current.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
        ).first()
        if state == before or state[0] == 0:
            break
        before = state
        current = stage(_star(_star(current, larger=True), larger=False), "components")
    return current.toDF("node", "component").union(current.select("low", "low")).distinct()
