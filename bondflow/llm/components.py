"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bondflow.session import cut_lineage


def _to_smallest(links: DataFrame) -> DataFrame:
    """Hang every node's neighbours on the smallest node among them and itself.

    ``links`` holds each link once per direction that counts, as (node, other). The minimum is
    a partial aggregate joined back, so a node with very many links needs no single task.
    """
    smallest = links.groupBy("node").agg(F.min("other").alias("low"))
    smallest = smallest.select("node", F.least("node", "low").alias("low"))
    return links.join(smallest, "node")


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node.

    ``links`` has two bigint columns ``a`` and ``b``, in any order, repeats and self-links
    allowed; rows with a null are ignored. Returns (node, component) for every node with a
    link to another one. Each round contracts the links towards the smallest nodes and is
    written to the checkpoint folder; the number of rounds grows with the logarithm of the
    longest chain. An empty table gives an empty result.
    """
    now = links.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")
    )
    now = cut_lineage(now.distinct())
    before = None
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return now.select("node", F.col("other").alias("component")).unionByName(
                now.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
            )
        before = state
        both = now.unionByName(now.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _to_smallest(both).where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other"))
        large = large.where("node <> other").distinct()
        low = _to_smallest(large)
        small = (
            low.select(F.col("other").alias("node"), F.col("low").alias("other"))
            .unionByName(low.select("node", F.col("low").alias("other")))
            .where("node <> other")
        )
        now = cut_lineage(small.distinct())
