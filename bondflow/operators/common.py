"""Small building blocks shared by operators: first rows, sized broadcasts, global ranks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bondflow.session import cut_lineage

# Dimensions are broadcast only up to this many rows; above it both sides of the join are shuffled.
BROADCAST_ROW_LIMIT = 200_000


def first_by(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """The row with the smallest ``order`` per ``key``.

    Planned as ``row_number() = 1``: Catalyst prunes the columns nobody reads and inserts a
    partial ``WindowGroupLimit`` before the shuffle, so each map task keeps one row per key
    (a hot key is cut down map-side, like a partial aggregate).
    """
    w = Window.partitionBy(*key).orderBy(*[F.col(c).asc() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def last_by(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """The row with the greatest ``order`` per ``key`` (see ``first_by``)."""
    w = Window.partitionBy(*key).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def sized_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast a dimension only after checking its row count; otherwise shuffle both sides.

    The planner must not choose for a larger one: it takes results of aggregates and ``explode``
    for much smaller than they are and would collect millions of rows on the driver to broadcast them.
    """
    n = df.count()
    return F.broadcast(df) if n <= limit else df.hint("merge")


def global_rank(df: DataFrame, order: list[Column], name: str = "rank_no") -> DataFrame:
    """0-based position of each row in a total order, without moving all rows to one task.

    Rows are range-partitioned and sorted; each partition numbers its rows locally and adds
    the row counts of the partitions before it (one small aggregate, one row per partition).
    ``order`` must be a total order, so the numbering is deterministic across retries.
    """
    sorted_df = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    sorted_df = cut_lineage(sorted_df)
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (
        sorted_df.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.coalesce(F.col("_off"), F.lit(0)) + local)
        .drop("_pid", "_mid", "_off")
    )


def smallest_linked(links: DataFrame) -> DataFrame:
    """(company_id, group_id): the smallest id that links (a, b) reach from each linked id.

    Every id takes the smallest one among its neighbours' until nothing changes, and each round also
    follows the ids taken so far, so that long chains need few rounds.
    """
    both = cut_lineage(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    found, before = both.groupBy(F.col("a").alias("company_id")).agg(F.least(F.min("b"), F.first("a")).alias("group_id")), None
    while True:
        found = cut_lineage(found)
        total = found.agg(F.sum("group_id")).first()[0]
        if total == before:
            return found
        before = total
        taken = found.select(F.col("company_id").alias("b"), F.col("group_id").alias("theirs"))
        near = both.join(taken, "b").groupBy(F.col("a").alias("company_id")).agg(F.min("theirs").alias("theirs"))
        found = found.join(near, "company_id").select("company_id", F.least("group_id", "theirs").alias("b"))
        found = found.join(taken, "b").select("company_id", F.least("b", "theirs").alias("group_id"))
