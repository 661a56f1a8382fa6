"""Banks ranked by whom they underwrite with."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bondflow.functions import columns as C
from bondflow.session import cut_lineage

DAMPING = 0.85
#: Steps between two looks at whether the scores still change.
STEPS = 4


def syndicate_banks(stored: DataFrame) -> DataFrame:
    """(file_name, banks): the distinct banks of each tranche of posted documents, without the
    placeholder and unresolved ones."""
    tranches = stored.select("file_name", F.explode("doc.Tranches").alias("t"))
    ids = F.array_distinct(F.transform("t.Syndicate", lambda m: m["Id"].cast("bigint")))
    return tranches.select("file_name", F.filter(ids, lambda b: b.isNotNull() & ~b.isin(C.PLACEHOLDER_BANK_ID, -1)).alias("banks"))


def partner_links(tranches: DataFrame) -> DataFrame:
    """(bank_id, partner_id, weight): in how many documents two banks share a tranche, both ways round.

    Pairs are formed within one syndicate, which is a short list, and counted before they are shuffled.
    """
    pairs = tranches.select("file_name", "banks", F.explode("banks").alias("bank_id"))
    pairs = pairs.select("file_name", "bank_id", F.explode("banks").alias("partner_id")).where("bank_id <> partner_id")
    return pairs.distinct().groupBy("bank_id", "partner_id").agg(F.count(F.lit(1)).alias("weight"))


def page_rank(links: DataFrame, tolerance: float = 1e-10) -> DataFrame:
    """(bank_id, weight): each linked bank's score, up to a common factor.

    A bank keeps 1 and receives 0.85 of what its partners pass on in proportion to their links.
    All other shares of the score spread evenly over the banks, so they only change that
    factor; a bank without partners has weight 1 on this scale. Steps go on until no score
    changes by more than ``tolerance``, relative to the greatest.
    """
    totals = links.groupBy("bank_id").agg(F.sum("weight").alias("total"))
    shares = links.join(totals, "bank_id").select("bank_id", "partner_id", (F.col("weight") / F.col("total")).alias("share"))
    shares = cut_lineage(shares)
    # Linked banks share out 1 / (1 - damping) each on average; starting there saves steps.
    scores = cut_lineage(totals.select("bank_id", F.lit(1 / (1 - DAMPING)).alias("score")))
    while True:
        after = scores
        for _ in range(STEPS):
            passed = shares.join(after, "bank_id").groupBy(F.col("partner_id").alias("bank_id"))
            after = passed.agg((1 + DAMPING * F.sum(F.col("share") * F.col("score"))).alias("score"))
        after = cut_lineage(after)
        both = after.join(scores.withColumnRenamed("score", "before"), "bank_id")
        moved, greatest = both.agg(F.max(F.abs(F.col("score") - F.col("before"))), F.max("score")).first()
        if moved is None or moved <= tolerance * greatest:
            return after
        scores = after


def bank_influence(stored: DataFrame) -> DataFrame:
    """(bank_id, score, n_partners, rank): banks by the PageRank of their links to partners.

    ``stored`` are parsed posted documents (``deal_docs.stored_deals``). Scores add up to 1, and
    equal ones share the lowest rank. The result, like the links, is bounded by the number of
    banks, so ranking them in one place is fine.
    """
    tranches = syndicate_banks(stored)
    links = cut_lineage(partner_links(tranches))
    partners = links.groupBy("bank_id").agg(F.count(F.lit(1)).alias("n_partners"))
    banks = tranches.select(F.explode("banks").alias("bank_id")).distinct()
    rows = banks.join(page_rank(links), "bank_id", "left").join(partners, "bank_id", "left")
    rows = cut_lineage(rows.select("bank_id", F.coalesce("score", F.lit(1.0)).alias("score"), F.coalesce("n_partners", F.lit(0)).alias("n_partners")))
    total = rows.agg(F.sum("score")).first()[0] or 1.0
    rows = rows.withColumn("score", F.col("score") / total)
    # Sums of doubles depend on their order in the last digits, which must not part equal banks.
    rank = F.rank().over(Window.orderBy(F.round("score", 12).desc())).cast("int")
    return rows.select("bank_id", "score", F.col("n_partners").cast("bigint").alias("n_partners"), rank.alias("rank"))
