"""Publishing deal documents, the post log, and what a rerun must still do.

The deal store is the record of what is published: accepted documents are appended to
it first and the logs are derived from it, so a rerun skips every deal already stored.
Deal numbers are a hash of the lead ISIN, stable across runs; they are checked for
collisions against the store and within the run before anything is appended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bondflow.functions import columns as C
from bondflow.sources.deal_docs import with_document

NO_BOOKRUNNER_NOTE = "no original book runner info"
WARRANT_NOTE = "bond with warrants: not posted"


def flag_rank_eligibility(docs: DataFrame) -> DataFrame:
    """Per parsed document and tranche: false only for the lone placeholder syndicate."""
    d = with_document(docs).where("parsed")
    t = d.select("file_name", F.posexplode("doc.Tranches").alias("tranche_no", "t"))
    synd = F.col("t.Syndicate")
    lone_placeholder = (F.size(synd) == 1) & (F.get(synd, 0)["Id"] == C.PLACEHOLDER_BANK_ID)
    return t.select(
        "file_name", F.col("tranche_no").cast("int"), (~F.coalesce(lone_placeholder, F.lit(False))).alias("is_rank_eligible")
    )


def review(pending: DataFrame) -> DataFrame:
    """Status of each pending document: (lead_isin, file_name, status, deal_number, post_note, doc).

    Rejected: the body is not a JSON object; the issuer or a syndicate bank is unresolved (-1);
    a tranche's non-null participations do not sum to its CurrencyAmount. The note names the
    first failing field in document order.
    """
    tranches = F.coalesce(F.col("doc.Tranches"), F.array())

    def amount_off(t):
        parts = F.filter(F.coalesce(t["Syndicate"], F.array()), lambda m: m["Participation"].isNotNull())
        total = F.aggregate(parts, F.lit(0).cast("decimal(28,2)"), lambda a, m: (a + m["Participation"]).cast("decimal(28,2)"))
        return (F.size(parts) > 0) & ~total.eqNullSafe(t["CurrencyAmount"].cast("decimal(28,2)"))

    def bad_bank(t):
        return F.exists(F.coalesce(t["Syndicate"], F.array()), lambda m: m["Id"] == -1)

    # The first failing field in document order: IssuerId, then per tranche in order its
    # CurrencyAmount (which precedes Syndicate in the tranche) and its Syndicate ids.
    per_tranche = F.filter(
        F.transform(
            tranches,
            lambda t: F.when(amount_off(t), F.lit("CurrencyAmount")).when(F.coalesce(bad_bank(t), F.lit(False)), F.lit("Syndicate.Id")),
        ),
        lambda x: x.isNotNull(),
    )
    bad_issuer = F.coalesce(F.col("doc.IssuerId") == -1, F.lit(False))
    note = F.when(~F.col("parsed"), "body").when(bad_issuer, "IssuerId").otherwise(F.get(per_tranche, 0))
    return pending.withColumn("post_note", note).select(
        "lead_isin", "file_name", "body", "doc",
        F.when(F.col("post_note").isNull(), "posted").otherwise("rejected").alias("status"),
        F.when(F.col("post_note").isNull(), C.deal_number("lead_isin")).otherwise(F.lit(0)).cast("bigint").alias("deal_number"),
        "post_note",
    )


def pending_documents(docs: DataFrame, store: DataFrame | None) -> DataFrame:
    """Pending documents (no number in the name) whose deal the store does not hold yet."""
    d = with_document(docs).where(~F.col("posted"))
    if store is not None:
        d = d.join(store.select("lead_isin").distinct(), "lead_isin", "left_anti")
    return d


def block_collisions(reviewed: DataFrame, store: DataFrame | None) -> DataFrame:
    """Rejects accepted deals whose number another lead ISIN already uses (stored or in this run)."""
    accepted = reviewed.where(F.col("status") == "posted").select("deal_number", "lead_isin")
    held = accepted if store is None else accepted.unionByName(store.select("deal_number", "lead_isin"))
    clashing = held.groupBy("deal_number").agg(F.countDistinct("lead_isin").alias("_n")).where("_n > 1")
    r = reviewed.join(clashing.select("deal_number", F.lit(True).alias("_clash")), "deal_number", "left")
    clash = F.coalesce("_clash", F.lit(False)) & (F.col("status") == "posted")
    return r.select(
        "lead_isin", "file_name", "body", "doc",
        F.when(clash, "rejected").otherwise(F.col("status")).alias("status"),
        F.when(clash, F.lit(0).cast("bigint")).otherwise(F.col("deal_number")).alias("deal_number"),
        F.when(clash, F.lit("deal_number collision")).otherwise(F.col("post_note")).alias("post_note"),
    )


def receipt_isins(reviewed: DataFrame) -> DataFrame:
    """Adds ``isins``: every ISIN of the document's tranches, or the lead ISIN alone."""
    isins = F.array_distinct(F.flatten(F.transform(F.coalesce("doc.Tranches", F.array()), lambda t: F.coalesce(t["ISINs"], F.array()))))
    return reviewed.withColumn("isins", F.when(F.size(isins) > 0, isins).otherwise(F.array("lead_isin")))


def build_post_log(receipts: DataFrame, exclusions: DataFrame) -> DataFrame:
    """One log row per ISIN of each receipt's deal and per excluded ISIN.

    An excluded ISIN gets no row from documents. Of several documents with one ISIN, a posted
    one speaks for it, else the one with the smallest lead ISIN.
    """
    r = receipt_isins(receipts).select(F.explode("isins").alias("isin"), "lead_isin", "deal_number", "post_note")
    e = exclusions.where("excluded").select(
        "isin", "lead_isin", F.lit(-1).cast("bigint").alias("deal_number"), F.lit(WARRANT_NOTE).alias("post_note")
    )
    row = F.struct("lead_isin", "deal_number", "post_note")
    kept = r.join(e.select("isin"), "isin", "left_anti").groupBy("isin").agg(
        F.min_by(row, F.struct(F.col("deal_number") <= 0, "lead_isin", "deal_number")).alias("r")
    )
    return kept.select("isin", "r.*").unionByName(e)


def new_outcomes(receipts: DataFrame, exclusions: DataFrame, post_log: DataFrame) -> DataFrame:
    """What a publishing run adds to the post log: (isin, lead_isin, status, deal_number, post_note).

    A sent document speaks for the first ISIN of each tranche, or for its lead ISIN if no tranche
    has one; an excluded deal speaks for all its ISINs, whatever documents say. An outcome is
    new unless the log has the ISIN as posted, or with the same status.
    """
    firsts = F.transform(F.coalesce("doc.Tranches", F.array()), lambda t: F.get(t["ISINs"], 0))
    isins = F.array_compact(firsts)
    excluded = exclusions.where("excluded").select(
        "isin", "lead_isin", F.lit("excluded").alias("status"), F.lit(-1).cast("bigint").alias("deal_number"), F.lit(WARRANT_NOTE).alias("post_note")
    )
    sent = receipts.select(
        F.explode(F.when(F.size(isins) > 0, isins).otherwise(F.array("lead_isin"))).alias("isin"), "lead_isin",
        F.when(F.col("status") == "posted", "posted").otherwise("failed").alias("status"), "deal_number", "post_note",
    )
    outcomes = sent.join(excluded.select("isin"), "isin", "left_anti").unionByName(excluded)
    number = F.col("deal_number")
    logged = post_log.select("isin", F.when(number > 0, "posted").when(number == 0, "failed").when(number == -1, "excluded").alias("status"))
    return (
        outcomes.groupBy("isin", "lead_isin", "status")
        .agg(F.max("deal_number").alias("deal_number"), F.min("post_note").alias("post_note"))
        .join(logged.where("status = 'posted'").select("isin"), "isin", "left_anti")
        .join(logged, ["isin", "status"], "left_anti")
        .select("isin", "lead_isin", "status", "deal_number", "post_note")
    )


def pending_deals(tranches: DataFrame, post_log: DataFrame) -> DataFrame:
    """Every tranche of deals with at least one ISIN missing from the post log."""
    logged = post_log.select("isin").distinct().withColumn("_logged", F.lit(True))
    t = tranches.select("isin", "lead_isin").join(logged, "isin", "left")
    pending = t.where(F.col("_logged").isNull()).select("lead_isin").distinct()
    return tranches.select("isin", "lead_isin").join(pending, "lead_isin", "left_semi").select("isin", "lead_isin")


def late_tranches(tranches: DataFrame, post_log: DataFrame) -> DataFrame:
    """Tranches absent from the post log whose deal has a logged ISIN; the logged lead ISIN."""
    logged = post_log.groupBy("isin").agg(F.min("lead_isin").alias("_logged_lead"))
    t = tranches.select("isin", "lead_isin").join(logged, "isin", "left")
    per_deal = t.groupBy("lead_isin").agg(F.min("_logged_lead").alias("logged_lead_isin"))
    return (
        t.where(F.col("_logged_lead").isNull())
        .join(per_deal.where(F.col("logged_lead_isin").isNotNull()), "lead_isin")
        .select("isin", F.col("lead_isin").alias("deal_lead_isin"), "logged_lead_isin")
    )


def deal_number_collisions(post_log: DataFrame, docs: DataFrame) -> DataFrame:
    """Deal numbers held by two or more lead ISINs in the log or among posted file names."""
    logged = post_log.where(F.col("deal_number") > 0).select("deal_number", "lead_isin")
    posted = with_document(docs).where(F.col("deal_number").isNotNull()).select("deal_number", "lead_isin")
    pairs = logged.unionByName(posted).distinct()
    return (
        pairs.groupBy("deal_number")
        .agg(F.array_sort(F.collect_list("lead_isin")).alias("lead_isins"))
        .where(F.size("lead_isins") >= 2)
    )


def stale_pending_documents(docs: DataFrame, post_log: DataFrame) -> DataFrame:
    """Pending documents with their posting attempts, last note and whether posted elsewhere."""
    d = with_document(docs)
    pending = d.where(~F.col("posted")).select("file_name", "lead_isin")
    posted = d.where(F.col("posted")).select("lead_isin").distinct().withColumn("posted_elsewhere", F.lit(True))
    tries = post_log.groupBy("lead_isin").agg(
        F.countDistinct("run_id").alias("n_attempts"),
        F.max_by("post_note", F.struct("logged_at", "run_id")).alias("last_note"),
    )
    return (
        pending.join(tries, "lead_isin", "left")
        .join(posted, "lead_isin", "left")
        .select(
            "file_name", "lead_isin",
            F.coalesce("n_attempts", F.lit(0)).alias("n_attempts"),
            "last_note",
            F.coalesce("posted_elsewhere", F.lit(False)).alias("posted_elsewhere"),
        )
    )
