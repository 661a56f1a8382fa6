"""Audits and repairs of what was published: missing requests, rejected amounts, log
repairs, rank-flag backfills and tranche replacements.

Repairs never overwrite their input: they return (and the plans write) a new snapshot.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bondflow.operators.documents import DEAL_FIELDS, record
from bondflow.operators.issues import first_rows, number_tranches
from bondflow.operators.pages import read_requests
from bondflow.operators.terms import exclude_warrant_deals
from bondflow.operators.validate import rejected_rows
from bondflow.sources.deal_docs import document_json, stored_deals, tranche_array, with_document

NO_BOOKRUNNER_NOTE = "no original book runner info"
AMOUNT_FIELD = "CurrencyAmount"
LOG_COLUMNS = ["run_id", "isin", "lead_isin", "deal_number", "post_note", "logged_at"]


def audit_missing_requests(requests: DataFrame, post_log: DataFrame) -> DataFrame:
    """Requested ISINs (repeats kept) that never reached the post log."""
    return (
        requests.where(F.col("isin").isNotNull())
        .join(post_log.select("isin").distinct(), "isin", "left_anti")
        .select("pos", "isin")
    )


def requests_without_pages(requests: DataFrame, saved: DataFrame, pages: DataFrame) -> DataFrame:
    """Requested ISINs the issue table lacks and no register page covers, so ingestion cannot
    add them: (isin, pos, n_requests), compared exactly as written."""
    wanted = (
        requests.where(F.col("isin").isNotNull())
        .groupBy("isin")
        .agg(F.min("pos").alias("pos"), F.count(F.lit(1)).alias("n_requests"))
    )
    return (
        wanted.join(saved.select("isin"), "isin", "left_anti")
        .join(pages.select("isin"), "isin", "left_anti")
        .select("isin", "pos", "n_requests")
    )


def audit_amount_rejections(post_log: DataFrame, issues: DataFrame) -> DataFrame:
    """Issue rows whose post failed on the currency amount, with size and underwriter lists."""
    rejected = post_log.where(F.col("post_note").contains(AMOUNT_FIELD)).select("isin").distinct()
    return issues.join(rejected, "isin", "left_semi").select(
        "pos", "isin", "issue_size", "bookrunners", "bkr_parts", "comanagers", "cmgr_parts"
    )


def merge_receipts(post_log: DataFrame) -> DataFrame:
    """Each log row takes its deal's latest receipt (number and note), if there is one.

    The receipt per lead ISIN is a partial aggregate joined back, so a deal with very many
    log rows is combined map-side and its join can be split by adaptive execution.
    """
    receipts = (
        post_log.where(F.col("deal_number").isNotNull())
        .groupBy("lead_isin")
        .agg(F.max_by(F.struct("deal_number", "post_note"), F.struct("logged_at", "run_id")).alias("_r"))
    )
    r = post_log.join(receipts, "lead_isin", "left")
    has = F.col("_r").isNotNull()
    return r.select(
        "run_id", "isin", "lead_isin",
        F.when(has, F.col("_r.deal_number")).otherwise(F.col("deal_number")).alias("deal_number"),
        F.when(has, F.col("_r.post_note")).otherwise(F.col("post_note")).alias("post_note"),
        "logged_at",
    )


def recovered_numbers(docs: DataFrame) -> DataFrame:
    """(isin, deal_number) from posted file names: the largest number per ISIN."""
    posted = docs.select(
        F.regexp_extract("file_name", r"^(.*)_([0-9]+)\.json$", 1).alias("isin"),
        F.regexp_extract("file_name", r"^(.*)_([0-9]+)\.json$", 2).try_cast("bigint").alias("n"),
    ).where(F.col("n").isNotNull() & (F.col("isin") != ""))
    return posted.groupBy("isin").agg(F.max("n").alias("recovered"))


def recover_deal_numbers(post_log: DataFrame, docs: DataFrame) -> DataFrame:
    """Log rows take the number their ISIN was posted under, when there is one."""
    r = post_log.join(recovered_numbers(docs), "isin", "left")
    return r.select(
        "run_id", "isin", "lead_isin", F.coalesce("recovered", "deal_number").alias("deal_number"), "post_note", "logged_at"
    )


def propagate_lead_outcome(post_log: DataFrame) -> DataFrame:
    """In deals with several log rows, every row takes the lead row's number and, if not
    null, its note. The latest lead row wins; deals without a lead row are unchanged."""
    is_lead = F.col("isin") == F.col("lead_isin")
    per_deal = post_log.groupBy("lead_isin").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by(F.struct("deal_number", "post_note"), F.when(is_lead, F.struct("logged_at", "run_id"))).alias("_lead"),
        F.max(is_lead.cast("int")).alias("_has_lead"),
    )
    r = post_log.join(per_deal, "lead_isin", "left")
    apply = (F.col("_n") > 1) & (F.col("_has_lead") == 1)
    return r.select(
        "run_id", "isin", "lead_isin",
        F.when(apply, F.col("_lead.deal_number")).otherwise(F.col("deal_number")).alias("deal_number"),
        F.when(apply & F.col("_lead.post_note").isNotNull(), F.col("_lead.post_note"))
        .otherwise(F.col("post_note")).alias("post_note"),
        "logged_at",
    )


def repair_post_log(post_log: DataFrame, docs: DataFrame) -> DataFrame:
    """Recovered numbers first, then the lead row's outcome copied across each deal."""
    return propagate_lead_outcome(recover_deal_numbers(post_log, docs))


def rank_backfill_candidates(post_log: DataFrame) -> DataFrame:
    """Deal numbers above 0 with more than one log row and no missing-bookrunner note."""
    return (
        post_log.where(F.col("deal_number").isNotNull())
        .groupBy("deal_number")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.bool_or(F.coalesce(F.col("post_note").contains(NO_BOOKRUNNER_NOTE), F.lit(False))).alias("_flag"),
        )
        .where((F.col("deal_number") > 0) & (F.col("n_rows") > 1) & ~F.col("_flag"))
        .select("deal_number", "n_rows")
    )


def with_tranches(doc: str, tranches) -> object:
    """The document struct with its ``Tranches`` replaced; every other field unchanged."""
    values = {name: F.col(f"{doc}.{name}") for name, _ in DEAL_FIELDS}
    values["Tranches"] = tranches
    return record(DEAL_FIELDS, values)


def backfill_rank_flags(post_log: DataFrame, docs: DataFrame) -> DataFrame:
    """Stored deals with ``changed``, ``n_tranches_set`` and the new ``body``.

    Candidate deals get ``IsRankEligible`` true on every tranche; other documents keep
    their body byte for byte.
    """
    cands = rank_backfill_candidates(post_log).select("deal_number", F.lit(True).alias("changed"))
    s = stored_deals(docs).join(cands, "deal_number", "left").withColumn("changed", F.coalesce("changed", F.lit(False)))
    tranches = F.coalesce(F.col("doc.Tranches"), F.array())
    n_set = F.size(F.filter(tranches, lambda t: ~F.coalesce(t["IsRankEligible"], F.lit(False))))
    flagged = F.transform(tranches, lambda t: t.withField("IsRankEligible", F.lit(True)))
    new_body = document_json(with_tranches("doc", flagged))
    return s.select(
        "file_name", "deal_number", "changed",
        F.when(F.col("changed"), n_set).otherwise(0).cast("int").alias("n_tranches_set"),
        F.when(F.col("changed"), new_body).otherwise(F.col("body")).alias("body"),
        "written_at",
    )


def store_snapshot(docs: DataFrame, changes: DataFrame) -> DataFrame:
    """Every document of the store (file_name, body, written_at), with the bodies in ``changes``
    (file_name, body) and all others byte for byte."""
    new = changes.select("file_name", F.col("body").alias("_new"))
    return docs.join(new, "file_name", "left").select("file_name", F.coalesce("_new", "body").alias("body"), "written_at")


def latest_corrections(corrections: DataFrame) -> DataFrame:
    """Per deal number, the correction prepared last (ties: greatest body)."""
    return corrections.groupBy("deal_number").agg(
        F.max_by("body", F.struct("prepared_at", "body")).alias("correction")
    )


def replace_tranches(docs: DataFrame, corrections: DataFrame) -> DataFrame:
    """Stored deals with the latest correction's tranches when it is a JSON array.

    Returns (file_name, deal_number, replaced, n_tranches, tranche_isins, body, written_at,
    old_doc, new_tranches); deal-level fields of the document stay as they were.
    """
    s = stored_deals(docs).join(latest_corrections(corrections), "deal_number", "left")
    new_t = tranche_array(F.col("correction"))
    s = s.withColumn("_new", new_t).withColumn("replaced", F.col("_new").isNotNull())
    result = F.when(F.col("replaced"), F.col("_new")).otherwise(F.coalesce("doc.Tranches", F.array()))
    return s.select(
        "file_name", "deal_number", "replaced",
        F.size(result).cast("int").alias("n_tranches"),
        F.transform(result, lambda t: F.get(t["ISINs"], 0)).alias("tranche_isins"),
        F.when(F.col("replaced"), document_json(with_tranches("doc", F.col("_new")))).otherwise(F.col("body")).alias("body"),
        "written_at",
        F.col("doc.Tranches").alias("old_tranches"),
        F.col("_new").alias("new_tranches"),
    )


def orphan_corrections(docs: DataFrame, corrections: DataFrame) -> DataFrame:
    """Corrections that name a deal number the store does not hold."""
    stored = stored_deals(docs).select("deal_number").distinct()
    return corrections.join(stored, "deal_number", "left_anti")


def correction_impact(replaced: DataFrame) -> DataFrame:
    """For each applied correction: tranche counts, amounts and rank-eligible counts, before and after."""
    def amount(col):
        known = F.filter(F.coalesce(col, F.array()), lambda t: t["CurrencyAmount"].isNotNull())
        total = F.aggregate(
            known, F.lit(0).cast("decimal(28,2)"), lambda a, t: (a + t["CurrencyAmount"]).cast("decimal(28,2)")
        )
        return F.when(F.size(known) > 0, total)

    def eligible(col):
        return F.size(F.filter(F.coalesce(col, F.array()), lambda t: F.coalesce(t["IsRankEligible"], F.lit(False))))

    r = replaced.where("replaced")
    return r.select(
        "deal_number",
        F.size(F.coalesce("old_tranches", F.array())).cast("int").alias("old_tranches"),
        F.size("new_tranches").cast("int").alias("new_tranches"),
        amount(F.col("old_tranches")).alias("old_amount"),
        amount(F.col("new_tranches")).alias("new_amount"),
        eligible(F.col("old_tranches")).cast("int").alias("old_eligible"),
        eligible(F.col("new_tranches")).cast("int").alias("new_eligible"),
    )


def request_progress(requests: DataFrame, pages: DataFrame, issues: DataFrame, post_log: DataFrame, docs: DataFrame) -> DataFrame:
    """The furthest stage of every requested ISIN: (isin, pos, stage).

    Each table gives evidence that an ISIN reached a stage, and the first one in the
    order below counts. A document stands for its lead ISIN and its tranches' first ISINs.
    """
    read = with_document(docs)
    firsts = F.transform(F.coalesce("doc.Tranches", F.array()), lambda t: F.get(t["ISINs"], 0))
    held = read.withColumn("isin", F.explode(F.concat(F.array("lead_isin"), firsts)))
    evidence = {
        "posted": held.where("posted AND deal_number IS NOT NULL"),
        "excluded": exclude_warrant_deals(number_tranches(issues)).where("excluded"),
        "failed": post_log.where("deal_number = 0"),
        "built": held.where(~F.col("posted") & F.col("file_name").endswith(".json")),
        "rejected": rejected_rows(first_rows(issues)),
        "saved": issues,
        "fetched": pages,
        "requested": requests,
    }
    found = [rows.select("isin", F.lit(i).alias("level")) for i, rows in enumerate(evidence.values())]
    furthest = reduce(DataFrame.unionByName, found).groupBy("isin").agg(F.min("level").alias("level"))
    names = F.array(*map(F.lit, evidence))
    return read_requests(requests).join(furthest, "isin").select("isin", "pos", F.get(names, F.col("level")).alias("stage"))
