"""One run over the request list: from register pages to published deals, with every request's outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondflow.operators import issues as iss
from bondflow.operators import terms, validate
from bondflow.operators.pages import read_requests
from bondflow.plans import build, enrich
from bondflow.plans.ingest import ingest, issue_table
from bondflow.plans.publish import read_store
from bondflow.session import cut_lineage, path_exists
from bondflow.sources.deal_docs import with_document
from bondflow.sources.tables import ISSUE_PAGE_FIELDS, LIST_COLUMNS, SCHEMAS

OUTCOME_SCHEMA = "isin string, outcome string, post_note string"


def rows_to_build(issues: DataFrame, filings: DataFrame, aliases: DataFrame) -> DataFrame:
    """Issue rows as deals are built from them.

    Rows taken from pages (their lists are null) lose white space around their values, are null where
    nothing is left, and get the underwriter lists of their prospectus, if any; saved rows stay as they are.
    """
    new = F.col(LIST_COLUMNS[0]).isNull()
    fields = [F.when(new, F.nullif(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""), F.lit(""))).otherwise(F.col(c)).alias(c) for c in ISSUE_PAGE_FIELDS]
    rows = cut_lineage(issues.select("pos", *fields, *LIST_COLUMNS))
    found = enrich.underwriter_lists(rows, filings, aliases).where("table_no IS NOT NULL")
    found = found.join(rows.where(new).select("isin").distinct(), "isin", "left_semi")
    found = found.select("isin", *[enrich.list_literal(F.col(c)).alias(f"found_{c}") for c in LIST_COLUMNS])
    lists = [F.coalesce(c, f"found_{c}", F.lit("[]")).alias(c) for c in LIST_COLUMNS]
    # Only rows that lack a list are joined; the saved table, which grows with every run, stays where it is.
    lacking = F.array_contains(F.array(*[F.col(c).isNull() for c in LIST_COLUMNS]), True)
    filled = rows.where(lacking).join(found, "isin", "left").select("pos", *ISSUE_PAGE_FIELDS, *lists)
    return cut_lineage(rows.where(~lacking).select("pos", *ISSUE_PAGE_FIELDS, *LIST_COLUMNS).unionByName(filled))


def posted_documents(docs: DataFrame) -> DataFrame:
    """(file_name, deal_number, lead_isin, firsts) of posted documents; ``firsts`` has the first ISIN of
    each tranche, none if the document is unreadable."""
    firsts = F.transform(F.coalesce("doc.Tranches", F.array()), lambda t: F.get(t["ISINs"], 0))
    return with_document(docs).where("posted AND deal_number IS NOT NULL").select("file_name", "deal_number", "lead_isin", firsts.alias("firsts"))


def published_isins(posted: DataFrame, post_log: DataFrame) -> DataFrame:
    """Distinct ISINs that one of the ``posted_documents`` holds or that the post log has with a number above 0. A
    document holds its lead and the first ISIN of each tranche; an unreadable one holds its lead only."""
    held = posted.select(F.explode(F.concat(F.array("lead_isin"), "firsts")).alias("isin"))
    return held.unionByName(post_log.where("deal_number > 0").select("isin")).where("isin IS NOT NULL").distinct()


def outcomes_before_sending(requests: DataFrame, issues: DataFrame, tranches: DataFrame, published: DataFrame) -> DataFrame:
    """(isin, outcome, post_note) per requested ISIN; ``outcome`` is null for those whose deal is to be sent.

    ``tranches`` are the numbered tranches of ``issues``. The first that applies counts: no page,
    published before, excluded, rejected, late.
    """
    excluded = terms.exclude_warrant_deals(tranches).where("excluded").select("isin", F.lit(True).alias("excluded"))
    begun = tranches.join(published, "isin", "left_semi").select("lead_isin").distinct()
    followers = tranches.join(begun, "lead_isin", "left_semi").select("isin", F.lit(True).alias("late"))
    first = validate.with_reason(iss.first_rows(issues)).select("isin", "reason", F.lit(True).alias("saved"))
    asked = read_requests(requests).select("isin")
    for evidence in (first, published.withColumn("published", F.lit(True)), excluded, followers):
        asked = asked.join(evidence, "isin", "left")
    outcome = (
        F.when(F.col("saved").isNull(), "no page").when(F.col("published"), "published before").when(F.col("excluded"), "excluded")
        .when(F.col("reason").isNotNull(), "rejected").when(F.col("late"), "late")
    )
    return asked.select("isin", outcome.alias("outcome"), F.when(outcome == "rejected", F.col("reason")).alias("post_note"))


def publish_requests(spark: SparkSession, requests: DataFrame, pages: DataFrame, filings: DataFrame, saved: DataFrame,
                     companies: DataFrame, aliases: DataFrame, codes: DataFrame, post_log: DataFrame, docs: DataFrame,
                     out_dir: str) -> DataFrame:
    """Ingests, enriches, builds and publishes what is requested; returns (isin, outcome, post_note).

    ``out_dir`` gets the new issue rows (``issues``), the deal store with updated documents
    (``store``) and each run's outcomes (``outcomes``). Another run on the same folder goes on from
    there: what was posted is then published before, and a failed deal is sent again once its
    document differs. Only deals with a requested ISIN are sent.
    """
    issues_path, store, outcomes_path = (f"{out_dir}/{name}" for name in ("issues", "store", "outcomes"))
    ingest(spark, requests, pages, saved, issues_path)
    issues = rows_to_build(issue_table(spark, saved, issues_path), filings, aliases)
    held = docs.select("file_name", "body", "written_at")
    if (earlier := read_store(spark, store)) is not None:
        held = held.unionByName(earlier.select("file_name", "body", F.col("posted_at").alias("written_at")))
    log_path, updates_path = f"{store}/post_log", f"{store}/updates"
    logged = post_log.select("isin", "deal_number")
    if path_exists(spark, log_path):
        logged = logged.unionByName(spark.read.schema(build.POST_LOG_SCHEMA).parquet(log_path).select("isin", "deal_number"))
    if path_exists(spark, updates_path):
        held = held.unionByName(spark.read.schema(SCHEMAS["deal_docs"]).parquet(updates_path))
    posted_before = cut_lineage(posted_documents(held))
    tranches = cut_lineage(iss.number_tranches(issues).select("isin", "lead_isin", "tranche_no", "special_bond_type"))
    known = cut_lineage(outcomes_before_sending(requests, issues, tranches, cut_lineage(published_isins(posted_before, logged))))

    # Late tranches join their document where it can be read; without one there is nothing to send.
    readable = tranches.join(posted_before.select(F.explode("firsts").alias("isin")), "isin", "left_semi").select("lead_isin").distinct()
    joining = tranches.join(readable, "lead_isin", "left_semi").select("isin")
    joining = known.where("outcome = 'late'").join(joining, "isin", "left_semi").select("isin")
    sent = cut_lineage(known.where("outcome IS NULL").select("isin").unionByName(joining))
    build.build_and_publish(spark, issues, companies, aliases, codes, None, store, isins=sent, published_docs=docs, tranches=tranches)

    log = spark.read.schema(build.POST_LOG_SCHEMA).parquet(log_path)
    # Of a deal that failed more than once, or was posted later, the best outcome counts.
    ended = log.groupBy("isin").agg(F.max(F.struct("deal_number", "post_note")).alias("end"))
    posted = F.coalesce(F.col("end.deal_number") > 0, F.lit(False))
    outcome = F.coalesce("outcome", F.when(posted, "posted").otherwise("failed"))
    note = F.when(F.col("outcome").isNotNull(), F.col("post_note")).when(~posted, F.col("end.post_note"))
    result = cut_lineage(known.join(ended, "isin", "left").select("isin", outcome.alias("outcome"), note.alias("post_note")))
    result.write.mode("append").parquet(outcomes_path)
    return result
