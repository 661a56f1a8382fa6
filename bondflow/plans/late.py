"""Late tranches: issue rows that arrive after their deal was published.

Such a tranche joins the stored document of its deal, which keeps its file name, number and
deal-level fields, so no deal is ever published a second time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bondflow.functions.columns import iso_midnight
from bondflow.operators import companies, deals, validate
from bondflow.operators import issues as iss
from bondflow.operators.audit import with_tranches
from bondflow.operators.common import sized_broadcast
from bondflow.operators.document_diff import deal_texts, differing_fields, tranche_texts
from bondflow.session import cut_lineage
from bondflow.sources.deal_docs import document_json, stored_deals


def published_tranches(docs: DataFrame) -> DataFrame:
    """(file_name, deal_number, place, isin, tranche) of every tranche in posted documents;
    ``isin`` is the tranche's first one."""
    held = stored_deals(docs).select("file_name", "deal_number", F.posexplode("doc.Tranches").alias("place", "tranche"))
    return held.withColumn("isin", F.get("tranche.ISINs", 0))


def deals_in_store(tranches: DataFrame, published: DataFrame) -> DataFrame:
    """Deals with a published ISIN: (lead_isin, file_name, deal_number) of the document that holds
    the first such ISIN; if several do, the one with the largest number."""
    found = tranches.select("isin", "lead_isin", "tranche_no").join(published.select("isin", "file_name", "deal_number"), "isin")
    first = F.min_by(F.struct("file_name", "deal_number"), F.struct("tranche_no", -F.col("deal_number"), "file_name"))
    return found.groupBy("lead_isin").agg(first.alias("d")).select("lead_isin", "d.*")


def update_late_deals(issues: DataFrame, companies_df: DataFrame, aliases: DataFrame, codes: DataFrame, docs: DataFrame,
                      isins: DataFrame | None = None, tranches: DataFrame | None = None,
                      published: DataFrame | None = None, ids: DataFrame | None = None) -> DataFrame:
    """Posted documents that gain tranches: (file_name, deal_number, late_isins, tranche_isins, body).

    Late are valid issue rows of a deal in the store whose ISIN no document publishes; with
    ``isins``, only in deals that contain one of them. All tranches are ordered by series as
    text, then ISIN; stored ones without an issue row come last, in stored order. ``tranches`` are
    the numbered tranches of ``issues`` (isin, lead_isin, tranche_no), ``published`` the ``published_tranches`` of ``docs`` and ``ids`` the
    resolved names of ``issues``, for callers that have them.
    """
    if tranches is None:
        tranches = cut_lineage(iss.number_tranches(issues).select("isin", "lead_isin", "tranche_no"))
    if published is None:
        published = cut_lineage(published_tranches(docs))
    stored = deals_in_store(tranches, published)
    if isins is not None:
        chosen = tranches.join(isins.select("isin").distinct(), "isin", "left_semi").select("lead_isin").distinct()
        stored = stored.join(chosen, "lead_isin", "left_semi")
    unpublished = cut_lineage(
        tranches.select("isin", "lead_isin", "tranche_no").join(published.select("isin").distinct(), "isin", "left_anti")
        .join(stored, "lead_isin").select("isin", "lead_isin", "tranche_no", "file_name")
    )
    # Few issue rows are late, so the table is narrowed down to theirs before whole rows are moved.
    own = cut_lineage(issues.join(sized_broadcast(unpublished.select("isin")), "isin", "left_semi"))
    unusable = validate.rejected_rows(iss.first_rows(own)).select("isin")
    numbered = cut_lineage(unpublished.join(unusable, "isin", "left_anti"))
    late = numbered.select("isin", "file_name")
    rows = cut_lineage(deals.tranche_rows(iss.deal_rows(own).join(numbered.drop("file_name"), "isin"), codes))
    if ids is None:
        ids = companies.resolve_names(issues, companies_df, aliases)
    members = deals.syndicates(deals.member_rows(rows), ids, rows.select("isin"))
    built = deals.with_tranche_record(rows, members).select("isin", "tranche").join(late, "isin")
    changed = sized_broadcast(late.select("file_name").distinct())
    series = iss.derive_series_keys(iss.first_rows(issues)).select("isin", "series", F.lit(True).alias("known"))
    kept = published.select("file_name", "isin", "tranche", "place", F.lit(False).alias("late")).join(changed, "file_name", "left_semi")
    new = built.select("file_name", "isin", "tranche", F.lit(-1).alias("place"), F.lit(True).alias("late"))
    known = F.coalesce("known", F.lit(False))
    entry = F.struct(
        (~known).alias("last"), F.when(known, F.col("series")).alias("series"), F.when(known, F.col("isin")).alias("by_isin"),
        "place", "isin", "late", "tranche",
    )
    # One document's tranches form one row, as everywhere in the deal store.
    merged = kept.unionByName(new).join(series, "isin", "left").groupBy("file_name").agg(
        F.collect_list(entry).alias("all")
    ).withColumn("all", F.array_sort("all", lambda a, b: _compare(a, b)))
    return stored_deals(docs).join(merged, "file_name").select(
        "file_name", "deal_number",
        F.transform(F.filter("all", lambda x: x["late"]), lambda x: x["isin"]).alias("late_isins"),
        F.transform("all", lambda x: x["isin"]).alias("tranche_isins"),
        document_json(with_tranches("doc", F.transform("all", lambda x: x["tranche"]))).alias("body"),
    )


def _compare(a, b):
    """Order of two entries: by their first four fields, nulls first."""
    keys = [F.struct(x["last"], x["series"], x["by_isin"], x["place"]) for x in (a, b)]
    return F.when(keys[0] < keys[1], -1).when(keys[0] > keys[1], 1).otherwise(0)


def late_log(changes: DataFrame) -> DataFrame:
    """Post-log rows (isin, lead_isin, deal_number, post_note) of the tranches that documents gained."""
    return changes.select(
        F.explode("late_isins").alias("isin"), F.regexp_extract("file_name", r"^([^_]*)_", 1).alias("lead_isin"),
        "deal_number", F.lit(None).cast("string").alias("post_note"),
    )


def deal_document_diff(issues: DataFrame, companies_df: DataFrame, aliases: DataFrame, codes: DataFrame, docs: DataFrame) -> DataFrame:
    """Fields in which a posted document differs from its deal as built from ``issues``.

    A document's deal is the one that contains its lead ISIN; documents without such a deal give
    no rows. Only those deals are built, and their tranches are compared one by one, so no
    document is put together. See ``document_diff.differing_fields`` for the result.
    """
    tranches = iss.number_tranches(issues)
    stored = stored_deals(docs).select("file_name", F.col("lead_isin").alias("isin"))
    deal_of = cut_lineage(tranches.select("isin", "lead_isin").join(stored, "isin").select("lead_isin", "file_name"))
    wanted = tranches.join(deal_of.select("lead_isin").distinct(), "lead_isin", "left_semi")
    rows = cut_lineage(deals.tranche_rows(wanted, codes))
    ids = cut_lineage(companies.resolve_names(issues, companies_df, aliases))
    members = deals.syndicates(deals.member_rows(rows, any_size=True), ids, rows.select("isin"))
    built = deals.with_tranche_record(rows, members).join(deal_of, "lead_isin")
    issuers = ids.where("kind = 'issuer'").select(F.col("name").alias("issuer_name"), "company_id")
    lead = rows.where("tranche_no = 0").join(issuers, "issuer_name", "left").join(deal_of, "lead_isin")

    def dated(day: str) -> Column:
        return F.struct(iso_midnight(day).alias("Date"))

    deal = F.struct(
        F.coalesce("company_id", F.lit(-1)).alias("IssuerId"), dated("pricing_dt").alias("AnnouncementComplexDate"),
        dated("pricing_dt").alias("PricingComplexDate"), dated("settlement_dt").alias("SettlementComplexDate"),
    )
    no_isin = F.lit(None).cast("string").alias("isin")
    rebuilt = built.select("file_name", "isin", tranche_texts(F.col("tranche")).alias("texts")).unionByName(
        lead.select("file_name", no_isin, deal_texts(deal).alias("texts"))
    )
    known = stored_deals(docs).join(deal_of.select("file_name"), "file_name", "left_semi")
    old = published_tranches(docs).join(deal_of.select("file_name"), "file_name", "left_semi").where("isin IS NOT NULL").groupBy("file_name", "isin").agg(F.min_by("tranche", "place").alias("tranche"))
    old = old.select("file_name", "isin", tranche_texts(F.col("tranche")).alias("texts")).unionByName(
        known.select("file_name", no_isin, deal_texts(F.col("doc")).alias("texts"))
    )
    return differing_fields(old, rebuilt)
