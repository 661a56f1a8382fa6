"""Company ids that were unknown when a deal document was written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bondflow.operators import deals
from bondflow.operators import issues as iss
from bondflow.operators.audit import store_snapshot
from bondflow.session import cut_lineage
from bondflow.sources.deal_docs import document_json, with_document

UNKNOWN = -1


def resolve_stored_ids(docs: DataFrame, issues: DataFrame, ids: DataFrame) -> DataFrame:
    """Ids found for the -1 entries of stored documents: (file_name, field, tranche_no, member_no, company_id).

    An issuer is looked up by the name in the first issue row of the document's lead ISIN. A member
    gets the id of the same place in the tranche's syndicate as built today, if both syndicates are
    equally long and both members have the same title. Other ids never change.
    """
    first = cut_lineage(iss.first_rows(issues))
    read = with_document(docs).where("parsed")
    issuers = ids.where("kind = 'issuer'").select(F.col("name").alias("issuer_name"), "company_id")
    owners = read.where(F.col("doc.IssuerId") == UNKNOWN).select("file_name", F.col("lead_isin").alias("isin"))
    nothing = F.lit(None).cast("int")
    found_issuers = owners.join(first.select("isin", "issuer_name"), "isin").join(issuers, "issuer_name").select(
        "file_name", F.lit("IssuerId").alias("field"), nothing.alias("tranche_no"), nothing.alias("member_no"), "company_id"
    )
    tranches = read.select("file_name", F.posexplode("doc.Tranches").alias("tranche_no", "t"))
    members = tranches.select(
        "file_name", "tranche_no", F.get("t.ISINs", 0).alias("isin"), F.size("t.Syndicate").alias("n"), F.posexplode("t.Syndicate").alias("member_no", "m")
    ).where(F.col("m.Id") == UNKNOWN)
    built = deals.build_syndicate_rows(first, ids)
    sizes = built.groupBy("isin").agg(F.count(F.lit(1)).alias("n"))
    titled = built.select("isin", "member_no", F.col("bank_title_id").alias("title"), "company_id").join(sizes, "isin")
    found_members = members.withColumn("title", F.get("m.BankTitleIds", 0)).join(titled, ["isin", "member_no", "n", "title"]).select(
        "file_name", F.lit("Syndicate.Id").alias("field"), "tranche_no", "member_no", "company_id"
    )
    return found_issuers.unionByName(found_members).where(F.col("company_id") != UNKNOWN)


def with_resolved_ids(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Every document of the store, with the ids in ``found`` filled in and all others byte for byte."""
    place = F.concat_ws(":", "tranche_no", "member_no")
    per_file = found.groupBy("file_name").agg(
        F.max(F.when(F.col("field") == "IssuerId", F.col("company_id"))).alias("issuer"),
        F.map_from_entries(F.collect_list(F.when(F.col("field") != "IssuerId", F.struct(place, "company_id")))).alias("members"),
    )

    def filled(tranche: Column, i: Column) -> Column:
        def member(m: Column, j: Column) -> Column:
            return m.withField("Id", F.coalesce(F.try_element_at("members", F.concat_ws(":", i, j)), m["Id"]))

        return tranche.withField("Syndicate", F.transform(tranche["Syndicate"], member))

    doc = F.col("doc").withField("IssuerId", F.coalesce("issuer", "doc.IssuerId")).withField("Tranches", F.transform("doc.Tranches", filled))
    # Parsed once: filling in ids reads the document field by field.
    parsed = cut_lineage(with_document(docs).join(per_file, "file_name").select("file_name", "doc", "issuer", "members"))
    changed = parsed.select("file_name", document_json(doc).alias("body"))
    return store_snapshot(docs, changed)
