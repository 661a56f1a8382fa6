"""Stored deal documents: file names, JSON bodies, and the parsed document.

A posted document is named ``<lead_isin>_<deal_number>.json``; a pending one
``<lead_isin>.json``. Bodies may start with a byte-order mark, may be cut short, and may
omit template fields (which then mean null). Bodies are parsed with the fixed document
schema, so every job sees the same typed fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bondflow.operators.documents import DEAL_TYPE, TRANCHE_TYPE

BOM = "\ufeff"  # byte-order mark some bodies start with


def clean_body(body="body") -> Column:
    return F.regexp_replace(F.col(body) if isinstance(body, str) else body, "^" + BOM, "")


def is_json_object(text: Column) -> Column:
    return F.json_object_keys(text).isNotNull()


def with_document(docs: DataFrame) -> DataFrame:
    """Adds ``lead_isin``, ``deal_number`` (null when pending), ``posted``, ``parsed`` and ``doc``."""
    name = F.col("file_name")
    body = clean_body()
    parsed = F.coalesce(is_json_object(body), F.lit(False))
    return (
        docs.withColumn("lead_isin", F.regexp_extract(name, r"^([^_]*?)(?:_.*|\.json)$", 1))
        .withColumn("deal_number", F.regexp_extract(name, r"_([0-9]+)\.json$", 1).try_cast("bigint"))
        .withColumn("posted", name.contains("_"))
        .withColumn("parsed", parsed)
        .withColumn("doc", F.when(parsed, F.from_json(body, DEAL_TYPE)))
    )


def read_deal_documents(docs: DataFrame) -> DataFrame:
    d = with_document(docs)
    return d.select(
        "file_name", "lead_isin", "deal_number", "parsed",
        F.col("doc.IssuerId").alias("issuer_id"),
        F.transform("doc.Tranches", lambda t: F.get(t["ISINs"], 0)).alias("tranche_isins"),
    )


def stored_deals(docs: DataFrame) -> DataFrame:
    """Posted documents (``<isin>_<number>.json``) with a parseable body."""
    return with_document(docs).where(F.col("posted") & F.col("deal_number").isNotNull() & F.col("parsed"))


def tranche_array(text: Column) -> Column:
    """A JSON array of tranches, or null when the text is not one."""
    return F.when(F.json_array_length(text).isNotNull(), F.from_json(text, f"array<{TRANCHE_TYPE}>"))


def document_json(doc: Column) -> Column:
    """A document as JSON text with every field written, nulls included."""
    return F.to_json(doc, {"ignoreNullFields": "false"})


def read_document_files(spark, folder: str) -> DataFrame:
    """A folder of deal documents, one JSON file each, as (file_name, body, written_at)."""
    files = spark.read.text(folder, wholetext=True).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("body"),
        F.col("_metadata.file_modification_time").alias("written_at"),
    )
    return files


def write_documents(documents: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Deal documents as JSON Lines, null fields written out, one line per deal.

    ``documents`` has ``lead_isin`` and the nested ``document``."""
    documents.select("lead_isin", F.col("document")).write.mode(mode).option("ignoreNullFields", "false").json(path)


def read_documents(spark, path: str) -> DataFrame:
    """What ``write_documents`` wrote: (lead_isin, body, doc), the document as text and parsed."""
    rows = spark.read.schema("lead_isin string, document string").json(path)
    return rows.select("lead_isin", F.col("document").alias("body"), F.from_json("document", DEAL_TYPE).alias("doc"))


def describe_documents(documents: DataFrame) -> DataFrame:
    """What each document of ``read_documents`` holds: issuer, ISINs, total size and members, and the
    fewest fields found in the deal, in any tranche and in any member."""
    members = F.flatten(F.transform("tranches", lambda t: F.from_json(t, "struct<Syndicate:array<string>>")["Syndicate"]))
    # Columns of their own, as each is used more than once and would be parsed again each time.
    texts = documents.withColumn("tranches", F.from_json("body", "struct<Tranches:array<string>>")["Tranches"]).withColumn("members", members)

    def fields(objects: str) -> Column:
        return F.array_min(F.transform(objects, lambda o: F.size(F.json_object_keys(o))))

    zero = F.lit(0).cast("decimal(28,2)")
    total = F.aggregate("doc.Tranches", zero, lambda acc, t: (acc + F.coalesce(t["CurrencyAmount"], zero)).cast("decimal(28,2)"))
    return texts.select(
        "lead_isin", F.col("doc.IssuerId").alias("issuer_id"), F.transform("doc.Tranches", lambda t: F.get(t["ISINs"], 0)).alias("tranche_isins"),
        total.alias("total_millions"), F.size("members").alias("n_members"), F.size(F.json_object_keys("body")).alias("n_deal_fields"),
        fields("tranches").alias("n_tranche_fields"), fields("members").alias("n_member_fields"),
    )
