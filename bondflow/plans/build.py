"""Deal building and the combined build-and-publish run.

Deal building validates issue rows (quarantining what it cannot use), keeps the deals
not yet logged, splits off warrant deals, and builds one document per deal with its
parse log. Build-and-publish then sends the documents to the store and logs every
outcome, so that a rerun resumes where the last one stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondflow.operators import companies, deals, publish as pb, terms, validate
from bondflow.operators import issues as iss
from bondflow.operators.common import last_by
from bondflow.plans import late
from bondflow.plans.publish import publish, read_store
from bondflow.session import cut_lineage, path_exists
from bondflow.sources.deal_docs import document_json, with_document
from bondflow.sources.tables import SCHEMAS


def build(issues: DataFrame, companies_df: DataFrame, aliases: DataFrame, codes: DataFrame,
          post_log: DataFrame | None = None, isins: DataFrame | None = None,
          rejects_path: str | None = None, published_deals: DataFrame | None = None,
          ids: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Returns (documents, exclusions).

    Documents: one row per deal to build (lead_isin, isins, document, parse_notes, body).
    Deals come from the whole table, so a pending deal keeps all its tranches. With
    ``post_log`` (any table with an ``isin`` column: a post log or an earlier parse log),
    deals whose ISINs are all logged are skipped; with ``isins``, only deals containing
    one of them are built. Deals with an ISIN in ``published_deals`` (all tranches of deals with a
    published one) are left out: their late tranches join the stored document instead. ``ids`` are
    the resolved names of ``issues``, for callers that have them.
    """
    checked = validate.with_reason(issues)
    if rejects_path is not None:
        checked.where(F.col("reason").isNotNull()).select("pos", "isin", "reason").write.mode("overwrite").parquet(rejects_path)
    usable = checked.where("reason IS NULL").drop("reason")
    # Deals are chosen by their numbered ISINs alone; whole rows are moved once, for the chosen ones.
    tranches = cut_lineage(iss.number_tranches(usable).select("isin", "lead_isin", "tranche_no", "special_bond_type"))
    todo = tranches
    if post_log is not None:
        todo = todo.join(pb.pending_deals(tranches, post_log).select("isin"), "isin", "left_semi")
    if isins is not None:
        chosen = todo.join(isins.select("isin").distinct(), "isin", "left_semi").select("lead_isin").distinct()
        todo = todo.join(chosen, "lead_isin", "left_semi")
    if published_deals is not None:
        todo = todo.join(published_deals.select("isin"), "isin", "left_anti")
    flags = cut_lineage(terms.exclude_warrant_deals(todo))
    kept = tranches.join(flags.where(~F.col("excluded")).select("isin"), "isin", "left_semi").drop("special_bond_type")
    if ids is None:
        ids = cut_lineage(companies.resolve_names(issues, companies_df, aliases))
    built = deals.build_deals(iss.deal_rows(usable).join(kept, "isin"), ids, codes).withColumn("body", document_json(F.col("document")))
    return built, flags


def deal_documents(issues: DataFrame, companies_df: DataFrame, aliases: DataFrame, codes: DataFrame) -> DataFrame:
    """One document per deal (see ``deals.build_deals``), without warrant deals and without tranches
    whose first row is unusable. The first tranche left leads; a deal with none left has no document."""
    tranches = cut_lineage(validate.with_reason(iss.number_tranches(issues)))
    # Tranches are chosen and numbered again without the rest of their rows, which are then moved once.
    keys = tranches.select("isin", "lead_isin", "tranche_no", "special_bond_type", "reason")
    kept = keys.join(terms.exclude_warrant_deals(keys).where("excluded").select("isin"), "isin", "left_anti").where("reason IS NULL")
    leads = kept.groupBy("lead_isin").agg(F.min_by("isin", "tranche_no").alias("_lead"), F.min("tranche_no").alias("_first"))
    numbers = kept.join(leads, "lead_isin").select("isin", F.col("_lead").alias("lead_isin"), (F.col("tranche_no") - F.col("_first")).alias("tranche_no"))
    rows = tranches.drop("lead_isin", "tranche_no", "reason").join(numbers, "isin")
    return deals.build_deals(rows, cut_lineage(companies.resolve_names(issues, companies_df, aliases)), codes)


PARSE_LOG_SCHEMA = "isin string, lead_isin string, parse_notes array<string>, run_id bigint"


def build_resumable(spark: SparkSession, issues: DataFrame, companies_df: DataFrame, aliases: DataFrame,
                    codes: DataFrame, out_dir: str, run_id: int) -> DataFrame:
    """Builds the deals not yet in the parse log under ``out_dir`` and appends their parse
    log, documents and rejects there; returns the documents of this run."""
    log_path = f"{out_dir}/parse_log"
    parsed = spark.read.schema(PARSE_LOG_SCHEMA).parquet(log_path) if path_exists(spark, log_path) else None
    built, _ = build(issues, companies_df, aliases, codes, parsed, rejects_path=f"{out_dir}/rejects/run={run_id}")
    built = cut_lineage(built)
    # The log comes last: deals of a run that stops in between are built again, under a later run_id.
    built.select("lead_isin", "body", F.lit(run_id).cast("bigint").alias("run_id")).write.mode("append").parquet(
        f"{out_dir}/documents"
    )
    deals.build_parse_log(built).withColumn("run_id", F.lit(run_id).cast("bigint")).write.mode("append").parquet(log_path)
    return built


def as_deal_docs(built: DataFrame) -> DataFrame:
    """Built deals as pending documents: (file_name, body, written_at)."""
    return built.select(
        F.concat("lead_isin", F.lit(".json")).alias("file_name"), "body", F.current_timestamp().alias("written_at")
    )


POST_LOG_SCHEMA = "isin string, lead_isin string, deal_number bigint, post_note string"


def _saved(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def build_and_publish(spark: SparkSession, issues: DataFrame, companies_df: DataFrame, aliases: DataFrame,
                      codes: DataFrame, post_log: DataFrame | None, store_dir: str,
                      isins: DataFrame | None = None, published_docs: DataFrame | None = None,
                      tranches: DataFrame | None = None) -> DataFrame:
    """Builds the deals the post log does not cover, publishes them and returns this run's
    post-log rows, which are also saved under ``store_dir``.

    A deal of which ``published_docs`` or the store already holds a tranche keeps its document
    and number: its late tranches are added there (new bodies under ``updates/``) and logged.
    A later run on the same store counts all of that as done.

    A rejected deal is logged with number 0 and its document kept under ``failed/``. Later runs
    build it again, and send it once it differs from what was sent last, as after its issuer has
    been added to the directory. ``tranches`` are the numbered tranches of ``issues`` (isin, lead_isin,
    tranche_no), for callers that have them.
    """
    log_path, updates_path, failed_path = (f"{store_dir}/{name}" for name in ("post_log", "updates", "failed"))
    documents = SCHEMAS["deal_docs"]
    logged = _saved(spark, log_path, POST_LOG_SCHEMA).select("isin", "deal_number")
    if post_log is not None:
        logged = logged.unionByName(post_log.select("isin", "deal_number"))
    done = logged.where("deal_number IS NULL OR deal_number <> 0").select("isin")
    docs = _saved(spark, updates_path, documents)
    if (store := read_store(spark, store_dir)) is not None:
        docs = docs.unionByName(store.select("file_name", "body", F.col("posted_at").alias("written_at")))
    if published_docs is not None:
        docs = docs.unionByName(published_docs.select("file_name", "body", "written_at"))
    docs = cut_lineage(last_by(docs, ["file_name"], ["written_at", "body"]))
    # Deals are looked up in the whole table, as an unusable row can be the published one.
    every = cut_lineage(iss.number_tranches(issues).select("isin", "lead_isin", "tranche_no")) if tranches is None else tranches
    held = cut_lineage(late.published_tranches(docs))
    stored = every.join(held.select("isin").distinct(), "isin", "left_semi").select("lead_isin").distinct()
    published = every.join(stored, "lead_isin", "left_semi")

    ids = cut_lineage(companies.resolve_names(issues, companies_df, aliases))
    changes = cut_lineage(late.update_late_deals(issues, companies_df, aliases, codes, docs, isins, every, held, ids))
    built, flags = build(issues, companies_df, aliases, codes, done, isins, published_deals=published, ids=ids)
    failed_before = last_by(_saved(spark, failed_path, documents), ["file_name"], ["written_at", "body"])
    pending = cut_lineage(as_deal_docs(built).join(failed_before.select("file_name", "body"), ["file_name", "body"], "left_anti"))
    numbers = with_document(docs).where(F.col("posted") & F.col("deal_number").isNotNull()).select("deal_number", "lead_isin")
    receipts = publish(spark, pending, store_dir, published=numbers)
    log = cut_lineage(pb.build_post_log(receipts, flags).unionByName(late.late_log(changes)))
    # Documents first, the log last, so that what a stopped run left out is done again.
    failed = receipts.where("status = 'rejected'").select(F.concat("lead_isin", F.lit(".json")).alias("file_name"))
    pending.join(failed, "file_name", "left_semi").select("file_name", "body", "written_at").write.mode("append").parquet(failed_path)
    changes.select("file_name", "body", F.current_timestamp().alias("written_at")).write.mode("append").parquet(updates_path)
    log.write.mode("append").parquet(log_path)
    return log
