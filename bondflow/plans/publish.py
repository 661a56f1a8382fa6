"""Resumable publishing: pending documents to the deal store, with receipts and a post log.

Layout under ``store_dir``: ``deals/`` holds accepted documents (deal_number, lead_isin,
file_name, body, run_id, posted_at); ``receipts/`` one row per attempt. The store is
written first; a rerun never sends a deal the store already holds.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondflow.operators import publish as pb
from bondflow.session import cut_lineage, path_exists
from bondflow.sources.deal_docs import with_document
from bondflow.sources.tables import SCHEMAS

STORE_SCHEMA = "deal_number bigint, lead_isin string, file_name string, body string, run_id bigint, posted_at timestamp"
RECEIPT_SCHEMA = (
    "run_id bigint, lead_isin string, isins array<string>, status string, deal_number bigint, "
    "post_note string, logged_at timestamp"
)


def read_store(spark: SparkSession, store_dir: str) -> DataFrame | None:
    path = f"{store_dir}/deals"
    return spark.read.schema(STORE_SCHEMA).parquet(path) if path_exists(spark, path) else None


def read_receipts(spark: SparkSession, store_dir: str) -> DataFrame | None:
    path = f"{store_dir}/receipts"
    return spark.read.schema(RECEIPT_SCHEMA).parquet(path) if path_exists(spark, path) else None


def missing_receipts(store: DataFrame, receipts: DataFrame | None) -> DataFrame:
    """Receipts of stored deals that have none."""
    if receipts is not None:
        store = store.join(receipts.where("status = 'posted'").select("lead_isin", "run_id"), ["lead_isin", "run_id"], "left_anti")
    read = with_document(store.select("file_name", "body", "run_id", "posted_at"))
    return cut_lineage(pb.receipt_isins(read).select(
        "run_id", "lead_isin", "isins", F.lit("posted").alias("status"), "deal_number",
        F.lit(None).cast("string").alias("post_note"), F.col("posted_at").alias("logged_at"),
    ))


def publish(spark: SparkSession, docs: DataFrame, store_dir: str, run_id: int | None = None,
            published: DataFrame | None = None, taken: DataFrame | None = None) -> DataFrame:
    """Sends pending documents; returns this run's receipts (lead_isin, status, deal_number,
    post_note, isins, doc).

    ``published`` adds (deal_number, lead_isin) pairs published outside this store: those
    deals are not sent again and their numbers count in the collision check. Pairs in ``taken``
    count in that check alone. Stored deals that a stopped run left without a receipt get theirs.
    """
    run_id = int(time.time() * 1000) if run_id is None else run_id
    store = read_store(spark, store_dir)
    if store is not None:
        missing_receipts(store, read_receipts(spark, store_dir)).write.mode("append").parquet(f"{store_dir}/receipts")
    if published is not None:
        held = published.select("deal_number", "lead_isin")
        store = held if store is None else store.select("deal_number", "lead_isin").unionByName(held)
    reviewed = pb.review(pb.pending_documents(docs, store))
    numbers = store
    if taken is not None:
        held = taken.select("deal_number", "lead_isin")
        numbers = held if store is None else store.select("deal_number", "lead_isin").unionByName(held)
    reviewed = cut_lineage(pb.receipt_isins(pb.block_collisions(reviewed, numbers)))
    now = F.current_timestamp()
    accepted = reviewed.where(F.col("status") == "posted").select(
        "deal_number", "lead_isin",
        F.concat("lead_isin", F.lit("_"), F.col("deal_number").cast("string"), F.lit(".json")).alias("file_name"),
        "body", F.lit(run_id).cast("bigint").alias("run_id"), now.alias("posted_at"),
    )
    accepted.write.mode("append").parquet(f"{store_dir}/deals")
    reviewed.select(
        F.lit(run_id).cast("bigint").alias("run_id"), "lead_isin", "isins", "status", "deal_number", "post_note",
        now.alias("logged_at"),
    ).write.mode("append").parquet(f"{store_dir}/receipts")
    return reviewed.select("lead_isin", "status", "deal_number", "post_note", "isins", "doc")


def append_post_log(spark: SparkSession, receipts: DataFrame, exclusions: DataFrame, saved: DataFrame, appended_path: str,
                    run_id: int | None = None) -> DataFrame:
    """Appends a run's new outcomes to the post log and returns them (see ``publish.new_outcomes``).

    The log is the saved table plus what earlier runs appended under ``appended_path``; neither
    is rewritten, and a run that brings nothing new appends nothing.
    """
    log = saved
    if path_exists(spark, appended_path):
        log = saved.unionByName(spark.read.schema(SCHEMAS["post_log"]).parquet(appended_path))
    new = cut_lineage(pb.new_outcomes(receipts, exclusions, log))
    run_id = int(time.time() * 1000) if run_id is None else run_id
    new.select(
        F.lit(run_id).cast("bigint").alias("run_id"), "isin", "lead_isin", "deal_number", "post_note", F.current_timestamp().alias("logged_at")
    ).write.mode("append").parquet(appended_path)
    return new
