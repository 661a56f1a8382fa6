"""Resumable ingestion of register pages into the issue table.

The issue table is the saved table plus every row appended by earlier runs under
``appended_path``. A run parses only the latest page of each requested ISIN that the
table does not hold yet and appends the new rows; a rerun with no new request appends
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bondflow.operators import pages as pg
from bondflow.session import cut_lineage, path_exists
from bondflow.sources.tables import SCHEMAS


def issue_table(spark: SparkSession, saved: DataFrame, appended_path: str) -> DataFrame:
    """The saved rows and every appended row."""
    if path_exists(spark, appended_path):
        return saved.unionByName(spark.read.schema(SCHEMAS["issues"]).parquet(appended_path))
    return saved


def ingest(spark: SparkSession, requests: DataFrame, pages: DataFrame, saved: DataFrame, appended_path: str) -> DataFrame:
    """Appends issue rows for pending requests; returns the ingested pages (isin, request_pos,
    fetched_at, fields) of this run."""
    current = issue_table(spark, saved, appended_path)
    ingested = cut_lineage(pg.ingest_issue_pages(requests, pages, current))
    rows = pg.new_issue_rows(ingested, current)
    rows.write.mode("append").parquet(appended_path)
    return ingested
