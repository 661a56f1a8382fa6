"""Quarantine of issue rows that deal building cannot use, each with its first failing reason."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bondflow.functions import columns as C
from bondflow.sources.tables import LIST_COLUMNS


def with_reason(issues: DataFrame) -> DataFrame:
    """Issue rows with ``reason`` (null when a row passes), checked in this order:
    listing_date, settlement_date, issue_size, margin, lists."""
    lists_ok = reduce(Column.__and__, [C.decode_list(c).isNotNull() for c in LIST_COLUMNS])
    floating = C.is_floating("special_issuance_conditions")
    reason = (
        F.when(C.parse_date("listing_date").isNull(), "listing_date")
        .when(C.parse_date("settlement_date").isNull(), "settlement_date")
        .when(C.size_won("issue_size").isNull(), "issue_size")
        .when(floating & C.margin("special_issuance_conditions").isNull(), "margin")
        .when(~lists_ok, "lists")
    )
    return issues.withColumn("reason", reason)


def validate_issue_rows(issues: DataFrame) -> DataFrame:
    """(pos, isin, reason) of every issue row."""
    return with_reason(issues).select("pos", "isin", "reason")


def rejected_rows(issues: DataFrame) -> DataFrame:
    return validate_issue_rows(issues).where(F.col("reason").isNotNull())
