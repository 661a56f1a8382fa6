"""Issue rows to deals: series keys, first rows, tranche grouping and numbering, sorting.

A deal is the set of tranches that share an issuer, a listing date and a series stem.
Deal building groups by the issuer name without bracketed text; the enrichment stage,
which searches filings, groups by the raw issuer name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bondflow.functions import columns as C
from bondflow.operators.common import first_by, global_rank

DEAL_KEY = ["deal_issuer", "listing_date", "series_stem"]


def with_series_keys(issues: DataFrame) -> DataFrame:
    """Adds ``series``, ``series_suffix`` and ``series_stem`` from the Korean title."""
    return (
        issues.withColumn("series", C.series("korean_title"))
        .withColumn("series_suffix", C.series_suffix("series"))
        .withColumn("series_stem", C.series_stem("series"))
    )


def derive_series_keys(issues: DataFrame) -> DataFrame:
    return with_series_keys(issues).select("pos", "isin", "series", "series_suffix", "series_stem")


def first_rows(issues: DataFrame) -> DataFrame:
    """The first saved row of each ISIN (by position); later repeats are ignored."""
    return first_by(issues, ["isin"], ["pos"])


def with_deal_issuer(rows: DataFrame, raw_issuer: bool = False) -> DataFrame:
    """Adds ``deal_issuer``: the issuer's name, without brackets unless ``raw_issuer``."""
    return rows.withColumn("deal_issuer", F.col("issuer_name") if raw_issuer else C.strip_brackets("issuer_name"))


def deal_rows(issues: DataFrame, raw_issuer: bool = False) -> DataFrame:
    """First rows that belong to a deal (a null listing date belongs to none), with the deal key
    and the series keys."""
    return with_deal_issuer(with_series_keys(first_rows(issues)).where(F.col("listing_date").isNotNull()), raw_issuer)


def number_tranches(issues: DataFrame, raw_issuer: bool = False) -> DataFrame:
    """``deal_rows`` with ``tranche_no``, ``lead_isin`` and ``n_tranches``.

    Within a deal, tranches are ordered by series as text (so 5-10 precedes 5-2), then ISIN;
    the first is the lead. Where only the lead or the order within one deal is needed, an
    aggregate on the deal key is cheaper.

    No step holds a whole deal in one task: rows are ranked in the global order (deal key,
    series, ISIN) by range partitioning, which splits even a deal holding a third of all
    rows across tasks; each deal's first rank, lead and size are partial aggregates; a
    tranche's number is its rank minus its deal's first rank.
    """
    rows = deal_rows(issues, raw_issuer)
    # Rank a narrow projection (the ranking materialises its input), then join the numbers
    # back by ISIN, so scans of the issue table still read only the columns callers use.
    keys = rows.select("isin", *DEAL_KEY, "series")
    order = [F.col(c).asc_nulls_first() for c in (*DEAL_KEY, "series", "isin")]
    ranked = global_rank(keys, order, "_rank")
    deals = ranked.groupBy(*DEAL_KEY).agg(
        F.min("_rank").alias("_first"),
        F.min_by("isin", "_rank").alias("lead_isin"),
        F.count(F.lit(1)).cast("int").alias("n_tranches"),
    )
    on = [ranked[c].eqNullSafe(deals[c]) for c in DEAL_KEY]
    numbered = ranked.join(deals, on).select(
        ranked["isin"],
        (ranked["_rank"] - deals["_first"]).cast("int").alias("tranche_no"),
        deals["lead_isin"],
        deals["n_tranches"],
    )
    return rows.join(numbered, "isin")


def lead_rows(issues: DataFrame, raw_issuer: bool = False,
              columns: tuple[str, ...] = ("issuer_name", "settlement_date")) -> DataFrame:
    """Each deal's lead row (first by series as text, then ISIN), with ``lead_isin``, the deal
    key, the series keys and ``columns``: one partial aggregate per deal, so no deal is
    numbered or held whole, and the scan reads only the columns asked for."""
    rows = deal_rows(issues, raw_issuer)
    keep = ["isin", "series", "series_suffix", *[c for c in columns if c not in DEAL_KEY]]
    packed = F.struct(*[F.col(c) for c in keep])
    return (
        rows.groupBy(*DEAL_KEY)
        .agg(F.min_by(packed, F.struct("series", "isin")).alias("_lead"))
        .select(*DEAL_KEY, "_lead.*")
        .withColumn("lead_isin", F.col("isin"))
    )


def group_tranches(rows: DataFrame) -> DataFrame:
    """One row per deal of ``deal_rows``: ordered ISINs, lead ISIN and tranche count."""
    deals = rows.groupBy(*DEAL_KEY).agg(F.array_sort(F.collect_list(F.struct("series", "isin"))).alias("_t"))
    return deals.select(
        F.col("deal_issuer").alias("issuer_name"),
        "listing_date",
        "series_stem",
        F.get("_t", F.lit(0))["isin"].alias("lead_isin"),
        F.transform("_t", lambda t: t["isin"]).alias("isins"),
        F.size("_t").alias("n_tranches"),
    )


def sort_issues(issues: DataFrame) -> DataFrame:
    """All rows ranked by issuer name, listing date and series as text (nulls last), then position."""
    keyed = with_series_keys(issues).select("pos", "isin", "issuer_name", "listing_date", "series")
    order = [F.col(c).asc_nulls_last() for c in ("issuer_name", "listing_date", "series", "pos")]
    return global_rank(keyed, order, "sort_no").select(
        "pos", "isin", "issuer_name", "listing_date", "series", "sort_no"
    )
