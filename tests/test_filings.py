"""Matching deals to filings where there are many of both. All issuers and filings are made up."""

from __future__ import annotations

import datetime as dt

from bondflow import jobs
from bondflow.operators.common import sized_broadcast

DAY = dt.date(2020, 9, 7)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def many_leads(spark):
    """Six deals of one issuer and day, by series."""
    rows = [(f"D{i}", "가나(주)", DAY, f"10{i}-1", f"{i}-1") for i in range(6)]
    return spark.createDataFrame(rows, "lead_isin string, issuer_name string, settlement_dt date, series string, series_suffix string")


def prospectus(i: int, rank: int, text: str | None) -> dict:
    return {"filing_id": i, "company_name": "가나", "filed_date": DAY, "title": "투자설명서", "result_rank": rank, "offering_html": text}


def test_dimension_above_the_limit_is_not_broadcast(spark):
    left, right = spark.range(9).toDF("k"), spark.range(5).toDF("k")
    assert "BroadcastHashJoin" in plan_text(left.join(sized_broadcast(right, 5), "k"))
    above = left.join(sized_broadcast(right, 4), "k")
    assert "SortMergeJoin" in plan_text(above) and above.count() == 5


def test_coverage_does_not_store_the_pairs_of_deals_and_filings(spark, data_dir, monkeypatch):
    stored = []
    monkeypatch.setattr(jobs, "cut_lineage", lambda df: stored.append(df.columns) or df)
    found = jobs.filing_match_coverage(spark, str(data_dir / "sf0.001"))
    assert stored and not any("filed_date" in columns for columns in stored)
    assert found.agg({"n_candidates": "sum"}).first()[0] > 0
