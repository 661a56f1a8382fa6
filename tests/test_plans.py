"""Plan checks over every job: no Cartesian products or nested-loop joins, Python only in
the HTML stages and in searches within one row, and scans that read only the columns a job needs."""

from __future__ import annotations

import pytest

from bondflow import jobs

JOBS = sorted(n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
              and getattr(getattr(jobs, n), "__module__", "") == "bondflow.jobs")
HTML_JOBS = {
    "extract_issue_fields", "extract_call_terms", "rename_fields", "ingest_issue_pages", "append_issues",
    "page_refetch_changes", "extract_underwriter_rows", "detect_role_layout", "classify_underwriters",
    "promote_comanagers", "align_tranche_tables", "collect_underwriter_lists", "filing_match_coverage",
    "enrich_issues", "stream_issue_pages",
}
# Jobs that search within each row, by dynamic programming, which columns can't express.
SEARCH_JOBS = {"amount_error_suspects", "prospectus_table_changes"}
PYTHON_NODES = ("MapInArrow", "MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_plan_shape(spark, data_dir, name):
    df = getattr(jobs, name)(spark, str(data_dir / "sf0.001"))
    text = plan_text(df)
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text, text
    if name not in HTML_JOBS | SEARCH_JOBS:
        assert not any(node in text for node in PYTHON_NODES), text


def test_scan_prunes_columns(spark, data_dir):
    text = plan_text(jobs.deal_summary(spark, str(data_dir / "sf0.001")))
    assert "ReadSchema" in text or "FileScan" in text
    assert "english_title" not in text and "credit_rating" not in text


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    tables = str(data_dir / "sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(map(tuple, jobs.number_tranches(spark, tables).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(map(tuple, jobs.number_tranches(spark, tables).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_each_isin_in_one_deal(spark, data_dir):
    rows = jobs.number_tranches(spark, str(data_dir / "sf0.01")).collect()
    assert len(rows) == len({r.isin for r in rows})


def test_global_rank_is_a_permutation_independent_of_input_partitioning(spark, data_dir):
    from pyspark.sql import functions as F

    from bondflow.operators.common import global_rank
    from bondflow.sources.tables import read_table

    issues = read_table(spark, str(data_dir / "sf0.01"), "issues").select("pos", "issuer_name")
    order = [F.col("issuer_name").asc_nulls_last(), F.col("pos").asc()]
    a = {r.pos: r.rank_no for r in global_rank(issues.repartition(7), order).collect()}
    b = {r.pos: r.rank_no for r in global_rank(issues.repartition(2, "issuer_name"), order).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(len(a)))
    by_rank = sorted(issues.collect(), key=lambda r: (r.issuer_name is None, r.issuer_name or "", r.pos))
    assert [a[r.pos] for r in by_rank] == list(range(len(a)))
