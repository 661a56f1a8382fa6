"""Golden cases for table rules and the worked example, on small tables the tests build.

Issuers, banks, ISINs and pages here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from bondflow import jobs
from bondflow.operators import amounts, audit, companies, deals, issues as iss, pages, publish, terms
from tests.helpers import issue, table

CODES = [
    ("IssueType", 0, "Fixed rate", 1), ("IssueType", 1, "Floating rate note", 2), ("IssueType", 2, "Fixed rate", 9),
    ("Seniority", 0, "Senior Secured", 1), ("Seniority", 1, "Senior Unsecured", 2),
    ("CouponFrequency", 0, "None", 0), ("CouponFrequency", 1, "Annual", 1), ("CouponFrequency", 2, "Semi-Annual", 2),
    ("CouponFrequency", 3, "Quarterly", 4), ("CouponFrequency", 4, "Monthly", 12),
]


def codes(spark):
    return table(spark, "codes", [dict(zip(["list", "pos", "name", "id"], c)) for c in CODES])


def test_group_tranches_by_stem(spark):
    rows = [issue(i, f"KR6T{i:08d}", f"가나캐피 {s}") for i, s in enumerate(["5-1", "5-2", "6-1", "7", "8"])]
    deals_df = iss.group_tranches(iss.number_tranches(table(spark, "issues", rows)))
    got = sorted(tuple(r.isins) for r in deals_df.collect())
    assert got == [("KR6T00000000", "KR6T00000001"), ("KR6T00000002",), ("KR6T00000003", "KR6T00000004")]


def test_tranches_ordered_by_series_text(spark):
    rows = [issue(i, f"KR6T{i:08d}", f"가나캐피 {s}") for i, s in enumerate(["5-1", "5-2", "5-10"])]
    got = {r.isin: r.tranche_no for r in iss.number_tranches(table(spark, "issues", rows)).collect()}
    assert [got[f"KR6T{i:08d}"] for i in range(3)] == [0, 2, 1]


def test_first_row_per_isin_and_null_listing_date(spark):
    rows = [issue(0, "A", "가나 1-1"), issue(1, "A", "가나 9-9"), issue(2, "B", "가나 1-2", listing_date=None)]
    got = {r.isin: r.series for r in iss.number_tranches(table(spark, "issues", rows)).collect()}
    assert got == {"A": "1-1"}


def page(html: str):
    return {"isin": "KR6T00000001", "fetched_at": None, "html": html, "code_grant_date": None}


def test_field_pairs_last_label_wins_and_shorter_list(spark):
    html = ('<table summary="s" class="c"><tr><th>A</th><td>1</td><th>B</th><td>2</td><th>A</th><td>3</td><th>C</th></tr></table>'
            '<table summary="x" class="c" style="display:none"><tr><th>A</th><td>9</td></tr></table>')
    got = {r.label: r.value for r in pages.extract_issue_fields(table(spark, "issue_pages", [page(html)])).collect()}
    assert got == {"A": "3", "B": "2"}


def test_later_table_wins_and_text_untrimmed(spark):
    html = ('<table summary="a" class="c"><tr><th>A</th><td>1</td></tr></table>'
            '<table summary="b" class="c"><tr><th>A</th><td>\n  2 &amp; 3</td><th>E</th><td></td></tr></table>')
    got = {r.label: r.value for r in pages.extract_issue_fields(table(spark, "issue_pages", [page(html)])).collect()}
    assert got == {"A": "\n  2 & 3", "E": ""}


def test_call_terms_first_two_pairs(spark):
    html = ('<table id="id_call_option" class="t"><tr><th>Call 주체</th><td>발행회사</td><th>Call 사유</th><td>5년</td>'
            '<th>행사가격</th><td>100</td></tr></table>')
    got = [(r.pair_no, r.label, r.value) for r in pages.extract_call_terms(table(spark, "issue_pages", [page(html)])).collect()]
    assert sorted(got) == [(0, "Call 주체", "발행회사"), (1, "Call 사유", "5년")]


def uw_table(spark, rows, has_role_header=False):
    data = [(1, 0, has_role_header, [{"row_no": i, "cells": c} for i, c in enumerate(rows)])]
    return spark.createDataFrame(
        data, "filing_id bigint, table_no int, has_role_header boolean, rows array<struct<row_no:int, cells:array<string>>>"
    )


def reconcile(spark, size, bkrs, parts):
    row = issue(0, "A", "가나 1-1", issue_size=size, bookrunners=str(bkrs), bkr_parts=str(parts))
    return amounts.reconcile_participations(table(spark, "issues", [row]))


def test_unreconciled_members_lose_participation(spark):
    got = reconcile(spark, "500,000,000", ["A", "B"], ["300,000,000", "100,000,000"]).collect()
    assert [r.participation for r in got] == [None, None]
    assert not got[0].reconciled


def test_dedupe_after_reconcile(spark):
    rec = reconcile(spark, "500,000,000", ["A", "B", "A"], ["100,000,000", "150,000,000", "250,000,000"])
    got = {r.name: (r.row_no, r.participation) for r in amounts.dedupe_members(rec).collect()}
    assert got == {"A": (0, Decimal("250.00")), "B": (1, Decimal("150.00"))}


def resolve(spark, names, companies_rows, alias_rows=()):
    n = spark.createDataFrame([("bank", x, x) for x in names], "kind string, name string, clean_name string")
    comp = table(spark, "companies", companies_rows)
    al = table(spark, "aliases", [{"kind": "directory", "name": a, "alias": b} for a, b in alias_rows])
    best = companies.best_company(n, companies.company_candidates(n, comp, al))
    return {r.name: r.company_id for r in companies.attach_company_ids(n, best).collect()}


def test_names_are_read_in_one_pass(spark):
    rows = [issue(0, "A", "가나 1", issuer_name=None, bookrunners="['다라', '다라']", comanagers="['마바', '다라']"),
            issue(0, "A", "가나 1", issuer_name="", principal_paying_agency=None, bookrunners=None, comanagers="[cut"), issue(1, None, "가나 2", issuer_name="다라")]
    names = companies.normalize_names(table(spark, "issues", rows))
    assert sorted((r["kind"], r["name"]) for r in names.collect()) == [
        ("agent", "사아은행"), ("bank", "다라"), ("bank", "마바"), ("issuer", ""), ("issuer", "다라")
    ]
    assert names._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 1
    assert companies.normalize_names(table(spark, "issues", [])).collect() == []


def test_companies_are_searched_without_the_company_sign_and_chosen_per_kind(spark):
    # Made-up companies; 나다라은행 stands in the directory twice, once with its bracketed addition.
    rows = [issue(0, "A", "가나 1", issuer_name="㈜가나다", principal_paying_agency="나다라은행(주)"),
            issue(1, "B", "가나 2", issuer_name="가나다(주)", principal_paying_agency=None, bookrunners="['나다라은행(주)']", bkr_parts="['1']"),
            issue(2, "C", "가나 3", issuer_name="㈜가나", principal_paying_agency=None)]
    comp = table(spark, "companies", [co(1, "가나다건설"), co(2, "가나다"), co(3, "나다라은행"), co(4, "나다라은행(주)")])
    al = table(spark, "aliases", [{"kind": "directory", "name": "가나", "alias": "가나다"}] * 2)
    names = companies.normalize_names(table(spark, "issues", rows))
    found = companies.company_candidates(names, comp, al)
    assert sorted((r.name, r.company_id) for r in found.collect()) == sorted(
        [("나다라은행", 3), ("나다라은행", 4)] + [(name, i) for name in ("가나다", "㈜가나", "㈜가나다") for i in (1, 2)]
    )
    best = companies.best_company(names, found)
    # '㈜가나다' is no exact match, so it takes the first candidate.
    assert {(r["kind"], r["name"]): r.company_id for r in best.collect()} == {
        ("issuer", "㈜가나다"): 1, ("issuer", "가나다(주)"): 2, ("issuer", "㈜가나"): 1, ("agent", "나다라은행(주)"): 4, ("bank", "나다라은행(주)"): 3
    }
    assert companies.unmapped_names(names, comp, al).collect() == []


def test_post_log_has_one_row_per_isin(spark):
    receipts = spark.createDataFrame(
        [("D1", 0, "IssuerId", ["X", "Y"]), ("D2", 7, None, ["Y"]), ("D3", 8, None, ["W"])],
        "lead_isin string, deal_number bigint, post_note string, isins array<string>",
    ).withColumn("doc", F.expr("named_struct('Tranches', array(named_struct('ISINs', isins)))"))
    excluded = spark.createDataFrame([("W", "W", True), ("V", "V", False)], "isin string, lead_isin string, excluded boolean")
    got = {r.isin: (r.lead_isin, r.deal_number, r.post_note) for r in publish.build_post_log(receipts, excluded).collect()}
    assert got == {"X": ("D1", 0, "IssuerId"), "Y": ("D2", 7, None), "W": ("W", -1, publish.WARRANT_NOTE)}


def co(cid, name, country=119, active=True, local=None):
    return {"company_id": cid, "proper_name": name, "local_name": local, "country_id": country, "is_active": active}


def test_short_name_whose_alias_is_short(spark):
    assert resolve(spark, ["가나"], [co(1, "가나다")], [("가나", "다라")]) == {"가나": -1}


def test_unique_exact_match_wins(spark):
    got = resolve(spark, ["다라증권"], [co(1, "다라증권사"), co(2, "다라증권"), co(3, "다라증권은행")])
    assert got == {"다라증권": 2}


def test_ambiguous_exact_match_takes_first(spark):
    rows = [co(1, "다라증권사"), co(2, "다라증권"), co(3, "다라증권", local="다라증권")]
    assert resolve(spark, ["다라증권"], rows) == {"다라증권": 1}


def test_foreign_only_hit_unresolved_and_alias_retry(spark):
    got = resolve(spark, ["Hanbit", "외국사"], [co(5, "한빛캐피탈"), co(6, "외국사", country=1)], [("Hanbit", "한빛캐피탈")])
    assert got == {"Hanbit": 5, "외국사": -1}


def test_zero_coupon_is_undated(spark):
    rows = [issue(0, "A", "가나 1-1", maturity_date="2025-01-01", coupon_rate="0"),
            issue(1, "B", "가나 1-2", maturity_date="9999-12-31"), issue(2, "C", "가나 1-3", maturity_date="2025-01-01")]
    got = {r.pos: (r.maturity_type_id, r.maturity_date) for r in terms.derive_maturity(table(spark, "issues", rows)).collect()}
    assert got[0] == (8, None) and got[1] == (8, None) and got[2][0] == 1


def test_coupon_frequency(spark):
    rows = [issue(0, "A", "가나 1-1", initial_interest_payment_date=None), issue(1, "B", "가나 1-2", interest_calculation_cycle_months="2"),
            issue(2, "C", "가나 1-3", interest_calculation_cycle_months="3.0", special_issuance_conditions="CD +0.5%")]
    got = {r.pos: (r.coupon_frequency_id, r.coupon_set_frequency_id)
           for r in terms.derive_coupon_frequency(table(spark, "issues", rows), codes(spark)).collect()}
    assert got == {0: (0, None), 1: (-1, None), 2: (None, 4)}


def test_lead_outcome_propagates(spark):
    log = table(spark, "post_log", [
        {"run_id": 1, "isin": "L", "lead_isin": "L", "deal_number": 77, "post_note": None},
        {"run_id": 1, "isin": "X", "lead_isin": "L", "deal_number": None, "post_note": "x"},
    ])
    got = {r.isin: (r.deal_number, r.post_note) for r in audit.propagate_lead_outcome(log).collect()}
    assert got == {"L": (77, None), "X": (77, "x")}


def test_backfill_candidates(spark):
    note = "no original book runner info"
    rows = [(7, None), (7, None), (8, None), (9, None), (9, note), (0, None), (0, None)]
    log = table(spark, "post_log", [{"run_id": 1, "isin": f"I{i}", "lead_isin": "L", "deal_number": d, "post_note": n}
                                    for i, (d, n) in enumerate(rows)])
    assert [r.deal_number for r in audit.rank_backfill_candidates(log).collect()] == [7]


def test_warrant_lead_excludes_deal(spark):
    rows = [issue(0, "A", "가나 1-1", special_bond_type="일반채권 -분리형BW"), issue(1, "B", "가나 1-2"),
            issue(2, "C", "가나 2-1"), issue(3, "D", "가나 2-2", special_bond_type="일반채권 -분리형BW")]
    got = {r.isin: r.excluded for r in terms.exclude_warrant_deals(iss.number_tranches(table(spark, "issues", rows))).collect()}
    assert got == {"A": True, "B": True, "C": False, "D": False}


TERMS_HTML = """<table>
  <thead><tr><th colspan="2">인수인</th><th>고유번호</th><th>주소</th><th>인수금액</th></tr></thead>
  <tbody>
    <tr><td>대표</td><td>다라증권(주)</td><td>001</td><td>서울</td><td>30,000,000,000</td></tr>
    <tr><td>인수</td><td>마바 증권</td><td>002</td><td>서울</td><td>20,000,000,000원</td></tr>
    <tr><td colspan="4">합계</td><td>50,000,000,000</td></tr>
  </tbody>
</table>"""


def test_no_bookrunner_gives_placeholder_not_rank_eligible(spark):
    issues_df = table(spark, "issues", [issue(0, "A", "가나 1-1")])
    ids = spark.createDataFrame([], "kind string, name string, company_id bigint")
    (deal,) = deals.build_deals(iss.number_tranches(issues_df), ids, codes(spark)).collect()
    (t,) = deal.document.Tranches
    assert [(m.Id, m.BankTitleIds, m.Participation) for m in t.Syndicate] == [(141783, [2], None)]
    assert t.IsRankEligible is False
    assert "no original book runner info" in deal.parse_notes


def test_issue_outside_a_deal_has_a_tranche_record(spark, tmp_path):
    rows = [issue(0, "A", "가나 1-1"), issue(1, "B", "가나 1-2", listing_date=None), issue(2, "C", "가나 1-3")]
    for name, df in {"issues": table(spark, "issues", rows), "companies": table(spark, "companies", []),
                     "aliases": table(spark, "aliases", []), "codes": codes(spark)}.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    built = {r.isin: r for r in jobs.build_tranches(spark, str(tmp_path)).collect()}
    assert {k: (r.lead_isin, r.tranche_no) for k, r in built.items()} == {"A": ("A", 0), "B": (None, None), "C": ("A", 1)}
    assert str(built["B"].tranche).replace("'B'", "'A'") == str(built["A"].tranche)


def test_unresolved_bank_amounts(spark):
    rows = [issue(0, "A", "가나 1-1", bookrunners="['없는증권', '다라증권']", bkr_parts="['1,000,000,000', '2,000,000,000']"),
            issue(1, "B", "가나 2-1", issuer_name="마바(주)", bookrunners="['없는증권']", bkr_parts="['500,000,000원']")]
    issues_df = table(spark, "issues", rows)
    comp = table(spark, "companies", [co(201, "다라증권")])
    ids = companies.resolve_names(issues_df, comp, table(spark, "aliases", []))
    got = [tuple(r) for r in companies.unresolved_bank_amounts(iss.first_rows(issues_df), ids).collect()]
    assert got == [("없는증권", 2, 2, Decimal("1500.00"))]
