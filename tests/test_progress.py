"""Progress of requests, refreshed issue rows, the saved post log, and reviews of stored deals.

All ISINs, names, pages and documents are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from bondflow.operators import audit, pages
from bondflow.plans import late
from bondflow.plans import publish as publish_plan
from bondflow.sources.deal_docs import stored_deals
from tests.helpers import issue, table
from tests.test_rules import codes
from tests.test_writers import page_html

T0 = dt.datetime(2024, 1, 1)


def stored(spark, **bodies):
    rows = [{"file_name": f"{name}.json", "body": body if isinstance(body, str) else json.dumps(body), "written_at": T0} for name, body in bodies.items()]
    return table(spark, "deal_docs", rows)


def test_furthest_stage_of_each_request(spark):
    requests = table(spark, "requests", [{"pos": i, "isin": x} for i, x in enumerate(["R", "P", "S2", "B", "L", "X", "S", "W", "F", "R", None])])
    docs = stored(spark, P_7={"Tranches": [{"ISINs": ["P"]}, {"ISINs": ["S2", "other"]}]}, B="{cut", L={"Tranches": []})
    issues = table(spark, "issues", [
        issue(1, "S", "가나 1"), issue(2, "X", "가나 2", issue_size="-"), issue(3, "W", "가나 3-1", special_bond_type="일반채권 -분리형BW"), issue(4, "P", "가나 4"),
    ])
    log = table(spark, "post_log", [{"run_id": 1, "isin": "L", "lead_isin": "L", "deal_number": 0}])
    fetched = table(spark, "issue_pages", [{"isin": "F", "fetched_at": T0}, {"isin": "F", "fetched_at": T0}])
    found = {r.isin: (r.pos, r.stage) for r in audit.request_progress(requests, fetched, issues, log, docs).collect()}
    assert found == {
        "R": (0, "requested"), "P": (1, "posted"), "S2": (2, "posted"), "B": (3, "built"), "L": (4, "failed"),
        "X": (5, "rejected"), "S": (6, "saved"), "W": (7, "excluded"), "F": (8, "fetched"),
    }


def test_refresh_takes_the_latest_page_and_settles(spark):
    saved = table(spark, "issues", [
        issue(1, "A", "가나 1-1", listing_date="2021-01-04", issue_size="1", bookrunners="['x']", credit_rating="AA"),
        issue(2, "A", "가나 1-1", listing_date="2021-01-04", issue_size="2", issuer_name="가"), issue(3, "Z", "가나 9"),
    ])
    fetched = table(spark, "issue_pages", [
        {"isin": "A", "fetched_at": T0, "html": page_html("A", "old", "9")},
        {"isin": "A", "fetched_at": T0 + dt.timedelta(days=1), "html": page_html("A", "  가\n", " ")},
    ])
    fresh = pages.refresh_saved_issues(saved, fetched)
    rows = {r.pos: r for r in fresh.collect()}
    assert rows[1].changed_fields == ["issue_size", "issuer_name"] and rows[2].changed_fields == ["issue_size"] and rows[3].changed_fields == []
    assert (rows[1].issuer_name, rows[1].issue_size, rows[1].bookrunners, rows[1].credit_rating) == ("가", None, "['x']", "AA")
    assert pages.refresh_saved_issues(fresh.drop("changed_fields"), fetched).where("size(changed_fields) > 0").isEmpty()


def test_post_log_gains_each_outcome_once(spark, tmp_path):
    receipts = publish_plan.publish(spark, stored(
        spark, A={"IssuerId": 5, "Tranches": [{"ISINs": ["A", "A'"]}, {"ISINs": ["A"]}, {"ISINs": ["C"]}]}, D="{cut", E={"IssuerId": -1, "Tranches": [{}]}, W={"IssuerId": 5},
    ), str(tmp_path / "store"))
    excluded = spark.createDataFrame([("W", "W", True), ("V", "W", True), ("A", "A", False)], "isin string, lead_isin string, excluded boolean")
    log = table(spark, "post_log", [
        {"isin": "C", "lead_isin": "C", "deal_number": 3}, {"isin": "D", "lead_isin": "D"}, {"isin": "E", "lead_isin": "E", "deal_number": 0},
    ])
    path = str(tmp_path / "log")
    new = publish_plan.append_post_log(spark, receipts, excluded, log, path, run_id=2)
    assert sorted((r.isin, r.lead_isin, r.status) for r in new.collect()) == [
        ("A", "A", "posted"), ("D", "D", "failed"), ("V", "W", "excluded"), ("W", "W", "excluded"),
    ]
    assert publish_plan.append_post_log(spark, receipts, excluded, log, path, run_id=3).isEmpty()
    assert {(r.isin, r.run_id) for r in spark.read.parquet(path).collect()} == {("A", 2), ("D", 2), ("V", 2), ("W", 2)}


def member(bank, title, millions):
    return {"Id": bank, "BankTitleIds": [title], "Participation": millions}


def test_diff_names_changed_fields_and_missing_tranches(spark):
    issues = table(spark, "issues", [issue(1, "A", "가나 7-1"), issue(2, "B", "가나 7-2")])
    directory = table(spark, "companies", [{"company_id": 5, "proper_name": "가나캐피탈", "local_name": "가나캐피탈", "country_id": 119, "is_active": True}])
    docs = stored(
        spark, A_1={"IssuerId": 6, "Tranches": [{"ISINs": ["A"], "CurrencyAmount": 40000.50, "CouponPercentage": 1.50}, {"ISINs": ["Q"]}]}, N_2={"IssuerId": 1},
    )
    found = late.deal_document_diff(issues, directory, table(spark, "aliases", []), codes(spark), docs)
    values = {(r.file_name, r.isin, r.field): (r.stored_value, r.rebuilt_value) for r in found.collect()}
    assert {k[0] for k in values} == {"A_1.json"}
    assert values["A_1.json", None, "IssuerId"] == ("6", "5")
    assert values["A_1.json", None, "SettlementComplexDate"] == (None, "2020-09-07")
    assert values["A_1.json", "A", "CurrencyAmount"] == ("40000.5", "50000")
    assert values["A_1.json", "A", "Syndicate"] == (None, "141783/2/null")
    assert ("A_1.json", "A", "CouponPercentage") not in values
    assert values["A_1.json", "Q", "ISINs"] == ("Q", None) and values["A_1.json", "B", "ISINs"] == (None, "B")
