"""Late tranches join their published deal, and stores keep every document.

All ISINs, issuers and documents are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from bondflow.operators import audit
from bondflow.operators.documents import DEAL_TYPE
from bondflow.plans import build as build_plan
from bondflow.plans import late as late_plan
from bondflow.plans import publish as publish_plan
from bondflow.sources import deal_docs
from tests.helpers import issue, table
from tests.test_rules import codes
from tests.test_writers import docs

POSTED = json.dumps({"IssuerId": 5, "Tranches": [{"ISINs": ["B"], "CurrencyAmount": 1.0}]})


def directory(spark):
    return table(spark, "companies", [{"company_id": 5, "proper_name": "가나캐피탈", "local_name": "가나캐피탈", "country_id": 119, "is_active": True}])


def run(spark, rows, store, chosen=None):
    log = table(spark, "post_log", [{"run_id": 1, "isin": "B", "lead_isin": "B", "deal_number": 5}])
    held = table(spark, "deal_docs", [
        {"file_name": "B_5.json", "body": POSTED, "written_at": dt.datetime(2024, 1, 1)},
        {"file_name": "Q_6.json", "body": "{cut", "written_at": dt.datetime(2024, 1, 1)},
    ])
    isins = chosen and spark.createDataFrame([(i,) for i in chosen], "isin string")
    found = build_plan.build_and_publish(
        spark, table(spark, "issues", rows), directory(spark), table(spark, "aliases", []), codes(spark), log, store, isins, held
    )
    return {r.isin: (r.lead_isin, r.deal_number) for r in found.collect()}


@pytest.mark.parametrize("title, order", [("가나 7-1", ["A", "B"]), ("가나 7-3", ["B", "A"])])
def test_late_tranche_joins_its_deal_whichever_comes_first(spark, tmp_path, title, order):
    rows = [issue(1, "B", "가나 7-2"), issue(2, "A", title)]
    store = str(tmp_path / "store")
    assert run(spark, rows, store) == {"A": ("B", 5)}
    (changed,) = spark.read.parquet(f"{store}/updates").collect()
    assert changed.file_name == "B_5.json"
    assert [t["ISINs"][0] for t in json.loads(changed.body)["Tranches"]] == order
    assert publish_plan.read_store(spark, store).count() == 0
    assert run(spark, rows, store) == {}


def test_rejected_lead_and_chosen_isins(spark, tmp_path):
    bad_lead = issue(1, "B", "가나 7-1", settlement_date="2020-02-30")
    other = issue(3, "N", "가나 8-1", issue_size="10,000,000,000")
    rows = [bad_lead, issue(2, "C", "가나 7-2"), other]
    assert run(spark, rows, str(tmp_path / "a"), chosen=["C"]) == {"C": ("B", 5)}
    everything = run(spark, rows, str(tmp_path / "b"))
    assert everything["C"] == ("B", 5) and everything["N"][0] == "N" and set(everything) == {"C", "N"}


def test_whole_issue_rows_are_kept_for_late_tranches_only(spark, monkeypatch):
    kept, keep = [], late_plan.cut_lineage
    monkeypatch.setattr(late_plan, "cut_lineage", lambda df: kept.append(keep(df)) or kept[-1])
    rows = [
        issue(1, "B", "가나 7-2"), issue(2, "A", "가나 7-1"), issue(3, "A", "가나 9-1", issue_size="-"), issue(4, "N", "가나 8-1"),
        # The first row of an ISIN counts, and rows without an ISIN or a listing date belong to no deal.
        issue(5, "C", "가나 7-3", issue_size="-"), issue(6, "C", "가나 7-3"), issue(7, None, "가나 7-4"), issue(8, "D", "가나 7-5", listing_date=None),
    ]
    held = table(spark, "deal_docs", [{"file_name": "B_5.json", "body": POSTED}, {"file_name": None, "body": POSTED}, {"file_name": "Q_6.json"}])
    given = directory(spark), table(spark, "aliases", []), codes(spark)
    (found,) = late_plan.update_late_deals(table(spark, "issues", rows), *given, held).collect()
    assert (found.file_name, found.deal_number, found.late_isins, found.tranche_isins) == ("B_5.json", 5, ["A"], ["A", "B"])
    assert {r.isin for df in kept if "korean_title" in df.columns for r in df.collect()} == {"A", "C"}
    assert late_plan.update_late_deals(table(spark, "issues", []), *given, held).collect() == []


def test_snapshot_keeps_every_document(spark):
    held = docs(spark)
    changes = spark.createDataFrame([("E1_12.json", "new")], "file_name string, body string")
    after = {r.file_name: r.body for r in audit.store_snapshot(held, changes).collect()}
    before = {r.file_name: r.body for r in held.collect()}
    assert after == before | {"E1_12.json": "new"}


def test_stopped_run_gets_its_receipts_and_numbers_block(spark, tmp_path):
    store = str(tmp_path / "store")
    publish_plan.publish(spark, docs(spark), store, run_id=1)
    stored = publish_plan.read_store(spark, store)
    (missing,) = publish_plan.missing_receipts(stored, None).collect()
    assert (missing.lead_isin, missing.status, missing.isins) == ("A1", "posted", ["A1", "A2"])
    assert publish_plan.missing_receipts(stored, publish_plan.read_receipts(spark, store)).count() == 0
    taken = spark.createDataFrame([(stored.first().deal_number, "OTHER")], "deal_number bigint, lead_isin string")
    again = publish_plan.publish(spark, docs(spark), str(tmp_path / "other"), taken=taken).where("lead_isin = 'A1'").first()
    assert (again.status, again.post_note) == ("rejected", "deal_number collision")


def test_failed_deal_is_sent_again_once_its_issuer_is_known(spark, tmp_path):
    store, rows = str(tmp_path / "store"), [issue(1, "F", "가나 9-1"), issue(2, "G", "가나 9-2")]

    def send(known):
        found = build_plan.build_and_publish(
            spark, table(spark, "issues", rows), known, table(spark, "aliases", []), codes(spark), None, store
        )
        return {r.isin: (r.deal_number > 0, r.post_note) for r in found.collect()}

    nobody = table(spark, "companies", [])
    assert send(nobody) == {"F": (False, "IssuerId"), "G": (False, "IssuerId")}
    assert spark.read.parquet(f"{store}/failed").first().file_name == "F.json"
    assert send(nobody) == {}
    assert send(directory(spark)) == {"F": (True, None), "G": (True, None)}
    assert send(directory(spark)) == {}


def test_written_documents_lead_with_the_first_usable_tranche(spark, tmp_path):
    warrants = {"special_bond_type": "일반채권 -분리형BW"}
    rows = [
        issue(1, "A", "가나 1-1", issue_size="-"), issue(2, "B", "가나 1-2"), issue(3, "C", "가나 1-3", issue_size="1,500,000"),
        issue(4, "D", "가나 2-1", **warrants), issue(5, "E", "가나 3-1", issue_size=None),
    ]
    path = str(tmp_path / "documents")
    built = build_plan.deal_documents(table(spark, "issues", rows), directory(spark), table(spark, "aliases", []), codes(spark))
    deal_docs.write_documents(built, path)
    read = deal_docs.read_documents(spark, path)
    (found,) = deal_docs.describe_documents(read).collect()
    assert (found.lead_isin, found.issuer_id, found.tranche_isins, float(found.total_millions)) == ("B", 5, ["B", "C"], 50001.5)
    assert (found.n_members, found.n_deal_fields, found.n_tranche_fields, found.n_member_fields) == (2, 30, 47, 5)
    assert read.first().doc == built.first().document
    # Each text is parsed once, however many columns need its parts.
    plan = deal_docs.describe_documents(read)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(StructField(Tranches,ArrayType(StringType") == plan.count("from_json(StructField(Syndicate,") == 1


@pytest.mark.parametrize("body", [None, "", "{cut", "{}", '{"Tranches": null}', '{"Tranches": []}'])
def test_describing_odd_documents(spark, body):
    # Made-up damaged and empty texts.
    read = spark.createDataFrame([("A", body)], "lead_isin string, body string")
    read = read.withColumn("doc", F.from_json("body", DEAL_TYPE))
    found = deal_docs.describe_documents(read).first()
    assert (found.lead_isin, found.issuer_id, found.n_tranche_fields, found.n_member_fields) == ("A", None, None, None)
