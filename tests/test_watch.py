"""Overdue requests, ids found later, and size summaries. All ISINs, banks and documents are made up."""

from __future__ import annotations

import datetime as dt
import json
import random
from bondflow.plans import resolve
from bondflow.sources import deal_docs
from tests.helpers import issue, table

DAY = dt.datetime(2024, 1, 1)


def at(day: int) -> dt.datetime:
    return DAY + dt.timedelta(days=day)


def test_unknown_ids_are_filled_in_and_others_stay(spark):
    def member(bank, title=2):
        return {"Id": bank, "BankTitleIds": [title], "Participation": 5}

    def body(issuer, *tranches):
        return json.dumps({"IssuerId": issuer, "Tranches": [{"ISINs": [i], "Syndicate": list(m)} for i, m in tranches]})

    rows = [
        issue(1, "A", "가나 1-1", bookrunners="['은행하나', '은행둘']", bkr_parts="['1', '2']"),
        issue(2, "B", "가나 1-2", bookrunners="['은행하나']", bkr_parts="['1']", comanagers="['은행둘']", cmgr_parts="['2']"),
    ]
    bodies = {
        "A.json": body(-1, ("A", [member(-1), member(77)]), ("B", [member(-1), member(-1)])),  # B's second member has another title today
        "B_5.json": "﻿" + body(-1, ("B", [member(-1)])),  # one member fewer than today
        "A_9.json": body(3, ("A", [member(8), member(9)])),
        "X.json": "{cut",
    }
    docs = table(spark, "deal_docs", [{"file_name": n, "body": b, "written_at": DAY} for n, b in bodies.items()])
    ids = spark.createDataFrame(
        [("issuer", "가나캐피탈(주)", 5), ("bank", "은행하나", 11), ("bank", "은행둘", 12)], "kind string, name string, company_id bigint"
    )
    issues = table(spark, "issues", rows)
    found = resolve.resolve_stored_ids(docs, issues, ids)
    assert sorted((tuple(r) for r in found.collect()), key=str) == [
        ("A.json", "IssuerId", None, None, 5), ("A.json", "Syndicate.Id", 0, 0, 11), ("A.json", "Syndicate.Id", 1, 0, 11), ("B_5.json", "IssuerId", None, None, 5),
    ]
    filled = resolve.with_resolved_ids(docs, found)
    after = {r.file_name: r.body for r in filled.collect()}
    assert {n: after[n] == bodies[n] for n in bodies} == {"A.json": False, "B_5.json": False, "A_9.json": True, "X.json": True}
    read = {r.file_name: r.doc for r in deal_docs.with_document(filled).where("parsed").collect()}
    assert [[m.Id for m in t.Syndicate] for t in read["A.json"].Tranches] == [[11, 77], [11, -1]]
    assert read["A.json"].IssuerId == read["B_5.json"].IssuerId == 5
    assert resolve.resolve_stored_ids(filled, issues, ids).collect() == []
