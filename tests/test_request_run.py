"""The run from requests to published deals, twice on one folder. ISINs, names and documents are made up."""

from __future__ import annotations

import datetime as dt
import json

from bondflow.operators import issues as iss
from bondflow.plans.requests import publish_requests, rows_to_build
from bondflow.sources.tables import LIST_COLUMNS
from tests.helpers import issue, table
from tests.test_rules import TERMS_HTML

AT = dt.datetime(2024, 1, 1)
LABELS = {
    "발행기관명": "가나캐피탈(주)", "상장일": "2021-03-02", "한글종목명": "  가나 9-1\n", "발행금액": "50,000,000,000", "발행일": "2021-03-02",
    "특이채권유형": "일반채권", "보증담보": "무보증", "특이발행조건": "　", "표면이자율(%)": "1.5",
}


def page(isin: str) -> dict:
    cells = "".join(f"<tr><th>{k}</th><td>{v}</td></tr>" for k, v in {"표준코드": isin, **LABELS}.items())
    return {"isin": isin, "code_grant_date": AT.date(), "fetched_at": AT, "html": f'<table summary="a" class="b">{cells}</table>'}


def test_every_outcome_and_a_second_run(spark, tmp_path, monkeypatch):
    numbered = []
    number = iss.number_tranches
    monkeypatch.setattr(iss, "number_tranches", lambda *a, **k: numbered.append(a) or number(*a, **k))
    requests = ["NEW", "POSTED", "LOGGED", "LATE", "CUT2", "WARRANT", "BAD", "UNKNOWN", "NOWHERE", "NEW", None]
    issues = [
        issue(1, "POSTED", "가나 1-1"), issue(2, "LATE", "가나 1-2"), issue(3, "LOGGED", "가나 2-1"), issue(4, "WARRANT", "가나 3-1", special_bond_type="일반채권 -분리형BW"),
        issue(5, "BAD", "가나 4-1", issue_size="-"), issue(6, "UNKNOWN", "다라 5-1", issuer_name="다라산업(주)"), issue(7, "ASIDE", "가나 6-1"),
        issue(8, "CUT1", "가나 7-1"), issue(9, "CUT2", "가나 7-2"),
    ]
    docs = [
        {"file_name": "POSTED_11.json", "body": json.dumps({"Tranches": [{"ISINs": ["POSTED"]}]}), "written_at": AT},
        {"file_name": "CUT1_12.json", "body": '{"Tranches": [', "written_at": AT},
    ]
    company = {"company_id": 5, "proper_name": "가나캐피탈", "local_name": "가나캐피탈", "country_id": 119, "is_active": True}
    tables = {
        "requests": [{"pos": i, "isin": x} for i, x in enumerate(requests)], "issue_pages": [page("NEW")], "filings": [], "issues": issues,
        "companies": [company], "aliases": [], "codes": [], "post_log": [{"run_id": 1, "isin": "LOGGED", "lead_isin": "LOGGED", "deal_number": 3}],
        "deal_docs": docs,
    }
    given = [table(spark, name, rows) for name, rows in tables.items()]
    first = {r.isin: (r.outcome, r.post_note) for r in publish_requests(spark, *given, str(tmp_path)).collect()}
    # Once by the names that filings use, once for all rows and once for the valid ones.
    assert len(numbered) == 3
    note = first["UNKNOWN"][1]
    assert note
    settled = {
        "POSTED": ("published before", None), "LOGGED": ("published before", None), "CUT2": ("late", None), "WARRANT": ("excluded", None),
        "BAD": ("rejected", "issue_size"), "UNKNOWN": ("failed", note), "NOWHERE": ("no page", None),
    }
    assert first == settled | {"NEW": ("posted", None), "LATE": ("late", None)}
    again = {r.isin: (r.outcome, r.post_note) for r in publish_requests(spark, *given, str(tmp_path)).collect()}
    assert again == settled | {"NEW": ("published before", None), "LATE": ("published before", None)}

    assert [r.lead_isin for r in spark.read.parquet(f"{tmp_path}/store/deals").collect()] == ["NEW"]
    joined = [json.loads(r.body) for r in spark.read.parquet(f"{tmp_path}/store/updates").collect()]
    assert [[t["ISINs"][0] for t in d["Tranches"]] for d in joined] == [["POSTED", "LATE"]]
    new = spark.read.parquet(f"{tmp_path}/issues").collect()
    assert [r.isin for r in new] == ["NEW"]
    assert spark.read.parquet(f"{tmp_path}/outcomes").count() == 2 * len(first)


def test_rows_lacking_a_list_get_those_of_their_prospectus(spark):
    filing = {
        "filing_id": 1, "company_name": "가나캐피탈", "filed_date": dt.date(2020, 9, 4), "title": "투자설명서", "result_rank": 1,
        "offering_html": "<p>제1-1회 무보증사채</p>", "terms_html": TERMS_HTML,
    }
    nothing = dict.fromkeys(LIST_COLUMNS)
    saved = {"bookrunners": "['마바증권']", "bkr_parts": "['1']"}
    rows = [issue(0, "A", " 가나 1-1\n", **nothing), issue(1, "S", " 가나 2-1 ", **saved), issue(2, "P", "가나 3-1", **saved | {"comanagers": None}), issue(3, None, "가나 4-1", **nothing)]
    found = rows_to_build(table(spark, "issues", rows), table(spark, "filings", [filing]), table(spark, "aliases", []))
    got = {r.pos: (r.isin, r.korean_title, r.bookrunners, r.comanagers) for r in found.collect()}
    assert got == {
        0: ("A", "가나 1-1", "['다라증권']", "['마바증권']"), 1: ("S", " 가나 2-1 ", "['마바증권']", "[]"),
        2: ("P", "가나 3-1", "['마바증권']", "[]"), 3: (None, "가나 4-1", "[]", "[]"),
    }
