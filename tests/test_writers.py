"""Writers resume, replay and round-trip: a rerun adds nothing, a restart loses nothing.

All ISINs, pages and documents are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from bondflow.operators import audit, pages as pg
from bondflow.plans import build as build_plan
from bondflow.plans import ingest as ingest_plan
from bondflow.plans import publish as publish_plan
from bondflow.sources import issue_table
from tests.helpers import issue, table
from tests.test_rules import codes


def page_html(isin: str, name: str, size: str) -> str:
    return ('<html><body><table summary="기본" class="t"><tr><th>발행기관명</th><td>' + name + '</td></tr>'
            '<tr><th>표준코드</th><td>' + isin + '</td></tr><tr><th>상장일</th><td>2021-01-04</td></tr>'
            '<tr><th>한글종목명</th><td>가나 1-1</td></tr><tr><th>발행금액</th><td>' + size + '</td></tr>'
            '<tr><th>미등록</th><td>x</td></tr></table></body></html>')


def pages_rows():
    t0 = dt.datetime(2024, 1, 1)
    return [
        {"isin": "N1", "code_grant_date": dt.date(2023, 5, 1), "fetched_at": t0, "html": page_html("N1", "가", "1")},
        {"isin": "N1", "code_grant_date": dt.date(2023, 5, 1), "fetched_at": t0 + dt.timedelta(days=3), "html": page_html("N1", "가나", "2")},
        {"isin": "N2", "code_grant_date": dt.date(2023, 6, 1), "fetched_at": t0, "html": page_html("N2", "다", "3")},
        {"isin": "S1", "code_grant_date": dt.date(2023, 6, 1), "fetched_at": t0, "html": page_html("S1", "라", "4")},
    ]


def test_ingest_resumes_and_appends_once(spark, tmp_path):
    saved = table(spark, "issues", [issue(10, "S1", "라 1-1")])
    requests = table(spark, "requests", [{"pos": 0, "isin": "N2"}, {"pos": 1, "isin": "N1"}, {"pos": 2, "isin": "N1"},
                                         {"pos": 3, "isin": "S1"}, {"pos": 4, "isin": None}, {"pos": 5, "isin": "X9"}])
    pages_df = table(spark, "issue_pages", pages_rows())
    appended = str(tmp_path / "appended")
    first = {r.isin: r for r in ingest_plan.ingest(spark, requests, pages_df, saved, appended).collect()}
    assert set(first) == {"N1", "N2"}
    assert first["N1"].fields["issuer_name"] == "가나" and first["N1"].fields["미등록"] == "x"
    assert first["N1"].request_pos == 1
    rows = {r.isin: r.pos for r in ingest_plan.issue_table(spark, saved, appended).collect()}
    assert rows == {"S1": 10, "N2": 11, "N1": 12}
    again = ingest_plan.ingest(spark, requests, pages_df, saved, appended).collect()
    assert again == []
    assert ingest_plan.issue_table(spark, saved, appended).count() == 3


DOC_OK = {"IssuerId": 5, "SettlementComplexDate": {"TypeId": 1, "Date": "2021-01-04T00:00:00Z"},
          "Tranches": [{"ISINs": ["A1"], "CurrencyAmount": 100.0, "IsRankEligible": False,
                        "Syndicate": [{"Id": 7, "BankTitleIds": [2], "Participation": 60.0},
                                      {"Id": 8, "BankTitleIds": [8], "Participation": 40.0}]},
                       {"ISINs": ["A2"], "CurrencyAmount": 50.0, "Syndicate": [{"Id": 141783, "BankTitleIds": [2]}]}]}


def docs(spark):
    bad_amount = json.loads(json.dumps(DOC_OK))
    bad_amount["Tranches"][0]["CurrencyAmount"] = 90.0
    bad_bank = json.loads(json.dumps(DOC_OK))
    bad_bank["Tranches"][0]["Syndicate"][0]["Id"] = -1
    t = dt.datetime(2025, 1, 1)
    return table(spark, "deal_docs", [
        {"file_name": "A1.json", "body": "\ufeff" + json.dumps(DOC_OK), "written_at": t},
        {"file_name": "B1.json", "body": json.dumps(bad_amount), "written_at": t},
        {"file_name": "C1.json", "body": json.dumps(bad_bank), "written_at": t},
        {"file_name": "D1.json", "body": json.dumps(DOC_OK)[:40], "written_at": t},
        {"file_name": "E1_12.json", "body": json.dumps(DOC_OK), "written_at": t},
    ])


def test_publish_checks_and_second_run_sends_nothing(spark, tmp_path):
    store = str(tmp_path / "store")
    got = {r.lead_isin: (r.status, r.deal_number, r.post_note)
           for r in publish_plan.publish(spark, docs(spark), store, run_id=1).collect()}
    assert set(got) == {"A1", "B1", "C1", "D1"}
    assert got["A1"][0] == "posted" and got["A1"][1] > 0 and got["A1"][2] is None
    assert got["B1"] == ("rejected", 0, "CurrencyAmount")
    assert got["C1"] == ("rejected", 0, "Syndicate.Id")
    assert got["D1"] == ("rejected", 0, "body")
    again = publish_plan.publish(spark, docs(spark), store, run_id=2).collect()
    assert sorted(r.lead_isin for r in again) == ["B1", "C1", "D1"]
    stored = publish_plan.read_store(spark, store).collect()
    assert [r.lead_isin for r in stored] == ["A1"]
    assert publish_plan.read_receipts(spark, store).count() == 7


def test_backfill_keeps_other_documents_byte_identical(spark):
    d = docs(spark)
    log = table(spark, "post_log", [{"run_id": 1, "isin": i, "lead_isin": "E1", "deal_number": 12, "post_note": None}
                                    for i in ("A1", "A2")])
    out = {r.deal_number: r for r in audit.backfill_rank_flags(log, d).collect()}
    assert out[12].changed and out[12].n_tranches_set == 2
    body = json.loads(out[12].body)
    assert [t["IsRankEligible"] for t in body["Tranches"]] == [True, True]
    assert body["IssuerId"] == 5 and body["Tranches"][0]["Syndicate"][1]["Id"] == 8
    log2 = table(spark, "post_log", [{"run_id": 1, "isin": "A1", "lead_isin": "E1", "deal_number": 12, "post_note": None}])
    (same,) = audit.backfill_rank_flags(log2, d).collect()
    assert not same.changed and same.body == json.dumps(DOC_OK)


def test_replace_tranches_uses_latest_array(spark):
    new = [{"ISINs": ["Z9"], "CurrencyAmount": 10.0}]
    corr = table(spark, "corrections", [
        {"deal_number": 12, "body": json.dumps(new), "prepared_at": dt.datetime(2025, 2, 1)},
        {"deal_number": 12, "body": "[]", "prepared_at": dt.datetime(2025, 1, 1)},
        {"deal_number": 99, "body": "[]", "prepared_at": dt.datetime(2025, 1, 1)},
    ])
    (r,) = audit.replace_tranches(docs(spark), corr).collect()
    assert r.replaced and r.n_tranches == 1 and r.tranche_isins == ["Z9"]
    assert json.loads(r.body)["IssuerId"] == 5
    assert [x.deal_number for x in audit.orphan_corrections(docs(spark), corr).collect()] == [99]


def write_pages(folder, rows, name):
    schema = pa.schema([("isin", pa.string()), ("code_grant_date", pa.date32()),
                        ("fetched_at", pa.timestamp("us")), ("html", pa.string())])
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), str(folder / name))


def test_export_round_trip_single_header(spark, tmp_path):
    rows = [issue(0, "A", "가, 나 1-1", issuer_name='따옴표 "q"\n줄', bookrunners="['a, b', \"c's\"]", bkr_parts="['1,000']"),
            issue(1, "B", "가 2-1", bookrunners="['\\xa0']")]
    df = table(spark, "issues", rows)
    out = issue_table.export_rows(df)
    path = str(tmp_path / "csv")
    issue_table.write_csv_sorted(out, path, [F.col("issuer_name"), F.col("pos")])
    back = issue_table.read_csv(spark, path, out.columns)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, out.collect()))
    text = "".join(p.read_text(encoding="utf-8") for p in sorted((tmp_path / "csv").glob("part-*")))
    assert text.count("pos,issuer_code") == 1
    exported = {r.pos: r.bookrunners for r in out.collect()}
    assert json.loads(exported["0"]) == ["a, b", "c's"] and exported["1"] == "['\\xa0']"


def test_build_resumes_from_its_parse_log(spark, tmp_path):
    issues_df = table(spark, "issues", [issue(0, "A", "가나 1-1"), issue(1, "B", "가나 1-2"), issue(2, "C", "다라 2-1")])
    comp = table(spark, "companies", [])
    al = table(spark, "aliases", [])
    first = build_plan.build_resumable(spark, issues_df, comp, al, codes(spark), str(tmp_path), run_id=1)
    assert sorted(r.lead_isin for r in first.collect()) == ["A", "C"]
    again = build_plan.build_resumable(spark, issues_df, comp, al, codes(spark), str(tmp_path), run_id=2)
    assert again.count() == 0
    more = table(spark, "issues", [issue(0, "A", "가나 1-1"), issue(1, "B", "가나 1-2"), issue(2, "C", "다라 2-1"),
                                   issue(3, "D", "가나 1-3")])
    late = build_plan.build_resumable(spark, more, comp, al, codes(spark), str(tmp_path), run_id=3)
    assert [r.isins for r in late.collect()] == [["A", "B", "D"]]


def test_deals_are_chosen_before_whole_issue_rows_are_moved(spark, monkeypatch):
    kept, keep = [], build_plan.cut_lineage
    monkeypatch.setattr(build_plan, "cut_lineage", lambda df: kept.append(keep(df)) or kept[-1])
    rows = [
        issue(0, "A", "가나 1-1", issue_size="-"), issue(1, "A", "가나 1-3"), issue(2, "B", "가나 1-2"), issue(3, "B", "가나 1-2"), issue(4, None, "가나 1-4"),
        issue(5, "W", "가나 2-1", special_bond_type="일반채권 -분리형BW"), issue(6, "V", "가나 2-2"), issue(7, "X", "가나 3-1", issue_size=None),
    ]
    none = table(spark, "companies", []), table(spark, "aliases", [])
    built, flags = build_plan.build(table(spark, "issues", rows), *none, codes(spark))
    # The first usable row of an ISIN counts.
    assert [(r.lead_isin, r.isins) for r in built.collect()] == [("B", ["B", "A"])]
    assert {r.isin: r.excluded for r in flags.collect()} == {"A": False, "B": False, "V": True, "W": True}
    assert not any("issue_size" in df.columns for df in kept)
    assert build_plan.build(table(spark, "issues", []), *none, codes(spark))[0].collect() == []


def test_page_refetch_changes(spark):
    t0 = dt.datetime(2024, 1, 1)
    old = page_html("R1", "가", "1")
    new = old.replace("<td>1</td>", "<td>2</td>").replace("<tr><th>미등록</th><td>x</td></tr>", "")
    rows = [
        {"isin": "R1", "code_grant_date": dt.date(2023, 1, 1), "fetched_at": t0, "html": old},
        {"isin": "R1", "code_grant_date": dt.date(2023, 1, 1), "fetched_at": t0, "html": old},
        {"isin": "R1", "code_grant_date": dt.date(2023, 1, 1), "fetched_at": t0 + dt.timedelta(days=9), "html": new},
        {"isin": "S1", "code_grant_date": dt.date(2023, 1, 1), "fetched_at": t0, "html": old},
    ]
    got = sorted(tuple(r) for r in pg.page_refetch_changes(table(spark, "issue_pages", rows)).collect())
    assert got == [("R1", "미등록", "x", None), ("R1", "발행금액", "1", "2")]


def test_rename_fields_pivot_and_extras(spark):
    rows = [{"isin": "R1", "code_grant_date": dt.date(2023, 1, 1), "fetched_at": dt.datetime(2024, 1, 1),
             "html": page_html("R1", "가나(주)", "10,000")}]
    (r,) = pg.rename_fields(table(spark, "issue_pages", rows)).collect()
    assert (r.issuer_name, r.page_isin, r.listing_date, r.korean_title, r.issue_size) == (
        "가나(주)", "R1", "2021-01-04", "가나 1-1", "10,000")
    assert r.settlement_date is None and r.extra_fields == {"미등록": "x"}
