"""Round trips for the file sources and sinks.

Company names, codes and documents here are made up for the tests.
"""

from __future__ import annotations

import json

from bondflow.operators import companies as co
from bondflow.operators import documents
from bondflow.sources import deal_docs, dimensions, issue_table
from tests.helpers import issue, table


def test_issue_csv_round_trip(spark, tmp_path):
    rows = [issue(0, "A", "가, 나 1-1", issuer_name='따옴표 "q"\n줄', bookrunners="['a, b']"), issue(1, "B", "가 2-1")]
    df = table(spark, "issues", rows)
    path = str(tmp_path / "issues_csv")
    df.select([c for c in df.columns]).write.options(**issue_table.CSV_OPTIONS).option("header", "true").csv(path)
    back = issue_table.read_issue_csv(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_dimension_json(spark, tmp_path):
    (tmp_path / "codes.json").write_text(json.dumps([{"Id": 1, "Name": "Fixed rate"}, {"Id": 9, "Name": "Fixed rate"}]))
    got = [tuple(r) for r in dimensions.read_code_list(spark, str(tmp_path / "codes.json"), "IssueType").collect()]
    assert got == [("IssueType", 0, "Fixed rate", 1), ("IssueType", 1, "Fixed rate", 9)]
    (tmp_path / "companies.json").write_text(json.dumps([
        {"Id": 7, "ProperName": "가나", "LocalName": None, "NationalityOfBusinessId": 119, "IsActive": True}]))
    (c,) = dimensions.read_companies(spark, str(tmp_path / "companies.json")).collect()
    assert (c.company_id, c.proper_name, c.country_id, c.is_active) == (7, "가나", 119, True)
    (tmp_path / "aliases.json").write_text("\ufeff" + json.dumps({"한현": "한현투자증권", "Hanbit": "한빛캐피탈"}), encoding="utf-8")
    got = sorted(tuple(r) for r in dimensions.read_aliases(spark, str(tmp_path / "aliases.json"), "directory").collect())
    assert got == [("directory", "Hanbit", "한빛캐피탈"), ("directory", "한현", "한현투자증권")]


def test_document_files_and_json_lines(spark, tmp_path):
    folder = tmp_path / "docs"
    folder.mkdir()
    (folder / "A1_12.json").write_text(json.dumps({"IssuerId": 5, "Tranches": [{"ISINs": ["A1"]}]}))
    (folder / "B1.json").write_text("\ufeff" + json.dumps({"IssuerId": -1}), encoding="utf-8")
    files = deal_docs.read_document_files(spark, str(folder))
    got = {r.file_name: (r.lead_isin, r.deal_number, r.parsed, r.tranche_isins)
           for r in deal_docs.read_deal_documents(files).collect()}
    assert got == {"A1_12.json": ("A1", 12, True, ["A1"]), "B1.json": ("B1", None, True, None)}
    docs = deal_docs.with_document(files).where("parsed").select("lead_isin", "doc").withColumnRenamed("doc", "document")
    out = str(tmp_path / "jsonl")
    deal_docs.write_documents(docs, out)
    lines = [json.loads(x) for p in sorted((tmp_path / "jsonl").glob("part-*")) for x in p.read_text().splitlines()]
    first = next(x for x in lines if x["lead_isin"] == "A1")["document"]
    assert len(first) == len(documents.DEAL_FIELDS) and first["IssuerId"] == 5 and first["IsVerified"] is None


def test_transliteration_of_unmapped_names(spark):
    df = spark.createDataFrame([("㈜다든카에너지", "no_hit"), ("빛샘", "short"), ("ABC", "no_hit")], "name string, reason string")
    got = {r.name: r.proposed_alias for r in co.translate_unmapped_names(df).collect()}
    assert got == {"㈜다든카에너지": "DA DEUN KA ENERGY", "빛샘": "BIT SAEM"}
