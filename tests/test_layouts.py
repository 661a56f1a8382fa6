"""Extraction rules learned from saved issues. Pages, ISINs and values are made up."""

from __future__ import annotations

import datetime as dt

from bondflow.operators import layouts
from tests.helpers import issue, table

AT = dt.datetime(2024, 1, 1)


def rows(*cells: tuple[str, str | None]) -> str:
    return "<table>" + "".join(f"<tr><th>{k}</th>" + (f"<td>{v}</td>" if v is not None else "") + "</tr>" for k, v in cells) + "</table>"


def page(isin: str, name: str, size: str, decoy: bool = False, stale: bool = False) -> dict:
    first = [("금액", "7")] if stale else []
    html = rows(("이름", f"\n {name}　"), ("코드", isin), ("기타", "x")) + rows(*first, ("금액", size), ("통화", "KRW"), ("조건", ""))
    return {"isin": isin, "fetched_at": AT, "html": html + (rows(("금액", "0")) if decoy else "")}


def test_learned_rules_skip_the_hidden_table_and_unknown_labels(spark):
    pages = [page(f"K{i}", f"issuer {i}", f"{i},000", decoy=i % 3 == 0) for i in range(1, 31)]
    saved = [issue(i, f"K{i}", "t", issuer_name=f"issuer {i}", issue_size=f"{i},000", issuance_currency="KRW") for i in range(1, 29)]
    pages += [page("NEW", "someone", "5", decoy=True, stale=True), page("K1", "", "1,000"), {"isin": "BLANK", "fetched_at": AT, "html": "<p>nothing</p>"}]
    # One time, two pages: the greater HTML counts, and an empty name sorts before any other.
    cells = layouts.page_cells(table(spark, "issue_pages", pages))
    rules = layouts.learn_layout_rules(cells, table(spark, "issues", saved)).cache()
    assert {(r.label, r.field) for r in rules.collect()} == {("이름", "issuer_name"), ("코드", "isin"), ("금액", "issue_size"), ("통화", "issuance_currency")}
    found: dict[str, dict[str, str]] = {}
    for r in layouts.read_fields(cells, rules).collect():
        assert r.field not in found.setdefault(r.isin, {})
        found[r.isin][r.field] = r.value
    greater = max(p["html"] for p in pages if p["isin"] == "K1")
    wanted = {f"K{i}": {"issuer_name": f"issuer {i}", "isin": f"K{i}", "issue_size": f"{i},000", "issuance_currency": "KRW"} for i in range(1, 31)}
    wanted["K1"]["issuer_name"] = "issuer 1" if "issuer 1" in greater else ""
    wanted["NEW"] = {"issuer_name": "someone", "isin": "NEW", "issue_size": "5", "issuance_currency": "KRW"}
    assert found == wanted


def test_nothing_to_learn_from(spark):
    cells = layouts.page_cells(table(spark, "issue_pages", [page("K1", "a", "1")]))
    rules = layouts.learn_layout_rules(cells, table(spark, "issues", []))
    assert rules.collect() == [] and layouts.read_fields(cells, rules).collect() == []
    assert layouts.page_cells(table(spark, "issue_pages", [])).collect() == []
