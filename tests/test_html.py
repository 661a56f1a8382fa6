"""Round trips through the HTML codec: render rows as pages in varied layouts, parse back.

Pages, labels, banks and amounts are generated for the tests.
"""

from __future__ import annotations

import html as htmllib
import random

import pyarrow as pa

from bondflow.operators import pages
from bondflow.sources import html
from bondflow.sources.html import page_tables, underwriter_tables
from tests.helpers import table

ODD = ["", " ", "\n\t 값 ", "a & b", "<x>", "1,000원", "(주)다", "\xa0nbsp", "따옴표 \"q\" 'p'"]


def rand_text(rng: random.Random) -> str:
    if rng.random() < 0.3:
        return rng.choice(ODD)
    return "".join(rng.choice("가나다라마바사 0123456789-,.") for _ in range(rng.randint(1, 12)))


def render_field_table(pairs, rng, attrs='summary="정보" class="tbl"') -> str:
    cells = []
    for label, value in pairs:
        cells.append(f"<th>{htmllib.escape(label)}</th><td>{htmllib.escape(value)}</td>")
    if rng.random() < 0.5:
        body = "".join(f"<tr>{c}</tr>" for c in cells)
        body = f"<tbody>{body}</tbody>" if rng.random() < 0.5 else body
    else:
        body = "<tr>" + "".join(cells) + "</tr>"
    return f"<table {attrs}>{body}</table>"


def test_page_fields_round_trip(spark):
    rng = random.Random(7)
    rows, expected = [], {}
    for n in range(40):
        isin = f"KR6RT{n:07d}"
        tables_html, want = [], {}
        for _ in range(rng.randint(1, 3)):
            pairs = [(rng.choice(["발행금액", "상장일", "발행일", "옵션", "Z"]), rand_text(rng)) for _ in range(rng.randint(0, 6))]
            tables_html.append(render_field_table(pairs, rng))
            for label, value in pairs:
                want[label] = value
        # A decoy: a field-looking table with a third attribute is ignored.
        tables_html.insert(rng.randint(0, len(tables_html)), render_field_table([("발행금액", "decoy")], rng,
                                                                           'summary="참고" class="t" style="display:none"'))
        rows.append({"isin": isin, "html": "<html><body><div>" + "".join(tables_html) + "</div></body></html>"})
        expected[isin] = want
    df = table(spark, "issue_pages", rows)
    got = {}
    for r in pages.extract_issue_fields(df).collect():
        got.setdefault(r.isin, {})[r.label] = r.value
    assert got == {k: v for k, v in expected.items() if v}


def test_last_th_without_td_is_dropped():
    ((_, names, _, ths, tds),) = page_tables('<table summary="a" b="c"><tr><th>A</th><td>1</td><th>B</th></tr></table>')
    assert ths == ["A", "B"] and tds == ["1"] and names == ["summary", "b"]


def render_underwriters(members, layout: str, rng: random.Random) -> str:
    """members: (role, name, amount). layouts: role column with 구분, role words, or none."""
    rows = []
    for role, name, amount in members:
        first = {"bookrunner": rng.choice(["대표", "대표주관회사"]), "comanager": "인수"}[role]
        cells = ([first] if layout != "plain" else []) + [name, "0001", "서울", amount]
        if layout == "category":
            cells.append("0.1%")
        rows.append("<tr>" + "".join(f"<td>{htmllib.escape(c)}" + ("</td>" if rng.random() < 0.7 else "") for c in cells) + "</tr>")
    total_span = 4 if layout != "plain" else 3
    rows.append(f'<tr><td colspan="{total_span}">합계</td><td>-</td></tr>')
    if layout == "category":
        head = "<tr><th>구분</th><th>인수인</th><th>고유번호</th><th>주소</th><th>인수금액</th><th>수수료율</th></tr>"
    elif layout == "roles":
        head = '<tr><th colspan="2">인수인</th><th>고유번호</th><th>주소</th><th>인수금액</th></tr>'
    else:
        head = "<tr><th>인수인</th><th>고유번호</th><th>주소</th><th>인수금액</th></tr>"
    body = "".join(rows)
    body = f"<tbody>{body}</tbody>" if rng.random() < 0.6 else body
    return f'<table class="nb"><thead>{head}</thead>{body}</table>'


def test_anchor_fallbacks_and_distinct_tables():
    # No th anchor: a p anchor inside a cell selects its table once, even when also nested.
    html = "<table><tr><td><p>인수인</p></td></tr><tr><td>a<td>b<td>c<td>d</table>"
    ((no, role, rows),) = underwriter_tables(html)
    assert no == 0 and role is False
    assert [r["cells"] for r in rows] == [["인수인"], ["a", "b", "c", "d"]]
    assert underwriter_tables("<div>no tables</div>") == []
    ((_, _, empty),) = underwriter_tables("<table><tr><th>인수인</th></tr></table>")
    assert empty == []


def test_few_pages_are_held_at_once():
    batch = pa.RecordBatch.from_pydict({"k": list(range(250)), "_html": ["<table><tr><td>x</td></tr></table>"] * 250})
    found = list(html._rows_per_record([batch], ["k"], html._page_record, [("tables", pa.list_(html.PAGE_TABLE))]))
    assert max(b.num_rows for b in found) <= html.PAGES_AT_ONCE
    assert [k for b in found for k in b["k"].to_pylist()] == list(range(250))


def test_few_filings_are_held_at_once():
    text = "<table><tr><th>인수인</th></tr><tr><td>x</td></tr></table>"
    batch = pa.RecordBatch.from_pydict({"filing_id": list(range(250)), "_html": [text] * 250})
    out = [("table_no", pa.int32()), ("has_role_header", pa.bool_()), ("rows", pa.list_(html.TABLE_ROW))]
    found = list(html._rows_per_record([batch], ["filing_id"], html._filing_records, out))
    assert max(b.num_rows for b in found) <= html.PAGES_AT_ONCE and sum(b.num_rows for b in found) == 250


def test_plain_pages_skip_the_slow_parser(monkeypatch):
    pages_ = [render_field_table([("발행금액", "a & b <x>"), ("옵션", "")], random.Random(n)) for n in range(4)]
    text = "<!DOCTYPE html><html><head><title>가</title></head><body><!-- 나 --><br/>" + "<p>다".join(pages_) + "</body></html>"
    root = html._Builder(text)
    root.feed(text)
    root.close()
    expected = [(n.tag, n.start, n.end, n.attrs, n.text()) for n in root.tree.root.iter()]

    def unused(text):
        raise AssertionError("html.parser is not needed here")

    monkeypatch.setattr(html, "_Builder", unused)
    assert [(n.tag, n.start, n.end, n.attrs, n.text()) for n in html.parse(text).iter()] == expected


def test_both_parsers_find_the_same():
    rng = random.Random(5)
    parts = [
        "<table summary=\"a\" class=\"b\">", "</table>", "<tbody>", "</tbody>", "<tr>", "</tr>", "<th scope=\"row\">", "</th>", "<td>", "</td>", "<p>",
        "</p>", "<br/>", "인수인", "구분", "x &amp; y", "&nbsp", "&", "<!-- c -->", "<title>t</title>", "<div id=\"x\"/>", "\n",
    ]
    odd = ["a<b", "<TD>", "</td >", "<td a='b'>", "<td a=\"x>y\">", "<script>a<td></script>", "<!-->", "<title>", "</>", "<td a=\"&lt;\">"]
    for n in range(3000):
        text = "".join(rng.choice(parts + odd * (n % 2)) for _ in range(rng.randint(1, 20)))
        slow = html._Builder(text)
        slow.feed(text)
        slow.close()
        for node in slow.tree.stack[1:]:
            node.end = len(text)
        expected = [(x.tag, x.start, x.end, x.attrs, x.text()) for x in slow.tree.root.iter()]
        assert [(x.tag, x.start, x.end, x.attrs, x.text()) for x in html.parse(text).iter()] == expected, text
