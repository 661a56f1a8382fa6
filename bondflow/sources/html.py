"""HTML corpora to rows: register-page tables and prospectus underwriter tables.

Pages arrive as text columns. Per Arrow batch, a small tree builder on the standard
library's ``html.parser`` emits only cells: for register pages every table with its
attribute names and its ``th`` / ``td`` texts, for filings the rows of underwriter
tables. Which tables count, how labels pair with values and which rows are members
are decided afterwards in Spark expressions.

The builder accepts what browsers accept: a missing ``tbody`` and unclosed ``td``,
``th``, ``tr`` and ``p`` elements. Texts are the concatenated descendant text with
entities decoded, never trimmed.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from bondflow.llm.slices import in_slices, map_texts

PAGES_AT_ONCE = 100
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
CELL = {"td", "th"}
RAW_TEXT = {"script", "style"}  # their contents are code, not text
SECTION = {"thead", "tbody", "tfoot"}
ROW, TABLE, ROW_OR_TABLE, TABLE_OR_SECTION = {"tr"}, {"table"}, {"tr", "table"}, {"table"} | SECTION
BLOCK = {"table", "div", "p", "ul", "ol", "dl", "h1", "h2", "h3", "h4", "h5", "h6", "pre", "blockquote", "section", "hr"}
_NEWLINE = re.compile("\n")
# Tags in lower case with quoted attributes and no entities in them, comments and document types.
_PLAIN_TAG = re.compile(
    r'</([a-z][a-z0-9]*)>|<([a-z][a-z0-9]*)((?:[ \t\n]+[a-z][a-z0-9_-]*="[^"<>&]*")*)[ \t\n]*(/?)>'
    r"|<!--[^<>-][^<>]*-->|<!(?:doctype|DOCTYPE) [^<>]*>"
)
_ATTRIBUTE = re.compile(r'([a-z][a-z0-9_-]*)="([^"]*)"')
# Elements whose contents are not read as tags; a title without any is plain.
_RAW_ELEMENT = re.compile(
    r"<(?:script|style|textarea|iframe|noembed|noframes|noscript|xmp|plaintext|svg|math|title(?!>[^<&]*</title>))", re.IGNORECASE
)
ANCHOR_TEXT = "인수인"  # the "underwriter" header that marks an underwriter table
ROLE_HEADER = "구분"  # the "category" header of tables with a role column


class Node:
    __slots__ = ("tag", "attrs", "children", "parent", "start", "end")

    def __init__(self, tag, attrs, parent, start):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.parent = parent
        self.start = start
        self.end = None

    def text(self) -> str:
        if len(self.children) == 1 and isinstance(self.children[0], str):
            return self.children[0]
        out = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(out)

    def iter(self, tag=None):
        """Descendant elements in document order (not including self)."""
        stack = self.children[::-1]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                continue
            if tag is None or node.tag == tag:
                yield node
            stack.extend(node.children[::-1])


class _Tree:
    """The elements of one text. ``start`` and ``end`` are where a tag begins and ends in it."""

    def __init__(self):
        self.root = Node("#root", [], None, 0)
        self.stack = [self.root]

    def _close_until(self, names: set, stop: set, end: int) -> None:
        """Close open elements named in ``names`` down to (not past) one named in ``stop``."""
        for i in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[i].tag
            if tag in stop:
                return
            if tag in names:
                self._pop_to(i, end)
                return

    def _pop_to(self, index: int, end: int) -> None:
        while len(self.stack) > index:
            self.stack.pop().end = end

    def open(self, tag: str, attrs: list, start: int) -> None:
        parent = self.stack[-1].tag
        if tag in CELL:
            if parent != "tr":
                self._close_until(CELL, ROW_OR_TABLE, start)
        elif tag == "tr":
            if parent not in TABLE_OR_SECTION:
                self._close_until(ROW, TABLE_OR_SECTION, start)
                self._close_until(CELL, ROW_OR_TABLE, start)
        elif tag in SECTION:
            self._close_until(SECTION | ROW | CELL, TABLE, start)
        if tag in BLOCK:
            self._close_until({"p"}, {"table", "td", "th", "button"}, start)
        if tag in VOID:
            self.add_empty(tag, attrs, start)
        else:
            node = Node(tag, attrs, self.stack[-1], start)
            self.stack[-1].children.append(node)
            self.stack.append(node)

    def add_empty(self, tag: str, attrs: list, start: int) -> None:
        node = Node(tag, attrs, self.stack[-1], start)
        node.end = start
        self.stack[-1].children.append(node)

    def close(self, tag: str, end: int) -> None:
        if self.stack[-1].tag == tag:
            self.stack.pop().end = end
            return
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                self._pop_to(i, end)
                return
            if self.stack[i].tag == "table" and tag != "table":
                return

    def add_text(self, text: str) -> None:
        if self.stack[-1].tag not in RAW_TEXT:
            self.stack[-1].children.append(text)


class _Builder(HTMLParser):
    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.html = html
        self.line_starts = [0] + [m.end() for m in _NEWLINE.finditer(html)]
        self.tree = _Tree()

    def _offset(self) -> int:
        line, col = self.getpos()
        return self.line_starts[line - 1] + col

    def handle_starttag(self, tag, attrs):
        self.tree.open(tag, attrs, self._offset())

    def handle_startendtag(self, tag, attrs):
        self.tree.add_empty(tag, attrs, self._offset())

    def handle_endtag(self, tag):
        close = self.html.find(">", self._offset())
        self.tree.close(tag, len(self.html) if close < 0 else close + 1)

    def handle_data(self, data):
        self.tree.add_text(data)


@lru_cache(maxsize=1000)
def _attributes(text: str) -> list[tuple[str, str]]:
    return _ATTRIBUTE.findall(text)


def _parse_plain(html: str) -> _Tree | None:
    """The tree of a text whose tags are all written plainly, as almost all are, or else None.
    ``html.parser`` would find the same, but takes several times as long."""
    if _RAW_ELEMENT.search(html):
        return None
    tree, at = _Tree(), 0
    for m in _PLAIN_TAG.finditer(html):
        start = m.start()
        if start > at:
            text = html[at:start]
            if "<" in text:
                return None
            tree.add_text(unescape(text))
        at = m.end()
        closed, opened, attrs, empty = m.groups()
        if closed:
            tree.close(closed, at)
        elif opened:
            (tree.add_empty if empty else tree.open)(opened, _attributes(attrs) if attrs else [], start)
    if "<" in html[at:]:
        return None
    if at < len(html):
        tree.add_text(unescape(html[at:]))
    return tree


def parse(html: str) -> Node:
    html = html or ""
    tree = _parse_plain(html)
    if tree is None:
        builder = _Builder(html)
        builder.feed(html)
        builder.close()
        tree = builder.tree
    for node in tree.stack[1:]:
        node.end = len(html)
    return tree.root


def page_tables(html: str) -> list[tuple]:
    """Every table in document order: (table_no, attribute names, id, th texts, td texts)."""
    root = parse(html)
    out = []
    for no, table in enumerate(root.iter("table")):
        names = list(dict.fromkeys(k for k, _ in table.attrs))
        table_id = next((v for k, v in table.attrs if k == "id"), None)
        cells = [n for n in table.iter() if n.tag in CELL]
        ths = [n.text() for n in cells if n.tag == "th"]
        tds = [n.text() for n in cells if n.tag == "td"]
        out.append((no, names, table_id, ths, tds))
    return out


def underwriter_tables(html: str) -> list[tuple]:
    """Underwriter tables: (table_no, has_role_header, rows), rows as (row_no, cells).

    Anchors are ``th`` elements whose whole text is the underwriter header, failing that
    ``p`` elements, failing that any element. Each anchor selects its nearest enclosing
    table; distinct tables are numbered in document order. Rows are the ``tr`` of the
    table's ``tbody`` (or of the table without one); rows without ``td`` are dropped but
    keep their number.
    """
    root = parse(html)
    elements = list(root.iter())
    anchors = [n for n in elements if n.tag == "th" and n.text() == ANCHOR_TEXT]
    if not anchors:
        anchors = [n for n in elements if n.tag == "p" and n.text() == ANCHOR_TEXT]
    if not anchors:
        anchors = [n for n in elements if n.text() == ANCHOR_TEXT]
    tables = {}
    for anchor in anchors:
        node = anchor.parent
        while node is not None and node.tag != "table":
            node = node.parent
        if node is not None:
            tables[id(node)] = node
    out = []
    for no, table in enumerate(sorted(tables.values(), key=lambda t: t.start)):
        source = html[table.start:table.end]
        has_role = ROLE_HEADER in source or ROLE_HEADER in table.text()
        body = next(table.iter("tbody"), table)
        rows = []
        for row_no, tr in enumerate(body.iter("tr")):
            cells = [td.text() for td in tr.iter("td")]
            if cells:
                rows.append({"row_no": row_no, "cells": cells})
        out.append((no, has_role, rows))
    return out


def _page_record(html: str) -> list[tuple]:
    tables = [
        {"table_no": no, "attr_names": names, "table_id": tid, "ths": ths, "tds": tds}
        for no, names, tid, ths, tds in page_tables(html)
    ]
    return [(tables,)]


def _filing_records(html: str) -> list[tuple]:
    return underwriter_tables(html)


PAGE_TABLE = pa.struct([
    ("table_no", pa.int32()), ("attr_names", pa.list_(pa.string())), ("table_id", pa.string()),
    ("ths", pa.list_(pa.string())), ("tds", pa.list_(pa.string())),
])
TABLE_ROW = pa.struct([("row_no", pa.int32()), ("cells", pa.list_(pa.string()))])


def _rows_per_record(batches, keys: list[str], fn, out_fields: list[tuple[str, pa.DataType]]):
    """Applies ``fn(html)`` to each row's ``_html``; each returned record becomes an output row.

    A page's cells take several times the room of its HTML, so few pages are held at once."""
    names = [n for n, _ in out_fields]
    for batch in in_slices(batches, PAGES_AT_ONCE):
        htmls = batch.column("_html").to_pylist()
        take, cols = [], {n: [] for n in names}
        for i, html in enumerate(htmls):
            if html is None:
                continue
            for rec in fn(html):
                take.append(i)
                for n, v in zip(names, rec):
                    cols[n].append(v)
        idx = pa.array(take, type=pa.int64())
        arrays = [batch.column(k).take(idx) for k in keys]
        arrays += [pa.array(cols[n], type=t) for n, t in out_fields]
        yield pa.RecordBatch.from_arrays(arrays, names=keys + names)


def _key_ddl(df: DataFrame, keys: list[str]) -> str:
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return ", ".join(f"{k} {types[k]}" for k in keys)


def spread(df: DataFrame) -> DataFrame:
    """A stored table spread over the cluster's cores before a Python stage, when it arrives in
    fewer partitions than that (a small or single-file corpus). A large corpus already has
    many partitions and is left as it is: no shuffle of the HTML at scale. Only for tables as
    read: behind a shuffle, asking for the number of partitions would run that shuffle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def extract_page_tables(pages: DataFrame, keys: list[str]) -> DataFrame:
    """One row per page: (keys..., tables), each table with attribute names, id, th and td texts."""
    ddl = (
        f"{_key_ddl(pages, keys)}, tables array<struct<table_no:int, attr_names:array<string>, "
        "table_id:string, ths:array<string>, tds:array<string>>>"
    )
    out = [("tables", pa.list_(PAGE_TABLE))]

    def run(batches):
        yield from _rows_per_record(batches, keys, _page_record, out)

    src = pages.select(*keys, pages["html"].alias("_html"))
    return map_texts(src, run, ddl)


def extract_underwriter_tables(filings: DataFrame) -> DataFrame:
    """One row per underwriter table of each filing's terms section:
    (filing_id, table_no, has_role_header, rows) with rows as (row_no, cells)."""
    ddl = "filing_id bigint, table_no int, has_role_header boolean, rows array<struct<row_no:int, cells:array<string>>>"
    out = [("table_no", pa.int32()), ("has_role_header", pa.bool_()), ("rows", pa.list_(TABLE_ROW))]

    def run(batches):
        yield from _rows_per_record(batches, ["filing_id"], _filing_records, out)

    src = filings.where("terms_html IS NOT NULL").select("filing_id", filings["terms_html"].alias("_html"))
    return map_texts(src, run, ddl)
