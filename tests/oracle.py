"""Running reference SQL in DuckDB over the stored tables and comparing results."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ["issues", "issue_pages", "requests", "filings", "companies", "aliases", "codes",
          "post_log", "deal_docs", "corrections"]
SQL_ROOT = Path(__file__).resolve().parents[1] / "bondflow"


def sql_files() -> dict[str, Path]:
    return {p.stem: p for p in sorted(SQL_ROOT.rglob("*.sql"))}


def run_sql(tables_dir: Path, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir / (t + '.parquet')}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def norm(v):
    """Comparable form of a value from either engine."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def diff(spark_rows, sql_rows, limit: int = 5) -> str:
    a, b = multiset(spark_rows), multiset(sql_rows)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only in Spark: {only_a}\nonly in SQL: {only_b}"
