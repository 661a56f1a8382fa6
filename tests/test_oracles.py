"""Every job with reference SQL matches DuckDB row for row, on the sf0.01 tables and on the
small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from bondflow import jobs
from tests.oracle import diff, multiset, run_sql, sql_files

CASES = sorted(sql_files())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, data_dir, name, scale):
    tables = data_dir / scale
    cols, expected = run_sql(tables, sql_files()[name].read_text(encoding="utf-8"))
    got = getattr(jobs, name)(spark, str(tables)).select(*cols).collect()
    assert multiset(got) == multiset(expected), diff(got, expected)
