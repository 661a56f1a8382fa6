"""Column rules against direct Python statements of the same rules, on generated inputs.

Titles, amounts and condition texts here are generated for the tests.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from bondflow.functions import columns as C

CHARS = "가나 -()[]0123456789%^.,원억\n\t　ab"
texts = st.text(alphabet=CHARS, max_size=16)


def py_series(title):
    if title is None:
        return ""
    token = next((t for t in title.split(" ") if t[:1].isascii() and t[:1].isdigit()), "")
    return re.sub(r"[(\[].*?[)\]]", "", token)


def py_stem(series):
    return "".join(series.split("-")[:-1])


def py_whole(text):
    return int(text) if re.fullmatch(r"\s*[+-]?[0-9]+\s*", text) else None


def py_member_won(text):
    plain = text.replace(",", "")
    for candidate in (plain, plain[:-1]):
        value = py_whole(candidate)
        if value is not None:
            return value
    return 0


def py_margin(text):
    if text is None or "%" not in text:
        return None
    head = text[: text.index("%")]
    run = re.search(r"[0-9.]*$", head).group(0)
    try:
        return Decimal(run).quantize(Decimal("0.000001")) if run and run.count(".") <= 1 and run != "." else None
    except ArithmeticError:
        return None


def evaluate(spark, fn, values, ddl="x string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(fn("x")).collect()]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), texts), min_size=1, max_size=30))
def test_series_and_stem(spark, titles):
    got = evaluate(spark, C.series, titles)
    assert got == [py_series(t) for t in titles]
    stems = evaluate(spark, C.series_stem, got)
    assert stems == [py_stem(s) for s in got]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="0123456789,원억.- +", max_size=14), min_size=1, max_size=30))
def test_member_amounts(spark, amounts):
    got = evaluate(spark, C.member_won, amounts)
    assert [int(g) for g in got] == [py_member_won(a) for a in amounts]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), texts), min_size=1, max_size=30))
def test_floating_and_margin(spark, conds):
    floating = evaluate(spark, C.is_floating, conds)
    assert floating == [c is not None and "%" in c and "^" not in c for c in conds]
    margins = evaluate(spark, C.margin, conds)
    assert margins == [py_margin(c) for c in conds]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.dates(min_value=dt.date(2000, 1, 1), max_value=dt.date(2030, 12, 31)), min_size=1, max_size=30))
def test_previous_weekday(spark, days):
    texts_ = [f"{d.year}-{d.month}-{d.day}" for d in days]
    got = evaluate(spark, lambda c: C.previous_weekday(C.parse_date(c)), texts_)
    back = {0: 3, 6: 2}
    assert got == [d - dt.timedelta(days=back.get(d.weekday(), 1)) for d in days]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=10**15), min_size=1, max_size=30))
def test_millions_half_up(spark, wons):
    df = spark.createDataFrame([(w,) for w in wons], "w long")
    got = [r[0] for r in df.select(C.to_millions(C.col("w").cast("decimal(20,0)"))).collect()]
    assert got == [(Decimal(w) / Decimal(10**6)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) for w in wons]
