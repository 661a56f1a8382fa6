"""Golden cases for the column rules."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bondflow.functions import columns as C
from bondflow.operators.pages import english_fields

CASES = {
    "series": (C.series, [("가나캐피탈 123-1(사)", "123-1"), ("가나캐피탈123-1", ""), ("가나 제5회", ""),
                          ("3S 12-1", "3S"), ("가나 12-1(녹색 채권)", "12-1(녹색"), ("가나  7", "7"), (None, "")]),
    "suffix": (C.series_suffix, [("123-1", "-1"), ("12-1", "1"), ("7", "")]),
    "stem": (C.series_stem, [("123-1", "123"), ("123", ""), ("1-2-3", "12"), ("12-3", "12")]),
    "cell": (C.cell_text, [("다라 증권(주)", "다라증권"), ("다 라　증권", "다라증권"), ("a(b(c)d)e", "ad)e"),
                           ("a(b\nc)d", "a(bc)d")]),
    "lookup": (C.lookup_name, [("㈜다라증권", "다라증권"), ("다라 증권 (주)", "다라 증권 "), ("다라\n증권[주1]", "다라증권")]),
    "pricing": (lambda c: C.previous_weekday(C.parse_date(c)).cast("string"),
                [("2020-09-04", "2020-09-03"), ("2020-09-05", "2020-09-04"), ("2020-09-06", "2020-09-04"),
                 ("2020-09-07", "2020-09-04"), ("2020-9-8", "2020-09-07"), ("2020-02-30", None)]),
    "member_won": (C.member_won, [("30,000,000,000", 30000000000), ("30,000원", 30000), ("300억", 300),
                                  ("300억원", 0), ("1.5", 0), ("-", 0), ("", 0)]),
    "floating": (C.is_floating, [("3M CD +0.60%", True), ("1.02^3 %", False), ("-1bp", False), (None, False)]),
    "margin": (C.margin, [("CMS +0.48%", Decimal("0.48")), ("3년 +0.37%p", Decimal("0.37")), ("CD -0.10%", Decimal("0.1")),
                          ("CD + 0.5 %", None), ("x % y 0.3%", None)]),
    "lists": (C.decode_list, [("['a', 'b']", ["a", "b"]), ("['1,000']", ["1,000"]), ("[]", []), ("[[]]", []),
                              ("['\\xa0']", None), ("['a'] x", None), ("[1, 2]", None), ("['a', \"b's\"]", ["a", "b's"])]),
    "size_won": (C.size_won, [("50,000,000,000", 50000000000), ("50,000원", None), ("-", None), (None, None)]),
    "coupon": (C.coupon, [("4.575", Decimal("4.58")), ("1.534", Decimal("1.53")), ("x", None)]),
    "cycle": (lambda c: C.cycle_months(c).cast("int"), [("3.0", 3), ("12", 12), (None, None)]),
}


@pytest.mark.parametrize("rule", sorted(CASES))
def test_rule(spark, rule):
    fn, pairs = CASES[rule]
    df = spark.createDataFrame([(p[0],) for p in pairs], "x string")
    got = [r[0] for r in df.select(fn("x")).collect()]
    for (given, expected), value in zip(pairs, got):
        if isinstance(value, Decimal) and expected is not None:
            assert value == Decimal(expected), (rule, given)
        else:
            assert value == expected, (rule, given, value)


def test_millions_round_half_up(spark):
    df = spark.createDataFrame([(2675000,), (1234999,)], "w long")
    got = [r[0] for r in df.select(C.to_millions(F.col("w").cast("decimal(20,0)"))).collect()]
    assert got == [Decimal("2.68"), Decimal("1.23")]


def test_deal_number_is_stable_positive_and_distinct(spark):
    df = spark.createDataFrame([(f"KR6{i:09d}",) for i in range(2000)], "isin string")
    nums = [r[0] for r in df.select(C.deal_number("isin")).collect()]
    assert all(n > 0 for n in nums)
    assert len(set(nums)) == len(nums)
    again = [r[0] for r in df.select(C.deal_number("isin")).collect()]
    assert nums == again


def test_english_names_are_looked_up_once(spark):
    rows = [([("발행기관명", "a"), ("x", "1"), ("issuer_name", "b"), ("x", "2")],)]
    named = spark.createDataFrame(rows, "pairs array<struct<label:string,value:string>>").select(english_fields().alias("f"))
    assert named._jdf.queryExecution().analyzed().toString().count("try_element_at(") == 1
    assert named.first().f == {"issuer_name": "b", "x": "2"}
