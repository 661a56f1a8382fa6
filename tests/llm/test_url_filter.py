import pytest
from pyspark.sql import functions as F

from bondflow.llm.url_filter import UrlRule, build_cascades, hosts_of_junk, is_listed, judge_urls


def keys(spark, values):
    return spark.createDataFrame([(v,) for v in values], "key string")


@pytest.mark.parametrize(("most_bits", "parts"), [(1 << 26, 1), (1000, 3)])
def test_cascades_are_exact_over_their_universe(spark, most_bits, parts):
    universe = [f"host{i}.example.com" for i in range(5000)]
    listed = universe[::7] + ["elsewhere.example.com", None, universe[0]]
    found, cascades = [], 0
    for falls_here, levels in build_cascades(keys(spark, listed), keys(spark, universe + [None, universe[1]]), most_bits):
        key = F.col("key")
        found += [r.key for r in keys(spark, universe).where(falls_here(key) & is_listed(key, levels)).collect()]
        assert len(levels) > 1
        cascades += 1
    assert sorted(found) == sorted(universe[::7])
    assert cascades >= parts


def test_hosts_of_junk(spark):
    rows = [  # made-up pages: junk, junk beside long clean text, clean, and rows without text or host
        ("http://junk.net/1", "buy*** now$$$"), ("http://junk.net/2", None), ("http://mixed.net/1", "a***"), ("http://mixed.net/2", "word " * 400),
        ("http://clean.net/", "plain words"), ("http://empty.net/", ""), (None, "***"),
    ]
    assert [r.key for r in hosts_of_junk(spark.createDataFrame(rows, "url string, html string")).collect()] == ["junk.net"]


def test_longest_rule_then_list(spark):
    rows = [
        (1, "HTTP://News.Example.ORG/en/12?q=1#x"), (2, "https://a.example.org/fr/"), (3, "https://bad-bets.example.net/"), (4, None),
        (5, "no scheme"), (6, "https://ok.example.net"), (7, "http://x.org"), (7, "http://x.org"), (8, "http://notexample.org/en/1"),
    ]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id bigint, url string, verdict string")
    rules = [UrlRule("allow", "org", "/"), UrlRule("block", "example.org", "/en/1")]
    found = judge_urls(pages, rules, keys(spark, ["bad-bets.example.net", "x.org"])).collect()
    assert sorted(map(tuple, found)) == [
        (1, "news.example.org", "/en/12", "example.org/en/1", "block"), (2, "a.example.org", "/fr/", "org/", "allow"),
        (3, "bad-bets.example.net", "/", None, "block"), (4, "", "", None, "allow"), (5, "", "", None, "allow"),
        (6, "ok.example.net", "", None, "allow"), (7, "x.org", "", None, "block"), (7, "x.org", "", None, "block"), (8, "notexample.org", "/en/1", "org/", "allow"),
    ]


def test_empty_list_and_table(spark):
    pages = spark.createDataFrame([(1, "http://a.b/")], "page_id bigint, url string")
    assert [r.verdict for r in judge_urls(pages, [], keys(spark, [])).collect()] == ["allow"]
    assert judge_urls(pages.limit(0), [], keys(spark, ["a.b"])).collect() == []
