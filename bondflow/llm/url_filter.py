"""URL verdicts from path rules and from a list of hosts held in a Bloom filter cascade.

The first filter of the cascade encodes the listed hosts. Hosts of the corpus that it takes
for listed by mistake go into a second filter, listed hosts that the second one claims go into a
third, and so on until no mistake is left. For every host of the corpus the answer is then
exact, and it comes from a few constant bit arrays instead of a join. A list too long for one
cascade gets several, each for its own share of the hosts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil, log, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bondflow.llm.files import saved
from bondflow.session import cut_lineage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Most bits that one filter should have; hosts are divided among cascades to keep to it.
MOST_BITS = 1 << 26
#: Characters that decorate junk text and are rare in pages otherwise.
JUNK = "#*$%|"


@dataclass(frozen=True)
class UrlRule:
    """``allow`` or ``block`` for a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """Host of a URL with A-Z in lower case; empty for null or without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Path of a URL, without query and fragment; empty for null or without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _places(key: Column, level: int, hashes: int, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(j)), F.lit(bits)) for j in range(hashes)]


@dataclass(frozen=True)
class BloomFilter:
    """Bits of one level of the cascade, in 64-bit words."""

    level: int
    hashes: int
    words: list[int]

    def holds(self, key: Column) -> Column:
        """Whether the filter claims the key."""
        # One string constant that Catalyst folds into an array once, however long the filter is.
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<bigint>")
        places = F.array(*_places(key, self.level, self.hashes, 64 * len(self.words)))
        return F.forall(
            places, lambda at: F.getbit(F.get(words, F.shiftright(at, 6).cast("int")), at.bitwiseAND(F.lit(63)).cast("int")) == 1
        )


def build_filter(keys: DataFrame, count: int, level: int, error: float) -> BloomFilter:
    """Encode the ``key`` column of ``count`` rows so that other keys pass with probability ``error``."""
    hashes = max(1, round(-log2(error)))
    words = max(1, ceil(count * hashes / log(2) / 64))
    at = F.explode(F.array(*_places(F.col("key"), level, hashes, 64 * words))).alias("at")
    bit = F.expr("shiftleft(1L, cast(at & 63 as int))")
    rows = keys.select(at).groupBy(F.shiftright("at", 6).alias("word")).agg(F.bit_or(bit).alias("bits")).collect()
    held = [0] * words
    for r in rows:
        held[r.word] = r.bits
    return BloomFilter(level, hashes, held)


def _error(n_listed: int, n_others: int) -> float:
    """Share of the other keys that the first filter may claim by mistake, so that about as many keys go on as it holds."""
    return min(0.5, max(1e-6, n_listed / max(1, n_others) / 2**0.5))


def build_cascade(listed: DataFrame, others: DataFrame) -> list[BloomFilter]:
    """Filters that tell the keys of ``listed`` from those of ``others``.

    Both have a column ``key`` of distinct values, none null and none in both. An empty list gives
    no filters.
    """
    levels: list[BloomFilter] = []
    inside, outside, count = listed, others, listed.count()
    error = _error(count, others.count()) if count else 0.5
    while count:
        levels.append(build_filter(inside, count, len(levels), error))
        # What the new filter claims by mistake is what the next one encodes.
        inside, outside = cut_lineage(outside.where(levels[-1].holds(F.col("key")))), inside
        count, error = inside.count(), 0.5
    return levels


def build_cascades(listed: DataFrame, universe: DataFrame, most_bits: int = MOST_BITS) -> Iterator[tuple[Callable[[Column], Column], list[BloomFilter]]]:
    """Cascades over all keys of ``universe``, each with the condition that names its keys.

    Every key falls to exactly one cascade. There are as many as keep first filters at about
    ``most_bits`` bits. They come one at a time, so that only one has to be held. ``listed`` and
    ``universe`` have a column ``key``, repeats and nulls allowed; listed keys outside the
    universe are left out.
    """
    marked = universe.select("key", F.lit(False).alias("listed")).unionByName(listed.select("key", F.lit(True).alias("listed")))
    keys = marked.where("key IS NOT NULL").groupBy("key").agg(F.max("listed").alias("listed"), F.min("listed").alias("foreign"))
    keys = cut_lineage(keys.where("NOT foreign").select("key", "listed"))
    count = {r.listed: r["count"] for r in keys.groupBy("listed").count().collect()}
    n_listed = count.get(True, 0)
    bits = -log2(_error(n_listed, count.get(False, 0))) / log(2) if n_listed else 0
    parts = max(1, ceil(n_listed * bits / most_bits))
    for part in range(parts):

        def falls_here(key: Column, part: int = part) -> Column:
            return F.pmod(F.xxhash64(key, F.lit("part")), F.lit(parts)) == part

        here = keys.where(falls_here(F.col("key"))) if parts > 1 else keys
        yield falls_here, build_cascade(here.where("listed").select("key"), here.where("NOT listed").select("key"))


def is_listed(key: Column, levels: list[BloomFilter]) -> Column:
    """Exact membership of a key of the universe: the first filter that denies it decides."""
    answer = F.lit(len(levels) % 2 == 1)
    for level in reversed(levels):
        answer = F.when(level.holds(key), answer).otherwise(F.lit(level.level % 2 == 1))
    return answer


def hosts_of_junk(pages: DataFrame, least_share: float = 0.015, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Column ``key``: hosts of whose pages, taken together, junk characters make up at least ``least_share``."""
    html = F.coalesce(html_col, F.lit(""))
    sizes = pages.select(
        url_host(F.col(url_col)).alias("key"), F.length(html).alias("all"), F.length(F.translate(html, JUNK, "")).alias("plain")
    )
    sums = sizes.where("key <> ''").groupBy("key").agg(F.sum("all").alias("all"), F.sum("plain").alias("plain"))
    return sums.where((F.col("all") > 0) & (F.col("all") - F.col("plain") >= least_share * F.col("all"))).select("key")


def judge_urls(
    pages: DataFrame, rules: list[UrlRule], listed: DataFrame, id_col: str = "page_id", url_col: str = "url", most_bits: int = MOST_BITS
) -> DataFrame:
    """Whether to allow or block each page's URL.

    Returns (page_id, host, path, rule, verdict), one row per input row. The longest rule that
    fits decides. Where none fits, ``rule`` is null and the page is blocked if its host is in
    ``listed`` (column ``key``), else allowed. Null URLs and those without ``://`` have an empty
    host and path, which no rule fits and no list should name. ``most_bits`` only sets how many
    cascades share the work.
    """
    read = pages.select(F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    chosen, verdict = F.when(F.lit(False), F.lit("")), F.when(F.lit(False), F.lit(""))
    for r in sorted(rules, key=lambda r: (-len(r.host + r.path), r.host, r.path)):
        fits = ((F.col("host") == r.host) | F.col("host").endswith(f".{r.host}")) & F.col("path").startswith(r.path)
        chosen, verdict = chosen.when(fits, F.lit(r.host + r.path)), verdict.when(fits, F.lit(r.verdict))
    judged = None
    for falls_here, levels in build_cascades(listed, read.select(F.col("host").alias("key")), most_bits):
        by_list = F.when(is_listed(F.col("host"), levels), F.lit("block")).otherwise(F.lit("allow"))
        rows = read.where(falls_here(F.col("host"))).select(
            "page_id", "host", "path", chosen.alias("rule"), F.coalesce(verdict, by_list).alias("verdict")
        )
        # Written at once, so that a long list's filters needn't all be in one plan.
        rows = saved(rows, "judged-urls")
        judged = rows if judged is None else judged.unionByName(rows)
    return judged
