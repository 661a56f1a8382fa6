"""Register pages to issue rows: label/value pairs, English columns, latest pages, ingestion.

Each page is parsed once, in its own row: the pairing of labels with values and the
"last label wins" rule are array expressions on that row, so extraction needs no
shuffle. Filters (pending ISINs, latest fetch) run before the HTML is parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bondflow.operators.common import global_rank, last_by, sized_broadcast
from bondflow.session import cut_lineage
from bondflow.sources.fields import FIELD_NAMES
from bondflow.sources.html import extract_page_tables, spread
from bondflow.sources.tables import ISSUE_PAGE_FIELDS, LIST_COLUMNS

CALL_TABLE_ID = "id_call_option"
PAGE_KEY = ["isin", "fetched_at"]
# Columns of the pivoted page and the labels they come from.
PIVOT_LABELS = {
    "issuer_name": "발행기관명",
    "page_isin": "표준코드",
    "listing_date": "상장일",
    "korean_title": "한글종목명",
    "issue_size": "발행금액",
    "settlement_date": "발행일",
    "maturity_date": "상환일",
    "special_bond_type": "특이채권유형",
    "guarantee_collateral": "보증담보",
    "coupon_rate": "표면이자율(%)",
}


def _pairs(table: Column) -> Column:
    """The table's (table_no, pair_no, label, value): n-th th with n-th td, up to the shorter list."""
    n = F.least(F.size(table["ths"]), F.size(table["tds"]))
    zipped = F.arrays_zip(F.slice(table["ths"], 1, n).alias("label"), F.slice(table["tds"], 1, n).alias("value"))
    return F.transform(
        zipped,
        lambda z, i: F.struct(
            table["table_no"].alias("table_no"), i.alias("pair_no"), z["label"].alias("label"), z["value"].alias("value")
        ),
    )


def _last_of_each(pairs: Column, name: str) -> Column:
    """Pairs in order, without those whose ``name`` comes again later. The one-element array gives
    ``pairs`` a name: inside the filter the expression would be worked out again for every pair."""
    def last(found: Column) -> Column:
        return F.filter(found, lambda p, i: ~F.array_contains(F.slice(found[name], i + 2, F.size(found)), p[name]))

    return F.get(F.transform(F.array(pairs), last), 0)


def field_pairs(parsed: DataFrame) -> DataFrame:
    """Adds ``pairs``: label/value pairs of the field tables, one per label (the last one wins).

    Field tables are tables with exactly two attributes, one of them ``summary``.
    """
    field_tables = F.filter(
        "tables", lambda t: (F.size(t["attr_names"]) == 2) & F.array_contains(t["attr_names"], "summary")
    )
    return parsed.withColumn("pairs", _last_of_each(F.flatten(F.transform(field_tables, _pairs)), "label"))


def parse_pages(pages: DataFrame, keys: list[str] = PAGE_KEY) -> DataFrame:
    return field_pairs(extract_page_tables(pages, keys))


def distinct_pages(parsed: DataFrame) -> DataFrame:
    """One parsed page per (isin, fetched_at): a page stored twice is one page. Deduplicating
    after parsing moves the extracted pairs through the shuffle, not the raw HTML."""
    return parsed.dropDuplicates(PAGE_KEY)


def extract_issue_fields(pages: DataFrame) -> DataFrame:
    """One row per page (isin, fetched_at) and remaining label."""
    return distinct_pages(parse_pages(spread(pages))).select(*PAGE_KEY, F.explode("pairs").alias("p")).select(
        *PAGE_KEY, F.col("p.label").alias("label"), F.col("p.value").alias("value")
    )


def extract_call_terms(pages: DataFrame) -> DataFrame:
    """The first two label/value pairs of each page's call-option table."""
    parsed = distinct_pages(extract_page_tables(spread(pages), PAGE_KEY))
    call = F.get(F.filter("tables", lambda t: t["table_id"] == CALL_TABLE_ID), 0)
    two = F.struct(
        F.slice(call["ths"], 1, 2).alias("ths"), F.slice(call["tds"], 1, 2).alias("tds"), call["table_no"].alias("table_no")
    )
    return (
        parsed.where(F.size(F.filter("tables", lambda t: t["table_id"] == CALL_TABLE_ID)) > 0)
        .select(*PAGE_KEY, F.explode(_pairs(two)).alias("p"))
        .select(*PAGE_KEY, F.col("p.pair_no").cast("int").alias("pair_no"), F.col("p.label").alias("label"),
                F.col("p.value").alias("value"))
    )


def _label_map(pairs: str = "pairs") -> Column:
    return F.map_from_entries(F.transform(pairs, lambda p: F.struct(p["label"], p["value"])))


def rename_fields(pages: DataFrame) -> DataFrame:
    """One row per page with English columns for the main labels and ``extra_fields`` for the rest."""
    parsed = distinct_pages(parse_pages(spread(pages))).withColumn("_m", _label_map())
    known = list(PIVOT_LABELS.values())
    cols = [F.try_element_at(F.col("_m"), F.lit(label)).alias(name) for name, label in PIVOT_LABELS.items()]
    extra = F.map_filter("_m", lambda k, v: ~k.isin(*known)).alias("extra_fields")
    return parsed.select(*PAGE_KEY, *cols, extra)


def english_fields(pairs: str = "pairs") -> Column:
    """Page pairs as a map keyed by English column name (unknown labels keep their label).
    Should a kept label equal another label's English name, the later pair wins."""
    names = F.create_map(*[x for k, v in FIELD_NAMES.items() for x in (F.lit(k), F.lit(v))])
    renamed = F.transform(
        pairs, lambda p: F.struct(F.coalesce(F.try_element_at(names, p["label"]), p["label"]).alias("k"), p["value"].alias("v"))
    )
    return F.map_from_entries(_last_of_each(renamed, "k"))


def latest_issue_pages(pages: DataFrame) -> DataFrame:
    """One page per ISIN: the latest fetch (ties: greatest HTML), with the number of fetches."""
    return pages.groupBy("isin").agg(
        F.max(F.struct("fetched_at", "html", "code_grant_date")).alias("p"),
        F.count(F.lit(1)).alias("n_fetches"),
    ).select("isin", "p.code_grant_date", "p.fetched_at", "p.html", "n_fetches")


def select_issues(requests: DataFrame, pages: DataFrame, start: str, end: str) -> DataFrame:
    """Requested ISINs with a page whose code was granted between ``start`` and ``end`` (inclusive)."""
    wanted = requests.where(F.col("isin").isNotNull()).select("isin").distinct()
    granted = pages.where(F.col("code_grant_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return (
        granted.join(wanted, "isin", "left_semi")
        .groupBy("isin")
        .agg(F.min("code_grant_date").alias("code_grant_date"))
    )


def read_requests(requests: DataFrame) -> DataFrame:
    """Distinct requested ISINs (exactly as written) with their first position and count."""
    return (
        requests.where(F.col("isin").isNotNull())
        .groupBy("isin")
        .agg(F.min("pos").alias("pos"), F.count(F.lit(1)).alias("n_requests"))
    )


def pending_requests(requests: DataFrame, saved: DataFrame) -> DataFrame:
    """Requested ISINs not yet in the saved issue table, with their first position."""
    return (
        read_requests(requests)
        .join(saved.select("isin"), "isin", "left_anti")
        .select("isin", "pos")
    )


def latest_page_fields(pages: DataFrame, isins: DataFrame) -> DataFrame:
    """The latest page of each ISIN in ``isins``: (isin, fetched_at, fields).

    Only that page is parsed; ``fields`` maps English column names (or unmapped Korean labels)
    to the untrimmed values. The latest fetches are found without reading HTML and then looked
    up where the pages are read. Of several pages fetched at that time the one with the
    greatest HTML counts.
    """
    latest = pages.join(isins, "isin", "left_semi").groupBy("isin").agg(F.max("fetched_at").alias("_at"))
    latest = sized_broadcast(cut_lineage(latest.withColumnRenamed("isin", "_isin")))
    wanted = (F.col("isin") == F.col("_isin")) & F.col("fetched_at").eqNullSafe(F.col("_at"))
    found = spread(pages.select("isin", "fetched_at", "html")).join(latest, wanted, "left_semi")
    parsed = last_by(parse_pages(found, ["isin", "fetched_at", "html"]), ["isin"], ["html"])
    return parsed.select("isin", "fetched_at", english_fields().alias("fields"))


def ingest_issue_pages(requests: DataFrame, pages: DataFrame, saved: DataFrame) -> DataFrame:
    """New issue rows for pending ISINs: (isin, request_pos, fetched_at, fields), from their latest pages."""
    pending = pending_requests(requests, saved).withColumnRenamed("pos", "request_pos")
    found = latest_page_fields(pages, pending.select("isin"))
    return found.join(pending, "isin").select("isin", "request_pos", "fetched_at", "fields")


def refresh_saved_issues(saved: DataFrame, pages: DataFrame) -> DataFrame:
    """Every saved row with the values of its ISIN's latest page, and ``changed_fields``.

    Page values are trimmed, and empty ones are null. Position, ISIN, the underwriter lists and
    columns whose label the page lacks keep their saved values, as do rows without a page.
    ``changed_fields`` names the columns whose value changed, in ascending order.
    """
    fresh = latest_page_fields(pages, saved.select("isin")).select("isin", "fields")
    taken = sorted(c for c in ISSUE_PAGE_FIELDS if c != "isin")

    def current(c: str) -> Column:
        value = F.regexp_replace(F.col("fields")[c], r"(?U)^\s+|\s+$", "")
        return F.when(F.map_contains_key("fields", c), F.nullif(value, F.lit(""))).otherwise(F.col(c))

    changed = F.array_compact(F.array(*[F.when(~current(c).eqNullSafe(F.col(c)), F.lit(c)) for c in taken]))
    columns = [current(c).alias(c) if c in taken else F.col(c) for c in saved.columns]
    return saved.join(fresh, "isin", "left").select(*columns, changed.alias("changed_fields"))


def new_issue_rows(ingested: DataFrame, saved: DataFrame) -> DataFrame:
    """Ingested pages as issue-table rows: positions after the saved maximum, in request order.

    ``isin`` is the requested one, so that a later run finds it saved however the page spells it.
    """
    top = saved.agg(F.coalesce(F.max("pos"), F.lit(-1))).scalar()
    ranked = global_rank(ingested, [F.col("request_pos").asc(), F.col("isin").asc()], "_rank")
    cols = [
        (F.col("isin") if c == "isin" else F.col("fields")[c]).alias(c)
        for c in ISSUE_PAGE_FIELDS
    ]
    lists = [F.lit(None).cast("string").alias(c) for c in LIST_COLUMNS]
    return ranked.select((top + 1 + F.col("_rank")).alias("pos"), *cols, *lists)


def append_issues(saved: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Saved and new issue rows, aligned by column name; absent columns are null."""
    return saved.unionByName(new_rows, allowMissingColumns=True)


def page_refetch_changes(pages: DataFrame) -> DataFrame:
    """For ISINs fetched at two or more times, labels whose value differs between the
    earliest and the latest fetch (an absent label counts as null)."""
    page = F.struct("fetched_at", "html")
    ends = pages.where("fetched_at IS NOT NULL").groupBy("isin").agg(F.min(page).alias("old"), F.max(page).alias("new"))
    sides = F.array(*[F.struct(F.lit(s).alias("side"), F.col(s)["html"].alias("html")) for s in ("old", "new")])
    both = ends.where("old.fetched_at < new.fetched_at").select("isin", F.inline(sides))
    parsed = parse_pages(both, ["isin", "side"]).select("isin", "side", _label_map().alias("m"))
    pivot = parsed.groupBy("isin").agg(
        F.first(F.when(F.col("side") == "old", F.col("m")), ignorenulls=True).alias("old_m"),
        F.first(F.when(F.col("side") == "new", F.col("m")), ignorenulls=True).alias("new_m"),
    )
    labels = F.array_union(F.map_keys("old_m"), F.map_keys("new_m"))
    return (
        pivot.select("isin", "old_m", "new_m", F.explode(labels).alias("label"))
        .select(
            "isin", "label",
            F.try_element_at("old_m", F.col("label")).alias("old_value"),
            F.try_element_at("new_m", F.col("label")).alias("new_value"),
        )
        .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )

