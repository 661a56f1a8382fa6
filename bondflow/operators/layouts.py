"""Issue fields from register pages whose tables carry no attributes, by learned extraction rules.

Where a page's tables can't be told apart by their attributes, a hidden table that repeats a label
with a stale value looks like any other. What differs is the company a label keeps: the label before
it and the one after it in its table. Comparing page values with issues already saved tells which
issue column a label stands for, and next to which neighbours its value can be trusted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bondflow.operators.common import first_by, last_by, sized_broadcast
from bondflow.operators.issues import first_rows
from bondflow.operators.pages import PAGE_KEY
from bondflow.session import cut_lineage
from bondflow.sources.html import extract_page_tables, spread
from bondflow.sources.tables import ISSUE_PAGE_FIELDS

#: Share of a label's values that must agree with the saved ones for the label to stand for a column.
LEAST_AGREEMENT = 0.5
#: A place is trusted if values there agree nearly as often as at the label's best common place.
NEARLY = 0.95
#: Share of a label's values from which on a place is common.
COMMON = 0.1
WHITE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def _stripped(text: Column) -> Column:
    return F.regexp_replace(text, f"(?U){WHITE_SPACE}", "")


def _cells(table: Column) -> Column:
    """A table's label/value pairs, each with the labels around it ('' at the table's ends)."""
    labels = F.transform(table["ths"], _stripped)
    return F.transform(
        F.slice(table["tds"], 1, F.size(labels)),
        lambda value, i: F.struct(
            table["table_no"].alias("table_no"), i.alias("pair_no"), F.get(labels, i).alias("label"), _stripped(value).alias("value"),
            F.array(
                F.concat(F.lit("after "), F.coalesce(F.get(labels, i - 1), F.lit(""))),
                F.concat(F.lit("before "), F.coalesce(F.get(labels, i + 1), F.lit(""))),
            ).alias("places"),
        ),
    )


def page_cells(pages: DataFrame) -> DataFrame:
    """(isin, fetched_at, cells): all label/value pairs of each page, whatever table they are in.

    Of several pages of one ISIN and time the one with the greatest HTML counts. Only the HTML of
    such repeated pages is shuffled.
    """
    repeated = sized_broadcast(cut_lineage(pages.groupBy(*PAGE_KEY).count().where("count > 1").select(*PAGE_KEY)))
    rows = spread(pages.select(*PAGE_KEY, "html"))
    same = [rows[c].eqNullSafe(repeated[c]) for c in PAGE_KEY]
    single = rows.join(repeated, same, "left_anti")
    greatest = rows.join(repeated, same, "left_semi").groupBy(*PAGE_KEY).agg(F.max("html").alias("html"))
    tables = extract_page_tables(single.unionByName(greatest), PAGE_KEY)
    return tables.select(*PAGE_KEY, F.flatten(F.transform("tables", _cells)).alias("cells"))


def learn_layout_rules(cells: DataFrame, saved: DataFrame) -> DataFrame:
    """Extraction rules (label, place, field, agreement) from pages of issues already saved.

    ``cells`` come from ``page_cells``, ``saved`` has one row per ISIN with the issue columns. A
    label stands for the column that most of its values agree with, and a column takes its best
    label only. ``place`` names a neighbour next to which the label's values are right nearly as
    often as anywhere; a hidden table shares at most one neighbour with the real one. Empty values tell nothing and are not compared. There are as many rules as layouts
    have labels, however many pages they are learned from.
    """
    known = F.array(*[F.struct(F.lit(c).alias("field"), _stripped(F.col(f"s.{c}")).alias("value")) for c in ISSUE_PAGE_FIELDS])
    rows = cells.join(saved.select("isin", F.struct(*ISSUE_PAGE_FIELDS).alias("s")), "isin")
    pairs = rows.select(known.alias("known"), F.explode("cells").alias("c")).where("c.value <> ''")
    agreed = F.transform(F.filter("known", lambda k: k["value"] == F.col("c.value")), lambda k: k["field"])
    # The entry without a field counts all compared values.
    found = pairs.select("c.label", "c.places", F.explode(F.concat(F.array(F.lit(None).cast("string")), agreed)).alias("field"))
    counts = cut_lineage(found.select("label", F.explode("places").alias("place"), "field").groupBy("label", "place", "field").agg(F.count(F.lit(1)).alias("n")))

    by_label = counts.groupBy("label", "field").agg(F.sum("n").alias("n"))
    total = by_label.where("field IS NULL").select("label", F.col("n").alias("total"))
    named = by_label.where("field IS NOT NULL").join(total, "label").withColumn("misses", F.col("total") - F.col("n"))
    named = first_by(named.withColumn("share", -F.col("n") / F.col("total")), ["label"], ["share", "field"])
    named = first_by(named, ["field"], ["share", "misses", "label"]).select("label", "field")

    compared = counts.where("field IS NULL").select("label", "place", F.col("n").alias("compared"))
    right = counts.join(named, ["label", "field"]).join(compared, ["label", "place"]).join(total, "label")
    right = right.withColumn("agreement", F.col("n") / F.col("compared"))
    # Each value counts at two places, so ``total`` is twice the number of values.
    common = F.col("compared") >= COMMON * F.col("total") / 2
    best = right.where(common & (F.col("agreement") >= LEAST_AGREEMENT)).groupBy("label").agg(F.max("agreement").alias("best"))
    return right.join(best, "label").where(F.col("agreement") >= NEARLY * F.col("best")).select("label", "place", "field", "agreement")


def read_fields(cells: DataFrame, rules: DataFrame) -> DataFrame:
    """(isin, fetched_at, field, value): what the rules find on each page, one row per field.

    A value counts if a rule knows either of its neighbours; of several the last on the page wins.
    """
    pairs = cells.select(*PAGE_KEY, F.explode("cells").alias("c")).select(*PAGE_KEY, "c.*")
    by_label = rules.groupBy("label", "field").agg(F.collect_set("place").alias("known"))
    found = pairs.join(sized_broadcast(by_label), "label").where(F.arrays_overlap("places", "known"))
    return last_by(found, [*PAGE_KEY, "field"], ["table_no", "pair_no"]).select(*PAGE_KEY, "field", "value")


def fields_by_learned_rules(pages: DataFrame, issues: DataFrame, rules_path: str) -> DataFrame:
    """Learns rules from ``pages`` and saved ``issues``, saves them at ``rules_path`` for later runs,
    and returns the fields that they find on every page (see ``read_fields``)."""
    cells = cut_lineage(page_cells(pages))
    learn_layout_rules(cells, first_rows(issues)).write.parquet(rules_path)
    return read_fields(cells, pages.sparkSession.read.parquet(rules_path))
