"""Amounts: issue sizes and member amounts in millions, reconciliation and member dedupe.

Members of a tranche all come from one issue row, so amounts, sums and the reconciled
flag are computed with array functions inside that row: no shuffle is needed until a
member row must meet the company directory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bondflow.functions import columns as C
from bondflow.sources.issue_table import decode_lists

MEMBER = (
    "struct<role:string,row_no:int,name:string,amount_text:string,"
    "won:decimal(20,0),millions:decimal(18,2)>"
)


def _member_array(names: str, parts: str, role: str, offset: Column) -> Column:
    zipped = F.arrays_zip(F.col(names).alias("n"), F.col(parts).alias("a"))

    def one(z, i):
        return F.struct(
            F.lit(role).alias("role"),
            (i + offset).cast("int").alias("row_no"),
            z["n"].alias("name"),
            z["a"].alias("amount_text"),
            F.when(z["a"].isNotNull(), C.member_won(z["a"])).alias("won"),
        )

    # Amounts are parsed once per member; millions derive from the parsed amount.
    return F.transform(F.transform(zipped, one), lambda m: m.withField("millions", C.to_millions(m["won"])))


def with_members(rows: DataFrame) -> DataFrame:
    """Adds ``members`` (bookrunners then co-managers, ``row_no`` from 0 across both),
    ``size_millions``, ``members_millions`` and ``reconciled`` to decoded issue rows."""
    n_bkr = F.coalesce(F.size("bookrunners"), F.lit(0))
    n_bkr = F.greatest(n_bkr, F.coalesce(F.size("bkr_parts"), F.lit(0)))
    members = F.concat(
        _member_array("bookrunners", "bkr_parts", "bookrunner", F.lit(0)),
        _member_array("comanagers", "cmgr_parts", "comanager", n_bkr),
    )
    total = F.aggregate(
        "members",
        F.lit(0).cast("decimal(28,2)"),
        lambda acc, m: (acc + F.coalesce(m["millions"], F.lit(0).cast("decimal(18,2)"))).cast("decimal(28,2)"),
    )
    return (
        rows.withColumn("size_won", C.size_won("issue_size"))
        .withColumn("size_millions", C.to_millions("size_won"))
        .withColumn("members", members)
        .withColumn("members_millions", total)
        .withColumn(
            "reconciled",
            (F.size("bkr_parts") == 0) | (F.col("members_millions") == F.col("size_millions")),
        )
    )


def normalize_amounts(issues: DataFrame) -> DataFrame:
    """One row per issue row (kind 'size') and per member amount (kind 'member')."""
    rows = with_members(decode_lists(issues))
    sizes = rows.select(
        "pos",
        F.lit("size").alias("kind"),
        F.lit(None).cast("int").alias("elem_no"),
        F.col("size_won").alias("won"),
        F.col("size_millions").alias("millions"),
    )
    members = (
        rows.select("pos", F.posexplode(F.concat("bkr_parts", "cmgr_parts")).alias("elem_no", "text"))
        .withColumn("won", C.member_won("text"))
        .select(
            "pos",
            F.lit("member").alias("kind"),
            F.col("elem_no").cast("int").alias("elem_no"),
            "won",
            C.to_millions("won").alias("millions"),
        )
    )
    return sizes.unionByName(members)


def reconcile_participations(first: DataFrame) -> DataFrame:
    """One row per member of each first issue row with a valid size.

    Participation is null for every member when the rounded member amounts do not add
    up to the rounded size; a tranche with no bookrunner amounts passes.
    """
    rows = with_members(decode_lists(first)).where(F.col("size_millions").isNotNull())
    return rows.select("isin", "reconciled", F.explode("members").alias("m")).select(
        "isin",
        F.col("m.role").alias("role"),
        F.col("m.row_no").alias("row_no"),
        F.col("m.name").alias("name"),
        F.when(F.col("reconciled"), F.col("m.millions")).alias("participation"),
        "reconciled",
    )


def reconciliation_failures(first: DataFrame) -> DataFrame:
    """Tranches whose member amounts do not add up to the size, with the difference."""
    rows = with_members(decode_lists(first)).where(
        F.col("size_millions").isNotNull() & ~F.col("reconciled")
    )
    has_unit = F.exists(
        "members", lambda m: m["amount_text"].contains("억") | m["amount_text"].contains("원")
    )
    return rows.select(
        "isin",
        "size_millions",
        "members_millions",
        (F.col("members_millions") - F.col("size_millions")).cast("decimal(28,2)").alias("diff_millions"),
        F.size("members").cast("int").alias("n_members"),
        F.coalesce(has_unit, F.lit(False)).alias("has_unit_text"),
    )


def dedupe_members(reconciled: DataFrame) -> DataFrame:
    """One member per tranche, role and cleaned bank name: first position, last amount.

    ``raw_name`` is the name as written at that first position. A bank may appear in both roles.
    """
    return (
        reconciled.where(F.col("name").isNotNull())
        .withColumn("clean", C.lookup_name("name"))
        .groupBy("isin", "role", "clean")
        .agg(
            F.min("row_no").alias("row_no"),
            F.max_by("participation", "row_no").alias("participation"),
            F.min_by("name", "row_no").alias("raw_name"),
        )
        .select("isin", "role", F.col("clean").alias("name"), "row_no", "participation", "raw_name")
    )
