"""Differences between stored deal documents and the deals built from today's issue rows.

Both sides are read as the same document record and every compared field is written as text,
so one expression serves both and a difference reads the same way in a review.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEAL_DATES = ["AnnouncementComplexDate", "PricingComplexDate", "SettlementComplexDate"]
TRANCHE_DATES = ["FirstCouponDate", "InterestAccrualDate"]
TRANCHE_VALUES = [
    "IssueTypeId", "SeniorityId", "IsSubordinated", "CurrencyAmount", "CouponPercentage", "CouponFrequencyId",
    "CouponSetFrequencyId", "BasisId", "MarginPercentage", "DiscountMarginBasisPoints", "IsRankEligible",
]


def plain(value: Column) -> Column:
    """A number or flag as text, without needless zeros: 30000, 0.6, true."""
    return F.regexp_replace(value.cast("string"), r"\.0*$|(\.[0-9]*[1-9])0+$", "$1")


def _day(text: Column) -> Column:
    return F.substring(text, 1, 10)


def _syndicate(members: Column) -> Column:
    def written(m: Column) -> Column:
        parts = [m["Id"], F.get(m["BankTitleIds"], 0), m["Participation"]]
        return F.array_join(F.array(*map(plain, parts)), "/", "null")

    return F.array_join(F.transform(members, written), "; ")


def deal_texts(doc: Column) -> Column:
    """The compared fields of a deal, as a map from field to text."""
    fields = {"IssuerId": plain(doc["IssuerId"])} | {f: _day(doc[f]["Date"]) for f in DEAL_DATES}
    return F.create_map(*[x for name, text in fields.items() for x in (F.lit(name), text)])


def tranche_texts(tranche: Column) -> Column:
    """The compared fields of a tranche, as a map from field to text."""
    fields = {f: plain(tranche[f]) for f in TRANCHE_VALUES} | {f: _day(tranche[f]) for f in TRANCHE_DATES}
    fields |= {"MaturityComplexDate": _day(tranche["MaturityComplexDate"]["Date"]), "Syndicate": _syndicate(tranche["Syndicate"])}
    return F.create_map(*[x for name, text in fields.items() for x in (F.lit(name), text)])


def differing_fields(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """(file_name, isin, field, stored_value, rebuilt_value) of every field that differs.

    Both inputs have ``file_name``, ``isin`` (null for deal fields) and ``texts``. A tranche that
    only one side has gives one row with its ISIN as the value of the field ``ISINs``.
    """
    s, r = stored.alias("s"), rebuilt.alias("r")
    same = (F.col("s.file_name") == F.col("r.file_name")) & (F.coalesce("s.isin", F.lit("")) == F.coalesce("r.isin", F.lit("")))
    both = s.join(r, same, "full").select(
        F.coalesce("s.file_name", "r.file_name").alias("file_name"), F.coalesce("s.isin", "r.isin").alias("isin"),
        F.when(F.col("s.texts").isNull() | F.col("r.texts").isNull(), F.create_map(F.lit("ISINs"), F.col("s.isin")))
        .otherwise(F.col("s.texts")).alias("old"),
        F.when(F.col("s.texts").isNull() | F.col("r.texts").isNull(), F.create_map(F.lit("ISINs"), F.col("r.isin")))
        .otherwise(F.col("r.texts")).alias("new"),
    )
    return both.select("file_name", "isin", F.explode(F.map_keys("old")).alias("field"), "old", "new").select(
        "file_name", "isin", "field", F.col("old")[F.col("field")].alias("stored_value"), F.col("new")[F.col("field")].alias("rebuilt_value")
    ).where("NOT stored_value <=> rebuilt_value")
