"""Tranche terms: dates, maturity, coupon type and margin, coupon frequency, seniority, codes.

Code ids come from the ``codes`` table (lists ``IssueType``, ``Seniority`` and
``CouponFrequency``); the first row of a name by position wins. Names are joined as
columns, so a change of code id needs no code change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bondflow.functions import columns as C
from bondflow.operators.common import first_by, sized_broadcast

WARRANT_BOND = "일반채권 -분리형BW"  # special bond type of a bond with detachable warrants
COVERED_BOND = "커버드본드"  # guarantee text of a covered bond
# Coupon-frequency code name per cycle in months.
CYCLE_NAMES = {12: "Annual", 6: "Semi-Annual", 3: "Quarterly", 1: "Monthly"}

# Constant tranche fields of the published document, overridable by a profile.
TRANCHE_DEFAULTS = {
    "market_type_id": (1, "int"),
    "bearer_registered_id": (3, "int"),
    "currency_id": (89, "int"),
    "denominations": (10, "int"),
    "issue_price_percentage": (100, "decimal(12,6)"),
    "redemption_price_percentage": (100, "decimal(12,6)"),
    "governing_law_ids": ([681], "array<int>"),
    "listing_ids": ([122], "array<int>"),
    "is_international_market": (False, "boolean"),
    "is_fungible": (False, "boolean"),
    "is_collateralized": (False, "boolean"),
    "is_rule144a": (False, "boolean"),
}


def attach_codes(codes: DataFrame) -> DataFrame:
    """One id per (list, name): the id of the row with the smallest position."""
    return first_by(codes, ["list", "name"], ["pos"]).select("list", "name", "id")


def code_lookup(codes: DataFrame) -> DataFrame:
    """The (list, name, id) lookup of ``attach_codes``, broadcast after one row-count check.

    The ``with_*`` helpers take this table, so a job joining several code lists checks
    its size once.
    """
    return sized_broadcast(attach_codes(codes))


def _code_lookup(lookup: DataFrame, list_name: str, name_col: str, id_col: str) -> DataFrame:
    return lookup.where(F.col("list") == list_name).select(F.col("name").alias(name_col), F.col("id").alias(id_col))


def with_dates(rows: DataFrame) -> DataFrame:
    settlement = C.parse_date("settlement_date")
    return (
        rows.withColumn("settlement_dt", settlement)
        .withColumn("pricing_dt", C.previous_weekday("settlement_dt"))
        .withColumn("first_coupon_dt", C.parse_date("initial_interest_payment_date"))
    )


def derive_deal_dates(issues: DataFrame) -> DataFrame:
    rows = with_dates(issues)
    return rows.select(
        "pos",
        F.col("settlement_dt").alias("settlement_date"),
        F.col("settlement_dt").alias("accrual_date"),
        F.col("pricing_dt").alias("announcement_date"),
        F.col("pricing_dt").alias("pricing_date"),
        F.col("first_coupon_dt").alias("first_coupon_date"),
    )


def with_maturity(rows: DataFrame) -> DataFrame:
    mat = C.parse_date("maturity_date")
    zero_coupon = F.coalesce(F.trim("coupon_rate").try_cast("decimal(30,10)") == 0, F.lit(False))
    undated = mat.isNull() | (F.year(mat) == 9999) | zero_coupon
    return rows.withColumn("maturity_type_id", F.when(undated, 8).otherwise(1)).withColumn(
        "maturity_dt", F.when(~undated, mat)
    )


def derive_maturity(issues: DataFrame) -> DataFrame:
    return with_maturity(issues).select(
        "pos", "maturity_type_id", F.col("maturity_dt").alias("maturity_date")
    )


def with_coupon_terms(rows: DataFrame) -> DataFrame:
    floating = C.is_floating("special_issuance_conditions")
    m = C.margin("special_issuance_conditions")
    return (
        rows.withColumn("floating", floating)
        .withColumn("issue_type", F.when(floating, "Floating rate note").otherwise("Fixed rate"))
        .withColumn("coupon", F.when(~floating, C.coupon("coupon_rate")))
        .withColumn("margin", F.when(floating, m))
        .withColumn("discount_margin_bp", (F.col("margin") * 100).cast("decimal(12,6)"))
        .withColumn("basis_id", F.when(floating, F.lit(C.FLOATING_BASIS_ID)))
    )


def derive_coupon_terms(issues: DataFrame) -> DataFrame:
    return with_coupon_terms(issues).select(
        "pos", "issue_type", "coupon", "margin", "discount_margin_bp", "basis_id"
    )


def with_coupon_frequency(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Adds ``coupon_frequency_id`` (fixed) and ``coupon_set_frequency_id`` (floating).

    ``lookup`` is the table of ``code_lookup``."""
    cycle = C.cycle_months("interest_calculation_cycle_months")
    name = F.when(F.col("initial_interest_payment_date").isNull(), F.lit("None"))
    for months, label in CYCLE_NAMES.items():
        name = name.when(cycle == months, F.lit(label))
    rows = rows.withColumn("_freq_name", name)
    rows = rows.join(_code_lookup(lookup, "CouponFrequency", "_freq_name", "_freq_code"), "_freq_name", "left")
    freq = F.when(F.col("_freq_name").isNull(), F.lit(-1)).otherwise(F.col("_freq_code"))
    return (
        rows.withColumn("coupon_frequency_id", F.when(~F.col("floating"), freq).cast("int"))
        .withColumn("coupon_set_frequency_id", F.when(F.col("floating"), freq).cast("int"))
        .drop("_freq_name", "_freq_code")
    )


def derive_coupon_frequency(issues: DataFrame, codes: DataFrame) -> DataFrame:
    rows = with_coupon_frequency(with_coupon_terms(issues), code_lookup(codes))
    return rows.select("pos", "coupon_frequency_id", "coupon_set_frequency_id")


def with_seniority(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Adds ``seniority_id`` and ``is_subordinated``; ``lookup`` is the table of ``code_lookup``."""
    name = F.when(F.col("guarantee_collateral") == COVERED_BOND, "Senior Secured").otherwise("Senior Unsecured")
    rows = rows.withColumn("_sen_name", name).join(
        _code_lookup(lookup, "Seniority", "_sen_name", "seniority_id"), "_sen_name", "left"
    )
    return rows.withColumn(
        "is_subordinated", ~F.coalesce(F.col("seniority_id").isin(1, 2), F.lit(False))
    ).drop("_sen_name")


def derive_seniority(issues: DataFrame, codes: DataFrame) -> DataFrame:
    return with_seniority(issues, code_lookup(codes)).select("pos", F.col("seniority_id").cast("int"), "is_subordinated")


def with_issue_type_id(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Adds ``issue_type_id`` for ``issue_type``; ``lookup`` is the table of ``code_lookup``."""
    return rows.join(_code_lookup(lookup, "IssueType", "issue_type", "issue_type_id"), "issue_type", "left")


def apply_defaults(isins: DataFrame, profile: dict | None = None) -> DataFrame:
    """Each ISIN with the constant tranche fields; ``profile`` overrides any of them."""
    values = dict(TRANCHE_DEFAULTS)
    for k, v in (profile or {}).items():
        values[k] = (v, values[k][1])
    cols = [F.lit(v).cast(t).alias(k) if not isinstance(v, list)
            else F.array(*[F.lit(x) for x in v]).cast(t).alias(k)
            for k, (v, t) in values.items()]
    return isins.select("isin", *cols)


def exclude_warrant_deals(tranches: DataFrame) -> DataFrame:
    """Per tranche: excluded when the deal's lead tranche is a bond with detachable warrants."""
    is_warrant = F.coalesce(F.col("special_bond_type").contains(WARRANT_BOND), F.lit(False))
    leads = tranches.where(F.col("tranche_no") == 0).select("lead_isin", is_warrant.alias("excluded"))
    return tranches.select("isin", "lead_isin").join(leads, "lead_isin", "left").select(
        "isin",
        "lead_isin",
        F.coalesce("excluded", F.lit(False)).alias("excluded"),
        F.when(F.col("excluded"), F.lit(-1).cast("bigint")).alias("deal_number"),
    )
