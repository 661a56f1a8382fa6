"""Deal building: syndicates, tranche records, nested deal documents and the parse log.

Shuffles: members meet the resolved bank ids (a join on name, broadcast at run time
when the id table is small) and are grouped per ISIN; tranche records are grouped per
deal. Each group is one deal or one tranche, never a whole issuer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bondflow.functions import columns as C
from bondflow.operators import amounts, terms
from bondflow.operators.documents import (
    DEAL_FIELDS, MEMBER_FIELDS, TRANCHE_FIELDS, int_array, record, tagged_date,
)
from bondflow.operators.issues import DEAL_KEY, number_tranches
from bondflow.session import cut_lineage
from bondflow.sources.issue_table import decode_lists

NO_BOOKRUNNER_NOTE = "no original book runner info"
TRANCHE_ROW_COLUMNS = [
    "isin", "lead_isin", "tranche_no", "deal_issuer", "listing_date", "series_stem", "issuer_name",
    "principal_paying_agency", "settlement_dt", "pricing_dt", "first_coupon_dt", "maturity_type_id", "maturity_dt",
    "floating", "issue_type", "issue_type_id", "coupon", "margin", "discount_margin_bp", "basis_id",
    "coupon_frequency_id", "coupon_set_frequency_id", "seniority_id", "is_subordinated",
    "size_millions", "members", "reconciled",
]


def _ids(ids: DataFrame, kind: str, name_col: str, id_col: str) -> DataFrame:
    return ids.where(F.col("kind") == kind).select(F.col("name").alias(name_col), F.col("company_id").alias(id_col))


def syndicates(deduped: DataFrame, ids: DataFrame, tranche_isins: DataFrame) -> DataFrame:
    """Per tranche ISIN: ``syndicate`` (document members), ``has_bookrunner`` and ``bank_notes``.

    Bookrunners (title 2) come first, then co-managers (title 8), each by position. A
    tranche with no bookrunner gets the single placeholder member and no bank notes.
    """
    m = deduped.join(_ids(ids, "bank", "raw_name", "company_id"), "raw_name", "left").withColumn(
        "company_id", F.coalesce("company_id", F.lit(-1).cast("bigint"))
    )
    role_order = F.when(F.col("role") == "bookrunner", 0).otherwise(1)
    title = F.when(F.col("role") == "bookrunner", C.BOOKRUNNER_TITLE).otherwise(C.COMANAGER_TITLE)
    grouped = m.groupBy("isin").agg(
        F.array_sort(
            F.collect_list(F.struct(role_order.alias("o"), "row_no", "company_id", title.alias("title"), "participation", "raw_name"))
        ).alias("ms"),
        F.bool_or(F.col("role") == "bookrunner").alias("has_bookrunner"),
    )

    def member(x):
        return record(MEMBER_FIELDS, {
            "Id": x["company_id"], "BankTitleIds": F.array(x["title"]).cast("array<int>"),
            "Participation": x["participation"], "IsLeadLeft": F.lit(False),
        })

    placeholder = F.array(record(MEMBER_FIELDS, {
        "Id": F.lit(C.PLACEHOLDER_BANK_ID), "BankTitleIds": int_array(C.BOOKRUNNER_TITLE), "IsLeadLeft": F.lit(False),
    }))
    has = F.coalesce(F.col("has_bookrunner"), F.lit(False))
    notes = F.transform(
        F.filter("ms", lambda x: x["company_id"] == -1),
        lambda x: F.concat(F.lit("cannot find syndicate bank id "), x["raw_name"]),
    )
    return tranche_isins.join(grouped, "isin", "left").select(
        "isin",
        F.when(has, F.transform("ms", member)).otherwise(placeholder).alias("syndicate"),
        has.alias("has_bookrunner"),
        F.when(has, notes).otherwise(F.array(F.lit(NO_BOOKRUNNER_NOTE))).alias("bank_notes"),
    )


def tranche_rows(tranches: DataFrame, codes: DataFrame) -> DataFrame:
    """Numbered deal tranches with decoded lists, members, dates, maturity, coupon terms and codes."""
    lookup = terms.code_lookup(codes)
    rows = amounts.with_members(decode_lists(tranches))
    rows = terms.with_dates(rows)
    rows = terms.with_maturity(rows)
    rows = terms.with_coupon_terms(rows)
    rows = terms.with_coupon_frequency(rows, lookup)
    rows = terms.with_seniority(rows, lookup)
    rows = terms.with_issue_type_id(rows, lookup)
    # Only what the documents use, so a materialised copy stays narrow and scans stay pruned.
    return rows.select(*TRANCHE_ROW_COLUMNS)


def member_rows(rows: DataFrame, any_size: bool = False) -> DataFrame:
    """Reconciled, deduplicated members of tranche rows (see ``amounts``). With ``any_size``, also
    those of rows with an unreadable issue size, without participations."""
    rec = (
        rows.where(F.lit(any_size) | F.col("size_millions").isNotNull())
        .select(
            "isin", (F.col("reconciled") & F.col("size_millions").isNotNull()).alias("reconciled"), F.explode("members").alias("m")
        )
        .select(
            "isin",
            F.col("m.role").alias("role"),
            F.col("m.row_no").alias("row_no"),
            F.col("m.name").alias("name"),
            F.when(F.col("reconciled"), F.col("m.millions")).alias("participation"),
            "reconciled",
        )
    )
    return amounts.dedupe_members(rec)


def with_tranche_record(rows: DataFrame, synd: DataFrame, profile: dict | None = None) -> DataFrame:
    """Adds ``tranche``: the 47-field tranche record (rank eligibility included)."""
    d = {k: v for k, (v, _) in terms.TRANCHE_DEFAULTS.items()}
    d.update(profile or {})
    rows = rows.join(synd, "isin", "left")
    floating = F.col("floating")
    eligible = ~((F.size("syndicate") == 1) & (F.get("syndicate", 0)["Id"] == C.PLACEHOLDER_BANK_ID))
    maturity = tagged_date(F.col("maturity_type_id"), C.iso_midnight("maturity_dt"))
    values = {
        "MarketTypeId": F.lit(d["market_type_id"]),
        "IssueTypeId": F.col("issue_type_id"),
        "IsInternationalMarket": F.lit(d["is_international_market"]),
        "FirstCouponDate": C.iso_midnight("first_coupon_dt"),
        "InterestAccrualDate": C.iso_midnight("settlement_dt"),
        "MaturityComplexDate": maturity,
        "BearerRegisteredId": F.lit(d["bearer_registered_id"]),
        "SeniorityId": F.col("seniority_id"),
        "IsSubordinated": F.col("is_subordinated"),
        "IsFungible": F.lit(d["is_fungible"]),
        "IsCollateralized": F.lit(d["is_collateralized"]),
        "CurrencyId": F.lit(d["currency_id"]),
        "CurrencyAmount": F.col("size_millions"),
        "Denominations": F.lit(d["denominations"]),
        "IssuePricePercentage": F.lit(d["issue_price_percentage"]),
        "RedemptionPricePercentage": F.lit(d["redemption_price_percentage"]),
        "CouponPercentage": F.col("coupon"),
        "CouponFrequencyId": F.col("coupon_frequency_id"),
        "CouponSetFrequencyId": F.col("coupon_set_frequency_id"),
        "BasisId": F.col("basis_id"),
        "MarginPercentage": F.col("margin"),
        "DiscountMarginBasisPoints": F.when(floating, F.col("discount_margin_bp")),
        "GoverningLawIds": int_array(*d["governing_law_ids"]),
        "ListingIds": int_array(*d["listing_ids"]),
        "IsRule144A": F.lit(d["is_rule144a"]),
        "ISINs": F.array("isin"),
        "IsRankEligible": eligible,
        "IsGovernmentGuaranteedScheme": F.lit(False),
        "Syndicate": F.col("syndicate"),
    }
    return rows.withColumn("tranche", record(TRANCHE_FIELDS, values))


def _with_notes(deals: DataFrame, ids: DataFrame) -> DataFrame:
    """Adds ``issuer_id`` (-1 if unresolved) and ``parse_notes`` to deals that have the ``lead``
    tranche's names and their tranches' ``bank_notes`` in order in ``ts``."""
    deals = deals.join(_ids(ids, "issuer", "_issuer", "issuer_id"), F.col("lead.issuer_name") == F.col("_issuer"), "left")
    deals = deals.join(_ids(ids, "agent", "_agent", "agent_id"), F.col("lead.principal_paying_agency") == F.col("_agent"), "left")

    def missing(company: str, text: str, name: str) -> Column:
        note = F.array(F.concat(F.lit(text), F.coalesce(name, F.lit(""))))
        return F.when(F.coalesce(company, F.lit(-1)) == -1, note).otherwise(F.array().cast("array<string>"))

    return deals.withColumn("parse_notes", F.concat(
        missing("issuer_id", "cannot find issuer comanpy id ", "lead.issuer_name"),
        missing("agent_id", "cannot find principal_paying_agency_id ", "lead.principal_paying_agency"),
        F.flatten(F.transform("ts", lambda t: t["bank_notes"])),
    )).withColumn("issuer_id", F.coalesce("issuer_id", F.lit(-1).cast("bigint")))


def assemble_deals(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """One row per deal: ``lead_isin``, ``isins``, ``document`` (30 fields) and ``parse_notes``.

    Issuer and the three deal dates come from the lead tranche; tranches are in order.
    """
    lead = F.col("tranche_no") == 0
    deals = rows.groupBy("lead_isin").agg(
        F.array_sort(F.collect_list(F.struct("tranche_no", "isin", "tranche", "bank_notes"))).alias("ts"),
        F.max(F.when(lead, F.struct("issuer_name", "principal_paying_agency", "settlement_dt", "pricing_dt"))).alias("lead"),
        F.first("deal_issuer").alias("deal_issuer"),
        F.first("listing_date").alias("listing_date"),
        F.first("series_stem").alias("series_stem"),
    )
    deals = _with_notes(deals, ids)
    announce = tagged_date(1, C.iso_midnight("lead.pricing_dt"))
    document = record(DEAL_FIELDS, {
        "IssuerId": F.col("issuer_id"),
        "IsInvestmentGrade": F.lit(True),
        "NationalityId": F.lit(C.HOME_COUNTRY_ID),
        "NationalityOfRiskIds": int_array(C.HOME_COUNTRY_ID),
        "GeneralMarketId": F.lit(20),
        "UseOfProceedsIds": int_array(110),
        "PricingStatusId": F.lit(1),
        "AnnouncementComplexDate": announce,
        "PricingComplexDate": announce,
        "SettlementComplexDate": tagged_date(1, C.iso_midnight("lead.settlement_dt")),
        "IsForwardCalendar": F.lit(False),
        "SourceOfInformationIds": int_array(315),
        "IsVerified": F.lit(True),
        "Tranches": F.transform("ts", lambda t: t["tranche"]),
    })
    return deals.select(
        "lead_isin",
        F.transform("ts", lambda t: t["isin"]).alias("isins"),
        F.col("deal_issuer").alias("issuer_name"),
        "listing_date",
        "series_stem",
        document.alias("document"),
        "parse_notes",
    )


def build_deals(tranches: DataFrame, ids: DataFrame, codes: DataFrame, profile: dict | None = None) -> DataFrame:
    """Numbered tranches and resolved ids to one document row per deal (see ``assemble_deals``).

    The tranche rows feed both the syndicates and the tranche records, so they are
    materialised once in the shared checkpoint folder.
    """
    rows = cut_lineage(tranche_rows(tranches, codes))
    synd = syndicates(member_rows(rows), ids, rows.select("isin"))
    return assemble_deals(with_tranche_record(rows, synd, profile), ids)


def deal_notes(tranches: DataFrame, ids: DataFrame) -> DataFrame:
    """(lead_isin, isins, parse_notes) of every deal in ``issues.deal_rows``, as ``assemble_deals``
    has them, but without building tranche records or documents."""
    rows = cut_lineage(amounts.with_members(decode_lists(tranches)).select(
        *DEAL_KEY, "series", "isin", "issuer_name", "principal_paying_agency", "size_millions", "members", "reconciled"
    ))
    banks = syndicates(member_rows(rows), ids, rows.select("isin")).select("isin", "bank_notes")
    deals = rows.join(banks, "isin").groupBy(*DEAL_KEY).agg(
        F.array_sort(F.collect_list(F.struct("series", "isin", "bank_notes"))).alias("ts"),
        F.min_by(F.struct("issuer_name", "principal_paying_agency"), F.struct("series", "isin")).alias("lead"),
    )
    return _with_notes(deals, ids).select(
        F.get("ts", F.lit(0))["isin"].alias("lead_isin"), F.transform("ts", lambda t: t["isin"]).alias("isins"), "parse_notes"
    )


def build_parse_log(deals: DataFrame) -> DataFrame:
    """One row per ISIN of each deal with the lead ISIN and all notes of the deal."""
    return deals.select(F.explode("isins").alias("isin"), "lead_isin", "parse_notes")


def build_syndicate_rows(tranches: DataFrame, ids: DataFrame) -> DataFrame:
    """Flat syndicate members per tranche: (isin, member_no, company_id, title, participation)."""
    rows = amounts.with_members(decode_lists(tranches))
    synd = syndicates(member_rows(rows, any_size=True), ids, tranches.select("isin"))
    return synd.select("isin", F.posexplode("syndicate").alias("member_no", "m")).select(
        "isin",
        F.col("member_no").cast("int"),
        F.col("m.Id").alias("company_id"),
        F.get("m.BankTitleIds", 0).alias("bank_title_id"),
        F.col("m.Participation").alias("participation"),
        F.col("m.IsLeadLeft").alias("is_lead_left"),
    )


def parse_single_deal(issues: DataFrame, requested: DataFrame) -> DataFrame:
    """For each requested ISIN, its deal's tranches, with deal fields from the requested row.

    ``requested`` has a column ``isin``. The requested row is that ISIN's first issue row;
    its deal is every first row with the same bracket-free issuer, listing date text and
    series stem, numbered as in ``number_tranches`` (no deal is collected into one task).
    Warrant deals are not excluded.
    """
    tranches = number_tranches(issues).where(F.col("deal_issuer").isNotNull())
    req = requested.select("isin").distinct().join(tranches, "isin").select(
        F.col("isin").alias("requested_isin"),
        "lead_isin",
        F.col("issuer_name").alias("deal_issuer_name"),
        F.col("listing_date").alias("deal_listing_date"),
    )
    return req.join(tranches.select("lead_isin", "isin", "tranche_no"), "lead_isin").select(
        "requested_isin", "isin", "tranche_no", "deal_issuer_name", "deal_listing_date"
    )
