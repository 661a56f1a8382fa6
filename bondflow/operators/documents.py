"""The published deal document: field order and types of deal, tranche and member.

Values the builder does not compute are written as null, so every document carries
every field (30 per deal, 47 per tranche, 5 per member).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAGGED_DATE = "struct<TypeId:int,Date:string>"

MEMBER_FIELDS = [
    ("Id", "bigint"), ("BankTitleIds", "array<int>"), ("Participation", "decimal(18,2)"),
    ("IsLeadLeft", "boolean"), ("IndicativeParticipationPercentage", "decimal(12,6)"),
]

TRANCHE_FIELDS = [
    ("Id", "bigint"), ("RatingsAtLaunchOverride", "string"), ("MarketTypeId", "int"), ("IssueTypeId", "int"),
    ("CharacteristicIds", "array<int>"), ("IsInternationalMarket", "boolean"), ("IsHighYield", "boolean"),
    ("FirstCouponDate", "string"), ("InterestAccrualDate", "string"), ("MaturityComplexDate", TAGGED_DATE),
    ("BearerRegisteredId", "int"), ("SeniorityId", "int"), ("GreenBondInstrumentTypeId", "int"),
    ("IsSubordinated", "boolean"), ("IsFungible", "boolean"), ("FungeKey", "string"),
    ("IsCollateralized", "boolean"), ("CurrencyId", "int"), ("CurrencyAmount", "decimal(18,2)"),
    ("Denominations", "int"), ("IssuePricePercentage", "decimal(12,6)"),
    ("SpreadToBenchmarkBasisPoints", "decimal(12,6)"), ("Benchmark", "string"),
    ("SpreadToSwapBasisPoints", "decimal(12,6)"), ("RedemptionPricePercentage", "decimal(12,6)"),
    ("DayCountId", "int"), ("CouponPercentage", "decimal(12,6)"), ("CouponFrequencyId", "int"),
    ("CouponSetFrequencyId", "int"), ("BasisId", "int"), ("MarginPercentage", "decimal(12,6)"),
    ("DiscountMarginBasisPoints", "decimal(12,6)"), ("GrossFeePercentage", "decimal(12,6)"),
    ("GoverningLawIds", "array<int>"), ("ListingIds", "array<int>"), ("SellingRestrictionIds", "array<int>"),
    ("IsRule144A", "boolean"), ("SECRegulationOfferingId", "int"), ("ISINs", "array<string>"),
    ("CUSIP", "string"), ("CommonCodes", "array<string>"), ("IsRankEligible", "boolean"),
    ("IsGovernmentGuaranteedScheme", "boolean"), ("GuarantorIds", "array<bigint>"),
    ("Syndicate", "array<struct<" + ",".join(f"{n}:{t}" for n, t in MEMBER_FIELDS) + ">>"),
    ("PriceTalk", "string"), ("Outstanding", "decimal(18,2)"),
]

TRANCHE_TYPE = "struct<" + ",".join(f"{n}:{t}" for n, t in TRANCHE_FIELDS) + ">"

DEAL_FIELDS = [
    ("IssuerId", "bigint"), ("IsInvestmentGrade", "boolean"), ("NationalityId", "int"),
    ("NationalityIdOverride", "int"), ("NationalityOfRiskIds", "array<int>"), ("GeneralMarketId", "int"),
    ("UseOfProceedsIds", "array<int>"), ("PricingStatusId", "int"), ("AnnouncementComplexDate", TAGGED_DATE),
    ("PricingComplexDate", TAGGED_DATE), ("ExpectedPricingComplexDate", TAGGED_DATE),
    ("SettlementComplexDate", TAGGED_DATE), ("IsProgramme", "boolean"), ("ProgrammeId", "int"),
    ("MtnIssueTypeId", "int"), ("MtnIssueTypeOldId", "int"), ("IsShelf", "boolean"),
    ("SECRegistrationNumber", "string"), ("SECAccessionNumber", "string"), ("IsForwardCalendar", "boolean"),
    ("RumourDate", "string"), ("PendingDate", "string"), ("MandatedDate", "string"), ("RoadshowDate", "string"),
    ("PrincipalPayingAgentId", "bigint"), ("TrusteeId", "bigint"), ("SourceOfInformationIds", "array<int>"),
    ("IndicativeFeePercentage", "decimal(12,6)"), ("IsVerified", "boolean"),
    ("Tranches", "array<" + TRANCHE_TYPE + ">"),
]

DEAL_TYPE = "struct<" + ",".join(f"{n}:{t}" for n, t in DEAL_FIELDS) + ">"


def record(fields: list[tuple[str, str]], values: dict[str, Column]) -> Column:
    """A struct with every field in order; fields without a value are typed nulls."""
    unknown = set(values) - {n for n, _ in fields}
    if unknown:
        raise KeyError(f"not document fields: {sorted(unknown)}")
    return F.struct(*[(values[n] if n in values else F.lit(None)).cast(t).alias(n) for n, t in fields])


def int_array(*values: int) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<int>")


def tagged_date(type_id, date_text: Column) -> Column:
    """A ``{TypeId, Date}`` date: 1 is dated, 8 undated."""
    type_col = type_id if isinstance(type_id, Column) else F.lit(type_id)
    return F.struct(type_col.cast("int").alias("TypeId"), date_text.cast("string").alias("Date"))
