"""Building small input tables for tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bondflow.sources.tables import SCHEMAS


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A table with its stored schema; columns a row leaves out are null."""
    schema = StructType.fromDDL(SCHEMAS[name])
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def issue(pos: int, isin: str, title: str, **fields) -> dict:
    """An issue row with sensible defaults (made-up issuer, date and lists)."""
    row = {
        "pos": pos, "isin": isin, "korean_title": title, "issuer_name": "가나캐피탈(주)",
        "listing_date": "2020-09-07", "settlement_date": "2020-09-07", "issue_size": "50,000,000,000",
        "special_bond_type": "일반채권", "guarantee_collateral": "무보증", "coupon_rate": "1.5",
        "interest_calculation_cycle_months": "3", "initial_interest_payment_date": "2020-12-07",
        "principal_paying_agency": "사아은행", "bookrunners": "[]", "bkr_parts": "[]",
        "comanagers": "[]", "cmgr_parts": "[]",
    }
    row.update(fields)
    return row
