"""Input tables with explicit schemas, bound by column name.

Every table is read with its declared schema, so a stray or missing column in a
file shows up as null rather than as a silently shifted column, and Parquet scans
prune to the columns each job selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The 29 register-page fields of the enriched issue table, in file order.
ISSUE_PAGE_FIELDS = [
    "issuer_code", "issuer_name", "isin", "shortened_code", "bond_classification", "listing_status",
    "listing_date", "korean_title", "english_title", "bond_type", "issue_size", "settlement_date",
    "issuance_currency", "maturity_date", "special_bond_type", "guarantee_collateral",
    "interest_payment_method", "coupon_rate", "special_issuance_conditions", "options",
    "redemption_method", "interest_payment_cycle_months", "interest_calculation_cycle_months",
    "initial_interest_payment_date", "principal_paying_agency", "representative_company",
    "credit_rating", "call_subject", "call_reason",
]
LIST_COLUMNS = ["bookrunners", "bkr_parts", "comanagers", "cmgr_parts"]

SCHEMAS = {
    "issues": "pos bigint, "
    + ", ".join(f"`{c}` string" for c in ISSUE_PAGE_FIELDS + LIST_COLUMNS),
    "new_issues": "pos bigint, "
    + ", ".join(f"`{c}` string" for c in ISSUE_PAGE_FIELDS + LIST_COLUMNS),
    "issue_pages": "isin string, code_grant_date date, fetched_at timestamp, html string",
    "requests": "pos bigint, isin string",
    "filings": "filing_id bigint, company_name string, filed_date date, title string, "
    "result_rank int, offering_html string, terms_html string",
    "companies": "company_id bigint, proper_name string, local_name string, country_id int, is_active boolean",
    "aliases": "kind string, name string, alias string",
    "codes": "list string, pos int, name string, id int",
    "post_log": "run_id bigint, isin string, lead_isin string, deal_number bigint, "
    "post_note string, logged_at timestamp",
    "deal_docs": "file_name string, body string, written_at timestamp",
    "corrections": "deal_number bigint, body string, prepared_at timestamp",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy access to the stored tables of one folder: ``Tables(spark, d).issues``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.dir, name)
        raise AttributeError(name)
