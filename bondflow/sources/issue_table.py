"""The enriched issue table: list-literal decoding, validation, CSV export and appends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bondflow.functions import columns as C
from bondflow.sources.tables import LIST_COLUMNS


def decode_lists(issues: DataFrame) -> DataFrame:
    """Replaces the four list-literal columns by arrays and adds ``lists_ok``.

    A row whose any list cannot be decoded gets ``lists_ok`` false and four null arrays.
    Each literal is decoded once (into its own column) and then reused.
    """
    out = issues.select("*", *[C.decode_list(c).alias(f"_d_{c}") for c in LIST_COLUMNS])
    ok = F.lit(True)
    for c in LIST_COLUMNS:
        ok = ok & F.col(f"_d_{c}").isNotNull()
    out = out.withColumn("lists_ok", ok)
    return out.select(
        *[F.when(F.col("lists_ok"), F.col(f"_d_{c}")).alias(c) if c in LIST_COLUMNS else F.col(c) for c in issues.columns],
        "lists_ok",
    )


def read_issue_table(issues: DataFrame) -> DataFrame:
    """pos, isin, the four decoded lists and ``ok``."""
    return decode_lists(issues).select("pos", "isin", *LIST_COLUMNS, F.col("lists_ok").alias("ok"))


def list_rejects(issues: DataFrame) -> DataFrame:
    """Rows whose lists cannot be decoded, with a reason, for the rejects table."""
    bad = [F.when(C.decode_list(c).isNull(), F.lit(c)) for c in LIST_COLUMNS]
    undecodable = F.concat_ws(",", *bad)
    return issues.where(undecodable != "").select(
        "pos",
        "isin",
        F.lit("read_issue_table").alias("operator"),
        F.concat(F.lit("undecodable list: "), undecodable).alias("reason"),
    )


def export_rows(issues: DataFrame) -> DataFrame:
    """Issue rows as text, the four list columns as JSON arrays (undecodable lists as written)."""
    rows = issues
    for c in LIST_COLUMNS:
        decoded = C.decode_list(c)
        rows = rows.withColumn(c, F.when(decoded.isNotNull(), F.to_json(decoded)).otherwise(F.col(c)))
    return rows.select(*[F.col(c).cast("string").alias(c) for c in issues.columns])


CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv_sorted(rows: DataFrame, path: str, order: list, drop: list[str] = ()) -> None:
    """Writes rows as one CSV folder with a single header line, sorted by ``order``.

    The header travels as the first row of the sort, so the write stays parallel (no
    funnel into one task) and the folder still has exactly one header line. Columns in
    ``drop`` only serve the sort.
    """
    cols = [c for c in rows.columns if c not in drop]
    header = rows.sparkSession.createDataFrame([tuple(cols)], ", ".join(f"`{c}` string" for c in cols))
    for c in drop:
        header = header.withColumn(c, F.lit(None).cast(rows.schema[c].dataType))
    data = rows.select(*[F.col(c).cast("string") for c in cols], *drop)
    keyed = header.withColumn("_h", F.lit(0)).unionByName(data.withColumn("_h", F.lit(1)))
    (keyed.orderBy(F.col("_h"), *order).drop("_h", *drop)
     .write.options(**CSV_OPTIONS).option("header", "false").mode("errorifexists").csv(path))


def read_csv(spark, path: str, columns: list[str]) -> DataFrame:
    """Reads a folder written by ``write_csv``: every column as text, the header line dropped."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    rows = spark.read.options(**CSV_OPTIONS).option("header", "false").schema(schema).csv(path)
    return rows.where(~(F.col(columns[0]).eqNullSafe(F.lit(columns[0]))))


def read_issue_csv(spark, path: str) -> DataFrame:
    """An issue table saved as CSV with one header line (quotes doubled, cells may span lines),
    every column as text, bound by name to the issue-table schema; absent columns are null."""
    from bondflow.sources.tables import ISSUE_PAGE_FIELDS

    raw = spark.read.options(**CSV_OPTIONS).option("header", "true").option("inferSchema", "false").csv(path)
    cols = {c.strip(): c for c in raw.columns}
    out = [
        (F.col(f"`{cols[c]}`") if c in cols else F.lit(None)).cast("string").alias(c)
        for c in ["pos", *ISSUE_PAGE_FIELDS, *LIST_COLUMNS]
    ]
    return raw.select(*out).withColumn("pos", F.col("pos").try_cast("bigint"))
