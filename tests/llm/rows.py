"""Small tables of documents and pages, with the odd rows that every operator must stand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, fingerprint int, kept string"


def documents(spark: SparkSession, texts: list[tuple[int | None, str | None]], langs: dict[int, str] | None = None) -> DataFrame:
    """Documents with extra columns whose names clash with result columns."""
    rows = [(i, t, (langs or {}).get(i), None, len(t or ""), "x", 1, "y") for i, t in texts]
    return spark.createDataFrame(rows, DOCS)


#: Null, empty, blank and very long texts, a null id, and a row that is there twice.
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "word " * 30_000), (None, "a few words here"), (5, "twice the same row"), (5, "twice the same row")]
