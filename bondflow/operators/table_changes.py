"""How a company's underwriters change from one prospectus to the next."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EDITS = (
    "filing_id bigint, previous_filing_id bigint, edit_no int, change string, name string, "
    "old_role string, new_role string, old_amount string, new_amount string"
)


def list_edits(old: list[dict], new: list[dict]) -> Iterator[tuple[str, dict | None, dict | None]]:
    """The fewest edits that turn one member list into the other: (change, old member, new member).

    A member that keeps its name can change its role or amount. Where several ways are equally short,
    keeping or changing a member goes before removing one, and removing before adding.
    """
    # left[i][j]: edits still needed from the i-th old and the j-th new member on.
    left = [[len(new) - j for j in range(len(new) + 1)]]
    for i in reversed(range(len(old))):
        below, row = left[-1], [len(old) - i]
        for j in reversed(range(len(new))):
            best = 1 + min(below[j], row[-1])
            if old[i]["name"] == new[j]["name"]:
                best = min(best, (old[i] != new[j]) + below[j + 1])
            row.append(best)
        left.append(row[::-1])
    left.reverse()
    i = j = 0
    while i < len(old) or j < len(new):
        both = i < len(old) and j < len(new) and old[i]["name"] == new[j]["name"]
        if both and left[i][j] == (old[i] != new[j]) + left[i + 1][j + 1]:
            if old[i] != new[j]:
                yield "changed", old[i], new[j]
            i, j = i + 1, j + 1
        elif i < len(old) and left[i][j] == 1 + left[i + 1][j]:
            yield "removed", old[i], None
            i += 1
        else:
            yield "added", None, new[j]
            j += 1


def prospectus_table_changes(filings: DataFrame, members: DataFrame) -> DataFrame:
    """One row per edit between a filing's underwriters and those of the company's filing before it.

    ``members`` are classified underwriters. A company's filings with members follow each other by
    filing date, then id; a filing's members by table, then row. ``edit_no`` counts from 0 per filing.
    Lists are compared filing by filing, so no task holds more than two of a company's filings.
    """
    member = F.struct("table_no", "row_no", F.struct("name", "role", "amount_text").alias("m"))
    lists = members.groupBy("filing_id").agg(F.transform(F.array_sort(F.collect_list(member)), lambda x: x["m"]).alias("members"))
    dated = filings.select("filing_id", "company_name", "filed_date").join(lists.select("filing_id"), "filing_id")
    before = Window.partitionBy("company_name").orderBy("filed_date", "filing_id")
    pairs = dated.select("filing_id", F.lag("filing_id").over(before).alias("previous_filing_id")).where("previous_filing_id IS NOT NULL")
    old = lists.select(F.col("filing_id").alias("previous_filing_id"), F.col("members").alias("old_members"))
    compared = pairs.join(lists, "filing_id").join(old, "previous_filing_id").where("NOT members <=> old_members")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, {"bigint": pa.int64(), "int": pa.int32()}.get(t, pa.string())) for n, t in (f.split() for f in EDITS.split(", "))])
        for batch in batches:
            rows = []
            for filing, previous, new, old in zip(*(c.to_pylist() for c in batch.columns)):
                for no, (change, a, b) in enumerate(list_edits(old, new)):
                    a, b = a or {}, b or {}
                    name = a.get("name") if a else b.get("name")
                    rows.append((filing, previous, no, change, name, a.get("role"), b.get("role"), a.get("amount_text"), b.get("amount_text")))
            columns = zip(*rows) if rows else [()] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return compared.select("filing_id", "previous_filing_id", "members", "old_members").mapInArrow(run, EDITS)
