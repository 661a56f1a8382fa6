"""Conversations as rows in order: what the operators on chat data share."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bondflow.llm.slices import in_slices


def turn_order(role: str = "role", text: str = "text") -> list[Column]:
    """What orders a conversation's rows beside ``turn`` (nulls first): role, then text.

    Of the text, its start and a digest are compared, so that steps without the texts sort alike.
    """
    return [F.col(role).alias("by_role"), F.substring(text, 1, 32).alias("by_start"), F.unhex(F.md5(text)).alias("by_digest")]


def in_order(rows: DataFrame, order: list[str], derived: Sequence[Column] = ()) -> DataFrame:
    """Rows with all of a conversation in one partition, together and sorted by ``order``.

    What follows reads them one after the other, so that even a conversation with very many turns
    is never held whole. ``derived`` columns are added after the rows have been sent.
    """
    return rows.repartition("conv_id").select("*", *derived).sortWithinPartitions("conv_id", *order)


def row_values(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of all batches one by one."""
    for batch in in_slices(batches):
        yield from zip(*(column.to_pylist() for column in batch.columns))


def in_batches(rows: Iterator[tuple], schema: pa.Schema, most: int = 500) -> Iterator[pa.RecordBatch]:
    """Rows gathered to batches of at most ``most`` rows."""
    held = []
    for row in rows:
        held.append(row)
        if len(held) == most:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
