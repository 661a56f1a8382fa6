"""Underwriter amounts that miss an issue's size, and the members that explain it.

A bank entered twice, or under its branch as well, makes the amounts add up to too much. The smallest
set of members whose amounts equal the surplus is where to look first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bondflow.operators.amounts import with_members
from bondflow.sources.issue_table import decode_lists


def smallest_subset(amounts: list[int], target: int) -> list[int] | None:
    """Places of the fewest amounts that add up to ``target``; of several such sets, the first as a list.

    Goes through the amounts from the last to the first and keeps, for each sum they can form, the
    fewest amounts it takes. Equal sums are merged and sums that the amounts still to come can't complete
    are dropped, so there are never more than the distinct sums between 0 and the target, when no amount is negative.
    """
    values = np.array(amounts, np.int64)
    below = np.concatenate([[0], np.cumsum(np.minimum(values, 0))])
    above = np.concatenate([[0], np.cumsum(np.maximum(values, 0))])
    tables = [(np.zeros(1, np.int64), np.zeros(1, np.int64))]
    for i in reversed(range(len(values))):
        sums, sizes = tables[-1]
        sums, sizes = np.concatenate([sums, sums + values[i]]), np.concatenate([sizes, sizes + 1])
        left = target - sums
        kept = (left >= below[i]) & (left <= above[i])
        sums, sizes = sums[kept], sizes[kept]
        order = np.lexsort((sizes, sums))
        sums, sizes = sums[order], sizes[order]
        first = np.diff(sums, prepend=sums[:1] - 1) != 0
        tables.append((sums[first], sizes[first]))

    def fewest(table: tuple[np.ndarray, np.ndarray], total: int) -> int:
        at = np.searchsorted(table[0], total)
        return int(table[1][at]) if at < len(table[0]) and table[0][at] == total else -1

    size, found = fewest(tables.pop(), target), []
    if size < 0:
        return None
    for i, amount in enumerate(amounts):
        if size and fewest(tables.pop(), target - amount) == size - 1:
            found.append(i)
            target, size = target - amount, size - 1
        elif not size:
            break
    return found


def amount_error_suspects(first: DataFrame) -> DataFrame:
    """Each tranche whose member amounts miss its size, with the smallest set of members that explains it:
    (isin, diff_millions, suspect_row_nos, suspect_names), the last two null if no set does.

    ``first`` are first issue rows. Without the suspects, the other amounts add up to the size exactly.
    """
    rows = with_members(decode_lists(first)).where(F.col("size_millions").isNotNull() & ~F.col("reconciled"))
    hundredths = F.transform("members", lambda m: (F.coalesce(m["millions"], F.lit(0)) * 100).cast("bigint"))
    surplus = (F.col("members_millions") - F.col("size_millions")).cast("decimal(28,2)")
    off = rows.select("isin", surplus.alias("diff_millions"), (surplus * 100).cast("bigint").alias("target"), hundredths.alias("amounts"), "members.row_no", "members.name")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_nos, names = [], []
            for target, amounts, numbers, written in zip(*(c.to_pylist() for c in batch.columns[2:])):
                places = smallest_subset(amounts, target)
                row_nos.append(places and [numbers[i] for i in places])
                names.append(places and [written[i] for i in places])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(row_nos, pa.list_(pa.int32())), pa.array(names, pa.list_(pa.string()))],
                ["isin", "diff_millions", "suspect_row_nos", "suspect_names"],
            )

    return off.mapInArrow(run, "isin string, diff_millions decimal(28,2), suspect_row_nos array<int>, suspect_names array<string>")
