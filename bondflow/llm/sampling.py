"""Bounded samples of labelled rows for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PARTS = 1 << 30


def sample_by_hash(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` distinct rows for each value of ``key``, or all if there are fewer.

    ``rows`` has a bigint column ``order`` with a hash of the content. A row is chosen by its hash
    alone, so the sample is repeatable, no rows are sorted or gathered in one task, and copies
    of one text count once, also in the share that is chosen. ``key`` must have few values: one
    count for each reaches the driver.
    """
    hashes = rows.where(F.col(key).isNotNull()).select(key, "order").distinct()
    counts = [(r[key], r["count"]) for r in hashes.groupBy(key).count().collect()]
    if not counts:
        return rows.limit(0)
    share = F.create_map(*[F.lit(x) for value, n in counts for x in (value, int(_PARTS * min(1.0, most / n)))])
    return rows.where(F.pmod("order", F.lit(_PARTS)) < F.element_at(share, F.col(key))).distinct()
