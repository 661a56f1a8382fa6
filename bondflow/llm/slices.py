"""Working through texts in small batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Most rows of whole texts that Spark sends to Python at a time.
BATCH_ROWS = 1000


def map_texts(rows: DataFrame, run: Callable, schema: object) -> DataFrame:
    """``rows.mapInArrow`` for rows with whole texts.

    Spark's default of 10,000 rows a batch lets each task hold all their texts at once in the JVM
    and in Python. So this lowers ``spark.sql.execution.arrow.maxRecordsPerBatch`` to
    ``BATCH_ROWS`` for the session, unless it is lower already.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(rows.sparkSession.conf.get(setting)) <= BATCH_ROWS:
        rows.sparkSession.conf.set(setting, str(BATCH_ROWS))
    return rows.mapInArrow(run, schema)


def in_slices(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches in order, cut to at most ``rows`` rows.

    What a task derives from texts, tokens above all, takes several times their size, so a task
    works on few of them at once.
    """
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
