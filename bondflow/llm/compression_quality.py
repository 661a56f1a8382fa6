"""Text quality from how well dictionaries of good and of bad text compress it.

Two zstandard dictionaries are built from labelled good and bad texts. Every block of a text is
compressed with each of them; the difference of the two sizes, divided by the text's own size,
says which kind of text it resembles. A calibration curve fitted on other labelled texts turns
that number into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bondflow.llm.sampling import sample_by_hash
from bondflow.llm.slices import in_slices, map_texts

#: Bytes compressed at a time. A dictionary helps most at the start of a block, so every part
#: of a long text is judged like a short text.
BLOCK = 1024
LEVEL = 5


@dataclass
class CompressionModel:
    """Two dictionaries and the calibration curve (ascending differences and their scores)."""

    good: bytes
    bad: bytes
    at: np.ndarray = field(default_factory=lambda: np.zeros(1))
    score: np.ndarray = field(default_factory=lambda: np.full(1, 0.5))

    def differences(self, texts: list[str | None]) -> np.ndarray:
        """Bytes that the good dictionary saves over the bad one, per byte of text; 0 for no text."""
        options = {"level": LEVEL, "write_checksum": False, "write_content_size": False, "write_dict_id": False}
        with_good, with_bad = (
            zstandard.ZstdCompressor(dict_data=_dictionary(d), **options).compress for d in (self.good, self.bad)
        )
        out = np.zeros(len(texts))
        for i, text in enumerate(texts):
            raw = text.encode("utf-8", "replace") if text else b""
            saved = 0
            for k in range(0, len(raw), BLOCK):
                block = raw[k : k + BLOCK]
                saved += len(with_bad(block)) - len(with_good(block))
            out[i] = saved / max(len(raw), 1)
        return out

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability of good quality, 0 to 1."""
        return np.interp(self.differences(texts), self.at, self.score)


def _dictionary(content: bytes) -> zstandard.ZstdCompressionDict:
    made = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    made.precompute_compress(level=LEVEL)
    return made


def _rising_curve(x: np.ndarray, y: np.ndarray, least: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """Share of ones as a non-decreasing function of x: equal runs of rows, merged until they rise."""
    order = np.argsort(x, kind="stable")
    runs = [[x[part].mean(), y[part].mean(), len(part)] for part in np.array_split(order, max(1, len(x) // least)) if len(part)]
    merged: list[list[float]] = []
    for run in runs:
        merged.append(run)
        while len(merged) > 1 and merged[-2][1] >= merged[-1][1]:
            b, a = merged.pop(), merged.pop()
            n = a[2] + b[2]
            merged.append([(a[0] * a[2] + b[0] * b[2]) / n, (a[1] * a[2] + b[1] * b[2]) / n, n])
    return np.array([r[0] for r in merged]), np.array([r[1] for r in merged])


def train_compression_model(
    labelled: DataFrame, texts_per_label: int = 1500, dictionary_bytes: int = 250_000, text_col: str = "text", label_col: str = "quality",
    label_counts: dict[int, int] | None = None,
) -> CompressionModel | None:
    """Build dictionaries and calibration from rows labelled 1 (good) or 0 (bad).

    About ``texts_per_label`` texts of each label are used, chosen by their hashes, and of each at
    most 2,000 characters from a place that its hash sets; every third one calibrates, the others
    fill the dictionaries with a passage each. Null texts and labels don't count. None if
    a label has fewer than three texts. If ``labelled`` is itself a sample, ``label_counts`` says how
    many rows of each label the corpus has.
    """
    hashed = labelled.where(F.col(text_col).isNotNull() & F.col(label_col).isin(0, 1)).select(
        F.col(label_col).cast("int").alias("label"), F.xxhash64(text_col).alias("order"), F.col(text_col).alias("text")
    )
    at = F.pmod("order", F.greatest(F.length("text") - 1999, F.lit(1))).cast("int") + 1
    passages = hashed.select("label", "order", F.substring("text", at, F.lit(2000)).alias("passage"))
    counts = {r.label: r["count"] for r in passages.groupBy("label").count().collect()}
    if min(counts.get(0, 0), counts.get(1, 0)) < 3:
        return None
    rows = sorted(sample_by_hash(passages, "label", texts_per_label).collect(), key=lambda r: (r.order, r.passage))
    passages_of = {k: [r.passage for r in rows if r.label == k] for k in (0, 1)}
    if min(map(len, passages_of.values())) < 3:
        return None
    contents = []
    for label in (1, 0):
        texts = [p.encode() for n, p in enumerate(passages_of[label]) if n % 3]
        share = max(64, dictionary_bytes // max(1, len(texts)))
        contents.append(b"".join(t[:share] for t in texts)[:dictionary_bytes])
    model = CompressionModel(*contents)
    kept = [(p, k) for k in (0, 1) for p in passages_of[k][::3]]
    model.at, model.score = _rising_curve(model.differences([p for p, _ in kept]), np.array([k for _, k in kept], float))
    # Weigh the labels as the corpus has them, not as the sample does.
    counts |= label_counts or {}
    odds = (counts[1] / len(passages_of[1])) / (counts[0] / len(passages_of[0]))
    model.score = model.score * odds / (model.score * odds + 1 - model.score)
    return model


def score_quality(docs: DataFrame, model: CompressionModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score) of every row, from its whole text alone.

    Null and empty texts get the score of a difference of zero; without a model every score is
    0.5. Repeated rows come back repeated.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            scores = model.scores(batch.column(1).to_pylist()) if model else np.full(batch.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return map_texts(rows, run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")
