"""Ranked lexical search: the best documents for each of a set of queries, by no-random-access reads.

Each query term has a list of the documents that hold it, sorted by how much it adds to their score
(its impact). The lists are only read from the front, a round at a time. What a document has gained so
far is the lower end of its score; the next unread impact of each list it was not seen in bounds the rest.
Reading goes on until no other document can reach or tie with the best ones and their own scores are final.

Documents are read whole and once, for the query terms they hold; that small table is saved. Tasks then
search it in blocks of documents, each starting from the scores its task has already found, so memory is
bounded, and only the best documents of each task are compared across tasks.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bondflow.llm.files import saved
from bondflow.llm.slices import map_texts

#: Bytes of terms as they are compared: letters and digits of ASCII, A-Z lower-cased, and all bytes of
#: other characters. The rest are spaces.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
#: Most (query, term) pairs searched for in one pass over the documents.
PAIRS_AT_ONCE = 500_000
#: Most documents in a block, and most documents times terms of a query.
BLOCK_DOCS, BLOCK_CELLS = 1 << 15, 1 << 26
#: Entries of each list read in the first round; each round reads twice as many as the one before.
FIRST_DEPTH = 512


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order, repeats included; none for null."""
    return text.translate(TERM_BYTES).split() if text else []


def query_terms(queries: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Distinct (query_id, term) of all queries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [(q, t) for q, text in zip(*(c.to_pylist() for c in batch.columns)) for t in set(terms(text))]
            ids, found = zip(*pairs) if pairs else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.binary())], ["query_id", "term"])

    rows = queries.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("binary"))
    return map_texts(rows, run, "query_id bigint, term binary").distinct()


def matching_terms(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """(doc_id, n_terms, terms, counts) of each document with a term: which terms of ``vocabulary`` it
    holds, by number, and how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, sizes, found, counts = [], [0], [], []
            for text in batch.column(1):
                words = terms(text.as_py())
                held = Counter(words)
                for term in held.keys() & vocabulary.keys():
                    found.append(vocabulary[term])
                    counts.append(held[term])
                totals.append(len(words))
                sizes.append(len(found))
            lists = [pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(x, pa.int32())) for x in (found, counts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(totals, pa.int64()), *lists], ["doc_id", "n_terms", "terms", "counts"])

    rows = docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("binary"))
    return map_texts(rows, run, "doc_id bigint, n_terms bigint, terms array<int>, counts array<int>").where("n_terms > 0")


def best_by_intervals(lists: list[tuple[np.ndarray, np.ndarray]], n_docs: int, most: int, floor: int, depth: int = FIRST_DEPTH) -> tuple[np.ndarray, np.ndarray]:
    """Documents that are among the ``most`` best or tie with the last of them, with their final scores.

    ``lists`` has each term's documents (numbered from 0) and impacts, highest first. Documents that
    can't reach a score of ``floor`` are left out. The first round reads ``depth`` entries of each list.
    """
    lower = np.zeros(n_docs, np.int64)
    live = np.ones(n_docs, bool)
    seen = np.zeros((len(lists), n_docs), bool)
    nexts = np.array([impacts[0] for _, impacts in lists], np.int64)
    at = 0
    while nexts.any():
        for k in np.flatnonzero(nexts):
            docs, impacts = lists[k][0][at : at + depth], lists[k][1][at : at + depth]
            kept = live[docs]
            docs = docs[kept]
            lower[docs] += impacts[kept]
            seen[k, docs] = True
            nexts[k] = lists[k][1][at + depth] if at + depth < len(lists[k][1]) else 0
        at, depth = at + depth, depth * 2
        if n_docs > most:
            floor = max(floor, int(np.partition(lower, n_docs - most)[n_docs - most]))
        rest = nexts.sum()
        near = np.flatnonzero(live & (lower + rest >= floor))
        open_part = np.full(len(near), rest)
        for k in np.flatnonzero(nexts):
            open_part -= nexts[k] * seen[k, near]
        reach = lower[near] + open_part >= floor
        live[:] = False
        live[near[reach]] = True
        if not open_part[reach].any():
            break
    found = np.flatnonzero(live & (lower > 0))
    return found, lower[found]


def search(
    docs: DataFrame, queries: DataFrame, most: int = 50,
    id_col: str = "doc_id", text_col: str = "text", query_id_col: str = "item_id", query_text_col: str = "text",
) -> DataFrame:
    """The ``most`` best documents of each query: (query id, rank int, doc_id, score), ranks from 1.

    Terms are runs of ASCII letters and digits and of all other characters beyond ASCII; only A-Z are
    lower-cased. A query's terms count once each. A rare term weighs more, and its repeats in a document
    count less and less, and less in long documents; all in whole numbers, so scores never depend on the
    order of adding. Documents with a score of 0 are left out; equal scores rank by ascending id.

    Ids are read as bigint. Query rows with one id, null included, form one query of all their terms; one
    without terms, as of a null text, gives no rows. Every document row counts by itself, so repeated
    rows are ranked each. Null and empty texts match nothing. A document with a null id counts in the
    statistics but can't be returned. Other columns are ignored. Empty tables give an empty result.
    """
    pairs = saved(query_terms(queries, query_id_col, query_text_col), "query-terms")
    parts = -(-pairs.count() // PAIRS_AT_ONCE)
    result = None
    for part in range(max(1, parts)):
        of_part = pairs.where(F.pmod(F.xxhash64("query_id"), F.lit(max(1, parts))) == part)
        found = _search_part(docs, of_part.collect(), most, id_col, text_col)
        result = found if result is None else result.unionByName(found)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    ranked = result.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select(F.col("query_id").alias(query_id_col), "rank", "doc_id", "score")


def _search_part(docs: DataFrame, pairs: list, most: int, id_col: str, text_col: str) -> DataFrame:
    """The best documents of each task for the queries in ``pairs``."""
    vocabulary = {term: i for i, term in enumerate(sorted({bytes(p.term) for p in pairs}))}
    wanted: dict[int | None, list[int]] = {}
    for pair in pairs:
        wanted.setdefault(pair.query_id, []).append(vocabulary[bytes(pair.term)])
    held = saved(matching_terms(docs, vocabulary, id_col, text_col), "query-matches")
    n_docs, all_terms = held.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for term, n in held.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
    longest = max(map(len, wanted.values()), default=1)
    block_docs, depth = max(1, min(BLOCK_DOCS, BLOCK_CELLS // longest)), FIRST_DEPTH

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {q: (np.empty(0, np.int64), np.empty(0, np.int64)) for q in wanted}
        for ids, lengths, sizes, found, counts in _blocks(batches, block_docs):
            slots = np.repeat(np.arange(len(ids)), sizes)
            spread = 50 + 50 * lengths * n_docs // all_terms
            impacts = weights[found] * (1_000_000_000 * counts // (1000 * counts + 20 * spread[slots]))
            order = np.lexsort((-impacts, found))
            order = order[impacts[order] > 0]
            slots, impacts = slots[order], impacts[order]
            starts = np.searchsorted(found[order], np.arange(len(weights) + 1))
            for query, numbers in wanted.items():
                lists = [(slots[a:b], impacts[a:b]) for a, b in ((starts[t], starts[t + 1]) for t in numbers) if a < b]
                if lists:
                    scores, named = best[query]
                    floor = int(scores[-1]) if len(scores) == most else 0
                    new, gained = best_by_intervals(lists, len(ids), most, floor, depth)
                    scores, named = np.concatenate([scores, gained]), np.concatenate([named, ids[new]])
                    first = np.lexsort((named, -scores))[:most]
                    best[query] = scores[first], named[first]
        for query, (scores, named) in best.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([query] * len(named), pa.int64()), pa.array(named), pa.array(scores)], ["query_id", "doc_id", "score"]
            )

    return held.where("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(run, "query_id bigint, doc_id bigint, score bigint")


def _blocks(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Ids, lengths, list sizes, terms and counts of up to ``most`` documents at a time."""

    def joined(held: list[pa.RecordBatch]) -> tuple[np.ndarray, ...]:
        rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        lists = rows.column(2)
        return (
            rows.column(0).to_numpy(), rows.column(1).to_numpy(), np.diff(lists.offsets.to_numpy()),
            lists.flatten().to_numpy(), rows.column(3).flatten().to_numpy().astype(np.int64),
        )

    held, n = [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, most):
            piece = batch.slice(at, most)
            if n + piece.num_rows > most:
                yield joined(held)
                held, n = [], 0
            held.append(piece)
            n += piece.num_rows
    if held:
        yield joined(held)
