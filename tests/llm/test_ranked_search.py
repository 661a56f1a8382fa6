"""Ranked search against a plain scoring of every document. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from bondflow.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def scored(docs, queries, most):
    """Every query's best documents by scoring all of them."""
    held = [(i, Counter(TERM.findall(lower(text)))) for i, text in docs]
    held = [(i, c) for i, c in held if c]
    total = sum(sum(c.values()) for _, c in held)
    out = []
    for query, text in queries:
        found = []
        for i, counts in held:
            spread, score = 50 + 50 * sum(counts.values()) * len(held) // total, 0
            for term in set(TERM.findall(lower(text))) & counts.keys():
                df = sum(term in c for _, c in held)
                weight = math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df + 1)))
                score += weight * (10**9 * counts[term] // (1000 * counts[term] + 20 * spread))
            if score > 0:
                found.append((-score, i))
        out += [(query, rank, i, -s) for rank, (s, i) in enumerate(sorted(found)[:most], 1)]
    return sorted(out)


def searched(spark, docs, queries, **options):
    d = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id bigint, text string, score int").repartition(3)
    q = spark.createDataFrame(queries, "item_id int, text string")
    return sorted((r.item_id, r["rank"], r.doc_id, r.score) for r in ranked_search.search(d, q, **options).collect())


@pytest.mark.parametrize("depth, block", [(512, 1 << 15), (1, 7)])
def test_same_ranking_as_scoring_every_document(spark, monkeypatch, depth, block):
    rng = random.Random(5)
    words = ["Été", "x1", "THE", "of", "bond", "가나", "a", "rare", "İ", "z"] + [f"w{i}" for i in range(30)]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, rng.choice([" ", "-", " ", "_"]).join(rng.choices(words, weights, k=rng.randint(0, 60)))) for i in range(300)]
    docs += [(1000 + i, "the rare Bond") for i in range(12)] + [(2000, None), (2001, "?!"), (2002, "of " * 5000)]
    queries = [(1, "The rare bond of w3"), (2, "été; x1, été w20 w21"), (3, None), (4, "unknown"), (5, "w7"), (6, "")]
    # Shallow rounds and small blocks make reading stop early and go on from what a task has found.
    monkeypatch.setattr(ranked_search, "FIRST_DEPTH", depth)
    monkeypatch.setattr(ranked_search, "BLOCK_DOCS", block)
    assert searched(spark, docs, queries, most=10) == scored(docs, queries, 10)


def test_queries_in_parts_repeated_rows_and_empty_tables(spark, monkeypatch):
    docs = [(7, "a b"), (7, "a b"), (8, "a c c"), (9, "d")]
    queries = [(1, "a"), (1, "c"), (2, "b"), (3, "c d")]
    monkeypatch.setattr(ranked_search, "PAIRS_AT_ONCE", 2)
    assert searched(spark, docs, queries) == scored(docs, [(1, "a c"), (2, "b"), (3, "c d")], 50)
    assert searched(spark, [], queries) == searched(spark, docs, []) == []
