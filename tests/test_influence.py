"""Bank influence against a plain power iteration. Documents and bank ids are made up."""

from __future__ import annotations

import json
from itertools import permutations

from bondflow.operators.influence import bank_influence
from bondflow.sources import deal_docs
from tests.helpers import table


def scores(spark, syndicates: dict[str, list[list[int | None]]]):
    docs = [
        {"file_name": name, "body": json.dumps({"Tranches": [{"Syndicate": [{"Id": b} for b in t]} for t in tranches]})}
        for name, tranches in syndicates.items()
    ]
    return bank_influence(deal_docs.stored_deals(table(spark, "deal_docs", docs)))


def plain_page_rank(banks: set[int], weights: dict[tuple[int, int], int]) -> dict[int, float]:
    out = {b: sum(n for (a, _), n in weights.items() if a == b) for b in banks}
    score = {b: 1 / len(banks) for b in banks}
    for _ in range(300):
        idle = sum(score[b] for b in banks if not out[b])
        score = {
            b: (0.15 + 0.85 * idle) / len(banks) + 0.85 * sum(score[a] * n / out[a] for (a, c), n in weights.items() if c == b) for b in banks
        }
    return score


def test_scores_follow_the_links(spark):
    syndicates = {
        "A_1.json": [[1, 2, 3, 3, None], [1, 2]], "B_2.json": [[1, 2, -1, 141783]], "C_3.json": [[4], []], "D_4.json": [[5, 6], [7]],
        "E.json": [[1, 4]], "F_5.json": [[3, 8]],
    }
    weights: dict[tuple[int, int], int] = {}
    for group in ([(1, 2, 3)], [(1, 2)], [(5, 6)], [(3, 8)]):
        for pair in {p for t in group for p in permutations(t, 2)}:
            weights[pair] = weights.get(pair, 0) + 1
    wanted = plain_page_rank(set(range(1, 9)), weights)
    rows = {r.bank_id: r for r in scores(spark, syndicates).collect()}
    assert rows.keys() == wanted.keys()
    for bank, r in rows.items():
        assert abs(r.score - wanted[bank]) < 1e-9
        assert r["rank"] == 1 + sum(other > wanted[bank] + 1e-9 for other in wanted.values())
    assert {b: r.n_partners for b, r in rows.items()} == {1: 2, 2: 2, 3: 3, 4: 0, 5: 1, 6: 1, 7: 0, 8: 1}


def test_without_links_or_documents(spark):
    assert [(r.bank_id, r.score, r["rank"]) for r in scores(spark, {"A_1.json": [[9]]}).collect()] == [(9, 1.0, 1)]
    assert scores(spark, {}).collect() == []
