"""Changes between prospectuses, league tables kept up to date, and linked directory entries.

All companies, banks and documents are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import random
from functools import cache

from bondflow.operators import directory_links, table_changes
from bondflow.sources import deal_docs
from tests.helpers import table


def member(name, role="bookrunner", amount="1"):
    return {"name": name, "role": role, "amount_text": amount}


def plain_edits(old, new):
    """The preferred shortest edits by comparing all of them; keeping or changing sorts before removing and adding."""

    @cache
    def best(i, j):
        if i == len(old) and j == len(new):
            return 0, ()
        ways = []
        if i < len(old) and j < len(new) and old[i]["name"] == new[j]["name"]:
            n, rest = best(i + 1, j + 1)
            ways.append((n + (old[i] != new[j]), ((0, i, j), *rest)))
        if i < len(old):
            n, rest = best(i + 1, j)
            ways.append((n + 1, ((1, i, None), *rest)))
        if j < len(new):
            n, rest = best(i, j + 1)
            ways.append((n + 1, ((2, None, j), *rest)))
        return min(ways, key=lambda w: (w[0], [s[0] for s in w[1]]))

    steps = [(("changed", "removed", "added")[k], i, j) for k, i, j in best(0, 0)[1]]
    return [(c, None if i is None else old[i], None if j is None else new[j]) for c, i, j in steps if c != "changed" or old[i] != new[j]]


def test_fewest_edits_in_the_preferred_order():
    rng = random.Random(4)
    for _ in range(500):
        old, new = ([member(rng.choice("ABC"), amount=rng.choice("12")) for _ in range(rng.randint(0, 5))] for _ in range(2))
        assert list(table_changes.list_edits(old, new)) == plain_edits(old, new)


def test_each_filing_is_compared_with_the_one_before(spark):
    day = dt.date(2024, 1, 1)
    filings = table(spark, "filings", [
        {"filing_id": i, "company_name": c, "filed_date": day + dt.timedelta(d)} for i, c, d in [(5, "가", 0), (3, "가", 1), (4, "가", 1), (9, "가", 2), (1, "나", 0)]
    ])
    rows = [(5, 0, 1, "bookrunner", "A", "1"), (5, 1, 0, "comanager", "B", None), (3, 0, 0, "bookrunner", "A", "1"), (3, 0, 1, "comanager", "B", None),
            (9, 0, 0, "comanager", "A", "2"), (9, 0, 1, "bookrunner", "C", "3"), (1, 0, 0, "bookrunner", "Z", "1")]
    members = spark.createDataFrame(rows, "filing_id bigint, table_no int, row_no int, role string, name string, amount_text string")
    found = table_changes.prospectus_table_changes(filings, members).orderBy("edit_no").collect()
    # Filing 4 has no members, and filing 3 changes nothing.
    assert [tuple(r) for r in found] == [
        (9, 3, 0, "changed", "A", "bookrunner", "comanager", "1", "2"), (9, 3, 1, "removed", "B", "comanager", None, None, None),
        (9, 3, 2, "added", "C", None, "bookrunner", None, "3"),
    ]


def test_links_are_learned_without_labels(spark):
    rng = random.Random(7)
    syllables = {k: v for k, v in zip("가나다라마바사아자차", ["Ga", "Na", "Da", "Ra", "Ma", "Ba", "Sa", "A", "Ja", "Cha"])}
    names = rng.sample([a + b + c for a in syllables for b in syllables for c in syllables], 400)
    rows, pairs = [], set()
    for i, name in enumerate(names):
        latin = " ".join(syllables[s] for s in name)
        rows.append({"company_id": i, "proper_name": latin if i % 2 else f"{name}건설", "local_name": f"{name}건설", "country_id": 119, "is_active": True})
        if i < 40:  # the same company again: abroad, or no longer active
            pairs.add((i, 1000 + i))
            rows.append({"company_id": 1000 + i, "proper_name": f"{latin} Ltd.", "local_name": f"{name}건설", "country_id": 840 if i % 3 else 119, "is_active": i % 3 > 0})
    rows += [{"company_id": 2000 + i, "proper_name": "사본", "country_id": 119, "is_active": True} for i in range(50)]
    rows.append({"company_id": 3000, "country_id": 119, "is_active": True})
    found = directory_links.linked_directory_entries(table(spark, "companies", rows)).collect()
    groups = {r.company_id: r.group_id for r in found}
    assert {c for c in groups if c < 2000} == {c for pair in pairs for c in pair}
    assert all(groups[b] == a for a, b in pairs)
    assert {groups[2000 + i] for i in range(50)} == {2000} and len(found) == 80 + 50
    assert directory_links.linked_directory_entries(table(spark, "companies", [])).collect() == []
