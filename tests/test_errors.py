"""Finding likely errors in names and amounts. All companies and amounts are made up for the tests."""

from __future__ import annotations

import random
from decimal import Decimal
from itertools import combinations

from bondflow.operators import amount_errors, companies, misspellings
from tests.helpers import issue, table


def plain_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_misspelled_names_match_comparing_every_pair(spark):
    rng = random.Random(1)
    letters = "가나다라Ab "
    directory = ["".join(rng.choices(letters, k=rng.choice([1, 2, 3, 4, 5, 9, 14]))) for _ in range(200)]

    def misspelled(name):
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(name) + 1)
            name = name[:at] + rng.choice(["", rng.choice(letters)]) + name[at + rng.randint(0, 1) :]
        return name

    wanted = {misspelled(n) for n in directory} | {"가나다", "라", ""}
    names = spark.createDataFrame([("bank", n, n) for n in wanted], "kind string, name string, clean_name string")
    ids = spark.createDataFrame([("bank", n, -1) for n in wanted], "kind string, name string, company_id bigint")
    local = {i: rng.choice([None, misspelled(n)]) for i, n in enumerate(directory)}
    rows = [{"company_id": i, "proper_name": n, "local_name": local[i], "country_id": 119, "is_active": True} for i, n in enumerate(directory)]
    rows.append({"company_id": 999, "proper_name": "가나다", "country_id": 119, "is_active": False})
    found = misspellings.misspelled_company_names(names, ids, table(spark, "companies", rows)).collect()
    expected = set()
    for name in (w for w in wanted if len(w) > 2):
        for i, proper in enumerate(directory):
            options = [(plain_distance(name.lower(), n.lower()), k, n) for k, n in enumerate((proper, local[i])) if n is not None]
            if min(options)[0] <= 2:
                expected.add((name, i, min(options)[2], min(options)[0]))
    assert {tuple(r) for r in found} == expected
    assert len(found) == len(expected)


def test_only_unresolved_names_are_looked_for(spark):
    rows = [issue(0, "A", "가나 1", issuer_name="㈜나다라", principal_paying_agency="마바사")]
    names = companies.normalize_names(table(spark, "issues", rows))
    comp = table(spark, "companies", [{"company_id": i, "proper_name": n, "country_id": 119, "is_active": True} for i, n in [(1, "나다마"), (2, "마바사"), (3, "마바")]])
    ids = companies.attach_company_ids(names, companies.best_company(names, companies.company_candidates(names, comp, table(spark, "aliases", []))))
    assert [tuple(r) for r in misspellings.misspelled_company_names(names, ids, comp).collect()] == [("나다라", 1, "나다마", 1)]


def plain_subset(amounts, target):
    """The first of the smallest sets, by trying all sets."""
    sizes = range(1, len(amounts) + 1)
    return next((list(c) for k in sizes for c in combinations(range(len(amounts)), k) if sum(amounts[i] for i in c) == target), None)


def test_smallest_subset_matches_trying_every_set():
    rng = random.Random(2)
    for _ in range(400):
        amounts = [rng.choice([0, 5, 10, 10, 20, 30, 70, -10]) for _ in range(rng.randint(0, 9))]
        target = rng.choice([5, 10, 35, 60, 100, -10, -5, 1000])
        assert amount_errors.smallest_subset(amounts, target) == plain_subset(amounts, target)


def test_large_syndicates():
    amounts = [100 * i for i in range(1, 301)]
    assert amount_errors.smallest_subset(amounts, 100 * (300 + 299) + 100) == [0, 298, 299]
    assert amount_errors.smallest_subset(amounts, 150) is None


def test_suspects_of_a_tranche(spark):
    def row(pos, isin, banks, parts, size="300,000,000"):
        return issue(pos, isin, f"가나 {pos}", issue_size=size, bookrunners=str(banks), bkr_parts=str(parts))

    rows = [
        row(1, "twice", ["A", "B", "A"], ["100,000,000", "200,000,000", "100,000,000"]), row(2, "fits", ["A"], ["300,000,000"]),
        row(3, "short", ["A"], ["100,000,000"]), row(4, "no size", ["A"], ["1"], "-"),
    ]
    found = amount_errors.amount_error_suspects(table(spark, "issues", rows)).collect()
    assert {r.isin: (r.diff_millions, r.suspect_row_nos, r.suspect_names) for r in found} == {
        "twice": (Decimal(100), [0], ["A"]), "short": (Decimal(-200), None, None)
    }
