import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from tests.llm.rows import ODD, documents

from bondflow.llm.components import connected_components
from bondflow.llm.simhash import byte_choices, fingerprint, fingerprint_links, near_duplicate_groups


def plain_fingerprint(text):
    """The fingerprint by its definition, bit by bit."""
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def lowest_reachable(nodes, linked):
    """Component of each node by repeated passes over all pairs."""
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if low[b] < low[a] and linked(a, b):
                    low[a], changed = low[b], True
    return low


def test_fingerprint_follows_its_definition():
    texts = [None, "", "one", "One TWO", "a b c", "a b c d e f g É é", "x " * 700]
    assert [fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    base = [[f"w{rng.randrange(500)}" for _ in range(120)] for _ in range(12)]
    texts = ODD[:]
    for i in range(60):
        words = list(rng.choice(base))
        if i % 3:
            words[rng.randrange(120)] = f"new{i}"
        texts.append((100 + i, " ".join(words)))
    rows = near_duplicate_groups(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    prints = {i: plain_fingerprint(t) for i, t in texts if i is not None}
    low = lowest_reachable(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    for r in rows:
        if r.doc_id is not None:
            assert (int(r.fingerprint, 16), r.component_id) == (prints[r.doc_id], low[r.doc_id])
    assert [r.component_id for r in rows if r.doc_id is None] == [None]


@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_changed_bytes_always_leave_one_choice_alone(max_bits):
    choices = byte_choices(max_bits)
    assert all(any(not set(c) & set(changed) for c in choices) for changed in combinations(range(8), max_bits))


@pytest.mark.parametrize("most_listed", [4096, 2])
def test_links_connect_exactly_the_near_fingerprints(spark, most_listed):
    rng = random.Random(6)
    prints = {rng.getrandbits(64) for _ in range(30)}
    for p in list(prints):  # chains of one to three flipped bits, also across bytes
        for _ in range(4):
            p ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 3)))
            prints.add(p)
    signed = {p - (1 << 64) if p >> 63 else p for p in prints}
    links = fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fingerprint bigint"), most_listed=most_listed)
    found = {r.node: r.component for r in connected_components(links).collect()}
    near = lowest_reachable(list(signed), lambda a, b: np.bitwise_count(np.int64(a) ^ np.int64(b)) <= 2 if (a < 0) == (b < 0) else ((a ^ b) & (1 << 64) - 1).bit_count() <= 2)
    assert {p: found.get(p, p) for p in signed} == near


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 50)] + [(7, 7), (None, 3), (2, 1)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(50)}


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
