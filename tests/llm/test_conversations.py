"""Repairing and formatting conversations. All chat turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import json
import random
import re
from functools import cache

import pytest

from bondflow.llm import chat_format, conversation_repair, queries

TURNS = "conv_id bigint, turn bigint, role string, text string, cost string, place int"


def turns(spark, rows):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], TURNS).repartition(3)


def plain_plan(rows):
    """Faults, cost, edits and repaired turns of one conversation by trying every edit everywhere."""
    rows = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""))
    said = [(role or "", text or "") for _, _, role, text in rows]
    faults = []
    for i, (role, text) in enumerate(said):
        words = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not words else "duplicate" if (role, text) in said[:i] else "truncated" if words[-1] not in ".!?" else "")

    @cache
    def best(i, out, inserted):
        options = [(0, "", ())] if i == len(said) and re.fullmatch("(s?(ua)+)?", out) else []

        def add(cost, edit, to, roles, inserts=0):
            # Only what can still become a whole conversation is followed; the ending decides what comes next.
            if re.fullmatch("s?(ua)*u?", roles):
                roles = roles if len(roles) < 4 else roles[:1] * (roles[0] == "s") + "ua" + "u" * (roles[-1] == "u")
                rest = best(to, roles, inserts)
                if rest:
                    options.append((cost + rest[0], edit + rest[1], rest[2]))

        if inserted < 3:
            for letter in "ua":
                add(2, "I", i, out + letter, inserted + 1)
        if i < len(said):
            add(3, "D", i + 1, out)
            if faults[i] in ("", "truncated"):
                extra = int(faults[i] == "truncated")
                add(extra, "K", i + 1, out + (said[i][0][:1] or "?"))
                for letter in "ua":
                    add(2 + extra, "R", i + 1, out + letter)
        return min(options, default=None)

    cost, audit, _ = best(0, "", 0)
    repaired, left = [], list(said)
    for edit in audit:
        role, text = ("", "") if edit == "I" else left.pop(0)
        if edit != "D":
            spoken = len(repaired) - any(r[0].startswith("s") for r in repaired[:1])
            repaired.append((role if edit == "K" else ("user", "assistant")[spoken % 2], text))
    numbers = {r[1] for r in rows} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(said, said[1:]))
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest()
    return (gaps, *counts, illegal, cost, audit, digest)


def test_cheapest_repairs_match_trying_every_edit(spark):
    rng = random.Random(3)
    texts = ["Yes.", "No!", "cut of", "", " \t", "Why? ", None, "a\n.", "é…"]
    rows = []
    for conv in range(250):
        for turn in range(rng.randint(1, 9)):
            turn = None if rng.random() < 0.05 else turn * rng.choice([1, 1, 1, 2])
            rows.append((conv, turn, rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""]), rng.choice(texts)))
    rows += [(None, 0, "user", "Hi."), (None, 1, "assistant", "Hi!")]
    expected = {c: plain_plan([r for r in rows if r[0] == c]) for c in {r[0] for r in rows}}
    found = queries.repaired_conversations(turns(spark, rows)).collect()
    assert {r.conv_id: tuple(r)[1:] for r in found} == expected
    assert len(found) == len(expected)


def test_long_conversation_and_empty_table(spark):
    rows = [(1, i, "user" if i % 3 else "assistant", f"Turn {i}.") for i in range(20_000)]
    plans = conversation_repair.plan_repairs(turns(spark, rows))
    # Insertions: a user before the first turn, an answer within each pair of user turns and after the last turn.
    assert plans.first().cost == 2 * (1 + 6666 + 1)
    repaired = [r.role for r in conversation_repair.apply_repairs(turns(spark, rows), plans).collect()]
    assert repaired == ["user", "assistant"] * (len(repaired) // 2)
    assert queries.repaired_conversations(turns(spark, [])).collect() == []


def records(spark, rows):
    data = [(c, t, r if r is None or isinstance(r, str) else json.dumps(r), "x") for c, t, r in rows]
    return spark.createDataFrame(data, "conv_id bigint, turn bigint, record string, role string").repartition(3)


def test_layouts_are_told_apart_by_their_fields(spark):
    rows = [
        (1, 0, {"messages": [{"role": "user", "content": "a"}, {"content": None, "role": "assistant"}]}),
        (2, 0, {"conversations": [{"from": "human", "value": "b"}, {"from": "gpt", "value": "c"}]}),
        (3, 0, {"instruction": "d", "input": "e", "output": "f"}),
        (3, 1, {"prompt": "g", "completion": "h"}),
        (4, 0, {"question": "i"}), (5, 0, None), (6, None, "{cut"), (7, 0, {"messages": []}),
    ]
    found = {}
    for r in chat_format.canonical_turns(records(spark, rows)).orderBy("conv_id", "turn", "part").collect():
        found.setdefault(r.conv_id, []).append((r.role, r.text, r.known))
    assert found == {
        1: [("user", "a", True), ("assistant", "", True)], 2: [("user", "b", True), ("assistant", "c", True)],
        3: [("user", "d\n\ne", True), ("assistant", "f", True), ("user", "g", True), ("assistant", "h", True)],
        4: [("", '{"question": "i"}', False)], 5: [("", "", False)], 6: [("", "{cut", False)], 7: [("", '{"messages": []}', False)],
    }


@pytest.mark.parametrize("piece_chars", [1 << 20, 60])
def test_formatted_turns_are_read_back_whatever_their_texts(spark, piece_chars):
    rng = random.Random(8)
    parts = ["\\", "<turn user>", "</turn>", "<", ">", "/turn>", "<\\/turn>", "\n", "a", "가", "😀", "<turn ", "### Assistant:"]
    said = {c: [(rng.choice(["user", "assistant", "a>b\\", "<turn x>"]), "".join(rng.choices(parts, k=rng.randint(0, 9)))) for _ in range(6)] for c in range(80)}
    rows = [(c, i, 0, role, text) for c, held in said.items() for i, (role, text) in enumerate(held)]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, part int, role string, text string").repartition(3)
    found, learned = {}, {}
    for r in chat_format.format_turns(table, piece_chars).orderBy("conv_id", "piece").collect():
        found.setdefault(r.conv_id, []).extend(chat_format.read_turns(r.formatted))
        learned.setdefault(r.conv_id, []).extend(chat_format.unescaped(r.formatted[s.start : s.end]) for s in r.loss)
    assert found == said
    assert learned == {c: [t for role, t in held if role == "assistant"] for c, held in said.items()}


def test_digests_of_formatted_conversations(spark):
    rows = [(1, 0, {"role": "user", "content": "q"}), (1, 1, {"role": "assistant", "content": "</turn>"}), (1, 2, {"role": "assistant", "content": None})]
    (found,) = queries.formatted_conversations(records(spark, rows)).collect()
    assert (found.n_turns, found.loss_chars) == (3, 7)
    assert found.loss_sha256 == hashlib.sha256(b"</turn>").hexdigest()
    assert found.turns_sha256 == hashlib.sha256(b"user\nq\nassistant\n</turn>\nassistant\n\n").hexdigest()
    assert queries.formatted_conversations(records(spark, [])).collect() == []
