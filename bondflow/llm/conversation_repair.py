"""Repairing the turn structure of conversations at the least cost, by an auction for shortest paths.

A repaired conversation may open with a system turn and then alternates user and assistant turns, ending
with an assistant's. Each turn can be kept, deleted or given another role, and empty turns can be
inserted. All ways to do that form a lattice: a node is a place between two turns together with the role
before it, an arc is an edit with a whole-number cost.

Every node has a price, which never exceeds its least cost to the end. The auction grows a path from a
node: at the path's last node it raises the price to the best offer of the arcs and steps back, or follows
the arc that the price equals. When the path arrives at a node whose price is final, the prices along it
are final, too. Nodes are served from the last place to the first, so that final prices are always near.
An arc is tight if it accounts for the whole difference of its nodes' prices; the tight arcs are exactly
those of the cheapest repairs, and following the alphabetically first one gives a unique repair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bondflow.llm.conversations import in_batches, in_order, row_values, turn_order
from bondflow.llm.slices import map_texts

#: What a role's turn can follow and what it leads to: nothing yet, a system, a user, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT_SPEAKER = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
DELETE, INSERT, KEEP, REROLE = "DIKR"
#: What is left to pay after the last turn: the insertions that complete a conversation.
END = (0, 4, 2, 0)
SPACES = " \t\n\x0b\x0c\r"
PLAN = "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"


def edits(kind: str, node: int) -> list[tuple[str, int, int]]:
    """The arcs of a node before a turn: (edit, cost, role that comes before the next place).

    ``kind`` is the first letter of the turn's role and its fault: ``x`` must be deleted, ``t``
    costs 1 more if it stays, ``-`` has none.
    """
    letter, fault = kind[:-1], kind[-1]
    speaker = NEXT_SPEAKER[node]
    arcs = [(DELETE, 3, node), (INSERT, 2, speaker)]
    if fault != "x":
        extra = int(fault == "t")
        if letter == "s" and node == START:
            arcs.append((KEEP, extra, SYSTEM))
        elif letter == ROLES[speaker][0]:
            arcs.append((KEEP, extra, speaker))
        arcs.append((REROLE, 2 + extra, speaker))
    return arcs


@lru_cache(1 << 14)
def final_prices(kind: str, beyond: tuple[int, ...]) -> tuple[int, ...]:
    """Prices of the four nodes before a turn, given those after it, whose least is 0."""
    prices, final = [0] * 4, set()

    def offer(arc: tuple[str, int, int]) -> int:
        edit, cost, to = arc
        return cost + (prices if edit == INSERT else beyond)[to]

    for origin in range(4):
        path = [origin]
        while path[-1] not in final:
            node = path[-1]
            best = min(edits(kind, node), key=offer)
            if prices[node] < offer(best):
                prices[node] = offer(best)
                if len(path) > 1:
                    path.pop()
            elif best[0] == INSERT:
                path.append(best[2])
            else:
                break
        final.update(path)
    return tuple(prices)


def cheapest_repair(kinds: list[str]) -> tuple[int, str]:
    """Least cost and edits of a conversation whose turns are of these kinds (see ``edits``); of
    equally cheap repairs the one whose edits come first as text."""
    prices, total = [END], 0
    for kind in reversed(kinds):
        found = final_prices(kind, prices[-1])
        # Only differences matter, so that the same few places recur however long the conversation.
        total += min(found)
        prices.append(tuple(p - min(found) for p in found))
    cost, node, audit = total + prices[-1][START], START, []
    for kind in kinds:
        here, beyond = final_prices(kind, prices[-2]), prices[-2]
        edit = INSERT
        while edit == INSERT:
            tight = [a for a in edits(kind, node) if here[node] == a[1] + (here if a[0] == INSERT else beyond)[a[2]]]
            edit, _, node = min(tight)
            audit.append(edit)
        prices.pop()
    return cost, "".join(audit) + INSERT * (END[node] // 2)


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation in ``turns`` (conv_id, turn, role, text).

    Returns one row per conversation: ``gaps``, the numbers missing between its first and last turn;
    turns that are ``blank``, ``duplicate`` (same role and text as an earlier one) or ``truncated``
    (not ending in ``.``, ``!`` or ``?``), each counted by its first fault; ``illegal``, neighbours
    whose roles don't follow each other; ``cost`` and ``audit``, one letter per edit: D delete, I insert,
    K keep, R give another role.

    Turns are ordered by ``turn``, nulls first, then role and text. A null text is blank, a null or
    empty role is no valid one. Null ids form one conversation. Other columns are ignored, and an
    empty table gives an empty result. A task holds some bytes for each turn of a conversation, never its texts.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.rtrim(text, F.lit(SPACES)).alias("said"))
    fault = F.when(F.col("said") == "", "x").when(F.substring("said", -1, 1).isin(".", "!", "?"), "-").otherwise("t")
    narrow = rows.select(
        F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), *turn_order(), F.substring("role", 1, 1).alias("letter"), fault.alias("fault")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, pa.string() if n == "audit" else pa.int64()) for n in (c.split()[0] for c in PLAN.split(", "))])
        return in_batches((_plan(conv_id, list_of) for conv_id, list_of in groupby(row_values(batches), key=lambda r: r[0])), schema)

    return in_order(narrow, ["turn", "by_role", "by_start", "by_digest"]).drop("by_start").mapInArrow(run, PLAN)


def _plan(conv_id: int | None, rows: Iterator[tuple]) -> tuple:
    seen, kinds, faults = set(), [], {"x": 0, "d": 0, "t": 0, "-": 0}
    first = last = before = None
    numbers = illegal = 0
    for _, turn, role, digest, letter, fault in rows:
        if turn is not None:
            first = turn if first is None else first
            numbers += turn != last
            last = turn
        if before is not None:
            illegal += before + letter not in ("su", "ua", "au")
        before = letter
        if fault != "x" and (role, digest) in seen:
            fault = "d"
        seen.add((role, digest))
        faults[fault] += 1
        kinds.append(letter + ("x" if fault == "d" else fault))
    cost, audit = cheapest_repair(kinds)
    gaps = 0 if first is None else last - first + 1 - numbers
    return conv_id, gaps, faults["x"], faults["d"], faults["t"], illegal, cost, audit


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns: (conv_id, place int from 0, edit, turn, role, text), all of a conversation
    together and in order within a partition.

    ``plans`` comes from ``plan_repairs`` on the same turns. Inserted turns have an empty text and no
    ``turn``; deleted ones are left out. Each plan travels ahead of its conversation's texts, which
    pass through one by one.
    """
    texts = turns.select(
        F.col("conv_id").cast("bigint"), F.lit(1).alias("kind"), F.col("turn").cast("bigint"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    rows = plans.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("bigint").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"))
    ordered = in_order(rows.unionByName(texts), ["kind", "turn", "by_role", "by_start", "by_digest"], turn_order())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("conv_id", pa.int64()), ("place", pa.int32()), ("edit", pa.string()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())
        ])
        return in_batches((row for _, rows in groupby(row_values(batches), key=lambda r: r[0]) for row in _apply(rows)), schema)

    return map_texts(
        ordered.select("conv_id", "turn", "role", "text"), run, "conv_id bigint, place int, edit string, turn bigint, role string, text string"
    )


def _apply(rows: Iterator[tuple]) -> Iterator[tuple]:
    conv_id, _, _, audit = next(rows)
    node, place = START, 0
    for edit in audit:
        turn, role, text = (None, "", "") if edit == INSERT else next(rows)[1:]
        if edit == DELETE:
            continue
        if edit == KEEP and node == START and role.startswith("s"):
            node = SYSTEM
        else:
            node = NEXT_SPEAKER[node]
            role = role if edit == KEEP else ROLES[node]
        yield conv_id, place, edit, turn, role, text
        place += 1
