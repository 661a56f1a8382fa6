"""Chat records of many layouts to one training format, with a mask of what the model learns to say.

Data sets store the same conversation as messages, as prompt and completion, as an instruction with its
output, and so on. A record's layout shows in its field paths, such as ``messages[].content``; their
hash is its fingerprint, which selects a declarative mapping to turns. A new layout needs an entry in
``LAYOUTS``, no code.

Turns are written as ``<turn role>text</turn>``. A backslash inside texts escapes itself and the two
control strings, so no text can open or close a turn, and everything can be read back.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bondflow.llm.conversations import in_batches, in_order, row_values
from bondflow.llm.slices import map_texts

#: The role whose texts the model learns.
LEARNED = "assistant"
#: Length at which a formatted conversation continues in a new row.
PIECE_CHARS = 1 << 20
PIECES = "conv_id bigint, piece int, formatted string, loss array<struct<start:int,end:int>>"


@dataclass(frozen=True)
class Layout:
    """How records with these field paths map to turns.

    ``turns`` pairs a role with the fields of its text, which are joined by blank lines. A role that
    starts with ``$`` names the field that holds it, renamed by ``roles``. With ``each``, the fields are
    those of every element of that list.
    """

    paths: tuple[str, ...]
    turns: tuple[tuple[str, tuple[str, ...]], ...]
    each: str = ""
    roles: tuple[tuple[str, str], ...] = ()


SHARED_ROLES = (("human", "user"), ("gpt", "assistant"))
LAYOUTS = (
    Layout(("messages[].role", "messages[].content"), (("$role", ("content",)),), "messages"),
    Layout(("conversations[].from", "conversations[].value"), (("$from", ("value",)),), "conversations", SHARED_ROLES),
    Layout(("role", "content"), (("$role", ("content",)),)),
    Layout(("prompt",), (("user", ("prompt",)),)),
    Layout(("completion",), (("assistant", ("completion",)),)),
    Layout(("prompt", "completion"), (("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout(("instruction", "output"), (("user", ("instruction",)), ("assistant", ("output",)))),
    Layout(("instruction", "input", "output"), (("user", ("instruction", "input")), ("assistant", ("output",)))),
    Layout(("system", "instruction", "output"), (("system", ("system",)), ("user", ("instruction",)), ("assistant", ("output",)))),
)


def field_paths(value: object, at: str = "") -> set[str]:
    """Paths of all values nested in a JSON value; list elements share one."""
    if isinstance(value, dict):
        return {p for name, held in value.items() for p in field_paths(held, f"{at}.{name}" if at else name)}
    if isinstance(value, list) and value:
        return {p for held in value for p in field_paths(held, f"{at}[]")}
    return {at}


def fingerprint(paths: Sequence[str] | set[str]) -> int:
    return xxhash.xxh64_intdigest("\n".join(sorted(paths)))


def record_turns(record: str | None, layouts: dict[int, Layout]) -> list[tuple[str, str]] | None:
    """(role, text) of each turn in a JSON record; none if it has no known layout."""
    try:
        value = json.loads(record or "null")
    except ValueError:
        return None
    layout = layouts.get(fingerprint(field_paths(value)))
    if layout is None:
        return None
    roles = dict(layout.roles)

    def text(of: object) -> str:
        return of if isinstance(of, str) else "" if of is None else json.dumps(of, ensure_ascii=False)

    turns = []
    for part in value[layout.each] if layout.each else [value]:
        for role, fields in layout.turns:
            named = text(part[role[1:]]) if role.startswith("$") else role
            turns.append((roles.get(named, named), "\n\n".join(filter(None, (text(part.get(f)) for f in fields)))))
    return turns


def canonical_turns(records: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """The turns of all records: (conv_id, turn, part, role, text, known).

    ``records`` has conv_id, ``turn`` (a number that orders the records of a conversation) and ``record``
    (JSON text). ``part`` counts the turns within a record. Null roles and texts come out empty. A record of
    unknown layout, also a null or unreadable one, becomes one turn with an empty role and the record as
    its text, and ``known`` is false, so that callers can find it. Repeated records stay repeated.
    """
    by_fingerprint = {fingerprint(layout.paths): layout for layout in layouts}

    def turns(row: tuple) -> Iterator[tuple]:
        conv_id, turn, record = row
        found = record_turns(record, by_fingerprint)
        for part, (role, text) in enumerate([("", record or "")] if found is None else found):
            yield conv_id, turn, part, role, text, found is not None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("conv_id", pa.int64()), ("turn", pa.int64()), ("part", pa.int32()), ("role", pa.string()), ("text", pa.string()), ("known", pa.bool_())
        ])
        return in_batches((t for row in row_values(batches) for t in turns(row)), schema)

    rows = records.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), F.col("record").cast("string"))
    return map_texts(rows, run, "conv_id bigint, turn bigint, part int, role string, text string, known boolean")


def escaped(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<turn ", "<\\turn ").replace("</turn>", "<\\/turn>")


def unescaped(text: str) -> str:
    return re.sub(r"(?s)\\(.)", r"\1", text) if "\\" in text else text


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """(role, text) of each turn in a formatted text."""
    header = re.compile(r"(?s)<turn ((?:[^\\>]|\\.)*)>")
    at = 0
    while at < len(formatted):
        start = header.match(formatted, at)
        end = formatted.index("</turn>", start.end())
        yield unescaped(start[1]), unescaped(formatted[start.end() : end])
        at = end + len("</turn>")


def format_turns(turns: DataFrame, piece_chars: int = PIECE_CHARS) -> DataFrame:
    """Formatted conversations: (conv_id, piece, formatted, loss), one row each.

    ``turns`` has conv_id, turn, part, role and text, as ``canonical_turns`` gives them; they are ordered
    by these columns, nulls first. ``loss`` lists the character ranges of assistant texts in
    ``formatted``, empty ones included. Only a conversation of over ``piece_chars`` characters continues in
    further rows, numbered by ``piece`` and always split between turns, so that a task never holds it whole.
    All rows of a conversation lie together and in order within a partition. An empty table gives an empty result.
    """
    rows = turns.select("conv_id", "turn", "part", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = in_order(rows, ["turn", "part", "role", "text"]).select("conv_id", "role", "text")

    def pieces(conv_id: int | None, rows: Iterator[tuple]) -> Iterator[tuple]:
        piece, held, length, loss = 0, [], 0, []
        for _, role, text in rows:
            opening = f"<turn {escaped(role).replace('>', chr(92) + '>')}>"
            body = escaped(text)
            if held and length + len(opening) + len(body) > piece_chars:
                yield conv_id, piece, "".join(held), loss
                piece, held, length, loss = piece + 1, [], 0, []
            start = length + len(opening)
            if role == LEARNED:
                loss.append({"start": start, "end": start + len(body)})
            held += [opening, body, "</turn>"]
            length = start + len(body) + len("</turn>")
        yield conv_id, piece, "".join(held), loss

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        schema = pa.schema([("conv_id", pa.int64()), ("piece", pa.int32()), ("formatted", pa.string()), ("loss", pa.list_(span))])
        return in_batches((p for conv_id, rows in groupby(row_values(batches), key=lambda r: r[0]) for p in pieces(conv_id, rows)), schema, most=100)

    return map_texts(ordered, run, PIECES)
