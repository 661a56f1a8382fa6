"""Token ids in binary files, packed into rows of one length for training.

Documents are encoded, split where they exceed a row, and packed by best fit decreasing: the
longest piece goes first, each into the row with the least room that still holds it. A segment
tree over the possible amounts of room finds that row. Each file set holds the id matrix, the
cumulative segment lengths of its rows, and a bit mask of the places where positions restart.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from uuid import uuid4

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bondflow.llm.byte_pair import PIECES_REMEMBERED, RUN_OF_SPACES, WORDS, Remembered
from bondflow.llm.files import file_system, qualified
from bondflow.llm.slices import map_texts

#: Tokens packed together; it bounds a task's memory, and the last rows of a block are its only loose ones.
BLOCK_TOKENS = 8_000_000
#: White-space characters in a row from which on they are encoded apart.
LONG_RUN = 100_000


class Room:
    """Rows by the room they have left: a segment tree over 0 to ``length`` free places."""

    def __init__(self, length: int) -> None:
        self.leaves = 1 << length.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(length + 1)]

    def add(self, row: int, free: int) -> None:
        self.rows[free].append(row)
        self._change(free, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (row, room) of a row with the least room of at least ``need``."""
        at, count = need + self.leaves, self.count
        while not count[at]:
            while at & 1:  # a right child: what lies further right hangs on an ancestor
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if count[2 * at] else 2 * at + 1
        free = at - self.leaves
        self._change(free, -1)
        return self.rows[free].pop(), free

    def _change(self, free: int, by: int) -> None:
        at = free + self.leaves
        while at:
            self.count[at] += by
            at >>= 1


def pack(lengths: list[int], length: int) -> list[list[tuple[int, int, int]]]:
    """Rows of (document, first token, tokens) that hold all documents."""
    pieces = [(min(length, n - at), i, at) for i, n in enumerate(lengths) for at in range(0, n, length)]
    room, rows = Room(length), []
    for size, document, at in sorted(pieces, key=lambda p: (-p[0], p[1], p[2])):
        row, free = room.take(size) or (len(rows), length)
        if row == len(rows):
            rows.append([])
        rows[row].append((document, at, size))
        if free > size:
            room.add(row, free - size)
    return rows


@lru_cache(maxsize=2)
def _encoder(path: str) -> tuple[Remembered, type]:
    """Ids by piece between spaces, for a rank file, and the integer type that holds them.

    The library can't split texts with a million or more white-space characters in a row. All but the
    last of such a run form one word, so they are encoded apart.
    """
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    ids = max(ranks.values()) + 1
    kind = np.uint16 if ids <= 1 << 16 else np.uint32
    library = tiktoken.Encoding("ranks", pat_str=WORDS.pattern, mergeable_ranks=ranks, special_tokens={})
    long_run = regex.compile(rf"\s{{{LONG_RUN},}}")

    def encode(piece: str) -> bytes:
        ids, at = [], 0
        for run in long_run.finditer(piece) if len(piece) >= LONG_RUN else ():
            end = run.end() - (run.end() < len(piece))
            ids += library.encode_ordinary(piece[at : run.start()]) + library._encode_single_piece(piece[run.start() : end])
            at = end
        return np.array(ids + library.encode_ordinary(piece[at:]), kind).tobytes()

    return Remembered(encode, 2 * PIECES_REMEMBERED), kind


def encode(text: str | None, known: Remembered) -> bytes:
    """Packed ids of a whole text; special tokens written out in it are ordinary text."""
    if not text:
        return b""
    if RUN_OF_SPACES.search(text):
        return known.encode(text)
    head, *pieces = text.split(" ")
    return b"".join([known.encode(head), *map(known.__getitem__, [" " + p for p in pieces])])


def write_packed(docs: DataFrame, tokenizer_path: str, folder: str, length: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write all documents as packed token ids; returns where each piece of each document went.

    Rows are (doc_id, shard, row, row_start, doc_start, n_tokens): ``n_tokens`` ids from
    ``doc_start`` of the document lie in row ``row`` of ``<shard>.ids.npy`` from ``row_start`` on.
    ``<shard>.lengths.npy`` holds, row after row, 0 and the cumulative segment lengths, and
    ``<shard>.resets.npy`` one bit per place that is set where positions restart at 0, the unused
    end of a row included. Documents without a token have one row with a null shard. Each
    attempt of a task writes shards of its own, and only those in the returned table count.
    Repeated rows are written each time, a null id stays null, and an empty table writes nothing.
    """
    folder = qualified(docs.sparkSession, folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, kind = _encoder(tokenizer_path)
        system, root = file_system(folder)
        system.create_dir(root, recursive=True)

        def save(name: str, values: np.ndarray) -> None:
            with system.open_output_stream(f"{root}/{name}.npy", compression=None) as out:
                np.lib.format.write_array_header_1_0(out, np.lib.format.header_data_from_array_1_0(values))
                out.write(np.ascontiguousarray(values))

        def written(owners: list, tokens: list[np.ndarray]) -> pa.RecordBatch:
            rows = pack([len(t) for t in tokens], length)
            shard, out = uuid4().hex, []
            matrix, resets, lengths = np.zeros((len(rows), length), kind), np.zeros((len(rows), length), bool), []
            for r, pieces in enumerate(rows):
                at = 0
                lengths.append(0)
                for document, start, size in pieces:
                    matrix[r, at : at + size] = tokens[document][start : start + size]
                    resets[r, at] = True
                    out.append((owners[document], shard, r, at, start, size))
                    at += size
                    lengths.append(at)
                if at < length:
                    resets[r, at] = True
            if rows:
                save(f"{shard}.ids", matrix)
                save(f"{shard}.lengths", np.array(lengths, np.int32))
                save(f"{shard}.resets", np.packbits(resets, axis=1))
            out += [(owners[i], None, None, None, 0, 0) for i, t in enumerate(tokens) if not len(t)]
            columns = list(zip(*out))
            types = [pa.int64(), pa.string(), *[pa.int32()] * 2, *[pa.int64()] * 2]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "shard", "row", "row_start", "doc_start", "n_tokens"])

        owners, tokens, held = [], [], 0
        for batch in batches:
            for owner, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                owners.append(owner)
                tokens.append(np.frombuffer(encode(text.as_py(), known), kind))
                held += len(tokens[-1])
                if held >= BLOCK_TOKENS:
                    yield written(owners, tokens)
                    owners, tokens, held = [], [], 0
        if owners:
            yield written(owners, tokens)

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return map_texts(rows, run, "doc_id bigint, shard string, row int, row_start int, doc_start bigint, n_tokens bigint")
