"""Byte-pair encoding of whole texts to token ids, and decoding back to text.

A word's bytes form a doubly linked list of symbols. A priority queue holds the merge rank of
each neighbouring pair; the best pair is merged in place, its new neighbours are queued, and
entries whose pair has changed since are skipped. Decoding concatenates vocabulary strings.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bondflow.llm.slices import in_slices, map_texts

#: How byte-level tokenizers split text into words before merging.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Where a space follows other white space, words can't be told apart by spaces alone.
RUN_OF_SPACES = re.compile(r"\s ")
#: Distinct words, and pieces between spaces, whose ids a task remembers; others are encoded each time.
WORDS_REMEMBERED, PIECES_REMEMBERED = 500_000, 150_000


def byte_symbols() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it is
    printable Latin-1, else the next free one from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return [chr(b if b in shown else next(free)) for b in range(256)]


class Remembered(dict):
    """Ids by text, as packed integers; unknown texts are encoded on first use, and up to ``most`` are kept."""

    def __init__(self, encode: Callable[[str], bytes], most: int) -> None:
        self.encode, self.most = encode, most

    def __missing__(self, text: str) -> bytes:
        ids = self.encode(text)
        if len(self) < self.most:
            self[text] = ids
        return ids


class BytePairCodec:
    """A byte-level vocabulary with its merges, read from a ``tokenizers`` JSON file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            stored = json.load(f)
        vocabulary = stored["model"]["vocab"]
        special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        symbols = byte_symbols()
        self.first = [vocabulary[s] for s in symbols]
        self.size = max([*vocabulary.values(), *special.values()]) + 1
        self.ranks, self.merged = {}, []
        for pair in stored["model"]["merges"]:
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks.setdefault(vocabulary[left] * self.size + vocabulary[right], len(self.merged))
            self.merged.append(vocabulary[left + right])
        back = {s: b for b, s in enumerate(symbols)}
        strings = [b""] * self.size
        for token, k in vocabulary.items():
            strings[k] = bytes(back[c] for c in token) if all(c in back for c in token) else token.encode()
        for token, k in special.items():
            strings[k] = token.encode()
        self.strings = pa.array(strings, pa.large_binary())
        self.special = special
        self.split_special = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.words = Remembered(self._encode_word, WORDS_REMEMBERED)
        self.after_space = Remembered(lambda piece: self._encode_piece(" " + piece), PIECES_REMEMBERED)

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply all merges to a word's symbols, the lowest rank first and the leftmost of equals."""
        n, ranks, size = len(symbols), self.ranks, self.size
        pair = [ranks.get(a * size + b, -1) for a, b in zip(symbols, symbols[1:])] + [-1]
        queue = [r * n + i for i, r in enumerate(pair) if r >= 0]
        heapify(queue)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while queue:
            rank, i = divmod(heappop(queue), n)
            if pair[i] != rank:
                continue
            gone = after[i]
            k = after[i] = after[gone]
            symbols[i], symbols[gone], pair[gone] = self.merged[rank], -1, -1
            pair[i] = -1
            if k < n:
                before[k] = i
                pair[i] = rank = ranks.get(symbols[i] * size + symbols[k], -1)
                if rank >= 0:
                    heappush(queue, rank * n + i)
            h = before[i]
            if h >= 0:
                pair[h] = rank = ranks.get(symbols[h] * size + symbols[i], -1)
                if rank >= 0:
                    heappush(queue, rank * n + h)
        return [s for s in symbols if s >= 0]

    def _encode_word(self, word: str) -> bytes:
        first = self.first
        return array("i", self.merge([first[b] for b in word.encode()])).tobytes()

    def _encode_piece(self, piece: str) -> bytes:
        return b"".join(map(self.words.__getitem__, WORDS.findall(piece)))

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as packed 32-bit integers; special tokens written out in it get their own ids."""
        parts = self.split_special.split(text) if self.split_special else [text]
        found = []
        for part in parts:
            if part in self.special:
                found.append(array("i", [self.special[part]]).tobytes())
            elif RUN_OF_SPACES.search(part):
                found.append(self._encode_piece(part))
            elif part:
                head, *words = part.split(" ")
                found.append(self._encode_piece(head))
                found += map(self.after_space.__getitem__, words)
        return b"".join(found)

    def decode(self, ids: pa.ListArray | pa.LargeListArray) -> pa.Array:
        """Texts of lists of ids; bytes that aren't UTF-8 become replacement characters."""
        offsets = ids.offsets.to_numpy().astype(np.int64)
        flat = self.strings.take(ids.values[offsets[0] : offsets[-1]])
        offsets = pa.array(offsets - offsets[0])
        joined = pc.binary_join(pa.LargeListArray.from_arrays(offsets, flat), pa.scalar(b"", pa.large_binary()))
        try:
            return joined.cast(pa.large_string())
        except pa.ArrowInvalid:
            return pa.array([b.as_py().decode("utf-8", "replace") for b in joined], pa.large_string())


@lru_cache(maxsize=2)
def codec(path: str) -> BytePairCodec:
    """The codec of a vocabulary file, read once per process."""
    return BytePairCodec(path)


def encode_texts(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", with_decoded: bool = False
) -> DataFrame:
    """(doc_id, token_ids array<int>) of every row; null and empty texts have no tokens.

    ``with_decoded`` adds the text that the ids decode to, as ``decode_tokens`` does, without sending
    the ids to a second Python worker.

    ``tokenizer_path`` names a byte-level BPE file in the JSON form of the ``tokenizers`` library,
    at the same place on every machine. Repeated rows come back repeated.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(tokenizer_path)
        for batch in in_slices(batches):
            packed = [own.encode(t) if t else b"" for t in batch.column(1).to_pylist()]
            offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in packed])]).astype(np.int32)
            flat = np.frombuffer(b"".join(packed), np.int32)
            found = {"doc_id": batch.column(0), "token_ids": pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))}
            if with_decoded:
                found["decoded"] = own.decode(found["token_ids"]).cast(pa.string())
            yield pa.RecordBatch.from_pydict(found)

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kinds = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, token_ids array<int>"
    return map_texts(rows, run, kinds + ", decoded string" * with_decoded)


def decode_tokens(tokens: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add each row's decoded text as column ``decoded`` to (doc_id, token_ids) rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(tokenizer_path)
        for batch in in_slices(batches):
            texts = own.decode(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts.cast(pa.string())], ["doc_id", "token_ids", "decoded"])

    rows = tokens.select("doc_id", "token_ids")
    return map_texts(rows, run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, token_ids array<int>, decoded string")
