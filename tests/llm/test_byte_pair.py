import os
import random

import numpy as np
from tests.llm.rows import ODD, documents
from tokenizers import Tokenizer

from bondflow.llm.byte_pair import decode_tokens, encode_texts
from bondflow.llm.files import file_system, qualified
from bondflow.llm.token_packing import _encoder, encode, pack, write_packed

FOLDER = os.environ["TOKENIZER_DIR"]
PARTS = ["a", "the", "ing", " ", "  ", "\n", "\t", "1", "'s", "!", "é", "<|endoftext|>", "日本", "😀", "\r\n", "x" * 40, "²", "\x85", "_"]


def texts(count, seed):
    rng = random.Random(seed)
    return [(100 + i, "".join(rng.choices(PARTS, k=rng.randint(0, 30)))) for i in range(count)]


def test_ids_equal_the_tokenizers_library_and_decode_exactly(spark):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    known = Tokenizer.from_file(path)
    rows = texts(600, 1) + ODD
    found = decode_tokens(encode_texts(documents(spark, rows), path), path).collect()
    assert len(found) == len(rows)
    wanted = {i: t or "" for i, t in rows}
    for r in found:
        assert r.token_ids == known.encode(wanted[r.doc_id], add_special_tokens=False).ids
        assert r.decoded == wanted[r.doc_id]
    at_once = encode_texts(documents(spark, rows), path, with_decoded=True)
    assert sorted(map(str, at_once.collect())) == sorted(map(str, found))
    assert encode_texts(documents(spark, []), path).collect() == []


def test_best_fit_decreasing_matches_a_plain_search():
    rng = random.Random(2)
    lengths = [rng.choice([0, 3, 17, 64, 65, 200, rng.randrange(130)]) for _ in range(300)]
    room: list[int] = []
    pieces = [(min(64, n - at), i, at) for i, n in enumerate(lengths) for at in range(0, n, 64)]
    for size, *_ in sorted(pieces, key=lambda p: (-p[0], p[1], p[2])):
        fits = [f for f in room if f >= size]
        free = min(fits) if fits else 64
        if fits:
            room.remove(free)
        room.append(free - size)
    found = pack(lengths, 64)
    assert sorted(64 - sum(n for *_, n in row) for row in found) == sorted(room)
    assert sorted((i, at, n) for row in found for i, at, n in row) == sorted((i, at, n) for n, i, at in pieces)


def test_packed_files_give_back_every_text(spark, tmp_path):
    rows = texts(80, 3) + ODD
    placed = write_packed(documents(spark, rows), os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), f"file://{tmp_path}", length=64).collect()
    known = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    system, root = file_system(f"file://{tmp_path}")
    ids = {}
    for r in sorted((r for r in placed if r.shard), key=lambda r: (str(r.doc_id), r.doc_start, r.shard, r.row, r.row_start)):
        matrix = np.load(f"{root}/{r.shard}.ids.npy")
        resets = np.unpackbits(np.load(f"{root}/{r.shard}.resets.npy"), axis=1)
        lengths = np.load(f"{root}/{r.shard}.lengths.npy")
        assert matrix.shape[1] == 64 and resets[r.row, r.row_start] == 1 and resets[r.row, r.row_start + 1 : r.row_start + r.n_tokens].sum() == 0
        own = np.split(lengths, np.flatnonzero(lengths == 0)[1:])[r.row]
        assert {r.row_start, r.row_start + r.n_tokens} <= set(own.tolist())
        ids.setdefault(r.doc_id, []).extend(matrix[r.row, r.row_start : r.row_start + r.n_tokens].tolist())
    for i, text in rows:
        if i != 5 and text:
            assert known.decode(ids[i], skip_special_tokens=False) == text
    assert {r.doc_id for r in placed if not r.shard} >= {1, 2}
    assert len({r.doc_id for r in placed}) == len({i for i, _ in rows})


def test_very_long_white_space_is_encoded_like_shorter_runs():
    known, kind = _encoder(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
    library = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    for text in ["a" + " " * 150_000 + "b", "\n" * 150_000, " \n" * 80_000 + "x " + "\t" * 120_000]:
        assert np.frombuffer(encode(text, known), kind).tolist() == library.encode(text, add_special_tokens=False).ids
    assert len(encode("a" + " " * 2_000_000 + "b" + "\n" * 2_000_000, known)) > 0


def test_folders_are_resolved_as_spark_resolves_them(spark):
    assert qualified(spark, "/tmp/out") == "file:/tmp/out"
    assert file_system("file:/tmp/out")[1] == file_system("file:///tmp/out")[1] == "/tmp/out"
    system, path = file_system("s3a://bucket/out?region=us-east-1")
    assert (system.type_name, path) == ("s3", "bucket/out")
