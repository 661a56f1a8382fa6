"""SimHash near-duplicate groups through a byte-position index.

A document's fingerprint has 64 bits, each the majority vote of its word shingles' hashes.
Two fingerprints that differ in at most ``max_bits`` bits differ in at most ``max_bits`` of
their eight bytes, so they share at least ``8 - max_bits`` bytes at equal positions. The
inverted index lists fingerprints under four positional bytes at a time, for a few choices of
four such that every close pair meets in one of them. Each list then tallies the shared positional
bytes of its pairs, drops pairs below the guaranteed minimum and verifies the bit distance.

Texts made from one template can crowd a list. A list above ``most_listed`` fingerprints is
split by further bytes, up to the guaranteed minimum of shared ones; what is left in one place
then differs in ``max_bits`` bytes only, so it has at most ``256 ** max_bits`` members however large the
corpus is, and no pair is lost. From each list only links that connect something new are kept,
fewer than it has members, so a large group of near copies never turns into all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bondflow.llm.components import connected_components
from bondflow.llm.files import saved
from bondflow.llm.slices import in_slices, map_texts

SEED = 42
#: Positional bytes under which the index lists a fingerprint.
LISTED_BYTES = 4
#: Fingerprints in one list above which it is split by further bytes.
MOST_LISTED = 4096


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of a text's word shingles; 0 for a text without words.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased; a text with
    fewer words than a shingle counts as one shingle. A bit is set if it is set in over half of
    the shingles' hashes, repeated shingles included.
    """
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        hashes = [xxhash.xxh64_intdigest(joined, SEED)]
    else:
        spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
        starts = [0, *(spaces + 1).tolist()]
        ends = [*spaces.tolist(), len(joined)]
        digest = xxhash.xxh64_intdigest
        hashes = [digest(joined[a:b], SEED) for a, b in zip(starts, ends[shingle_words - 1 :])]
    counts = np.zeros(64, np.int64)
    all_bytes = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
    for i in range(0, len(all_bytes), 255):  # so that a byte can hold each count
        counts += np.unpackbits(all_bytes[i : i + 255], axis=1, bitorder="little").sum(axis=0, dtype=np.uint8)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint) of every document; the fingerprint is the 64 bits read as a signed bigint."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return map_texts(rows, run, "doc_id bigint, fingerprint bigint")


def spanning_links(members: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links between the fingerprints of one index list that suffice to connect all linked pairs."""
    links, rest = [], members
    while len(rest):
        group, rest = rest[:1], rest[1:]
        while len(group) and len(rest):
            seed, group = group[0], group[1:]
            apart = rest ^ seed
            shared = (apart.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
            near = (shared >= 8 - max_bits) & (np.bitwise_count(apart) <= max_bits)
            links += [(int(seed), int(x)) for x in rest[near]]
            group, rest = np.concatenate([group, rest[near]]), rest[~near]
    return links


def byte_choices(max_bits: int) -> list[tuple[int, ...]]:
    """Choices of ``LISTED_BYTES`` byte positions, one of which any ``max_bits`` changed bytes leave alone."""
    open_places = list(combinations(range(8), 8 - LISTED_BYTES))
    missing, chosen = set(combinations(range(8), max_bits)), []
    while missing:
        best = max(open_places, key=lambda places: len(missing.intersection(combinations(places, max_bits))))
        missing.difference_update(combinations(best, max_bits))
        chosen.append(tuple(k for k in range(8) if k not in best))
    return chosen


def _listed(prints: DataFrame, choices: list[tuple[int, ...]]) -> DataFrame:
    """(places, shared, fingerprint): each fingerprint under its bytes at each choice of positions."""
    masks = [int.from_bytes(bytes(0xFF * (k in places) for k in range(8)), "little", signed=True) for places in choices]
    shared = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m).cast("bigint")) for m in masks])
    return prints.select(F.posexplode(shared).alias("places", "shared"), "fingerprint")


def fingerprint_links(prints: DataFrame, max_bits: int = 2, most_listed: int = MOST_LISTED) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints in ``prints`` within ``max_bits`` bits.

    Any two fingerprints within that distance are connected by the links returned, directly or
    through others; fingerprints further apart are never linked directly. ``most_listed`` only
    sets how the work is divided.
    """
    entries = _listed(prints, byte_choices(max_bits))
    sizes = entries.groupBy("places", "shared").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    sizes = saved(sizes.select("places", "shared", (F.col("n") > most_listed).alias("crowded")), "index-lists")
    met = saved(entries.join(sizes, ["places", "shared"]), "index-entries")
    crowded = met.where("crowded").select("fingerprint").distinct()
    # Fingerprints that share a crowded list and are close meet again under all bytes they must share.
    finer = _listed(crowded, list(combinations(range(8), 8 - max_bits)))
    lists = (
        met.where("NOT crowded").select(F.lit(False).alias("split"), "places", "shared", "fingerprint")
        .unionByName(finer.withColumn("split", F.lit(True)))
        .groupBy("split", "places", "shared")
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
        .select("members")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [
                link
                for members in batch.column(0)
                for link in spanning_links(np.sort(members.values.to_numpy(zero_copy_only=False)), max_bits)
            ]
            a, b = zip(*links) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return lists.mapInArrow(run, "a bigint, b bigint").distinct()


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each document's fingerprint and near-duplicate group.

    Returns (doc_id bigint, fingerprint string of 16 lower-case hex digits, component_id bigint),
    one row per input row. ``component_id`` is the smallest id that links of at most ``max_bits``
    differing bits reach, the document's own included. Null, empty and blank texts share the
    fingerprint zero. A null id stays null and names no group: a group whose ids are all null has
    a null ``component_id``. Repeated rows come back repeated. An empty table gives an empty result.
    """
    if not 1 <= max_bits <= 3:
        raise ValueError("max_bits must be 1, 2 or 3: close fingerprints then share more bytes than the index lists")
    prints = saved(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    nodes = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "fingerprints")
    parts = connected_components(fingerprint_links(nodes.select("fingerprint"), max_bits))
    placed = nodes.join(parts.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "node", F.coalesce("component", "fingerprint").alias("component")
    )
    # Components are named by a fingerprint so far; name them by their smallest document.
    names = placed.groupBy("component").agg(F.min("node").alias("component_id"))
    groups = placed.join(names, "component").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
