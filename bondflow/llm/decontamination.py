"""Finding benchmark questions in documents, also with other numbers, names or units.

Texts are reduced to templates: numbers, names and units become typed placeholders, and case,
punctuation and spacing are dropped. Windows of template tokens are hash-joined with those of
the benchmark. Where the windows of one alignment agree, the values behind the placeholders
must be consistent too: each value of the question stands for one value in the document. What
such alignments find of a question adds up, so that an edited copy is found as well.

Which words a template takes for names depends on capitals and on the place in a sentence. So
windows of the plain lower-cased words are compared too: they find verbatim text whatever its
case and place, and however many of its words are numbers or names.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bondflow.llm.slices import in_slices, map_texts
from bondflow.session import cut_lineage

#: Words that count as a unit when they follow a number.
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams ton tons pound pounds ounce ounces "
    "ml l liter liters litre litres s sec second seconds min minute minutes h hour hours day days week weeks month months "
    "year years percent degree degrees dollar dollars cent cents euro euros mph kmh watt watts volt volts"
).split()
LITERAL, NUMBER, NAME, UNIT = range(4)
PLACEHOLDERS = ("", "<number>", "<name>", "<unit>")
#: Distinct benchmark windows that travel to the tasks as a lookup table at a time.
LOOKUP_LIMIT = 2_000_000
#: Wording that more questions than this share, such as common instructions, tells none of them apart.
MOST_SHARED = 2
BLOCK = 1 << 19

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_WORD = _UPPER | _DIGIT | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_STOP = np.isin(_BYTES, list(b".!?\n:"))
_LOWER = np.where(_UPPER, _BYTES + 32, _BYTES).astype(np.uint8)
_POWERS = np.random.default_rng(11).integers(1, 1 << 63, 64, np.uint64) | np.uint64(1)
_SPREAD = np.random.default_rng(12).integers(1, 1 << 63, 64, np.uint64) | np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


class Template:
    """Template tokens of a run of texts: text number, kind, hash, and where each one's bytes lie."""

    def __init__(self, raws: list[bytes]) -> None:
        self.raw = b"\n".join([b"", *raws, b""])
        buf = np.frombuffer(self.raw, np.uint8)
        word = _WORD[buf]
        digit = _DIGIT[buf]
        inner = np.flatnonzero(((buf == 46) | (buf == 44))[1:-1] & digit[:-2] & digit[2:]) + 1  # 1,000.5 is one number
        word[inner] = True
        edge = np.flatnonzero(word[1:] != word[:-1]) + 1
        start, end = edge[::2], edge[1::2]
        # Lower-case letters, accented Latin capitals included.
        low = _LOWER[buf]
        accented = np.flatnonzero((buf[:-1] == 0xC3) & (buf[1:] >= 0x80) & (buf[1:] <= 0x9E) & (buf[1:] != 0x97)) + 1
        low[accented] += 32
        lengths = end - start
        first = np.cumsum(lengths) - lengths
        place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
        held = (low[word].astype(np.uint64) + np.uint64(1)) * _POWERS[place & 63]
        code = _mix(np.add.reduceat(held, first)) if len(start) else np.zeros(0, np.uint64)
        # A capital inside a sentence starts a name, unless the whole word is in capitals.
        stops = np.concatenate([[0], np.cumsum(_STOP[buf])])
        opens = stops[start] > stops[np.concatenate([[0], end[:-1]])] if len(start) else np.zeros(0, bool)
        capital = _UPPER[buf[start]] & (lengths > 1) & (buf[np.minimum(start + 1, end - 1)] >= 97)
        kind = np.where(digit[start] & digit[end - 1], NUMBER, np.where(capital & ~opens, NAME, LITERAL))
        after_number = np.concatenate([[False], kind[:-1] == NUMBER])
        kind[after_number & np.isin(code, _UNIT_CODES)] = UNIT
        of = np.searchsorted(np.cumsum([1, *(len(r) + 1 for r in raws)]), start, "right") - 1
        # Neighbouring name words are one name.
        go_on = np.concatenate([[False], (kind[1:] == NAME) & (kind[:-1] == NAME) & (of[1:] == of[:-1])]) if len(start) else opens
        keep = np.flatnonzero(~go_on)
        last = np.concatenate([keep[1:], [len(start)]])[: len(keep)] - 1
        self._words = of, np.full(len(start), LITERAL), start, end, code
        self.first_word = keep
        self.of, self.kind, self.start, self.end = of[keep], kind[keep], start[keep], end[last]
        self.code = np.where(self.kind == LITERAL, code[keep], _mix(self.kind.astype(np.uint64)))

    def plain(self) -> Template:
        """The same texts with each lower-cased word as a token, without placeholders."""
        words = copy.copy(self)
        words.of, words.kind, words.start, words.end, words.code = self._words
        words.first_word = np.arange(len(words.code))
        return words

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First token and hash of each window of ``size`` tokens within one text, mostly literal."""
        count = max(0, len(self.code) - size + 1)
        total, literal = np.zeros(count, np.uint64), np.zeros(count, np.int8)
        for j in range(size):
            total += self.code[j : j + count] * _SPREAD[j]
            literal += self.kind[j : j + count] == LITERAL
        good = np.flatnonzero((self.of[:count] == self.of[size - 1 :][:count]) & (2 * literal > size))
        return good, _mix(total[good] + np.uint64(size))

    def read(self, at: int, size: int) -> tuple[str, list[str]]:
        """A window's template as text and the values behind its placeholders."""
        words, values = [], []
        for k in range(at, at + size):
            word = self.raw[self.start[k] : self.end[k]].decode("utf-8", "replace").lower()
            words.append(PLACEHOLDERS[self.kind[k]] or word)
            if self.kind[k] != LITERAL:
                values.append(word)
        return " ".join(words), values


_UNIT_CODES = np.zeros(0, np.uint64)
_UNIT_CODES = Template([u.encode() for u in UNITS]).code


def _blocks(texts: list[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Neighbouring texts in runs of about ``BLOCK`` bytes, with the number of the first one."""
    run, size, first = [], 0, 0
    for i, text in enumerate(texts):
        run.append((text or "").encode("utf-8", "replace"))
        size += len(run[-1])
        if size >= BLOCK or i + 1 == len(texts):
            yield first, run
            run, size, first = [], 0, i + 1


def template_windows(rows: DataFrame, sizes: list[tuple[bool, int]], wanted: np.ndarray | None = None) -> DataFrame:
    """Windows of (id, text) rows: those whose hash is in the sorted ``wanted``, or all.

    ``sizes`` lists the lengths to read, each with whether it is for plain words or for templates.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("doc_at", pa.int32()), ("plain", pa.bool_()), ("code", pa.int64()), ("template", pa.string()), ("doc_slots", pa.list_(pa.string()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            ids = batch.column(0).to_pylist()
            for first, raws in _blocks(batch.column(1).to_pylist()):
                template = Template(raws)
                forms = {False: template, True: template.plain()}
                begins = {plain: np.searchsorted(form.of, np.arange(len(raws))) for plain, form in forms.items()}
                out = []
                for plain, size in sizes:
                    found = forms[plain]
                    at, code = found.windows(size)
                    if wanted is not None:
                        near = np.minimum(np.searchsorted(wanted, code), len(wanted) - 1)
                        hit = wanted[near] == code
                        at, code = at[hit], code[hit]
                    for k, c in zip(at.tolist(), code.view(np.int64).tolist()):
                        text = found.of[k]
                        out.append((ids[first + text], k - begins[plain][text], plain, c, *found.read(k, size)))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*out), schema)], schema=schema)

    return map_texts(rows, run, "doc_id bigint, doc_at int, plain boolean, code bigint, template string, doc_slots array<string>")


def question_windows(items: DataFrame, window: int) -> DataFrame:
    """Windows of (id, text) questions, as templates and as plain words.

    ``word`` is the first word of a window and ``n_words`` the length of the question. A form with fewer
    than ``window`` tokens is one window.
    """
    schema = pa.schema([
        ("item_id", pa.int64()), ("plain", pa.bool_()), ("size", pa.int32()), ("n_words", pa.int32()),
        ("at", pa.int32()), ("word", pa.int32()), ("code", pa.int64()), ("template", pa.string()), ("slots", pa.list_(pa.string())),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            out = []
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                template = Template([text.encode("utf-8", "replace")])
                words = template.plain()
                for plain, form in ((False, template), (True, words)):
                    size = min(window, len(form.code))
                    if size:
                        at, code = form.windows(size)
                        for k, c in zip(at.tolist(), code.view(np.int64).tolist()):
                            out.append((item, plain, size, len(words.code), k, form.first_word[k], c, *form.read(k, size)))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*out), schema)], schema=schema)

    return map_texts(
        items, run, "item_id bigint, plain boolean, size int, n_words int, at int, word int, code bigint, template string, slots array<string>"
    )


def telling_windows(asked: DataFrame) -> DataFrame:
    """The windows that tell a question from others, with ``most``, the number of its windows in the same
    form, ``most_plain``, that of its plain ones, and ``least``, the share of them that must be found.

    Wording that over ``MOST_SHARED`` questions have in common is left out. A question with nothing else keeps
    all its windows, and must be found whole.
    """
    same = ["plain", "code", "template"]
    common = asked.groupBy(*same).agg((F.count_distinct("item_id") > MOST_SHARED).alias("common"))
    marked = asked.join(common, same)
    own = ~F.col("common")
    counts = marked.groupBy("item_id").agg(
        F.count_if("plain").alias("plain_all"), F.count_if(F.col("plain") & own).alias("plain_own"),
        F.count_if(~F.col("plain")).alias("template_all"), F.count_if(~F.col("plain") & own).alias("template_own"),
    )
    alone = F.col("plain_own") + F.col("template_own") == 0
    most_plain, most_template = (F.when(alone, F.col(f"{n}_all")).otherwise(F.col(f"{n}_own")) for n in ("plain", "template"))
    return marked.join(counts, "item_id").where(alone | ~F.col("common")).select(
        "item_id", "size", "n_words", "at", "word", "slots", *same, alone.alias("whole"),
        F.greatest(most_plain, F.lit(1)).alias("most_plain"), F.when(F.col("plain"), most_plain).otherwise(most_template).alias("most"),
    )


def _distinct(lists: Column | str) -> Column:
    """Number of distinct elements in all lists of a group."""
    return F.size(F.array_distinct(F.flatten(F.collect_set(lists))))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 8, least_share: float = 0.25, least_run: int = 6
) -> DataFrame:
    """Documents that hold a benchmark question, verbatim or with other values.

    Returns one row per document and question found: (doc_id, item_id, n_words, n_windows,
    share, verbatim). ``share`` is the part of the question's windows that the document holds; it must
    reach ``least_share``, or ``least_run`` neighbouring windows must be there in one piece, which
    finds an excerpt of a question of any length. ``verbatim`` tells whether all that was found
    has the question's own numbers, names and units. A question shorter than ``window`` words is
    searched as a whole. A very short one is found in many documents that mean something else, so ``n_words``,
    the question's length, lets callers filter. Wording that many questions share, such as common
    instructions, counts for none of them; a question of such wording alone must be there whole. Null ids
    and texts are left out. Windows with more placeholders than words are compared only as plain
    words, and a copy with other values is measured by the windows that are left. Repeated rows
    count once.
    """
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("bigint").alias("id"), "text").distinct()
    asked = cut_lineage(telling_windows(question_windows(items, window)))
    sizes = sorted((r.plain, r["size"]) for r in asked.select("plain", "size").distinct().collect())  # at most `window` values for each form
    rows = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("bigint").alias("id"), "text")
    parts = max(1, -(-asked.select("code").distinct().count() // LOOKUP_LIMIT))
    matches = None
    for part in range(parts):
        own = asked.where(F.pmod("code", F.lit(parts)) == part)
        wanted = np.sort(np.array([r.code for r in own.select("code").distinct().collect()], np.int64).view(np.uint64))
        found = template_windows(rows if len(wanted) else rows.limit(0), sizes, wanted).join(F.broadcast(own), ["plain", "code", "template"])
        matches = found if matches is None else matches.unionByName(found)
    # An alignment is a question laid over a document at one place, so it has no more windows than the question.
    aligned = (
        matches.groupBy("doc_id", "item_id", "plain", (F.col("doc_at") - F.col("at")).alias("shift"))
        .agg(
            F.array_sort(F.collect_set("at")).alias("found"),
            F.collect_set("word").alias("words"),
            F.max("most").alias("most"),
            F.max(F.struct("n_words", "whole")).alias("question"),
            F.max("most_plain").alias("most_plain"),
            F.array_distinct(F.flatten(F.collect_set(F.arrays_zip(F.col("slots").alias("asked"), F.col("doc_slots").alias("held"))))).alias("pairs"),
        )
        .where(F.size("pairs") == F.size(F.array_distinct("pairs.asked")))
    )
    in_one_piece = F.size(F.filter("found", lambda at, i: F.get("found", i + (least_run - 1)) == at + (least_run - 1))) > 0
    found = aligned.groupBy("doc_id", "item_id").agg(
        F.max("question").alias("question"),
        _distinct("words").alias("n_found"),
        _distinct(F.when(F.col("plain"), F.col("words"))).alias("n_plain"),
        _distinct(F.when(~F.col("plain"), F.col("found"))).alias("n_template"),
        F.max("most_plain").alias("most_plain"),
        F.max(F.when(~F.col("plain"), F.col("most"))).alias("most_template"),
        F.bool_or(in_one_piece).alias("excerpt"),
    )
    # A name of several words is one token of a template, so a copy with other names is whole only by its templates.
    best = F.greatest(
        F.struct(F.least(F.lit(1.0), F.col("n_found") / F.col("most_plain")).alias("share"), F.col("n_found").alias("n_windows")),
        F.struct(F.coalesce(F.col("n_template") / F.col("most_template"), F.lit(0.0)).alias("share"), F.col("n_template").alias("n_windows")),
    )
    return (
        found.withColumn("best", best)
        .where(F.when(F.col("question.whole"), F.col("best.share") == 1).otherwise(F.col("excerpt") | (F.col("best.share") >= least_share)))
        .select("doc_id", "item_id", "question.n_words", "best.n_windows", "best.share", (F.col("n_plain") == F.col("n_found")).alias("verbatim"))
    )
