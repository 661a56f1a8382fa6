"""Finding personal data with format rules and a semi-Markov conditional random field.

Four kinds follow strict formats: e-mail addresses, IP addresses, card numbers and phone
numbers. What those rules find always stays. Around digits and ``@`` signs a semi-Markov model
then reads the text as a sequence of segments: it scores every candidate segment as a whole,
from the shape of its characters and of its surroundings, and chooses boundaries and types
together by dynamic programming over segments of bounded length. It is trained on passages of
the corpus whose rule matches and quoted keys serve as labels, and adds what the rules miss.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bondflow.llm.slices import in_slices, map_texts

KINDS = ("email", "ip", "card", "phone", "secret")
#: Longest candidate segment, in tokens; a token is a run of letters and digits or one other character.
LONGEST = 18

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_EMAIL_FRONT = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A number that fails from its first digit fails from its later ones too, so only first digits are tried.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_QUOTED_KEY = re.compile(r"""(?<=["'])[A-Za-z0-9_-]{24,}(?=["'])""")
_TRIGGER = re.compile(r"[0-9@]+")
_TOKEN = re.compile(r"[^\W_]+|.", re.DOTALL)

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of a card number."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        total += int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10))
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of the address pattern, found from the ``@`` signs outwards."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _EMAIL_FRONT:
            start -= 1
        if start < at and (found := _EMAIL.match(text, start)):
            yield found.span()
            done = found.end()
        at = text.find("@", max(at + 1, done))


def format_matches(text: str) -> list[Span]:
    """Addresses and numbers in their strict formats: (kind, start, end) by kind, then start."""
    spans = [("email", a, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return spans


def regions(text: str, around: int = 2) -> Iterator[tuple[int, int]]:
    """Stretches of text around digits and ``@`` signs, with up to ``around`` words on each side."""
    start = end = -1
    for m in _TRIGGER.finditer(text):
        if m.end() <= end:
            continue
        low, high = m.span()
        for _ in range(around + 1):
            low = max(text.rfind(" ", max(0, low - 60), low), text.rfind("\n", max(0, low - 60), low), 0)
        for _ in range(around + 1):
            stop = text.find(" ", high + 1, high + 60)
            high = min(len(text), high + 60) if stop < 0 else stop
        if low <= end:
            end = max(end, high)
        else:
            if end >= 0:
                yield start, end
            start, end = low, high
    if end >= 0:
        yield start, end


def _shape(token: str) -> str:
    if token.isdigit():
        return f"9{min(len(token), 20)}"
    if token.isalpha():
        return "a"
    return ("x" if len(token) < 24 else "K") if token.isalnum() else token


class SpanModel:
    """Weights of whole-span features for each kind, with training and decoding."""

    def __init__(self) -> None:
        self.weights: dict[tuple[str, str], float] = {}
        self._scores: dict[tuple, list[float]] = {}

    @staticmethod
    def features(key: tuple) -> list[str]:
        """Features of a candidate segment from its key: shapes, neighbours and check digit."""
        shapes, left, right, valid = key
        inside = "".join(shapes)
        digits = sum(int(s[1:]) for s in shapes if s[0] == "9" and len(s) > 1)
        return [
            "any", f"digits {min(digits // 2, 12)}", f"tokens {len(shapes)}", f"first {shapes[0][0]}", f"last {shapes[-1][0]}",
            f"at {inside.count('@')}", f"dots {min(inside.count('.'), 4)}", f"spaces {min(inside.count(' '), 4)}",
            f"plus {'+' in shapes[1:]}", f"long {'K' in shapes}", f"marks {sum(not s[0].isalnum() for s in shapes) // 2}",
            f"left {left}", f"right {right}", f"valid {valid}", f"words {min(inside.count('a') + inside.count('x'), 4)}",
        ]

    def scores(self, key: tuple) -> list[float]:
        found = self._scores.get(key)
        if found is None:
            own = self.features(key)
            found = [sum(self.weights.get((kind, f), 0.0) for f in own) for kind in KINDS]
            if len(self._scores) < 200_000:
                self._scores[key] = found
        return found

    @staticmethod
    def candidates(text: str) -> tuple[list[int], list[tuple[int, int, tuple]]]:
        """Token offsets of a region and its candidate segments (first token, end token, key)."""
        tokens = _TOKEN.findall(text)
        offsets = [0]
        for t in tokens:
            offsets.append(offsets[-1] + len(t))
        shapes = ["_" if t.isspace() and t != " " else _shape(t) for t in tokens]
        telling = [s == "@" or s[0] in "9xK" and len(t) > 1 or t.isdigit() for s, t in zip(shapes, tokens)]
        edge = [t.isalnum() for t in tokens]
        out = []
        for i, s in enumerate(shapes):
            if not (edge[i] or s in "+("):
                continue
            told = False
            left = "a" if i and edge[i - 1] else shapes[i - 1] if i else ""
            for j in range(i + 1, min(len(tokens), i + LONGEST) + 1):
                if shapes[j - 1] == "_" or j > i + 1 and shapes[j - 1] == shapes[j - 2] == " ":
                    break
                told = told or telling[j - 1]
                if told and edge[j - 1]:
                    digits = "".join(filter(str.isascii, filter(str.isdigit, text[offsets[i] : offsets[j]])))
                    right = "" if j == len(tokens) else "a" if edge[j] else shapes[j]
                    valid = 13 <= len(digits) <= 19 and passes_luhn(digits)
                    out.append((i, j, (tuple(shapes[i:j]), left, right, valid)))
        return offsets, out

    def decode(self, text: str) -> list[Span]:
        """The best segmentation's entities as (kind, start, end)."""
        offsets, spans = self.candidates(text)
        ending: dict[int, list[tuple[int, int, float]]] = {}
        for i, j, key in spans:
            own = self.scores(key)
            best = max(own)
            if best > 0:
                ending.setdefault(j, []).append((i, own.index(best), best))
        if not ending:
            return []
        value, came = [0.0], [None]
        for j in range(1, len(offsets)):
            top, by = value[j - 1], None
            for i, kind, score in ending.get(j, ()):
                if value[i] + score > top:
                    top, by = value[i] + score, (i, kind)
            value.append(top)
            came.append(by)
        found, j = [], len(offsets) - 1
        while j > 0:
            if came[j]:
                i, kind = came[j]
                found.append((KINDS[kind], offsets[i], offsets[j]))
                j = i
            else:
                j -= 1
        return found[::-1]

    def learn(self, passages: list[tuple[str, list[Span]]], rounds: int = 6, rate: float = 0.3) -> None:
        """Raise the likelihood of the labelled segmentations by gradient steps on each passage."""
        prepared = []
        for text, gold in passages:
            offsets, spans = self.candidates(text)
            wanted = {(a, b): KINDS.index(kind) for kind, a, b in gold}
            prepared.append((len(offsets), [(i, j, key, wanted.get((offsets[i], offsets[j]), -1)) for i, j, key in spans]))
        for _ in range(rounds):
            for n, spans in prepared:
                self._scores.clear()
                scored = [(i, j, self.scores(key), key, true) for i, j, key, true in spans]
                ahead, back = [0.0] * n, [0.0] * n
                by_end: dict[int, list] = {}
                by_start: dict[int, list] = {}
                for s in scored:
                    by_end.setdefault(s[1], []).append(s)
                    by_start.setdefault(s[0], []).append(s)
                for j in range(1, n):
                    ahead[j] = _log_sum([ahead[j - 1], *(ahead[i] + x for i, _, own, _, _ in by_end.get(j, ()) for x in own)])
                for i in range(n - 2, -1, -1):
                    back[i] = _log_sum([back[i + 1], *(back[j] + x for _, j, own, _, _ in by_start.get(i, ()) for x in own)])
                for i, j, own, key, true in scored:
                    for k, x in enumerate(own):
                        step = (k == true) - math.exp(min(0.0, ahead[i] + x + back[j] - ahead[-1]))
                        if abs(step) > 0.01:
                            for f in self.features(key):
                                at = (KINDS[k], f)
                                self.weights[at] = self.weights.get(at, 0.0) + rate * step
        self._scores.clear()


def _log_sum(values: list[float]) -> float:
    top = max(values)
    return top + math.log(sum(math.exp(v - top) for v in values))


class Taken:
    """Stretches of a text that don't overlap, in order, so that one look tells whether a span is free."""

    def __init__(self, spans: Iterable[Span] = ()) -> None:
        self.starts: list[int] = []
        self.ends: list[int] = []
        for _, start, end in sorted(spans, key=lambda s: s[1]):
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(end, self.ends[-1])
            else:
                self.starts.append(start)
                self.ends.append(end)

    def free(self, start: int, end: int) -> bool:
        before = bisect_left(self.starts, end)
        return not before or self.ends[before - 1] <= start

    def add(self, start: int, end: int) -> None:
        """Take a free stretch."""
        at = bisect_left(self.starts, start)
        self.starts.insert(at, start)
        self.ends.insert(at, end)


def label_passage(text: str) -> list[Span]:
    """Training labels of a passage: format matches that don't overlap, then quoted keys."""
    gold, taken = [], Taken()
    for span in [*format_matches(text), *(("secret", *m.span()) for m in _QUOTED_KEY.finditer(text))]:
        if taken.free(*span[1:]):
            taken.add(*span[1:])
            gold.append(span)
    return gold


def _cut_around(text: str, start: int, end: int, reach: int = 120) -> str:
    """A span with up to ``reach`` characters on each side, cut at spaces where there are any."""
    low, high = max(0, start - reach), min(len(text), end + reach)
    if low and (space := text.find(" ", low, start)) >= 0:
        low = space
    if high < len(text) and (space := text.rfind(" ", end, high)) >= 0:
        high = space
    return text[low:high]


def training_passages(text: str, order: int) -> Iterator[tuple[str, str]]:
    """One (kind, passage) for each kind of label in the whole text, and one of kind ``none``.

    The last is around a digit or ``@`` sign without a label nearby. ``order``, a hash of the
    text, chooses among several places.
    """
    gold = label_passage(text)
    for kind in KINDS:
        # The model reads only around digits and @ signs, and in short segments.
        if own := [s for s in gold if s[0] == kind and s[2] - s[1] <= 160 and _TRIGGER.search(text, *s[1:])]:
            yield kind, _cut_around(text, *own[order % len(own)][1:])
    gold.sort(key=lambda s: s[1])
    starts, plain = [s[1] for s in gold], []
    for low, high in regions(text):
        before = bisect_left(starts, high)
        if not before or gold[before - 1][2] <= low:
            plain.append((low, min(high, low + 160)))
    if plain:
        yield "none", _cut_around(text, *plain[order % len(plain)], reach=0)


def train_span_model(docs: DataFrame, passages: int = 400, text_col: str = "text") -> SpanModel:
    """Train on up to ``passages`` passages without personal data and a fifth as many of each kind.

    Labels are looked for in the whole of every text. Texts are chosen by their hashes, copies
    count once, and each task passes on no more than the sample needs, so what is shuffled and
    what reaches the driver is bounded and repeatable.
    """
    most = {"none": passages, **dict.fromkeys(KINDS, -(-passages // len(KINDS)))}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen: dict[str, dict[int, str]] = {kind: {} for kind in most}
        for batch in in_slices(batches):
            for text, order in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if _TRIGGER.search(text):
                    for kind, passage in training_passages(text, order):
                        chosen[kind][order] = passage
            for kind, held in chosen.items():
                chosen[kind] = {order: held[order] for order in sorted(held)[: most[kind]]}
        rows = [(kind, order, passage) for kind, held in chosen.items() for order, passage in held.items()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["kind", "order", "passage"])

    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(text_col).alias("text"), F.xxhash64(text_col).alias("order"))
    found = map_texts(texts, run, "kind string, order bigint, passage string").distinct()
    place = F.row_number().over(Window.partitionBy("kind").orderBy("order"))
    limit = F.create_map(*[F.lit(x) for pair in most.items() for x in pair])
    rows = found.withColumn("place", place).where(F.col("place") <= passages).where(F.col("place") <= F.element_at(limit, F.col("kind"))).collect()
    model = SpanModel()
    cut = [r.passage[a:b] for r in sorted(rows, key=lambda r: (r.order, r.kind)) for a, b in regions(r.passage)]
    model.learn([(t, label_passage(t)) for t in cut if len(t) <= 400])
    return model


def find_spans(text: str | None, model: SpanModel) -> list[tuple[str, int, int, bool]]:
    """All personal data of a text: (kind, start, end, by format), by kind, then start."""
    if not text or not _TRIGGER.search(text):
        return []
    fixed = format_matches(text)
    taken = Taken(fixed)
    added = [
        (kind, low + a, low + b) for low, high in regions(text) for kind, a, b in model.decode(text[low:high]) if taken.free(low + a, low + b)
    ]
    spans = [(*s, True) for s in fixed] + [(*s, False) for s in added]
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


def mask_spans(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    """The text with each span, or run of overlapping spans, replaced by its first kind: ``<EMAIL>``."""
    parts, done = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


_SPANS = "array<struct<kind: string, start: int, end: int, by_format: boolean>>"


def find_personal_data(docs: DataFrame, model: SpanModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, spans) of every row; offsets count code points, the end is exclusive.

    ``by_format`` tells the strict formats' matches from the model's additions, which never
    overlap those. A null or empty text has an empty list. Repeated rows come back repeated.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_format", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            found = [[dict(zip(("kind", "start", "end", "by_format"), s)) for s in find_spans(t, model)] for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["doc_id", "spans"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return map_texts(rows, run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, spans {_SPANS}")


def mask_personal_data(docs: DataFrame, model: SpanModel, text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs``, with the personal data in ``text_col`` masked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            at = batch.schema.get_field_index(text_col)
            masked = [t and mask_spans(t, find_spans(t, model)) for t in batch.column(at).to_pylist()]
            columns = [pa.array(masked, batch.schema.field(at).type) if i == at else c for i, c in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return map_texts(docs, run, docs.schema)
