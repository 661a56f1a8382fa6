"""Language identification with a bidirectional gated recurrent network over bytes.

Two small recurrent layers read each window of a text's UTF-8 bytes, one forwards and one
backwards. Their states label every byte with language probabilities, and a document's
probabilities are the mean over the bytes of its letters. The network is trained in numpy by
backpropagation through time, on windows of a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bondflow.llm.sampling import sample_by_hash
from bondflow.llm.slices import in_slices, map_texts

UNKNOWN = "und"
WINDOW = 64
HIDDEN = 8
#: Bytes that count towards a document's probabilities: ASCII letters and all of other scripts.
LETTERS = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])


@dataclass
class Layer:
    """One direction: input table (256, 3H), recurrent weights (H, 3H), candidate bias (H)."""

    inputs: np.ndarray
    recurrent: np.ndarray
    bias: np.ndarray


@dataclass
class LanguageModel:
    """A trained network; ``out`` maps both directions' states to scores, ``languages`` names them."""

    languages: list[str]
    forward: Layer
    backward: Layer
    out: np.ndarray
    out_bias: np.ndarray

    def label_bytes(self, windows: np.ndarray) -> np.ndarray:
        """Language probabilities of every byte: (window, position) to (position, window, language)."""
        hidden = len(self.forward.bias)
        scores = np.empty((windows.shape[1], len(windows), len(self.languages)), np.float32)
        scores[:] = self.out_bias
        steps = range(windows.shape[1])
        for layer, order, out in (
            (self.forward, steps, self.out[:hidden]),
            (self.backward, reversed(steps), self.out[hidden:]),
        ):
            # sigmoid(x) = tanh(x / 2) / 2 + 1 / 2, so one halving of the weights leaves only tanh.
            halved = np.repeat(np.array([0.5, 0.5, 1], np.float32), hidden)
            inputs, recurrent = layer.inputs * halved, layer.recurrent * halved
            state = np.zeros((len(windows), hidden), np.float32)
            for t in order:
                given = inputs.take(windows[:, t], axis=0)
                carried = state @ recurrent
                gates = given[:, : 2 * hidden]
                gates += carried[:, : 2 * hidden]
                np.tanh(gates, out=gates)
                gates *= 0.5
                gates += 0.5
                new = carried[:, 2 * hidden :]
                new += layer.bias
                new *= gates[:, hidden:]
                new += given[:, 2 * hidden :]
                np.tanh(new, out=new)
                state -= new
                state *= gates[:, :hidden]
                state += new
                scores[t] += state @ out
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=2, keepdims=True)
        return scores

    def document_probabilities(self, texts: list[str | None], block: int = 2048) -> np.ndarray:
        """Mean language probabilities over each text's letters; zeros for a text without any."""
        total, letters = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        held: list[np.ndarray] = []
        owners: list[np.ndarray] = []
        waiting = 0

        def flush() -> None:
            nonlocal waiting
            windows, of = np.concatenate(held), np.concatenate(owners)
            for i in range(0, len(windows), block):
                part, own = windows[i : i + block], of[i : i + block]
                counted = LETTERS[part.T].astype(np.float32)
                sums = np.einsum("twl,tw->wl", self.label_bytes(part), counted)
                for k in range(len(self.languages)):
                    total[:, k] += np.bincount(own, sums[:, k], len(texts))
                letters[:] += np.bincount(own, counted.sum(axis=0), len(texts))
            held.clear()
            owners.clear()
            waiting = 0

        for i, text in enumerate(texts):
            if text:
                held.append(cut_windows(text))
                owners.append(np.full(len(held[-1]), i))
                waiting += len(held[-1])
                if waiting >= 8 * block:
                    flush()
        if held:
            flush()
        return total / np.maximum(letters, 1)[:, None]


def cut_windows(text: str) -> np.ndarray:
    """All bytes of the lower-cased text as rows of ``WINDOW`` bytes, the last padded with zeros."""
    raw = text.lower().encode("utf-8", "replace")
    return np.frombuffer(raw.ljust(-(-len(raw) // WINDOW) * WINDOW, b"\0"), np.uint8).reshape(-1, WINDOW)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _run_layer(layer: Layer, windows: np.ndarray, order: list[int]) -> tuple[np.ndarray, list]:
    """States after each position, and what backpropagation needs of each step."""
    hidden = len(layer.bias)
    state = np.zeros((len(windows), hidden), np.float32)
    states, kept = np.empty((windows.shape[1], len(windows), hidden), np.float32), []
    for t in order:
        given, carried = layer.inputs[windows[:, t]], state @ layer.recurrent
        gates = _sigmoid(given[:, : 2 * hidden] + carried[:, : 2 * hidden])
        update, reset = gates[:, :hidden], gates[:, hidden:]
        memory = carried[:, 2 * hidden :] + layer.bias
        new = np.tanh(given[:, 2 * hidden :] + reset * memory)
        kept.append((t, state, update, reset, memory, new))
        state = new + update * (state - new)
        states[t] = state
    return states, kept


def _layer_gradients(layer: Layer, windows: np.ndarray, kept: list, wanted: np.ndarray) -> list[np.ndarray]:
    """Backpropagation through time; ``wanted`` is the loss gradient at each position's state."""
    inputs, recurrent, bias = np.zeros_like(layer.inputs), np.zeros_like(layer.recurrent), np.zeros_like(layer.bias)
    later = 0.0
    for t, state, update, reset, memory, new in reversed(kept):
        at = wanted[t] + later
        d_new = at * (1 - update) * (1 - new * new)
        d_update = at * (state - new) * update * (1 - update)
        d_reset = d_new * memory * reset * (1 - reset)
        through = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
        np.add.at(inputs, windows[:, t], np.concatenate([d_update, d_reset, d_new], axis=1))
        recurrent += state.T @ through
        bias += (d_new * reset).sum(axis=0)
        later = at * update + through @ layer.recurrent.T
    return [inputs, recurrent, bias]


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 8, batch: int = 128, rate: float = 0.02) -> LanguageModel:
    """Fit a network to byte windows and the index of each window's language (Adam, fixed seed)."""
    rng = np.random.default_rng(7)
    hidden, count = HIDDEN, len(languages)

    def draw(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.3, shape).astype(np.float32)

    layers = [Layer(draw(256, 3 * hidden), draw(hidden, 3 * hidden), np.zeros(hidden, np.float32)) for _ in range(2)]
    model = LanguageModel(languages, *layers, draw(2 * hidden, count), np.zeros(count, np.float32))
    weights = [w for x in layers for w in (x.inputs, x.recurrent, x.bias)] + [model.out, model.out_bias]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    steps, done = list(range(windows.shape[1])), 0
    for _ in range(epochs):
        shuffled = rng.permutation(len(windows))
        for i in range(0, len(shuffled), batch):
            part, truth = windows[shuffled[i : i + batch]], labels[shuffled[i : i + batch]]
            ahead, kept_ahead = _run_layer(layers[0], part, steps)
            back, kept_back = _run_layer(layers[1], part, steps[::-1])
            both = np.concatenate([ahead, back], axis=2)
            scores = both @ model.out + model.out_bias
            scores = np.exp(scores - scores.max(axis=2, keepdims=True))
            scores /= scores.sum(axis=2, keepdims=True)
            scores[:, np.arange(len(part)), truth] -= 1
            counted = LETTERS[part.T].astype(np.float32)
            scores *= (counted / max(counted.sum(), 1))[:, :, None]
            wanted = scores @ model.out.T
            gradients = [
                *_layer_gradients(layers[0], part, kept_ahead, wanted[:, :, :hidden]),
                *_layer_gradients(layers[1], part, kept_back, wanted[:, :, hidden:]),
                np.einsum("twh,twl->hl", both, scores, optimize=True),
                scores.sum(axis=(0, 1)),
            ]
            done += 1
            for w, g, m, v in zip(weights, gradients, first, second):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= rate * (m / (1 - 0.9**done)) / (np.sqrt(v / (1 - 0.99**done)) + 1e-8)
    return model


def train_language_model(labelled: DataFrame, texts_per_language: int = 300, text_col: str = "text", lang_col: str = "lang") -> LanguageModel | None:
    """Train on about ``texts_per_language`` labelled texts of each language.

    Texts are chosen by their hashes, and of each one passage of 256 characters at a position that
    also follows from its hash, so the sample sent to the driver is bounded and repeatable. Rows with a null text or language don't count. None if no row is left.
    """
    hashed = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.xxhash64(text_col).alias("order"), F.col(text_col).alias("text")
    )
    at = F.pmod("order", F.greatest(F.length("text") - 255, F.lit(1))).cast("int") + 1
    passages = hashed.select("lang", "order", F.substring("text", at, F.lit(256)).alias("passage"))
    rows = sample_by_hash(passages, "lang", texts_per_language).collect()
    sample = sorted((r.lang, r.order, r.passage) for r in rows if any(map(str.isalpha, r.passage)))
    if not sample:
        return None
    languages = sorted({lang for lang, _, _ in sample})
    cut = [(cut_windows(passage), languages.index(lang)) for lang, _, passage in sample]
    return train(np.concatenate([w for w, _ in cut]), np.concatenate([np.full(len(w), k) for w, k in cut]), languages)


def predict(model: LanguageModel | None, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """Language and its probability for each text; ``und`` and 0 without a letter or a model."""
    known = np.array([model is not None and bool(t) and any(map(str.isalpha, t)) for t in texts], bool)
    if not known.any():
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    found = model.document_probabilities([t if k else None for t, k in zip(texts, known)])
    best = found.argmax(axis=1)
    names = [model.languages[k] if ok else UNKNOWN for k, ok in zip(best, known)]
    return names, np.where(known, np.clip(found.max(axis=1), 0, 1), 0.0)


def identify_language(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score) of every row, from its whole text alone.

    ``lang_pred`` is one of the model's languages, or ``und`` with score 0 for a null text, a
    text without a letter, or a model trained on nothing. Repeated rows come back repeated.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            names, scores = predict(model, batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return map_texts(rows, run, f"doc_id {kind}, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: LanguageModel | None, least: float = 0.3, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose language the model recognises.

    Rejected are ``und`` and documents whose best language has a mean probability under ``least``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            names, scores = predict(model, batch.column(batch.schema.get_field_index(text_col)).to_pylist())
            yield batch.filter(pa.array([n != UNKNOWN and s >= least for n, s in zip(names, scores)], pa.bool_()))

    return map_texts(docs, run, docs.schema)
