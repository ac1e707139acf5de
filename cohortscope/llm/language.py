"""Language identification with a bidirectional gated recurrent network over bytes.

A text is cut into windows of ``WINDOW`` bytes that cover all of it.  The network reads
every window in both directions and labels each position; a document's
probabilities are the mean over its letters.  Training is backpropagation through
time in numpy, on windows from a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.llm import flat

WINDOW = 64
TILE = 2048
HIDDEN = 6
SAMPLE_DOCUMENTS = 4000

_LETTER = np.zeros(256, np.float32)
_LETTER[0x41:0x5B] = _LETTER[0x61:0x7B] = _LETTER[0x80:] = 1


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """In place."""
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


def windows_of(chunk: flat.Chunk) -> tuple[np.ndarray, np.ndarray]:
    """All windows (rows of bytes, the last of a text filled up with zeros) and the text of each."""
    sizes = np.diff(chunk.offsets)
    count = -(-sizes // WINDOW)
    owners = np.repeat(np.arange(chunk.rows), count)
    number = np.arange(len(owners)) - np.repeat(np.cumsum(count) - count, count)
    starts = chunk.offsets[:-1][owners] + number * WINDOW
    at = starts[:, None] + np.arange(WINDOW)
    inside = at < chunk.offsets[1:][owners][:, None]
    return np.where(inside, chunk.data[np.minimum(at, len(chunk.data) - 1)], 0).astype(np.uint8), owners


@dataclass
class Direction:
    """One gated recurrent layer.

    For the update gate, the reset gate and the new state: ``tables`` has an input
    row per byte value (3, 256, hidden), ``recurrent`` the weights of the last state.
    """

    tables: np.ndarray
    recurrent: np.ndarray

    def states(self, steps: np.ndarray, trace: list | None = None) -> np.ndarray:
        """Hidden states (positions, rows, hidden) for bytes (positions, rows), in reading order."""
        hidden = self.recurrent.shape[1]
        out = np.empty((*steps.shape, hidden), np.float32)
        h = np.zeros((steps.shape[1], hidden), np.float32)
        for t, data in enumerate(steps):
            update, reset, new = (table.take(data, 0) for table in self.tables)
            update += h @ self.recurrent[0]
            reset += h @ self.recurrent[1]
            last = h @ self.recurrent[2]
            new += _sigmoid(reset) * last
            np.tanh(new, out=new)
            _sigmoid(update)
            if trace is not None:
                trace.append((h, update, reset, new, last))
            h = h - new
            h *= update
            h += new
            out[t] = h
        return out

    def gradients(self, steps: np.ndarray, trace: list, d_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of tables and recurrent weights, from those of the states, back through time."""
        d_recurrent = np.zeros_like(self.recurrent)
        d_inputs = np.empty((3, *d_states.shape), np.float32)
        d_next = np.zeros_like(d_states[0])
        for t in range(len(steps) - 1, -1, -1):
            h, update, reset, new, last = trace[t]
            d = d_states[t] + d_next
            d_new = d * (1 - update) * (1 - new * new)
            d_inputs[:, t] = d * (h - new) * update * (1 - update), d_new * last * reset * (1 - reset), d_new
            d_next = d * update
            for i, d_gate in enumerate((d_inputs[0, t], d_inputs[1, t], d_new * reset)):
                d_recurrent[i] += h.T @ d_gate
                d_next += d_gate @ self.recurrent[i].T
        seen = np.zeros((steps.size, 256), np.float32)
        seen[np.arange(steps.size), steps.ravel()] = 1
        return np.stack([seen.T @ d.reshape(steps.size, -1) for d in d_inputs]), d_recurrent


@dataclass
class LanguageModel:
    languages: list[str]
    forward: Direction
    backward: Direction
    output: np.ndarray  # (2, languages, hidden)
    bias: np.ndarray  # (languages, 1)

    def label(self, ahead: np.ndarray, back: np.ndarray) -> np.ndarray:
        """Probabilities (languages, positions * rows) from the states of both directions at each position."""
        found = self.output[0] @ ahead.reshape(-1, ahead.shape[2]).T
        found += self.output[1] @ back.reshape(-1, back.shape[2]).T
        found += self.bias
        found -= found.max(0)
        np.exp(found, out=found)
        found /= found.sum(0)
        return found

    def documents(self, chunk: flat.Chunk) -> np.ndarray:
        """Mean probabilities over the letters of each text; zeros where there is none."""
        data, owners = windows_of(chunk)
        total, letters = np.zeros((chunk.rows, len(self.languages))), np.zeros(chunk.rows)
        for start in range(0, len(data), TILE):
            part, of = data[start:start + TILE], owners[start:start + TILE]
            steps = np.ascontiguousarray(part.T, np.intp)
            weight = _LETTER[steps]
            found = self.label(self.forward.states(steps), self.backward.states(steps[::-1])[::-1])
            for i, chance in enumerate(found):
                total[:, i] += np.bincount(of, (chance.reshape(weight.shape) * weight).sum(0), minlength=chunk.rows)
            letters += np.bincount(of, weight.sum(0), minlength=chunk.rows)
        return total / np.maximum(letters, 1)[:, None]


def train(data: np.ndarray, labels: np.ndarray, languages: list[str], steps: int = 160, rows: int = 256, rate: float = 0.02,
          hidden: int = HIDDEN, seed: int = 0, weights_of_rows: np.ndarray | None = None) -> LanguageModel:
    """Minimise the cross-entropy of every letter's label with Adam; each batch draws all languages equally often.

    Within a language, windows are drawn by ``weights_of_rows``, or all alike.
    """
    rng = np.random.default_rng(seed)
    n, kinds = hidden, len(languages)
    layer = lambda: [rng.normal(0, 0.3, (3, 256, n)), rng.normal(0, n ** -0.5, (3, n, n))]
    weights = [w.astype(np.float32) for w in (*layer(), *layer(), rng.normal(0, 0.1, (2, kinds, n)), np.zeros((kinds, 1)))]
    model = LanguageModel(languages, Direction(*weights[:2]), Direction(*weights[2:4]), weights[4], weights[5])
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    of_kind = [np.flatnonzero(labels == i) for i in range(kinds)]
    reach = [np.cumsum(np.ones(len(of)) if weights_of_rows is None else weights_of_rows[of]) for of in of_kind]
    for step in range(1, steps + 1 if kinds > 1 else 1):
        picked = np.concatenate([of[np.searchsorted(upto[:-1], rng.random(-(-rows // kinds)) * upto[-1], "right")]
                                 for of, upto in zip(of_kind, reach, strict=True)])
        x, y = np.ascontiguousarray(data[picked].T, np.intp), labels[picked]
        traces: tuple[list, list] = ([], [])
        ahead, back = model.forward.states(x, traces[0]), model.backward.states(x[::-1], traces[1])[::-1]
        d = model.label(ahead, back)
        d.reshape(kinds, *x.shape)[y, :, np.arange(len(y))] -= 1
        weight = _LETTER[x].ravel()
        d *= weight / max(weight.sum(), 1)
        d_ahead, d_back = ((d.T @ out).reshape(ahead.shape) for out in model.output)
        gradients = [*model.forward.gradients(x, traces[0], d_ahead), *model.backward.gradients(x[::-1], traces[1], d_back[::-1]),
                     np.stack([d @ h.reshape(-1, n) for h in (ahead, back)]), d.sum(1, keepdims=True)]
        norm = np.sqrt(sum(float((g * g).sum()) for g in gradients))
        pace = rate * min(1, 2 * (1 - step / (steps + 1)))
        for w, g, (mean, square) in zip(weights, gradients, moments, strict=True):
            g *= min(1, 1 / max(norm, 1e-9))
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            w -= pace * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return model


def fit_language(docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS, **options) -> LanguageModel | None:
    """Learn from docs (doc_id, text, lang) with a language; None if there is none.

    Of a language with more than ``sample_documents`` rows, about that many are taken, by the hash of their ids; of
    rarer ones all, so that every language is learned.  All windows of these texts can be drawn in training; a text is drawn as
    often as any other of its language, however long it is.
    """
    labelled = docs.where("lang is not null and text is not null")
    shares = labelled.groupBy("lang").agg((F.lit(sample_documents) / F.count("*")).alias("share"))
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / F.lit(2.0 ** 53)
    chosen = labelled.select("doc_id", "lang").join(F.broadcast(shares), "lang").where(place < F.col("share")).select("doc_id", "lang")

    def cut(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            row = 0
            for chunk in flat.chunks(batch.column(0)):
                data, owners = windows_of(chunk)
                ends = np.searchsorted(owners, np.arange(chunk.rows + 1)) * WINDOW
                whole = pa.Array.from_buffers(pa.large_binary(), chunk.rows, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data.tobytes())])
                yield pa.RecordBatch.from_arrays([whole.cast(pa.binary()), batch.column(1).slice(row, chunk.rows)], ["windows", "lang"])
                row += chunk.rows

    found = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "lang")
             .mapInArrow(cut, "windows binary, lang string").where("length(windows) > 0").toPandas().sort_values(["lang", "windows"]))
    if not len(found):
        return None
    languages = sorted(found["lang"].unique())
    count = found["windows"].str.len().to_numpy(np.int64) // WINDOW
    data = np.frombuffer(b"".join(found["windows"]), np.uint8).reshape(-1, WINDOW)
    labels = np.repeat(np.searchsorted(languages, found["lang"]), count)
    return train(data, labels, languages, weights_of_rows=np.repeat(1 / count, count), **options)


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """doc_id, lang_pred and score of every whole text.

    ``und`` with score 0 stands for texts that are null or without a letter, and for all texts if nothing was learned.
    """

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            row = 0
            for chunk in flat.chunks(batch.column(1)):
                plain = chunk.sums(_LETTER[chunk.data] * (chunk.data < 0x80)) > 0
                for i in np.flatnonzero(~plain):
                    text = chunk.data[chunk.offsets[i]:chunk.offsets[i + 1]].tobytes().decode("utf-8", "replace")
                    plain[i] = any(map(str.isalpha, text))
                if model is None:
                    names, scores = np.full(chunk.rows, "und", object), np.zeros(chunk.rows)
                else:
                    found = model.documents(chunk)
                    names = np.where(plain, np.array(model.languages, object)[found.argmax(1)], "und")
                    scores = np.where(plain, np.clip(found.max(1), 0, 1), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, chunk.rows), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])
                row += chunk.rows

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
