"""Document quality by attention over passages.

A document is a bag of passages, and only the document has a label. Every
passage is encoded by a small network; gated attention learns from the document
labels how much each passage says about quality, and the weighted sum of the
encoded passages is classified. So one bad passage can decide a long document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statefold.llm.textbytes import NON_WHITESPACE, joined_bytes, mix, row_chunks, span_hashes, word_spans
from statefold.operators.materialize import checkpointed

PASSAGE_WORDS = 48
# The classifier is fitted on this many labelled documents at most.
TRAINING_DOCS = 12_000
HIDDEN = 24
EPOCHS = 30
BATCH_DOCS = 128

# Kinds of bytes whose share a passage reports: each ASCII sign, digits, capitals, small letters, other characters.
_SIGNS = [b for b in range(0x21, 0x7F) if not chr(b).isalnum()]
_KINDS = np.zeros(256, np.int64)
_KINDS[_SIGNS] = np.arange(1, len(_SIGNS) + 1)
_KINDS[48:58], _KINDS[65:91], _KINDS[97:123], _KINDS[128:] = range(len(_SIGNS) + 1, len(_SIGNS) + 5)
N_KINDS = len(_SIGNS) + 5
# After the kinds of bytes: word length, words equal to the one before, words seen in the passage before, words in it.
FEATURES = N_KINDS + 4


def passage_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One row of features per passage of 48 words (the last one of a text may be shorter), and each text's passages.

    The second value holds n + 1 positions. A text without words is one passage of zeros.
    """
    data, offsets = joined_bytes(column)
    starts, ends = word_spans(data, NON_WHITESPACE)
    firsts = np.searchsorted(starts, offsets)
    counts = np.diff(firsts)
    passages = np.maximum(-(-counts // PASSAGE_WORDS), 1)
    bounds = np.concatenate([np.zeros(1, np.int64), np.cumsum(passages)])
    out = np.zeros((bounds[-1], FEATURES), np.float32)
    if not len(starts):
        return out, bounds
    text = np.repeat(np.arange(len(counts)), counts)
    passage = bounds[text] + (np.arange(len(starts)) - firsts[text]) // PASSAGE_WORDS

    lengths = ends - starts
    of_byte = np.repeat(passage, lengths)
    inside = NON_WHITESPACE[data]
    kinds = np.bincount(of_byte * N_KINDS + _KINDS[data[inside]], minlength=len(out) * N_KINDS)
    n_bytes = np.bincount(of_byte, minlength=len(out))
    n_words = np.bincount(passage, minlength=len(out))
    out[:, :N_KINDS] = np.sqrt(kinds.reshape(len(out), N_KINDS) / np.maximum(n_bytes, 1)[:, None])

    words = span_hashes(data, starts, ends)
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (passage[1:] == passage[:-1])
    distinct = np.sort(mix(words + passage.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32) | (
        passage.astype(np.uint64) << np.uint64(32)))
    new = np.ones(len(words), bool)
    new[1:] = distinct[1:] != distinct[:-1]
    share = np.maximum(n_words, 1)
    out[:, N_KINDS] = n_bytes / share / 10
    out[:, N_KINDS + 1] = np.bincount(passage, weights=again, minlength=len(out)) / share
    out[:, N_KINDS + 2] = 1 - np.bincount(passage, weights=new, minlength=len(out)) / share
    out[:, N_KINDS + 3] = n_words / PASSAGE_WORDS
    return out, bounds


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class QualityModel:
    """Weights of the encoder, the two attention gates, their sum, and the classifier."""

    encode: np.ndarray
    tanh_gate: np.ndarray
    open_gate: np.ndarray
    attend: np.ndarray
    decide: np.ndarray

    @classmethod
    def untrained(cls, seed: int = 0) -> QualityModel:
        draw = np.random.default_rng(seed)
        size = lambda a, b: (draw.normal(size=(a, b)) / np.sqrt(a)).astype(np.float32)
        return cls(
            size(FEATURES + 1, HIDDEN), size(HIDDEN, HIDDEN), size(HIDDEN, HIDDEN), size(HIDDEN, 1), size(HIDDEN + 1, 1)
        )

    def _forward(self, x: np.ndarray, bounds: np.ndarray) -> tuple:
        x = np.column_stack([x, np.ones(len(x), np.float32)])
        h = np.tanh(x @ self.encode)
        t, g = np.tanh(h @ self.tanh_gate), _sigmoid(h @ self.open_gate)
        said = (t * g) @ self.attend
        weight = np.exp(said - said.max())
        owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        weight /= np.add.reduceat(weight, bounds[:-1])[owner]
        bag = np.column_stack([np.add.reduceat(weight * h, bounds[:-1]), np.ones(len(bounds) - 1, np.float32)])
        return x, h, t, g, weight, owner, bag, _sigmoid(bag @ self.decide)[:, 0]

    def scores(self, x: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Probability that each document's label is 1."""
        return self._forward(x, bounds)[-1].astype(np.float64)

    def gradients(self, x: np.ndarray, bounds: np.ndarray, labels: np.ndarray, importance: np.ndarray) -> list[np.ndarray]:
        """Of the weighted mean cross-entropy, in the order of the fields."""
        x, h, t, g, weight, owner, bag, p = self._forward(x, bounds)
        out = ((p - labels) * importance / importance.sum())[:, None]
        to_bag = (out @ self.decide[:-1].T)[owner]
        to_weight = (to_bag * h).sum(axis=1, keepdims=True)
        to_said = weight * (to_weight - np.add.reduceat(weight * to_weight, bounds[:-1])[owner])
        to_gates = to_said @ self.attend.T
        to_t, to_g = to_gates * g * (1 - t * t), to_gates * t * g * (1 - g)
        to_h = weight * to_bag + to_t @ self.tanh_gate.T + to_g @ self.open_gate.T
        return [x.T @ (to_h * (1 - h * h)), h.T @ to_t, h.T @ to_g, (t * g).T @ to_said, bag.T @ out]


def fit(x: np.ndarray, bounds: np.ndarray, labels: np.ndarray, seed: int = 0) -> QualityModel:
    """Train with Adam. Both labels weigh the same in total, however rare one is."""
    model = QualityModel.untrained(seed)
    if not len(labels) or labels.min() == labels.max():
        # Nothing to tell apart: every document gets the share of label 1.
        share = (labels.sum() + 1) / (len(labels) + 2)
        model.decide[:] = 0
        model.decide[-1] = np.log(share / (1 - share))
        return model
    importance = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    weights = [model.encode, model.tanh_gate, model.open_gate, model.attend, model.decide]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    draw, step = np.random.default_rng(seed), 0
    for epoch in range(EPOCHS):
        rate = 0.01 * (1 - epoch / EPOCHS) + 0.0005
        for docs in np.array_split(draw.permutation(len(labels)), -(-len(labels) // BATCH_DOCS)):
            sizes = np.diff(bounds)[docs]
            inner = np.concatenate([np.zeros(1, np.int64), np.cumsum(sizes)])
            rows = np.repeat(bounds[docs] - inner[:-1], sizes) + np.arange(inner[-1])
            step += 1
            for w, m, v, d in zip(weights, first, second, model.gradients(x[rows], inner, labels[docs], importance[docs])):
                m += 0.1 * (d - m)
                v += 0.001 * (d * d - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def learn_quality(labelled: DataFrame, limit: int = TRAINING_DOCS) -> QualityModel:
    """Fit on ``labelled(doc_id, text, quality)``, on about ``limit`` rows if there are more, chosen by doc_id."""
    labelled = labelled.where("quality IN (0, 1)")
    ids = checkpointed(labelled.select("doc_id"))
    share = min(1.0, limit / max(ids.count(), 1))
    chosen = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1_000_000)) < int(share * 1_000_000)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in row_chunks(batch.column("text")):
                part = batch.slice(start, stop - start)
                x, bounds = passage_features(part.column("text"))
                rows = [x[a:b].astype(np.float16).tobytes() for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("quality"), pa.array(rows, pa.binary())], names=["doc_id", "quality", "x"]
                )

    rows = (
        labelled.where(chosen)
        .select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"), "text")
        .mapInArrow(features, "doc_id long, quality int, x binary")
        .toPandas()
        .sort_values("doc_id", kind="stable")
    )
    bags = [np.frombuffer(x, np.float16).reshape(-1, FEATURES) for x in rows["x"]]
    bounds = np.concatenate([[0], np.cumsum([len(b) for b in bags])]).astype(np.int64)
    x = np.concatenate(bags).astype(np.float32) if bags else np.zeros((0, FEATURES), np.float32)
    return fit(x, bounds, rows["quality"].to_numpy(np.float32))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``text`` replaced by ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    The whole text counts, whatever its length. Null and empty texts are one
    empty passage and get a score like all others. Columns that have the new
    names are replaced.
    """
    docs = docs.drop("score", "predicted")
    names = [c for c in docs.columns if c != "text"]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in row_chunks(batch.column("text")):
                part = batch.slice(start, stop - start)
                found = shared.value.scores(*passage_features(part.column("text")))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(n) for n in names), pa.array(found), pa.array((found >= 0.5).astype(np.int32))],
                    names=[*names, "score", "predicted"],
                )

    fields = [docs.schema[n] for n in names]
    schema = type(docs.schema)(fields).add("score", "double").add("predicted", "integer")
    return docs.mapInArrow(score, schema)
