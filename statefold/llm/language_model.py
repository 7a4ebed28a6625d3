"""Scoring texts with a small causal self-attention model over subword ids.

Text is read as words, and words as subwords of a given tokenizer. The model
reads overlapping windows of subwords; every subword is scored once, in the
window that shows what stands before it. A subword's probability is that of its
class, which attention predicts from the context, times its share of the class,
which is counted over the whole corpus. Next to it stands a baseline that only
knows how often every word occurs in the corpus.
"""

from __future__ import annotations

import base64
import math
import os
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statefold.llm.textbytes import NON_WHITESPACE, joined_bytes, row_chunks, span_hashes, word_spans
from statefold.operators.materialize import checkpointed

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Each window holds twice as many subwords as it scores.
STRIDE = 16
WIDTH = 16
CLASSES = 128
# Attention is trained on all texts, by one task for each of this many subwords or by as many as run at once.
TASK_SUBWORDS = 3_000_000
# Several tasks average their weights this many times, each time after another part of the texts.
ROUNDS = 8
_SUM_AT_ONCE = 1 << 16
_PLACES_AT_ONCE = 512
# Texts encoded together are stored in this many rows, so that each round of training finds some of its own.
ROWS = 4
# A row of encoded texts takes up to 2 MB, so few of them are handed to Python at once.
ROWS_AT_ONCE = 8
_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"
# Words that make up this share of the corpus are looked up in memory, so there
# are at most 1 / MIN_SHARE of them; the counts of all others are joined.
MIN_SHARE = 1e-6
_END_WORD = 0
_CACHED_WORDS = 1_500_000


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


class Subwords:
    """The subwords of words, remembered between calls. The id after the last one marks the end of a text."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.end = max(ranks.values()) + 1
        self.lengths = np.zeros(self.end, np.int64)
        for token, rank in ranks.items():
            self.lengths[rank] = len(token)
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.place = np.zeros(0, np.int64)
        self.firsts, self.ids = np.zeros(1, np.int64), np.zeros(0, np.int32)

    def of(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Subword ids of all words in order, and how many each word has. ``words`` are the words' hashes."""
        distinct, inverse = np.unique(words, return_inverse=True)
        if len(self.known) > _CACHED_WORDS:
            self._forget()
        at = np.searchsorted(self.known, distinct)
        new = np.append(self.known, np.uint64(0))[at] != distinct
        new |= at == len(self.known)
        if new.any():
            found = np.zeros(len(distinct), np.int64)
            found[inverse] = np.arange(len(words))
            self._learn(data, starts[found[new]], ends[found[new]], distinct[new])
            at = np.searchsorted(self.known, distinct)
        word = self.place[at][inverse]
        counts = (self.firsts[1:] - self.firsts[:-1])[word]
        at = np.repeat(self.firsts[word] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        return self.ids[at], counts

    def _learn(self, data, starts, ends, words) -> None:
        sizes = ends - starts + 1  # a space before each word
        stops = np.cumsum(sizes)
        at = np.repeat(starts - 1 - (stops - sizes), sizes) + np.arange(stops[-1])
        text = data[np.maximum(at, 0)]
        text = np.where((text >= 65) & (text <= 90), text + 32, text).astype(np.uint8)
        text[stops - sizes] = 0x20
        ids = np.array(self.encoding.encode_ordinary(text.tobytes().decode("utf-8", "replace")), np.int32)
        begins = np.cumsum(self.lengths[ids]) - self.lengths[ids]
        firsts = np.searchsorted(begins, stops)
        self.firsts = np.concatenate([self.firsts, self.firsts[-1] + firsts])
        self.ids = np.concatenate([self.ids, ids])
        at = np.searchsorted(self.known, words)  # both are sorted
        self.place = np.insert(self.place, at, len(self.place) + np.arange(len(words)))
        self.known = np.insert(self.known, at, words)


@lru_cache(maxsize=1)
def _subwords(path: str) -> Subwords:
    return Subwords(path)


def _texts(column: pa.Array, tokenizer: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of all texts with the n + 1 positions where each text's begin, and the same for subwords and ends."""
    data, offsets = joined_bytes(column)
    starts, ends = word_spans(data, NON_WHITESPACE)
    words = span_hashes(data, starts, ends)
    firsts = np.searchsorted(starts, offsets)
    subwords = _subwords(tokenizer)
    ids, counts = subwords.of(data, starts, ends, words) if len(words) else (np.zeros(0, np.int32), np.zeros(0, np.int64))
    inner = np.concatenate([np.zeros(1, np.int64), np.cumsum(counts)])[firsts]
    ids = np.insert(ids, inner[1:], subwords.end)
    return words, firsts, ids, inner + np.arange(len(inner))


@dataclass
class AttentionModel:
    """Weights of the model, the class of every subword, and the log10 share of its class that each makes up.

    ``rows`` tells which row of ``embed`` a subword has; those that the corpus lacks share one.
    """

    rows: np.ndarray
    embed: np.ndarray
    place: np.ndarray
    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    output: np.ndarray
    classes: np.ndarray
    shares: np.ndarray

    def _contexts(self, ids: np.ndarray, first: np.ndarray) -> tuple:
        """All intermediate results of attention; the last one has a row for each place whose next subword is predicted."""
        e = self.embed.take(self.rows.take(ids), axis=0)
        e += self.place
        late = np.ascontiguousarray(e[:, STRIDE:])
        asked = _times(late, self.query @ self.key.T)
        a = _exp(asked @ e.transpose(0, 2, 1))
        a *= _CAUSAL
        a[first, :, :STRIDE] = 0  # nothing stands before a text
        weight = _row_sums(a)
        seen = a @ e
        seen /= weight
        h = np.ones((a.shape[0] * STRIDE, WIDTH + 1), np.float32)
        h[:, :WIDTH] = (late + _times(seen, self.value)).reshape(-1, WIDTH)
        return e, late, asked, a, weight, seen, h

    def _predictions(self, h: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Unscaled class probabilities and their sums, for so few rows of ``h`` at once that they stay in the cache.

        Exponents are capped instead of shifted by their maximum, which is much
        faster and leaves probabilities that add up to 1 all the same.
        """
        for i in range(0, len(h), _PLACES_AT_ONCE):
            at = slice(i, i + _PLACES_AT_ONCE)
            out = _exp(h[at] @ self.output)
            yield at, out, _row_sums(out)

    def log_probabilities(self, ids: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """log10 probability of each text, given as subwords with an end each."""
        total = np.zeros(len(firsts) - 1)
        for inputs, first, targets, owner in _windows(ids, firsts, len(self.classes) - 1):
            goal = targets.ravel()
            known = np.maximum(goal, 0)
            goals, said = self.classes.take(known), np.empty(len(goal), np.float32)
            for at, out, sums in self._predictions(self._contexts(inputs, first)[-1]):
                said[at] = np.maximum(out[np.arange(len(out)), goals[at]], 1e-30) / sums[:, 0]
            log10 = np.log10(said) + self.shares.take(known)
            total += np.bincount(owner, np.where(goal >= 0, log10, 0).reshape(targets.shape).sum(axis=1), len(total))
        return total

    def train(self, ids: np.ndarray, firsts: np.ndarray, rates: tuple[float, float], passes: int, least: int, seed: int) -> np.ndarray:
        """Learn from the texts in random order with Adam; how many steps changed each row of ``embed``.

        The learning rate goes from the first of ``rates`` to the second. Texts
        of few windows are repeated until ``least`` windows are read.
        """
        # All weights but ``embed`` are views of one array, so that a step updates them at once.
        dense = np.concatenate([getattr(self, n).ravel() for n in _WEIGHTS[1:]])
        begin = 0
        for name in _WEIGHTS[1:]:
            shape = getattr(self, name).shape
            setattr(self, name, dense[begin : begin + math.prod(shape)].reshape(shape))
            begin += math.prod(shape)
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in (self.embed, dense)]
        changed = np.zeros(len(self.embed), np.float32)
        text, at = _window_starts(firsts)
        if not len(text):
            return changed
        draw = np.random.default_rng(seed)
        order = np.concatenate([draw.permutation(len(text)) for _ in range(max(passes, least // len(text)))])
        steps = -(-len(order) // 128)
        for step, rows in enumerate(np.array_split(order, steps), 1):
            rate = rates[0] + (rates[1] - rates[0]) * step / (steps + 1)
            used, *gradients = self._gradients(*_window(ids, firsts, len(self.classes) - 1, text[rows], at[rows]))
            changed[used] += 1
            others = np.concatenate([d.ravel() for d in gradients[1:]])
            for w, part, d, (ms, vs) in zip((self.embed, dense), (used, slice(None)), (gradients[0], others), moments):
                m, v = ms[part], vs[part]
                m += 0.1 * (d - m)
                v += 0.01 * (d * d - v)
                w[part] -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
                ms[part], vs[part] = m, v
        return changed

    def _gradients(self, ids: np.ndarray, first: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """The rows of ``embed`` that the windows use, the gradients of these rows, and those of all other weights."""
        e, late, asked, a, weight, seen, h = self._contexts(ids, first)
        goal = targets.ravel()
        goals = self.classes.take(np.maximum(goal, 0))
        share = ((goal >= 0) / max(1, (goal >= 0).sum())).astype(np.float32)[:, None]
        to_output, to_h = np.zeros_like(self.output), np.empty_like(late)
        for at, out, sums in self._predictions(h):
            out[np.arange(len(out)), goals[at]] -= sums[:, 0]
            scale = share[at] / sums
            to_output += (h[at] * scale).T @ out
            to_h.reshape(-1, WIDTH)[at] = (out @ self.output[:-1].T) * scale
        to_seen = _times(to_h, self.value.T)
        to_seen /= weight
        to_a = to_seen @ e.transpose(0, 2, 1)
        to_a -= _row_sums(to_seen * seen)
        to_a *= a
        to_asked = to_a @ e
        to_e = a.transpose(0, 2, 1) @ to_seen
        to_e += to_a.transpose(0, 2, 1) @ asked
        to_e[:, STRIDE:] += to_h + _times(to_asked, self.key @ self.query.T)
        flat = lambda x: x.reshape(-1, WIDTH)
        to_match = flat(late).T @ flat(to_asked)
        rows = self.rows[ids.ravel()].astype(np.min_scalar_type(len(self.embed)))  # short numbers are sorted faster
        order = np.argsort(rows, kind="stable")
        used, begins = np.unique(rows[order], return_index=True)
        return [
            used,
            np.add.reduceat(flat(to_e).take(order, axis=0), begins),
            to_e.sum(axis=0),
            to_match @ self.key,
            to_match.T @ self.query,
            flat(seen).T @ flat(to_h),
            to_output,
        ]


_WEIGHTS = ("embed", "place", "query", "key", "value", "output")
_CAUSAL = np.where(np.arange(2 * STRIDE) <= np.arange(STRIDE)[:, None] + STRIDE, 1, 0).astype(np.float32)


def _times(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``x @ weights`` as one product instead of one for each window."""
    return (x.reshape(-1, x.shape[-1]) @ weights).reshape(*x.shape[:-1], -1)


def _row_sums(x: np.ndarray) -> np.ndarray:
    """Sums over the last axis, which is kept; as a product this is faster than ``sum``."""
    return (x.reshape(-1, x.shape[-1]) @ np.ones((x.shape[-1], 1), np.float32)).reshape(*x.shape[:-1], 1)


def _exp(x: np.ndarray) -> np.ndarray:
    """Exponentials in place of ``x``; exponents over 60 count as 60."""
    if not x.size or not x.max() <= 60:
        np.minimum(x, 60, out=x)
    return np.exp(x, out=x)


def _window_starts(firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text of every window, and the window's number within the text."""
    per_text = -(-np.diff(firsts) // STRIDE)
    text = np.repeat(np.arange(len(per_text)), per_text)
    return text, np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)


def _window(ids: np.ndarray, firsts: np.ndarray, end: int, text: np.ndarray, at: np.ndarray) -> tuple:
    """2 * STRIDE inputs of each window, whether it opens its text, and the STRIDE targets (-1 past the text).

    A text's inputs are its subwords one place later, after the ``end`` mark.
    """
    begin, counts = firsts[text][:, None], (firsts[text + 1] - firsts[text])[:, None]
    places = at[:, None] * STRIDE + np.arange(-STRIDE, STRIDE)
    inputs = ids.take(begin + places - 1, mode="clip")
    inputs[places <= 0] = end
    ahead = places[:, STRIDE:]
    return inputs, at == 0, np.where(ahead < counts, ids.take(begin + ahead, mode="clip"), -1)


def _windows(ids: np.ndarray, firsts: np.ndarray, end: int, at_once: int = 192) -> Iterator[tuple]:
    """Every ``_window``, some at a time, with the number of its text."""
    text, at = _window_starts(firsts)
    for i in range(0, len(text), at_once):
        yield *_window(ids, firsts, end, text[i : i + at_once], at[i : i + at_once]), text[i : i + at_once]


def neighbours(ids: np.ndarray, counts: np.ndarray, near: np.ndarray | None = None) -> np.ndarray:
    """How often each subword stands after and before each of the most frequent ones, as (subwords, CLASSES) numbers.

    They are added to ``near`` if that is given.
    """
    own = CLASSES // 2
    rank = np.full(len(counts), -1)
    rank[np.argsort(-counts, kind="stable")[:own]] = np.arange(own)
    near = np.zeros((len(counts), 2 * own), np.int64) if near is None else near
    for here, there, shift in ((ids[1:], ids[:-1], 0), (ids[:-1], ids[1:], own)):
        column = rank[there]
        frequent = np.flatnonzero(column >= 0)
        pairs, n = np.unique(here[frequent].astype(np.int64) * (2 * own) + column[frequent] + shift, return_counts=True)
        near.reshape(-1)[pairs] += n
    return near


def subword_classes(near: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A class for every subword: frequent ones have their own, the others are grouped by their ``neighbours``."""
    own = CLASSES // 2
    rank = np.full(len(counts), -1)
    rank[np.argsort(-counts, kind="stable")[:own]] = np.arange(own)
    near = near.astype(np.float32)
    near = np.sqrt(near / np.maximum(near.sum(axis=1, keepdims=True), 1))
    others = np.argsort(-counts, kind="stable")[own:]
    centers = near[others[: CLASSES - own - 1]].copy()
    seen = near[others].any(axis=1)
    label = np.full(len(others), CLASSES - own - 1)  # never next to a frequent one
    for _ in range(8):
        if not seen.any():
            break
        label[seen] = (near[others[seen]] @ centers.T - (centers**2).sum(axis=1) / 2).argmax(axis=1)
        for c in range(len(centers)):
            if (label == c).any():
                centers[c] = np.average(near[others[label == c]], axis=0, weights=counts[others[label == c]] + 1)
    rank[others] = own + label
    return np.unique(rank, return_inverse=True)[1]  # without empty classes


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    found, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    return found, np.bincount(inverse, np.concatenate(counts)).astype(np.int64)


def read_corpus(texts: DataFrame, tokenizer: str) -> tuple[DataFrame, DataFrame]:
    """How often each word and subword occurs in ``texts`` (``subword``, ``key``, ``n``), and all texts as subwords (``part``, ``ids``).

    Words are given by their hashes; the end of a text counts as a word, too.
    A row of ``ids`` holds many texts, each with its end mark. The rows are
    dealt to as many parts as there are ``ROUNDS`` of training.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, keys, counts = np.zeros(_subwords(tokenizer).end + 1, np.int64), [], []
        part = TaskContext.get().partitionId()
        for batch in batches:
            for start, stop in row_chunks(batch.column("text")):
                words, _, ids, firsts = _texts(batch.column("text").slice(start, stop - start), tokenizer)
                pieces += np.bincount(ids, minlength=len(pieces))
                for some in np.split(ids.astype(_id_type(tokenizer)), firsts[np.arange(1, ROWS) * (stop - start) // ROWS]):
                    if len(some):
                        yield pa.RecordBatch.from_pylist([{"part": part % ROUNDS, "ids": some.tobytes()}], schema=_CORPUS)
                        part += 1
                found = np.unique(np.append(words, np.zeros(stop - start, np.uint64) + np.uint64(_END_WORD)), return_counts=True)
                keys.append(found[0])
                counts.append(found[1])
                if len(keys) >= 8:
                    merged = _merged(keys, counts)
                    keys, counts = [merged[0]], [merged[1]]
                    if len(merged[0]) > 2_000_000:
                        yield rows(False, *merged)
                        keys, counts = [], []
        if keys:
            yield rows(False, *_merged(keys, counts))
        used = np.flatnonzero(pieces)
        yield rows(True, used.astype(np.uint64), pieces[used])

    def rows(subword: bool, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.full(len(keys), subword)), pa.array(keys.view(np.int64)), pa.array(counts),
                pa.nulls(len(keys), pa.int32()), pa.nulls(len(keys), pa.binary()),
            ],
            schema=_CORPUS,
        )

    read = checkpointed(texts.select("text").mapInArrow(count, "subword boolean, key long, n long, part int, ids binary"))
    counts = read.where("ids IS NULL").groupBy("subword", "key").agg(F.sum("n").alias("n"))
    return checkpointed(counts), read.where("ids IS NOT NULL").select("part", "ids")


_CORPUS = pa.schema([("subword", pa.bool_()), ("key", pa.int64()), ("n", pa.int64()), ("part", pa.int32()), ("ids", pa.binary())])


def _id_type(tokenizer: str) -> type:
    return np.uint16 if _subwords(tokenizer).end < 1 << 16 else np.int32


def _read_ids(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[np.ndarray]:
    for batch in batches:
        for ids in batch.column("ids"):
            yield np.frombuffer(ids.as_buffer(), _id_type(tokenizer)).astype(np.int32)


def corpus_neighbours(encoded: DataFrame, counts: np.ndarray, tokenizer: str) -> np.ndarray:
    """The ``neighbours`` of every subword over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near = np.zeros((len(counts), CLASSES // 2 * 2), np.int64)
        last, seen = np.zeros(0, np.int32), 0
        for ids in _read_ids(batches, tokenizer):
            neighbours(np.concatenate([last, ids]), counts, near)
            seen += len(ids)
            last, seen = (ids[-1:], seen) if seen < TASK_SUBWORDS else (ids[:0], 0)
        used = np.flatnonzero(near)
        for at in np.array_split(used, len(used) // 100_000 + 1):
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(near.ravel()[at])], names=["pair", "n"])

    found = encoded.select("ids").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    near = np.zeros(len(counts) * (CLASSES // 2 * 2), np.int64)
    near[found["pair"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return near.reshape(len(counts), -1)


def train_attention(encoded: DataFrame, counts: np.ndarray, tokenizer: str, seed: int = 0) -> AttentionModel:
    """Train on all texts of ``encoded(part, ids)``; ``counts`` has how often each subword occurs there.

    Tasks train side by side on their own texts. After each round their weights
    are averaged, those of a subword by how often each task changed them.
    """
    total = int(counts.sum())
    tasks = max(1, min(encoded.sparkSession.sparkContext.defaultParallelism, math.ceil(total / TASK_SUBWORDS)))
    encoded = encoded.coalesce(tasks)
    classes = subword_classes(corpus_neighbours(encoded, counts, tokenizer), counts)
    in_class = np.bincount(classes, counts + 1)
    draw = np.random.default_rng(seed)
    size = lambda *shape: (draw.normal(size=shape) * 0.2).astype(np.float32)
    rows = np.cumsum(counts > 0) * (counts > 0)
    model = AttentionModel(
        rows, size(rows.max() + 1, WIDTH), size(2 * STRIDE, WIDTH), size(WIDTH, WIDTH), size(WIDTH, WIDTH), size(WIDTH, WIDTH),
        size(WIDTH + 1, len(in_class)), classes, np.log10((counts + 1) / in_class[classes]),
    )
    model.output[-1] = np.log(in_class + 1) - np.log(in_class.sum())
    rounds = 1 if total <= TASK_SUBWORDS else ROUNDS
    passes = 2 if total <= 2 * TASK_SUBWORDS else 1
    for part in range(rounds if total else 0):
        rates = (0.01 * (1 - part / rounds), 0.01 * (1 - (part + 1) / rounds))
        model = _trained(encoded, model, tokenizer, (part, rounds), rates, passes, seed + part)
    return model


def _trained(encoded, model, tokenizer: str, part: tuple[int, int], rates, passes: int, seed: int) -> AttentionModel:
    """``model`` after each task trained it on its texts of every ``part[1]``-th part, from number ``part[0]`` on."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    end = len(model.classes) - 1
    least = 800 * 128 if part[1] == 1 else 0

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = replace(shared.value, **{n: getattr(shared.value, n).copy() for n in _WEIGHTS})
        changed, steps, held = np.zeros(len(own.embed), np.float32), 0, []

        def learn() -> None:
            nonlocal changed, steps
            ids = np.concatenate(held)
            changed += own.train(ids, np.append(0, np.flatnonzero(ids == end) + 1), rates, passes, least, seed)
            steps += len(ids)

        for ids in _read_ids(batches, tokenizer):
            held.append(ids)
            if sum(map(len, held)) >= 2 * TASK_SUBWORDS:
                learn()
                held = []
        if sum(map(len, held)):
            learn()
        others = [getattr(own, n).ravel() for n in _WEIGHTS[1:]]
        sums = np.concatenate([(own.embed * changed[:, None]).ravel(), changed, *(w * steps for w in others), [steps]])
        for i in range(0, len(sums), _SUM_AT_ONCE):
            piece = sums[i : i + _SUM_AT_ONCE].astype(np.float64).tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([i]), pa.array([piece], pa.binary())], names=["at", "sums"])

    def add(pieces: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_buffer(), np.float64) for x in pieces.column("sums"))
        return pa.table({"at": pieces.column("at")[:1], "sums": pa.array([total.tobytes()], pa.binary())})

    own_part = encoded.where(F.col("part") % part[1] == part[0]).select("ids")
    added = own_part.mapInArrow(train, "at long, sums binary").groupBy("at").applyInArrow(add, "at long, sums binary")
    sums = np.frombuffer(b"".join(added.toPandas().sort_values("at")["sums"]), np.float64)
    shared.unpersist()
    shapes = [model.embed.shape, (len(model.embed),), *(getattr(model, n).shape for n in _WEIGHTS[1:]), (1,)]
    cuts = np.cumsum([math.prod(shape) for shape in shapes])[:-1]
    embed, changed, *others, steps = (x.reshape(shape) for x, shape in zip(np.split(sums, cuts), shapes))
    if not steps[0]:  # a few long texts do not fill every part
        return model
    embed = np.where(changed[:, None] > 0, embed / np.maximum(changed, 1)[:, None], model.embed)
    weights = [embed, *(w / steps for w in others)]
    return replace(model, **{n: w.astype(np.float32) for n, w in zip(_WEIGHTS, weights)})


def score_texts(docs: DataFrame, learn: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``docs`` with ``text`` replaced by the scores of its whole text by a model learned from ``learn``.

    Both need ``doc_id`` and ``text``; null texts count as empty. Words are runs
    without ASCII white space, A-Z read as a-z; each text ends in an end mark
    that counts as a word. New columns: ``n_tokens`` and ``n_known`` (words of
    the text, and those that ``learn`` has), ``train_tokens`` (all words of
    ``learn``), ``base_score`` (log10 probability by word frequency, add-one
    smoothed) and ``score`` (log10 probability by the attention model). Columns
    that have these names are replaced. Rows may repeat a doc_id or have none.
    """
    tokenizer = tokenizer or default_tokenizer()
    docs = docs.drop("n_tokens", "n_known", "train_tokens", "base_score", "score")
    counts, encoded = read_corpus(learn, tokenizer)
    words = counts.where("NOT subword").select("key", "n")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    pieces = np.zeros(_subwords(tokenizer).end + 1, np.int64)
    found = counts.where("subword").toPandas()
    pieces[found["key"].to_numpy()] = found["n"].to_numpy()
    frequent = words.where(F.col("n") >= total * MIN_SHARE).toPandas().sort_values("key")
    conf = docs.sparkSession.conf
    before = conf.get(_BATCH)
    conf.set(_BATCH, ROWS_AT_ONCE)
    try:
        model = train_attention(encoded, pieces, tokenizer)
    finally:
        conf.set(_BATCH, before)
    return _scored(docs, words.where(F.col("n") < total * MIN_SHARE), frequent, model, tokenizer, total, distinct)


def _scored(docs, rare, frequent, model, tokenizer, total: int, distinct: int) -> DataFrame:
    names = [c for c in docs.columns if c != "text"]
    shared = docs.sparkSession.sparkContext.broadcast(
        (np.sort(frequent["key"].to_numpy()), frequent["n"].to_numpy(), model)
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, model = shared.value
        logs = np.log10(counts + 1.0)
        ends = np.searchsorted(keys, _END_WORD)
        end_known = ends < len(keys) and keys[ends] == _END_WORD
        for batch in batches:
            for start, stop in row_chunks(batch.column("text")):
                part = batch.slice(start, stop - start)
                words, firsts, ids, inner = _texts(part.column("text"), tokenizer)
                words = words.view(np.int64)
                at = np.minimum(np.searchsorted(keys, words), max(len(keys) - 1, 0))
                hit = keys[at] == words if len(keys) else np.zeros(len(words), bool)
                owner = np.repeat(np.arange(len(part)), np.diff(firsts))
                base = np.bincount(owner[hit], logs[at[hit]], len(part)) + (logs[ends] if end_known else 0.0)
                known = np.bincount(owner[hit], minlength=len(part)) + int(end_known)
                rest = np.concatenate([np.zeros(1, np.int64), np.cumsum(~hit)])[firsts]
                yield pa.RecordBatch.from_arrays(
                    [
                        *(part.column(n) for n in names),
                        pa.array(np.diff(firsts) + 1),
                        pa.array(known.astype(np.int64)),
                        pa.array(base),
                        pa.array(model.log_probabilities(ids, inner)),
                        pa.ListArray.from_arrays(pa.array(rest, pa.int32()), pa.array(words[~hit])),
                    ],
                    names=[*names, "n_tokens", "n_known", "base_score", "score", "_rare"],
                )

    schema = T.StructType([docs.schema[n] for n in names]).add("n_tokens", T.LongType()).add("n_known", T.LongType())
    schema = schema.add("base_score", T.DoubleType()).add("score", T.DoubleType()).add("_rare", T.ArrayType(T.LongType()))
    scored = checkpointed(docs.mapInArrow(score, schema).withColumn("_row", F.monotonically_increasing_id()))
    looked_up = (
        scored.select("_row", F.explode("_rare").alias("key"))
        .join(rare, "key")
        .groupBy("_row")
        .agg(F.count(F.lit(1)).alias("_known"), F.sum(F.log10(F.col("n") + 1)).alias("_logs"))
    )
    n_known = F.col("n_known") + F.coalesce("_known", F.lit(0))
    base = F.col("base_score") + F.coalesce("_logs", F.lit(0.0)) - F.col("n_tokens") * float(np.log10(total + distinct + 1))
    return scored.join(looked_up, "_row", "left").select(
        *[F.col(f"`{n}`") for n in names],
        "n_tokens",
        n_known.alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        "score",
    )
