"""Language identification with n-gram filters that answer for all languages at once.

One Bloom filter holds the frequent byte n-grams of every language. It is
bit-sliced: each slot is a bit mask with one bit per language, so looking up an
n-gram once returns every language that has it. A text's n-grams are counted
per language, the expected number of false positives is taken off, and the
language with the most n-grams left wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statefold.llm.textbytes import joined_bytes, mix, row_chunks
from statefold.operators.materialize import checkpointed

GRAM_BYTES = 4
# A language's n-gram is kept if it makes up this share of all its n-grams,
# so no language can have more than 1 / MIN_SHARE of them.
MIN_SHARE = 1 / 50_000
SLOT_BITS = 20
PROBES = 2
UNKNOWN = "und"
# Share of known n-grams below which a text is taken to be in no learned language.
MIN_SCORE = 0.2
_LANGUAGES_PER_PLANE = 64


def _letter_codes() -> np.ndarray:
    """A random value per byte. A-Z equal a-z; all other ASCII bytes but letters equal a space."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    other = [b for b in range(0x80) if not chr(b).isalpha()]
    codes[other] = codes[0x20]
    codes[65:91] = codes[97:123]
    return codes


_CODES = _letter_codes()


def text_grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the byte n-grams of all texts in order, and the n + 1 positions where each text's begin.

    A space stands before and after each text. Runs of non-letters are left out.
    """
    data, offsets = joined_bytes(column)
    data = np.concatenate([np.full(1, 0x20, np.uint8), data])
    n = max(len(data) - GRAM_BYTES + 1, 0)
    codes = _CODES[data]
    total = np.zeros(n, np.uint64)
    for k in range(GRAM_BYTES):
        total = total * np.uint64(0x5851F42D4C957F2D) + codes[k : k + n]
    blank = codes == _CODES[0x20]
    keep = ~(blank[:n] & blank[1 : n + 1])
    for end in range(GRAM_BYTES - 2):  # n-grams that reach into the next text
        past = offsets[1:] - end - 1
        keep[past[(past >= offsets[:-1]) & (past < n)]] = False
    firsts = np.concatenate([np.zeros(1, np.int64), np.cumsum(keep)])[np.minimum(offsets, n)]
    return mix(total[keep]), firsts


@dataclass(frozen=True)
class LanguageFilter:
    """Languages in sorted order, slots as (planes, 2**SLOT_BITS) bit masks, and each language's false positive rate."""

    languages: list[str]
    slots: np.ndarray
    false_rates: np.ndarray

    @classmethod
    def of(cls, grams: dict[str, np.ndarray]) -> LanguageFilter:
        languages = sorted(grams)
        bits = min(_LANGUAGES_PER_PLANE, max(8, 1 << (max(len(languages), 1) - 1).bit_length()))
        slots = np.zeros((-(-max(len(languages), 1) // bits), 1 << SLOT_BITS), f"u{bits // 8}")
        rates = np.zeros(len(languages))
        for i, language in enumerate(languages):
            plane, bit = slots[i // bits], slots.dtype.type(1 << (i % bits))
            for probe in range(PROBES):
                plane[_slot(grams[language], probe)] |= bit
            rates[i] = ((plane & bit) != 0).mean() ** PROBES
        return cls(languages, slots, rates)

    def shares(self, grams: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Share of each text's n-grams that each language has, corrected for false positives: (texts, languages)."""
        counts = np.diff(firsts)
        out = np.zeros((len(counts), len(self.languages)))
        bits = self.slots.dtype.itemsize * 8
        at = [_slot(grams, probe) for probe in range(PROBES)]
        for p, plane in enumerate(self.slots):
            masks = plane[at[0]]
            for slot in at[1:]:
                masks &= plane[slot]
            for i in range(p * bits, min((p + 1) * bits, len(self.languages))):
                hits = np.zeros(len(masks) + 1, np.int64)
                np.cumsum((masks >> masks.dtype.type(i % bits)) & masks.dtype.type(1), out=hits[1:])
                found = hits[firsts[1:]] - hits[firsts[:-1]]
                false = self.false_rates[i]
                out[:, i] = (found - counts * false) / np.maximum(counts * (1 - false), 1)
        return np.clip(out, 0, 1)


def _slot(grams: np.ndarray, probe: int) -> np.ndarray:
    return ((grams >> np.uint64(probe * SLOT_BITS)) & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int32)


def _merge(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    grams, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    return grams, np.bincount(inverse, weights=np.concatenate(counts)).astype(np.int64)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts per language of one partition, handed on whenever they have grown large."""
    held: dict[str, tuple[list, list]] = {}

    def result(language: str) -> pa.RecordBatch:
        grams, counts = _merge(*held.pop(language))
        return pa.RecordBatch.from_arrays(
            [pa.array([language] * len(grams)), pa.array(grams.view(np.int64)), pa.array(counts)], names=["lang", "gram", "n"]
        )

    for batch in batches:
        for language in pc.unique(batch.column("lang")).to_pylist():
            texts = batch.column("text").filter(pc.equal(batch.column("lang"), language))
            for start, stop in row_chunks(texts):
                grams, counts = np.unique(text_grams(texts.slice(start, stop - start))[0], return_counts=True)
                keys, sums = held.setdefault(language, ([], []))
                keys.append(grams)
                sums.append(counts)
                if len(keys) >= 8:
                    merged = _merge(keys, sums)
                    held[language] = ([merged[0]], [merged[1]])
                    if len(merged[0]) > 2_000_000:
                        yield result(language)
    for language in list(held):
        yield result(language)


def learn_languages(docs: DataFrame) -> LanguageFilter:
    """Learn the n-grams of every non-null ``lang`` from all texts of ``docs(text, lang)``.

    Only n-grams that pass the minimum share reach the driver, at most
    1 / MIN_SHARE per language.
    """
    counts = (
        docs.where("lang IS NOT NULL AND text IS NOT NULL")
        .select(F.col("lang").cast("string").alias("lang"), "text")
        .mapInArrow(_count_grams, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    counts = checkpointed(counts)
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = counts.join(F.broadcast(totals), "lang").where(F.col("n") >= F.col("total") * MIN_SHARE)
    rows = frequent.select("lang", "gram").toPandas()
    return LanguageFilter.of({k: v.to_numpy().view(np.uint64) for k, v in rows.groupby("lang")["gram"]})


def predict_languages(docs: DataFrame, known: LanguageFilter) -> DataFrame:
    """``docs`` with ``text`` replaced by ``lang_pred`` and ``score``; columns that have these names are replaced.

    ``score`` is the share of the text's n-grams that the predicted language
    has, 0 to 1. Ties go to the first language in alphabetical order. Texts
    that are null or hold no letter are ``und`` with score 0, and so is every
    text when no language was learned.
    """
    docs = docs.drop("lang_pred", "score")
    return _with_prediction(docs, known, "lang_pred", "score").drop("text")


def _with_prediction(docs: DataFrame, known: LanguageFilter, language_name: str, score_name: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        labels = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in batches:
            for start, stop in row_chunks(batch.column("text")):
                part = batch.slice(start, stop - start)
                texts = part.column("text")
                best, score = np.full(len(part), len(labels) - 1), np.zeros(len(part))
                if model.languages:
                    shares = model.shares(*text_grams(texts))
                    lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
                    best = np.where(lettered, shares.argmax(axis=1), best)
                    score = np.where(lettered, shares.max(axis=1), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(labels[best], pa.string()), pa.array(score)],
                    names=[*part.schema.names, language_name, score_name],
                )

    schema = T.StructType([*docs.schema.fields])
    return docs.mapInArrow(predict, schema.add(language_name, T.StringType()).add(score_name, T.DoubleType()))


def in_known_language(docs: DataFrame) -> DataFrame:
    """``docs`` whose text is in one of the languages that ``docs`` itself names in ``lang``."""
    predicted = _with_prediction(docs, learn_languages(docs), "_lang_pred", "_score")
    return predicted.where((F.col("_lang_pred") != UNKNOWN) & (F.col("_score") >= MIN_SCORE)).drop("_lang_pred", "_score")
