"""Stretches of text that repeat themselves: loops of generated text, copied table rows, stuttering lists.

A run is a stretch of words with a period: each word equals the one a period
earlier. Every run contains a Lyndon word of the period's length, a word smaller
than all its proper suffixes, that is the longest one to begin at its place when
words are ordered either ascending or descending. So the longest Lyndon words
under both orders, each extended as far as the text repeats, give all runs.

Their lengths come from the first phase of a suffix sorter by grouping
(U. Baier, Linear-time Suffix Sorting, 2016).
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statefold.llm.textbytes import NON_WHITESPACE, joined_bytes, mix, row_chunks, shingle_hashes, span_hashes, word_spans

MIN_WORDS = 24
MIN_REPEATS = 3
RUNS_TYPE = "array<struct<start: bigint, length: bigint, period: bigint>>"
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def lyndon_lengths(symbols: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word that begins at each place.

    Suffixes are grouped by the Lyndon word found for them so far, at first
    their first symbol, and groups lie in the order of these words. The greatest
    group not yet taken is final. Its word is appended to that of the nearest
    place before each member that lies in a smaller group, once for every member
    that has this same place before it; such places form new groups directly
    above their old ones.
    """
    n = len(symbols)
    by_rank = np.argsort(symbols, kind="stable")
    sorted_symbols = symbols[by_rank]
    firsts = np.flatnonzero(np.concatenate([[True], sorted_symbols[1:] != sorted_symbols[:-1]])) if n else np.zeros(0, int)
    sizes = np.diff(np.append(firsts, n))
    group_of, place_of = np.empty(n, np.int64), np.empty(n, np.int64)
    group_of[by_rank] = np.repeat(firsts, sizes)
    place_of[by_rank] = np.arange(n)
    # A group is named by the first of its places in ``ranked``.
    ranked, group, place = by_rank.tolist(), group_of.tolist(), place_of.tolist()
    ends = dict(zip(firsts.tolist(), (firsts + sizes).tolist()))
    word = dict.fromkeys(ends, 1)
    before, lengths = [-1] * n, [0] * n
    top = n
    while top:
        current = group[ranked[top - 1]]
        length = word[current]
        followers: Counter[int] = Counter()
        for i in sorted(ranked[current:top]):
            lengths[i] = length
            j = i - 1
            while j >= 0 and group[j] >= current:
                j = before[j]
            before[i] = j
            if j >= 0:
                followers[j] += 1
        moves = defaultdict(list)
        for j, times in followers.items():
            moves[times, group[j]].append(j)
        # More copies of a greater word make a greater word, so they move up first.
        for times, old in sorted(moves, reverse=True):
            end = new = ends[old]
            for j in moves[times, old]:
                new -= 1
                at, other = place[j], ranked[new]
                ranked[at], place[other] = other, at
                ranked[new], place[j] = j, new
            for j in moves[times, old]:
                group[j] = new
            longer = word[old] + times * length
            ends[old] = new
            ends[new], word[new] = end, longer
        top = current
    return np.array(lengths, np.int64)


class CommonExtensions:
    """How far two places of a string agree, forwards or backwards, for many pairs at once.

    Substrings of each power-of-two length are ranked, so equal ranks mean equal substrings.
    """

    def __init__(self, symbols: np.ndarray):
        ranks = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
        self.ranks, self.size = [ranks], len(symbols)
        width = 1
        while len(ranks) > width and ranks.max() + 1 < len(ranks):
            ranks = np.unique(ranks[:-width] * self.size + ranks[width:], return_inverse=True)[1].astype(np.int64)
            self.ranks.append(ranks)
            width *= 2

    def forwards(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal symbols from ``a`` and ``b`` on, where ``a < b``."""
        return self._extend(a, b, 1)

    def backwards(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal symbols up to, but without, ``a`` and ``b``, where ``a < b``."""
        return self._extend(a, b, -1)

    def _extend(self, a: np.ndarray, b: np.ndarray, direction: int) -> np.ndarray:
        total = np.zeros(len(a), np.int64)
        # The longest width may fit more than once; below it, each fits once at most.
        level = len(self.ranks) - 1
        while level >= 0:
            ranks, width = self.ranks[level], 1 << level
            shift = total if direction > 0 else -total - width
            low, high = a + shift, b + shift
            inside = (low >= 0) & (high < len(ranks))
            equal = np.zeros(len(a), bool)
            equal[inside] = ranks[low[inside]] == ranks[high[inside]]
            total += equal * width
            if level < len(self.ranks) - 1 or not equal.any():
                level -= 1
        return total


def find_runs(symbols: np.ndarray, min_length: int, min_repeats: int) -> list[tuple[int, int, int]]:
    """All runs ``(start, length, period)`` of a string of numbers above 0; each 0 ends a text.

    A run has its smallest period, at least ``min_repeats`` (2 or more) periods
    and ``min_length`` symbols, and its neighbours don't continue it.
    """
    gaps = symbols == 0
    descending = np.where(gaps, 0, symbols.max(initial=0) + 1 - symbols)
    apart = symbols.copy()
    apart[gaps] = -1 - np.arange(gaps.sum())
    common = CommonExtensions(apart)
    found = []
    for ordered in (symbols, descending):
        period = lyndon_lengths(ordered)
        root = np.flatnonzero(~gaps & (np.arange(len(symbols)) + period < len(symbols)))
        period = period[root]
        left = common.backwards(root, root + period)
        length = left + period + common.forwards(root, root + period)
        long = (length >= min_length) & (length >= min_repeats * period)
        found.append(np.stack([(root - left)[long], length[long], period[long]], axis=1))
    return [tuple(run) for run in np.unique(np.concatenate(found), axis=0).tolist()]


def _repetitive(words: np.ndarray, firsts: np.ndarray, min_length: int, min_repeats: int) -> Iterator[tuple[int, int]]:
    """Word ranges that hold all runs: in a run, every few words in a row occur again in the same text.

    ``width`` is the longest piece that a run of any period must repeat. Words
    come as hashes; a chance match makes a range longer, never shorter.
    """
    periods = min_length // min_repeats
    width = 1 + min(min_length - 2 * periods, (min_repeats - 2) * (periods + 1))
    pieces, text = shingle_hashes(words, firsts, width)
    if not len(pieces):
        return
    keys = mix(pieces + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    slots = keys & np.uint64((8 << len(keys).bit_length()) - 1)
    again = np.bincount(slots.astype(np.int64))[slots.astype(np.int64)] > 1
    edges = np.flatnonzero((again[1:] != again[:-1]) | (text[1:] != text[:-1])) + 1
    starts, ends = np.append(0, edges), np.append(edges, len(again))
    keep = again[starts] & (ends - starts >= min_length - width + 1)
    # The first word of a piece, from the piece's number within its text.
    first_piece = np.searchsorted(text, np.arange(len(firsts) - 1))
    for start, end in zip(starts[keep], ends[keep]):
        owner = text[start]
        begin = firsts[owner] + start - first_piece[owner]
        yield int(begin), int(begin + end - start + width - 1)


def runs_of_texts(column: pa.Array, min_length: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, with word numbers from 0, by start and then period."""
    data, offsets = joined_bytes(column)
    starts, ends = word_spans(data, NON_WHITESPACE)
    firsts = np.searchsorted(starts, offsets)
    ranges = list(_repetitive(span_hashes(data, starts, ends), firsts, min_length, min_repeats))
    found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(column))]
    if not ranges:
        return found
    raw, ids, symbols = data.tobytes(), {}, []
    for begin, end in ranges:
        spans = zip(starts[begin:end].tolist(), ends[begin:end].tolist())
        symbols += [ids.setdefault(raw[a:b], len(ids) + 1) for a, b in spans]
        symbols.append(0)
    places = np.cumsum([0] + [end - begin + 1 for begin, end in ranges])
    for start, length, period in find_runs(np.array(symbols, np.int64), min_length, min_repeats):
        k = int(np.searchsorted(places, start, side="right")) - 1
        word = ranges[k][0] + start - int(places[k])
        text = int(np.searchsorted(firsts, word, side="right")) - 1
        found[text].append((word - int(firsts[text]), length, period))
    return [sorted(runs, key=lambda run: (run[0], run[2])) for runs in found]


def collapse(text: str | None, runs: list[tuple[int, int, int]]) -> str:
    """The words of a text, one space between them, with only the first period of each run."""
    words = (text or "").encode().split()
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return b" ".join(words).decode()


def collapse_runs(docs: DataFrame, min_length: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """``docs`` with each run in ``text`` cut to its first period, and a column ``runs``.

    A run has at least ``min_length`` words and ``min_repeats`` (2 or more)
    periods. Words are parted by ASCII whitespace, and one space joins those that
    stay. ``runs`` lists the runs of the text before, by start and then period:
    ``start`` (word number from 0), ``length`` and ``period`` in words. A word
    that follows the first period of any run goes, even where it begins another.

    Null and empty texts become empty, without runs. Rows are judged one by one,
    so ids may repeat or be null. A column of ``docs`` named ``runs`` is replaced.
    """
    rows = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() != "runs"])
    text_at = [c.lower() for c in rows.columns].index("text")

    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in row_chunks(batch.column(text_at)):
                part = batch.slice(start, stop - start)
                texts = part.column(text_at)
                runs = runs_of_texts(texts, min_length, min_repeats)
                columns = list(part.columns)
                columns[text_at] = pa.array([collapse(t, r) for t, r in zip(texts.to_pylist(), runs)], pa.string())
                named = [[dict(zip(("start", "length", "period"), run)) for run in r] for r in runs]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(named, _RUNS)], [*part.schema.names, "runs"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(collapsed, f"{schema}, runs {RUNS_TYPE}")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, the run with most periods, and digests of all runs and of the collapsed text.

    Of runs with equally many periods the first one counts, then the one with
    the shorter period. Without runs its columns are null.
    """
    runs = collapse_runs(docs.select("doc_id", "text"))
    most = F.expr(
        "aggregate(runs, cast(null as struct<start: bigint, length: bigint, period: bigint>), (best, r) -> "
        "if(best is null or r.length * best.period > best.length * r.period, r, best))"
    )
    lines = F.expr("concat_ws('', transform(runs, r -> concat(concat_ws(',', r.start, r.length, r.period), '\\n')))")
    return runs.select("doc_id", "runs", "text", most.alias("most")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
