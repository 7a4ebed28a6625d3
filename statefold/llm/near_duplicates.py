"""Near-duplicate documents by weighted Jaccard similarity of their word shingles.

A document is a multiset of five-word shingles. Its signature is a weighted
minwise hash built from Poisson processes: every shingle starts a process per
unit of weight, and each signature component keeps the earliest point that
falls to it. Two documents agree in a component with a probability equal to
their weighted Jaccard similarity. Weights above one are reached through a
hierarchy of blocks [1,2), [2,4), [4,8) ... so a shingle repeated a thousand
times costs ten processes, not a thousand.

Bands of the signature find candidates, and the full multisets decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statefold.operators.components import connected_components
from statefold.llm.textbytes import (
    ALPHANUMERIC,
    joined_bytes,
    mix,
    row_chunks,
    shingle_hashes,
    span_hashes,
    word_spans,
)
from statefold.operators.materialize import checkpointed

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# 26 bands of 5: a pair at similarity 0.8 shares no band once in 30,000 times.
BANDS, ROWS = 26, 5
COMPONENTS = BANDS * ROWS
# Rows of one bucket that are compared with each other at a time.
BLOCK = 512
# In larger buckets that still hold several groups, pairs are settled where they meet; smaller ones return their pairs.
SMALL_BUCKET = 64
# Estimates from signatures have a standard error of about 0.035, so pairs
# this similar by estimate are checked exactly.
CHECK_FROM = 0.65
_FIRST, _NEXT, _LEVEL = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))


def document_shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all texts and the row each belongs to, ordered by row."""
    data, offsets = joined_bytes(column)
    starts, ends = word_spans(data, ALPHANUMERIC)
    words = span_hashes(data, starts, ends)
    return shingle_hashes(words, np.searchsorted(starts, offsets), SHINGLE_WORDS)


def shingle_weights(shingles: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """How often each shingle occurs in its own document, at every occurrence."""
    weights = np.ones(len(shingles), np.int64)
    keys = mix(shingles + owner.astype(np.uint64) * _FIRST)
    ordered = np.sort(keys)
    repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if len(repeated):
        at = np.flatnonzero(np.isin(keys, repeated))
        _, inverse, counts = np.unique(keys[at], return_inverse=True, return_counts=True)
        weights[at] = counts[inverse]
    return weights


def signatures(shingles: np.ndarray, owner: np.ndarray, n_rows: int) -> np.ndarray:
    """The earliest point of every component, as an (n_rows, COMPONENTS) array; infinite for rows without shingles.

    Points are generated in order of time and only up to a limit at which all
    components are almost surely filled; rows with an empty component are
    repeated with twice the limit.
    """
    out = np.full((n_rows, COMPONENTS), np.inf)
    totals = np.bincount(owner, minlength=n_rows)
    weights = shingle_weights(shingles, owner)
    limit = (np.log(COMPONENTS) + 5) / np.maximum(totals, 1)
    todo = totals > 0
    while todo.any():
        pick = todo[owner]
        _earliest_points(shingles[pick], owner[pick], weights[pick], limit, out)
        todo &= np.isinf(out).any(axis=1)
        limit = limit * 2
    return out


def _earliest_points(shingles, owner, weights, limit, out) -> None:
    flat = out.reshape(-1)
    level = 0
    while len(shingles):
        # Level 0 is the weight from 0 to 1, level n that from 2**(n-1) to 2**n.
        low, width = (0, 1) if level == 0 else (1 << (level - 1), 1 << (level - 1))
        state = mix(shingles + np.uint64(level) * _LEVEL)
        row, weight = owner, weights
        time = np.zeros(len(row))
        while len(row):
            state = mix(state + _NEXT)
            # 40 bits give the waiting time, the rest the component; a second draw gives the place in the block.
            uniform = ((state >> np.uint64(24)).astype(np.float64) + 0.5) * 2.0**-40
            time = time - np.log(uniform) / (COMPONENTS * width)
            live = time < limit[row]
            state, row, weight, time = state[live], row[live], weight[live], time[live]
            component = ((state & np.uint64(0xFFFFFF)) * np.uint64(COMPONENTS)) >> np.uint64(24)
            at = row * COMPONENTS + component.astype(np.int64)
            if width == 1:
                np.minimum.at(flat, at, time)
            else:
                inside = low + (mix(state + _FIRST) % np.uint64(width)).astype(np.int64) < weight
                np.minimum.at(flat, at[inside], time[inside])
        level += 1
        more = weights > (1 << (level - 1))
        shingles, owner, weights = shingles[more], owner[more], weights[more]


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in row_chunks(batch.column("text")):
            part = batch.slice(start, stop - start)
            shingles, owner = document_shingles(part.column("text"))
            n = len(part)
            sketch = signatures(shingles, owner, n)
            bits = mix(sketch.view(np.uint64))
            powers = np.array([pow(int(_NEXT), k + 1, 1 << 64) for k in range(ROWS)], np.uint64)
            bands = mix((bits.reshape(n, BANDS, ROWS) * powers).sum(axis=2) + np.arange(BANDS, dtype=np.uint64))
            # Order-free sums over all occurrences: equal exactly for equal multisets.
            firsts = np.searchsorted(owner, np.arange(n + 1))
            sums = []
            for salt in (_FIRST, _LEVEL):
                total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles + salt))])
                sums.append((total[firsts[1:]] - total[firsts[:-1]]).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(np.diff(firsts), pa.int64()),
                    pa.array(sums[0]),
                    pa.array(sums[1]),
                    pa.ListArray.from_arrays(
                        pa.array(np.arange(0, n * BANDS + 1, BANDS), pa.int32()), pa.array(bands.view(np.int64).ravel())
                    ),
                    pa.array([row.tobytes() for row in (bits >> np.uint64(56)).astype(np.uint8)], pa.binary()),
                ],
                names=["doc_id", "n_shingles", "sum1", "sum2", "bands", "sketch"],
            )


def _strongest_links(sketches: np.ndarray) -> tuple[list[tuple[int, int]], int]:
    """A tree over the rows that joins similar rows through their strongest links, and the most typical row.

    Links of near-certain similarity count as equally strong; among them the
    one to the more typical row wins, so a group of copies becomes a star.
    """
    n = len(sketches)
    likeness = np.empty((n, n), np.float32)
    for i in range(n):
        likeness[i] = (sketches == sketches[i]).mean(axis=1)
    typical = likeness.sum(axis=1)
    strength = np.minimum(likeness, 0.92) + 1e-4 * typical / n  # column j: a link to row j
    center = int(typical.argmax())
    best, parent = strength[:, center], np.full(n, center)
    waiting = np.ones(n, bool)
    waiting[center] = False
    links = []
    for _ in range(n - 1):
        i = int(np.where(waiting, best, -1.0).argmax())
        waiting[i] = False
        if likeness[i, parent[i]] >= CHECK_FROM:
            links.append((i, int(parent[i])))
        closer = strength[:, i] > best
        best, parent = np.where(closer, strength[:, i], best), np.where(closer, i, parent)
    return links, center


def _candidate_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links to check, from rows sorted by bucket. A bucket above BLOCK rows is cut into
    blocks, each of which starts with the most typical row of the one before."""
    bucket, ids, rows = None, [], []

    def links() -> tuple[list[tuple[int, int]], int]:
        matrix = np.frombuffer(b"".join(rows), np.uint8).reshape(len(rows), COMPONENTS)
        if len(rows) == 2:
            return ([(0, 1)] if (matrix[0] == matrix[1]).mean() >= CHECK_FROM else []), 0
        return _strongest_links(matrix)

    for batch in batches:
        found: set[tuple[int, int]] = set()
        for key, doc_id, sketch in zip(*(batch.column(c).to_pylist() for c in ("bucket", "doc_id", "sketch"))):
            if key != bucket or len(ids) == BLOCK:
                center = 0
                if len(ids) > 1:
                    tree, center = links()
                    found.update((min(ids[i], ids[j]), max(ids[i], ids[j])) for i, j in tree)
                ids, rows = ([ids[center]], [rows[center]]) if key == bucket else ([], [])
                bucket = key
            ids.append(doc_id)
            rows.append(sketch)
        yield _pairs(found)
    if len(ids) > 1:
        yield _pairs({(min(ids[i], ids[j]), max(ids[i], ids[j])) for i, j in links()[0]})


def _unjoined_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All pairs of different groups that are similar by estimate, from rows sorted by bucket and pair of blocks."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    found: set[tuple[int, int]] = set()
    for (_, low, high), block in groupby(rows, lambda row: row[:3]):
        block = list(block)
        left, right = ([row[4:] for row in block if row[3] == side] for side in (low, high))
        if not left or not right:
            continue
        ids, groups, sketches = zip(*right)
        groups = np.array(groups)
        matrix = np.frombuffer(b"".join(sketches), np.uint8).reshape(len(right), COMPONENTS)
        for doc_id, group, sketch in left:
            alike = (matrix == np.frombuffer(sketch, np.uint8)).mean(axis=1) >= CHECK_FROM
            found.update((min(doc_id, ids[j]), max(doc_id, ids[j])) for j in np.flatnonzero(alike & (groups != group)))
            if len(found) >= 100_000:
                yield _pairs(found)
                found = set()
    yield _pairs(found)


def _doubtful_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Those rows of each pair of blocks that resemble a row of another group there by estimate; rows come in the order of their blocks."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for (_, low, high), block in groupby(rows, lambda row: row[:3]):
        block = list(block)
        _, _, _, sides, _, groups, sketches = zip(*block)
        sides, groups = np.array(sides), np.array(groups)
        matrix = np.frombuffer(b"".join(sketches), np.uint8).reshape(len(block), COMPONENTS)
        right, keep = np.flatnonzero(sides == high), np.zeros(len(block), bool)
        for i in np.flatnonzero(sides == low):
            others = right[groups[right] != groups[i]]
            near = others[(matrix[others] == matrix[i]).mean(axis=1) >= CHECK_FROM]
            keep[near] = True
            keep[i] |= len(near) > 0
        columns = zip(*(block[i] for i in np.flatnonzero(keep)))
        if keep.any():
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=_BLOCK_COLUMNS)


_BLOCK_COLUMNS = ["bucket", "low", "high", "own", "doc_id", "group", "sketch"]


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of each document as a sorted set, in which the n-th copy of a shingle is an element of its own."""
    for batch in batches:
        for start, stop in row_chunks(batch.column("text")):
            part = batch.slice(start, stop - start)
            shingles, owner = document_shingles(part.column("text"))
            order = np.lexsort((shingles, owner))
            shingles, owner = shingles[order], owner[order]
            first = np.ones(len(shingles), bool)
            first[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
            copy = np.arange(len(shingles)) - np.flatnonzero(first)[np.cumsum(first) - 1]
            elements = mix(shingles + copy.astype(np.uint64) * _NEXT)
            elements = elements[np.lexsort((elements, owner))]
            bounds = np.searchsorted(owner, np.arange(len(part) + 1))
            sets = [elements[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sets, pa.binary())], names=["doc_id", "shingles"])


def _joining_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of sufficient similarity that join two groups, from rows like those of :func:`_unjoined_pairs` with shingles.

    Groups that a link has joined count as one from then on, so a pair of blocks gives fewer links than it has rows.
    """
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for (_, low, high), block in groupby(rows, lambda row: row[:3]):
        block = list(block)
        left, right = ([row[4:] for row in block if row[3] == side] for side in (low, high))
        if not left or not right:
            continue
        joined: dict[int, int] = {}

        def group_of(group: int) -> int:
            while group in joined:
                group = joined[group]
            return group

        ids, groups, sketches, sets = zip(*right)
        groups, sets = np.array(groups), [np.frombuffer(x, np.uint64) for x in sets]
        matrix = np.frombuffer(b"".join(sketches), np.uint8).reshape(len(right), COMPONENTS)
        links: set[tuple[int, int]] = set()
        for doc_id, group, sketch, own in left:
            near = np.flatnonzero(((matrix == np.frombuffer(sketch, np.uint8)).mean(axis=1) >= CHECK_FROM) & (groups != group_of(group)))
            if not len(near):
                continue
            own = np.frombuffer(own, np.uint64)
            sizes = np.array([len(sets[j]) for j in near])
            others = np.concatenate([sets[j] for j in near])
            held = own[np.minimum(np.searchsorted(own, others), len(own) - 1)] == others
            shared = np.add.reduceat(held.astype(np.int64), np.cumsum(sizes) - sizes)
            for j in near[shared / (len(own) + sizes - shared) >= SIMILARITY]:
                old, new = int(groups[j]), group_of(group)
                if old != new:
                    links.add((min(doc_id, ids[j]), max(doc_id, ids[j])))
                    joined[old] = new
                    groups[groups == old] = new
        yield _pairs(links)


def _pairs(found: set[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(sorted(found), np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def multiset_similarity(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Exact weighted Jaccard similarity of each pair of texts; 0 where both have no words."""
    n = len(left)
    (a, owner_a), (b, owner_b) = document_shingles(left), document_shingles(right)
    keys = np.concatenate([mix(s + o.astype(np.uint64) * _FIRST) for s, o in ((a, owner_a), (b, owner_b))])
    owner = np.concatenate([owner_a, owner_b])
    _, first, inverse = np.unique(keys, return_index=True, return_inverse=True)
    count_a = np.bincount(inverse[: len(a)], minlength=len(first))
    count_b = np.bincount(inverse[len(a) :], minlength=len(first))
    shared = np.bincount(owner[first], weights=np.minimum(count_a, count_b), minlength=n)
    either = np.bincount(owner[first], weights=np.maximum(count_a, count_b), minlength=n)
    return shared / np.maximum(either, 1)


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in row_chunks(batch.column("text_a")):
            part = batch.slice(start, stop - start)
            keep = pa.array(multiset_similarity(part.column("text_a"), part.column("text_b")) >= SIMILARITY)
            yield part.select(["a", "b"]).filter(keep)


def _texts_of(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of ``texts`` whose doc_id is in ``ids``. Few ids are sent to the texts, so that only texts to compare are shuffled."""
    ids = checkpointed(ids.distinct())
    return texts.join(F.broadcast(ids) if ids.count() <= 1_000_000 else ids, "doc_id", "left_semi")


def _exact_links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of ``pairs(a, b)`` whose texts are similar enough."""
    texts = _texts_of(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), texts)
    return checkpointed(
        pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        .mapInArrow(_verified, "a long, b long")
    )


def _links_between_groups(members: DataFrame, first: DataFrame, groups: DataFrame, checked: DataFrame, texts: DataFrame) -> DataFrame:
    """Links that still join two of ``groups(id, component)``, from all pairs of a bucket that are not yet ``checked``.

    A bucket is cut into blocks, and each pair of blocks is compared on its
    own, so no task holds a whole large bucket. Links grow with the rows, not with
    the square of a bucket, however many texts are almost similar enough.
    """
    grouped = members.join(groups, F.col("doc_id") == F.col("id"), "left").select(
        "bucket", "doc_id", F.coalesce("component", "doc_id").alias("group")
    )
    parted = (
        grouped.groupBy("bucket")
        .agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count(F.lit(1)).alias("n"))
        .where("low < high")
        .select("bucket", F.ceil(F.col("n") / BLOCK).alias("blocks"), (F.col("n") > SMALL_BUCKET).alias("large"))
    )
    blocks = (
        grouped.join(parted, "bucket")
        .withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .join(first.select("doc_id", "sketch"), "doc_id")
        .select("bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "doc_id", "group", "sketch", "large")
    )
    blocks = checkpointed(blocks)
    # Most rows of a large bucket are of one group and resemble no other, so their shingles stay where they are.
    crowded = checkpointed(
        blocks.where("large")
        .select(*_BLOCK_COLUMNS)
        .repartition("bucket", "low", "high")
        .sortWithinPartitions("bucket", "low", "high")
        .mapInArrow(_doubtful_rows, "bucket long, low long, high long, own long, doc_id long, group long, sketch binary")
    )
    sets = _texts_of(crowded.select("doc_id"), texts).mapInArrow(_shingle_sets, "doc_id long, shingles binary")
    settled = checkpointed(
        crowded.join(sets, "doc_id")
        .select(*crowded.columns, "shingles")
        .repartition("bucket", "low", "high")
        .sortWithinPartitions("bucket", "low", "high")
        .mapInArrow(_joining_links, "a long, b long")
    )
    pairs = (
        blocks.where("NOT large").drop("large").repartition("bucket", "low", "high")
        .sortWithinPartitions("bucket", "low", "high")
        .mapInArrow(_unjoined_pairs, "a long, b long")
        .distinct()
        .join(checked, ["a", "b"], "left_anti")
    )
    # Texts whose lengths differ too much cannot be similar enough.
    size = lambda side: first.select(F.col("doc_id").alias(side), F.col("n_shingles").alias(f"n_{side}"))
    pairs = pairs.join(size("a"), "a").join(size("b"), "b")
    pairs = checkpointed(pairs.where(F.least("n_a", "n_b") >= F.greatest("n_a", "n_b") * (SIMILARITY - 1e-9)).select("a", "b"))
    return settled.unionByName(_exact_links(pairs, texts))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Columns ``doc_id``, ``group_id``, ``n_shingles``: the group of every document.

    ``docs`` needs ``doc_id`` (integer, unique) and ``text``; other columns
    are ignored. Documents are linked from a weighted Jaccard similarity of
    0.8 on, over runs of five words; words are letters and digits, A-Z read as
    a-z. A group is a connected set of links and is named by its smallest
    doc_id. Texts of fewer than five words are one shingle. Texts without
    words, empty or null, are alone in their groups.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = checkpointed(
        texts.mapInArrow(
            _sketches,
            "doc_id long, n_shingles long, sum1 long, sum2 long, bands array<long>, sketch binary",
        )
    )
    # Equal multisets form one class; only its smallest document is compared further.
    same = ["n_shingles", "sum1", "sum2"]
    classes = checkpointed(
        sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("class_id"))
    )
    first = sketches.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")
    banded = first.select("doc_id", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    members = checkpointed(banded.join(shared, "bucket"))
    # The second key keeps alike sketches of a hot bucket side by side when it spans partitions.
    pairs = (
        members.join(first.select("doc_id", "sketch"), "doc_id")
        .repartitionByRange("bucket", "sketch")
        .sortWithinPartitions("bucket", "sketch", "doc_id")
        .mapInArrow(_candidate_links, "a long, b long")
        .distinct()
    )
    pairs = checkpointed(pairs)
    groups = connected_components(_exact_links(pairs, texts))
    # A strong estimate can hide a weaker one that holds, so all other pairs between groups are checked, too.
    more = _links_between_groups(members, first, groups, pairs, texts)
    groups = connected_components(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(more))
    named = classes.join(groups, F.col("class_id") == F.col("id"), "left").select(
        *same, F.coalesce("component", "class_id").alias("group_id")
    )
    return sketches.select("doc_id", *same).join(named, same, "left").select(
        "doc_id", F.coalesce("group_id", "doc_id").alias("group_id"), "n_shingles"
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group: the one with the smallest doc_id, or any if none has one.

    Rows may repeat a doc_id or have none; each is judged by its own text.
    """
    rows = checkpointed(docs.withColumn("_row", F.monotonically_increasing_id()))
    groups = near_duplicate_groups(rows.select(F.col("_row").alias("doc_id"), "text"))
    first = F.min(F.struct(F.col("id").isNull().alias("without"), "id", "_row"))
    kept = (
        groups.select(F.col("doc_id").alias("_row"), "group_id")
        .join(rows.select("_row", F.col("doc_id").alias("id")), "_row")
        .groupBy("group_id")
        .agg(first.alias("first"))
        .select("first._row")
    )
    return rows.join(kept, "_row", "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns])
