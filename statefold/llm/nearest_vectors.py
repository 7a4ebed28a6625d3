"""Exact search for the vectors with the largest inner products, in M-trees.

An M-tree needs a metric, and inner products are none. With one more component
that gives all vectors the same length, though, the largest inner product is
the smallest Euclidean distance. Vectors are cut into trees of bounded size;
each tree is a hierarchy of pages. A page keeps a pivot, the radius that covers
everything below it, and the pivot's distance to that of the page above.
The search opens the most promising page first. The triangle inequality rules
pages out: by the stored distance to the parent even before the distance to
their own pivot is computed.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statefold.operators.materialize import checkpointed

PAGE_ROWS = 256
FAN_OUT = 16
TREE_ROWS = 50_000
# Queries that are broadcast and searched at a time; more take several passes.
QUERY_BLOCK = 20_000


@dataclass
class Node:
    """A page: rows ``start`` to ``stop`` of the tree lie within ``radius`` of ``pivot``."""

    pivot: np.ndarray
    radius: float
    to_parent: float
    start: int
    stop: int
    children: list[Node]


@dataclass
class MTree:
    """Integer vectors ordered by page, their ids, and the common squared length of the extended vectors."""

    ids: np.ndarray
    vectors: np.ndarray
    length2: int
    root: Node

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> MTree:
        squares = (vectors * vectors).sum(axis=1)
        length2 = int(squares.max())
        points = np.column_stack([vectors, np.sqrt(length2 - squares)])
        order = np.arange(len(ids))

        def grow(start: int, stop: int, parent: np.ndarray | None) -> Node:
            rows = points[order[start:stop]]
            pivot = rows[np.square(rows - rows.mean(axis=0)).sum(axis=1).argmin()]
            away = np.sqrt(np.square(rows - pivot).sum(axis=1))
            to_parent = 0.0 if parent is None else float(np.sqrt(np.square(pivot - parent).sum()))
            node = Node(pivot, float(away.max()), to_parent, start, stop, [])
            if stop - start > PAGE_ROWS and node.radius > 0:
                # Spread pivots: each next one is the row farthest from those before.
                nearest, label = away, np.zeros(len(rows), int)
                for k in range(1, FAN_OUT):
                    other = np.sqrt(np.square(rows - rows[nearest.argmax()]).sum(axis=1))
                    label[other < nearest] = k
                    nearest = np.minimum(nearest, other)
                by_label = np.argsort(label, kind="stable")
                order[start:stop] = order[start:stop][by_label]
                cuts = np.searchsorted(label[by_label], np.arange(FAN_OUT + 1)) + start
                node.children = [grow(int(a), int(b), pivot) for a, b in zip(cuts, cuts[1:]) if b > a]
            return node

        root = grow(0, len(ids), None)
        return cls(ids[order], vectors[order], length2, root)

    def search(self, query_id: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The ``k`` best (score, vec_id) of all rows but the query's own, best first, ties to smaller ids."""
        length2 = float(query @ query)
        both = length2 + self.length2
        point = np.append(query, 0.0)
        slack = 1e-6 * (both + 1)

        def best_score(distance: float) -> float:
            """No row at this distance or farther scores more."""
            return (both - max(distance, 0.0) ** 2) / 2 + slack

        best: list[tuple[int, int]] = []  # a heap of (score, -vec_id)

        def hopeless(distance: float) -> bool:
            return len(best) == k and best_score(distance) < best[0][0]

        to_root = float(np.sqrt(np.square(point - self.root.pivot).sum()))
        pages = [(to_root - self.root.radius, 0, to_root, self.root)]
        opened = 1
        while pages:
            nearest, _, to_pivot, node = heapq.heappop(pages)
            if hopeless(nearest):
                break
            for child in node.children:
                if hopeless(abs(to_pivot - child.to_parent) - child.radius):
                    continue
                distance = float(np.sqrt(np.square(point - child.pivot).sum()))
                if not hopeless(distance - child.radius):
                    heapq.heappush(pages, (distance - child.radius, opened, distance, child))
                    opened += 1
            if not node.children:
                ids, scores = self.ids[node.start : node.stop], self.vectors[node.start : node.stop] @ query
                rows = np.flatnonzero((ids != query_id) & (scores >= (best[0][0] if len(best) == k else scores.min())))
                for i in rows[np.lexsort((ids[rows], -scores[rows]))[:k]]:
                    heapq.heappush(best, (int(scores[i]), -int(ids[i])))
                    if len(best) > k:
                        heapq.heappop(best)
        return [(score, -i) for score, i in sorted(best, reverse=True)]


def _matrix(batch: pa.RecordBatch) -> tuple[np.ndarray, list[np.ndarray]]:
    return batch.column("vec_id").to_numpy(), [np.array(v, np.int64) for v in batch.column("vector").to_pylist()]


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trees over the rows of a partition, apart for each number of components."""
    held: dict[int, tuple[list, list]] = {}

    def tree(size: int) -> pa.RecordBatch:
        ids, vectors = held.pop(size)
        packed = pickle.dumps(MTree.of(np.array(ids, np.int64), np.array(vectors)))
        return pa.RecordBatch.from_pydict({"components": pa.array([size], pa.int32()), "tree": [packed]})

    for batch in batches:
        for vec_id, vector in zip(*_matrix(batch)):
            ids, vectors = held.setdefault(len(vector), ([], []))
            ids.append(vec_id)
            vectors.append(vector)
            if len(ids) >= TREE_ROWS:
                yield tree(len(vector))
    for size in list(held):
        yield tree(size)


def integer_vector(vector: Column) -> Column:
    """Components times 256, rounded down; null if the vector or any component is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * 256)))


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Columns ``query_id``, ``rank``, ``vec_id``, ``score``: the ``k`` best rows of ``vectors`` for every query.

    Both tables need ``vec_id`` (integer) and ``embedding`` (array of
    numbers). The score is the inner product of the integer vectors; ties go to
    the smaller vec_id, and a row with the query's own id never matches.
    Vectors with null or non-finite components take no part, and vectors of
    different length do not match. Without other rows a query has no result.
    """
    usable = [
        table.select(F.col("vec_id").cast("long").alias("vec_id"), integer_vector(F.col("embedding")).alias("vector"))
        .where("vec_id IS NOT NULL AND vector IS NOT NULL AND size(vector) > 0")
        for table in (vectors, queries)
    ]
    trees = checkpointed(usable[0].mapInArrow(_build, "components int, tree binary"))
    asked = checkpointed(usable[1])
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    found = None
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)
        matches = trees.repartition(F.xxhash64("tree")).mapInArrow(
            _searcher(part, k), "query_id long, vec_id long, score long"
        )
        found = matches if found is None else found.unionByName(matches)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _searcher(queries: DataFrame, k: int):
    rows = [(row["vec_id"], np.array(row["vector"], np.int64)) for row in queries.toLocalIterator()]
    shared = queries.sparkSession.sparkContext.broadcast(rows)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, packed in zip(batch.column("components").to_pylist(), batch.column("tree")):
                tree = pickle.loads(packed.as_buffer())
                out = [
                    (query_id, vec_id, score)
                    for query_id, query in shared.value
                    if len(query) == size
                    for score, vec_id in tree.search(query_id, query, k)
                ]
                columns = zip(*out) if out else ([], [], [])
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    return search
