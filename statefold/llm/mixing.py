"""Mixing sources to target weights by fitting word budgets with subset sums.

Each source has a budget of words. Whole passes over the source come first.
What remains of the budget is filled with one more copy of some documents: the
documents are counted by exact length, every length gives its share, and a
bounded knapsack over the remaining counts closes the last gap to the word.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statefold.operators.materialize import checkpointed

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2
# The knapsack fits gaps of up to this many words to the word and larger ones in coarser units, so its time
# and memory depend on this alone.
KNAPSACK_WORDS = 20_000
# Documents of one source and length that are ranked together.
RANK_GROUP = 1_000


def n_words(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Columns ``source``, ``source_size``, ``target`` from ``sizes(source, size, ...)``.

    Sources in code point order, null last, weigh 3, 1, 2 and so on. Targets
    share 150% of all words by weight; no source gets more than twice its
    words, and what that leaves over is shared again by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    place = (F.row_number().over(by_name) - 1) % len(WEIGHTS)
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (place + 1).cast("int"))
    # In order of room per weight, full sources come first. All others get the same amount per
    # weight: what is left of the total over their weights, at the first source that has room for it.
    capped = sources.withColumn("w", weight).withColumn("room", MAX_REPEATS * F.col("source_size") / F.col("w"))
    order = Window.orderBy("room", F.col("source").isNull(), "source")
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) * TOTAL_SHARE - MAX_REPEATS * F.coalesce(
        F.sum("source_size").over(before), F.lit(0)
    )
    weights = F.sum("w").over(everything) - F.coalesce(F.sum("w").over(before), F.lit(0))
    level = capped.withColumn("level", left / weights).withColumn("n", F.row_number().over(order))
    settled = F.min(F.when(F.col("level") <= F.col("room"), F.struct("n", "level"))).over(everything)["level"]
    target = F.least(MAX_REPEATS * F.col("source_size"), F.coalesce(settled, "room") * F.col("w"))
    return level.select("source", "source_size", target.cast("double").alias("target"))


def fit_lengths(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come as near to ``budget`` as they can.

    ``sizes`` are distinct and positive. Never exceeds ``budget`` or ``counts``.
    """
    total = int((sizes * counts).sum())
    if budget >= total:
        return counts.copy()
    share = (counts * (budget / total)).astype(np.int64) if total else np.zeros_like(counts)
    take, gap = share.copy(), budget - int((sizes * share).sum())
    # Rounding down left less than one document per length. Give some back, spread over all lengths.
    for i in np.argsort((np.arange(len(sizes)) * 0.6180339887498949) % 1.0):
        if gap > KNAPSACK_WORDS and take[i] < counts[i] and sizes[i] <= gap:
            take[i] += 1
            gap -= int(sizes[i])
    if gap > KNAPSACK_WORDS:
        # What is left is longer than the gap, so the documents beyond the shares are chosen together, in units
        # of several words; sizes are rounded up, so that the budget holds.
        room = budget - int((sizes * share).sum())
        unit = -(-room // KNAPSACK_WORDS)
        coarse = share + _knapsack(-(-sizes // unit), counts - share, room // unit)
        if (sizes * coarse).sum() > (sizes * take).sum():
            take, gap = coarse, budget - int((sizes * coarse).sum())
    # The knapsack works with what it may choose anew, so short documents are put back first.
    for i in np.argsort(sizes):
        back = min(int(take[i]), max(KNAPSACK_WORDS - gap, 0) // int(sizes[i]))
        take[i] -= back
        gap += back * int(sizes[i])
    return take + _knapsack(sizes, counts - take, min(gap, KNAPSACK_WORDS))


def _knapsack(sizes: np.ndarray, counts: np.ndarray, room: int) -> np.ndarray:
    """Bounded subset sum: the counts whose words reach the largest total up to ``room``."""
    parts = []
    for i in np.flatnonzero((sizes <= room) & (counts > 0)):
        left, step = min(int(counts[i]), room // int(sizes[i])), 1
        while left > 0:
            parts.append((i, min(step, left)))
            left, step = left - step, step * 2
    reached = np.full(room + 1, -1)
    reached[0] = len(parts)
    for k, (i, n) in enumerate(parts):
        weight = int(sizes[i]) * n
        if weight <= room:
            new = (reached[:-weight] >= 0) & (reached[:-weight] != k) & (reached[weight:] < 0)
            reached[weight:][new] = k
        if reached[room] >= 0:
            break
    chosen, at = np.zeros_like(counts), int(np.flatnonzero(reached >= 0)[-1])
    while at > 0:
        i, n = parts[reached[at]]
        chosen[i] += n
        at -= int(sizes[i]) * n
    return chosen


def _fit_source(rows: pd.DataFrame) -> pd.DataFrame:
    """How many documents of each length of one source get a copy beyond the whole passes."""
    rows = rows.sort_values("size")  # else the choice among equally good fits depends on the order of arrival
    source_size, target = int(rows["source_size"].iloc[0]), float(rows["target"].iloc[0])
    budget = round(target) - int(target // source_size) * source_size
    extra = fit_lengths(rows["size"].to_numpy(), rows["n"].to_numpy(), budget)
    return rows.assign(extra=extra)[["source", "size", "n", "extra"]]


def mixed_copies(docs: DataFrame, seed: int = 0, row: str | None = None) -> DataFrame:
    """Columns ``doc_id``, ``size``, ``source_size``, ``target``, ``copies``, ``taken`` per document.

    ``copies`` is how often the mix takes the document (0, 1 or 2) and
    ``taken`` its words times that. Which documents of a length are taken
    depends on ``seed`` and doc_id only, so reruns agree. Documents without
    words follow the whole passes over their source; a source without any word
    is taken once. Rows that repeat a doc_id or have none count as documents of
    their own; a column ``row`` that tells them apart is kept.
    """
    ids = ["doc_id", *([row] if row else [])]
    sizes = checkpointed(docs.select(*ids, "source", n_words(F.col("text")).alias("size")))
    targets = checkpointed(source_targets(sizes)).withColumnRenamed("source", "_source")
    in_source = F.col("source").eqNullSafe(F.col("_source"))
    lengths = sizes.where("size > 0").groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"))
    fitted = checkpointed(
        lengths.join(targets, in_source)
        .groupBy("source")
        .applyInPandas(_fit_source, "source string, size long, n long, extra long")
    )
    whole = F.coalesce(F.expr("try_divide(target, source_size)").cast("int"), F.lit(1))
    copies = whole + F.col("picked")
    return _with_picks(sizes, fitted, seed, ids).join(targets, in_source).select(
        *ids, "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )


def _with_picks(sizes: DataFrame, fitted: DataFrame, seed: int, ids: list[str]) -> DataFrame:
    """``sizes`` with ``picked``: 1 for the first ``extra`` documents of each source and length in seeded order.

    A length that very many documents share is cut into groups of consecutive
    order. Counts per group tell how many of each are picked, so no task ranks
    more than one group.
    """
    keys = ["source", "size"]
    fitted = fitted.select(*[F.col(k).alias(f"_{k}") for k in keys], "n", "extra")
    order = F.xxhash64(F.lit(seed), F.col("doc_id").cast("string"))
    place = F.shiftrightunsigned(order, 11) / F.lit(float(1 << 53))
    docs = checkpointed(
        sizes.join(fitted, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")), "left")
        .select(*ids, *keys, "n", "extra", order.alias("order"),
                F.floor(place * F.ceil(F.col("n") / RANK_GROUP)).alias("part"))
    )
    some = F.coalesce(F.col("extra").between(1, F.col("n") - 1), F.lit(False))
    in_part = Window.partitionBy(*keys, "part")
    groups = (
        docs.where(some).groupBy(*keys, "part").agg(F.count(F.lit(1)).alias("rows"), F.max("extra").alias("extra"))
    )
    earlier = F.sum("rows").over(Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    wanted = groups.select(
        *[F.col(k).alias(f"_{k}") for k in (*keys, "part")], (F.col("extra") - F.coalesce(earlier, F.lit(0))).alias("want")
    )
    ranked = docs.where(some).join(
        wanted,
        F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")) & (F.col("part") == F.col("_part")),
    )
    first = F.row_number().over(in_part.orderBy("order", *ids)) <= F.col("want")
    all_or_none = F.coalesce(F.col("extra") >= F.col("n"), F.lit(False))
    return (
        ranked.select(*ids, *keys, first.cast("int").alias("picked"))
        .unionByName(docs.where(~some).select(*ids, *keys, all_or_none.cast("int").alias("picked")))
    )


def mixed(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as ``copies`` says. Ids may repeat or be null."""
    rows = checkpointed(docs.withColumn("_row", F.monotonically_increasing_id()))
    taken = mixed_copies(rows, seed, "_row").where("copies > 0").select("_row", F.col("copies").alias("_copies"))
    return (
        rows.join(taken, "_row")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select(*[F.col(f"`{c}`") for c in docs.columns])
    )
