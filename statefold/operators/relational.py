"""Relational building blocks shared by the jobs.

All of them are plain DataFrame compositions. Per-key picks use aggregations
(``max_by``/``min``) rather than windows so that Spark combines map-side: a
key holding a third of all rows is reduced to one row per input partition
before the shuffle, so a hot key never lands whole on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statefold.operators.materialize import checkpointed


# Rows of a few short columns that every executor can hold.
MOST_BROADCAST_ROWS = 1_000_000


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def pick_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], largest: bool = True) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` tuple is greatest (or smallest).

    ``order`` is compared lexicographically, so ``[fetched_at, -page_id]``
    means "latest fetch, then smallest page id". Rows tied on the whole order
    tuple must be copies of each other (the tables promise this for their
    copy keys), so the pick is deterministic.
    """
    value_cols = [c for c in df.columns if c not in keys]
    ordering = F.struct(*_cols(order))
    value = F.struct(*[F.col(c) for c in value_cols])
    agg = F.max_by(value, ordering) if largest else F.min_by(value, ordering)
    return df.groupBy(*keys).agg(agg.alias("_picked")).select(*keys, "_picked.*")


def distinct_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop at-least-once copies: rows equal on ``keys`` are identical, keep one."""
    return df.dropDuplicates(list(keys))


def broadcast_if_small(df: DataFrame, most_rows: int = MOST_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """``df``, computed once, and whether it has few enough rows to be broadcast, in which case it is marked for that."""
    df = checkpointed(df)
    small = df.count() <= most_rows
    return (F.broadcast(df) if small else df), small


def distinct_texts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like :func:`distinct_by` for wide rows of which few have copies: only those are shuffled.

    The repeated keys are found in a scan of the keys alone. If they are too many
    to be broadcast, all rows are shuffled.
    """
    repeated, few = broadcast_if_small(df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n"))
    if not few:
        return distinct_by(df, keys)
    return df.join(repeated, list(keys), "left_anti").unionByName(distinct_by(df.join(repeated, list(keys), "left_semi"), keys))


def sequential_id(df: DataFrame, order_col: str, name: str = "ID") -> DataFrame:
    """Prepend gap-free ids 1..N in ``order_col`` order (which must be unique), however sparse its values.

    A global ``row_number()`` would pull every row into one partition. Instead
    rows are sorted into range partitions of like size and numbered within them;
    a running total of the partitions' sizes, one row each, gives the offsets.
    """
    # Spark's own ids hold the partition in the upper bits and count from 0 within it.
    ranged = df.repartitionByRange(order_col).sortWithinPartitions(order_col)
    placed = checkpointed(ranged.withColumn("_at", F.monotonically_increasing_id())).withColumn("_part", F.shiftright("_at", 33))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size")).select(
        "_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")
    )
    local = F.col("_at") - F.shiftleft("_part", 33)
    return placed.join(F.broadcast(offsets), "_part").select((F.col("_offset") + local + 1).alias(name), *df.columns)


def conform_schema(df: DataFrame, columns: Sequence[str], default=None) -> DataFrame:
    """Select ``columns`` in order; absent ones are added as ``default``. Names match exactly."""
    present = set(df.columns)
    return df.select(*[F.col(f"`{c}`") if c in present else F.lit(default).alias(c) for c in columns])


def drop_if_present(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop listed columns by exact, case-sensitive name (``DataFrame.drop`` ignores case)."""
    gone = set(names)
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in gone])


def ordered_head(df: DataFrame, order_col: str, n: int) -> DataFrame:
    """The first ``n`` rows in ``order_col`` order (a top-n that keeps input order)."""
    return df.orderBy(order_col).limit(n)
