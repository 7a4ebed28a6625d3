"""Connected components of a table of links, computed with joins and aggregations only."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statefold.operators.materialize import checkpointed

# Links that a task handles at least. Each round shuffles several times, and every task of a shuffle writes files of its own.
TASK_LINKS = 100_000


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``id``, ``component``: every id in ``links(a, b)`` with the smallest id it is connected to.

    Each round points every id at the smallest id among its neighbours and
    links the neighbours to that id instead of to each other, so paths shrink
    by a constant factor and a large group becomes a star. The per-id minimum
    is aggregated before it is joined back, so an id with very many links is
    never gathered in one task. Ends when a round changes no link. An empty
    table gives an empty result; self links and repeated links are allowed.
    Tasks are as many as the links need, so that rounds over few links leave few files.
    """
    edges = checkpointed(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    )
    tasks = max(1, math.ceil(edges.count() / TASK_LINKS))
    edges = edges.coalesce(tasks)
    before = None
    while True:
        # Larger neighbours of each id move to the smallest id near it.
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        # Each id and its smaller neighbours then move to the smallest of them.
        large = large.where("u > v").distinct().coalesce(tasks)
        least = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = checkpointed(
            small.unionByName(least.select("u", F.col("low").alias("v"))).coalesce(tasks).where("u > v").distinct().coalesce(tasks)
        )
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct().coalesce(tasks)
    )
