"""Finding benchmark passages in documents with a prefix-filtered set join.

A passage is a window of 13 consecutive item words. A document can hold a
window only if it holds the window's rarest word, so only that word is joined:
its place in the document fixes where the window would start, the document's
length must leave room for it, and the words there are then compared in full.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statefold.operators.materialize import checkpointed

WINDOW_WORDS = 13
# What parts words, after A-Z became a-z: all of ASCII but letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Windows broadcast at a time; a larger benchmark is joined in several passes of this size.
BLOCK_WINDOWS = 200_000
# Shares of contaminated words from which a document counts as contaminated: one in 20.
CONTAMINATED_SHARE = 20


def words(text: Column) -> Column:
    """The words of a text, A-Z in lower case; null for a text without words."""
    # Lower-casing is the same and much faster where a text is all ASCII.
    lower = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    )
    return F.split(F.nullif(F.trim(F.regexp_replace(lower, SEPARATORS, " ")), F.lit("")), " ")


def item_windows(benchmark: DataFrame) -> DataFrame:
    """Distinct windows: ``window`` (array of words) and ``items``, the ids that hold it, as strings."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words(F.col("text")).alias("w")).where(
        "w IS NOT NULL"
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - WINDOW_WORDS + 1, F.lit(1)))
    return (
        items.select("item", "w", F.explode(starts).alias("start"))
        .select("item", F.expr(f"slice(w, start, {WINDOW_WORDS})").alias("window"))
        .groupBy("window")
        .agg(F.collect_set("item").alias("items"))
    )


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Columns ``doc_id``, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256``, ``contaminated`` per document.

    ``n_hit`` counts the document's words that lie inside any occurrence of
    any window, ``n_items`` the items with an occurring window, and
    ``items_sha256`` is the SHA-256 of their ids, sorted as strings and joined
    by commas. A document is contaminated from one hit word in 20 on. An item
    of fewer than 13 words, but not none, is a single window; an item without
    words matches nothing and an item without id adds hits but no item. Null
    and empty documents have no words. Rows that repeat a doc_id, or have none,
    give one row with the hits of all. Other columns are ignored.
    """
    tokens = docs.select("doc_id", words(F.col("text")).alias("w"))
    windows = checkpointed(item_windows(benchmark))
    vocabulary = windows.select(F.explode("window").alias("word")).distinct()
    n_windows = windows.count()

    # Rarity is counted over all documents. Words that no document has stay at 0
    # and rule their windows out at once.
    # Outer explodes keep Spark from splitting each text once more, only to skip empty ones.
    seen = tokens.select(F.explode_outer("w").alias("word"))
    small = n_windows <= BLOCK_WINDOWS
    counts = seen.join(F.broadcast(vocabulary) if small else vocabulary, "word", "left_semi").groupBy("word").count()
    ranked = (
        windows.select("window", "items", F.posexplode("window").alias("offset", "word"))
        .join(counts, "word", "left")
        .groupBy("window", "items")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "offset", "word")).alias("rarest"))
        .where("rarest.n > 0")
        .select("window", "items", "rarest.offset", "rarest.word")
    )
    ranked = checkpointed(ranked)

    # The first word of each document also carries its size, so documents without hits stay.
    placed = tokens.select("doc_id", "w", F.posexplode_outer("w").alias("at", "word"))
    blocks = max(1, math.ceil(n_windows / BLOCK_WINDOWS))
    fits = "at >= offset AND at - offset + size(window) <= size(w) AND slice(w, at - offset + 1, size(window)) = window"
    found = None
    for block in range(blocks):
        part = ranked.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)
        matches = (
            placed.join(F.broadcast(part), "word", "left")
            .withColumn("hit", F.coalesce(F.expr(fits), F.lit(False)))
            .where("hit OR at IS NULL OR at = 0")
            .select(
                "doc_id",
                F.when(F.col("w").isNull(), 0).otherwise(F.size("w")).cast("long").alias("n_words"),
                F.expr("if(hit, named_struct('start', at - offset, 'end', at - offset + size(window)), null)").alias("span"),
                F.expr("if(hit, items, null)").alias("items"),
            )
        )
        found = matches if found is None else found.unionByName(matches)

    hits = found.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.collect_set("span")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    # Overlapping windows count their common words once: add what reaches past the furthest end so far.
    covered = F.expr(
        "aggregate(spans, named_struct('n', 0L, 'upto', 0), (a, s) -> named_struct("
        "'n', a.n + greatest(s.end - greatest(s.start, a.upto), 0), 'upto', greatest(a.upto, s.end)), a -> a.n)"
    )
    return hits.select("doc_id", "n_words", covered.alias("n_hit"), "items").select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (F.col("n_hit") * CONTAMINATED_SHARE >= F.col("n_words"))).alias("contaminated"),
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the contaminated ones. Rows may repeat a doc_id or have none; each is judged by its own text."""
    rows = checkpointed(docs.withColumn("_row", F.monotonically_increasing_id()))
    hits = benchmark_hits(rows.select(F.col("_row").alias("doc_id"), "text"), benchmark)
    bad = hits.where("contaminated").select(F.col("doc_id").alias("_row"))
    return rows.join(bad, "_row", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
