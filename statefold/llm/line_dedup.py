"""Dropping lines that many documents share, such as menus, footers and notices.

Only hashes of lines travel, not texts: they are range-partitioned and sorted
by document, so one pass over each partition meets a line's documents in order
and knows which one keeps it. The outcome is a bitmap per document.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statefold.operators.materialize import checkpointed

# Shorter lines are never dropped, however many documents share them.
MIN_CHARS = 20
# From this many documents on, all but one lose a line.
MIN_DOCS = 3
# Lines of at least HOT_DOCS documents are spread over HOT_SLICES sort groups each. Their totals are
# broadcast, so only the HOT_LINES most frequent are; all others fit one sort group.
HOT_DOCS, HOT_LINES, HOT_SLICES = 1_000, 20_000, 256
WHITESPACE = " \t\n\x0b\f\r"


def _lines(text: Column) -> Column:
    """The lines of a text; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _bare(line: Column) -> Column:
    """The line without surrounding whitespace. Stripping walks over every character, so only lines that need it are stripped."""
    padded = reduce(or_, [line.startswith(c) | line.endswith(c) for c in WHITESPACE])
    return F.when(padded, F.btrim(line, F.lit(WHITESPACE))).otherwise(line)


def _key(line: Column) -> Column:
    """What makes two lines the same: surrounding whitespace and the case of A-Z don't count."""
    bare = _bare(line)
    # Lower-casing is the same and much faster where a line is all ASCII.
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(
        F.translate(bare, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    )


def _hashes(key: Column) -> list[Column]:
    """128 bits, so that different lines don't meet by chance in any corpus."""
    return [F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2")]


def _document(doc_id: str = "doc_id", text: str = "text") -> Column:
    """What tells documents apart and orders them: the id, then a hash of the text."""
    return F.struct(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"))


def keep_bitmaps(docs: DataFrame) -> DataFrame:
    """Which lines to keep of every document that loses any.

    Columns ``doc`` (struct of ``doc_id`` and ``text_hash``), ``n_dropped`` and
    ``keep``: 64 lines to a word, the first line in the lowest bit, 1 for lines
    that stay. Lines beyond the last word stay, and so do all lines of documents
    without a row. Lines of 20 characters or more in three documents or more are
    dropped everywhere but in the last of these documents by id.

    Rows equal in ``doc_id`` and ``text`` are one document. Rows without an id
    come before all others, in the order of their text hashes. Null and empty
    texts have one empty line, which stays. An empty table gives an empty result.
    """
    texts = docs.select(_document().alias("doc"), _lines(F.col("text")).alias("lines"))

    # A key is as long as its bare line; asking that first spares every key a second computation in the filter.
    def long_enough(line: Column) -> Column:
        return F.length(_bare(line)) >= MIN_CHARS

    once = F.array_distinct(F.transform(F.filter("lines", long_enough), _key))
    totals = (
        texts.select("doc", F.explode(once).alias("key"))
        .select("doc", *_hashes(F.col("key")))
        .groupBy("h1", "h2")
        .agg(F.count(F.lit(1)).alias("docs"), F.max("doc").alias("keeper"), F.min("doc").alias("lowest"))
    )
    frequent = totals.where((F.col("docs") >= HOT_DOCS) & (F.col("keeper") != F.col("lowest")))
    hot = checkpointed(frequent.orderBy(F.desc("docs"), "h1", "h2").limit(HOT_LINES).select("h1", "h2", "keeper"))

    placed = (
        texts.select("doc", F.posexplode("lines").alias("pos", "line"))
        .where(long_enough(F.col("line")))
        .select("doc", "pos", *_hashes(_key(F.col("line"))))
        .join(F.broadcast(hot), ["h1", "h2"], "left")
        .withColumn("slice", F.when(F.col("keeper").isNull(), 0).otherwise(F.pmod(F.hash("doc"), F.lit(HOT_SLICES))))
    )
    group = Window.partitionBy("h1", "h2", "slice")
    ranked = placed.repartitionByRange("h1", "h2", "slice").select(
        "doc",
        "pos",
        "keeper",
        F.dense_rank().over(group.orderBy(F.desc("doc"))).alias("nth"),
        F.min("doc").over(group).alias("lowest"),
    )
    # The second document of a line loses it only if there is a third.
    repeated = (F.col("nth") >= MIN_DOCS) | ((F.col("nth") > 1) & (F.col("lowest") < F.col("doc")))
    dropped = ranked.where(F.when(F.col("keeper").isNull(), repeated).otherwise(F.col("doc") != F.col("keeper")))

    words = dropped.groupBy("doc", F.shiftright("pos", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, pos % 64)")).alias("bits")
    )
    sparse = words.groupBy("doc").agg(
        F.sum(F.bit_count("bits")).alias("n_dropped"),
        F.max("word").alias("last"),
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("by_word"),
    )
    return sparse.select(
        "doc", "n_dropped", F.expr("transform(sequence(0, last), w -> ~coalesce(by_word[w], 0L))").alias("keep")
    )


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with each ``text`` reduced to the lines it keeps, and ``n_lines`` (before) and ``n_dropped``.

    Texts that lose nothing stay as they are, but null becomes empty. Columns of
    ``docs`` named like the two counts are replaced. See ``keep_bitmaps``.
    """
    maps = keep_bitmaps(docs).select(F.struct("doc.*").alias("_doc"), F.col("n_dropped").alias("_n"), F.col("keep").alias("_keep"))
    joined = docs.join(
        maps, F.col("doc_id").eqNullSafe(F.col("_doc.doc_id")) & (F.xxhash64("text") == F.col("_doc.text_hash")), "left"
    )
    kept = F.filter(
        _lines(F.col("text")),
        lambda line, i: F.coalesce(F.getbit(F.get("_keep", F.shiftright(i, 6)), i % 64) == 1, F.lit(True)),
    )
    counts = {"n_lines": F.size(_lines(F.col("text"))).cast("long"), "n_dropped": F.coalesce("_n", F.lit(0)).cast("long")}
    text = F.when(F.col("_keep").isNull(), F.coalesce("text", F.lit(""))).otherwise(F.array_join(kept, "\n"))
    others = [text.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns if c.lower() not in counts]
    return joined.select(*others, *[count.alias(name) for name, count in counts.items()])
