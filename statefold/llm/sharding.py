"""Splitting a corpus into shards of bounded size with extendible hashing.

Every document hashes to 64 bits. A shard is a prefix of those bits, and a
directory lists the shards. A shard above the byte limit is replaced by the two
that its next bit separates, so only crowded parts of the hash space get longer
prefixes, and adding documents moves only those of the shards that split.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statefold.operators.materialize import checkpointed

SHARD_BYTES = 64 << 20
# Bits added to the directory in one step, beyond those that even shards need.
STEP_BITS = 6


def _prefix(hashed: str, bits: int) -> Column:
    return F.substring(F.lpad(F.bin(F.col(hashed)), 64, "0"), 1, bits)


def _even_depth(total_bytes: int, max_bytes: int) -> int:
    """Bits that even shards need, and some more."""
    return min(64, math.ceil(math.log2(max(1, total_bytes / max_bytes))) + STEP_BITS)


def shard_directory(sizes: DataFrame, max_bytes: int) -> DataFrame:
    """The shards of ``sizes(hash, bytes)``: ``shard`` (bit prefix), ``shard_docs``, ``shard_bytes``."""
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    done, depth = 0, _even_depth(total, max_bytes)
    crowded, parts = sizes, []
    while True:
        # Sums of the finest prefixes give those of all shorter ones.
        cells = crowded.groupBy(_prefix("hash", depth).alias("cell")).agg(
            F.count(F.lit(1)).alias("docs"), F.sum("bytes").alias("bytes")
        )
        levels = (
            cells.select("*", F.explode(F.sequence(F.lit(done), F.lit(depth))).alias("bits"))
            .groupBy(F.expr("substring(cell, 1, bits)").alias("shard"))
            .agg(F.sum("docs").alias("shard_docs"), F.sum("bytes").alias("shard_bytes"))
        )
        fits = (F.col("shard_bytes") <= max_bytes) | (F.col("shard_docs") == 1) | (F.length("shard") == 64)
        levels = checkpointed(levels.withColumn("fits", fits))
        # A shard is a prefix that fits while the one that is a bit shorter does not.
        split = levels.where("NOT fits").select(F.col("shard").alias("parent"))
        first = F.length("shard") == done
        parent = F.when(~first, F.expr("substring(shard, 1, length(shard) - 1)"))
        fitting = levels.where("fits")
        parts.append(
            fitting.where(first).unionByName(
                fitting.where(~first).withColumn("parent", parent).join(split, "parent", "left_semi").drop("parent")
            )
        )
        open_cells = levels.where((F.length("shard") == depth) & ~F.col("fits")).select(F.col("shard").alias("cell"))
        if open_cells.isEmpty():
            break
        crowded = checkpointed(
            crowded.withColumn("cell", _prefix("hash", depth)).join(open_cells, "cell", "left_semi").drop("cell")
        )
        done, depth = depth + 1, min(64, depth + STEP_BITS)
    return reduce(DataFrame.unionByName, parts).drop("fits")


def with_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """``docs`` with ``shard``, ``shard_docs`` and ``shard_bytes``; columns of these names are replaced.

    ``shard`` is a string of 0 and 1, empty when everything fits one shard.
    Sizes are the UTF-8 bytes of ``text``, 0 for null. Every shard holds
    ``max_bytes`` at most, except where it cannot be split: a single larger
    document, or rows that repeat one doc_id (null included), which always
    share a shard.
    """
    docs = docs.drop("shard", "shard_docs", "shard_bytes")
    hashed = F.xxhash64(F.col("doc_id").cast("string"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    sizes = checkpointed(docs.select(hashed.alias("hash"), size.alias("bytes")))
    shards = checkpointed(shard_directory(sizes, max_bytes))

    # One directory entry per prefix of ``depth`` bits: the shard it lies in, or the longer shards within it.
    total = shards.agg(F.sum("shard_bytes")).first()[0] or 0
    depth = _even_depth(total, max_bytes)
    entries = F.when(
        F.length("shard") < depth,
        F.expr(
            f"transform(sequence(0L, shiftleft(1L, {depth} - length(shard)) - 1),"
            f" i -> concat(shard, lpad(bin(i), {depth} - length(shard), '0')))"
        ),
    ).otherwise(F.array(F.substring("shard", 1, depth)))
    directory = (
        shards.select(F.explode(entries).alias("_entry"), F.struct("shard", "shard_docs", "shard_bytes").alias("s"))
        .groupBy("_entry")
        .agg(F.collect_list("s").alias("_shards"))
    )
    bits = F.lpad(F.bin(hashed), 64, "0")
    return (
        docs.withColumns({"_bits": bits, "_entry": F.substring(bits, 1, depth)})
        .join(directory, "_entry")
        .withColumn("_shard", F.expr("filter(_shards, s -> startswith(_bits, s.shard))[0]"))
        .select(*[F.col(f"`{c}`") for c in docs.columns], "_shard.*")
    )


def write_shards(docs: DataFrame, path: str, max_bytes: int = SHARD_BYTES) -> None:
    """Write ``docs`` to ``path``, one folder ``shard=<bits>`` per shard, each written by one task."""
    with_shards(docs, max_bytes).repartition("shard").write.partitionBy("shard").parquet(path)
