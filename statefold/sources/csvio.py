"""Reading headered CSV files the way the export tools write them.

Every column is read as text (types are declared or inferred later), quoted
fields may span lines, and the export null tokens become null. Each row gets
an ordinal in file order: with multi-line parsing a file is never split, so
``monotonically_increasing_id`` taken at the scan, per file, follows the
file's line order.

``read_large_csv`` gives the same rows of a file too large for one task. It
splits the file anywhere and then finds out which line breaks lie within quotes.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statefold.functions.text import NULL_TOKENS
from statefold.operators.materialize import checkpointed

# How the export tools write CSV, for Spark's reader: quotes are doubled, and text is kept as it is.
FORMAT = {
    "multiLine": True, "escape": '"', "quote": '"', "encoding": "UTF-8", "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False, "nullValue": "\u0000", "emptyValue": "",
}


def _chosen(present: Sequence[str], columns: Mapping[str, str]) -> dict[str, str]:
    """Column as Spark names it -> wanted name.

    Headers that differ only in case count as repeated, and Spark adds their position to each.
    """
    found = {}
    for header, name in columns.items():
        match = [c for c in present if c == header] or [c for i, c in enumerate(present) if c == f"{header}{i}"]
        if match:
            found[match[0]] = name
    return found


def _without_tokens(names: Iterable[str], null_tokens: Sequence[str]) -> list[Column]:
    tokens = set(null_tokens) | {""}
    return [F.when(F.col(f"`{c}`").isin(*tokens), None).otherwise(F.col(f"`{c}`")).alias(c) for c in names]


def read_csv(
    spark: SparkSession,
    path: str,
    null_tokens: Sequence[str] = NULL_TOKENS,
    ordinal: str = "row_ord",
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Rows of the CSV file(s) at ``path`` as strings, plus ``source_file`` and a 1-based ``ordinal``.

    The ordinal restarts at 1 in every file; it is numbered within each file
    (one partition per file under multi-line parsing). ``columns`` maps the
    header names to read to column names; those that the file lacks are left out.
    """
    raw = spark.read.options(header=True, inferSchema=False, **FORMAT).csv(path)
    cols = {c: c for c in raw.columns} if columns is None else _chosen(raw.columns, columns)
    tagged = raw.select(
        *[F.col(f"`{c}`").alias(name) for c, name in cols.items()],
        F.col("_metadata.file_path").alias("source_file"),
        F.monotonically_increasing_id().alias("_scan_id"),
    )
    cleaned = tagged.select(
        *_without_tokens(cols.values(), null_tokens),
        "source_file",
        F.row_number().over(Window.partitionBy("source_file").orderBy("_scan_id")).cast("bigint").alias(ordinal),
    )
    return cleaned


def _records(spark: SparkSession, path: str) -> DataFrame:
    """The text of every record: ``source_file``, ``number`` (the header is 0) and ``record``.

    A line break lies within a field if an odd number of quotes comes before it.
    Quotes are counted per split of the file, and a running total over the splits,
    one row each, tells where the first record of each split begins. Lines before
    that go to the split that holds the beginning of their record, so each line is
    shuffled once and no task reads more than a split and the end of its last record.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = checkpointed(
        spark.read.option("lineSep", "\n").text(path).select(
            F.col("_metadata.file_path").alias("source_file"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("at"),
            quotes.alias("quotes"),
            F.col("value").isin("", "\r").alias("blank"),
            "value",
        )
    )
    split = ["source_file", "split"]
    earlier = Window.partitionBy("source_file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)

    def before(name: str, window) -> Column:
        return F.coalesce(F.sum(name).over(window), F.lit(0))

    entered = lines.groupBy(*split).agg(F.sum("quotes").alias("quotes")).select(*split, before("quotes", earlier).alias("entry"))
    in_split = Window.partitionBy(*split).orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    counted = lines.select(*split, "at", "blank", before("quotes", in_split).alias("quotes")).join(F.broadcast(entered), split)
    starts = F.when(~F.col("blank") & ((F.col("quotes") + F.col("entry")) % 2 == 0), F.col("at"))
    splits = counted.groupBy(*split).agg(F.min(starts).alias("first"), F.count(starts).alias("records"))
    holder = F.when(F.col("records") > 0, F.col("split"))
    splits = splits.select(
        *split, "first", before("records", earlier).alias("offset"), F.last(holder, ignorenulls=True).over(earlier).alias("previous")
    )

    own = F.coalesce(F.col("at") >= F.col("first"), F.lit(False))
    owned = lines.join(F.broadcast(splits), split).withColumn("owner", F.when(own, F.col("split")).otherwise(F.col("previous")))
    in_owner = Window.partitionBy("source_file", "owner").orderBy("split", "at")
    parity = before("quotes", in_owner.rowsBetween(Window.unboundedPreceding, -1)) % 2
    begun = owned.where(F.col("owner").isNotNull()).withColumn("inside", parity == 1).where("inside OR NOT blank")
    numbered = begun.withColumn("number", F.sum(F.when(F.col("inside"), 0).otherwise(1)).over(in_owner))
    records = numbered.groupBy("source_file", "owner", "number").agg(
        F.array_sort(F.collect_list(F.struct("split", "at", "value"))).alias("lines"),
        F.max(F.when(F.col("split") == F.col("owner"), F.col("offset"))).alias("offset"),
    )
    text = F.regexp_replace(F.array_join("lines.value", "\n"), "\r$", "")
    return records.select("source_file", (F.col("offset") + F.col("number") - 1).alias("number"), text.alias("record"))


def read_large_csv(
    spark: SparkSession,
    path: str,
    null_tokens: Sequence[str] = NULL_TOKENS,
    ordinal: str = "row_ord",
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Like :func:`read_csv`, with many tasks for one file.

    Fields that hold quotes must themselves be quoted, as CSV writers do;
    otherwise quotes don't tell where records end.
    """
    headers = spark.read.options(header=True, inferSchema=False, **FORMAT).csv(path).columns
    cols = {c: c for c in headers} if columns is None else _chosen(headers, columns)
    fields = ", ".join(f"f{i} string" for i in range(len(headers)))
    options = {k: str(v) for k, v in FORMAT.items()} | {"lineSep": "\n"}
    parsed = _records(spark, path).where("number > 0").withColumn("fields", F.from_csv("record", fields, options))
    named = parsed.select(*[F.col(f"fields.f{headers.index(c)}").alias(name) for c, name in cols.items()], "source_file", "number")
    return named.select(*_without_tokens(cols.values(), null_tokens), "source_file", F.col("number").cast("bigint").alias(ordinal))
