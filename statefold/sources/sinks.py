"""Writing results: headered CSV exports, published snapshots and per-export partitions.

A published result replaces the one before without removing it: every run
writes a version of its own, and readers take the newest complete one. A run
that fails leaves the earlier result in place.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_VERSION = "_published"


def _new_version() -> str:
    """Names that sort by time of writing."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def published(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest complete result that :func:`write_csv` or :func:`publish_snapshot` wrote to ``path``."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    done = [s.getPath() for s in fs.listStatus(root) if fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))]
    return max((p.toString() for p in done), default=None)


def write_csv(df: DataFrame, path: str, headers: Mapping[str, str] | None = None) -> bool:
    """Write ``df`` as headered UTF-8 CSV, as the newest version in the folder ``path``.

    Fields holding commas, quotes or line breaks are quoted with quotes
    doubled; empty text stays empty. Nothing is written when ``df`` has no
    rows. The output is a folder of part files written in parallel, each
    with the header line; :func:`published` finds it. Returns whether anything
    was written.
    """
    if df.isEmpty():
        return False
    headers = dict(headers or {})
    named = df.select(*[F.col(f"`{c}`").alias(headers.get(c, c)) for c in df.columns])
    (
        named.write.mode("errorifexists")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(f"{path}/{_new_version()}")
    )
    return True


def publish_snapshot(df: DataFrame, path: str, name: str = "snapshot") -> dict[str, int]:
    """Publish ``df`` as a Parquet table (columns in order), as the newest version in the folder ``path``.

    :func:`published` finds it. Returns the row count and per-column
    null counts, gathered by an ``Observation`` during the same write rather
    than by a second pass.
    """
    obs = Observation(name)
    metrics = [F.count(F.lit(1)).alias("rows")] + [
        F.count_if(F.col(f"`{c}`").isNull()).alias(f"null:{c}") for c in df.columns
    ]
    df.observe(obs, *metrics).write.mode("errorifexists").parquet(f"{path}/{_new_version()}")
    return dict(obs.get)


def write_by_export(df: DataFrame, path: str, column: str = "export_id") -> None:
    """Append ``df`` to the table at ``path``, partitioned by ``column``; nothing there is removed."""
    df.repartition(column).write.mode("append").partitionBy(column).parquet(path)


def publish_by_export(df: DataFrame, path: str, column: str = "export_id") -> None:
    """Publish ``df`` per export: :func:`read_by_export` then gives these rows for the exports it holds, instead of earlier ones."""
    versioned = df.withColumn(_VERSION, F.lit(_new_version()))
    versioned.repartition(column).write.mode("append").partitionBy(column, _VERSION).parquet(path)


def read_by_export(spark: SparkSession, path: str, column: str = "export_id") -> DataFrame:
    """The newest published rows of every export. Only the partitions that hold them are read."""
    stored = spark.read.parquet(path)
    newest = stored.groupBy(column).agg(F.max(_VERSION).alias(_VERSION))
    return stored.join(newest, [column, _VERSION], "left_semi").drop(_VERSION)


def null_profile(df: DataFrame) -> DataFrame:
    """Row count and per-column null and non-null counts, one row per column."""
    aggs = [F.count(F.lit(1)).alias("rows")] + [F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    per_col = [
        F.struct(F.lit(c).alias("column_name"), F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                 F.col(f"n{i}").alias("null_cells"))
        for i, c in enumerate(df.columns)
    ]
    return wide.select("rows", F.explode(F.array(*per_col)).alias("_c")).select(
        "_c.column_name", "_c.data_type", "rows", "_c.null_cells",
        (F.col("rows") - F.col("_c.null_cells")).alias("non_null_cells"),
    )
