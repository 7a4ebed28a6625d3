"""The export log: which landed exports are complete, keyless or superseded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statefold.operators.relational import pick_by_key
from statefold.plans.members import MEMBERS, REQUIRED_FILES
from statefold.tables import table


def export_entries(exports: DataFrame) -> DataFrame:
    """One row per export_id, described by its latest log entry.

    Columns: export_id, source, href, export_month, landed_at (latest), members,
    keyless_members (of the latest entry), times_logged, first_landed_at,
    complete (all required members loaded) and ``keyless_<member>``: how many
    entries of the export list that member as keyless (0 means it has a
    state_id column). A count rather than a flag, so that ``== 0`` stays a
    comparison Spark can use to prune partitions of the member tables.
    """
    latest = F.max_by(
        F.struct("source", "href", "export_month", "landed_at", "members", "keyless_members"),
        F.col("landed_at"),
    )
    flags = [F.count_if(F.array_contains("keyless_members", m.file)).alias(f"keyless_{m.name}") for m in MEMBERS]
    agg = exports.groupBy("export_id").agg(
        latest.alias("_latest"),
        F.count(F.lit(1)).alias("times_logged"),
        F.min("landed_at").alias("first_landed_at"),
        *flags,
    )
    complete = F.lit(True)
    for f in REQUIRED_FILES:
        complete = complete & F.coalesce(F.array_contains("_latest.members", f), F.lit(False))
    return agg.select(
        "export_id", "_latest.*", "times_logged", "first_landed_at",
        complete.alias("complete"), *[f"keyless_{m.name}" for m in MEMBERS],
    )


def complete_exports(exports: DataFrame) -> DataFrame:
    """Exports whose latest entry lists all three required members."""
    return export_entries(exports).where(F.col("complete") == F.lit(True))


def newest_complete_per_source(exports: DataFrame) -> DataFrame:
    """Per source: the complete export with the greatest month, then latest landing, then smallest id."""
    complete = complete_exports(exports)
    return pick_by_key(
        complete, ["source"],
        [F.col("export_month"), F.col("landed_at"), -F.col("export_id")],
    )


def export_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per logged export: how often it landed, whether it is complete, what it lacks."""
    entries = export_entries(table(spark, data_dir, "exports"))
    missing = F.filter(
        F.array(*[F.lit(f) for f in REQUIRED_FILES]),
        lambda f: ~F.coalesce(F.array_contains(F.col("members"), f), F.lit(False)),
    )
    return entries.select(
        "export_id", "source", "export_month", "times_logged", "first_landed_at",
        F.col("landed_at").alias("last_landed_at"), "complete",
        missing.alias("missing_members"), "keyless_members",
    )


def member_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (export_id, row_ord) lines per export and member."""
    parts = []
    for m in MEMBERS:
        rows = table(spark, data_dir, m.table).select("export_id", "row_ord").dropDuplicates()
        parts.append(rows.groupBy("export_id").agg(F.count(F.lit(1)).alias("lines")).withColumn("member", F.lit(m.name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def export_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each complete export against its source's previous complete export: member line counts."""
    complete = complete_exports(table(spark, data_dir, "exports"))
    order = Window.partitionBy("source").orderBy("export_month", "landed_at", "export_id")
    paired = complete.select(
        "source", "export_id", F.lag("export_id").over(order).alias("previous_export_id")
    ).where(F.col("previous_export_id").isNotNull())
    members = F.explode(F.array(*[F.lit(m.name) for m in MEMBERS])).alias("member")
    pairs = paired.select("source", "export_id", "previous_export_id", members)
    counts = member_line_counts(spark, data_dir)
    now = counts.select("export_id", "member", F.col("lines"))
    before = counts.select(F.col("export_id").alias("previous_export_id"), "member", F.col("lines").alias("previous_lines"))
    return (
        pairs.join(now, ["export_id", "member"], "left")
        .join(before, ["previous_export_id", "member"], "left")
        .select(
            "source", "export_id", "member", "previous_export_id",
            F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
            F.coalesce("previous_lines", F.lit(0)).cast("bigint").alias("previous_lines"),
        )
    )
