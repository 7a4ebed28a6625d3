"""The history of every program over its source's monthly exports, and the current programs of all sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statefold.functions import text as T
from statefold.operators.relational import broadcast_if_small, pick_by_key
from statefold.plans.exports import export_entries
from statefold.plans.members import PROGRAM, cleaned_fields
from statefold.tables import table


def monthly_snapshots(exports: DataFrame) -> DataFrame:
    """Per source and month the export whose programs count, numbered by month within the source (``seq``, ``last_seq``)."""
    entries = export_entries(exports).where(
        F.array_contains("members", PROGRAM.file) & ~F.coalesce(F.array_contains("keyless_members", PROGRAM.file), F.lit(False))
    ).select("source", "export_month", "export_id", "landed_at")
    chosen = pick_by_key(entries, ["source", "export_month"], [F.col("landed_at"), -F.col("export_id")])
    source = Window.partitionBy("source")
    return chosen.select(
        "source", "export_month", "export_id", "landed_at",
        F.row_number().over(source.orderBy("export_month")).alias("seq"), F.count(F.lit(1)).over(source).alias("last_seq"),
    )


def _cleaned() -> list[Column]:
    """A program line's published values."""
    return [T.state_key(F.col("state_id")).alias("state_key"), *cleaned_fields(PROGRAM)]


def program_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every program said, from which month until which, over each source's monthly exports.

    A version ends when a later snapshot of the source changes a value or
    lacks the program. Snapshots are compared by a digest of the cleaned
    values; only the line that opens a version gives its text, so unchanged
    summaries are not shuffled.
    """
    program = table(spark, data_dir, "program_rows").where(~T.is_missing("program_id"))
    values = _cleaned()
    # Adding 0.0 makes a budget of -0 equal to one of 0, as numbers are.
    compared = F.struct(*values[:-1], (values[-1] + F.lit(0.0)).alias("Budget"))
    lines = program.select("export_id", "program_id", "row_ord", F.sha2(F.to_json(compared), 256).alias("digest"))
    snapshots = monthly_snapshots(table(spark, data_dir, "exports"))
    held = pick_by_key(lines, ["export_id", "program_id"], [F.col("row_ord")], largest=False).join(snapshots, "export_id")

    by_month = Window.partitionBy("source", "program_id").orderBy("seq")
    continues = (F.lag("seq").over(by_month) == F.col("seq") - 1) & (F.lag("digest").over(by_month) == F.col("digest"))
    numbered = held.withColumn("_new", F.when(continues, 0).otherwise(1)).withColumn("version", F.sum("_new").over(by_month))
    versions = numbered.groupBy("source", "program_id", "version").agg(
        F.min("export_month").alias("first_month"), F.max("export_month").alias("last_month"),
        F.bool_or(F.col("seq") == F.col("last_seq")).alias("is_current"),
        F.min_by(F.struct("export_id", "row_ord"), "seq").alias("_line"),
    )
    # Only the lines that open a version leave the scan of the texts, unless they are too many.
    opening, _ = broadcast_if_small(versions.select("*", "_line.*").drop("_line"))
    text = program.select("export_id", "row_ord", *values)
    return (
        opening.join(text, ["export_id", "row_ord"])
        .dropDuplicates(["source", "program_id", "version"])  # a line may be landed twice
        .select("source", "program_id", "version", "first_month", "last_month", "is_current", "state_key",
                *[out for out, _, _ in PROGRAM.fields])
    )


def current_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every program that some source's newest snapshot holds, once, and where the sources contradict each other.

    The row comes from the snapshot with the latest month, then the latest landing,
    then the first source. ``conflicts`` names the columns whose values differ
    between sources. Values are compared by hashes, and only the lines shown give
    their text, so texts are neither sorted nor grouped.
    """
    newest = monthly_snapshots(table(spark, data_dir, "exports")).where("seq = last_seq").drop("seq", "last_seq")
    rows = table(spark, data_dir, "program_rows").where(~T.is_missing("program_id")).join(newest.select("export_id"), "export_id", "left_semi")
    names = ["state_key", *[out for out, _, _ in PROGRAM.fields]]
    # Adding 0.0 makes a budget of -0 equal to one of 0, as numbers are.
    compared = [value + F.lit(0.0) if name == "Budget" else value for name, value in zip(names, _cleaned())]
    hashes = [F.struct(F.xxhash64(value).alias("a"), F.xxhash64(F.lit(1), value).alias("b")).alias(f"_{name}") for name, value in zip(names, compared)]
    lines = rows.select("export_id", "program_id", "row_ord", *hashes)
    held = pick_by_key(lines, ["export_id", "program_id"], [F.col("row_ord")], largest=False).join(newest, "export_id")

    shown = F.min_by(F.struct("source", "export_month", "export_id", "row_ord"), F.struct(
        -F.unix_date("export_month"), -F.unix_micros("landed_at"), "source"
    )).alias("_line")
    differs = F.array_compact(F.array(*[F.when(F.min(f"_{name}") != F.max(f"_{name}"), F.lit(name)) for name in names]))
    programs = held.groupBy("program_id").agg(shown, F.count(F.lit(1)).alias("sources"), differs.alias("conflicts"))
    text = rows.select("export_id", "row_ord", *_cleaned())
    lines, _ = broadcast_if_small(programs.select("program_id", "_line.*", "sources", "conflicts"))
    shown = text.join(lines, ["export_id", "row_ord"])
    # A line may be landed twice.
    return shown.select("program_id", "source", "export_month", "sources", "conflicts", *names).dropDuplicates(["program_id"])
