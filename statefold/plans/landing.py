"""Landing downloaded archives: member rows as text plus an export-log entry per source and archive.

Only complete archives (all three members loaded) are landed; incomplete
ones are left out, with no fallback to an older archive. Member rows are
appended partitioned by export, and exports already in the target's export
log are skipped, so landing the same archive again does not double its
lines and nothing landed before is removed. An export's id follows from its
source and link, so a run stopped after writing member rows but before their log
entry lands the same rows again on rerun; such copies are equal on
(export_id, row_ord), which every job collapses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statefold.functions.links import archive_file_month
from statefold.operators.materialize import checkpointed
from statefold.plans.archives import chosen_archives, ingest_status, unlanded_archives
from statefold.plans.listings import candidates_of, links_of
from statefold.plans.members import MEMBERS, PROGRAM, REQUIRED_FILES, header_names
from statefold.sources.csvio import read_large_csv
from statefold.sources.sinks import write_by_export
from statefold.sources.zipcsv import member_records, member_status, read_members
from statefold.tables import path_exists, table


def _landed_rows(records: DataFrame, member, file: str) -> DataFrame:
    cols = ["state_id", *member.raw_columns]
    rows = records.where(F.col("member") == file)
    return rows.select(
        "export_id", "row_ord",
        *[F.try_element_at(F.col("fields"), F.lit(h)).alias(c) for c, h in zip(cols, header_names(member))],
    )


def export_log(spark: SparkSession, *folders: str) -> DataFrame | None:
    """The export logs of the given folders together; None if no folder has one yet."""
    return stacked(spark, "exports", *folders)


def stacked(spark: SparkSession, name: str, *folders: str) -> DataFrame | None:
    """The tables ``name`` of the given folders together, each folder once; None if none has it."""
    found = [table(spark, f, name) for f in dict.fromkeys(folders) if path_exists(spark, f"{f}/{name}.parquet")]
    out = found[0] if found else None
    for other in found[1:]:
        # The key of partitioned tables is read back with the narrowest type that fits.
        out = out.unionByName(other.select(*[F.col(f.name).cast(f.dataType) for f in out.schema]))
    return out


def _sources_of_links(pages: DataFrame) -> DataFrame:
    """(url, source) of every archive link: the source of the latest page that has it, then the first by name."""
    dated = pages.where(F.col("source").isNotNull()).select("page_id", "source", "fetched_at").dropDuplicates(["page_id"])
    links = candidates_of(links_of(pages)).select("page_id", F.col("href").alias("url")).join(dated, "page_id")
    newest = F.min(F.struct((-F.unix_micros("fetched_at")).alias("age"), "source")).alias("by")
    return links.groupBy("url").agg(newest).select("url", "by.source")


def _export_id() -> Column:
    """A positive id that follows from the export's source and link."""
    return F.shiftrightunsigned(F.xxhash64("source", "href"), 1)


def land_exports(spark: SparkSession, data_dir: str, wanted: DataFrame, out_dir: str) -> DataFrame:
    """Land the archives of ``wanted`` (source, page_id, href, export_month, archive_id), one export per row.

    Members go to ``<out_dir>/<member table>.parquet`` (partitioned by
    export_id), log entries to ``<out_dir>/exports.parquet``. An archive that
    several sources link is read once and landed for each. New exports count as
    landed after all those logged before. Returns ``wanted`` with the archives'
    status, as ``ingest_latest_archives`` gives it, and the ``export_id`` of landed ones.
    """
    wanted = checkpointed(wanted)
    archives = table(spark, data_dir, "export_archives").join(wanted, "archive_id", "left_semi")
    read = checkpointed(read_members(archives, REQUIRED_FILES, raw=True))
    status = checkpointed(
        ingest_status(wanted, member_status(read)).withColumn("export_id", F.when(F.col("status") == "loaded", _export_id()))
    )
    landed = status.where(F.col("export_id").isNotNull())
    if landed.isEmpty():
        return status
    records = member_records(read).join(landed.select("archive_id", "export_id"), "archive_id")
    for m, f in zip(MEMBERS, REQUIRED_FILES):
        write_by_export(_landed_rows(records, m, f), f"{out_dir}/{m.table}.parquet")

    before = export_log(spark, data_dir, out_dir)
    last = before.agg(F.max("landed_at")).first()[0] if before is not None else None
    after_last = F.lit(last).cast("timestamp") + F.expr("INTERVAL 1 SECOND")
    keyless = F.array_compact(F.array(*[F.when(F.col(f"keyless_{m.name}") > 0, F.lit(m.file)) for m in MEMBERS]))
    landed.select(
        "export_id", "source", "href", "export_month", F.greatest(F.current_timestamp(), after_last).alias("landed_at"),
        F.array(*[F.lit(f) for f in REQUIRED_FILES]).alias("members"), F.array_sort(keyless).alias("keyless_members"),
    ).write.mode("append").parquet(f"{out_dir}/exports.parquet")
    return status


def land_unlanded(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Restart ingest: land every complete downloaded archive whose link was never landed in ``out_dir`` either.

    Each goes to the source whose page linked it last. Returns the archives with
    their status; 'no_source' marks those that no page with a source links, which stay unlanded.
    """
    linked = _sources_of_links(table(spark, data_dir, "listing_pages"))
    wanted = unlanded_archives(spark, data_dir).join(linked, "url", "left").select(
        "source", F.lit(None).cast("bigint").alias("page_id"), F.col("url").alias("href"),
        archive_file_month(F.col("url")).alias("export_month"), "archive_id",
    )
    log = export_log(spark, out_dir)
    if log is not None:
        wanted = wanted.join(log.select("href"), "href", "left_anti")
    wanted = checkpointed(wanted)
    status = land_exports(spark, data_dir, wanted.where(F.col("source").isNotNull()), out_dir)
    return status.unionByName(wanted.where(F.col("source").isNull()).withColumn("status", F.lit("no_source")), allowMissingColumns=True)


def land_latest(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Land the newest archive of each source (per its latest listing page), when complete.

    Sources that already have a complete export with this link, in ``data_dir`` or
    ``out_dir``, gain none and are left out of the result; the others are returned
    with their archive's status, so that rejected archives can be reported.
    """
    wanted = chosen_archives(spark, data_dir)
    log = export_log(spark, data_dir, out_dir)
    if log is not None:
        complete = [F.coalesce(F.array_contains("members", f), F.lit(False)) for f in REQUIRED_FILES]
        wanted = wanted.join(log.where(complete[0] & complete[1] & complete[2]), ["source", "href"], "left_anti")
    return land_exports(spark, data_dir, wanted, out_dir)


def import_program_csv(spark: SparkSession, csv_path: str, out_path: str) -> DataFrame:
    """Load one CSV file of programs, however large, as a new table at ``out_path``; returns it.

    Columns are ``row_ord`` (the record's number in the file), ``state_id`` and the
    landed program columns, found by their header; missing values are null.
    """
    names = ["state_id", *PROGRAM.raw_columns]
    rows = read_large_csv(spark, csv_path, columns={name: name for name in names})
    absent = [F.lit(None).cast("string").alias(name) for name in names if name not in rows.columns]
    rows.select("*", *absent).select("row_ord", *names).write.parquet(out_path)
    return spark.read.parquet(out_path)
