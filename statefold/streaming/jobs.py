"""Structured Streaming versions of the lookup and landing monitors.

Every stream reads a stored table as a file stream, keeps its state in the
streaming state store, and writes each micro-batch's changed rows (update
mode) into a table with one part per epoch through ``foreachBatch``. A
micro-batch replayed after a restart from the checkpoint replaces its part, so
a restart neither loses nor doubles rows. The current result is the latest
epoch's row per key, read back with an ordinary batch query; parts are merged
from time to time, so reading does not slow down as epochs add up.

Checkpoints and logs go under the session's ``spark.checkpoint.dir``; only a
local session without one gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statefold.functions import links as L
from statefold.functions import responses as R
from statefold.functions import text as T
from statefold.operators.relational import pick_by_key
from statefold.plans import places
from statefold.plans.master import regional_master
from statefold.plans.members import MASTER_COLUMNS, MEMBERS
from statefold.plans.refresh import publish_master
from statefold.sources.livetable import LiveTable
from statefold.streaming.matches import MOST_PARTS, run_matches

_EPOCH, _PART = "_epoch", "_in"


def stream_root(spark: SparkSession) -> str:
    """Shared folder for stream checkpoints and logs, from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return tempfile.mkdtemp(prefix="statefold-streams-")
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running streams on a cluster")


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def read_stream(spark: SparkSession, data_dir: str, name: str, max_files: int = 1000) -> DataFrame:
    """A stored table as a file stream, in stored (file) order.

    ``<data_dir>/<name>.parquet`` may be a folder of part files that keeps
    growing (each new file is picked up by the next run) or a single file.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))


def run_to_log(stream: DataFrame, log: str, checkpoint: str, keys: list[str]) -> None:
    """Run ``stream`` over everything available, keeping each epoch's rows as a part of the table ``log``.

    Once parts pile up they are merged into one that has each key's latest row.
    """
    live = LiveTable(stream.sparkSession, log)

    def latest(rows: DataFrame) -> DataFrame:
        return _latest(rows, keys).withColumn(_PART, F.lit("merged"))

    def write_epoch(batch: DataFrame, epoch: int) -> None:
        live.commit(batch.withColumns({_EPOCH: F.lit(epoch), _PART: F.lit(str(epoch))}), _PART, {str(epoch): {}})
        live.compact(_PART, "merged", latest, MOST_PARTS)

    query = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_epoch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _latest(rows: DataFrame, keys: list[str]) -> DataFrame:
    return pick_by_key(rows.drop(_PART), keys, [F.col(_EPOCH)])


def latest_per_key(spark: SparkSession, log: str, keys: list[str], schema: str) -> DataFrame:
    """The row from the greatest epoch per key in a stream log (empty with ``schema`` if none)."""
    rows = LiveTable(spark, log).read()
    # None if no micro-batch ran, as the source had no files.
    return spark.createDataFrame([], schema) if rows is None else _latest(rows, keys).drop(_EPOCH)


def _run(spark: SparkSession, name: str, stream: DataFrame, keys: list[str], schema: str, root: str | None = None) -> DataFrame:
    base = f"{root or stream_root(spark)}/{name}"
    run_to_log(stream, f"{base}/log", f"{base}/checkpoint", keys)
    return latest_per_key(spark, f"{base}/log", keys, schema)


def _fresh(spark: SparkSession) -> str:
    return f"{stream_root(spark)}/run-{uuid.uuid4().hex[:12]}"


# ----------------------------------------------------------------- streams

def details_flat_stream(details: DataFrame) -> DataFrame:
    """Every usable details response, flattened (stateless; append).

    The result's place id is in ``responses.RESULT_PLACE_ID``.
    """
    parsed = R.with_parsed(details)
    usable = R.details_usable(F.col("failure_kind"), F.col("http_status"), F.col("body"), F.col("_v"))
    return parsed.where(usable).select("response_id", "place_id", "fetched_at", *R.flatten_details(F.col("_v")))


def stream_details_flat(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Append a flattened row for every usable details response as responses stream in."""
    base = f"{root or _fresh(spark)}/stream_details_flat"
    stream = details_flat_stream(read_stream(spark, data_dir, "details_responses"))
    (
        stream.writeStream.outputMode("append").format("parquet")
        .option("path", f"{base}/out").option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True).start().awaitTermination()
    )
    # Stored under the internal result-id name: Parquet treats place_id and
    # Place_ID as the same column, so the final name is applied on read.
    stored = spark.read.schema(stream.schema).parquet(f"{base}/out")
    return stored.select(
        "response_id", F.col("place_id").alias("requested_place_id"), "fetched_at", *R.place_columns()
    )


def landed_line_counts_stream(program: DataFrame) -> DataFrame:
    lines = program.select("export_id", "row_ord", "state_id").dropDuplicates(["export_id", "row_ord"])
    return lines.groupBy("export_id", T.state_key(F.col("state_id")).alias("state_key")).agg(
        F.count(F.lit(1)).alias("lines")
    )


def stream_landed_line_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Program lines per export and state key as landed lines stream in; copies count once."""
    stream = landed_line_counts_stream(read_stream(spark, data_dir, "program_rows"))
    return _run(spark, "stream_landed_line_counts", stream, ["export_id", "state_key"],
                "export_id bigint, state_key bigint, lines bigint", root or _fresh(spark))


def search_kind_counts_stream(search: DataFrame) -> DataFrame:
    kinds = R.with_parsed(search).select(
        "response_id", R.utc_hour(F.col("fetched_at")).alias("window_start"), places.kind_of().alias("kind")
    )
    return kinds.dropDuplicates(["response_id"]).groupBy("window_start", "kind").agg(
        F.count(F.lit(1)).alias("responses")
    )


def stream_search_kind_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Search responses per UTC hour and outcome kind as they stream in; late rows count in their hour."""
    stream = search_kind_counts_stream(read_stream(spark, data_dir, "search_responses"))
    return _run(spark, "stream_search_kind_counts", stream, ["window_start", "kind"],
                "window_start timestamp, kind string, responses bigint", root or _fresh(spark))


def details_kind_counts_stream(details: DataFrame) -> DataFrame:
    """Details responses per UTC hour and outcome kind, with how many are usable.

    Stored details responses have no copies, so no de-duplication state is
    kept; the only state is one count per (hour, kind).
    """
    parsed = R.with_parsed(details)
    kind = R.response_kind(F.col("failure_kind"), F.col("http_status"), F.col("body"), F.col("_v"))
    usable = R.details_usable(F.col("failure_kind"), F.col("http_status"), F.col("body"), F.col("_v"))
    return parsed.groupBy(R.utc_hour(F.col("fetched_at")).alias("window_start"), kind.alias("kind")).agg(
        F.count(F.lit(1)).alias("responses"), F.count_if(usable).alias("usable")
    )


def stream_details_kind_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Details responses per UTC hour and outcome kind as they stream in; late rows count in their hour."""
    stream = details_kind_counts_stream(read_stream(spark, data_dir, "details_responses"))
    return _run(spark, "stream_details_kind_counts", stream, ["window_start", "kind"],
                "window_start timestamp, kind string, responses bigint, usable bigint", root or _fresh(spark))


def _page_best_link(html: Column) -> Column:
    """The page's valid archive candidate with the greatest month, earliest position on ties."""
    links = L.extract_links(html)
    entries = F.transform(
        links,
        lambda h, i: F.struct(
            L.archive_file_month(h).alias("export_month"), (-(i + 1)).cast("bigint").alias("neg_pos"),
            h.alias("href"), L.is_archive_link(h).alias("ok"),
        ),
    )
    valid = F.filter(entries, lambda e: e["ok"] & e["export_month"].isNotNull())
    return F.array_max(valid)


def latest_archive_stream(pages: DataFrame) -> DataFrame:
    with_best = pages.where(F.col("source").isNotNull()).select(
        "source", "page_id", "fetched_at", _page_best_link(F.col("html")).alias("best")
    )
    return with_best.groupBy("source").agg(
        F.max_by(F.struct("page_id", "best"), F.struct(F.col("fetched_at"), -F.col("page_id"))).alias("_latest")
    )


def stream_latest_archive(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Each source's newest archive link on its latest page, tracked as listing pages stream in."""
    stream = latest_archive_stream(read_stream(spark, data_dir, "listing_pages"))
    latest = _run(spark, "stream_latest_archive", stream, ["source"],
                  "source string, _latest struct<page_id:bigint,best:struct<export_month:date,neg_pos:bigint,href:string,ok:boolean>>",
                  root or _fresh(spark))
    return latest.where(F.col("_latest.best").isNotNull()).select(
        "source", F.col("_latest.page_id").alias("page_id"), (-F.col("_latest.best.neg_pos")).alias("pos"),
        F.col("_latest.best.href").alias("href"), F.col("_latest.best.export_month").alias("export_month"),
    )


def stream_top_place_matches(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Top-five place matches kept current as search and details responses stream in."""
    search, details = (read_stream(spark, data_dir, name) for name in ("search_responses", "details_responses"))
    return run_matches(spark, search, details, f"{root or _fresh(spark)}/stream_top_place_matches")


def stream_regional_master(spark: SparkSession, data_dir: str, root: str | None = None, max_files: int = 1000) -> DataFrame:
    """The published master kept current while exports and their lines stream in.

    The streams tell which exports changed. Only sources whose newest complete
    export is among them are looked at, and only states with changed lines are
    built again. A micro-batch repeated after a stop finds its work done.
    """
    base = f"{root or _fresh(spark)}/stream_regional_master"
    names = ["exports", *[m.table for m in MEMBERS]]
    changes = [read_stream(spark, data_dir, name, max_files).select("export_id") for name in names]
    query = (
        reduce(DataFrame.unionByName, changes)
        .writeStream.option("checkpointLocation", f"{base}/checkpoint")
        .foreachBatch(lambda batch, epoch: publish_master(spark, data_dir, base, touched=batch.distinct()) and None)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    live = LiveTable(spark, f"{base}/master")
    exports = [(source, facts["export_id"]) for source, facts in live.parts().items()]
    published = live.read()
    if published is None:  # nothing has arrived yet
        return regional_master(spark, data_dir).limit(0)
    return published.join(F.broadcast(spark.createDataFrame(exports, "source string, export_id bigint")), "source").select(
        "export_id", *MASTER_COLUMNS
    )
