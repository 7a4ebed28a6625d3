"""Fetching archives and running place lookups, live or replayed from stored responses.

Live runs call a transport for each distinct request (see
``sources.lookup.call_each``) and append the raw responses to a table before
anything parses them, so a rerun or a task retry never has to call again for
what is stored. Replay runs answer the same requests from the stored tables
with joins, which is how the jobs run offline.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statefold.functions import responses as R
from statefold.operators.materialize import checkpointed
from statefold.operators.relational import broadcast_if_small, pick_by_key
from statefold.plans.archives import latest_downloads, pending_archive_downloads
from statefold.plans.followups import place_profiles
from statefold.plans.listings import newest_archive_links
from statefold.plans.places import kept_hits, pending_details_requests, pending_search_requests
from statefold.sources.lookup import Transport, call_each
from statefold.tables import path_exists, table

RAW_RESPONSE_COLUMNS = ("kind", "request", "response_id", "http_status", "failure_kind", "body")


def fetch_archives(
    spark: SparkSession,
    data_dir: str,
    transport: Transport | None = None,
    partitions: int = 8,
    timeout: float = 300.0,
) -> DataFrame:
    """Download each source's chosen archive link: url, status and content.

    Without a transport the downloads are answered from ``export_archives``
    (latest download of each url); status is 'ok', 'not_downloaded' or, live,
    the HTTP/transport failure.
    """
    links = newest_archive_links(table(spark, data_dir, "listing_pages")).select(F.col("href").alias("url")).distinct()
    if transport is None:
        stored = latest_downloads(table(spark, data_dir, "export_archives")).select("url", "archive_id")
        wanted, _ = broadcast_if_small(links.join(stored, "url", "left"))
        content = table(spark, data_dir, "export_archives").select("archive_id", "content")
        # Only the contents that are wanted leave the scan.
        found = wanted.join(content.join(wanted, "archive_id", "left_semi"), "archive_id", "left")
        return found.select(
            "url",
            F.when(F.col("content").isNotNull(), F.lit("ok")).otherwise(F.lit("not_downloaded")).alias("status"),
            "content",
        )
    fetched = call_each(links, transport, url_col="url", partitions=partitions, timeout=timeout)
    return fetched.select("url", _download_status().alias("status"), _downloaded().alias("content"))


def _download_status() -> Column:
    return (
        F.when(F.col("failure_kind").isNotNull(), F.upper(F.col("failure_kind")))
        .when(F.col("http_status") >= 400, F.lit("HTTP_ERROR"))
        .otherwise(F.lit("ok"))
    )


def _downloaded() -> Column:
    return F.when(_download_status() == "ok", F.col("body"))


def _with_new_ids(rows: DataFrame, stored: DataFrame, name: str) -> DataFrame:
    """``rows`` with ids above those in ``stored``."""
    last = stored.agg(F.max(name)).first()[0] or 0
    return rows.withColumn(name, F.monotonically_increasing_id() + F.lit(last + 1)).select(*stored.columns)


def download_pending_archives(
    spark: SparkSession, data_dir: str, transport: Transport, partitions: int = 8, timeout: float = 300.0, newest_only: bool = False
) -> DataFrame:
    """Download every listed archive without a readable download into ``export_archives``, where ingest reads.

    With ``newest_only``, only those that are some source's newest. Each link is
    fetched once; a failed download is stored without content, so the next run
    tries it again. Returns the links as they were pending.
    """
    pending = checkpointed(pending_archive_downloads(spark, data_dir).where(F.lit(not newest_only) | F.col("is_newest")))
    fetched = call_each(pending.select(F.col("href").alias("url")), transport, url_col="url", partitions=partitions, timeout=timeout)
    rows = fetched.select("url", F.col("fetched_at").alias("downloaded_at"), _downloaded().alias("content"))
    stored = table(spark, data_dir, "export_archives")
    _with_new_ids(rows, stored, "archive_id").write.mode("append").parquet(f"{data_dir}/export_archives.parquet")
    return pending


def _details_params(fields: Column, extra: Mapping[str, str] | None) -> Column:
    """Parameters of a details request for ``place_id``; the caller's ``extra`` ones win over the field mask."""
    given = {k: v for k, v in (extra or {}).items() if k != "place_id"}
    mask = [] if "fields" in given else [F.concat(F.lit("fields="), fields)]
    return F.array(F.concat(F.lit("place_id="), F.col("place_id")), *mask, *[F.lit(f"{k}={v}") for k, v in given.items()])


def complete_place_profiles(
    spark: SparkSession,
    data_dir: str,
    transport: Transport,
    details_url: str,
    fields: str | None = None,
    extra: Mapping[str, str] | None = None,
    partitions: int = 8,
    min_interval: float = 0.1,
) -> DataFrame:
    """Request the fields that no response of a place asked for, and append the answers to ``details_responses``.

    Each place is asked for exactly its missing fields, or for ``fields`` if
    given; ``extra`` request parameters win over both. Returns the merged
    profiles after the run.
    """
    mask = (extra or {}).get("fields") or fields
    missing = place_profiles(spark, data_dir).where(F.size("unrequested") > 0).select(
        "place_id", (F.lit(mask) if mask else F.array_join("unrequested", ",")).alias("fields")
    )
    requests = missing.withColumn("params", _details_params(F.col("fields"), extra))
    called = call_each(requests, transport, url=details_url, params_col="params", partitions=partitions, min_interval=min_interval)
    stored = table(spark, data_dir, "details_responses")
    rows = _with_new_ids(called.withColumn("body", F.col("body").cast("string")), stored, "response_id")
    rows.write.mode("append").parquet(f"{data_dir}/details_responses.parquet")
    return place_profiles(spark, data_dir)


def place_lookup_live(
    spark: SparkSession,
    data_dir: str,
    transport: Transport | None = None,
    search_url: str | None = None,
    details_url: str | None = None,
    out_dir: str | None = None,
    partitions: int = 8,
    min_interval: float = 0.1,
    fields: str | None = None,
    extra: Mapping[str, str] | None = None,
) -> DataFrame:
    """Search, then details for the kept top-five hits; the raw responses of both stages.

    Live (with a transport, endpoints and ``out_dir``): the queries and places
    without a response in the stored tables are looked up. Each distinct search
    request and each place id is called once, and the responses are
    appended under ``out_dir`` before they are parsed; a rerun sends only what
    has no response there either. ``fields`` is the field mask of the details
    requests, ``extra`` their further parameters, which win over it. Replay (no
    transport): each query's and place's latest stored response answers.
    Rows: kind ('search' or 'details'), request (query text or place id),
    response_id, http_status, failure_kind, body.
    """
    if transport is None:
        hits = kept_hits(table(spark, data_dir, "search_responses")).select("place_id").distinct()

        def latest_bodies(name: str, key: str) -> DataFrame:
            """The latest response per key; it is picked without its body, which is then read for these only."""
            rows = table(spark, data_dir, name)
            picked = pick_by_key(rows.select(key, "response_id", "fetched_at"), [key], [F.col("fetched_at"), F.col("response_id")])
            needed, _ = broadcast_if_small(picked if key == "query_id" else picked.join(hits, key, "left_semi"))
            bodies = rows.select("response_id", "http_status", "failure_kind", "body").join(needed, "response_id")
            return bodies.dropDuplicates(["response_id"])  # a response may be stored twice

        search, details = latest_bodies("search_responses", "query_id"), latest_bodies("details_responses", "place_id")
        answered = table(spark, data_dir, "place_queries").select("query_id", "query").join(search, "query_id").select(
            F.lit("search").alias("kind"), F.col("query").alias("request"),
            "response_id", "http_status", "failure_kind", "body",
        )
        detailed = details.select(
            F.lit("details").alias("kind"), F.col("place_id").alias("request"),
            "response_id", "http_status", "failure_kind", "body",
        )
        return answered.unionByName(detailed)
    if not (search_url and details_url and out_dir):
        raise ValueError("a live lookup needs search_url, details_url and out_dir")
    sent = F.array_sort(F.array_union(
        F.col("params"), F.array(F.concat(F.lit("query="), F.coalesce("query", F.lit(""))))
    ))
    requests = pending_search_requests(spark, data_dir).withColumn("sent", sent)
    to_send = requests.select("sent")
    if path_exists(spark, f"{out_dir}/search_calls"):
        to_send = to_send.join(spark.read.parquet(f"{out_dir}/search_calls").select("sent"), "sent", "left_anti")
    called = call_each(to_send, transport, url=search_url, params_col="sent",
                       partitions=partitions, min_interval=min_interval)
    called.write.mode("append").parquet(f"{out_dir}/search_calls")
    stored = spark.read.parquet(f"{out_dir}/search_calls")
    answered = requests.join(stored, "sent")
    as_search = answered.select(
        "query_id", F.xxhash64("query_id", "fetched_at").alias("response_id"), "fetched_at",
        "http_status", "failure_kind", F.col("body").cast("string").alias("body"),
    )
    found = kept_hits(as_search).select("place_id").distinct().join(
        table(spark, data_dir, "details_responses").select("place_id"), "place_id", "left_anti"
    )
    places = found.union(pending_details_requests(spark, data_dir).select("place_id")).distinct()
    detail_requests = places.select("place_id", _details_params(F.lit(fields or R.DEFAULT_DETAILS_FIELDS), extra).alias("params"))
    if path_exists(spark, f"{out_dir}/details_calls"):
        done = spark.read.parquet(f"{out_dir}/details_calls").select("place_id")
        detail_requests = detail_requests.join(done, "place_id", "left_anti")
    details = call_each(detail_requests, transport, url=details_url, params_col="params",
                        partitions=partitions, min_interval=min_interval)
    details.write.mode("append").parquet(f"{out_dir}/details_calls")
    stored_details = spark.read.parquet(f"{out_dir}/details_calls")
    return as_search.join(requests.select("query_id", "query"), "query_id").select(
        F.lit("search").alias("kind"), F.col("query").alias("request"), "response_id", "http_status", "failure_kind", "body",
    ).unionByName(stored_details.select(
        F.lit("details").alias("kind"), F.col("place_id").alias("request"),
        F.xxhash64("place_id", "fetched_at").alias("response_id"), "http_status", "failure_kind",
        F.col("body").cast("string").alias("body"),
    ))
