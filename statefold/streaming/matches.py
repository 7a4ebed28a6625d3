"""Place matches that stay current while search and details responses arrive.

Every micro-batch is stored, reduced to hits and details. Its hits are joined to
the details known by then, and its details to the hits of earlier micro-batches.
A new response therefore yields only the rows it changes, and earlier hits and
details are not joined to each other again. Stored responses and matches have
one part per micro-batch each, merged into a single part from time to time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from statefold.functions import responses as R
from statefold.operators.relational import pick_by_key
from statefold.operators.skew import salted_lookup_join
from statefold.plans import places
from statefold.sources.livetable import LiveTable

# Parts that pile up before they are merged into one.
MOST_PARTS = 20

HIT = ["query_id", "rank", "searched_at", "search_id"]


def match_events(search: DataFrame, details: DataFrame) -> DataFrame:
    """Hits and details in one table; hits have no ``details_id``.

    Every search response also gives a row of rank 0 without a place: it tells
    that the query's earlier hits no longer count, even if no new one was kept.
    """
    found = places.search_summary(search)
    none = F.array(F.struct(F.lit(0).cast("bigint").alias("rank"), F.lit(None).cast("string").alias("place_id")))
    hits = found.select(
        "query_id", F.unix_micros("fetched_at").alias("searched_at"), F.col("response_id").alias("search_id"),
        F.explode(F.concat(none, F.coalesce("hits", F.array().cast(found.schema["hits"].dataType)))).alias("hit"),
    ).select("hit.place_id", "query_id", "hit.rank", "searched_at", "search_id")
    known = places.details_summary(details).where(F.col("place_id").isNotNull()).select(
        "place_id", F.unix_micros("fetched_at").alias("detailed_at"), F.col("response_id").alias("details_id"), "usable", "flat.*",
    )
    return hits.unionByName(known, allowMissingColumns=True)


def _hits(events: DataFrame) -> DataFrame:
    return events.where("details_id IS NULL").select("place_id", *HIT)


def _latest_details(events: DataFrame) -> DataFrame:
    return pick_by_key(events.where("details_id IS NOT NULL").drop(*HIT), ["place_id"], [F.col("detailed_at"), F.col("details_id")])


def changed_matches(new: DataFrame, known: DataFrame) -> DataFrame:
    """The matches that ``new`` events add or change, given all events ``known`` before."""
    found = _hits(new)
    pairs = [(found.where("place_id IS NOT NULL"), known.unionByName(new)), (_hits(known).where("place_id IS NOT NULL"), new)]
    added, renewed = (
        salted_lookup_join(hits, _latest_details(events), "place_id", salt_by=["query_id", "rank"]).drop("place_id")
        for hits, events in pairs
    )
    return added.unionByName(renewed).unionByName(found.where("place_id IS NULL").select(*HIT), allowMissingColumns=True)


def current_events(events: DataFrame) -> DataFrame:
    """The hits of each query's latest response and each place's latest details."""
    latest = _hits(events).groupBy("query_id").agg(F.max(F.struct("searched_at", "search_id")).alias("s")).select("query_id", "s.*")
    hits = _hits(events).dropDuplicates(HIT).join(latest, ["query_id", "searched_at", "search_id"], "left_semi")
    return _latest_details(events).unionByName(hits, allowMissingColumns=True)


def current_matches(rows: DataFrame) -> DataFrame:
    """Of all rows written, those of each query's latest response, each with the latest details of its place."""
    hit = ["query_id", "searched_at", "search_id", "rank"]
    details = F.struct(*[c for c in rows.columns if c not in hit])
    versions = rows.groupBy(*hit).agg(F.max_by(details, F.struct("detailed_at", "details_id")).alias("d"))
    latest = rows.groupBy("query_id").agg(F.max(F.struct("searched_at", "search_id")).alias("s")).select("query_id", "s.*")
    return versions.join(latest, ["query_id", "searched_at", "search_id"]).select(
        "query_id", "rank", "searched_at", "search_id", "d.*"
    )


def run_matches(spark: SparkSession, search: DataFrame, details: DataFrame, folder: str) -> DataFrame:
    """Bring the matches in ``folder`` up to date with all that both streams hold by now, and return them.

    A micro-batch repeated after a stop replaces its own parts, so no row is lost or doubled.
    """
    events = match_events(search, details)
    arrived, live = (LiveTable(spark, f"{folder}/{name}") for name in ("responses", "matches"))

    def keep(batch: DataFrame, epoch: int) -> None:
        part = F.lit(str(epoch)).alias("epoch")
        arrived.commit(batch.select("*", part), "epoch", {str(epoch): {}})
        earlier = arrived.parts().keys() - {str(epoch)}
        new, known = (arrived.read(parts).drop("epoch") for parts in ([str(epoch)], earlier))
        live.commit(changed_matches(new, known).select("*", part), "epoch", {str(epoch): {}})
        for table, current in ((arrived, current_events), (live, current_matches)):
            table.compact("epoch", "merged", lambda rows: current(rows.drop("epoch")).withColumn("epoch", F.lit("merged")), MOST_PARTS)

    query = (
        events.writeStream.option("checkpointLocation", f"{folder}/checkpoint")
        .foreachBatch(keep)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    rows = live.read()
    if rows is None:  # neither stream had a file
        rows = spark.createDataFrame([], StructType([f for f in events.schema if f.name != "place_id"]))
    matches = current_matches(rows).where("usable AND rank > 0")
    return matches.select("query_id", "rank", *R.place_columns())
