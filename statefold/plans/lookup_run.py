"""The whole places lookup in one run: search for every query, details of the places found, and the CSV export.

Every call goes into a ledger before anything parses it. A run sends only what
the ledger has no answer to, so it can be stopped and started again at any time.
The calls are made by a service: the live one, or one that answers from stored responses.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statefold.functions import responses as R
from statefold.operators.materialize import checkpointed, ensure_checkpoint_dir
from statefold.operators.relational import distinct_by
from statefold.operators.skew import salted_lookup_join
from statefold.plans import places
from statefold.plans.followups import RETRY_KINDS, request_digest
from statefold.sources.lookup import Transport, call_into_ledger, read_ledger
from statefold.tables import table


def _at() -> Column:
    """Order of a request's responses."""
    return F.struct("fetched_at", "response_id")


class Service(Protocol):
    def call(self, stage: str, requests: DataFrame, ledger: str) -> None:
        """Send ``requests`` (request, params) of the stage 'search' or 'details' and add the responses to ``ledger``."""


@dataclass
class LiveService:
    """Calls the provider. ``options`` go to ``call_into_ledger``; details calls are 0.1 seconds apart per task."""

    transport: Transport
    search_url: str
    details_url: str
    options: dict = field(default_factory=dict)

    def call(self, stage: str, requests: DataFrame, ledger: str) -> None:
        url = self.search_url if stage == "search" else self.details_url
        call_into_ledger(requests, self.transport, url, ledger, **self.options)


@dataclass
class StoredService:
    """Answers the n-th call of a request with the n-th response stored for it, until one is an answer."""

    data_dir: str

    def call(self, stage: str, requests: DataFrame, ledger: str) -> None:
        spark = requests.sparkSession
        stored = distinct_by(table(spark, self.data_dir, f"{stage}_responses"), ["response_id"])
        if stage == "search":
            sent = table(spark, self.data_dir, "place_queries").select("query_id", request_digest().alias("request"))
            stored = stored.join(sent, "query_id")
        else:
            stored = stored.withColumn("request", F.col("place_id"))
        given = read_ledger(spark, ledger).select("response_id")
        asked = stored.join(requests.select("request"), "request", "left_semi").join(given, "response_id", "left_anti")
        failed = places.kind_of().isin(*RETRY_KINDS)
        calls = checkpointed(R.with_parsed(asked).withColumn("failed", failed).drop("_v"))
        answered = calls.where("NOT failed").groupBy("request").agg(F.min(_at()).alias("answered"))
        made = salted_lookup_join(calls, answered, "request", "left", salt_by=["response_id"], materialize_probe=False)
        made.where(F.col("answered").isNull() | (_at() <= F.col("answered"))).select(
            "request", F.lit(None).cast("int").alias("call"), "response_id", "fetched_at", "http_status", "failure_kind", "body"
        ).write.parquet(f"{ledger}/{uuid.uuid4().hex}")


def _last_calls(calls: DataFrame, *outputs: Column) -> DataFrame:
    """Per request: ``calls`` made, and ``response_id``, ``kind`` and ``outputs`` of the last response."""
    parsed = R.with_parsed(calls).select("request", "response_id", "fetched_at", places.kind_of().alias("kind"), *outputs)
    last = F.struct(*[c for c in parsed.columns if c not in ("request", "fetched_at")])
    return parsed.groupBy("request").agg(F.count(F.lit(1)).alias("calls"), F.max_by(last, _at()).alias("last")).select(
        "request", "calls", "last.*"
    )


def _send(spark: SparkSession, service: Service, stage: str, requests: DataFrame, ledger: str) -> DataFrame:
    """Send what has no answer yet; returns all calls in the ledger."""
    answered = _last_calls(read_ledger(spark, ledger)).where(~F.col("kind").isin(*RETRY_KINDS))
    service.call(stage, checkpointed(requests.join(answered, "request", "left_anti")), ledger)
    return read_ledger(spark, ledger)


def run_lookup(spark: SparkSession, data_dir: str, out_dir: str, service: Service) -> DataFrame:
    """Look up all submitted queries; returns what every request took.

    Rows: ``stage``, ``request_key`` (the smallest query id with this search, or the
    place id), ``calls`` made, ``response_id`` and ``kind`` of the last, and
    ``queries`` that need the answer. Calls are kept in ``<out_dir>/search`` and
    ``<out_dir>/details``; the top-five place rows of all queries replace the CSV export
    in ``<out_dir>/places``, unless there are none.
    """
    queries = table(spark, data_dir, "place_queries").select(
        "query_id", request_digest().alias("request"),
        F.array_union(R.request_params(F.col("params")), F.array(F.concat(F.lit("query="), F.coalesce("query", F.lit(""))))).alias("params"),
    )
    searches = checkpointed(queries.groupBy("request").agg(
        F.count(F.lit(1)).alias("queries"), F.min("query_id").alias("first"), F.min("params").alias("params")
    ))
    found = _send(spark, service, "search", searches, f"{out_dir}/search")
    ok = R.search_ok(F.col("failure_kind"), F.col("http_status"), F.col("body"), F.col("_v"))
    ranked = F.transform(
        F.slice(R.results_array(F.col("_v")), 1, R.TOP_N),
        lambda hit, i: F.struct((i + 1).cast("bigint").alias("rank"), R.vget(hit, "$.place_id", "string").alias("place_id")),
    )
    last_search = checkpointed(_last_calls(found, F.when(ok, F.filter(ranked, lambda h: R.present_id(h.place_id))).alias("hits")))
    hits = last_search.select("request", F.explode("hits").alias("hit")).select("request", "hit.*")

    needed = (
        hits.select("request", "place_id").distinct().join(searches.select("request", "queries"), "request")
        .groupBy("place_id").agg(F.sum("queries").alias("queries"))
    )
    params = F.array(F.concat(F.lit("place_id="), "place_id"), F.lit(f"fields={R.DEFAULT_DETAILS_FIELDS}"))
    lookups = checkpointed(needed.select(F.col("place_id").alias("request"), "queries", params.alias("params")))
    detailed = _send(spark, service, "details", lookups, f"{out_dir}/details")

    usable = places.usable_details()
    last_details = checkpointed(_last_calls(detailed, usable.alias("usable"), *R.flatten_details(F.col("_v"))))
    flat = last_details.where("usable").drop("calls", "response_id", "kind", "usable").withColumnRenamed("request", "place_id")
    of_queries = salted_lookup_join(queries.select("query_id", "request"), last_search.select("request", "hits"), "request", salt_by=["query_id"])
    all_hits = of_queries.select("query_id", F.explode("hits").alias("hit")).select("query_id", "hit.*")
    rows = salted_lookup_join(all_hits, flat, "place_id", "inner", salt_by=["query_id", "rank"])
    places.write_places_csv(places.render_places(rows.select("query_id", "rank", *R.place_columns())), f"{out_dir}/places")

    def report(stage: str, requests: DataFrame, key: str, last: DataFrame) -> DataFrame:
        return requests.join(last.select("request", "calls", "response_id", "kind"), "request", "left").select(
            F.lit(stage).alias("stage"), F.col(key).cast("string").alias("request_key"),
            F.coalesce("calls", F.lit(0)).cast("bigint").alias("calls"), "response_id", "kind", "queries",
        )

    return report("search", searches, "first", last_search).unionByName(report("details", lookups, "request", last_details))


def place_lookup_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole lookup, answered from the stored responses, with a new ledger under the checkpoint folder."""
    ensure_checkpoint_dir(table(spark, data_dir, "place_queries"))
    return run_lookup(spark, data_dir, f"{spark.sparkContext.getCheckpointDir()}/lookup-{uuid.uuid4()}", StoredService(data_dir))
