"""What stored responses answer, and what is still to request: shared answers, failures to retry, merged places."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statefold.functions import responses as R
from statefold.functions.responses import with_parsed
from statefold.operators.components import connected_components
from statefold.operators.materialize import checkpointed
from statefold.operators.relational import distinct_by, pick_by_key
from statefold.operators.skew import salted_lookup_join
from statefold.plans.places import kept_hits, kind_of, latest_search, search_outcome, usable_details
from statefold.tables import table

# Outcome kinds worth sending again; every other kind is an answer.
RETRY_KINDS = ("CONNECTION_ERROR", "TIMEOUT_ERROR", "REQUEST_ERROR", "HTTP_ERROR", "JSON_ERROR", "OVER_QUERY_LIMIT")


def request_digest() -> Column:
    """Digest of a search request (exact text, where null is no text, and parameters without the key), short to shuffle."""
    return F.sha2(F.to_json(F.struct("query", R.request_params(F.col("params")).alias("params"))), 256)


def query_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every query with the latest response stored for its request, whichever equal query it was sent for.

    ``outcome`` is 'pending' where no query with the same request has a response.
    """
    requests = table(spark, data_dir, "place_queries").select("query_id", request_digest().alias("request"))
    latest = latest_search(table(spark, data_dir, "search_responses"), search_outcome().alias("outcome"))
    answers = pick_by_key(latest.join(requests, "query_id"), ["request"], [F.col("fetched_at"), F.col("response_id")])
    answers = answers.select("request", "response_id", F.col("query_id").alias("sent_query_id"), "outcome")
    return salted_lookup_join(requests, answers, "request", "left", salt_by=["query_id"]).select(
        "query_id", "response_id", "sent_query_id", F.coalesce("outcome", F.lit("pending")).alias("outcome")
    )


def _failing(calls: DataFrame) -> DataFrame:
    """Per ``request_key`` whose latest call failed: the unbroken run of failures that ends with it."""
    calls = checkpointed(calls)
    at, failed = F.struct("fetched_at", "response_id"), F.col("kind").isin(*RETRY_KINDS)
    ends = calls.groupBy("request_key").agg(F.max(at).alias("_last"), F.max(F.when(~failed, at)).alias("_answered"))
    open_keys = ends.where(F.col("_answered").isNull() | (F.col("_answered") < F.col("_last"))).select("request_key", "_answered")
    run = salted_lookup_join(
        calls.where(failed), open_keys, "request_key", salt_by=["response_id"], materialize_probe=False
    ).where(F.col("_answered").isNull() | (at > F.col("_answered")))
    return run.groupBy("request_key").agg(
        F.max_by("kind", at).alias("kind"), F.count(F.lit(1)).alias("failures"),
        F.min("fetched_at").alias("failing_since"), F.max("fetched_at").alias("last_tried_at"),
    )


def retry_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches and details lookups whose latest response is a failure, with how long they have been failing."""
    stages = []
    for stage, key in (("search", "query_id"), ("details", "place_id")):
        calls = with_parsed(table(spark, data_dir, f"{stage}_responses")).select(
            F.col(key).cast("string").alias("request_key"), "response_id", "fetched_at", kind_of().alias("kind")
        )
        stages.append(_failing(distinct_by(calls, ["response_id"])).select(F.lit(stage).alias("stage"), "*"))
    return stages[0].unionByName(stages[1])


# Names in a field mask that ask for each flat column.
_MASK_NAMES = {
    "Name": ("name",), R.RESULT_PLACE_ID: ("place_id",), "Address": ("formatted_address",),
    "Phone": ("formatted_phone_number",), "Website": ("website",), "Rating": ("rating",),
    "Total_Ratings": ("user_ratings_total",), "Business_Status": ("business_status",), "Types": ("type", "types"),
    "Latitude": ("geometry",), "Longitude": ("geometry",),
}


def usable_fields(details: DataFrame, *outputs: Column) -> DataFrame:
    """Usable responses with their flat columns, ``outputs``, order ``_at`` and the field mask ``_mask`` they were asked with."""
    mask = F.split(R.details_fields(F.col("fields")), ",")
    return with_parsed(details).where(usable_details()).select(
        "place_id", F.struct("fetched_at", "response_id").alias("_at"), mask.alias("_mask"), *R.flatten_details(F.col("_v")), *outputs
    )


def merged_fields(fields: DataFrame, key: str) -> DataFrame:
    """Per ``key`` every flat column from the newest response that asked for it, and the default fields none asked for."""

    def asked(*names: str) -> Column:
        return F.arrays_overlap("_mask", F.array(*map(F.lit, names)))

    newest = [F.max_by(column, F.when(asked(*names), F.col("_at"))).alias(column) for column, names in _MASK_NAMES.items()]
    defaults = {name: next((names for names in _MASK_NAMES.values() if name in names), (name,)) for name in R.DEFAULT_DETAILS_FIELDS.split(",")}
    open_fields = F.array(*[F.when(~F.bool_or(asked(*names)), F.lit(name)) for name, names in defaults.items()])
    merged = fields.groupBy(key).agg(*newest, F.array_compact(open_fields).alias("unrequested"))
    never = {"Types": "", "Rating": None, "Total_Ratings": None, "Latitude": None, "Longitude": None}
    return merged.select(key, *[
        F.coalesce(column, F.lit(never.get(column, "N/A"))).alias("current_place_id" if column == R.RESULT_PLACE_ID else column)
        for column in _MASK_NAMES
    ], "unrequested")


def place_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place's details merged field by field, each from the newest usable response that asked for it.

    A response fetched with a narrow field mask so blanks nothing.
    ``unrequested`` lists the default fields that no usable response of the place asked for.
    """
    return merged_fields(usable_fields(table(spark, data_dir, "details_responses")), "place_id")


def business_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every business that a query found, once, however often the provider gave it a new place id.

    Two ids are one business if a usable response requested for one returns the
    other, directly or over further ids. Its details are merged from all its ids
    as in :func:`place_profiles`, and ``queries`` counts those that found any of them.
    """
    returned = R.vget(F.col("_v"), "$.result.place_id", "string").alias("_returned")
    fields = checkpointed(usable_fields(table(spark, data_dir, "details_responses"), returned))
    links = fields.where(R.present_id(F.col("_returned"))).select(F.col("place_id").alias("a"), F.col("_returned").alias("b"))
    moved = checkpointed(connected_components(links))
    alone = fields.select(F.col("place_id").alias("id")).distinct().join(moved, "id", "left_anti")
    members = moved.unionByName(alone.withColumn("component", F.col("id"))).withColumnRenamed("component", "business_id")

    hits = kept_hits(table(spark, data_dir, "search_responses")).select("query_id", F.col("place_id").alias("id")).distinct()
    reached = salted_lookup_join(hits, members, "id", salt_by=["query_id"]).select("business_id", "query_id").distinct()
    queries = reached.groupBy("business_id").agg(F.count(F.lit(1)).alias("queries"))
    ids = members.groupBy("business_id").agg(F.array_sort(F.collect_set("id")).alias("place_ids"))
    of_business = salted_lookup_join(fields, members.withColumnRenamed("id", "place_id"), "place_id", salt_by=["_at"])
    details = merged_fields(of_business, "business_id").drop("unrequested")
    return ids.join(queries, "business_id").join(details, "business_id")
