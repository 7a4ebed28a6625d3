"""Search-then-details place lookups, replayed from stored responses.

A query's answer is its latest stored search response; a place's details are
its latest stored details response. Each body is parsed once on the
executors. Hits join their place's details through a salted many-to-one join,
because a few chain places are reached by a large share of all hits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statefold.functions import responses as R
from statefold.functions.render import integer_text, render_doubles
from statefold.functions.responses import with_parsed
from statefold.operators.materialize import checkpointed
from statefold.operators.relational import distinct_by, pick_by_key
from statefold.operators.skew import salted_lookup_join
from statefold.sources.sinks import write_csv
from statefold.tables import table



def _by_latest() -> list[Column]:
    """Order of stored responses: latest fetch, then greatest response id."""
    return [F.col("fetched_at"), F.col("response_id")]


# ------------------------------------------------------------------ searches

def kind_of() -> Column:
    """Outcome kind of a parsed response row (see ``responses.response_kind``)."""
    return R.response_kind(F.col("failure_kind"), F.col("http_status"), F.col("body"), F.col("_v"))


def latest_search(search: DataFrame, *outputs: Column | str) -> DataFrame:
    """``query_id``, ``response_id``, ``fetched_at`` and ``outputs`` of each query's latest stored search response.

    ``outputs`` may use the parsed body (``_v``). They are computed before the
    latest response is picked, so bodies are neither sorted nor shuffled.
    """
    parsed = with_parsed(search).select("query_id", "response_id", "fetched_at", *outputs)
    return pick_by_key(parsed, ["query_id"], _by_latest())


def ok_searches(search: DataFrame, results: Column) -> DataFrame:
    """``query_id`` and ``_results`` of the latest responses that answered OK with at least one result."""
    ok = R.search_ok(F.col("failure_kind"), F.col("http_status"), F.col("body"), F.col("_v"))
    latest = latest_search(search, ok.alias("_ok"), F.when(ok, results).alias("_results"))
    return latest.where("_ok").select("query_id", "_results")


def search_outcome() -> Column:
    """'ok', 'zero' or 'error': how a parsed search response ended for its query."""
    has_results = F.coalesce(F.size(R.results_array(F.col("_v"))) > 0, F.lit(False))
    return (
        F.when((kind_of() == "OK") & has_results, F.lit("ok"))
        .when(kind_of() == "ZERO_RESULTS", F.lit("zero"))
        .otherwise(F.lit("error"))
    )


def search_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route every answered query to ok, zero results or error, with the kind and reason."""
    latest = latest_search(
        table(spark, data_dir, "search_responses"),
        kind_of().alias("kind"), search_outcome().alias("outcome"), R.error_message(F.col("_v")).alias("_message"),
    )
    return latest.select(
        "query_id", "response_id", "kind", "outcome",
        F.when(F.col("outcome") == "error", F.coalesce("_message", "kind")).alias("reason"),
    )


def search_result_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per successful query: hits found and hits that will be detailed."""
    ok = ok_searches(table(spark, data_dir, "search_responses"), F.size(R.results_array(F.col("_v"))))
    found = F.col("_results").cast("bigint")
    return ok.select("query_id", found.alias("found"), F.least(found, F.lit(R.TOP_N)).cast("bigint").alias("to_process"))


def _hits(search: DataFrame, limit: int | None, **fields: str) -> DataFrame:
    """``query_id``, ``rank`` and the named fields (with their types) of the first ``limit`` hits, or of all."""
    found = R.results_array(F.col("_v"))
    hits = F.transform(
        F.slice(found, 1, limit) if limit else found,
        lambda hit: F.struct(*[R.vget(hit, f"$.{name}", kind).alias(name) for name, kind in fields.items()]),
    )
    return ok_searches(search, hits).select("query_id", F.posexplode("_results").alias("_p", "_hit")).select(
        "query_id", (F.col("_p") + 1).cast("bigint").alias("rank"), "_hit.*"
    )


def top_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five hits of every successful query, with whether each can be detailed."""
    hits = _hits(table(spark, data_dir, "search_responses"), R.TOP_N, place_id="string", name="string")
    return hits.withColumn("kept", R.present_id(F.col("place_id")))


def search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hit of every successful search response, all positions."""
    return _hits(
        table(spark, data_dir, "search_responses"), None,
        place_id="string", name="string", formatted_address="string", rating="double",
    ).withColumnRenamed("rank", "pos")


def kept_hits(search: DataFrame, limit: int = R.TOP_N) -> DataFrame:
    """(query_id, rank, place_id) of the first ``limit`` hits that carry a place id.

    Hits without an id drop out after the cut, never backfilled; repeats stay.
    """
    return _hits(search, limit, place_id="string").where(R.present_id(F.col("place_id")))


# ------------------------------------------------------------------ details

def usable_details() -> Column:
    """Whether a parsed details response can be flattened."""
    return R.details_usable(F.col("failure_kind"), F.col("http_status"), F.col("body"), F.col("_v"))


def latest_details(details: DataFrame, *outputs: Column | str) -> DataFrame:
    """``place_id``, ``response_id``, ``fetched_at``, ``usable`` and ``outputs`` of each place's latest stored response.

    As in :func:`latest_search`, ``outputs`` are computed from the parsed body
    before the latest response is picked.
    """
    parsed = with_parsed(details).select("place_id", "response_id", "fetched_at", usable_details().alias("usable"), *outputs)
    return pick_by_key(parsed, ["place_id"], _by_latest())


def details_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest usable details response of every place, as the 11 flat columns.

    The place asked for is ``requested_place_id``: next to the result's own
    ``Place_ID``, a column ``place_id`` could not be written to a table, as
    names are compared without regard to case.
    """
    flat = _usable_flat(table(spark, data_dir, "details_responses"), True)
    return flat.select(F.col("place_id").alias("requested_place_id"), *R.place_columns())


def _reject_reason() -> Column:
    return F.coalesce(R.error_message(F.col("_v")), kind_of()).alias("reason")


def details_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places whose latest details response failed, with the failure kind and reason."""
    latest = latest_details(table(spark, data_dir, "details_responses"), kind_of().alias("kind"), _reject_reason())
    return latest.where(~F.col("usable")).select("place_id", "response_id", "kind", "reason")


def place_detail_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per place, the flat columns that differ between its two latest usable details responses.

    Only places with at least two usable responses and at least one changed
    column appear; ``changed_fields`` lists the changed columns in output
    order (null-safe: a value appearing or disappearing is a change).

    Every body is parsed and flattened once, in one scan; the flat rows of
    usable responses are checkpointed because both picks read them, so the
    large JSON bodies are never shuffled or read twice. The latest is a
    ``max_by`` per place; the previous one is the ``max_by`` over the rest,
    found by an anti-join on the unique response id, so a place holding a
    large share of all responses is never shuffled into one task.
    """
    details = table(spark, data_dir, "details_responses")
    parsed = with_parsed(details.select("place_id", "response_id", "fetched_at", "failure_kind", "http_status", "body"))
    flat = checkpointed(
        parsed.where(usable_details())
        .select("place_id", "response_id", "fetched_at", *R.flatten_details(F.col("_v")))
    )
    latest = pick_by_key(flat, ["place_id"], _by_latest())
    rest = flat.join(latest.select("response_id"), "response_id", "left_anti")
    previous = pick_by_key(rest, ["place_id"], _by_latest())

    def prefixed(df: DataFrame, prefix: str) -> DataFrame:
        return df.select("place_id", *[F.col(c).alias(f"{prefix}_{c}") for c in df.columns if c != "place_id"])

    pairs = prefixed(latest, "latest").join(prefixed(previous, "previous"), "place_id")
    # The result's own place id keeps its internal name (names are matched
    # without regard to case, so ``Place_ID`` would clash with ``place_id``).
    stored = {c: R.RESULT_PLACE_ID if c == "Place_ID" else c for c in R.PLACE_COLUMNS}
    changed = F.filter(
        F.array(*[
            F.when(~F.col(f"latest_{stored[c]}").eqNullSafe(F.col(f"previous_{stored[c]}")), F.lit(c))
            for c in R.PLACE_COLUMNS
        ]),
        lambda name: name.isNotNull(),
    )
    return pairs.select(
        "place_id", "latest_response_id", "latest_fetched_at", "previous_response_id", "previous_fetched_at",
        changed.alias("changed_fields"),
    ).where(F.size("changed_fields") > 0)


def _usable_flat(details: DataFrame, with_ratings: bool) -> DataFrame:
    flat = R.flatten_details(F.col("_v"), with_ratings)
    return latest_details(details, *flat).where("usable").drop("response_id", "fetched_at", "usable")


def matches_from(search: DataFrame, details: DataFrame) -> DataFrame:
    """Top-five matches from search and details responses (any number per query or place).

    Only each query's and each place's latest response counts, so the input
    may be the stored history or an already-reduced latest view.
    """
    hits = kept_hits(search)
    flat = _usable_flat(details, True)
    joined = salted_lookup_join(hits, flat, "place_id", "inner", salt_by=["query_id", "rank"])
    return joined.select("query_id", "rank", *R.place_columns())


def search_summary(search: DataFrame) -> DataFrame:
    """Each stored search response reduced to what matching needs: its kind, whether it is ok, and its kept top-five hits."""
    parsed = with_parsed(search.select("query_id", "response_id", "fetched_at", "http_status", "failure_kind", "body"))
    ok = R.search_ok(F.col("failure_kind"), F.col("http_status"), F.col("body"), F.col("_v"))
    top = F.transform(
        F.slice(R.results_array(F.col("_v")), 1, R.TOP_N),
        lambda h, i: F.struct((i + 1).cast("bigint").alias("rank"), R.vget(h, "$.place_id", "string").alias("place_id")),
    )
    kept = F.filter(top, lambda h: R.present_id(h["place_id"]))
    return parsed.select("query_id", "response_id", "fetched_at", kind_of().alias("kind"), ok.alias("ok"), F.when(ok, kept).alias("hits"))


def details_summary(details: DataFrame) -> DataFrame:
    """Each stored details response reduced to usable and its flattened place columns."""
    return with_parsed(details).select(
        "place_id", "response_id", "fetched_at", usable_details().alias("usable"),
        F.struct(*R.flatten_details(F.col("_v"))).alias("flat"),
    )


def top_place_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every query: up to five matched places with their details, as 11 flat columns."""
    return matches_from(table(spark, data_dir, "search_responses"), table(spark, data_dir, "details_responses"))


def best_place_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every query: details of its first search hit only, as 9 flat columns."""
    first = kept_hits(table(spark, data_dir, "search_responses"), 1)
    flat = _usable_flat(table(spark, data_dir, "details_responses"), False)
    joined = salted_lookup_join(first, flat, "place_id", "inner", salt_by=["query_id"])
    return joined.select("query_id", *R.place_columns(R.BEST_MATCH_COLUMNS))


def hit_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept top-five hits that produced no place row, with the reason details failed."""
    hits = kept_hits(table(spark, data_dir, "search_responses"))
    status = latest_details(table(spark, data_dir, "details_responses"), _reject_reason()).select(
        "place_id", "usable", "reason"
    )
    joined = salted_lookup_join(hits, status, "place_id", "left", salt_by=["query_id", "rank"])
    return joined.where(~F.coalesce(F.col("usable"), F.lit(False))).select(
        "query_id", "rank", "place_id", F.coalesce(F.col("reason"), F.lit("not_fetched")).alias("reason")
    )


def _place_reach(search: DataFrame) -> DataFrame:
    """Per place reached by kept hits: hit rows and distinct queries (combined map-side)."""
    hits = kept_hits(search)
    per_query = hits.groupBy("place_id", "query_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_query.groupBy("place_id").agg(
        F.sum("_n").cast("bigint").alias("hits"), F.count(F.lit(1)).alias("queries")
    )


def place_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place reached by a kept top-five hit: reach and whether usable details exist."""
    reach = _place_reach(table(spark, data_dir, "search_responses"))
    usable = latest_details(table(spark, data_dir, "details_responses")).select("place_id", "usable")
    return reach.join(usable, "place_id", "left").select(
        "place_id", "hits", "queries", F.coalesce(F.col("usable"), F.lit(False)).alias("has_details")
    )


def popular_places(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` places reached by the most queries through kept top-five hits."""
    reach = _place_reach(table(spark, data_dir, "search_responses"))
    ranked = reach.orderBy(F.desc("queries"), F.asc("place_id")).limit(top)
    # The ranked set is at most ``top`` rows, so numbering it in one partition is fine.
    w = Window.orderBy(F.desc("queries"), F.asc("place_id"))
    return ranked.select("place_id", "queries", F.row_number().over(w).cast("bigint").alias("place_rank"))


# ------------------------------------------------------------ requests

def search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct search requests (text plus parameters without the key), each sent once."""
    queries = table(spark, data_dir, "place_queries")
    keyed = queries.select("query_id", "query", R.request_params(F.col("params")).alias("params"))
    return keyed.groupBy("query", "params").agg(
        F.count(F.lit(1)).alias("queries"), F.min("query_id").alias("first_query_id")
    )


def pending_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queries with no stored search response yet: the requests still to send."""
    queries = table(spark, data_dir, "place_queries")
    answered = table(spark, data_dir, "search_responses").select("query_id").distinct()
    return queries.join(answered, "query_id", "left_anti").select(
        "query_id", "query", R.request_params(F.col("params")).alias("params")
    )


def pending_details_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place ids needed by kept hits that have no stored details response, each once."""
    hits = kept_hits(table(spark, data_dir, "search_responses"))
    pairs = hits.select("place_id", "query_id").distinct()
    needed = pairs.groupBy("place_id").agg(F.count(F.lit(1)).alias("queries"))
    fetched = table(spark, data_dir, "details_responses").select("place_id").distinct()
    return needed.join(fetched, "place_id", "left_anti").select(
        "place_id", F.lit(R.DEFAULT_DETAILS_FIELDS).alias("fields"), "queries"
    )


# ------------------------------------------------------------ monitoring

def search_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per query: how many stored search attempts, when, and how the first and last ended."""
    parsed = distinct_by(
        with_parsed(table(spark, data_dir, "search_responses")).select(
            "query_id", "fetched_at", "response_id", kind_of().alias("kind")
        ),
        ["response_id"],
    )
    order = F.struct("fetched_at", "response_id")
    per_query = parsed.groupBy("query_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min_by(F.struct("fetched_at", "kind"), order).alias("_first"),
        F.max_by(F.struct("fetched_at", "kind"), order).alias("_last"),
    )
    queries = table(spark, data_dir, "place_queries").select("query_id")
    return queries.join(per_query, "query_id", "left").select(
        "query_id", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
        F.col("_first.fetched_at").alias("first_fetched_at"), F.col("_last.fetched_at").alias("last_fetched_at"),
        F.col("_first.kind").alias("first_kind"), F.col("_last.kind").alias("last_kind"),
    )


def search_kind_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored search responses per UTC day and outcome kind."""
    parsed = distinct_by(
        with_parsed(table(spark, data_dir, "search_responses")).select(
            "response_id", R.utc_date(F.col("fetched_at")).alias("fetch_date"), kind_of().alias("kind"), "query_id"
        ),
        ["response_id"],
    )
    per_query = parsed.groupBy("fetch_date", "kind", "query_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_query.groupBy("fetch_date", "kind").agg(
        F.sum("_n").cast("bigint").alias("responses"), F.count(F.lit(1)).alias("queries")
    )


def details_kind_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored details responses per UTC day and outcome kind, with how many could be flattened.

    ``usable`` counts responses that :func:`details_flat` can use; an ``OK``
    kind with fewer usable responses means answers without a result object.
    Places are counted per (day, kind) after a first grouping by place, so
    both steps combine map-side however many responses one place has.
    """
    details = table(spark, data_dir, "details_responses").select(
        "place_id", "fetched_at", "http_status", "failure_kind", "body"
    )
    parsed = with_parsed(details).select(
        R.utc_date(F.col("fetched_at")).alias("fetch_date"), kind_of().alias("kind"), "place_id",
        usable_details().alias("_usable"),
    )
    per_place = parsed.groupBy("fetch_date", "kind", "place_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if("_usable").alias("_u")
    )
    return per_place.groupBy("fetch_date", "kind").agg(
        F.sum("_n").cast("bigint").alias("responses"), F.count(F.lit(1)).alias("places"),
        F.sum("_u").cast("bigint").alias("usable"),
    )


def search_latency_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per UTC submit day: how long queries waited for their first stored search response."""
    first = table(spark, data_dir, "search_responses").groupBy("query_id").agg(F.min("fetched_at").alias("_first"))
    queries = table(spark, data_dir, "place_queries").select("query_id", "submitted_at")
    wait = F.floor((F.unix_micros("_first") - F.unix_micros("submitted_at")) / F.lit(1_000_000)).cast("bigint")
    waits = queries.join(first, "query_id").select(R.utc_date(F.col("submitted_at")).alias("submit_date"), wait.alias("w"))
    q = F.percentile_approx("w", [0.5, 0.9, 0.99], accuracy)
    return waits.groupBy("submit_date").agg(F.count(F.lit(1)).alias("answered"), q.alias("_q")).select(
        "submit_date", "answered",
        F.col("_q")[0].cast("bigint").alias("p50_s"),
        F.col("_q")[1].cast("bigint").alias("p90_s"),
        F.col("_q")[2].cast("bigint").alias("p99_s"),
    )


def details_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each flattened details column is filled over the details_flat rows."""
    flat = _usable_flat(table(spark, data_dir, "details_responses"), True).withColumnRenamed(
        R.RESULT_PLACE_ID, "_place_id_text"
    )
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for c in R.PLACE_COLUMNS:
        src = F.col("_place_id_text") if c == "Place_ID" else F.col(c)
        if c == "Types":
            missing = src.isNull() | (src == "")
        elif c in ("Rating", "Total_Ratings", "Latitude", "Longitude"):
            missing = src.isNull()
        else:
            missing = src.isNull() | (src == "N/A")
        aggs.append(F.count_if(missing).alias(c))
    wide = flat.agg(*aggs)
    long = wide.unpivot("total_rows", list(R.PLACE_COLUMNS), "column_name", "missing")
    return long.select(
        "column_name", "total_rows", (F.col("total_rows") - F.col("missing")).alias("filled"), "missing"
    )


# ------------------------------------------------------------ CSV exports

# Header names of the exported place files, where they differ from the columns.
CSV_HEADERS = {
    "Place_ID": "Place ID",
    "Total_Ratings": "Total Ratings",
    "Business_Status": "Business Status",
}


def render_places(df: DataFrame) -> DataFrame:
    """Place rows as export text: numbers as shortest decimals, missing numbers as 'N/A'."""
    doubles = [c for c in ("Rating", "Latitude", "Longitude") if c in df.columns]
    out = render_doubles(df, doubles)
    if "Total_Ratings" in df.columns:
        out = out.withColumn("Total_Ratings", integer_text(F.col("Total_Ratings")))
    return out


def places_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-five place rows as the text users receive in the CSV export."""
    return render_places(top_place_matches(spark, data_dir))


def best_match_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best-match place rows as the text users receive in the CSV export."""
    return render_places(best_place_match(spark, data_dir))


def write_places_csv(rendered: DataFrame, path: str) -> bool:
    """Write rendered place rows as the headered CSV export into the new folder ``path`` (nothing when there are no rows)."""
    return write_csv(rendered, path, CSV_HEADERS)
