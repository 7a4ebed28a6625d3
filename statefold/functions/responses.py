"""Column functions over stored places-API responses.

Bodies are parsed once into a VARIANT by ``with_parsed`` (null for malformed or
truncated JSON), and fields are read with ``try_variant_get``,
which yields null for absent fields, JSON nulls and type mismatches. All of
it is JVM-side; no Python touches a response.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Field mask sent with a details request when the caller gives none.
DEFAULT_DETAILS_FIELDS = (
    "name,formatted_address,geometry,rating,user_ratings_total,website,"
    "formatted_phone_number,business_status,place_id,type"
)

# Failure kinds recorded by the transport, and the error kind each becomes.
FAILURE_KINDS = (
    ("connection", "CONNECTION_ERROR"),
    ("timeout", "TIMEOUT_ERROR"),
    ("request", "REQUEST_ERROR"),
)

TOP_N = 5


# Whether JSON objects may repeat a key; the last value then counts, as for other JSON readers.
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


def _parse_body(body: Column) -> Column:
    """The body's JSON value, null unless the whole body is one value.

    Spark's parser ignores what follows a value, so the body is read as the first of two elements of an array.
    """
    elements = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), body, F.lit(",0]"))), "$", "array<variant>")
    return F.when(F.size(elements) == 2, F.get(elements, F.lit(0)))


def with_parsed(df: DataFrame) -> DataFrame:
    """``df`` with the parsed ``body`` in column ``_v``."""
    conf = df.sparkSession.conf
    before = conf.get(REPEATED_KEYS, None)
    # The setting counts when the column is added, not when rows are read.
    conf.set(REPEATED_KEYS, "true")
    try:
        return df.withColumn("_v", _parse_body(F.col("body")))
    finally:
        conf.unset(REPEATED_KEYS) if before is None else conf.set(REPEATED_KEYS, before)


def is_json_object(body: Column, parsed: Column) -> Column:
    """The body is well-formed JSON whose top-level value is an object."""
    return F.coalesce(body.rlike(r"^[ \t\n\r]*\{") & parsed.isNotNull(), F.lit(False))


def vget(v: Column, path: str, type_: str) -> Column:
    return F.try_variant_get(v, path, type_)


def status_text(parsed: Column) -> Column:
    return vget(parsed, "$.status", "string")


def error_message(parsed: Column) -> Column:
    """The body's error_message when it is a non-empty JSON string."""
    raw = vget(parsed, "$.error_message", "variant")
    text = vget(parsed, "$.error_message", "string")
    return F.when((F.schema_of_variant(raw) == "STRING") & (text != ""), text)


def response_kind(failure_kind: Column, http_status: Column, body: Column, parsed: Column) -> Column:
    """How a stored call ended: transport failure, HTTP error, bad JSON, or the body's status."""
    kind = None
    for raw, name in FAILURE_KINDS:
        kind = F.when(failure_kind == raw, F.lit(name)) if kind is None else kind.when(failure_kind == raw, F.lit(name))
    return (
        kind.when(http_status >= 400, F.lit("HTTP_ERROR"))
        .when(~is_json_object(body, parsed), F.lit("JSON_ERROR"))
        .otherwise(F.coalesce(status_text(parsed), F.lit("NO_STATUS")))
    )


def results_array(parsed: Column) -> Column:
    return vget(parsed, "$.results", "array<variant>")


def search_ok(failure_kind: Column, http_status: Column, body: Column, parsed: Column) -> Column:
    """An answered search with status OK and at least one result."""
    return F.coalesce(
        failure_kind.isNull()
        & (http_status < 400)
        & is_json_object(body, parsed)
        & (status_text(parsed) == "OK")
        & (F.size(results_array(parsed)) > 0),
        F.lit(False),
    )


def result_object(parsed: Column) -> Column:
    return vget(parsed, "$.result", "map<string,variant>")


def details_usable(failure_kind: Column, http_status: Column, body: Column, parsed: Column) -> Column:
    """A details response that can be flattened: no failure, HTTP < 400, status OK, result an object."""
    return F.coalesce(
        failure_kind.isNull()
        & (http_status < 400)
        & is_json_object(body, parsed)
        & (status_text(parsed) == "OK")
        & result_object(parsed).isNotNull(),
        F.lit(False),
    )


def present_id(place_id: Column) -> Column:
    return F.coalesce(place_id.isNotNull() & (place_id != ""), F.lit(False))


# Flattened details columns: (output, JSON path under result, type).
DETAIL_TEXT = (
    ("Name", "name"),
    ("Place_ID", "place_id"),
    ("Address", "formatted_address"),
    ("Phone", "formatted_phone_number"),
    ("Website", "website"),
)


# Spark resolves column names case-insensitively, so the result's ``Place_ID``
# would clash with the requested ``place_id``; it travels under this name
# until the final projection.
RESULT_PLACE_ID = "_result_place_id"


def flatten_details(parsed: Column, with_ratings: bool = True) -> list[Column]:
    """The 11 (or 9, without ratings) flat place columns of a details body.

    The result's place id is named :data:`RESULT_PLACE_ID`; see :func:`place_columns`.
    """
    def text(path: str) -> Column:
        return F.coalesce(vget(parsed, f"$.result.{path}", "string"), F.lit("N/A"))

    cols = [text(path).alias(RESULT_PLACE_ID if out == "Place_ID" else out) for out, path in DETAIL_TEXT]
    if with_ratings:
        cols += [
            vget(parsed, "$.result.rating", "double").alias("Rating"),
            vget(parsed, "$.result.user_ratings_total", "bigint").alias("Total_Ratings"),
        ]
    cols += [
        text("business_status").alias("Business_Status"),
        F.coalesce(F.array_join(vget(parsed, "$.result.types", "array<string>"), ", "), F.lit("")).alias("Types"),
        vget(parsed, "$.result.geometry.location.lat", "double").alias("Latitude"),
        vget(parsed, "$.result.geometry.location.lng", "double").alias("Longitude"),
    ]
    return cols


PLACE_COLUMNS = (
    "Name", "Place_ID", "Address", "Phone", "Website", "Rating", "Total_Ratings",
    "Business_Status", "Types", "Latitude", "Longitude",
)
BEST_MATCH_COLUMNS = tuple(c for c in PLACE_COLUMNS if c not in ("Rating", "Total_Ratings"))


def place_columns(names=PLACE_COLUMNS) -> list[Column]:
    """Final projection of flattened columns, restoring the ``Place_ID`` name."""
    return [F.col(RESULT_PLACE_ID).alias("Place_ID") if c == "Place_ID" else F.col(c) for c in names]


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The instant truncated to its UTC hour."""
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / hour) * hour)


def request_params(params: Column) -> Column:
    """Extra request parameters as sorted 'name=value' texts, without any API key."""
    kept = F.map_filter(F.coalesce(params, F.create_map().cast("map<string,string>")), lambda k, v: k != "key")
    pairs = F.transform(F.map_entries(kept), lambda e: F.concat(e["key"], F.lit("="), F.coalesce(e["value"], F.lit(""))))
    return F.array_sort(pairs)


def merge_params(defaults: Column, extra: Column) -> Column:
    """Request parameters: ``defaults`` overridden by the caller's ``extra`` (both map<string,string>).

    ``map_concat`` would fail on a key present in both, so the maps are zipped
    and the caller's value wins wherever it is given.
    """
    empty = F.create_map().cast("map<string,string>")
    return F.map_zip_with(
        F.coalesce(defaults, empty), F.coalesce(extra, empty),
        lambda k, base, caller: F.coalesce(caller, base),
    )


def details_fields(mask: Column) -> Column:
    """The field mask sent with a details request: the default fields when none (null or '') is given."""
    return F.when(mask.isNull() | (mask == ""), F.lit(DEFAULT_DETAILS_FIELDS)).otherwise(mask)
