"""Changes between a place's two latest usable details responses, on rows built here."""

import datetime as dt
import json

from statefold.plans.places import place_detail_changes


def body(result, status="OK"):
    return json.dumps({"html_attributions": [], "result": result, "status": status})


def full(**over):
    result = {"name": "Cafe", "place_id": "p", "formatted_address": "1 Main St", "rating": 4.5,
              "user_ratings_total": 10, "business_status": "OPERATIONAL", "types": ["cafe", "food"],
              "geometry": {"location": {"lat": 1.5, "lng": 2.5}}}
    result.update(over)
    return body(result)


def t(day):
    return dt.datetime(2025, 1, day, tzinfo=dt.timezone.utc)


def test_changes_between_two_latest_usable_responses(spark, scratch):
    rows = [
        # a: three usable responses; only the latest two count (rating changed, types gained one)
        (1, "a", t(1), 200, None, full(name="Old")),
        (2, "a", t(2), 200, None, full()),
        (3, "a", t(3), 200, None, full(rating=4.0, types=["cafe", "food", "bar"])),
        # b: two identical usable responses, so nothing changed
        (4, "b", t(1), 200, None, full()),
        (5, "b", t(2), 200, None, full()),
        # c: one usable response, then a failed one and a quota denial
        (6, "c", t(1), 200, None, full()),
        (7, "c", t(2), 500, None, "oops"),
        (8, "c", t(3), 200, None, json.dumps({"status": "OVER_QUERY_LIMIT"})),
        # d: the latest usable response has no rating and a null place id; the later 404 does not count
        (9, "d", t(1), 200, None, full()),
        (10, "d", t(2), 200, None, full(rating=None, place_id=None)),
        (11, "d", t(3), 404, "http", body({})),
        # e: same fetch time; the greater response id is the latest
        (13, "e", t(5), 200, None, full(website="https://e.example")),
        (12, "e", t(5), 200, None, full()),
    ]
    spark.createDataFrame(
        rows, "response_id bigint, place_id string, fetched_at timestamp, http_status int, failure_kind string, body string"
    ).write.parquet(f"{scratch}/details_responses.parquet")
    got = {r.place_id: (r.latest_response_id, r.previous_response_id, list(r.changed_fields))
           for r in place_detail_changes(spark, scratch).collect()}
    assert got == {
        "a": (3, 2, ["Rating", "Types"]),
        "d": (10, 9, ["Place_ID", "Rating"]),
        "e": (13, 12, ["Website"]),
    }
