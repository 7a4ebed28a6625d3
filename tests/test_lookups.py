"""Lookups with an in-process fake transport: one call per distinct request, no key in any output."""

import datetime as dt
import io
import json
import sys
import zipfile

from pyspark import cloudpickle
from statefold.plans.lookups import complete_place_profiles, fetch_archives, place_lookup_live
from statefold.plans.places import pending_details_requests, pending_search_requests
from statefold.sources.lookup import call_each


# Spark's Python workers cannot import this test module, so its classes travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FakePlaces:
    """Answers searches with three made-up hits and details with a made-up place record."""

    def __call__(self, url, params, timeout):
        assert "key" not in params
        if url.endswith("/search"):
            if params.get("query", "").strip() == "":
                return 200, None, json.dumps({"status": "ZERO_RESULTS", "results": []}).encode()
            hits = [{"place_id": f"P{len(params['query']) % 4}"}, {"place_id": ""}, {"place_id": "P9"}]
            return 200, None, json.dumps({"status": "OK", "results": hits}).encode()
        if params.get("place_id") == "P9":
            return None, "timeout", None
        return 200, None, json.dumps({"status": "OK", "result": {"name": "N", "place_id": params["place_id"]}}).encode()


def test_call_each_calls_each_distinct_request_once(spark):
    calls = spark.sparkContext.accumulator(0)

    def transport(url, params, timeout):
        calls.add(1)
        return 200, None, f"{url}|{sorted(params.items())}".encode()

    reqs = spark.createDataFrame(
        [("a", ["x=1", "key=secret"]), ("a", ["x=1", "key=secret"]), ("b", []), ("b", None)],
        "u string, params array<string>",
    )
    out = call_each(reqs, transport, url_col="u", params_col="params", partitions=3).collect()
    assert calls.value == 3 and len(out) == 3
    assert all(b"secret" not in r.body for r in out)


def test_live_lookup_with_fake_transport(spark, data_root, scratch):
    data_dir = str(data_root / "sf0.01")
    out = place_lookup_live(spark, data_dir, FakePlaces(), "https://places.invalid/search",
                            "https://places.invalid/details", scratch + "/calls", partitions=2, min_interval=0.0)
    rows = out.collect()
    searches = [r for r in rows if r.kind == "search"]
    details = {r.request: r for r in rows if r.kind == "details"}
    # Only what the stored responses leave open is sent.
    assert len(searches) == pending_search_requests(spark, data_dir).count() > 0
    open_places = {r.place_id for r in pending_details_requests(spark, data_dir).collect()}
    assert open_places < set(details) <= open_places | {"P0", "P1", "P2", "P3", "P9"} and "P9" in details
    assert details["P9"].failure_kind == "timeout"
    assert "" not in details
    # A rerun sends nothing new: every request already has a stored response.
    again = place_lookup_live(spark, data_dir, FakePlaces(), "https://places.invalid/search",
                              "https://places.invalid/details", scratch + "/calls", partitions=2, min_interval=0.0)
    assert again.count() == len(rows)
    assert spark.read.parquet(scratch + "/calls/search_calls").count() == spark.read.parquet(scratch + "/calls/search_calls").select("sent").distinct().count()


def test_replay_modes_run_offline(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    got = place_lookup_live(spark, data_dir)
    assert got.where("kind = 'search'").count() == spark.read.parquet(f"{data_dir}/search_responses.parquet").select("query_id").distinct().count()
    fetched = fetch_archives(spark, data_dir).collect()
    assert fetched and {r.status for r in fetched} <= {"ok", "not_downloaded"}


def test_http_transport_turns_bad_requests_into_data():
    from statefold.sources.lookup import HttpTransport

    # A malformed URL fails before any connection is attempted.
    assert HttpTransport(api_key="made-up-key")("not a url", {"q": "x"}, 1.0) == (None, "request", None)
    assert HttpTransport()("http://places.invalid/a b", {}, 1.0) == (None, "request", None)


ARCHIVES = "https://archive.incentive-data.example.net/fullexports/"


def _zip() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr("readme.txt", "made up")
    return buffer.getvalue()


def test_profiles_request_only_missing_fields(spark, scratch):
    def body(**result):
        return json.dumps({"status": "OK", "result": result})

    # Made-up responses: the newer one of P1 asked for its name only, so it blanks nothing else.
    rows = [(1, "P1", None, dt.datetime(2026, 1, 1), 200, None, body(name="Old", rating=4.5, types=["a", "b"])),
            (2, "P1", "name", dt.datetime(2026, 1, 2), 200, None, body(name="New")),
            (3, "P2", "name,rating", dt.datetime(2026, 1, 1), 200, None, body(name="Two", rating=3.0, website="unasked"))]
    spark.createDataFrame(rows, "response_id long, place_id string, fields string, fetched_at timestamp, http_status int, failure_kind string, body string").write.parquet(f"{scratch}/details_responses.parquet")

    def transport(url, params, timeout):
        assert params["place_id"] == "P2" and params["language"] == "en"
        assert params["fields"] == "formatted_address,geometry,user_ratings_total,website,formatted_phone_number,business_status,place_id,type"
        return 200, None, body(website="w", geometry={"location": {"lat": 1.5, "lng": 2.5}}).encode()

    merged = complete_place_profiles(spark, scratch, transport, "https://places.invalid/details", extra={"language": "en"}, min_interval=0.0)
    got = {r.place_id: r for r in merged.collect()}
    assert (got["P1"].Name, got["P1"].Rating, got["P1"].Types, got["P1"].unrequested) == ("New", 4.5, "a, b", [])
    assert (got["P2"].Name, got["P2"].Rating, got["P2"].Website, got["P2"].Latitude, got["P2"].unrequested) == ("Two", 3.0, "w", 1.5, [])
