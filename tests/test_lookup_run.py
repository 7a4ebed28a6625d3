"""The lookup run with its call ledger."""

import json
from collections import defaultdict

import pytest

from statefold.functions import responses as R
from statefold.plans import lookup_run
from statefold.plans.followups import RETRY_KINDS
from statefold.sources import lookup
from statefold.sources.sinks import published


def kind_and_hits(row):
    """Kind of a response and the place ids of its kept hits, read with the standard library."""
    known = dict(R.FAILURE_KINDS)
    if row.failure_kind in known:
        return known[row.failure_kind], []
    if (row.http_status or 0) >= 400:
        return "HTTP_ERROR", []
    try:
        body = json.loads(row.body)
    except (TypeError, ValueError):
        return "JSON_ERROR", []
    if not isinstance(body, dict):
        return "JSON_ERROR", []
    kind = body.get("status") or "NO_STATUS"
    hits = (body.get("results") or [])[:5] if kind == "OK" and row.http_status is not None else []
    return kind, [h["place_id"] for h in hits if h.get("place_id")]


def used(rows):
    """Calls until the first answer, with the last response's id, kind and hits."""
    for n, row in enumerate(sorted({r.response_id: r for r in rows}.values(), key=lambda r: (r.fetched_at, r.response_id)), 1):
        kind, hits = kind_and_hits(row)
        last = (n, row.response_id, kind, hits)
        if kind not in RETRY_KINDS:
            break
    return last if rows else (0, None, None, [])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replay_equals_a_plain_reading(spark, data_root, folder):
    data_dir = str(data_root / folder)
    read = lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet").collect()
    requests, by_query, by_place = defaultdict(list), defaultdict(list), defaultdict(list)
    for q in read("place_queries"):
        params = {k: v for k, v in (q.params or {}).items() if k != "key"}
        requests[q.query, tuple(sorted(params.items()))].append(q.query_id)
    for r in read("search_responses"):
        by_query[r.query_id].append(r)
    for r in read("details_responses"):
        by_place[r.place_id].append(r)
    want, reach = set(), defaultdict(int)
    for ids in requests.values():
        *last, hits = used([r for i in ids for r in by_query[i]])
        want.add(("search", str(min(ids)), *last, len(ids)))
        for place in set(hits):
            reach[place] += len(ids)
    want |= {("details", place, *used(by_place[place])[:3], n) for place, n in reach.items()}
    got = lookup_run.place_lookup_run(spark, data_dir).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_live_run_repeats_failures_and_stops_when_the_quota_is_spent(spark, scratch):
    # Made-up queries; two are the same request.
    rows = [(1, "cafe", {"key": "secret"}), (2, "cafe", None), (3, "bakery", None), (4, None, {"region": "us"})]
    spark.createDataFrame(rows, "query_id long, query string, params map<string,string>").write.parquet(f"{scratch}/place_queries.parquet")
    log, out = f"{scratch}/log.txt", f"{scratch}/out"

    def transport(url, params, timeout):
        assert "key" not in params
        name = params.get("query", params.get("place_id"))
        with open(log, "a+") as calls:
            calls.seek(0)
            before = calls.read().split("\n").count(name)
            calls.write(f"{name}\n")
        if name == "bakery" and before < 2:
            return None, "timeout", None
        if name == "P2" and before == 0:
            return 200, None, b'{"status": "OVER_QUERY_LIMIT"}'
        if "place_id" in params:
            return 200, None, json.dumps({"status": "OK", "result": {"name": name}}).encode()
        hits = [{"place_id": "P1"}, {"place_id": "P2"}] if name else []
        return 200, None, json.dumps({"status": "OK" if hits else "ZERO_RESULTS", "results": hits}).encode()

    service = lookup_run.LiveService(transport, "https://places.invalid/s", "https://places.invalid/d", {"partitions": 1, "min_interval": 0.0, "backoff": 0.0})
    run = lambda: {r.request_key: (r.calls, r.kind, r.queries) for r in lookup_run.run_lookup(spark, scratch, out, service).collect()}
    searched = {"1": (1, "OK", 2), "3": (3, "OK", 1), "4": (1, "ZERO_RESULTS", 1)}
    first = run()
    assert {k: first[k] for k in searched} == searched and first["P2"] == (1, "OVER_QUERY_LIMIT", 3)
    # The next run sends only what has no answer; a third one nothing.
    assert run() == searched | {"P1": (1, "OK", 3), "P2": (2, "OK", 3)}
    calls = open(log).read()
    assert run() == searched | {"P1": (1, "OK", 3), "P2": (2, "OK", 3)} and open(log).read() == calls
    assert spark.read.option("header", True).csv(published(spark, f"{out}/places")).count() == 6


def test_a_task_run_again_repeats_no_stored_call(spark, scratch, monkeypatch):
    monkeypatch.setattr(lookup, "REQUESTS_PER_FILE", 2)
    log = f"{scratch}/log.txt"

    def transport(url, params, timeout):
        with open(log, "a") as calls:
            calls.write(f"{params['n']}\n")
        return 200, None, b'{"status": "OK"}'

    requests = spark.range(7).selectExpr("string(id) AS request", "array('n=' || id) AS params")
    run = lookup.uuid.uuid4()
    # The same run id stands for a second attempt of the same task.
    monkeypatch.setattr(lookup.uuid, "uuid4", lambda: run)
    for made in (7, 0):
        assert lookup.call_into_ledger(requests, transport, "u", f"{scratch}/ledger", partitions=1, min_interval=0.0) == made
    assert len(open(log).read().split()) == 7
    assert lookup.read_ledger(spark, f"{scratch}/ledger").count() == 7
