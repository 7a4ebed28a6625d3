"""Streams resume from their checkpoint without losing or doubling rows."""

import os
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from oracle import assert_same
from statefold.functions.text import state_key
from statefold.plans.master import regional_master
from statefold.plans.places import top_place_matches
from statefold.sources.livetable import LiveTable
from statefold.streaming import jobs, matches
from statefold.streaming.jobs import read_stream


def _land(source_dir, name, target, parts):
    """Copy a stored table into ``target/<name>.parquet/`` as several part files."""
    table = pq.read_table(f"{source_dir}/{name}.parquet")
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        chunk = table.slice(i * step, step)
        path = f"{target}/{name}.parquet/part-{i:03d}.parquet"
        files.append((path, chunk))
    return files


def _write(files):
    for path, chunk in files:
        os.makedirs(os.path.dirname(path), exist_ok=True)
        pq.write_table(chunk, path)


def test_line_counts_resume_without_double_counting(spark, data_root, scratch):
    src = str(data_root / "odd")
    files = _land(src, "program_rows", scratch + "/data", 4)
    _write(files[:2])
    root = scratch + "/streams"
    jobs.stream_landed_line_counts(spark, scratch + "/data", root=root).collect()
    # A rerun with nothing new must not change anything; then the rest lands, including repeated lines.
    jobs.stream_landed_line_counts(spark, scratch + "/data", root=root).collect()
    _write(files[2:] + [(files[0][0].replace("part-000", "part-900"), files[0][1])])
    got = jobs.stream_landed_line_counts(spark, scratch + "/data", root=root)
    rows = spark.read.parquet(f"{src}/program_rows.parquet").dropDuplicates(["export_id", "row_ord"])
    expected = rows.groupBy("export_id", state_key(F.col("state_id")).alias("state_key")).agg(F.count(F.lit(1)).alias("lines"))
    assert sorted(got.collect()) == sorted(expected.collect())


def test_details_flat_appends_each_usable_response_once(spark, data_root, scratch):
    src = str(data_root / "sf0.01")
    files = _land(src, "details_responses", scratch + "/data", 3)
    _write(files[:1])
    root = scratch + "/streams"
    jobs.stream_details_flat(spark, scratch + "/data", root=root).count()
    _write(files[1:])
    got = jobs.stream_details_flat(spark, scratch + "/data", root=root)
    assert got.count() == got.select("response_id").distinct().count()
    full = jobs.details_flat_stream(spark.read.parquet(f"{src}/details_responses.parquet"))
    assert got.count() == full.count()


def test_hourly_kind_counts_over_several_epochs(spark, data_root, scratch):
    from statefold.functions import responses as R

    src = str(data_root / "odd")
    files = _land(src, "search_responses", scratch + "/data", 3)
    # The first part lands again later, so every one of its responses arrives twice.
    _write(files + [(files[0][0].replace("part-000", "part-500"), files[0][1])])
    got = jobs.stream_search_kind_counts(spark, scratch + "/data", root=scratch + "/streams")
    rows = spark.read.parquet(f"{src}/search_responses.parquet").dropDuplicates(["response_id"])
    parsed = R.with_parsed(rows)
    kind = R.response_kind(F.col("failure_kind"), F.col("http_status"), F.col("body"), F.col("_v"))
    expected = parsed.groupBy(R.utc_hour(F.col("fetched_at")).alias("window_start"), kind.alias("kind")).agg(
        F.count(F.lit(1)).alias("responses"))
    assert sorted(got.collect()) == sorted(expected.collect())


def test_details_kind_counts_over_several_epochs(spark, data_root, scratch):
    src = str(data_root / "odd")
    _write(_land(src, "details_responses", scratch + "/data", 3))
    got = jobs.stream_details_kind_counts(spark, scratch + "/data", root=scratch + "/streams")
    assert_same(got, src, "stream_details_kind_counts")


def test_matches_follow_new_responses_over_restarts(spark, data_root, scratch, monkeypatch):
    monkeypatch.setattr(matches, "MOST_PARTS", 2)
    monkeypatch.setattr(jobs, "read_stream", lambda *args: read_stream(*args, max_files=2))
    src, data, root = str(data_root / "odd"), f"{scratch}/data", f"{scratch}/streams"
    search, details = (_land(src, name, data, 4) for name in ("search_responses", "details_responses"))
    # Later files first, so that older responses arrive after newer ones; some files arrive twice.
    for files in (search[2:] + details[3:], details[:3], search[:2] + [(search[2][0].replace("part-002", "part-900"), search[2][1])]):
        _write(files)
        got = jobs.stream_top_place_matches(spark, data, root=root)
        assert sorted(got.collect(), key=str) == sorted(top_place_matches(spark, data).collect(), key=str)
    live = LiveTable(spark, f"{root}/stream_top_place_matches/matches")
    assert live.version() > 3 and len(live.parts()) <= 3
    assert sorted(jobs.stream_top_place_matches(spark, data, root=root).collect(), key=str) == sorted(got.collect(), key=str)


def test_a_new_response_changes_only_its_own_rows(spark, data_root, scratch):
    src, data, root = str(data_root / "odd"), f"{scratch}/data", f"{scratch}/streams"
    _write(_land(src, "search_responses", data, 1) + _land(src, "details_responses", data, 1))
    place = jobs.stream_top_place_matches(spark, data, root=root).where("Place_ID != 'N/A'").first().Place_ID
    newest = spark.read.parquet(f"{data}/details_responses.parquet").where(F.col("place_id") == place).orderBy(F.desc("fetched_at")).limit(1)
    newer = newest.withColumns({"response_id": F.lit(1).cast("bigint"), "fetched_at": F.col("fetched_at") + F.expr("INTERVAL 900 DAYS")})
    newer.write.mode("append").parquet(f"{data}/details_responses.parquet")
    jobs.stream_top_place_matches(spark, data, root=root)
    live = LiveTable(spark, f"{root}/stream_top_place_matches/matches")
    last = max(live.parts(), key=int)
    hits = live.read([last])
    assert hits.count() > 0 and hits.where("details_id != 1").count() == 0


def test_master_follows_exports_and_late_lines(spark, data_root, scratch):
    src, data, root = str(data_root / "odd"), f"{scratch}/data", f"{scratch}/streams"
    _write(_land(src, "county_lookup", data, 1))
    tables = {name: _land(src, name, data, 3) for name in ("exports", "program_rows", "state_info_rows", "contact_rows")}
    # Lines before their export's log entry and after it, the first lines of exports last.
    _write([f for name, files in tables.items() for f in (files[2:] if name == "exports" else files[1:])])
    jobs.stream_regional_master(spark, data, root=root, max_files=1)
    _write([f for files in tables.values() for f in files])
    got = jobs.stream_regional_master(spark, data, root=root, max_files=1)
    want = Counter(map(tuple, regional_master(spark, data).collect()))
    assert want and Counter(map(tuple, got.collect())) == want
    version = LiveTable(spark, f"{root}/stream_regional_master/master").version()
    assert Counter(map(tuple, jobs.stream_regional_master(spark, data, root=root).collect())) == want
    assert LiveTable(spark, f"{root}/stream_regional_master/master").version() == version


def test_new_events_are_matched_with_known_ones_only_where_they_meet(spark):
    columns = "place_id string, query_id bigint, rank bigint, searched_at bigint, search_id bigint, detailed_at bigint, details_id bigint, usable boolean, Name string"
    hit = lambda query, place: (place, query, 1, 5, query, None, None, None, None)
    details = lambda number, place: (place, None, None, None, None, number, number, True, f"{place}{number}")
    known = spark.createDataFrame([hit(1, "a"), hit(2, "b"), details(1, "b"), details(2, "b")], columns)
    new = spark.createDataFrame([details(3, "a"), details(4, "a"), hit(3, "b")], columns)
    assert sorted((r.query_id, r.Name) for r in matches.changed_matches(new, known).collect()) == [(1, "a4"), (3, "b2")]
