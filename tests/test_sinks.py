"""Exported files: CSV text and quoting, snapshots with their profile, per-export partitions."""

import csv
import glob

import pytest

from statefold.plans.places import CSV_HEADERS, places_csv_export, write_places_csv
from statefold.sources.sinks import (
    null_profile,
    publish_by_export,
    publish_snapshot,
    published,
    read_by_export,
    write_by_export,
    write_csv,
)


def read_csv_folder(path):
    rows, header = [], None
    for f in sorted(glob.glob(f"{path}/part-*.csv")):
        with open(f, newline="", encoding="utf-8") as fh:
            part = list(csv.reader(fh))
        if part:
            header = part[0]
            rows += part[1:]
    return header, rows


def test_csv_quotes_and_header_names(spark, scratch):
    df = spark.createDataFrame([(1, "a,b", 'say "hi"', "line1\nline2", "", " pad ")],
                               "query_id long, Name string, Place_ID string, Address string, Phone string, Website string")
    assert write_csv(df, scratch + "/t", CSV_HEADERS)
    header, rows = read_csv_folder(published(spark, scratch + "/t").removeprefix("file:"))
    assert header == ["query_id", "Name", "Place ID", "Address", "Phone", "Website"]
    assert rows == [["1", "a,b", 'say "hi"', "line1\nline2", "", " pad "]]


def test_no_file_for_no_rows(spark, scratch):
    empty = spark.createDataFrame([], "a string")
    assert not write_csv(empty, scratch + "/none")
    assert glob.glob(scratch + "/none*") == []


def test_places_export_round_trip(spark, data_root, scratch):
    rendered = places_csv_export(spark, str(data_root / "sf0.01"))
    assert write_places_csv(rendered, scratch + "/places")
    header, rows = read_csv_folder(published(spark, scratch + "/places").removeprefix("file:"))
    assert header[:4] == ["query_id", "rank", "Name", "Place ID"] and "Total Ratings" in header
    assert sorted(map(tuple, rows)) == sorted(tuple("" if v is None else str(v) for v in r) for r in rendered.collect())
    for row in rows:
        rating = row[header.index("Rating")]
        assert rating == "N/A" or repr(float(rating)) == rating


def test_snapshot_profile_and_partitions(spark, scratch):
    df = spark.createDataFrame([(1, "a", None), (2, None, 1.5), (2, "c", None)], "export_id long, `State ID` string, Budget double")
    metrics = publish_snapshot(df, scratch + "/snap")
    assert metrics == {"rows": 3, "null:export_id": 0, "null:State ID": 1, "null:Budget": 2}
    assert spark.read.parquet(published(spark, scratch + "/snap")).columns == ["export_id", "State ID", "Budget"]
    prof = {r.column_name: (r.rows, r.null_cells) for r in null_profile(df).collect()}
    assert prof == {"export_id": (3, 0), "State ID": (3, 1), "Budget": (3, 2)}
    write_by_export(df, scratch + "/parts")
    write_by_export(df.where("export_id = 2").selectExpr("export_id", "'z' AS `State ID`", "Budget"), scratch + "/parts")
    back = sorted((r.export_id, r["State ID"] or "") for r in spark.read.parquet(scratch + "/parts").collect())
    assert back == [(1, "a"), (2, ""), (2, "c"), (2, "z"), (2, "z")]


def test_newest_complete_result_replaces_earlier_ones(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "export_id long, name string")
    assert published(spark, scratch + "/snap") is None
    for frame in (df, df.selectExpr("export_id + 2 AS export_id", "name")):
        publish_snapshot(frame, scratch + "/snap")
        assert write_csv(frame, scratch + "/csv")
    with pytest.raises(Exception, match="BROKEN"):  # a run that fails leaves the result before it
        publish_snapshot(df.selectExpr("export_id", "raise_error('BROKEN') AS name"), scratch + "/snap")
    assert sorted(r.export_id for r in spark.read.parquet(published(spark, scratch + "/snap")).collect()) == [3, 4]
    csv_rows = spark.read.option("header", True).csv(published(spark, scratch + "/csv")).collect()
    assert sorted(r.export_id for r in csv_rows) == ["3", "4"]


def test_repeated_backfill_leaves_one_copy(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c")], "export_id long, name string")
    publish_by_export(df, scratch + "/master")
    publish_by_export(df, scratch + "/master")
    publish_by_export(df.where("export_id = 2 AND name = 'c'"), scratch + "/master")
    back = read_by_export(spark, scratch + "/master")
    assert sorted((r.export_id, r.name) for r in back.collect()) == [(1, "a"), (2, "c")] and set(back.columns) == {"export_id", "name"}
