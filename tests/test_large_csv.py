"""Reading one CSV file by many tasks."""

import csv
import io
import random

from statefold.functions.text import NULL_TOKENS
from statefold.sources.csvio import read_csv, read_large_csv


def test_split_file_gives_the_same_records(spark, tmp_path):
    # Made-up fields with every kind of character that needs quotes, some longer than a split.
    rng = random.Random(0)
    pieces = ["a", "é", ",", '"', "\n", "\r", "\r\n", " ", "\\", "N/A", "x" * 50, "\n\n", '"\n"']
    rows = [["".join(rng.choice(pieces) for _ in range(rng.randint(0, 6))) for _ in range(3)] for _ in range(3000)]
    rows[700][1], rows[2000][0] = '"\n,' * 20_000, "\n" * 40_000
    rows += [["", "", ""], ["same", "", "row"], ["same", "", "row"]]
    out = io.StringIO()
    csv.writer(out, lineterminator="\r\n").writerow(["b", "a", "other,\"one"])
    for i, row in enumerate(rows):
        csv.writer(out, lineterminator="\n" if i % 3 else "\r\n").writerow(row)
        out.write("\n" * (i % 5 == 0))
    (tmp_path / "big.csv").write_bytes(out.getvalue().encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", 10_000)
    try:
        got = read_large_csv(spark, str(tmp_path / "big.csv"), columns={"a": "second", "b": "first", "none": "n"})
        assert got.columns == ["second", "first", "source_file", "row_ord"]
        read = {r.row_ord: (r.first, r.second) for r in got.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    missing = set(NULL_TOKENS) | {""}
    assert read == {i: tuple(None if v in missing else v for v in row[:2]) for i, row in enumerate(rows, 1)}


def test_agrees_with_the_plain_reader(spark, tmp_path):
    (tmp_path / "small.csv").write_text('a,B,b\n1,"x\ny",\n\n2\n')
    path = str(tmp_path / "small.csv")
    assert sorted(read_large_csv(spark, path).collect(), key=str) == sorted(read_csv(spark, path).collect(), key=str)
    (tmp_path / "empty.csv").write_text("a,b\n")
    assert read_large_csv(spark, str(tmp_path / "empty.csv")).count() == 0
