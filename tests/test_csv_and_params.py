"""CSV reading with null tokens and file ordinals; request parameter merging."""

from pyspark.sql import functions as F

from statefold.functions.responses import DEFAULT_DETAILS_FIELDS, details_fields, merge_params
from statefold.operators.relational import ordered_head
from statefold.sources.csvio import read_csv


def test_csv_quotes_tokens_and_order(spark, scratch):
    # A made-up county list with padding, a quoted multi-line field and null tokens.
    text = 'COUNTY,State ID,FIPS\n" mcDOWELL ",1,37111\n"two\nlines",N/A,\nthird,,"a ""q"" b"\nfourth,nan, 07\n'
    with open(f"{scratch}/lookup.csv", "w", encoding="utf-8") as fh:
        fh.write(text)
    rows = read_csv(spark, f"{scratch}/lookup.csv").orderBy("row_ord").collect()
    assert [(r.COUNTY, r["State ID"], r.FIPS, r.row_ord) for r in rows] == [
        (" mcDOWELL ", "1", "37111", 1),
        ("two\nlines", None, None, 2),
        ("third", None, 'a "q" b', 3),
        ("fourth", None, " 07", 4),
    ]


def test_ordered_head(spark):
    df = spark.range(100).selectExpr("99 - id AS ord")
    assert [r.ord for r in ordered_head(df, "ord", 3).collect()] == [0, 1, 2]


def test_merge_params_caller_wins(spark):
    df = spark.createDataFrame(
        [({"language": "en", "region": "us"}, {"region": "ca", "opennow": "true"}), ({"language": "en"}, None)],
        "d map<string,string>, e map<string,string>",
    )
    got = [dict(r[0]) for r in df.select(merge_params(F.col("d"), F.col("e"))).collect()]
    assert got == [{"language": "en", "region": "ca", "opennow": "true"}, {"language": "en"}]
    masks = spark.createDataFrame([(None,), ("",), ("name",)], "m string").select(details_fields(F.col("m"))).collect()
    assert [r[0] for r in masks] == [DEFAULT_DETAILS_FIELDS, DEFAULT_DETAILS_FIELDS, "name"]
