"""Relational operators: salted joins, per-key picks and schema helpers."""

from pyspark.sql import functions as F

from statefold.operators.relational import conform_schema, drop_if_present, pick_by_key
from statefold.operators.skew import salted_lookup_join


def test_salted_join_equals_plain_join(spark):
    # One key holds most probe rows; with a low threshold it is split across salts.
    probe = spark.range(0, 3000).select(
        F.col("id").alias("row"), F.when(F.col("id") % 3 == 0, F.lit("other")).otherwise(F.lit("hot")).alias("k")
    ).union(spark.createDataFrame([(9999, None), (10000, "lonely")], "row bigint, k string"))
    lookup = spark.createDataFrame([("hot", 1), ("other", 2)], "k string, v int")
    for how in ("inner", "left"):
        salted = salted_lookup_join(probe, lookup, "k", how, salt_by=["row"], hot_rows=100, salts=8)
        plain = probe.join(lookup, "k", how)
        assert sorted(salted.select("row", "k", "v").collect()) == sorted(plain.select("row", "k", "v").collect())


def test_pick_by_key_orders_lexicographically(spark):
    df = spark.createDataFrame(
        [("a", 1, 5, "x"), ("a", 2, 5, "y"), ("a", 2, 3, "z"), ("b", None, 1, "w")],
        "k string, t int, id int, v string",
    )
    latest = {r.k: r.v for r in pick_by_key(df, ["k"], [F.col("t"), -F.col("id")]).collect()}
    assert latest == {"a": "z", "b": "w"}


def test_drop_and_conform_are_case_exact(spark):
    df = spark.createDataFrame([(1, 2, 3)], "Code int, budget int, `State ID` int")
    assert drop_if_present(df, ["code", "budget"]).columns == ["Code", "State ID"]
    assert conform_schema(df, ["State ID", "Extra"], "Not Specified").first().asDict() == {"State ID": 3, "Extra": "Not Specified"}


def test_duplicate_lines_detect_differing_copies(spark, scratch):
    from statefold.plans.landed import duplicate_landed_lines

    # Made-up landed lines: key (1, 1) has identical copies, (1, 2) differs only in where the null is.
    cols = "export_id bigint, row_ord bigint, state_id string, first_name string, last_name string, organization_name string, " \
           "phone string, email string, website_url string, address string, city string, zip string"
    contact = spark.createDataFrame(
        [(1, 1, "5", "a", None, "o", "p", "e", "w", "ad", "c", "z")] * 3
        + [(1, 2, "5", "a", None, "o", "p", "e", "w", "ad", "c", "z"), (1, 2, "5", None, "a", "o", "p", "e", "w", "ad", "c", "z")]
        + [(1, 3, "5", "x", "y", "o", "p", "e", "w", "ad", "c", "z")],
        cols,
    )
    program = spark.createDataFrame([], "export_id bigint, row_ord bigint, state_id string, name string")
    info = spark.createDataFrame([], "export_id bigint, row_ord bigint, state_id string, history string")
    for name, df in (("contact_rows", contact), ("program_rows", program), ("state_info_rows", info)):
        df.write.parquet(f"{scratch}/{name}.parquet")
    got = sorted((r.row_ord, r.copies, r.identical) for r in duplicate_landed_lines(spark, scratch).collect())
    assert got == [(1, 3, True), (2, 2, False)]
