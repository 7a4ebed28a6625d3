"""The master table on a small hand-built export, with expected values derived by hand."""

import datetime as dt

import pytest

from statefold.plans.exports import export_entries
from statefold.plans.master import build_master

NS = "Not Specified"


@pytest.fixture
def tables(spark):
    # County list with padding, odd case, a non-numeric and a decimal state id (made up for the test).
    county = spark.createDataFrame(
        [
            (1, " mcDOWELL ", "1", "north carolina", "37111", "Yes"),
            (2, "st. clair", "2", "ALABAMA", "1115", "Yes"),
            (3, "nowhere", "x", "ohio", "39999", "Yes"),
            (4, "o'brien", "3.9", "iowa", "19141", "No"),
            (5, "polk", "1", "north carolina", "37149", "Yes"),
            (6, None, "1", None, None, None),
        ],
        "row_ord bigint, county string, state_id string, state string, fips string, is_appalachian string",
    )
    program = spark.createDataFrame(
        [
            (7, 1, "1", "p1", "Solar Credit", "", '<p>Tax "credit"\n&amp; finance</p>', "https://example.org/a", "N/A", "State", "$5,000"),
            (7, 2, "1", "p2", "Wind Grant", "NC02", "later row", "", "", "", "100"),
            (7, 3, "2", "p3", "Heat Loan", "AL01", "<b> Loan </b>", "", "Agency", "", "<i>2500.5</i>"),
            (7, 4, None, "p4", "Federal", "US01", "no key", "", "", "", "1"),
            (7, 3, "2", "p3", "Heat Loan", "AL01", "<b> Loan </b>", "", "Agency", "", "<i>2500.5</i>"),
        ],
        "export_id bigint, row_ord bigint, state_id string, program_id string, name string, code string, summary string, "
        "websiteurl string, administrator string, fundingsource string, budget string",
    )
    info = spark.createDataFrame(
        [(7, 1, "2", "<h1>Intro</h1><p>Text</p>", "<br>", "None", "Org A", "p", "f")],
        "export_id bigint, row_ord bigint, state_id string, introduction string, history string, "
        "renewable_portfolio_standard string, organizations string, programs string, footnotes string",
    )
    contact = spark.createDataFrame(
        [(7, 1, "1", "Sam", "", "Energy Office", "555-0100", "Sam <sam@example.org>", "", "1 Main St", "Raleigh", "02134")],
        "export_id bigint, row_ord bigint, state_id string, first_name string, last_name string, organization_name string, "
        "phone string, email string, website_url string, address string, city string, zip string",
    )
    return county, {"program": program, "state_info_content": info, "contact": contact}


def exports_log(spark, keyless):
    return spark.createDataFrame(
        [(7, "mirror", "https://x/incdb-2024-03.zip", dt.date(2024, 3, 1), dt.datetime(2024, 3, 5),
          ["program.csv", "state_info_content.csv", "contact.csv"], keyless)],
        "export_id bigint, source string, href string, export_month date, landed_at timestamp, "
        "members array<string>, keyless_members array<string>",
    )


def test_golden_master(spark, tables):
    county, members = tables
    rows = {r.ID: r.asDict() for r in build_master(county, export_entries(exports_log(spark, [])), members).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5]
    one, two, three, four, five = (rows[i] for i in (1, 2, 3, 4, 5))
    assert (one["County"], one["State_ID"], one["FIPS"], one["State"]) == ("Mcdowell", 1, "37111", "North Carolina")
    assert (two["County"], two["FIPS"], two["State"]) == ("St. Clair", "01115", "Alabama")
    assert (three["County"], three["State_ID"], three["Is_Appalachian"]) == ("O'Brien", 3, "No")
    assert (five["County"], five["FIPS"], five["State"], five["Is_Appalachian"]) == (NS, "", NS, NS)
    assert one["Program_Name"] == "Solar Credit" and one["Code"] == NS
    assert one["Program_Summary"] == 'Tax "credit"\n&amp; finance'
    assert one["Administrator"] == "" and one["Funding_Source"] == "State" and one["Budget"] == 0.0
    assert two["Program_Summary"] == "Loan" and two["Budget"] == 2500.5 and two["State_Info_Intro"] == "IntroText"
    assert two["Organizations"] == "Org A" and two["Renewable_Portfolio_Standard"] == ""
    assert three["Program_Name"] == NS and three["Budget"] == 0.0 and three["Program_Summary"] == ""
    assert one["Contact_First_Name"] == "Sam" and one["Contact_Last_Name"] == NS
    assert one["Contact_Email"] == "Sam" and one["Contact_Zip"] == "02134"
    assert two["Contact_First_Name"] == NS and two["Contact_Phone"] == ""
    for col in one:
        if col not in ("ID", "County", "FIPS"):
            assert four[col] == one[col], col


def test_keyless_member_is_not_specified(spark, tables):
    county, members = tables
    rows = build_master(county, export_entries(exports_log(spark, ["contact.csv"])), members).collect()
    for r in rows:
        assert r.Contact_First_Name == NS and r.Contact_Zip == NS and r.Contact_Email == NS
        assert r.Program_Name != NS or r.State_ID == 3


def test_ids_are_gap_free_and_stable_under_repartition(spark, tables):
    from statefold.operators.relational import sequential_id

    # Keys far apart, one of them away from all others.
    df = spark.range(1, 5000).selectExpr("if(id = 7, -1000000000000, id * id * 1000000007) AS ord", "id AS v")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ids = sorted((r.ID, r.ord) for r in sequential_id(df.repartition(13), "ord").collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [i for i, _ in ids] == list(range(1, 5000))
    assert [o for _, o in ids] == sorted(o for _, o in ids)
    assert sequential_id(df.limit(0), "ord").count() == 0
