"""The three export members and how their fields are cleaned for publication."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statefold.functions import text as T

# Names of the required export members, in the order the master joins them.
REQUIRED_FILES = ("program.csv", "state_info_content.csv", "contact.csv")


@dataclass(frozen=True)
class Member:
    name: str  # short member name, e.g. 'program'
    file: str  # archive member file name
    table: str  # landed table name
    raw_columns: tuple[str, ...]  # landed string columns other than state_id
    # (output column, raw column, treatment) where treatment is 'raw' (missing
    # gives 'Not Specified'), 'text' (cleaned) or 'amount' (cleaned number).
    fields: tuple[tuple[str, str, str], ...]


PROGRAM = Member(
    "program", "program.csv", "program_rows",
    ("program_id", "name", "code", "summary", "websiteurl", "administrator", "fundingsource", "budget"),
    (
        ("Program_Name", "name", "raw"),
        ("Code", "code", "raw"),
        ("Program_Website_URL", "websiteurl", "text"),
        ("Program_Summary", "summary", "text"),
        ("Administrator", "administrator", "text"),
        ("Funding_Source", "fundingsource", "text"),
        ("Budget", "budget", "amount"),
    ),
)

STATE_INFO = Member(
    "state_info_content", "state_info_content.csv", "state_info_rows",
    ("introduction", "history", "renewable_portfolio_standard", "organizations", "programs", "footnotes"),
    (
        ("State_Info_Intro", "introduction", "text"),
        ("State_Info_History", "history", "text"),
        ("Renewable_Portfolio_Standard", "renewable_portfolio_standard", "text"),
        ("Organizations", "organizations", "text"),
    ),
)

CONTACT = Member(
    "contact", "contact.csv", "contact_rows",
    ("first_name", "last_name", "organization_name", "phone", "email", "website_url", "address", "city", "zip"),
    (
        ("Contact_First_Name", "first_name", "raw"),
        ("Contact_Last_Name", "last_name", "raw"),
        ("Contact_Organization_Name", "organization_name", "text"),
        ("Contact_Phone", "phone", "text"),
        ("Contact_Email", "email", "text"),
        ("Contact_Website_URL", "website_url", "text"),
        ("Contact_Address", "address", "text"),
        ("Contact_City", "city", "text"),
        ("Contact_Zip", "zip", "text"),
    ),
)

MEMBERS = (PROGRAM, STATE_INFO, CONTACT)

# Landed column -> header name in the member file, where they differ.
HEADER_OF = {"program_rows": {"program_id": "id"}}


def header_names(member: Member) -> list[str]:
    """Header names landing reads from a member file, in landed column order."""
    rename = HEADER_OF.get(member.table, {})
    return [rename.get(c, c) for c in ("state_id", *member.raw_columns)]

# Columns of the published master table, in order.
MASTER_COLUMNS = (
    "ID", "County", "State_ID", "FIPS", "State",
    "Program_Name", "Code", "Program_Website_URL", "Program_Summary",
    "State_Info_Intro", "State_Info_History", "Renewable_Portfolio_Standard",
    "Administrator", "Funding_Source", "Budget", "Organizations",
    "Contact_First_Name", "Contact_Last_Name", "Contact_Organization_Name", "Contact_Phone",
    "Contact_Email", "Contact_Website_URL", "Contact_Address", "Contact_City", "Contact_Zip",
    "Is_Appalachian",
)


def clean_field(raw: Column, treatment: str) -> Column:
    if treatment == "raw":
        return T.fill_missing(raw)
    if treatment == "text":
        return T.clean_text(raw)
    if treatment == "amount":
        return T.clean_amount(raw)
    raise ValueError(treatment)


def cleaned_fields(member: Member) -> list[Column]:
    """The member's published columns, cleaned from its raw landed columns."""
    return [clean_field(F.col(raw), how).alias(out) for out, raw, how in member.fields]


def unmatched_value(treatment: str) -> Column:
    """What a master column holds when the left join finds no line."""
    return {"raw": F.lit(T.NOT_SPECIFIED), "text": F.lit(""), "amount": F.lit(0.0)}[treatment]


def keyless_value(treatment: str) -> Column:
    """What a master column holds when the member has no state_id column."""
    return F.lit(0.0) if treatment == "amount" else F.lit(T.NOT_SPECIFIED)


def with_state_key(df: DataFrame, name: str = "state_key") -> DataFrame:
    return df.withColumn(name, T.state_key(F.col("state_id")))
