"""The regional master table: every county row enriched with its state's first
program, state-info and contact line of an export, cleaned for publication.

Plan shape (per export set):

* side tables are reduced to one line per (export_id, state key): the smallest
  ``row_ord`` is found among keys alone, then only these lines give their text,
  which is cleaned once per line, not once per county;
* the county spine gets gap-free IDs; each selected export expands to IDs
  1..N and picks its spine row with an equi-join on ID (no cross join);
* the three side tables are left-joined on (export_id, State_ID).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statefold.functions import text as T
from statefold.operators.relational import MOST_BROADCAST_ROWS, distinct_by, distinct_texts, sequential_id
from statefold.plans.exports import complete_exports, export_entries, newest_complete_per_source
from statefold.plans.members import (
    CONTACT, MASTER_COLUMNS, MEMBERS, PROGRAM, Member,
    clean_field, cleaned_fields, keyless_value, unmatched_value, with_state_key,
)
from statefold.sources.csvio import read_csv
from statefold.sources.sinks import null_profile, publish_snapshot, published
from statefold.tables import table

# The county spine is a fixed reference list (about 1,400 rows). It is
# broadcast only while its counted size stays under this bound.
SPINE_BROADCAST_MAX_ROWS = 200_000


# ---------------------------------------------------------------- county list

# Header of each county column in the county list's CSV file.
COUNTY_HEADERS = {
    "COUNTY": "county", "State ID": "state_id", "STATE": "state", "FIPS": "fips", "Is_Appalachian": "is_appalachian",
}


def _imports(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/county_lookup_imports"


def county_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored county list: the newest imported one, else the ``county_lookup`` table."""
    imported = published(spark, _imports(data_dir))
    return spark.read.parquet(imported) if imported else table(spark, data_dir, "county_lookup")


def read_county_list(spark: SparkSession, csv_path: str) -> DataFrame:
    """County rows of a CSV file, numbered by ``row_ord`` in file order, as text with missing fields null.

    Columns are found by their header; others are ignored. A file that does
    not exist or has no 'State ID' column is an error.
    """
    rows = read_csv(spark, csv_path, columns=COUNTY_HEADERS)
    if "state_id" not in rows.columns:
        raise ValueError(f"no 'State ID' column in {csv_path}")
    absent = [F.lit(None).cast("string").alias(c) for c in COUNTY_HEADERS.values() if c not in rows.columns]
    return rows.select("*", *absent).select("row_ord", *COUNTY_HEADERS.values())


def import_county_list(spark: SparkSession, csv_path: str, data_dir: str) -> DataFrame:
    """Make the CSV file at ``csv_path`` the county list that the master reads; returns its rows.

    The list stored before is kept and stays in use if the import fails.
    """
    publish_snapshot(read_county_list(spark, csv_path), _imports(data_dir))
    return county_list(spark, data_dir)


def clean_lookup(county: DataFrame) -> DataFrame:
    """County rows with a numeric state id, names title-cased and FIPS padded."""
    return county.where(T.parse_number(F.col("state_id")).isNotNull()).select(
        "row_ord",
        T.clean_name(F.col("county")).alias("County"),
        T.state_key(F.col("state_id")).alias("State_ID"),
        T.clean_fips(F.col("fips")).alias("FIPS"),
        T.clean_name(F.col("state")).alias("State"),
        T.fill_missing(F.col("is_appalachian")).alias("Is_Appalachian"),
    )


def county_spine(county: DataFrame) -> DataFrame:
    """The cleaned county list numbered 1..N by row_ord (the master's ID)."""
    return sequential_id(clean_lookup(county), "row_ord", "ID")


def clean_county_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised county list: numeric state ids only, names title-cased, FIPS padded."""
    cleaned = clean_lookup(county_list(spark, data_dir))
    return cleaned.select("row_ord", "County", "State_ID", "FIPS", "State", "Is_Appalachian")


def dropped_lookup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """County rows the master drops because their state id is not a number, as they are."""
    county = county_list(spark, data_dir)
    return county.where(T.parse_number(F.col("state_id")).isNull()).select("row_ord", "state_id", "county", "state")


def county_fips_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned FIPS codes shared by county rows that disagree on county, state or state id."""
    cleaned = clean_lookup(county_list(spark, data_dir))
    per_variant = cleaned.groupBy("FIPS", "County", "State", "State_ID").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_variant.groupBy("FIPS")
        .agg(F.sum("n").cast("bigint").alias("row_count"), F.count(F.lit(1)).alias("variants"))
        .where(F.col("variants") > 1)
    )


# ------------------------------------------------------------- side members

def keyed_lines(rows: DataFrame, member: Member, exports_sel: DataFrame) -> DataFrame:
    """Lines of ``member`` in the selected exports where it has a state_id column, keyed."""
    # Written as an integer comparison, which Spark keeps as a selective
    # predicate, so member tables partitioned by export_id are pruned to the
    # selected exports at run time (dynamic partition pruning).
    keyed_exports = exports_sel.where(F.col(f"keyless_{member.name}") == F.lit(0)).select("export_id")
    return with_state_key(rows.join(keyed_exports, "export_id", "left_semi"))


def first_lines(rows: DataFrame, member: Member, exports_sel: DataFrame, states: DataFrame | None = None) -> DataFrame:
    """Per (export_id, state_key) the member line with the smallest row_ord, cleaned.

    Later lines never fill gaps in the first one. With ``states`` (``state_key``, few
    enough to be broadcast for every export) a scan of the keys finds these lines for
    those states, and only their text leaves the second scan. Otherwise ``min_by``
    reduces the text map-side, so the hot state never lands whole on one task.
    """
    raws = sorted({raw for _, raw, _ in member.fields})
    lines = keyed_lines(rows, member, exports_sel).select("export_id", "state_key", "row_ord", *raws)
    keys = ["export_id", "state_key"]
    if states is None:
        first = lines.groupBy(*keys).agg(F.min_by(F.struct(*raws), F.col("row_ord")).alias("_first")).select(*keys, "_first.*")
    else:
        found = lines.join(F.broadcast(states), "state_key", "left_semi").groupBy(*keys).agg(F.min("row_ord").alias("row_ord"))
        # A line may be landed twice.
        first = lines.join(F.broadcast(found), [*keys, "row_ord"], "left_semi").dropDuplicates(keys)
    return first.select(*keys, *[clean_field(F.col(raw), how).alias(out) for out, raw, how in member.fields])


def spine_rows_per_export(exports_sel: DataFrame, spine: DataFrame, n: int | None = None) -> DataFrame:
    """Every spine row for every selected export, as an equi-join on the spine ID.

    Each export expands to IDs 1..N (N, the spine size, counted once if not
    given); the spine is broadcast when N is within ``SPINE_BROADCAST_MAX_ROWS``.
    """
    n = spine.count() if n is None else n
    ids = F.sequence(F.lit(1).cast("bigint"), F.lit(n).cast("bigint")) if n > 0 else F.array().cast("array<bigint>")
    expanded = exports_sel.select("*", F.explode(ids).alias("ID"))
    side = F.broadcast(spine) if n <= SPINE_BROADCAST_MAX_ROWS else spine
    return expanded.join(side, "ID")


def with_member_columns(
    rows: DataFrame, exports_sel: DataFrame, member_rows: dict[str, DataFrame], spine: DataFrame
) -> DataFrame:
    """``rows`` (with export_id, State_ID and the ``keyless_<member>`` counts) and the columns of their state's first lines.

    States without a line and keyless members get the published defaults. ``spine`` holds all states of ``rows``.
    """
    states = spine.select(F.col("State_ID").alias("state_key")).distinct()
    few = states.count() * exports_sel.count() <= MOST_BROADCAST_ROWS
    filled = {}
    for m in MEMBERS:
        first = first_lines(member_rows[m.name], m, exports_sel, states if few else None).withColumnRenamed("state_key", "State_ID")
        rows = rows.join(first, ["export_id", "State_ID"], "left")
        for out, _, how in m.fields:
            filled[out] = F.when(F.col(f"keyless_{m.name}") > 0, keyless_value(how)).otherwise(
                F.coalesce(F.col(out), unmatched_value(how))
            )
    return rows.withColumns(filled)


def build_master(county: DataFrame, exports_sel: DataFrame, member_rows: dict[str, DataFrame]) -> DataFrame:
    """Master rows (export_id + the 26 columns) for each export in ``exports_sel``.

    ``exports_sel`` has export_id and the ``keyless_<member>`` counts (as from
    :func:`export_entries`; above 0 means keyless); ``member_rows`` maps member name to its landed
    lines (export_id, row_ord, state_id and the raw field columns).
    """
    exports_sel = exports_sel.select("export_id", *[f"keyless_{m.name}" for m in MEMBERS])
    spine = county_spine(county)
    counties = spine_rows_per_export(exports_sel, spine)
    return with_member_columns(counties, exports_sel, member_rows, spine).select("export_id", *MASTER_COLUMNS)


def landed_members(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {m.name: table(spark, data_dir, m.table) for m in MEMBERS}


def build_master_from_tables(spark: SparkSession, data_dir: str, exports_sel: DataFrame) -> DataFrame:
    county = county_list(spark, data_dir)
    return build_master(county, exports_sel, landed_members(spark, data_dir))


def regional_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 26-column master table for each source's newest complete export."""
    newest = newest_complete_per_source(table(spark, data_dir, "exports"))
    return build_master_from_tables(spark, data_dir, newest)


def regional_master_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master table for every complete landed export (a backfill)."""
    return build_master_from_tables(spark, data_dir, complete_exports(table(spark, data_dir, "exports")))


# ----------------------------------------------------------- per-line views

def program_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed program line (copies once), cleaned like the master's program fields."""
    rows = distinct_texts(table(spark, data_dir, "program_rows"), ["export_id", "row_ord"])
    return rows.select(
        "export_id", "row_ord", T.state_key(F.col("state_id")).alias("state_key"), "program_id",
        *cleaned_fields(PROGRAM),
    )


def contact_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed contact line (copies once), cleaned like the master's contact fields."""
    rows = distinct_texts(table(spark, data_dir, "contact_rows"), ["export_id", "row_ord"])
    return rows.select(
        "export_id", "row_ord", T.state_key(F.col("state_id")).alias("state_key"), *cleaned_fields(CONTACT),
    )


def _all_exports_keyless(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_entries(table(spark, data_dir, "exports")).select("export_id", *[f"keyless_{m.name}" for m in MEMBERS])


def _member_lines_unless_keyless(
    spark: SparkSession, data_dir: str, member: Member, exports_sel: DataFrame | None = None
) -> DataFrame:
    """Distinct lines of a member (in ``exports_sel``, if given), leaving out exports that log the member as keyless."""
    keyless = _all_exports_keyless(spark, data_dir).where(F.col(f"keyless_{member.name}") > 0).select("export_id")
    rows = table(spark, data_dir, member.table)
    if exports_sel is not None:
        rows = rows.join(exports_sel.select("export_id"), "export_id", "left_semi")
    rows = rows.join(keyless, "export_id", "left_anti")
    return with_state_key(distinct_by(rows, ["export_id", "row_ord"]))


def first_side_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member, export and state key: the line the master uses and how many lines it discards."""
    parts = []
    for m in MEMBERS:
        lines = _member_lines_unless_keyless(spark, data_dir, m).select("export_id", "row_ord", "state_key")
        parts.append(
            lines.groupBy("export_id", "state_key")
            .agg(F.min("row_ord").alias("first_row_ord"), F.count(F.lit(1)).alias("lines"))
            .select(F.lit(m.name).alias("member"), "export_id", "state_key", "first_row_ord", "lines")
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def bad_side_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member lines whose state id is missing or not a number; they all collapse onto key -1."""
    parts = []
    for m in MEMBERS:
        keyless = _all_exports_keyless(spark, data_dir).where(F.col(f"keyless_{m.name}") > 0).select("export_id")
        rows = table(spark, data_dir, m.table).select("export_id", "row_ord", "state_id")
        bad = rows.where(T.parse_number(F.col("state_id")).isNull()).join(keyless, "export_id", "left_anti")
        parts.append(distinct_by(bad, ["export_id", "row_ord"]).select(F.lit(m.name).alias("member"), "export_id", "row_ord", "state_id"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ------------------------------------------------------------------ budgets

def _budget_number(c: Column) -> Column:
    """Stated budget of a line: tags deleted and trimmed, parsed when it is a number."""
    return F.when(~T.is_missing(c), T.parse_number(T.strip_whitespace(T.strip_tags(c))))


def _program_budget_lines(spark: SparkSession, data_dir: str, exports_sel: DataFrame | None = None) -> DataFrame:
    lines = _member_lines_unless_keyless(spark, data_dir, PROGRAM, exports_sel).select("export_id", "row_ord", "state_key", "budget")
    return lines.select("export_id", "row_ord", "state_key", _budget_number(F.col("budget")).alias("amount"))


def _budget_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy("export_id", "state_key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("amount").alias("priced_lines"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_budget"),
    )


def budget_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stated program budgets per export and state key, over all program lines."""
    return _budget_totals(_program_budget_lines(spark, data_dir))


def county_program_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every county of each source's newest complete export: its state's programs and budget."""
    newest = newest_complete_per_source(table(spark, data_dir, "exports")).select("export_id", "keyless_program")
    county = county_list(spark, data_dir)
    spine = county_spine(county).select("ID", "State_ID")
    base = spine_rows_per_export(newest, spine, clean_lookup(county).count())
    totals = _budget_totals(_program_budget_lines(spark, data_dir, newest)).withColumnRenamed("state_key", "State_ID")
    joined = base.join(totals, ["export_id", "State_ID"], "left")
    keep = F.col("keyless_program") == 0
    return joined.select(
        "export_id", "ID", "State_ID",
        F.when(keep, F.coalesce("lines", F.lit(0))).otherwise(0).cast("bigint").alias("programs"),
        F.when(keep, F.coalesce("priced_lines", F.lit(0))).otherwise(0).cast("bigint").alias("priced"),
        F.when(keep, F.coalesce("total_budget", F.lit(0.0))).otherwise(0.0).alias("total_budget"),
    )


# ------------------------------------------------------------ match checks

def _spine_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct spine state keys with their county counts, numbered 1..K."""
    spine = clean_lookup(county_list(spark, data_dir))
    states = spine.groupBy("State_ID").agg(F.count(F.lit(1)).alias("counties"))
    return sequential_id(states, "State_ID", "_k")


def _state_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per complete export and spine state: its county count and whether each member has a line."""
    exports_sel = complete_exports(table(spark, data_dir, "exports")).select(
        "export_id", *[f"keyless_{m.name}" for m in MEMBERS]
    )
    states = _spine_states(spark, data_dir)
    n = states.count()
    ids = F.sequence(F.lit(1).cast("bigint"), F.lit(n).cast("bigint")) if n > 0 else F.array().cast("array<bigint>")
    base = exports_sel.select("export_id", F.explode(ids).alias("_k")).join(F.broadcast(states) if n <= SPINE_BROADCAST_MAX_ROWS else states, "_k")
    for m in MEMBERS:
        present = (
            keyed_lines(table(spark, data_dir, m.table), m, exports_sel).select("export_id", F.col("state_key").alias("State_ID"))
            .dropDuplicates().withColumn(f"has_{m.name}", F.lit(True))
        )
        base = base.join(present, ["export_id", "State_ID"], "left").fillna(False, [f"has_{m.name}"])
    return base


def master_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per complete export: master rows and how many found no program, state info or contact."""
    matches = _state_matches(spark, data_dir)
    return matches.groupBy("export_id").agg(
        F.sum("counties").cast("bigint").alias("master_rows"),
        *[
            F.sum(F.when(~F.col(f"has_{m.name}"), F.col("counties")).otherwise(0)).cast("bigint").alias(out)
            for m, out in zip(MEMBERS, ("no_program", "no_state_info", "no_contact"))
        ],
    )


def unmatched_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per complete export: spine states that find no line of some member, and which members."""
    matches = _state_matches(spark, data_dir)
    missing = F.filter(
        F.array(*[F.when(~F.col(f"has_{m.name}"), F.lit(m.name)) for m in MEMBERS]),
        lambda x: x.isNotNull(),
    )
    return matches.select(
        "export_id", F.col("State_ID").alias("state_id"), F.col("counties").cast("bigint").alias("counties"),
        missing.alias("missing"),
    ).where(F.size("missing") > 0)


def master_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and county: master columns that changed between the newest and previous complete export.

    Both exports share the county list, so only member columns can differ.
    They are compared once per state, then each state's counties get its result.
    """
    complete = complete_exports(table(spark, data_dir, "exports"))
    order = Window.partitionBy("source").orderBy(F.desc("export_month"), F.desc("landed_at"), F.desc("export_id"))
    ranked = complete.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= 2).select(
        "export_id", "source", "_rank", *[f"keyless_{m.name}" for m in MEMBERS]
    )
    counties = county_spine(county_list(spark, data_dir)).select("ID", "State_ID")
    states = sequential_id(counties.select("State_ID").distinct(), "State_ID", "ID")
    values = with_member_columns(spine_rows_per_export(ranked, states), ranked, landed_members(spark, data_dir), states)

    from_members = {out for m in MEMBERS for out, _, _ in m.fields}
    compared = [c for c in MASTER_COLUMNS if c in from_members]
    row = F.struct("export_id", *compared)
    pairs = values.groupBy("source", "State_ID").agg(
        F.first(F.when(F.col("_rank") == 1, row), ignorenulls=True).alias("newest"),
        F.first(F.when(F.col("_rank") == 2, row), ignorenulls=True).alias("previous"),
    ).where(F.col("previous").isNotNull())
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"newest.{c}").eqNullSafe(F.col(f"previous.{c}")), F.lit(c)) for c in compared
    ]))
    return pairs.select(
        "source", "State_ID", F.col("newest.export_id").alias("newest_export_id"),
        F.col("previous.export_id").alias("previous_export_id"), changed.alias("changed_columns"),
    ).where(F.size("changed_columns") > 0).join(counties, "State_ID").select(
        "source", "ID", "newest_export_id", "previous_export_id", "changed_columns"
    )


def master_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, type and null/non-null counts of every column of the published master table.

    The same figures :func:`statefold.sources.sinks.publish_snapshot` records
    while it writes the snapshot, here as a query of their own.
    """
    return null_profile(regional_master(spark, data_dir))
