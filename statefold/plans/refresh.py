"""The monthly refresh: from listing pages to the published master table, in one run that repeats no work.

The published table has one part per source. Its manifest keeps, for every part,
the export it was built from and a digest of the lines behind each state. A run
rebuilds only sources whose export changed, and of those only states whose lines
did; rows of all other states are taken over as they are.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statefold.operators.materialize import checkpointed, ensure_checkpoint_dir
from statefold.plans.exports import newest_complete_per_source
from statefold.plans.landing import export_log, land_latest, stacked
from statefold.plans.lookups import download_pending_archives
from statefold.plans.master import county_list, county_spine, keyed_lines, spine_rows_per_export, with_member_columns
from statefold.plans.members import MASTER_COLUMNS, MEMBERS, with_state_key
from statefold.sources.livetable import LiveTable
from statefold.sources.lookup import Transport


@dataclass(frozen=True)
class Refresh:
    """What a run did. ``master`` is the published table, its columns after ``source`` in published order."""

    master: DataFrame
    # The export behind each source's rows: source, export_id, href, export_month, newly_landed.
    exports: DataFrame
    # Sources whose newest archive was not landed, with its status and missing members.
    rejected: DataFrame
    # Sources of which rows were rebuilt.
    rebuilt: list[str]
    # Rows of the whole table, and null cells by column.
    rows: int
    nulls: dict[str, int]


def _line_digests(members: dict[str, DataFrame], exports: DataFrame, spine: DataFrame) -> dict[int, dict[str, str]]:
    """Per export and state of the county list, a digest of the lines that the master takes from each member.

    Only hashes are shuffled. The result has one entry per state and export, so it stays small.
    """
    states = spine.select(F.col("State_ID").alias("state_key")).distinct()
    found: dict[int, dict[str, str]] = defaultdict(dict)
    for m in MEMBERS:
        raws = sorted({raw for _, raw, _ in m.fields})
        # A null leaves a hash as it is, so each field also says whether it is null.
        cells = [c for raw in raws for c in (F.col(raw).isNull(), F.col(raw))]
        lines = keyed_lines(members[m.name], m, exports).select(
            "export_id", "state_key", "row_ord", F.struct(F.xxhash64(*cells).alias("a"), F.xxhash64(F.lit(1), *cells).alias("b")).alias("digest")
        )
        first = lines.join(states, "state_key", "left_semi").groupBy("export_id", "state_key").agg(F.min_by("digest", "row_ord").alias("d"))
        for row in first.collect():
            known = found[row.export_id].get(str(row.state_key), "")
            found[row.export_id][str(row.state_key)] = f"{known}{m.name}:{row.d.a}:{row.d.b} "
    return found


def _rebuilt_rows(
    members: dict[str, DataFrame], exports: DataFrame, spine: DataFrame, changed: DataFrame
) -> DataFrame:
    """Master rows of the ``changed`` (export_id, State_ID) pairs, with their source."""
    keys = F.broadcast(changed.withColumnRenamed("State_ID", "state_key"))
    lines = {name: with_state_key(rows).join(keys, ["export_id", "state_key"], "left_semi") for name, rows in members.items()}
    counties = spine_rows_per_export(exports, spine).join(F.broadcast(changed), ["export_id", "State_ID"], "left_semi")
    return with_member_columns(counties, exports, lines, spine).select("source", *MASTER_COLUMNS)


def publish_master(spark: SparkSession, data_dir: str, out_dir: str, touched: DataFrame | None = None) -> list[str]:
    """Bring the master table in ``<out_dir>/master`` up to date with all exports; returns the rebuilt sources.

    Exports and member lines are those of ``data_dir`` and ``out_dir`` together.
    The result equals ``regional_master`` over them, whatever was published before.
    Lines of an export that is already published are looked at again only if its
    ``export_id`` is in ``touched``.
    """
    log = export_log(spark, data_dir, out_dir)
    members = {m.name: stacked(spark, m.table, data_dir, out_dir) for m in MEMBERS}
    spine = checkpointed(county_spine(county_list(spark, data_dir)))
    listed = F.xxhash64(*[c for name in spine.columns for c in (F.col(name).isNull(), F.col(name))])
    counties = str(spine.agg(F.sum(listed.cast("decimal(20,0)")), F.count(F.lit(1))).first())

    # One row per source.
    keyless = [f"keyless_{m.name}" for m in MEMBERS]
    newest = checkpointed(newest_complete_per_source(log).select("source", "export_id", "landed_at", *keyless))
    live = LiveTable(spark, f"{out_dir}/master")
    before = live.parts()
    now = {
        r.source: {"export_id": r.export_id, "landed_at": str(r.landed_at), "keyless": [r[k] > 0 for k in keyless], "counties": counties}
        for r in newest.collect()
    }
    stale = {s: facts for s, facts in now.items() if any(before.get(s, {}).get(k) != v for k, v in facts.items())}
    if touched is not None:
        again = newest.join(touched, "export_id", "left_semi").select("source").collect()
        stale |= {r.source: now[r.source] for r in again}
    if before.keys() <= now.keys() and not stale and live.version():
        return []
    exports = newest.join(F.broadcast(spark.createDataFrame([(s,) for s in stale], "source string")), "source", "left_semi")
    digests = _line_digests(members, exports, spine) if stale else {}
    states = [r.State_ID for r in spine.select("State_ID").distinct().collect()]
    changed, same = [], []
    for source, facts in stale.items():
        facts["states"] = digests.get(facts["export_id"], {})
        old = before.get(source, {})
        comparable = all(old.get(k) == facts[k] for k in ("keyless", "counties"))
        for state in states:
            kept = comparable and old["states"].get(str(state)) == facts["states"].get(str(state))
            (same.append((source, state)) if kept else changed.append((facts["export_id"], state)))
    if before.keys() == now.keys() and not changed and all(before[s]["export_id"] == f["export_id"] for s, f in stale.items()):
        return []
    rows = _rebuilt_rows(members, exports, spine, spark.createDataFrame(changed, "export_id bigint, State_ID bigint"))
    if same:
        kept_rows = live.read(stale).join(F.broadcast(spark.createDataFrame(same, "source string, State_ID bigint")), ["source", "State_ID"], "left_semi")
        rows = rows.unionByName(kept_rows)
    rows = checkpointed(rows.select("source", *MASTER_COLUMNS))
    counts = rows.groupBy("source").agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in MASTER_COLUMNS])
    profiles = {r.source: r.asDict() for r in counts.collect()}
    for source, facts in stale.items():
        profile = profiles.get(source, {})
        facts |= {"rows": profile.get("_rows", 0), "nulls": {c: profile.get(c, 0) for c in MASTER_COLUMNS}}
    live.commit(rows, "source", stale, drop=before.keys() - now.keys())
    touched = {export for export, _ in changed}
    return sorted(source for source, facts in stale.items() if facts["export_id"] in touched)


def refresh_master(spark: SparkSession, data_dir: str, out_dir: str, transport: Transport | None = None) -> Refresh:
    """Land every source's newest archive beside the exports already landed and publish the master table.

    ``out_dir`` receives the new exports and the published table; it may be
    ``data_dir`` itself if its tables are folders. With a ``transport``, listed
    archives that are some source's newest and not stored yet are downloaded first.
    A source whose newest archive is rejected keeps its newest landed export. A
    second run finds nothing to do and gives the same table. If a run stops, the next one finishes its work.
    """
    if transport is not None:
        download_pending_archives(spark, data_dir, transport, newest_only=True)
    tried = land_latest(spark, data_dir, out_dir)
    rebuilt = publish_master(spark, data_dir, out_dir)
    live = LiveTable(spark, f"{out_dir}/master")
    facts = live.parts()
    gained = tried.where(F.col("export_id").isNotNull()).select("export_id", F.lit(True).alias("_new"))
    exports = (
        newest_complete_per_source(export_log(spark, data_dir, out_dir))
        .join(gained, "export_id", "left")
        .select("source", "export_id", "href", "export_month", F.coalesce("_new", F.lit(False)).alias("newly_landed"))
    )
    return Refresh(
        master=live.read(),
        exports=exports,
        rejected=tried.where(F.col("export_id").isNull()).select("source", "href", "status", "missing_members"),
        rebuilt=rebuilt,
        rows=sum(f["rows"] for f in facts.values()),
        nulls={c: sum(f["nulls"][c] for f in facts.values()) for c in MASTER_COLUMNS},
    )


def monthly_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The refreshed master table of all sources, with the export behind each row and whether this run landed it.

    Without ``out_dir`` the run starts from what ``data_dir`` holds, in a new folder under the checkpoint folder.
    """
    if out_dir is None:
        ensure_checkpoint_dir(county_list(spark, data_dir))
        out_dir = f"{spark.sparkContext.getCheckpointDir()}/refresh-{uuid.uuid4()}"
    done = refresh_master(spark, data_dir, out_dir)
    return done.master.join(F.broadcast(done.exports), "source").select(
        "source", "href", "export_month", "newly_landed", *MASTER_COLUMNS
    )
