"""Program versions against a plain reading of the cleaned lines, month by month."""

from collections import defaultdict

import pytest

from statefold.functions.text import NULL_TOKENS
from statefold.plans.master import program_catalog
from statefold.plans.versions import current_programs, program_versions


def snapshots_and_lines(spark, data_dir):
    """The export of every source and month, its log entry, and each export's cleaned values by program."""
    logged = {}
    for e in spark.read.parquet(f"{data_dir}/exports.parquet").collect():
        if e.export_id not in logged or e.landed_at > logged[e.export_id].landed_at:
            logged[e.export_id] = e
    chosen = {}
    for e in sorted(logged.values(), key=lambda e: (-e.landed_at.timestamp(), e.export_id)):
        if "program.csv" in e.members and "program.csv" not in e.keyless_members:
            chosen.setdefault((e.source, e.export_month), e.export_id)
    first = {}
    for line in sorted(program_catalog(spark, data_dir).collect(), key=lambda r: r.row_ord):
        if line.program_id and line.program_id not in NULL_TOKENS:
            first.setdefault(line.export_id, {}).setdefault(line.program_id, (line.state_key, *line[4:]))
    return chosen, logged, first


def expected_versions(spark, data_dir):
    chosen, _, first = snapshots_and_lines(spark, data_dir)
    months = defaultdict(list)
    for source, month in sorted(chosen):
        months[source].append(month)
    out = []
    for source, snapshots in months.items():
        open_versions, numbers = {}, defaultdict(int)
        for month in snapshots:
            held = first.get(chosen[source, month], {})
            out += [v for p, v in open_versions.items() if held.get(p) != v[6]]
            open_versions = {p: v for p, v in open_versions.items() if held.get(p) == v[6]}
            for program, values in held.items():
                if program in open_versions:
                    open_versions[program][4] = month
                else:
                    numbers[program] += 1
                    open_versions[program] = [source, program, numbers[program], month, month, False, values]
        out += [[*v[:5], True, v[6]] for v in open_versions.values()]
    return {(*v[:6], *v[6]) for v in out}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_versions_follow_the_months(spark, data_root, folder):
    data_dir = str(data_root / folder)
    got = [tuple(r) for r in program_versions(spark, data_dir).collect()]
    assert len(got) == len(set(got)) > 0
    assert set(got) == expected_versions(spark, data_dir)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_current_programs_of_all_sources(spark, data_root, folder):
    data_dir = str(data_root / folder)
    chosen, logged, first = snapshots_and_lines(spark, data_dir)
    newest = {source: (month, export) for (source, month), export in sorted(chosen.items())}
    held = defaultdict(list)
    for source, (month, export) in newest.items():
        for program, values in first.get(export, {}).items():
            held[program].append((-month.toordinal(), -logged[export].landed_at.timestamp(), source, month, values))
    got = current_programs(spark, data_dir)
    names = got.columns[5:]
    want = set()
    for program, copies in held.items():
        *_, source, month, values = min(copies)
        conflicts = tuple(n for i, n in enumerate(names) if len({c[-1][i] for c in copies}) > 1)
        want.add((program, source, month, len(copies), conflicts, *values))
    rows = got.collect()
    assert len(rows) == len(want) > 0
    assert {(*r[:4], tuple(r.conflicts), *r[5:]) for r in rows} == want
