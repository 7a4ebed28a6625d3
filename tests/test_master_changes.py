"""Changed master columns against the published master rows of both exports."""

import pytest

from statefold.plans.exports import complete_exports
from statefold.plans.master import master_changes, regional_master_history


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_changes_equal_a_comparison_of_the_masters(spark, data_root, folder):
    data_dir = str(data_root / folder)
    by_source = {}
    for e in complete_exports(spark.read.parquet(f"{data_dir}/exports.parquet")).collect():
        by_source.setdefault(e.source, []).append((e.export_month, e.landed_at, e.export_id))
    master = {(r.export_id, r.ID): r.asDict() for r in regional_master_history(spark, data_dir).collect()}
    counties = {i for _, i in master}
    expected = {}
    for source, logged in by_source.items():
        newest, *earlier = [e[2] for e in sorted(logged, reverse=True)]
        for county in counties if earlier else ():
            now, before = master[newest, county], master[earlier[0], county]
            changed = [c for c in now if c != "export_id" and now[c] != before[c]]
            if changed:
                expected[source, county] = (newest, earlier[0], changed)
    got = master_changes(spark, data_dir).collect()
    assert len(got) == len(expected) > 0
    assert {(r.source, r.ID): tuple(r)[2:] for r in got} == expected
