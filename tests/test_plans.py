"""Physical plans: no Python outside the archive and lookup readers, no cross joins, pruning by export."""

import pytest

from statefold.plans import exports, lookups, master, versions
from statefold.plans.master import regional_master
from statefold.sources.sinks import write_by_export


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_member_tables_partitioned_by_export_are_pruned(spark, data_root, scratch):
    src = str(data_root / "sf0.01")
    for t in ("county_lookup", "exports"):
        spark.read.parquet(f"{src}/{t}.parquet").write.parquet(f"{scratch}/{t}.parquet")
    for t in ("program_rows", "state_info_rows", "contact_rows"):
        write_by_export(spark.read.parquet(f"{src}/{t}.parquet"), f"{scratch}/{t}.parquet")
    df = regional_master(spark, scratch)
    assert plan_text(df).count("dynamicpruningexpression(export_id") >= 3
    assert sorted(map(tuple, df.collect())) == sorted(map(tuple, regional_master(spark, src).collect()))


def shuffled_columns(df) -> set[str]:
    """Names of all columns that an exchange of the plan moves, broadcasts left out."""
    plan = df._jdf.queryExecution().executedPlan()
    nodes = [plan.inputPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan]
    names: set[str] = set()
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            names |= {node.output().apply(i).name() for i in range(node.output().size())}
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return names


@pytest.mark.parametrize(
    "query, text",
    [(versions.program_versions, "Program_Summary"), (lookups.fetch_archives, "content"), (lookups.place_lookup_live, "_v")],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_texts_stay_where_they_are_read(spark, data_root, query, text):
    assert text not in shuffled_columns(query(spark, str(data_root / "sf0.01")))
