"""Every query with a DuckDB statement must return exactly its rows."""

import pytest

from oracle import assert_same
from statefold.plans import exports, followups, landed, master, places
from statefold.plans.sql import ORACLES
from statefold.streaming import jobs

QUERIES = {}
for module in (master, exports, landed, places, followups, jobs):
    for name in ORACLES:
        if hasattr(module, name):
            QUERIES[name] = getattr(module, name)


def test_every_statement_has_a_query():
    assert set(ORACLES) == set(QUERIES)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ORACLES)
def test_query_matches_statement(spark, data_root, name, folder):
    data_dir = str(data_root / folder)
    assert_same(QUERIES[name](spark, data_dir), data_dir, name)
