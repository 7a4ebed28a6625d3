"""Approximate queries against exact brute force over the same rows."""

import bisect

import duckdb
import pytest

from statefold.functions.text import NULL_TOKENS
from statefold.plans.landed import approx_distinct_program_names, text_length_quantiles
from statefold.plans.places import search_latency_quantiles

MISSING = set(NULL_TOKENS) | {""}


def rank_ok(sorted_values, value, q, tolerance=0.01):
    n = len(sorted_values)
    lo = bisect.bisect_left(sorted_values, value) + 1
    hi = bisect.bisect_right(sorted_values, value)
    target = q * n
    return lo <= hi and lo - tolerance * n - 1 <= target <= hi + tolerance * n + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_names_within_five_percent(spark, data_root, folder):
    data_dir = str(data_root / folder)
    got = {r.state_key: (r.approx_names, r.lines) for r in approx_distinct_program_names(spark, data_dir).collect()}
    rows = duckdb.sql(f"SELECT state_id, name FROM '{data_dir}/program_rows.parquet'").fetchall()
    from pyspark.sql import functions as F

    from statefold.functions.text import state_key

    keys = {r[0]: r[1] for r in spark.createDataFrame([(s,) for s in {s for s, _ in rows}], "s string")
            .select("s", state_key(F.col("s"))).collect()}
    names, lines = {}, {}
    for sid, name in rows:
        k = keys[sid]
        lines[k] = lines.get(k, 0) + 1
        if name is not None and name not in MISSING:
            names.setdefault(k, set()).add(name)
    assert set(got) == set(lines)
    for k, (approx, n) in got.items():
        exact = len(names.get(k, ()))
        assert n == lines[k]
        assert abs(approx - exact) <= 0.05 * exact, (k, approx, exact)


def test_text_lengths_within_one_percent_rank(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    for r in text_length_quantiles(spark, data_dir).collect():
        values = [v for (v,) in duckdb.sql(f"SELECT {r.column_name} FROM '{data_dir}/{r.source_table}.parquet'").fetchall()]
        lengths = sorted(len(v) for v in values if v is not None and v not in MISSING)
        assert r.non_missing == len(lengths)
        if not lengths:
            assert r.p50 is None and r.p99 is None
            continue
        assert rank_ok(lengths, r.p50, 0.5) and rank_ok(lengths, r.p99, 0.99), r


def test_latency_within_one_percent_rank(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    waits = duckdb.sql(f"""
        SELECT CAST(timezone('UTC', q.submitted_at) AS DATE) AS d,
               CAST(floor((epoch_us(min(s.fetched_at)) - epoch_us(q.submitted_at)) / 1e6) AS BIGINT) AS w
        FROM '{data_dir}/place_queries.parquet' q JOIN '{data_dir}/search_responses.parquet' s USING (query_id)
        GROUP BY q.query_id, q.submitted_at""").fetchall()
    per_day = {}
    for d, w in waits:
        per_day.setdefault(d, []).append(w)
    got = search_latency_quantiles(spark, data_dir).collect()
    assert {r.submit_date for r in got} == set(per_day)
    for r in got:
        ws = sorted(per_day[r.submit_date])
        assert r.answered == len(ws)
        for q, v in ((0.5, r.p50_s), (0.9, r.p90_s), (0.99, r.p99_s)):
            assert rank_ok(ws, v, q), (r, q)
