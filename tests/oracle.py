"""Comparing a Spark query with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parents[1] / "statefold" / "plans" / "sql"


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(Path(data_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    return con


def oracle_rows(data_dir: str, name: str) -> tuple[list[str], list[tuple]]:
    con = duck(data_dir)
    cur = con.execute((SQL_DIR / f"{name}.sql").read_text())
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) if abs(v) < 1e15 else float(f"{v:.{digits}e}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def multiset(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same(spark_df, data_dir: str, name: str, digits: int = 6) -> int:
    cols, expected = oracle_rows(data_dir, name)
    assert cols == spark_df.columns, f"{name}: columns {spark_df.columns} != oracle {cols}"
    got = [tuple(r) for r in spark_df.collect()]
    a, b = multiset(got, digits), multiset(expected, digits)
    if a != b:
        extra, missing = a - b, b - a
        raise AssertionError(
            f"{name}: {sum(extra.values())} unexpected and {sum(missing.values())} missing rows; "
            f"e.g. unexpected {list(extra)[:2]} missing {list(missing)[:2]}"
        )
    return len(got)
