"""Lines shared by many documents, against a plain reading. All texts here are made up for the tests."""

import hashlib
from collections import defaultdict

import pytest

from statefold.llm import line_dedup, queries

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows):
    """``(doc_id, text)`` to the kept text, its lines before and the lines dropped; ids are unique."""
    holders = defaultdict(set)
    split = {i: [(line, line.strip(" \t\n\x0b\f\r").translate(LOWER)) for line in (text or "").split("\n")] for i, text in rows}
    for i, lines in split.items():
        for _, key in lines:
            holders[key].add(i)
    out = {}
    for i, lines in split.items():
        kept = [line for line, key in lines if len(key) < 20 or len(holders[key]) < 3 or max(holders[key]) == i]
        out[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def test_small_documents(spark):
    menu, accent = "Home | About us | Contact", "ÉCOLE des langues vivantes"
    rows = [(i, f"{menu}\nown line number {i} of this text\n\n  {menu.upper()}\t") for i in range(5)]
    rows += [(5, None), (6, ""), (7, "\n\n"), (8, accent), (9, accent.lower()), (10, accent), (11, accent), (12, "x" * 19), (13, "x" * 19), (14, "x" * 19)]
    rows += [(20, "only two documents hold it"), (21, "only two documents hold it\n" * 3)]
    rows += [(30, "\n".join(f"line {k} that three texts share" for k in range(200))) for _ in range(1)]
    rows += [(31, rows[-1][1] + "\nlast"), (32, rows[-1][1])]
    df = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, n_lines string")
    got = line_dedup.without_repeated_lines(df)
    assert got.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in got.collect()} == expected(rows)
    assert line_dedup.without_repeated_lines(df.limit(0)).count() == 0


def test_lines_of_very_many_documents(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "HOT_DOCS", 3)
    monkeypatch.setattr(line_dedup, "HOT_LINES", 2)
    rows = [(i, "\n".join(f"a line of every text whose id has factor {k}" for k in range(1, 9) if i % k == 0)) for i in range(300)]
    got = line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in got.collect()} == expected(rows)


def test_rows_without_or_with_repeated_ids(spark):
    shared = "a line that all of these documents share"
    rows = [(None, shared), (None, shared + "\na"), (None, shared + "\na"), (4, shared + "\nb"), (4, shared + "\nb")]
    got = line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == [(0, ""), (0, "a"), (0, "a"), (4, shared + "\nb"), (4, shared + "\nb")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table(spark, data_root, folder):
    docs = spark.read.parquet(str(data_root / folder / "documents.parquet")).select("doc_id", "text")
    want = expected([(r.doc_id, r.text) for r in docs.collect()])
    got = queries.line_deduplication(spark, str(data_root / folder)).collect()
    assert len(got) == docs.count()
    assert sum(r.n_dropped for r in got) > 0
    for r in got:
        text, n_lines, n_dropped = want[r.doc_id]
        assert (r.n_lines, r.n_dropped, r.kept_sha256) == (n_lines, n_dropped, hashlib.sha256(text.encode()).hexdigest())


def test_lines_are_selected_without_computing_their_keys(spark):
    docs = spark.createDataFrame([(1, "a line of some length")], "doc_id long, text string")
    plan = line_dedup.keep_bitmaps(docs)._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line and "length(" in line]
    assert filters and not any("translate" in line for line in filters)


def test_any_surrounding_whitespace_is_ignored(spark):
    shared = "a line that all of these documents share"
    rows = [(i, f"{i}\n{a}{shared}{b}") for i, (a, b) in enumerate((a, b) for a in ["", *line_dedup.WHITESPACE.replace("\n", "")] for b in ("", "\r", "\t "))]
    got = line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in got.collect()} == expected(rows)
