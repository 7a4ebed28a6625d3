"""Runs in texts, against plain searches. All texts here are made up for the tests."""

import random

import numpy as np
import pyarrow as pa

from statefold.llm import periodic_runs


def plain_lyndon_length(s, i):
    """Up to the next smaller suffix."""
    return next((j - i for j in range(i + 1, len(s)) if s[j:] < s[i:]), len(s) - i)


def plain_runs(words, min_length, min_repeats):
    found = []
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            start = i
            while i + p < len(words) and words[i] == words[i + p]:
                i += 1
            n = i + p - start
            if n >= max(min_length, min_repeats * p):
                smaller = any(words[start : start + n - q] == words[start + q : start + n] for q in range(1, p))
                found += [] if smaller else [(start, n, p)]
            i += 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_lyndon_lengths():
    rng = random.Random(0)
    for _ in range(500):
        s = [rng.randint(1, rng.randint(1, 4)) for _ in range(rng.randint(0, 40))]
        assert periodic_runs.lyndon_lengths(np.array(s, int)).tolist() == [plain_lyndon_length(s, i) for i in range(len(s))]


def test_runs_of_random_texts():
    rng = random.Random(1)
    for min_length, min_repeats in [(2, 2), (5, 2), (24, 3), (9, 3), (10, 4)] * 30:
        texts = []
        for _ in range(rng.randint(1, 6)):
            words = []
            while rng.random() < 0.8:
                words += [rng.choice("abcdefA") for _ in range(rng.randint(1, 9))] * rng.randint(1, 6)
                words = words[: len(words) - rng.randint(0, 3)]
            texts.append(words)
        column = pa.array([" ".join(w) for w in texts])
        got = periodic_runs.runs_of_texts(column, min_length, min_repeats)
        assert got == [plain_runs(w, min_length, min_repeats) for w in texts]


def test_collapsed_rows(spark):
    loop = "\t" + "la di da\n" * 10 + " end"
    rows = [(1, loop, 7), (1, loop, 8), (None, None, 9), (2, "", 1), (3, " \n", 1), (4, "la " * 23, 1), (5, "a b\x1c " * 24, 1), (6, "a " * 50_000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int").withColumnRenamed("runs", "Runs")
    got = periodic_runs.collapse_runs(docs)
    assert got.columns == ["doc_id", "text", "runs"]
    found = {(r.doc_id, r.text): [tuple(run) for run in r.runs] for r in got.collect()}
    assert found == {
        (1, "la di da end"): [(0, 30, 3)],
        (None, ""): [],
        (2, ""): [],
        (3, ""): [],
        (4, " ".join(["la"] * 23)): [],
        (5, "a b\x1c"): [(0, 24, 1)],
        (6, "a"): [(0, 50_000, 1)],
    }
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0
    report = {r.doc_id: r for r in periodic_runs.run_report(docs.where("doc_id = 1 OR doc_id = 3")).collect()}
    assert report[1][1:6] == (1, 0, 30, 3, 10_000) and report[3][1:6] == (0, None, None, None, None)
