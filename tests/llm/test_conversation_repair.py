"""Repairs of conversations, against a search over all edits. All messages here are made up for the tests."""

import hashlib
import random
import re
from itertools import groupby

import pytest

from statefold.llm import conversation_repair
from statefold.llm.conversation_repair import Part, costs_from, repair

WELL_FORMED = re.compile(r"(s?(ua)+)?\Z")


def plain_audits(codes):
    """All audits of a short conversation that make it well formed, with cost and role initials."""
    ways = [("", 0, "")]
    inserted = [("", "")] + [("I" * len(r), r) for r in ("u", "a", "ua", "au")]
    for code in codes:
        ways = [(a + i, c + 2 * len(i), r + j) for a, c, r in ways for i, j in inserted]
        step = [(a + "D", c + 3, r) for a, c, r in ways]
        if code >= 0:
            extra = code // 4
            step += [(a + "K", c + extra, r + "xsua"[code % 4]) for a, c, r in ways]
            step += [(a + "R", c + 2 + extra, r + new) for a, c, r in ways for new in "ua"]
        ways = [w for w in step if re.match(r"s?(ua)*u?\Z", w[2])]
    ways = [(a + i, c + 2 * len(i), r + j) for a, c, r in ways for i, j in inserted]
    return [w for w in ways if WELL_FORMED.match(w[2])]


def test_cheapest_audits():
    rng = random.Random(0)
    conversations = [[rng.choice([-1, 0, 1, 2, 2, 3, 3, 5, 6, 7]) for _ in range(rng.randint(0, 4))] for _ in range(200)]
    for codes, got in zip(conversations, repair([Part(codes) for codes in conversations])):
        cost, audit = min((c, a) for a, c, _ in plain_audits(codes))
        assert (got.cost, "".join(letter for letter, _, _ in got.edits)) == (cost, audit), codes


def test_parts_join_into_the_whole():
    rng = random.Random(1)
    for _ in range(100):
        codes = [rng.choice([-1, 0, 1, 2, 2, 3, 3, 6, 7]) for _ in range(rng.randint(2, 60))]
        cut = rng.randint(1, len(codes) - 1)
        behind = costs_from(codes[cut:], conversation_repair.AT_END)[0]
        first = repair([Part(codes[:cut], behind, last=False)])[0]
        second = repair([Part(codes[cut:], entry=first.exit)])[0]
        whole = repair([Part(codes)])[0]
        assert first.cost + second.cost == whole.cost
        assert [e[0] for e in first.edits + second.edits] == [e[0] for e in whole.edits]


def plain_report(rows):
    """``(turn, role, text)`` of one conversation to its report."""
    rows = sorted(((t, r or " ", x or " ") for t, r, x in rows), key=lambda m: (m[0] is not None, m[0] or 0, m[1:]))
    codes, faults, seen = [], [], set()
    for _, role, text in rows:
        bare = text.strip(" \t\n\x0b\f\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated"
        seen.add((role, text))
        faults.append(fault)
        codes.append(-1 if fault in ("blank", "duplicate") else {"s": 1, "u": 2, "a": 3}.get(role[0], 0) + 4 * bool(fault))
    fixed = repair([Part(codes)])[0]
    said = []
    for letter, at, state in fixed.edits:
        if letter != "D":
            role = rows[at][1] if letter == "K" else conversation_repair.ROLES[state]
            said.append(f"{role}:{'' if letter == 'I' else rows[at][2]}")
    turns = [t for t, _, _ in rows if t is not None]
    return (
        max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
        *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
        sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])),
        fixed.cost,
        "".join(letter for letter, _, _ in fixed.edits),
        hashlib.sha256("\n".join(said).encode()).hexdigest(),
    )


def assert_report(df):
    key = lambda r: (r.conv_id is not None, r.conv_id or 0)
    rows = sorted(df.select("conv_id", "turn", "role", "text").collect(), key=key)
    want = {conv: plain_report([tuple(r)[1:] for r in of]) for conv, of in groupby(rows, key=lambda r: r.conv_id)}
    got = conversation_repair.repair_report(df).collect()
    assert len(got) == len(want) and {r.conv_id: tuple(r)[1:] for r in got} == want


def test_long_conversations_lie_in_several_parts(spark):
    rng = random.Random(2)
    rows = [(7, t, rng.choice(["user", "assistant", None]), rng.choice(["a.", "b", f"c {t}.", " "])) for t in range(3000) if t % 50]
    for _ in range(40):
        turn, role = rng.choice([None, *range(9)]), rng.choice(["system", "user", "assistant", "tool", ""])
        rows.append((rng.choice([None, 1, 2, 9]), turn, role, f"{turn} {role}."))
    rows += [(3, 1, "user", "Hi."), (3, 1, "user", "Hi."), (3, 2, "assistant", "Hi."), (4, None, None, None)]
    df = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, part int")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        parts = conversation_repair.repair_conversations(df)
        assert parts.where("conv_id = 7 AND NOT whole").count() > 1
        assert_report(df)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert conversation_repair.repair_report(df.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_conversations(spark, data_root, folder):
    assert_report(spark.read.parquet(str(data_root / folder / "conversations.parquet")))
