"""The cheapest edits that make conversations well formed.

A well-formed conversation is empty, or an optional system message followed by
user and assistant messages in turn, the user first. Every message is kept (K),
given another role (R) or deleted (D), and empty messages may be inserted (I).
The letters of the edits, in order, are the conversation's audit; of several
cheapest audits the first in alphabetical order is taken.

Messages are range-partitioned by conversation and turn, so one very long
conversation lies in many tasks. What its parts need to know of each other, the
cost of every way through a part, is a table of sixteen numbers a part.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from statefold.operators.materialize import checkpointed

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
LETTERS = "DIKR"
# What a conversation may hold so far: nothing, only a system message, a user message last, an assistant message last.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
# The state after the next user or assistant message that fits.
NEXT = np.array([USER, USER, ASSISTANT, USER])
NEVER = 1 << 40
# Costs from each state at the end of a conversation, where only insertions are left.
AT_END = (0, 2 * INSERT, INSERT, 0)
LEGAL_PAIRS = {("s", "u"), ("u", "a"), ("a", "u")}
# Messages are repaired in groups of whole conversations of about this many messages.
GROUP_MESSAGES = 20_000
REPORT_ROWS = 1_000
COUNTS = ["blank", "duplicate", "truncated", "illegal", "turns", "cost"]
MESSAGES = "array<struct<role: string, text: string>>"
WHITESPACE = r"\x20\x09-\x0D"


class Part(NamedTuple):
    """Consecutive messages of one conversation, with the costs from each state behind them."""

    codes: list[int]
    behind: tuple[int, ...] = AT_END
    last: bool = True
    entry: int = NOTHING


class Repair(NamedTuple):
    cost: int
    # Letter, message number and state after it, for each edit.
    edits: list[tuple[str, int, int]]
    exit: int


def costs_from(codes: list[int], behind: tuple[int, ...]) -> list[tuple[int, ...]]:
    """The least cost from each state before each message, and after the last.

    A message's code is -1 if it must go; else its role's state, 0 for roles
    that fit nowhere, plus 4 if it is truncated.
    """
    costs = [behind]
    nothing, system, user, assistant = behind
    for code in reversed(codes):
        to_user, to_assistant, to_system = user, assistant, system
        nothing, system, user, assistant = nothing + DELETE, system + DELETE, user + DELETE, assistant + DELETE
        if code >= 0:
            extra, role = code // 4 * TRUNCATED, code % 4
            to_user += extra + (0 if role == USER else REROLE)
            to_assistant += extra + (0 if role == ASSISTANT else REROLE)
            nothing, system, assistant = min(nothing, to_user), min(system, to_user), min(assistant, to_user)
            user = min(user, to_assistant)
            if role == SYSTEM:
                nothing = min(nothing, to_system + extra)
        user, assistant = min(user, assistant + INSERT), min(assistant, user + INSERT)
        nothing, system = min(nothing, user + INSERT), min(system, user + INSERT)
        costs.append((nothing, system, user, assistant))
    return costs[::-1]


def _optimal_arcs(parts: list[Part], costs: np.ndarray, layers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Edits on cheapest ways: the node they leave, their letter's number from 1, and the node they reach.

    A node is a place between messages and a state; ``layers`` counts the places before each part.
    """
    codes = np.full(len(costs), -2)
    may_insert = np.ones(len(costs), bool)
    for part, first in zip(parts, layers):
        codes[first : first + len(part.codes)] = part.codes
        may_insert[first + len(part.codes)] = part.last
    place, state = np.divmod(np.arange(costs.size), 4)
    code, cost = codes[place], costs.ravel()
    role, extra = code % 4, code // 4 * TRUNCATED
    fits = (role == NEXT[state]) | ((role == SYSTEM) & (state == NOTHING))
    after = (place + 1) * 4
    choices = (
        (code > -2, after + state, DELETE),
        (may_insert[place], place * 4 + NEXT[state], INSERT),
        ((code >= 0) & fits, after + role, extra),
        (code >= 0, after + NEXT[state], extra + REROLE),
    )
    arcs = []
    for letter, (allowed, target, price) in enumerate(choices, 1):
        reached = cost[np.minimum(target, len(cost) - 1)] + price
        source = np.flatnonzero(allowed & (reached == cost) & (cost < NEVER))
        arcs.append((source, np.full(len(source), letter), target[source]))
    return tuple(np.concatenate(column) for column in zip(*arcs))


def _first_arcs(source: np.ndarray, rank: np.ndarray, nodes: int) -> np.ndarray:
    """For each node the arc of the least rank that leaves it; one past the last arc where none does."""
    order = np.lexsort((rank, source))[::-1]
    first = np.full(nodes, len(source))
    first[source[order]] = order
    return first


def repair(parts: list[Part]) -> list[Repair]:
    """The first of the cheapest audits of each part.

    Arcs are ranked by the audits that begin with them: by one letter, then by
    two, four and so on, each time from the ranks of an arc and of the arc half
    as many edits on. Pointers over these distances then lead through all audits at once.
    """
    tables = [costs_from(part.codes, part.behind) for part in parts]
    layers = np.cumsum([0] + [len(t) for t in tables])
    costs = np.array([row for t in tables for row in t], np.int64).reshape(-1, 4)
    source, letter, target = _optimal_arcs(parts, costs, layers)
    n = len(source)
    rank = np.append(letter, 0)
    ahead = np.append(_first_arcs(source, letter, costs.size)[target], n)
    jumps = []
    while True:
        jumps.append(ahead)
        if (ahead == n).all():
            break
        rank = np.unique(rank * (n + 5) + rank[ahead], return_inverse=True)[1]
        ahead = ahead[ahead]
    starts = layers[:-1] * 4 + np.array([part.entry for part in parts], np.int64)
    arcs = _first_arcs(source, rank[:-1], costs.size)[starts]
    owner, step = np.arange(len(parts)), np.zeros(len(parts), np.int64)
    for power in reversed(range(len(jumps))):
        arcs, owner, step = np.append(arcs, jumps[power][arcs]), np.append(owner, owner), np.append(step, step + (1 << power))
        arcs, owner, step = arcs[arcs < n], owner[arcs < n], step[arcs < n]
    order = np.lexsort((step, owner))
    edits: list[list[tuple[str, int, int]]] = [[] for _ in parts]
    ends = starts.copy()
    for k, arc in zip(owner[order].tolist(), arcs[order].tolist()):
        edits[k].append((LETTERS[letter[arc] - 1], int(source[arc] // 4 - layers[k]), int(target[arc] % 4)))
        ends[k] = target[arc]
    flat = costs.ravel()
    return [Repair(int(flat[a] - flat[b]), e, int(b % 4)) for a, b, e in zip(starts, ends, edits)]


def _codes(first_seen: Column) -> list[Column]:
    """``fault`` (the first that a message has) and ``code`` of a message."""
    blank = ~F.col("text").rlike(f"[^{WHITESPACE}]")
    cut = ~F.col("text").rlike(rf"[.!?][{WHITESPACE}]*\z")
    fault = F.when(blank, "blank").when(~first_seen, "duplicate").when(cut, "truncated")
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(0)
    code = F.when(fault.isin("blank", "duplicate"), -1).otherwise(role + F.when(fault == "truncated", 4).otherwise(0))
    return [fault.alias("fault"), code.cast("int").alias("code")]


def _ordered(messages: DataFrame) -> DataFrame:
    """Messages in order, spread over partitions numbered by ``part``, with their faults and codes."""
    told = messages.select(
        "conv_id", "turn", *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    ).withColumn("same", F.struct(F.xxhash64("role", "text").alias("h1"), F.xxhash64(F.lit(1), "role", "text").alias("h2")))
    # Only messages said more than once need their first turn.
    when = F.struct("turn")
    repeated = told.groupBy("conv_id", "same").agg(F.min(when).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    firsts = repeated.select(F.col("conv_id").alias("_conv"), F.col("same").alias("_same"), "first")
    keys = ["conv_id", "turn", "role"]
    ordered = (
        told.join(firsts, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("same") == F.col("_same")), "left")
        .withColumn("later", F.coalesce(when != F.col("first"), F.lit(False)))
        .drop("_conv", "_same", "first")
        .repartitionByRange(*keys, F.substring("text", 1, 64))
        .sortWithinPartitions(*keys, "text")
        .withColumn("part", F.spark_partition_id())
    )
    # Copies within a turn stand side by side, and never in two partitions.
    return checkpointed(ordered.select("conv_id", "part", "turn", "role", "text", "same", *_codes(~F.col("later"))))


class Run(NamedTuple):
    """Consecutive rows of one conversation within a partition."""

    key: tuple[object, int]
    rows: list[dict]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Run]]:
    """Groups of whole runs. A message like the one before it, in the same turn, becomes a duplicate here."""
    runs: list[Run] = []
    size = 0
    for batch in batches:
        for row in batch.to_pylist():
            key = (row["conv_id"], row["part"])
            if not runs or runs[-1].key != key:
                if size >= GROUP_MESSAGES:
                    yield runs
                    runs, size = [], 0
                runs.append(Run(key, []))
            elif row["fault"] != "blank" and (row["turn"], row["same"]) == (runs[-1].rows[-1]["turn"], runs[-1].rows[-1]["same"]):
                row |= {"fault": "duplicate", "code": -1}
            runs[-1].rows.append(row)
            size += 1
    if runs:
        yield runs


class Context(NamedTuple):
    """What a part of a long conversation must know of the others."""

    behind: tuple[int, ...]
    last: bool
    entry: int
    initial_before: str | None
    turn_before: object


def _contexts(split: DataFrame) -> dict[tuple[object, int], Context]:
    """The context of every part of the conversations that lie in several partitions.

    Each partition has two such parts at most, its first and its last, so what
    comes to the driver grows with the number of partitions only.
    """
    schema = StructType.fromDDL(f"conv_id {split.schema['conv_id'].dataType.simpleString()}, part int, numbers array<bigint>")
    arrow = to_arrow_schema(schema)

    def collect(measure: Callable[[Run], list[int]]) -> dict[tuple[object, int], list[int]]:
        def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for runs in _runs(batches):
                rows = [{"conv_id": run.key[0], "part": run.key[1], "numbers": measure(run)} for run in runs]
                yield pa.RecordBatch.from_pylist(rows, arrow)

        found = split.mapInArrow(measured, schema).collect()
        return {(r.conv_id, r.part): r.numbers for r in found}

    def ways(run: Run) -> list[int]:
        codes = [row["code"] for row in run.rows]
        only = [tuple(0 if a == b else NEVER for a in range(4)) for b in range(4)]
        return [cost for behind in only for cost in costs_from(codes, behind)[0]]

    edge = F.struct("turn", F.substring("role", 1, 1).alias("initial"))
    ends = split.groupBy("conv_id", "part").agg(F.max_by(edge, F.struct("turn", "role")).alias("end")).collect()
    last_message = {(r.conv_id, r.part): (r.end.initial, r.end.turn) for r in ends}
    through = collect(ways)
    parts = defaultdict(list)
    for conv, part in sorted(through, key=lambda k: k[1]):
        parts[conv].append(part)
    behind = {}
    for conv, numbered in parts.items():
        costs = AT_END
        for part in reversed(numbered):
            behind[conv, part] = costs
            table = through[conv, part]
            costs = tuple(min(table[4 * b + a] + costs[b] for b in range(4)) for a in range(4))
    last = {(conv, numbered[-1]) for conv, numbered in parts.items()}

    def exits(run: Run) -> list[int]:
        codes = [row["code"] for row in run.rows]
        return [r.exit for r in repair([Part(codes, behind[run.key], run.key in last, entry) for entry in range(4)])]

    leads = collect(exits)
    contexts = {}
    for conv, numbered in parts.items():
        entry, before = NOTHING, (None, None)
        for part in numbered:
            at = (conv, part)
            contexts[at] = Context(behind[at], at in last, entry, *before)
            entry, before = leads[at][entry], last_message[at]
    return contexts


def _repaired(ordered: DataFrame, contexts: dict[tuple[object, int], Context]) -> DataFrame:
    """One row per conversation, or per part of it where ``contexts`` has the part."""
    alone = Context(AT_END, True, NOTHING, None, None)
    conv, turn = (next(f for f in ordered.schema if f.name == name) for name in ("conv_id", "turn"))
    schema = StructType.fromDDL(
        f"conv_id {conv.dataType.simpleString()}, part int, first_turn {turn.dataType.simpleString()}, "
        f"last_turn {turn.dataType.simpleString()}, whole boolean, {', '.join(f'{c} bigint' for c in COUNTS)}, audit string, messages {MESSAGES}"
    )
    arrow = to_arrow_schema(schema)

    def row_of(run: Run, fixed: Repair) -> dict:
        context = contexts.get(run.key, alone)
        faults = [row["fault"] for row in run.rows]
        initials = [context.initial_before, *[row["role"][:1] for row in run.rows]]
        pairs = zip(initials[context.initial_before is None :], initials[1 + (context.initial_before is None) :])
        turns = [row["turn"] for row in run.rows if row["turn"] is not None]
        messages = []
        for letter, at, state in fixed.edits:
            if letter != "D":
                role = run.rows[at]["role"] if letter == "K" else ROLES[state]
                messages.append({"role": role, "text": "" if letter == "I" else run.rows[at]["text"]})
        return {
            "conv_id": run.key[0],
            "part": run.key[1],
            "first_turn": turns[0] if turns else None,
            "last_turn": turns[-1] if turns else None,
            "whole": run.key not in contexts,
            **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
            "illegal": sum(pair not in LEGAL_PAIRS for pair in pairs),
            "turns": len(set(turns) - {context.turn_before}),
            "cost": fixed.cost,
            "audit": "".join(letter for letter, _, _ in fixed.edits),
            "messages": messages,
        }

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs in _runs(batches):
            known = [contexts.get(run.key, alone) for run in runs]
            fixed = repair([Part([row["code"] for row in run.rows], c.behind, c.last, c.entry) for run, c in zip(runs, known)])
            yield pa.RecordBatch.from_pylist([row_of(run, f) for run, f in zip(runs, fixed)], arrow)

    return ordered.mapInArrow(repaired, schema)


def repair_conversations(messages: DataFrame) -> DataFrame:
    """The repaired messages of every conversation, the edits that lead to them and the faults found.

    ``messages`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``;
    others are ignored. Messages are taken by turn, null turns first; those of one
    turn by role and text. The first fault of a message counts: ``blank`` (nothing
    but ASCII whitespace), ``duplicate`` (role and text as in an earlier message)
    or ``truncated`` (the last character is none of ``.!?``). Blank and duplicate
    messages must go. Roles are told by their initials s, u and a. ``illegal``
    counts neighbours that are in none of the orders su, ua and au.

    Deleting a message costs 3, another role or an insertion 2, and each truncated
    message that stays 1. ``turns`` counts different turns without nulls, and
    ``first_turn`` and ``last_turn`` leave nulls out too.

    A conversation has one row, or, where ``whole`` is false, several in the order of
    ``part``: their audits and messages follow each other, and their counts add up.
    Null roles and texts read as one space, and rows with a null ``conv_id`` are one
    conversation. An empty table gives an empty result.
    """
    ordered = _ordered(messages)
    conv = F.struct("conv_id")
    edges = ordered.groupBy("part").agg(F.min(conv).alias("low"), F.max(conv).alias("high")).collect()
    held: defaultdict[object, int] = defaultdict(int)
    for edge in edges:
        for value in {edge.low.conv_id, edge.high.conv_id}:
            held[value] += 1
    shared = [(value,) for value, parts in held.items() if parts > 1]
    if not shared:
        return _repaired(ordered, {})
    conv_type = StructType([StructField("_conv", ordered.schema["conv_id"].dataType)])
    names = F.broadcast(ordered.sparkSession.createDataFrame(shared, conv_type))
    split = ordered.join(names, F.col("conv_id").eqNullSafe(F.col("_conv")), "left_semi")
    return _repaired(ordered, _contexts(split.drop("text")))


def repair_report(messages: DataFrame) -> DataFrame:
    """Per conversation: its faults, the cost and audit of its repair, and a digest of the repaired messages.

    ``gaps`` counts the turns missing between the first and the last; turns are numbers here. The digest covers
    ``role:text`` of all messages, joined by line feeds. Only the parts of long conversations travel as text for it,
    and they pass through one by one. Nulls and empty tables: see ``repair_conversations``.
    """
    said = F.array_join(F.transform("messages", lambda m: F.concat(m.role, F.lit(":"), m.text)), "\n")
    rows = repair_conversations(messages).select(
        *["conv_id", "part", "first_turn", "last_turn", *COUNTS, "audit"],
        F.when(F.col("whole"), F.sha2(said, 256)).alias("digest"),
        F.when(~F.col("whole") & (F.size("messages") > 0), said).alias("said"),
    )
    schema = StructType.fromDDL(
        f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, gaps bigint, blank bigint, duplicate bigint, "
        "truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string"
    )
    arrow = to_arrow_schema(schema)

    def reports(parts: Iterator[dict]) -> Iterator[dict]:
        for conv, of_conv in groupby(parts, key=lambda row: row["conv_id"]):
            total, audit, turns, digest, sha = dict.fromkeys(COUNTS, 0), [], [], None, None
            for row in of_conv:
                total = {name: total[name] + row[name] for name in COUNTS}
                audit.append(row["audit"])
                turns += [t for t in (row["first_turn"], row["last_turn"]) if t is not None]
                digest = row["digest"]
                if row["said"] is not None:
                    if sha:
                        sha.update(b"\n")
                    sha = sha or hashlib.sha256()
                    sha.update(row["said"].encode())
            gaps = max(turns) - min(turns) + 1 - total.pop("turns") if turns else 0
            digest = digest or (sha or hashlib.sha256()).hexdigest()
            yield {"conv_id": conv, "gaps": gaps, **total, "audit": "".join(audit), "repaired_sha256": digest}

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One row at a time, as parts of long conversations are large.
        parts = (row for batch in batches for k in range(batch.num_rows) for row in batch.slice(k, 1).to_pylist())
        done = reports(parts)
        while rows := list(islice(done, REPORT_ROWS)):
            yield pa.RecordBatch.from_pylist(rows, arrow)

    spread = rows.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return spread.mapInArrow(joined, schema)
