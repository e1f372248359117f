"""Repair the turn structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn and then user and
assistant turns in pairs.  Each turn is kept, given another role or deleted,
and empty turns may be inserted.  Blank and repeated turns must go, and a
text that breaks off costs a little wherever it stays.

The cheapest edits come from a table of least costs by turn and by the role
written last.  Where several ways cost the same, the one whose audit (its
edits' initials) comes first in the alphabet is taken: every edit on a
cheapest way is ranked by the audit of 1, 2, 4, ... edits that begins with it,
and pointers doubled with each ranking then lead along the least way.

A conversation may hold a large part of all turns.  Its turns are numbered by
many tasks and texts stay apart from the planning, which sees two letters for
each turn.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.llm.tables import written
from smogline.operators.ranking import numbered

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
LEGAL = {"su", "ua", "au"}
# Turns whose letters are gathered at a time.
SEGMENT_TURNS = 10_000
# States: nothing written yet, or the last role written; which state a role leads to, and the role that can be filled in.
_STATES = 4
_AFTER = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
_FILL = "uuau"
_LETTERS = ["", "D", "I", "K", "R"]
_NAMES = {"u": "user", "a": "assistant"}
_NEVER = 1 << 60


def _ways(role: str, fault: str, state: int):
    """The edits open to a turn in a state, as (letter, cost, next state, new role)."""
    yield 1, DELETE, state, None
    if fault not in "bd":
        extra = TRUNCATED if fault == "t" else 0
        if (state, role) in _AFTER:
            yield 3, extra, _AFTER[state, role], None
        yield 4, REROLE + extra, _AFTER[state, _FILL[state]], _NAMES[_FILL[state]]


def _least_costs(roles: str, faults: str) -> list[list[int]]:
    """Cost of the cheapest repair from each turn on, for each state."""
    costs = [[0, _NEVER, _NEVER, 0]]
    for role, fault in [("", ""), *zip(reversed(roles), reversed(faults))]:
        if role:
            costs.append([min(cost + costs[-1][to] for _, cost, to, _ in _ways(role, fault, s)) for s in range(_STATES)])
        for _ in range(2):
            for s in range(_STATES):
                costs[-1][s] = min(costs[-1][s], INSERT + costs[-1][_AFTER[s, _FILL[s]]])
    return costs[::-1]


def repair(roles: str, faults: str) -> tuple[int, str, list[tuple[int | None, str | None]]]:
    """The least cost, the audit, and the repaired turns as (old turn or null, new role or null).

    ``roles`` has the initial of each turn's role and ``faults`` a letter for
    its fault: blank, duplicate, truncated, or a dot for none.
    """
    costs, n = _least_costs(roles, faults), len(roles)
    # Edits on cheapest ways; edit 0 stands for the end and follows itself.
    letters, heads, turns, leaving = [0], [None], [None], {}
    for i in range(n + 1):
        for s in range(_STATES):
            edits = [(2, INSERT, i, _AFTER[s, _FILL[s]], (None, _NAMES[_FILL[s]]))]
            if i < n:
                edits += [(k, cost, i + 1, to, None if k == 1 else (i, role)) for k, cost, to, role in _ways(roles[i], faults[i], s)]
            for letter, cost, j, to, turn in edits:
                if cost + costs[j][to] == costs[i][s] < _NEVER:
                    leaving.setdefault((i, s), []).append(len(letters))
                    letters.append(letter)
                    heads.append((j, to))
                    turns.append(turn)
    rank = np.array(letters)
    after = np.array([min(leaving.get(h, [0]), key=rank.__getitem__) for h in heads])
    jumps, width = [], max(len(letters), len(_LETTERS))
    while 1 << len(jumps) < len(letters):
        rank = np.unique(rank * width + rank[after], return_inverse=True)[1]
        jumps.append(after)
        after = after[after]
    path = np.array([min(leaving.get((0, 0), [0]), key=rank.__getitem__)])
    for jump in jumps:
        path = np.concatenate([path, jump[path]])
        if not path[-1]:
            break
    path = path[path > 0].tolist()
    return costs[0][0], "".join(_LETTERS[letters[e]] for e in path), [turns[e] for e in path if turns[e]]


_OUTCOME = "illegal long, cost long, audit string, turns array<struct<old: int, role: string>>"


def _repaired(roles: pd.Series, faults: pd.Series) -> pd.DataFrame:
    found = {}
    for key in set(zip(roles, faults)):
        illegal = sum(a + b not in LEGAL for a, b in zip(key[0], key[0][1:]))
        cost, audit, turns = repair(*key)
        found[key] = (illegal, cost, audit, [{"old": old, "role": role} for old, role in turns])
    return pd.DataFrame([found[key] for key in zip(roles, faults)], columns=["illegal", "cost", "audit", "turns"])


def _judged(turns: DataFrame) -> DataFrame:
    """Each numbered turn's initial and first fault, without its text."""
    solid = F.regexp_replace("text", r"[\x20\x09-\x0D]+$", "")
    marked = turns.select(
        "conv_id", "turn", "place", F.xxhash64("role", "text").alias("key"), F.substring("role", 1, 1).alias("initial"),
        (solid == "").alias("blank"), (~F.substring(solid, -1, 1).isin(*".!?")).alias("cut"),
    )
    repeated = marked.groupBy(F.col("conv_id").alias("c"), F.col("key").alias("k")).agg(F.min("place").alias("first"), F.count("*").alias("n"))
    both = marked.join(repeated.filter("n > 1"), F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("key") == F.col("k")), "left")
    return both.select(
        "conv_id", "turn", "place", F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x").alias("initial"),
        F.when(F.col("blank"), "b").when(F.col("place") > F.col("first"), "d").when(F.col("cut"), "t").otherwise(".").alias("fault"),
    )


def _planned(judged: DataFrame) -> DataFrame:
    """One row per conversation: its first place, its turns' letters, and the outcome of ``repair``."""
    segment = F.floor(F.col("place") / SEGMENT_TURNS).alias("segment")
    letters = F.array_sort(F.collect_list(F.struct("place", "initial", "fault"))).alias("letters")
    parts = judged.groupBy("conv_id", segment).agg(letters).select(
        "conv_id",
        F.struct(
            "segment", F.get("letters.place", F.lit(0)).alias("first"),
            F.array_join("letters.initial", "").alias("roles"), F.array_join("letters.fault", "").alias("faults"),
        ).alias("part"),
    )
    whole = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list("part")).alias("parts")).select(
        "conv_id", F.get("parts.first", F.lit(0)).alias("first"),
        F.array_join("parts.roles", "").alias("roles"), F.array_join("parts.faults", "").alias("faults"),
    )
    return whole.withColumn("plan", F.pandas_udf(_repaired, _OUTCOME)("roles", "faults")).select("conv_id", "first", "faults", "plan.*")


def _numbered_turns(turns: DataFrame) -> DataFrame:
    text = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]
    order = [F.asc("conv_id"), F.asc("turn"), F.asc("role"), F.asc("text")]
    return numbered(turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *text), order, "place")


def _written_anew(turns: DataFrame, plans: DataFrame) -> DataFrame:
    edits = plans.select("conv_id", "first", F.posexplode("turns").alias("position", "edit"))
    stay = edits.filter("edit.old IS NOT NULL").withColumn("place", F.col("first") + F.col("edit.old"))
    return (
        stay.join(turns.select("place", F.col("role").alias("old_role"), "text"), "place")
        .select("conv_id", "position", F.coalesce("edit.role", "old_role").alias("role"), "text")
        .union(edits.filter("edit.old IS NULL").select("conv_id", "position", "edit.role", F.lit("")))
    )


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``position`` (from 0), ``role`` and ``text`` of every turn that they have now.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are not read.  Turns are taken by number, those without one first; turns
    of one number by role and text.  Null roles and texts are empty, and turns
    without a ``conv_id`` form one conversation.  Repeated rows are repeated
    turns.  A conversation that loses all its turns has no row, and an empty
    table gives none.
    """
    ordered = _numbered_turns(turns)
    return _written_anew(ordered, written(_planned(_judged(ordered)), "repair-plans"))


def _digests(batches):
    """SHA-256 of each conversation's lines, fed turn by turn, so that memory does not grow with a conversation."""
    at, digest = None, None
    for batch in batches:
        done = []
        for conv, position, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if digest is None or conv != at:
                done += [(at, digest.hexdigest())] if digest else []
                at, digest = conv, hashlib.sha256()
            digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.int64()), pa.array([d[1] for d in done], pa.string())], ["conv_id", "sha"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([at], pa.int64()), pa.array([digest.hexdigest()])], ["conv_id", "sha"])


def repair_report(turns: DataFrame) -> DataFrame:
    """What was wrong with each conversation, what its repair costs, and a checksum of the repaired turns.

    Columns: ``conv_id``, ``gaps`` (missing turn numbers), ``blank``,
    ``duplicate``, ``truncated``, ``illegal`` (neighbouring roles that cannot
    follow each other), ``cost``, ``audit`` and ``repaired_sha256`` (of lines
    ``role:text``).  Odd rows are treated as ``repaired_turns`` says.
    """
    ordered = _numbered_turns(turns)
    plans = written(_planned(_judged(ordered)), "repair-plans")
    counts = [F.regexp_count("faults", F.lit(f[0])).cast("long").alias(f) for f in ("blank", "duplicate", "truncated")]
    numbers = ordered.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps")
    )
    lines = _written_anew(ordered, plans).withColumn("conv_id", F.col("conv_id").cast("long"))
    shas = lines.repartition("conv_id").sortWithinPartitions("conv_id", "position").mapInArrow(_digests, "conv_id long, sha string")
    parts = plans.select("conv_id", *counts, "illegal", "cost", "audit").unionByName(numbers, True).unionByName(shas, True)
    merged = parts.groupBy("conv_id").agg(*[F.max(c).alias(c) for c in parts.columns[1:]])
    return merged.select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.coalesce("sha", F.sha2(F.lit(b""), 256)).alias("repaired_sha256"),
    )
