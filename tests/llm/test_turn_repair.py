"""Conversation repair against a search through all edits, and whole tables against a plain version."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

from smogline.llm import turn_repair

SOUND = re.compile("(s?(ua)+)?")
COLUMNS = "conv_id long, turn long, role string, text string, place int, first string"


def _best(roles, faults):
    """Least (cost, audit) and its turns, over every choice of edits with up to three insertions between turns."""
    found = []

    def walk(i, written, cost, audit, turns):
        if i == len(roles) and SOUND.fullmatch(written):
            found.append((cost, audit, turns))
        if audit[-3:] != "III":
            for r, name in (("u", "user"), ("a", "assistant")):
                if SOUND.match(written + r + "a" * (r == "u")) and re.fullmatch("s?(ua)*u?", written + r):
                    walk(i, written + r, cost + 2, audit + "I", [*turns, (None, name)])
        if i < len(roles):
            walk(i + 1, written, cost + 3, audit + "D", turns)
            if faults[i] not in "bd":
                extra = faults[i] == "t"
                for r, new in ((roles[i], None), ("u", "user"), ("a", "assistant")):
                    if re.fullmatch("s?(ua)*u?", written + r):
                        walk(i + 1, written + r, cost + extra + 2 * (new is not None), audit + ("K" if new is None else "R"), [*turns, (i, new)])

    walk(0, "", 0, "", [])
    return min(found, key=lambda f: f[:2])


def test_repairs_equal_a_full_search():
    for n in range(4):
        for roles in product("suax", repeat=n):
            for faults in product(".bt", repeat=n):
                assert turn_repair.repair("".join(roles), "".join(faults)) == _best(roles, faults), (roles, faults)
    rng = random.Random(3)
    for _ in range(25):
        roles, faults = ("".join(rng.choice(c) for _ in range(5)) for c in ("suax", ".bdt"))
        assert turn_repair.repair(roles, faults) == _best(roles, faults), (roles, faults)


def test_long_conversations_are_repaired():
    cost, audit, turns = turn_repair.repair("ua" * 5_000 + "u", "." * 10_001)
    assert cost == 2 and audit == "K" * 10_001 + "I" and turns[-1] == (None, "assistant")


def _plain(rows):
    conversations = {}
    for conv, turn, role, text in sorted(((c, t, r or "", x or "") for c, t, r, x in rows), key=lambda r: tuple((v is not None, v) for v in r)):
        conversations.setdefault(conv, []).append((turn, role, text))
    out = {}
    for conv, turns in conversations.items():
        faults, seen = "", set()
        for _, role, text in turns:
            solid = text.rstrip(" \t\n\v\f\r")
            faults += "b" if not solid else "d" if (role, text) in seen else "." if solid[-1] in ".!?" else "t"
            seen.add((role, text))
        initials = [r[:1] if r[:1] in ("s", "u", "a") else "x" for _, r, _ in turns]
        cost, audit, repaired = _best(initials, faults)
        lines = "\n".join(f"{new or turns[i][1]}:{turns[i][2]}" if i is not None else f"{new}:" for i, new in repaired)
        numbers = [t for t, _, _ in turns if t is not None]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        out[conv] = (gaps, faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, audit, hashlib.sha256(lines.encode()).hexdigest())
    return out


def _made_up_turns():
    """Made up: short chats with gaps, repeated and tied rows, odd roles, nulls everywhere and one very long text."""
    rng = random.Random(5)
    texts = ["Hi.", "Hi", "", " \n", None, "Yes!\n", "No?", "日本", "long " * 30_000]
    rows = [
        (c, rng.choice([None, *range(7)]), rng.choice(["system", "user", "assistant", "user", "assistant", None, "", "tool"]), rng.choice(texts))
        for c in range(60) for _ in range(rng.randint(1, 5))
    ]
    return [*rows, rows[3], (None, 1, "user", "Hi."), (None, 2, "assistant", "Hi.")]


def test_report_equals_plain_version(spark, monkeypatch):
    rows = _made_up_turns()
    turns = spark.createDataFrame([(*r, 1, "x") for r in rows], COLUMNS).repartition(4)
    want = _plain(rows)
    for size in (10_000, 3):
        monkeypatch.setattr(turn_repair, "SEGMENT_TURNS", size)
        assert {r[0]: tuple(r[1:]) for r in turn_repair.repair_report(turns).collect()} == want


def test_repaired_turns_are_sound(spark):
    turns = spark.createDataFrame([(*r, 1, "x") for r in _made_up_turns()], COLUMNS)
    roles = {}
    for r in turn_repair.repaired_turns(turns).orderBy("conv_id", "position").collect():
        assert r.position == len(roles.setdefault(r.conv_id, ""))
        roles[r.conv_id] += r.role[0]
    assert len(roles) > 20 and all(SOUND.fullmatch(r) for r in roles.values())


def test_empty_table(spark):
    turns = spark.createDataFrame([], COLUMNS)
    assert turn_repair.repaired_turns(turns).count() == turn_repair.repair_report(turns).count() == 0
