"""Chat conversations as packed prefix trees.

Conversations that begin with the same turns share them: a pack writes each
distinct turn once, depth first, with the position its first token has in
every conversation through it and the intervals of its ancestors that it may
attend to.  Tokens are code points.  A turn is written as

    <turn ROLE>TEXT</turn>

with a backslash before every backslash, ``<`` and ``>`` of role and text, so
no text can forge a mark and every text can be read back.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PACK_CHARS = 500_000
_SPECIAL, _ESCAPED = re.compile(r"([\\<>])"), re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(r"<turn ((?:[^\\<>]|\\.)*)>((?:[^\\<>]|\\.)*)</turn>", re.DOTALL)
_INT = pa.int32()
_SPANS = pa.list_(pa.struct({"start": _INT, "end": _INT}))
_SEGMENTS = pa.list_(
    pa.struct({**dict.fromkeys(("start", "end", "position", "loss_start", "loss_end"), _INT), "attends": _SPANS})
)
_LEAVES = pa.list_(pa.struct({"key": pa.int64(), "segment": _INT}))
PACK_SCHEMA = (
    "root long, pack int, text string, "
    "segments array<struct<start int, end int, position int, loss_start int, loss_end int, attends array<struct<start int, end int>>>>, "
    "conversations array<struct<key long, segment int>>"
)


def escape(text: str) -> str:
    return _SPECIAL.sub(r"\\\1", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def _pack(table: pa.Table) -> pa.Table:
    """One pack: the prefix tree of its conversations, written depth first."""
    tree: dict = {}
    ends: dict[int, list[int]] = {}
    for row in sorted(table.select(["key", "turns"]).to_pylist(), key=lambda r: r["key"]):
        node = tree
        for turn in row["turns"]:
            node = node.setdefault((turn["role"] or "", turn["text"] or ""), {})
        ends.setdefault(id(node), []).append(row["key"])
    pieces, segments, leaves, at = [], [], [], 0
    stack = [(turn, node, ()) for turn, node in reversed(tree.items())]
    while stack:
        (role, text), node, above = stack.pop()
        head, body = f"<turn {escape(role)}>", escape(text)
        piece = f"{head}{body}</turn>"
        learned = (at + len(head), at + len(head) + len(body)) if role == "assistant" else (at, at)
        segments.append(
            {
                "start": at, "end": at + len(piece), "position": sum(b - a for a, b in above),
                "loss_start": learned[0], "loss_end": learned[1],
                "attends": [{"start": a, "end": b} for a, b in above],
            }
        )
        leaves += [{"key": key, "segment": len(segments) - 1} for key in ends.get(id(node), ())]
        path = (*above, (at, at + len(piece)))
        if len(path) > 1 and path[-2][1] == path[-1][0]:
            path = (*path[:-2], (path[-2][0], path[-1][1]))
        stack += [(turn, child, path) for turn, child in reversed(node.items())]
        pieces.append(piece)
        at += len(piece)
    return pa.table(
        {
            "root": table.column("root")[:1], "pack": table.column("pack")[:1], "text": ["".join(pieces)],
            "segments": pa.array([segments], _SEGMENTS), "conversations": pa.array([leaves], _LEAVES),
        }
    )


def conversation_keys(turns: DataFrame) -> DataFrame:
    """``conv_id``, its ``turns`` in order, and ``key``, equal for conversations of equal roles and texts."""
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(row)).alias("turns"))
    plain = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return whole.select("conv_id", plain.alias("turns")).withColumn("key", F.xxhash64("turns"))


def pack_conversations(keyed: DataFrame) -> DataFrame:
    """Packs (``PACK_SCHEMA``) of all distinct conversations of :func:`conversation_keys`.

    Conversations with the same first turn share a pack.  If together they
    exceed ``PACK_CHARS``, they are dealt into several packs, each of which
    repeats the turns that its conversations share.
    """
    distinct = keyed.groupBy("key").agg(F.first("turns").alias("turns"))
    length = F.aggregate("turns", F.lit(0).cast("long"), lambda n, t: n + F.length(t["text"]))
    rooted = distinct.select("key", "turns", F.xxhash64(F.get("turns", F.lit(0))).alias("root"), length.alias("chars"))
    sizes = rooted.groupBy("root").agg(F.greatest(F.lit(1), F.ceil(F.sum("chars") / PACK_CHARS)).alias("packs"))
    dealt = rooted.join(sizes, "root").select("root", F.pmod(F.xxhash64("key"), "packs").cast("int").alias("pack"), "key", "turns")
    # Dealt anew: the join would leave all packs of one first turn in one task.
    return dealt.repartition("root", "pack").groupBy("root", "pack").applyInArrow(_pack, PACK_SCHEMA)


def _digest(parts: list[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _read_back(batches):
    for batch in batches:
        for i in range(batch.num_rows):
            pack = batch.slice(i, 1).to_pylist()[0]
            text, segments, rows = pack["text"], pack["segments"], []
            owner = {s["start"]: s for s in segments}
            for conversation in pack["conversations"]:
                last = segments[conversation["segment"]]
                spans = [(a["start"], a["end"]) for a in last["attends"]] + [(last["start"], last["end"])]
                turns, learned = [], []
                for a, b in spans:
                    for turn in _TURN.finditer(text, a, b):
                        turns += [unescape(turn[1]), "\n", unescape(turn[2]), "\n"]
                        segment = owner[turn.start()]
                        if segment["loss_end"] > segment["loss_start"]:
                            learned.append(unescape(text[segment["loss_start"] : segment["loss_end"]]))
                rows.append(
                    (conversation["key"], len(turns) // 4, _digest(turns), sum(map(len, learned)), _digest(learned), sum(b - a for a, b in spans))
                )
            names = ["key", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)], names)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and read each back from its pack: turn count, lengths and SHA-256 digests.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a null role or
    text is empty.  Rows of one turn number are ordered by role and text; rows
    with a null ``conv_id`` form one conversation.
    """
    keyed = conversation_keys(turns)
    read = pack_conversations(keyed).mapInArrow(
        _read_back,
        "key long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
    return keyed.select("conv_id", "key").join(read, "key").drop("key")
