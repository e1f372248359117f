"""Pack tokenised documents into as few sequences of fixed length as possible.

Sequences are planned from the number of pieces of each length alone, so the
plan is the same work for a thousand documents and for a trillion.  Large
pieces, over a third of a sequence, fit together at most in pairs: greedy
matching gives each, longest first, the longest partner that still fits.
Smaller pieces, longest first, then go where they leave the least room.  All
sequences with equal room are one range in the plan and are filled at once.

A piece's number among the pieces of its length tells its place in the plan.
"""

from __future__ import annotations

import base64
import os
import re
from collections import defaultdict
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.llm.tables import running_sum, written
from smogline.sources.tables import read_table

CAPACITY = 2048
# Id 0 ends every document.
END = np.zeros(1, "<u4")
VOCABULARY = "byte_bpe_50k.tiktoken"
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
# What the vocabulary treats as one stretch before it merges bytes: a contraction, letters, digits, other signs, space.
STRETCHES = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
# Longer texts are tokenised in parts, cut before single spaces, where no token can cross.
PART_CHARS = 1_000_000
_CUT = re.compile(r"(?<=\S)(?= \S)")


class Run(NamedTuple):
    """Pieces ``first`` and later of one length: ``each`` of them, side by side from ``offset``, in every sequence from ``sequence`` on."""

    length: int
    first: int
    each: int
    sequence: int
    offset: int


class _Plan:
    """Ranges of sequences by the room left in them, and the runs that filled them."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left, self.capacity, self.sequences = dict(counts), capacity, 0
        self.used = defaultdict(int)
        self.runs: list[Run] = []
        self.rooms: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def put(self, length: int, each: int, sequence: int, n: int, room: int) -> None:
        """Put ``each`` pieces into each of ``n`` sequences that have ``room`` left."""
        if n:
            self.runs.append(Run(length, self.used[length], each, sequence, self.capacity - room))
            self.used[length] += each * n
            self.left[length] -= each * n
            if room > each * length:
                self.rooms[room - each * length].append((sequence, n))

    def open(self, n: int) -> int:
        self.sequences += n
        return self.sequences - n


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> tuple[list[Run], int]:
    """Places for all pieces, given how many there are of each length, and the number of sequences."""
    todo = _Plan({k: n for k, n in counts.items() if n}, capacity)
    large = sorted((k for k in todo.left if 3 * k > capacity), reverse=True)
    for length in large:
        for other in large:
            if length + other <= capacity and other <= length:
                pairs = todo.left[length] // 2 if other == length else min(todo.left[length], todo.left[other])
                at = todo.open(pairs)
                if other == length:
                    todo.put(length, 2, at, pairs, capacity)
                elif pairs:
                    room = todo.rooms[capacity - length]
                    todo.put(length, 1, at, pairs, capacity)
                    room.pop()
                    todo.put(other, 1, at, pairs, capacity - length)
        alone = todo.left[length]
        todo.put(length, 1, todo.open(alone), alone, capacity)
    for length in sorted((k for k in todo.left if 3 * k <= capacity), reverse=True):
        while n := todo.left[length]:
            room = min((r for r, ranges in todo.rooms.items() if r >= length and ranges), default=capacity)
            each = room // length
            if room == capacity:
                ranges = [(todo.open(-(-n // each)), -(-n // each))]
            else:
                ranges = todo.rooms[room]
            sequence, size = ranges.pop()
            full = min(size, n // each)
            todo.put(length, each, sequence, full, room)
            rest = todo.left[length] if full < size else 0
            if rest:
                todo.put(length, rest, sequence + full, 1, room)
                full += 1
            if full < size:
                todo.rooms[room].append((sequence + full, size - full))
    return todo.runs, todo.sequences


@lru_cache(maxsize=2)
def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=STRETCHES, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


def token_ids(text: str, path: str) -> np.ndarray:
    """The ids of a text under the vocabulary file ``path``."""
    encoding, ids, start = _encoding(path), [], 0
    while start < len(text):
        cut = _CUT.search(text, start + PART_CHARS) if len(text) - start > PART_CHARS else None
        stop = cut.start() if cut else len(text)
        ids.append(encoding.encode_to_numpy(text[start:stop], allowed_special="all"))
        start = stop
    return np.concatenate(ids).astype("<u4") if ids else np.zeros(0, "<u4")


def tokenised_pieces(docs: DataFrame, tokenizer_dir: str, capacity: int = CAPACITY) -> DataFrame:
    """Every document as pieces of at most ``capacity`` tokens: ``doc_id``, ``piece``, ``start``, ``length``, ``tokens``.

    ``tokens`` holds the ids as little-endian unsigned 32-bit numbers, an end
    mark included.  A long document has a first piece of any length and full
    ones after it.  A null text is empty and so a single end mark.
    """
    path = os.path.join(tokenizer_dir, VOCABULARY)

    def pieces(batches):
        for batch in batches:
            for doc, text in zip(batch.column("doc_id"), batch.column("text")):
                ids = np.concatenate([token_ids(text.as_py() or "", path), END])
                cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                parts = [ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array([doc.as_py()] * len(parts), pa.int64()), "piece": pa.array(range(len(parts)), pa.int32()),
                        "start": pa.array(cuts[:-1], pa.int64()), "length": pa.array(np.diff(cuts), pa.int64()),
                        "tokens": pa.array(parts, pa.binary()),
                    }
                )

    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return narrow.mapInArrow(pieces, "doc_id long, piece int, start long, length long, tokens binary")


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of a table of pieces (``doc_id``, ``piece``, ``length`` and more).

    Only one row per length, ``capacity`` at most, reaches Spark's driver.
    Repeated rows are packed as often as they occur.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs, _ = plan(counts, capacity)
    runs.sort()
    table = np.array(runs, np.int64).reshape(-1, len(Run._fields))
    # Where each length's runs lie in the table.
    bounds = np.searchsorted(table[:, 0], np.arange(capacity + 2))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        at = np.empty(len(length), np.int64)
        for k, rows in number.groupby(length).indices.items():
            low, high = bounds[k], bounds[k + 1]
            at[rows] = low + np.searchsorted(table[low:high, 1], number.to_numpy()[rows], "right") - 1
        _, first, each, sequence, offset = table[at].T
        nth = number.to_numpy() - first
        return pd.DataFrame({"sequence_id": sequence + nth // each, "offset": offset + nth % each * length.to_numpy()})

    order = ["doc_id", "piece"]
    ranked = running_sum(pieces, ["length"], order, F.lit(1), "_number", sum(counts.values()))
    return ranked.withColumn("_place", place("length", "_number")).select(*pieces.columns, "_place.sequence_id", "_place.offset")


def packed_sequences(docs: DataFrame, tokenizer_dir: str, capacity: int = CAPACITY) -> DataFrame:
    """The training sequences: ``sequence_id``, ``tokens`` (little-endian unsigned 32-bit ids) and the ``documents`` in order.

    ``documents`` lists ``doc_id``, ``piece``, ``offset`` and ``length`` of the
    pieces in a sequence.  Every row of ``docs`` is packed whole, repeated
    rows and rows without text or id included; an empty table gives no
    sequence.  Other columns of ``docs`` are not read.
    """
    packed = pack(written(tokenised_pieces(docs, tokenizer_dir, capacity), "packing-tokens"), capacity)
    inside = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "piece", "length", "tokens")))
    return packed.groupBy("sequence_id").agg(inside.alias("inside")).select(
        "sequence_id",
        F.aggregate("inside", F.lit(b""), lambda all_, p: F.concat(all_, p["tokens"])).alias("tokens"),
        F.transform("inside", lambda p: p.dropFields("tokens")).alias("documents"),
    )


def document_places(spark, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = tokenised_pieces(read_table(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"])
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"))
    return pack(written(digests, "packing-pieces"))
