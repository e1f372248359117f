"""Packing: exact round trip of the tokens, and sequence counts near the least possible."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from smogline.llm import packing

TOKENIZERS = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))


def _check(counts, capacity):
    """Every piece has one place, no two overlap, and the sequences are filled from 0 without gaps."""
    runs, sequences = packing.plan(counts, capacity)
    filled, ends = {i: [] for i in range(sequences)}, Counter()
    for run in runs:
        ends[run.length] = max(ends[run.length], run.first)
    numbered = {k: sorted((r for r in runs if r.length == k), key=lambda r: r.first) for k in counts}
    for k, mine in numbered.items():
        stops = [*[r.first for r in mine[1:]], counts[k]]
        for run, stop in zip(mine, stops):
            for n in range(run.first, stop):
                nth = n - run.first
                filled[run.sequence + nth // run.each].append((run.offset + nth % run.each * k, k))
    for places in filled.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert 0 < at <= capacity
    return sequences


def test_plans_are_tight():
    rng = random.Random(1)
    for _ in range(300):
        capacity = rng.choice([6, 30, 100])
        counts = {k: rng.choice([0, 1, 2, 3, 40]) for k in rng.sample(range(1, capacity + 1), rng.randint(1, 6))}
        counts = {k: n for k, n in counts.items() if n}
        if counts:
            _check(counts, capacity)
    many = {k: rng.randint(1, 30) * (1 + 2048 // k) for k in range(1, 2049)}
    least = -(-sum(k * n for k, n in many.items()) // 2048)
    large = sum(n for k, n in many.items() if 2 * k > 2048)
    assert _check(many, 2048) <= 1.001 * max(least, large) + 1


def test_plan_equals_the_best_packing_of_few_pieces():
    """Against a search through all packings: at most one sequence more, and almost always none."""
    rng, worse = random.Random(4), 0

    def least(sizes, rooms):
        if not sizes:
            return len(rooms)
        tries = {r for r in rooms if r >= sizes[0]} | {12}
        return min(least(sizes[1:], sorted([*[x for j, x in enumerate(rooms) if r == 12 or j != rooms.index(r)], r - sizes[0]])) for r in tries)

    for _ in range(60):
        sizes = sorted((rng.randint(1, 12) for _ in range(7)), reverse=True)
        found, best = _check(Counter(sizes), 12), least(sizes, [])
        assert best <= found <= best + 1
        worse += found > best
    assert worse <= 3


def test_plan_does_not_grow_with_the_pieces():
    counts = {k: 10**12 + k for k in range(1, 2049)}
    runs, sequences = packing.plan(counts)
    assert len(runs) < 40_000 and sequences <= 1.001 * sum(k * n for k, n in counts.items()) / 2048


def test_tokens_equal_the_tokenizer(tokenizer, monkeypatch):
    """Made up: texts with runs of white space, contractions, other scripts and the end mark written out."""
    rng = random.Random(6)
    parts = ["it's", " ", "  ", "\n\n", "\t", "word", "ÄÖ", "日本語", "12345", "...", "<|endoftext|>", "'ll", " ", "\x00", "🙂", "don'T"]
    texts = ["", *parts, *["".join(rng.choice(parts) for _ in range(rng.randint(2, 60))) for _ in range(400)]]
    for chars in (1_000_000, 5):
        monkeypatch.setattr(packing, "PART_CHARS", chars)
        for text in texts:
            ids = packing.token_ids(text, os.path.join(TOKENIZERS, packing.VOCABULARY)).tolist()
            assert ids == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_sequences_hold_every_document(spark, tokenizer):
    """Made up: odd texts, repeated rows and a null id, packed and read back."""
    rng = random.Random(9)
    texts = [" ".join(rng.choice(["sun", "rain", "wind", "it's", "2"]) for _ in range(rng.choice([0, 1, 30, 90, 300]))) for _ in range(80)]
    rows = [*enumerate(texts), (100, None), (101, "\n"), (3, texts[3]), (None, "rain")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, length int")
    got = packing.packed_sequences(docs, TOKENIZERS, capacity=128).collect()
    planned = packing.plan(Counter(d.length for row in got for d in row.documents), 128)[1]
    pieces = {}
    for row in got:
        ids = np.frombuffer(row.tokens, "<u4")
        assert len(ids) == sum(d.length for d in row.documents) <= 128
        for d in row.documents:
            pieces.setdefault((d.doc_id, d.piece), []).append(tuple(ids[d.offset : d.offset + d.length].tolist()))
    for doc, text in rows:
        want, at = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], 0
        for k in range(-(-len(want) // 128)):
            part = pieces[doc, k].pop()
            assert list(part) == want[at : at + len(part)] and (k == 0 or len(part) == 128)
            at += len(part)
        assert at == len(want)
    assert not any(pieces.values()) and len(got) == planned


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.packed_sequences(docs, TOKENIZERS).count() == 0
