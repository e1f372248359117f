"""The importance draw against a plain version that adds up gains run by run."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa

from smogline.llm import resampling


def _runs(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), [crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def _plain(rows, target, percent):
    runs = [_runs(t) for _, t in rows]
    s, t = Counter(b for _, r in runs for b in r), Counter(b for text in target for b in _runs(text)[1])
    every, wanted = s.total() + 10_000, t.total() + 10_000
    out = []
    for (doc, _), (n, found) in zip(rows, runs):
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * every / ((s[b] + 1) * wanted))) for b in found)
        h = int(hashlib.sha256(f"42:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        out.append([doc, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, n])
    able = sorted((r for r in out if r[5] >= 20), key=lambda r: (-r[3], r[0] is not None, r[0]))
    for i, r in enumerate(able[: len(able) * percent // 100]):
        r[4] = i + 1
    return Counter(tuple(r[:5]) for r in out)


def test_draw_equals_plain_version(spark):
    """Made up: texts of many lengths, odd characters, nulls, repeated rows and extra columns with inner names."""
    rng = random.Random(2)
    words = ["Apple", "tree", "ÄÖ", "日本語", "x1", "don't", "A", "zebra"]
    rows = [(i, " ".join(rng.choice(words) for _ in range(rng.choice([0, 1, 2, 5, 19, 20, 21, 60, 300])))) for i in range(300)]
    rows += [(900, None), (901, ""), (902, "\x00 .,"), (903, "word " * 70_000), rows[7], rows[7], (None, "apple tree " * 15)]
    target = ["apple tree tree", None, "", "Zebra x1, apple"]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, rank int, score string").repartition(5)
    items = spark.createDataFrame([(t, 3) for t in target], "text string, doc_id int")
    got = resampling.resample(docs, items, percent=40).collect()
    assert Counter(map(tuple, got)) == _plain(rows, target, 40)


def test_runs_equal_plain_crcs(monkeypatch):
    """Made up: long words, one word alone and texts without any, cut into slices of several sizes."""
    rng = random.Random(1)
    texts = [" ".join("ab-cdé"[: rng.randint(1, 6)] * rng.choice([1, 2, 40]) for _ in range(rng.randint(0, 9))) for _ in range(200)]
    texts += [None, "", "x" * 5000, "A " + "y" * 70]
    for size in (1, 500, 4_000_000):
        monkeypatch.setattr(resampling, "SLICE_BYTES", size)
        for text, (counts, n_words) in zip(texts, resampling.bucket_counts(pa.array(texts)), strict=True):
            n, runs = _runs(text)
            assert n == n_words and (counts == np.bincount(np.array(runs, int), minlength=10_000)).all()


def test_planes_multiply_exactly():
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 1 << 40, 10_000), rng.integers(0, 1 << 8, 10_000)
    assert resampling.plane_product(resampling.bit_planes(a), resampling.bit_planes(b)) == int((a * b).sum())


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "text string")
    assert resampling.resample(docs, items).count() == 0
    one = spark.createDataFrame([(1, "a " * 30)], "doc_id long, text string")
    assert [r["rank"] for r in resampling.resample(one, items, percent=100).collect()] == [1]
