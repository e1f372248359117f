"""Draw the documents that look most like a target corpus, by exact bit-sliced importance weights.

Every run of one to three words falls into one of ``BUCKETS`` buckets.  A
bucket's gain says how much more often the target has it than the documents
do.  The weight of a document is the sum of the gains of its runs, and seeded
Gumbel noise on top of it turns "take the highest scores" into a draw without
replacement in proportion to the weights' exponentials.

Weights are added up on bit planes: plane i of a document holds bit i of each
bucket's count, and the gains have such planes too, apart by sign.  The bits
that a count plane and a gain plane share, counted and shifted by both places,
add up to the exact whole-number weight.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.llm.tables import written
from smogline.llm.wordhash import text_bytes, word_spans
from smogline.operators.ranking import numbered
from smogline.sources.tables import read_table

BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT = 5
SEED = 42
# Bytes of text that are worked on at a time; a longer text is worked on alone.
SLICE_BYTES = 4_000_000
# Words are runs of digits, letters and characters beyond ASCII; A-Z are lowered.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(48, 58), *range(97, 123), *range(128, 256)]] = False
# What one more byte does to a CRC-32, by the byte that falls out.
_STEP = np.array([crc32(bytes([i ^ 0xFF])) ^ 0xFF000000 for i in range(256)], np.uint32)
_LONG_WORD = 64


def _through(tables: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return tables[0][crc & 255] ^ tables[1][crc >> 8 & 255] ^ tables[2][crc >> 16 & 255] ^ tables[3][crc >> 24]


def _zero_bytes() -> list[np.ndarray]:
    """Tables that carry a CRC-32 over 1, 2, 4, ... zero bytes, by each of its four bytes."""
    value = np.arange(256, dtype=np.uint32) << np.array([[0], [8], [16], [24]], np.uint32)
    tables = [_STEP[value & 255] ^ (value >> 8)]
    for _ in range(31):
        tables.append(_through(tables[-1], tables[-1]))
    return tables


_ZEROS = _zero_bytes()


def _joined(left: np.ndarray, right: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of the left text, a space and the right text, which has ``lengths`` bytes, from the CRCs of both."""
    crc = ~left
    crc = ~(_STEP[(crc ^ 32) & 255] ^ (crc >> 8))
    for i in range(int(lengths.max(initial=0)).bit_length()):
        longer = np.flatnonzero(lengths >> i & 1)
        crc[longer] = _through(_ZEROS[i], crc[longer])
    return crc ^ right


def _word_crcs(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    order = np.argsort(-np.minimum(lengths, _LONG_WORD), kind="stable")
    at, crc = starts[order], np.full(len(order), 0xFFFFFFFF, np.uint32)
    longer = len(order) - np.cumsum(np.bincount(np.minimum(lengths, _LONG_WORD), minlength=_LONG_WORD))
    for k in range(_LONG_WORD):
        n = longer[k]
        crc[:n] = _STEP[(crc[:n] ^ data[at[:n] + k]) & 255] ^ (crc[:n] >> 8)
    out = np.empty_like(crc)
    out[order] = ~crc
    for i in np.flatnonzero(lengths > _LONG_WORD).tolist():
        out[i] = crc32(data[starts[i] : starts[i] + lengths[i]])
    return out


def bucket_counts(texts: pa.Array) -> Iterator[tuple[np.ndarray, int]]:
    """For each text, how many of its runs of one to three words fall into each bucket, and its number of words."""
    sizes = np.cumsum(np.diff(text_bytes(texts)[1])) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(texts)]
    for begin, end in zip(cuts, cuts[1:]):
        data, offsets = text_bytes(texts.slice(begin, end - begin))
        data = _LOWER[data]
        starts, stops, firsts = word_spans(data, offsets, _BETWEEN)
        lengths = stops - starts
        ones = _word_crcs(data, starts, lengths)
        twos = _joined(ones[:-1], ones[1:], lengths[1:])
        threes = _joined(twos[:-1], ones[2:], lengths[2:])
        for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
            runs = np.concatenate([ones[a:b], twos[a : max(a, b - 1)], threes[a : max(a, b - 2)]]) % BUCKETS
            yield np.bincount(runs, minlength=BUCKETS), b - a


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for counts, _ in bucket_counts(batch.column(0)):
            total += counts
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])


def corpus_counts(texts: DataFrame) -> np.ndarray:
    """Runs per bucket in a whole table with a ``text`` column; each task sends one row per bucket."""
    sums = texts.select("text").mapInArrow(_summed, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in sums.collect():
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier the target is to fill a bucket, rounded down."""
    every, wanted = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array(
        [math.floor(1000 * math.log((t + 1) * every / ((s + 1) * wanted))) for s, t in zip(source.tolist(), target.tolist())]
    )


def bit_planes(values: np.ndarray) -> np.ndarray:
    """One row of 64-bit words for each binary digit of ``values``, which are not negative."""
    digits = 1 << np.arange(max(1, int(values.max()).bit_length()))
    packed = np.packbits(values & digits[:, None] != 0, axis=1)
    planes = np.zeros((len(digits), -(-len(values) // 64) * 8), np.uint8)
    planes[:, : packed.shape[1]] = packed
    return planes.view(np.uint64)


def plane_product(a: np.ndarray, b: np.ndarray) -> int:
    """The sum of the products of the values behind two sets of planes."""
    shared = np.bitwise_count(a[:, None] & b[None]).sum(axis=2, dtype=np.int64)
    return int((shared << np.add.outer(np.arange(len(a)), np.arange(len(b)))).sum())


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` (runs of words) and ``weight`` of every row; null texts have zeros."""
    more, less = bit_planes(np.maximum(gains, 0)), bit_planes(np.maximum(-gains, 0))

    def weights(batches):
        for batch in batches:
            rows = []
            for counts, n_words in bucket_counts(batch.column("text")):
                planes = bit_planes(counts)
                rows.append((n_words, int(counts.sum()), plane_product(planes, more) - plane_product(planes, less)))
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, columns)], ["doc_id", "n_words", "n_features", "weight"]
            )

    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return narrow.mapInArrow(weights, "doc_id long, n_words long, n_features long, weight long")


def resample(
    docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, most like ``target`` first.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` for
    every row of ``docs``; ``rank`` counts the drawn documents from 1 and is
    null for the others.  Ties go to the smaller id.  Repeated rows count as
    often as they occur; a null id draws its noise as an empty one.  Texts of
    ``docs`` and ``target`` may be null or empty: they have no runs and weight
    0.  An empty target leaves the rarest runs to decide.  Other columns of
    either table are not read.
    """
    gains = bucket_gains(corpus_counts(docs), corpus_counts(target))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(chance)))
    scored = written(weigh(docs, gains).withColumn("score", F.col("weight") + noise), "resample-scores")
    enough = F.col("n_words") >= least_words
    able = scored.filter(enough)
    drawn = able.count() * percent // 100
    ranked = numbered(able, [F.desc("score"), F.asc("doc_id")])
    out = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).union(
        scored.filter(~enough).withColumn("rank", F.lit(None).cast("long"))
    )
    return out.select("doc_id", "n_features", "weight", "score", "rank")


def benchmark_like_documents(spark, data_dir: str) -> DataFrame:
    """The documents most like the benchmark's texts, drawn from the whole table."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
