"""Mix document sources to target weights, in fixed-length blocks of words.

The texts of a source, in a fixed pseudo-random order, are packed into blocks
of ``BLOCK_WORDS`` words.  Each source gets as many output slots as its target
asks for.  Output shards draw their source counts without replacement
(multinomial counts that add up to the targets), each shard on its own by
walking a binary tree of seeded draws.  A slot's number in its source, put
through a pseudo-random permutation of the source's blocks, names the block
that fills it: no block is used a second time before all were used once.
"""

from __future__ import annotations

from math import lgamma, log, log1p

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.llm.tables import running_sum, written
from smogline.llm.wordhash import mix, text_bytes, word_spans
from smogline.sources.tables import read_table

BLOCK_WORDS = 64
SHARD_SLOTS = 1 << 16
WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2
WORD = r"[^\x20\x09-\x0D]+"


def targets(sizes: list[float], weights: list[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight; no share exceeds ``most`` times its size, and the excess is shared again."""
    out, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        left = total - sum(out[i] for i in range(len(sizes)) if i not in open_)
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] > most * sizes[i]}
        for i in full or open_:
            out[i] = float(most * sizes[i]) if full else unit * weights[i]
        if not full:
            break
        open_ -= full
    return out


def permuted(index: np.ndarray, size: int, seed: int) -> np.ndarray:
    """Where a pseudo-random permutation of 0 .. size-1 takes ``index`` (a Feistel network that walks its cycles)."""
    half = np.uint64(max(1, (int(size - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for turn in range(4):
            key = np.uint64((seed * 4 + turn + 1) * 0x9E3779B97F4A7C15 & (2**64 - 1))
            left, right = right, left ^ (mix(right ^ key) & mask)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= np.uint64(size)]
    return out.astype(np.int64)


def without_replacement(rng: np.random.Generator, have: int, rest: int, n: int, direct: int = 10**9) -> int:
    """How many of ``n`` things drawn without replacement come from ``have``, the others from ``rest``.

    NumPy draws this directly up to ``direct`` things.  Beyond, a binomial
    draw from the smaller side is accepted as often as the larger side can
    make up the difference, which gives the same distribution.
    """
    if have + rest < direct or n in (0, have + rest):
        return int(rng.hypergeometric(have, rest, n)) if 0 < n < have + rest else have if n else 0
    if have > rest:
        return n - without_replacement(rng, rest, have, n, direct)
    share = n / (have + rest)

    def likely(k: int) -> float:
        return k * log(share) + (rest - k) * log1p(-share) - lgamma(k + 1) - lgamma(rest - k + 1)

    most = likely(int((rest + 1) * share))
    while True:
        take = int(rng.binomial(have, share))
        if 0 <= n - take <= rest and log(1 - rng.random()) <= likely(n - take) - most:
            return take


def _draw(rng: np.random.Generator, counts: np.ndarray, n: int) -> np.ndarray:
    """How many of ``n`` slots, drawn without replacement, fall to each source."""
    out, rest = np.zeros_like(counts), int(counts.sum())
    for i, have in enumerate(counts.tolist()):
        rest -= have
        out[i] = without_replacement(rng, have, rest, n)
        n -= int(out[i])
    return out


def shard_counts(shard: int, shards: int, slots: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Slots of each source in one output shard, and how many of its slots earlier shards hold."""
    low, high, total = 0, shards, int(slots.sum())
    counts, before = slots.copy(), np.zeros_like(slots)
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        left = _draw(rng, counts, total * middle // shards - total * low // shards)
        if shard < middle:
            counts, high = left, middle
        else:
            counts, before, low = counts - left, before + left, middle
    return counts, before


def mix_sources(
    docs: DataFrame, weights=WEIGHTS, total_share: float = TOTAL_SHARE, most: float = MOST_REPEATS,
    block_words: int = BLOCK_WORDS, seed: int = 7,
) -> tuple[DataFrame, DataFrame]:
    """Draw the mix.  Returns the documents with their sizes and targets, and the pieces of text the mix takes.

    Documents (one row per row of ``docs``): ``doc_id``, ``text_key``,
    ``size`` (words; null text: 0), ``source_size``, ``target``, ``source_no``
    and ``start`` (place of its first word in its source).  Pieces: ``shard``,
    ``source_no``, ``start``, ``first_word``, ``n_words``; a piece taken twice
    has two rows.  Sources are sorted by code point, null last, and take the
    weights in turn.  A source without words has target 0.
    """
    spark = docs.sparkSession
    sized = written(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"), "source", F.xxhash64("text").alias("text_key"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        "mix-sizes",
    )
    sources = [tuple(r) for r in sized.groupBy("source").agg(F.sum("size"), F.count("*")).collect()]
    sources.sort(key=lambda r: (r[0] is None, (r[0] or "").encode()))
    sizes = [r[1] for r in sources]
    wanted = targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], total_share * sum(sizes), most)
    blocks = [-(-s // block_words) for s in sizes]
    slots = np.array([min(round(t * b / s), int(most * b)) if s else 0 for t, s, b in zip(wanted, sizes, blocks)], dtype=np.int64)

    facts = spark.createDataFrame(
        [(r[0], i, r[1], t) for i, (r, t) in enumerate(zip(sources, wanted))],
        "name string, source_no int, source_size long, target double",
    )
    placed = written(
        running_sum(
            sized.join(facts, F.col("source").eqNullSafe(F.col("name"))).drop("name", "source"),
            ["source_no"], ["doc_id", "text_key"], F.col("size"), "start", sum(r[2] for r in sources),
        ),
        "mix-places",
    )
    shards = max(1, -(-int(slots.sum()) // SHARD_SLOTS))

    def fill(batches):
        for batch in batches:
            for shard in batch["id"].tolist():
                counts, before = shard_counts(shard, shards, slots, seed)
                for no in np.flatnonzero(counts).tolist():
                    k = np.arange(before[no], before[no] + counts[no])
                    block = np.empty(len(k), np.int64)
                    for turn in np.unique(k // blocks[no]).tolist():
                        now = k // blocks[no] == turn
                        block[now] = permuted(k[now] % blocks[no], blocks[no], seed + 1000 * no + turn)
                    yield pd.DataFrame({"shard": shard, "source_no": no, "block": block})

    filled = spark.range(0, shards, 1, min(shards, 100_000)).mapInPandas(fill, "shard long, source_no int, block long")
    end = F.col("start") + F.col("size")
    parts = placed.filter("size > 0").select(
        "source_no", "start", "size",
        F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words))).alias("block"),
    )
    first = F.greatest("start", F.col("block") * block_words)
    # Spark takes the drawn blocks for a tiny table, since they start from a short range; they grow with the mix.
    pieces = filled.hint("merge").join(parts, ["source_no", "block"]).select(
        "shard", "source_no", "start", (first - F.col("start")).alias("first_word"),
        (F.least(end, (F.col("block") + 1) * block_words) - first).alias("n_words"),
    )
    return placed, pieces


def _cut_texts(batches):
    """Texts made of the word ranges a mix takes: one row for the first use of its pieces, one for each repeat."""
    for batch in batches:
        rows, texts = [], []
        for i in range(batch.num_rows):
            column = batch.column("text").slice(i, 1)
            data, offsets = text_bytes(column)
            starts, stops, _ = word_spans(data, offsets)
            left = sorted((p["first_word"], p["n_words"]) for p in batch.column("pieces")[i].as_py())
            while left:
                spans, rest = [], []
                for a, n in left:
                    if spans and a < spans[-1][1]:
                        rest.append((a, n))
                    elif spans and a == spans[-1][1]:
                        spans[-1][1] = a + n
                    else:
                        spans.append([a, a + n])
                if spans == [[0, len(starts)]]:
                    texts.append(column[0].as_py())
                else:
                    texts.append("\n".join(data[starts[a] : stops[b - 1]].tobytes().decode() for a, b in spans))
                rows.append(i)
                left = rest
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc").take(pa.array(rows, pa.int64())), pa.array(texts, pa.string())], ["doc", "new_text"]
        )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix as documents with the columns of ``docs``.

    A document taken whole stays as it is; one taken in part keeps the word
    ranges that were taken, and one taken twice has two rows.  Repeated rows
    of one id and text are merged into one before their pieces are cut.
    """
    placed, pieces = mix_sources(docs)
    taken = (
        pieces.groupBy("source_no", "start").agg(F.collect_list(F.struct("first_word", "n_words")).alias("pieces"))
        .join(placed.filter("size > 0").select("source_no", "start", "doc_id", "text_key"), ["source_no", "start"])
        .groupBy("doc_id", "text_key").agg(F.flatten(F.collect_list("pieces")).alias("pieces"))
        .select(F.col("doc_id").alias("d"), F.col("text_key").alias("k"), "pieces")
    )
    packed = docs.select(F.struct(*docs.columns).alias("doc"), "text", F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_key"))
    cut = (
        packed.dropDuplicates(["_id", "_key"])
        .join(taken, F.col("_id").eqNullSafe(F.col("d")) & (F.col("_key") == F.col("k")))
        .select("doc", "text", "pieces")
    )
    kind = docs.select(F.struct(*docs.columns).alias("doc")).schema["doc"].dataType.simpleString()
    out = cut.mapInArrow(_cut_texts, f"doc {kind}, new_text string")
    new = {"text": F.col("new_text"), "n_chars": F.length("new_text").cast("long")}
    return out.select(*[new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def words_taken(placed: DataFrame, pieces: DataFrame) -> DataFrame:
    """``placed`` with ``taken``, the words the mix takes of each document; a blank text shares its place and takes none."""
    words = pieces.groupBy("source_no", "start").agg(F.sum("n_words").alias("words"))
    taken = F.when(F.col("size") > 0, F.coalesce("words", F.lit(0))).otherwise(0).cast("long")
    return placed.join(words, ["source_no", "start"], "left").withColumn("taken", taken).drop("words")


def source_mix(spark, data_dir: str) -> DataFrame:
    """What a 3:1:2 mix of the document sources takes from every document."""
    placed, pieces = mix_sources(read_table(spark, data_dir, "documents"))
    return words_taken(placed, pieces).select("doc_id", "size", "source_size", "target", "taken")
