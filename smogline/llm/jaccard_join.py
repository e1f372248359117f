"""Exact n-gram Jaccard join of a document table, by prefix trees.

Every text becomes the set of its distinct word n-grams, held in one global
order (the order of their 64-bit hashes).  Two sets with a similarity of 0.8
or more agree in most places, so somewhere in the order at least three common
n-grams follow each other without a foreign one between them.  Each set posts
all such runs of three from its first ``POSTED`` n-grams (measured by hash
range, so sets of different size look at the same part of the order); a pair
at exactly 0.8 has no common run with a chance below one in a billion, and
sets of up to ``POSTED`` n-grams are covered without any chance.

Sets that share a run meet in a cell, where a prefix tree of the cell's sets
finds all similar pairs.  Cells are cut into blocks of bounded size.  Members
of a cut cell that did not join its main component are then compared with all
of its blocks, so no link is lost however large a group of near copies is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.llm.prefix_tree import forest
from smogline.llm.tables import checkpointed, components, written
from smogline.llm.wordhash import mix, ngram_sets, window_hashes
from smogline.sources.tables import read_table

POSTED = 64
BLOCK_NGRAMS = 1_000_000


def _set_key(grams: np.ndarray) -> int:
    """One hash of a whole set."""
    place = mix(np.arange(1, len(grams) + 1, dtype=np.uint64) ^ np.uint64(len(grams) << 32))
    return int(mix(np.array([(mix(grams ^ place)).sum(dtype=np.uint64)]))[0].astype(np.int64))


def _runs(grams: np.ndarray) -> np.ndarray:
    """Hashes of the runs of n-grams that a set posts, ascending part of the order only."""
    if len(grams) > POSTED:
        grams = grams[: np.searchsorted(grams, np.uint64(int(2**64 / len(grams) * POSTED)))]
    runs = [window_hashes(grams, 3)]
    if len(grams) <= 5:
        runs.append(window_hashes(grams, 2))
    return np.concatenate(runs).astype(np.int64)


def _signer(size: int):
    def sign(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                sets = ngram_sets(part.column("text"), size)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        part.column("text_key"),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([_set_key(s) if len(s) else None for s in sets], pa.int64()),
                        pa.array([_runs(s) for s in sets], pa.list_(pa.int64())),
                    ],
                    ["doc_id", "text_key", "n_shingles", "set_key", "runs"],
                )

    return sign


def _cell_linker(size: int, percent: int):
    def link(table: pa.Table) -> pa.Table:
        nodes, first = np.unique(table.column("node").to_numpy(), return_index=True)
        links = []
        if len(nodes) > 1:
            texts = table.column("text").take(pa.array(first))
            links = forest(ngram_sets(texts, size), percent)
        a, b = [nodes[i] for i, _ in links], [nodes[j] for _, j in links]
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return link


def _link_cells(cells: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between the sets (``node``) that meet in one cell (the other columns of ``cells``)."""
    keys = [c for c in cells.columns if c != "node"]
    return (
        cells.join(texts, "node").groupBy(*keys).applyInArrow(_cell_linker(size, percent), "a long, b long")
    )


def jaccard_components(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    size: int = 5,
    percent: int = 80,
    block_ngrams: int = BLOCK_NGRAMS,
) -> DataFrame:
    """Group documents linked by an n-gram Jaccard similarity of ``percent`` in 100 or more (80 at least).

    Returns one row per row of ``docs``: ``doc_id``, ``text_key`` (xxhash64 of
    the text), ``n_shingles`` (size of its set), ``group_key`` (equal for the
    rows of one component) and ``component_id`` (smallest doc_id of the
    component).  Words are runs of characters other than ASCII white space,
    with A-Z lowered.  A text of fewer than ``size`` words is one n-gram; a
    null or blank text has an empty set, links with nothing, and has a null
    ``group_key`` and its own id as ``component_id``.  Repeated rows and rows
    with a null id stay; null ids are passed over for ``component_id``.
    """
    if percent < 80:
        raise ValueError("the candidate search covers similarities of 0.8 and more")
    named = docs.select(
        F.col(id_column).cast("long").alias("doc_id"), F.xxhash64(text_column).alias("text_key"),
        F.col(text_column).alias("text"),
    )
    signed = written(
        named.mapInArrow(
            _signer(size), "doc_id long, text_key long, n_shingles long, set_key long, runs array<long>"
        ),
        "ngram-sets",
    )
    posts = signed.select(F.explode("runs").alias("run"), F.col("set_key").alias("node"))
    lists = posts.groupBy("run").agg(F.min("node").alias("hub"), F.max("node").alias("last")).filter("hub < last")
    met = posts.join(lists, "run").filter("node != hub").select("hub", "node").distinct()
    members = checkpointed(met.union(met.select("hub", "hub").distinct()))

    wanted = members.select("node").distinct()
    found = (
        signed.filter("n_shingles > 0").groupBy(F.col("set_key").alias("node"))
        .agg(F.min(F.struct("text_key", "doc_id", "n_shingles")).alias("row"))
        .join(wanted, "node", "left_semi")
        .select("node", F.col("row.text_key").alias("k"), F.col("row.doc_id").alias("d"), F.col("row.n_shingles").alias("n"))
    )
    found = checkpointed(found)
    texts = named.join(found, (F.col("text_key") == F.col("k")) & F.col("doc_id").eqNullSafe(F.col("d"))).select("node", "text")

    sized = members.join(found.select("node", "n"), "node")
    blocks = sized.groupBy("hub").agg(F.ceil(F.sum("n") / block_ngrams).alias("blocks"))
    placed = sized.join(blocks, "hub").select(
        "hub", "node", "n", "blocks",
        F.when(F.col("hub") == F.col("node"), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
        .otherwise(F.array(F.pmod(F.xxhash64("node"), "blocks"))).alias("block"),
    )
    links = checkpointed(
        _link_cells(placed.select("hub", "node", F.explode("block").alias("block")), texts, size, percent)
    )
    labels = components(links)
    cut = checkpointed(placed.filter("blocks > 1"))
    if cut.take(1):
        links = links.union(_link_cells(_stray_cells(cut, labels, block_ngrams), texts, size, percent))
        labels = components(links)

    labelled = signed.drop("runs").join(labels, F.col("set_key") == F.col("node"), "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("label", "set_key").alias("group_key")
    )
    smallest = labelled.filter("group_key IS NOT NULL").groupBy(F.col("group_key").alias("g")).agg(F.min("doc_id").alias("low"))
    return labelled.join(smallest, F.col("group_key") == F.col("g"), "left").select(
        "doc_id", "text_key", "n_shingles", "group_key", F.coalesce("low", "doc_id").alias("component_id")
    )


def _stray_cells(cut: DataFrame, labels: DataFrame, block_ngrams: int) -> DataFrame:
    """Cells that bring members outside a cut cell's main component together with every block of it."""
    known = cut.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    main = (
        known.groupBy("hub", "label").agg(F.count("*").alias("rows"))
        .groupBy("hub").agg(F.max_by("label", F.struct("rows", "label")).alias("main"))
    )
    known = known.join(main, "hub")
    strays = known.filter("label != main")
    parts = strays.groupBy("hub").agg(F.ceil(F.sum("n") / block_ngrams).alias("parts"))
    one = F.lit(1).cast("long")
    stray_rows = strays.join(parts, "hub").select(
        "hub", "node", F.pmod(F.xxhash64("node", F.lit(1)), "parts").alias("part"),
        F.explode(F.sequence(one, "blocks")).alias("block"),
    )
    block_rows = known.join(parts, "hub").select(
        "hub", "node", F.explode(F.sequence(one * 0, F.col("parts") - 1)).alias("part"),
        (F.pmod(F.xxhash64("node"), "blocks") + 1).alias("block"),
    )
    return stray_rows.union(block_rows).distinct()


def keep_first_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each component, that of the smallest id; blank texts all stay."""
    groups = jaccard_components(docs)
    kept = groups.filter("group_key IS NOT NULL").groupBy("group_key").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("row")
    )
    packed = docs.select(
        F.struct(*docs.columns).alias("doc"), F.col("doc_id").alias("d"), F.xxhash64("text").alias("k"),
        F.coalesce(F.regexp_like("text", F.lit(r"[^\x20\x09-\x0D]")), F.lit(False)).alias("worded"),
    )
    first = (
        packed.filter("worded")
        .join(kept.select("group_key", "row.*"), F.col("d").eqNullSafe(F.col("doc_id")) & (F.col("k") == F.col("text_key")))
        .groupBy("group_key").agg(F.first("doc").alias("doc"))
    )
    return first.select("doc.*").union(packed.filter("NOT worded").select("doc.*"))


def ngram_jaccard_components(spark, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document: five-word n-grams, similarity 0.8 or more."""
    return jaccard_components(read_table(spark, data_dir, "documents")).select("doc_id", "n_shingles", "component_id")
