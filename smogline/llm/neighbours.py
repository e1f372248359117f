"""Approximate nearest neighbours by a permutation index.

Every vector is described by its nearest pivots in order of distance.  Close
vectors see the pivots in similar order, so candidates are ranked by the
footrule distance between pivot orders and only the best are compared with
their original values.  The index is dealt into blocks of vectors; each block
keeps an inverted file per pivot, so a pivot near very many vectors has short
files in many blocks instead of one long one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogline.llm.tables import written
from smogline.sources.tables import read_table

# Pivots are a bounded sample of distinct vectors; every vector is indexed by its PREFIX nearest ones.
PIVOTS, PREFIX = 256, 128
# The part of each block that is compared exactly, and the least number of vectors.
RERANKED, LEAST_RERANKED = 0.1, 500
BLOCK_VECTORS, BLOCK_QUERIES = 20_000, 2_000


def _pivot_ranks(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Rank of every pivot for every vector, from 0; ranks from PREFIX on count as PREFIX."""
    far = (pivots**2).sum(1) - 2 * vectors @ pivots.T
    ranks = np.empty(far.shape, np.int32)
    np.put_along_axis(ranks, np.argsort(far, axis=1, kind="stable"), np.arange(len(pivots), dtype=np.int32)[None], axis=1)
    return np.minimum(ranks, min(PREFIX, len(pivots)))


def _search_block(pivots: np.ndarray, k: int):
    most = min(PREFIX, len(pivots))

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by([("vec_id", "ascending"), ("uid", "ascending")])
        uid, ids = table.column("uid").to_numpy(), table.column("vec_id").to_numpy()
        values = np.stack(table.column("vector").to_pylist()).astype(np.float64)
        asks = table.column("is_query").to_numpy(zero_copy_only=False)
        queries, query_ids, query_uids = values[asks], ids[asks], uid[asks]
        values, ids, uid = values[~asks], ids[~asks], uid[~asks]
        out = []
        if len(values) and len(queries):
            ranks = _pivot_ranks(values, pivots)
            files = []
            for p in range(len(pivots)):
                where = np.flatnonzero(ranks[:, p] < most)
                files.append((where, ranks[where, p]))
            n = min(len(values), max(LEAST_RERANKED, int(RERANKED * len(values))))
            for q, order in enumerate(_pivot_ranks(queries, pivots)):
                # The footrule distance is a constant less twice this agreement over pivots that both list.
                agreement = np.zeros(len(values), np.int32)
                for p in np.flatnonzero(order < most):
                    where, theirs = files[p]
                    agreement[where] += most - np.maximum(theirs, order[p])
                best = np.argsort(-agreement, kind="stable")[:n]
                best = best[uid[best] != query_uids[q]]
                far = np.sqrt(((values[best] - queries[q]) ** 2).sum(1))
                top = np.lexsort((ids[best], far))[:k]
                out.append((np.full(len(top), query_uids[q]), np.full(len(top), query_ids[q]), ids[best][top], far[top]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 3 + [np.zeros(0)]
        return pa.table(dict(zip(("query_uid", "query_id", "vec_id", "score"), map(pa.array, columns))))

    return search


def nearest(vectors: DataFrame, is_query, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows, by Euclidean distance, found for every row that ``is_query`` selects.

    ``vectors`` has ``vec_id`` and ``embedding``.  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score`` (the distance between original
    vectors, in double precision), ties to the smaller id.  A row is never its
    own neighbour, but a repeated row may be.  Rows with a null id take no
    part, nor do null or all-zero vectors, vectors with a null or non-finite
    component, and vectors of another length than most.
    """
    spark = vectors.sparkSession
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"), is_query.alias("asks")
    ).filter(
        F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", bad)
        & F.exists("vector", lambda x: x != 0)
    )
    usable = written(usable.withColumn("uid", F.monotonically_increasing_id()), "vectors")
    lengths = usable.groupBy(F.size("vector").alias("n")).agg(F.count("*").alias("rows"), F.count_if("asks").alias("queries"))
    common = lengths.orderBy(F.desc("rows"), "n").first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.filter(F.size("vector") == common.n)
    chosen = usable.groupBy(F.xxhash64("vector").alias("h")).agg(F.first("vector").alias("vector")).orderBy("h").limit(PIVOTS)
    pivots = np.array([r.vector for r in chosen.collect()], dtype=np.float64)

    blocks = -(-common.rows // BLOCK_VECTORS)
    parts = max(1, -(-common.queries // BLOCK_QUERIES))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda n: F.pmod(F.xxhash64("uid"), F.lit(n)).cast("int")
    row = ["uid", "vec_id", "vector"]
    index = usable.select(*row, F.lit(False).alias("is_query"), deal(blocks).alias("block"), every(parts).alias("part"))
    asked = usable.filter("asks").select(*row, F.lit(True).alias("is_query"), every(blocks).alias("block"), deal(parts).alias("part"))
    found = index.union(asked).groupBy("block", "part").applyInArrow(
        _search_block(pivots, k), "query_uid long, query_id long, vec_id long, score double"
    )
    best = Window.partitionBy("query_uid").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark, data_dir: str) -> DataFrame:
    """The ten nearest neighbours found for every hundredth vector."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.coalesce(F.col("vec_id") % 100 == 0, F.lit(False)))
