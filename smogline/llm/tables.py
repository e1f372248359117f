"""Helpers that the text operators share: written tables, components of a link table, running sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogline.session import checkpoint_root, work_area


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage: a lost executor costs a re-read, not a re-run.
    """
    path = work_area(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """A reliable checkpoint of a small table; Spark removes it when it is no longer used."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def components(links: DataFrame) -> DataFrame:
    """Connected components of links (``a``, ``b``), as rows (``node``, ``label``).

    ``label`` is the smallest node of the component; nodes without links have
    no row.  Distributed union-find by alternating stars: every node hangs its
    larger neighbours on its smallest one, then its smaller ones, until each
    component is one star.  Only minima and plain joins are used, so a node
    with very many links is never gathered in one task.
    """
    edges = checkpointed(
        links.filter(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u"))
        .distinct()
    )
    state = None
    while True:
        both = edges.union(edges.select("u", "v"))
        low = both.groupBy("v").agg(F.min("u").alias("m")).select("v", F.least("v", "m").alias("m"))
        large = both.join(low, "v").filter("u > v").select(F.col("u").alias("v"), F.col("m").alias("u")).distinct()
        low = large.groupBy("v").agg(F.min("u").alias("m"))
        small = large.join(low, "v")
        edges = checkpointed(
            small.select("v", F.col("m").alias("u")).union(small.filter("u != m").select("u", "m")).distinct()
        )
        digest = edges.agg(F.count("*"), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
        if digest == state:
            break
        state = digest
    return edges.select(F.col("v").alias("node"), F.col("u").alias("label")).union(
        edges.select("u", "u").distinct()
    )


def running_sum(
    df: DataFrame, group: list[str], order: list[str], value: Column, name: str, rows: int, chunk_rows: int = 100_000
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all earlier rows of the group.

    The order is pseudo-random but fixed: rows are dealt by a hash of ``order``
    into chunks of about ``chunk_rows`` rows (``rows`` is the table's size),
    and sorted by ``order`` inside them.  Chunk totals give each chunk its
    offset, so a group that holds most rows is still summed by many tasks.
    """
    chunks = max(1, -(-rows // chunk_rows))
    keyed = df.withColumn("_value", value).withColumn("_chunk", F.pmod(F.xxhash64(*order), F.lit(chunks)))
    totals = keyed.groupBy(*group, "_chunk").agg(F.sum("_value").alias("_total"))
    before = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)],
        F.col("_chunk").alias("_c"),
        F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"),
    )
    same = F.col("_chunk") == F.col("_c")
    for i, g in enumerate(group):
        same = same & F.col(g).eqNullSafe(F.col(f"_g{i}"))
    inside = Window.partitionBy(*group, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        keyed.join(offsets, same)
        .withColumn(name, F.col("_offset") + F.coalesce(F.sum("_value").over(inside), F.lit(0)))
        .drop("_value", "_chunk", "_c", "_offset", *[f"_g{i}" for i in range(len(group))])
    )
