"""Ranks over a whole table and values at given ranks, by many tasks at once."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogline.session import work_area


def numbered(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """``df`` with ``name``: the place of each row in the given order, from 1.

    The rows are cut into sorted ranges, one per task, and written; the row
    counts of the ranges, all that reaches Spark's driver, then shift the
    places inside each range.  Rows that tie are numbered in any order, so
    name enough columns.  An empty table stays empty.
    """
    spark = df.sparkSession
    path = work_area(spark, "numbered")
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # The id holds the range in its upper bits and the place inside the range in its lower 33.
    ranges.withColumn("_place", F.monotonically_increasing_id()).write.parquet(path)
    spread = spark.read.parquet(path).withColumn("_range", F.shiftright("_place", 33))
    counts = sorted(tuple(r) for r in spread.groupBy("_range").count().collect())
    starts = accumulate((n for _, n in counts), initial=0)
    shifts = spark.createDataFrame([(r, s) for (r, _), s in zip(counts, starts)], "_range long, _start long")
    inside = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        spread.join(F.broadcast(shifts), "_range")
        .withColumn(name, F.col("_start") + inside + 1)
        .select(*df.columns, name)
    )


def in_ranges(values: DataFrame) -> DataFrame:
    """Each distinct (column, value) with its number of rows ``n``, written in sorted ranges, one per task."""
    spark = values.sparkSession
    path = work_area(spark, "ranges")
    counted = values.groupBy("column", "value").agg(F.count("*").alias("n"))
    ranges = counted.repartitionByRange("column", "value").sortWithinPartitions("column", "value")
    ranges.withColumn("_range", F.spark_partition_id()).write.parquet(path)
    return spark.read.parquet(path)


def values_at(spread: DataFrame, ranks: DataFrame) -> DataFrame:
    """The values that stand at wanted ranks once each column's values are sorted.

    ``spread`` comes from ``in_ranges``.  ``ranks`` holds (column, wanted): a
    few ranks of each column, from 0, as an array.  Returns (column, rank,
    value); ranks outside a column give no row.

    The row counts of the ranges tell which of them hold a wanted rank, and
    only these are read again, so no task needs a whole column.
    """
    before = Window.partitionBy("column").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = spread.groupBy("column", "_range").agg(F.sum("n").alias("_size"))
    sizes = sizes.withColumn("_start", F.coalesce(F.sum("_size").over(before), F.lit(0)))
    inside = F.filter("wanted", lambda r: (r >= F.col("_start")) & (r < F.col("_start") + F.col("_size")))
    holding = sizes.join(ranks, "column").withColumn("wanted", inside).where(F.size("wanted") > 0).drop("_size")

    upto = Window.partitionBy("column", "_range").orderBy("value")
    # At most one row per wanted rank, so the broadcast side stays small.
    rows = spread.join(F.broadcast(holding), ["column", "_range"]).withColumn("_end", F.col("_start") + F.sum("n").over(upto))
    here = F.filter("wanted", lambda r: (r >= F.col("_end") - F.col("n")) & (r < F.col("_end")))
    return rows.select("column", F.explode(here).alias("rank"), "value")
