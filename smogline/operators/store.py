"""The feature store: an append-only, date-partitioned Parquet table of strict hourly rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.functions import calendar as cal
from smogline.operators.responses import OBSERVATION_COLUMNS, STORE_COLUMNS, one_copy_per_key


def store_append(batch: DataFrame, store_path: str) -> None:
    """Append a batch, creating the store if absent; nothing is rewritten or dropped."""
    (
        batch.select(*STORE_COLUMNS)
        .withColumn("date", cal.utc_date("timestamp"))
        .write.mode("append")
        .partitionBy("date")
        .parquet(store_path)
    )


def read_store(spark: SparkSession, store_path: str, columns=STORE_COLUMNS) -> DataFrame:
    return spark.read.parquet(store_path).select(*columns)


def union_by_name(store_rows: DataFrame, observations: DataFrame) -> DataFrame:
    """Bag union aligned by name; columns missing on one side are null."""
    return store_rows.unionByName(observations, allowMissingColumns=True).select(*OBSERVATION_COLUMNS)


def store_dedup(rows: DataFrame) -> DataFrame:
    """One row per station and timestamp: the first landed, ties by smaller request_id."""
    return one_copy_per_key(rows, ["station_id", "timestamp"], ["landed_at", "request_id"]).select(*STORE_COLUMNS)


def drop_repeats_within(rows: DataFrame, delay_seconds: int) -> DataFrame:
    """Drop a row when the previous row of its station and timestamp landed at most ``delay`` earlier.

    The batch statement of the streaming de-duplication (same result).
    """
    from pyspark.sql import Window

    w = Window.partitionBy("station_id", "timestamp").orderBy("landed_at", "request_id")
    gap = F.unix_micros("landed_at") - F.unix_micros(F.lag("landed_at").over(w))
    keep = F.lag("landed_at").over(w).isNull() | (gap > F.lit(delay_seconds * 1_000_000))
    return rows.withColumn("_keep", keep).where("_keep").drop("_keep")
