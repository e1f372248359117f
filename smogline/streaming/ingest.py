"""Streaming hourly ingest into the feature store.

The fetch log is read as a stream of landed files.  Each micro-batch is
flattened strictly (a stateless projection) and appended to the store by
Spark's file sink, whose commit log and the query checkpoint make the
append exactly-once: a stop at any point and a restart from the checkpoint
neither lose nor repeat rows.  Rejected rows go to a second sink.

The de-duplicating variant also stores every accepted row.  Whether a row is a
repeat depends on what landed before it, and files can arrive in any order.
So each micro-batch decides again for the reading dates that it touches, over
all their stored rows, and replaces only these dates in the result.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.functions import calendar as cal
from smogline.operators.responses import STORE_COLUMNS, store_rows_as_landed
from smogline.operators.store import drop_repeats_within
from smogline.sources.files import landing_stream


# Landed files that one micro-batch takes, unless the caller says otherwise.
FILES_PER_BATCH = 1000


def _strict_rows(stream: DataFrame) -> DataFrame:
    return store_rows_as_landed(stream)


def run_ingest(spark: SparkSession, data_dir: str, store_path: str, rejects_path: str, checkpoint: str,
               max_files_per_trigger: int = FILES_PER_BATCH) -> None:
    """Process every landed file not yet processed, then stop (restartable)."""
    rows = _strict_rows(landing_stream(spark, data_dir, "fetch_log", max_files_per_trigger))
    accepted = rows.where(F.col("reason").isNull()).select(*STORE_COLUMNS).withColumn(
        "date", cal.utc_date("timestamp")
    )
    rejected = rows.where(F.col("reason").isNotNull()).select("request_id", "station_id", "reason", "landed_at")
    q1 = (
        accepted.writeStream.format("parquet").partitionBy("date")
        .option("checkpointLocation", posixpath.join(checkpoint, "store"))
        .trigger(availableNow=True).start(store_path)
    )
    q2 = (
        rejected.writeStream.format("parquet")
        .option("checkpointLocation", posixpath.join(checkpoint, "rejects"))
        .trigger(availableNow=True).start(rejects_path)
    )
    q1.awaitTermination()
    q2.awaitTermination()


# ---------------------------------------------------------------- de-duplicating ingest

def run_dedup_ingest(spark: SparkSession, data_dir: str, out_path: str, checkpoint: str,
                     delay_seconds: int = 24 * 3600, max_files_per_trigger: int = FILES_PER_BATCH) -> None:
    """Strict hourly rows, dropping repeats of a station's reading time landing within the delay.

    After every micro-batch the result equals the batch statement over all
    rows landed so far, whatever the order of their files.  A batch that is
    run again after a stop replaces what it wrote before.
    """
    landed_path = posixpath.join(checkpoint, "landed")
    rows = _strict_rows(landing_stream(spark, data_dir, "fetch_log", max_files_per_trigger))
    accepted = rows.where(F.col("reason").isNull()).select(*STORE_COLUMNS, "landed_at")

    def take(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        dated = batch.withColumn("date", cal.utc_date("timestamp"))
        this_batch = posixpath.join(landed_path, f"batch={batch_id}")
        dated.hint("rebalance", "date").write.mode("overwrite").partitionBy("date").parquet(this_batch)
        schema = dated.schema.add("batch", "long")
        landed = session.read.schema(schema).option("basePath", landed_path).parquet(landed_path)
        # At most one row per calendar date, so the broadcast side stays small; other dates are not read.
        touched = landed.where(F.col("batch") == batch_id).select("date").distinct()
        known = landed.where(F.col("batch") <= batch_id).join(F.broadcast(touched), "date", "left_semi")
        kept = drop_repeats_within(known, delay_seconds).select(*STORE_COLUMNS, "landed_at", "date")
        (
            kept.hint("rebalance", "date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("date").parquet(out_path)
        )

    query = (
        accepted.writeStream.foreachBatch(take)
        .option("checkpointLocation", posixpath.join(checkpoint, "dedup"))
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
