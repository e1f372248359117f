"""Jobs that land, store and exchange data: backfill, hourly ingest, the feature store and CSV."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.operators import features as feat
from smogline.operators import responses, store
from smogline.operators.responses import OBSERVATION_COLUMNS, STORE_COLUMNS
from smogline.plans.features import feature_rows
from smogline.session import use_utc, work_area
from smogline.sources import files, tables
from smogline.streaming import ingest

# Cut-off of the feature-store stand-in: rows before 2024-12-01 00:00 UTC form the existing store.
STORE_CUTOFF = 1733011200


def backfill_observations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Triage the backfill responses, land kept envelopes as JSON, flatten them and write observations.

    Writes under ``out_dir``: ``triage`` (every attempt, split by decision;
    ``retry`` are those due again), ``landed`` (kept responses, split by
    outcome; ``quarantined`` are those of which no copy parses),
    ``envelopes`` (JSON, replaced on each run) and ``observations`` (Parquet).
    """
    use_utc(spark)
    out = out_dir or work_area(spark, "backfill")
    log = tables.fetch_log(spark, data_dir).where(F.col("mode") == "backfill")
    keep = files.write_by(responses.triage_responses(log), "decision", posixpath.join(out, "triage"))("keep")
    landed = responses.observation_outcomes(log, keep=["aqi_body", "weather_body"])
    observed = files.write_by(landed, "outcome", posixpath.join(out, "landed"))("observed")
    envelopes = posixpath.join(out, "envelopes")
    files.json_sink(observed.join(keep, "request_id", "left_semi"), envelopes)

    obs = responses.observations_from_envelopes(files.json_scan(spark, envelopes))
    obs.write.mode("overwrite").parquet(posixpath.join(out, "observations"))
    return spark.read.parquet(posixpath.join(out, "observations")).select(*OBSERVATION_COLUMNS)


def hourly_ingest(spark: SparkSession, data_dir: str, store_path: str | None = None,
                  checkpoint: str | None = None) -> DataFrame:
    """Flatten every landed hourly row strictly and append it to the store; returns the whole store.

    Progress is checkpointed, so running again appends only rows landed since.
    Rejected rows go to ``<store>-rejected``.
    """
    use_utc(spark)
    base = work_area(spark, "hourly")
    store_path = store_path or posixpath.join(base, "store")
    checkpoint = checkpoint or posixpath.join(base, "checkpoint")
    ingest.run_ingest(spark, data_dir, store_path, store_path.rstrip("/") + "-rejected", checkpoint)
    return store.read_store(spark, store_path)


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streaming ingest run to completion from a fresh checkpoint; returns the store."""
    use_utc(spark)
    base = work_area(spark, "stream")
    ingest.run_ingest(spark, data_dir, posixpath.join(base, "store"), posixpath.join(base, "rejected"),
                      posixpath.join(base, "checkpoint"))
    return store.read_store(spark, posixpath.join(base, "store"))


def dedup_ingest_stream(spark: SparkSession, data_dir: str, delay_seconds: int = 24 * 3600) -> DataFrame:
    """Streaming ingest that drops repeats of a station's reading time landing within the delay."""
    use_utc(spark)
    base = work_area(spark, "dedup-stream")
    ingest.run_dedup_ingest(spark, data_dir, posixpath.join(base, "out"), posixpath.join(base, "checkpoint"),
                            delay_seconds)
    return store.read_store(spark, posixpath.join(base, "out"), [*STORE_COLUMNS, "landed_at"])


def store_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly store collapsed to its first landed row per station and timestamp."""
    use_utc(spark)
    rows = responses.store_rows_as_landed(tables.fetch_log(spark, data_dir))
    return store.store_dedup(rows.where(F.col("reason").isNull()))


def feature_store_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the December batch to a store holding the earlier hourly rows; returns the store."""
    use_utc(spark)
    rows = responses.flatten_current(tables.fetch_log(spark, data_dir))
    path = posixpath.join(work_area(spark, "feature-store"), "store")
    earlier = rows.where(F.col("timestamp") < STORE_CUTOFF)
    if not earlier.isEmpty():
        store.store_append(earlier, path)
    store.store_append(rows.where(F.col("timestamp") >= STORE_CUTOFF), path)
    return store.read_store(spark, path)


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    log = tables.fetch_log(spark, data_dir)
    return store.union_by_name(responses.flatten_current(log), responses.flatten_observations(log))


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table as CSV (header, no index, folder replaced) and read it back."""
    path = work_area(spark, "csv")
    rows = feature_rows(spark, data_dir)
    files.csv_sink(rows, path)
    back, _ = files.csv_scan(spark, path, rows.schema)
    return back


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a CSV whose columns are in another order, binding them by header name."""
    rows = feature_rows(spark, data_dir)
    schema = rows.schema
    shuffled = list(reversed(feat.FEATURE_TABLE_COLUMNS))
    path = work_area(spark, "csv-shuffled")
    files.csv_sink(rows.select(*shuffled), path)
    back, unknown = files.csv_scan(spark, path, schema)
    if unknown:
        spark.createDataFrame([(u,) for u in unknown], "header string").write.mode("overwrite").parquet(
            posixpath.join(path + "-report", "unknown_headers")
        )
    return back
