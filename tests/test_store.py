"""Feature store, streaming ingest restarts, de-duplication and CSV round trips."""

from __future__ import annotations

import os
import posixpath

import pytest
from pyspark.sql import functions as F

from smogline.operators import responses, store
from smogline.plans import features
from smogline.plans import store as P
from smogline.session import work_area
from smogline.sources import files, tables
from smogline.streaming import ingest


def _bag(df):
    from collections import Counter

    return Counter(tuple(r) for r in df.collect())


def test_stream_equals_batch_and_restart_adds_nothing(spark, small_dir):
    base = work_area(spark, "test-stream")
    store_path, rejects, ck = (posixpath.join(base, x) for x in ("store", "rejects", "ck"))
    ingest.run_ingest(spark, small_dir, store_path, rejects, ck)
    first = _bag(store.read_store(spark, store_path))
    ingest.run_ingest(spark, small_dir, store_path, rejects, ck)
    assert _bag(store.read_store(spark, store_path)) == first
    batch = responses.store_rows_as_landed(tables.fetch_log(spark, small_dir))
    want = _bag(batch.where(F.col("reason").isNull()).select(*responses.STORE_COLUMNS))
    assert first == want


def test_dedup_stream_equals_batch_statement(spark, small_dir):
    got = _bag(P.dedup_ingest_stream(spark, small_dir))
    rows = responses.store_rows_as_landed(tables.fetch_log(spark, small_dir)).where(F.col("reason").isNull())
    want = _bag(store.drop_repeats_within(rows, 24 * 3600).select(*responses.STORE_COLUMNS, "landed_at"))
    assert got == want


@pytest.fixture
def landing(spark, small_dir, tmp_path):
    """A function that lands one part of the fetch log, by landing time, as a file of its own."""
    log = tables.fetch_log(spark, small_dir)
    days = [r.day for r in log.select(F.to_date("landed_at").alias("day")).distinct().orderBy("day").collect()]
    cuts = [days[0], days[len(days) // 3], days[2 * len(days) // 3], None]
    folder = tmp_path / "fetch_log.parquet"

    def land(part: int) -> None:
        day = F.to_date("landed_at")
        upper = F.lit(True) if cuts[part + 1] is None else day < F.lit(cuts[part + 1])
        log.where((day >= F.lit(cuts[part])) & upper).coalesce(1).write.mode("append").parquet(str(folder))

    return land


def test_dedup_stream_takes_files_in_any_order(spark, small_dir, landing, tmp_path):
    base = work_area(spark, "test-any-order")
    out, progress = posixpath.join(base, "out"), posixpath.join(base, "progress")
    for part in (2, 0, 1):
        landing(part)
        ingest.run_dedup_ingest(spark, str(tmp_path), out, progress, 30 * 24 * 3600, max_files_per_trigger=1)
    rows = responses.store_rows_as_landed(tables.fetch_log(spark, small_dir)).where(F.col("reason").isNull())
    columns = [*responses.STORE_COLUMNS, "landed_at"]
    want = _bag(store.drop_repeats_within(rows, 30 * 24 * 3600).select(*columns))
    assert _bag(store.read_store(spark, out, columns)) == want
    ingest.run_dedup_ingest(spark, str(tmp_path), out, progress, 30 * 24 * 3600)
    assert _bag(store.read_store(spark, out, columns)) == want


def test_ingest_goes_on_where_it_stopped(spark, small_dir, landing, tmp_path):
    base = work_area(spark, "test-stops")
    store_path, rejects, progress = (posixpath.join(base, x) for x in ("store", "rejects", "progress"))
    sizes = []
    for part in (0, 1, 2):
        landing(part)
        ingest.run_ingest(spark, str(tmp_path), store_path, rejects, progress)
        sizes.append(store.read_store(spark, store_path).count())
    assert 0 < sizes[0] < sizes[1] < sizes[2]
    batch = responses.store_rows_as_landed(tables.fetch_log(spark, small_dir))
    assert _bag(store.read_store(spark, store_path)) == _bag(batch.where("reason IS NULL").select(*responses.STORE_COLUMNS))


def test_drop_repeats_measures_from_previous_row(spark):
    import datetime as dt

    t = dt.datetime(2024, 1, 1)
    rows = spark.createDataFrame(
        [(1, i, 100, t + dt.timedelta(hours=h)) for i, h in enumerate([0, 20, 40, 70])],
        "station_id bigint, request_id bigint, timestamp bigint, landed_at timestamp")
    kept = sorted(r["request_id"] for r in store.drop_repeats_within(rows, 24 * 3600).collect())
    assert kept == [0, 3]


def test_store_append_keeps_repeats(spark, small_dir):
    rows = responses.flatten_current(tables.fetch_log(spark, small_dir))
    path = posixpath.join(work_area(spark, "test-store"), "store")
    store.store_append(rows, path)
    store.store_append(rows, path)
    assert store.read_store(spark, path).count() == 2 * rows.count()
    local = path[len("file:"):] if path.startswith("file:") else path
    assert any(name.startswith("date=") for name in os.listdir(local))


def test_csv_round_trip_by_header_name(spark, small_dir):
    rows = features.feature_rows(spark, small_dir)
    assert _bag(P.csv_scan(spark, small_dir)) == _bag(rows)
    path = work_area(spark, "test-csv")
    files.csv_sink(rows.select("aqi", "station_id").withColumn("extra", F.lit("x")), path)
    back, unknown = files.csv_scan(spark, path, rows.select("station_id", "aqi").schema)
    assert unknown == ["extra"] and back.columns == ["station_id", "aqi"]


def test_union_by_name_fills_missing(spark, small_dir):
    out = P.union_by_name(spark, small_dir)
    cur = responses.flatten_current(tables.fetch_log(spark, small_dir)).count()
    obs = responses.flatten_observations(tables.fetch_log(spark, small_dir)).count()
    assert out.count() == cur + obs
    assert out.where(F.col("year").isNull()).count() >= cur


def test_backfill_writes_observations(spark, small_dir):
    out = P.backfill_observations(spark, small_dir)
    obs = responses.flatten_observations(tables.fetch_log(spark, small_dir).where(F.col("mode") == "backfill"))
    assert _bag(out) == _bag(obs)


def test_store_queries_match_duckdb_statements(spark, small_dir):
    from conftest import assert_same_bag

    from smogline.operators import responses_sql as R

    assert_same_bag(P.store_dedup(spark, small_dir), R.STORE_DEDUP_SQL, small_dir)
    assert_same_bag(P.union_by_name(spark, small_dir), R.UNION_BY_NAME_SQL, small_dir)
    assert_same_bag(P.hourly_ingest(spark, small_dir), R.HOURLY_INGEST_SQL, small_dir)
    assert_same_bag(P.dedup_ingest_stream(spark, small_dir), R.DEDUP_INGEST_STREAM_SQL, small_dir)
