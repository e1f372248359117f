"""Side outputs of the landing jobs: quarantine, retry list, rejected rows, stations without a place, whole envelopes."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from smogline.plans import observations as jobs
from smogline.plans import store
from smogline.sources import tables


def _object(text):
    try:
        return json.loads(text) if isinstance(json.loads(text), dict) else None
    except (TypeError, ValueError):
        return None


def test_every_kept_response_has_one_outcome(spark, small_dir, tmp_path):
    path = str(tmp_path / "observations")
    rows = jobs.flatten_observations(spark, small_dir, path)
    written = spark.read.parquet(path)
    log = tables.fetch_log(spark, small_dir).where("aqi_status = 200 AND weather_status = 200")
    assert written.count() == log.select("request_id").distinct().count()
    assert rows.exceptAll(written.where("outcome = 'observed'").select(*rows.columns)).count() == 0
    bodies = {}
    for r in log.select("request_id", "aqi_body", "weather_body").collect():
        bodies.setdefault(r.request_id, []).append(_object(r.aqi_body) is not None and _object(r.weather_body) is not None)
    broken = {k for k, whole in bodies.items() if not any(whole)}
    found = written.where("outcome = 'quarantined'").collect()
    assert {r.request_id for r in found} == broken and all(r.reason for r in found)


def test_retry_list_and_rejected_rows(spark, small_dir, tmp_path):
    triaged = jobs.triage_responses(spark, small_dir, str(tmp_path / "triage"))
    retry = spark.read.parquet(str(tmp_path / "triage" / "decision=retry"))
    assert retry.count() == triaged.where("decision = 'retry'").count() > 0 and retry.where("retry_at IS NULL").count() == 0
    accepted = jobs.flatten_current(spark, small_dir, str(tmp_path / "current"))
    rejected = spark.read.parquet(str(tmp_path / "current")).where("outcome = 'rejected'")
    assert rejected.where("reason IS NULL").count() == 0 and rejected.join(accepted, "request_id").count() == 0
    assert _ids(rejected) == _ids(jobs.rejected_current(spark, small_dir))


def _ids(df):
    return sorted(r.request_id for r in df.select("request_id").collect())


def test_stations_without_a_place_are_reported(spark, small_dir, tmp_path):
    found = jobs.resolve_locations(spark, small_dir, str(tmp_path / "report")).where("found")
    reported = spark.read.parquet(str(tmp_path / "report"))
    every = {r.station_id for r in tables.stations(spark, small_dir).collect()}
    assert {r.station_id for r in reported.collect()} == every - {r.station_id for r in found.collect()}


def test_envelopes_keep_every_field(spark, small_dir, tmp_path):
    store.backfill_observations(spark, small_dir, str(tmp_path))
    landed = {r.request_id: r for r in spark.read.parquet(str(tmp_path / "landed")).where("outcome = 'observed'").collect()}
    lines = [json.loads(r.value) for r in spark.read.text(str(tmp_path / "envelopes")).collect()]
    assert len(lines) == len(landed)
    whole = 0
    for envelope in lines:
        row = landed[envelope["request_id"]]
        want = (_object(row.aqi_body), _object(row.weather_body))
        if None not in want:
            whole += 1
            assert (envelope["aqi"], envelope["weather"]) == want
    assert whole > 0.9 * len(lines)


def test_a_copy_that_parses_saves_its_request(spark, small_dir):
    """Made up: one response landed first as broken text and later whole."""
    log = tables.fetch_log(spark, small_dir).where("aqi_status = 200 AND weather_status = 200")
    good = jobs.responses.flatten_observations(log).select("request_id").first().request_id
    one = log.where(F.col("request_id") == good).limit(1)
    broken = one.withColumn("aqi_body", F.lit("{oops")).withColumn("landed_at", F.lit("2020-01-01").cast("timestamp"))
    assert [r.outcome for r in jobs.responses.observation_outcomes(one.union(broken)).collect()] == ["observed"]
    assert [r.outcome for r in jobs.responses.observation_outcomes(broken).collect()] == ["quarantined"]
