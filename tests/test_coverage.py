"""Slot coverage, missing requests, grid features and the trend at a request, on hand-worked made-up rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from smogline.operators import coverage, features, slots
from smogline.plans import coverage as plans

HOUR, START = 3600, slots.SPINE_START
LOG = (
    "request_id bigint, station_id bigint, mode string, slot_start bigint, requested_at timestamp, aqi_status int, "
    "weather_status int, retry_after int, aqi_body string, weather_body string, landed_at timestamp"
)
NOON = dt.datetime(2024, 1, 1, 12)


def _row(request, station, slot, status=200, readings=(), retry_after=None, temperature=None):
    """A made-up response; readings are pairs of time and AQI."""
    air = {"list": [{"main": {"aqi": a}, "components": {"co": float(a)}, "dt": t} for t, a in readings]}
    weather = {"forecast": {"forecastday": [{"day": {"avgtemp_c": temperature}}]}}
    return (request, station, "backfill", slot, NOON, status, 200, retry_after, json.dumps(air), json.dumps(weather), NOON)


@pytest.fixture(scope="module")
def stations(spark):
    return spark.createDataFrame([(1, 10.0, 20.0), (2, None, 5.0), (3, None, None)], "station_id bigint, lat double, lon double")


@pytest.fixture(scope="module")
def log(spark):
    rows = [
        _row(1, 1, START, readings=[(START + 10, 3), (START + HOUR, 4)], temperature=8.0),
        _row(2, 1, START + HOUR, status=429, retry_after=30),
        _row(3, 1, START + HOUR + 5, status=500),
        _row(4, 1, START + 40 * 24 * HOUR, status=500),
        _row(5, 9, START, readings=[(START, 1)]),
        _row(6, 1, START - 1, readings=[(START - 1, 5)]),
        _row(7, 2, START),
    ]
    return spark.createDataFrame([*rows, rows[0], rows[1]], LOG)


def test_coverage_counts_slots_not_rows(log, stations):
    got = {(r.station_id, r.month.month): tuple(r)[2:] for r in coverage.station_coverage(log, stations).collect()}
    assert len(got) == 36
    assert got[1, 1] == (744, 2, 1, 1, 1, 2) and got[1, 2] == (696, 1, 0, 0, 1, 0)
    assert got[2, 1] == (744, 1, 1, 0, 0, 0) and got[3, 12] == (744, 0, 0, 0, 0, 0)


def test_plan_lists_open_slots_of_placed_stations(spark, log, stations):
    hits = [(1, 2, NOON, 200, '[{"name": "x", "lat": 1.5, "lon": 2.5}]'), (2, 3, NOON, 200, "[]")]
    geocodes = spark.createDataFrame(hits, "request_id bigint, station_id bigint, requested_at timestamp, status int, body string")
    places = coverage.station_coordinates(stations, geocodes)
    assert {tuple(r) for r in places.collect()} == {(1, 10.0, 20.0), (2, 1.5, 2.5), (3, None, None)}
    got = {(r.station_id, r.slot_start): r for r in coverage.refetch_plan(log, stations, places, end=START + 2 * HOUR).collect()}
    assert set(got) == {(1, START + HOUR), (1, START + 2 * HOUR), (2, START + HOUR), (2, START + 2 * HOUR)}
    again = got[1, START + HOUR]
    assert (again.attempts, again.not_before, again.slot_date) == (2, NOON + dt.timedelta(seconds=30), "2024-01-01")
    assert (got[2, START + HOUR].attempts, got[2, START + HOUR].not_before) == (0, None)


def test_plan_is_empty_once_every_request_was_kept(spark, log, stations):
    places = stations.where("lat IS NOT NULL")
    open_ = coverage.refetch_plan(log, stations, places, end=START + 5 * HOUR).collect()
    answers = spark.createDataFrame([_row(100 + i, r.station_id, r.slot_start) for i, r in enumerate(open_)], LOG)
    assert open_ and coverage.refetch_plan(log.union(answers), stations, places, end=START + 5 * HOUR).isEmpty()


def test_grid_features_count_hours(spark, stations):
    rows = [_row(i, 1, START + i * HOUR, readings=[(START + i * HOUR, i % 5 + 1)], temperature=float(i)) for i in range(60) if i != 30]
    log = spark.createDataFrame(rows, LOG)
    grid = slots.observation_grid(log, stations.where("station_id = 1"), end=START + 59 * HOUR)
    out = features.derive_features(grid, order=("slot_start",), time_col="slot_start")
    got = {(r.slot_start - START) // HOUR: r for r in out.collect()}
    assert len(got) == 60 and not got[30].has_reading and got[30].aqi is None and got[30].high_pollution_alert == 0
    assert got[31].aqi_lag_1 is None and got[32].aqi_lag_1 == 2.0 and got[32].temperature_change_rate == 1.0
    full = {h for h, r in got.items() if r.co_rolling_avg is not None}
    assert full == {*range(23, 30), *range(54, 60)}
    assert got[23].cumulative_co == sum(i % 5 + 1 for i in range(24))


def test_jobs_run_on_landed_tables(spark, small_dir, tmp_path):
    report = str(tmp_path / "missing")
    plan = plans.refetch_plan(spark, small_dir, report_path=report)
    assert plan.groupBy("station_id", "slot_start").count().where("count > 1").isEmpty()
    assert spark.read.parquet(report).join(plan, "station_id").isEmpty()
    grid = plans.grid_features(spark, small_dir)
    n = spark.read.parquet(f"{small_dir}/stations.parquet").count()
    assert grid.count() == n * 8761 and len(grid.columns) == 59
    assert plans.station_coverage(spark, small_dir).where("read > slots OR kept > requested").isEmpty()
