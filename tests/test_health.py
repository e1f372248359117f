"""Sensor and location checks against plain versions in Python."""

from __future__ import annotations

import json
import math
from collections import defaultdict
from datetime import datetime, timezone

import pytest

from smogline.functions.json_fields import POLLUTANTS
from smogline.operators import health
from smogline.plans import coverage
from smogline.plans.observations import observations
from smogline.sources import tables


def test_sensor_health_equals_plain_version(spark, small_dir):
    series = defaultdict(list)
    for r in observations(spark, small_dir).collect():
        month = datetime.fromtimestamp(r.timestamp, timezone.utc).date().replace(day=1)
        series[r.station_id, month].append(r)
    want = {}
    for (station, month), rows in series.items():
        rows.sort(key=lambda r: (r.timestamp, r.request_id))
        for p in POLLUTANTS:
            best, length, start, last = (0, None), 0, None, None
            for r in rows:
                length, start = (0, None) if r[p] is None else (length + 1, start) if r[p] == last else (1, r.timestamp)
                last = r[p]
                best = max(best, (length, start), key=lambda b: b[0])
            values = [r[p] for r in rows]
            want[station, month, p] = (len(rows), values.count(None), sum(v is not None and v < 0 for v in values), *best)
    assert {tuple(r[:3]): tuple(r[3:]) for r in coverage.sensor_health(spark, small_dir).collect()} == want


def _place(text, *path):
    try:
        found = json.loads(text)
        for key in path:
            found = found[key]
        place = found["lat"], found["lon"]
    except (TypeError, ValueError, KeyError, IndexError):
        return None
    return tuple(map(float, place)) if all(isinstance(v, (int, float)) for v in place) else None


def test_location_audit_equals_plain_version(spark, small_dir):
    seen = defaultdict(lambda: (set(), set()))
    logs = [(r, "geocoder", r.status, _place(r.body, 0)) for r in tables.geocode_log(spark, small_dir).collect()]
    for r in tables.fetch_log(spark, small_dir).collect():
        logs += [(r, "air_quality", r.aqi_status, _place(r.aqi_body, "coord")), (r, "weather", r.weather_status, _place(r.weather_body, "location"))]
    for r, source, status, place in logs:
        if status == 200 and place:
            ids, times = seen[r.station_id, source, *place]
            ids.add(r.request_id)
            times.add(r.requested_at)
    home = {r.station_id: (r.lat, r.lon) for r in tables.stations(spark, small_dir).collect()}
    got = coverage.location_audit(spark, small_dir).collect()
    assert {tuple(r[:4]): tuple(r[4:7]) for r in got} == {k: (len(i), min(t), max(t)) for k, (i, t) in seen.items()}
    for r in got:
        at = home.get(r.station_id, (None, None))
        if None in at:
            assert r.distance_km is None
            continue
        a, b = [[math.cos(math.radians(y)) * math.cos(math.radians(x)), math.cos(math.radians(y)) * math.sin(math.radians(x)), math.sin(math.radians(y))] for y, x in (at, (r.lat, r.lon))]
        assert r.distance_km == pytest.approx(2 * 6371 * math.asin(min(1, math.dist(a, b) / 2)), abs=1e-6)


def test_readings_are_ordered_before_they_become_rows_per_pollutant(spark):
    readings = spark.range(3).selectExpr("1L AS station_id", "id AS request_id", "id AS timestamp", *[f"1D AS {p}" for p in POLLUTANTS])
    plan = health.sensor_health(readings)._jdf.queryExecution().optimizedPlan().toString()
    assert -1 < plan.find("Generate") < plan.find("Window") and "Expand" not in plan
