"""Response flattening, calendar labels and trend queries against their DuckDB statements."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import assert_same_bag

from smogline.operators import responses_sql as R
from smogline.operators import responses
from smogline.plans import observations as P

CASES = [
    ("flatten_observations", R.OBSERVATIONS_SQL),
    ("triage_responses", R.TRIAGE_RESPONSES_SQL),
    ("drop_empty_readings", R.DROP_EMPTY_READINGS_SQL),
    ("epoch_and_date_keys", R.EPOCH_AND_DATE_KEYS_SQL),
    ("daily_mean", R.DAILY_MEAN_SQL),
    ("latest_day", R.LATEST_DAY_SQL),
    ("trailing_days", R.TRAILING_DAYS_SQL),
    ("daily_trend", R.DAILY_TREND_SQL),
    ("calendar_parts", R.CALENDAR_PARTS_SQL),
    ("season", R.SEASON_SQL),
    ("is_weekend", R.IS_WEEKEND_SQL),
    ("time_of_day", R.TIME_OF_DAY_SQL),
    ("interactions", R.INTERACTIONS_SQL),
    ("squares", R.SQUARES_SQL),
    ("high_pollution_alert", R.HIGH_POLLUTION_ALERT_SQL),
    ("rain_alert", R.RAIN_ALERT_SQL),
    ("date_from_parts", R.DATE_FROM_PARTS_SQL),
    ("time_spine", R.TIME_SPINE_SQL),
    ("first_reading_in_slot", R.FIRST_READING_IN_SLOT_SQL),
    ("regular_grid", R.REGULAR_GRID_SQL),
    ("resolve_locations", R.RESOLVE_LOCATIONS_SQL),
    ("flatten_current", R.FLATTEN_CURRENT_SQL),
    ("station_daily_weather", R.STATION_DAILY_WEATHER_SQL),
    ("enrich_daily_weather", R.ENRICH_DAILY_WEATHER_SQL),
    ("explode_hourly_forecast", R.EXPLODE_HOURLY_FORECAST_SQL),
    ("local_time_parts", R.LOCAL_TIME_PARTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_statement(spark, small_dir, name, sql):
    assert_same_bag(getattr(P, name)(spark, small_dir), sql, small_dir)


def _log_rows(spark, rows):
    schema = (
        "request_id bigint, station_id bigint, mode string, slot_start bigint, requested_at timestamp, "
        "aqi_status int, weather_status int, retry_after int, aqi_body string, weather_body string, "
        "landed_at timestamp"
    )
    return spark.createDataFrame(rows, schema)


def _aqi(aqi="2", comps='"co":1.5,"no":0.2,"no2":3.0,"o3":4.0,"so2":5.0,"pm2_5":6.0,"pm10":7.0,"nh3":8.0',
         dt_value="1704070800"):
    return '{"coord":{"lon":1,"lat":2},"list":[{"main":{"aqi":%s},"components":{%s},"dt":%s}]}' % (
        aqi, comps, dt_value)


WEATHER = ('{"forecast":{"forecastday":[{"date":"2024-01-01","date_epoch":1704067200,'
           '"day":{"avgtemp_c":21.5,"avghumidity":48,"maxwind_kph":14.0,"totalprecip_mm":0.0}}]}}')


def test_flatten_odd_rows(spark):
    # Made-up provider responses covering the dirty shapes of the landing zone.
    t = dt.datetime(2024, 1, 1, 1, 0)
    rows = [
        (1, 10, "backfill", 1704070800, t, 200, 200, None, _aqi(), WEATHER, t),
        (1, 10, "backfill", 1704070800, t, 200, 200, None, _aqi(), WEATHER, t + dt.timedelta(hours=5)),
        (2, 10, "backfill", 1704070800, t, 200, 200, None, _aqi(aqi="3.0"), WEATHER, t),
        (3, 10, "backfill", 1704070800, t, 200, 200, None, _aqi(aqi="2.5", comps='"co":"x","pm2_5":null'),
         WEATHER.replace("21.5", '"21.5"'), t),
        (4, 10, "backfill", 1704070800, t, 200, 200, None, '{"list":[]}', WEATHER, t),
        (5, 10, "backfill", 1704070800, t, 200, 200, None, "<html>oops</html>", WEATHER, t),
        (6, 10, "backfill", 1704070800, t, 500, 200, None, _aqi(), WEATHER, t),
        (7, 10, "backfill", 1704070800, t, 200, 200, None, _aqi(dt_value='"soon"'), WEATHER, t),
        (8, 10, "backfill", 1704070800, t, 200, 200, None, _aqi(comps='"co":-9999.0'), WEATHER, t),
    ]
    out = {r["request_id"]: r for r in responses.flatten_observations(_log_rows(spark, rows)).collect()}
    assert sorted(out) == [1, 2, 3, 8]
    assert out[1]["aqi"] == 2 and out[1]["hour"] == 1 and out[1]["weekday"] == 0 and out[1]["nh3"] == 8.0
    assert out[2]["aqi"] == 3
    assert out[3]["aqi"] is None and out[3]["co"] is None and out[3]["pm2_5"] is None
    assert out[3]["temperature"] is None and out[3]["humidity"] == 48.0
    assert out[8]["co"] == -9999.0 and out[8]["no"] is None
    bad = responses.unparseable_responses(_log_rows(spark, rows)).collect()
    assert [r["request_id"] for r in bad] == [5]


def test_strict_current_rows_reject_with_reason(spark):
    # Made-up hourly responses: one complete, one without nh3 (allowed), one without co (rejected).
    t = dt.datetime(2024, 12, 1, 1, 0)
    rows = [
        (1, 10, "hourly", 1733014800, t, 200, 200, None, _aqi(), WEATHER, t),
        (2, 10, "hourly", 1733014800, t, 200, 200, None, _aqi(comps='"co":1.0,"no2":2.0,"o3":3.0,"pm2_5":4.0,"pm10":5.0'), WEATHER, t),
        (3, 10, "hourly", 1733014800, t, 200, 200, None, _aqi(comps='"no2":2.0,"o3":3.0,"pm2_5":4.0,"pm10":5.0'), WEATHER, t),
        (4, 10, "hourly", 1733014800, t, 200, 200, None, '{"list":[]}', WEATHER, t),
    ]
    log = _log_rows(spark, rows)
    accepted = {r["request_id"]: r for r in responses.flatten_current(log).collect()}
    assert sorted(accepted) == [1, 2]
    assert accepted[1]["timestamp"] == 1733014800
    rejected = {r["request_id"]: r["reason"] for r in responses.rejected_current(log).collect()}
    assert rejected == {3: "co missing or not a number", 4: "empty or missing reading list"}


def test_triage_retry_times(spark):
    t = dt.datetime(2024, 1, 1, 0, 0)
    rows = [
        (1, 10, "backfill", 0, t, 200, 200, None, None, None, t),
        (2, 10, "backfill", 0, t, 500, 429, None, None, None, t),
        (3, 10, "backfill", 0, t, 429, 200, 30, None, None, t),
        (4, 10, "backfill", 0, t, 200, 500, None, None, None, t),
    ]
    out = {r["request_id"]: (r["decision"], r["retry_at"]) for r in
           responses.triage_responses(_log_rows(spark, rows)).collect()}
    assert out[1] == ("keep", None)
    assert out[2] == ("retry", t + dt.timedelta(seconds=60))
    assert out[3] == ("retry", t + dt.timedelta(seconds=30))
    assert out[4] == ("drop", None)


def test_calendar_label_edges(spark):
    from pyspark.sql import functions as F

    from smogline.functions import calendar as cal

    df = spark.createDataFrame([(h, m, w) for h, m, w in zip(
        [5, 6, 11, 12, 17, 18, None, 23], [2, 3, 5, 6, 8, 9, 11, 12], [4, 5, 6, None, 0, 1, 2, 3])],
        "hour int, month int, weekday int")
    rows = df.select(cal.time_of_day("hour").alias("t"), cal.season("month").alias("s"),
                     cal.is_weekend("weekday").alias("w"),
                     cal.high_pollution_alert(F.lit(None).cast("int")).alias("a")).collect()
    assert [r["t"] for r in rows] == ["night", "morning", "morning", "afternoon", "afternoon", "evening",
                                      "night", "evening"]
    assert [r["s"] for r in rows] == ["winter", "spring", "spring", "summer", "summer", "fall", "fall", "winter"]
    assert [r["w"] for r in rows] == [0, 1, 1, 0, 0, 0, 0, 0]
    assert all(r["a"] == 0 for r in rows)


def test_trailing_days_keeps_31_of_40(spark):
    from smogline.operators import trend

    start = dt.date(2024, 3, 1)
    daily = spark.createDataFrame([(1, start + dt.timedelta(days=i), float(i)) for i in range(40)],
                                  "station_id bigint, date date, avg_aqi double")
    assert trend.trailing_days(daily, 30).count() == 31
