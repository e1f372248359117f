"""Response bodies that break simple parsers; all are made up for the test."""

from __future__ import annotations

from smogline.sources import files

WEATHER = '{"forecast":{"forecastday":[{"date":"2024-01-01","date_epoch":1704067200,"day":{"avgtemp_c":7.5}}]}}'


def _aqi(main="3", pm="12.5", dt="1704067200", end=""):
    return f'{{"list":[{{"main":{{"aqi":{main}}},"components":{{"pm2_5":{pm}}},"dt":{dt}}}]}}{end}'


BODIES = {
    1: _aqi(), 2: _aqi(pm='"NaN"'), 3: _aqi(main="99999999999"), 4: _aqi(dt="1e300"),
    5: _aqi().replace(",", ",\n"), 6: _aqi(end=" ok"), 7: _aqi(main="2.5"),
}


def _parsed(spark):
    from smogline.functions import json_fields as jf
    from pyspark.sql import functions as F

    rows = [(k, 1, 1704067200, body, WEATHER) for k, body in BODIES.items()]
    df = spark.createDataFrame(rows, "request_id long, station_id long, slot_start long, aqi_body string, weather_body string")
    return df, jf, F


def test_numbers_out_of_range_or_not_numeric_become_null(spark):
    df, jf, F = _parsed(spark)
    first = jf.parse_aqi_body("aqi_body")["list"][0]
    got = {
        r[0]: tuple(r)[1:]
        for r in df.select(
            "request_id", jf.whole_number(first["main"]["aqi"]), first["components"]["pm2_5"], first["dt"].try_cast("bigint")
        ).collect()
    }
    assert got[1] == got[5] == (3, 12.5, 1704067200)
    assert got[2][1] is None
    assert got[3][0] is None and got[7][0] is None
    assert got[4][2] is None


def test_landed_envelopes_keep_every_body(spark, tmp_path):
    df, jf, F = _parsed(spark)
    path = str(tmp_path / "landed")
    files.json_sink(df, path)
    back = {r.request_id: r for r in files.json_scan(spark, path).collect()}
    want = {r.request_id: r for r in df.select("request_id", jf.parse_aqi_body("aqi_body").alias("aqi")).collect()}
    assert set(back) == set(BODIES)
    assert all(back[k].aqi == want[k].aqi for k in BODIES)
