"""Operators over the raw provider responses of the fetch and forecast logs.

The landing tables hold one row per request, with the air-quality and weather
bodies as JSON text.  The same response may land more than once; every
operator here counts a request once, keeping its earliest landed copy.

Bodies are parsed where they are read (a narrow, map-side projection), so the
shuffles that follow move a few numbers per row instead of the JSON text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogline.functions import calendar as cal
from smogline.functions import json_fields as jf

OBSERVATION_COLUMNS = [
    "station_id", "request_id", "timestamp", "year", "month", "day", "hour", "weekday", "aqi",
    *jf.POLLUTANTS,
    "temperature", "humidity", "wind_speed", "precipitation",
]

OBSERVATION_TYPES = {
    "station_id": "bigint", "request_id": "bigint", "timestamp": "bigint",
    "year": "int", "month": "int", "day": "int", "hour": "int", "weekday": "int", "aqi": "int",
    **{p: "double" for p in jf.POLLUTANTS},
    "temperature": "double", "humidity": "double", "wind_speed": "double", "precipitation": "double",
}

# The ten measures a strict hourly row must carry, in store order.
STORE_MEASURES = ["aqi", "co", "no2", "o3", "pm2_5", "pm10", "temperature", "humidity", "wind_speed", "precipitation"]
STORE_COLUMNS = ["station_id", "request_id", "timestamp", *STORE_MEASURES]

# Order that picks the canonical copy among rows landed under one request_id.
COPY_ORDER = ("landed_at", "requested_at", "station_id", "slot_start", "aqi_status", "weather_status")


def one_copy_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str | Column], keep_if: str | None = None
) -> DataFrame:
    """Keep the first row of each key by ``order`` (nulls last).

    With ``keep_if`` (a boolean column), only rows where it is true count:
    they are ordered first and the rest are dropped after the pick.  This
    equals filtering before the pick, but the filter stays above the window,
    so Catalyst cannot push it below the projection that parses the bodies
    and parse them a second time.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so repeated copies are dropped map-side where they meet.
    """
    cols = [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order]
    if keep_if:
        cols = [F.col(keep_if).desc_nulls_last(), *cols]
    w = Window.partitionBy(*key).orderBy(*cols)
    out = df.withColumn("_copy", F.row_number().over(w)).where(F.col("_copy") == 1).drop("_copy")
    if keep_if:
        out = out.where(F.col(keep_if)).drop(keep_if)
    return out


def one_copy_per_request(df: DataFrame, extra_order: Sequence[str] = (), keep_if: str | None = None) -> DataFrame:
    order = [c for c in COPY_ORDER if c in df.columns] + list(extra_order)
    return one_copy_per_key(df, ["request_id"], order, keep_if)


def kept(log: DataFrame) -> Column:
    """Both calls of the request answered 200."""
    return (F.col("aqi_status") == 200) & (F.col("weather_status") == 200)


# ---------------------------------------------------------------- triage

def triage_responses(log: DataFrame, default_retry_seconds: int = 60) -> DataFrame:
    """Classify each request as keep, retry or drop, with the time a retry is due.

    keep: both statuses 200.  retry: otherwise, either status 429; due at
    requested_at plus Retry-After seconds (default 60).  drop: the rest.
    Bodies are not read.
    """
    attempts = one_copy_per_request(
        log.select("request_id", "station_id", "slot_start", "requested_at", "landed_at",
                   "aqi_status", "weather_status", "retry_after")
    )
    decision = (
        F.when(kept(attempts), F.lit("keep"))
        .when((F.col("aqi_status") == 429) | (F.col("weather_status") == 429), F.lit("retry"))
        .otherwise(F.lit("drop"))
    )
    wait_us = F.coalesce(F.col("retry_after").cast("bigint"), F.lit(default_retry_seconds).cast("bigint")) * 1_000_000
    retry_at = F.timestamp_micros(F.unix_micros("requested_at") + wait_us)
    return (
        attempts.withColumn("decision", decision)
        .withColumn("retry_at", F.when(F.col("decision") == "retry", retry_at))
        .select("request_id", "station_id", "slot_start", "decision", "retry_at")
    )


# ---------------------------------------------------------------- reading lists

def drop_empty_readings(log: DataFrame) -> DataFrame:
    """Kept responses whose air-quality reading list parses and is non-empty, with its length."""
    parsed = log.where(kept(log)).select(
        "request_id", "station_id", "slot_start", "requested_at", "landed_at",
        "aqi_status", "weather_status",
        F.size(jf.parse_aqi_body("aqi_body")["list"]).alias("n_readings"),
    )
    return (
        one_copy_per_request(parsed)
        .where(F.col("n_readings") > 0)
        .select("request_id", "station_id", "slot_start", F.col("n_readings").cast("int"))
    )


def _observation_values(a: Column, w: Column) -> dict[str, Column]:
    first = F.get(a["list"], 0)
    day = F.get(w["forecast"]["forecastday"], 0)["day"]
    values = {
        "timestamp": first["dt"].try_cast("bigint"),
        "aqi": jf.whole_number(first["main"]["aqi"]),
    }
    for p in jf.POLLUTANTS:
        values[p] = first["components"][p]
    for src, name in jf.DAY_WEATHER_FIELDS:
        values[name] = day[src]
    return values


def _observation_row_present(a: Column, w: Column) -> Column:
    return (
        (F.size(a["list"]) > 0)
        & F.get(a["list"], 0)["dt"].isNotNull()
        & (F.size(w["forecast"]["forecastday"]) > 0)
    )


def flatten_observations(log: DataFrame) -> DataFrame:
    """One 19-column observation row per kept response (plus station_id and request_id).

    Uses the first reading and the first weather day; later ones are ignored.
    Missing or non-numeric measures are null; aqi must be a whole number.
    Responses without a reading time or weather day, or whose bodies do not
    parse, give no row.
    """
    parsed = log.where(kept(log)).select(
        "request_id", "station_id", "slot_start", "requested_at", "landed_at",
        "aqi_status", "weather_status",
        jf.parse_aqi_body("aqi_body").alias("a"),
        jf.parse_weather_body("weather_body").alias("w"),
    )
    values = _observation_values(F.col("a"), F.col("w"))
    rows = parsed.select(
        *COPY_ORDER, "request_id", *[v.alias(k) for k, v in values.items()],
        F.coalesce(_observation_row_present(F.col("a"), F.col("w")), F.lit(False)).alias("_present"),
    )
    rows = one_copy_per_request(rows, keep_if="_present")
    parts = cal.calendar_columns("timestamp")
    return rows.select(
        "station_id", "request_id", "timestamp",
        *[parts[k].alias(k) for k in ("year", "month", "day", "hour", "weekday")],
        "aqi", *jf.POLLUTANTS, "temperature", "humidity", "wind_speed", "precipitation",
    )


def observations_from_envelopes(envelopes: DataFrame) -> DataFrame:
    """Observation rows from landed envelopes (parsed ``aqi`` and ``weather`` structs)."""
    a, w = F.col("aqi"), F.col("weather")
    values = _observation_values(a, w)
    rows = envelopes.where(F.coalesce(_observation_row_present(a, w), F.lit(False))).select(
        "station_id", "request_id", *[v.alias(k) for k, v in values.items()]
    )
    parts = cal.calendar_columns("timestamp")
    return rows.select(
        "station_id", "request_id", "timestamp",
        *[parts[k].alias(k) for k in ("year", "month", "day", "hour", "weekday")],
        "aqi", *jf.POLLUTANTS, "temperature", "humidity", "wind_speed", "precipitation",
    )


def observation_outcomes(log: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """What became of each kept response, from one parse: its observation columns, ``outcome`` and ``reason``.

    outcome is ``observed`` where it gives an observation row, ``quarantined``
    where a body is not a JSON object (with the reason), else ``empty``.  Of
    several copies of a response one that gives a row counts first, then one
    that parses; ``keep`` names log columns to carry along.
    """
    parsed = log.where(kept(log)).select(
        *COPY_ORDER, "request_id", "aqi_body", "weather_body",
        jf.parse_aqi_body("aqi_body").alias("a"), jf.parse_weather_body("weather_body").alias("w"),
    )
    a, w = F.col("a"), F.col("w")
    # The JSON check only runs where the parsed body came out empty, so the common case costs nothing extra.
    bad_aqi = a["list"].isNull() & ~F.coalesce(jf.is_json_object(F.col("aqi_body")), F.lit(False))
    bad_weather = w["forecast"].isNull() & ~F.coalesce(jf.is_json_object(F.col("weather_body")), F.lit(False))
    reason = F.when(bad_aqi, "air-quality body is not a JSON object").when(bad_weather, "weather body is not a JSON object")
    present = F.coalesce(_observation_row_present(a, w), F.lit(False))
    rows = parsed.select(
        *COPY_ORDER, "request_id", *keep, *[v.alias(k) for k, v in _observation_values(a, w).items()],
        F.when(present, F.lit(None).cast("string")).otherwise(reason).alias("reason"), present.alias("_present"),
    )
    outcome = F.when(F.col("_present"), "observed").when(F.col("reason").isNull(), "empty").otherwise("quarantined")
    best = [F.col("_present").desc(), F.col("reason").isNotNull()]
    rows = one_copy_per_key(rows.withColumn("outcome", outcome), ["request_id"], [*best, *COPY_ORDER])
    parts = cal.calendar_columns("timestamp")
    return rows.select(
        "station_id", "request_id", "timestamp",
        *[parts[k].alias(k) for k in ("year", "month", "day", "hour", "weekday")],
        "aqi", *jf.POLLUTANTS, "temperature", "humidity", "wind_speed", "precipitation",
        "slot_start", *keep, "reason", "outcome",
    )


def unparseable_responses(log: DataFrame) -> DataFrame:
    """Kept responses of which no copy has JSON objects as bodies, with the reason."""
    found = observation_outcomes(log).where(F.col("outcome") == "quarantined")
    return found.select("request_id", "station_id", "slot_start", "reason")


# ---------------------------------------------------------------- strict hourly rows

def _strict_store_rows(log: DataFrame) -> DataFrame:
    """Hourly kept rows flattened strictly, each with a reject reason or null."""
    hourly = log.where((F.col("mode") == "hourly") & kept(log))
    parsed = hourly.select(
        "request_id", "station_id", "slot_start", "requested_at", "landed_at", "aqi_status", "weather_status",
        jf.parse_aqi_body("aqi_body").alias("a"),
        jf.parse_weather_body("weather_body").alias("w"),
    )
    a, w = F.col("a"), F.col("w")
    first = F.get(a["list"], 0)
    day = F.get(w["forecast"]["forecastday"], 0)["day"]
    raw_aqi = first["main"]["aqi"]
    values = {
        "aqi": jf.whole_number(raw_aqi),
        "co": first["components"]["co"],
        "no2": first["components"]["no2"],
        "o3": first["components"]["o3"],
        "pm2_5": first["components"]["pm2_5"],
        "pm10": first["components"]["pm10"],
    }
    for src, name in jf.DAY_WEATHER_FIELDS:
        values[name] = day[src]
    reason = F.when(~F.coalesce(F.size(a["list"]) > 0, F.lit(False)), F.lit("empty or missing reading list"))
    reason = reason.when(
        ~F.coalesce(F.size(w["forecast"]["forecastday"]) > 0, F.lit(False)), F.lit("missing weather day")
    )
    for name in STORE_MEASURES:
        reason = reason.when(values[name].isNull(), F.lit(f"{name} missing or not a number"))
    return parsed.select(
        "station_id", "request_id", F.col("slot_start").alias("timestamp"),
        *[values[k].alias(k) for k in STORE_MEASURES],
        reason.alias("reason"), "landed_at", "requested_at", "slot_start", "aqi_status", "weather_status",
    )


def current_outcomes(log: DataFrame) -> DataFrame:
    """Each hourly response once: its store row, the ``reason`` if it is rejected, and ``outcome`` (accepted, rejected)."""
    rows = one_copy_per_request(_strict_store_rows(log))
    outcome = F.when(F.col("reason").isNull(), "accepted").otherwise("rejected")
    return rows.select(*STORE_COLUMNS, "reason", outcome.alias("outcome"))


def flatten_current(log: DataFrame) -> DataFrame:
    """Strict 11-column store rows of hourly responses, one per request_id.

    timestamp is the request time (slot_start).  Rows missing any of the ten
    measures are rejected; see :func:`rejected_current`.
    """
    return current_outcomes(log).where(F.col("outcome") == "accepted").select(*STORE_COLUMNS)


def rejected_current(log: DataFrame) -> DataFrame:
    """Hourly responses that fail the strict check, with the reason."""
    return current_outcomes(log).where(F.col("outcome") == "rejected").select("request_id", "station_id", "reason")


def store_rows_as_landed(log: DataFrame) -> DataFrame:
    """Strict store rows for every landed hourly row, repeats kept, with landed_at and reason."""
    return _strict_store_rows(log).select(*STORE_COLUMNS, "landed_at", "reason")


# ---------------------------------------------------------------- weather

def station_daily_weather(log: DataFrame) -> DataFrame:
    """One weather row per station and date from the weather responses.

    The latest response (requested_at, then larger request_id) wins.  The
    pick is an aggregate, so each map task first reduces the ~24 hourly
    copies of a day's weather before anything is shuffled.
    """
    parsed = log.where(F.col("weather_status") == 200).select(
        *[c for c in COPY_ORDER], "request_id",
        jf.parse_weather_body("weather_body").alias("w"),
    )
    first_day = F.get(F.col("w")["forecast"]["forecastday"], 0)
    rows = parsed.select(
        *COPY_ORDER, "request_id",
        F.try_to_date(first_day["date"], "yyyy-MM-dd").alias("date"),
        *[first_day["day"][src].alias(name) for src, name in jf.DAY_WEATHER_FIELDS],
        F.coalesce(F.size(F.col("w")["forecast"]["forecastday"]) > 0, F.lit(False)).alias("_present"),
    )
    rows = one_copy_per_request(rows, keep_if="_present")
    measures = [name for _, name in jf.DAY_WEATHER_FIELDS]
    latest = F.max_by(F.struct(*measures), F.struct("requested_at", "request_id"))
    return (
        rows.groupBy("station_id", "date")
        .agg(latest.alias("m"))
        .select("station_id", "date", *[F.col("m")[c].alias(c) for c in measures])
    )


def air_quality_readings(log: DataFrame) -> DataFrame:
    """First reading of each air-quality response (status 200, non-empty list), one per request."""
    parsed = log.where(F.col("aqi_status") == 200).select(
        *COPY_ORDER, "request_id", jf.parse_aqi_body("aqi_body").alias("a")
    )
    first = F.get(F.col("a")["list"], 0)
    rows = parsed.select(
        *COPY_ORDER, "request_id",
        first["dt"].try_cast("bigint").alias("timestamp"),
        jf.whole_number(first["main"]["aqi"]).alias("aqi"),
        first["components"]["pm2_5"].alias("pm2_5"),
        F.coalesce(F.size(F.col("a")["list"]) > 0, F.lit(False)).alias("_present"),
    )
    return one_copy_per_request(rows, keep_if="_present").select(
        "request_id", "station_id", "slot_start", "timestamp", "aqi", "pm2_5"
    )


def enrich_daily_weather(log: DataFrame) -> DataFrame:
    """Each air-quality reading with the daily weather of its station and slot date (inner join)."""
    readings = air_quality_readings(log).withColumn("date", cal.utc_date("slot_start"))
    weather = station_daily_weather(log)
    return readings.join(weather, ["station_id", "date"], "inner").select(
        "request_id", "station_id", "timestamp", "aqi", "pm2_5", "date",
        "temperature", "humidity", "wind_speed", "precipitation",
    )


# ---------------------------------------------------------------- forecasts

def forecast_responses(forecast_log: DataFrame) -> DataFrame:
    """Successful forecast requests whose body parses, one per request_id, with the parsed body."""
    parsed = forecast_log.where(F.col("status") == 200).select(
        "request_id", "station_id", "requested_at", "days", jf.parse_forecast_body("body").alias("f")
    )
    parsed = parsed.withColumn("_present", F.col("f")["forecast"].isNotNull())
    return one_copy_per_key(parsed, ["request_id"], ["requested_at", "station_id"], keep_if="_present")


def explode_hourly_forecast(forecast_log: DataFrame) -> DataFrame:
    """One row per forecast day and hour of each successful forecast response."""
    days = forecast_responses(forecast_log).select(
        "station_id", "request_id",
        F.posexplode(F.col("f")["forecast"]["forecastday"]).alias("day_index", "d"),
    )
    hours = days.select(
        "station_id", "request_id", "day_index",
        F.posexplode(F.col("d")["hour"]).alias("hour_index", "h"),
    )
    return hours.select(
        "station_id", "request_id",
        F.col("day_index").cast("int"), F.col("hour_index").cast("int"),
        F.col("h")["time_epoch"].try_cast("bigint").alias("timestamp"),
        *[F.col("h")[src].alias(name) for src, name in jf.HOUR_WEATHER_FIELDS],
    )


def local_time_parts(hourly: DataFrame, stations: DataFrame) -> DataFrame:
    """Hour, day and month of each forecast hour in its station's time zone.

    Unknown or missing zones, and stations absent from the table, use UTC.
    The zone list is checked once per distinct zone name, not per row.
    """
    zones = stations.select("station_id", "timezone").dropDuplicates(["station_id"])
    rows = hourly.join(zones, "station_id", "left")
    spark = hourly.sparkSession
    known = spark.createDataFrame([(z,) for z in known_zone_names(spark)], "zone string")
    rows = rows.join(F.broadcast(known), rows["timezone"] == known["zone"], "left")
    zone = F.coalesce(F.col("zone"), F.lit("UTC"))
    parts = cal.local_time_columns("timestamp", zone)
    return rows.select(
        "request_id", "day_index", "hour_index",
        *[parts[k].alias(k) for k in ("local_hour", "local_day", "local_month")],
    )


def known_zone_names(spark) -> list[str]:
    """Region-based zone names the JVM accepts: a fixed list of about 600 names."""
    try:
        return sorted(str(z) for z in spark.sparkContext._jvm.java.time.ZoneId.getAvailableZoneIds())
    except Exception:
        from zoneinfo import available_timezones

        return sorted(available_timezones())


# ---------------------------------------------------------------- request keys

def epoch_and_date_keys(log: DataFrame) -> DataFrame:
    """Slot start as a timestamp, its UTC date string, next slot and request time in epoch seconds."""
    rows = one_copy_per_request(
        log.select("request_id", "station_id", "slot_start", "requested_at", "landed_at",
                   "aqi_status", "weather_status")
    )
    return rows.select(
        "request_id",
        cal.epoch_to_timestamp("slot_start").alias("slot_ts"),
        F.date_format(cal.utc_date("slot_start"), "yyyy-MM-dd").alias("slot_date"),
        (F.col("slot_start") + 3600).alias("next_slot"),
        F.unix_seconds("requested_at").alias("requested_epoch"),
    )
