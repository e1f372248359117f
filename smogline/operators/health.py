"""Checks of the raw material: sensors that fail or stick, and responses that describe another place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogline.functions import calendar as cal
from smogline.functions import json_fields as jf

EARTH_KM = 6371.0


def sensor_health(observations: DataFrame) -> DataFrame:
    """Per station, month and pollutant: readings, missing and negative ones, and the longest run of one value.

    A run is broken by another value, a null or the end of the month, so a
    task orders one month of one station at most.  Readings are ordered once
    for all pollutants, and become a row per pollutant only afterwards.  Each
    knows where its run began, so runs need no groups of their own.
    """
    keys = ["station_id", "month", "pollutant"]
    month = F.trunc(cal.utc_date("timestamp"), "month").alias("month")
    readings = observations.select("station_id", "request_id", "timestamp", month, *jf.POLLUTANTS)
    order = Window.partitionBy("station_id", "month").orderBy("timestamp", "request_id")
    readings = readings.withColumn("place", F.row_number().over(order).cast("long"))
    begins = {p: F.col(p).isNotNull() & ~F.col(p).eqNullSafe(F.lag(p).over(order)) for p in jf.POLLUTANTS}
    here = F.struct("place", "timestamp")
    marked = readings.select("*", *[F.when(begun, here).alias(f"{p}_begins") for p, begun in begins.items()])
    marked = marked.select("*", *[F.last(f"{p}_begins", ignorenulls=True).over(order).alias(f"{p}_run") for p in begins])
    each = [F.struct(F.lit(p).alias("pollutant"), F.col(p).alias("value"), F.col(f"{p}_run").alias("run")) for p in begins]
    rows = marked.select("station_id", "month", "place", F.inline(F.array(*each)))
    length = F.when(F.col("value").isNotNull(), F.col("place") - F.col("run.place") + 1)
    return rows.groupBy(*keys).agg(
        F.count("*").alias("readings"), (F.count("*") - F.count("value")).alias("missing"),
        F.count_if(F.col("value") < 0).alias("negative"), F.coalesce(F.max(length), F.lit(0)).alias("longest_run"),
        F.max_by("run.timestamp", F.struct(length, -F.col("run.place"))).alias("run_start"),
    )


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance of two places in degrees, on a sphere; null if a coordinate is."""
    up, across = F.sin(F.radians(other_lat - lat) / 2), F.sin(F.radians(other_lon - lon) / 2)
    part = up * up + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * across * across
    return 2 * EARTH_KM * F.asin(F.sqrt(F.when(part > 1, 1.0).otherwise(part)))


def location_audit(stations: DataFrame, geocode_log: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Places that each station's responses describe, by source, with their distance from the station."""
    def place(source: str, found: Column, status: str) -> Column:
        return F.when(F.col(status) == 200, F.struct(F.lit(source).alias("source"), found["lat"].alias("lat"), found["lon"].alias("lon")))

    def body(name: str, field: str) -> Column:
        return F.from_json(name, f"{field} struct<lat: double, lon: double>", jf.STRICT_NUMBERS)[field]

    fetched = F.array(
        place("air_quality", body("aqi_body", "coord"), "aqi_status"), place("weather", body("weather_body", "location"), "weather_status")
    )
    hit = F.array(place("geocoder", F.get(jf.parse_geocode_body("body"), 0), "status"))
    columns = ["station_id", "request_id", "requested_at"]
    places = fetch_log.select(*columns, F.inline(fetched)).union(geocode_log.select(*columns, F.inline(hit)))
    found = places.where("lat IS NOT NULL AND lon IS NOT NULL").groupBy("station_id", "source", "lat", "lon").agg(
        F.count_distinct("request_id").alias("responses"), F.min("requested_at").alias("first_at"), F.max("requested_at").alias("last_at")
    )
    known = stations.groupBy(F.col("station_id").alias("s")).agg(F.first(F.struct("lat", "lon")).alias("at"))
    return found.join(known, F.col("station_id") == F.col("s"), "left").select(
        *found.columns, distance_km(F.col("at.lat"), F.col("at.lon"), F.col("lat"), F.col("lon")).alias("distance_km")
    )
