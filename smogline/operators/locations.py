"""Station coordinates from the geocoder responses.

Per station, the latest successful response whose body is a JSON array
decides: the first hit's lat and lon, or "not found" for an empty array.
The query text sent does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.functions import json_fields as jf


def resolve_locations(geocode_log: DataFrame) -> DataFrame:
    """station_id, lat, lon, found and the time of the deciding response.

    The pick is a partial aggregate (max by requested_at, then request_id),
    so repeated copies and older responses are reduced map-side.
    """
    ok = geocode_log.where(F.col("status") == 200).select(
        "station_id", "request_id", "requested_at",
        F.json_array_length("body").alias("n_hits"),
        F.get(jf.parse_geocode_body("body"), 0).alias("first"),
    )
    latest = F.max_by(
        F.struct(
            F.col("n_hits"),
            F.col("first")["lat"].alias("lat"),
            F.col("first")["lon"].alias("lon"),
            F.col("requested_at"),
        ),
        F.struct("requested_at", "request_id"),
    )
    picked = (
        ok.where(F.col("n_hits").isNotNull())
        .groupBy("station_id")
        .agg(latest.alias("m"))
    )
    found = F.col("m")["n_hits"] > 0
    return picked.select(
        "station_id",
        F.when(found, F.col("m")["lat"]).alias("lat"),
        F.when(found, F.col("m")["lon"]).alias("lon"),
        found.alias("found"),
        F.col("m")["requested_at"].alias("resolved_at"),
    )


def unresolved_stations(locations: DataFrame, stations: DataFrame | None = None) -> DataFrame:
    """Stations whose deciding response found no place, plus (given the station table) those never resolved."""
    not_found = locations.where(~F.col("found")).select("station_id", F.lit("no place found").alias("reason"))
    if stations is None:
        return not_found
    never = stations.select("station_id").distinct().join(locations.select("station_id"), "station_id", "left_anti")
    return not_found.unionByName(never.select("station_id", F.lit("no successful geocoder response").alias("reason")))
