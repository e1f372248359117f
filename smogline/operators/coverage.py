"""Reports over request slots: what was asked, answered and read, and what is still to be sent.

A request or reading belongs to the one hourly slot that holds its time, from
the slot's start up to but not including the next hour, so nothing counts in
two slots.  Marks are reduced per station and slot by partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.functions import calendar as cal
from smogline.operators.locations import resolve_locations
from smogline.operators.responses import triage_responses
from smogline.operators.slots import SPINE_END, SPINE_START, hour_slot, listed_readings, time_spine

# The last slot of the year that the default spine starts.
YEAR_END = SPINE_END + 23 * 3600


def slot_attempts(log: DataFrame, start: int, end: int) -> DataFrame:
    """Triaged requests with ``slot_start`` moved to the slot that holds it; others are left out."""
    slot = hour_slot("slot_start", start, end)
    return triage_responses(log).withColumn("slot_start", slot).where(F.col("slot_start").isNotNull())


def station_coverage(log: DataFrame, stations: DataFrame, start: int = SPINE_START, end: int = YEAR_END) -> DataFrame:
    """Per station and month, how many slots there are and how many were requested, kept, retried, dropped and read."""
    marks = ["requested", "kept", "retried", "dropped", "read"]
    attempts = slot_attempts(log, start, end).select(
        "station_id", "slot_start", F.lit(1).alias("requested"),
        *[(F.col("decision") == d).cast("int").alias(m) for d, m in (("keep", "kept"), ("retry", "retried"), ("drop", "dropped"))],
        F.lit(0).alias("read"),
    )
    readings = listed_readings(log).select(
        "station_id", hour_slot("dt", start, end).alias("slot_start"),
        *[F.lit(int(m == "read")).alias(m) for m in marks],
    ).where(F.col("slot_start").isNotNull())
    month = F.trunc(cal.utc_date("slot_start"), "month").alias("month")
    counted = (
        attempts.unionByName(readings)
        .groupBy("station_id", "slot_start").agg(*[F.max(m).alias(m) for m in marks])
        .groupBy("station_id", month).agg(*[F.sum(m).alias(m) for m in marks])
    )
    months = time_spine(stations, start, end).groupBy("station_id", month).agg(F.count(F.lit(1)).alias("slots"))
    return months.join(counted, ["station_id", "month"], "left").select(
        "station_id", "month", "slots", *[F.coalesce(m, F.lit(0)).cast("bigint").alias(m) for m in marks]
    )


def station_coordinates(stations: DataFrame, geocode_log: DataFrame) -> DataFrame:
    """``lat`` and ``lon`` of every station: its own if it has both, else both from the geocoder (maybe null)."""
    own = F.when(F.col("lat").isNotNull() & F.col("lon").isNotNull(), F.struct("lat", "lon"))
    known = stations.where(F.col("station_id").isNotNull()).groupBy("station_id").agg(F.min(own).alias("own"))
    found = resolve_locations(geocode_log).select("station_id", F.struct("lat", "lon").alias("found"))
    place = F.coalesce("own", "found")
    return known.join(found, "station_id", "left").select(
        "station_id", place["lat"].alias("lat"), place["lon"].alias("lon")
    )


def refetch_plan(
    log: DataFrame, stations: DataFrame, coordinates: DataFrame, start: int = SPINE_START, end: int = SPINE_END
) -> DataFrame:
    """Slots without a kept response, as requests to send: range, date, coordinates, attempts so far, earliest time.

    Stations without coordinates cannot be asked for and have no rows.
    """
    tried = slot_attempts(log, start, end).groupBy("station_id", "slot_start").agg(
        F.count(F.lit(1)).alias("attempts"), F.max("retry_at").alias("not_before"),
        F.bool_or(F.col("decision") == "keep").alias("done"),
    )
    placed = coordinates.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    open_slots = time_spine(stations, start, end).join(tried, ["station_id", "slot_start"], "left").where(
        ~F.coalesce("done", F.lit(False))
    )
    return open_slots.join(placed, "station_id").select(
        "station_id", "slot_start", "slot_end", cal.utc_date("slot_start").cast("string").alias("slot_date"),
        "lat", "lon", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"), "not_before",
    )
