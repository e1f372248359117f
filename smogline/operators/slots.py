"""Request slots: the hourly spine of slots to load, readings matched to slots, and the regular grid.

A slot spans ``slot_start`` to ``slot_start + 3600`` seconds, both ends
inclusive.  Matching readings to slots is an as-of style range match; it is
done without a range join: each reading works out arithmetically which of
the spine's slots contain its time (one or two for hourly slots), and the
earliest reading per slot is a partial aggregate keyed by (station, slot).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogline.functions import calendar as cal
from smogline.functions import json_fields as jf
from smogline.operators.responses import COPY_ORDER, kept, one_copy_per_request

# Default spine: every hour of 2024-01-01 00:00 UTC to 365 days later, inclusive.
SPINE_START = 1704067200
SPINE_END = SPINE_START + 365 * 86400
SPINE_STEP = 3600
SLOT_SECONDS = 3600

# Slots generated per task-sized chunk of one station's spine (30 days of hours).
SLOTS_PER_CHUNK = 720


def time_spine(
    stations: DataFrame,
    start: int = SPINE_START,
    end: int = SPINE_END,
    step: int = SPINE_STEP,
    slots_per_chunk: int = SLOTS_PER_CHUNK,
) -> DataFrame:
    """One row per station and slot start in start, start+step, ... up to and including end.

    Each station's spine is cut into chunks that are spread over the cluster
    before they are expanded, so no single task generates every slot.
    """
    n_slots = (end - start) // step + 1
    n_chunks = -(-n_slots // slots_per_chunk)
    ids = stations.select("station_id").where(F.col("station_id").isNotNull()).distinct()
    chunks = ids.select("station_id", F.explode(F.sequence(F.lit(0), F.lit(n_chunks - 1))).alias("_chunk"))
    spread = chunks.repartition(stations.sparkSession.sparkContext.defaultParallelism, "station_id", "_chunk")
    first = F.lit(start).cast("long") + F.col("_chunk").cast("long") * F.lit(slots_per_chunk * step)
    last = F.least(first + F.lit((slots_per_chunk - 1) * step), F.lit(end).cast("long"))
    slots = spread.select("station_id", F.explode(F.sequence(first, last, F.lit(step).cast("long"))).alias("slot_start"))
    return slots.select("station_id", "slot_start", (F.col("slot_start") + SLOT_SECONDS).alias("slot_end"))


def listed_readings(log: DataFrame) -> DataFrame:
    """Every reading of every kept response (one copy per request), with its list position."""
    parsed = log.where(kept(log)).select(
        *COPY_ORDER, "request_id", jf.parse_aqi_body("aqi_body")["list"].alias("list")
    )
    parsed = parsed.withColumn("_present", F.coalesce(F.size("list") >= 0, F.lit(False)))
    responses = one_copy_per_request(parsed, keep_if="_present")
    items = responses.select("station_id", "request_id", F.posexplode("list").alias("pos", "r"))
    return items.select(
        "station_id", "request_id", F.col("pos").cast("int").alias("pos"),
        F.col("r")["dt"].try_cast("bigint").alias("dt"),
        jf.whole_number(F.col("r")["main"]["aqi"]).alias("aqi"),
    )


def hour_slot(time: str | Column, start: int = SPINE_START, end: int = SPINE_END) -> Column:
    """Start of the one hourly slot with slot_start <= time < slot_start + 3600, or null outside start .. end."""
    t = F.col(time) if isinstance(time, str) else time
    inside = t.between(start, end + SLOT_SECONDS - 1)
    return F.when(inside, t - F.pmod(t - F.lit(start), F.lit(SLOT_SECONDS))).cast("bigint")


def observation_grid(
    log: DataFrame, stations: DataFrame, start: int = SPINE_START, end: int = SPINE_END
) -> DataFrame:
    """Every hourly slot with all measures of its earliest reading; a gap has nulls and has_reading false.

    A reading serves only the slot that holds its time.  Ties go to the
    smaller request_id, the earlier list position, then the earlier landing.
    """
    day = F.get(jf.parse_weather_body("weather_body")["forecast"]["forecastday"], 0)["day"]
    items = log.where(kept(log)).select(
        "station_id", "request_id", "landed_at", day.alias("w"),
        F.posexplode(jf.parse_aqi_body("aqi_body")["list"]).alias("pos", "r"),
    )
    dt = F.col("r")["dt"].try_cast("bigint")
    measures = {
        "aqi": jf.whole_number(F.col("r")["main"]["aqi"]),
        **{p: F.col("r")["components"][p] for p in jf.POLLUTANTS},
        **{name: F.col("w")[src] for src, name in jf.DAY_WEATHER_FIELDS},
    }
    reading = F.struct(
        dt.alias("dt"), "request_id", "pos", "landed_at", *[c.alias(name) for name, c in measures.items()]
    )
    firsts = (
        items.select("station_id", hour_slot(dt, start, end).alias("slot_start"), reading.alias("m"))
        .where(F.col("slot_start").isNotNull())
        .groupBy("station_id", "slot_start").agg(F.min("m").alias("m"))
    )
    parts = cal.calendar_columns("slot_start")
    return time_spine(stations, start, end).join(firsts, ["station_id", "slot_start"], "left").select(
        "station_id", "slot_start", F.col("m").isNotNull().alias("has_reading"), F.col("m")["request_id"].alias("request_id"),
        *[parts[k].alias(k) for k in ("year", "month", "day", "hour", "weekday")],
        *[F.col("m")[name].alias(name) for name in measures],
    )


def _slot_indices(dt: Column, start: int, end: int, step: int) -> Column:
    """Indices j of the spine slots [start + j*step, start + j*step + 3600] that contain dt."""
    last_index = (end - start) // step
    lo = F.greatest(F.ceil((dt - F.lit(start + SLOT_SECONDS)) / F.lit(step)), F.lit(0)).cast("long")
    hi = F.least(F.floor((dt - F.lit(start)) / F.lit(step)), F.lit(last_index)).cast("long")
    return F.when(dt.isNotNull() & (lo <= hi), F.sequence(lo, hi)).otherwise(F.array().cast("array<bigint>"))


def first_reading_in_slot(
    log: DataFrame,
    stations: DataFrame,
    start: int = SPINE_START,
    end: int = SPINE_END,
    step: int = SPINE_STEP,
) -> DataFrame:
    """Earliest reading inside each spine slot; ties by smaller request_id, then list position."""
    ids = stations.select("station_id").distinct()
    readings = listed_readings(log).join(ids, "station_id", "left_semi")
    matched = readings.select(
        "station_id", "request_id", "pos", "dt", "aqi",
        F.explode(_slot_indices(F.col("dt"), start, end, step)).alias("_j"),
    ).withColumn("slot_start", F.lit(start).cast("long") + F.col("_j") * F.lit(step))
    best = F.min(F.struct("dt", "request_id", "pos", "aqi"))
    return (
        matched.groupBy("station_id", "slot_start")
        .agg(best.alias("m"))
        .select(
            "station_id", "slot_start",
            F.col("m")["dt"].alias("reading_dt"),
            F.col("m")["request_id"].alias("request_id"),
            F.col("m")["aqi"].alias("aqi"),
        )
    )


def regular_grid(
    log: DataFrame,
    stations: DataFrame,
    start: int = SPINE_START,
    end: int = SPINE_END,
    step: int = SPINE_STEP,
) -> DataFrame:
    """Every spine slot with its first reading, or nulls and has_reading false for a gap."""
    spine = time_spine(stations, start, end, step).select("station_id", "slot_start")
    firsts = first_reading_in_slot(log, stations, start, end, step)
    grid = spine.join(firsts, ["station_id", "slot_start"], "left")
    return grid.select(
        "station_id", "slot_start",
        F.col("request_id").isNotNull().alias("has_reading"),
        "reading_dt", "request_id", "aqi",
    )
