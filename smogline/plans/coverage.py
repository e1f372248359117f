"""Jobs that check what was landed: slot coverage, missing requests, sensors, places; and features on the hourly grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.operators import coverage, features, health, slots
from smogline.plans.observations import flatten_observations
from smogline.session import use_utc, work_area
from smogline.sources import tables


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slots requested, kept, retried, dropped and read, per station and month of 2024."""
    use_utc(spark)
    return coverage.station_coverage(tables.fetch_log(spark, data_dir), tables.stations(spark, data_dir))


def refetch_plan(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """Every hourly request still to be sent.

    Stations that have no coordinates, and so no requests, are written as
    Parquet to ``report_path`` (default: a new folder in the work area).
    """
    use_utc(spark)
    stations = tables.stations(spark, data_dir)
    places = coverage.station_coordinates(stations, tables.geocode_log(spark, data_dir))
    missing = places.where(F.col("lat").isNull() | F.col("lon").isNull())
    missing.write.parquet(report_path or work_area(spark, "stations-without-coordinates"))
    return coverage.refetch_plan(tables.fetch_log(spark, data_dir), stations, places)


def grid_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table on the regular hourly grid, where 24 rows are always 24 hours."""
    use_utc(spark)
    grid = slots.observation_grid(tables.fetch_log(spark, data_dir), tables.stations(spark, data_dir))
    return features.derive_features(grid, order=("slot_start",), time_col="slot_start")


def sensor_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, impossible and stuck readings per station, pollutant and month."""
    return health.sensor_health(flatten_observations(spark, data_dir))


def location_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The places that each station's responses really describe."""
    use_utc(spark)
    return health.location_audit(
        tables.stations(spark, data_dir), tables.geocode_log(spark, data_dir), tables.fetch_log(spark, data_dir)
    )
