"""Jobs over the fetch log: triage, flattening, calendar labels and the daily trend.

Every job takes a session and the folder holding the landing tables and
returns a DataFrame; nothing is collected.  Jobs with side outputs (rejected
rows, retry lists, reports) write them under a path that the caller may give.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smogline.functions import calendar as cal
from smogline.operators import locations, responses, slots, trend
from smogline.session import use_utc, work_area
from smogline.sources import files, tables


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return responses.flatten_observations(tables.fetch_log(spark, data_dir))


def flatten_observations(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The observations table: 19-column rows of all kept fetch responses, written once.

    The log is parsed once.  ``out_path`` has a part for each ``outcome``:
    ``observed`` (returned), ``quarantined`` (bodies that do not parse, with
    the reason) and ``empty``.
    """
    use_utc(spark)
    found = responses.observation_outcomes(tables.fetch_log(spark, data_dir))
    part = files.write_by(found, "outcome", out_path or work_area(spark, "observations"))
    return part("observed").select(*responses.OBSERVATION_COLUMNS)


def triage_responses(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """keep / retry / drop for every logged request, with the retry time.

    Written to ``out_path`` by decision, so the part ``retry`` is the list of attempts due again.
    """
    use_utc(spark)
    path = out_path or work_area(spark, "triage")
    triaged = responses.triage_responses(tables.fetch_log(spark, data_dir))
    files.write_by(triaged, "decision", path)
    return spark.read.schema(triaged.schema).parquet(path).select(*triaged.columns)


def drop_empty_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return responses.drop_empty_readings(tables.fetch_log(spark, data_dir))


def epoch_and_date_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return responses.epoch_and_date_keys(tables.fetch_log(spark, data_dir))


def daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return trend.daily_mean(observations(spark, data_dir))


def latest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return trend.latest_day(observations(spark, data_dir))


def trailing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return trend.trailing_days(trend.daily_mean(observations(spark, data_dir)), 30)


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard trend: daily mean AQI over each station's last 30 days."""
    return trend.daily_trend(observations(spark, data_dir), 30)


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    obs = observations(spark, data_dir)
    parts = cal.calendar_columns("timestamp")
    return obs.select(
        "request_id", cal.epoch_to_timestamp("timestamp").alias("ts"),
        *[parts[k].alias(k) for k in ("year", "month", "day", "hour", "weekday")],
    )


def season(spark: SparkSession, data_dir: str) -> DataFrame:
    obs = observations(spark, data_dir)
    return obs.select("request_id", "month", cal.season("month").alias("season"))


def is_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    obs = observations(spark, data_dir)
    return obs.select("request_id", "weekday", cal.is_weekend("weekday").alias("is_weekend"))


def time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    obs = observations(spark, data_dir)
    return obs.select("request_id", "hour", cal.time_of_day("hour").alias("time_of_day"))


def interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    obs = observations(spark, data_dir)
    return obs.select("request_id", *[c.alias(k) for k, c in cal.interaction_columns().items()])


def squares(spark: SparkSession, data_dir: str) -> DataFrame:
    obs = observations(spark, data_dir)
    return obs.select("request_id", *[c.alias(k) for k, c in cal.square_columns().items()])


def high_pollution_alert(spark: SparkSession, data_dir: str, threshold: float = 150) -> DataFrame:
    obs = observations(spark, data_dir)
    return obs.select("request_id", "aqi", cal.high_pollution_alert("aqi", threshold).alias("high_pollution_alert"))


def rain_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    obs = observations(spark, data_dir)
    return obs.select("request_id", "precipitation", cal.rain_alert("precipitation").alias("rain_alert"))


def date_from_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    obs = observations(spark, data_dir)
    return obs.select("request_id", cal.date_from_parts().alias("date"))


def flatten_current(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Strict 11-column store rows of the hourly responses; ``out_path`` also has the part ``rejected`` with reasons."""
    use_utc(spark)
    found = responses.current_outcomes(tables.fetch_log(spark, data_dir))
    part = files.write_by(found, "outcome", out_path or work_area(spark, "current"))
    return part("accepted").select(*responses.STORE_COLUMNS)


def station_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return responses.station_daily_weather(tables.fetch_log(spark, data_dir))


def enrich_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return responses.enrich_daily_weather(tables.fetch_log(spark, data_dir))


def explode_hourly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return responses.explode_hourly_forecast(tables.forecast_log(spark, data_dir))


def local_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    hourly = responses.explode_hourly_forecast(tables.forecast_log(spark, data_dir))
    return responses.local_time_parts(hourly, tables.stations(spark, data_dir))



def time_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly request slots of every station over 2024, both ends inclusive."""
    return slots.time_spine(tables.stations(spark, data_dir))


def first_reading_in_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return slots.first_reading_in_slot(tables.fetch_log(spark, data_dir), tables.stations(spark, data_dir))


def regular_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return slots.regular_grid(tables.fetch_log(spark, data_dir), tables.stations(spark, data_dir))


def resolve_locations(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """Coordinates of each station from its latest usable geocoder response.

    Stations without a location are reported in ``report_path``, with the reason.
    """
    use_utc(spark)
    found = locations.resolve_locations(tables.geocode_log(spark, data_dir))
    missing = locations.unresolved_stations(found, tables.stations(spark, data_dir))
    missing.write.mode("overwrite").parquet(report_path or work_area(spark, "unresolved-stations"))
    return found


def unparseable_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept responses whose bodies are not JSON objects (the quarantine), with the reason."""
    use_utc(spark)
    return responses.unparseable_responses(tables.fetch_log(spark, data_dir))


def rejected_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly responses failing the strict store check, with the first failing field."""
    use_utc(spark)
    return responses.rejected_current(tables.fetch_log(spark, data_dir))
