"""Daily AQI trend: daily means per station and the trailing window the dashboard charts.

The daily aggregate runs with partial (map-side) aggregation, so a station
that holds a large share of all readings still ships one partial row per day
and map task.  The trailing cut-off is anchored on each station's own latest
day, never on the clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogline.functions import calendar as cal


def daily_mean(observations: DataFrame, date_col=None) -> DataFrame:
    """Mean non-null AQI per station and UTC day; days without rows are absent."""
    day = cal.utc_date("timestamp") if date_col is None else date_col
    return (
        observations.select("station_id", day.alias("date"), "aqi")
        .groupBy("station_id", "date")
        .agg(F.avg("aqi").alias("avg_aqi"))
    )


def latest_day(observations: DataFrame) -> DataFrame:
    """Largest UTC date with data, per station."""
    return observations.groupBy("station_id").agg(F.max(cal.utc_date("timestamp")).alias("latest_date"))


def trailing_days(daily: DataFrame, days: int = 30, keys=("station_id",)) -> DataFrame:
    """Daily rows within ``days`` of each station's own latest date, both ends inclusive."""
    latest = F.max("date").over(Window.partitionBy(*keys))
    return (
        daily.withColumn("_latest", latest)
        .where(F.col("date") >= F.date_sub(F.col("_latest"), days))
        .drop("_latest")
    )


def daily_trend(observations: DataFrame, days: int = 30) -> DataFrame:
    """Daily mean AQI over each station's last ``days`` days (at most days + 1 rows)."""
    day = cal.date_from_parts("year", "month", "day")
    daily = daily_mean(observations, date_col=day)
    return trailing_days(daily, days).orderBy("station_id", "date")
